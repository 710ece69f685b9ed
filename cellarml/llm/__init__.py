"""Preparing text for language-model training: cleaning, de-duplicating, scanning and mixing documents.

Every operator takes and returns DataFrames and has its own module; ``jobs``
applies them to a folder of tables with production settings.
"""
