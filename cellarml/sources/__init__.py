"""Readers and writers: lab tables, raw export lines and delimited files."""
