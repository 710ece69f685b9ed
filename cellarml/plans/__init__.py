"""Runnable jobs: each takes a session and the folder of the lab tables.

A job named here reads the tables it needs from ``base`` (``{base}/{table}.parquet``)
and returns its result as a DataFrame; jobs that write tables or models
place them under the session's shared checkpoint folder.
"""
