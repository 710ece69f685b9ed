"""Structured Streaming jobs: continuous ingest, scoring and monitoring.

Every stream keeps its progress in a checkpoint folder and writes its sink
so that a stopped and restarted query neither loses nor repeats rows:
append sinks are written per micro-batch into a ``batch_id=N`` partition
with overwrite (a replayed batch replaces its own partition), and running
aggregates are written whole in complete mode.
"""
