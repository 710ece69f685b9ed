"""Streaming jobs over the lab tables, run until caught up.

Each job reads its table as a stream of arriving files and returns the
sink's contents after processing everything available. Checkpoint and sinks
are kept in ``root``; called again with the same root, a job resumes where it
stopped. Without one it starts afresh in a new folder, so a replaced table
never meets an old checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarml import workspace
from cellarml.operators.catalog import forest_from_nodes
from cellarml.plans.jobs import RequestServer
from cellarml.sources.tables import read_table, read_table_stream
from cellarml.streaming import ingest, monitoring, requests, scoring

STREAMED_FOREST = 201


def stream_ingest_sample_files(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Export lines ingested as a stream: the same rows and quarantine as the batch ingest."""
    root = root or workspace.run_path(spark, "ingest")
    ingest.start(read_table_stream(spark, base, "sample_lines"), root)
    return ingest.ingested(spark, root, read_table(spark, base, "sample_files"))


def stream_score_samples(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Lab samples scored by forest 201 as they arrive, one row per sample."""
    root = root or workspace.run_path(spark, "score-samples")
    forest = forest_from_nodes(read_table(spark, base, "forest_nodes"), STREAMED_FOREST)
    scoring.start(read_table_stream(spark, base, "wine_samples"), forest, root)
    return scoring.predictions(spark, root)


def stream_window_metrics(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Daily counts, correct predictions and MSE per model version; late rows set aside."""
    root = root or workspace.run_path(spark, "window-metrics")
    monitoring.start_window_metrics(read_table_stream(spark, base, "prediction_log"), root)
    return monitoring.window_metrics(spark, root)


def stream_confusion_counts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Running confusion counts per model version from the log read as a stream."""
    root = root or workspace.run_path(spark, "confusion")
    monitoring.start_confusion(read_table_stream(spark, base, "prediction_log"), root)
    return monitoring.confusion(spark, root)


def stream_score_requests(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Scoring requests answered as they arrive, as the batch request job answers them."""
    root = root or workspace.run_path(spark, "score-requests")
    server = RequestServer(spark, base, materialize_to=f"{root}/export_rows")
    requests.start(read_table_stream(spark, base, "score_requests"), server.answer, root)
    return requests.answers(spark, root)
