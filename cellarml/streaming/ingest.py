"""Continuous ingest of export lines as files arrive.

Lines may arrive in any order and any batches: a file's data lines can come
before its header. Headers are kept in a table, and lines whose header has not
arrived yet in another, one partition for each micro-batch. A new header fetches
its file's lines from there, so waiting lines are written once, however long
they wait, and no task holds a file. All parsing and validation runs with the
same column expressions as the batch ingest, so the stream and the batch job
give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.schema import FEATURES
from cellarml.sources import exports as ex
from cellarml.streaming import sinks

HEADER_SCHEMA = "file_id long, header string, n_columns int"
WAITING_SCHEMA = "file_id long, line_no int, line string"
ROW_SCHEMA = "file_id long, line_no int, " + ", ".join(f"{f} double" for f in FEATURES) + ", quality int"
QUARANTINE_SCHEMA = "file_id long, line_no int, line string, reason string"


def headed_lines(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The lines, new or waiting, whose header is known with this batch and was not before it, with that header.

    A batch that is replayed finds the tables of earlier batches as they were and writes its own again.
    """
    spark = batch.sparkSession
    own = ex.headers(batch).select("file_id", "header", F.col("n_columns").cast("int"))
    sinks.write_batch(own, f"{root}/file_headers", batch_id)
    known = sinks.read_batches(spark, f"{root}/file_headers", HEADER_SCHEMA, until=batch_id)
    lines = batch.filter(F.col("line_no") > 1).select("file_id", "line_no", "line")
    earlier = sinks.read_batches(spark, f"{root}/waiting_lines", WAITING_SCHEMA, until=batch_id - 1)
    sinks.write_batch(lines.join(known, "file_id", "left_anti").sortWithinPartitions("file_id"), f"{root}/waiting_lines", batch_id)
    arrived = sinks.read_batches(spark, f"{root}/file_headers", HEADER_SCHEMA, since=batch_id, until=batch_id)
    return lines.join(known, "file_id").unionByName(earlier.join(arrived, "file_id"))


def start(lines: DataFrame, root: str, until_caught_up: bool = True):
    """Run the ingest stream; sinks ``{root}/ingested_samples`` and ``{root}/ingest_quarantine``.

    Repeated (file_id, line_no) rows are copies and are dropped first.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed = ex.classify(headed_lines(batch, root, batch_id)).persist()
        try:
            sinks.write_batch(ex.valid_rows(parsed), f"{root}/ingested_samples", batch_id)
            sinks.write_batch(ex.quarantined(parsed), f"{root}/ingest_quarantine", batch_id)
        finally:
            parsed.unpersist()
            batch.unpersist()

    distinct = lines.select("file_id", "line_no", "line").dropDuplicates(["file_id", "line_no"])
    return sinks.run(distinct, f"{root}/checkpoint", handle, "append", until_caught_up)


def ingested(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """The ingested rows with their files' roles, also of files catalogued after their lines arrived."""
    rows = ex.with_role(sinks.read_batches(spark, f"{root}/ingested_samples", ROW_SCHEMA), files)
    return rows.select("file_id", "line_no", "role", *FEATURES, "quality")


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_batches(spark, f"{root}/ingest_quarantine", QUARANTINE_SCHEMA)
