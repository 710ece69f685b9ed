"""Idempotent micro-batch sinks and query running helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch as partition batch_id=N, replacing it if the batch is replayed."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str, since: int = 0, until: int | None = None) -> DataFrame:
    """The micro-batch partitions of a sink, all or those in a range, without the batch_id column.

    The schema is given so an empty sink reads as an empty table.
    """
    wanted = StructType.fromDDL(schema)
    try:
        df = spark.read.schema(wanted).parquet(table)
    except AnalysisException as err:
        # A sink that has not received a batch yet has no folder.
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], wanted)
    if since or until is not None:
        df = df.where(df["batch_id"] >= since).where(df["batch_id"] <= until if until is not None else "true")
    return df.select(*wanted.fieldNames())


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace a table with a complete aggregate result."""
    df.write.mode("overwrite").parquet(table)


def run(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    until_caught_up: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start a foreachBatch query; with ``until_caught_up`` process what is there and stop."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    if name:
        writer = writer.queryName(name)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query
