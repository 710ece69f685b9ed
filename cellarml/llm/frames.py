"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.workspace import run_path

#: Whether Spark deletes a query's shuffle files when it ends. Otherwise they fill the disks until the driver collects garbage.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside leave no shuffle files behind; the session's own setting comes back afterwards."""
    before = spark.conf.get(RELEASE_SHUFFLES, None)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(RELEASE_SHUFFLES)
        else:
            spark.conf.set(RELEASE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a fresh folder in the cluster's shared storage and read it back.

    This cuts the lineage, survives lost executors, and gives Spark the real
    size of the table for later joins. What was shuffled to make the table is
    deleted once it is written. The folder stays for the reader of the
    result; old run folders are for the operator of the cluster to expire.
    """
    spark = df.sparkSession
    path = run_path(spark, name)
    with shuffles_released(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def other_columns(df: DataFrame, added: list[str]) -> list[Column]:
    """The columns of df that an operator passes on: all but those whose name it gives to a result."""
    names = {name.lower() for name in added}
    return [F.col(f"`{name}`") for name in df.columns if name.lower() not in names]


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def words(text: Column) -> Column:
    """The words of a text between ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), "")


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, by id, that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
