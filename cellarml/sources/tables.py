"""Access to the lab store's Parquet tables by name.

A table ``name`` lives at ``{base}/{name}.parquet`` (a file or a folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_location(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(base, name))


def read_table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a table as a stream of arriving files.

    The path is written as a one-name glob so that the file source accepts a
    table stored as a single file as well as a folder of files.
    """
    schema = read_table(spark, base, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{base.rstrip('/')}/{{{name}.parquet}}")
