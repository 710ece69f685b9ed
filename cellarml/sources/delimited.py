"""Delimited sample files: the layout training and scoring jobs exchange.

A sample file has a header line, ';' between fields, the 11 features in
model order and quality last; columns between them, such as a colour, are
left out. Reading binds fields by position with a fixed schema, so no inference pass runs over the data and header names
(which may carry blanks, dots or quotes) never matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarml.functions.columns import features_finite, quality_in_range
from cellarml.schema import FEATURES, LABEL


def read_samples(spark: SparkSession, path: str, sep: str = ";", schema: T.StructType | None = None) -> DataFrame:
    """Read delimited sample files by position: the first 11 columns and the last one, the quality.

    Files read together have the same columns. Quality is a number such as
    ``6`` or ``6.0``; one that is not whole, like any malformed field, becomes
    null rather than failing the read. With ``schema`` its columns are read as they are.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("mode", "PERMISSIVE")
    if schema:
        return reader.option("enforceSchema", True).schema(schema).csv(path)
    width = len(reader.csv(path).columns)
    if width <= len(FEATURES):
        raise ValueError(f"{path}: {width} columns; {len(FEATURES)} features and the quality are needed")
    between = [T.StructField(f"column_{i}", T.StringType()) for i in range(len(FEATURES), width - 1)]
    numbers = [T.StructField(name, T.DoubleType()) for name in [*FEATURES, LABEL]]
    rows = reader.option("enforceSchema", True).schema(T.StructType([*numbers[:-1], *between, numbers[-1]])).csv(path)
    quality = F.when(F.col(LABEL) == F.floor(LABEL), F.col(LABEL)).try_cast("int")
    return rows.select(*FEATURES, quality.alias(LABEL))


def usable_samples(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a sample file; a null, non-finite or out-of-range value is an error naming the column."""
    df = read_samples(spark, path)
    first = df.filter(~(features_finite() & quality_in_range())).limit(1).collect()
    if first:
        row = first[0]
        columns = [c for c in FEATURES + [LABEL] if row[c] is None or (c != LABEL and row[c] != row[c])]
        raise ValueError(f"{path}: unusable value in column(s) {', '.join(columns) or LABEL}")
    if not df.limit(1).collect():
        raise ValueError(f"{path}: no rows")
    return df


def infer_samples(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read delimited files letting Spark infer column types (one extra pass)."""
    return spark.read.option("header", True).option("sep", sep).option("inferSchema", True).csv(path)


def write_samples(df: DataFrame, path: str, sep: str = ";", partition_by: str | None = None) -> None:
    """Write samples as delimited text with a header, replacing the folder's files.

    With ``partition_by`` one pass writes a sub-folder per value of that
    column (e.g. ``split=train``), each in the same layout.
    """
    cols = [F.col(f).cast("double").alias(f) for f in FEATURES] + [F.col(LABEL).cast("int").alias(LABEL)]
    if partition_by:
        cols.append(F.col(partition_by))
    writer = df.select(*cols).write.mode("overwrite").option("header", True).option("sep", sep)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)
