"""How much a model relies on each feature: accuracy lost when samples exchange its values.

Each sample gets the feature's value of the next sample in order of sample_id,
and the last one that of the first. Such an order over all rows needs no single
task: samples are dealt into ranges of ids, each range finds its neighbours by
itself, and only the first sample of every range is passed to the range before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarml import workspace
from cellarml.schema import FEATURES


def with_next(samples: DataFrame, values: list[str], order: str = "sample_id") -> DataFrame:
    """Add ``following``, a struct with the ``values`` of the next row by ``order`` (unique); the last row gets those of the first."""
    spark = samples.sparkSession
    path = workspace.run_path(spark, "ordered-samples")
    # Written, so that every later step sees the same ranges.
    samples.repartitionByRange(order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    own = F.struct(*values)
    first = rows.groupBy("_range").agg(F.min_by(own, F.col(order)).alias("first"))
    ranges = Window.orderBy("_range")  # one row for each range
    everything = ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    onward = first.select("_range", F.coalesce(F.lead("first").over(ranges), F.first("first").over(everything)).alias("onward"))
    within = rows.withColumn("following", F.lead(own).over(Window.partitionBy("_range").orderBy(order)))
    return within.join(onward, "_range").withColumn("following", F.coalesce("following", "onward")).drop("_range", "onward")


def exchanged(samples: DataFrame, keep: list[str]) -> DataFrame:
    """Every sample as it is (``exchanged`` null) and once for each feature with that feature's next value."""

    def version(changed: str | None) -> Column:
        values = [F.col(f"following.{f}" if f == changed else f).cast("double").alias(f) for f in FEATURES]
        return F.struct(F.lit(changed).cast("string").alias("exchanged"), *values)

    versions = F.array(version(None), *map(version, FEATURES))
    return with_next(samples, FEATURES).select(*keep, F.explode(versions).alias("v")).select(*keep, "v.*")
