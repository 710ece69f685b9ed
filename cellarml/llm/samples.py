"""Bounded samples of labelled documents for fitting a model on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(labelled: DataFrame, label: str, key: Column, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, with ``weight``, the number of rows each stands for.

    Rows are chosen by a hash of ``key``, so the choice does not depend on the
    partitioning. Labels are classes of a model and therefore few.
    """
    counts = {r[0]: r[1] for r in labelled.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    chance = F.lit(0.0)
    for value, n in counts.items():
        chance = F.when(F.col(label) == value, min(1.0, per_label / n)).otherwise(chance)
    place = F.shiftrightunsigned(F.xxhash64(key, F.lit("sample")), 11) * F.lit(2.0**-53)
    return labelled.where(place < chance).withColumn("weight", F.try_divide(F.lit(1.0), chance))
