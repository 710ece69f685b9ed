"""Counting, for every two models, the samples that only one of them grades right."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarml.functions.shipping import ship_by_value
from cellarml.operators.catalog import CatalogModel
from cellarml.schema import LABEL

ship_by_value(__name__)

RIGHT, WRONG, NONE = 1, 0, -1


def outcome_array(group: list[CatalogModel], predictions: dict[int, str]) -> Column:
    """One outcome for each model of the group; NONE for a null prediction and for a model that cannot be built."""

    def outcome(column: str) -> Column:
        right = F.when(F.col(column) == F.col(LABEL), RIGHT).otherwise(WRONG)
        return F.when(F.col(column).isNull(), NONE).otherwise(right)

    each = [outcome(predictions[c.model_id]) if c.model_id in predictions else F.lit(NONE) for c in group]
    return F.array(*each).cast("array<tinyint>").alias("outcomes")


def pair_counts(outcomes: DataFrame, ids: list[int]) -> DataFrame:
    """(model_a, model_b, n, only_a, only_b) from rows (sample_id, first, outcomes), which hold a group's outcomes each.

    ``ids`` are all models in ascending order. Each task multiplies matrices of
    outcomes, so pairs of models never become rows of their own for a sample;
    its memory grows with the square of the number of models, not with the samples.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, only = np.zeros((2, len(ids), len(ids)), dtype=np.int64)
        for batch in batches:
            found = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(ids))
            right, wrong = (found == RIGHT).astype(np.float64), (found == WRONG).astype(np.float64)
            both += ((right + wrong).T @ (right + wrong)).astype(np.int64)
            only += (right.T @ wrong).astype(np.int64)
        a, b = np.triu_indices(len(ids), 1)
        names = np.array(ids, dtype=np.int64)
        columns = [names[a], names[b], both[a, b], only[a, b], only[b, a]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["model_a", "model_b", "n", "only_a", "only_b"])

    by_sample = outcomes.groupBy("sample_id").agg(F.array_sort(F.collect_list(F.struct("first", "outcomes"))).alias("groups"))
    counted = by_sample.select(F.flatten("groups.outcomes").alias("outcomes")).mapInArrow(
        count, "model_a long, model_b long, n long, only_a long, only_b long"
    )
    return counted.groupBy("model_a", "model_b").agg(*[F.sum(c).alias(c) for c in ("n", "only_a", "only_b")])
