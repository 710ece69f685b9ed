"""Scoring lab samples with a forest as they arrive.

The forest is built once when the query is defined; every micro-batch
scores its new samples with it in Arrow batches. Each sample_id yields one
row however often it is repeated: the stream keeps the seen ids in its
state, and copies carry the same features, so the first copy decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarml.functions.columns import features_finite
from cellarml.operators.models import VotingForestModel
from cellarml.schema import FEATURES
from cellarml.streaming import sinks

PREDICTION_SCHEMA = "sample_id bigint, prediction double"


def start(samples: DataFrame, forest: VotingForestModel, root: str, until_caught_up: bool = True):
    rows = samples.filter(features_finite()).select("sample_id", *FEATURES).dropDuplicates(["sample_id"])
    scored = rows.select("sample_id", forest.prediction_expr().alias("prediction"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, f"{root}/predictions", batch_id)

    return sinks.run(scored, f"{root}/checkpoint", handle, "append", until_caught_up)


def predictions(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_batches(spark, f"{root}/predictions", PREDICTION_SCHEMA)
