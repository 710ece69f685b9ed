"""Serving scoring requests as they arrive.

The catalog models are loaded once when the stream starts and the export
files are parsed once into a table; each micro-batch of new requests is
validated and answered with the batch request logic. A request_id is
answered once: seen ids are kept in the stream's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarml.streaming import sinks

ANSWER_SCHEMA = (
    "request_id bigint, status string, family string, label double, support bigint, f_measure double, weighted_f1 double"
)


def start(requests: DataFrame, answer, root: str, until_caught_up: bool = True):
    """``answer(batch_of_requests) -> DataFrame`` gives the rows for a micro-batch."""
    distinct = requests.dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(answer(batch), f"{root}/answers", batch_id)

    return sinks.run(distinct, f"{root}/checkpoint", handle, "append", until_caught_up)


def answers(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_batches(spark, f"{root}/answers", ANSWER_SCHEMA)
