"""Monitoring deployed models from the prediction log read as a stream.

A log_id counts once however often and however late it arrives, so the
stream keeps the seen log_ids in its state (use the RocksDB state store for
large logs). Running confusion counts are kept in complete mode: each trigger
rewrites the small result table. Daily metrics are sums that each micro-batch
writes to its own partition. Either way a restart from the checkpoint never
double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.functions import metrics
from cellarml.functions.columns import round_half_even
from cellarml.operators.monitoring import LATE_AFTER_HOURS, delay_hours, scored_day
from cellarml.streaming import sinks

CONFUSION_SCHEMA = "model_version string, label double, prediction double, n bigint"
DAILY_SCHEMA = "model_version string, day date, n bigint, n_correct bigint, sse double"
LATE_SCHEMA = "log_id bigint, model_version string, scored_at timestamp_ntz, logged_at timestamp_ntz, delay_hours double"


def distinct_stream(log: DataFrame, columns: list[str]) -> DataFrame:
    return log.select("log_id", *columns).dropDuplicates(["log_id"])


def start_confusion(log: DataFrame, root: str, until_caught_up: bool = True):
    """Running confusion counts per model version, label and predicted class."""
    rows = metrics.usable_pairs(distinct_stream(log, ["model_version", "prediction", "label"]))
    counts = rows.groupBy(
        "model_version", F.col("label").cast("double").alias("label"), round_half_even("prediction").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.overwrite_table(batch, f"{root}/confusion_counts")

    return sinks.run(counts, f"{root}/checkpoint", handle, "complete", until_caught_up)


def confusion(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_batches(spark, f"{root}/confusion_counts", CONFUSION_SCHEMA)


def start_window_metrics(log: DataFrame, root: str, until_caught_up: bool = True):
    """Daily n, correct predictions and squared error per version; late rows go to a side table.

    One query reads the log and keeps one set of seen log_ids. Each micro-batch
    writes its late rows (logged more than 48 hours after scoring) with their
    delay, and the daily sums of the others, which ``window_metrics`` adds up.
    """
    rows = distinct_stream(log, ["model_version", "prediction", "label", "scored_at", "logged_at"]).withColumn(
        "delay_hours", delay_hours()
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        is_late = F.col("delay_hours") > LATE_AFTER_HOURS
        correct = F.count_if(round_half_even("prediction") == F.col("label"))
        squares = F.sum(F.pow(F.col("label") - F.col("prediction"), 2))
        daily = metrics.usable_pairs(batch.filter(~is_late)).groupBy("model_version", scored_day().alias("day")).agg(
            F.count(F.lit(1)).alias("n"), correct.alias("n_correct"), squares.alias("sse")
        )
        try:
            late = batch.filter(is_late).select("log_id", "model_version", "scored_at", "logged_at", "delay_hours")
            sinks.write_batch(late, f"{root}/late_rows", batch_id)
            sinks.write_batch(daily, f"{root}/daily_sums", batch_id)
        finally:
            batch.unpersist()

    return sinks.run(rows, f"{root}/checkpoint", handle, "append", until_caught_up)


def window_metrics(spark: SparkSession, root: str) -> DataFrame:
    sums = sinks.read_batches(spark, f"{root}/daily_sums", DAILY_SCHEMA).groupBy("model_version", "day")
    return sums.agg(F.sum("n").alias("n"), F.sum("n_correct").alias("n_correct"), (F.sum("sse") / F.sum("n")).alias("mse"))


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_batches(spark, f"{root}/late_rows", LATE_SCHEMA)
