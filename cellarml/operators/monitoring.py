"""Monitoring of deployed models from their prediction log.

Every log row is a (prediction, label) pair of one model version. Repeated
log_ids are copies and count once; rows without a label, or with a null or
NaN prediction, cannot be evaluated and are left out. Predictions become
classes by rounding half to even, which only changes the fractional output
of linear models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.functions import metrics
from cellarml.functions.columns import round_half_even

LATE_AFTER_HOURS = 48


def distinct_log(log: DataFrame, columns: list[str]) -> DataFrame:
    """One row per log_id; repeated log_ids are whole-row copies, so a hash ``distinct`` suffices."""
    keep = ["log_id"] + [c for c in columns if c != "log_id"]
    return log.select(*keep).distinct()


def evaluable_log(log: DataFrame, extra: list[str] | None = None) -> DataFrame:
    cols = ["model_version", "prediction", "label"] + list(extra or [])
    return metrics.usable_pairs(distinct_log(log, cols))


def log_confusion(log: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    rows = evaluable_log(log, [k for k in keys if k != "model_version"] + list(extra or []))
    return metrics.confusion_counts(rows, keys, round_prediction=True)


def scored_day(c: str = "scored_at") -> F.Column:
    """Calendar day of a stored timestamp, as stored (no zone shift)."""
    return F.to_date(F.col(c))


def round_log_predictions(log: DataFrame) -> DataFrame:
    d = distinct_log(log, ["model_version", "prediction"]).filter(F.col("prediction").isNotNull())
    return d.select("log_id", "model_version", "prediction", round_half_even("prediction").alias("predicted_class"))


def log_mse(log: DataFrame) -> DataFrame:
    return metrics.squared_error(evaluable_log(log), ["model_version"])


def class_table(log: DataFrame, keys: list[str] = ["model_version"]) -> DataFrame:
    return metrics.class_metrics(log_confusion(log, keys), keys)


def weighted_table(log: DataFrame, keys: list[str] = ["model_version"]) -> DataFrame:
    return metrics.weighted_metrics(class_table(log, keys), keys)


def daily_metrics(log: DataFrame) -> DataFrame:
    rows = evaluable_log(log, ["scored_at"]).withColumn("day", scored_day())
    conf = metrics.confusion_counts(rows, ["model_version", "day"], round_prediction=True)
    return metrics.accuracy_and_f1(conf, ["model_version", "day"]).select(
        "model_version", "day", "n", "accuracy", "weighted_f1"
    )


def metrics_by_winery(log: DataFrame, samples: DataFrame) -> DataFrame:
    """Accuracy and weighted F1 per producer and model version.

    The log is first reduced to counts per (sample, version, label, class)
    with a map-side partial aggregation, so a sample scored by a large share
    of the log collapses to a few rows before the join on sample_id; the
    sample side is one winery per sample. A producer holding many samples is
    then combined map-side again before the small confusion table moves.
    """
    rows = evaluable_log(log, ["sample_id"])
    per_sample = metrics.confusion_counts(rows, ["sample_id", "model_version"], round_prediction=True)
    wineries = samples.select("sample_id", "winery").distinct()
    joined = per_sample.join(wineries, "sample_id")
    conf = joined.groupBy("winery", "model_version", "label", "prediction").agg(F.sum("n").alias("n"))
    return metrics.accuracy_and_f1(conf, ["winery", "model_version"]).select(
        "winery", "model_version", "n", "accuracy", "weighted_f1"
    )


def prediction_label_pairs(log: DataFrame, samples: DataFrame) -> DataFrame:
    d = distinct_log(log, ["sample_id", "model_version", "prediction", "label"])
    quality = samples.select("sample_id", F.col("quality").alias("sample_quality")).distinct()
    return d.join(quality, "sample_id").select(
        "log_id", "sample_id", "model_version", "prediction", F.col("label").alias("logged_label"), "sample_quality"
    )


def delay_hours() -> F.Column:
    """logged_at - scored_at in hours; works on timestamps with or without zone."""
    micros = F.expr("timestampdiff(MICROSECOND, scored_at, logged_at)")
    return micros / F.lit(3600.0 * 1_000_000)


def late_log_report(log: DataFrame) -> DataFrame:
    d = distinct_log(log, ["model_version", "scored_at", "logged_at"])
    d = d.withColumn("delay_h", delay_hours()).withColumn("day", scored_day())
    return d.groupBy("model_version", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("delay_h") > LATE_AFTER_HOURS, 1).otherwise(0)).cast("bigint").alias("n_late"),
        F.max("delay_h").alias("max_delay_hours"),
    )
