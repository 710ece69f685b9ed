"""Jobs over the prediction log of deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarml import releases, workspace
from cellarml.operators import monitoring as mon
from cellarml.sources.tables import read_table


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "prediction_log")


def round_to_class(spark: SparkSession, base: str) -> DataFrame:
    """Raw logged outputs turned into classes, half to even, no clamping."""
    return mon.round_log_predictions(_log(spark, base))


def prediction_label_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Each logged prediction beside the current graded quality of its sample."""
    return mon.prediction_label_pairs(_log(spark, base), read_table(spark, base, "wine_samples"))


def mean_squared_error(spark: SparkSession, base: str) -> DataFrame:
    """MSE of raw predictions against logged labels, per model version."""
    return mon.log_mse(_log(spark, base)).select("model_version", "n", "mse")


def confusion_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per model version, true label and predicted class."""
    return mon.log_confusion(_log(spark, base), ["model_version"])


def class_precision(spark: SparkSession, base: str) -> DataFrame:
    return mon.class_table(_log(spark, base)).select("model_version", "label", "precision")


def class_recall(spark: SparkSession, base: str) -> DataFrame:
    return mon.class_table(_log(spark, base)).select("model_version", "label", "recall")


def class_f1(spark: SparkSession, base: str) -> DataFrame:
    return mon.class_table(_log(spark, base)).select("model_version", "label", "f_measure")


def class_fpr(spark: SparkSession, base: str) -> DataFrame:
    return mon.class_table(_log(spark, base)).select("model_version", "label", "fpr")


def weighted_recall(spark: SparkSession, base: str) -> DataFrame:
    return mon.weighted_table(_log(spark, base)).select("model_version", "weighted_recall")


def weighted_precision(spark: SparkSession, base: str) -> DataFrame:
    return mon.weighted_table(_log(spark, base)).select("model_version", "weighted_precision")


def weighted_f1(spark: SparkSession, base: str) -> DataFrame:
    return mon.weighted_table(_log(spark, base)).select("model_version", "weighted_f1")


def weighted_f05(spark: SparkSession, base: str) -> DataFrame:
    return mon.weighted_table(_log(spark, base)).select("model_version", "weighted_f05")


def weighted_fpr(spark: SparkSession, base: str) -> DataFrame:
    return mon.weighted_table(_log(spark, base)).select("model_version", "weighted_fpr")


def weighted_metrics(spark: SparkSession, base: str) -> DataFrame:
    """All five weighted summaries of each model version in one row."""
    return mon.weighted_table(_log(spark, base)).select(
        "model_version", "weighted_recall", "weighted_precision", "weighted_f1", "weighted_f05", "weighted_fpr"
    )


def class_report(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Per-class report per model version, written as a table in version and label order."""
    report = (
        mon.class_table(_log(spark, base))
        .select("model_version", "label", "support", "precision", "recall", "f_measure")
        .orderBy("model_version", "label")
    )
    # The report has one row per version and class; one ordered file keeps it readable.
    path = releases.replace_table(report.coalesce(1), output or workspace.table_path(spark, "class_report", base))
    return spark.read.parquet(path).orderBy("model_version", "label")


def daily_model_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Daily volume, accuracy and weighted F1 per model version."""
    return mon.daily_metrics(_log(spark, base))


def class_metrics_by_winery(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and weighted F1 per producer and model version."""
    return mon.metrics_by_winery(_log(spark, base), read_table(spark, base, "wine_samples"))


def late_log_report(spark: SparkSession, base: str) -> DataFrame:
    """How late log rows arrive, per model version and day of scoring."""
    return mon.late_log_report(_log(spark, base))


# Reference SQL (DuckDB) over the same tables, stating what the jobs above
# return. Log rows: one per log_id, with a label and a non-NaN prediction;
# classes by half-to-even rounding.
_LOG_ROWS_SQL = """
log AS (
  SELECT DISTINCT ON (log_id) log_id, sample_id, model_version, prediction, label, scored_at, logged_at
  FROM prediction_log
),
ev AS (
  SELECT log_id, sample_id, model_version, label, prediction AS raw, round_even(prediction, 0) + 0e0 AS prediction,
         CAST(scored_at AS DATE) AS day
  FROM log
  WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction)
)"""


def _class_sql(keys: str, source: str = "ev") -> str:
    """Per-class counts and metrics grouped by ``keys`` (comma-separated) plus label."""
    on = " AND ".join(f"s.{k.strip()} = p.{k.strip()}" for k in keys.split(",")) + " AND s.label = p.label"
    return f"""
conf AS (SELECT {keys}, label, prediction, count(*) AS n FROM {source} GROUP BY ALL),
sup AS (SELECT {keys}, label, sum(n) AS support, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp
        FROM conf GROUP BY ALL),
prd AS (SELECT {keys}, prediction AS label, sum(n) AS predicted FROM conf GROUP BY ALL),
cls AS (
  SELECT s.*, coalesce(p.predicted, 0) AS predicted,
         sum(s.support) OVER (PARTITION BY {', '.join('s.' + k.strip() for k in keys.split(','))}) AS total
  FROM sup s LEFT JOIN prd p ON {on}
),
met AS (
  SELECT *,
    CASE WHEN predicted > 0 THEN tp / predicted ELSE 0e0 END AS precision,
    tp / support AS recall,
    CASE WHEN total > support THEN (predicted - tp) / (total - support) END AS fpr
  FROM cls
),
fm AS (
  SELECT *,
    CASE WHEN precision + recall > 0 THEN 2e0 * precision * recall / (precision + recall) ELSE 0e0 END AS f_measure,
    CASE WHEN precision + recall > 0 THEN 1.25e0 * precision * recall / (0.25e0 * precision + recall) ELSE 0e0 END AS f05
  FROM met
),
w AS (
  SELECT {keys}, CAST(sum(support) AS BIGINT) AS n,
    sum(recall * support) / sum(support) AS weighted_recall,
    sum(precision * support) / sum(support) AS weighted_precision,
    sum(f_measure * support) / sum(support) AS weighted_f1,
    sum(f05 * support) / sum(support) AS weighted_f05,
    sum(fpr * support) / sum(support) AS weighted_fpr
  FROM fm GROUP BY ALL
)"""


_VERSION_SQL = "WITH " + _LOG_ROWS_SQL + "," + _class_sql("model_version")

ROUND_TO_CLASS_SQL = """
SELECT log_id, model_version, prediction,
       CASE WHEN isnan(prediction) THEN prediction ELSE round_even(prediction, 0) + 0e0 END AS predicted_class
FROM (SELECT DISTINCT ON (log_id) log_id, model_version, prediction FROM prediction_log)
WHERE prediction IS NOT NULL
"""

PREDICTION_LABEL_PAIRS_SQL = """
SELECT l.log_id, l.sample_id, l.model_version, l.prediction, l.label AS logged_label, s.quality AS sample_quality
FROM (SELECT DISTINCT ON (log_id) * FROM prediction_log) l
JOIN (SELECT DISTINCT ON (sample_id) sample_id, quality FROM wine_samples) s USING (sample_id)
"""

MEAN_SQUARED_ERROR_SQL = "WITH " + _LOG_ROWS_SQL + """
SELECT model_version, count(*) AS n, avg((label - raw) * (label - raw)) AS mse FROM ev GROUP BY ALL
"""

CONFUSION_COUNTS_SQL = "WITH " + _LOG_ROWS_SQL + """
SELECT model_version, label, prediction, count(*) AS n FROM ev GROUP BY ALL
"""

CLASS_PRECISION_SQL = _VERSION_SQL + "\nSELECT model_version, label, precision FROM fm"
CLASS_RECALL_SQL = _VERSION_SQL + "\nSELECT model_version, label, recall FROM fm"
CLASS_F1_SQL = _VERSION_SQL + "\nSELECT model_version, label, f_measure FROM fm"
CLASS_FPR_SQL = _VERSION_SQL + "\nSELECT model_version, label, fpr FROM fm"
WEIGHTED_RECALL_SQL = _VERSION_SQL + "\nSELECT model_version, weighted_recall FROM w"
WEIGHTED_PRECISION_SQL = _VERSION_SQL + "\nSELECT model_version, weighted_precision FROM w"
WEIGHTED_F1_SQL = _VERSION_SQL + "\nSELECT model_version, weighted_f1 FROM w"
WEIGHTED_F05_SQL = _VERSION_SQL + "\nSELECT model_version, weighted_f05 FROM w"
WEIGHTED_FPR_SQL = _VERSION_SQL + "\nSELECT model_version, weighted_fpr FROM w"
WEIGHTED_METRICS_SQL = _VERSION_SQL + """
SELECT model_version, weighted_recall, weighted_precision, weighted_f1, weighted_f05, weighted_fpr FROM w
"""
CLASS_REPORT_SQL = _VERSION_SQL + """
SELECT model_version, label, CAST(support AS BIGINT) AS support, precision, recall, f_measure FROM fm
ORDER BY model_version, label
"""

DAILY_MODEL_METRICS_SQL = "WITH " + _LOG_ROWS_SQL + "," + _class_sql("model_version, day") + """
SELECT model_version, day, n, weighted_recall AS accuracy, weighted_f1 FROM w
"""

CLASS_METRICS_BY_WINERY_SQL = "WITH " + _LOG_ROWS_SQL + """,
ew AS (
  SELECT s.winery, e.model_version, e.label, e.prediction
  FROM ev e JOIN (SELECT DISTINCT ON (sample_id) sample_id, winery FROM wine_samples) s USING (sample_id)
),""" + _class_sql("winery, model_version", "ew") + """
SELECT winery, model_version, n, weighted_recall AS accuracy, weighted_f1 FROM w
"""

LATE_LOG_REPORT_SQL = """
WITH log AS (SELECT DISTINCT ON (log_id) model_version, scored_at, logged_at FROM prediction_log),
d AS (SELECT model_version, CAST(scored_at AS DATE) AS day,
             date_diff('microsecond', scored_at, logged_at) / 3600e6 AS delay_h FROM log)
SELECT model_version, day, count(*) AS n, CAST(sum(CASE WHEN delay_h > 48 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       max(delay_h) AS max_delay_hours
FROM d GROUP BY ALL
"""

STREAM_WINDOW_METRICS_SQL = """
WITH log AS (SELECT DISTINCT ON (log_id) * FROM prediction_log),
ev AS (
  SELECT model_version, CAST(scored_at AS DATE) AS day, label, prediction
  FROM log
  WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction)
    AND NOT (date_diff('microsecond', scored_at, logged_at) > 48 * 3600e6)
)
SELECT model_version, day, count(*) AS n,
       CAST(sum(CASE WHEN round_even(prediction, 0) = label THEN 1 ELSE 0 END) AS BIGINT) AS n_correct,
       avg((label - prediction) * (label - prediction)) AS mse
FROM ev GROUP BY ALL
"""
