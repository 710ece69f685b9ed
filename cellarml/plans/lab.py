"""Jobs over the lab store of measured samples (``wine_samples``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarml import releases, workspace
from cellarml.operators import samples as ops
from cellarml.sources.tables import read_table


def _samples(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "wine_samples")


def dedup_samples(spark: SparkSession, base: str) -> DataFrame:
    """One row per sample_id with all columns; nothing else is dropped."""
    return ops.distinct_samples(_samples(spark, base))


def quarantine_invalid_samples(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Samples unfit for training or evaluation with their first failing check, written as a table."""
    bad = ops.quarantine_invalid(_samples(spark, base))
    return spark.read.parquet(releases.replace_table(bad, output or workspace.table_path(spark, "quarantined_samples", base)))


def labeled_features(spark: SparkSession, base: str) -> DataFrame:
    """Valid samples as an 11-value feature array and a double label."""
    return ops.labeled_examples(_samples(spark, base))


def sample_validation_report(spark: SparkSession, base: str) -> DataFrame:
    """Nulls, NaNs, negatives and finite range of every measured column."""
    return ops.column_profile(_samples(spark, base))


def label_balance(spark: SparkSession, base: str) -> DataFrame:
    return ops.label_balance(_samples(spark, base))


def distinct_labels(spark: SparkSession, base: str) -> DataFrame:
    return ops.distinct_labels(_samples(spark, base))


def majority_baseline(spark: SparkSession, base: str) -> DataFrame:
    return ops.majority_baseline(_samples(spark, base))


def feature_summary(spark: SparkSession, base: str) -> DataFrame:
    return ops.feature_summary(_samples(spark, base))


def feature_correlation(spark: SparkSession, base: str) -> DataFrame:
    return ops.feature_correlation(_samples(spark, base))


def feature_bins(spark: SparkSession, base: str) -> DataFrame:
    return ops.feature_bins(_samples(spark, base))


def gram_sums(spark: SparkSession, base: str) -> DataFrame:
    return ops.gram_sums(_samples(spark, base))


# Reference SQL (DuckDB) over the same tables, stating what the jobs above return.
_FEATURES_SQL = (
    "fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, "
    "total_sulfur_dioxide, density, ph, sulphates, alcohol"
)
_FINITE_SQL = " AND ".join(f"coalesce(isfinite({f.strip()}), false)" for f in _FEATURES_SQL.split(","))
_VALID_SQL = f"""
d AS (SELECT DISTINCT ON (sample_id) * FROM wine_samples),
v AS (SELECT * FROM d WHERE {_FINITE_SQL} AND quality BETWEEN 0 AND 9)"""

DEDUP_SAMPLES_SQL = "SELECT DISTINCT ON (sample_id) * FROM wine_samples"

QUARANTINE_INVALID_SAMPLES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (sample_id) * FROM wine_samples)
SELECT sample_id, reason FROM (
  SELECT sample_id, CASE
    WHEN {" OR ".join(f"{f.strip()} IS NULL" for f in _FEATURES_SQL.split(","))} THEN 'null_feature'
    WHEN NOT ({_FINITE_SQL}) THEN 'nonfinite_feature'
    WHEN quality IS NULL THEN 'null_quality'
    WHEN quality NOT BETWEEN 0 AND 9 THEN 'quality_range'
  END AS reason FROM d
) WHERE reason IS NOT NULL
"""

_PROFILE_COLUMNS = [f.strip() for f in _FEATURES_SQL.split(",")] + ["quality"]
SAMPLE_VALIDATION_REPORT_SQL = "WITH d AS (SELECT DISTINCT ON (sample_id) * FROM wine_samples)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n,
  CAST(count(*) - count({c}) AS BIGINT) AS n_null,
  CAST(sum(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN 1 ELSE 0 END) AS BIGINT) AS n_nan,
  CAST(sum(CASE WHEN isfinite(CAST({c} AS DOUBLE)) AND {c} < 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_negative,
  min(CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS min_value,
  max(CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS max_value
FROM d"""
    for c in _PROFILE_COLUMNS
)

LABEL_BALANCE_SQL = """
WITH d AS (SELECT DISTINCT ON (sample_id) * FROM wine_samples WHERE quality IS NOT NULL),
c AS (SELECT split, quality, count(*) AS n FROM d GROUP BY ALL)
SELECT split, quality, n, n / sum(n) OVER (PARTITION BY split) AS share FROM c
"""

DISTINCT_LABELS_SQL = "WITH " + _VALID_SQL + "\nSELECT DISTINCT split, CAST(quality AS DOUBLE) AS label FROM v"

MAJORITY_BASELINE_SQL = "WITH " + _VALID_SQL + """,
m AS (SELECT quality FROM v WHERE split = 'train' GROUP BY quality ORDER BY count(*) DESC, quality ASC LIMIT 1)
SELECT CAST((SELECT quality FROM m) AS DOUBLE) AS majority_label, count(*) AS n,
       avg(CASE WHEN quality = (SELECT quality FROM m) THEN 1e0 ELSE 0e0 END) AS accuracy
FROM v WHERE split = 'validation'
"""

FEATURE_SUMMARY_SQL = "WITH " + _VALID_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count(*) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max FROM v"
    for c in _PROFILE_COLUMNS[:-1]
)

FEATURE_CORRELATION_SQL = "WITH " + _VALID_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_pop(CAST({a} AS DOUBLE)) > 0 AND var_pop(CAST({b} AS DOUBLE)) > 0 "
    f"THEN corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END AS corr FROM v"
    for i, a in enumerate(_PROFILE_COLUMNS)
    for b in _PROFILE_COLUMNS[i + 1 :]
)

GRAM_SUMS_SQL = "WITH " + _VALID_SQL + ",\nt AS (SELECT * FROM v WHERE split = 'train')\n" + "\nUNION ALL\n".join(
    f"SELECT {i} AS i, {j} AS j, sum(CAST({a} AS DOUBLE) * CAST({b} AS DOUBLE)) / count(*) AS value, count(*) AS n FROM t"
    for i, a in enumerate(_PROFILE_COLUMNS)
    for j, b in enumerate(_PROFILE_COLUMNS)
    if i <= j
)

LABELED_FEATURES_SQL = "WITH " + _VALID_SQL + f"""
SELECT sample_id, split, [{_FEATURES_SQL}] AS features, CAST(quality AS DOUBLE) AS label FROM v
"""
