"""Lab-sample hygiene and profiling.

The store may hold the same sample more than once. Rows that share a
sample_id are whole-row copies, so one row per sample is a ``distinct`` over
the columns a job needs: a hash aggregate that drops copies map-side before
the shuffle and never sorts (``dropDuplicates`` on a key would keep the
other columns with ``first``, which Spark can only do by sorting when they
include strings). Columns are pruned first so the shuffle carries only
what the job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarml.functions.columns import INF, features_finite, feature_array, is_finite, quality_in_range
from cellarml.schema import FEATURES, LABEL


def distinct_samples(samples: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per sample_id (copies are whole-row equal), with the given columns."""
    if columns is not None:
        keep = ["sample_id"] + [c for c in columns if c != "sample_id"]
        samples = samples.select(*keep)
    return samples.distinct()


def scorable_samples(samples: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct samples whose 11 features are all non-null and finite."""
    cols = FEATURES + list(extra or [])
    return distinct_samples(samples.filter(features_finite()), cols)


def valid_samples(samples: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct samples fit for training and evaluation: finite features, quality 0..9."""
    cols = FEATURES + [LABEL] + [c for c in (extra or []) if c != LABEL]
    return distinct_samples(samples.filter(features_finite() & quality_in_range()), cols)


def invalid_reason() -> F.Column:
    """First reason a sample is unusable, or null when it is valid."""
    any_null = F.lit(False)
    any_nonfinite = F.lit(False)
    for f in FEATURES:
        any_null = any_null | F.col(f).isNull()
        any_nonfinite = any_nonfinite | ~(F.abs(F.col(f)) < F.lit(INF))
    q = F.col(LABEL)
    return (
        F.when(any_null, "null_feature")
        .when(any_nonfinite, "nonfinite_feature")
        .when(q.isNull(), "null_quality")
        .when(~q.between(0, 9), "quality_range")
    )


def quarantine_invalid(samples: DataFrame) -> DataFrame:
    """Invalid distinct samples with the first reason each fails."""
    reasons = samples.select("sample_id", invalid_reason().alias("reason")).filter(F.col("reason").isNotNull())
    return reasons.distinct()


def labeled_examples(samples: DataFrame) -> DataFrame:
    """Valid samples as (sample_id, split, features array, label double)."""
    v = valid_samples(samples, ["split"])
    return v.select("sample_id", "split", feature_array().alias("features"), F.col(LABEL).cast("double").alias("label"))


def column_profile(samples: DataFrame) -> DataFrame:
    """Nulls, NaNs, negatives and finite range of each feature and quality.

    One aggregation computes all statistics of all columns; the result is
    turned into one row per column with ``stack``.
    """
    d = distinct_samples(samples, FEATURES + [LABEL])
    columns = FEATURES + [LABEL]
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in columns:
        x = F.col(c).cast("double")
        finite = is_finite(x)
        aggs += [
            F.sum(F.when(x.isNull(), 1).otherwise(0)).alias(f"{c}__null"),
            F.sum(F.when(F.isnan(x), 1).otherwise(0)).alias(f"{c}__nan"),
            F.sum(F.when(finite & (x < 0), 1).otherwise(0)).alias(f"{c}__neg"),
            F.min(F.when(finite, x)).alias(f"{c}__min"),
            F.max(F.when(finite, x)).alias(f"{c}__max"),
        ]
    wide = d.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col("n").alias("n"),
                    F.coalesce(F.col(f"{c}__null"), F.lit(0)).cast("bigint").alias("n_null"),
                    F.coalesce(F.col(f"{c}__nan"), F.lit(0)).cast("bigint").alias("n_nan"),
                    F.coalesce(F.col(f"{c}__neg"), F.lit(0)).cast("bigint").alias("n_negative"),
                    F.col(f"{c}__min").alias("min_value"),
                    F.col(f"{c}__max").alias("max_value"),
                )
                for c in columns
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def label_balance(samples: DataFrame) -> DataFrame:
    """Graded samples per split and stored quality, with their share of the split."""
    d = distinct_samples(samples.filter(F.col(LABEL).isNotNull()), ["split", LABEL])
    counts = d.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("split"))
    return counts.select("split", F.col(LABEL).alias("quality"), "n", share.alias("share"))


def distinct_labels(samples: DataFrame) -> DataFrame:
    v = valid_samples(samples, ["split"])
    return v.select("split", F.col(LABEL).cast("double").alias("label")).distinct()


def majority_baseline(samples: DataFrame) -> DataFrame:
    """Accuracy on validation of always predicting the most frequent training grade.

    Samples are first reduced to counts per split and grade (at most a few
    dozen rows); the majority and the accuracy are read off that table.
    """
    v = valid_samples(samples, ["split"])
    counts = v.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("c"))
    # Largest count first, lowest grade among equals.
    best = F.max(F.when(F.col("split") == "train", F.struct(F.col("c"), -F.col(LABEL)))).over(Window.partitionBy())
    marked = counts.withColumn("majority_label", (-best.getField("col2")).cast("double"))
    is_val = F.col("split") == "validation"
    n = F.sum(F.when(is_val, F.col("c")).otherwise(0))
    hit = F.sum(F.when(is_val & (F.col(LABEL) == F.col("majority_label")), F.col("c")).otherwise(0))
    return marked.groupBy().agg(
        F.max("majority_label").alias("majority_label"),
        n.cast("bigint").alias("n"),
        F.try_divide(hit, n).cast("double").alias("accuracy"),
    )


def feature_summary(samples: DataFrame) -> DataFrame:
    v = valid_samples(samples)
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in FEATURES:
        aggs += [
            F.avg(f).alias(f"{f}__mean"),
            F.stddev_samp(f).alias(f"{f}__sd"),
            F.min(f).alias(f"{f}__min"),
            F.max(f).alias(f"{f}__max"),
        ]
    wide = v.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("feature"),
                    F.col("n").alias("n"),
                    F.col(f"{f}__mean").alias("mean"),
                    F.when(F.col("n") >= 2, F.col(f"{f}__sd")).alias("stddev"),
                    F.col(f"{f}__min").alias("min"),
                    F.col(f"{f}__max").alias("max"),
                )
                for f in FEATURES
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def feature_correlation(samples: DataFrame) -> DataFrame:
    """Pearson correlation of every pair among the features and quality.

    Computed from one exact cross-product pass (see ``training.exact_sums``):
    no cancellation, and a zero-variance column gives null.
    """
    from cellarml.operators.training import pearson_table

    cols = FEATURES + [LABEL]
    rows = pearson_table(valid_samples(samples), cols)
    return samples.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


def feature_bins(samples: DataFrame, num_bins: int = 32, accuracy: int = 10000) -> DataFrame:
    """num_bins - 1 approximate quantile thresholds per feature on the training split.

    ``percentile_approx`` with the given accuracy has a rank error of about
    1 / accuracy; it merges per-partition sketches, so no column is sorted.
    """
    v = valid_samples(samples, ["split"]).filter(F.col("split") == "train")
    probs = [k / num_bins for k in range(1, num_bins)]
    wide = v.agg(*[F.percentile_approx(f, probs, accuracy).alias(f) for f in FEATURES])
    rows = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("t")) for f in FEATURES]))
    return (
        wide.select(rows.alias("r"))
        .select("r.feature", F.posexplode("r.t").alias("pos", "threshold"))
        .select("feature", (F.col("pos") + 1).cast("int").alias("k"), "threshold")
    )


def lower_medians(samples: DataFrame, columns: list[str]) -> dict[str, float]:
    """Of each column, the smallest value that at least half of the rows do not exceed; nothing without rows.

    Exact: equal values are counted first, and the distinct ones are sorted, which may spill.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])).alias("v")
    counts = samples.select(values).groupBy("v.column", "v.value").count()
    every = Window.partitionBy("column")
    ranked = counts.select("column", "value", F.sum("count").over(every.orderBy("value")).alias("upto"), F.sum("count").over(every).alias("n"))
    return dict(ranked.where("2 * upto >= n").groupBy("column").agg(F.min("value")).collect())


def gram_sums(samples: DataFrame) -> DataFrame:
    """(sum of x_i * x_j) / n for i <= j over features 0..10 and quality (index 11)."""
    from cellarml.operators.training import gram_table

    v = valid_samples(samples, ["split"]).filter(F.col("split") == "train")
    return gram_table(v)


def to_labeled(df: DataFrame, feature_cols: list[str] | None = None, label_col: str | None = None) -> DataFrame:
    """Bind a table by position: the first 11 columns are the features, the last is the label.

    Output: ``features`` (array of 11 doubles in model order) and ``label``
    (double). Columns in between (a 13th colour column) are ignored. A
    table with 11 or fewer columns is refused, because its label would also
    be a feature; so is a label named among the features. Names with
    blanks, dots or quotes work, since columns are taken by position.
    """
    cols = df.columns
    features = list(feature_cols) if feature_cols is not None else cols[: len(FEATURES)]
    label = label_col if label_col is not None else cols[-1]
    if feature_cols is None and len(cols) <= len(FEATURES):
        raise ValueError(f"table has {len(cols)} columns; at least {len(FEATURES) + 1} are needed so the label is not a feature")
    if len(features) != len(FEATURES):
        raise ValueError(f"expected {len(FEATURES)} feature columns, got {len(features)}")
    if label in features:
        raise ValueError(f"label column {label!r} is also a feature")
    feats = [F.col(f"`{c.replace('`', '``')}`").cast("double") for c in features]
    lab = F.col(f"`{label.replace('`', '``')}`").cast("double")
    return df.select(F.array(*feats).alias("features"), lab.alias("label"))
