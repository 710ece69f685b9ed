"""Classification and regression metrics as DataFrames.

Every function takes a table of scored rows (or their confusion counts) and
a list of grouping keys, so the same code reports per model version, per
day, per producer, per model and file, or per scoring request. Rows are
reduced once to confusion counts with a partial (map-side) aggregation; all
class metrics are then computed on that small table, so nothing but counts
is shuffled.

Definitions, for one group with N rows and a class c:
  support(c) = rows labeled c; tp(c) = rows labeled and predicted c;
  predicted(c) = rows predicted c; fp(c) = predicted(c) - tp(c);
  precision = tp / predicted (0 when c is never predicted);
  recall = tp / support;
  F(beta) = (1 + beta^2) p r / (beta^2 p + r) (0 when p + r = 0);
  fpr = fp / (N - support) (null when every row is labeled c);
  weighted metric = sum over true labels of metric * support, over N.
Only true labels get a class row; a class that is only predicted still
lowers the recall of the true class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarml.functions.columns import round_half_even


def usable_pairs(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows that can be evaluated: a label and a non-null, non-NaN prediction."""
    p = F.col(prediction)
    return df.filter(F.col(label).isNotNull() & p.isNotNull() & ~F.isnan(p))


def confusion_counts(
    scored: DataFrame,
    keys: list[str],
    label: str = "label",
    prediction: str = "prediction",
    round_prediction: bool = False,
) -> DataFrame:
    """Rows per (keys, label, predicted class) as ``n``.

    With ``round_prediction`` the raw output is turned into a class by
    rounding half to even first.
    """
    pred = round_half_even(prediction) if round_prediction else F.col(prediction).cast("double")
    return scored.groupBy(
        *keys, F.col(label).cast("double").alias("label"), pred.alias("prediction")
    ).agg(F.count(F.lit(1)).alias("n"))


def _f_beta(p: Column, r: Column, beta: float) -> Column:
    b2 = beta * beta
    return F.when(p + r > 0, (1.0 + b2) * p * r / (b2 * p + r)).otherwise(F.lit(0.0))


def class_metrics(confusion: DataFrame, keys: list[str]) -> DataFrame:
    """Per-class metrics from confusion counts (keys, label, prediction, n).

    Each confusion row adds its count to its true class (support, tp) and to
    its predicted class (predicted); one aggregation then yields all three
    counts per class without a join.
    """
    contributions = F.array(
        F.struct(
            F.col("label").alias("cls"),
            F.col("n").alias("support"),
            F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0)).alias("tp"),
            F.lit(0).cast("bigint").alias("predicted"),
        ),
        F.struct(
            F.col("prediction").alias("cls"),
            F.lit(0).cast("bigint").alias("support"),
            F.lit(0).cast("bigint").alias("tp"),
            F.col("n").alias("predicted"),
        ),
    )
    per_class = (
        confusion.select(*keys, F.explode(contributions).alias("c"))
        .groupBy(*keys, F.col("c.cls").alias("label"))
        .agg(
            F.sum("c.support").alias("support"),
            F.sum("c.tp").alias("tp"),
            F.sum("c.predicted").alias("predicted"),
        )
        .filter(F.col("support") > 0)
    )
    total = F.sum("support").over(Window.partitionBy(*keys)) if keys else F.sum("support").over(Window.partitionBy())
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    r = F.col("tp") / F.col("support")
    fp = F.col("predicted") - F.col("tp")
    return (
        per_class.withColumn("total", total)
        .withColumn("precision", p)
        .withColumn("recall", r)
        .withColumn("f_measure", _f_beta(F.col("precision"), F.col("recall"), 1.0))
        .withColumn("f05", _f_beta(F.col("precision"), F.col("recall"), 0.5))
        .withColumn(
            "fpr",
            F.when(F.col("total") > F.col("support"), fp / (F.col("total") - F.col("support"))),
        )
    )


def weighted_metrics(classes: DataFrame, keys: list[str]) -> DataFrame:
    """Support-weighted summaries per group from ``class_metrics`` rows.

    weighted_fpr is null when the group has a single true label, because
    that class has no negative rows.
    """
    n = F.sum("support")

    def weighted(c: str) -> Column:
        return F.sum(F.col(c) * F.col("support")) / n

    return classes.groupBy(*keys).agg(
        n.alias("n"),
        weighted("recall").alias("weighted_recall"),
        weighted("precision").alias("weighted_precision"),
        weighted("f_measure").alias("weighted_f1"),
        weighted("f05").alias("weighted_f05"),
        weighted("fpr").alias("weighted_fpr"),
    )


def with_weighted(classes: DataFrame, keys: list[str]) -> DataFrame:
    """Class rows with their group's weighted F1 and precision repeated on each row.

    A window over the (small) class table, so the scored rows behind it are
    computed once rather than once per side of a self-join.
    """
    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    n = F.sum("support").over(group)
    return classes.withColumn("weighted_f1", F.sum(F.col("f_measure") * F.col("support")).over(group) / n).withColumn(
        "weighted_precision", F.sum(F.col("precision") * F.col("support")).over(group) / n
    )


def accuracy_and_f1(confusion: DataFrame, keys: list[str]) -> DataFrame:
    """n, accuracy and weighted F1 per group, from confusion counts."""
    summary = weighted_metrics(class_metrics(confusion, keys), keys)
    return summary.select(
        *keys,
        "n",
        F.col("weighted_recall").alias("accuracy"),
        "weighted_f1",
        "weighted_precision",
    )


def squared_error(scored: DataFrame, keys: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n and mean squared error per group; rows without a label or prediction are skipped."""
    ok = F.col(label).isNotNull() & F.col(prediction).isNotNull() & ~F.isnan(prediction)
    err = F.pow(F.col(label).cast("double") - F.col(prediction), 2)
    return scored.filter(ok).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mse"))
