"""Model training.

* Linear models (gradient descent and exact least squares, no intercept)
  depend on the rows only through G = X'X / n and b = X'y / n. One
  aggregation with partial sums per partition computes them; the 11 x 11
  solve or the up-to-1000-step descent, in as many digits as it needs, then
  runs on the driver on those sums alone, so the work on the data is a single scan however many steps
  the descent takes.
* Multinomial Naive Bayes is one grouped aggregation (count and feature
  sums per class) plus closed-form logs.
* Logistic regression and the random forest use ``pyspark.ml`` trainers;
  the forest's trees are read back as a node table and scored by hard vote.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import MAX_EMAX, MIN_EMIN, Decimal, localcontext
from fractions import Fraction
from operator import mul

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarml.operators.models import ClassScoreModel, TermsLinearModel, VotingForestModel
from cellarml.functions.shipping import ship_by_value
from cellarml.schema import FEATURES, LABEL, LOGISTIC, NAIVE_BAYES, NUM_CLASSES

ship_by_value(__name__)

GRAM_COLUMNS = FEATURES + [LABEL]


def _pairs(k: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(k) for j in range(i, k)]


# Exact cross-product sums. Measurements are recorded with at most a few decimals, so
# each value is taken as an integer count of millionths (checked per row: the value
# must equal that count / 1e6 exactly and stay below 2000). Within each Arrow batch the
# integers are split into 16-bit halves, H and L, and the cross products come from four
# small matrix products (H'H, H'L, L'H, L'L) whose entries stay below 2^53, so they are
# exact in float64; the batch totals are exact integers, and Spark adds them up as
# DECIMAL(38, 0). Integer sums do not depend on the order rows are added in, so the
# sums -- and every fit derived from them -- are the same on every run and layout.
# Rows with a value not of that form are summed as exact fractions of their decimal
# form, in a second pass over those rows only; any finite value can be summed that way.
SCALE = 10**6
MAX_ABS = 2000.0
HALF = 16
MAX_BATCH_ROWS = 1 << 20
GROUPS = 64


def _whole_millionths(x: np.ndarray) -> np.ndarray:
    """Rows whose values are all whole millionths below MAX_ABS."""
    with np.errstate(invalid="ignore", over="ignore"):
        return np.all((np.abs(x) < MAX_ABS) & (np.rint(x * SCALE) / SCALE == x), axis=1)


def _batch_sums(batches):
    for pdf in batches:
        x = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
        pairs = _pairs(x.shape[1])
        for start in range(0, len(x), MAX_BATCH_ROWS):
            chunk = x[start : start + MAX_BATCH_ROWS]
            fits = _whole_millionths(chunk)
            ints = np.rint(chunk[fits] * SCALE).astype(np.int64)
            hi = (ints >> HALF).astype(np.float64)
            lo = (ints & ((1 << HALF) - 1)).astype(np.float64)
            hh, hl, ll = hi.T @ hi, hi.T @ lo, lo.T @ lo
            row = {"n": [len(chunk)], "n_unfit": [int((~fits).sum())]}
            for i, j in pairs:
                total = (int(hh[i, j]) << (2 * HALF)) + ((int(hl[i, j]) + int(hl[j, i])) << HALF) + int(ll[i, j])
                row[f"s_{i}_{j}"] = [str(total)]
            yield pd.DataFrame(row)


def _integer_sums(rows: DataFrame, columns: list[str]) -> DataFrame:
    names = [f"s_{i}_{j}" for i, j in _pairs(len(columns))]
    schema = "n long, n_unfit long, " + ", ".join(f"{c} string" for c in names)
    values = rows.select(*[F.col(c).cast("double").alias(f"__c{k}") for k, c in enumerate(columns)])
    partial = values.mapInPandas(_batch_sums, schema)
    return partial.agg(
        F.sum("n").alias("n"),
        F.sum("n_unfit").alias("n_unfit"),
        *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in names],
    )


def exact_sums(rows: DataFrame, columns: list[str] | None = None) -> tuple[int, dict[tuple[int, int], Fraction]]:
    """n and the exact sums of x_i * x_j (i <= j) over ``columns`` (default: features and label).

    Rows whose values are whole millionths go through the integer pass; the
    rest (typically a handful of dirty values) are summed as exact fractions in
    a second pass over those rows only, and the two exact totals are added.
    """
    columns = list(columns or GRAM_COLUMNS)
    pairs = _pairs(len(columns))
    r = _integer_sums(rows, columns).first()
    n = int(r["n"] or 0)
    unit = SCALE * SCALE
    sums = {(i, j): Fraction(int(r[f"s_{i}_{j}"] or 0), unit) for i, j in pairs}
    if r["n_unfit"]:
        for r in _fraction_sums(rows, columns).collect():  # at most GROUPS rows
            for pair, total in zip(pairs, r["totals"]):
                sums[pair] += Fraction(total)
    return n, sums


def _fraction_sums(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Exact sums of the rows that the integer pass leaves out, as fractions in text, in at most GROUPS parts."""

    def of_task(batches):
        pairs = _pairs(len(columns))
        totals = [Fraction(0)] * len(pairs)
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
            for row in x[~_whole_millionths(x) & np.isfinite(x).all(axis=1)].tolist():
                exact = [Fraction(repr(v)) for v in row]
                totals = [t + exact[i] * exact[j] for t, (i, j) in zip(totals, pairs)]
        yield pd.DataFrame({"totals": [[str(t) for t in totals]]})

    def of_group(pdf):
        return pd.DataFrame({"totals": [[str(sum(map(Fraction, part), Fraction(0))) for part in zip(*pdf["totals"])]]})

    values = rows.select(*[F.col(c).cast("double").alias(f"__c{k}") for k, c in enumerate(columns)])
    parts = values.mapInPandas(of_task, "totals array<string>")
    return parts.groupBy(F.spark_partition_id() % GROUPS).applyInPandas(of_group, "totals array<string>")


def pearson_table(rows: DataFrame, columns: list[str]) -> list[tuple[str, str, float | None]]:
    """Pearson correlation of every pair of ``columns`` (in order), from exact sums.

    corr = (n Sab - Sa Sb) / sqrt((n Saa - Sa^2)(n Sbb - Sb^2)); numerator and
    variances are exact rationals, so there is no cancellation; None when a
    column has zero variance.
    """
    ones = "__one"
    n, s = exact_sums(rows.withColumn(ones, F.lit(1.0)), list(columns) + [ones])
    k = len(columns)
    out = []
    for a in range(k):
        for b in range(a + 1, k):
            num = n * s[(a, b)] - s[(a, k)] * s[(b, k)]
            va = n * s[(a, a)] - s[(a, k)] ** 2
            vb = n * s[(b, b)] - s[(b, k)] ** 2
            corr = None if n == 0 or va <= 0 or vb <= 0 else float(num) / math.sqrt(float(va) * float(vb))
            out.append((columns[a], columns[b], corr))
    return out


def gram_table(rows: DataFrame) -> DataFrame:
    """One row per pair i <= j: value = sum(x_i * x_j) / n (exact, rounded once), n repeated."""
    n, sums = exact_sums(rows)
    data = [(i, j, float(v / n) if n else None, n) for (i, j), v in sorted(sums.items())]
    return rows.sparkSession.createDataFrame(data, "i int, j int, value double, n bigint")


class Gram:
    """Normalised cross products of one training set, held on the driver (12 x 12).

    ``exact`` has them as fractions, ``G``, ``b`` and ``yy`` rounded to doubles.
    """

    def __init__(self, n: int, exact: list[list[Fraction]]):
        self.n, self.exact = n, exact
        matrix = np.array([[float(v) for v in row] for row in exact])
        k = len(FEATURES)
        self.G = matrix[:k, :k]
        self.b = matrix[:k, k]
        self.yy = matrix[k, k]

    @classmethod
    def of(cls, rows: DataFrame) -> "Gram":
        n, sums = exact_sums(rows)
        if n == 0:
            raise ValueError("no training rows")
        k = len(GRAM_COLUMNS)
        return cls(n, [[sums[min(i, j), max(i, j)] / n for j in range(k)] for i in range(k)])

    def mse(self, w: Sequence[float]) -> float:
        """Mean of (y - w.x)^2, from the sums alone and without rounding on the way."""
        v = [*map(Fraction, map(float, w)), Fraction(-1)]
        return float(sum(a * b * x for a, row in zip(v, self.exact) for b, x in zip(v, row)))


def gradient_descent(gram: Gram, iterations: int = 1000, step: float = 0.001, tol: float = 0.001) -> tuple[np.ndarray, int]:
    """Full-batch least-squares descent without intercept, from zero weights.

    w_t = w_{t-1} - (step / sqrt(t)) (G w_{t-1} - b); stops at the first
    t >= 2 with ||w_t - w_{t-1}|| < tol * max(||w_t||, 1).

    On unscaled features the weights first grow by tens of orders of magnitude
    and then shrink again, which leaves nothing of a double's digits. So the
    steps are taken in decimals, of twice as many digits each time until both
    runs take the same steps to the same weights.
    """
    digits, found = DIGITS, None
    while (now := _descent(gram, iterations, step, tol, digits)) != found:
        found, digits = now, 2 * digits
    weights, t = found
    if not all(map(math.isfinite, weights)):
        raise ArithmeticError(f"gradient descent left the range of a double by step {t}; lower the step size")
    return np.array(weights), t


#: Digits of the first run of a descent.
DIGITS = 60


def _descent(gram: Gram, iterations: int, step: float, tol: float, digits: int) -> tuple[list[float], int]:
    with localcontext(prec=digits, Emax=MAX_EMAX, Emin=MIN_EMIN):
        *rows, last = [[Decimal(v.numerator) / v.denominator for v in row] for row in gram.exact]
        rate, least = Decimal(repr(step)), Decimal(repr(tol)) ** 2
        w, t = [Decimal(0)] * len(rows), 0
        for t in range(1, iterations + 1):
            pace = rate / Decimal(t).sqrt()
            change = [pace * (b - sum(map(mul, row, w))) for row, b in zip(rows, last)]
            w = [a + c for a, c in zip(w, change)]
            if t >= 2 and sum(c * c for c in change) < least * max(sum(a * a for a in w), 1):
                break
        return [float(a) for a in w], t


def least_squares(gram: Gram) -> np.ndarray:
    """Exact least squares without intercept from the normal equations.

    Columns are scaled to unit diagonal first and the solution is refined
    once, which keeps the solve accurate when feature scales differ widely.
    """
    d = np.sqrt(np.diag(gram.G))
    d[d == 0] = 1.0
    gs = gram.G / np.outer(d, d)
    bs = gram.b / d
    z = np.linalg.lstsq(gs, bs, rcond=None)[0]
    z = z + np.linalg.lstsq(gs, bs - gs @ z, rcond=None)[0]
    w = z / d
    if not np.all(np.isfinite(w)):
        raise ArithmeticError("least squares produced non-finite weights")
    return w


def train_linear(rows: DataFrame, iterations: int = 1000, step: float = 0.001, tol: float = 0.001) -> tuple[TermsLinearModel, dict]:
    """Gradient-descent linear model; returns the model and its training summary."""
    gram = Gram.of(rows)
    w, t = gradient_descent(gram, iterations, step, tol)
    model = TermsLinearModel(0.0, w.tolist())
    return model, {"weights": w.tolist(), "iterations": t, "train_mse": gram.mse(w), "n": gram.n}


def train_linear_normal(rows: DataFrame) -> tuple[TermsLinearModel, dict]:
    gram = Gram.of(rows)
    w = least_squares(gram)
    return TermsLinearModel(0.0, w.tolist()), {"weights": w.tolist(), "train_mse": gram.mse(w), "n": gram.n}


def naive_bayes_terms(rows: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Multinomial Naive Bayes parameters per class, with additive smoothing.

    intercept = ln(n_c + a) - ln(N + K a); coefficients[j] = ln(s_cj + a) -
    ln(sum_j s_cj + 11 a). Rows with a negative feature are not used.
    """
    nonneg = F.lit(True)
    for f in FEATURES:
        nonneg = nonneg & (F.col(f) >= 0)
    per_class = rows.filter(nonneg).groupBy(F.col(LABEL).cast("double").alias("label")).agg(
        F.count(F.lit(1)).alias("n_c"), *[F.sum(F.col(f).cast("double")).alias(f) for f in FEATURES]
    )
    everything = Window.partitionBy()
    a = float(smoothing)
    total = sum((F.col(f) for f in FEATURES), F.lit(0.0))
    k = len(FEATURES)
    return per_class.select(
        "label",
        (F.log(F.col("n_c") + a) - F.log(F.sum("n_c").over(everything) + F.count(F.lit(1)).over(everything) * a)).alias(
            "intercept"
        ),
        F.array(*[F.log(F.col(f) + a) - F.log(total + k * a) for f in FEATURES]).alias("coefficients"),
    )


def train_naive_bayes(rows: DataFrame, smoothing: float = 1.0) -> tuple[ClassScoreModel, DataFrame]:
    terms = naive_bayes_terms(rows, smoothing)
    got = terms.orderBy("label").collect()  # one row per class
    model = ClassScoreModel(NAIVE_BAYES, [r["label"] for r in got], [r["intercept"] for r in got], [list(r["coefficients"]) for r in got])
    return model, terms


def _assembled(rows: DataFrame, num_classes: int | None = None) -> DataFrame:
    label = F.col(LABEL).cast("double")
    if num_classes is not None:
        label = label.alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes}})
    else:
        label = label.alias("label")
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.select(*FEATURES, LABEL))
    return assembled.select("features", label)


def train_logistic(rows: DataFrame, max_iter: int = 25, reg_param: float = 0.0) -> ClassScoreModel:
    """Multinomial logistic regression; classes are the grades present in ``rows``.

    Spark's trainer indexes classes by grade, so grades absent from the
    training rows are dropped from the model and every prediction is a
    grade that was seen in training.
    """
    data = _assembled(rows).persist()
    try:
        fitted = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg_param).fit(data)
        present = sorted(r["label"] for r in data.select("label").distinct().collect())  # at most ten grades
    finally:
        data.unpersist()
    coef = fitted.coefficientMatrix.toArray()
    icpt = fitted.interceptVector.toArray()
    idx = [int(c) for c in present]
    return ClassScoreModel(LOGISTIC, [float(c) for c in idx], [float(icpt[c]) for c in idx], [coef[c].tolist() for c in idx])


#: Rows that a task of a forest's training may have. At each level every task hands on statistics of all nodes of all trees,
#: up to 80 MB for trees of depth 8, so there are no more tasks than rows or cores call for.
FOREST_TASK_ROWS = 500_000


def train_forest(
    spark: SparkSession,
    rows: DataFrame,
    scratch: str,
    num_trees: int = 60,
    max_depth: int = 4,
    max_bins: int = 32,
    seed: int = 42,
    num_classes: int = NUM_CLASSES,
) -> tuple[VotingForestModel, DataFrame]:
    """Random forest classifier (Gini, continuous features, 'auto' feature subsets).

    Returns a hard-voting model and its node table. The fitted model is
    written to ``scratch`` with Spark's ML writer and its tree data read back
    as (tree_id, node_id, is_leaf, feature, threshold, left_id, right_id,
    prediction).
    """
    bad = ~F.col(LABEL).between(0, num_classes - 1) | (F.col(LABEL) != F.floor(F.col(LABEL)))
    n, n_bad = rows.agg(F.count(F.lit(1)), F.count_if(bad)).first()
    if n_bad:
        raise ValueError(f"forest labels must be whole numbers in 0..{num_classes - 1}")
    data = _assembled(rows, num_classes).coalesce(max(spark.sparkContext.defaultParallelism, math.ceil(n / FOREST_TASK_ROWS)))
    fitted = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        impurity="gini",
        featureSubsetStrategy="auto",
    ).fit(data)
    fitted.write().save(scratch)
    nodes = node_table(spark.read.parquet(f"{scratch}/data"))
    rows_ = nodes.orderBy("tree_id", "node_id").collect()  # bounded by trees x 2^(depth+1)
    model = VotingForestModel(
        [[r["tree_id"], r["node_id"], r["feature"], r["threshold"], r["left_id"], r["right_id"], r["prediction"]] for r in rows_]
    )
    return model, nodes


def node_table(tree_data: DataFrame) -> DataFrame:
    """Flatten Spark's saved tree data (treeID, nodeData) into one row per node."""
    n = F.col("nodeData")
    leaf = n.getField("leftChild") < 0
    return tree_data.select(
        F.col("treeID").cast("int").alias("tree_id"),
        n.getField("id").cast("int").alias("node_id"),
        leaf.alias("is_leaf"),
        F.when(~leaf, n.getField("split").getField("featureIndex")).cast("int").alias("feature"),
        F.when(~leaf, n.getField("split").getField("leftCategoriesOrThreshold").getItem(0)).cast("double").alias("threshold"),
        F.when(~leaf, n.getField("leftChild")).cast("int").alias("left_id"),
        F.when(~leaf, n.getField("rightChild")).cast("int").alias("right_id"),
        F.when(leaf, n.getField("prediction")).cast("double").alias("prediction"),
    )
