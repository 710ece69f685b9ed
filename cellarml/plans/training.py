"""Training jobs on the lab store's training split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml import workspace
from cellarml.functions import metrics
from cellarml.operators import training as tr
from cellarml.operators.catalog import score_models
from cellarml.operators.models import load_model, save_model
from cellarml.operators.samples import valid_samples
from cellarml.schema import FOREST, LABEL, LINEAR, LOGISTIC, NAIVE_BAYES
from cellarml.sources.tables import read_table


def _valid(spark: SparkSession, base: str) -> DataFrame:
    return valid_samples(read_table(spark, base, "wine_samples"), ["split"])


def _train(spark: SparkSession, base: str) -> DataFrame:
    return _valid(spark, base).filter(F.col("split") == "train")


def _validation(spark: SparkSession, base: str) -> DataFrame:
    return _valid(spark, base).filter(F.col("split") == "validation")


LINEAR_SUMMARY = "weights array<double>, iterations int, train_mse double, n bigint"


def linear_summary_frame(spark: SparkSession, summary: dict) -> DataFrame:
    return spark.createDataFrame(
        [(summary["weights"], summary["iterations"], summary["train_mse"], summary["n"])], LINEAR_SUMMARY
    )


def linear_train(spark: SparkSession, base: str) -> DataFrame:
    """No-intercept least squares by full-batch gradient descent (1000 steps of 0.001 at most)."""
    _, summary = tr.train_linear(_train(spark, base))
    return linear_summary_frame(spark, summary)


def linear_train_normal(spark: SparkSession, base: str) -> DataFrame:
    """Exact no-intercept least squares from the normal equations."""
    _, s = tr.train_linear_normal(_train(spark, base))
    return spark.createDataFrame([(s["weights"], s["train_mse"], s["n"])], "weights array<double>, train_mse double, n bigint")


def naive_bayes_train(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Multinomial Naive Bayes (smoothing 1) per grade; the model is saved with its labels."""
    model, terms = tr.train_naive_bayes(_train(spark, base))
    save_model(model, model_path or workspace.run_path(spark, "naive-bayes"))
    return terms.select("label", "intercept", "coefficients")


def _scored(df: DataFrame, model, keep: list[str]) -> DataFrame:
    return score_models(df, [(0, model)], keep).drop("model_id")


def logistic_train(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Multinomial logistic regression on the training split; validation predictions."""
    model = tr.train_logistic(_train(spark, base))
    save_model(model, model_path or workspace.run_path(spark, "logistic"))
    scored = _scored(_validation(spark, base), model, ["sample_id", LABEL])
    return scored.select("sample_id", F.col(LABEL).cast("double").alias("label"), "prediction")


def _forest(spark: SparkSession, rows: DataFrame, scratch: str | None = None):
    return tr.train_forest(spark, rows, scratch or workspace.run_path(spark, "forest-fit"))


def forest_train(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Random forest (60 trees, depth 4, 32 bins, 10 classes, seed 42); hard-vote validation predictions."""
    model, _ = _forest(spark, _train(spark, base))
    save_model(model, model_path or workspace.run_path(spark, "forest"))
    scored = _scored(_validation(spark, base), model, ["sample_id", LABEL])
    return scored.select("sample_id", F.col(LABEL).cast("double").alias("label"), "prediction")


def forest_describe(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Every node of a forest: the one saved at ``model_path``, or else the one that the training split gives now."""
    if model_path:
        return load_model(spark, model_path).describe(spark)
    return _forest(spark, _train(spark, base))[1]


def retrain_and_compare(spark: SparkSession, base: str, model_root: str | None = None) -> DataFrame:
    """Retrain all four families and compare accuracy and weighted F1 on validation.

    Each trained model is saved to its own directory under ``model_root``.
    Linear output is rounded half to even into a class; Naive Bayes leaves
    out samples with a negative feature.
    """
    from concurrent.futures import ThreadPoolExecutor

    root = model_root or workspace.run_path(spark, "retrain")
    train = _train(spark, base).persist()
    # The four fits are independent Spark jobs; running them from four threads lets them share
    # the cluster instead of waiting for each other.
    fits = {
        LINEAR: lambda: tr.train_linear(train)[0],
        LOGISTIC: lambda: tr.train_logistic(train),
        NAIVE_BAYES: lambda: tr.train_naive_bayes(train)[0],
        FOREST: lambda: _forest(spark, train, f"{root}/forest-fit")[0],
    }
    try:
        with ThreadPoolExecutor(len(fits)) as pool:
            futures = {family: pool.submit(fit) for family, fit in fits.items()}
            trained = {family: f.result() for family, f in futures.items()}
    finally:
        train.unpersist()
    models = [(1, LINEAR, trained[LINEAR]), (2, LOGISTIC, trained[LOGISTIC]), (3, FOREST, trained[FOREST]),
              (4, NAIVE_BAYES, trained[NAIVE_BAYES])]
    with ThreadPoolExecutor(len(models)) as pool:
        list(pool.map(lambda m: save_model(m[2], f"{root}/{m[1]}"), models))
    scored = score_models(_validation(spark, base), [(i, m) for i, _, m in models], ["sample_id", LABEL], round_linear=True)
    scored = scored.filter(F.col("prediction").isNotNull())
    conf = metrics.confusion_counts(scored, ["model_id"], label=LABEL)
    summary = metrics.accuracy_and_f1(conf, ["model_id"])
    names = spark.createDataFrame([(i, f) for i, f, _ in models], "model_id long, family string")
    return summary.join(F.broadcast(names), "model_id").select("family", "n", "accuracy", "weighted_f1")


# Reference SQL (DuckDB): the closed-form Naive Bayes parameters with smoothing 1.
_NB_FEATURES = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides", "free_sulfur_dioxide",
    "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
]
NAIVE_BAYES_TRAIN_SQL = (
    """
WITH d AS (SELECT DISTINCT ON (sample_id) * FROM wine_samples),
t AS (SELECT * FROM d WHERE split = 'train' AND quality BETWEEN 0 AND 9 AND """
    + " AND ".join(f"coalesce(isfinite({f}), false) AND {f} >= 0" for f in _NB_FEATURES)
    + """),
c AS (SELECT CAST(quality AS DOUBLE) AS label, count(*) AS n_c, """
    + ", ".join(f"sum({f}) AS s{i}" for i, f in enumerate(_NB_FEATURES))
    + """ FROM t GROUP BY quality),
k AS (SELECT sum(n_c) AS n, count(*) AS k FROM c)
SELECT label, ln(n_c + 1) - ln(n + k) AS intercept, ["""
    + ", ".join(f"ln(s{i} + 1) - ln(" + " + ".join(f"s{j}" for j in range(11)) + " + 11)" for i in range(11))
    + """] AS coefficients
FROM c, k
"""
)
