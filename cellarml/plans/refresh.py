"""Keeping the forest in service up to date: retraining it, and finding out how soon that pays."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml import workspace
from cellarml.functions import metrics
from cellarml.operators import training as tr
from cellarml.operators.catalog import GROUP_MODELS, forest_from_nodes, over_groups, score_models
from cellarml.operators.models import save_model
from cellarml.operators.samples import valid_samples
from cellarml.plans.catalog import over_forests
from cellarml.plans.jobs import JobResult
from cellarml.schema import LABEL
from cellarml.sources.tables import read_table

#: Forests that are trained at once; each is a series of small Spark jobs.
PARALLEL_FITS = 4


def run_forest_refresh(spark: SparkSession, base: str, model_path: str | None = None) -> JobResult:
    """Train a forest on the current training samples and put the best forest into service.

    The new forest competes with every stored one on the validation samples.
    The largest weighted F1 wins; among equals a stored forest wins over the
    new one, then the lowest model_id. The winner replaces the model at
    ``model_path``, where ``load_model`` finds it; until it is saved, the model
    before stays in service. Without training or validation samples nothing is
    published and the report is empty.
    """
    out = workspace.run_path(spark, "forest-refresh-job")
    samples = valid_samples(read_table(spark, base, "wine_samples"), ["split"])
    train, validation = (samples.where(F.col("split") == split) for split in ("train", "validation"))
    if train.isEmpty() or validation.isEmpty():
        nothing = "model_id long, n long, accuracy double, weighted_f1 double, published boolean"
        return JobResult(None, None, {"candidates": spark.createDataFrame([], nothing)})
    new, _ = tr.train_forest(spark, train, f"{out}/fit")

    def rated(forests: dict) -> DataFrame:
        scored = score_models(validation, list(forests.items()), [LABEL])
        return metrics.accuracy_and_f1(metrics.confusion_counts(scored, ["model_id"], label=LABEL), ["model_id"])

    fresh = rated({0: new}).withColumn("model_id", F.lit(None).cast("long"))
    candidates = over_forests(spark, base, rated).unionByName(fresh).select("model_id", "n", "accuracy", "weighted_f1")
    candidates.write.parquet(f"{out}/candidates")
    candidates = spark.read.parquet(f"{out}/candidates")
    # Equal forests may differ in the last digits, as sums depend on their order.
    best = candidates.orderBy(F.round("weighted_f1", 12).desc(), F.col("model_id").asc_nulls_last()).first()["model_id"]
    winner = new if best is None else forest_from_nodes(read_table(spark, base, "forest_nodes"), best)
    path = model_path or workspace.service_path(spark, "forest", base)
    save_model(winner, path, overwrite=True)
    published = F.col("model_id").eqNullSafe(F.lit(best).cast("long"))
    return JobResult(winner, path, {"candidates": candidates.withColumn("published", published)})


def forest_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    """Validation accuracy and weighted F1 of the new forest (null model_id) and all stored ones, and which one is now in service."""
    return run_forest_refresh(spark, base).reports["candidates"]


def forest_backtest_job(spark: SparkSession, base: str) -> DataFrame:
    """How well forests trained before a quarter grade the samples of that quarter and of later ones.

    A forest learns from the samples that were measured and stored before its
    quarter began. ``majority_accuracy`` is that of always giving the grade
    most frequent in its training. A quarter before which there are no samples
    has no forest.
    """
    out = workspace.run_path(spark, "forest-backtest-job")
    measured, stored = F.to_date("measured_at"), F.to_date("ingested_at")
    dated = valid_samples(read_table(spark, base, "wine_samples"), ["measured_at", "ingested_at"]).select(
        "*", F.trunc(measured, "quarter").alias("quarter"), F.trunc(F.greatest(measured, stored), "quarter").alias("known")
    )
    dated.drop("measured_at", "ingested_at").write.parquet(f"{out}/samples")
    samples = spark.read.parquet(f"{out}/samples")
    grades = samples.groupBy("known", LABEL).count().collect()  # ten rows a quarter at most
    tasks = []
    for start in sorted(r["quarter"] for r in samples.select("quarter").distinct().collect()):
        seen: dict[int, int] = {}
        for r in grades:
            if r["known"] < start:
                seen[r[LABEL]] = seen.get(r[LABEL], 0) + r["count"]
        if seen:
            tasks.append((len(tasks), start, sum(seen.values()), min(seen, key=lambda grade: (-seen[grade], grade))))

    def tested(group: list[tuple]) -> DataFrame:
        def fit(task: tuple) -> tuple:
            return task[0], tr.train_forest(spark, samples.where(F.col("known") < F.lit(task[1])), f"{out}/before={task[1]}")[0]

        with ThreadPoolExecutor(PARALLEL_FITS) as pool:
            forests = list(pool.map(fit, group))
        about = spark.createDataFrame(group, "model_id long, trained_before date, n_train long, majority int")
        later = samples.where(F.col("quarter") >= F.lit(group[0][1])) if group else samples
        graded = score_models(later, forests, ["quarter", LABEL]).groupBy("model_id", "quarter", LABEL).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col(LABEL)).alias("right")
        )
        share = lambda part: F.sum(part) / F.sum("n")
        return (
            graded.join(F.broadcast(about), "model_id").where("quarter >= trained_before").groupBy("trained_before", "quarter", "n_train")
            .agg(
                F.sum("n").alias("n"), share("right").alias("accuracy"),
                share(F.when(F.col(LABEL) == F.col("majority"), F.col("n")).otherwise(0)).alias("majority_accuracy"),
            )
        )

    groups = (tasks[k : k + GROUP_MODELS] for k in range(0, len(tasks), GROUP_MODELS))
    return over_groups(spark, groups, tested, [])
