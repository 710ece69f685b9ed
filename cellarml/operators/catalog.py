"""The model catalog: models built from their stored parameters.

The catalog tables (``models``, ``model_terms``, ``forest_nodes``) describe
fitted models. Models are built on the driver and scored in groups: only one
group's parameters are held at a time, however many models there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml import workspace
from cellarml.operators.models import (
    ClassScoreModel,
    TermsLinearModel,
    VotingForestModel,
    FeatureModel,
)
from cellarml.schema import FEATURES, FOREST, LINEAR, LOGISTIC, NAIVE_BAYES

#: Models of a group and forest nodes that it holds; a larger forest is a group of its own.
GROUP_MODELS, GROUP_NODES = 50, 200_000

Group = TypeVar("Group")


@dataclass
class CatalogModel:
    model_id: int
    family: str
    path: str
    model: FeatureModel | None


def build_model(family: str, terms: list, nodes: list) -> FeatureModel | None:
    """A model from its parameter rows, or None when they cannot form one."""
    if family == LINEAR:
        if not terms:
            return None
        t = terms[0]
        return TermsLinearModel(t["intercept"], list(t["coefficients"]))
    if family in (LOGISTIC, NAIVE_BAYES):
        rows = [t for t in terms if t["label"] is not None]
        if not rows:
            return None
        return ClassScoreModel(
            family,
            [t["label"] for t in rows],
            [t["intercept"] for t in rows],
            [list(t["coefficients"]) for t in rows],
        )
    if family == FOREST:
        usable = well_formed_nodes(nodes)
        if not usable:
            return None
        return VotingForestModel(
            [
                [n["tree_id"], n["node_id"], None if n["is_leaf"] else n["feature"], n["threshold"],
                 n["left_id"], n["right_id"], n["prediction"]]
                for n in usable
            ]
        )
    return None


def well_formed_nodes(nodes: list) -> list:
    """Node rows of the trees that are well formed; other trees cast no vote."""
    from types import SimpleNamespace

    from cellarml.operators.forest_shape import check_tree

    by_tree: dict = {}
    for n in nodes:
        by_tree.setdefault(n["tree_id"], []).append(n)
    keep = []
    for rows in by_tree.values():
        records = {int(r["node_id"]): SimpleNamespace(**r.asDict()) for r in rows}
        if check_tree(records)[0]:
            keep += rows
    return keep


def stored_forests(nodes: DataFrame) -> DataFrame:
    """The forests of a node table as a list of models, whether or not the catalog names them."""
    return nodes.select("model_id", F.lit(FOREST).alias("family"), F.lit("").alias("path")).distinct()


def catalog_groups(models: DataFrame, terms: DataFrame, nodes: DataFrame, families: list[str] | None = None) -> Iterator[list[CatalogModel]]:
    """Build the models (of the given families) from their parameters, group by group in order of model_id.

    Repeated parameter rows are copies and are read once.
    """
    listed = models.select("model_id", "family", "path")
    if families is not None:
        listed = listed.filter(F.col("family").isin(families))
    page = listed.orderBy("model_id").limit(GROUP_MODELS).collect()
    while page:
        forests = [r["model_id"] for r in page if r["family"] == FOREST]
        sizes = {}
        if forests:
            sizes = {r[0]: r[1] for r in nodes.filter(F.col("model_id").isin(forests)).groupBy("model_id").count().collect()}
        group, held = [], 0
        for row in page:
            size = sizes.get(row["model_id"], 0)
            if group and held + size > GROUP_NODES:
                yield _built(group, terms, nodes)
                group, held = [], 0
            group.append(row)
            held += size
        yield _built(group, terms, nodes)
        if len(page) < GROUP_MODELS:
            return
        page = listed.filter(F.col("model_id") > page[-1]["model_id"]).orderBy("model_id").limit(GROUP_MODELS).collect()


def _built(group: list, terms: DataFrame, nodes: DataFrame) -> list[CatalogModel]:
    forests = [r["model_id"] for r in group if r["family"] == FOREST]
    others = [r["model_id"] for r in group if r["family"] != FOREST]
    rows: dict[int, list] = {}
    if others:
        found = terms.filter(F.col("model_id").isin(others)).select("model_id", "label", "intercept", "coefficients").distinct().collect()
        for t in sorted(found, key=lambda t: (t["label"] is not None, t["label"] or 0.0)):
            rows.setdefault(t["model_id"], []).append(t)
    if forests:
        for n in _distinct_nodes(nodes.filter(F.col("model_id").isin(forests))).collect():
            rows.setdefault(n["model_id"], []).append(n)
    parts = [(r, rows.get(r["model_id"], [])) for r in group]
    return [
        CatalogModel(r["model_id"], r["family"], r["path"], build_model(r["family"], *(([], own) if r["family"] == FOREST else (own, []))))
        for r, own in parts
    ]


def _distinct_nodes(nodes: DataFrame) -> DataFrame:
    columns = ["model_id", "tree_id", "node_id", "is_leaf", "feature", "threshold", "left_id", "right_id", "prediction"]
    return nodes.select(*columns).dropDuplicates(["model_id", "tree_id", "node_id"])


def over_groups(spark: SparkSession, groups: Iterable[Group], work: Callable[[Group], DataFrame], empty: Group) -> DataFrame:
    """The rows that ``work`` gives for all groups; without any, those for ``empty``.

    A single group's rows are left to be computed when they are read. Of several
    groups, each one's rows are written before the next group is loaded.
    """
    groups = iter(groups)
    first, second = next(groups, empty), next(groups, None)
    if second is None:
        return work(first)
    path = workspace.run_path(spark, "model-groups")
    for k, group in enumerate(chain([first, second], groups)):
        done = work(group)
        done.write.parquet(f"{path}/group={k}")
    return spark.read.schema(done.schema).parquet(path).select(*done.columns)


def forest_from_nodes(nodes: DataFrame, model_id: int) -> VotingForestModel | None:
    """The voting forest ``model_id`` of a node table; None without a well-formed tree."""
    return build_model(FOREST, [], _distinct_nodes(nodes.filter(F.col("model_id") == model_id)).collect())


def score_models_wide(
    df: DataFrame,
    entries: list[tuple[int, FeatureModel]],
    keep: list[str],
    round_linear: bool = False,
) -> tuple[DataFrame, dict[int, str]]:
    """Score every row with every model in one pass, one prediction column per model.

    Linear and class-score models are SQL expressions; forests are Arrow
    batch functions, evaluated together in one Python pass. No shuffle is
    involved. With ``round_linear`` linear outputs become classes (half to
    even). Returns the frame and model_id -> prediction column name.
    """
    from cellarml.functions.columns import round_half_even

    # Class scores first, as arrays, so each generated method stays small.
    score_cols = {mid: f"__s{mid}" for mid, m in entries if isinstance(m, ClassScoreModel)}
    staged = df.select(
        *keep, *FEATURES, *[m.scores_expr().alias(score_cols[mid]) for mid, m in entries if mid in score_cols]
    )
    preds, names_out = [], {}
    for model_id, model in entries:
        if model_id in score_cols:
            p = model.pick_expr(score_cols[model_id])
        else:
            p = model.prediction_expr()
        if round_linear and isinstance(model, TermsLinearModel):
            p = round_half_even(p)
        names_out[model_id] = f"__p{model_id}"
        preds.append(p.cast("double").alias(names_out[model_id]))
    return staged.select(*keep, *preds), names_out


def score_models(
    df: DataFrame,
    entries: list[tuple[int, FeatureModel]],
    keep: list[str],
    round_linear: bool = False,
) -> DataFrame:
    """Score every row with every model: one output row per (row, model).

    The per-model prediction columns of ``score_models_wide`` are unpivoted
    with ``explode``; still one scan and no shuffle.
    """
    if not entries:
        return df.limit(0).select(*keep, F.lit(0).cast("bigint").alias("model_id"), F.lit(0.0).alias("prediction"))
    wide, names = score_models_wide(df, entries, keep, round_linear)
    items = [
        F.struct(F.lit(mid).cast("bigint").alias("model_id"), F.col(col).alias("prediction")) for mid, col in names.items()
    ]
    return wide.select(*keep, F.explode(F.array(*items)).alias("__p")).select(*keep, "__p.model_id", "__p.prediction")


def catalog_entries(catalog: list[CatalogModel]) -> list[tuple[int, FeatureModel]]:
    return [(c.model_id, c.model) for c in catalog if c.model is not None]
