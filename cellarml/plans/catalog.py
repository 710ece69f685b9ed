"""Jobs that score the lab store with the catalog of saved models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarml import releases, workspace
from cellarml.functions import metrics
from cellarml.functions.columns import features_finite, is_finite, round_half_even
from cellarml.operators import catalog as cat
from cellarml.operators.forest_leaves import leaf_distributions, soft_votes
from cellarml.operators.forest_shape import forest_health, tree_shapes
from cellarml.operators.importance import exchanged
from cellarml.operators.model_pairs import outcome_array, pair_counts
from cellarml.operators.models import VotingForestModel
from cellarml.operators.samples import distinct_samples, lower_medians, scorable_samples, valid_samples
from cellarml.schema import FEATURES, FOREST, LABEL, LINEAR, LOGISTIC, NAIVE_BAYES
from cellarml.sources.tables import read_table


def _tables(spark: SparkSession, base: str) -> list[DataFrame]:
    return [read_table(spark, base, name) for name in ("models", "model_terms", "forest_nodes")]


def over_models(spark: SparkSession, base: str, work: Callable[[list[cat.CatalogModel]], DataFrame], families: list[str] | None = None) -> DataFrame:
    """``work`` on the catalog's models, group by group."""
    return cat.over_groups(spark, cat.catalog_groups(*_tables(spark, base), families), work, [])


def over_forests(spark: SparkSession, base: str, work: Callable[[dict[int, VotingForestModel]], DataFrame]) -> DataFrame:
    """``work`` on all stored forests by model_id, group by group, whether or not ``models`` names them."""
    _, terms, nodes = _tables(spark, base)
    groups = cat.catalog_groups(cat.stored_forests(nodes), terms, nodes)
    return cat.over_groups(spark, (dict(cat.catalog_entries(group)) for group in groups), work, {})


def _scorable(spark: SparkSession, base: str, extra: list[str] | None = None) -> DataFrame:
    return scorable_samples(read_table(spark, base, "wine_samples"), extra)


def _score(spark: SparkSession, base: str, families: list[str] | None, round_linear: bool = False) -> DataFrame:
    samples = _scorable(spark, base)
    return over_models(spark, base, lambda group: cat.score_models(samples, cat.catalog_entries(group), ["sample_id"], round_linear), families)


def batch_score_samples(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Every distinct sample scored by every catalog model, written as a table.

    A rerun replaces the table's rows in one step.
    """
    scored = _score(spark, base, None).select("model_id", "sample_id", "prediction")
    return spark.read.parquet(releases.replace_table(scored, output or workspace.table_path(spark, "batch_predictions", base)))


def linear_predict(spark: SparkSession, base: str) -> DataFrame:
    """Raw output of each linear model and its half-to-even class."""
    scored = _score(spark, base, [LINEAR])
    return scored.select("model_id", "sample_id", "prediction", round_half_even("prediction").alias("predicted_class"))


def logistic_predict(spark: SparkSession, base: str) -> DataFrame:
    return _score(spark, base, [LOGISTIC]).select("model_id", "sample_id", "prediction")


def naive_bayes_predict(spark: SparkSession, base: str) -> DataFrame:
    return _score(spark, base, [NAIVE_BAYES]).select("model_id", "sample_id", "prediction")


def forest_predict(spark: SparkSession, base: str) -> DataFrame:
    """Hard majority vote of each stored forest's trees, ties to the lowest class."""
    samples = _scorable(spark, base)
    scored = over_forests(spark, base, lambda forests: cat.score_models(samples, list(forests.items()), ["sample_id"]))
    return scored.select("model_id", "sample_id", "prediction")


def _class_votes(samples: DataFrame, forests: dict[int, VotingForestModel], keep: str = "sample_id") -> DataFrame:
    """(the column ``keep``, model_id, classes, votes) per forest and sample."""
    items = []
    for model_id, model in forests.items():
        classes, votes = model.votes_expr()
        of_model = F.lit(model_id).cast("bigint").alias("model_id")
        items.append(F.struct(of_model, F.array(*[F.lit(c) for c in classes]).alias("classes"), votes.alias("votes")))
    if not items:
        nothing = F.lit(None)
        return samples.limit(0).select(
            keep, nothing.cast("bigint").alias("model_id"), nothing.cast("array<double>").alias("classes"), nothing.cast("array<int>").alias("votes")
        )
    return samples.select(keep, F.explode(F.array(*items)).alias("v")).select(keep, "v.*")


def forest_votes(spark: SparkSession, base: str) -> DataFrame:
    """Votes per model, sample and class that received at least one vote."""
    samples = _scorable(spark, base)
    v = over_forests(spark, base, lambda forests: _class_votes(samples, forests))
    out = v.select("model_id", "sample_id", "classes", F.posexplode("votes").alias("pos", "votes"))
    return out.filter(F.col("votes") > 0).select(
        "model_id", "sample_id", F.element_at("classes", F.col("pos") + 1).alias("class"), F.col("votes").cast("int")
    )


def forest_confidence_report(spark: SparkSession, base: str) -> DataFrame:
    """How often each stored forest is right on validation samples, by the number of trees that agree with it.

    ``n`` and ``accuracy`` cover predictions with exactly ``votes`` votes,
    ``n_at_least`` and ``accuracy_at_least`` those with as many or more.
    """
    samples, most = _validation_samples(spark, base), F.array_max("votes")

    def counted(forests: dict[int, VotingForestModel]) -> DataFrame:
        # The first class with the most votes is the prediction.
        predicted = F.element_at("classes", F.array_position("votes", most).cast("int"))
        v = _class_votes(samples, forests, LABEL).select("model_id", most.alias("votes"), (predicted == F.col(LABEL)).alias("right"))
        return v.groupBy("model_id", "votes").agg(F.count(F.lit(1)).alias("n"), F.count_if("right").alias("hits"))

    up = Window.partitionBy("model_id").orderBy(F.desc("votes"))
    n, hits = F.sum("n").over(up), F.sum("hits").over(up)
    return over_forests(spark, base, counted).select(
        "model_id", "votes", "n", (F.col("hits") / F.col("n")).alias("accuracy"), n.alias("n_at_least"), (hits / n).alias("accuracy_at_least")
    )


def model_pair_significance(spark: SparkSession, base: str) -> DataFrame:
    """For every two catalogue models, whether their difference on validation samples may be chance (McNemar's test).

    Only samples that exactly one of the two grades right count: ``z`` is their
    difference in standard deviations, and beyond 1.96 the better model is named.
    """
    samples = _validation_samples(spark, base)

    def outcomes(group: list[cat.CatalogModel]) -> DataFrame:
        wide, names = cat.score_models_wide(samples, cat.catalog_entries(group), ["sample_id", LABEL], round_linear=True)
        return wide.select("sample_id", F.lit(group[0].model_id if group else 0).cast("bigint").alias("first"), outcome_array(group, names))

    ids = [r["model_id"] for r in read_table(spark, base, "models").select("model_id").orderBy("model_id").collect()]
    counts = pair_counts(over_models(spark, base, outcomes), ids)
    later = F.explode(F.filter(F.array(*map(F.lit, ids)).cast("array<bigint>"), lambda b: b > F.col("model_id")))
    pairs = read_table(spark, base, "models").select(F.col("model_id").alias("model_a"), later.alias("model_b"))
    found = pairs.join(counts, ["model_a", "model_b"], "left").fillna(0, ["n", "only_a", "only_b"])
    z = F.try_divide(F.col("only_a") - F.col("only_b"), F.sqrt(F.col("only_a") + F.col("only_b")))
    better = F.when(F.col("z") > 1.96, F.col("model_a")).when(F.col("z") < -1.96, F.col("model_b"))
    return found.withColumn("z", z).withColumn("better_model", better)


def score_incomplete_samples(spark: SparkSession, base: str) -> DataFrame:
    """Predictions of every catalogue model for samples that lack measurements, with the training samples' medians in the gaps.

    Without training samples there are no medians and no rows.
    """
    middle = lower_medians(_training_samples(spark, base), FEATURES)
    gap = {f: ~is_finite(f) for f in FEATURES}
    lacking = distinct_samples(read_table(spark, base, "wine_samples").where(~features_finite()), FEATURES)
    n_replaced = sum((gap[f].cast("int") for f in FEATURES), F.lit(0)).alias("n_replaced")
    filled = [F.when(gap[f], F.lit(middle.get(f)).cast("double")).otherwise(F.col(f)).alias(f) for f in FEATURES]
    samples = lacking.where(F.lit(bool(middle))).select("sample_id", n_replaced, *filled)
    scored = over_models(spark, base, lambda group: cat.score_models(samples, cat.catalog_entries(group), ["sample_id", "n_replaced"]))
    return scored.select("model_id", "sample_id", "n_replaced", "prediction")


def _validation_samples(spark: SparkSession, base: str) -> DataFrame:
    return valid_samples(read_table(spark, base, "wine_samples"), ["split"]).filter(F.col("split") == "validation")


def _training_samples(spark: SparkSession, base: str) -> DataFrame:
    return valid_samples(read_table(spark, base, "wine_samples"), ["split"]).filter(F.col("split") == "train")


def forest_leaf_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Per leaf of every stored forest: the classes of the training samples that reach it, with their shares."""
    graded = _training_samples(spark, base)
    return over_forests(spark, base, lambda forests: leaf_distributions(graded, forests).drop("position"))


def forest_soft_vote_predict(spark: SparkSession, base: str) -> DataFrame:
    """Soft vote: the mean class distribution of the leaves a sample reaches, and its most probable class.

    The leaves' distributions come from the training samples. The probability of
    each class from 0 to 9 is returned beside the prediction; ties go to the lowest class.
    """
    graded, samples = _training_samples(spark, base), _scorable(spark, base)
    return over_forests(spark, base, lambda forests: soft_votes(samples, forests, leaf_distributions(graded, forests)))


def saved_model_mse(spark: SparkSession, base: str) -> DataFrame:
    """MSE of every catalog model against graded quality, per split (forest classes as numbers)."""
    valid = valid_samples(read_table(spark, base, "wine_samples"), ["split"])

    def errors(group: list[cat.CatalogModel]) -> DataFrame:
        scored = cat.score_models(valid, cat.catalog_entries(group), ["sample_id", "split", LABEL])
        return metrics.squared_error(scored.filter(F.col("prediction").isNotNull()), ["model_id", "split"], label=LABEL)

    return over_models(spark, base, errors).select("model_id", "split", "n", "mse")


def model_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Every catalog model on the validation split: accuracy, weighted precision and F1, MSE."""
    valid = valid_samples(read_table(spark, base, "wine_samples"), ["split"]).filter(F.col("split") == "validation")

    def rated(group: list[cat.CatalogModel]) -> DataFrame:
        scored = cat.score_models(valid, cat.catalog_entries(group), ["sample_id", LABEL]).filter(F.col("prediction").isNotNull())
        # One aggregation gives both the confusion counts and the squared error of the raw output,
        # so the models score the samples once.
        sq = F.pow(F.col(LABEL).cast("double") - F.col("prediction"), 2)
        conf = scored.groupBy(
            "model_id", F.col(LABEL).cast("double").alias("label"), round_half_even("prediction").alias("prediction")
        ).agg(F.count(F.lit(1)).alias("n"), F.sum(sq).alias("sse"))
        summary = metrics.accuracy_and_f1(conf.select("model_id", "label", "prediction", "n"), ["model_id"])
        return summary.join(conf.groupBy("model_id").agg((F.sum("sse") / F.sum("n")).alias("mse")), "model_id")

    families = read_table(spark, base, "models").select("model_id", "family")
    return over_models(spark, base, rated).join(families, "model_id").select(
        "model_id", "family", "n", "accuracy", "weighted_precision", "weighted_f1", "mse"
    )


def model_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """How much accuracy each catalog model loses on validation samples that exchange one feature's values.

    A null prediction counts as wrong, and so do all of a model that cannot be built.
    """
    samples = valid_samples(read_table(spark, base, "wine_samples"), ["split"]).filter(F.col("split") == "validation")
    path = workspace.run_path(spark, "exchanged-samples")
    exchanged(samples, [LABEL]).write.parquet(path)
    rows = spark.read.parquet(path)

    def hits(group: list[cat.CatalogModel]) -> DataFrame:
        scored = cat.score_models(rows, cat.catalog_entries(group), ["exchanged", LABEL], round_linear=True)
        return scored.groupBy("model_id", "exchanged").agg(F.count_if(F.col("prediction") == F.col(LABEL)).alias("hits"))

    right = over_models(spark, base, hits)
    whole = right.where("exchanged IS NULL").select("model_id", F.col("hits").alias("right"))
    listed = read_table(spark, base, "models").select("model_id", F.explode(F.array(*map(F.lit, FEATURES))).alias("feature"))
    n = F.lit(rows.where("exchanged IS NULL").count()).cast("bigint")
    share = lambda hits: F.try_divide(F.coalesce(hits, F.lit(0)), n)
    rated = (
        listed.join(whole, "model_id", "left")
        .join(right.withColumnRenamed("exchanged", "feature"), ["model_id", "feature"], "left")
        .select("model_id", "feature", n.alias("n"), share("right").alias("accuracy"), share("hits").alias("exchanged_accuracy"))
    )
    return rated.withColumn("importance", F.col("accuracy") - F.col("exchanged_accuracy"))


def forest_feature_usage(spark: SparkSession, base: str) -> DataFrame:
    """How each stored forest uses each measured feature in its splits.

    One row per forest model and feature used by at least one split of a
    well-formed tree: n_splits, share of the model's splits, the number of
    trees using it, and the smallest and largest threshold. Trees that are
    not well formed are left out, as they are when scoring.
    """
    nodes = read_table(spark, base, "forest_nodes").select(
        "model_id", "tree_id", "node_id", "is_leaf", "feature", "threshold"
    ).distinct()
    good = tree_shapes(read_table(spark, base, "forest_nodes")).filter("well_formed").select("model_id", "tree_id")
    splits = nodes.join(good, ["model_id", "tree_id"], "left_semi").filter(~F.col("is_leaf"))
    names = spark.createDataFrame(list(enumerate(FEATURES)), "feature int, feature_name string")
    per = splits.groupBy("model_id", "feature").agg(
        F.count(F.lit(1)).alias("n_splits"),
        F.countDistinct("tree_id").alias("n_trees"),
        F.min("threshold").alias("min_threshold"),
        F.max("threshold").alias("max_threshold"),
    )
    share = F.col("n_splits") / F.sum("n_splits").over(Window.partitionBy("model_id"))
    return per.join(F.broadcast(names), "feature").select(
        "model_id", F.col("feature_name").alias("feature"), "n_splits", share.alias("share"), "n_trees",
        "min_threshold", "max_threshold",
    )


def forest_shape(spark: SparkSession, base: str) -> DataFrame:
    """Nodes, leaves, depth and well-formedness of every stored tree."""
    return tree_shapes(read_table(spark, base, "forest_nodes"))


def model_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether each catalog model has complete, usable parameters for its family."""
    models = read_table(spark, base, "models").select("model_id", "family")
    terms = read_table(spark, base, "model_terms").select("model_id", "label", "intercept", "coefficients").distinct()
    coef_ok = (F.size("coefficients") == len(FEATURES)) & F.forall("coefficients", lambda w: is_finite(w))
    row_ok = is_finite("intercept") & F.coalesce(coef_ok, F.lit(False))
    term_stats = terms.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.count("label").alias("n_labeled"),
        F.countDistinct("label").alias("n_labels"),
        F.min(row_ok.cast("int")).alias("rows_ok"),
    )
    trees = forest_health(read_table(spark, base, "forest_nodes"))
    j = models.join(term_stats, "model_id", "left").join(trees, "model_id", "left")
    n_terms = F.coalesce(F.col("n_terms"), F.lit(0)).cast("bigint")
    n_trees = F.coalesce(F.col("n_trees"), F.lit(0)).cast("bigint")
    terms_ok = F.coalesce(F.col("rows_ok"), F.lit(1)) == 1
    fam = F.col("family")
    ok = (
        F.when(fam == LINEAR, (n_terms == 1) & (F.col("n_labeled") == 0) & (n_trees == 0))
        .when(
            fam.isin(LOGISTIC, NAIVE_BAYES),
            (n_terms >= 2) & (F.col("n_labeled") == n_terms) & (F.col("n_labels") == n_terms) & (n_trees == 0),
        )
        .when(fam == FOREST, (n_terms == 0) & (n_trees >= 1) & (F.col("all_well_formed") == 1))
        .otherwise(F.lit(False))
    )
    return j.select(
        "model_id", "family", n_terms.alias("n_terms"), n_trees.alias("n_trees"), F.coalesce(ok & terms_ok, F.lit(False)).alias("ok")
    )


# Reference SQL (DuckDB) over the same tables, stating what the jobs above return.
_F = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides", "free_sulfur_dioxide",
    "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
]
_DOT = "t.intercept + " + " + ".join(f"t.coefficients[{i + 1}] * s.{f}" for i, f in enumerate(_F))
_SCORABLE_SQL = (
    "s AS (SELECT DISTINCT ON (sample_id) * FROM wine_samples WHERE "
    + " AND ".join(f"coalesce(isfinite({f}), false)" for f in _F)
    + ")"
)
_TERMS_SQL = "t AS (SELECT DISTINCT model_id, label, intercept, coefficients FROM model_terms)"
_FAMILY_SQL = "fam AS (SELECT model_id, family FROM models)"

_LINEAR_SQL = f"""
lin AS (
  SELECT t.model_id, s.sample_id, {_DOT} AS prediction
  FROM s, t JOIN fam USING (model_id) WHERE fam.family = 'LinearRegressionModel'
)"""

_CLASS_SQL = f"""
marg AS (
  SELECT t.model_id, fam.family, s.sample_id, t.label, {_DOT} AS margin,
         least({", ".join(f"s.{f}" for f in _F)}) AS min_feature
  FROM s, t JOIN fam USING (model_id) WHERE fam.family IN ('LogisticRegressionModel', 'NaiveBayesModel')
),
best AS (SELECT *, max(margin) OVER (PARTITION BY model_id, sample_id) AS top FROM marg),
cls AS (
  SELECT model_id, sample_id,
    CASE WHEN any_value(family) = 'NaiveBayesModel' AND any_value(min_feature) < 0 THEN NULL ELSE min(label) END AS prediction
  FROM best WHERE margin = top GROUP BY ALL
)"""

_SHAPE_SQL = """
n AS (SELECT DISTINCT ON (model_id, tree_id, node_id) * FROM forest_nodes),
sizes AS (
  SELECT model_id, tree_id, count(*) AS n_nodes, CAST(sum(CASE WHEN is_leaf THEN 1 ELSE 0 END) AS BIGINT) AS n_leaves
  FROM n GROUP BY ALL
),
node_ok AS (
  SELECT a.model_id, a.tree_id, a.node_id,
    CASE WHEN a.is_leaf THEN a.prediction IS NOT NULL AND a.left_id IS NULL AND a.right_id IS NULL
         ELSE coalesce(a.feature BETWEEN 0 AND 10, false) AND a.threshold IS NOT NULL
              AND l.node_id IS NOT NULL AND r.node_id IS NOT NULL END AS ok
  FROM n a
  LEFT JOIN n l ON l.model_id = a.model_id AND l.tree_id = a.tree_id AND l.node_id = a.left_id
  LEFT JOIN n r ON r.model_id = a.model_id AND r.tree_id = a.tree_id AND r.node_id = a.right_id
),
reach AS (
  SELECT model_id, tree_id, node_id, 0 AS d FROM n WHERE node_id = 0
  UNION ALL
  SELECT c.model_id, c.tree_id, unnest([c.left_id, c.right_id]) AS node_id, w.d + 1
  FROM reach w
  JOIN n c ON c.model_id = w.model_id AND c.tree_id = w.tree_id AND c.node_id = w.node_id
  JOIN sizes z ON z.model_id = w.model_id AND z.tree_id = w.tree_id
  WHERE NOT c.is_leaf AND w.d <= z.n_nodes
),
visits AS (SELECT model_id, tree_id, node_id, count(*) AS k, max(d) AS d FROM reach GROUP BY ALL),
per_node AS (
  SELECT o.model_id, o.tree_id, o.ok AND coalesce(v.k, 0) = 1 AS good, CASE WHEN x.is_leaf THEN v.d END AS leaf_depth
  FROM node_ok o JOIN n x USING (model_id, tree_id, node_id)
  LEFT JOIN visits v USING (model_id, tree_id, node_id)
),
shape AS (
  SELECT z.model_id, z.tree_id, z.n_nodes, z.n_leaves,
    bool_and(p.good) AND max(CASE WHEN EXISTS (SELECT 1 FROM n r WHERE r.model_id = z.model_id AND r.tree_id = z.tree_id
                                                 AND r.node_id = 0) THEN 1 ELSE 0 END) = 1 AS well_formed,
    max(p.leaf_depth) AS depth0
  FROM sizes z JOIN per_node p USING (model_id, tree_id) GROUP BY ALL
)"""

_FOREST_SQL = (
    _SHAPE_SQL
    + ","
    + """
fn AS (
  SELECT n.* FROM n JOIN shape USING (model_id, tree_id)
  WHERE shape.well_formed AND n.model_id IN (SELECT model_id FROM models WHERE family = 'RandomForestModel')
),
walk AS (
  SELECT s.sample_id, fn.model_id, fn.tree_id, fn.node_id, ["""
    + ", ".join(f"s.{f}" for f in _F)
    + """] AS x
  FROM s, fn WHERE fn.node_id = 0
  UNION ALL
  SELECT w.sample_id, w.model_id, w.tree_id,
         CASE WHEN w.x[c.feature + 1] <= c.threshold THEN c.left_id ELSE c.right_id END, w.x
  FROM walk w JOIN fn c ON c.model_id = w.model_id AND c.tree_id = w.tree_id AND c.node_id = w.node_id
  WHERE NOT c.is_leaf
),
leaves AS (
  SELECT w.model_id, w.sample_id, c.prediction AS class
  FROM walk w JOIN fn c ON c.model_id = w.model_id AND c.tree_id = w.tree_id AND c.node_id = w.node_id
  WHERE c.is_leaf
),
votes AS (SELECT model_id, sample_id, class, CAST(count(*) AS INTEGER) AS votes FROM leaves GROUP BY ALL),
top AS (SELECT *, max(votes) OVER (PARTITION BY model_id, sample_id) AS most FROM votes),
forest AS (SELECT model_id, sample_id, min(class) AS prediction FROM top WHERE votes = most GROUP BY ALL)"""
)

_ALL_SQL = "WITH RECURSIVE " + ",".join([_SCORABLE_SQL, _TERMS_SQL, _FAMILY_SQL, _LINEAR_SQL, _CLASS_SQL, _FOREST_SQL]) + """,
allp AS (SELECT * FROM lin UNION ALL SELECT * FROM cls UNION ALL SELECT * FROM forest)
"""

LINEAR_PREDICT_SQL = "WITH " + ",".join([_SCORABLE_SQL, _TERMS_SQL, _FAMILY_SQL, _LINEAR_SQL]) + """
SELECT model_id, sample_id, prediction, round_even(prediction, 0) + 0e0 AS predicted_class FROM lin
"""

LOGISTIC_PREDICT_SQL = "WITH " + ",".join([_SCORABLE_SQL, _TERMS_SQL, _FAMILY_SQL, _CLASS_SQL]) + """
SELECT model_id, sample_id, prediction FROM cls
WHERE model_id IN (SELECT model_id FROM models WHERE family = 'LogisticRegressionModel')
"""

NAIVE_BAYES_PREDICT_SQL = "WITH " + ",".join([_SCORABLE_SQL, _TERMS_SQL, _FAMILY_SQL, _CLASS_SQL]) + """
SELECT model_id, sample_id, prediction FROM cls
WHERE model_id IN (SELECT model_id FROM models WHERE family = 'NaiveBayesModel')
"""

FOREST_PREDICT_SQL = "WITH RECURSIVE " + ",".join([_SCORABLE_SQL, _FOREST_SQL]) + """
SELECT model_id, sample_id, prediction FROM forest
"""

FOREST_VOTES_SQL = "WITH RECURSIVE " + ",".join([_SCORABLE_SQL, _FOREST_SQL]) + """
SELECT model_id, sample_id, class, votes FROM votes
"""

BATCH_SCORE_SAMPLES_SQL = _ALL_SQL + "SELECT model_id, sample_id, prediction FROM allp"

STREAM_SCORE_SAMPLES_SQL = "WITH RECURSIVE " + ",".join([_SCORABLE_SQL, _FOREST_SQL]) + """
SELECT sample_id, prediction FROM forest WHERE model_id = 201
"""

_VALID_JOIN = """
v AS (SELECT sample_id, split, quality FROM s WHERE quality BETWEEN 0 AND 9),
sc AS (SELECT p.model_id, v.split, CAST(v.quality AS DOUBLE) AS label, p.prediction FROM allp p JOIN v USING (sample_id)
       WHERE p.prediction IS NOT NULL)
"""

SAVED_MODEL_MSE_SQL = _ALL_SQL.rstrip() + "," + _VALID_JOIN + """
SELECT model_id, split, count(*) AS n, avg((label - prediction) * (label - prediction)) AS mse FROM sc GROUP BY ALL
"""

MODEL_LEADERBOARD_SQL = _ALL_SQL.rstrip() + "," + _VALID_JOIN + """,
e AS (SELECT model_id, label, prediction AS raw, round_even(prediction, 0) + 0e0 AS prediction FROM sc WHERE split = 'validation'),
conf AS (SELECT model_id, label, prediction, count(*) AS n FROM e GROUP BY ALL),
sup AS (SELECT model_id, label, sum(n) AS support, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp FROM conf GROUP BY ALL),
prd AS (SELECT model_id, prediction AS label, sum(n) AS predicted FROM conf GROUP BY ALL),
m AS (
  SELECT s2.*, CASE WHEN coalesce(p.predicted, 0) > 0 THEN s2.tp / p.predicted ELSE 0e0 END AS pr, s2.tp / s2.support AS re
  FROM sup s2 LEFT JOIN prd p ON p.model_id = s2.model_id AND p.label = s2.label
),
f AS (SELECT *, CASE WHEN pr + re > 0 THEN 2e0 * pr * re / (pr + re) ELSE 0e0 END AS f1 FROM m),
w AS (SELECT model_id, CAST(sum(support) AS BIGINT) AS n, sum(re * support) / sum(support) AS accuracy,
             sum(pr * support) / sum(support) AS weighted_precision, sum(f1 * support) / sum(support) AS weighted_f1
      FROM f GROUP BY ALL),
err AS (SELECT model_id, avg((label - raw) * (label - raw)) AS mse FROM e GROUP BY ALL)
SELECT w.model_id, models.family, w.n, w.accuracy, w.weighted_precision, w.weighted_f1, err.mse
FROM w JOIN err USING (model_id) JOIN models USING (model_id)
"""

MODEL_SAVE_RELOAD_SQL = _ALL_SQL + """
SELECT m.model_id, m.family, CAST(count(p.sample_id) AS BIGINT) AS n_scored, CAST(count(p.sample_id) AS BIGINT) AS n_same
FROM models m LEFT JOIN allp p USING (model_id) GROUP BY ALL
"""



FOREST_SHAPE_SQL = "WITH RECURSIVE " + _SHAPE_SQL + """
SELECT model_id, tree_id, n_nodes, n_leaves, CASE WHEN well_formed THEN CAST(depth0 AS INTEGER) END AS depth, well_formed
FROM shape
"""

MODEL_INTEGRITY_CHECK_SQL = "WITH RECURSIVE " + _SHAPE_SQL + """,
t AS (SELECT DISTINCT model_id, label, intercept, coefficients FROM model_terms),
ts AS (
  SELECT model_id, count(*) AS n_terms, count(label) AS n_labeled, count(DISTINCT label) AS n_labels,
    bool_and(coalesce(isfinite(intercept), false) AND coalesce(len(coefficients) = 11, false)
             AND coalesce(list_bool_and(list_transform(coefficients, lambda x: coalesce(isfinite(x), false))), false)) AS rows_ok
  FROM t GROUP BY ALL
),
tr AS (SELECT model_id, count(*) AS n_trees, bool_and(well_formed) AS all_ok FROM shape GROUP BY ALL)
SELECT m.model_id, m.family, CAST(coalesce(ts.n_terms, 0) AS BIGINT) AS n_terms, CAST(coalesce(tr.n_trees, 0) AS BIGINT) AS n_trees,
  coalesce(CASE
    WHEN m.family = 'LinearRegressionModel' THEN coalesce(ts.n_terms, 0) = 1 AND ts.n_labeled = 0 AND coalesce(tr.n_trees, 0) = 0
    WHEN m.family IN ('LogisticRegressionModel', 'NaiveBayesModel') THEN coalesce(ts.n_terms, 0) >= 2
         AND ts.n_labeled = ts.n_terms AND ts.n_labels = ts.n_terms AND coalesce(tr.n_trees, 0) = 0
    WHEN m.family = 'RandomForestModel' THEN coalesce(ts.n_terms, 0) = 0 AND coalesce(tr.n_trees, 0) >= 1 AND tr.all_ok
    ELSE false END AND coalesce(ts.rows_ok, true), false) AS ok
FROM models m LEFT JOIN ts USING (model_id) LEFT JOIN tr USING (model_id)
"""

FOREST_FEATURE_USAGE_SQL = "WITH RECURSIVE " + _SHAPE_SQL + """,
sp AS (
  SELECT n.model_id, n.feature, n.tree_id, n.threshold FROM n JOIN shape USING (model_id, tree_id)
  WHERE shape.well_formed AND NOT n.is_leaf
),
per AS (
  SELECT model_id, feature, count(*) AS n_splits, count(DISTINCT tree_id) AS n_trees,
         min(threshold) AS min_threshold, max(threshold) AS max_threshold
  FROM sp GROUP BY ALL
),
names AS (SELECT * FROM (VALUES """ + ", ".join(f"({i}, '{f}')" for i, f in enumerate(_F)) + """) AS t(feature, feature_name))
SELECT per.model_id, names.feature_name AS feature, per.n_splits,
       per.n_splits / sum(per.n_splits) OVER (PARTITION BY per.model_id) AS share, per.n_trees,
       per.min_threshold, per.max_threshold
FROM per JOIN names USING (feature)
"""

FOREST_LEAF_PROBABILITIES_SQL = (
    "WITH RECURSIVE s AS (SELECT DISTINCT ON (sample_id) * FROM wine_samples WHERE split = 'train' AND quality BETWEEN 0 AND 9 AND "
    + " AND ".join(f"coalesce(isfinite({f}), false)" for f in _F)
    + "),"
    + _FOREST_SQL
    + """,
reached AS (
  SELECT w.model_id, w.tree_id, w.node_id, CAST(s.quality AS DOUBLE) AS class, count(*) AS n
  FROM walk w JOIN fn c USING (model_id, tree_id, node_id) JOIN s USING (sample_id) WHERE c.is_leaf GROUP BY ALL
)
SELECT fn.model_id, fn.tree_id, fn.node_id, coalesce(r.class, fn.prediction) AS class, coalesce(r.n, 0) AS n,
       coalesce(r.n / sum(r.n) OVER (PARTITION BY fn.model_id, fn.tree_id, fn.node_id), 1e0) AS probability
FROM fn LEFT JOIN reached r ON r.model_id = fn.model_id AND r.tree_id = fn.tree_id AND r.node_id = fn.node_id WHERE fn.is_leaf
"""
)

FOREST_CONFIDENCE_REPORT_SQL = (
    "WITH RECURSIVE " + ",".join([_SCORABLE_SQL, _FOREST_SQL.replace("AND n.model_id IN (SELECT model_id FROM models WHERE family = 'RandomForestModel')", "")])
    + """,
given AS (
  SELECT t.model_id, t.votes, count(*) AS n, count_if(s.quality = f.prediction) AS hits
  FROM forest f JOIN top t ON t.model_id = f.model_id AND t.sample_id = f.sample_id AND t.class = f.prediction JOIN s ON s.sample_id = f.sample_id
  WHERE s.quality BETWEEN 0 AND 9 AND s.split = 'validation' GROUP BY ALL
)
SELECT a.model_id, a.votes, a.n, a.hits / a.n AS accuracy, CAST(sum(b.n) AS BIGINT) AS n_at_least, sum(b.hits) / sum(b.n) AS accuracy_at_least
FROM given a JOIN given b ON a.model_id = b.model_id AND b.votes >= a.votes GROUP BY ALL
"""
)

MODEL_PAIR_SIGNIFICANCE_SQL = _ALL_SQL.rstrip() + "," + _VALID_JOIN + """,
r AS (
  SELECT p.model_id, p.sample_id, round_even(p.prediction, 0) = v.quality AS ok
  FROM allp p JOIN v USING (sample_id) WHERE v.split = 'validation' AND p.prediction IS NOT NULL
),
c AS (
  SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS n, count_if(a.ok AND NOT b.ok) AS only_a, count_if(b.ok AND NOT a.ok) AS only_b
  FROM r a JOIN r b ON a.sample_id = b.sample_id AND a.model_id < b.model_id GROUP BY ALL
),
z AS (
  SELECT a.model_id AS model_a, b.model_id AS model_b, coalesce(n, 0) AS n, CAST(coalesce(only_a, 0) AS BIGINT) AS only_a,
         CAST(coalesce(only_b, 0) AS BIGINT) AS only_b, CASE WHEN only_a + only_b > 0 THEN (only_a - only_b) / sqrt(only_a + only_b) END AS z
  FROM models a JOIN models b ON a.model_id < b.model_id LEFT JOIN c ON c.model_a = a.model_id AND c.model_b = b.model_id
)
SELECT *, CASE WHEN z > 1.96 THEN model_a WHEN z < -1.96 THEN model_b END AS better_model FROM z
"""

_GAP = "coalesce(isfinite({f}), false)"
_MEDIANS_SQL = (
    _SCORABLE_SQL.replace("s AS", "known AS", 1) + ", med AS (SELECT count(*) AS n, " + ", ".join(f"quantile_disc({f}, 0.5) AS {f}" for f in _F)
    + " FROM known WHERE split = 'train' AND quality BETWEEN 0 AND 9)"
)
SCORE_INCOMPLETE_SAMPLES_SQL = (
    "WITH RECURSIVE " + _MEDIANS_SQL + ", s AS (SELECT w.sample_id, "
    + ", ".join(f"CASE WHEN {_GAP.format(f='w.' + f)} THEN w.{f} ELSE med.{f} END AS {f}" for f in _F)
    + ", " + " + ".join(f"(NOT {_GAP.format(f='w.' + f)})::INTEGER" for f in _F) + " AS n_replaced"
    + " FROM (SELECT DISTINCT ON (sample_id) * FROM wine_samples) w, med WHERE med.n > 0 AND NOT ("
    + " AND ".join(_GAP.format(f="w." + f) for f in _F) + ")), "
    + ",".join([_TERMS_SQL, _FAMILY_SQL, _LINEAR_SQL, _CLASS_SQL, _FOREST_SQL])
    + """, allp AS (SELECT * FROM lin UNION ALL SELECT * FROM cls UNION ALL SELECT * FROM forest)
SELECT p.model_id, p.sample_id, CAST(s.n_replaced AS INTEGER) AS n_replaced, p.prediction FROM allp p JOIN s USING (sample_id)
"""
)
