"""Persistable models for the four families.

Each model is a ``pyspark.ml`` ``Model`` whose parameters are plain
JSON values, written like any Spark ML stage: ``save_model(model, path)``
stores it and ``load_model(spark, path)`` reads it back in any session. A model scores
the 11 feature columns by name and adds a ``prediction`` column; its
``prediction_expr`` is also used directly to score many models in one pass.

Families:
  * ``TermsLinearModel`` (LinearRegressionModel): intercept + w.x, unrounded.
  * ``ClassScoreModel`` (LogisticRegressionModel, NaiveBayesModel): the
    label of the class with the largest intercept + w.x, ties to the lowest
    label; Naive Bayes gives null for a row with a negative feature.
  * ``VotingForestModel`` (RandomForestModel): each tree votes its leaf's
    class, the most-voted class wins, ties to the lowest (hard vote).
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml import releases
from cellarml.operators import scoring
from cellarml.schema import FAMILIES, FEATURES, FOREST, LINEAR, LOGISTIC, NAIVE_BAYES


def _identity(x):
    return x


class FeatureModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    featureCols = Param(Params._dummy(), "featureCols", "feature columns in model order", TypeConverters.toListString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output column", TypeConverters.toString)
    family = Param(Params._dummy(), "family", "model family name", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(featureCols=list(FEATURES), predictionCol="prediction")

    def prediction_expr(self) -> Column:
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOrDefault(self.predictionCol), self.prediction_expr())


class TermsLinearModel(FeatureModel):
    intercept = Param(Params._dummy(), "intercept", "intercept", TypeConverters.toFloat)
    coefficients = Param(Params._dummy(), "coefficients", "one weight per feature", TypeConverters.toListFloat)

    def __init__(self, intercept: float = 0.0, coefficients: list[float] | None = None) -> None:
        super().__init__()
        self._setDefault(family=LINEAR, intercept=0.0, coefficients=[0.0] * len(FEATURES))
        self._set(intercept=float(intercept))
        if coefficients is not None:
            self._set(coefficients=[float(w) for w in coefficients])

    def prediction_expr(self) -> Column:
        return scoring.linear_score(
            self.getOrDefault(self.intercept), self.getOrDefault(self.coefficients), self.getOrDefault(self.featureCols)
        )


class ClassScoreModel(FeatureModel):
    labels = Param(Params._dummy(), "labels", "class labels", TypeConverters.toListFloat)
    intercepts = Param(Params._dummy(), "intercepts", "per-class intercept or log prior", TypeConverters.toListFloat)
    coefficientMatrix = Param(Params._dummy(), "coefficientMatrix", "per-class weights", _identity)

    def __init__(self, family: str = LOGISTIC, labels=None, intercepts=None, coefficient_matrix=None) -> None:
        super().__init__()
        if family not in (LOGISTIC, NAIVE_BAYES):
            raise ValueError(f"class-score models are {LOGISTIC} or {NAIVE_BAYES}, not {family}")
        self._setDefault(family=family, labels=[], intercepts=[], coefficientMatrix=[])
        self._set(family=family)
        if labels is not None:
            order = sorted(range(len(labels)), key=lambda i: float(labels[i]))
            self._set(
                labels=[float(labels[i]) for i in order],
                intercepts=[float(intercepts[i]) for i in order],
                coefficientMatrix=[[float(w) for w in coefficient_matrix[i]] for i in order],
            )

    def scores_expr(self) -> Column:
        """array of class scores, in ascending label order."""
        return F.expr(
            scoring.class_scores_sql(
                self.getOrDefault(self.intercepts), self.getOrDefault(self.coefficientMatrix), self.getOrDefault(self.featureCols)
            )
        )

    def pick_expr(self, scores_col: str) -> Column:
        """Prediction from a column holding ``scores_expr()``."""
        return F.expr(
            scoring.pick_label_sql(
                self.getOrDefault(self.labels),
                scoring.ident(scores_col),
                self.getOrDefault(self.featureCols),
                nonnegative=self.getOrDefault(self.family) == NAIVE_BAYES,
            )
        )

    def prediction_expr(self) -> Column:
        return scoring.argmax_label(
            self.getOrDefault(self.labels),
            self.getOrDefault(self.intercepts),
            self.getOrDefault(self.coefficientMatrix),
            self.getOrDefault(self.featureCols),
            nonnegative=self.getOrDefault(self.family) == NAIVE_BAYES,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        name = "__class_scores"
        out = dataset.withColumn(name, self.scores_expr())
        return out.withColumn(self.getOrDefault(self.predictionCol), self.pick_expr(name)).drop(name)


class VotingForestModel(FeatureModel):
    nodes = Param(
        Params._dummy(),
        "nodes",
        "rows [tree_id, node_id, feature, threshold, left_id, right_id, prediction]",
        _identity,
    )

    def __init__(self, nodes: list | None = None) -> None:
        super().__init__()
        self._setDefault(family=FOREST, nodes=[])
        if nodes is not None:
            self._set(nodes=[list(n) for n in nodes])

    def trees(self) -> list[scoring.Tree]:
        by_tree: dict[int, scoring.Tree] = {}
        for tree_id, node_id, feature, threshold, left, right, prediction in self.getOrDefault(self.nodes):
            by_tree.setdefault(int(tree_id), {})[int(node_id)] = (
                None if feature is None else int(feature),
                threshold,
                left,
                right,
                prediction,
            )
        return [by_tree[k] for k in sorted(by_tree)]

    def node_arrays(self):
        from cellarml.operators.forest_udf import NodeArrays

        return NodeArrays(self.trees())

    def prediction_expr(self) -> Column:
        from cellarml.operators.forest_udf import prediction_column

        return prediction_column(self.node_arrays(), self.getOrDefault(self.featureCols))

    def votes_expr(self) -> tuple[list[float], Column]:
        """(classes, array<int> of votes per class) for each row."""
        from cellarml.operators.forest_udf import votes_column

        arrays = self.node_arrays()
        return [float(c) for c in arrays.classes], votes_column(arrays, self.getOrDefault(self.featureCols))

    def num_trees(self) -> int:
        return len({int(n[0]) for n in self.getOrDefault(self.nodes)})

    def describe(self, spark: SparkSession) -> DataFrame:
        """The forest as a node table: tree_id, node_id, is_leaf, feature, threshold,
        left_id, right_id, prediction (split fields null at leaves, prediction null at splits)."""
        rows = [
            (int(t), int(n), f is None, None if f is None else int(f), None if f is None else float(thr),
             None if f is None else int(l), None if f is None else int(r), None if f is not None else float(p))
            for t, n, f, thr, l, r, p in self.getOrDefault(self.nodes)
        ]
        return spark.createDataFrame(
            rows,
            "tree_id int, node_id int, is_leaf boolean, feature int, threshold double, left_id int, right_id int, prediction double",
        )


_CLASS_FAMILY = {
    "TermsLinearModel": LINEAR,
    "VotingForestModel": FOREST,
}


def check_family(model_type: str | None) -> str:
    """The family a requested type names (case and blanks ignored); None means linear."""
    if model_type is None:
        return LINEAR
    wanted = model_type.strip().lower()
    for fam in FAMILIES:
        if fam.lower() == wanted:
            return fam
    raise ValueError(f"unknown model type {model_type!r}; valid types are {', '.join(FAMILIES)}")


def saved_family(spark: SparkSession, path: str) -> str:
    return _family(path, DefaultParamsReader.loadMetadata(releases.current(path), spark.sparkContext))


def _family(path: str, meta: dict) -> str:
    cls = meta["class"].rsplit(".", 1)[-1]
    if cls == "ClassScoreModel":
        return meta["paramMap"].get("family") or meta["defaultParamMap"].get("family")
    if cls not in _CLASS_FAMILY:
        raise ValueError(f"{path} holds a {meta['class']}, not a model of this library")
    return _CLASS_FAMILY[cls]


def save_model(model: FeatureModel, path: str, overwrite: bool = False) -> None:
    """Save a model for ``load_model``; an existing directory is an error unless ``overwrite``.

    A model that is replaced stays readable until the new one is complete.
    """
    if not overwrite and releases.is_taken(path):
        raise FileExistsError(f"{path} already exists")
    version = releases.new_version(path)
    model.write().save(version)
    releases.release(path, version)


def load_model(spark: SparkSession, path: str, model_type: str | None = None) -> FeatureModel:
    """Load a saved model; with ``model_type``, refuse a model of another family."""
    folder = releases.current(path)
    meta = DefaultParamsReader.loadMetadata(folder, spark.sparkContext)
    family = _family(path, meta)
    if model_type is not None:
        wanted = check_family(model_type)
        if wanted != family:
            raise ValueError(
                f"{path} holds a {family}, not a {wanted}; valid types are {', '.join(FAMILIES)}"
            )
    cls = {"TermsLinearModel": TermsLinearModel, "ClassScoreModel": ClassScoreModel, "VotingForestModel": VotingForestModel}[
        meta["class"].rsplit(".", 1)[-1]
    ]
    return cls.read().session(spark).load(folder)
