"""Prediction expressions for linear and class-score models.

A model's parameters are small and bounded by its shape (11 weights per
class), never by the data, so they are turned into ordinary Spark SQL
expressions: literals times columns. Scoring then runs inside whole-stage
generated code with no Python worker and no shuffle. Expressions are built
as SQL text and parsed once per model. Forests are scored in Arrow batches
(see ``forest_udf``); ``Tree`` is the in-memory form of one stored tree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarml.schema import FEATURES


def num(x: float) -> str:
    """A double literal in Spark SQL that parses back to exactly ``x``."""
    x = float(x)
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(x):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"{x!r}D" if x >= 0 else f"(-{(-x)!r}D)"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def linear_sql(intercept: float, coefficients: Sequence[float], features: Sequence[str] = FEATURES) -> str:
    if len(coefficients) != len(features):
        raise ValueError(f"expected {len(features)} coefficients, got {len(coefficients)}")
    total = num(intercept)
    for w, f in zip(coefficients, features):
        total = f"({total} + {num(w)} * CAST({ident(f)} AS DOUBLE))"
    return total


def linear_score(intercept: float, coefficients: Sequence[float], features: Sequence[str] = FEATURES) -> Column:
    """intercept + sum of coefficients[i] * feature i."""
    return F.expr(linear_sql(intercept, coefficients, features))


def class_scores_sql(
    intercepts: Sequence[float], coefficients: Sequence[Sequence[float]], features: Sequence[str] = FEATURES
) -> str:
    """array(score of class 1, ..., score of class k), classes in label order."""
    if not intercepts:
        raise ValueError("a class-score model needs at least one class")
    return "array(" + ", ".join(linear_sql(b, w, features) for b, w in zip(intercepts, coefficients)) + ")"


def pick_label_sql(labels: Sequence[float], scores: str, features: Sequence[str] = FEATURES, nonnegative: bool = False) -> str:
    """Label of the largest score; labels ascend, so the first maximum is the lowest label.

    With ``nonnegative`` (multinomial Naive Bayes) a row with a negative
    feature has no prediction.
    """
    label_array = "array(" + ", ".join(num(c) for c in labels) + ")"
    pred = f"element_at({label_array}, CAST(array_position({scores}, array_max({scores})) AS INT))"
    if nonnegative:
        ok = " AND ".join(f"{ident(f)} >= 0" for f in features)
        pred = f"CASE WHEN {ok} THEN {pred} END"
    return pred


def argmax_label(
    labels: Sequence[float],
    intercepts: Sequence[float],
    coefficients: Sequence[Sequence[float]],
    features: Sequence[str] = FEATURES,
    nonnegative: bool = False,
) -> Column:
    """Label of the class with the largest score, ties to the lowest label (labels ascending)."""
    scores = "(" + class_scores_sql(intercepts, coefficients, features) + ")"
    return F.expr(pick_label_sql(labels, scores, features, nonnegative))


Tree = dict  # node_id -> (feature, threshold, left_id, right_id, prediction); feature None at leaves
