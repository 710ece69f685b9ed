"""Score each row with the one model that its request names.

The rows of a batch are grouped by model and each group is scored at once, so
work follows the requested pairs of model and file, not models times files.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarml.functions.shipping import ship_by_value
from cellarml.operators.models import ClassScoreModel, FeatureModel, TermsLinearModel, VotingForestModel
from cellarml.schema import FEATURES

ship_by_value(__name__)


def _sums(x: np.ndarray, intercepts: list[float], weights: list[list[float]]) -> np.ndarray:
    """intercept + weights.x for each row and each set of weights, added in feature order as the SQL scoring does."""
    out = np.tile(np.array(intercepts, dtype=float), (len(x), 1))
    for i, column in enumerate(np.array(weights, dtype=float).T):
        out += x[:, i : i + 1] * column
    return out


def class_function(model: FeatureModel) -> Callable[[np.ndarray], np.ndarray]:
    """The class that a model gives each row of a feature matrix.

    Linear output is rounded half to even; class-score models give the label of
    the largest score, the lowest on a tie, also for rows with negative features.
    """
    if isinstance(model, VotingForestModel):
        return model.node_arrays().predict
    if isinstance(model, TermsLinearModel):
        intercept, weights = model.getOrDefault(model.intercept), model.getOrDefault(model.coefficients)
        return lambda x: np.rint(_sums(x, [intercept], [weights])[:, 0]) + 0.0
    if isinstance(model, ClassScoreModel):
        labels = np.array(model.getOrDefault(model.labels))
        intercepts, matrix = model.getOrDefault(model.intercepts), model.getOrDefault(model.coefficientMatrix)
        return lambda x: labels[np.argmax(_sums(x, intercepts, matrix), axis=1)]
    raise TypeError(f"no scoring for {type(model).__name__}")


def requested_class(models: dict[int, FeatureModel], model_id: str = "model_id") -> Column:
    """The class given to each row by the model in its column ``model_id``, which must be one of ``models``."""
    functions = {mid: class_function(model) for mid, model in models.items()}

    @F.pandas_udf("double")
    def predict(ids: pd.Series, *features: pd.Series) -> pd.Series:
        x = np.column_stack([f.to_numpy(dtype=float) for f in features])
        out = np.empty(len(ids))
        for mid in ids.unique():
            mine = (ids == mid).to_numpy()
            out[mine] = functions[mid](x[mine])
        return pd.Series(out)

    return predict(F.col(model_id), *[F.col(f).cast("double") for f in FEATURES])
