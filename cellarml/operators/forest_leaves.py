"""Class distributions of forest leaves, and soft voting with them.

Stored trees keep one class per leaf. Walking graded samples through the trees
gives each leaf the share of every class among the samples that reach it. Each
batch of samples is reduced to counts per leaf and class before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarml.functions.shipping import ship_by_value
from cellarml.operators.forest_udf import NodeArrays
from cellarml.operators.models import VotingForestModel
from cellarml.schema import FEATURES, LABEL

ship_by_value(__name__)

CLASSES = 10


def leaf_distributions(samples: DataFrame, forests: dict[int, VotingForestModel]) -> DataFrame:
    """(model_id, position, tree_id, node_id, class, n, probability) of every leaf and class that reaches it.

    ``samples`` has the features and a quality of 0 to 9. A leaf that no sample
    reaches has its stored class with n = 0 and probability 1. ``position`` is
    the leaf's place in the forest's node arrays.
    """
    arrays = {mid: forest.node_arrays() for mid, forest in forests.items()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, quality = batch[FEATURES].to_numpy(dtype=float), batch[LABEL].to_numpy(dtype=np.int64)
            for mid, forest in arrays.items():
                found, n = np.unique(forest.leaves(x) * CLASSES + quality[:, None], return_counts=True)
                yield pd.DataFrame({"model_id": mid, "position": found // CLASSES, "class": (found % CLASSES).astype(float), "n": n})

    counted = samples.select(*FEATURES, LABEL).mapInPandas(count, "model_id long, position long, class double, n long")
    counted = counted.groupBy("model_id", "position", "class").agg(F.sum("n").alias("n"))
    leaves = []
    for mid, forest in forests.items():
        nodes = sorted(forest.getOrDefault(forest.nodes), key=lambda n: (int(n[0]), int(n[1])))
        leaves += [(mid, at, int(n[0]), int(n[1]), float(n[6])) for at, n in enumerate(nodes) if n[2] is None]
    stored = samples.sparkSession.createDataFrame(leaves, "model_id long, position long, tree_id int, node_id int, stored double")
    reached = F.sum("n").over(Window.partitionBy("model_id", "position"))  # at most ten rows
    return stored.join(counted, ["model_id", "position"], "left").select(
        "model_id", "position", "tree_id", "node_id",
        F.coalesce("class", "stored").alias("class"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("n") / reached, F.lit(1.0)).alias("probability"),
    )


def soft_vote(forest: NodeArrays, shares: np.ndarray) -> Column:
    """Mean over the trees of the class shares (positions by classes) of the leaf that each row reaches."""

    @F.pandas_udf("array<double>")
    def probability(*features: pd.Series) -> pd.Series:
        at = forest.leaves(np.column_stack([f.to_numpy(dtype=float) for f in features]))
        return pd.Series(list(sum(shares[tree] for tree in at.T) / at.shape[1]))

    return probability(*[F.col(f).cast("double") for f in FEATURES])


def soft_votes(samples: DataFrame, forests: dict[int, VotingForestModel], leaves: DataFrame) -> DataFrame:
    """(model_id, sample_id, prediction, probability): the most probable class, ties to the lowest."""
    tables = {mid: np.zeros((len(forest.getOrDefault(forest.nodes)), CLASSES)) for mid, forest in forests.items()}
    for r in leaves.select("model_id", "position", "class", "probability").toLocalIterator():  # bounded by the stored nodes
        tables[r["model_id"]][r["position"], int(r["class"])] = r["probability"]
    votes = [
        F.struct(F.lit(mid).cast("bigint").alias("model_id"), soft_vote(forest.node_arrays(), tables[mid]).alias("probability"))
        for mid, forest in forests.items()
    ]
    if not votes:
        return samples.sparkSession.createDataFrame([], "model_id long, sample_id long, prediction double, probability array<double>")
    voted = samples.select("sample_id", F.explode(F.array(*votes)).alias("v")).select("v.model_id", "sample_id", "v.probability")
    best = F.array_position("probability", F.array_max("probability")) - 1
    return voted.select("model_id", "sample_id", best.cast("double").alias("prediction"), "probability")
