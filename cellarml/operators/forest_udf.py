"""Vectorised hard-vote forest scoring in Arrow batches.

A forest of 60 depth-4 trees as SQL ``CASE`` expressions exceeds the JVM's
64 KB limit for one generated method, so Spark would give up whole-stage
code generation for the stage. Instead the trees are flattened into NumPy
node arrays (size set by the model, not the data) and every batch of rows
walks all trees at once: one gather per tree level, then a vote count per
class. The function runs as a scalar ``pandas_udf``: rows stay in their
partitions and nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarml.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Rows that walk the trees together; so few that their places in all trees stay in a core's cache.
BLOCK_ROWS = 1_000


class NodeArrays:
    """All trees of a forest in flat arrays; leaves point to themselves."""

    def __init__(self, trees: list[dict]):
        classes = sorted({float(n[4]) for t in trees for n in t.values() if n[0] is None})
        self.classes = np.array(classes, dtype=np.float64)
        slot = {c: i for i, c in enumerate(classes)}
        feature, threshold, left, right, leaf_slot, roots = [], [], [], [], [], []
        depth = 0
        for tree in trees:
            offset = len(feature)
            index = {node_id: offset + i for i, node_id in enumerate(sorted(tree))}
            roots.append(index[0])
            for node_id in sorted(tree):
                f, thr, lft, rgt, pred = tree[node_id]
                me = index[node_id]
                if f is None:
                    feature.append(0)
                    threshold.append(0.0)
                    left.append(me)
                    right.append(me)
                    leaf_slot.append(slot[float(pred)])
                else:
                    feature.append(int(f))
                    threshold.append(float(thr))
                    left.append(index[int(lft)])
                    right.append(index[int(rgt)])
                    leaf_slot.append(-1)
            depth = max(depth, _depth(tree))
        self.feature = np.array(feature, dtype=np.int64)
        self.threshold = np.array(threshold, dtype=np.float64)
        self.children = np.column_stack([right, left]).astype(np.int64).ravel()
        self.leaf_slot = np.array(leaf_slot, dtype=np.int64)
        self.roots = np.array(roots, dtype=np.int64)
        self.depth = depth

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Position of the leaf that each row reaches in each tree, shape (rows, trees)."""
        values, row = np.ascontiguousarray(x).ravel(), np.arange(x.shape[0])[:, None] * x.shape[1]
        idx = np.broadcast_to(self.roots, (x.shape[0], len(self.roots)))
        for _ in range(self.depth):
            # NaN compares false and goes right, as in Spark SQL.
            left = values.take(row + self.feature.take(idx)) <= self.threshold.take(idx)
            idx = self.children.take(2 * idx + left)
        return idx

    def votes(self, x: np.ndarray) -> np.ndarray:
        """Vote counts, shape (rows, classes), for a (rows, features) matrix."""
        n = x.shape[0]
        slots = self.leaf_slot[self.leaves(x)]
        k = len(self.classes)
        flat = (np.arange(n)[:, None] * k + slots).ravel()
        return np.bincount(flat, minlength=n * k).reshape(n, k)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Most-voted class; argmax takes the first maximum, i.e. the lowest class."""
        blocks = (x[k : k + BLOCK_ROWS] for k in range(0, x.shape[0], BLOCK_ROWS))
        return np.concatenate([np.zeros(0), *(self.classes[np.argmax(self.votes(block), axis=1)] for block in blocks)])


def _depth(tree: dict) -> int:
    best, stack, seen = 0, [(0, 0)], 0
    while stack:
        node_id, d = stack.pop()
        seen += 1
        if seen > len(tree):
            raise ValueError("tree links do not form a tree")
        f, _, lft, rgt, _ = tree[node_id]
        if f is None:
            best = max(best, d)
        else:
            stack += [(int(lft), d + 1), (int(rgt), d + 1)]
    return best


def _matrix(columns: tuple[pd.Series, ...]) -> np.ndarray:
    return np.column_stack([c.to_numpy(dtype=np.float64, na_value=np.nan) for c in columns])


def prediction_udf(arrays: NodeArrays):
    @F.pandas_udf(T.DoubleType())
    def forest_prediction(*columns: pd.Series) -> pd.Series:
        return pd.Series(arrays.predict(_matrix(columns)))

    return forest_prediction


def votes_udf(arrays: NodeArrays):
    """Votes per class (in ``arrays.classes`` order) as array<int>."""

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def forest_votes(*columns: pd.Series) -> pd.Series:
        v = arrays.votes(_matrix(columns)).astype(np.int32)
        return pd.Series(list(v))

    return forest_votes


def prediction_column(arrays: NodeArrays, features: list[str]) -> Column:
    return prediction_udf(arrays)(*[F.col(f).cast("double") for f in features])


def votes_column(arrays: NodeArrays, features: list[str]) -> Column:
    return votes_udf(arrays)(*[F.col(f).cast("double") for f in features])
