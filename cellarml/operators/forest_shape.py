"""Shape checks of stored trees: size, depth and well-formedness.

Each tree is checked in one pandas call (``applyInPandas`` grouped by
model and tree). A tree is one model component: small by construction and
needed whole to follow its links, so grouping by tree never gathers data
rows into a task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.functions.shipping import ship_by_value
from cellarml.schema import FEATURES

ship_by_value(__name__)

SHAPE_SCHEMA = "model_id long, tree_id int, n_nodes long, n_leaves long, depth int, well_formed boolean"


def _present(v) -> bool:
    return v is not None and not pd.isna(v)


def check_tree(nodes: dict) -> tuple[bool, int | None]:
    """(well_formed, depth) of one tree given node_id -> record with is_leaf,
    feature, threshold, left_id, right_id and prediction attributes.

    Well formed: node 0 exists; every split has a feature in 0..10, a
    threshold and two children in the tree; every leaf has a class and no
    children; every node is reached from node 0 exactly once. Depth is the
    most edges from node 0 to a leaf, None when the tree is not well formed.
    """
    n_features = len(FEATURES)
    ok = 0 in nodes
    for r in nodes.values():
        if bool(r.is_leaf):
            ok = ok and _present(r.prediction) and not _present(r.left_id) and not _present(r.right_id)
        else:
            ok = (
                ok
                and _present(r.feature)
                and 0 <= int(r.feature) < n_features
                and _present(r.threshold)
                and _present(r.left_id)
                and _present(r.right_id)
                and int(r.left_id) in nodes
                and int(r.right_id) in nodes
            )
        if not ok:
            return False, None
    visits = dict.fromkeys(nodes, 0)
    stack = [(0, 0)]
    deepest = 0
    while stack:
        node_id, d = stack.pop()
        visits[node_id] += 1
        if visits[node_id] > 1:
            return False, None
        r = nodes[node_id]
        if bool(r.is_leaf):
            deepest = max(deepest, d)
        else:
            stack.append((int(r.left_id), d + 1))
            stack.append((int(r.right_id), d + 1))
    if any(v != 1 for v in visits.values()):
        return False, None
    return True, deepest


def _check_tree(pdf: pd.DataFrame) -> pd.DataFrame:
    nodes = {int(r.node_id): r for r in pdf.itertuples(index=False)}
    ok, depth = check_tree(nodes)
    first = pdf.iloc[0]
    return pd.DataFrame(
        {
            "model_id": [int(first.model_id)],
            "tree_id": [int(first.tree_id)],
            "n_nodes": [len(nodes)],
            "n_leaves": [int(sum(bool(r.is_leaf) for r in nodes.values()))],
            "depth": pd.array([depth], dtype="Int32"),
            "well_formed": [bool(ok)],
        }
    )


def tree_shapes(nodes: DataFrame) -> DataFrame:
    """One row per (model_id, tree_id); repeated node rows are copies and count once."""
    cols = ["model_id", "tree_id", "node_id", "is_leaf", "feature", "threshold", "left_id", "right_id", "prediction"]
    distinct = nodes.select(*cols).dropDuplicates(["model_id", "tree_id", "node_id"])
    return distinct.groupBy("model_id", "tree_id").applyInPandas(_check_tree, SHAPE_SCHEMA)


def forest_health(nodes: DataFrame) -> DataFrame:
    """Per forest model: number of trees and whether every tree is well formed."""
    return tree_shapes(nodes).groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_trees"), F.min(F.col("well_formed").cast("int")).alias("all_well_formed")
    )
