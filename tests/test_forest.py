"""Forest scoring by hard vote, against hand-made trees and a brute-force walk."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarml.operators import forest_udf
from cellarml.operators.catalog import build_model, score_models
from cellarml.operators.forest_udf import NodeArrays
from cellarml.operators.models import VotingForestModel
from cellarml.schema import FEATURES

F01, F02, F11 = 0, 1, 10

# Three trees; rows [tree_id, node_id, feature, threshold, left_id, right_id, prediction].
FIXED_FOREST = [
    [0, 0, F01, 0.5, 1, 2, None], [0, 1, None, None, None, None, 4.0], [0, 2, F01, 1.0, 3, 4, None],
    [0, 3, None, None, None, None, 5.0], [0, 4, None, None, None, None, 6.0],
    [1, 0, F02, 0.75, 1, 2, None], [1, 1, None, None, None, None, 5.0], [1, 2, None, None, None, None, 6.0],
    [2, 0, F11, 0.25, 1, 2, None], [2, 1, None, None, None, None, 4.0], [2, 2, F11, 0.75, 3, 4, None],
    [2, 3, None, None, None, None, 5.0], [2, 4, None, None, None, None, 7.0],
]


def _rows(spark, triples):
    rows = []
    for i, (a, b, c) in enumerate(triples):
        x = [1.0] * 11
        x[F01], x[F02], x[F11] = a, b, c
        rows.append((i, *x))
    return spark.createDataFrame(rows, "id long, " + ", ".join(f"{f} double" for f in FEATURES))


def test_fixed_forest_majority_threshold_and_tie(spark):
    df = _rows(spark, [(1.5, 1.0, 0.5), (0.75, 0.75, 0.25), (0.5, 1.0, 1.0)])
    model = VotingForestModel(FIXED_FOREST)
    got = [r["prediction"] for r in model.transform(df).orderBy("id").collect()]
    assert got == [6.0, 5.0, 4.0]


def _walk(tree, x):
    node = 0
    while tree[node][0] is not None:
        f, t, left, right, _ = tree[node]
        node = left if x[f] <= t else right
    return tree[node][4]


def _random_tree(rng, depth):
    nodes, counter = {}, [0]

    def grow(d):
        me = counter[0]
        counter[0] += 1
        if d == depth or rng.random() < 0.2:
            nodes[me] = (None, None, None, None, float(rng.randint(3, 8)))
            return me
        nodes[me] = None
        left, right = grow(d + 1), grow(d + 1)
        nodes[me] = (rng.randrange(11), round(rng.uniform(0, 2), 3), left, right, None)
        return me

    grow(0)
    return nodes


def test_vectorised_walk_matches_brute_force():
    rng = random.Random(3)
    trees = [_random_tree(rng, 4) for _ in range(25)]
    arrays = NodeArrays(trees)
    x = np.array([[rng.choice([0.0, 0.5, 1.0, 1.5, rng.uniform(0, 2)]) for _ in range(11)] for _ in range(300)])
    got = arrays.predict(x)
    for row, pred in zip(x, got):
        votes = {}
        for t in trees:
            c = _walk(t, row)
            votes[c] = votes.get(c, 0) + 1
        best = max(votes.values())
        assert pred == min(c for c, v in votes.items() if v == best)


def test_malformed_trees_cast_no_vote(spark):
    from pyspark.sql import Row

    good = [Row(tree_id=n[0], node_id=n[1], is_leaf=n[2] is None, feature=n[2], threshold=n[3], left_id=n[4], right_id=n[5],
                prediction=n[6]) for n in FIXED_FOREST]
    # A fourth tree whose root points at a missing child (made up for the test).
    broken = [Row(tree_id=3, node_id=0, is_leaf=False, feature=0, threshold=0.1, left_id=1, right_id=9, prediction=None),
              Row(tree_id=3, node_id=1, is_leaf=True, feature=None, threshold=None, left_id=None, right_id=None, prediction=9.0)]
    model = build_model("RandomForestModel", [], good + broken)
    assert model.num_trees() == 3


def test_trained_forest_node_table_reproduces_spark_trees(spark, scratch):
    """Pins the saved-tree format: walking our node table gives each Spark tree's prediction."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    from cellarml.operators.training import node_table

    rng = random.Random(11)
    rows = []
    for i in range(400):
        x = [round(rng.uniform(0, 3), 2) for _ in range(11)]
        rows.append((i, *x, float(min(9, int(x[0] + x[1])))))
    df = spark.createDataFrame(rows, "id long, " + ", ".join(f"{f} double" for f in FEATURES) + ", label double")
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)
    fitted = RandomForestClassifier(numTrees=5, maxDepth=3, seed=1).fit(data)
    fitted.write().save(f"{scratch}/rf")
    nodes = node_table(spark.read.parquet(f"{scratch}/rf/data")).collect()
    model = VotingForestModel([[n.tree_id, n.node_id, n.feature, n.threshold, n.left_id, n.right_id, n.prediction] for n in nodes])
    trees = model.trees()
    pdf = data.toPandas()
    for k, spark_tree in enumerate(fitted.trees):
        theirs = [r["prediction"] for r in spark_tree.transform(data).orderBy("id").collect()]
        ours = [_walk(trees[k], list(row[FEATURES])) for _, row in pdf.sort_values("id").iterrows()]
        assert ours == theirs


def test_score_models_one_row_per_model(spark):
    df = _rows(spark, [(1.5, 1.0, 0.5), (0.75, 0.75, 0.25)])
    from cellarml.operators.models import TermsLinearModel

    out = score_models(df, [(1, VotingForestModel(FIXED_FOREST)), (2, TermsLinearModel(1.0, [1.0] + [0.0] * 10))], ["id"])
    got = {(r["id"], r["model_id"]): r["prediction"] for r in out.collect()}
    assert got == {(0, 1): 6.0, (1, 1): 5.0, (0, 2): 2.5, (1, 2): 1.75}


def test_soft_vote_can_differ_from_the_hard_vote(spark):
    from cellarml.operators.forest_leaves import leaf_distributions, soft_votes
    from cellarml.operators.models import VotingForestModel
    from cellarml.schema import FEATURES

    # Two trees of one leaf, and one that splits on the first feature.
    leaf = lambda tree, node, label: [tree, node, None, None, None, None, label]
    forest = VotingForestModel([leaf(0, 0, 5.0), leaf(1, 0, 5.0), [2, 0, 0, 0.5, 1, 2, None], leaf(2, 1, 5.0), leaf(2, 2, 6.0)])
    columns = ", ".join(f"{f} double" for f in FEATURES)
    rows = [(i, float(i >= 11), *[0.0] * 10, 6 if i >= 11 else 5) for i in range(20)]
    samples = spark.createDataFrame(rows, f"sample_id long, {columns}, quality int")
    leaves = leaf_distributions(samples, {7: forest})
    got = {r["sample_id"]: r for r in soft_votes(samples, {7: forest}, leaves).collect()}
    hard = {r["sample_id"]: r["prediction"] for r in forest.transform(samples).collect()}
    assert hard[15] == 5.0 and got[15]["prediction"] == 6.0
    assert abs(got[15]["probability"][6] - (2 * 9 / 20 + 1) / 3) < 1e-12


def test_rows_walk_the_trees_in_blocks(monkeypatch):
    leaf = lambda grade: (None, None, None, None, grade)
    arrays = NodeArrays([{0: (1, 0.5, 1, 2, None), 1: leaf(5.0), 2: (0, 2.0, 3, 4, None), 3: leaf(6.0), 4: leaf(7.0)}, {0: leaf(7.0)}, {0: (0, 2.0, 2, 1, None), 1: leaf(7.0), 2: leaf(6.0)}])
    x = np.array([[1.0, 0.5], [2.0, 0.6], [3.0, 0.6], [np.nan, np.nan], [3.0, 0.1]])
    monkeypatch.setattr(forest_udf, "BLOCK_ROWS", 2)
    assert arrays.predict(x).tolist() == [5.0, 6.0, 7.0, 7.0, 7.0] and arrays.predict(x[:0]).tolist() == []
