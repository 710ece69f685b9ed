"""Exchanged feature values and what they cost each model, against plain loops."""

import random

import numpy as np
import pytest

from cellarml.operators.catalog import catalog_entries, catalog_groups
from cellarml.operators.importance import with_next
from cellarml.operators.requested_classes import class_function
from cellarml.operators.samples import valid_samples
from cellarml.plans.catalog import model_feature_importance
from cellarml.schema import FEATURES, NAIVE_BAYES
from cellarml.sources.tables import read_table


@pytest.mark.parametrize("n", [0, 1, 2, 500])
def test_each_row_gets_the_next_one_across_partitions(spark, n):
    r = random.Random(n)
    ids = r.sample(range(-(10**12), 10**12), n)
    rows = [(i, k * 1.5, None if k % 7 == 0 else str(k)) for k, i in enumerate(ids)]
    got = with_next(spark.createDataFrame(rows, "sample_id long, a double, b string").repartition(7), ["a", "b"]).collect()
    order = sorted(rows)
    want = {row[0]: following[1:] for row, following in zip(order, order[1:] + order[:1])}
    assert {g["sample_id"]: tuple(g["following"]) for g in got} == want and len(got) == n


def test_importance_equals_a_loop_over_the_samples(spark, tables):
    samples = valid_samples(read_table(spark, tables, "wine_samples"), ["split"]).where("split = 'validation'").orderBy("sample_id").collect()
    x, y = np.array([[s[f] for f in FEATURES] for s in samples]), np.array([s["quality"] for s in samples])
    want = {}
    for group in catalog_groups(*[read_table(spark, tables, t) for t in ("models", "model_terms", "forest_nodes")]):
        for model_id, model in catalog_entries(group):
            predict = class_function(model)

            def accuracy(values):
                right = predict(values) == y
                if model.getOrDefault("family") == NAIVE_BAYES:
                    right &= (values >= 0).all(axis=1)
                return right.mean()

            for k, feature in enumerate(FEATURES):
                changed = x.copy()
                changed[:, k] = np.roll(x[:, k], -1)
                want[model_id, feature] = (len(y), accuracy(x), accuracy(changed))
    got = {(r["model_id"], r["feature"]): r for r in model_feature_importance(spark, tables).collect()}
    assert got.keys() == want.keys()
    for key, (n, accuracy, exchanged) in want.items():
        r = got[key]
        assert (r["n"], r["accuracy"], r["exchanged_accuracy"]) == pytest.approx((n, accuracy, exchanged))
        assert r["importance"] == pytest.approx(accuracy - exchanged)
    unused = {(m, f) for m in (201, 202, 203) for f in FEATURES} - {(r["model_id"], FEATURES[r["feature"]]) for r in read_table(spark, tables, "forest_nodes").where("NOT is_leaf").select("model_id", "feature").distinct().collect()}
    assert unused and all(got[key]["importance"] == 0 for key in unused)
