"""Training: gradient descent, least squares and Naive Bayes against brute-force NumPy."""

import math
import random
from decimal import Decimal, localcontext

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarml.operators import training as tr
from cellarml.plans import training as jobs
from cellarml.schema import FEATURES

COLS = ", ".join(f"{f} double" for f in FEATURES) + ", quality int"


def _data(spark, n=300, seed=5, negative=False):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        x = [round(rng.uniform(-1 if negative else 0, 2), 3) for _ in range(11)]
        q = int(min(9, max(0, round(2 + x[0] + 2 * x[1] - x[10] + rng.uniform(-0.5, 0.5)))))
        rows.append((*x, q))
    return rows, spark.createDataFrame(rows, COLS)


def _row_by_row_descent(rows, iterations, step, tol, digits=400):
    """The same steps over the rows themselves, in decimals of so many digits; also the mean squared error."""
    with localcontext(prec=digits):
        data = [([Decimal(repr(float(v))) for v in r[:11]], Decimal(int(r[11]))) for r in rows]
        w, n = [Decimal(0)] * 11, len(data)
        for t in range(1, iterations + 1):
            slope = [Decimal(0)] * 11
            for x, y in data:
                off = sum(a * b for a, b in zip(w, x)) - y
                slope = [s + off * v for s, v in zip(slope, x)]
            now = [a - Decimal(repr(step)) / Decimal(t).sqrt() * s / n for a, s in zip(w, slope)]
            moved = sum((a - b) ** 2 for a, b in zip(now, w)).sqrt()
            w = now
            if t >= 2 and moved < Decimal(repr(tol)) * max(sum(a * a for a in w).sqrt(), 1):
                break
        error = sum((y - sum(a * b for a, b in zip(w, x))) ** 2 for x, y in data) / n
        return [float(a) for a in w], t, float(error)


def test_gradient_descent_matches_row_by_row_loop(spark):
    rows, df = _data(spark, 60)
    _, summary = tr.train_linear(df, iterations=200, step=0.1, tol=0.001)
    assert (summary["weights"], summary["iterations"]) == _row_by_row_descent(rows, 200, 0.1, 0.001, 60)[:2]
    assert summary["train_mse"] == pytest.approx(_row_by_row_descent(rows, 200, 0.1, 0.001, 60)[2], rel=1e-12)
    assert summary["n"] == len(rows)


def test_gradient_descent_survives_weights_that_grow_and_shrink(spark):
    """Features of a few hundred make the first steps diverge; the result is still that of exact arithmetic."""
    r = random.Random(12)
    rows = [(*(round(r.uniform(0, 10), 2) for _ in range(9)), round(r.uniform(5, 250), 1), round(r.uniform(8, 14), 1), r.randint(3, 9)) for _ in range(12)]
    _, summary = tr.train_linear(spark.createDataFrame(rows, COLS))
    weights, steps, error = _row_by_row_descent(rows, 1000, 0.001, 0.001)
    assert summary["iterations"] == steps and summary["weights"] == weights
    assert summary["train_mse"] == pytest.approx(error, rel=1e-12)


def test_divergence_is_an_error(spark):
    rows = [tuple([1000.0] * 11) + (5,)] * 5
    df = spark.createDataFrame(rows, COLS)
    with pytest.raises(ArithmeticError):
        tr.train_linear(df, iterations=1000, step=10.0)


def test_least_squares_matches_numpy(spark):
    rows, df = _data(spark)
    X = np.array([r[:11] for r in rows])
    y = np.array([r[11] for r in rows], dtype=float)
    _, s = tr.train_linear_normal(df)
    w = np.linalg.lstsq(X, y, rcond=None)[0]
    assert np.allclose(s["weights"], w, rtol=1e-8, atol=1e-10)
    assert s["train_mse"] == pytest.approx(float(np.mean((y - X @ w) ** 2)), rel=1e-8)


def test_naive_bayes_closed_form(spark):
    rows, df = _data(spark, negative=True)
    terms = {r["label"]: r for r in tr.naive_bayes_terms(df).collect()}
    kept = [r for r in rows if min(r[:11]) >= 0]
    labels = sorted({r[11] for r in kept})
    assert sorted(terms) == [float(c) for c in labels]
    n, k = len(kept), len(labels)
    for c in labels:
        mine = [r for r in kept if r[11] == c]
        s = np.sum(np.array([r[:11] for r in mine]), axis=0)
        assert terms[float(c)]["intercept"] == pytest.approx(math.log(len(mine) + 1) - math.log(n + k))
        expect = np.log(s + 1) - math.log(s.sum() + 11)
        assert np.allclose(terms[float(c)]["coefficients"], expect)


def test_naive_bayes_predicts_labels_and_skips_negative_rows(spark):
    rows, df = _data(spark, negative=True)
    model, _ = tr.train_naive_bayes(df)
    out = model.transform(df).select("prediction", *FEATURES).collect()
    labels = set(model.getOrDefault(model.labels))
    for r in out:
        if min(r[f] for f in FEATURES) < 0:
            assert r["prediction"] is None
        else:
            assert r["prediction"] in labels


def test_logistic_predicts_training_grades(spark):
    rows, df = _data(spark, n=400)
    model = tr.train_logistic(df, max_iter=50)
    grades = {float(r[11]) for r in rows}
    preds = [r["prediction"] for r in model.transform(df).collect()]
    assert set(preds) <= grades
    accuracy = np.mean([p == r[11] for p, r in zip(preds, rows)])
    majority = max(np.bincount([r[11] for r in rows])) / len(rows)
    assert accuracy > majority


def test_forest_rejects_labels_outside_classes(spark, scratch):
    rows = [tuple([0.5] * 11) + (12,)] * 3
    with pytest.raises(ValueError):
        tr.train_forest(spark, spark.createDataFrame(rows, COLS), f"{scratch}/fit")


def test_forests_learn_in_no_more_tasks_than_rows_or_cores_call_for(spark, scratch, monkeypatch):
    parts, fit, cores = [], tr.RandomForestClassifier.fit, spark.sparkContext.defaultParallelism
    monkeypatch.setattr(tr.RandomForestClassifier, "fit", lambda self, data: parts.append(data.rdd.getNumPartitions()) or fit(self, data))
    rows = _data(spark)[1].repartition(4 * cores)
    tr.train_forest(spark, rows, f"{scratch}/small", num_trees=2)
    monkeypatch.setattr(tr, "FOREST_TASK_ROWS", math.ceil(300 / (2 * cores)))
    tr.train_forest(spark, rows, f"{scratch}/large", num_trees=2)
    assert parts[0] == cores and cores < parts[1] <= 2 * cores


def test_forest_train_laws(spark, tables):
    out = jobs.forest_train(spark, tables).collect()
    assert out
    assert all(r["prediction"] in {float(c) for c in range(10)} for r in out)
    accuracy = np.mean([r["prediction"] == r["label"] for r in out])
    labels = [r["label"] for r in out]
    assert accuracy > 0.3
    assert len(out) == len(set(r["sample_id"] for r in out))


def test_forest_describe_laws(spark, tables):
    nodes = jobs.forest_describe(spark, tables).collect()
    trees = {}
    for n in nodes:
        trees.setdefault(n["tree_id"], {})[n["node_id"]] = n
    assert sorted(trees) == list(range(60))
    from types import SimpleNamespace

    from cellarml.operators.forest_shape import check_tree

    for t in trees.values():
        ok, depth = check_tree({k: SimpleNamespace(**v.asDict()) for k, v in t.items()})
        assert ok and depth <= 4
        assert all(v["prediction"] in {float(c) for c in range(10)} for v in t.values() if v["is_leaf"])


def test_linear_fit_does_not_depend_on_partitioning(spark, tables):
    from cellarml.operators.samples import valid_samples
    from cellarml.sources.tables import read_table

    rows = valid_samples(read_table(spark, tables, "wine_samples"), ["split"]).filter(F.col("split") == "train")
    results = [tr.train_linear(rows.repartition(k))[1] for k in (1, 4, 13)]
    assert all(r == results[0] for r in results)


def test_described_forest_reproduces_forest_train(spark, tables):
    from cellarml.operators.catalog import score_models
    from cellarml.operators.models import VotingForestModel
    from cellarml.operators.samples import valid_samples
    from cellarml.sources.tables import read_table

    predicted = {r["sample_id"]: r["prediction"] for r in jobs.forest_train(spark, tables).collect()}
    nodes = jobs.forest_describe(spark, tables).collect()
    model = VotingForestModel([[n.tree_id, n.node_id, n.feature, n.threshold, n.left_id, n.right_id, n.prediction] for n in nodes])
    val = valid_samples(read_table(spark, tables, "wine_samples"), ["split"]).filter(F.col("split") == "validation")
    walked = {r["sample_id"]: r["prediction"] for r in score_models(val, [(0, model)], ["sample_id"]).collect()}
    assert walked == predicted
    train = valid_samples(read_table(spark, tables, "wine_samples"), ["split"]).filter(F.col("split") == "train").toPandas()
    for n in nodes:
        if not n.is_leaf:
            values = train[FEATURES[n.feature]]
            assert values.min() <= n.threshold <= values.max()


@pytest.mark.parametrize("extra_digits", [False, True])
def test_exact_sums_match_fractions(spark, extra_digits):
    from fractions import Fraction

    rng = random.Random(9)
    rows = []
    for _ in range(50):
        x = [round(rng.uniform(-5, 400), 6) for _ in range(11)]
        rows.append((*x, rng.randint(0, 9)))
    if extra_digits:
        # A value with seven decimals cannot be counted in millionths: the fraction pass is used.
        rows[0] = (0.1234567,) + rows[0][1:]
    n, sums = tr.exact_sums(spark.createDataFrame(rows, COLS))
    assert n == len(rows)
    vals = [[Fraction(repr(float(v))) for v in r] for r in rows]
    for (i, j), got in sums.items():
        assert got == sum(v[i] * v[j] for v in vals)


def test_exact_sums_hold_any_finite_value_on_any_partitioning(spark):
    from fractions import Fraction

    rows = [(0.5, 2e10), (3e-11, -7.25), (-2e10, 1e-300), (1.1, 3.0), (2000.5, 1e300)] * 3
    want = {(i, j): sum(Fraction(repr(r[i])) * Fraction(repr(r[j])) for r in rows) for i, j in ((0, 0), (0, 1), (1, 1))}
    want_n = len(rows)
    for parts in (1, 4, 13):
        n, sums = tr.exact_sums(spark.createDataFrame(rows, "a double, b double").repartition(parts), ["a", "b"])
        assert (n, sums) == (want_n, want)
