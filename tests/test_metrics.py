"""Classification metrics on hand-made pairs, against golden values and Spark's evaluator."""

import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from cellarml.functions import metrics

# Ten (label, prediction) pairs: class 7 is never predicted, class 8 is only predicted.
GOLDEN_PAIRS = [(5.0, 5.0)] * 3 + [(5.0, 6.0)] + [(6.0, 6.0)] * 2 + [(6.0, 5.0), (6.0, 8.0)] + [(7.0, 6.0)] * 2


def _classes(spark, pairs, keys=()):
    df = spark.createDataFrame(pairs, "label double, prediction double")
    conf = metrics.confusion_counts(df, list(keys))
    return metrics.class_metrics(conf, list(keys))


def test_golden_class_metrics(spark):
    rows = {r["label"]: r for r in _classes(spark, GOLDEN_PAIRS).collect()}
    assert sorted(rows) == [5.0, 6.0, 7.0]
    expected = {
        5.0: (4, 3 / 4, 3 / 4, 3 / 4, 3 / 4, 1 / 6),
        6.0: (4, 2 / 5, 1 / 2, 4 / 9, 5 / 12, 1 / 2),
        7.0: (2, 0.0, 0.0, 0.0, 0.0, 0.0),
    }
    for label, (support, p, r, f1, f05, fpr) in expected.items():
        row = rows[label]
        assert row["support"] == support
        assert row["precision"] == pytest.approx(p)
        assert row["recall"] == pytest.approx(r)
        assert row["f_measure"] == pytest.approx(f1)
        assert row["f05"] == pytest.approx(f05)
        assert row["fpr"] == pytest.approx(fpr)


def test_golden_weighted_metrics(spark):
    w = metrics.weighted_metrics(_classes(spark, GOLDEN_PAIRS), []).first()
    assert w["n"] == 10
    assert w["weighted_precision"] == pytest.approx(23 / 50)
    assert w["weighted_recall"] == pytest.approx(1 / 2)
    assert w["weighted_f1"] == pytest.approx(43 / 90)
    assert w["weighted_f05"] == pytest.approx(7 / 15)
    assert w["weighted_fpr"] == pytest.approx(4 / 15)


def test_single_true_class_has_null_fpr(spark):
    w = metrics.weighted_metrics(_classes(spark, [(3.0, 3.0), (3.0, 4.0)]), []).first()
    assert w["weighted_fpr"] is None
    assert w["weighted_recall"] == pytest.approx(0.5)


def test_empty_input_has_no_rows(spark):
    df = spark.createDataFrame([], "label double, prediction double")
    assert metrics.class_metrics(metrics.confusion_counts(df, []), []).count() == 0


def test_groups_are_independent(spark):
    pairs = [("a", l, p) for l, p in GOLDEN_PAIRS] + [("b", 1.0, 1.0), ("b", 2.0, 1.0)]
    df = spark.createDataFrame(pairs, "k string, label double, prediction double")
    w = {r["k"]: r for r in metrics.weighted_metrics(metrics.class_metrics(metrics.confusion_counts(df, ["k"]), ["k"]), ["k"]).collect()}
    assert w["a"]["weighted_f1"] == pytest.approx(43 / 90)
    assert w["b"]["weighted_recall"] == pytest.approx(0.5)


def test_matches_spark_evaluator_on_random_pairs(spark):
    rng = random.Random(7)
    pairs = [(float(rng.randint(3, 8)), float(rng.randint(2, 9))) for _ in range(400)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    w = metrics.weighted_metrics(metrics.class_metrics(metrics.confusion_counts(df, []), []), []).first()
    for metric, ours in [
        ("weightedPrecision", "weighted_precision"),
        ("weightedRecall", "weighted_recall"),
        ("f1", "weighted_f1"),
        ("weightedFalsePositiveRate", "weighted_fpr"),
    ]:
        theirs = MulticlassClassificationEvaluator(metricName=metric).evaluate(df)
        assert w[ours] == pytest.approx(theirs), metric
    f05 = MulticlassClassificationEvaluator(metricName="weightedFMeasure", beta=0.5).evaluate(df)
    assert w["weighted_f05"] == pytest.approx(f05)


def test_rounding_before_counting(spark):
    df = spark.createDataFrame([(4.0, 4.5), (6.0, 5.5), (0.0, -0.5)], "label double, prediction double")
    conf = {(r["label"], r["prediction"]): r["n"] for r in metrics.confusion_counts(df, [], round_prediction=True).collect()}
    assert conf == {(4.0, 4.0): 1, (6.0, 6.0): 1, (0.0, 0.0): 1}


def test_squared_error_skips_missing(spark):
    df = spark.createDataFrame(
        [(5.0, 6.5), (5.0, None), (None, 4.0), (4.0, float("nan")), (3.0, 3.0)], "label double, prediction double"
    )
    r = metrics.squared_error(df, []).first()
    assert r["n"] == 2
    assert r["mse"] == pytest.approx((1.5**2 + 0.0) / 2)


def _brute_force(pairs):
    out = {}
    n = len(pairs)
    for c in sorted({l for l, _ in pairs}):
        support = sum(1 for l, _ in pairs if l == c)
        tp = sum(1 for l, p in pairs if l == c and p == c)
        predicted = sum(1 for _, p in pairs if p == c)
        p = tp / predicted if predicted else 0.0
        r = tp / support
        f1 = 2 * p * r / (p + r) if p + r else 0.0
        fpr = (predicted - tp) / (n - support) if n > support else None
        out[c] = (support, p, r, f1, fpr)
    return out


def test_class_metrics_match_brute_force_per_group(spark):
    rng = random.Random(21)
    rows = []
    for g in range(12):
        k = rng.choice([1, 2, 5, 40])
        labels = [float(rng.randint(3, 4 + g % 4)) for _ in range(k)]
        rows += [(g, l, float(rng.randint(2, 9))) for l in labels]
    rows += [(99, 5.0, 7.0), (99, 5.0, 5.0)]  # one true label only: no negative rows
    df = spark.createDataFrame(rows, "g int, label double, prediction double")
    got = metrics.class_metrics(metrics.confusion_counts(df, ["g"]), ["g"]).collect()
    by_group = {}
    for g, l, p in rows:
        by_group.setdefault(g, []).append((l, p))
    want = {(g, c): v for g, pairs in by_group.items() for c, v in _brute_force(pairs).items()}
    assert len(got) == len(want)
    for r in got:
        support, p, rec, f1, fpr = want[(r["g"], r["label"])]
        assert r["support"] == support
        assert r["precision"] == pytest.approx(p) and r["recall"] == pytest.approx(rec)
        assert r["f_measure"] == pytest.approx(f1)
        assert (r["fpr"] is None and fpr is None) or r["fpr"] == pytest.approx(fpr)
