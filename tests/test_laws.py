"""Jobs without an exact result, checked against the properties they must have."""

import os

import numpy as np
import pandas as pd
import pytest

from cellarml.plans import catalog, lab, training
from cellarml.schema import FEATURES


@pytest.fixture(scope="module")
def samples_pdf(tables):
    df = pd.read_parquet(os.path.join(tables, "wine_samples.parquet")).drop_duplicates("sample_id")
    ok = np.isfinite(df[FEATURES].astype(float)).all(axis=1) & df["quality"].between(0, 9)
    return df[ok]


def test_feature_bins_within_rank_tolerance(spark, tables, samples_pdf):
    train = samples_pdf[samples_pdf["split"] == "train"]
    got = lab.feature_bins(spark, tables).toPandas()
    assert len(got) == 11 * 31
    for f, part in got.groupby("feature"):
        values = np.sort(train[f].to_numpy(dtype=float))
        n = len(values)
        part = part.sort_values("k")
        assert part["threshold"].is_monotonic_increasing
        for k, t in zip(part["k"], part["threshold"]):
            below = np.searchsorted(values, t, side="left") / n
            at_or_below = np.searchsorted(values, t, side="right") / n
            assert below <= k / 32 + 0.01 and at_or_below >= k / 32 - 0.01, (f, k, t)
            assert t in set(values)


def test_soft_vote_probabilities(spark, tables):
    soft = {(r["model_id"], r["sample_id"]): r for r in catalog.forest_soft_vote_predict(spark, tables).collect()}
    hard = {(r["model_id"], r["sample_id"]): r["prediction"] for r in catalog.forest_predict(spark, tables).collect()}
    assert soft.keys() == hard.keys()
    for key, r in soft.items():
        p = r["probability"]
        assert len(p) == 10 and abs(sum(p) - 1.0) < 1e-9
        assert r["prediction"] == float(int(np.argmax(p)))


def test_logistic_train_laws(spark, tables, samples_pdf):
    out = training.logistic_train(spark, tables).toPandas()
    train = samples_pdf[samples_pdf["split"] == "train"]
    val = samples_pdf[samples_pdf["split"] == "validation"]
    assert len(out) == len(val)
    assert set(out["prediction"]) <= set(train["quality"].astype(float))
    majority = train["quality"].value_counts().sort_index().idxmax()
    share = (val["quality"] == majority).mean()
    assert (out["prediction"] == out["label"]).mean() > share


def test_retrain_and_compare_laws(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    out = {r["family"]: r for r in training.retrain_and_compare(spark, tables).collect()}
    assert set(out) == {"LinearRegressionModel", "LogisticRegressionModel", "RandomForestModel", "NaiveBayesModel"}
    base = lab.majority_baseline(spark, tables).first()
    for family, r in out.items():
        assert 0 <= r["accuracy"] <= 1 and 0 <= r["weighted_f1"] <= 1
        if family != "NaiveBayesModel":
            assert r["n"] == base["n"]
    assert out["RandomForestModel"]["accuracy"] > base["accuracy"]
    assert out["LogisticRegressionModel"]["accuracy"] > base["accuracy"]
