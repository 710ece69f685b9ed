"""Saving and loading the four model families."""

import pytest

from cellarml.operators.models import (
    ClassScoreModel,
    TermsLinearModel,
    VotingForestModel,
    check_family,
    load_model,
    save_model,
)
from cellarml.schema import FEATURES

FOREST = [
    [0, 0, 0, 0.5, 1, 2, None], [0, 1, None, None, None, None, 4.0], [0, 2, None, None, None, None, 6.0],
    [1, 0, 10, 0.25, 1, 2, None], [1, 1, None, None, None, None, 6.0], [1, 2, None, None, None, None, 7.0],
]


def _models():
    w = [0.1 * i for i in range(11)]
    return {
        "LinearRegressionModel": TermsLinearModel(0.5, w),
        "LogisticRegressionModel": ClassScoreModel("LogisticRegressionModel", [5.0, 3.0], [0.0, 1.0], [w, w[::-1]]),
        "NaiveBayesModel": ClassScoreModel("NaiveBayesModel", [4.0, 6.0], [-1.0, -0.5], [w, w[::-1]]),
        "RandomForestModel": VotingForestModel(FOREST),
    }


def _samples(spark):
    rows = [(i, *[-0.5 if (i, j) == (3, 2) else ((i * 7 + j) % 5) * 0.25 for j in range(11)]) for i in range(8)]
    return spark.createDataFrame(rows, "id long, " + ", ".join(f"{f} double" for f in FEATURES))


@pytest.mark.parametrize("family", sorted(_models()))
def test_round_trip_in_fresh_session(spark, scratch, family):
    model = _models()[family]
    path = f"{scratch}/{family}"
    save_model(model, path)
    fresh = spark.newSession()
    back = load_model(fresh, path, family)
    df = _samples(spark)
    a = [r["prediction"] for r in model.transform(df).orderBy("id").collect()]
    b = [r["prediction"] for r in back.transform(_samples(fresh)).orderBy("id").collect()]
    assert a == b


def test_refuses_to_overwrite_unless_asked(spark, scratch):
    path = f"{scratch}/linear"
    save_model(TermsLinearModel(0.0, [0.0] * 11), path)
    with pytest.raises(Exception):
        save_model(TermsLinearModel(1.0, [0.0] * 11), path)
    save_model(TermsLinearModel(1.0, [0.0] * 11), path, overwrite=True)
    assert load_model(spark, path).getOrDefault("intercept") == 1.0


def test_wrong_family_names_the_valid_ones(spark, scratch):
    path = f"{scratch}/forest"
    save_model(VotingForestModel(FOREST), path)
    with pytest.raises(ValueError, match="LinearRegressionModel.*NaiveBayesModel"):
        load_model(spark, path, "NaiveBayesModel")
    with pytest.raises(ValueError, match="valid types"):
        load_model(spark, path, "SVMModel")


def test_family_names_ignore_case_and_blanks():
    assert check_family(None) == "LinearRegressionModel"
    assert check_family("  randomforestmodel ") == "RandomForestModel"
    with pytest.raises(ValueError):
        check_family("RandomForest")


def test_class_scores_pick_labels_not_indexes(spark):
    model = _models()["LogisticRegressionModel"]
    preds = {r["prediction"] for r in model.transform(_samples(spark)).collect()}
    assert preds <= {3.0, 5.0}


def test_naive_bayes_null_on_negative_feature(spark):
    out = {r["id"]: r["prediction"] for r in _models()["NaiveBayesModel"].transform(_samples(spark)).collect()}
    assert out[3] is None
    assert all(v is not None for k, v in out.items() if k != 3)


def test_forest_describe_round_trip(spark):
    model = VotingForestModel(FOREST)
    nodes = model.describe(spark).collect()
    again = VotingForestModel([[n.tree_id, n.node_id, n.feature, n.threshold, n.left_id, n.right_id, n.prediction] for n in nodes])
    df = _samples(spark)
    assert [r.prediction for r in model.transform(df).orderBy("id").collect()] == [
        r.prediction for r in again.transform(df).orderBy("id").collect()
    ]
    assert sum(n.is_leaf for n in nodes) == 4
