"""Rows scored by the one model they name."""

from cellarml.operators.models import ClassScoreModel, TermsLinearModel, VotingForestModel
from cellarml.operators.requested_classes import requested_class
from cellarml.schema import FEATURES, NAIVE_BAYES


def test_each_row_is_scored_by_its_own_model(spark):
    first = [1.0] + [0.0] * 10
    models = {
        1: TermsLinearModel(0.5, first),
        2: ClassScoreModel(NAIVE_BAYES, [5.0, 6.0], [0.0, 0.0], [[-1.0] + [0.0] * 10, first]),
        3: VotingForestModel([[0, 0, 0, 1.0, 1, 2, None], [0, 1, None, None, None, None, 4.0], [0, 2, None, None, None, None, 7.0]]),
    }
    rows = [(mid, x, *[0.0] * 10) for mid in models for x in (-2.0, 0.0, 2.0)]
    df = spark.createDataFrame(rows, "model_id long, " + ", ".join(f"{f} double" for f in FEATURES))
    got = {(r[0], r[1]): r[2] for r in df.select("model_id", FEATURES[0], requested_class(models)).collect()}
    assert got == {
        (1, -2.0): -2.0, (1, 0.0): 0.0, (1, 2.0): 2.0,
        (2, -2.0): 5.0, (2, 0.0): 5.0, (2, 2.0): 6.0,
        (3, -2.0): 4.0, (3, 0.0): 4.0, (3, 2.0): 7.0,
    }
