import math

from cellarml.functions.columns import clean_field, round_half_even


def test_half_even_without_clamping(spark):
    values = [-1.5, -0.5, -0.4, 0.5, 1.5, 2.5, 4.5, 5.5, 10.6, 6.0]
    expected = [-2.0, 0.0, 0.0, 0.0, 2.0, 2.0, 4.0, 6.0, 11.0, 6.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert got == expected
    assert all(math.copysign(1.0, g) == 1.0 for g, e in zip(got, expected) if e == 0.0)


def test_nan_stays_nan(spark):
    df = spark.createDataFrame([(float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert math.isnan(got[0]) and got[1] is None


def test_clean_field(spark):
    cases = {'  "abc"  ': "abc", " abc ": "abc", '"a"b"': 'a"b', '"abc': '"abc', '""': "", '"': '"', "7.4\r": "7.4"}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r[0]: r[1] for r in df.select("v", clean_field("v")).collect()}
    assert got == cases


def test_half_even_matches_python_round(spark):
    import random

    rng = random.Random(5)
    values = [rng.uniform(-20, 20) for _ in range(500)] + [k / 2 for k in range(-40, 41)] + [k + 0.5 for k in range(-9, 10)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert got == [float(round(v)) + 0.0 for v in values]
