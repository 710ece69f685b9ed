"""Jobs answer for the tables they are given, whatever ran before."""

import os
import shutil

import pytest

from cellarml.operators.requests import resolved_family
from cellarml.plans import monitoring, streams
from cellarml.sources.delimited import read_samples, usable_samples


def test_replaced_table_and_second_folder_give_their_own_results(spark, tables, scratch):
    first, second = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    for folder in (first, second):
        os.mkdir(folder)
        for name in ("prediction_log.parquet", "wine_samples.parquet"):
            shutil.copyfile(os.path.join(tables, name), os.path.join(folder, name))
    whole = streams.stream_confusion_counts(spark, first).groupBy().sum("n").first()[0]
    log = spark.read.parquet(os.path.join(tables, "prediction_log.parquet"))
    log.where("log_id % 2 = 0").coalesce(1).write.parquet(os.path.join(scratch, "half"))
    part = next(f for f in os.listdir(os.path.join(scratch, "half")) if f.endswith(".parquet"))
    shutil.copyfile(os.path.join(scratch, "half", part), os.path.join(first, "prediction_log.parquet"))
    half = streams.stream_confusion_counts(spark, first)
    batch = monitoring.confusion_counts(spark, first)
    assert sorted(map(tuple, half.select(batch.columns).collect())) == sorted(map(tuple, batch.collect()))
    assert half.groupBy().sum("n").first()[0] < whole
    report = monitoring.class_report(spark, first)
    before = report.collect()
    assert monitoring.class_report(spark, second).collect() != before
    assert report.collect() == before


def test_last_column_is_the_quality_for_any_width(spark, scratch):
    values = ";".join(["1.5"] * 11)
    for name, colour, quality in (("12", "", "6.0"), ("13", ';"red"', "5")):
        path = os.path.join(scratch, f"{name}.csv")
        header = ";".join(f'"f{i}"' for i in range(11)) + (';"color"' if colour else "") + ';"quality"'
        with open(path, "w") as f:
            f.write(f"{header}\n{values}{colour};{quality}\n")
        assert [r["quality"] for r in read_samples(spark, path).collect()] == [int(float(quality))]
    with open(path, "a") as f:
        f.write(f'{values};"red";5.5\n')
    with pytest.raises(ValueError, match="quality"):
        usable_samples(spark, path)


def test_model_types_may_stand_between_any_white_space(spark):
    typed = spark.createDataFrame([("\tnaivebayesmodel\r",), (None,), ("SVM",)], "model_type string")
    assert [r[0] for r in typed.select(resolved_family()).collect()] == ["NaiveBayesModel", "LinearRegressionModel", None]
