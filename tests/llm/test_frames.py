import time

import pytest
from pyspark.sql import functions as F

from cellarml.llm.frames import RELEASE_SHUFFLES, shuffles_released, stored


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {path for path in files.split("\n") if "/shuffle_" in path}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    deadline = time.time() + 20  # Spark deletes the files in the background
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert {r["k"]: r["count"] for r in table.collect()} == {k: len(range(k, 1000, 7)) for k in range(7)}


def test_the_sessions_own_setting_comes_back(spark):
    with pytest.raises(ZeroDivisionError), shuffles_released(spark):
        assert spark.conf.get(RELEASE_SHUFFLES) == "true"
        1 / 0
    assert spark.conf.get(RELEASE_SHUFFLES, None) is None
    spark.conf.set(RELEASE_SHUFFLES, "false")
    try:
        with shuffles_released(spark):
            pass
        assert spark.conf.get(RELEASE_SHUFFLES) == "false"
    finally:
        spark.conf.unset(RELEASE_SHUFFLES)
