"""Putting a forest into service, testing forests on later samples, and comparing models."""

import datetime

import pytest
from pyspark.sql import functions as F

from cellarml.operators import catalog as cat
from cellarml.operators import samples as ops
from cellarml.operators import training
from cellarml.operators.models import load_model
from cellarml.plans import catalog, exports, refresh
from cellarml.schema import FEATURES
from cellarml.sources.tables import read_table


def copy_tables(spark, source, folder, **changed):
    for name in ("wine_samples", "models", "model_terms", "forest_nodes"):
        changed.get(name, lambda df: df)(read_table(spark, source, name)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_the_best_forest_is_in_service(spark, tables, scratch, monkeypatch):
    path = f"{scratch}/service"
    result = refresh.run_forest_refresh(spark, tables, path)
    rows = {r["model_id"]: r for r in result.reports["candidates"].collect()}
    board = {r["model_id"]: r for r in catalog.model_leaderboard(spark, tables).where("family = 'RandomForestModel'").collect()}
    assert set(rows) == {None, *board} and sum(r["published"] for r in rows.values()) == 1
    assert all(rows[k][c] == pytest.approx(board[k][c]) for k in board for c in ("n", "accuracy", "weighted_f1"))
    assert max(rows.values(), key=lambda r: r["weighted_f1"])["published"]
    served = load_model(spark, path, "RandomForestModel").getOrDefault("nodes")
    assert served == result.model.getOrDefault("nodes")

    # A new forest equal to a stored one does not replace it.
    stored = cat.forest_from_nodes(read_table(spark, tables, "forest_nodes"), max(board, key=lambda k: board[k]["weighted_f1"]))
    monkeypatch.setattr(training, "train_forest", lambda *a, **k: (stored, None))
    again = refresh.run_forest_refresh(spark, tables, path).reports["candidates"].where("published").collect()
    assert len(again) == 1 and board[again[0]["model_id"]]["weighted_f1"] == max(r["weighted_f1"] for r in board.values())
    assert load_model(spark, path).getOrDefault("nodes") == stored.getOrDefault("nodes")

    none = copy_tables(spark, tables, f"{scratch}/none", wine_samples=lambda df: df.where("split = 'train'"))
    assert refresh.run_forest_refresh(spark, none, path).reports["candidates"].count() == 0
    assert load_model(spark, path).getOrDefault("nodes") == stored.getOrDefault("nodes")


def test_forests_only_grade_samples_later_than_their_own(spark, tables, scratch, monkeypatch):
    seen, train = {}, training.train_forest

    def watched(spark, rows, where, **settings):
        seen[where.rsplit("=", 1)[1]] = {r["sample_id"] for r in rows.select("sample_id").collect()}
        return train(spark, rows, where, num_trees=3)

    monkeypatch.setattr(training, "train_forest", watched)
    year = copy_tables(spark, tables, scratch, wine_samples=lambda df: df.where("measured_at < '2024-12-01'"))
    got = refresh.forest_backtest_job(spark, year).collect()
    valid = ops.valid_samples(read_table(spark, year, "wine_samples"), ["measured_at", "ingested_at"]).toPandas()
    quarters = [datetime.date(2024, m, 1) for m in (1, 4, 7, 10)]
    quarter = valid["measured_at"].map(lambda t: datetime.date(t.year, 3 * ((t.month - 1) // 3) + 1, 1))
    assert {(r["trained_before"], r["quarter"]) for r in got} == {(a, b) for a in quarters[1:] for b in quarters if b >= a}
    for r in got:
        known = valid[(valid["measured_at"].dt.date < r["trained_before"]) & (valid["ingested_at"].dt.date < r["trained_before"])]
        assert seen[str(r["trained_before"])] == set(known["sample_id"]) and r["n_train"] == len(known)
        later = valid[quarter == r["quarter"]]
        common = known["quality"].value_counts().sort_index().idxmax()
        assert r["n"] == len(later) and r["majority_accuracy"] == pytest.approx((later["quality"] == common).mean())
        assert 0 < r["accuracy"] < 1


def test_models_of_several_groups_are_compared_with_each_other(spark, tables, monkeypatch):
    whole = sorted(map(tuple, catalog.model_pair_significance(spark, tables).collect()))
    monkeypatch.setattr(cat, "GROUP_MODELS", 2)
    assert sorted(map(tuple, catalog.model_pair_significance(spark, tables).collect())) == whole


def test_jobs_without_usable_samples(spark, tables, scratch):
    none = copy_tables(spark, tables, scratch, wine_samples=lambda df: df.withColumn("quality", F.lit(None).cast("int")))
    assert catalog.score_incomplete_samples(spark, none).count() == 0
    assert catalog.forest_confidence_report(spark, none).count() == 0
    assert refresh.forest_backtest_job(spark, none).count() == 0
    pairs = catalog.model_pair_significance(spark, none).collect()
    n = read_table(spark, none, "models").count()
    assert len(pairs) == n * (n - 1) // 2 and {(r["n"], r["z"], r["better_model"]) for r in pairs} == {(0, None, None)}


def test_medians_are_values_that_half_of_the_rows_do_not_exceed(spark):
    rows = spark.createDataFrame([(float(x), -0.0 if x % 2 else 7.5) for x in (5, 1, 1, 9, 3, 3)], "a double, b double")
    assert ops.lower_medians(rows, ["a", "b"]) == {"a": 3.0, "b": 0.0}
    assert ops.lower_medians(rows.limit(0), ["a"]) == {}


def test_leaked_validation_rows_are_left_out(spark, scratch):
    # Invented export lines; file 1 trains, files 2 and 3 validate.
    header = ";".join([*FEATURES, "quality"])
    line = lambda first, grade: ";".join([first, *["1.0"] * 10, grade])
    lines = {1: ["7.40", "7.40", "0"], 2: ["7.4", "7.4", "8", "-0"], 3: ["9"]}
    rows = [(f, 1, header) for f in lines] + [(f, k + 2, line(v, "5" if v != "-0" else "6")) for f, vs in lines.items() for k, v in enumerate(vs)]
    spark.createDataFrame(rows, "file_id long, line_no int, line string").write.parquet(f"{scratch}/sample_lines.parquet")
    files = [(1, "train"), (2, "validation"), (3, "validation")]
    spark.createDataFrame(files, "file_id long, role string").write.parquet(f"{scratch}/sample_files.parquet")
    got = exports.validation_leakage_job(spark, scratch, f"{scratch}/rows")
    assert sorted(map(tuple, got.collect())) == [(2, 4, 3, 2), (3, 1, 0, 0)]
    clean = exports.clean_validation_rows(spark, f"{scratch}/rows")
    assert sorted((r["file_id"], r["fixed_acidity"], r["quality"]) for r in clean.collect()) == [(2, 8.0, 5), (3, 9.0, 5)]
