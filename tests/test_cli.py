"""Command line and file-based training, including bad inputs."""

import random

import pytest

from cellarml import cli
from cellarml.plans.delimited_jobs import train_forest_files, train_linear_files
from cellarml.schema import FEATURES


def _write_csv(path, rows, header=None):
    header = header or ";".join(f'"{f.replace("_", " ")}"' for f in FEATURES) + ';"quality"'
    with open(path, "w") as fh:
        fh.write(header + "\n")
        for r in rows:
            fh.write(";".join("" if v is None else str(v) for v in r) + "\n")


def _rows(n, seed):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        x = [round(rng.uniform(0, 2), 3) for _ in range(11)]
        out.append((*x, int(min(9, 3 + x[0] + x[1]))))
    return out


def test_missing_dataset_prints_usage(capsys):
    with pytest.raises(SystemExit) as err:
        cli.main(["evaluate-saved-forest"])
    assert err.value.code == 2
    assert "usage" in capsys.readouterr().err


def test_unknown_family_names_valid_ones(capsys):
    assert cli.main(["evaluate-saved", "--model-type", "SVMModel", "/nowhere", "/nowhere.csv"]) == 2
    assert "RandomForestModel" in capsys.readouterr().err


def test_train_and_evaluate_from_files(spark, scratch, capsys):
    _write_csv(f"{scratch}/train.csv", _rows(300, 1))
    _write_csv(f"{scratch}/validation.csv", _rows(100, 2))
    result = train_forest_files(spark, f"{scratch}/train.csv", f"{scratch}/validation.csv", f"{scratch}/rf")
    classes = result.reports["class_metrics"].collect()
    assert sum(r["support"] for r in classes) == 100
    assert cli.main(["evaluate-saved", "--model-type", " randomforestmodel ", f"{scratch}/rf", f"{scratch}/validation.csv"]) == 0
    assert cli.main(["evaluate-saved", "--model-type", "NaiveBayesModel", f"{scratch}/rf", f"{scratch}/validation.csv"]) == 2
    with pytest.raises(Exception):
        train_forest_files(spark, f"{scratch}/train.csv", f"{scratch}/validation.csv", f"{scratch}/rf")
    linear = train_linear_files(spark, f"{scratch}/train.csv", f"{scratch}/validation.csv", f"{scratch}/gd", step=0.1)
    assert linear.reports["summary"].first()["n"] == 300


def test_bad_training_files_are_errors(spark, scratch):
    rows = _rows(20, 3)
    rows[4] = rows[4][:3] + (None,) + rows[4][4:]
    _write_csv(f"{scratch}/nulls.csv", rows)
    with pytest.raises(ValueError, match="residual_sugar"):
        train_linear_files(spark, f"{scratch}/nulls.csv", f"{scratch}/nulls.csv", f"{scratch}/m1")
    # Only 11 columns: there is no label, so the file cannot be used for training.
    _write_csv(f"{scratch}/narrow.csv", [r[:11] for r in _rows(20, 4)], header=";".join(FEATURES))
    with pytest.raises(ValueError, match="quality"):
        train_linear_files(spark, f"{scratch}/narrow.csv", f"{scratch}/narrow.csv", f"{scratch}/m2")
    _write_csv(f"{scratch}/empty.csv", [])
    with pytest.raises(ValueError, match="no rows"):
        train_linear_files(spark, f"{scratch}/empty.csv", f"{scratch}/empty.csv", f"{scratch}/m3")


def test_run_named_job(tables, capsys):
    assert cli.main(["run", "weighted_metrics", tables, "--rows", "3"]) == 0
    assert "weighted_f1" in capsys.readouterr().out
    assert cli.main(["run", "no_such_job", tables]) == 2
    assert "weighted_metrics" in capsys.readouterr().err
