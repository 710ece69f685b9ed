"""Training jobs over ';'-separated sample files: train, report on validation, save.

Each job reads a training and a validation file (or folder) by position with
a fixed schema, trains, reports on validation and saves the model.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cellarml import workspace
from cellarml.functions import metrics
from cellarml.operators import training as tr
from cellarml.operators.catalog import score_models
from cellarml.operators.models import save_model
from cellarml.plans.jobs import JobResult, report_validation
from cellarml.plans.training import linear_summary_frame
from cellarml.schema import LABEL
from cellarml.sources.delimited import usable_samples


def train_forest_files(spark: SparkSession, train: str, validation: str, model_dir: str, overwrite: bool = False) -> JobResult:
    rows = usable_samples(spark, train).persist()
    model, nodes = tr.train_forest(spark, rows, workspace.run_path(spark, "forest-fit"))
    save_model(model, model_dir, overwrite=overwrite)
    train_mse = metrics.squared_error(score_models(rows, [(0, model)], [LABEL]), [], label=LABEL)
    reports = report_validation(usable_samples(spark, validation), model, workspace.run_path(spark, "forest-files"))
    return JobResult(model, model_dir, reports | {"training_mse": train_mse, "forest_nodes": nodes})


def train_linear_files(
    spark: SparkSession,
    train: str,
    validation: str,
    model_dir: str,
    overwrite: bool = False,
    iterations: int = 1000,
    step: float = 0.001,
) -> JobResult:
    model, summary = tr.train_linear(usable_samples(spark, train), iterations=iterations, step=step)
    save_model(model, model_dir, overwrite=overwrite)
    reports = report_validation(usable_samples(spark, validation), model, workspace.run_path(spark, "linear-files"))
    return JobResult(model, model_dir, reports | {"summary": linear_summary_frame(spark, summary)})
