"""Command line: train, evaluate and serve models, or run any job by name.

  cellarml train-forest TRAIN VALIDATION MODEL_DIR [--overwrite]
  cellarml train-linear TRAIN VALIDATION MODEL_DIR [--overwrite] [--step S] [--iterations N]
  cellarml evaluate-saved [--model-type TYPE] MODEL_DIR DATASET
  cellarml evaluate-saved-forest TABLES
  cellarml run JOB TABLES [--rows N]

TRAIN, VALIDATION and DATASET are ';'-separated sample files or folders
(header line, 11 features, quality last). TABLES is a folder of lab tables.
Paths go to Spark unchanged, so any Hadoop file system URI works.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cellarml.schema import FAMILIES


def _session() -> SparkSession:
    return SparkSession.builder.appName("cellarml").getOrCreate()


def _show(df, rows: int | None = None) -> None:
    """Print a report: all of it, row by row, or its first ``rows`` as a table."""
    if rows is not None:
        df.show(rows, truncate=False)
        return
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join("" if v is None else str(v) for v in row))


def _report(result) -> None:
    print("Per-class metrics")
    _show(result.reports["class_metrics"].orderBy("label"))
    print("Weighted metrics")
    _show(result.reports["weighted_metrics"])


def _train(args, kind: str) -> int:
    from cellarml.plans import delimited_jobs

    spark = _session()
    if kind == "forest":
        result = delimited_jobs.train_forest_files(spark, args.train, args.validation, args.model_dir, args.overwrite)
    else:
        result = delimited_jobs.train_linear_files(
            spark, args.train, args.validation, args.model_dir, args.overwrite, args.iterations, args.step
        )
    for name, df in result.reports.items():
        print(name)
        _show(df)
    print(f"model saved to {result.model_path}")
    return 0


def _evaluate(args) -> int:
    from cellarml.operators.models import check_family
    from cellarml.plans.jobs import evaluate_by_type

    try:
        family = check_family(args.model_type)
        result = evaluate_by_type(_session(), args.model_dir, args.dataset, family)
    except ValueError as err:
        print(f"error: {err}", file=sys.stderr)
        return 2
    _report(result)
    return 0


def _evaluate_forest(args) -> int:
    from cellarml.plans.jobs import evaluate_saved_forest

    _show(evaluate_saved_forest(_session(), args.tables).orderBy("model_id", "file_id", "label"))
    return 0


def _run(args) -> int:
    from cellarml.plans.registry import JOBS

    if args.job not in JOBS:
        print(f"error: unknown job {args.job!r}; jobs are: {', '.join(sorted(JOBS))}", file=sys.stderr)
        return 2
    _show(JOBS[args.job](_session(), args.tables), args.rows)
    return 0


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cellarml", description="Wine-quality models on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    for kind in ("forest", "linear"):
        t = sub.add_parser(f"train-{kind}", help=f"train a {kind} model on ';' sample files and save it")
        t.add_argument("train")
        t.add_argument("validation")
        t.add_argument("model_dir")
        t.add_argument("--overwrite", action="store_true", help="replace an existing model directory")
        if kind == "linear":
            t.add_argument("--iterations", type=int, default=1000)
            t.add_argument("--step", type=float, default=0.001)
        t.set_defaults(handler=lambda a, k=kind: _train(a, k))
    e = sub.add_parser("evaluate-saved", help="score a ';' dataset with a saved model and report F-measures")
    e.add_argument(
        "--model-type",
        default=None,
        help=f"model family, one of {', '.join(FAMILIES)} (default LinearRegressionModel)",
    )
    e.add_argument("model_dir")
    e.add_argument("dataset")
    e.set_defaults(handler=_evaluate)
    f = sub.add_parser("evaluate-saved-forest", help="every saved forest on every usable export file")
    f.add_argument("tables", help="folder of the lab tables (dataset location)")
    f.set_defaults(handler=_evaluate_forest)
    r = sub.add_parser("run", help="run a named job over a folder of lab tables and print its result")
    r.add_argument("job")
    r.add_argument("tables")
    r.add_argument("--rows", type=int)
    r.set_defaults(handler=_run)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    return args.handler(args)


if __name__ == "__main__":
    sys.exit(main())
