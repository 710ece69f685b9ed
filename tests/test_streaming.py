"""Streams: arrival order, repeats and restarts give the batch result."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cellarml.sources import exports as ex
from cellarml.streaming import ingest, monitoring
from test_exports import LINES


def _drop(folder, name, rows, schema):
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({n: pa.array(list(c), type=t) for (n, t), c in zip(schema, cols)})
    pq.write_table(table, os.path.join(folder, name))


LINE_TYPES = [("file_id", pa.int64()), ("line_no", pa.int32()), ("line", pa.string())]


def test_ingest_stream_survives_restart_and_late_headers(spark, scratch):
    src = f"{scratch}/lines"
    data = [r for r in LINES if r[1] > 1]
    headers = [r for r in LINES if r[1] == 1]
    # Data lines of files 1 and 3 arrive before their headers; file 2's header comes first.
    _drop(src, "a.parquet", [r for r in data if r[0] in (1, 3)] + [r for r in headers if r[0] == 2], LINE_TYPES)
    files = spark.createDataFrame([(i, "train" if i % 2 else "validation") for i in range(1, 5)], "file_id long, role string")
    root = f"{scratch}/ingest"

    def run():
        stream = spark.readStream.schema(ex.LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        ingest.start(stream, root)

    run()
    assert ingest.ingested(spark, root, files).count() == 0
    _drop(src, "b.parquet", [r for r in data if r[0] in (2, 4)] + [r for r in headers if r[0] == 1] + data[:3], LINE_TYPES)
    run()
    _drop(src, "c.parquet", [r for r in headers if r[0] in (3, 4)], LINE_TYPES)
    run()
    run()
    batch = ex.with_role(ex.valid_rows(ex.parsed_lines(spark.createDataFrame(LINES, ex.LINE_SCHEMA))), files)
    got = sorted(ingest.ingested(spark, root, files).collect())
    want = sorted(batch.select(ingest.ingested(spark, root, files).columns).collect())
    assert got == want
    quarantined = {(r["file_id"], r["line_no"]): r["reason"] for r in ingest.quarantine(spark, root).collect()}
    assert quarantined[(4, 2)] == "bad_file" and quarantined[(1, 9)] == "field_count"


def test_waiting_lines_are_written_once(spark, scratch):
    """A file whose header comes last: every line waits in the partition of the batch it came with."""
    src, root, values = f"{scratch}/lines", f"{scratch}/ingest", ";".join(["1.5"] * 11)

    def arrive(name, rows):
        _drop(src, name, rows, LINE_TYPES)
        ingest.start(spark.readStream.schema(ex.LINE_SCHEMA).parquet(src), root)

    for k in range(3):
        arrive(f"{k}.parquet", [(1, 2 + 100 * k + i, f"{values};{i % 10}") for i in range(100)])
    waiting = spark.read.parquet(f"{root}/waiting_lines").groupBy("batch_id").count()
    assert sorted(r["count"] for r in waiting.collect()) == [100] * 3
    arrive("header.parquet", [(1, 1, ";".join("abcdefghijkl")), (1, 302, f"{values};7")])
    arrive("later.parquet", [(1, 303, f"{values};8"), (1, 5, f"{values};3")])
    files = spark.createDataFrame([(1, "train")], "file_id long, role string")
    assert sorted(r["line_no"] for r in ingest.ingested(spark, root, files).collect()) == list(range(2, 304))
    assert spark.read.parquet(f"{root}/waiting_lines").count() == 300


LOG_TYPES = [
    ("log_id", pa.int64()), ("sample_id", pa.int64()), ("model_version", pa.string()), ("prediction", pa.float64()),
    ("label", pa.float64()), ("scored_at", pa.timestamp("us")), ("logged_at", pa.timestamp("us")),
]


def test_confusion_stream_counts_each_log_id_once(spark, scratch):
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1, 12)
    rows = [
        (1, 10, "v1", 5.0, 5.0, t0, t0),
        (2, 11, "v1", 5.5, 6.0, t0, t0 + dt.timedelta(hours=50)),
        (3, 12, "v2", None, 6.0, t0, t0),
        (4, 13, "v2", 4.0, None, t0, t0),
        (5, 14, "v2", 4.5, 4.0, t0, t0),
    ]
    src = f"{scratch}/log"
    _drop(src, "a.parquet", rows[:3], LOG_TYPES)
    root = f"{scratch}/confusion"
    schema = spark.read.parquet(f"{src}/a.parquet").schema

    def run():
        monitoring.start_confusion(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src), root)

    run()
    # The same log rows again (copies), plus new ones, after a restart.
    _drop(src, "b.parquet", rows, LOG_TYPES)
    run()
    got = {(r["model_version"], r["label"], r["prediction"]): r["n"] for r in monitoring.confusion(spark, root).collect()}
    assert got == {("v1", 5.0, 5.0): 1, ("v1", 6.0, 6.0): 1, ("v2", 4.0, 4.0): 1}


def test_window_metrics_set_late_rows_aside(spark, scratch):
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1, 12)
    rows = [
        (1, 10, "v1", 5.0, 5.0, t0, t0),
        (2, 11, "v1", 5.5, 6.0, t0, t0 + dt.timedelta(hours=50)),
        (3, 12, "v1", 5.5, 6.0, t0, t0 + dt.timedelta(hours=1)),
        (3, 12, "v1", 5.5, 6.0, t0, t0 + dt.timedelta(hours=1)),
    ]
    src = f"{scratch}/log"
    _drop(src, "a.parquet", rows, LOG_TYPES)
    root = f"{scratch}/window"
    schema = spark.read.parquet(f"{src}/a.parquet").schema
    monitoring.start_window_metrics(spark.readStream.schema(schema).parquet(src), root)
    got = monitoring.window_metrics(spark, root).collect()
    assert [(r["model_version"], r["n"], r["n_correct"]) for r in got] == [("v1", 2, 2)]
    assert got[0]["mse"] == (0.0 + 0.25) / 2
    late = monitoring.late_rows(spark, root).collect()
    assert [(r["log_id"], r["delay_hours"]) for r in late] == [(2, 50.0)]
    _drop(src, "b.parquet", [*rows, (4, 13, "v1", 7.0, 5.0, t0, t0)], LOG_TYPES)  # copies and one new row, after a restart
    query = monitoring.start_window_metrics(spark.readStream.schema(schema).parquet(src), root)
    got = monitoring.window_metrics(spark, root).collect()
    assert [(r["n"], r["n_correct"], r["mse"]) for r in got] == [(3, 2, 4.25 / 3)] and monitoring.late_rows(spark, root).count() == 1
    states = [s.numRowsTotal if hasattr(s, "numRowsTotal") else s["numRowsTotal"] for s in query.lastProgress["stateOperators"]]
    assert states == [4]  # one set of seen ids


def _split_table(src_file, folder, parts):
    """Copy a table into ``parts`` files (rows dealt round-robin), to arrive as separate batches."""
    table = pq.read_table(src_file)
    os.makedirs(folder, exist_ok=True)
    idx = list(range(table.num_rows))
    for k in range(parts):
        pq.write_table(table.take(idx[k::parts]), os.path.join(folder, f"part{k}.parquet"))


def test_sample_stream_scores_each_sample_once(spark, tables, scratch):
    from cellarml.operators.catalog import forest_from_nodes
    from cellarml.plans.catalog import forest_predict
    from cellarml.streaming import scoring

    src = f"{scratch}/samples"
    _split_table(os.path.join(tables, "wine_samples.parquet"), src, 2)
    # A second copy of one part arrives later: its samples are repeats.
    pq.write_table(pq.read_table(os.path.join(src, "part0.parquet")), os.path.join(src, "zlate.parquet"))
    schema = spark.read.parquet(src).schema
    forest = forest_from_nodes(spark.read.parquet(os.path.join(tables, "forest_nodes.parquet")), 201)
    root = f"{scratch}/scored"
    for _ in range(2):
        scoring.start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src), forest, root)
    got = {r["sample_id"]: r["prediction"] for r in scoring.predictions(spark, root).collect()}
    assert len(got) == scoring.predictions(spark, root).count()
    want = {r["sample_id"]: r["prediction"] for r in forest_predict(spark, tables).filter("model_id = 201").collect()}
    assert got == want
