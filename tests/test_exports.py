"""Export-file parsing on hand-made lines, including odd ones."""

from pyspark.sql import functions as F

from cellarml.schema import FEATURES
from cellarml.sources import exports as ex
from cellarml.sources.delimited import read_samples, write_samples

QUOTED = ";".join(f'"{f.replace("_", " ")}"' for f in FEATURES) + ';"quality"'
DOTTED = ";".join(f.replace("_", ".") for f in FEATURES) + ";quality"
WITH_COLOUR = ";".join(f'"{f}"' for f in FEATURES) + ';"colour";"quality"'
NO_LABEL = ";".join(FEATURES)
GOOD = "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4"

# Made-up export files: (file_id, line_no, line).
LINES = [
    (1, 1, QUOTED),
    (1, 2, GOOD + ";5"),
    (1, 3, GOOD + ";6.0\r"),
    (1, 4, "  " + GOOD + ";7  "),
    (1, 5, GOOD.replace("7.4", "7,4") + ";5"),
    (1, 6, GOOD.replace("0.7", "NA") + ";5"),
    (1, 7, GOOD + ";10"),
    (1, 8, GOOD + ";5.5"),
    (1, 9, "7.4;0.7;0;1.9"),
    (1, 10, QUOTED),
    (1, 11, GOOD + ";5"),
    (1, 12, ""),
    (1, 13, "   "),
    (2, 1, DOTTED),
    (2, 2, '"7.4";0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;"8"'),
    (2, 3, GOOD + ";"),
    (3, 1, WITH_COLOUR),
    (3, 2, GOOD + ';"red";4'),
    (3, 3, GOOD + ";4"),
    (4, 1, NO_LABEL),
    (4, 2, GOOD),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_id long, line_no int, line string")


def test_reasons_and_rows(spark):
    parsed = {(r["file_id"], r["line_no"]): r for r in ex.parsed_lines(_lines(spark)).collect()}
    reasons = {k: r["reason"] for k, r in parsed.items()}
    assert reasons == {
        (1, 2): None, (1, 3): None, (1, 4): None, (1, 5): "not_numeric", (1, 6): "not_numeric",
        (1, 7): "label_range", (1, 8): "label_range", (1, 9): "field_count", (1, 11): None,
        (2, 2): None, (2, 3): "not_numeric",
        (3, 2): None, (3, 3): "field_count",
        (4, 2): "bad_file",
    }
    assert parsed[(1, 3)]["quality"] == 6.0
    assert parsed[(2, 2)]["fixed_acidity"] == 7.4 and parsed[(2, 2)]["quality"] == 8.0
    assert parsed[(3, 2)]["quality"] == 4.0
    assert parsed[(1, 5)]["fixed_acidity"] is None and parsed[(1, 5)]["volatile_acidity"] == 0.7


def test_repeated_positions_are_copies(spark):
    doubled = _lines(spark).unionByName(_lines(spark))
    assert ex.valid_rows(ex.parsed_lines(doubled)).count() == ex.valid_rows(ex.parsed_lines(_lines(spark))).count() == 6


def test_file_checks(spark):
    files = spark.createDataFrame([(i, "train") for i in range(1, 6)], "file_id long, role string")
    got = {r["file_id"]: (r["n_columns"], r["usable"], r["n_data_lines"], r["n_valid"]) for r in ex.file_checks(files, _lines(spark)).collect()}
    assert got == {1: (12, True, 9, 4), 2: (12, True, 2, 1), 3: (13, True, 2, 1), 4: (11, False, 1, 0), 5: (0, False, 0, 0)}


def test_inferred_types(spark):
    got = {(r["file_id"], r["position"]): (r["name"], r["inferred_type"]) for r in ex.inferred_types(_lines(spark)).collect()}
    assert got[(1, 1)] == ("fixed acidity", "string")  # '7,4' makes the column text
    assert got[(1, 3)] == ("citric acid", "int")
    assert got[(1, 4)] == ("residual sugar", "double")
    assert got[(2, 1)] == ("fixed.acidity", "double")
    assert got[(3, 12)] == ("colour", "string")
    assert got[(4, 11)] == ("alcohol", "double")


def test_delimited_round_trip(spark, scratch):
    rows = [(0.1 * i, 1.0 / 3, 2.5e-5, 10.0, 0.033, 35.0, 144.0, 0.99512, 3.3, 0.55, 12.2, 6) for i in range(20)]
    df = spark.createDataFrame(rows, ", ".join(f"{f} double" for f in FEATURES) + ", quality int")
    write_samples(df, f"{scratch}/train")
    back = read_samples(spark, f"{scratch}/train")
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())


def test_type_inferring_read(spark, scratch):
    from cellarml.sources.delimited import infer_samples

    path = f"{scratch}/inferred.csv"
    with open(path, "w") as fh:
        fh.write('"fixed acidity";"ph";"quality"\n7.4;3.5;5\n7,8;3.2;6\n')
    df = infer_samples(spark, path)
    types = dict(df.dtypes)
    assert types == {"fixed acidity": "string", "ph": "double", "quality": "int"}


def test_to_labeled_binds_by_position(spark):
    import pytest

    from cellarml.operators.samples import to_labeled

    names = [f'col.{i} "x"' for i in range(12)]
    wide = spark.createDataFrame([tuple(float(i) for i in range(12)) + ("red", 5)], ", ".join(f"`{n}` double" for n in names) + ", colour string, q int")
    row = to_labeled(wide).first()
    assert row["features"] == [float(i) for i in range(11)] and row["label"] == 5.0
    narrow = spark.createDataFrame([tuple(float(i) for i in range(11))], ", ".join(f"c{i} double" for i in range(11)))
    with pytest.raises(ValueError, match="label"):
        to_labeled(narrow)
    with pytest.raises(ValueError, match="also a feature"):
        to_labeled(wide, feature_cols=names[:11], label_col=names[0])


def test_blanks_and_quotes_inside_a_line(spark):
    # Made-up lines: blanks around fields, a quoted number, a quoted colour.
    lines = [
        (9, 1, WITH_COLOUR),
        (9, 2, " 7.4 ; 0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;\t9.4 ; \"white\" ; \"6\" "),
        (9, 3, '7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;"red";" 6"'),
    ]
    parsed = {r["line_no"]: r for r in ex.parsed_lines(spark.createDataFrame(lines, ex.LINE_SCHEMA)).collect()}
    assert parsed[2]["reason"] is None
    assert parsed[2]["fixed_acidity"] == 7.4 and parsed[2]["alcohol"] == 9.4 and parsed[2]["quality"] == 6.0
    assert parsed[3]["reason"] == "not_numeric"


def test_ingest_writes_rows_and_quarantine(spark, tables, scratch):
    from cellarml.plans import exports as jobs

    first = jobs.ingest_sample_files(spark, tables, output=f"{scratch}/ingest").count()
    quarantine = jobs.ingest_quarantine(spark, f"{scratch}/ingest")
    report = {(r["file_id"], r["reason"]): r["n"] for r in jobs.quarantine_report(spark, tables).collect()}
    got = {}
    for r in quarantine.collect():
        got[(r["file_id"], r["reason"])] = got.get((r["file_id"], r["reason"]), 0) + 1
    assert got == report
    # A rerun replaces the rows: still one per valid line.
    assert jobs.ingest_sample_files(spark, tables, output=f"{scratch}/ingest").count() == first


def test_line_text_is_shuffled_once_and_a_large_file_is_spread(spark, monkeypatch):
    monkeypatch.setattr(ex, "SLICE_LINES", 100)
    body = spark.range(2, 5001).selectExpr("1L AS file_id", "CAST(id AS int) AS line_no", f"'{GOOD};5' AS line")
    lines = body.unionByName(spark.createDataFrame([(1, 1, QUOTED)], ex.LINE_SCHEMA))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parsed = ex.parsed_lines(lines)
        plan = parsed._jdf.queryExecution().executedPlan().toString()
        assert plan.count("REPARTITION_BY_COL") == 1
        text_shuffles = [p for p in plan.splitlines() if "Exchange hashpartitioning(file_id" in p and "slice" in p]
        assert len(text_shuffles) == 2  # the lines, and the copies of the header
        sizes = [r["count"] for r in parsed.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 4999 and len(sizes) >= 6 and max(sizes) < 2500
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_lines_without_header_or_catalogue_entry_are_not_lost(spark):
    lines = spark.createDataFrame([(1, 1, QUOTED), (1, 2, GOOD + ";5"), (2, 2, GOOD + ";5")], ex.LINE_SCHEMA)
    files = spark.createDataFrame([(9, "train")], "file_id long, role string")
    got = {r["file_id"]: (r["reason"], r["role"]) for r in ex.parsed_lines(lines, files).collect()}
    assert got == {1: (None, None), 2: ("bad_file", None)}
