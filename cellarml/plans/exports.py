"""Jobs over the raw export files (``sample_files``, ``sample_lines``)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml import releases, workspace
from cellarml.operators.samples import valid_samples
from cellarml.schema import FEATURES, LABEL
from cellarml.sources import exports as ex
from cellarml.sources.delimited import read_samples, write_samples
from cellarml.sources.tables import read_table

INGEST_COLUMNS = ["file_id", "line_no", "role", *FEATURES, "quality"]


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sample_lines")


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sample_files")


def ingested(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows with role, quarantined lines) of every export file."""
    parsed = ex.parsed_lines(_lines(spark, base), _files(spark, base))
    return ex.valid_rows(parsed).select(*INGEST_COLUMNS), ex.quarantined(parsed)


def ingest_sample_files(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Parse every export into typed samples and write them with their quarantine.

    One pass writes one table partitioned by kind: ``kind=valid`` holds the
    typed rows (file_id, line_no, role, features, quality) and
    ``kind=quarantine`` the set-aside lines (file_id, line_no, line, reason).
    Nothing is cached. A rerun replaces the whole table in one step, so each
    line is there exactly once.
    """
    root = output or workspace.table_path(spark, "ingest", base)
    parsed = ex.parsed_lines(_lines(spark, base), _files(spark, base))
    valid = F.col("reason").isNull()
    rows = parsed.select(
        "file_id",
        "line_no",
        F.when(valid, F.col("role")).alias("role"),
        *[F.when(valid, F.col(f)).alias(f) for f in FEATURES],
        F.when(valid, F.col("quality")).cast("int").alias("quality"),
        F.when(~valid, F.col("line")).alias("line"),
        "reason",
        F.when(valid, F.lit("valid")).otherwise(F.lit("quarantine")).alias("kind"),
    )
    releases.replace_table(rows, root, "kind")
    return ingested_table(spark, root)


INGEST_SCHEMA = "file_id bigint, line_no int, role string, " + ", ".join(f"{f} double" for f in FEATURES) + ", quality int"
QUARANTINE_SCHEMA = "file_id bigint, line_no int, line string, reason string"


def _partition(spark: SparkSession, path: str, schema: str) -> DataFrame:
    # A kind with no rows in this run has no folder: it reads as an empty table.
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def ingested_table(spark: SparkSession, root: str) -> DataFrame:
    """The typed rows written by ``ingest_sample_files``."""
    return _partition(spark, f"{releases.current(root)}/kind=valid", INGEST_SCHEMA).select(*INGEST_COLUMNS)


def ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The set-aside lines written by ``ingest_sample_files``."""
    return _partition(spark, f"{releases.current(root)}/kind=quarantine", QUARANTINE_SCHEMA)


def validation_leakage_job(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Per validation file, its rows whose 11 measurements also stand in the training files, which flatter every model.

    ``n_same_quality`` counts those with the same grade there. All validation
    rows are written as a table with a mark; ``clean_validation_rows`` reads those that are new to a model.
    """
    stored = workspace.run_path(spark, "graded-lines")
    ingested(spark, base)[0].where("role IN ('train', 'validation')").write.partitionBy("role").parquet(stored)
    rows = spark.read.schema(INGEST_SCHEMA).parquet(stored)
    # Repeated training rows become one before they meet the validation rows.
    known = rows.where("role = 'train'").groupBy(*FEATURES).agg(F.collect_set("quality").alias("grades"))
    marked = rows.where("role = 'validation'").join(known, FEATURES, "left").select(
        *[c for c in INGEST_COLUMNS if c != "role"],
        F.coalesce(F.array_contains("grades", F.col("quality")), F.lit(False)).alias("same_quality"),
        F.col("grades").isNotNull().alias("leaked"),
    )
    root = releases.replace_table(marked, output or workspace.table_path(spark, "validation_rows", base), "leaked")
    return spark.read.schema("file_id long, same_quality boolean, leaked boolean").parquet(root).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("leaked").alias("n_leaked"), F.count_if("same_quality").alias("n_same_quality")
    )


def clean_validation_rows(spark: SparkSession, root: str) -> DataFrame:
    """The validation rows written by ``validation_leakage_job`` that no training file holds."""
    rows = _partition(spark, f"{releases.current(root)}/leaked=false", INGEST_SCHEMA)
    return rows.select(*[c for c in INGEST_COLUMNS if c != "role"])


def csv_scan(spark: SparkSession, base: str) -> DataFrame:
    """Export data lines read with a fixed 12-column numeric schema; bad fields are null."""
    return ex.scan_fixed_schema(_lines(spark, base))


def csv_infer_schema(spark: SparkSession, base: str) -> DataFrame:
    """Per export file and header position: the name and the inferred type."""
    return ex.inferred_types(_lines(spark, base))


def file_header_check(spark: SparkSession, base: str) -> DataFrame:
    """Per export file: columns, whether it carries a label, data and valid lines."""
    return ex.file_checks(_files(spark, base), _lines(spark, base))


def quarantine_report(spark: SparkSession, base: str) -> DataFrame:
    """Set-aside export data lines per file and reason."""
    return ex.quarantine_counts(_lines(spark, base))


def _profile(rows: DataFrame, keys: list[str], measures: dict) -> DataFrame:
    """One row per key and feature with each measure of that feature, and the number of rows."""
    wide = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), *[of(F.col(f).cast("double")).alias(f"{name}_{f}") for f in FEATURES for name, of in measures.items()]
    )
    each = [F.struct(F.lit(f).alias("feature"), *[F.col(f"{name}_{f}").alias(name) for name in measures]) for f in FEATURES]
    return wide.select(*keys, "n", F.explode(F.array(*each)).alias("m")).select(*keys, "n", "m.*")


def export_file_drift(spark: SparkSession, base: str) -> DataFrame:
    """Each export file's measurements against the lab store's, to catch wrong units before a file is used.

    A feature has drifted when the file's mean is more than three of the store's
    standard deviations from the store's mean.
    """
    store = _profile(
        valid_samples(read_table(spark, base, "wine_samples")), [],
        {"store_mean": F.avg, "store_stddev": F.stddev_samp, "store_min": F.min, "store_max": F.max},
    ).drop("n")
    files = _profile(ex.valid_rows(ex.parsed_lines(_lines(spark, base))), ["file_id"], {"file_mean": F.avg, "file_min": F.min, "file_max": F.max})
    drifted = F.abs(F.col("file_mean") - F.col("store_mean")) > 3 * F.col("store_stddev")
    return files.join(store, "feature").select(
        "file_id", "feature", "n", "file_mean", "file_min", "file_max", "store_mean", "store_stddev", "store_min", "store_max",
        drifted.alias("drifted"),
    )


def export_sample_files(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write valid lab samples as ';' files, one folder per split, and read them back.

    The folders have the layout the training and scoring jobs read: a header,
    the 11 features in model order, quality last.
    """
    root = output or workspace.table_path(spark, "sample_exports", base)
    valid = valid_samples(read_table(spark, base, "wine_samples"), ["split"])
    # One pass writes both folders (split=train, split=validation); each file has a header.
    write_samples(valid, root, partition_by="split")
    back = [read_samples(spark, f"{root}/split={s}").select(F.lit(s).alias("split"), *FEATURES, LABEL) for s in ("train", "validation")]
    return back[0].unionByName(back[1])


# Reference SQL (DuckDB) over the same tables, stating what the jobs above return.
_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
_CLEAN = r"""regexp_replace({x}, '^\s*"(.*)"\s*$|^\s+|\s+$', '\1', 'g')"""
_DEC = "coalesce(regexp_full_match({x}, '-?[0-9]+(\\.[0-9]+)?'), false)"
_NAMES = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides", "free_sulfur_dioxide",
    "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
]

_PARSED_SQL = (
    """
lines AS (SELECT DISTINCT ON (file_id, line_no) file_id, line_no, line FROM sample_lines),
hdr AS (
  SELECT file_id, """ + _TRIM.format(x="line") + """ AS header, len(string_split(line, ';')) AS n_columns
  FROM lines WHERE line_no = 1
),
body AS (
  SELECT l.file_id, l.line_no, l.line, coalesce(h.n_columns, 0) AS n_columns, """ + _TRIM.format(x="l.line") + """ AS t, coalesce(h.header, '') AS header
  FROM lines l LEFT JOIN hdr h USING (file_id) WHERE l.line_no > 1
),
dl AS (SELECT file_id, line_no, line, n_columns, string_split(t, ';') AS f FROM body WHERE t <> '' AND t <> header),
c AS (
  SELECT file_id, line_no, line, n_columns, len(f) AS n_fields, """
    + ", ".join(_CLEAN.format(x=f"f[{i + 1}]") + f" AS c{i + 1}" for i in range(11))
    + ", " + _CLEAN.format(x="f[len(f)]") + " AS c_last, " + _CLEAN.format(x="f[n_columns]") + """ AS c_hdr
  FROM dl
),
p AS (
  SELECT file_id, line_no, line, n_columns, n_columns >= 12 AS usable, """
    + ", ".join(f"CASE WHEN {_DEC.format(x=f'c{i + 1}')} THEN CAST(c{i + 1} AS DOUBLE) END AS {n}" for i, n in enumerate(_NAMES))
    + ", CASE WHEN " + _DEC.format(x="c_hdr") + """ THEN CAST(c_hdr AS DOUBLE) END AS quality,
    CASE
      WHEN n_columns < 12 THEN 'bad_file'
      WHEN n_fields <> n_columns THEN 'field_count'
      WHEN NOT (""" + " AND ".join(_DEC.format(x=f"c{i + 1}") for i in range(11)) + " AND " + _DEC.format(x="c_last") + """) THEN 'not_numeric'
      WHEN NOT (CAST(c_last AS DOUBLE) BETWEEN 0 AND 9 AND CAST(c_last AS DOUBLE) = floor(CAST(c_last AS DOUBLE))) THEN 'label_range'
    END AS reason
  FROM c
)"""
)

CSV_SCAN_SQL = "WITH " + _PARSED_SQL + "\nSELECT file_id, line_no, " + ", ".join(_NAMES) + ", quality FROM p WHERE usable"

INGEST_SAMPLE_FILES_SQL = (
    "WITH " + _PARSED_SQL + "\nSELECT p.file_id, p.line_no, r.role, " + ", ".join(f"p.{n}" for n in _NAMES)
    + ", CAST(p.quality AS INTEGER) AS quality FROM p LEFT JOIN (SELECT DISTINCT ON (file_id) file_id, role FROM sample_files) r"
    + " USING (file_id) WHERE p.reason IS NULL"
)

VALIDATION_LEAKAGE_SQL = (
    "WITH r AS (" + INGEST_SAMPLE_FILES_SQL + "), t AS (SELECT DISTINCT " + ", ".join(_NAMES) + ", quality FROM r WHERE role = 'train'),\n"
    + "u AS (SELECT DISTINCT " + ", ".join(_NAMES) + ", true AS found FROM t)\n"
    + "SELECT r.file_id, count(*) AS n, count(u.found) AS n_leaked, count(t.quality) AS n_same_quality FROM r LEFT JOIN u ON "
    + " AND ".join(f"r.{n} = u.{n}" for n in _NAMES) + " LEFT JOIN t ON r.quality = t.quality AND " + " AND ".join(f"r.{n} = t.{n}" for n in _NAMES)
    + " WHERE r.role = 'validation' GROUP BY ALL"
)

QUARANTINE_REPORT_SQL = "WITH " + _PARSED_SQL + "\nSELECT file_id, reason, count(*) AS n FROM p WHERE reason IS NOT NULL GROUP BY ALL"

FILE_HEADER_CHECK_SQL = "WITH " + _PARSED_SQL + """,
cnt AS (SELECT file_id, count(*) AS n_data_lines, sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS n_valid FROM p GROUP BY ALL)
SELECT f.file_id, f.role, CAST(coalesce(h.n_columns, 0) AS INTEGER) AS n_columns, coalesce(h.n_columns, 0) >= 12 AS usable,
       CAST(coalesce(cnt.n_data_lines, 0) AS BIGINT) AS n_data_lines, CAST(coalesce(cnt.n_valid, 0) AS BIGINT) AS n_valid
FROM sample_files f LEFT JOIN hdr h USING (file_id) LEFT JOIN cnt USING (file_id)
"""

CSV_INFER_SCHEMA_SQL = "WITH " + _PARSED_SQL + """,
names AS (
  SELECT file_id, CAST(generate_subscripts(hf, 1) AS INTEGER) AS position, unnest(hf) AS raw
  FROM (SELECT file_id, string_split(line, ';') AS hf FROM lines WHERE line_no = 1)
),
vals AS (
  SELECT file_id, CAST(generate_subscripts(f, 1) AS INTEGER) AS position, unnest(f) AS raw FROM dl
),
cv AS (SELECT file_id, position, """ + _CLEAN.format(x="raw") + """ AS v FROM vals),
st AS (
  SELECT file_id, position, count(*) AS n,
    bool_and(coalesce(regexp_full_match(v, '-?[0-9]+'), false) AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS all_int,
    bool_and(""" + _DEC.format(x="v") + """) AS all_dec
  FROM cv WHERE v <> '' GROUP BY ALL
)
SELECT n.file_id, n.position, """ + _CLEAN.format(x="n.raw") + """ AS name,
  CASE WHEN st.n IS NULL THEN 'string' WHEN st.all_int THEN 'int' WHEN st.all_dec THEN 'double' ELSE 'string' END AS inferred_type
FROM names n LEFT JOIN st USING (file_id, position)
"""

EXPORT_SAMPLE_FILES_SQL = """
WITH d AS (SELECT DISTINCT ON (sample_id) * FROM wine_samples)
SELECT split, """ + ", ".join(_NAMES) + """, quality FROM d
WHERE """ + " AND ".join(f"coalesce(isfinite({n}), false)" for n in _NAMES) + """ AND quality BETWEEN 0 AND 9
"""

EXPORT_FILE_DRIFT_SQL = (
    "WITH " + _PARSED_SQL
    + ", v AS (SELECT DISTINCT ON (sample_id) * FROM wine_samples WHERE quality BETWEEN 0 AND 9 AND "
    + " AND ".join(f"coalesce(isfinite({n}), false)" for n in _NAMES) + ")\n"
    + "\nUNION ALL ".join(
        f"SELECT p.file_id, '{n}' AS feature, count(*) AS n, avg(p.{n}) AS file_mean, min(p.{n}) AS file_min, max(p.{n}) AS file_max, "
        f"any_value(a) AS store_mean, any_value(d) AS store_stddev, any_value(lo) AS store_min, any_value(hi) AS store_max, "
        f"abs(avg(p.{n}) - any_value(a)) > 3 * any_value(d) AS drifted "
        f"FROM p, (SELECT avg({n}) AS a, stddev_samp({n}) AS d, min({n}) AS lo, max({n}) AS hi FROM v) WHERE p.reason IS NULL GROUP BY p.file_id"
        for n in _NAMES
    )
)
