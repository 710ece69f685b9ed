"""Raw ';'-separated export files, given as their physical lines.

An export file arrives as rows (file_id, line_no, line). Line 1 is the
header; fields bind by position: the first 11 are the features in model
order, the last is quality, and a 13th colour column in between is ignored.
Header names never matter.

Rules:
  * A file is usable when its header splits on ';' into at least 12
    fields, so the label is never also a feature.
  * Data lines are the later lines that, trimmed of surrounding white space
    (carriage returns included), are non-empty and differ from the trimmed
    header (a header repeated inside concatenated exports is not data).
  * A data line is valid when it has exactly as many fields as the header
    and its first 11 fields and its last field, each trimmed and stripped of
    one pair of double quotes, are plain decimal numbers with '.', the last
    being a whole number 0..9 ('6.0' counts as 6).
  * Invalid data lines are quarantined with the first failing reason:
    bad_file, field_count, not_numeric, label_range.

Lines are dealt to tasks by file and slice of line numbers, with the header
copied to every slice of its file. Dropping repeated rows and looking up the
header share that one shuffle, and no task gets more than a slice of a file.
A file without line 1 has an empty header and no columns, so it is unusable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarml.functions.columns import PLAIN_DECIMAL, PLAIN_INTEGER, clean_field, trim_space
from cellarml.schema import FEATURES

MIN_COLUMNS = len(FEATURES) + 1

LINE_SCHEMA = "file_id bigint, line_no int, line string"

#: Lines of one file that a task parses together.
SLICE_LINES = 100_000


def headers(lines: DataFrame) -> DataFrame:
    """One row per file with lines: its header text and field count.

    Line numbers are unique per file (repeated rows are copies), so
    ``line_no = 1`` picks one header row per file; duplicates are collapsed.
    """
    h = lines.filter(F.col("line_no") == 1).select("file_id", "line").distinct()
    return h.select(
        "file_id",
        trim_space("line").alias("header"),
        F.size(F.split(F.col("line"), ";", -1)).cast("int").alias("n_columns"),
        F.split(F.col("line"), ";", -1).alias("header_fields"),
    )


def headed_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Later lines of every file, once each, beside its trimmed header and field count.

    With ``files`` each line also carries its file's ``role``, null for a file
    that is not catalogued.
    """
    part = F.floor(F.col("line_no") / SLICE_LINES).cast("int")
    about = headers(lines).drop("header_fields")
    about = lines.groupBy("file_id").agg(F.max(part).alias("last")).join(about, "file_id", "left")
    if files is not None:
        about = about.join(files.select("file_id", "role").distinct(), "file_id", "left")
    copies = about.withColumn("slice", F.explode(F.sequence(F.lit(0), "last"))).drop("last")
    body = lines.filter(F.col("line_no") > 1).select("file_id", part.alias("slice"), "line_no", "line")
    headed = body.repartition("file_id", "slice").distinct().join(copies, ["file_id", "slice"])
    return headed.drop("slice").fillna({"header": "", "n_columns": 0})


def data_lines(with_header: DataFrame) -> DataFrame:
    """Keep data lines (non-empty, not a repeated header) and split them into cleaned fields.

    Input: file_id, line_no, line, header (trimmed), n_columns. Output adds
    ``fields``: the trimmed line split on ';', each field trimmed and
    stripped of one pair of double quotes. Only a line holding a quote or
    white space needs per-field cleaning; the others are split as they are.
    """
    trimmed = trim_space("line")
    kept = with_header.filter((trimmed != "") & (trimmed != F.col("header")))
    raw = F.split(F.col("trimmed"), ";", -1)
    needs_cleaning = F.col("trimmed").rlike(r'[\s"]')
    fields = F.when(needs_cleaning, F.transform(raw, clean_field)).otherwise(raw)
    return kept.withColumn("trimmed", trimmed).withColumn("fields", fields).drop("trimmed", "header")


def field(fields: Column, position: Column | int) -> Column:
    """Field at a 1-based position, null when the line is too short."""
    pos = F.lit(position) if isinstance(position, int) else position
    return F.try_element_at(fields, pos)


def parsed_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Every data line of every export with its values and validity reason, and its file's role if ``files`` is given."""
    return classify(headed_lines(lines, files))


# The first 11 fields and the last, joined by ';', all plain decimal numbers.
_ALL_DECIMAL = r"^(-?[0-9]+(\.[0-9]+)?;){11}-?[0-9]+(\.[0-9]+)?$"


def classify(with_header: DataFrame) -> DataFrame:
    """Values and validity reason of each data line, given its file's header.

    Input: file_id, line_no, line, header (trimmed), n_columns. Output:
    file_id, line_no, line, n_columns, usable, feature values as doubles
    (null when not a plain decimal), quality (double, the field at the
    header's last position), reason (null for a valid line), and role if the input has it.

    One regular expression checks the 12 bound fields of a line at once;
    fields are checked one by one only on lines that fail it.
    """
    dl = data_lines(with_header)
    role = [c for c in dl.columns if c == "role"]
    fields = F.col("fields")
    n = len(FEATURES)
    bound = F.concat_ws(";", F.slice(fields, 1, n), F.element_at(fields, -1))
    staged = dl.select(
        "file_id",
        "line_no",
        "line",
        "n_columns",
        *role,
        F.size(fields).alias("n_fields"),
        *[field(fields, i + 1).alias(f"__v{i}") for i in range(n)],
        F.element_at(fields, -1).alias("__last_own"),
        field(fields, F.nullif(F.col("n_columns"), F.lit(0))).alias("__last"),
        (F.size(fields) >= n + 1).alias("__wide"),
        bound.rlike(_ALL_DECIMAL).alias("__all_decimal"),
    )
    all_decimal = F.col("__wide") & F.col("__all_decimal")

    def decimal(c: str) -> Column:
        return F.coalesce(F.col(c).rlike(PLAIN_DECIMAL), F.lit(False))

    def value(c: str) -> Column:
        return F.when(all_decimal | decimal(c), F.col(c).try_cast("double"))

    usable = F.col("n_columns") >= MIN_COLUMNS
    q = F.col("__last_own").try_cast("double")
    whole_in_range = (q >= 0) & (q <= 9) & (q == F.floor(q))
    reason = (
        F.when(~usable, F.lit("bad_file"))
        .when(F.col("n_fields") != F.col("n_columns"), F.lit("field_count"))
        .when(~all_decimal, F.lit("not_numeric"))
        .when(~whole_in_range, F.lit("label_range"))
    )
    # The header's last position is the line's last field unless the field count differs.
    quality = F.when(
        (F.col("n_fields") == F.col("n_columns")) & all_decimal, F.col("__last").try_cast("double")
    ).otherwise(F.when(decimal("__last"), F.col("__last").try_cast("double")))
    return staged.select(
        "file_id",
        "line_no",
        "line",
        "n_columns",
        usable.alias("usable"),
        *[value(f"__v{i}").alias(f) for i, f in enumerate(FEATURES)],
        quality.alias("quality"),
        reason.alias("reason"),
        *role,
    )


def measurements(lines: DataFrame) -> DataFrame:
    """Every data line with its first 11 fields as features, graded or not.

    ``complete`` is false, and the features are null, when the header has fewer
    than 11 fields, the line has another number of fields than the header, or
    one of the 11 is not a plain decimal number.
    """
    n, fields = len(FEATURES), F.col("fields")
    own = F.size(fields)
    complete = (own >= n) & (own == F.col("n_columns")) & ~F.exists(F.slice(fields, 1, n), lambda v: ~v.rlike(PLAIN_DECIMAL))
    return data_lines(headed_lines(lines)).withColumn("complete", complete).select(
        "file_id", "line_no", "complete",
        *[F.when(F.col("complete"), field(fields, i + 1).try_cast("double")).alias(f) for i, f in enumerate(FEATURES)],
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Typed samples from valid data lines (quality as int), with their role if the lines have it."""
    role = [c for c in parsed.columns if c == "role"]
    return parsed.filter(F.col("reason").isNull()).select(
        "file_id", "line_no", *role, *FEATURES, F.col("quality").cast("int").alias("quality")
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason")


def scan_fixed_schema(lines: DataFrame) -> DataFrame:
    """Data lines of usable files with the fixed 12-column numeric schema.

    Unparsable or missing fields are null; quality is the numeric value at
    the header's last position, as a double.
    """
    p = parsed_lines(lines).filter(F.col("usable"))
    return p.select("file_id", "line_no", *FEATURES, "quality")


def inferred_types(lines: DataFrame) -> DataFrame:
    """Per file and header position: the name and the type a type-inferring read gives.

    'int' when every non-empty value is an integer within 32 bits, else
    'double' when every one is a plain decimal number, else 'string' (also
    when there are no values). Values are exploded per position and folded
    with a partial aggregation, so a large file is spread over many tasks.
    """
    hdr = headers(lines)
    names = hdr.select("file_id", F.posexplode("header_fields").alias("pos", "raw")).select(
        "file_id", (F.col("pos") + 1).cast("int").alias("position"), clean_field("raw").alias("name")
    )
    dl = data_lines(headed_lines(lines))
    values = dl.select("file_id", F.posexplode("fields").alias("pos", "v")).select(
        "file_id", (F.col("pos") + 1).cast("int").alias("position"), "v"
    ).filter(F.col("v") != "")
    is_int = F.col("v").rlike(PLAIN_INTEGER) & F.col("v").try_cast("int").isNotNull()
    is_dec = F.col("v").rlike(PLAIN_DECIMAL)
    stats = values.groupBy("file_id", "position").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(is_int.cast("int")).alias("all_int"),
        F.min(is_dec.cast("int")).alias("all_dec"),
    )
    kind = (
        F.when(F.col("n").isNull() | (F.col("n") == 0), "string")
        .when(F.col("all_int") == 1, "int")
        .when(F.col("all_dec") == 1, "double")
        .otherwise("string")
    )
    return names.join(stats, ["file_id", "position"], "left").select("file_id", "position", "name", kind.alias("inferred_type"))


def file_checks(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per catalogued file: column count, usability, data lines and valid lines."""
    parsed = parsed_lines(lines)
    counts = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_data_lines"),
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).alias("n_valid"),
    )
    hdr = headers(lines).select("file_id", "n_columns")
    out = files.select("file_id", "role").join(hdr, "file_id", "left").join(counts, "file_id", "left")
    n_columns = F.coalesce(F.col("n_columns"), F.lit(0)).cast("int")
    return out.select(
        "file_id",
        "role",
        n_columns.alias("n_columns"),
        (n_columns >= MIN_COLUMNS).alias("usable"),
        F.coalesce(F.col("n_data_lines"), F.lit(0)).cast("bigint").alias("n_data_lines"),
        F.coalesce(F.col("n_valid"), F.lit(0)).cast("bigint").alias("n_valid"),
    )


def quarantine_counts(lines: DataFrame) -> DataFrame:
    return quarantined(parsed_lines(lines)).groupBy("file_id", "reason").agg(F.count(F.lit(1)).alias("n"))


def with_role(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each file's role (train or validation) from the file catalog; null for a file that is not in it."""
    return rows.join(files.select("file_id", "role").distinct(), "file_id", "left")
