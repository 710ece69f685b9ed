"""Validation of scoring requests against the model catalog and the export files.

A request names a model family (as typed), a model path and an export
file. Checks, first failure wins: the family must be one of the four
(case and surrounding white space ignored; null means linear), the path (minus
one trailing '/') must be a catalogued model, the family must be the
model's, and the file must be usable (its header has at least 12 fields).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarml.functions.columns import trim_space
from cellarml.schema import FAMILIES, LINEAR
from cellarml.sources.exports import MIN_COLUMNS


def resolved_family(model_type: str = "model_type") -> Column:
    typed = F.lower(trim_space(F.col(model_type)))
    out = F.when(F.col(model_type).isNull(), F.lit(LINEAR))
    for fam in FAMILIES:
        out = out.when(typed == fam.lower(), F.lit(fam))
    return out


def validate(requests: DataFrame, models: DataFrame, headers: DataFrame) -> DataFrame:
    """request_id, file_id, resolved_type, model_id, model_family, status per request.

    ``headers`` has one row per file with lines: file_id, n_columns.
    """
    req = requests.select(
        "request_id",
        "file_id",
        resolved_family().alias("resolved_type"),
        F.regexp_replace(F.col("model_path"), "/$", "").alias("wanted_path"),
    )
    catalog = models.select(F.col("path").alias("wanted_path"), "model_id", F.col("family").alias("model_family"))
    j = req.join(catalog, "wanted_path", "left").join(headers.select("file_id", "n_columns"), "file_id", "left")
    status = (
        F.when(F.col("resolved_type").isNull(), "unknown_type")
        .when(F.col("model_id").isNull(), "unknown_model")
        .when(F.col("resolved_type") != F.col("model_family"), "type_mismatch")
        .when(F.coalesce(F.col("n_columns"), F.lit(0)) < MIN_COLUMNS, "bad_file")
        .otherwise("ok")
    )
    return j.select("request_id", "file_id", "resolved_type", "model_id", "model_family", status.alias("status"))
