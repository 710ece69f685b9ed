"""From raw documents to a training mix, in five stages.

Low-quality documents go, one document of each group of near copies stays,
documents that hold benchmark items go, secrets are masked, and the sources are
mixed to target weights. Every stage is a function of (spark, docs, tables),
where ``tables`` is the folder with the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.llm.decontamination import find_contamination
from cellarml.llm.frames import stored
from cellarml.llm.jobs import GOOD, fit_quality, fit_secrets
from cellarml.llm.mixing import mix_sources, repetition_rates, tempered_weights
from cellarml.llm.near_duplicates import drop_near_duplicates
from cellarml.llm.quality import quality_score
from cellarml.llm.secret_scan import scan_secrets
from cellarml.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose quality score passes."""
    model = fit_quality(docs, read_table(spark, tables, "labels"))
    return docs.where(quality_score(model, F.col("text")) >= GOOD)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose fingerprints over three-word shingles are linked by two or fewer differing bits."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_contamination(docs, read_table(spark, tables, "benchmark"))
    held = stored(found.select("doc_id").distinct(), "contaminated-documents")
    return docs.alias("docs").join(held.alias("held"), F.expr("docs.doc_id <=> held.doc_id"), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    masked = scan_secrets(docs, fit_secrets(docs), path="source")
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The training mix: documents repeated so that each source's part follows the square root of its size."""
    return mix_sources(docs, repetition_rates(tempered_weights(docs, "source", temperature=0.5)), "source")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_clean_of_benchmark),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written to shared storage before the next stage reads it."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus-{name}")
    return docs
