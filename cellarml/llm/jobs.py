"""The text operators applied to a folder of tables, with production settings.

Each job takes the Spark session and the folder that holds ``documents``,
``pages``, ``labels`` and ``benchmark``, and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarml.llm.decontamination import find_contamination
from cellarml.llm.frames import is_held_out, stored
from cellarml.llm.html_text import extract_main_text
from cellarml.llm.language import LanguageModel, identify_languages, train_language_model
from cellarml.llm.licenses import find_licenses, word_rarity
from cellarml.llm.line_rules import apply_line_rules
from cellarml.llm.mixing import mix_sources, repetition_rates, tempered_weights
from cellarml.llm.near_duplicates import near_duplicate_groups
from cellarml.llm.quality import QualityModel, quality_score, train_on_documents
from cellarml.llm.repeated_bytes import remove_repeated_bytes
from cellarml.llm.repeated_passages import remove_repeated_passages
from cellarml.llm.samples import labelled_sample
from cellarml.llm.secret_examples import invented_findings
from cellarml.llm.secret_scan import SecretModel, certain_findings, describe, scan_secrets, train_secret_model
from cellarml.llm.vector_codes import codebook_digest, compress_vectors
from cellarml.sources.tables import read_table

#: Documents per language that the language model learns from; bounds what the driver holds.
SAMPLE_PER_LANGUAGE = 500
#: Size of the secret model's dictionary.
DICTIONARY_WORDS = 5_000
#: Invented findings that it learns from, half of them secrets, and their least weight as a part of that of the corpus's own.
INVENTED, INVENTED_PART = 6_000, 0.15
#: Least score of a document that counts as good.
GOOD = 0.7


def mixed_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus with small sources raised: each source's part follows the square root of its size."""
    docs = read_table(spark, tables, "documents")
    return mix_sources(docs, repetition_rates(tempered_weights(docs, "source", temperature=0.5)), "source")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = near_duplicate_groups(read_table(spark, tables, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Quality model from all labelled documents that are not held out; None if there are none."""
    usable = labels.where(~is_held_out(F.col("doc_id"))).dropDuplicates(["doc_id"]).where("quality IS NOT NULL")
    return train_on_documents(docs.where(~is_held_out(F.col("doc_id"))), usable, "quality")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's quality score and whether it passes."""
    docs = read_table(spark, tables, "documents")
    model = fit_quality(docs, read_table(spark, tables, "labels"))
    scored = docs.select("doc_id", quality_score(model, F.col("text")).alias("score"))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def fit_languages(spark: SparkSession, tables: str) -> LanguageModel | None:
    """Language model from a bounded sample of the documents with a language that are not held out; None if there are none."""
    known = read_table(spark, tables, "documents").where("text IS NOT NULL AND lang IS NOT NULL").where(~is_held_out(F.col("doc_id")))
    rows = labelled_sample(known.select("doc_id", "text", "lang"), "lang", F.col("doc_id"), SAMPLE_PER_LANGUAGE).orderBy("doc_id")
    found = rows.select("text", "lang").toPandas()
    return train_language_model(found["text"].tolist(), found["lang"].tolist()) if len(found) else None


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's likeliest language with its probability."""
    found = identify_languages(read_table(spark, tables, "documents"), fit_languages(spark, tables))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's repetition measures and whether it is kept once lines shared across its source are gone."""
    rated = apply_line_rules(read_table(spark, tables, "documents"), host="source")
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_boilerplate_words"
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's words in passages of 20 words or more that occur earlier in the corpus, and a digest of the others."""
    kept = remove_repeated_passages(read_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licence statements of each document."""
    docs = read_table(spark, tables, "documents")
    return find_licenses(docs, word_rarity(docs))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each web page."""
    texts = extract_main_text(read_table(spark, tables, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def fit_secrets(docs: DataFrame) -> SecretModel:
    """Secret model from all certain findings in all documents, and invented ones.

    Known forms of keys and mixed values in places made for credentials are
    secrets; numbers, common identifiers and dictionary words elsewhere are not.
    Other candidates are left out. The most frequent words of all documents are
    the dictionary. Invented findings weigh at least INVENTED_PART of the
    corpus's own of the same label, so that a large corpus does not drown the
    kinds that it lacks. An empty corpus gives a model of invented findings alone.
    """
    counted = (
        docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where(F.length("word") > 2)
        .groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    )
    known = frozenset(r["word"] for r in counted.collect())
    certain = stored(certain_findings(docs, "source", known).select("features", "label"), "certain-findings")
    found = {r["label"]: r["count"] for r in certain.groupBy("label").count().collect()}
    weight = {label: max(1.0, INVENTED_PART * found.get(label, 0) / (INVENTED / 2)) for label in (0.0, 1.0)}
    invented = [(describe(*finding, known), label, weight[label]) for *finding, label in invented_findings(known, INVENTED)]
    learnt = certain.withColumn("weight", F.lit(1.0))
    return train_secret_model(learnt.union(docs.sparkSession.createDataFrame(invented, learnt.schema)), known)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's secrets, with the text after masking."""
    docs = read_table(spark, tables, "documents")
    return scan_secrets(docs, fit_secrets(docs), path="source")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and how much of each."""
    return find_contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Each vector's four-byte code with its squared error, the error of its label's vectors, and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, tables, "embeddings"))
    total = F.aggregate("error", F.lit(0).cast("long"), lambda a, b: a + b)
    code = F.concat_ws("", F.transform("code", lambda c: F.lower(F.lpad(F.hex(c.cast("long")), 2, "0"))))
    rows = coded.select("vec_id", "label", code.alias("code"), total.alias("error"))
    by_label = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    joined = rows.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))


def repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's bytes in strings of 50 or more that an earlier document holds too, and a digest of the others."""
    kept = remove_repeated_bytes(read_table(spark, tables, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return kept.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
