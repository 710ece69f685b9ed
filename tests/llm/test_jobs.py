import hashlib
import random

from helpers import documents, groups, simhash, without_repeats
from pyspark.sql import functions as F

import corpus_pipeline
from cellarml.llm import jobs
from cellarml.sources.tables import read_table


def test_pipeline_stages_keep_the_documents_columns(spark, odd_tables):
    docs = read_table(spark, odd_tables, "documents")
    mixed = corpus_pipeline.run(spark, odd_tables)
    assert mixed.columns == [*docs.columns, "copy"]
    assert 0.5 * docs.count() < mixed.count() < 2 * docs.count()


def test_classifiers_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    labels = read_table(spark, tables, "labels")
    rated = jobs.document_quality(spark, tables).join(labels, "doc_id").where("held_out")
    assert rated.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    known = read_table(spark, tables, "documents").where("lang IS NOT NULL").select("doc_id", "lang")
    named = jobs.document_languages(spark, tables).join(known, "doc_id").where("held_out")
    assert named.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_jobs_on_empty_tables_give_empty_results(spark, odd_tables, tmp_path):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        read_table(spark, odd_tables, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    tables = str(tmp_path)
    for job in (
        jobs.mixed_corpus, jobs.contaminated_documents, jobs.repeated_passages, jobs.near_duplicates, jobs.document_secrets, jobs.document_quality,
        jobs.page_texts, jobs.document_licenses, jobs.line_quality, jobs.document_languages, jobs.repeated_bytes, jobs.vector_codes,
        corpus_pipeline.run,
    ):
        assert job(spark, tables).count() == 0, job.__name__


def test_documents_without_labels_or_languages(spark, tmp_path):
    spark.createDataFrame([(k, f"text {k}", None) for k in range(9)], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {(r["score"], r["predicted"]) for r in jobs.document_quality(spark, str(tmp_path)).collect()} == {(1.0, 1)}
    assert {(r["lang_pred"], r["score"]) for r in jobs.document_languages(spark, str(tmp_path)).collect()} == {("und", 0.0)}


def test_whole_results_equal_plain_searches(spark, tmp_path):
    """Passages and near copies of a small invented corpus, through the jobs and in all their columns."""
    r = random.Random(13)
    words = [f"w{k}" for k in range(400)]
    passages = [" ".join(r.choices(words, k=n)) for n in (12, 19, 20, 21, 45)]
    rows = []
    for k in range(60):
        rows.append((k, "\n".join(r.choice([r.choice(passages), " ".join(r.choices(words, k=30))]) for _ in range(4))))
    rows += [(100 + k, text) for k, text in rows[:10]] + [(200 + k, text + " end") for k, text in rows[:10]] + [(300, None), (301, ""), (302, "A b")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = jobs.repeated_passages(spark, str(tmp_path)).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == [(i, n, gone, sha(text)) for i, n, gone, text in without_repeats(rows)]
    prints = {i: simhash(text, 3) for i, text in rows}
    linked = groups([(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2], prints)
    got = jobs.near_duplicates(spark, str(tmp_path)).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, got)) == sorted((i, f"{prints[i]:016x}", linked[i]) for i in prints)
