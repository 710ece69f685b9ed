"""Quality rules for documents: repeated phrases within a text, and lines that many documents of a host share.

Lines are hashed after lower-casing and evening out white space; each host's
number of different documents per line is counted. Lines above the limit are
boilerplate and are removed; a document left with too little is rejected.
Only DataFrame expressions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarml.llm.frames import other_columns, stored, words

#: Words in a phrase; a phrase found twice in a text counts as repetition.
PHRASE = 8

PHRASE_HASH = "xxhash64(" + ", ".join(f"get(_words, i + {k})" for k in range(PHRASE)) + ")"

#: Words inside phrases found at least twice: phrase hashes are sorted with their places, equal
#: neighbours give the places, and the places in order give the number of words they cover.
REPEATED_WORDS = f"""
CASE WHEN size(_words) < {PHRASE} THEN 0L ELSE
  transform(array(transform(sequence(0, size(_words) - {PHRASE}), i -> {PHRASE_HASH})), phrases ->
    CASE WHEN size(array_distinct(phrases)) = size(phrases) THEN 0L ELSE
      transform(array(array_sort(transform(phrases, (phrase, i) -> struct(phrase, i)))), found ->
        aggregate(
          array_sort(transform(
            filter(found, (x, i) -> coalesce(x.phrase = get(found, i - 1).phrase, false) OR coalesce(x.phrase = get(found, i + 1).phrase, false)),
            x -> x.i)),
          named_struct('n', 0L, 'last', -{PHRASE}),
          (sum, i) -> named_struct('n', sum.n + least({PHRASE}, i - sum.last), 'last', i),
          sum -> sum.n)
      )[0]
    END
  )[0]
END"""


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, "[ \\t-\\r]+", " "))))


def apply_line_rules(
    docs: DataFrame,
    host: str,
    text: str = "text",
    min_words: int = 20,
    max_repeated_percent: int = 30,
    max_docs: int = 50,
    min_left: float = 0.3,
) -> DataFrame:
    """Add measures, ``clean_text`` and the verdict ``kept`` to every document.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` percent of them in phrases found twice.
    ``n_boilerplate_words``: words in lines that more than ``max_docs``
    different texts of the same host contain; exact copies of a text count as
    one. ``kept`` is false if base_failed or if less than ``min_left`` of the
    words stand outside such lines.

    Null texts have no words. Null hosts form one host. Repeated rows come
    back as often as given and count once. Input columns with the name of an
    added one are replaced.
    """
    added = [
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_boilerplate_words",
        "clean_text", "kept",
    ]
    source = docs.select(
        F.struct(*other_columns(docs, added)).alias("_row"),
        F.col(host).alias("_host"),
        F.coalesce(F.col(text), F.lit("")).alias("_text"),
    )
    lines = (
        source.select(F.xxhash64("_host").alias("host"), F.xxhash64("_host", "_text").alias("copy"), F.posexplode(F.split("_text", "\n")).alias("place", "line"))
        .where(F.col("line").rlike("[^ \\t-\\r]"))
        .select("host", "copy", "place", _line_hash(F.col("line")).alias("line"), F.size(words(F.col("line"))).alias("n"))
    )
    seen = lines.select("host", "line", "copy").distinct().groupBy("host", "line").count()
    common = stored(seen.where(F.col("count") > max_docs).select("host", "line"), "common-lines")
    removed = (
        lines.join(common, ["host", "line"]).select("copy", "place", "line", "n").distinct()
        .groupBy("copy").agg(F.sum("n").alias("n_removed"), F.collect_set("line").alias("removed"))
    )
    has_word = "[^ \\t-\\r]"
    measured = (
        source.withColumn("copy", F.xxhash64("_host", "_text"))
        .withColumn("_words", words(F.col("_text")))
        .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(has_word)))
        .select(
            "_row", "copy", "_text",
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.expr(REPEATED_WORDS).alias("n_repeat_words"),
        )
    )
    joined = measured.join(removed, "copy", "left")
    n_removed = F.coalesce("n_removed", F.lit(0))
    clean = F.array_join(
        F.filter(F.split("_text", "\n"), lambda line: ~F.array_contains(F.col("removed"), _line_hash(line))), "\n"
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return joined.select(
        "_row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        n_removed.cast("long").alias("n_boilerplate_words"),
        F.when(F.col("removed").isNull(), F.col("_text")).otherwise(clean).alias("clean_text"),
        (~failed & (F.col("n_words") - n_removed >= min_left * F.col("n_words"))).alias("kept"),
    )
