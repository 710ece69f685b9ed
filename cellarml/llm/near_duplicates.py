"""Groups of nearly equal documents by SimHash.

A document's fingerprint has a bit for each bit position of its shingles'
hashes: 1 where over half of the hashes have a 1. Documents whose fingerprints
differ in few bits belong together.

Finding those fingerprints: cut the 64 bits into so few segments that of two
linked fingerprints at least one segment differs in one bit at most. Two such
segments are equal once the bit that differs is masked, so each segment is
indexed once for every masked bit, equal entries are joined, and the whole
fingerprints are compared.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.functions.shipping import ship_by_value
from cellarml.llm.components import connected_components
from cellarml.llm.frames import stored

ship_by_value(sys.modules[__name__].__name__)

BITS = 64
#: Index entries shared by more fingerprints than this are not joined with themselves; see _crowded_links.
PAIRED = 24


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as an unsigned number: XXH64 (seed 42) of its lower-cased word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    size = min(shingle_words, len(words))
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-size].tolist()]
    stops = (ends[size - 1 :] - 1).tolist()
    digest = xxhash.xxh64_digest
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), 1 << 15):
        part = zip(starts[at : at + (1 << 15)], stops[at : at + (1 << 15)])
        hashes = np.frombuffer(b"".join([digest(line[a:b], 42) for a, b in part]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """Add ``fingerprint``, the 64 bits as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).astype(np.int64))

    return docs.withColumn("fingerprint", simhash(F.col(text)))


def _masks(max_bits: int) -> list[int]:
    """For each bit, the mask that keeps its segment without the bit itself, as a signed long."""
    segments = max_bits // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    masks = []
    for low, high in zip(edges, edges[1:]):
        segment = (1 << high) - (1 << low)
        masks += [segment & ~(1 << bit) for bit in range(low, high)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _crowded_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints that share crowded index entries, without comparing all pairs.

    Two fingerprints differ in at most two bits exactly if some 64-bit value is
    at most one flipped bit away from both; all that meet at such a value are
    linked through the smallest of them. For a limit of one bit the value must
    be a fingerprint itself.
    """
    flips = [0, *(1 << b for b in range(BITS - 1)), -(1 << (BITS - 1))]
    near = prints.select("fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value")
    )
    own = F.when(F.col("fingerprint") == F.col("value"), F.col("fingerprint"))
    hub = F.min("fingerprint") if max_bits == 2 else F.max(own)
    hubs = near.groupBy("value").agg(hub.alias("hub"), F.count("*").alias("n")).where("n > 1 AND hub IS NOT NULL")
    return near.join(hubs.hint("merge"), "value").select(F.col("fingerprint").alias("a"), F.col("hub").alias("b")).where("a <> b")


def _shared_segments(prints: DataFrame, max_bits: int) -> DataFrame:
    """(entry, fingerprint, n): the index entries that n > 1 fingerprints share.

    Each fingerprint becomes 64 entries, which Spark's size estimates do not
    foresee: it would send them all through the driver to join them. So these
    joins are sorted ones, and few, large partitions are spread first, by a key
    of their own, as one they are dealt by already would change nothing.
    """
    spread = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = prints.repartition(spread, F.xxhash64("fingerprint"))
    mask = F.element_at(F.array(*map(F.lit, _masks(max_bits))), F.col("bit") + 1)
    entries = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("bit")).select(
        "fingerprint", F.xxhash64("bit", F.col("fingerprint").bitwiseAND(mask)).alias("entry")
    )
    shared = entries.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1")
    return entries.join(shared.hint("merge"), "entry")


def similar_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values differing in at most ``max_bits`` (1 or 2) bits."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    members = stored(_shared_segments(prints, max_bits), "shared-segments")
    few = members.where(F.col("n") <= PAIRED)
    left = few.select("entry", F.col("fingerprint").alias("a"))
    right = few.select("entry", F.col("fingerprint").alias("b"))
    pairs = left.join(right.hint("merge"), "entry").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    crowded = members.where(F.col("n") > PAIRED).select("fingerprint").distinct()
    return pairs.select("a", "b").union(_crowded_links(crowded, max_bits))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over linked
    fingerprints, the document's own included. Null and empty texts have
    fingerprint 0 and are linked like others; repeated rows come back as often
    as they were given; a null id never names a group, so it is null only
    where no linked document has an id. Memory does not depend on the size of
    a group: equal fingerprints are reduced to one before any join.
    """
    prints = stored(add_fingerprints(docs.select(F.col(doc_id), F.col(text).alias("_text")), shingle_words, "_text").drop("_text"), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id"))
    linked = connected_components(similar_fingerprints(firsts.select("fingerprint"), max_bits))
    roots = linked.select(F.col("node").alias("fingerprint"), "root").union(linked.select("root", "root").distinct())
    known = firsts.join(roots, "fingerprint")
    smallest = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = (
        firsts.join(known.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint", "left")
        .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    )
    return prints.join(groups, "fingerprint").select(doc_id, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one of each group left: the one with the smallest id, once.

    Documents with a null id come before others; those equal in id and text are one document.
    """
    keyed = docs.withColumn("_key", F.struct(F.col(doc_id), F.xxhash64(text)))
    groups = near_duplicate_groups(keyed, shingle_words, max_bits, "_key", text)
    kept = stored(groups.where("_key = component_id").select("_key").distinct(), "kept-documents")
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
