"""Find the bytes of each document that stand in an earlier document too, in strings of ``WINDOW`` bytes or more.

Sorting the suffixes of a whole corpus would copy every text many times. But only
strings that recur matter, so they are brought together first:

1. Each string of ``WINDOW`` bytes belongs to the phrase of ``PHRASE`` bytes in it
   with the smallest hash. Equal strings belong to equal phrases, and neighbouring
   strings mostly share theirs. Phrases of one document alone are dropped.
2. The stretches of text around the other phrases are reduced to distinct ones with
   their first document, and sorted by phrase. Tasks take them in blocks, put a
   block's suffixes in order and compute its longest-previous-factor array: the
   longest match of each suffix that starts in an earlier document, found at the
   previous and next smaller position in suffix order. The order is only worked out
   to ``WINDOW`` bytes, as shorter matches do not count.
3. Strings with such a match, and all strings of a stretch that an earlier document
   holds too, make up the spans to remove.

A phrase with very many different stretches would not fit a block. Its strings are
compared one by one in a grouped table instead.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarml.functions.shipping import ship_by_value
from cellarml.llm.byte_words import BASE, BYTE_VALUES, OTHER_BASE, span_hashes, text_blocks
from cellarml.llm.frames import stored

ship_by_value(sys.modules[__name__].__name__)

WINDOW, PHRASE = 50, 20
#: Strings of a stretch, one for each bit of a mask.
STRINGS = 32
#: Bytes whose suffixes are sorted together, and stretches of one phrase that may share a block.
BLOCK, CROWDED = 1 << 20, 10_000


class Stretches:
    """The strings of a block of texts, cut into stretches that belong to one phrase each."""

    def __init__(self, data: np.ndarray, rows: np.ndarray):
        self.data = data
        at = np.arange(max(0, len(data) - PHRASE + 1))
        least = span_hashes(BYTE_VALUES[data], at, at + PHRASE) if len(at) else np.zeros(0, np.uint64)
        reach, wanted = 1, WINDOW - PHRASE + 1
        while reach < wanted:  # the minimum over the phrases of a string, doubling the reach
            step = min(reach, wanted - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[: len(least)]
        inside = np.flatnonzero(np.arange(len(least)) + WINDOW <= rows[row + 1])
        least, row = least[inside], row[inside]
        new = np.ones(len(inside), dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
        head = np.flatnonzero(new)
        place = np.arange(len(inside)) - np.repeat(head, np.diff(np.append(head, len(inside))))
        head = np.flatnonzero(place % STRINGS == 0)
        self.row, self.phrase, self.start = row[head], least[head].astype(np.int64), inside[head]
        self.n = np.diff(np.append(head, len(inside)))
        self.end = self.start + self.n - 1 + WINDOW

    def texts(self, chosen: np.ndarray) -> pa.Array:
        """The chosen stretches' bytes."""
        start, size = self.start[chosen], self.end[chosen] - self.start[chosen]
        offsets = np.concatenate(([0], np.cumsum(size)))
        at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
        return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.data[at])])


def _phrases(texts: DataFrame) -> DataFrame:
    """(phrase, ids): the documents of a block of texts that hold a phrase."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at_row, rows, data in text_blocks(batch.column("text")):
                found = Stretches(data, rows)
                order = np.lexsort((found.row, found.phrase))
                phrase, row = found.phrase[order], found.row[order]
                new = np.ones((2, len(order)), dtype=bool)
                new[0, 1:] = phrase[1:] != phrase[:-1]
                new[1, 1:] = new[0, 1:] | (row[1:] != row[:-1])
                phrase, row, first = phrase[new[1]], row[new[1]], np.flatnonzero(new[0][new[1]])
                ids = pa.ListArray.from_arrays(pa.array(np.append(first, len(row)).astype(np.int32)), batch.column("id").take(pa.array(row + at_row)))
                yield pa.RecordBatch.from_arrays([pa.array(phrase[first]), ids], names=["phrase", "ids"])

    return texts.mapInArrow(find, f"phrase long, ids array<{_id_type(texts)}>")


def _stretches(marked: DataFrame) -> DataFrame:
    """(id, slot, start, phrase, key, stretch) around the phrases in ``marks``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at_row, rows, data in text_blocks(batch.column("text")):
                found = Stretches(data, rows)
                marks = batch.column("marks").slice(at_row, len(rows) - 1).flatten().to_numpy(zero_copy_only=False)
                chosen = np.flatnonzero(np.isin(found.phrase, marks))
                row = found.row[chosen]
                yield pa.RecordBatch.from_arrays(
                    [
                        *[batch.column(k).take(pa.array(row + at_row)) for k in ("id", "slot")],
                        pa.array(found.start[chosen] - rows[row]),
                        pa.array(found.phrase[chosen]),
                        _keys(data, found.start[chosen], found.end[chosen]),
                        found.texts(chosen),
                    ],
                    names=["id", "slot", "start", "phrase", "key", "stretch"],
                )

    return marked.mapInArrow(cut, f"id {_id_type(marked)}, slot long, start long, phrase long, key binary, stretch binary")


def _keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """12-byte hashes of spans."""
    pair = [span_hashes(BYTE_VALUES[data], start, end, base) for base in (BASE, OTHER_BASE)]
    raw = np.ascontiguousarray(np.stack(pair, axis=1).view(np.uint8)[:, :12])
    offsets = np.arange(len(start) + 1, dtype=np.int32) * 12
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(raw)])


def string_order(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes at ``starts`` by their first ``WINDOW`` bytes, and each one's rank; equal ones share a rank."""
    strings = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, WINDOW)[starts]).view(f"S{WINDOW}").ravel()
    order = np.argsort(strings)
    strings = strings[order]
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.cumsum(np.append(False, strings[1:] != strings[:-1]))
    return order, rank


def previous_factors(order: list[int], common: list[int]) -> list[int]:
    """The longest match of each position that starts at a smaller one.

    ``order`` has the positions in suffix order, ``common`` the length that each
    shares with the one before. Positions leave the order from the last to the
    first; the neighbours of one that leaves are its previous and next smaller positions.
    """
    n = len(order)
    place = [0] * n
    for k, at in enumerate(order):
        place[at] = k
    before, after = list(range(-1, n)), list(range(1, n + 2))
    common = [*common, 0]
    longest = [0] * n
    for at in range(n - 1, -1, -1):
        k = place[at]
        left, right = before[k], after[k]
        own, following = common[k], common[right]
        longest[at] = max(own, following)
        common[right] = min(own, following)
        before[right] = left
        if left >= 0:
            after[left] = right
    return longest


def _matched(block: pa.Table) -> pa.RecordBatch:
    """(key, owner, strings, mask) of each stretch; a bit of ``mask`` is set for a string that starts in an earlier document too."""
    block = block.sort_by("owner").combine_chunks()
    offsets = np.concatenate(([0], np.cumsum(pc.binary_length(block["stretch"]).to_numpy()))).astype(np.int64)
    data = np.frombuffer(b"".join(block["stretch"].to_pylist()), np.uint8)
    n = np.diff(offsets) - WINDOW + 1
    stretch = np.repeat(np.arange(len(n)), n)
    bit = np.arange(len(stretch)) - np.repeat(np.cumsum(n) - n, n)
    rank = string_order(data, offsets[stretch] + bit)[1]
    owner = pc.rank(block["owner"], tiebreaker="dense").to_numpy().astype(np.int64)[stretch]
    # A document's own repetitions are no earlier matches: each of its strings takes part once, and only with others like it.
    once, which = np.unique(owner * len(rank) + rank, return_inverse=True)
    kinds = np.bincount(once % len(rank))
    several = kinds[once % len(rank)] > 1
    rank = (once % len(rank))[several]
    order = np.argsort(rank, kind="stable")
    common = np.zeros(len(order), dtype=np.int64)
    common[1:] = np.where(rank[order][1:] == rank[order][:-1], WINDOW, 0)
    longest = np.zeros(len(once), dtype=np.int64)
    longest[several] = previous_factors(order.tolist(), common.tolist())
    earlier = longest[which] >= WINDOW
    mask = np.bitwise_or.reduceat(earlier.astype(np.int64) << bit, np.cumsum(n) - n)
    columns = [_keys(data, offsets[:-1], offsets[1:]), block["owner"].combine_chunks(), pa.array(n), pa.array(mask)]
    return pa.RecordBatch.from_arrays(columns, names=["key", "owner", "strings", "mask"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Blocks of sorted rows in which no phrase is cut apart."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        if held.nbytes < BLOCK:
            continue
        phrase = held["phrase"].to_numpy()
        heads = np.flatnonzero(np.append(True, phrase[1:] != phrase[:-1]))
        sizes = np.cumsum(pc.binary_length(held["stretch"]).to_numpy())
        start = 0
        for head, following in zip(heads[1:], heads[2:]):
            if sizes[following - 1] - sizes[start] > BLOCK:
                yield held.slice(start, head - start)
                start = head
        yield held.slice(start, heads[-1] - start)
        held = held.slice(heads[-1])
    if held is not None:
        yield held


def _first_matches(distinct: DataFrame) -> DataFrame:
    """(key, owner, strings, mask) of all distinct stretches (phrase, stretch, owner)."""
    crowded = stored(distinct.groupBy("phrase").count().where(F.col("count") > CROWDED).select("phrase"), "crowded-phrases")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            if len(block):
                yield _matched(block)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, stretch in zip(batch.column("owner"), batch.column("stretch").to_pylist()):
                n = len(stretch) - WINDOW + 1
                key = _keys(np.frombuffer(stretch, np.uint8), np.array([0]), np.array([len(stretch)]))
                columns = [key.to_pylist() * n, [owner.as_py()] * n, [1 << k for k in range(n)], [stretch[k : k + WINDOW] for k in range(n)]]
                types = [pa.binary(), batch.schema.field("owner").type, pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["key", "owner", "bit", "string"])

    owner = f"owner {distinct.schema['owner'].dataType.simpleString()}"
    ordered = distinct.join(crowded, "phrase", "left_anti").repartition("phrase").sortWithinPartitions("phrase")
    single = distinct.join(crowded, "phrase", "left_semi").select("owner", "stretch").mapInArrow(strings, f"key binary, {owner}, bit long, string binary")
    first = single.groupBy("string").agg(F.min("owner").alias("first"))
    matched = F.when(F.col("owner") > F.col("first"), F.col("bit")).otherwise(0)
    masks = single.join(first, "string").groupBy("key", "owner").agg(F.count("*").alias("strings"), F.bit_or(matched).alias("mask"))
    return ordered.select("phrase", "owner", "stretch").mapInArrow(match, f"key binary, {owner}, strings long, mask long").union(masks)


def _spans(strings: DataFrame) -> DataFrame:
    """(id, slot, spans) from the masks of each document's stretches."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for found in batch.column("found"):
                start, mask = (found.values.field(k).to_numpy() for k in ("start", "mask"))
                at = np.unique((start[:, None] + np.arange(STRINGS))[(mask[:, None] >> np.arange(STRINGS) & 1).astype(bool)])
                new = np.flatnonzero(np.append(True, at[1:] > at[:-1] + WINDOW))
                ends = at[np.append(new[1:] - 1, len(at) - 1)] + WINDOW
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(at[new], ends)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("slot"), pa.array(spans, SPANS)], names=["id", "slot", "spans"])

    grouped = strings.groupBy("id", "slot").agg(F.collect_list(F.struct("start", "mask")).alias("found"))
    return grouped.mapInArrow(merge, f"id {_id_type(strings)}, slot long, spans array<struct<start:long,end:long>>")


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _id_type(df: DataFrame) -> str:
    return df.schema["id"].dataType.simpleString()


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, slot, spans) of the texts with bytes to remove; ``slot`` is a hash of the text, for ids that stand for several.

    ``spans`` are ordered, separate spans (start, end) of the text in UTF-8. A byte is in one if a string of
    ``WINDOW`` bytes covers it that also starts in a document with a smaller id.
    """
    texts = docs.where(F.col(doc_id).isNotNull() & (F.octet_length(text) >= WINDOW)).select(
        F.col(doc_id).alias("id"), F.xxhash64(text).alias("slot"), F.col(text).alias("text")
    )
    # Copies of a whole earlier text need no search, and would mark every phrase of that text as shared.
    whole = texts.select("id", "slot", F.sha2("text", 256).alias("digest"), F.octet_length("text").cast("long").alias("end"))
    owners = whole.groupBy("digest").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last")
    owners = stored(owners.drop("last"), "copied-texts")
    copies = stored(whole.join(owners, "digest").where("id > owner").select("id", "slot", "end").distinct(), "whole-copies")
    texts = texts.join(copies, ["id", "slot"], "left_anti")

    held = F.count("*").over(Window.partitionBy("phrase"))
    shared = _phrases(texts).withColumn("n", held).where((F.col("n") > 1) | (F.size("ids") > 1))
    # Each step is stored, so that the disks hold the shuffled rows of one step at a time.
    marks = stored(shared.select(F.explode("ids").alias("id"), "phrase").groupBy("id").agg(F.collect_set("phrase").alias("marks")), "shared-phrases")
    stretches = stored(_stretches(texts.join(marks, "id")), "shared-stretches")
    distinct = stored(stretches.groupBy("phrase", "stretch").agg(F.min("id").alias("owner")), "distinct-stretches")
    matches = stored(_first_matches(distinct), "first-matches")
    found = stretches.select("id", "slot", "start", "key").join(matches, "key")
    every = F.expr("shiftleft(1L, CAST(strings AS INT)) - 1")
    found = found.withColumn("mask", F.when(F.col("id") > F.col("owner"), every).otherwise(F.col("mask")))
    spans = _spans(found.where("mask <> 0"))
    return spans.union(copies.select("id", "slot", F.array(F.struct(F.lit(0).cast("long").alias("start"), "end"))))


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every document: the spans of bytes that an earlier document holds, and the other bytes.

    Strings are judged on the texts as given and never cross documents. Null
    texts are empty. Repeated rows come back as often as given and are not each
    other's earlier document. Documents without an id have no place in the order:
    they keep all bytes and take none from others. ``kept`` is binary, as a
    span may start or end within a character.
    """
    spans = stored(repeated_spans(docs, doc_id, text), "repeated-spans").withColumnsRenamed({"id": "_id", "slot": "_slot"})
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))

    @F.pandas_udf("binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_outside(t.encode(), s) for t, s in zip(texts, spans)], dtype=object)

    joined = texts.join(spans, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_slot")), "left")
    kept = joined.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "spans", cut("text", "spans").alias("kept"))
    return kept.withColumn("spans", F.coalesce("spans", F.array().cast(kept.schema["spans"].dataType)))


def _outside(data: bytes, spans: list[dict] | None) -> bytes:
    if spans is None:
        return data
    edges = [0, *(edge for span in spans for edge in (span["start"], span["end"])), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
