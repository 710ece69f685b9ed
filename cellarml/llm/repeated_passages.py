"""Remove passages that documents share, keeping each passage's first occurrence.

A window is a run of ``WINDOW`` words. A word goes if a window covers it that
also starts earlier in the corpus (a smaller document id, or earlier in the
same document). Windows are judged on the texts as given.

1. Every document is reduced to seeds: for each window, the phrase of ``PHRASE``
   words in it with the smallest hash. Equal windows have equal seeds, and
   neighbouring windows mostly share theirs, so seeds are few. Those found in
   several documents mark recurring passages. Whole copies of an earlier
   document are settled here and take no further part.
2. The recurring phrases of each block of documents are compiled into an
   Aho-Corasick automaton, a shard of bounded size, and the block's texts are
   streamed through it to locate every occurrence. Windows around them are
   reduced to the earliest place of each.
3. Each document drops the words of its windows that start earlier elsewhere.

Nothing gathers a passage's documents in one place: a passage in a third of
all documents is combined before it is shuffled, and joins split it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.functions.shipping import ship_by_value
from cellarml.llm.byte_words import BASE, OTHER_BASE, split_words, span_hashes, text_blocks, word_hashes
from cellarml.llm.frames import stored

ship_by_value(sys.modules[__name__].__name__)

WINDOW = 20
PHRASE = 8
GAP = WINDOW - PHRASE + 1


class Block:
    """Words of a block of texts with the hashes of their phrases."""

    def __init__(self, rows: np.ndarray, data: np.ndarray):
        self.data, self.rows = data, rows
        self.starts, self.ends, self.first = split_words(data, rows)
        self.words = word_hashes(data, self.starts, self.ends)
        self.row = np.repeat(np.arange(len(rows) - 1), np.diff(self.first))

    def runs(self, size: int, base: int = BASE) -> np.ndarray:
        """Hash of every run of ``size`` words, by first word; runs that cross a text's end are not to be used."""
        at = np.arange(max(0, len(self.words) - size + 1))
        return span_hashes(self.words, at, at + size, base)

    def windows(self) -> np.ndarray:
        """First words of all windows that lie within one text."""
        at = np.arange(max(0, len(self.words) - WINDOW + 1))
        return at[at + WINDOW <= self.first[self.row[at] + 1]]

    def seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (row, seed) of the block, in order of rows."""
        at = self.windows()
        if not len(at):
            return at, np.zeros(0, dtype=np.int64)
        least = self.runs(PHRASE)
        reach = 1
        while reach < GAP:  # the minimum over GAP neighbours, doubling the reach
            step = min(reach, GAP - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        least, row = least[at], self.row[at]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
        least, row = least[new], row[new]
        order = np.lexsort((least, row))
        least, row = least[order], row[order]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
        return row[new], least[new].astype(np.int64)

    def text(self, first: int, stop: int) -> bytes:
        return b" ".join(self.data[self.starts[first] : self.ends[stop - 1]].tobytes().split()) if stop > first else b""

    def located(self, phrases: np.ndarray) -> np.ndarray:
        """Words at which one of the phrases starts, found by an automaton compiled from their texts."""
        hashes = self.runs(PHRASE)
        within = np.arange(len(hashes)) + PHRASE <= self.first[self.row[: len(hashes)] + 1]
        known = np.flatnonzero(np.isin(hashes, phrases.astype(np.uint64)) & within)
        _, one_each = np.unique(hashes[known], return_index=True)
        if not len(one_each):
            return known
        shard = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for at in known[one_each].tolist():
            shard.add_word(f" {self.text(at, at + PHRASE).decode('latin-1')} ")
        shard.make_automaton()
        found = []
        for row in np.unique(self.row[known]).tolist():
            first, stop = int(self.first[row]), int(self.first[row + 1])
            ends = np.fromiter((end for end, _ in shard.iter(f" {self.text(first, stop).decode('latin-1')} ")), np.int64)
            after = np.cumsum(self.ends[first:stop] - self.starts[first:stop] + 1)  # where the blank behind each word is
            found.append(first + np.searchsorted(after, ends) - PHRASE + 1)
        return np.concatenate(found)

    def repeats(self, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Which of these windows (in order) have an equal one earlier in the same text."""
        order = np.lexsort((at, hashes[at], self.row[at]))
        same = np.zeros(len(at), dtype=bool)
        h, row = hashes[at][order], self.row[at][order]
        same[order[1:]] = (h[1:] == h[:-1]) & (row[1:] == row[:-1])
        return same


def _profile(texts: DataFrame) -> DataFrame:
    """(key columns, copy, seeds) of every text; ``copy`` identifies its words and is null for texts shorter than a window."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at_row, rows, data in text_blocks(batch.column("text")):
                block = Block(rows, data)
                row, seed = block.seeds()
                n = np.diff(block.first)
                begin, end = block.first[:-1][n > 0], block.first[1:][n > 0]
                copy = np.zeros((len(n), 2), dtype=np.uint64)
                copy[n > 0] = np.stack([span_hashes(block.words, begin, end, base) for base in (BASE, OTHER_BASE)], axis=1)
                copy = [bytes(c) if k >= WINDOW else None for c, k in zip(copy, n)]
                offsets = np.searchsorted(row, np.arange(len(n) + 1)).astype(np.int32)
                keys = [batch.column(k).slice(at_row, len(n)) for k in ("slot", "id")]
                seeds = pa.ListArray.from_arrays(pa.array(offsets), pa.array(seed))
                yield pa.RecordBatch.from_arrays([*keys, pa.array(copy, pa.binary()), seeds], names=["slot", "id", "copy", "seeds"])

    return texts.mapInArrow(profile, f"{_keys(texts)}, copy binary, seeds array<bigint>")


def _windows(marked: DataFrame) -> DataFrame:
    """(key columns, start, window, check) of each text's distinct windows around located phrases, at their first place."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("marks")
            for at_row, rows, data in text_blocks(batch.column("text")):
                block = Block(rows, data)
                phrases = marks.slice(at_row, len(rows) - 1).flatten().to_numpy(zero_copy_only=False)
                near = np.zeros(len(block.words) + 1, dtype=np.int64)
                found = block.located(np.unique(phrases))
                np.add.at(near, np.maximum(found - (WINDOW - PHRASE), 0), 1)
                np.add.at(near, found + 1, -1)
                at = block.windows()
                at = at[np.cumsum(near)[at] > 0]
                hashes = block.runs(WINDOW)
                at = at[~block.repeats(at, hashes)]
                if len(at):
                    row = pa.array(block.row[at] + at_row)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("slot").take(row),
                            batch.column("id").take(row),
                            pa.array((at - block.first[block.row[at]]).astype(np.int32)),
                            pa.array(hashes[at].astype(np.int64)),
                            pa.array(block.runs(WINDOW, OTHER_BASE)[at].astype(np.int64)),
                        ],
                        names=["slot", "id", "start", "window", "check"],
                    )

    return marked.mapInArrow(locate, f"{_keys(marked)}, start int, window long, check long")


def _kept(texts: DataFrame) -> DataFrame:
    """(id, n_words, n_removed, text) of texts without the windows that start at ``earlier`` or repeat within the text."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, removed, kept = [], [], []
            for at_row, rows, data in text_blocks(batch.column("text")):
                block = Block(rows, data)
                at = block.windows()
                at = at[block.repeats(at, block.runs(WINDOW))]
                lists = batch.column("earlier").slice(at_row, len(rows) - 1).to_pylist()
                whole = batch.column("whole").slice(at_row, len(rows) - 1).to_pylist()
                runs = [(int(block.first[i]) + run["first"], int(block.first[i]) + run["last"]) for i, x in enumerate(lists) for run in x or ()]
                first, last = np.array([*runs, *zip(at, at)], dtype=np.int64).reshape(-1, 2).T
                cover = np.zeros(len(block.words) + 1, dtype=np.int64)
                np.add.at(cover, first, 1)
                np.add.at(cover, last + WINDOW, -1)
                stays = np.cumsum(cover)[:-1] == 0
                left = np.concatenate(([0], np.cumsum(stays)))[block.first]
                for i in range(len(rows) - 1):
                    first, stop = int(block.first[i]), int(block.first[i + 1])
                    words = 0 if whole[i] else int(left[i + 1] - left[i])
                    line = block.text(first, stop) if words else b""
                    if words < stop - first and words:
                        line = b" ".join(compress(line.split(b" "), stays[first:stop].tolist()))
                    n.append(stop - first)
                    removed.append(stop - first - words)
                    kept.append(line)
            if n:
                columns = [batch.column("id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_removed", "text"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(keep, f"id {id_type}, n_words long, n_removed long, text string")


def _runs(starts: pd.Series) -> pd.Series:
    """Runs of consecutive numbers; copied passages have few, so that the table of changes stays small."""
    out = []
    for values in starts:
        values = np.sort(values)
        new = np.flatnonzero(np.append(True, values[1:] > values[:-1] + 1))
        ends = values[np.append(new[1:], len(values)) - 1]
        out.append([{"first": int(a), "last": int(b)} for a, b in zip(values[new], ends)])
    return pd.Series(out)


def _keys(texts: DataFrame) -> str:
    return f"slot long, id {texts.schema['id'].dataType.simpleString()}"


def _with(texts: DataFrame, facts: DataFrame, how: str) -> DataFrame:
    """Join facts about texts to them; ``slot`` is never null and spreads evenly, the id settles equal hashes."""
    facts = facts.withColumnsRenamed({"slot": "_slot", "id": "_id"})
    joined = texts.join(facts, (F.col("slot") == F.col("_slot")) & F.col("id").eqNullSafe(F.col("_id")), how)
    return joined.drop("_slot", "_id")


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every document; ``text`` has the kept words, joined by single spaces.

    Words are separated by ASCII white space. Null texts have no words. Rows
    repeated under one id do not make each other's windows earlier; they come
    back as often as given. Documents with a null id come before all others.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.select(F.xxhash64("id", "text").alias("slot"), "id", "text")
    profile = stored(_profile(texts), "passage-seeds")

    # Whole copies: every window of theirs starts earlier, in the first document with these words.
    owner = profile.where("copy IS NOT NULL").groupBy("copy").agg(F.min(F.struct("id")).alias("owner"), F.count("*").alias("n"))
    copies = profile.select("slot", "id", "copy").join(owner.where("n > 1"), "copy").where(F.struct("id") > F.col("owner"))
    copies = stored(copies.select("slot", "id").distinct(), "passage-copies")

    seeds = _with(profile.select("slot", "id", "seeds"), copies, "left_anti").select("slot", "id", F.explode("seeds").alias("seed"))
    recurring = seeds.groupBy("seed").count().where("count > 1").select("seed")
    marks = stored(seeds.join(recurring, "seed").groupBy("slot", "id").agg(F.collect_set("seed").alias("marks")), "passage-marks")

    windows = stored(_windows(_with(texts, marks, "inner")), "passage-windows")
    place = F.struct("id", "start")
    first = windows.groupBy("window", "check").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    runs = F.pandas_udf(_runs, "array<struct<first:int,last:int>>")
    later = windows.join(first, ["window", "check"]).where(place > F.col("first"))
    earlier = later.groupBy("slot", "id").agg(F.collect_set("start").alias("starts")).select("slot", "id", runs("starts").alias("earlier")).withColumn("whole", F.lit(False))
    changes = earlier.unionByName(copies.withColumn("whole", F.lit(True)), allowMissingColumns=True)
    return _kept(_with(texts, stored(changes, "passage-changes"), "left")).withColumnRenamed("id", doc_id)
