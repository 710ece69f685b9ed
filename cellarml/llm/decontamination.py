"""Find documents that hold passages of a benchmark, also when reworded.

1. An item counts as held where the longest common subsequence covers most of
   its words and the words that carry its answer are there.
2. Such a place can miss only so many of the item's words. Of any larger set of
   them some must therefore be there, also of the item's rarest words. Places
   with enough of those are the candidates, so none that passes 1 is lost.

The benchmark is the query set: it is held in memory ``ITEMS`` items at a time,
and each such part is compared with all documents in one pass without a shuffle.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.functions.shipping import ship_by_value
from cellarml.llm.byte_words import hash_words
from cellarml.llm.rarity import find_slots, folded_words, inverse_document_frequency

ship_by_value(sys.modules[__name__].__name__)

#: Items compared in one pass over the documents; bounds what a task holds for words that many items share.
ITEMS = 400
#: Words that a place may have beyond twice those of its item.
MARGIN = 48

WORD = re.compile(r"[a-z0-9\u0080-\U0010ffff]+")


def fold(text: str | None) -> list[str]:
    """The words of a text as folded_words sees them."""
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def common_subsequence(item: np.ndarray, other: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of the item."""
    places: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in other.tolist():
        if (match := places.get(w, 0)) != 0:
            kept = row & match
            row = ((row + kept) | (row - kept)) & full
    return len(item) - row.bit_count()


class RareWords:
    """For each item its rarest words, and how many of them every place has that shares ``least`` of the item's words."""

    def __init__(self, items: list[np.ndarray], known: np.ndarray, rarity: np.ndarray, least: float):
        self.spans = np.array([2 * len(item) + MARGIN for item in items])
        self.needed = np.zeros(len(items), dtype=np.int64)
        found = []
        for i, item in enumerate(items):
            words, times = np.unique(item, return_counts=True)
            order = np.argsort(-rarity[np.searchsorted(known, words)], kind="stable")
            missing = len(item) - max(1, math.ceil(least * len(item) - 1e-9))  # words that a place can do without
            total = np.cumsum(times[order])
            n = min(len(words), int(np.searchsorted(total, missing + -(-len(item) // 5))) + 1)
            self.needed[i] = total[n - 1] - missing
            found += [(w, i, t) for w, t in zip(words[order[:n]].tolist(), times[order[:n]].tolist())]
        found.sort()
        hashes = np.array([w for w, _, _ in found], dtype=np.uint64)
        self.words, first = np.unique(hashes, return_index=True)
        self.first = np.append(first, len(found))
        self.items, self.times = np.array([i for _, i, _ in found]), np.array([t for _, _, t in found])

    def places(self, found: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, start, end) of the places in a block of texts with enough of an item's rare words.

        A place is two spans long and one begins at every span, so whatever fits a span is within one.
        """
        slot = find_slots(found, self.words)
        at = np.flatnonzero(slot >= 0)
        slot = slot[at]
        size = self.first[slot + 1] - self.first[slot]
        entry = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - self.first[slot], size)
        begin = np.repeat(first[np.searchsorted(first, at, side="right") - 1], size)
        item = self.items[entry]
        span = self.spans[item]
        start = begin + (np.repeat(at, size) - begin) // span * span
        earlier = start > begin
        place = np.concatenate((item * len(found) + start, (item * len(found) + start - span)[earlier]))
        seen = np.unique(place * len(self.items) + np.concatenate((entry, entry[earlier])))  # each word once a place
        place, entry = np.divmod(seen, len(self.items))
        heads = np.flatnonzero(np.diff(place, prepend=-1))
        if not len(heads):
            return []
        item, start = np.divmod(place[heads], len(found))
        enough = np.add.reduceat(self.times[entry], heads) >= self.needed[item]
        item, start = item[enough], start[enough]
        end = np.minimum(start + 2 * self.spans[item], first[np.searchsorted(first, start, side="right")])
        return list(zip(item.tolist(), start.tolist(), end.tolist()))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    answer: str | None = None,
    least: float = 0.6,
) -> DataFrame:
    """(doc_id, item_id, similarity) for every document and every benchmark item it holds.

    ``similarity`` is the share of the item's words in the longest common
    subsequence with the place found in the document, at least ``least``.
    ``answer`` names the column with an item's answer, of whose distinct words half must be at
    that place. Without it, the item's words there must have half of the item's weight, in which
    rare words count more; a replaced word looks rare, so no single words are asked for. Null texts and items of less than two words match nothing; equal rows of documents
    give equal results.
    """
    spark = docs.sparkSession
    id_type, item_type = docs.schema[doc_id].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    wanted = benchmark.select(F.col(item_id), F.col(item_text), F.col(answer) if answer else F.lit(None)).distinct()
    items = [(i, fold(t), fold(a)) for i, t, a in wanted.toLocalIterator()]
    items = sorted((x for x in items if len(x[1]) > 1), key=lambda x: (str(x[0]), x[1]))
    result = spark.createDataFrame([], f"`{doc_id}` {id_type}, `{item_id}` {item_type}, similarity double")
    for at in range(0, len(items), ITEMS):
        result = result.union(_compare(docs, items[at : at + ITEMS], result.schema, doc_id, text, least))
    return result


def _compare(docs: DataFrame, items: list, schema, doc_id: str, text: str, least: float) -> DataFrame:
    texts = [hash_words(words) for _, words, _ in items]
    known = np.unique(np.concatenate(texts))
    rarity = inverse_document_frequency(docs, known, text=text)
    rare = RareWords(texts, known, rarity, least)
    ids = [i for i, _, _ in items]
    answers = [np.unique(hash_words(answer) if answer else t) for t, (_, _, answer) in zip(texts, items)]
    weights = [np.ones(len(a)) if answer else rarity[np.searchsorted(known, a)] for a, (_, _, answer) in zip(answers, items)]
    id_type, item_type = (schema[k].dataType for k in (0, 1))

    def similarity(item: int, words: np.ndarray) -> float:
        """Largest share of the item in a part of the words, a span and a quarter long, that has its answer; 0 if below ``least``."""
        best, step = 0.0, int(rare.spans[item]) // 4
        if common_subsequence(texts[item], words) < least * len(texts[item]) - 1e-9:
            return best
        for at in range(0, max(1, len(words) - 4 * step), step):
            part = words[at : at + 5 * step + 4]
            same = common_subsequence(texts[item], part) / len(texts[item])
            if same >= least and same > best and 2 * weights[item][np.isin(answers[item], part)].sum() >= weights[item].sum():
                best = same
        return best

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], float] = {}
            for at_row, found, first in folded_words(batch.column("text")):
                for item, start, end in rare.places(found, first):
                    row = at_row + int(np.searchsorted(first, start, side="right")) - 1
                    if (same := similarity(item, found[start:end])) > best.get((row, item), 0):
                        best[row, item] = same
            if best:
                rows, which = zip(*best)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array([ids[i] for i in which]), pa.array(list(best.values()))], names=schema.names
                )

    return docs.select(F.col(doc_id), F.col(text).alias("text")).mapInArrow(
        search, f"`{schema.names[0]}` {id_type.simpleString()}, `{schema.names[1]}` {item_type.simpleString()}, similarity double"
    )
