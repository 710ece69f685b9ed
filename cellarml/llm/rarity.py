"""How rare given words are among all documents."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.functions.shipping import ship_by_value
from cellarml.llm.byte_words import LOWER, NOT_ALPHANUMERIC, split_words, text_blocks, word_hashes

ship_by_value(sys.modules[__name__].__name__)


def folded_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of texts: its first row, its words' hashes, and the index of each row's first word.

    Words are runs of letters, digits and non-ASCII characters; A-Z equals a-z.
    """
    for at, rows, data in text_blocks(column):
        data = LOWER[data]
        starts, ends, first = split_words(data, rows, NOT_ALPHANUMERIC)
        yield at, word_hashes(data, starts, ends), first


def find_slots(found: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each hash in the sorted array ``known``, or -1."""
    if not len(known):
        return np.full(len(found), -1)
    # A table over the leading bits settles most words without a search.
    lead = np.zeros(1 << 16, dtype=bool)
    lead[(known >> np.uint64(48)).astype(np.int64)] = True
    maybe = np.flatnonzero(lead[(found >> np.uint64(48)).astype(np.int64)])
    slot = np.minimum(np.searchsorted(known, found[maybe]), len(known) - 1)
    out = np.full(len(found), -1)
    out[maybe] = np.where(known[slot] == found[maybe], slot, -1)
    return out


def inverse_document_frequency(docs: DataFrame, known: np.ndarray, text: str = "text") -> np.ndarray:
    """log((1 + documents) / (1 + documents with the term)), and a little more, for each term in ``known``.

    ``known`` holds sorted hashes of words.
    Each task counts for itself; what reaches the driver is a row per term.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, documents = np.zeros(len(known), dtype=np.int64), 0
        for batch in batches:
            documents += batch.num_rows
            for _, found, first in folded_words(batch.column("text")):
                slot = find_slots(found, known)
                at = np.flatnonzero(slot >= 0)
                row = np.searchsorted(first, at, side="right") - 1
                both = np.unique(row * len(known) + slot[at])
                n += np.bincount(both % len(known), minlength=len(known)) if len(both) else 0
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array([*seen.tolist(), -1]), pa.array([*n[seen].tolist(), documents])], names=["slot", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n"))
    counts = dict(counted.collect())
    total = counts.pop(-1, 0)
    with_term = np.zeros(len(known))
    with_term[list(counts)] = list(counts.values())
    return np.log((1 + total) / (1 + with_term)) + 0.01
