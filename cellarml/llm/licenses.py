"""Licence texts in documents, found through a positional index of rare words.

Words are weighted by how few documents of the corpus have them. The index
lists, for the two rarest words of each mandatory phrase, the phrase and the
word's place in it. All words of a document are looked up at once. A word found
there points to the places where its phrases would have to begin; where both
words of a phrase point to the same place, the whole phrase is compared. No
phrase is lost, as one that is there has both words, and the cost of the search
does not grow with the number of licences, but only with what is found.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.functions.shipping import ship_by_value
from cellarml.llm.byte_words import hash_words
from cellarml.llm.license_texts import LICENSES, License
from cellarml.llm.rarity import find_slots, folded_words, inverse_document_frequency

ship_by_value(sys.modules[__name__].__name__)


def word_rarity(docs: DataFrame, licenses: tuple[License, ...] = LICENSES, text: str = "text") -> dict[str, float]:
    """Inverse document frequency, over all documents, of every word in the licences."""
    words = np.array(sorted({w for known in licenses for c in known.clauses for w in c.wording.split()}))
    hashes = hash_words(words.tolist())
    order = np.argsort(hashes)
    return dict(zip(words[order].tolist(), inverse_document_frequency(docs, hashes[order], text=text).tolist()))


class PhraseIndex:
    """Finds every place where the mandatory phrase of a clause stands."""

    def __init__(self, licenses: tuple[License, ...], rarity: dict[str, float]):
        self.clauses = []  # hashes and weights of the wording, place and length of the phrase in it
        postings = []
        for clause in (c for known in licenses for c in known.clauses):
            wording, key = clause.wording.split(), clause.key.split()
            at = next(i for i in range(len(wording)) if wording[i : i + len(key)] == key)
            hashes = hash_words(wording)
            rarest = sorted(range(len(key)), key=lambda i: (-rarity[key[i]], i))
            for second, place in enumerate((rarest[0], rarest[min(1, len(key) - 1)])):
                postings.append((hashes[at + place], len(self.clauses), place, second))
            self.clauses.append((hashes, np.array([rarity[w] for w in wording]), at, len(key)))
        postings.sort()
        word, self.clause, self.place, self.second = (np.array(column) for column in zip(*postings))
        self.words, start = np.unique(word.astype(np.uint64), return_index=True)
        self.start = np.append(start, len(postings))

    def candidates(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(clause, first word of its phrase) wherever both rare words of the phrase stand at their places."""
        slot = find_slots(found, self.words)
        at = np.flatnonzero(slot >= 0)
        low, size = self.start[slot[at]], np.diff(self.start)[slot[at]]
        posting = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        begin = np.repeat(at, size) - self.place[posting]
        inside = begin >= 0
        pair, second = (self.clause[posting] * (len(found) + 1) + begin)[inside], self.second[posting][inside] == 1
        both = np.intersect1d(pair[~second], pair[second])
        return both // (len(found) + 1), both % (len(found) + 1)

    def phrases(self, found: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each clause found: the rows and places of its phrase, and the share of the clause's words, by rarity, around each.

        ``found`` are the hashes of the words of many rows, ``first`` the index of each row's first word, and their end.
        """
        clause, begin = self.candidates(found)
        row = np.searchsorted(first, begin, side="right") - 1
        for k in np.unique(clause).tolist():
            wording, weight, at, length = self.clauses[k]
            start, of = begin[clause == k], row[clause == k]

            def same(j: int, start: np.ndarray, of: np.ndarray) -> np.ndarray:
                place = start - at + j
                there = (place >= first[of]) & (place < first[of + 1])
                return there & (found[np.clip(place, 0, len(found) - 1)] == wording[j])

            for j in range(at, at + length):
                whole = same(j, start, of)
                start, of = start[whole], of[whole]
            if len(start):
                yield k, of, start - first[of], sum(weight[j] * same(j, start, of) for j in range(len(wording))) / weight.sum()


def find_licenses(
    docs: DataFrame, rarity: dict[str, float], licenses: tuple[License, ...] = LICENSES, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document with the licences it states.

    ``n_words``; ``n_base``, ``first_word``, ``last_word``: number of places
    where the phrase of a base licence stands, and the first and last of them
    (words from 0, null if none); ``base_labels`` and ``labels``: distinct
    labels of the base licences and of all licences found, sorted and joined by
    commas ('' if none). A licence is found if the mandatory phrases of all its
    clauses are there. ``score``: how much of a licence's wording stands around
    its phrases, by rarity, for the licence with the most; 0 if none. Words are
    runs of letters, digits and non-ASCII characters; A-Z equals a-z. Null is
    an empty text.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    index = PhraseIndex(licenses, rarity)
    owner = [i for i, known in enumerate(licenses) for _ in known.clauses]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, found, first in folded_words(batch.column("text")):
                rows = len(first) - 1
                share = np.zeros((len(owner), rows))
                n_base, low, high = np.zeros(rows, np.int64), np.full(rows, len(found)), np.full(rows, -1)
                for k, of, place, part in index.phrases(found, first):
                    np.maximum.at(share[k], of, part)
                    if licenses[owner[k]].base:
                        n_base += np.bincount(of, minlength=rows)
                        np.minimum.at(low, of, place)
                        np.maximum.at(high, of, place)
                labels, base, score = [set() for _ in range(rows)], [set() for _ in range(rows)], np.zeros(rows)
                for i, known in enumerate(licenses):
                    of_clauses = share[[k for k, o in enumerate(owner) if o == i]]
                    whole = (of_clauses > 0).all(axis=0)
                    score = np.where(whole, np.maximum(score, of_clauses.mean(axis=0)), score)
                    for row in np.flatnonzero(whole).tolist():
                        labels[row].add(known.label)
                        if known.base:
                            base[row].add(known.label)
                none = n_base == 0
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, rows), pa.array(np.diff(first)), pa.array(n_base), pa.array(low, mask=none), pa.array(high, mask=none),
                        *[pa.array([",".join(sorted(names)) for names in part], pa.string()) for part in (base, labels)],
                        pa.array(np.minimum(score, 1.0)),
                    ],
                    names=[doc_id, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
                )

    schema = f"`{doc_id}` {id_type}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(F.col(doc_id), F.col(text).alias("text")).mapInArrow(find, schema)
