"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

One edit changes a word's letter counts little: an inserted letter adds one
count, a replaced letter takes one and adds one. So near words are close points
in the space of letter counts. They are found per pair of lengths, equal or one
apart, with k-d trees over those points: a search skips every box that more than
one missing or one surplus letter separates from the word. What is left is
checked letter by letter.

The upper levels of each length's tree are cut from a sample and divide the
words into cells of about ``CELL`` words. A word is sent to the cells whose box
its search touches, and every cell is searched by one task, whose own tree
continues the cuts. No cell gathers words by value: the cuts follow the words.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.functions.shipping import ship_by_value
from cellarml.llm.frames import stored

ship_by_value(sys.modules[__name__].__name__)

RUN = re.compile("[a-zÀ-ÿ]+")
#: Words that a task counts before it passes the counts on.
MOST_COUNTED = 1 << 17
#: Letters are counted in so many bins; letters that share a bin bring words closer, never apart.
BINS, MANY = 32, 127
#: Words of a cell, the part of a tree that one task searches, and sampled words for each cell.
CELL, SAMPLED = 20_000, 32
#: Words of a leaf, which are compared one by one, and letters compared at a time.
LEAF, LETTERS = 128, 1 << 22


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) of all runs of Latin letters in the texts, A-Z in lower case; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column("text"):
                total.update(RUN.findall((value.as_py() or "").encode().lower().decode()))  # of bytes: ASCII letters only
                if len(total) > MOST_COUNTED:
                    yield _counted(total)
                    total = Counter()
        yield _counted(total)

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(total: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], names=["word", "n"])


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """Letters per bin of each word; more than ``MANY`` count as ``MANY``, which brings words closer, never apart."""
    rows = np.repeat(np.arange(len(codes)), codes.shape[1]) * BINS
    counts = np.bincount(rows + codes.ravel() % BINS, minlength=len(codes) * BINS).reshape(-1, BINS)
    return np.minimum(counts, MANY).astype(np.int8)


def best_cut(points: np.ndarray) -> tuple[int, int] | None:
    """The bin and count that divide the points most evenly into those up to the count and those above; None if all are equal."""
    cuts = np.arange(points.min(), points.max(), dtype=np.int8)
    above = np.array([np.count_nonzero(points > cut, axis=0) for cut in cuts]).reshape(-1, BINS)
    off = np.where((above > 0) & (above < len(points)), np.abs(2 * above - len(points)), len(points))
    if not off.size or off.min() == len(points):
        return None
    cut, letter = divmod(int(off.argmin()), BINS)
    return letter, int(cuts[cut])


def reaching(counts: np.ndarray, low: np.ndarray, high: np.ndarray, drop: int) -> np.ndarray:
    """Which words come into the box from ``low`` to ``high`` by adding at most one letter and taking at most ``drop``."""
    few = np.maximum(low - counts, 0).sum(axis=1, dtype=np.int16)
    many = np.maximum(counts - high, 0).sum(axis=1, dtype=np.int16)
    return (few <= 1) & (many <= drop)


def grow(points: np.ndarray, size: float) -> tuple | None:
    """Cuts (letter, count, tree below, tree above) that leave at most ``size`` points together, unless they are equal."""
    cut = best_cut(points) if len(points) > size else None
    if cut is None:
        return None
    low = points[:, cut[0]] <= cut[1]
    return (*cut, grow(points[low], size), grow(points[~low], size))


def cells(tree: tuple | None, counts: np.ndarray, drop: int | None) -> Iterator[tuple[int, np.ndarray]]:
    """(cell, words that search it); with ``drop`` None each word comes only to the cell it lies in."""
    everything = np.zeros(BINS, np.int8), np.full(BINS, MANY, np.int8)
    ahead = [(1, tree, np.arange(len(counts)), *everything)]
    while ahead:
        name, tree, at, low, high = ahead.pop()
        if drop is not None:
            at = at[reaching(counts[at], low, high, drop)]
        if not len(at):
            continue
        if tree is None:
            yield name, at
            continue
        letter, cut, below, above = tree
        top, bottom = high.copy(), low.copy()
        top[letter], bottom[letter] = cut, cut + 1
        is_low = counts[at, letter] <= cut
        ahead.append((2 * name, below, at[is_low] if drop is None else at, low, top))
        ahead.append((2 * name + 1, above, at[~is_low] if drop is None else at, bottom, high))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each word of a, as code points, becomes that of b by one edit; b's are as long or one longer."""
    length = a.shape[1]
    same = a == b[:, :length]
    if b.shape[1] == length:
        return (~same).sum(axis=1) == 1
    head = np.where(same.all(axis=1), length, same.argmin(axis=1))
    same = (a == b[:, 1:])[:, ::-1]
    tail = np.where(same.all(axis=1), length, same.argmin(axis=1))
    return head + tail >= length


def near_pairs(queries: list[str], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places (in queries, in words) of all near words; ``words`` are as long as ``queries`` or one letter longer."""
    a, b = letters(queries), letters(words)
    counts, points = letter_counts(a), letter_counts(b)
    drop = 1 - (b.shape[1] - a.shape[1])
    odd, odd_points = ((c & 1).astype(np.uint32) @ (1 << np.arange(BINS, dtype=np.uint32)) for c in (counts, points))
    found = [(np.zeros(0, np.int64),) * 2]
    ahead = [(np.arange(len(words)), np.arange(len(queries)))]
    while ahead:
        at, asking = ahead.pop()
        box = points[at]
        asking = asking[reaching(counts[asking], box.min(axis=0), box.max(axis=0), drop)]
        if not len(asking):
            continue
        cut = best_cut(box) if len(at) > LEAF else None
        if cut:
            low = box[:, cut[0]] <= cut[1]
            ahead += [(at[low], asking), (at[~low], asking)]
            continue
        step = max(1, (1 << 20) // len(at))  # bounds memory where many words have equal counts
        for k in range(0, len(asking), step):
            # An edit makes at most two counts odd or even; this leaves few pairs for the letters.
            left, right = np.nonzero(np.bitwise_count(odd[asking[k : k + step], None] ^ odd_points[at]) <= 2)
            left, right = asking[k : k + step][left], at[right]
            for j in range(0, len(left), LETTERS // b.shape[1] + 1):
                part = slice(j, j + LETTERS // b.shape[1] + 1)
                good = one_edit(a[left[part]], b[right[part]])
                found.append((left[part][good], right[part][good]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for every ordered pair of near words of ``vocabulary`` (word, n)."""
    sizes = {r["length"]: r["count"] for r in vocabulary.groupBy(F.length("word").alias("length")).count().collect()}
    large = {length: n for length, n in sizes.items() if n > CELL}
    trees = {}
    if large:
        share = F.lit(0.0)
        for length, n in large.items():
            share = F.when(F.length("word") == length, SAMPLED / CELL).otherwise(share)
        place = F.shiftrightunsigned(F.xxhash64("word", F.lit("cells")), 11) * F.lit(2.0**-53)
        sample = vocabulary.where(place < share).select("word").toPandas()["word"]
        for length, part in sample.groupby(sample.str.len()):
            trees[length] = grow(letter_counts(letters(part.tolist())), SAMPLED)
    known = set(sizes)

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, part in frame.groupby(frame["word"].str.len()):
                counts = letter_counts(letters(part["word"].tolist()))
                routes = [(length, None, False), (length, 1, True)] + [(length + 1, 0, True)] * (length + 1 in known)
                for to, drop, asks in routes:
                    for cell, at in cells(trees.get(to), counts, drop):
                        yield part.iloc[at].assign(length=to, cell=cell, asks=asks)

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        asking, held = frame[frame["asks"]], frame[~frame["asks"]]
        pairs = []
        for _, part in asking.groupby(asking["word"].str.len()):
            if len(held):
                left, right = near_pairs(part["word"].tolist(), held["word"].tolist())
                one, other = part.iloc[left].reset_index(drop=True), held.iloc[right].reset_index(drop=True)
                pairs.append(pd.DataFrame({"word": one["word"], "near": other["word"], "near_n": other["n"]}))
                if len(part) and len(held) and len(part["word"].iloc[0]) < len(held["word"].iloc[0]):
                    pairs.append(pd.DataFrame({"word": other["word"], "near": one["word"], "near_n": one["n"]}))
        return pd.concat(pairs) if pairs else pd.DataFrame({"word": [], "near": [], "near_n": []})

    sent = vocabulary.mapInPandas(send, "word string, n long, length int, cell long, asks boolean")
    return sent.groupBy("length", "cell").applyInPandas(search, "word string, near string, near_n long")


def spelling_variants(counted: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every frequent, long enough word of ``counted`` (word, n).

    ``form`` is the word's most frequent near word (the first in code-point order of
    equals) if it is at least ``times`` as frequent as the word, else null. ``root`` is
    the last word reached over forms, or the word itself. Null words are left
    out, and the counts of repeated rows are added up; an empty table gives an empty result.
    """
    totals = counted.where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(totals.where(F.col("n") >= least_count), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = _near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.n") >= times * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n"),
    )
    forms = stored(forms, "spelling-forms")
    links = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the steps; a form is ``times`` as frequent as its word, so there are few
        links = stored(links, "spelling-links")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            break
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))
