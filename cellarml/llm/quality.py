"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages; only the document has a label. Each passage is
encoded from its make-up (kinds of characters, repeated words, hashed words),
a gated attention layer learns which passages matter, and the document's score
comes from the weighted mean of its encoded passages. All layers are trained
together on whole documents.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarml.functions.shipping import ship_by_value
from cellarml.llm.byte_words import split_words, text_blocks, word_hashes

ship_by_value(sys.modules[__name__].__name__)

PASSAGE_WORDS = 50
WORD_BUCKETS = 32


def _byte_kinds() -> np.ndarray:
    groups = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\x0b\x0c", "\n", ".,;:", "!", "?", "'\"", "()[]{}<>", "|", "#$%&*+-/=@\\^_`~"]
    kinds = np.full(256, len(groups))
    for k, chars in enumerate(groups):
        kinds[list(chars.encode())] = k
    return kinds


BYTE_KIND = _byte_kinds()
KINDS = int(BYTE_KIND.max()) + 1
FEATURES = KINDS + 4 + WORD_BUCKETS


def count_passages(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts behind the features of every passage of a block of texts, and each passage's row; a text without words is one empty passage."""
    starts, ends, first = split_words(data, rows)
    per_row = np.diff(first)
    passages = np.maximum(1, -(-per_row // PASSAGE_WORDS))
    first_passage = np.cumsum(passages) - passages
    owner = np.repeat(np.arange(len(per_row)), passages)
    counts = np.zeros((len(owner), FEATURES), dtype=np.uint32)
    if not len(starts):
        return counts, owner
    row_of_word = np.repeat(np.arange(len(per_row)), per_row)
    of_word = first_passage[row_of_word] + (np.arange(len(starts)) - first[row_of_word]) // PASSAGE_WORDS
    total = len(owner)
    # A word's bytes and the gap before it count for its passage.
    reach = np.diff(np.concatenate(([0], ends)))
    of_byte = np.repeat(of_word, reach)
    kinds = np.bincount(of_byte * KINDS + BYTE_KIND[data[: len(of_byte)]], minlength=total * KINDS)
    counts[:, :KINDS] = kinds.reshape(total, KINDS)
    h = word_hashes(data, starts, ends)
    again = np.zeros(len(h), dtype=bool)
    again[1:] = (h[1:] == h[:-1]) & (of_word[1:] == of_word[:-1])
    counts[:, KINDS] = np.bincount(of_word[again], minlength=total)
    order = np.lexsort((h, of_word))
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[order][1:] != h[order][:-1]) | (of_word[order][1:] != of_word[order][:-1])
    counts[:, KINDS + 1] = np.bincount(of_word[order][new], minlength=total)
    counts[:, KINDS + 2] = np.bincount(of_word, weights=ends - starts, minlength=total)
    counts[:, KINDS + 3] = np.maximum(np.bincount(of_word, minlength=total), 1)
    buckets = np.bincount(of_word * WORD_BUCKETS + (h >> np.uint64(59)).astype(np.int64), minlength=total * WORD_BUCKETS)
    counts[:, KINDS + 4 :] = buckets.reshape(total, WORD_BUCKETS)
    return counts, owner


def passage_features(counts: np.ndarray) -> np.ndarray:
    """The features of passages: their counts as shares of the passage's bytes or words."""
    x = np.empty(counts.shape, dtype=np.float32)
    n = np.maximum(counts[:, KINDS + 3 : KINDS + 4], 1)
    x[:, :KINDS] = counts[:, :KINDS] / np.maximum(counts[:, :KINDS].sum(axis=1, keepdims=True), 1)
    x[:, KINDS:] = counts[:, KINDS:] / n
    x[:, KINDS + 2] = counts[:, KINDS + 2] / n[:, 0] / 10
    x[:, KINDS + 3] = counts[:, KINDS + 3] / PASSAGE_WORDS
    return x


def encode_passages(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of a block of texts, and each passage's row."""
    counts, owner = count_passages(data, rows)
    return passage_features(counts), owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, owner: np.ndarray) -> dict[str, np.ndarray]:
        """Every layer's output; ``owner`` is sorted and names each passage's document from 0, none left out."""
        w, out = self.weights, {}
        first = np.searchsorted(owner, np.arange(owner[-1] + 1))
        words = x[:, KINDS + 3 : KINDS + 4] * PASSAGE_WORDS
        out["x"] = (x - self.mean) / self.scale * (words / (words + 10))  # a few words say little
        out["code"] = np.tanh(out["x"] @ w["encode"] + w["encode_bias"])
        out["signal"], out["gate"] = np.tanh(out["code"] @ w["signal"]), _sigmoid(out["code"] @ w["gate"])
        raw = np.clip((out["signal"] * out["gate"]) @ w["attend"], -20, 20)
        part = np.exp(raw)
        out["attention"] = part / np.add.reduceat(part, first)[owner]
        out["bag"] = np.add.reduceat(out["attention"][:, None] * out["code"], first)
        out["score"] = _sigmoid(out["bag"] @ w["score"] + w["score_bias"])
        return out


def _untrained(mean: np.ndarray, scale: np.ndarray, codes: int = 16, gates: int = 8) -> QualityModel:
    random = np.random.default_rng(3)
    new = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape)
    weights = {
        "encode": new(FEATURES, codes), "encode_bias": np.zeros(codes), "signal": new(codes, gates), "gate": new(codes, gates),
        "attend": new(gates), "score": new(codes), "score_bias": np.zeros(1),
    }
    return QualityModel(mean, scale, weights)


def _train(model: QualityModel, blocks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], rate: float) -> None:
    """Improve all layers together by Adam, one step for each block (passages, their documents, labels, shares of the documents)."""
    w = model.weights
    slope, square = {k: 0 * v for k, v in w.items()}, {k: 0 * v for k, v in w.items()}
    for step, (x, owner, y, share) in enumerate(blocks, 1):
        o = model.forward(x, owner)
        d_score = (o["score"] - y) * share
        d_bag = np.outer(d_score, w["score"])[owner]
        toward = (d_bag * o["code"]).sum(axis=1)
        mean = np.bincount(owner, weights=o["attention"] * toward)
        d_raw = o["attention"] * (toward - mean[owner])
        d_signal = d_raw[:, None] * w["attend"] * o["gate"] * (1 - o["signal"] ** 2)
        d_gate = d_raw[:, None] * w["attend"] * o["signal"] * o["gate"] * (1 - o["gate"])
        d_code = o["attention"][:, None] * d_bag + d_signal @ w["signal"].T + d_gate @ w["gate"].T
        d_code *= 1 - o["code"] ** 2
        gradient = {
            "encode": o["x"].T @ d_code, "encode_bias": d_code.sum(axis=0), "signal": o["code"].T @ d_signal,
            "gate": o["code"].T @ d_gate, "attend": (o["signal"] * o["gate"]).T @ d_raw, "score": o["bag"].T @ d_score,
            "score_bias": d_score.sum(keepdims=True),
        }
        for k, g in gradient.items():
            g = g + 1e-4 * w[k]
            slope[k] = 0.9 * slope[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g**2
            w[k] -= rate * slope[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)


def _encoded(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, passages, their rows from the first) of each block of texts."""
    for at, rows, data in text_blocks(texts):
        yield at, *encode_passages(data, rows)


def train_quality_model(
    texts: list[str], labels: list[int], weights: list[float], codes: int = 16, gates: int = 8, steps: int = 400, rate: float = 0.02
) -> QualityModel:
    """Fit encoder, attention and score together by Adam on all passages of the labelled texts.

    ``weights`` says how many documents each text stands for, so that scores
    keep the labels' true shares. Needs at least one text.
    """
    if not texts:
        raise ValueError("no labelled texts to learn quality from")
    blocks = list(_encoded(pa.array(texts, pa.string())))
    x, owner = np.concatenate([x for _, x, _ in blocks]), np.concatenate([owner + at for at, _, owner in blocks])
    share = np.array(weights, dtype=float) / sum(weights)
    model = _untrained(x.mean(axis=0), x.std(axis=0) + 0.01, codes, gates)
    _train(model, repeat((x, owner, np.array(labels, dtype=float), share), steps), rate)
    return model


#: Documents of one step and of one task, rounds of training, and the fewest steps of a task in a round.
STEP_DOCS, TASK_DOCS, ROUNDS, LEAST_STEPS = 512, 20_000, 8, 50


def packed_bags(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's passages (``bag``), for ``_passages`` to read.

    They are kept as counts: small whole numbers, which take a fraction of the
    features' room once compressed, when they are sorted to their labels.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows, data in text_blocks(batch.column(1)):
                counts, owner = count_passages(data, rows)
                first = np.searchsorted(owner, np.arange(owner[-1] + 2))
                bags = [zlib.compress(counts[a:b].tobytes(), 1) for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(bags)), pa.array(bags, pa.binary())], names=[doc_id, "bag"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(encode, f"`{doc_id}` {id_type}, bag binary")


def train_on_documents(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text", rate: float = 0.02) -> QualityModel | None:
    """Fit the model on every document that has a row in ``labels`` (doc_id and a label of 0 or 1); None if there are none.

    In each round every task goes on from the same model with its own part of
    the documents, and the next round starts from the mean of what they
    found. The driver only sees that mean.
    """
    n = labels.count()
    bags = packed_bags(docs, doc_id, text).join(labels.select(doc_id, label), doc_id)
    order = F.xxhash64(F.col(doc_id))
    dealt = bags.repartition(max(1, math.ceil(n / TASK_DOCS)), doc_id).sortWithinPartitions(order, doc_id, "bag")
    dealt = dealt.select("bag", F.col(label).cast("double").alias("label")).persist(StorageLevel.DISK_ONLY)
    try:
        moments = _mean_of(dealt, _moments)
        if moments is None:
            return None
        mean, square = moments.reshape(2, FEATURES)
        model = _untrained(mean, np.sqrt(np.maximum(0, square - mean**2)) + 0.01)
        for k in range(ROUNDS):
            found = _mean_of(dealt, partial(_round, model, rate * (1 - k / ROUNDS), k))
            ends = np.cumsum([w.size for w in model.weights.values()])
            model.weights = {name: part.reshape(w.shape) for (name, w), part in zip(model.weights.items(), np.split(found, ends[:-1]))}
        return model
    finally:
        dealt.unpersist()


def _mean_of(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, np.ndarray]]]) -> np.ndarray | None:
    """The mean of the arrays that ``work`` finds in the tasks, by the number that comes with each; None without any."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, values in work(batches):
            yield pa.RecordBatch.from_arrays([pa.array([float(n)]), pa.array([values.tolist()], pa.list_(pa.float64()))], names=["n", "found"])

    found = rows.mapInArrow(task, "n double, found array<double>").select("n", F.posexplode("found"))
    mean = found.groupBy("pos").agg((F.sum(F.col("n") * F.col("col")) / F.sum("n")).alias("mean")).orderBy("pos").collect()
    return np.array([r["mean"] for r in mean]) if mean else None


def _passages(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [zlib.decompress(bag) for bag in bags.to_pylist()]
    counts = np.frombuffer(b"".join(parts), dtype=np.uint32).reshape(-1, FEATURES)
    return passage_features(counts), np.repeat(np.arange(len(parts)), [len(part) // (4 * FEATURES) for part in parts])


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            x = _passages(batch.column(0))[0].astype(float)
            yield len(x), np.concatenate([x.mean(axis=0), (x**2).mean(axis=0)])


def _round(model: QualityModel, rate: float, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """A task's documents and its weights after it went through all of them, more than once if they are few."""
    blocks, n = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, STEP_DOCS):
            part = batch.slice(at, STEP_DOCS)
            y = part.column(1).to_numpy()
            blocks.append((*_passages(part.column(0)), y, np.full(len(y), 1 / len(y))))
            n += len(y)
    if blocks:
        mine = QualityModel(model.mean, model.scale, {name: w.copy() for name, w in model.weights.items()})
        order = np.random.default_rng(k).permutation(len(blocks))
        _train(mine, (blocks[order[step % len(blocks)]] for step in range(max(LEAST_STEPS, len(blocks)))), rate)
        yield n, np.concatenate([w.ravel() for w in mine.weights.values()])


def quality_score(model: QualityModel | None, text: Column) -> Column:
    """The likelihood, 0 to 1, that a document is good. Null and empty texts are scored as empty bags.

    Without a model, where no document has a label, nothing speaks against any document: all score 1.
    """
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.string(), from_pandas=True)
        parts = [model.forward(*encode_passages(data, rows))["score"] for _, rows, data in text_blocks(column)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)
