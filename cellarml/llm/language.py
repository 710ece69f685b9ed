"""Language identification by averaged subword embeddings.

Every run of 2 to 4 bytes of a text is hashed to a row of an embedding table;
a text is the average of its rows, and a linear layer with softmax gives the
languages' probabilities. Embeddings and layer are trained together by
stochastic gradient descent. A temperature, fitted on texts kept out of the
descent, makes the probabilities honest, and predictions below a calibrated
probability are marked as not accepted.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.functions.shipping import ship_by_value
from cellarml.llm.byte_words import BYTE_VALUES, LOWER, text_blocks

ship_by_value(sys.modules[__name__].__name__)

BUCKET_BITS = 15
SIZES = (2, 3, 4)
UNKNOWN = "und"


def subword_buckets(data: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword size: the bucket at every byte, and how many of them belong to each row, in order."""
    values = BYTE_VALUES[LOWER[data]]
    lengths = np.diff(rows)
    h = np.zeros(len(data), dtype=np.uint64)
    for size in range(1, max(SIZES) + 1):
        if len(data) < size:
            return
        h = h[: len(data) - size + 1] * np.uint64(0x9FB21C651E98DF25) + values[size - 1 :]
        if size in SIZES:
            within = np.maximum(lengths - size + 1, 0)
            starts = rows[:-1]
            keep = np.ones(len(h), dtype=bool)
            for back in range(1, size):  # subwords that would run into the next row
                late = starts + lengths - back
                late = late[(late >= starts) & (late < len(h))]
                keep[late] = False
            yield ((h[keep] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), within


@dataclass
class LanguageModel:
    languages: list[str]
    logits: np.ndarray  # for each bucket: its embedding times the linear layer
    bias: np.ndarray
    temperature: float
    least: float  # probability from which predictions are accepted

    def probabilities(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(rows) - 1, len(self.languages)))
        n = np.zeros(len(rows) - 1)
        for buckets, counts in subword_buckets(data, rows):
            some = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[some]
            if len(some):
                for k in range(len(self.languages)):
                    sums[some, k] += np.add.reduceat(self.logits[k][buckets], starts)
            n += counts
        return softmax((sums / np.maximum(n, 1)[:, None] + self.bias) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_language_model(
    texts: list[str], languages: list[str], dimensions: int = 16, epochs: int = 12, rate: float = 2.0, accepted: float = 0.98
) -> LanguageModel:
    """Fit a model on labelled texts; every tenth one calibrates it instead.

    ``accepted`` is the share of right predictions among those at or above the
    acceptance limit. Needs at least one text with a language.
    """
    names = sorted(set(languages))
    if not names:
        raise ValueError("no labelled texts to learn languages from")
    random = np.random.default_rng(1)
    vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    layer, bias = np.zeros((dimensions, len(names)), np.float32), np.zeros(len(names), np.float32)
    seen = []
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        found = [b for b, _ in subword_buckets(data, np.array([0, len(data)]))]
        ids, n = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
        seen.append((ids, (n / max(1, n.sum())).astype(np.float32)))
    labels = np.array([names.index(x) for x in languages])
    learn = [i for i in range(len(texts)) if i % 10 or len(texts) < 20]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(learn):
            ids, share = seen[i]
            average = share @ vectors[ids]
            error = softmax(average @ layer + bias)
            error[labels[i]] -= 1
            vectors[ids] -= step * share[:, None] * (layer @ error)
            layer -= step * np.outer(average, error)
            bias -= 0.1 * step * error
    checked = [i for i in range(len(texts)) if i not in set(learn)] or learn
    raw = np.array([(seen[i][1] @ vectors[seen[i][0]]) @ layer + bias for i in checked])
    loss = lambda t: -np.log(softmax(raw / t)[np.arange(len(checked)), labels[checked]] + 1e-12).mean()
    temperature = min((2.0**k for k in np.arange(-4, 4.1, 0.5)), key=loss)
    p = softmax(raw / temperature)
    best, right = p.max(axis=1), p.argmax(axis=1) == labels[checked]
    order = np.argsort(-best)
    good = np.flatnonzero(np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= accepted)
    least = float(best[order[good[-1]]]) if len(good) else 1.0
    return LanguageModel(names, (vectors @ layer).T.copy(), bias, float(temperature), least)


def identify_languages(docs: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for every document.

    ``lang_pred`` is the likeliest language and ``score`` its probability;
    ``und``, 0 and false where the text is null or has no letter.
    ``accepted`` is false for predictions below the calibrated limit. Without a
    model, where no text has a known language, all are ``und``.
    """
    if model is None:
        return docs.select(F.col(doc_id), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    id_type = docs.schema[doc_id].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [], []
            for _, rows, data in text_blocks(batch.column("text")):
                p = model.probabilities(data, rows)
                best.append(p.argmax(axis=1))
                score.append(p.max(axis=1))
            if best:
                known = np.array(batch.column("known").to_numpy(zero_copy_only=False), dtype=bool)
                score = np.where(known, np.concatenate(score), 0.0)
                names = np.where(known, np.array(model.languages, dtype=object)[np.concatenate(best)], UNKNOWN)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(known & (score >= model.least))],
                    names=[doc_id, "lang_pred", "score", "accepted"],
                )

    known = F.coalesce(F.col(text).rlike("\\p{L}"), F.lit(False))
    rows = docs.select(F.col(doc_id), F.col(text).alias("text"), known.alias("known"))
    return rows.mapInArrow(predict, f"`{doc_id}` {id_type}, lang_pred string, score double, accepted boolean")
