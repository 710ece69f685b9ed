"""Compress vectors to short codes with a codebook for each part of the vector.

Components are taken as whole steps of 1/``SCALE``, so all sums and distances
are exact and the codebooks do not depend on how rows are spread over tasks.
A codebook starts as the parts of the first vectors. Each of ``ROUNDS`` rounds
assigns every part to its nearest entry and moves the entries to the mean of
their parts.

Rounds after the first compare little. Every part keeps its entry and the exact
distance to it. If that entry stayed where it was, no other entry that stayed
can have become nearer, so only the entries that moved are compared with the
stored distance. All other parts are compared with the whole codebook.

A round is one pass: tasks write each vector with its new entries and, as a row
of their own, the sums of their parts per entry. Spark adds the sums up; the
driver sees one number per component of a codebook, whatever the data's size.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.functions.shipping import ship_by_value
from cellarml.llm.frames import stored

ship_by_value(sys.modules[__name__].__name__)

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components beyond this many steps have squares whose sums are no longer exact.
LARGEST = 1 << 22
#: Parts compared with a codebook at a time.
CHUNK = 4096


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every part to every entry; whole numbers of this size are exact as doubles."""
    return (parts * parts).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries * entries).sum(axis=1)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equal ones, and its distance."""
    code, error = np.zeros(len(parts), np.int64), np.zeros(len(parts))
    for at in range(0, len(parts), CHUNK):
        d = distances(parts[at : at + CHUNK], book)
        best = d.argmin(axis=1)
        code[at : at + CHUNK], error[at : at + CHUNK] = best, d[np.arange(len(d)), best]
    return code, error


def reassign(parts: np.ndarray, book: np.ndarray, moved: np.ndarray, code: np.ndarray, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``nearest``, from the entries and distances before the entries in ``moved`` (a mask) changed."""
    code, error = code.copy(), error.copy()
    rescan, stays, active = np.flatnonzero(moved[code]), np.flatnonzero(~moved[code]), np.flatnonzero(moved)
    code[rescan], error[rescan] = nearest(parts[rescan], book)
    if len(active) and len(stays):
        other, distance = nearest(parts[stays], book[active])
        other = active[other]
        closer = (distance < error[stays]) | ((distance == error[stays]) & (other < code[stays]))
        code[stays[closer]], error[stays[closer]] = other[closer], distance[closer]
    return code, error


def _assigned(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """rows with the entry (``code``) and distance (``error``) of each part; a last row of each task has ``sums``.

    ``sums`` holds, for each part and entry, the number of parts and their sum by component.
    """
    n_parts, n_entries, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, n_entries, 1 + width), dtype=np.int64)
        schema = None
        for batch in batches:
            schema = batch.schema
            values = batch.column("steps")
            if not len(batch):
                continue
            if pc.unique(pc.list_value_length(values)).to_pylist() != [n_parts * width]:
                raise ValueError(f"vectors differ in length; the first one has {n_parts * width} components")
            x = values.flatten().to_numpy().astype(np.float64).reshape(len(batch), n_parts, width)
            code, error = np.zeros((len(x), n_parts), np.int64), np.zeros((len(x), n_parts))
            if moved is not None:
                code = batch.column("code").flatten().to_numpy().astype(np.int64).reshape(code.shape)
                error = batch.column("error").flatten().to_numpy().astype(np.float64).reshape(error.shape)
            for p in range(n_parts):
                if moved is None:
                    code[:, p], error[:, p] = nearest(x[:, p], books[p])
                else:
                    code[:, p], error[:, p] = reassign(x[:, p], books[p], moved[p], code[:, p], error[:, p])
                order = np.argsort(code[:, p], kind="stable")
                used, first = np.unique(code[order, p], return_index=True)
                sums[p, used, 0] += np.diff(np.append(first, len(order)))
                sums[p, used, 1:] += np.add.reduceat(x[order, p], first, axis=0).astype(np.int64)
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * n_parts)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(a.ravel().astype(t))) for a, t in ((code, np.int16), (error, np.int64))]
            kept = [batch.column(k) for k in ("vec_id", "label", "steps")]
            yield pa.RecordBatch.from_arrays([*kept, *lists, pa.nulls(len(x), pa.list_(pa.int64()))], names=NAMES)
        if schema is not None:
            empty = [pa.nulls(1, schema.field(k).type) for k in ("vec_id", "label", "steps")]
            empty += [pa.nulls(1, pa.list_(t)) for t in (pa.int16(), pa.int64())]
            yield pa.RecordBatch.from_arrays([*empty, pa.array([sums.ravel()], pa.list_(pa.int64()))], names=NAMES)

    kept = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in ("vec_id", "label", "steps"))
    return rows.mapInArrow(assign, f"{kept}, code array<smallint>, error array<bigint>, sums array<bigint>")


NAMES = ["vec_id", "label", "steps", "code", "error", "sums"]


def moved_entries(books: np.ndarray, assigned: DataFrame) -> np.ndarray:
    """The entries at the mean of their parts, rounded down; entries without parts stay."""
    sums = assigned.where("sums IS NOT NULL").select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    totals = np.zeros(books.size // books.shape[2] * (1 + books.shape[2]), dtype=np.int64)
    for row in sums.where("value <> 0").collect():  # at most one for each number of a codebook
        totals[row["at"]] = row["value"]
    totals = totals.reshape(*books.shape[:2], -1)
    count = totals[:, :, :1]
    return np.where(count > 0, totals[:, :, 1:] // np.maximum(count, 1), books.astype(np.int64)).astype(np.float64)


def compress_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every vector, and the codebooks (part, entry, component).

    ``code`` and ``error`` have one value for each part: its entry and the squared
    distance to it. Vectors that are null, empty, or hold null or non-finite
    components are left out. Repeated rows are rows like others; of equal ids the
    smaller vector comes first in the codebook. With fewer vectors than entries
    there are as many entries as vectors; without any the result is empty. An
    error is raised if vectors differ in length, if the length is not a multiple
    of ``parts``, or if a component is larger than ``LARGEST / SCALE``.
    """
    usable = F.size(vector) > 0
    usable &= F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    small = F.forall(vector, lambda x: F.abs(x) <= LARGEST // SCALE)
    too_large = F.raise_error(F.lit(f"a vector component is larger than {LARGEST // SCALE}"))
    steps = F.when(small, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))).otherwise(too_large)
    rows = vectors.where(usable).select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), steps.alias("steps"))

    first = np.array([r["steps"] for r in rows.orderBy("vec_id", "steps").limit(entries).select("steps").collect()], dtype=np.float64)
    if not len(first):
        nothing = rows.select("vec_id", "label", F.lit(None).cast("array<smallint>").alias("code"), F.lit(None).cast("array<bigint>").alias("error"))
        return nothing.limit(0), np.zeros((parts, 0, 0), dtype=np.int64)
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} components cannot be cut into {parts} equal parts")
    books = first.reshape(len(first), parts, -1).transpose(1, 0, 2)
    moved = None
    for _ in range(rounds):
        assigned = stored(_assigned(rows, books, moved), "vector-codes")
        now = moved_entries(books, assigned)
        moved, books = (now != books).any(axis=2), now
        rows = assigned.where("sums IS NULL")
    coded = _assigned(rows, books, moved).where("sums IS NULL").select("vec_id", "label", "code", "error")
    return stored(coded, "vector-codes"), books.astype(np.int64)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def restored(code: list[int], books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[c] for book, c in zip(books, code)]) / SCALE
