import hashlib
import math
import random

import numpy as np
import pytest

from cellarml.llm import jobs
from cellarml.llm.vector_codes import compress_vectors, nearest, reassign, restored

SCHEMA = "vec_id long, embedding array<float>, label int, steps string, sums long"


def all_distances(rows, entries=256, rounds=4):
    """Codes, errors and codebooks by comparing every part with every entry in every round, in whole numbers."""
    kept = sorted((i, [math.floor(1024 * x) for x in v], lab) for i, v, lab in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    parts = [[v[p * width : (p + 1) * width] for _, v, _ in kept] for p in range(4)]
    books = [list(part[:entries]) for part in parts]

    def assign(part, book):
        return [min((sum((a - b) ** 2 for a, b in zip(x, e)), c) for c, e in enumerate(book)) for x in part]

    for _ in range(rounds):
        for p in range(4):
            found = assign(parts[p], books[p])
            for c in range(len(books[p])):
                mine = [x for x, (_, at) in zip(parts[p], found) if at == c]
                if mine:
                    books[p][c] = [sum(column) // len(mine) for column in zip(*mine)]
    found = [assign(parts[p], books[p]) for p in range(4)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    out = []
    for k, (i, _, lab) in enumerate(kept):
        out.append((i, "".join(f"{found[p][k][1]:02x}" for p in range(4)), sum(found[p][k][0] for p in range(4)), lab))
    return [(i, code, e, sum(x[2] for x in out if x[3] == lab), digest) for i, code, e, lab in out]


def test_codes_equal_full_comparison_with_odd_rows(spark, tmp_path):
    r = random.Random(4)
    spots = [[r.uniform(-1, 1) for _ in range(8)] for _ in range(30)]
    rows = [(i, [float(np.float32(x + r.gauss(0, 0.05))) for x in r.choice(spots)], r.choice([1, 2, None])) for i in range(700)]
    rows += [(700, None, 1), (701, [None] * 8, 1), (702, [float("nan")] * 8, 2), (703, [float("inf")] + [0.0] * 7, 2), (704, [], 1)]
    rows += [(705 + i, rows[3][1], 1) for i in range(40)] + [rows[5]]
    r.shuffle(rows)
    folder = str(tmp_path)
    spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    got = jobs.vector_codes(spark, folder)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == sorted(all_distances(rows))


def test_reassigning_equals_a_complete_scan():
    r = np.random.default_rng(5)
    for _ in range(50):
        parts, book = r.integers(-4, 5, (300, 3)).astype(float), r.integers(-4, 5, (20, 3)).astype(float)
        code, error = nearest(parts, book)
        moved = r.random(20) < 0.3
        book[moved] += r.integers(-1, 2, (int(moved.sum()), 3))
        for a, b in zip(reassign(parts, book, moved, code, error), nearest(parts, book)):
            assert (a == b).all()


def test_few_vectors_are_restored_exactly_and_none_give_nothing(spark):
    rows = [(1, [0.5, -0.25, 0.0, 1.0], None, "x", 1), (2, [0.125, 0.5, 3.0, -1.0], 7, "x", 1)]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert {c["vec_id"]: restored(c["code"], books).tolist() for c in coded.collect()} == {i: v for i, v, *_ in rows}
    coded, books = compress_vectors(spark.createDataFrame([(1, None, 1, "x", 1)], SCHEMA))
    assert coded.count() == 0 and books.size == 0


def test_vectors_that_cannot_be_cut_are_refused(spark):
    with pytest.raises(ValueError, match="cannot be cut"):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 6, 1, "x", 1)], SCHEMA))
