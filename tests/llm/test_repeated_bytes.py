import hashlib
import random

import numpy as np
import pytest
from helpers import documents

from cellarml.llm import jobs
from cellarml.llm import repeated_bytes as rb


def without_repeats(rows, size=50):
    """(doc_id, n_bytes, n_removed, n_spans, kept) by looking every string up among those of all earlier documents."""
    first, out = {}, []
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for a in range(len(t) - size + 1):
            first[t[a : a + size]] = min(first.get(t[a : a + size], i), i)
    for i, t in texts:
        gone = {b for a in range(len(t) - size + 1) if first[t[a : a + size]] < i for b in range(a, a + size)}
        kept = bytes(c for b, c in enumerate(t) if b not in gone)
        out.append((i, len(t), len(gone), sum(b - 1 not in gone for b in gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def made_up_texts():
    """Invented texts that share passages of all lengths around the limit, with repeated patterns and odd rows."""
    r = random.Random(8)
    letters = "abcdefghij éß"
    passages = ["".join(r.choice(letters) for _ in range(n)) for n in (40, 47, 48, 49, 50, 51, 60, 90, 400) for _ in range(2)]
    rows = []
    for i in range(60):
        parts = [r.choice([r.choice(passages), "".join(r.choice(letters) for _ in range(r.randrange(80)))]) for _ in range(8)]
        rows.append((i, "".join(parts)))
    rows += [(60, "ab" * 300), (61, "x" + "ab" * 100), (62, "a" * 500), (63, "a" * 49), (64, "a" * 50), (65, None), (66, "")]
    rows += [(69, rows[7][1]), (73, rows[7][1][:200]), (67, "\x00" * 60), (68, "\x00" * 55), rows[3], (4, rows[5][1]), (70, rows[5][1]), (71, rows[5][1][:-1] + "!")]
    r.shuffle(rows)
    return rows


@pytest.mark.parametrize("crowded", [10_000, 2])
def test_removed_bytes_equal_those_of_a_plain_search(spark, tmp_path, monkeypatch, crowded):
    monkeypatch.setattr(rb, "CROWDED", crowded)  # small: phrases with more than two stretches go the way of crowded ones
    monkeypatch.setattr(rb, "BLOCK", 3000)
    rows = made_up_texts()
    documents(spark, rows).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.repeated_bytes(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert sorted(map(tuple, got.collect())) == without_repeats(rows)


def test_documents_without_id_and_empty_tables(spark):
    text = "".join(map(str, range(60)))
    rows = [(None, text), (5, text), (7, text)]
    kept = {r["doc_id"]: bytes(r["kept"]) for r in rb.remove_repeated_bytes(documents(spark, rows)).collect()}
    assert kept == {None: text.encode(), 5: text.encode(), 7: b""}
    assert rb.remove_repeated_bytes(documents(spark, rows).limit(0)).count() == 0


def test_previous_factors_of_a_sorted_text():
    r = random.Random(9)
    text = "".join(r.choice("ab") for _ in range(120))

    def match(i, j):
        n = 0
        while max(i, j) + n < len(text) and text[i + n] == text[j + n]:
            n += 1
        return n

    order = sorted(range(len(text)), key=lambda i: text[i:])
    common = [0] + [match(a, b) for a, b in zip(order, order[1:])]
    assert rb.previous_factors(order, common) == [max([match(i, j) for j in range(i)], default=0) for i in range(len(text))]
    data = np.frombuffer((text * 2).encode(), np.uint8)
    ranks = rb.string_order(data, np.arange(150))[1].tolist()
    strings = [(text * 2)[i : i + 50] for i in range(150)]
    assert ranks == [sorted(set(strings)).index(x) for x in strings]
