import random

import pytest
from helpers import documents, groups, simhash, without_repeats
from pyspark.sql import functions as F

from cellarml.llm import near_duplicates as nd
from cellarml.llm.components import connected_components
from cellarml.llm.repeated_passages import remove_repeated_passages


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_components_of_chains_stars_and_repeated_links(spark):
    r = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    links = chain + star + [(r.randrange(1000, 1100), r.randrange(1000, 1100)) for _ in range(70)] + [(3, 3)]
    r.shuffle(links)
    want = groups(links, {n for link in links for n in link})
    got = {row["node"]: row["root"] for row in connected_components(spark.createDataFrame(links + links, "a long, b long")).collect()}
    assert got == {n: root for n, root in want.items() if n != root}


@pytest.mark.parametrize("max_bits", [1, 2])
@pytest.mark.parametrize("paired", [0, 24])
def test_fingerprint_links_find_the_groups_of_all_pairs(spark, monkeypatch, max_bits, paired):
    monkeypatch.setattr(nd, "PAIRED", paired)  # 0 sends every shared entry the way of crowded ones
    r = random.Random(2)
    values = {r.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for _ in range(4):
            for _ in range(r.randint(1, 3)):
                v ^= 1 << r.randrange(64)
            values.add(v)
    values = sorted(map(signed, values))
    close = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits]
    links = nd.similar_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), max_bits)
    got = [(row["a"], row["b"]) for row in links.collect()]
    assert groups(got, values) == groups(close, values)


def test_index_entries_are_not_joined_through_the_driver(spark, tmp_path):
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{tmp_path}/prints")
    prints = spark.read.parquet(f"{tmp_path}/prints")  # a small file, of which 64 times as many entries are made
    for found in (nd._shared_segments(prints, 2), nd._crowded_links(prints, 2)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_of_odd_rows(spark):
    r = random.Random(3)
    base = [r.choice("sand lime clay moss fern reed") + str(r.randrange(50)) for _ in range(400)]
    near = base[:200] + ["changed"] + base[201:]
    rows = [(5, " ".join(base)), (9, " ".join(near)), (5, " ".join(base)), (2, None), (3, ""), (4, " \t\n"), (None, "a b"), (8, "É É"), (1, "One two"), (6, "one\ntwo")]
    got = nd.near_duplicate_groups(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    prints = {(i, simhash(t, 3)) for i, t in rows}
    assert {(g["doc_id"], g["fingerprint"] % (1 << 64)) for g in got} == prints
    component = {g["doc_id"]: g["component_id"] for g in got}
    close = [(a, b) for a, x in prints for b, y in prints if None not in (a, b) and (x ^ y).bit_count() <= 2]
    want = groups(close, {i for i, _ in rows if i is not None})
    assert component == want | {None: None}
    kept = [row["doc_id"] for row in nd.drop_near_duplicates(documents(spark, rows)).collect()]
    assert sorted(kept, key=str) == sorted([*set(want.values()), None], key=str)
    assert nd.near_duplicate_groups(documents(spark, []).limit(0)).count() == 0


def test_repeated_passages_match_brute_force(spark):
    r = random.Random(4)
    word = lambda: r.choice("ab bc cd de éf") + str(r.randrange(30))
    shared = [" ".join(word() for _ in range(n)) for n in (19, 20, 21, 45, 80)]
    rows = []
    for i in range(60):
        parts = [" ".join(word() for _ in range(r.randrange(60)))]
        for _ in range(r.randrange(3)):
            parts += [r.choice(shared), " ".join(word() for _ in range(r.randrange(4)))]
        rows.append((i, r.choice([" ", "\n", "\t "]).join(parts)))
    rows += [(70, "der " * 100), (71, "der " * 60 + "x"), (72, None), (73, ""), (74, rows[0][1]), (74, rows[0][1]), (30, rows[5][1] + " tail"), (75, "x " * 30_000)]
    got = sorted(tuple(row) for row in remove_repeated_passages(documents(spark, rows)).collect())
    assert got == without_repeats(rows)
    assert remove_repeated_passages(documents(spark, []).limit(0)).count() == 0
