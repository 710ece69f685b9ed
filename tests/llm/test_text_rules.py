import random
import re
import time
from collections import Counter

from helpers import documents, words

from cellarml.llm import jobs
from cellarml.llm.html_text import extract_main_text, page_blocks
from cellarml.llm.license_texts import LICENSES
from cellarml.llm.licenses import find_licenses, word_rarity
from cellarml.llm.line_rules import apply_line_rules
from cellarml.llm.mixing import mix_sources, repetition_rates, tempered_weights


def test_repetition_measures_match_brute_force(spark):
    r = random.Random(5)
    rows = [(i, r.choice([" ", "\n"]).join(r.choice("a b c ## d|e <x> é").upper() + r.choice(["", "1"]) for _ in range(r.randrange(120)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "der " * 500), (103, "a b\n\n \na b\na b\n"), (103, "a b\n\n \na b\na b\n"), (None, "x y")]
    got = Counter(tuple(row[k] for k in ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) for row in apply_line_rules(documents(spark, rows), "source").collect())
    want = Counter()
    for i, t in rows:
        w, t = words(t), t or ""
        lines = [line for line in t.split("\n") if words(line)]
        seen = Counter(tuple(w[a : a + 8]) for a in range(len(w) - 7))
        inside = {j for a in range(len(w) - 7) if seen[tuple(w[a : a + 8])] > 1 for j in range(a, a + 8)}
        failed = len(w) < 20 or 100 * len(inside) > 30 * len(w)
        want[i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(inside), failed] += 1
    assert got == want


def test_lines_of_many_documents_of_a_host_are_removed(spark):
    notice = "All content of this page is free to read for members of the club only"
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(25))
    rows = [(i, f"{notice}\n{own(i)}", "a") for i in range(5)] + [(10, f"{notice}\n{own(10)}", "b"), (11, f"  {notice.upper()}\n" * 2 + "only six words are left here", "a")]
    rows += [(20 + i, f"{own(99)}\n{own(98)}", "a") for i in range(9)] + [(30, None, None)]
    got = {row["doc_id"]: row for row in apply_line_rules(documents(spark, rows), "source", max_docs=4, max_repeated_percent=100).collect()}
    assert [got[i]["clean_text"] for i in range(5)] == [own(i) for i in range(5)]
    assert got[10]["clean_text"] == rows[5][1] and got[10]["n_boilerplate_words"] == 0
    assert not got[11]["kept"] and got[11]["clean_text"] == "only six words are left here"
    assert all(got[20 + i]["kept"] for i in range(9))  # copies of one text are one document
    assert apply_line_rules(documents(spark, []).limit(0), "source").count() == 0


def test_mix_reaches_target_weights_with_poisson_counts(spark):
    rows = [(i, "abcd" * 5, "big") for i in range(6000)] + [(10_000 + i, "wxyz" * 5, "small") for i in range(300)] + [(1, None, "none"), (2, "ab", None)]
    docs = documents(spark, rows)
    mixed = mix_sources(docs, repetition_rates(tempered_weights(docs, "source", 0.0), total_chars=60_000), "source").cache()
    part = dict(mixed.groupBy("source").agg({"text": "count"}).collect())
    assert abs(part["big"] - 1000) < 150 and abs(part["small"] - 1000) < 150 and "none" not in part
    counts = Counter(Counter(row["doc_id"] for row in mixed.where("source = 'small'").collect()).values())
    assert all(abs(counts[k] - 300 * p) < 35 for k, p in ((2, 0.198), (3, 0.22), (4, 0.183)))  # of a mean of 10/3
    order = [row["doc_id"] for row in mixed.collect()]
    assert order == [row["doc_id"] for row in mix_sources(docs, repetition_rates(tempered_weights(docs, "source", 0.0), total_chars=60_000), "source").collect()]
    assert order != sorted(order)
    only = mix_sources(docs, spark.createDataFrame([(None, 400.0)], "source string, rate double"), "source")
    assert abs(only.count() - 400) < 100 and only.columns == docs.columns
    assert mix_sources(docs.limit(0), repetition_rates(tempered_weights(docs.limit(0), "source", 0.5)), "source").count() == 0


def test_licence_phrases_and_labels(spark):
    rows = [
        (1, "x. Released under the MIT License! Again UNDER the-mit LICENSE"),
        (2, "Licensed under the Apache License, Version 2.0. and CC BY-NC 4.0"),
        (3, "under the mit licenses; commit license"), (4, None), (5, ""), (6, "under the mit"), (6, "license under"),
        (7, "All rights reserved."), (8, "ünder the mit license"), (9, "w " * 50_000 + "cc by nc"),
    ]
    docs = documents(spark, rows)
    got = {row["doc_id"]: tuple(row)[1:] for row in find_licenses(docs, word_rarity(docs)).collect()}
    assert got[1][:6] == (11, 2, 2, 7, "mit", "mit") and got[1][6] == 1.0
    assert got[2][:6] == (14, 2, 3, 9, "apache-2,cc-by-nc", "apache-2,cc-by-nc")
    assert got[7][4:6] == ("", "all-rights-reserved") and got[9][:4] == (50_003, 1, 50_000, 50_000)
    assert all(got[i][1:6] == (0, None, None, "", "") for i in (3, 4, 5, 6, 8))
    assert all(f" {c.key} " in f" {c.wording} " for known in LICENSES for c in known.clauses)


def test_licences_equal_a_plain_search(spark, tmp_path):
    """Invented texts of licence words, through the job and in all its columns but the score."""
    r = random.Random(8)
    clauses = [c for known in LICENSES for c in known.clauses]
    pool = sorted({w for c in clauses for w in c.key.split()})
    rows = [(500, None), (501, ""), (502, "CC-BY/NC cc by nc" * 2), (503, "under the mit license\n" * 30_000)]
    for i in range(400):
        parts = [r.choice([r.choice(clauses).key, r.choice(clauses).wording, " ".join(r.choices(pool, k=4)), "é the"]) for _ in range(r.randrange(9))]
        text = r.choice([" ", ", ", "-"]).join(parts)
        rows.append((i, text.upper() if i % 7 == 0 else text))
    for known in LICENSES:  # every licence in full
        rows.append((600 + len(rows), " by the owner ".join(c.wording for c in known.clauses)))
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {row["doc_id"]: row for row in jobs.document_licenses(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        line = f" {' '.join(w)} "
        places, base = [], set()
        for known in (known for known in LICENSES if known.base):
            key = known.clauses[0].key.split()
            here = [a for a in range(len(w)) if w[a] == key[0] and w[a : a + len(key)] == key]
            places += here
            base |= {known.label} if here else set()
        labels = {known.label for known in LICENSES if all(f" {c.key} " in line for c in known.clauses)}
        want = (i, len(w), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)))
        assert tuple(got[i])[:7] == want, text
        assert (got[i]["score"] > 0) == bool(labels) and 0 <= got[i]["score"] <= 1
        assert i < 600 or got[i]["score"] > 0.999


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body class=home><nav><ul><li>Menu</ul></nav>
<div class="ad">Buy</div><article><header><h1>Head &amp; line</h1></header><p><b>First<br>line.<p>Second &lt;b&gt;&nbsp; part
<aside>Side</aside><ul><li>one<li>two</ul><div id="comments"><p>Nice!</div><form>Name</form></article><footer>&copy;</footer>"""


def test_main_text_of_pages(spark):
    assert [t for t, _ in page_blocks(PAGE)] == ["Head & line", "First line.", "Second <b> part", "one", "two"]
    body = lambda i: f"<html><body><div><p>Story {i}</p></div><div class=x1><p>Our shop is open</p></div><p>Same end</p></body></html>"
    rows = [(i, f"http://a.example/{i}", body(i)) for i in range(12)] + [(20, "http://b.example/", body(20)), (21, None, None), (22, "http://a.example/e", ""), (0, "http://a.example/0", body(0)), (23, "", "plain <b>text</b> < 3 &amp")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {row["page_id"]: row["text"] for row in extract_main_text(pages).collect()}
    assert got[3] == "Story 3\n\nSame end" and got[20] == "Story 20\n\nOur shop is open\n\nSame end"
    assert got[21] == got[22] == "" and got[23] == "plain text < 3 &"
    assert extract_main_text(pages).count() == len(rows) and extract_main_text(pages.limit(0)).count() == 0


def test_names_that_only_mention_a_menu_keep_the_article():
    words = lambda page: [t for t, _ in page_blocks(page)]
    for outer in ("content no-sidebar", "post has-comments", "w-full hidden md:block", "page with-sidebar widget-area"):
        assert words(f'<div class="{outer}"><article><p>Story</article></div><div class="site-footer">End</div>') == ["Story"]
    assert words('<div class="post has-comments"><p>Story</p></div><div id=comments><p>Nice</div>') == ["Story"]
    assert words('<article><div class="w-full hidden md:block">Story</div><div hidden>No</div></article>') == ["Story"]
    assert words('<article><p>Story</article><div id="comments"><article><p>Nice</article></div>') == ["Story"]
    assert words('<div class="comments"><article class="comment"><p>Nice</article></div><article><p>Story</article>') == ["Story"]


def test_deeply_nested_pages_take_little_time():
    start = time.perf_counter()
    assert len(page_blocks("<div>" * 4000 + "end")) == 1 and len(page_blocks("<div>x<b>" * 2000)) == 2000
    assert time.perf_counter() - start < 2


def test_an_article_at_many_addresses_keeps_its_text(spark):
    parts = "".join(f"<section><p>Part {k} of a story that is told at many addresses</p></section>" for k in range(4))
    shop = "<div class=x1><p>Our shop is open</p></div>"
    rows = [(i, f"http://a.example/{i}", f"<body><div class=x2><p>Offer {i}</p></div><div>{parts}</div>{shop}</body>") for i in range(12)]
    rows += [(100 + i, f"http://a.example/o{i}", f"<body><div><p>Another story, number {i}</p></div>{shop}</body>") for i in range(12)]
    got = {row["page_id"]: row["text"] for row in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    story = [f"Part {k} of a story that is told at many addresses" for k in range(4)]
    assert all(got[i].split("\n\n") == [f"Offer {i}", *story] and got[100 + i] == f"Another story, number {i}" for i in range(12))
