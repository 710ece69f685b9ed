import random

import pytest
from helpers import documents

from cellarml.llm import spelling
from cellarml.llm.spelling import count_words, near_pairs, spelling_variants


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(counts, times=10):
    """(word, form, root, n, n_near, form_n) by comparing all pairs."""
    known = {w: n for w, n in counts.items() if w and len(w) >= 7 and n >= 2}
    form, near = {}, {}
    for w, n in known.items():
        near[w] = [v for v in known if is_near(w, v)]
        best = min(near[w], key=lambda v: (-known[v], v), default=None)
        form[w] = best if best and known[best] >= times * n else None
    out = []
    for w, n in known.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), form[w] and known[form[w]]))
    return sorted(out)


def made_up_words(r):
    """Invented words with chains of ever rarer variants, anagrams and one long run."""
    words = {}
    for _ in range(150):
        word = "".join(r.choice("abcdeéñ") for _ in range(r.randint(7, 10)))
        n = r.choice([2, 30, 4000])
        for _ in range(4):
            words[word] = max(n, 1)
            at = r.randrange(len(word))
            word = r.choice([word[:at] + word[at + 1 :], word[:at] + r.choice("aeÿ") + word[at:], word[:at] + "z" + word[at + 1 :]])
            n //= r.choice([1, 10, 12])
    anagram = list("aabbccdd")
    for _ in range(60):
        r.shuffle(anagram)
        words["".join(anagram)] = 5
    return words | {"x" * 3000: 2, "x" * 3001: 40, "short": 900}


@pytest.mark.parametrize("cell", [20_000, 40])
def test_variants_equal_comparison_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)  # small cells send searches over several tasks
    monkeypatch.setattr(spelling, "SAMPLED", min(8, cell))
    words = made_up_words(random.Random(6))
    rows = [(w, n - n // 2, "x") for w, n in words.items()] + [(w, n // 2, "y") for w, n in words.items()] + [(None, 5, "x")]
    got = spelling_variants(spark.createDataFrame(rows, "word string, n long, form string"))
    assert sorted(map(tuple, got.select("word", "form", "root", "n", "n_near", "form_n").collect())) == variants(words)


def test_near_pairs_of_equal_and_next_length():
    r = random.Random(7)
    for add in (0, 1):
        a = sorted({"".join(r.choice("abc") for _ in range(6)) for _ in range(200)})
        b = sorted({"".join(r.choice("abc") for _ in range(6 + add)) for _ in range(300)})
        got = sorted(zip(*(side.tolist() for side in near_pairs(a, b))))
        assert got == [(i, j) for i, x in enumerate(a) for j, y in enumerate(b) if is_near(x, y)]
    assert not len(near_pairs(["abcdefg"], ["abcdefg"])[0])


def test_counted_words_of_odd_texts(spark):
    docs = documents(spark, [(1, "Große ÉTUDE, étude\tgroße-x1y"), (1, "Große"), (2, None), (3, ""), (4, "123 ...")])
    got = {r["word"]: r["n"] for r in count_words(docs).collect()}
    assert got == {"große": 3, "Étude": 1, "étude": 1, "x": 1, "y": 1}
    assert spelling_variants(count_words(docs.limit(0))).count() == 0
