"""Brute-force versions of the text operators, for small inputs."""

import re

import xxhash

SPACE = re.compile(r"[ \t-\r]+")


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def documents(spark, rows):
    """Rows of (doc_id, text[, source]) with a column whose name operators use for themselves."""
    full = [(i, t, *rest, *["web"] * (1 - len(rest)), "x") for i, t, *rest in rows]
    return spark.createDataFrame(full, "doc_id long, text string, source string, copy string")


def simhash(text, size):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not w:
        return 0
    size = min(size, len(w))
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + size]).encode(), seed=42) for i in range(len(w) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def without_repeats(docs, size=20):
    """(n_words, n_removed, kept text) of each (id, text) when words in windows that start earlier are dropped."""
    first = {}
    split = [(i, words(t)) for i, t in docs]
    for i, w in split:
        for a in range(len(w) - size + 1):
            key = tuple(w[a : a + size])
            first[key] = min(first.get(key, (i, a)), (i, a))
    out = []
    for i, w in split:
        gone = {j for a in range(len(w) - size + 1) if first[tuple(w[a : a + size])] < (i, a) for j in range(a, a + size)}
        out.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out)
