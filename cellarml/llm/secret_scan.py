"""Secrets in documents: candidates from a scan for long tokens, false positives removed by a random forest.

A candidate is a run of at least 16 letters, digits and ``+/_-`` with a digit in
it or the form of a known key, and whatever is assigned to the name of a
credential, follows "Bearer" or is the body of a private key. Most are not secrets: card and order numbers, identifiers, file names. The
forest tells them apart by the candidate's length, how its characters follow
each other, how much of it is made of known words, the document's path and the
neighbouring words, and is trained from labelled findings: those of the corpus
whose nature a rule can tell, and invented ones. Only their features are stored, never a value.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarml.functions.shipping import ship_by_value
from cellarml.llm.byte_words import split_words, text_blocks
from cellarml.llm.frames import other_columns
from cellarml.llm.secret_examples import PLAIN_WORDS
from cellarml.operators.forest_udf import NodeArrays
from cellarml.operators.training import node_table
from cellarml.workspace import run_path

ship_by_value(sys.modules[__name__].__name__)

MIN_LENGTH = 16
CONTEXT = 60
NOT_TOKEN = np.array([not (chr(b).isalnum() and b < 128 or chr(b) in "+/_-") for b in range(256)])
DIGIT = np.array([48 <= b <= 57 for b in range(256)])

#: Words that name a credential, and words of paths and texts that hold examples only.
CREDENTIAL_WORDS = frozenset("token secret key apikey password passwd pwd auth credential credentials bearer private access".split())
EXAMPLE_WORDS = frozenset("example sample dummy test tests fixture fixtures placeholder mock demo docs".split())

#: Names of credentials, those of passwords, and what can follow within a name.
CREDENTIAL = r"(?:token|credential|(?:\b|_|api|access|private|secret|signing|encryption|master|account)key|auth(?:orization)?)"
PASS = r"(?:secret|pass(?:word|wd|wort|phrase|code)?|pwd)"
REST = r"s?(?:[_-][a-z0-9_-]*|[0-9]*)[\"'`\]]*"
#: Beginnings that only issued keys have.
KEY_FORM = re.compile(r"(?:sk|pk|rk)[-_](?:live|test|proj|ant)[-_]|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|A[KS]IA[A-Z2-7]{16}|AIza|eyJ[\w-]{12}|npm_|hf_|shpat_")
#: What stands before a secret: a private key's first line and the lines after it, a bearer token's scheme, a credential's name.
KEY_BLOCK = re.compile(r"PRIVATE KEY(?: BLOCK)?-----[\sA-Za-z0-9+/=]*$")
BEARER = re.compile(r"(?i)\bbearer\s+[\"'`]?$")
ASSIGNED = re.compile(f"(?i)(?:{CREDENTIAL}|{PASS}){REST}" + r"\s*(?:=>|:=|[:=])\s*[\"'`]?$")
PASSWORD = re.compile(f"(?i){PASS}{REST}" + r"\s*(?:=>|:=|[:=])\s*[\"'`]?$")
#: The same in bytes: a name before its sign, and the value after it, quoted or up to white space.
NAME = re.compile(f"(?i)(?:{CREDENTIAL}|{PASS}){REST}\\s*$".encode())
VALUE = re.compile(
    rb"""(?i)[=>]?[ \t]*(?:(?:bearer|basic)[ \t]+)?(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|`([^`\n]+)`|["'`]?([^\s"'`]*[^\s"'`,;.)\]}]))"""
)
AFTER_BEARER = re.compile(rb"[Bb](?:earer|EARER)[ \t]+([A-Za-z0-9+/_.~-]{8,}=*)")
KEY_BODY = re.compile(rb"PRIVATE KEY(?: BLOCK)?-----(?:\s|\\n)+(?:[\w-]+: [^\n]*\s+)*((?:[A-Za-z0-9+/=]{40,}(?:\s|\\n)+)*[A-Za-z0-9+/=]{4,})")
#: Bytes after a sign in which its value is sought.
LONGEST = 4096
#: Identifiers in wide use that open nothing: UUIDs and times.
IDENTIFIER = re.compile(r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|\d{4}-?\d\d-?\d\d[T_-]?\d*Z?")

FEATURE_NAMES = (
    "length", "digits", "upper", "lower", "kind_changes", "distinct_characters", "entropy", "hex", "known_words",
    "credential_before", "assigned", "quoted", "example_near", "example_path", "path_depth", "word_pairs", "separators", "key_form",
)


@lru_cache(maxsize=4)
def word_pairs(known: frozenset[str]) -> frozenset[str]:
    """The pairs of letters that make up nine tenths of those in the words."""
    counts = Counter(a + b for word in sorted({*known, *PLAIN_WORDS}) for a, b in zip(word, word[1:]))
    left, pairs = 0.9 * sum(counts.values()), []
    for pair, n in counts.most_common():
        if left <= 0:
            break
        left -= n
        pairs.append(pair)
    return frozenset(pairs)


def describe(value: str, before: str, after: str, path: str, known: frozenset[str]) -> list[float]:
    """The forest's features of one candidate; ``known`` is a dictionary of lower-case words."""
    n = len(value)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in value]
    counts = [value.count(c) for c in set(value)]
    parts = re.findall(r"[a-z]{3,}", value.lower())
    covered = sum(len(p) for p in parts if p in known)
    near = re.findall(r"[a-z]+", (before + " " + after).lower())
    last = re.findall(r"[a-z]+", before.lower())[-3:]
    where = re.findall(r"[a-z]+", path.lower())
    runs = re.findall(r"[a-z]{2,}", value.lower())
    pairs = [a + b for run in runs for a, b in zip(run, run[1:])]
    usual = word_pairs(known)
    return [
        float(n),
        kinds.count("d") / n,
        kinds.count("u") / n,
        kinds.count("l") / n,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        len(counts) / n,
        -sum(c / n * math.log2(c / n) for c in counts),
        float(bool(re.fullmatch(r"[0-9a-fA-F]+", value))),
        covered / n,
        float(not CREDENTIAL_WORDS.isdisjoint(last)),
        float(bool(re.search(r"[:=]\s*[\"'`]?$", before))),
        float(before[-1:] in "\"'`" and before != ""),
        float(not EXAMPLE_WORDS.isdisjoint(near)),
        float(not EXAMPLE_WORDS.isdisjoint(where)),
        float(path.count("/")),
        sum(p in usual for p in pairs) / max(1, len(pairs)),
        sum(c in "-_/ " for c in value) / n,
        float(bool(KEY_FORM.match(value) or KEY_BLOCK.search(before) or BEARER.search(before))),
    ]


def certain_label(value: str, before: str, known: frozenset[str]) -> float | None:
    """1 for what is surely a secret, 0 for what is surely harmless, None for the rest."""
    mixed = re.search("[0-9]", value) and re.search("[a-zA-Z]", value)
    if KEY_FORM.match(value) or KEY_BLOCK.search(before):
        return 1.0
    if mixed and (BEARER.search(before) or ASSIGNED.search(before) and len(value) >= MIN_LENGTH or PASSWORD.search(before)):
        return 1.0
    if BEARER.search(before) or ASSIGNED.search(before):
        return None
    parts = re.findall("[a-z]+", value.lower())
    if not parts and re.fullmatch("[0-9+/_-]+", value) or IDENTIFIER.fullmatch(value) or parts and all(p in known for p in parts):
        return 0.0
    return None


def candidates(column: pa.Array) -> Iterator[tuple[int, int, int, str, str, str]]:
    """(row, start, end, value, text before, text after) of each candidate; start and end count UTF-8 bytes."""
    for first_row, rows, data in text_blocks(column):
        starts, ends, _ = split_words(data, rows, NOT_TOKEN)
        digits = np.concatenate(([0], np.cumsum(DIGIT[data])))
        long = ends - starts >= MIN_LENGTH
        spans = []
        for start, end, digit in zip(starts[long].tolist(), ends[long].tolist(), (digits[ends] > digits[starts])[long].tolist()):
            if digit or KEY_FORM.match(data[start:end].tobytes().decode()):
                spans.append((start, end))
        spans += _introduced(data, rows)
        last = 0
        for start, end in sorted(spans, key=lambda x: (x[0], -x[1])):
            if start < last:
                continue  # part of the candidate before
            last = end
            row = int(np.searchsorted(rows, start, side="right")) - 1
            low, high = int(rows[row]), int(rows[row + 1])
            part = lambda a, b: data[max(low, a) : min(high, b)].tobytes().decode(errors="ignore")
            yield first_row + row, start - low, end - low, part(start, end), part(start - CONTEXT, start), part(end, end + CONTEXT)


def _introduced(data: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each value that is assigned to the name of a credential or follows "Bearer", and of private keys."""
    signs = np.flatnonzero((data == ord(":")) | (data == ord("=")))
    row_of = np.searchsorted(rows, signs, side="right") - 1
    for sign, low, high in zip(signs.tolist(), rows[row_of].tolist(), rows[row_of + 1].tolist()):
        if NAME.search(data[max(low, sign - CONTEXT) : sign].tobytes()):
            stop = min(high, sign + LONGEST)
            if m := VALUE.match(data[sign + 1 : stop].tobytes()):
                group = m.lastindex
                start, end = m.span(group)
                while end < stop - sign - 1 and data[sign + 1 + end] & 0xC0 == 0x80:
                    end += 1  # the rest of a character
                yield sign + 1 + start, sign + 1 + end
    text = data.tobytes()
    for place in (AFTER_BEARER, KEY_BODY):
        for m in place.finditer(text):
            end = int(rows[np.searchsorted(rows, m.start(), side="right")])  # the next text follows without a gap
            if m.start(1) < end:
                yield m.start(1), min(m.end(1), end)


def find_candidates(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, start, end, value, before, after, path) of every candidate in every document."""
    id_type = docs.schema[doc_id].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found := list(candidates(batch.column("text"))):
                rows, *columns = zip(*found)
                taken = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(taken), *map(pa.array, columns), batch.column("path").take(taken)],
                    names=[doc_id, "start", "end", "value", "before", "after", "path"],
                )

    schema = f"`{doc_id}` {id_type}, start long, end long, value string, before string, after string, path string"
    where = F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path")
    return docs.select(F.col(doc_id), F.col(text).alias("text"), where).mapInArrow(scan, schema)


def certain_findings(docs: DataFrame, path: str, known: frozenset[str], text: str = "text") -> DataFrame:
    """(label, features) of the candidates whose nature a rule can tell."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, features = [], []
            for row, _, _, value, before, after in candidates(batch.column("text")):
                label = certain_label(value, before, known)
                if label is not None:
                    labels.append(label)
                    features.append(describe(value, before, after, batch.column("path")[row].as_py(), known))
            columns = [pa.array(labels, pa.float64()), pa.array(features, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["label", "features"])

    where = F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path")
    return docs.select(F.col(text).alias("text"), where).mapInArrow(scan, "label double, features array<double>")


class SecretModel:
    """Forest and dictionary; a forest of None counts every candidate as a secret."""

    def __init__(self, forest: NodeArrays | None, known: frozenset[str]):
        self.forest, self.known = forest, known

    def scores(self, features: list[list[float]]) -> np.ndarray:
        """Share of trees that call each candidate a secret."""
        if self.forest is None or not features:
            return np.ones(len(features))
        votes = self.forest.votes(np.array(features))
        return votes[:, self.forest.classes == 1].sum(axis=1) / votes.sum(axis=1)


#: Thresholds at which the forest may split a feature.
THRESHOLDS = 31
#: Part of all splits that a node of a tree chooses from.
SPLITS_TRIED = 0.2


def possible_splits(examples: DataFrame) -> list[tuple[int, float]]:
    """(feature, threshold) of every split that a forest may use, by the values and weights of all (features, weight) rows.

    Thresholds lie between values. Where there are too many values, each
    threshold parts off an equal weight of what is left, so rare values have theirs too.
    Values count to two decimals, which bounds how many there are.
    """
    value = F.round("col", 2).alias("value")
    counted = examples.select("weight", F.posexplode("features")).groupBy("pos", value).agg(F.sum("weight").alias("weight"))
    of_feature: dict[int, list[tuple[float, float]]] = {}
    for r in counted.orderBy("pos", "value").collect():
        of_feature.setdefault(r["pos"], []).append((r["value"], r["weight"]))
    splits = []
    for feature, values in of_feature.items():
        rest, since, free = sum(weight for _, weight in values), 0.0, THRESHOLDS
        for (value, weight), (following, _) in zip(values, values[1:]):
            since += weight
            if len(values) <= THRESHOLDS + 1 or free and since >= rest / (free + 1):
                splits.append((feature, (value + following) / 2))
                rest, since, free = rest - since, 0.0, free - 1
    return splits


def train_secret_model(examples: DataFrame, known: frozenset[str] = frozenset(), trees: int = 40, depth: int = 9) -> SecretModel:
    """Fit the forest on (features, label), where label 1 is a secret; both labels weigh the same, however many rows they have.

    Within a label, rows weigh as much as their ``weight`` says, if there is such a column.
    ``known`` is the dictionary that the features were made with. Without
    examples of each label, or any difference between examples, every candidate counts as a secret, the safe side.

    Spark's forest takes the thresholds of numbers from a sample of the rows, which
    can miss rare values. So it gets the answers to ``possible_splits``, yes or no, which need no thresholds.
    """
    own = F.col("weight") if "weight" in examples.columns else F.lit(1.0)
    totals = {r["label"]: r["total"] for r in examples.groupBy("label").agg(F.sum(own).alias("total")).collect()}
    if len(totals) < 2:
        return SecretModel(None, known)
    weight = own * F.when(F.col("label") == 1, 1 / totals[1.0]).otherwise(1 / totals[0.0]) * sum(totals.values())
    rows = examples.select("features", "label", weight.alias("weight"))
    splits = possible_splits(rows)
    if not splits:
        return SecretModel(None, known)
    asked = F.array(*[F.struct(F.lit(feature).alias("feature"), F.lit(threshold).alias("threshold")) for feature, threshold in splits])
    answers = F.transform(asked, lambda split: (F.get("features", split["feature"]) > split["threshold"]).cast("double"))
    yes_or_no = {"ml_attr": {"attrs": {"binary": [{"idx": k} for k in range(len(splits))]}, "num_attrs": len(splits)}}
    rows = rows.select(array_to_vector(answers).alias("features", metadata=yes_or_no), "label", "weight")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, weightCol="weight", featureSubsetStrategy=str(SPLITS_TRIED))
    path = run_path(examples.sparkSession, "secret-forest")
    forest.fit(rows).write().save(path)
    nodes: dict[int, dict] = {}
    for r in node_table(examples.sparkSession.read.parquet(f"{path}/data")).collect():  # bounded by trees and depth
        feature, threshold = (None, None) if r["is_leaf"] else splits[r["feature"]]
        below, above = (r["left_id"], r["right_id"]) if r["threshold"] == 0 else (r["right_id"], r["left_id"])  # the answer that goes left
        nodes.setdefault(r["tree_id"], {})[r["node_id"]] = (feature, threshold, below, above, r["prediction"])
    return SecretModel(NodeArrays(list(nodes.values())), known)


def scan_secrets(docs: DataFrame, model: SecretModel, path: str, text: str = "text", least: float = 0.5, mask: str = "[secret]") -> DataFrame:
    """The documents with each secret in their text replaced by ``mask``, and what was found.

    Added are ``n_candidates``, ``n_secrets``, ``secret_score``, the highest
    score of a candidate (0 without any), and ``secrets``, a list of start, end
    (in bytes of the original text) and score of those at or above ``least``;
    input columns of these names are replaced. Null texts stay null.
    """
    spans = "array<struct<start:bigint,end:bigint,score:double>>"
    added = {"n_candidates": "long", "n_secrets": "long", "secret_score": "double", "secrets": spans}
    rows = docs.select(*other_columns(docs, list(added)))
    names = [*rows.columns, *added]
    text_at, path_at = rows.columns.index(text), rows.columns.index(path)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            texts, paths = batch.column(text_at), batch.column(path_at)
            found = list(candidates(texts))
            scores = model.scores([describe(v, b, a, str(paths[row].as_py() or ""), model.known) for row, _, _, v, b, a in found])
            n, best, secrets = [0] * len(texts), [0.0] * len(texts), [[] for _ in range(len(texts))]
            for (row, start, end, *_), score in zip(found, scores.tolist()):
                n[row] += 1
                best[row] = max(best[row], score)
                if score >= least:
                    secrets[row].append({"start": start, "end": end, "score": score})
            changed = [row for row in range(len(texts)) if secrets[row]]
            if changed:
                new = pa.array([_masked(texts[row].as_py(), secrets[row], mask) for row in changed], texts.type)
                texts = pa.compute.replace_with_mask(texts, pa.array(np.isin(np.arange(len(texts)), changed)), new)
            columns = batch.columns[:text_at] + [texts] + batch.columns[text_at + 1 :]
            facts = [pa.array(n, pa.int64()), pa.array([len(s) for s in secrets], pa.int64()), pa.array(best), pa.array(secrets, kind)]
            yield pa.RecordBatch.from_arrays(columns + facts, names=names)

    new = [T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in added.items()]
    return rows.mapInArrow(scan, T.StructType(rows.schema.fields + new))


def _masked(text: str, spans: list[dict], mask: str) -> str:
    data, out, at = text.encode(), [], 0
    for s in spans:
        out += [data[at : s["start"]], mask.encode()]
        at = s["end"]
    return b"".join([*out, data[at:]]).decode()
