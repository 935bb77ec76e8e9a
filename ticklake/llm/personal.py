"""Personal data: fixed patterns, and what a skip-chain conditional random field adds.

Patterns find e-mail addresses, IP addresses, card and phone numbers. The random field labels all
tokens that hold a digit or an at sign. Its factors are the token's shape, the word before it, the
label of the token next to it, and, across the whole document, the label of one token with the same
digits or letters: the first that a pattern matched, or else the first. So a label is two steps from
every repeat, however many there are. Loopy message passing makes these agree, so that a part of a
phone number that stands alone later in the text is found as well. What patterns found is fixed.

The factors are trained apart from each other, by counting labels over all documents. A token that
no pattern matches but that repeats a matched one counts as unlabelled.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

KINDS = ["email", "ip", "card", "phone"]
LABELS = 1 + len(KINDS)  # 0 is no personal data
BUCKETS = 4096
DAMPING = 0.5
SETTLED = 1e-3
MIN_REPEATED = 5

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
_SIGNS = ".,;:!?()[]{}<>\"'"
_SHAPE = str.maketrans({c: "9" for c in "0123456789"} | {c: "a" for c in _LOCAL[:26]} | {c: "A" for c in _LOCAL[26:52]})

Span = tuple[int, int, int]
"""Kind, start and end in code points."""


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind that do not overlap; a match that fails its check is dropped."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(_LOCAL))
        match = _DOMAIN.match(text, at) if start < at else None
        last = match.end() if match else at
        if match:
            spans.append((0, start, last))
        at = text.find("@", max(last, at + 1))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            spans.append((3, *match.span()))
    return spans


class Graph(NamedTuple):
    """Tokens of a batch of texts, with what patterns say and how tokens hang together."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray
    before: np.ndarray
    label: np.ndarray
    """Kind + 1 of the pattern match that covers a token, else 0."""
    repeats_match: np.ndarray
    """Whether a token without a label repeats one that has a label."""
    chain: np.ndarray
    skip: np.ndarray
    """Pairs of tokens: next to each other, and with equal content, of which the first is the hub."""


def _bucket(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "replace")) % BUCKETS


def _content(token: str) -> str:
    digits = "".join(c for c in token if "0" <= c <= "9")
    return digits if len(digits) >= MIN_REPEATED else token.lower()


def build_graph(texts: list[str], spans: list[list[Span]]) -> Graph:
    rows, chain, skip, repeats = [], [], [], []
    for i, (text, found) in enumerate(zip(texts, spans)):
        found, hub, labelled, end, k = sorted(found, key=lambda s: s[1]), {}, set(), -9, 0
        first = len(rows)
        for match in _TOKEN.finditer(text):
            raw = match[0]
            token = raw.strip(_SIGNS)
            start = match.start() + raw.find(token)
            if not token:
                continue
            while k < len(found) and found[k][2] <= start:
                k += 1
            label = found[k][0] + 1 if k < len(found) and found[k][1] < start + len(token) else 0
            content, n = _content(token), len(rows)
            if match.start() <= end + 1:
                chain.append((n - 1, n))
            if content not in hub or label and content not in labelled:
                hub[content] = n
            if label:
                labelled.add(content)
            words = text[max(0, match.start() - 40) : match.start()].split()
            shape = re.sub(r"a+", "a", re.sub(r"A+", "A", token[:64].translate(_SHAPE)))
            rows.append((i, start, start + len(token), _bucket(shape), _bucket(words[-1].lower() if words else ""), label))
            repeats.append(content)
            end = match.end()
        for n in range(first, len(rows)):
            if hub[repeats[n]] != n and len(repeats[n]) >= MIN_REPEATED:
                skip.append((hub[repeats[n]], n))
            repeats[n] = rows[n][5] == 0 and repeats[n] in labelled
    columns = np.array(rows, np.int64).reshape(-1, 6).T
    pairs = lambda found: np.array(found, np.int64).reshape(-1, 2)
    return Graph(*columns, np.array(repeats, bool), pairs(chain), pairs(skip))


def _counts(graph: Graph) -> Counter:
    """How often each (factor, value, label) occurs; factors are shape, word before, chain and skip."""
    sure = ~graph.repeats_match
    found = Counter()
    for factor, values in enumerate((graph.shape, graph.before)):
        found.update((factor, v, y) for v, y in zip(values[sure].tolist(), graph.label[sure].tolist()))
    for factor, pairs in ((2, graph.chain), (3, graph.skip)):
        pairs = pairs[sure[pairs].all(axis=1)]
        found.update((factor, a, b) for a, b in graph.label[pairs].tolist())
    return found


class Factors(NamedTuple):
    """Log potentials of each label by shape and by word before, and of pairs of labels."""

    shape: np.ndarray
    before: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _factors(rows: list[tuple]) -> Factors:
    tables = [np.zeros((n, LABELS)) for n in (BUCKETS, BUCKETS, LABELS, LABELS)]
    for factor, value, label, n in rows:
        tables[factor][value, label] += n
    share = tables[0].sum(axis=0) + 1
    share = share / share.sum()
    by_value = [np.log((t + share) / (t.sum(axis=1, keepdims=True) + 1)) for t in tables[:2]]
    by_pair = []
    for table in tables[2:]:
        table = table + table.T + np.eye(LABELS) + 0.01
        own = table.sum(axis=1)
        by_pair.append(np.log(table * table.sum() / np.outer(own, own)))
    return Factors(by_value[0], by_value[1] - np.log(share), *by_pair)


def token_labels(graph: Graph, factors: Factors) -> np.ndarray:
    """Most likely label of each token after loopy message passing over all texts at once.

    A text's messages are passed until they settle. Should they swing for ever, they end after as
    many rounds as the text has tokens, which is as far as a label can travel, and a few to damp.
    """
    own = factors.shape[graph.shape] + factors.before[graph.before]
    fixed = graph.label > 0
    own[fixed] = -1e9  # more than the messages of all repeats together
    own[fixed, graph.label[fixed]] = 0.0
    pairs = np.concatenate([graph.chain, graph.skip])
    source, target = np.r_[pairs[:, 0], pairs[:, 1]], np.r_[pairs[:, 1], pairs[:, 0]]
    back = np.r_[np.arange(len(pairs)) + len(pairs), np.arange(len(pairs))]
    potential = np.concatenate([np.repeat(t[None], len(p), 0) for t, p in ((factors.chain, graph.chain), (factors.skip, graph.skip))])
    potential = np.concatenate([potential, potential])
    message = np.zeros((len(source), LABELS))
    belief = own.copy()
    text = graph.text[source]
    rounds_left = np.bincount(graph.text) + 20
    moving = np.arange(len(source))
    while len(moving):
        sent = np.logaddexp.reduce((belief[source[moving]] - message[back[moving]])[:, :, None] + potential[moving], axis=1)
        sent -= np.logaddexp.reduce(sent, axis=1, keepdims=True)
        change = (1 - DAMPING) * (sent - message[moving])
        message[moving] += change
        np.add.at(belief, target[moving], change)
        rounds_left -= 1
        unsettled = np.zeros(len(rounds_left), bool)
        unsettled[text[moving[np.abs(change).max(axis=1) > SETTLED]]] = True
        moving = moving[(unsettled & (rounds_left > 0))[text[moving]]]
    return belief.argmax(axis=1)


def _added_spans(graph: Graph, factors: Factors, n_texts: int) -> list[list[Span]]:
    """Tokens that only the random field labels; neighbours of one kind make one span."""
    added: list[list[Span]] = [[] for _ in range(n_texts)]
    labels = token_labels(graph, factors) if len(graph.text) else []
    chained = set(graph.chain[:, 1].tolist())
    last = -2
    for n in np.flatnonzero((np.asarray(labels) > 0) & (graph.label == 0)).tolist():
        own, kind = added[graph.text[n]], int(labels[n]) - 1
        if last == n - 1 and n in chained and own and own[-1][0] == kind:
            own[-1] = (kind, own[-1][1], int(graph.end[n]))
        else:
            own.append((kind, int(graph.start[n]), int(graph.end[n])))
        last = n
    return added


def _texts(column: pa.Array) -> list[str]:
    return [text or "" for text in column.to_pylist()]


def learn_factors(docs: DataFrame) -> Factors:
    """Count labels over all documents; there are as many counts as buckets and labels, at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _texts(batch["text"])
            found = _counts(build_graph(texts, [pattern_spans(text) for text in texts]))
            columns = zip(*((*key, n) for key, n in found.items())) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["factor", "value", "label", "n"])

    counts = docs.select("text").mapInArrow(count, "factor long, value long, label long, n long")
    return _factors([tuple(r) for r in counts.groupBy("factor", "value", "label").agg(F.sum("n")).collect()])


_SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
)


def _finder(docs: DataFrame, factors: Factors) -> Callable[[list[str]], list[list[list[Span]]]]:
    """A function for executors: the spans of each text that patterns find, and those the random field adds."""
    sent = docs.sparkSession.sparkContext.broadcast(tuple(factors))

    def find(texts: list[str]) -> list[list[list[Span]]]:
        fixed = [pattern_spans(t) for t in texts]
        added = _added_spans(build_graph(texts, fixed), Factors(*sent.value), len(texts))
        return [[sorted(spans) for spans in side] for side in (fixed, added)]

    return find


def with_personal_data(docs: DataFrame, factors: Factors) -> DataFrame:
    """Add `pattern_spans` and `added_spans`, each a list of (kind, start, end) in code points.

    Spans are ordered by kind and start. Null and empty texts have none.
    """
    spans_of = _finder(docs, factors)
    result = StructType([StructField("pattern_spans", _SPANS), StructField("added_spans", _SPANS)])

    @F.arrow_udf(result)
    def find(text: pa.Array) -> pa.Array:
        listed = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        columns = [pa.array([listed(s) for s in side], kind) for side in spans_of(_texts(text))]
        return pa.StructArray.from_arrays(columns, names=["pattern_spans", "added_spans"])

    found = docs.withColumn("__found", find("text"))
    return found.select("*", "__found.pattern_spans", "__found.added_spans").drop("__found")


def _replaced(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


@F.arrow_udf(StringType())
def redacted(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Texts with each span replaced by its kind in brackets; overlapping spans become one."""
    rows = zip(text.to_pylist(), first.to_pylist(), second.to_pylist())
    return pa.array([_replaced(t, [(s["kind"], s["start"], s["end"]) for s in a + b]) for t, a, b in rows], pa.string())


def without_personal_data(docs: DataFrame, factors: Factors) -> DataFrame:
    """Replace personal data in `text` as `redacted` does, found and replaced in one pass over the texts.

    With the two apart, each task would hold two Python workers.
    """
    spans_of = _finder(docs, factors)

    @F.arrow_udf(StringType())
    def clean(text: pa.Array) -> pa.Array:
        rows = zip(text.to_pylist(), *spans_of(_texts(text)))
        return pa.array([_replaced(t, [(KINDS[k], start, end) for k, start, end in a + b]) for t, a, b in rows], pa.string())

    return docs.withColumn("text", clean("text"))


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts and places of personal data."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_personal_data(docs, learn_factors(docs)).drop("text")
    place = F.array(*[F.lit(kind) for kind in KINDS])
    keyed = F.transform(
        F.concat("pattern_spans", "added_spans"),
        lambda s: F.struct(F.array_position(place, s["kind"]).alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    found = found.withColumn("all_spans", F.array_sort(keyed))
    kinds = F.transform("all_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_written("pattern_spans"), 256).alias("base_sha256"), _written("all_spans").alias("spans")
    )
