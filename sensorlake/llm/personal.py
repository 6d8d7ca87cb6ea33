"""Personal data in texts: fixed patterns, and a skip-chain random field that finds their variants."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import read_table

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats keep long runs of digits from being read again and again.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,}+")
NOT_DIGIT = re.compile(r"[^0-9]+")

SPAN = "array<struct<kind:int,start:int,end:int>>"
SHAPES = 512
ROUNDS = 20
CERTAIN = 20.0
# How far a span's shape and each of its neighbours may speak against a label.  Together they stay
# below what one mention alike says for it, log(99), however many spans were counted.
SHAPE_LIMIT = 2.0
NEIGHBOUR_LIMIT = 1.0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and LOCAL.match(text[start - 1]):
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            last = found.end()
        at = text.find("@", max(at + 1, last))


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of each email address, IP address, payment card and phone number."""
    found = [(0, a, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
            found.append((1, m.start(), m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((2, m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((3, m.start(), m.end()))
    return found


def _nodes(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans found, and others in the text that may be personal data: long numbers, and
    the names of the email addresses where they stand alone."""
    taken = np.zeros(len(text) + 1, bool)
    for _, a, b in base:
        taken[a:b] = True
    more = {(m.start(), m.end()) for m in NUMBER.finditer(text)}
    names = {text[a:b].split("@")[0] for kind, a, b in base if kind == 0}
    for m in LOCAL.finditer(text) if any(text.count(x) > 1 for x in names) else ():
        if m[0].rstrip(".") in names:
            more.add((m.start(), m.start() + len(m[0].rstrip("."))))
    return sorted(base + [(NONE, a, b) for a, b in more if not taken[a:b].any()], key=lambda x: x[1:])


def _likeness(span: str) -> str:
    """What similar mentions share: the name of an address, or the last ten digits of a number."""
    digits = NOT_DIGIT.sub("", span)
    return digits[-10:] if len(digits) >= 7 and "@" not in span else span.split("@")[0].lower()


def _shape(span: str) -> int:
    digits, marks = sum(map(str.isdigit, span)), len({*span} - {*"0123456789"})
    return min(digits, 31) * 16 + min(marks, 7) * 2 + ("@" in span)


def _edges(text: str, nodes: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Neighbours (0) and mentions alike (1): the nearest earlier one, or for a span that no pattern found, one that a pattern did."""
    keys = [_likeness(text[a:b]) for _, a, b in nodes]
    known = {key: i for i, (key, node) in enumerate(zip(keys, nodes)) if node[0] < NONE}
    seen: dict[tuple[str, bool], int] = {}
    for i, key in enumerate(keys):
        if i:
            yield 0, i - 1, i
        found = nodes[i][0] < NONE
        alike = seen.get((key, found)) if found or key not in known else known[key]
        if alike is not None:
            yield 1, alike, i
        seen[key, found] = i


def _texts(column: pa.Array) -> Iterator[str]:
    return (x.as_py() or "" for x in column)


def train(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log-potentials of labels by shape and of label pairs by kind of edge.

    Both are smoothed counts over every document, with the patterns' own
    findings as labels; two small tables of fixed size come back.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes, pairs = np.zeros((SHAPES, NONE + 1)), np.zeros((2, NONE + 1, NONE + 1))
        for batch in batches:
            for text in _texts(batch.column(0)):
                base = pattern_spans(text)
                nodes = _nodes(text, base) if base else []
                for kind, a, b in nodes:
                    shapes[_shape(text[a:b]), kind] += 1
                for skip, i, j in _edges(text, nodes):
                    pairs[skip, nodes[i][0], nodes[j][0]] += 1
        flat = np.concatenate([shapes.ravel(), pairs.ravel()])
        at = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], ["at", "n"])

    found = docs.select("text").mapInArrow(count, "at long, n double").groupBy("at").agg(F.sum("n")).collect()
    flat = np.ones(SHAPES * (NONE + 1) + 2 * (NONE + 1) ** 2)
    for at, n in found:
        flat[at] += n
    shapes, pairs = flat[: SHAPES * (NONE + 1)].reshape(SHAPES, -1), flat[SHAPES * (NONE + 1) :].reshape(2, NONE + 1, -1)
    expected = pairs.sum(2, keepdims=True) * pairs.sum(1, keepdims=True) / pairs.sum((1, 2), keepdims=True)
    lift = np.clip(np.log(pairs / expected), -NEIGHBOUR_LIMIT / 2, NEIGHBOUR_LIMIT / 2)
    # Mentions alike carry one label; how surely is the share of pairs that agree, as if 99 of 100 had before.
    alike = pairs[1, :NONE, :NONE] - 1
    agree = (np.trace(alike) + 99) / (alike.sum() + 100)
    lift[1] = np.where(np.eye(NONE + 1) > 0, np.log(max(agree, 0.5) / (1 - min(agree, 0.99))), 0)
    own = np.log(shapes / shapes.sum(1, keepdims=True))
    return np.maximum(own, own.max(1, keepdims=True) - SHAPE_LIMIT), lift


def label(text: str, nodes: list[tuple[int, int, int]], shapes: np.ndarray, lift: np.ndarray) -> np.ndarray:
    """Most likely label of each node by loopy message passing; found spans keep theirs."""
    own = np.array([shapes[_shape(text[a:b])] for _, a, b in nodes])
    fixed = np.array([kind for kind, _, _ in nodes])
    # The patterns find all cards and IP addresses; a number too long or short for a phone is none either.
    for i in np.flatnonzero(fixed == NONE):
        digits = len(NOT_DIGIT.sub("", text[nodes[i][1] : nodes[i][2]]))
        own[i, [1, 2] if 7 <= digits <= 15 else [1, 2, 3]] = -CERTAIN
    own[fixed < NONE] = -CERTAIN
    own[fixed < NONE, fixed[fixed < NONE]] = 0
    edges = np.array([*_edges(text, nodes)]).reshape(-1, 3)
    pair = np.concatenate([lift[edges[:, 0]], lift[edges[:, 0]].transpose(0, 2, 1)])
    source, target = np.concatenate([edges[:, 1:], edges[:, :0:-1]]).T
    back = np.roll(np.arange(len(source)), len(edges))
    sent = np.zeros((len(source), NONE + 1))
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, sent)
        new = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + pair, 1)
        new -= np.logaddexp.reduce(new, 1)[:, None]
        if np.abs(new - sent).max(initial=0) < 1e-4:
            break
        sent = (new + sent) / 2
    belief = own.copy()
    np.add.at(belief, target, sent)
    return np.where(fixed < NONE, fixed, belief.argmax(1))


def personal_spans(text: Column | str, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """Spans found by the patterns (``base``) and all spans (``spans``) of a text, in code points.

    Both are ordered by kind, then start.  In texts with personal data, a long
    number or the name of an address is added when the field finds that it
    stands for the same thing as a mention found by a pattern, for example a
    phone number without its country code.  A null text has no spans.
    """
    shapes, lift = model

    def of(texts: pa.Array) -> pa.Array:
        rows = []
        for text in _texts(texts):
            base = pattern_spans(text)
            nodes = _nodes(text, base) if base else []
            found = base
            if len(nodes) > len(base):
                found = [(int(k), a, b) for k, (_, a, b) in zip(label(text, nodes, shapes, lift), nodes) if k < NONE]
            rows.append({k: [dict(zip(("kind", "start", "end"), x)) for x in sorted(v)] for k, v in (("base", base), ("spans", found))})
        kind = pa.list_(pa.struct([(x, pa.int32()) for x in ("kind", "start", "end")]))
        return pa.array(rows, pa.struct([("base", kind), ("spans", kind)]))

    return F.arrow_udf(of, f"base {SPAN}, spans {SPAN}")(text)


def redact(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets; other texts stay as they are."""
    shapes, lift = model

    def of(texts: pa.Array) -> pa.Array:
        cleaned = []
        for value in texts:
            text = value.as_py()
            base = pattern_spans(text or "")
            nodes = _nodes(text, base) if base else []
            labels = label(text, nodes, shapes, lift) if len(nodes) > len(base) else [x[0] for x in nodes]
            parts, at = [], 0
            for kind, (_, a, b) in zip(labels, nodes):
                if kind < NONE and b > at:
                    parts += [text[at : max(a, at)], f"[{KINDS[kind].upper()}]"]
                    at = b
            cleaned.append("".join([*parts, text[at:]]) if parts else text)
        return pa.array(cleaned, pa.string())

    return docs.withColumn("text", F.arrow_udf(of, "string")("text"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the patterns' findings, and all spans."""
    docs = read_table(spark, base, "documents")
    found = docs.select("doc_id", personal_spans("text", train(docs)).alias("found"))
    names = F.array(*map(F.lit, KINDS))
    joined = {
        x: F.array_join(F.transform(f"found.{x}", lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")
        for x in ("base", "spans")
    }
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(found.base, s -> s.kind = {k})) AS long)").alias(f"n_{x}") for k, x in enumerate(KINDS)),
        F.sha2(joined["base"], 256).alias("base_sha256"),
        joined["spans"].alias("spans"),
    )
