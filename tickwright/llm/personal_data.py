"""Personal data in texts: fixed patterns, and a skip-chain conditional random field.

The patterns find e-mail and IP addresses, payment cards and phone numbers that
stand clear of other text. The random field labels every token with a digit or
an ``@``. Its potentials are learned from the corpus, with the patterns' finds
as labels: what a token's shape says, and which kinds follow each other. Tokens
that repeat, or end in the same digits, share a further potential over any
distance, and loopy message passing settles the labels of a document together.
So a number that the patterns miss in one place is found by its shape, or by
the place where they see it.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.texts import documents, text_function

KINDS = ["email", "ip", "card", "phone"]
_LABELS = [*KINDS, "none"]
_NONE = len(KINDS)

# An address is found from its @, then to the left; a number from its first digit.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_DOTTED = re.compile(r"[0-9][0-9.]*+")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"[0-9@]\S*")
_RUNS = re.compile(r"[0-9]+|[^\W\d_]+")
_NOT_DIGIT = re.compile(r"[^0-9]")

MOST_SHAPES = 50_000
SAME_TOKEN = 3.0  # log potential of equal labels on repeated or similar tokens
SEEN = 12.0  # log potential of a label that the patterns give
ROUNDS = 8
SURE = 0.9  # least belief in a span that the patterns don't find


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for match in _DOMAIN.finditer(text):
        start = at = match.start()
        while start > last and not _LOCAL.match(text, start - 1):
            start -= 1
        if start < at:
            last = match.end()
            yield start, last


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then by kind; each kind's don't overlap."""
    if not _MARKED.search(text):
        return []
    spans = [Span(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    for run in _DOTTED.finditer(text):
        for match in _IP.finditer(text, *run.span()) if run[0].count(".") >= 3 else ():
            if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
                spans.append(Span(match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = _NOT_DIGIT.sub("", match[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(Span(match.start(), 2, match.end()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            spans.append(Span(match.start(), 3, match.end()))
    return sorted(spans)


def shape(token: str) -> str:
    """A token's outline: digit runs by length, letter runs as ``a``, and whether a long number passes Luhn."""
    outline = _RUNS.sub(lambda m: f"{min(len(m[0]), 20)}" if m[0][0] in "0123456789" else "a", token[:80])
    digits = _NOT_DIGIT.sub("", token[:80])
    return outline[:24] + ("*" if 12 <= len(digits) <= 19 and passes_luhn(digits) else "")


class Token(NamedTuple):
    start: int
    end: int
    label: int  # of the pattern's span over it
    chained: bool  # follows the token before it with one character between
    shape: str


def tokens_of(text: str, spans: list[Span]) -> list[Token]:
    """Tokens with a digit or an @, without the punctuation around them."""
    found: list[Token] = []
    by_end = sorted(spans, key=lambda s: s.end)
    ends, last = [s.end for s in by_end], -2
    for match in _TOKEN.finditer(text):
        first = match.start()
        while first > 0 and not text[first - 1].isspace():
            first -= 1
        end = first + len(text[first : match.end()].rstrip(".,;:!?"))
        start = end - len(text[first:end].lstrip("\"'<[{"))
        if start >= end:
            continue
        k = bisect_left(ends, start + 1)
        label = by_end[k].kind if k < len(ends) and by_end[k].start < end else _NONE
        found.append(Token(start, end, label, last == first - 1, shape(text[start:end])))
        last = match.end()
    return found


class Potentials(NamedTuple):
    """Log potentials: of labels by token shape, and of labels of neighbours."""

    shapes: dict[str, np.ndarray]
    unknown: np.ndarray
    chain: np.ndarray


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            before = None
            for token in tokens_of(text, pattern_spans(text)):
                counts[token.shape, -1, token.label] += 1
                if token.chained and before is not None:
                    counts["", before, token.label] += 1
                before = token.label
        if len(counts) > 4 * MOST_SHAPES:
            yield _rows(counts)
            counts.clear()
    yield _rows(counts)


def _rows(counts: Counter) -> pd.DataFrame:
    rows = [(*key, n) for key, n in counts.items()]
    return pd.DataFrame(rows, columns=["shape", "before", "label", "n"])


def learn_potentials(texts: DataFrame) -> Potentials:
    """Potentials from all rows of ``text``, labelled by the fixed patterns.

    A shape counts if it has more than one in 50,000 of the tokens, so no more
    than so many reach the driver. All other tokens share one potential.
    """
    counted = (
        texts.select("text")
        .where(F.col("text").rlike("[0-9@]"))
        .mapInPandas(_count, "shape string, before int, label int, n long")
        .groupBy("shape", "before", "label")
        .agg(F.sum("n").alias("n"))
    )
    labels = [F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)) for k in range(len(_LABELS))]
    by_shape = counted.groupBy("shape", "before").agg(F.array(*labels).alias("n"), F.sum("n").alias("total"))
    tokens = counted.where("before = -1").agg(F.sum("n")).first()[0] or 0
    rows = by_shape.where((F.col("before") >= 0) | (F.col("total") > tokens / MOST_SHAPES)).collect()
    prior = np.array([0.02, 0.02, 0.02, 0.02, 0.92])
    chain = np.ones((len(_LABELS), len(_LABELS)))
    shapes = {}
    for row in rows:
        if row["before"] >= 0:
            chain[row["before"]] += row["n"]
        else:
            shapes[row["shape"]] = np.log((np.array(row["n"]) + prior) / (row["total"] + 1))
    # Against what each label's share gives by chance, and damped, as the shapes know most of it already.
    expected = np.outer(chain.sum(1), chain.sum(0)) / chain.sum()
    return Potentials(shapes, np.log(prior), 0.5 * np.log(chain / expected))


def _similar(text: str, tokens: list[Token]) -> list[tuple[int, int]]:
    """Pairs of tokens that repeat or share their last seven digits, each with the one before it."""
    last: dict[str, int] = {}
    edges = []
    for k, token in enumerate(tokens):
        word = text[token.start : token.end]
        digits = _NOT_DIGIT.sub("", word)
        key = word.lower() if "@" in word or len(digits) < 7 else digits[-7:]
        if len(key) >= 7:
            if key in last:
                edges.append((last[key], k))
            last[key] = k
    return edges


def beliefs(unary: np.ndarray, edges: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    """Marginals by loopy message passing; ``pairwise[e]`` are edge e's log potentials."""
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    weights = np.concatenate([pairwise, pairwise.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(edges))
    messages = np.zeros((len(source), unary.shape[1]))
    total = unary.copy()
    for _ in range(ROUNDS if len(source) else 0):
        sent = (total[source] - messages[back])[:, :, None] + weights
        top = sent.max(1, keepdims=True)
        new = top[:, 0] + np.log(np.exp(sent - top).sum(1))
        messages = 0.3 * messages + 0.7 * (new - new.max(1, keepdims=True))
        total = unary.copy()
        np.add.at(total, target, messages)
    scaled = np.exp(total - total.max(1, keepdims=True))
    return scaled / scaled.sum(1, keepdims=True)


def field_spans(text: str, known: list[Span], potentials: Potentials) -> list[Span]:
    """Spans that the random field adds to the patterns' spans; they overlap none of these."""
    tokens = tokens_of(text, known)
    if all(token.label != _NONE for token in tokens):
        return []
    unary = np.array([potentials.shapes.get(token.shape, potentials.unknown) for token in tokens])
    labels = np.array([token.label for token in tokens])
    seen = np.flatnonzero(labels != _NONE)
    unary[seen, labels[seen]] += SEEN
    chained = [(k - 1, k) for k, token in enumerate(tokens) if k and token.chained]
    similar = _similar(text, tokens)
    if not similar and unary[labels == _NONE, :_NONE].max() < -6:
        return []  # no neighbour could make up for this
    pairwise = np.concatenate(
        [
            np.broadcast_to(potentials.chain, (len(chained), *potentials.chain.shape)),
            np.broadcast_to(SAME_TOKEN * np.eye(len(_LABELS)), (len(similar), *potentials.chain.shape)),
        ]
    )
    edges = np.array(chained + similar, int).reshape(-1, 2)
    belief = beliefs(unary, edges, pairwise)
    added: list[Span] = []
    joined = False
    for token, row in zip(tokens, belief, strict=True):
        kind = int(row.argmax())
        new = token.label == _NONE and kind != _NONE and row[kind] >= SURE
        if new and joined and token.chained and added[-1].kind == kind == KINDS.index("phone"):
            added[-1] = added[-1]._replace(end=token.end)
        elif new:
            added.append(Span(token.start, kind, token.end))
        joined = new
    return added


def _text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def _over_spans(
    potentials: Potentials, report: Callable[[str, list[Span], list[Span]], dict[str, Any]]
) -> Callable[[], Callable[[str | None], dict[str, Any]]]:
    def judge(value: str | None) -> dict:
        text = value or ""
        known = pattern_spans(text)
        return report(text, known, sorted(known + field_spans(text, known, potentials)))

    return lambda: judge


def personal_data(text: Column, potentials: Potentials) -> Column:
    """Struct of the personal data in a text; a null text counts as empty.

    The counts and ``base_sha256`` cover the fixed patterns, ``spans`` has all
    finds as ``kind:start:end`` in code points.
    """

    def report(text: str, known: list[Span], spans: list[Span]) -> dict:
        counts = Counter(s.kind for s in known)
        return {f"n_{kind}": counts[k] for k, kind in enumerate(KINDS)} | {
            "base_sha256": hashlib.sha256(_text(known).encode()).hexdigest(),
            "spans": _text(spans),
        }

    fields = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return text_function(_over_spans(potentials, report), fields)(text)


def masked(text: Column, potentials: Potentials) -> Column:
    """Struct whose ``text`` has ``[KIND]`` in place of personal data; null stays null."""

    def report(text: str, known: list[Span], spans: list[Span]) -> dict:
        parts, at = [], 0
        for span in spans:
            if span.end > at:
                parts += [text[at : max(at, span.start)], f"[{KINDS[span.kind].upper()}]" * (span.start >= at)]
                at = span.end
        return {"text": "".join(parts) + text[at:]}

    return F.when(text.isNotNull(), text_function(_over_spans(potentials, report), "text string")(text))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = documents(spark, tables_dir)
    found = personal_data(F.col("text"), learn_potentials(docs)).alias("found")
    return docs.select("doc_id", found).select("doc_id", "found.*")
