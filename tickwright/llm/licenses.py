"""Licence notices and identifier tags in texts.

Aho-Corasick automata find notice phrases in a text's words and identifier tags
anywhere in it. What follows a tag is a licence expression, which a
shunting-yard parser evaluates: ``or`` leaves the freer choice, ``and`` binds to
the stricter terms, ``with`` adds an exception to the licence before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.texts import documents, text_function

# Phrases whose places are counted, and their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Further notices, in lower case without punctuation, and their labels.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "licensed under cc by": "cc-by",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by nd": "cc-by-nd",
    "all rights reserved": "reserved",
}

# Beginnings of licence identifiers, and their labels.
IDENTIFIERS = {
    "0bsd": "bsd",
    "agpl-": "agpl",
    "apache-": "apache",
    "bsd-": "bsd",
    "cc-by-nc": "cc-by-nc",
    "cc-by-nd": "cc-by-nd",
    "cc-by-sa": "cc-by-sa",
    "cc-by-": "cc-by",
    "cc0-": "cc0",
    "gpl-": "gpl",
    "lgpl-": "lgpl",
    "mit": "mit",
    "mpl-": "mpl",
}

# How freely a text under the licence may be reused, from 0 to 1.
FREEDOM = {
    "cc0": 1.0,
    "mit": 1.0,
    "bsd": 1.0,
    "apache": 0.9,
    "cc-by": 0.9,
    "mpl": 0.6,
    "lgpl": 0.5,
    "cc-by-sa": 0.5,
    "gpl": 0.3,
    "agpl": 0.2,
    "cc-by-nd": 0.1,
    "cc-by-nc": 0.1,
    "reserved": 0.0,
}

TAG = "license-identifier:"
_BINDING = {"or": 1, "and": 2, "with": 3}
_BEFORE = re.compile(r"[ \t\"'`]*")
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)")
# An operator's word, a plain word and one more: a sentence goes on here, not the expression.
_PROSE = re.compile(r"[ \t]*(?:and|or|with)[ \t]+(?!mit\b)[a-z]+[ \t]+(?!(?:and|or|with)\b)[a-z]")
_NOT_WORD = bytes(c if 48 <= c < 58 or 97 <= c < 123 or c >= 128 else 32 for c in range(256))


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels and freedom of a licence expression in lower case; None if it is malformed."""
    value, whole = read_expression(re.findall(r"[()]|[^\s()]+", expression))
    return value if whole else None


def read_expression(tokens: Iterable[str]) -> tuple[tuple[set[str], float] | None, bool]:
    """Labels and freedom of the expression that ``tokens`` begin with, and whether it is all of them.

    Reading stops at the first token that can't continue the expression; an
    operator left without a licence after it doesn't count. Unknown identifiers
    count as ``other`` with freedom 0. None if not even a licence is read.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(left)
        elif operator == "and":
            values.append((left[0] | right[0], min(left[1], right[1])))
        else:
            values.append((left[0] | right[0], max(left[1], right[1])))

    operand_next, whole = True, True
    open_end = 0  # operators and brackets since the last licence
    for token in tokens:
        if operand_next != (token not in _BINDING and token != ")"):
            whole = False
            break
        if token == "(":
            waiting.append(token)
            open_end += 1
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                whole = False
                break
            waiting.pop()
        elif token in _BINDING:
            while waiting and _BINDING.get(waiting[-1], 0) >= _BINDING[token]:
                apply()
            waiting.append(token)
            open_end += 1
            operand_next = True
        else:
            label = next((v for k, v in IDENTIFIERS.items() if token.startswith(k)), "other")
            values.append(({label}, FREEDOM.get(label, 0.0)))
            open_end = 0
            operand_next = False
    whole = whole and not operand_next and "(" not in waiting
    del waiting[len(waiting) - open_end :]
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return (values[0] if values else None), whole


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in (NOTICES | BASE_PHRASES).items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def _tag_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word(TAG, TAG)
    found.make_automaton()
    return found


def _tokens_from(text: str, at: int) -> Iterator[str]:
    """Tokens of an expression from ``at`` on, up to the end of the line or what can't be one."""
    at = _BEFORE.match(text, at).end()
    while (found := _TOKEN.match(text, at)) and not _PROSE.match(text, at):
        yield found[1]
        at = found.end()


def _tagged(text: str, tags: ahocorasick.Automaton) -> tuple[set[str], list[float]]:
    labels, freedom = set(), []
    for end, _ in tags.iter(text):
        value, _ = read_expression(_tokens_from(text, end + 1))
        if value:
            labels |= value[0]
            freedom.append(value[1])
    return labels, freedom


def licenses_of(text: Column) -> Column:
    """Struct of the licences that a text names.

    Words are runs of a-z, 0-9 and non-ASCII characters after lower-casing A-Z.
    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    places of the base phrases alone; ``labels`` has all labels, and ``score``
    is the freedom left by all notices and tags together, 0 where none is
    found. A null text counts as empty; malformed expressions are passed over.
    """

    def start():
        automaton, tags = _automaton(), _tag_automaton()

        def judge(value: bytes | None) -> dict:
            lowered = bytes(value or b"").lower()
            words = lowered.translate(_NOT_WORD).split()
            line = f" {b' '.join(words).decode('latin-1')} "
            places, base_labels, labels, freedom = [], set(), set(), []
            word = at = 0
            notices: dict[int, str] = {}
            for end, (phrase, label) in automaton.iter(line):
                begin = end - len(phrase) - 1
                if phrase in BASE_PHRASES:
                    # Hits come by their ends; counting goes on from the last place in either direction.
                    word += line.count(" ", at, begin) if begin >= at else -line.count(" ", begin, at)
                    at = begin
                    places.append(word)
                    base_labels.add(label)
                notices[begin] = label  # the longest notice that begins here comes last
            labels |= base_labels | set(notices.values())
            freedom += [FREEDOM[x] for x in labels]
            tagged, terms = _tagged(lowered.decode("latin-1"), tags)
            labels |= tagged
            freedom += terms
            return {
                "n_words": len(words),
                "n_base": len(places),
                "first_word": min(places, default=None),
                "last_word": max(places, default=None),
                "base_labels": ",".join(sorted(base_labels)),
                "labels": ",".join(sorted(labels)),
                "score": min(freedom, default=0.0),
            }

        return judge

    fields = (
        "n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double"
    )
    return text_function(start, fields)(text.cast("binary"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the base phrases."""
    found = licenses_of(F.col("text")).alias("found")
    return documents(spark, tables_dir).select("doc_id", found).select("doc_id", "found.*")
