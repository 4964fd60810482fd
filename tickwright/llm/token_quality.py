"""Quality rules from tokeniser fertility and repetition.

A public vocabulary with byte fallback splits natural text into few, varied
tokens. Texts in the wrong encoding, markup dumps and keyboard noise need more
tokens per character, more single bytes, or use few distinct tokens. Stated
limits for each script rule out the worst. Within them, each language has bands
for these measures and for symbols, taken from how they spread over its texts.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.texts import WordCache, documents, small_batches, text_function, tokenizer_file, unused_name
from tickwright.session import fresh_dir

VOCABULARY = "piece_bpe_32k.model"


class Band(NamedTuple):
    """What a text may measure: characters a token, share of byte tokens, bits a token."""

    least_chars: float
    most_chars: float
    most_bytes: float
    least_entropy: float


# Stated limits by script; texts in scripts without a band get the last one.
BANDS = {
    "latin": Band(1.2, 12.0, 0.1, 3.0),
    "greek": Band(0.8, 8.0, 0.3, 3.0),
    "cyrillic": Band(1.0, 8.0, 0.3, 3.0),
    "other": Band(0.25, 8.0, 0.95, 3.0),
}

LEAST_TEXTS = 30  # in a language, or else in a script, that bands are taken from
REACH = 12  # a band ends so many times as far from the median as the quartile does
# However alike the texts are, bands reach down by these shares of the median, as short and odd good texts do.
LEAST_REACH = {"chars": 0.15, "entropy": 0.3}
# Shares that say nothing in any language: an emoji is four bytes, and a price or a heading has a symbol.
SPARE_BYTES, SPARE_SYMBOLS = 0.1, 0.05

# First code point after each script's range, in order.
_SCRIPT_ENDS = {"latin": 0x370, "greek": 0x400, "cyrillic": 0x530, "other": 0x110000}

LEAST_WORDS = 20
WINDOW = 8
MOST_REPEATED = 30  # per cent of a text's words
_SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\r\x0b\x0c"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in windows of ``window`` (a power of two) words that occur twice or more."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    width = 1
    while width < window:
        if len(ids) <= width:
            return 0
        # Equal numbers stand for equal runs of twice the width.
        _, ids, counts = np.unique(
            ids[:-width] << 32 | ids[width:], return_inverse=True, return_counts=True
        )
        if counts.max() < 2:
            return 0
        width *= 2
    starts = np.flatnonzero(counts[ids] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def repeated_lines(text: str) -> int:
    """How many lines with a word equal an earlier line."""
    lines = Counter(text.split("\n"))
    return sum(n - 1 for line, n in lines.items() if n > 1 and line.strip(_SPACES))


def script_of(text: str) -> str:
    """The script most letters beyond ASCII and Latin belong to, if they are a third of the text."""
    if text.isascii():
        return "latin"
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.histogram(codes, [0, *_SCRIPT_ENDS.values()])[0]
    best = int(counts[1:].argmax()) + 1
    return list(_SCRIPT_ENDS)[best if 3 * counts[best] > len(codes) else 0]


def token_measures(tokens: np.ndarray, n_chars: int, is_byte: np.ndarray) -> tuple[float, float, float]:
    """Characters a token, share of byte tokens and entropy in bits of a text's tokens."""
    if not len(tokens):
        return 0.0, 0.0, 0.0
    _, counts = np.unique(tokens, return_counts=True)
    shares = counts / len(tokens)
    return n_chars / len(tokens), float(is_byte[tokens].mean()), float(-(shares * np.log2(shares)).sum())


def text_quality(text: Column, vocabulary: str) -> Column:
    """Struct of a text's counts, token measures and the verdict ``kept``.

    Words are runs of characters other than ASCII white space; each is split
    into tokens by itself. A text fails the base rule with under 20 words, or
    when over 30 % of its words lie in repeated windows of eight words. A null
    text has no words, and so fails. ``kept`` holds for the stated limits alone.
    ``vocabulary`` is a SentencePiece model file that every executor can read.
    """

    def start():
        pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        is_byte = np.array([pieces.is_byte(i) for i in range(len(pieces))])

        def encode(words: list[bytes]) -> list[bytes]:
            found = pieces.encode([w.decode("utf-8", "replace") for w in words], num_threads=1)
            return [np.array(ids, np.uint16).tobytes() for ids in found]

        tokens_of = WordCache(encode)

        def judge(value: str | None) -> dict:
            text = value or ""
            words = text.encode("utf-8", "replace").split()
            n_words = len(words)
            n_chars = len(text) - sum(map(text.count, _SPACES))
            n_repeated = repeated_words(words)
            tokens = np.frombuffer(b"".join(tokens_of(words)), np.uint16)
            chars, bytes_share, entropy = token_measures(tokens, n_chars, is_byte)
            script = script_of(text)
            band = BANDS[script]
            failed = n_words < LEAST_WORDS or 100 * n_repeated > MOST_REPEATED * n_words
            return {
                "n_words": n_words,
                "word_chars": n_chars,
                "n_symbols": sum(map(text.count, _SYMBOLS)),
                "n_dup_lines": repeated_lines(text),
                "n_repeat_words": n_repeated,
                "base_failed": failed,
                "kept": not failed
                and band.least_chars <= chars <= band.most_chars
                and bytes_share <= band.most_bytes
                and entropy >= band.least_entropy,
                "script": script,
                "chars_per_token": chars,
                "byte_share": bytes_share,
                "token_entropy": entropy,
            }

        return judge

    fields = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, script string, chars_per_token double, "
        "byte_share double, token_entropy double"
    )
    return text_function(start, fields)(text)


def judged_in_bands(docs: DataFrame, judged: str, language: str = "lang") -> DataFrame:
    """``docs`` with ``kept`` in the column ``judged`` false also for texts outside their language's bands.

    ``judged`` is made by :func:`text_quality`. It is written to the shared folder with the other
    columns first, so that texts are measured once. Bands come from all distinct texts within the
    stated limits, so copies don't narrow them. A language with under ``LEAST_TEXTS`` of these has
    the bands of its script, and a script with fewer has the stated limits only.
    """
    spark = docs.sparkSession
    small_batches(spark)
    path = fresh_dir(spark, "quality")
    docs.write.parquet(path)
    docs = spark.read.parquet(path)
    found = F.col(judged)
    low = {"chars": found["chars_per_token"], "entropy": found["token_entropy"]}
    symbols = found["n_symbols"] / F.greatest(found["word_chars"], F.lit(1))
    high = {"bytes": (found["byte_share"], SPARE_BYTES), "symbols": (symbols, SPARE_SYMBOLS)}

    def end(measure: Column, quartile: float) -> Column:
        middle = F.percentile_approx(measure, 0.5)
        return middle + REACH * (F.percentile_approx(measure, quartile) - middle)

    def low_end(name: str) -> Column:
        return F.least(end(low[name], 0.25), (1 - LEAST_REACH[name]) * F.percentile_approx(low[name], 0.5))

    bands = (
        docs.where(found["kept"])
        .select(found.alias(judged), found["script"].alias("script"), F.col(language).alias("language"))
        .distinct()  # equal texts have equal counts and measures
        .rollup("script", "language")
        .agg(
            F.grouping_id().alias("level"),
            F.count("*").alias("n"),
            F.struct(
                *(low_end(name).alias(name) for name in low),
                *((end(measure, 0.75) + spare).alias(name) for name, (measure, spare) in high.items()),
            ).alias("band"),
        )
        .where(F.col("n") >= LEAST_TEXTS)
        .checkpoint()
    )
    of_language, of_script = unused_name(docs, "of_language"), unused_name(docs, "of_script")
    own = bands.where("level = 0").select(F.struct("script", "language", "band").alias(of_language))
    wide = bands.where("level = 1").select(F.struct("script", "band").alias(of_script))
    same_language = (found["script"] == F.col(of_language)["script"]) & F.col(language).eqNullSafe(
        F.col(of_language)["language"]
    )
    band = F.coalesce(F.col(of_language)["band"], F.col(of_script)["band"])
    fits = [measure >= band[name] for name, measure in low.items()]
    fits += [measure <= band[name] for name, (measure, _) in high.items()]
    kept = found["kept"] & (band.isNull() | reduce(and_, fits))
    return (
        docs.join(F.broadcast(own), same_language, "left")
        .join(F.broadcast(wide), found["script"] == F.col(of_script)["script"], "left")
        .withColumn(judged, found.withField("kept", kept))
        .drop(of_language, of_script)
    )


def good_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules; columns stay as they are."""
    name = unused_name(docs, "judged")
    judged = judged_in_bands(docs.withColumn(name, text_quality(F.col("text"), vocabulary)), name)
    return judged.where(F.col(name)["kept"]).drop(name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts, token measures and verdict of every document.

    The bands of a language need 30 distinct texts (see :func:`judged_in_bands`), so a
    document in a rare language can be judged more strictly once its table has grown.
    """
    judged = text_quality(F.col("text"), tokenizer_file(VOCABULARY)).alias("judged")
    measured = documents(spark, tables_dir).select("doc_id", "lang", judged)
    return judged_in_bands(measured, "judged").select("doc_id", "judged.*")
