"""Benchmark passages in training documents, found with suffix arrays.

Documents are taken in shards of about a million words. A shard's suffix array
holds the starts of all its suffixes in the order of their words, and a binary
search in it finds where each suffix of each benchmark item stands verbatim, and
how far it goes on. Words that no item has count as one and the same word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.texts import documents, unused_name
from tickwright.session import fresh_dir
from tickwright.sources.tables import table_path

WINDOW = 10  # words in a row that count as taken from an item
SHARD = 1 << 20  # words; a longer document is a shard by itself
ITEM_CHARS = 1 << 24  # characters of items searched for at a time, about

BREAK, UNKNOWN = 0, 1  # after a text; a word that no item has
# ASCII other than letters and digits parts words; letters count in lower case.
_PLAIN = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()

FIELDS = "n_words long, starts array<long>, ends array<long>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


class Items(NamedTuple):
    """Benchmark items, with their words end to end and a break after each."""

    ids: list[str | None]
    numbers: dict[bytes, int]  # of words
    words: np.ndarray
    item: np.ndarray  # by place, the item it belongs to
    left: np.ndarray  # by place, how many words of its item are left
    size: np.ndarray  # by place, words in its item


def items_of(rows: list[tuple[str | None, str | None]]) -> Items:
    numbers: dict[bytes, int] = {}
    texts = [[numbers.setdefault(w, len(numbers) + 2) for w in words_of(text)] for _, text in rows]
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    item = np.repeat(np.arange(len(texts)), lengths)
    left = np.cumsum(lengths)[item] - 1 - np.arange(len(item))
    words = np.array([number for t in texts for number in [*t, BREAK]], np.int64)
    return Items([i for i, _ in rows], numbers, words, item, left, lengths[item] - 1)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``words``, in the order of at least ``depth`` of their first words.

    There may be 2**31 words at most, with numbers below that.
    """
    n = len(words)
    bits = int(max(n, words.max(initial=0) + 1)).bit_length()
    rank, width = words, 1
    while True:
        # The order by twice the width follows from the ranks of both halves.
        after = np.zeros(n, np.int64)
        after[: n - width] = rank[width:] + 1
        key = rank << bits | after
        if 3 * bits < 64:  # with the place in the same number, a plain sort does
            key = np.sort(key << bits | np.arange(n))
            order, key = key & ((1 << bits) - 1), key >> bits
        else:
            order = np.argsort(key, kind="stable")
            key = key[order]
        width *= 2
        ranks = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if width >= depth or ranks[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = ranks


def equal_words(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words, ``most`` at most, are equal from the places ``i`` of ``a`` and ``j`` of ``b`` on."""
    n = np.zeros(len(i), np.int64)
    going = np.flatnonzero(most > 0)
    while len(going):
        going = going[a[i[going] + n[going]] == b[j[going] + n[going]]]
        n[going] += 1
        going = going[n[going] < most[going]]
    return n


def search(items: Items, starts: np.ndarray, lengths: np.ndarray, text: np.ndarray, order: np.ndarray, past: bool) -> np.ndarray:
    """For runs of item words, how many suffixes of ``text`` lie before all (or, if ``past``, up to the last) that begin so."""
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(order))
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        at, place = starts[open_], order[middle]
        n = equal_words(items.words, at, text, place, lengths[open_])
        whole = n == lengths[open_]
        before = np.where(whole, past, text[np.where(whole, 0, place + n)] < items.words[at + n])
        low[open_[before]] = middle[before] + 1
        high[open_[~before]] = middle[~before]
    return low


class Found(NamedTuple):
    """The longest verbatim match of each item suffix in a shard, and one place where it stands."""

    starts: np.ndarray
    lengths: np.ndarray
    places: np.ndarray


def longest_matches(items: Items, text: np.ndarray, order: np.ndarray) -> Found:
    starts = np.flatnonzero(items.left)
    left = items.left[starts]
    at = search(items, starts, left, text, order, False)
    # The suffixes that share most words with a run stand right beside its place in the order.
    beside = [order[np.clip(at + step, 0, len(order) - 1)] for step in (-1, 0)]
    lengths = [equal_words(items.words, starts, text, place, left) for place in beside]
    return Found(starts, np.maximum(*lengths), np.where(lengths[0] > lengths[1], *beside))


class Shard(NamedTuple):
    words: np.ndarray  # of all texts, with a break after each
    ends: np.ndarray  # of texts, breaks included


def shards(texts: pd.Series, items: Items) -> Iterator[Shard]:
    """``texts`` as shards, in their order."""
    parts, n = [], 0
    for k, text in enumerate(texts, 1):
        words = words_of(text)
        part = np.full(len(words) + 1, BREAK, np.int64)
        part[:-1] = [items.numbers.get(w, UNKNOWN) for w in words]
        parts.append(part)
        n += len(part)
        if n >= SHARD or k == len(texts):
            yield Shard(np.concatenate(parts), np.cumsum([len(p) for p in parts]))
            parts, n = [], 0


def occurrences(items: Items, shard: Shard, window: int) -> Iterator[tuple[np.ndarray, int, set[str]]]:
    """Places in ``shard`` where windows of items stand, with the windows' lengths and the ids of their items."""
    order = suffix_array(shard.words, int(items.left.max(initial=1)))
    found = longest_matches(items, shard.words, order)
    size = np.minimum(items.size[found.starts], window)
    whole = (items.left[found.starts] >= size) & (found.lengths >= size)
    starts, size = found.starts[whole], size[whole]
    first, last = (search(items, starts, size, shard.words, order, past).tolist() for past in (False, True))
    equal: dict[tuple[int, int, int], set[str]] = {}
    for of_window, item in zip(zip(first, last, size.tolist()), items.item[starts].tolist(), strict=True):
        equal.setdefault(of_window, set()).add(items.ids[item])
    for (a, b, length), ids in equal.items():
        yield order[a:b], length, ids - {None}


def matches_of(items: Items, window: int, texts: pd.Series, *earlier: pd.Series) -> Iterator[tuple]:
    """``FIELDS`` of each text; ``earlier`` has starts, ends and items that were found before."""
    row = 0
    for shard in shards(texts, items):
        begins = shard.ends - np.diff(shard.ends, prepend=0)
        rows = range(row, row := row + len(begins))
        names = [set(earlier[2].iloc[k]) for k in rows]
        edges = np.zeros(len(shard.words) + 1, np.int64)  # windows that begin less those that end
        for k, begin in zip(rows, begins, strict=True):
            edges[begin + np.asarray(earlier[0].iloc[k], np.int64)] += 1
            edges[begin + np.asarray(earlier[1].iloc[k], np.int64)] -= 1
        for places, length, ids in occurrences(items, shard, window):
            edges[places] += 1
            edges[places + length] -= 1
            for k in np.unique(np.searchsorted(shard.ends, places, "right")).tolist():
                names[k] |= ids
        # A text's last place is a break, which no window covers, so stretches end with their text.
        change = np.diff(np.cumsum(edges) > 0, prepend=False)
        starts, ends = np.flatnonzero(change)[::2], np.flatnonzero(change)[1::2]
        cuts = np.searchsorted(starts, [*begins, len(shard.words)])
        for k, begin in enumerate(begins):
            own = slice(cuts[k], cuts[k + 1])
            yield int(shard.ends[k] - begin - 1), starts[own] - begin, ends[own] - begin, sorted(names[k])


def _item_blocks(items: DataFrame) -> Iterator[Items]:
    """Rows of ``item_id`` and ``text`` in blocks of bounded size; each is read from the table by itself."""
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    n = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS
    for k in range(n):
        yield items_of([tuple(r) for r in rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()])


def _search_texts(items: Broadcast, window: int) -> Callable[..., Column]:
    fields = [field.split(" ")[0] for field in FIELDS.split(", ")]

    def over_batches(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(matches_of(items.value, window, *batch), columns=fields)

    return F.pandas_udf(over_batches, FIELDS).asNondeterministic()


def with_matches(docs: DataFrame, items: DataFrame, name: str, window: int = WINDOW) -> DataFrame:
    """``docs`` with a struct ``name``: where passages of ``items`` stand in ``text``, and of which items.

    ``starts`` and ``ends`` are the stretches of words, counted from 0, that lie in
    windows of ``window`` words in a row from an item; a shorter item counts as a
    whole. ``items`` are the ids, as strings, of ``item_id`` and ``text`` rows with
    such a window. Null texts have no words and match nothing; items with a null id
    are searched for, but not named. All rows and columns of ``docs`` stay.
    """
    spark = docs.sparkSession
    found = [F.array().cast("array<long>"), F.array().cast("array<long>"), F.array().cast("array<string>")]
    for k, block in enumerate(_item_blocks(items)):
        if k:  # items that are too many for one search: keep what is found, and look for the next
            path = fresh_dir(spark, "matches")
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
            found = [F.col(name)[field] for field in ("starts", "ends", "items")]
        docs = docs.withColumn(name, _search_texts(spark.sparkContext.broadcast(block), window)("text", *found))
    return docs


def without_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``items``; columns stay as they are."""
    name = unused_name(docs, "matches")
    return with_matches(docs, items, name, window).where(F.size(F.col(name)["starts"]) == 0).drop(name)


def longest_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The longest verbatim match of each item in ``docs``, and one place where it stands.

    Columns: ``item_id`` as a string, ``n_words``, ``item_start`` and, in the text
    of ``doc_id``, ``start``; both count words from 0. Of equal matches, the one in
    the smallest document counts. Items that share no word with any text are missing.
    """
    parts = []
    for block in _item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def over_batches(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            items = shared.value
            for batch in batches:
                row = 0
                for shard in shards(batch["text"], items):
                    order = suffix_array(shard.words, int(items.left.max(initial=1)))
                    found = longest_matches(items, shard.words, order)
                    text = np.searchsorted(shard.ends, found.places, "right")
                    item = items.item[found.starts]
                    best = pd.DataFrame(
                        {
                            "item_id": np.array(items.ids, object)[item],
                            "n_words": found.lengths,
                            "item_start": found.starts - np.searchsorted(items.item, item),
                            "doc_id": batch["doc_id"].astype("Int64").array[row + text],
                            "start": found.places - np.concatenate([[0], shard.ends])[text],
                        }
                    )
                    row += len(shard.ends)
                    yield best[found.lengths > 0].sort_values("n_words").drop_duplicates("item_id", keep="last")

        fields = "item_id string, n_words long, item_start long, doc_id long, start long"
        parts.append(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(over_batches, fields))
    rest = "struct(-doc_id doc_id, -start start, -item_start item_start)"
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return (
        found.groupBy("item_id")
        .agg(F.max(F.struct("n_words", F.expr(rest).alias("at"))).alias("best"))
        .selectExpr("item_id", "best.n_words", "-best.at.item_start item_start", "-best.at.doc_id doc_id", "-best.at.start start")
    )


def document_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the table ``benchmark``, and the items they are from."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = with_matches(documents(spark, tables_dir).select("doc_id", "text"), items, "found")
    lengths = F.zip_with("found.ends", "found.starts", lambda end, start: end - start)
    return found.select("doc_id", "found").select(
        "doc_id",
        "found.n_words",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.starts") > 0).alias("contaminated"),
    )
