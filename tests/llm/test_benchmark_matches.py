"""Passages of benchmark items in documents, against a search of all windows. All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest

from tickwright.llm import benchmark_matches as matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, matches int, n_words string"
ITEMS = "item_id long, text string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def windows(items, size):
    found = {}
    for name, text in items:
        of_item = words(text)
        n = min(size, len(of_item))
        for k in range(len(of_item) - n + 1 if n else 0):
            found.setdefault(tuple(of_item[k : k + n]), set()).add(name)
    return found


def brute(text, of_items):
    of_text, hit, names = words(text), set(), set()
    for n in {len(w) for w in of_items}:
        for k in range(len(of_text) - n + 1):
            ids = of_items.get(tuple(of_text[k : k + n]))
            if ids is not None:
                hit |= set(range(k, k + n))
                names |= ids
    return len(of_text), hit, {str(i) for i in names if i is not None}


@pytest.fixture(scope="module")
def tables():
    """Texts of few different words, so that passages of any length are shared, with odd ones among them."""
    deal = random.Random(3)
    text = lambda n: " ".join(deal.choice(["Ab", "b", "ß", "C1", "漢字", "d"]) + deal.choice(["", ",", "."]) for _ in range(n))
    items = [(k, text(deal.choice([2, 5, 12, 30]))) for k in range(25)]
    items += [(3, items[0][1]), (70, None), (71, "..."), (None, text(4)), (72, items[5][1]), (73, items[5][1])]
    docs = [(k, text(deal.randrange(60))) for k in range(80)]
    docs += [(100, items[7][1].upper()), (101, "x " + items[8][1] + " y"), (102, None), (103, ""), (104, "zz " * 3000), (104, "q")]
    docs += [(200 + k, docs[5][1]) for k in range(40)]
    return docs, items


@pytest.mark.parametrize("item_chars", [matches.ITEM_CHARS, 200])
def test_matches_equal_a_search_of_all_windows(spark, tables, monkeypatch, item_chars):
    monkeypatch.setattr(matches, "ITEM_CHARS", item_chars)  # items in one search, and in several
    docs, items = tables
    of_items = windows(items, 4)
    table = spark.createDataFrame([(i, t, 1, "") for i, t in docs], DOCS).repartition(3)
    found = matches.with_matches(table, spark.createDataFrame(items, ITEMS), "found", 4).collect()
    assert len(found) == len(docs)
    for row in found:
        n_words, hit, names = brute(row["text"], of_items)
        spans = row["found"]
        assert spans["n_words"] == n_words
        assert {w for a, b in zip(spans["starts"], spans["ends"], strict=True) for w in range(a, b)} == hit
        assert spans["items"] == sorted(names)
    kept = matches.without_matches(table, spark.createDataFrame(items, ITEMS), 4)
    assert kept.columns == table.columns
    assert kept.count() == sum(not brute(text, of_items)[1] for _, text in docs)


def test_texts_are_searched_alike_in_shards_of_any_size(tables, monkeypatch):
    docs, items = tables
    texts = pd.Series([t for _, t in docs])
    none = pd.Series([np.empty(0)] * len(texts))
    found = []
    for size in (1, 100, 1 << 20):
        monkeypatch.setattr(matches, "SHARD", size)
        of_items = matches.items_of([(str(i), t) for i, t in items])
        found.append([(n, a.tolist(), b.tolist(), c) for n, a, b, c in matches.matches_of(of_items, 4, texts, none, none, none)])
    assert found[0] == found[1] == found[2]


def test_suffix_array_orders_suffixes():
    for bits in (2, 24):  # small numbers are sorted together with their places, large ones are not
        text = np.random.default_rng(bits).integers(0, 3, 500) << (bits - 2)
        order = matches.suffix_array(text, len(text))
        assert order.tolist() == sorted(range(500), key=lambda k: text[k:].tolist())


def test_longest_passages(spark, tables):
    docs, items = tables
    items = [(i, t) for i, t in items if i not in (None, 3)]
    found = matches.longest_passages(
        spark.createDataFrame([(i, t, 1, "") for i, t in docs], DOCS), spark.createDataFrame(items, ITEMS)
    ).collect()
    texts, lengths = {}, {}
    for i, text in docs:
        texts.setdefault(i, []).append(words(text))
    for name, text in items:
        joined = [" " + " ".join(t) + " " for of_id in texts.values() for t in of_id]
        of_item = words(text)
        runs = ((b - a, a, b) for a in range(len(of_item)) for b in range(a + 1, len(of_item) + 1))
        longest = max((n for n, a, b in runs if any(" " + " ".join(of_item[a:b]) + " " in t for t in joined)), default=0)
        if longest:
            lengths[str(name)] = longest
    assert {r["item_id"]: r["n_words"] for r in found} == lengths
    by_name = dict((str(i), words(t)) for i, t in items)
    for row in found:
        passage = by_name[row["item_id"]][row["item_start"] : row["item_start"] + row["n_words"]]
        assert any(t[row["start"] : row["start"] + row["n_words"]] == passage for t in texts[row["doc_id"]])


def test_documents_of_a_table(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Well, {passage.upper()}!"), (2, "one two three four"), (3, None), (4, "short item")]
    spark.createDataFrame([(i, t, 1, "") for i, t in docs], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    items = spark.createDataFrame([(10, passage), (9, "Short item")], ITEMS)
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in matches.document_matches(spark, str(tmp_path)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (12, 11, 1, digest("10"), True),
        2: (4, 0, 0, digest(""), False),
        3: (0, 0, 0, digest(""), False),
        4: (2, 2, 1, digest("9"), True),
    }
    empty = matches.with_matches(spark.createDataFrame(docs[:2], "doc_id long, text string"), items.limit(0), "found")
    assert [r["found"]["starts"] for r in empty.collect()] == [[], []]
