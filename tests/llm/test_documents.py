"""Document operators against brute-force versions and round trips. All texts are made up for the tests."""

import base64
import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tickwright.llm import (
    language_id,
    licenses,
    neighbours,
    personal_data,
    sequence_packing,
    site_quality,
    token_quality,
    url_rules,
)
from tickwright.llm.texts import documents, tokenizer_file

ODD_TEXTS = [None, "", " \n\t ", "word", "a b", "漢字 text 😀", "x" * 50_000, "1" * 30_000, "one two three " * 5_000]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, node string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, a repeated row, a null id, and columns named like those that operators add."""
    rows = [(k, text, None, None, None, 0.5, "n") for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", "en", "s", 3, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_languages_of_held_out_documents(spark, small_tables):
    truth = documents(spark, small_tables).select("doc_id", "lang")
    found = language_id.document_languages(spark, small_tables).where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.9


def test_licence_expressions():
    assert licenses.evaluate("mit or gpl-3.0-only and apache-2.0") == ({"mit", "gpl", "apache"}, 1.0)
    assert licenses.evaluate("(mit or gpl-3.0-only) and apache-2.0")[1] == 0.9
    assert licenses.evaluate("gpl-2.0-only with classpath-exception-2.0") == ({"gpl"}, 0.3)
    for malformed in ("", "mit or", "(mit", "mit)", "mit gpl-2.0", "and mit"):
        assert licenses.evaluate(malformed) is None


def test_licence_places(spark):
    text = "The MIT License. Apache-License, general PUBLIC license mit license\n# SPDX-License-Identifier: BSD-3-Clause"
    row = spark.createDataFrame([(text,)], "t string").select(licenses.licenses_of(F.col("t")).alias("x")).first()["x"]
    assert (row["n_base"], row["first_word"], row["last_word"]) == (4, 1, 8)
    assert row["base_labels"] == "apache,gpl,mit" and row["labels"] == "apache,bsd,gpl,mit"


def test_licence_tags_with_text_after_them(spark):
    tag = "SPDX-License-Identifier:"
    expected = {
        f"/* {tag} MIT */ body{{}}": ("mit", 1.0),
        f"x {tag} GPL-2.0-only OR Apache-2.0 this file is part of it": ("apache,gpl", 0.9),
        f"{tag} (MIT OR GPL-3.0-only) AND BSD-3-Clause*/a()": ("bsd,gpl,mit", 1.0),
        f"{tag} MIT and the rest of the page {tag} MPL-2.0 or": ("mit,mpl", 0.6),
        f"{tag} MIT OR Zlib\nmore": ("mit,other", 1.0),
        f"{tag} */ body": ("", 0.0),
    }
    rows = spark.createDataFrame([(text,) for text in expected], "t string")
    found = rows.select("t", licenses.licenses_of(F.col("t")).alias("x")).collect()
    assert {r["t"]: (r["x"]["labels"], r["x"]["score"]) for r in found} == expected


def test_repeated_windows_against_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(40))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        assert token_quality.repeated_words(words) == len(covered)


def test_random_letters_and_symbol_junk_fail_while_prose_stays(spark, data_root):
    """The noise is made up for the test: random letters, and words with symbols attached."""
    rng = random.Random(9)
    docs = documents(spark, f"{data_root}/sf0.01").select("doc_id", "lang", "text")
    clean = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("quality = 1 and toxic = 0")
    noise = []
    for k, lang in enumerate(["en", "de", "fr", "es"] * 5):
        letters = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(2, 10))) for _ in range(120)]
        noise.append((-1 - k, lang, " ".join(letters)))
    for row in docs.where("length(text) between 400 and 4000").orderBy("doc_id").limit(20).collect():
        words = (word + rng.choice(["%%%", "***", "&&&"]) for word in row["text"].split())
        noise.append((-100 - row["doc_id"], row["lang"], " ".join(words)))
    docs = docs.union(spark.createDataFrame(noise, docs.schema))
    vocabulary = tokenizer_file(token_quality.VOCABULARY)
    kept = {r["doc_id"] for r in token_quality.good_documents(docs, vocabulary).collect()}
    assert min(kept) >= 0
    quality = token_quality.text_quality(F.col("text"), vocabulary)
    prose = docs.join(clean, "doc_id").select("doc_id", "lang", quality.alias("q")).where("not q.base_failed").collect()
    for lang in ("en", "de", "fr", "es"):
        stays = [r["doc_id"] in kept for r in prose if r["lang"] == lang]
        assert np.mean(stays) > 0.98, lang


def test_copies_change_no_verdict(spark, small_tables):
    """Good documents stay beside any number of copies, exact or near, of one of them."""
    vocabulary = tokenizer_file(token_quality.VOCABULARY)
    docs = documents(spark, small_tables).select("doc_id", "text", "lang")
    good = {r["doc_id"] for r in token_quality.good_documents(docs, vocabulary).collect()}
    one = docs.where(F.col("doc_id").isin(*good) & (F.length("text") > 500)).orderBy("doc_id").limit(1)
    copies = one.crossJoin(spark.range(900).withColumnRenamed("id", "copy"))
    for text in (F.col("text"), F.concat("text", F.lit(" number "), F.col("copy").cast("string"))):
        many = copies.select(F.lit(-1).cast("long").alias("doc_id"), text.alias("text"), "lang")
        kept = token_quality.good_documents(docs.union(many), vocabulary)
        assert good <= {r["doc_id"] for r in kept.select("doc_id").distinct().collect()}


def test_host_rules_and_mined_rules(spark):
    judge = {u: url_rules.split_url(u)[:2] for u in ("http://A.Example.org/es/1?x", "http://example.com", "none")}
    assert judge["http://A.Example.org/es/1?x"] == ("a.example.org", "/es/1") and judge["none"] == ("", "")
    assert url_rules.host_rule("a.example.org", "/es/1", url_rules.HOST_RULES) == "example.org/es/"
    assert url_rules.host_rule("notexample.org", "/es/1", url_rules.HOST_RULES) == "org/"
    urls = [(f"http://casino{i % 2}.site.net/x/{i}", "block") for i in range(40)]
    urls += [(f"http://news.site.net/x/{i}", "allow") for i in range(200)]
    rules = url_rules.mine_rules(spark.createDataFrame(urls, "url string, label string"))
    assert {"word:casino0"} in [set(r.tokens) for r in rules if r.verdict == "block"]
    tokens = {"word:news", "top:net", "domain:site.net", "folder:x"}
    indexed = [r for t in tokens for r in url_rules.rule_index(rules).get(t, ()) if r.tokens <= tokens]
    assert sorted(indexed) == sorted(r for r in rules if r.tokens <= tokens)


def test_rare_unwanted_hosts_are_blocked(spark, tmp_path):
    """Made-up addresses; two hosts in a thousand are unwanted, by words anywhere in their names."""
    unwanted = ["cheap-pills.com", "best-casino.com", "a.b.c.d.e.bets.example.net", "www.news.casino", "my.spam.com"]
    hosts = [f"www.news{k % 50}.com" for k in range(3000)] + unwanted
    pages = [(k, f"http://{host}/x/{k}.html?p={k}") for k, host in enumerate(hosts)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    blocked = url_rules.page_verdicts(spark, str(tmp_path)).where("verdict = 'block'").collect()
    assert {r["host"] for r in blocked} == set(unwanted)


def test_combined_rules_of_a_rare_label(spark):
    """Neither the host nor the folder is a rule by itself, only both together."""
    urls = [(f"http://a.site.net/{'x' if k % 2 else 'y'}/{k}", "allow") for k in range(4000)]
    urls += [(f"http://b.site.net/y/{k}", "allow") for k in range(4000)]
    urls += [(f"http://b.site.net/x/{k}", "block") for k in range(4)]
    rules = url_rules.mine_rules(spark.createDataFrame(urls, "url string, label string"))
    assert [(set(r.tokens), r.confidence) for r in rules if r.verdict == "block"] == [({"word:b", "folder:x"}, 1.0)]


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(600, 8)).astype(np.float32)
    points[100:140] = points[7]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    unfit = [(700, None), (720, [0.0] * 8), (740, [float("nan")] * 8), (760, [None] * 8), rows[0]]
    table = spark.createDataFrame(rows + unfit, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("id") % 20 == 0, 10).collect()
    exact = points.astype(float) @ points.astype(float).T
    hits = 0
    for query in range(0, 600, 20):
        order = [i for i in np.lexsort((np.arange(600), -exact[query].round(9))) if i != query][:10]
        mine = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [rank for rank, _ in mine] == list(range(1, 11))
        hits += len(set(order) & {v for _, v in mine})
    assert hits >= 0.9 * 300 and {r["query_id"] for r in found} == set(range(0, 600, 20))


def test_neighbours_with_equal_scores_go_by_id(spark):
    """All vectors of seven bits; many different ones have the same product with a query."""
    points = np.array([[n >> b & 1 for b in range(7)] for n in np.random.default_rng(3).permutation(np.arange(1, 128))])
    rows = [(i, p.astype(float).tolist()) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("id") % 20 == 0, 5).collect()
    for query in range(0, 127, 20):
        order = [i for i in np.lexsort((np.arange(127), -(points @ points[query]))) if i != query][:5]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == order


def test_site_shares_shrink_with_few_labels(spark):
    rows = [("big", "a", i % 2 == 0) for i in range(200)] + [("calm", "a", False)] * 200 + [("small", "b", True)]
    hosts, _ = site_quality.site_shares(
        spark.createDataFrame(rows, "source string, lang string, rejected boolean"), "source", "lang", 0.25
    )
    share = {r["host"]: r["host_share"] for r in hosts.collect()}
    assert share["calm"] < 0.05 and share["big"] > 0.4 and 0.25 < share["small"] < 0.9


def test_packing_places_every_token_once():
    rng = random.Random(2)
    for _ in range(50):
        lengths = [rng.choice([1, 5, 700, 2048, 5000, rng.randrange(1, 3000)]) for _ in range(rng.randrange(1, 60))]
        pieces = sequence_packing.pack(lengths)
        by_document, by_sequence = {}, {}
        for document, start, length, sequence, offset in pieces:
            by_document.setdefault(document, []).append((start, length))
            by_sequence.setdefault(sequence, []).append((offset, length))
        for parts, size in [(by_document[d], n) for d, n in enumerate(lengths)] + [(p, None) for p in by_sequence.values()]:
            at = 0
            for start, length in sorted(parts):
                assert start == at and length > 0
                at += length
            assert at == size if size else at <= 2048
        assert len(by_sequence) == -(-sum(lengths) // 2048)


def test_packing_cuts_only_what_fits_in_no_sequence():
    """Against a search of all sequences; many cheap ones are nearly full while dearer ones have room."""
    rng = random.Random(8)
    for lengths in [[1500] * 9 + [316] * 54 + [300] * 15, [rng.randrange(1, 2048) for _ in range(400)]]:
        sequences = [[0.0, k, 2048] for k in range(-(-sum(lengths) // 2048))]
        expected = {}
        for document in sorted(range(len(lengths)), key=lambda d: (-lengths[d], d)):
            length = lengths[document]
            if best := min((s for s in sequences if s[2] >= length), default=None):
                expected[document] = (best[1], 2048 - best[2])
                best[0], best[2] = best[0] + sequence_packing.cost(length), best[2] - length
        found = {d: (k, at) for d, start, n, k, at in sequence_packing.pack(lengths) if n == lengths[d]}
        assert expected.items() <= found.items()


def test_packed_ids_match_the_tokenizer():
    encode = sequence_packing.Encoder(tokenizer_file(sequence_packing.VOCABULARY))
    for text in filter(None, ODD_TEXTS[:7] + ["It's ÉCOLE, déjà-vu... «Straße» İ Σίσυφος 12,5%", "é Å. <|endoftext|>"]):
        assert encode(text) == encode._encode_any(text), text[:40]
    deal = random.Random(8)
    signs = [*"aZßéİıΣς漢1", "e\u0301", "\u0307", *".,;'- ", "...", "\t", "\u00a0", "😀"]
    for _ in range(5000):
        text = "".join(deal.choices(signs, k=deal.randrange(1, 9)))
        assert encode(text) == encode._encode_any(text), ascii(text)


def test_frequent_runs_are_encoded_once_and_marks_apart():
    encode = sequence_packing.Encoder(tokenizer_file(sequence_packing.VOCABULARY))
    whole, asked = encode._encode_any, []
    for run in ("word***", "Été.,'", "it's'", "'s", "x'", "a'll!", "***", "İ..."):
        assert encode._encode(run) == whole(run), run
    runs = sequence_packing.Runs(lambda run: asked.append(run) or run.encode(), limit=8)
    for k in range(50):
        assert [runs["the"], runs[f"rare{k}"]] == [b"the", f"rare{k}".encode()]
        assert len(runs) <= 8
    assert asked.count("the") == 1


def test_rejection_of_held_out_documents(spark, data_root):
    """Half of the labels are learned from; columns of the documents may have any names."""
    tables = f"{data_root}/sf0.1"
    labels = site_quality.rejected_labels(spark, tables).withColumn("learned", F.crc32(F.col("doc_id").cast("string")) % 2 == 0)
    docs = documents(spark, tables)
    for name in ("share_host", "share_path", "share_path_share", "host_share", "Evidence", "rejection"):
        docs = docs.withColumn(name, F.lit(1))
    judged, name = site_quality.rejection(docs, labels.where("learned"))
    assert judged.columns == [*docs.columns, name]
    rejected = (F.col(name) >= site_quality.REJECT).cast("int")
    shares = judged.join(labels.where("not learned"), "doc_id").groupBy("rejected").agg(F.avg(rejected)).collect()
    shares = dict(map(tuple, shares))
    assert shares[True] > 0.7 and shares[False] < 0.02


def test_patterns_against_plain_expressions():
    """The same rules with the expressions written out; the addresses and numbers are random."""
    plain = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    ]
    fits = [
        lambda s: True,
        lambda s: all(int(p) <= 255 for p in s.split(".")),
        lambda s: 12 <= len(re.sub(r"\D", "", s)) <= 19 and personal_data.passes_luhn(re.sub(r"\D", "", s)),
        lambda s: 9 <= len(re.sub(r"\D", "", s)) <= 15,
    ]
    rng = random.Random(4)
    for _ in range(5000):
        text = "".join(rng.choices("a1234 .-@+()%é0", k=rng.randrange(40)))
        expected = [(m.start(), k, m.end()) for k in range(4) for m in re.finditer(plain[k], text) if fits[k](m[0])]
        assert personal_data.pattern_spans(text) == sorted(expected)


def test_random_field_finds_what_the_patterns_miss(spark):
    """Made-up numbers: one stands right after another, so that the card pattern takes both and fails."""
    clear = [(f"call +1 (2{i:02}) 555-{1000 + i} now or 4111111111111111 then",) for i in range(60)]
    hidden = "call +1 (269) 555-3296 4111111111111111 now"
    texts = spark.createDataFrame([*clear, (hidden,)], "text string")
    potentials = personal_data.learn_potentials(texts)
    known = personal_data.pattern_spans(hidden)
    added = personal_data.field_spans(hidden, known, potentials)
    assert not known and {hidden[s.start : s.end] for s in added} == {"+1 (269) 555-3296", "4111111111111111"}
    masked = texts.select(personal_data.masked(F.col("text"), potentials)["text"].alias("t")).collect()
    assert masked[-1]["t"] == "call [PHONE] [CARD] now"


def test_near_duplicates_with_an_added_end_are_dropped(spark):
    words = [f"w{k}" for k in range(230)]
    rows = [(1, " ".join(words[:200])), (2, " ".join(words)), (3, " ".join(words[:140] + words[:60]))]
    kept = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_pipeline_stages_keep_the_columns(spark, odd_tables):
    docs = documents(spark, odd_tables)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_tables)
        assert kept.schema.names == docs.schema.names
        docs = kept.checkpoint()
    assert 0.5 * documents(spark, odd_tables).count() < docs.count() < documents(spark, odd_tables).count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_tables)
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048
