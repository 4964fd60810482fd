"""URL filter: stated host rules, and association rules mined from labelled URLs.

FP-growth finds combinations of URL tokens that are frequent among the URLs of
one label, however rare the label is. Combinations that nearly always go with
it, counted over all URLs, become rules, unless a shorter rule says the same. A
URL is matched against an inverted index, in which each rule stands under its
rarest token.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_
from typing import Any, NamedTuple

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.texts import text_function
from tickwright.session import shared_root
from tickwright.sources.tables import table_path

# Stated verdicts by host and path prefix.
HOST_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Words in host names that label a URL as unwanted.
UNWANTED = {"ads", "adult", "bets", "casino", "pills", "spam"}

LEAST_SUPPORT = 0.002  # of the URLs with the rule's label
LEAST_CONFIDENCE = 0.9

_URL = re.compile(r"://([^/?#]*)([^?#]*)\??([^#]*)")
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str, str]:
    """Host, path and query of a URL; empty without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_UPPER), found[2], found[3]) if found else ("", "", "")


def host_rule(host: str, path: str, rules: dict[str, str]) -> str | None:
    """The longest rule whose host is ``host`` or above it, and whose path begins ``path``."""
    names = host.split(".")
    above = {".".join(names[k:]) for k in range(len(names))}
    fitting = [r for r in rules if r[: r.index("/")] in above and path.startswith(r[r.index("/") :])]
    return max(fitting, key=len, default=None)


def url_tokens(url: str | None) -> list[str]:
    """Distinct tokens: ends of the host, all its words, first folder, file type and first parameter."""
    host, path, query = split_url(url)
    names = host.split(".")
    words = re.findall(r"[^.-]+", host)
    folders = path.split("/")
    tokens = {f"top:{names[-1]}", f"domain:{'.'.join(names[-2:])}", *(f"word:{w}" for w in words)}
    if len(folders) > 2:
        tokens.add(f"folder:{folders[1]}")
    if "." in folders[-1]:
        tokens.add(f"type:{folders[-1].rpartition('.')[2]}")
    if query:
        tokens.add(f"parameter:{query.partition('=')[0]}")
    return sorted(tokens)


class TokenRule(NamedTuple):
    tokens: frozenset[str]
    verdict: str
    confidence: float


def mine_rules(labelled: DataFrame, stated: frozenset[str] = frozenset()) -> list[TokenRule]:
    """Token rules from rows of ``url`` and ``label``; null labels teach nothing.

    ``stated`` tokens become rules by their confidence alone, however rare they are.
    """
    shared_root(labelled.sparkSession)

    def start():
        return lambda url: {"tokens": url_tokens(url)}

    urls = (
        labelled.where("label is not null")
        .select(
            "label",
            F.xxhash64("url").alias("hash"),
            text_function(start, "tokens array<string>")(F.col("url"))["tokens"].alias("tokens"),
        )
        .checkpoint()
    )
    sizes = {r["label"]: r["count"] for r in urls.groupBy("label").count().collect()}
    least = {label: math.ceil(LEAST_SUPPORT * n) for label, n in sizes.items()}
    if not sizes:
        return []
    of_label = {label: f"n{k}" for k, label in enumerate(sizes)}
    known = F.col("token").isin(*stated) if stated else F.lit(False)
    tokens = (
        urls.select("label", "hash", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.pmod("hash", F.lit(1 << 30))).alias("cover"),
            *(F.count_if(F.col("label") == label).alias(name) for label, name in of_label.items()),
        )
        .where(reduce(or_, (F.col(name) >= least[label] for label, name in of_label.items()), known))
        .collect()  # a URL's number of tokens / LEAST_SUPPORT for each label at most
    )
    found: list[TokenRule] = []
    for label, name in of_label.items():
        mixed: dict[tuple[int, int], str] = {}
        for row in sorted(tokens, key=lambda r: r["token"]):
            if row[name] < least[label] and row["token"] not in stated:
                continue
            if row[name] >= LEAST_CONFIDENCE * row["n"]:
                found.append(TokenRule(frozenset([row["token"]]), label, row[name] / row["n"]))
            else:
                # Tokens of the very same URLs say the same; one of them stands for all.
                mixed.setdefault((row["n"], row["cover"]), row["token"])
        found += _combined_rules(urls, label, set(mixed.values()), (least[label] - 0.5) / sizes[label])
    rules: list[TokenRule] = []
    by_token: dict[str, list[TokenRule]] = defaultdict(list)
    for rule in sorted(found, key=lambda r: (len(r.tokens), sorted(r.tokens), r.verdict)):
        shorter = (r for token in rule.tokens for r in by_token[token])
        if not any(r.verdict == rule.verdict and r.tokens < rule.tokens for r in shorter):
            rules.append(rule)
            by_token[min(rule.tokens)].append(rule)
    return rules


def _combined_rules(urls: DataFrame, label: str, mixed: set[str], support: float) -> list[TokenRule]:
    """Rules of two or more of the tokens ``mixed``, none of which is a rule for ``label`` by itself."""
    if len(mixed) < 2:
        return []

    def start():
        return lambda tokens: {"items": sorted(mixed.intersection(tokens))}

    items = urls.where(F.col("label") == label).select(
        text_function(start, "items array<string>")(F.col("tokens"))["items"].alias("items")
    )
    frequent = FPGrowth(minSupport=support).fit(items).freqItemsets.where("size(items) > 1").collect()
    sets = [TokenRule(frozenset(row["items"]), label, 0.0) for row in frequent]
    number = {rule.tokens: k for k, rule in enumerate(sets)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, counts = rule_index(sets), Counter()
        for batch in batches:
            for tokens in map(set, batch["tokens"]):
                counts.update(number[r.tokens] for t in tokens for r in index.get(t, ()) if r.tokens <= tokens)
        yield pd.DataFrame({"k": list(counts), "n": list(counts.values())}, dtype="int64")

    counted = urls.select("tokens").mapInPandas(count, "k long, n long").groupBy("k").agg(F.sum("n").alias("n"))
    return [
        sets[k]._replace(confidence=frequent[k]["freq"] / n)
        for k, n in counted.collect()
        if frequent[k]["freq"] >= LEAST_CONFIDENCE * n
    ]


def rule_index(rules: list[TokenRule]) -> dict[str, list[TokenRule]]:
    """Rules under the token that the fewest of them have."""
    uses = Counter(token for rule in rules for token in rule.tokens)
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (uses[t], t))].append(rule)
    return dict(index)


def judge_urls(url: Column, host_rules: dict[str, str], rules: list[TokenRule]) -> Column:
    """Struct of host, path, the host rule that fits, and the verdict.

    Without a host rule, the fitting token rule of the highest confidence
    decides; ties go to ``allow``, as does a URL that no rule fits.
    """

    def start() -> Callable[[str | None], dict[str, Any]]:
        index = rule_index(rules)

        def judge(value: str | None) -> dict:
            host, path, _ = split_url(value)
            rule = host_rule(host, path, host_rules)
            tokens = set(url_tokens(value))
            fitting = [r for t in tokens for r in index.get(t, ()) if r.tokens <= tokens]
            best = max(fitting, key=lambda r: (r.confidence, r.verdict == "allow"), default=None)
            verdict = host_rules[rule] if rule else best.verdict if best else "allow"
            reason = None if rule or not best else " ".join(sorted(best.tokens))
            return {"host": host, "path": path, "rule": rule, "verdict": verdict, "token_rule": reason}

        return judge

    return text_function(start, "host string, path string, rule string, verdict string, token_rule string")(url)


def seed_labels(url: Column, host_rules: dict[str, str], unwanted: set[str]) -> Column:
    """``block`` for a URL that a host rule blocks or whose host has an unwanted word, else ``allow``.

    Most URLs that nothing speaks against are fine, so they count as allowed;
    only combinations that stand out against them become blocking rules.
    """

    def start():
        def judge(value: str | None) -> dict:
            host, path, _ = split_url(value)
            if unwanted.intersection(re.split(r"[.-]", host)):
                return {"label": "block"}
            return {"label": host_rules.get(host_rule(host, path, host_rules), "allow")}

        return judge

    return text_function(start, "label string")(url)["label"]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    labelled = pages.select("url", seed_labels(F.col("url"), HOST_RULES, UNWANTED).alias("label"))
    rules = mine_rules(labelled, frozenset(f"word:{word}" for word in UNWANTED))
    return pages.select("page_id", judge_urls(F.col("url"), HOST_RULES, rules).alias("judged")).select(
        "page_id", "judged.*"
    )
