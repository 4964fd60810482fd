"""Quality classifier that weighs a document's own signs with what its site is like.

Signs are a document's words, runs of punctuation, and coarse measures of its
style. Each sign's share of rejected documents is learned from labelled rows.
Sites form a hierarchy: the share of a host is shrunk toward the global share,
that of a path toward its host's, the more the fewer labels there are. The
strength of this shrinking is estimated from how much sites differ (empirical
Bayes). The log odds of both parts add up.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from operator import eq

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.texts import documents, small_batches, text_function, unused_name
from tickwright.session import fresh_dir
from tickwright.sources.tables import table_path

SAMPLE = 20_000  # labelled documents that signs are learned from, about
LEAST_SUPPORT = 15  # labelled documents with a sign
DAMPING = 5.0  # documents at the global share added to each sign's counts
CLEAR = 0.75  # least share of rejected documents among those with a telling sign
REJECT = 0.5

_TOKEN = re.compile(r"\w+|[^\w\s]+")


def signs(text: str) -> set[str]:
    """A text's words and punctuation runs in lower case, and tenths of upper-case and repeated ones."""
    tokens = _TOKEN.findall(text)
    n = max(len(tokens), 1)
    upper = 10 * sum(map(str.isupper, tokens)) // n
    again = 10 * sum(map(eq, tokens, islice(tokens, 1, None))) // n
    return {x.lower() for x in set(tokens)} | {f"upper {upper}", f"again {again}", f"size {n.bit_length()}"}


def _count_signs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen: Counter = Counter()
        bad: Counter = Counter()
        for text, rejected in zip(batch["text"], batch["rejected"], strict=True):
            found = signs(text)
            seen.update(found)
            if rejected:
                bad.update(found)
        yield pd.DataFrame({"sign": list(seen), "n": list(seen.values()), "bad": [bad[s] for s in seen]})


def learn_signs(docs: DataFrame, labels: DataFrame, global_share: float) -> dict[str, float]:
    """Log odds of rejection for each telling sign.

    ``labels`` has ``doc_id`` and boolean ``rejected``. About ``SAMPLE`` labelled
    rows, chosen by a hash of the id, are used; repeated texts count once.
    """
    n = labels.count()
    share = min(1.0, SAMPLE / max(n, 1))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = (
        docs.select("doc_id", "text")
        .where("text is not null")
        .join(F.broadcast(sample), "doc_id")  # SAMPLE ids
        .dropDuplicates(["text"])
        .select("text", "rejected")
        .mapInPandas(_count_signs, "sign string, n long, bad long")
        .groupBy("sign")
        .agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        .withColumn("share", (F.col("bad") + DAMPING * global_share) / (F.col("n") + DAMPING))
        .where((F.col("n") >= LEAST_SUPPORT) & (F.col("share") >= CLEAR))
        .select("sign", "share")
        .collect()
    )
    return {row["sign"]: math.log(row["share"] / (1 - row["share"])) for row in rows}


def _shrunk(groups: DataFrame, parent: str) -> Column:
    """Shares of groups ``n, bad`` shrunk toward column ``parent``.

    By the method of moments: what the shares vary beyond chance gives the
    number of labels at which a group's own share weighs as much as its parent's.
    """
    p = F.col(parent)
    spread = groups.agg(
        F.sum(F.col("n") * (F.col("bad") / F.col("n") - p) ** 2).alias("between"),
        F.sum(p * (1 - p)).alias("chance"),
        F.sum(F.col("n") * p * (1 - p)).alias("most"),
        F.sum("n").alias("n"),
    ).first()
    weight = 1e6
    if spread["n"] and spread["between"] > spread["chance"]:
        differ = (spread["between"] - spread["chance"]) / spread["n"]
        weight = min(weight, max(1.0, spread["most"] / spread["n"] / differ))
    return (F.col("bad") + weight * p) / (F.col("n") + weight)


def site_shares(labelled: DataFrame, host: str, path: str, global_share: float) -> tuple[DataFrame, DataFrame]:
    """Shrunk shares of rejected documents by host, and by host and path.

    ``labelled`` has both columns and ``rejected``. Null is a site like any other.
    """
    counts = [F.count("*").alias("n"), F.sum(F.col("rejected").cast("long")).alias("bad")]
    paths = labelled.groupBy(F.col(host).alias("host"), F.col(path).alias("path")).agg(*counts)
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    hosts = hosts.withColumn("global_share", F.lit(global_share))
    hosts = hosts.select("host", _shrunk(hosts, "global_share").alias("host_share"))
    known = hosts.withColumnRenamed("host", "of_host")
    paths = paths.join(known, F.col("host").eqNullSafe(F.col("of_host"))).drop("of_host")
    return hosts, paths.select("host", "path", _shrunk(paths, "host_share").alias("path_share"))


def _written(table: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def rejection(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> tuple[DataFrame, str]:
    """``docs`` with one more column, the probability that a document is to be rejected, and its name.

    ``labels`` has ``doc_id`` and boolean ``rejected``; rows with a null in
    either are left out. Documents of sites without labels are judged by their
    host's share, or the global one. A null text counts as empty, which says
    what very short documents are like. Without labels nothing is rejected.
    """
    small_batches(docs.sparkSession)
    labels = labels.select("doc_id", "rejected").where("doc_id is not null and rejected is not null")
    labels = labels.groupBy("doc_id").agg(F.max("rejected").alias("rejected"))
    global_share = labels.agg(F.avg(F.col("rejected").cast("double"))).first()[0] or 0.0
    global_share = min(max(global_share, 1e-6), 1 - 1e-6)
    telling = learn_signs(docs, labels, global_share)
    sites = docs.select("doc_id", host, path).join(labels, "doc_id")
    hosts, paths = site_shares(sites, host, path, global_share)
    prior = math.log(global_share / (1 - global_share))
    # A document without a telling sign is less likely to be rejected than most.
    plain = prior - 2.0

    def start():
        def judge(text: str | None) -> dict:
            found = signs(text or "").intersection(telling)
            return {"evidence": max(map(telling.__getitem__, found), default=plain)}

        return judge

    evidence, name = unused_name(docs, "evidence"), unused_name(docs, "rejection")
    column = {c: unused_name(docs, f"share_{c}") for c in ("host", "path", "path_share", "of_host", "host_share")}
    # Written first, so that Spark knows how small these tables are; texts then needn't travel to them.
    sites = _written(paths, "sites").withColumnsRenamed(column)
    hosts = _written(hosts, "hosts").select(
        F.col("host").alias(column["of_host"]), F.col("host_share").alias(column["host_share"])
    )
    p = F.coalesce(F.col(column["path_share"]), F.col(column["host_share"]), F.lit(global_share))
    same_path = F.col(host).eqNullSafe(F.col(column["host"])) & F.col(path).eqNullSafe(F.col(column["path"]))
    joined = (
        docs.withColumn(evidence, text_function(start, "evidence double")(F.col("text"))["evidence"])
        .join(sites, same_path, "left")
        .join(hosts, F.col(host).eqNullSafe(F.col(column["of_host"])), "left")
    )
    odds = F.col(evidence) + F.log(p / (1 - p)) - prior
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], (1 / (1 + F.exp(-odds))).alias(name)), name


def rejected_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled documents; low quality and toxicity are both reasons to reject one."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return labels.selectExpr("doc_id", "quality = 0 or toxic = 1 as rejected")


def document_rejection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is to be rejected, and the verdict."""
    judged, name = rejection(documents(spark, tables_dir), rejected_labels(spark, tables_dir))
    return judged.select(
        "doc_id", "source", "lang", F.col(name).alias("rejection"), (F.col(name) < REJECT).alias("kept")
    )
