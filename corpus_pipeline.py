"""From a document crawl to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before it kept and ``sf_dir`` the folder of the tables. All but the last return
the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import personal_data, sequence_packing, shingle_join, site_quality, texts, token_quality
from tickwright.session import fresh_dir


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the labelled ones, doesn't reject."""
    judged, rejection = site_quality.rejection(docs, site_quality.rejected_labels(spark, sf_dir))
    return judged.where(F.col(rejection) < site_quality.REJECT).drop(rejection)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules on length, repetition and token fertility."""
    return token_quality.good_documents(docs, texts.tokenizer_file(token_quality.VOCABULARY))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, linked by 80 % or more of their runs of five words."""
    return shingle_join.one_of_each_group(docs, width=5, percent=80)


def personal_data_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark of its kind in place of each piece of personal data."""
    text = personal_data.masked(F.col("text"), personal_data.learn_potentials(docs))["text"]
    masked = docs.withColumn("text", text)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as pieces of training sequences, with their token ids."""
    return sequence_packing.pack_documents(docs, texts.tokenizer_file(sequence_packing.VOCABULARY))


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data_masked),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the table ``documents``; each stage's result is written and read again."""
    root, docs = fresh_dir(spark, "corpus"), texts.documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
