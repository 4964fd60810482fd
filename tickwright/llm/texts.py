"""Helpers shared by the document operators: running a function over texts, and word caches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.sources.tables import table_path

BATCH_BYTES = "4m"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def tokenizer_file(name: str) -> str:
    """Path of a public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of a few megabytes, unless the session sets a size itself.

    Executors hold each batch several times over, outside the heap, and keep that memory.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, BATCH_BYTES)


def text_function(
    start: Callable[[], Callable[[Any], dict[str, Any]]], fields: str
) -> Callable[[Column], Column]:
    """A column function from a text (or its bytes) to a struct of ``fields``.

    ``start`` runs once per task and returns the function that turns one value,
    which may be None, into a dict of the fields. The column counts as
    nondeterministic so that a filter on it is never evaluated a second time.
    """
    names = [field.strip().split(" ")[0] for field in fields.split(",")]

    def over_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judge = start()
        for values in batches:
            yield pd.DataFrame([judge(value) for value in values], columns=names)

    return F.pandas_udf(over_batches, fields).asNondeterministic()


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have yet, in any letter case."""
    taken = {name.lower() for name in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


class WordCache:
    """Encodings of words, each made once while the cache holds it.

    ``encode`` takes a list of words and returns one value for each. The cache
    starts anew when it holds ``limit`` words, so its memory is bounded.
    """

    def __init__(self, encode: Callable[[list], Iterable], limit: int = 200_000) -> None:
        self._encode, self._limit, self._known = encode, limit, {}

    def __call__(self, words: list) -> list:
        known = self._known
        missing = list(set(words).difference(known))
        if missing:
            if len(known) + len(missing) > self._limit:
                known.clear()
                missing = list(set(words))
            known.update(zip(missing, self._encode(missing), strict=True))
        return list(map(known.__getitem__, words))
