"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. A letter trigram is
bound from its letters' vectors, each permuted by its place; a text is the
bundle (sum) of its trigrams; a language is the bundle of its training texts.
A text gets the language whose profile has the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.texts import documents, text_function

DIMENSIONS = 1024
UNDETERMINED = "und"

_BITS = 18  # holds a row number of any Unicode letter
_BLOCK = 2048  # trigrams bound at a time


class Letters:
    """Random vectors of the letters seen so far; row 0 is the gap between words.

    A letter's vector depends on its code point alone, so all tasks agree.
    """

    def __init__(self) -> None:
        self._rows = np.full(0x110000, -1, np.int32)
        self._vectors = np.empty((3, 0, DIMENSIONS), np.int8)
        self._add([0x20])
        self._rows[0x20] = 0

    def _add(self, codes: list[int]) -> None:
        new = np.stack([np.random.default_rng(c).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1 for c in codes])
        places = np.stack([np.roll(new, place, axis=1) for place in (2, 1, 0)])
        self._vectors = np.concatenate([self._vectors, places.astype(np.int8)], axis=1)

    def trigrams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Distinct letter trigrams of a text and their counts; none without letters."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        rows = self._rows[codes]
        if (rows < 0).any():
            new = [int(c) for c in np.unique(codes[rows < 0])]
            letters = [c for c in new if chr(c).isalpha()]
            self._rows[new] = 0
            if letters:
                self._rows[letters] = np.arange(len(letters)) + self._vectors.shape[1]
                self._add(letters)
            rows = self._rows[codes]
        rows = np.concatenate([[0], rows, [0]]).astype(np.int64)
        rows = rows[np.concatenate([[True], (rows[1:] != 0) | (rows[:-1] != 0)])]
        if not rows.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.unique(rows[:-2] << 2 * _BITS | rows[1:-1] << _BITS | rows[2:], return_counts=True)

    def bind(self, trigrams: np.ndarray) -> Iterator[np.ndarray]:
        """Vectors of trigrams, a block at a time."""
        (first, second, third), mask = self._vectors, (1 << _BITS) - 1
        for at in range(0, len(trigrams), _BLOCK):
            keys = trigrams[at : at + _BLOCK]
            bound = first[keys >> 2 * _BITS] * second[keys >> _BITS & mask] * third[keys & mask]
            yield bound.astype(np.float32)

    def bundle(self, trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = np.split(counts.astype(np.float32), range(_BLOCK, len(counts), _BLOCK))
        return sum((w @ v for w, v in zip(weights, self.bind(trigrams))), np.zeros(DIMENSIONS, np.float32))

    def respond(self, trigrams: np.ndarray, profiles: np.ndarray) -> np.ndarray:
        return np.concatenate([v @ profiles.T for v in self.bind(trigrams)])


class Responses:
    """Inner products of trigram vectors with the language profiles, kept for the next texts.

    By linearity they add up to a text's inner products, without its bundle.
    """

    def __init__(self, profiles: np.ndarray, limit: int = 500_000) -> None:
        self._letters, self._profiles, self._limit = Letters(), profiles, limit
        self._forget()

    def _forget(self) -> None:
        self._keys = np.array([np.iinfo(np.int64).max])
        self._values = np.zeros((1, len(self._profiles)), np.float32)

    def cosines(self, text: str) -> np.ndarray | None:
        """Cosine of a text with each profile; None for a text without letters.

        Trigram vectors are all but orthogonal, so a bundle's length is taken
        as the root of its squared counts.
        """
        keys, counts = self._letters.trigrams(text)
        if not len(keys):
            return None
        at = np.searchsorted(self._keys, keys)
        new = keys[self._keys[at] != keys]
        if len(new):
            if len(self._keys) + len(new) > self._limit:
                self._forget()
                new = keys
            places = np.searchsorted(self._keys, new)
            self._keys = np.insert(self._keys, places, new)
            self._values = np.insert(self._values, places, self._letters.respond(new, self._profiles), axis=0)
            at = np.searchsorted(self._keys, keys)
        length = np.sqrt(DIMENSIONS * float(counts @ counts))
        return counts.astype(np.float32) @ self._values[at] / length


def _partial_profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    letters, sums = Letters(), {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            bundled = letters.bundle(*letters.trigrams(" ".join(texts)))
            sums[lang] = sums.get(lang, 0) + bundled.astype(np.float64)
    for lang, total in sums.items():
        yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "weight": total})


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Unit profile of each language from rows of ``text`` and ``lang``.

    Rows with a null in either column teach nothing. Tasks send one partial
    profile per language; the driver gets one profile per language.
    """
    rows = (
        labelled.select("lang", "text")
        .where("lang is not null and text is not null")
        .mapInPandas(_partial_profiles, "lang string, place int, weight double")
        .groupBy("lang", "place")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "weight"))).alias("profile"))
        .select("lang", "profile.weight")
        .collect()
    )
    profiles = {row["lang"]: np.array(row["weight"]) for row in rows}
    return {k: v / np.linalg.norm(v) for k, v in sorted(profiles.items()) if v.any()}


def language_of(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """Struct of ``lang_pred`` and ``score`` (the cosine, 0 at least) for a text.

    A text that is null or has no letter, or any text when nothing was learned,
    is ``und`` with score 0. Equal cosines go to the first language by name.
    """
    names, matrix = list(profiles), np.array(list(profiles.values()), np.float32)

    def start():
        responses = Responses(matrix)

        def judge(value: str | None) -> dict:
            cosines = responses.cosines(value or "") if names else None
            if cosines is None:
                return {"lang_pred": UNDETERMINED, "score": 0.0}
            best = int(cosines.argmax())
            return {"lang_pred": names[best], "score": float(min(max(cosines[best], 0.0), 1.0))}

        return judge

    return text_function(start, "lang_pred string, score double")(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document.

    One third of the documents, chosen by a hash of the id, is held out: it
    takes no part in learning, so its labels measure the accuracy.
    """
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    profiles = learn_profiles(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language_of(F.col("text"), profiles).alias("found")
    ).select("doc_id", "held_out", "found.*")
