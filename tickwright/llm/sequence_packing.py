"""Packing of tokenised documents into training sequences of balanced cost.

Attention makes a long document dearer than its tokens suggest, so a document
costs a linear and a quadratic part. Documents, dearest first, go to the
cheapest sequence that still has room; what fits nowhere is cut to fill the
room that is left. Each task packs its documents block by block, so nothing is
shuffled and memory is bounded by a block.
"""

from __future__ import annotations

import heapq
import math
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice
from string import punctuation
from unicodedata import normalize

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tickwright.llm.texts import documents, tokenizer_file

CAPACITY = 2048
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"
BLOCK = 1 << 21  # tokens packed together at least, but for a task's last block
QUADRATIC = 1 / 4096  # cost of a pair of tokens in one document, against a token's own cost


def cost(length: int) -> float:
    """Estimated training cost of a piece of a document."""
    return length + QUADRATIC * length * length


class OpenSequences:
    """Sequences by the room they have left, to find the cheapest one with enough of it.

    Those with equal room form a heap; a tree over all rooms holds the least entry below each node.
    """

    _NONE = (math.inf, 0, 0)

    def __init__(self, count: int, capacity: int) -> None:
        self._rooms = capacity + 1
        self._heaps = [[] for _ in range(self._rooms)]
        self._heaps[capacity] = [(0.0, k, capacity) for k in range(count)]  # sorted, so a heap
        self._least = [self._NONE] * (2 * self._rooms)
        self._update(capacity)

    def _update(self, room: int) -> None:
        least, node = self._least, room + self._rooms
        least[node] = self._heaps[room][0] if self._heaps[room] else self._NONE
        while node > 1:
            node >>= 1
            least[node] = min(least[2 * node], least[2 * node + 1])

    def put(self, spent: float, sequence: int, room: int) -> None:
        heapq.heappush(self._heaps[room], (spent, sequence, room))
        self._update(room)

    def take(self, length: int) -> tuple[float, int, int] | None:
        """Cost, number and room of the cheapest sequence with room for ``length``, which is removed."""
        best, low, high = self._NONE, length + self._rooms, 2 * self._rooms
        while low < high:
            if low & 1:
                best = min(best, self._least[low])
                low += 1
            if high & 1:
                high -= 1
                best = min(best, self._least[high])
            low, high = low >> 1, high >> 1
        if best is self._NONE:
            return None
        heapq.heappop(self._heaps[best[2]])
        self._update(best[2])
        return best


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` of documents with these lengths.

    There are as few sequences as the tokens allow, and all but one are full.
    Equal costs go to the earlier document and the earlier sequence.
    """
    pieces, whole, sequences = [], [], 0
    for document, length in enumerate(lengths):
        full = length // capacity
        pieces += [(document, k * capacity, capacity, sequences + k, 0) for k in range(full)]
        sequences += full
        if length % capacity:
            whole.append((-cost(length % capacity), document, full * capacity, length % capacity))
    total = sum(x[3] for x in whole)
    count = -(-total // capacity)
    used = [0] * count
    open_sequences = OpenSequences(count, capacity)
    cut = []
    for negative, document, start, length in sorted(whole):
        found = open_sequences.take(length)
        if not found:
            cut.append((document, start, length))
            continue
        spent, k, left = found
        pieces.append((document, start, length, sequences + k, used[k]))
        used[k] += length
        if left > length:
            open_sequences.put(spent - negative, k, left - length)
    room = iter([k for k in range(count) if used[k] < capacity])
    k = next(room, None)
    for document, start, length in cut:
        while length:
            if used[k] == capacity:
                k = next(room)
                continue
            part = min(length, capacity - used[k])
            pieces.append((document, start, part, sequences + k, used[k]))
            used[k] += part
            start, length = start + part, length - part
    return pieces


# The byte-level alphabet: printable bytes stand for themselves, others for characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_ALPHABET = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in set(_PRINTABLE))
}


class Runs(dict):
    """Ids by run, found when first asked for.

    When ``limit`` runs are held, only the first half stays, where most of the frequent ones are.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = 300_000) -> None:
        self._encode, self._limit = encode, limit

    def __missing__(self, run: str) -> bytes:
        if len(self) >= self._limit:
            first = list(islice(self.items(), self._limit // 2))
            self.clear()
            self.update(first)
        ids = self[run] = self._encode(run)
        return ids


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    The vocabulary drops white space and never joins across it, so a text's ids
    are those of the runs between its spaces and line breaks, one after another.
    """

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._merge = self._tokenizer.model.tokenize
        self._marks = lru_cache(4096)(self._encode_any)
        self._runs = Runs(self._encode)

    def _encode(self, run: str) -> bytes:
        word = run.rstrip(punctuation)
        ids = self._encode_word(word) if word.isalpha() else None
        return self._encode_any(run) if ids is None else ids + self._marks(run[len(word) :])

    def _encode_word(self, word: str) -> bytes | None:
        """Ids of a run of letters, if the vocabulary's rules keep it together and apart from a mark after it."""
        if word.isascii():
            plain = word.lower()
        else:
            plain = "".join(c.lower() for c in normalize("NFC", word))
            if not plain.isalpha():  # a few letters gain a mark in lower case, where the rules split
                return None
            plain = "".join(map(_ALPHABET.__getitem__, plain.encode()))
        ids = [token.id for token in self._merge(plain)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_any(self, run: str) -> bytes:
        ids = self._tokenizer.encode(run, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self._runs.__getitem__, text.replace("\n", " ").split(" ")))


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Pieces of all documents, each in its place in a sequence of at most 2048 tokens.

    A document is its text's ids and an end mark, so a null or empty text is
    the end mark alone. ``ids`` holds a piece's ids as little-endian unsigned
    32-bit integers. Repeated rows are packed as often as they occur. Sequence
    ids are unique over the table.
    """

    def over_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = Encoder(vocabulary)
        end = struct.pack("<I", END_OF_DOCUMENT)
        first = TaskContext.get().partitionId() << 32
        ids, encoded, size = [], [], 0

        def packed() -> pd.DataFrame:
            pieces = pack([len(x) // 4 for x in encoded])
            return pd.DataFrame(
                [
                    (ids[d], start, n, encoded[d][4 * start : 4 * (start + n)], len(encoded[d]) // 4, first + k, at)
                    for d, start, n, k, at in pieces
                ],
                columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            ).astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                encoded.append(encode(text or "") + end)
                size += len(encoded[-1]) // 4
                if size >= BLOCK:
                    yield (done := packed())
                    first = int(done["sequence_id"].max()) + 1
                    ids, encoded, size = [], [], 0
        if ids:
            yield packed()

    return docs.select("doc_id", "text").mapInPandas(
        over_batches,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences; a checksum stands for each piece's ids."""
    return packing_digest(pack_documents(documents(spark, tables_dir), tokenizer_file(VOCABULARY)))


def packing_digest(pieces: DataFrame) -> DataFrame:
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
