"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pre-tokens by the vocabulary's split pattern. Inside a pre-token, pairs of
neighbouring parts wait in buckets by merge rank; a two-level bitmap over the ranks finds the
lowest non-empty bucket with two find-first-set steps. Merging a pair leaves entries of its old
neighbours behind, which are skipped when they come up. The cost per merge does not depend on
the pre-token's length, so a pre-token of a million characters is no special case.

Defined results: a null or empty text gives no ids and decodes to no bytes; a null list of ids, or
one that holds an id outside the vocabulary, decodes to null. Rows are never dropped or merged, and a
column of the input that has the output column's name is replaced.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from arenaflow.llm.common import Memory, text_of, worker_memory

# Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded pre-tokens that a Python worker remembers, and the longest one it remembers.
REMEMBERED_PIECES = 650_000
REMEMBERED_LENGTH = 48

# Characters outside Latin-1: one stands between the tokens of a vocabulary, one for an id that has no token.
BETWEEN, UNKNOWN = "\u0100", "\u0101"


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks by token bytes, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class RankQueue:
    """Positions in buckets by rank; the lowest rank, and in it the lowest position, comes first.

    ``words`` holds one bit for each non-empty bucket, 256 to a word, and ``top`` one bit for each
    non-zero word.
    """

    __slots__ = ("top", "words", "buckets")

    def __init__(self, buckets: dict[int, list[int]]) -> None:
        self.top, self.words, self.buckets = 0, {}, buckets
        for rank in buckets:
            self._mark(rank)

    def _mark(self, rank: int) -> None:
        word = rank >> 8
        self.words[word] = self.words.get(word, 0) | 1 << (rank & 255)
        self.top |= 1 << word

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [position]
            self._mark(rank)
        else:
            heappush(bucket, position)

    def pop(self) -> tuple[int, int]:
        top = self.top
        word = (top & -top).bit_length() - 1
        bits = self.words[word]
        rank = word << 8 | (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        del self.buckets[rank]
        self.words[word] = bits = bits & (bits - 1)
        if not bits:
            self.top = top & (top - 1)
        return rank, bucket[0]


def encode_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token."""
    if piece in ranks:
        return [ranks[piece]]
    size, rank_of = len(piece), ranks.get
    after = list(range(1, size + 1))  # start of the next part; -1 once merged into the part before
    before = list(range(-1, size))
    buckets: dict[int, list[int]] = {}
    for i in range(size - 1):
        if (rank := rank_of(piece[i:i + 2])) is not None:
            buckets.setdefault(rank, []).append(i)
    queue = RankQueue(buckets)
    while queue.top:
        rank, i = queue.pop()
        middle = after[i]
        if middle < 0 or middle == size or rank_of(piece[i:after[middle]]) != rank:
            continue  # stale: a neighbour has changed since
        end = after[i] = after[middle]
        after[middle] = -1
        before[end] = i
        if i and (rank := rank_of(piece[before[i]:end])) is not None:
            queue.push(rank, before[i])
        if end < size and (rank := rank_of(piece[i:after[end]])) is not None:
            queue.push(rank, i)
    ids, i = [], 0
    while i < size:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class PieceIds(Memory):
    """Packed 32-bit ids of pre-tokens, encoded when first asked for."""

    def __init__(self, vocabulary: bytes) -> None:
        super().__init__(REMEMBERED_PIECES)
        self.ranks = parse_ranks(vocabulary)

    def __missing__(self, piece: str) -> bytes:
        packed = self.recall(piece)
        if packed is None:
            packed = array("i", encode_piece(piece.encode(), self.ranks)).tobytes()
            if len(piece) <= REMEMBERED_LENGTH:
                self.remember(piece, packed)
        return packed


def _encoder(vocabulary: bytes, pattern: str):
    @arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of = worker_memory(PieceIds, vocabulary).__getitem__
        pieces = regex.compile(pattern).findall
        for texts in batches:
            packed, ends = bytearray(), [0]
            for text in texts:
                packed += b"".join(map(ids_of, pieces(text.as_py())))
                ends.append(len(packed) // 4)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(packed, np.int32)))

    return encode_texts


def _token_texts(vocabulary: bytes) -> Column:
    """Constant array of the tokens by rank, each byte as the Latin-1 character of that number."""
    ranks = parse_ranks(vocabulary)
    texts = [UNKNOWN] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        texts[rank] = token.decode("latin-1")
    return F.split(F.lit(BETWEEN.join(texts)), BETWEEN)


def read_vocabulary(path: str) -> bytes:
    """Content of a rank file; it is small and travels to the tasks with the plan."""
    with open(path, "rb") as file:
        return file.read()


def encode(df: DataFrame, vocabulary: bytes, text: str = "text", ids: str = "ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the token ids of each whole text as ``array<int>``."""
    return df.withColumn(ids, _encoder(vocabulary, pattern)(text_of(text)))


def decode(df: DataFrame, vocabulary: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that each list of ids stands for.

    Spark looks the tokens up itself, so no second Python worker runs beside the one that encodes.
    """
    tokens = _token_texts(vocabulary)
    texts = F.transform(F.col(ids).cast("array<int>"), lambda rank: F.get(tokens, rank))
    as_bytes = lambda text: F.when(~F.contains(text, F.lit(UNKNOWN)), F.encode(text, "ISO-8859-1"))
    return df.withColumn(decoded, F.transform(F.array(F.array_join(texts, "", UNKNOWN)), as_bytes)[0])
