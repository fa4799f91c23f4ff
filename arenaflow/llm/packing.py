"""Packs tokenized documents into as few training sequences of a fixed size as it can.

Only documents longer than a sequence are cut, from their end into full sequences, so that a shorter piece can only
be their first one. All other pieces are packed whole by a grouping genetic algorithm. Spark deals them into blocks
of about ``BLOCK_PIECES``, each a packing problem of its own that several islands solve from different starts. An
individual assigns every piece to a sequence. A crossover injects whole well-filled sequences of one parent into the other, removes the
sequences that hold the same pieces again, and puts the pieces displaced by that where they fit best. Between
epochs the best individual of each island migrates to the next one.

The pieces in the emptiest sequence of each block then form new, fewer blocks, until one is left. So the number of
sequences stays near the least possible one, however many blocks the corpus needs, and no task sees more than a block.
A block stops as soon as one of its islands has a packing that no other can undercut.

Defined results: null and empty texts hold the end token alone. Rows that repeat an id are packed as separate
documents. Special tokens written out in a text are encoded as the tokenizers library does it by default. Pieces
without a length, or longer than a sequence, get no place (null). Input columns with the output's names are replaced.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from arenaflow.llm.common import byte_alphabet, stored, text_of, worker_memory

BLOCK_PIECES = 4096
ISLANDS = 3
EPOCHS = 2
POPULATION = 6
GENERATIONS = 12
DISSOLVED = 1 / 32  # share of the emptiest sequences that a crossover dissolves
IDS_TOGETHER = 2 ** 19  # ids after which a worker hands over what it has, rather than hold those of a whole batch of texts

# How byte-level vocabularies cut a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts in which every run of white space is one character, or two line ends; it needs no look-ahead.
PLAIN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
_rare_space = re.compile("[\t\r\v\f\x85\xa0  -     　]").search


class ByteLevelEncoder:
    """Ids as the tokenizers library gives them for a byte-level BPE vocabulary, at a fraction of its time."""

    def __init__(self, vocabulary: str) -> None:
        parsed, byte_of = json.loads(vocabulary), byte_alphabet()
        self.special = [token["content"] for token in parsed["added_tokens"]]
        ranks = {bytes(byte_of[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in self.special}
        self.general, self.plain = (tiktoken.Encoding("byte level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                                    .encode_ordinary for pattern in (SPLIT_PATTERN, PLAIN_PATTERN))
        self.vocabulary = vocabulary

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.vocabulary)

    def encode(self, text: str) -> list[int]:
        if any(token in text for token in self.special):
            return self.library.encode(text, add_special_tokens=False).ids
        if ("  " in text or " \n" in text or "\n " in text or "\n\n\n" in text or text[-1:].isspace() or _rare_space(text)):
            return self.general(text)
        return self.plain(text)


def _id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids)))


def encode_batches(batches: Iterator[pa.Array], vocabulary: str, end_id: int) -> Iterator[pa.Array]:
    """Ids of every text in order, in arrays of about ``IDS_TOGETHER`` ids however many texts come at once."""
    encode = worker_memory(ByteLevelEncoder, vocabulary).encode
    for texts in batches:
        ids, held = [], 0
        for text in texts:
            ids.append(np.array([*encode(text.as_py()), end_id], np.int32))
            held += len(ids[-1])
            if held >= IDS_TOGETHER:
                yield _id_lists(ids)
                ids, held = [], 0
        if ids:
            yield _id_lists(ids)


def _encoder(vocabulary: str, end_id: int):
    @arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encode_batches(batches, vocabulary, end_id)

    return encode_texts


def encode_pieces(docs: DataFrame, vocabulary_file: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of every text of ``docs`` (doc_id, text), closed by ``end_id``, in pieces of at most ``capacity`` ids.

    Returns (doc_id, piece, start, length, ids).
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    size = F.size("_ids")
    first = (size - 1) % capacity + 1  # only the first piece may be shorter than a sequence
    starts = F.concat(F.array(F.lit(0)), F.when(size > first, F.sequence(first, size - 1, F.lit(capacity))).otherwise(F.array()))
    return (docs.select("doc_id", _encoder(vocabulary, end_id)(text_of("text")).alias("_ids"))
            .select("doc_id", "_ids", first.alias("_first"), F.posexplode(starts).alias("piece", "_start"))
            .select("doc_id", "piece", F.col("_start").cast("long").alias("start"),
                    F.when(F.col("piece") == 0, F.col("_first")).otherwise(capacity).cast("long").alias("length"),
                    F.slice("_ids", F.col("_start") + 1, F.when(F.col("piece") == 0, F.col("_first")).otherwise(capacity)).alias("ids")))


class Packing:
    """One packing problem: pieces of given lengths, longest first, for sequences of ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: int) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.least = -(-int(lengths.sum()) // capacity)
        self.random = np.random.default_rng(seed)

    def fills(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins, self.lengths).astype(np.int64)

    def fitness(self, bins: np.ndarray) -> float:
        """Mean square of how full the sequences are: fewer ones, and full ones beside one nearly empty, are better."""
        fills = self.fills(bins)
        return float((fills.astype(float) ** 2).sum() / len(fills) / self.capacity ** 2)

    def least_possible(self, bins: np.ndarray) -> bool:
        """No packing has fewer sequences."""
        return int(bins.max(initial=-1)) < self.least

    def best_fit(self, bins: np.ndarray, displaced: np.ndarray) -> np.ndarray:
        """Put each displaced piece, in the given order, where it leaves the least room; -1 in ``bins`` marks them."""
        used = int(bins.max(initial=-1)) + 1
        room = self.capacity - np.bincount(bins[bins >= 0], self.lengths[bins >= 0], used).astype(np.int64)
        by_room: dict[int, list[int]] = {}
        for place in np.flatnonzero((room > 0) & (room < self.capacity)).tolist():
            by_room.setdefault(int(room[place]), []).append(place)
        rooms = sum(1 << size for size in by_room)  # a bit for each size of room that some sequence has
        placed = []
        for length in self.lengths[displaced].tolist():
            fitting = rooms >> length
            if fitting:
                size = (fitting & -fitting).bit_length() - 1 + length
                places = by_room[size]
                place = places.pop()
                if not places:
                    del by_room[size]
                    rooms ^= 1 << size
            else:
                place, size, used = used, self.capacity, used + 1
            placed.append(place)
            if left := size - length:
                if left in by_room:
                    by_room[left].append(place)
                else:
                    by_room[left] = [place]
                    rooms |= 1 << left
        bins[displaced] = placed
        return np.unique(bins, return_inverse=True)[1]

    def start(self, spread: float) -> np.ndarray:
        """Best fit, longest pieces first; ``spread`` blurs this order."""
        order = np.argsort(-self.lengths * (1 + spread * self.random.standard_normal(len(self.lengths))), kind="stable")
        return self.best_fit(np.full(len(self.lengths), -1), order)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """The receiver with half of the donor's well-filled sequences in place of those that hold the same pieces.

        The receiver's emptiest sequences are dissolved too, so that their pieces can fill gaps elsewhere.
        """
        fills, own = self.fills(donor), self.fills(receiver)
        injected = ((fills >= np.median(fills)) & (self.random.random(len(fills)) < 0.5))[donor]
        emptied = own <= np.quantile(own, DISSOLVED)
        emptied[receiver[injected]] = True
        child = np.where(injected, donor + len(emptied), np.where(emptied[receiver], -1, receiver))
        return self.best_fit(child, np.flatnonzero(child < 0))

    def evolve(self, population: list[np.ndarray]) -> list[np.ndarray]:
        """Some generations; the best individual comes first."""
        if not population:
            population = [self.start(0)]
        while len(population) < POPULATION and not self.least_possible(population[0]):
            population.append(self.start(0.2))
        ranked = sorted(((self.fitness(bins), i, bins) for i, bins in enumerate(population)), key=lambda one: (-one[0], one[1]))
        for generation in range(GENERATIONS):
            if self.least_possible(ranked[0][2]):
                break
            for n in range(POPULATION // 2):
                one, other = self.random.choice(len(ranked), 2, replace=False)
                child = self.cross(ranked[max(one, other)][2], ranked[min(one, other)][2])
                ranked.append((self.fitness(child), POPULATION * (generation + 1) + n, child))
            ranked = sorted(ranked, key=lambda one: (-one[0], one[1]))[:POPULATION]
        return [bins for _, _, bins in ranked]


def _evolve(capacity: int, level: int):
    def evolve(key: tuple, pieces: pa.Table) -> pa.Table:
        """One island: (block, island, _row, length, population), where each piece has its sequence in every individual."""
        block, island = (part.as_py() for part in key)
        pieces = pieces.sort_by([("length", "descending"), ("_row", "ascending")])
        rows, lengths = pieces["_row"].to_numpy(), pieces["length"].to_numpy()
        problem = Packing(lengths, capacity, [block, island, level])
        given = pieces["population"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1).T
        population = problem.evolve([np.unique(bins, return_inverse=True)[1] for bins in given])
        best = population[0]
        order = np.lexsort((np.arange(len(best)), best))
        first = np.flatnonzero(np.diff(best[order], prepend=-1))
        before = np.cumsum(lengths[order]) - lengths[order]
        sequence, offset = np.empty_like(rows), np.empty_like(rows)
        sequence[order] = np.repeat(np.minimum.reduceat(rows[order], first), np.diff([*first, len(rows)]))
        offset[order] = before - np.repeat(before[first], np.diff([*first, len(rows)]))
        same = lambda value: pa.repeat(value, len(rows))
        return pa.table({
            "block": same(block), "island": same(pa.scalar(island, pa.int32())), "_row": rows, "length": lengths,
            "population": pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(population), pa.int32()),
                                                   pa.array(np.stack(population, 1).ravel(), pa.int32())),
            "fitness": same(problem.fitness(best)), "settled": same(problem.least_possible(best)),
            "sequence_id": sequence, "offset": offset, "emptiest": best == np.argmin(problem.fills(best))})

    return evolve


ISLAND_ROWS = ("block long, island int, _row long, length long, population array<int>, fitness double, settled boolean, "
               "sequence_id long, offset long, emptiest boolean")


def _pack_blocks(pieces: DataFrame, blocks: int, capacity: int, level: int) -> DataFrame:
    """The best packing that the islands find for each block of ``pieces`` (_row, length)."""
    evolved = lambda rows: stored(rows.groupBy("block", "island").applyInArrow(_evolve(capacity, level), ISLAND_ROWS), "islands")
    islands = evolved(pieces.select(
        F.pmod(F.xxhash64("_row", F.lit(level)), F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "_row", "length",
        F.array().cast("array<int>").alias("population")))
    settled = []
    for _ in range(EPOCHS - 1):
        marked = islands.withColumn("done", F.max("settled").over(Window.partitionBy("block")))
        going_on = marked.where("not done").drop("done")
        if going_on.isEmpty():
            break
        settled.append(marked.where("done").drop("done"))
        guests = going_on.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), "_row", F.col("population")[0].alias("guest"))
        islands = evolved(going_on.join(guests, ["block", "island", "_row"]).select(
            "block", "island", "_row", "length", F.concat(F.array("guest"), "population").alias("population")))
    for earlier in settled:
        islands = islands.unionByName(earlier)
    best = islands.groupBy("block").agg(F.max_by("island", F.struct("fitness", -F.col("island"))).alias("island"))
    return islands.join(best, ["block", "island"], "left_semi").select("_row", "length", "sequence_id", "offset", "emptiest")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (length, and any others): sequences hold at most ``capacity`` ids,
    without gaps."""
    kept = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    rows = stored(pieces.select(F.monotonically_increasing_id().alias("_row"), *kept), "pieces")
    full = F.col("length") == capacity
    left = rows.select("_row", F.col("length").cast("long").alias("length")).where((F.col("length") >= 0) & (F.col("length") < capacity))
    placed, level, blocks = [], 0, 2
    while blocks > 1:
        blocks = max(1, round(left.count() / BLOCK_PIECES))
        packed = stored(_pack_blocks(left, blocks, capacity, level), "packed")
        placed.append(packed if blocks == 1 else packed.where("not emptiest"))
        left, level = packed.where("emptiest").select("_row", "length"), level + 1
    places = placed[0]
    for later in placed[1:]:
        places = places.unionByName(later)
    return (rows.join(places.select("_row", "sequence_id", "offset"), "_row", "left")
            .select(*kept, F.when(full, F.col("_row")).otherwise(F.col("sequence_id")).alias("sequence_id"),
                    F.when(full, F.lit(0)).otherwise(F.col("offset")).cast("long").alias("offset")))
