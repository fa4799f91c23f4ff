"""Finds and removes documents that repeat passages of benchmark items, with suffix arrays.

Every batch of documents is a shard. Its suffix array lists the places where benchmark vocabulary runs on
for a whole window, sorted by the words that follow; other places cannot begin a match and are left out.
Every suffix of every benchmark item is then found by binary search, up to the window length. From each hit the
match goes on, word by word in both directions, to the longest verbatim stretch, with its places in both texts.

Benchmarks travel to the documents in blocks of about ``BLOCK_CHARS`` characters, one after the other,
so neither the driver nor a task ever holds more than one block.

A word is a run of ASCII letters, lowered, digits and characters outside ASCII. An item of fewer words than
the window is one window by itself; an item without words matches nothing.

Defined results: null and empty texts have no words and no matches. Benchmark items without an id mark
words as hit with a null id. Repeated items and documents are each matched. Input columns named like the
output's are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from arenaflow.llm.common import stored, text_of

BLOCK_CHARS = 8_000_000
MATCHES = "array<struct<item_id: string, start: long, n_words: long, item_start: long>>"

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


def _suffixes(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The first ``depth`` word numbers from each start as bytes that sort like the words."""
    taken = words[starts[:, None] + np.arange(depth)].astype(">u4")
    return np.ascontiguousarray(taken).view(f"S{4 * depth}").ravel()


def _alike(one: np.ndarray, other: np.ndarray) -> int:
    """Number of words that two texts share from their start, found in steps that grow."""
    size, done, step = min(len(one), len(other)), 0, 64
    while done < size:
        end = min(size, done + step)
        differing = one[done:end] != other[done:end]
        if differing.any():
            return done + int(differing.argmax())
        done, step = end, 2 * step
    return size


class Passages:
    """The windows of a block of benchmark items, ready to be searched for in shards."""

    def __init__(self, items: list[tuple[str | None, str]], window: int) -> None:
        self.window, self.ids = window, [item for item, _ in items]
        self.numbers: dict[bytes, int] = {}
        self.items: list[np.ndarray] = []
        windows: dict[int, tuple[list, list]] = {}
        for item, (_, text) in enumerate(items):
            words = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words_of(text)]
            self.items.append(np.array(words, np.uint32))
            size = min(window, len(words))
            rows, owners = windows.setdefault(size, ([], []))
            for i in range(len(words) - size + 1 if size else 0):
                rows.append(words[i:i + size] + [0] * (window - size))
                owners.append((item, i))
        windows.pop(0, None)
        self.sizes = {}
        for size, (rows, owners) in windows.items():
            places = np.unique(np.c_[np.array(rows), owners], axis=0)
            keys, first = np.unique(places[:, :-2], axis=0, return_index=True)
            self.sizes[size] = keys, np.r_[first, len(places)], places[:, -2:]

    def find(self, texts: Iterator[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word counts of the texts, their first word's place in the shard, and matches (item, place, words, place in item)."""
        number_of, shard, counts = self.numbers.get, [], []
        for text in texts:
            words = words_of(text)
            counts.append(len(words))
            shard.append(np.fromiter((number_of(word, 0) for word in words), np.uint32, len(words)))
            shard.append(np.zeros(1, np.uint32))  # no match reaches over the end of a text
        counts = np.array(counts, np.int64)
        firsts = np.cumsum(np.r_[0, counts + 1])[:-1]
        hits: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        words = np.zeros(0, np.uint32)
        if self.sizes and len(shard):
            words = np.concatenate([*shard, np.zeros(self.window, np.uint32)])
            ends = np.flatnonzero(words == 0)
            known = np.flatnonzero(words)
            run = ends[np.searchsorted(ends, known)] - known
            starts = known[run >= min(self.sizes)]
            suffixes = _suffixes(words, starts, self.window)
            order = np.argsort(suffixes, kind="stable")
            suffixes, starts = suffixes[order], starts[order]
            for size, (keys, first, owners) in self.sizes.items():
                low = np.searchsorted(suffixes, _suffixes(keys.ravel(), np.arange(len(keys)) * self.window, self.window))
                keys = keys.copy()
                keys[:, size:] = 0xFFFFFFFF
                high = np.searchsorted(suffixes, _suffixes(keys.ravel(), np.arange(len(keys)) * self.window, self.window),
                                       side="right")
                for key in np.flatnonzero(high > low):
                    own = owners[first[key]:first[key + 1]]
                    for item in np.unique(own[:, 0]):
                        hits.setdefault(int(item), []).append((np.sort(starts[low[key]:high[key]]), own[own[:, 0] == item, 1]))
        found = [match for item, of_item in hits.items() for match in self._stretches(item, of_item, words)]
        return counts, firsts, np.array(found, np.int64).reshape(-1, 4)

    def _stretches(self, item: int, hits: list[tuple[np.ndarray, np.ndarray]], shard: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """The longest verbatim stretches that hold all ``hits`` of an item: windows by their places in shard and item."""
        text = self.items[item]
        size = min(self.window, len(text))
        places = np.concatenate([starts for starts, _ in hits])
        window = np.repeat(np.arange(len(hits)), [len(starts) for starts, _ in hits])
        reach = 0
        for i in np.argsort(places, kind="stable").tolist():
            place = int(places[i])
            if place + size <= reach:
                continue  # inside the stretch before
            length = start = 0
            for at in hits[window[i]][1].tolist():  # in ascending order, so less and less of the item is left
                if len(text) - at <= length:
                    break
                if (alike := _alike(shard[place:], text[at:])) > length:
                    length, start = alike, at
            reach = place + length
            before = _alike(shard[max(0, place - start):place][::-1], text[:start][::-1])
            yield item, place - before, length + before, start - before


def _matcher(items: list[tuple[str | None, str]], window: int):
    @arrow_udf(f"struct<n_words: long, matches: {MATCHES}>")
    def match_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        passages = Passages(items, window)
        ids = pa.array(passages.ids, pa.string())
        for texts in batches:
            counts, firsts, found = passages.find(text.as_py() for text in texts)
            found = found[np.argsort(found[:, 1], kind="stable")]
            text = np.searchsorted(firsts, found[:, 1], side="right") - 1
            matches = pa.StructArray.from_arrays(
                [ids.take(pa.array(found[:, 0])), pa.array(found[:, 1] - firsts[text]), pa.array(found[:, 2]), pa.array(found[:, 3])],
                ["item_id", "start", "n_words", "item_start"])
            offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
            yield pa.StructArray.from_arrays([pa.array(counts), pa.ListArray.from_arrays(offsets, matches)],
                                             ["n_words", "matches"])

    return match_texts


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    block, chars = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), text_of("text")).toLocalIterator():
        block.append(tuple(row))
        chars += len(row[1])
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def _covered(matches: Column) -> Column:
    """Number of words inside any match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.start.alias("start"), (m.start + m.n_words).alias("stop"))))
    none = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(spans, none, lambda done, span: F.struct(
        (done.words + F.greatest(F.lit(0), span.stop - F.greatest(done.reach, span.start))).alias("words"),
        F.greatest(done.reach, span.stop).alias("reach")), lambda done: done.words)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add ``n_words``, ``matches`` (item, first word, words of each stretch, its place in the item) and ``n_hit`` (words in any match)."""
    found = docs.withColumn("matches", F.array().cast(MATCHES))
    for i, block in enumerate(_blocks(benchmark)):
        if i:
            found = stored(found, "passages")
        found = (found.withColumn("_found", _matcher(block, window)(text_of("text")))
                 .withColumn("n_words", F.col("_found.n_words"))
                 .withColumn("matches", F.concat("matches", "_found.matches")).drop("_found"))
    return found.withColumn("n_hit", _covered(F.col("matches")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that repeat no window of any benchmark item, with their own columns."""
    clean = find_passages(docs.select(F.struct("*").alias("_row"), "text"), benchmark, window).where("n_hit = 0")
    return clean.select("_row.*")
