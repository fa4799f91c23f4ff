"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry in that part's codebook.

The codebooks are learnt by Lloyd's rounds with two trees: one over the parts of a batch of vectors, one over the
entries. Both keep the box around the points of each node. Going down both trees at once, a pair of nodes is dropped
when every entry in it is farther than some other entry from every point. A node of parts that has one entry left is
assigned as a whole, with its cached sum; what is still uncertain in the leaves is decided point by point.

All arithmetic is on integers (components times ``SCALE``, rounded down), so codes do not depend on the order of rows
or the number of tasks. A task returns sums by entry; only these, and the codebooks, pass through the driver.

Defined results: vectors that are null, or hold a null or a component that is not finite, are dropped, as are those
of another length than the vector with the smallest id. Ties go to the entry with the lower number. With fewer vectors than
entries, the codebooks are as short. Errors beyond a 64-bit integer are given as the largest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from arenaflow.llm.common import stored

SCALE = 1024
LEAF_POINTS = 32
LARGEST = 2 ** 63 - 1


class BoxTree:
    """A balanced tree over points: level k has ``2 ** k`` nodes, each a range of ``order`` with its box and sum."""

    def __init__(self, points: np.ndarray, leaf_points: int) -> None:
        depth = max(len(points) // leaf_points, 1).bit_length() - 1
        cuts = np.linspace(0, len(points), 2 ** depth + 1).astype(int)
        self.order = order = np.arange(len(points))
        for level in range(depth):
            half = 2 ** (depth - level - 1)
            for node in range(0, 2 ** depth, 2 * half):
                start, middle, end = cuts[node], cuts[node + half], cuts[node + 2 * half]
                own = order[start:end]
                widest = np.argmax(np.ptp(points[own], axis=0))
                order[start:end] = own[np.argpartition(points[own, widest], middle - start)]
        sorted_points = points[order]
        self.levels = [(cuts, np.minimum.reduceat(sorted_points, cuts[:-1]), np.maximum.reduceat(sorted_points, cuts[:-1]),
                        np.add.reduceat(sorted_points, cuts[:-1]))]
        for _ in range(depth):
            cuts, low, high, sums = self.levels[0]
            self.levels.insert(0, (cuts[::2], np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]), sums[::2] + sums[1::2]))


def _is_exact(*points: np.ndarray) -> bool:
    """Whether all squared distances and sums fit the 53 bits in which doubles hold every integer."""
    largest = max(int(max(abs(int(some.max(initial=0))), abs(int(some.min(initial=0))))) for some in points)
    return 4 * largest ** 2 * max(points[0].shape[1], 1) < 2 ** 53 and largest * len(points[0]) < 2 ** 53


def _assign_one_by_one(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    exact = entries.astype(object)
    return np.array([int(np.argmin(((exact - point) ** 2).sum(axis=1))) for point in points.astype(object)], int)


def assign(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest entry of each integer point, the sum of the points of each entry, and how many points were
    assigned together with their node."""
    sums = np.zeros(entries.shape, object)
    if not points.shape[1] or not _is_exact(points, entries):
        nearest = _assign_one_by_one(points, entries) if points.shape[1] else np.zeros(len(points), int)
        np.add.at(sums, nearest, points.astype(object))
        return nearest, sums, 0
    points, entries = points.astype(float), entries.astype(float)
    ours, theirs = BoxTree(points, LEAF_POINTS), BoxTree(entries, 1)
    nearest, found = np.full(len(points), -1), np.zeros(entries.shape)
    node, other = np.array([0]), np.array([0])
    for level in range(max(len(ours.levels), len(theirs.levels))):
        if level:
            if level < len(ours.levels):
                node, other = np.concatenate([2 * node, 2 * node + 1]), np.concatenate([other, other])
            if level < len(theirs.levels):
                node, other = np.concatenate([node, node]), np.concatenate([2 * other, 2 * other + 1])
        cuts, low, high, node_sums = ours.levels[min(level, len(ours.levels) - 1)]
        their_cuts, their_low, their_high, _ = theirs.levels[min(level, len(theirs.levels) - 1)]
        gap = np.maximum(np.maximum(low[node] - their_high[other], their_low[other] - high[node]), 0)
        reach = np.maximum(high[node] - their_low[other], their_high[other] - low[node])
        surely_within = np.full(len(low), np.inf)
        np.minimum.at(surely_within, node, (reach ** 2).sum(axis=1))
        possible = (gap ** 2).sum(axis=1) <= surely_within[node]
        node, other = node[possible], other[possible]
        alone = (np.bincount(node, minlength=len(low))[node] == 1) & (np.diff(their_cuts)[other] == 1)
        for one, entry in zip(node[alone].tolist(), theirs.order[their_cuts[other[alone]]].tolist()):
            nearest[ours.order[cuts[one]:cuts[one + 1]]] = entry
            found[entry] += node_sums[one]
        node, other = node[~alone], other[~alone]
    together = int((nearest >= 0).sum())
    by_node = np.argsort(node, kind="stable")
    for pairs in np.split(by_node, np.flatnonzero(np.diff(node[by_node])) + 1) if len(node) else ():
        one = node[pairs[0]]
        own = ours.order[cuts[one]:cuts[one + 1]]
        candidates = np.sort(np.concatenate([theirs.order[their_cuts[leaf]:their_cuts[leaf + 1]] for leaf in other[pairs]]))
        near = entries[candidates]
        nearest[own] = candidates[np.argmin((near ** 2).sum(axis=1) - 2 * points[own] @ near.T, axis=1)]
        np.add.at(found, nearest[own], points[own])
    return nearest, sums + found.astype(np.int64), together


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def _sums_by_entry(codebooks: list[np.ndarray], cuts: list[int]):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(book.shape, object) for book in codebooks]
        counts = [np.zeros(len(book), np.int64) for book in codebooks]
        for batch in batches:
            vectors = _matrix(batch.column(0)) if len(batch) else np.zeros((0, cuts[-1]), np.int64)
            for part, (start, end) in enumerate(pairwise(cuts)) if len(batch) else ():
                nearest, found, _ = assign(vectors[:, start:end], codebooks[part])
                sums[part] += found
                counts[part] += np.bincount(nearest, minlength=len(codebooks[part]))
        for part, (found, count) in enumerate(zip(sums, counts)):
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(len(used), part, np.int32)), "entry": pa.array(used.astype(np.int32)),
                "count": pa.array(count[used]), "sums": pa.array([[str(x) for x in row] for row in found[used]], pa.list_(pa.string()))})

    return add_up


def learn_codebooks(vectors: DataFrame, first: list[list[int]], parts: int, rounds: int) -> list[np.ndarray]:
    """One codebook for each part of the integer vectors in ``vectors`` (vector), starting with the parts of ``first``."""
    start = np.array(first, np.int64).reshape(len(first), len(first[0]) if first else 0)
    cuts = np.linspace(0, start.shape[1], parts + 1).astype(int).tolist()
    codebooks = [start[:, a:b].copy() for a, b in pairwise(cuts)]
    for _ in range(rounds if first else 0):
        sums = (vectors.mapInArrow(_sums_by_entry(codebooks, cuts), "part int, entry int, count long, sums array<string>")
                .select("part", "entry", "count", F.posexplode("sums").alias("at", "sum"))
                .groupBy("part", "entry", "at").agg(F.sum("count").alias("count"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")))
        for row in sums.toLocalIterator():  # at most one row for each component of a codebook
            codebooks[row.part][row.entry, row.at] = int(row.sum) // row["count"]
    return codebooks


def _coder(codebooks: list[np.ndarray]):
    cuts = np.cumsum([0, *(book.shape[1] for book in codebooks)]).tolist()

    @arrow_udf("struct<code:array<int>,error:long>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            points, codes, errors = _matrix(vectors), [], np.zeros(len(vectors), object)
            for (start, end), entries in zip(pairwise(cuts), codebooks):
                part = points[:, start:end]
                nearest, _, _ = assign(part, entries)
                kind = np.int64 if _is_exact(part, entries) else object
                errors += ((part.astype(kind) - entries[nearest].astype(kind)) ** 2).sum(axis=1).astype(object)
                codes.append(nearest)
            yield pa.StructArray.from_arrays([
                pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * len(codebooks), pa.int32()),
                                         pa.array(np.stack(codes, axis=1).ravel(), pa.int32())),
                pa.array([min(int(error), LARGEST) for error in errors], pa.int64())], ["code", "error"])

    return encode


def compress(df: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = 4, entries: int = 256,
             rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """The rows of ``df`` with ``code`` (an entry number for each part) and ``error`` (its squared distance) in place of
    the vector, and the codebooks."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    kept = [name for name in df.columns if name not in (vector, "code", "error")]
    whole = stored(df.where(F.col(vector).isNotNull() & F.forall(vector, finite)).select(
        *kept, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("_vector")), "integer_vectors")
    first = [row[0] for row in whole.orderBy(F.col(key).asc_nulls_last(), "_vector").select("_vector").limit(entries).collect()]
    if first:
        first = [one for one in first if len(one) == len(first[0])]
        whole = whole.where(F.size("_vector") == len(first[0]))
    codebooks = learn_codebooks(whole.select("_vector"), first, parts, rounds)
    return whole.withColumn("_coded", _coder(codebooks)("_vector")).select(*kept, "_coded.*"), codebooks
