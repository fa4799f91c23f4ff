"""Nearest vectors by inner product, found through low-dimensional stable projections.

Each vector gets one more coordinate, which brings all to the same length; then the largest inner product is
the smallest distance. A Gaussian projection to ``PROJECTED`` dimensions turns the distance d of two vectors into one
whose square, over d squared, follows a chi-square distribution. So a kd-tree over the projections yields likely
neighbours first, these are verified with the original vectors, and the search stops when the next projection
is so far off that a closer vector would lie beyond it with a chance of ``1 - confidence`` at most.

The top of the kd-tree is fitted on at most about ``SAMPLE_ROWS`` projections and cuts the space into cells, which
hold all vectors. Each query first searches its own cell. The distance found there bounds the search: the query
goes on to just those cells that fail the stopping test. Inside a cell, a tree of its own orders the search.
Cells with more vectors than a task should hold, such as one with very many equal vectors, are dealt out in parts.
A part's vectors are sent once for each ``QUERY_ROWS`` queries that ask for its cell, and not at all if none does.

Defined results: vectors that are null, zero, or hold a null or non-finite component take no part, nor do those
of another length than most. If an id repeats, its smallest vector counts. Fewer candidates than asked for
are all returned; equal scores are ordered by id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.llm.common import stored

PROJECTED = 8
SAMPLE_ROWS = 20_000
CELL_ROWS = 4096
MOST_CELLS = 4096
LEAF_ROWS = 256
QUERY_ROWS = 50_000
SEED = 7


def chi_square(x: np.ndarray) -> np.ndarray:
    """Distribution function of the chi-square distribution with PROJECTED (even) degrees of freedom."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half ** i / math.factorial(i) for i in range(PROJECTED // 2))


def box_distance(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of a point to each box."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=1)


def split_rows(points: np.ndarray, leaf_rows: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Leaves of a kd-tree over the points, as (rows, low corner, high corner) of boxes that fill all space."""
    edge = np.full(points.shape[1], np.inf)
    waiting = [(np.arange(len(points)), -edge, edge)]
    while waiting:
        rows, low, high = waiting.pop()
        own = points[rows]
        widest = int(np.argmax(np.ptp(own, axis=0))) if len(rows) else 0
        cut = float(np.median(own[:, widest])) if len(rows) else 0.0
        left = own[:, widest] < cut
        if len(rows) <= leaf_rows or not left.any():
            yield rows, low, high
            continue
        below, above = high.copy(), low.copy()
        below[widest] = above[widest] = cut
        waiting += [(rows[left], low, below), (rows[~left], above, high)]


@dataclass(frozen=True)
class Space:
    """The projection, and the cells that the top of the kd-tree makes."""

    matrix: np.ndarray
    longest: float  # largest squared length of a vector
    low: np.ndarray
    high: np.ndarray

    def project(self, vectors: np.ndarray, added: bool = True) -> np.ndarray:
        """Projections of candidates; a query's added coordinate is zero."""
        rest = np.sqrt(np.maximum(self.longest - (vectors ** 2).sum(axis=1), 0)) if added else np.zeros(len(vectors))
        return np.c_[vectors, rest] @ self.matrix

    def cells(self, points: np.ndarray) -> np.ndarray:
        inside = np.zeros(len(points), np.int64)
        for cell, (low, high) in enumerate(zip(self.low, self.high)):
            inside[((points >= low) & (points < high)).all(axis=1)] = cell
        return inside


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: F.coalesce(x != 0, F.lit(False)))


def _points(vectors: DataFrame, vector: str) -> DataFrame:
    """(vec_id, vector, length2), one usable vector for each id, all with the most frequent number of components."""
    values = F.col(vector).cast("array<double>")
    once = (vectors.where("vec_id is not null").select("vec_id", values.alias("vector")).where(_usable(F.col("vector")))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    length2 = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    points = stored(once.withColumn("length2", length2), "points")
    sizes = points.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return points.where(F.size("vector") == (sizes.size if sizes else 0))


def fit_space(points: DataFrame) -> Space | None:
    """Fit the cells on a sample of projections; None if there are no vectors."""
    count, longest, size = points.agg(F.count("*"), F.max("length2"), F.max(F.size("vector"))).first()
    if not count:
        return None
    matrix = np.random.default_rng(SEED).standard_normal((size + 1, PROJECTED))
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < max(1, int(1_000_000 * min(1.0, SAMPLE_ROWS / count)))
    sample = _matrix(points.where(drawn).select("vector").toArrow()["vector"])
    whole = Space(matrix, longest, np.full((1, PROJECTED), -np.inf), np.full((1, PROJECTED), np.inf))
    cells = min(MOST_CELLS, max(1, count // CELL_ROWS))
    if cells == 1 or len(sample) < 2:
        return whole
    _, low, high = zip(*split_rows(whole.project(sample), len(sample) / cells))
    return Space(matrix, longest, np.array(low), np.array(high))


def _search(space: Space, k: int, confidence: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search one part of a cell for a block of queries."""
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(candidates) and len(queries):
            ids, vectors = candidates["vec_id"].to_numpy(), _matrix(candidates["vector"])
            asked = _matrix(queries["vector"])
            leaves = list(split_rows(space.project(vectors), LEAF_ROWS))
            low, high = np.array([leaf[1] for leaf in leaves]), np.array([leaf[2] for leaf in leaves])
            for query, vector, point, bound in zip(queries["query_id"].to_pylist(), asked, space.project(asked, added=False),
                                                   queries["bound"].to_numpy()):
                away = box_distance(point, low, high)
                constant = space.longest + vector @ vector
                best, seen, scores = np.full(k, bound), [], []
                for leaf in np.argsort(away, kind="stable"):
                    nearest = max(constant - 2 * best.min(), 1e-12 * constant)
                    if chi_square(away[leaf] / nearest) >= confidence:
                        break
                    rows = leaves[leaf][0]
                    rows = rows[ids[rows] != query]
                    score = vectors[rows] @ vector
                    seen.append(rows)
                    scores.append(score)
                    best = np.partition(np.r_[best, score], -k)[-k:]
                if not seen:
                    continue
                rows, score = np.concatenate(seen), np.concatenate(scores)
                rows = rows[score >= best.min() - 1e-9 * constant]
                exact = np.zeros(len(rows))  # added up in one order, so that equal vectors score the same
                for component, weight in zip(vectors[rows].T, vector):
                    exact += component * weight
                first = np.lexsort((ids[rows], -exact))[:k]
                found.append((np.full(len(first), query), ids[rows][first], exact[first]))
        columns = [np.concatenate(column) for column in zip(*found)] if found else [np.zeros(0)] * 3
        return pa.table({"query_id": columns[0].astype(np.int64), "vec_id": columns[1].astype(np.int64),
                         "score": columns[2].astype(np.float64)})

    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, confidence: float = 0.95, vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products found for each row that ``is_query`` selects.

    A row is never its own neighbour.
    """
    points = _points(vectors, vector)
    space = fit_space(points)
    if space is None:
        return points.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = space.cells(space.project(_matrix(batch["vector"]))) if len(batch) else np.zeros(0, np.int64)
            yield pa.record_batch({"vec_id": batch["vec_id"], "vector": batch["vector"], "cell": pa.array(cells)})

    placed = stored(points.select("vec_id", "vector").mapInArrow(place, "vec_id long, vector array<double>, cell long"), "placed")
    held = {row.cell: row["count"] for row in placed.groupBy("cell").count().collect()}  # MOST_CELLS rows at most
    parts = F.lit([-(-held.get(cell, 0) // (2 * CELL_ROWS)) for cell in range(len(space.low))])
    queries = placed.where(is_query).select(F.col("vec_id").alias("query_id"), "vector", "cell")
    cell_parts = F.get(parts, F.col("cell")).cast("long")

    def searched(asked: DataFrame, cells: DataFrame) -> DataFrame:
        """Search the cells that ``asked`` (query_id, vector, cell, bound) names; ``cells`` has one row for each of its rows."""
        asking = {row.cell: row["count"] for row in cells.groupBy("cell").count().collect()}  # MOST_CELLS rows at most
        blocks = F.get(F.lit([-(-asking.get(cell, 0) // QUERY_ROWS) for cell in range(len(space.low))]), F.col("cell")).cast("long")
        spread = (asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), cell_parts - 1)))
                  .withColumn("block", F.pmod(F.xxhash64("query_id"), blocks)))
        candidates = (placed.where(blocks > 0).withColumn("part", F.pmod(F.xxhash64("vec_id"), cell_parts))
                      .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))))
        return (candidates.groupBy("cell", "part", "block").cogroup(spread.groupBy("cell", "part", "block"))
                .applyInArrow(_search(space, k, confidence), "query_id long, vec_id long, score double"))

    home = stored(_best(searched(queries.withColumn("bound", F.lit(float("-inf"))), queries), k), "own_cell")
    bounds = home.where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = _matrix(batch["vector"]) if len(batch) else np.zeros((0, len(space.matrix) - 1))
            taken, cells = [], []
            for i, (vector, point, own, bound) in enumerate(zip(asked, space.project(asked, added=False),
                                                               batch["cell"].to_pylist(), batch["bound"].to_pylist())):
                constant = space.longest + vector @ vector
                closest = max(constant - 2 * bound, 1e-12 * constant)
                near = np.flatnonzero(chi_square(box_distance(point, space.low, space.high) / closest) < confidence)
                near = near[np.isin(near, list(held)) & (near != own)]
                taken.append(np.full(len(near), i))
                cells.append(near)
            rows = batch.select(["query_id", "bound"]).take(pa.array(np.concatenate([np.zeros(0, np.int64), *taken])))
            yield pa.record_batch({"query_id": rows["query_id"], "bound": rows["bound"],
                                   "cell": pa.array(np.concatenate([np.zeros(0, np.int64), *cells]))})

    bounded = queries.join(bounds, "query_id", "left").fillna(float("-inf"), ["bound"]).select("query_id", "vector", "cell", "bound")
    visits = stored(bounded.mapInArrow(further, "query_id long, bound double, cell long"), "visits")
    others = searched(visits.join(queries.select("query_id", F.col("vector").alias("vector")), "query_id"), visits)
    return _best(home.drop("rank").unionByName(others), k).select("query_id", "rank", "vec_id", "score")
