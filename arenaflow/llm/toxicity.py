"""Toxicity scores from a factorization machine over hashed terms.

Terms of a text are its distinct lower-case words and its word stems, each stem once for every
number of times it is repeated, up to ``STEM_REPEATS``: a few languages build insults by compounding,
so that no whole word repeats but the stem does. Where a script puts no spaces between words, every
run of up to ``GRAM_CHARS`` characters is a term too, as words can start anywhere. Terms are hashed into ``BUCKETS`` buckets. Of these,
two kinds enter the model: those that depend on the label (chi-square test, family-wise error), and
those of pairs that say more together than either of the two alone, such as a harmless word that insults
only beside the name of a group. The model learns a weight for each term and a factor vector whose inner
products weigh every pair of terms, so that a combination can count for more, or less, than its parts.

Training runs on Spark over at most about ``sample_rows`` labelled rows, drawn by a hash of their id;
scoring covers every row.

Defined results: null and empty texts have no terms and get the model's base score. Labelled rows
without a label or an id are left out; if a row is labelled more than once, one toxic label makes it
toxic, and of documents that repeat an id one text is learnt. Without labels of both kinds, or without any such term, every score is the share
of toxic labels (0 without labels). Input columns with the output's names are replaced.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType

from arenaflow.llm.common import drop_worker_memory, stored, text_of

BUCKETS = 1 << 18
STEM_BYTES = 6
STEM_REPEATS = 4
GRAM_CHARS = 4
REMEMBERED_TERMS = 300_000
FALSE_FINDS = 0.01
# The search for pairs compares so many terms with as many others at once, and keeps so many such blocks in a task.
PAIR_BLOCK = 512
SLICE_BLOCKS = 16
ROWS_TOGETHER = 256

# ASCII letters lowered; other ASCII characters, digits aside, separate words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters, without punctuation.
_UNSPACED = re.compile("[\u0e01-\u0e4e\u0e81-\u0ece\u0f40-\u0fbc\u1000-\u1049\u1050-\u109f\u1780-\u17d3\u3005-\u3007\u3041-\u309f"
                       "\u30a1-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]+")


@dataclass(frozen=True)
class Model:
    """``score = sigmoid(bias + sum of weights + sum over pairs of factor products)`` of the terms present."""

    bias: float
    buckets: tuple[int, ...]
    weights: np.ndarray
    factors: np.ndarray


def bucket_of(term: bytes) -> int:
    return zlib.crc32(term) % BUCKETS


def terms_of(text: str) -> Iterator[bytes]:
    words = text.lower().encode().translate(_WORD_BYTES).split()
    yield from set(words)
    for stem, times in Counter([word[:STEM_BYTES] for word in words]).items():
        for repeat in range(1, min(times, STEM_REPEATS) + 1):
            yield b"%b %d" % (stem, repeat)
    if not text.isascii():
        yield from {run[start:start + size].encode() for run in _UNSPACED.findall(text) for size in range(1, GRAM_CHARS + 1)
                    for start in range(len(run) - size + 1)}


@arrow_udf(ArrayType(IntegerType()))
def _buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Distinct buckets of the terms of each text."""
    drop_worker_memory()
    for texts in batches:
        yield pa.array([sorted(set(map(bucket_of, terms_of(text.as_py())))) for text in texts], pa.list_(pa.int32()))


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """At most about ``sample_rows`` labelled texts, one for each id, as (text, label)."""
    known = (labels.where("toxic is not null and doc_id is not null")
             .groupBy("doc_id").agg(F.max(F.col("toxic").cast("double")).alias("label")))
    share = sample_rows / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 50)) < share * (1 << 50))
    # The draw is bounded by sample_rows, so it can be broadcast whatever the size of the corpus.
    return (docs.select("doc_id", text_of("text").alias("text")).join(F.broadcast(drawn), "doc_id")
            .groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label"))


def _counts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many rows, and how many toxic rows, hold each bucket."""
    total, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    found = rows.select("label", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("rows"), F.sum("label").alias("toxic"))
    counts = found.toArrow()  # at most one row for each bucket
    total[counts["bucket"].to_numpy()], toxic[counts["bucket"].to_numpy()] = counts["rows"].to_numpy(), counts["toxic"].to_numpy()
    return total, toxic


def dependent_buckets(total: np.ndarray, toxic: np.ndarray, n_rows: int, n_toxic: int) -> set[int]:
    """Buckets that depend on the label by a chi-square test; at most ``FALSE_FINDS`` chance of any false one."""
    with np.errstate(divide="ignore", invalid="ignore"):
        statistic = n_rows * (toxic * n_rows - total * n_toxic) ** 2 / (total * (n_rows - total) * n_toxic * (n_rows - n_toxic))
    chance = lambda value: math.erfc(math.sqrt(value / 2))  # one degree of freedom
    return {bucket for bucket in np.flatnonzero(np.nan_to_num(statistic, posinf=0) > 1).tolist()
            if chance(statistic[bucket]) < FALSE_FINDS / BUCKETS}


def _evidence(toxic: np.ndarray, rows: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Minus the logarithm of a bound on the chance of so many toxic rows, if their share were within low and high."""
    share = toxic / np.maximum(rows, 1)
    expected = np.clip(np.clip(share, low, high), 1e-6, 1 - 1e-6)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.nan_to_num(share * np.log(share / expected)) + np.nan_to_num((1 - share) * np.log((1 - share) / (1 - expected)))
    return rows * gain


def _term_bits(place_of: np.ndarray, n_blocks: int):
    """For each block of terms and each few rows (label, buckets): a bit for every term and row, toxic rows first."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_worker_memory()
        part = 0
        for start, batch in ((start, batch) for batch in batches for start in range(0, batch.num_rows, ROWS_TOGETHER)):
            few = batch.slice(start, ROWS_TOGETHER)
            label = few.column("label").to_numpy()
            order = np.argsort(-label, kind="stable")
            held = np.zeros((PAIR_BLOCK * n_blocks, len(order)), bool)
            for row, at in enumerate(order.tolist()):
                places = place_of[few.column("buckets")[at].values.to_numpy()]
                held[places[places >= 0], row] = True
            bits = np.packbits(held, axis=1).reshape(n_blocks, -1)
            same = lambda value, kind: pa.repeat(pa.scalar(value, kind), n_blocks)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(np.arange(n_blocks), pa.int32()), "part": same((TaskContext.get().partitionId() << 32) + part, pa.int64()),
                "n_rows": same(len(order), pa.int32()), "n_toxic": same(int((label > 0).sum()), pa.int32()),
                "bits": pa.array([block.tobytes() for block in bits], pa.binary())})
            part += 1

    return pack


def _unpacked(bits: bytes, n_rows: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8).reshape(PAIR_BLOCK, -1), axis=1, count=n_rows).astype(np.float32)


def paired_buckets(rows: DataFrame, total: np.ndarray, toxic: np.ndarray, n_rows: int, n_toxic: int) -> set[int]:
    """Buckets of the pairs whose rows are toxic more often, or less often, than those of either term and all rows.

    ``rows`` (label, buckets) is the bounded training sample; every pair in it that could pass the test is counted,
    a block of terms against ``SLICE_BLOCKS`` others at a time, which bounds what a task holds.
    """
    base = n_toxic / n_rows
    share = toxic / np.maximum(total, 1)
    high, low = np.maximum(share, base), np.minimum(share, base)
    least = 2 * np.log(BUCKETS) - np.log(FALSE_FINDS)
    # No pair has more toxic, or more clean, rows than each of its terms.
    possible = np.flatnonzero((_evidence(toxic, toxic, high, low) >= least)
                              | (_evidence(np.zeros(BUCKETS), total - toxic, high, low) >= least))
    if len(possible) < 2:
        return set()
    n_blocks = -(-len(possible) // PAIR_BLOCK)
    place_of = np.full(BUCKETS, -1, np.int32)
    place_of[possible] = np.arange(len(possible))
    blocks = stored(rows.mapInArrow(_term_bits(place_of, n_blocks), "block int, part long, n_rows int, n_toxic int, bits binary"), "term_bits")
    high, low = (np.pad(bound[possible], (0, PAIR_BLOCK * n_blocks - len(possible)), constant_values=base) for bound in (high, low))

    def search(first: int) -> set[int]:
        others: dict[int, dict[int, bytes]] = {}
        for row in blocks.where(F.col("block").between(first, first + SLICE_BLOCKS - 1)).select("block", "part", "bits").toLocalIterator():
            others.setdefault(row.block, {})[row.part] = bytes(row.bits)
        shared = rows.sparkSession.sparkContext.broadcast(others)

        def compare(own: pa.Table) -> pa.Table:
            one, found = own["block"][0].as_py(), set()
            rows_of = slice(PAIR_BLOCK * one, PAIR_BLOCK * (one + 1))
            for other, parts in shared.value.items():
                if other < one:
                    continue
                both, toxic = np.zeros((2, PAIR_BLOCK, PAIR_BLOCK), np.float32)
                for part, size, n_toxic, bits in zip(*(own[name].to_pylist() for name in ("part", "n_rows", "n_toxic", "bits"))):
                    left, right = _unpacked(bits, size), _unpacked(parts[part], size)
                    toxic += left[:, :n_toxic] @ right[:, :n_toxic].T
                    both += left @ right.T
                theirs = slice(PAIR_BLOCK * other, PAIR_BLOCK * (other + 1))
                passed = _evidence(toxic, both, np.maximum(high[rows_of, None], high[theirs]), np.minimum(low[rows_of, None], low[theirs])) >= least
                found.update((np.flatnonzero(passed.any(axis=1)) + rows_of.start).tolist(), (np.flatnonzero(passed.any(axis=0)) + theirs.start).tolist())
            return pa.table({"place": pa.array(sorted(found), pa.int32())})

        try:
            return {row.place for row in blocks.groupBy("block").applyInArrow(compare, "place int").distinct().collect()}
        finally:
            shared.unpersist()

    places = set().union(*(search(first) for first in range(0, n_blocks, SLICE_BLOCKS)))
    return set(possible[sorted(places)].tolist()) if places else set()


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, factor_size: int = 4,
        iterations: int = 100) -> Model:
    """Learn from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text)."""
    rows = stored(labelled_sample(docs, labels, sample_rows).select("label", _buckets("text").alias("buckets")), "toxicity_sample")
    kinds = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    n_rows, n_toxic = sum(kinds.values()), kinds.get(1.0, 0)
    share = n_toxic / max(n_rows, 1)
    constant = Model(float(np.log(max(share, 1e-9) / max(1 - share, 1e-9))), (), np.zeros(0), np.zeros((0, 1)))
    if len(kinds) < 2:
        return constant
    total, toxic = _counts(rows)
    selected = sorted(dependent_buckets(total, toxic, n_rows, n_toxic) | paired_buckets(rows, total, toxic, n_rows, n_toxic))
    if not selected:
        return constant
    place_of = {bucket: place for place, bucket in enumerate(selected)}

    def vector(buckets: list[int]) -> SparseVector:
        return SparseVector(len(place_of), {place_of[bucket]: 1.0 for bucket in buckets if bucket in place_of})

    features = rows.select("label", F.udf(vector, VectorUDT(), useArrow=False)("buckets").alias("features"))
    machine = FMClassifier(factorSize=factor_size, maxIter=iterations, stepSize=0.03, regParam=1e-3, seed=7).fit(features)
    return Model(float(machine.intercept), tuple(selected), machine.linear.toArray(), machine.factors.toArray())


class _Columns(dict):
    """Model column of each term, or -1, looked up once for each term that a task meets."""

    def __init__(self, buckets: tuple[int, ...]) -> None:
        super().__init__()
        self.columns = {bucket: i for i, bucket in enumerate(buckets)}

    def __missing__(self, term: bytes) -> int:
        if len(self) >= REMEMBERED_TERMS:
            self.clear()
        column = self[term] = self.columns.get(bucket_of(term), -1)
        return column


def _scorer(model: Model):
    @arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        drop_worker_memory()
        column_of = _Columns(model.buckets).__getitem__

        def score(text: str) -> float:
            present = sorted({*map(column_of, terms_of(text))} - {-1})
            factors = model.factors[present]
            pairs = (factors.sum(axis=0) ** 2 - (factors ** 2).sum(axis=0)).sum() / 2
            margin = model.bias + model.weights[present].sum() + pairs
            return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

        for texts in batches:
            yield pa.array((score(text.as_py()) for text in texts), pa.float64())

    return score_texts


def score(df: DataFrame, model: Model, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from ``threshold`` on)."""
    return (df.withColumn("score", _scorer(model)(text_of(text)))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
