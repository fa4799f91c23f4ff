"""Near-duplicate groups by SimHash fingerprints, compared bit-sliced.

Each bit of a document's 64-bit fingerprint is the majority vote of that bit in the hashes of its word
shingles. Fingerprints within ``radius`` bits are linked, and links are followed to whole groups.

Candidates: the bits are cut into ``radius + 2`` blocks. Fingerprints within the radius agree on two
blocks at least, so every pair of blocks makes a bucket key, and linked fingerprints meet in some
bucket. Inside the buckets, bit ``b`` of all fingerprints forms one long integer, a bit plane. Exclusive-or
of a plane with itself shifted by ``step`` places compares every fingerprint with the one ``step``
places on; a carry-save counter, two bits high for a radius of 3, adds up the differing planes for all of them
at once, and a block is abandoned once all its pairs exceed the radius. Pairs that are connected already
are not reported again, so a bucket yields fewer links than it has fingerprints, however many pairs it holds.

Exact copies share a fingerprint and are compared once. A bucket with more than ``BLOCK_ROWS`` different
fingerprints is dealt out in blocks, and each pair of blocks is compared in a task of its own.

Defined results: null, empty and blank texts have fingerprint zero, linked like any other. Rows without an
id get a fingerprint, but no group, and link nothing. Repeated rows are all returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from arenaflow.llm.common import stored, text_of
from arenaflow.llm.components import components

BITS = 64
HASH_SEED = 42
BLOCK_ROWS = 16_384


def fingerprint(text: str, shingle_words: int) -> int:
    """Majority bits of the shingle hashes; ASCII letters are lowered, ASCII white space separates words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, shingle_words: int) -> Column:
    @arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((fingerprint(text.as_py(), shingle_words) for text in texts), pa.int64())

    return fingerprints(text)


def _packed(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def within_radius(planes: list[int], step: int, compared: int, radius: int) -> int:
    """Bits of ``compared`` whose fingerprint differs from that ``step`` places on in ``radius`` bits at most."""
    height = radius.bit_length()
    # The counters start so high that they run over at radius + 1.
    counters = [compared * ((1 << height) - 1 - radius >> i & 1) for i in range(height)]
    beyond = 0
    for plane in planes:
        carry = (plane ^ plane >> step) & compared
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        beyond |= carry
        if beyond == compared:
            return 0
    return compared ^ beyond


def connected_rows(buckets: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each row, a row of its bucket that it is connected to, the same for all connected rows.

    Rows of a bucket stand together.
    """
    root = np.arange(len(prints))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    step, rows = 0, root.copy()
    while True:
        if step & (step - 1) == 0:  # at 0 and at powers of two, keep the buckets that still need comparing
            starts = np.flatnonzero(np.r_[True, buckets[rows][1:] != buckets[rows][:-1]]) if len(rows) else rows
            sizes = np.diff(np.r_[starts, len(rows)])
            joined = np.logical_and.reduceat(root[rows] == np.repeat(root[rows[starts]], sizes), starts) if len(rows) else rows
            rows = rows[np.repeat((sizes > step + 1) & ~joined.astype(bool), sizes)]
            if not len(rows):
                return root
            bits = np.unpackbits(prints[rows].astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            planes = [_packed(bits[:, b]) for b in range(BITS)]
            own = buckets[rows]
        step += 1
        near = within_radius(planes, step, _packed(own[:-step] == own[step:]), radius)
        if near:
            size = (near.bit_length() + 7) // 8
            at = np.flatnonzero(np.unpackbits(np.frombuffer(near.to_bytes(size, "little"), np.uint8), bitorder="little"))
            one, other = rows[at], rows[at + step]
            apart = root[one] != root[other]
            for i, j in zip(one[apart].tolist(), other[apart].tolist()):
                i, j = find(i), find(j)
                root[max(i, j)] = min(i, j)
            while (root != root[root]).any():
                root = root[root]


def _bucket_links(radius: int):
    """Links inside the buckets of a partition that is sorted by bucket."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(table: np.ndarray) -> pa.RecordBatch:
            buckets, prints, nodes = table
            root = connected_rows(buckets, prints, radius)
            hung = np.flatnonzero(root != np.arange(len(root)))
            return pa.record_batch({"node": nodes[hung], "low": nodes[root[hung]]})

        waiting = np.zeros((3, 0), np.int64)  # the last bucket may go on in the next batch
        for batch in batches:
            table = np.hstack([waiting, np.stack([column.to_numpy() for column in batch.columns])])
            last = np.searchsorted(table[0], table[0, -1]) if table.size else 0
            waiting = table[:, last:]
            if last:
                yield links(table[:, :last])
        yield links(waiting)

    return link


def _bucketed(prints: DataFrame, radius: int) -> DataFrame:
    """(bucket, print, node) with every fingerprint once for each pair of bit blocks."""
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    masks = [sum((1 << high) - (1 << low) for low, high in chosen)
             for chosen in combinations(list(zip(edges, edges[1:])), 2)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask).cast("long")))
                     for i, mask in enumerate(signed)))
    return prints.select(F.explode(keys).alias("bucket"), "print", "node")


def _split_large(bucketed: DataFrame) -> DataFrame:
    """Deal buckets of over BLOCK_ROWS rows out: one bucket for each pair of their blocks."""
    large = (bucketed.groupBy("bucket").count().where(F.col("count") > BLOCK_ROWS)
             .select("bucket", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.xxhash64("bucket", F.least(block, other), F.greatest(block, other)))
    return bucketed.join(large, "bucket", "left").select(
        F.explode(F.when(F.col("blocks").isNull(), F.array("bucket")).otherwise(pairs)).alias("bucket"), "print", "node")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    ``fingerprint`` is a signed 64-bit integer; ``component_id`` is the smallest id that can be reached over
    links of ``radius`` bits at most.
    """
    prints = stored(docs.select("doc_id", fingerprint_of(text_of("text"), shingle_words).alias("print")), "prints")
    nodes = prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node"))
    buckets = _split_large(_bucketed(nodes, radius)).repartition("bucket").sortWithinPartitions("bucket")
    groups = components(buckets.mapInArrow(_bucket_links(radius), "node long, low long"))
    of_print = stored(nodes.join(groups, "node", "left")
                      .select("print", F.coalesce("component", "node").alias("component_id")), "groups")
    return (prints.join(of_print, "print", "left")
            .select("doc_id", F.col("print").alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))
