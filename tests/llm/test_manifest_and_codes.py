"""Merkle manifests and vector codes against plain Python that does the same step by step."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest

from arenaflow.llm import merkle, vector_codes


def joined(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels_of(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([joined(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    """Rows (group, key, leaf, replacement) with subroot, root, siblings and folded root."""
    groups = sorted({row[0] for row in rows}, key=lambda group: (group is not None, (group or "").encode()))
    trees = {}
    for group in groups:
        own = sorted((row for row in rows if row[0] == group), key=lambda row: (row[1], row[2]))
        trees[group] = own, levels_of([row[2] for row in own])
    top = levels_of([trees[group][1][-1][0] for group in groups])
    result = []
    for at, group in enumerate(groups):
        own, tree = trees[group]
        for slot, row in enumerate(own):
            digest, siblings = row[3] or row[2], ""
            for levels, place in ((tree, slot), (top, at)):
                for nodes in levels[:-1]:
                    run, child = nodes[place // 2 * 2:place // 2 * 2 + 2], place % 2
                    siblings += "".join(run[:child] + run[child + 1:])
                    digest = joined(*run[:child], digest, *run[child + 1:])
                    place //= 2
            result.append((*row, tree[-1][0], top[-1][0], siblings, digest))
    return result


@pytest.mark.parametrize("height", [1, 2, 12])
def test_manifest_equals_plain_trees(spark, height):
    sizes = {None: 3, "": 1, "de": 37, "en": 8, "é": 2}
    rows = [(group, i // 2 if group == "en" else i, joined(str(group), str(i)), joined("new", str(i)) if i % 3 == 0 else None)
            for group, size in sizes.items() for i in range(size)]
    rows += [("de", 5, joined("de", "5"), None)]  # a repeated row
    table = spark.createDataFrame(rows, "lang string, id long, leaf string, root string")  # ``root`` clashes with the output
    found = merkle.manifest(table.withColumnRenamed("root", "new_leaf"), "lang", "id", replacement="new_leaf", height=height)
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_manifest(rows), key=key)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([("en", 1, "ab", "clash")], "lang string, id long, leaf string, siblings string")
    assert [tuple(row) for row in merkle.manifest(one, "lang", "id").collect()] == [("en", 1, "ab", "ab", "ab", "", "ab")]
    assert merkle.manifest(one.limit(0), "lang", "id").collect() == []


def test_fields_keep_their_borders(spark):
    rows = spark.createDataFrame([("é", None), ("1:a", "b"), ("1", "a:b")], "one string, other string")
    digests = [row[0] for row in rows.select(merkle.row_digest(rows.one, rows.other)).collect()]
    assert digests == [joined("2:é", "-"), joined("3:1:a", "1:b"), joined("1:1", "3:a:b")]


def plain_codes(vectors: list[list[int]], parts: int, entries: int, rounds: int):
    width = len(vectors[0]) // parts
    books, codes, errors = [], [], [0] * len(vectors)
    for part in range(parts):
        points = [vector[part * width:(part + 1) * width] for vector in vectors]
        book = [list(point) for point in points[:entries]]
        far = lambda point, entry: sum((a - b) ** 2 for a, b in zip(point, entry))
        nearest = lambda point: min(range(len(book)), key=lambda i: (far(point, book[i]), i))
        for _ in range(rounds):
            chosen = [nearest(point) for point in points]
            for i in range(len(book)):
                if own := [point for point, entry in zip(points, chosen) if entry == i]:
                    book[i] = [sum(column) // len(own) for column in zip(*own)]
        chosen = [nearest(point) for point in points]
        errors = [error + far(point, book[i]) for error, point, i in zip(errors, points, chosen)]
        books.append(book)
        codes.append(chosen)
    return [list(code) for code in zip(*codes)], errors, books


@pytest.mark.parametrize("size", [1.0, 1e6])  # the larger components need more than 53 bits for their squares
def test_codes_equal_plain_rounds(spark, size):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    vectors = [(size * (centres[i % 6] + 0.05 * draw.normal(size=8))).tolist() for i in range(300)]
    vectors[40], vectors[41] = vectors[3], vectors[3]
    odd = [None, [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0] * 5]
    rows = [(i, vector, "clash") for i, vector in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string").repartition(3)
    coded, books = vector_codes.compress(table, parts=4, entries=20, rounds=3)
    expected = plain_codes([[math.floor(1024 * x) for x in vector] for vector in vectors], 4, 20, 3)
    found = sorted(coded.collect())
    assert [row.vec_id for row in found] == list(range(300))
    assert ([row.code for row in found], [row.error for row in found], [book.tolist() for book in books]) == expected


def test_nodes_of_close_points_are_assigned_whole():
    draw = np.random.default_rng(1)
    entries = draw.integers(-10_000, 10_000, (64, 4))
    points = np.repeat(entries, 64, axis=0) + draw.integers(-5, 6, (4096, 4))
    nearest, sums, together = vector_codes.assign(points, entries)
    far = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (nearest == far.argmin(axis=1)).all() and together > 2048
    assert (sums == [points[nearest == i].sum(axis=0) for i in range(64)]).all()


def test_no_vectors_give_no_codes(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    coded, _ = vector_codes.compress(empty)
    assert coded.collect() == []
