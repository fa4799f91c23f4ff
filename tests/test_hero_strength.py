"""Hero strengths against a direct least-squares solution over made-up battles."""

from __future__ import annotations

import random

import numpy as np
import pytest

from arenaflow.operators import strength as st


def _lineup(draw: random.Random) -> str:
    return "".join(draw.choice(["01", "02", "03", "07", "12", "--"]) for _ in range(5))


@pytest.fixture(scope="module")
def battles():
    draw = random.Random(8)
    return [(i, draw.choice(["1.0", "1.1"]), _lineup(draw), _lineup(draw), draw.choice([None, draw.uniform(-1, 1)])) for i in range(300)]


def _strengths(spark, rows):
    table = spark.createDataFrame(rows, "battle_id long, nm_version string, left_id string, right_id string, margin double")
    found = st.hero_strength(table.drop("margin"), table.select("battle_id", "margin")).collect()
    return {(row.nm_version, row.actor_id): (row.n_battles, pytest.approx(row.strength, abs=1e-9)) for row in found}


def test_strengths_solve_the_ridge_regression(spark, battles):
    expected = {}
    for version in ("1.0", "1.1"):
        own = [row for row in battles if row[1] == version and row[4] is not None]
        slots = lambda lineup: [lineup[i:i + 2] for i in range(0, 10, 2)]
        heroes = sorted({slot for row in own for lineup in row[2:4] for slot in slots(lineup)} - {"--"})
        x = np.array([[slots(left).count(h) - slots(right).count(h) for h in heroes] for _, _, left, right, _ in own])
        y = np.array([row[4] for row in own])
        solved = np.linalg.lstsq(np.vstack([x, np.eye(len(heroes))]), np.r_[y, np.zeros(len(heroes))], rcond=None)[0]
        for hero, value in zip(heroes, solved):
            expected[version, 10000000 + int(hero)] = sum(hero in slots(row[2]) + slots(row[3]) for row in own), value
    assert _strengths(spark, battles) == expected


def test_swapping_sides_changes_nothing(spark, battles):
    swapped = [(i, version, right, left, None if margin is None else -margin) if i % 2 else (i, version, left, right, margin)
               for i, version, left, right, margin in battles]
    expected = {key: (n, value.expected) for key, (n, value) in _strengths(spark, battles).items()}
    assert _strengths(spark, swapped) == expected
