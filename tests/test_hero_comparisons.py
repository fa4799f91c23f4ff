"""Hero pairs and forecasts against plain Python, and repeats that differ in chosen places, over made-up battles."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import permutations

import pytest

from arenaflow.operators import comparisons as co
from arenaflow.operators import strength as st

STRENGTHS = {"1.0": {1: 0.25, 2: -0.5, 3: 0.125, 7: 0.0}, "1.1": {1: -0.1, 2: 0.3, 3: 0.7, 7: 0.2, 12: 0.1}}


def _heroes(lineup: str) -> list[int]:
    return [int(lineup[i:i + 2]) for i in range(0, 10, 2) if lineup[i] != "-"]


def _sum(version: str, lineup: str) -> float:
    return sum(STRENGTHS.get(version, {}).get(hero, 0.0) for hero in _heroes(lineup))


@pytest.fixture(scope="module")
def strengths(spark):
    rows = [(version, 10000000 + hero, value) for version, heroes in STRENGTHS.items() for hero, value in heroes.items()]
    return spark.createDataFrame(rows, "nm_version string, actor_id long, strength double")


def _lineup(draw: random.Random) -> str:
    return "".join(draw.choice(["01", "02", "03", "07", "12", "--"]) for _ in range(5))


def test_pairs_get_what_strengths_leave_unexplained(spark, strengths):
    draw = random.Random(4)
    rows = [(i, draw.choice(["1.0", "1.1"]), _lineup(draw), _lineup(draw), draw.choice([None, draw.uniform(-1, 1)])) for i in range(200)]
    expected = defaultdict(list)
    for _, version, left, right, margin in rows:
        if margin is None:
            continue
        surplus = margin - _sum(version, left) + _sum(version, right)
        sides = {hero: 1 for hero in _heroes(left)} | {hero: -1 for hero in _heroes(right)}
        for one, other in permutations(set(sides) - (set(_heroes(left)) & set(_heroes(right))), 2):
            relation = "ally" if sides[one] == sides[other] else "enemy"
            expected[version, 10000000 + one, 10000000 + other, relation].append(surplus * sides[one])
    table = spark.createDataFrame(rows, "battle_id long, nm_version string, left_id string, right_id string, margin double")
    found = st.hero_interactions(table.drop("margin"), table.select("battle_id", "margin"), strengths).collect()
    assert {tuple(row)[:4]: (row.n_battles, row.effect) for row in found} == {
        key: (len(values), pytest.approx(sum(values) / len(values))) for key, values in expected.items()}


def test_forecasts_sum_strengths_over_slots(spark, strengths):
    runs = spark.createDataFrame([(1, "1.0"), (2, "1.1"), (3, "2.0")], "run_id long, nm_version string")
    draw = random.Random(5)
    rows = [(run, _lineup(draw), _lineup(draw)) for run in (1, 2, 3) for _ in range(20)] + [(2, "0102030712", "1207030201")]
    rows += [(run, right, left) for run, left, right in rows]
    found = st.forecast_margins(spark.createDataFrame(rows, "run_id long, left_id string, right_id string"), runs, strengths).collect()
    margins = {tuple(row)[:3]: row.margin for row in found}
    assert len(found) == len(rows) and margins[2, "0102030712", "1207030201"] == 0
    for row in found:
        version = {1: "1.0", 2: "1.1", 3: "2.0"}[row.run_id]
        assert row.margin == pytest.approx(_sum(version, row.left_id) - _sum(version, row.right_id))
        assert row.margin == -margins[row.run_id, row.right_id, row.left_id]
        assert row.n_unknown == sum(hero not in STRENGTHS.get(version, {}) for hero in _heroes(row.left_id) + _heroes(row.right_id))


def test_repeats_name_what_differs_and_from_when(spark, monkeypatch):
    monkeypatch.setattr(co, "BLOCK_REPEATS", 2)  # so that the repeats are compared in several blocks
    battles = [(i, "1.0", "a", "b", 7, None if i == 6 else 1, 90, 3.0, False) for i in range(1, 8)] + [(8, "1.0", "a", "b", 8, 1, 90, 3.0, False)]
    frames = [(i, seq, seq // 2, 5.0, None) for i in range(1, 9) for seq in range(10)]
    frames.remove((2, 6, 3, 5.0, None))                                  # a row is missing
    frames[frames.index((3, 9, 4, 5.0, None))] = (3, 9, 4, None, 5.0)    # a value stands in another column
    frames.append((4, 1, 0, 5.0, None))                                  # a copy, which changes nothing
    frames += [(5, 10, 9, 5.0, None)]                                    # a row too many
    logs = spark.createDataFrame(frames, "battle_id long, seq int, frame int, hp double, mp double")
    table = spark.createDataFrame(battles, "battle_id long, nm_version string, left_id string, right_id string, random_seed int, "
                                           "result int, last_frame int, last_time double, is_fight_time_over boolean")
    found = co.compare_repeats(table, {"frame_log": logs, "heal_log": logs.where("battle_id != 7").drop("mp")}).collect()
    assert {row.battle_id: (row.first_battle_id, row.differs, row.first_frame) for row in found} == {
        2: (1, ["frame_log", "heal_log"], 3), 3: (1, ["frame_log", "heal_log"], 4), 4: (1, [], None),
        5: (1, ["frame_log", "heal_log"], 9), 6: (1, ["result"], None), 7: (1, ["heal_log"], 0)}


def test_versions_are_compared_seed_by_seed(spark):
    rows = [(1, "2.0", "a", "b", 1, 1, 0.5), (2, "2.0", "a", "b", 1, 2, 0.25), (3, "2.0", "a", "b", 2, None, 1.0), (4, "2.0", "a", "b", 3, 1, None),
            (5, "10.0", "a", "b", 1, 1, 0.5), (6, "10.0", "a", "b", 2, None, 0.0), (7, "10.0", "a", "b", 3, 1, 0.5), (8, "10.0", "a", "b", 4, 1, 0.5),
            (9, "3.0", "a", "b", 4, 1, None), (10, "3.0", "b", "a", 1, 1, 0.5)]
    table = spark.createDataFrame(rows, "battle_id long, nm_version string, left_id string, right_id string, random_seed int, result int, margin double")
    releases = spark.createDataFrame([("2.0", "d1"), ("10.0", "d2"), ("3.0", "d2")], "nm_version string, first_run string")
    found = co.version_changes(table.drop("margin"), table.select("battle_id", "margin").where("margin is not null"), releases).collect()
    assert {tuple(row) for row in found} == {("2.0", "10.0", "a", "b", 3, 1, -0.375, 0.625), ("10.0", "3.0", "a", "b", 1, 0, None, None)}
