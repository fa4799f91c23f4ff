"""One small battle worked out by hand, run through the stored-table jobs.

The battle, its frames and events are made up for the test.  Left lineup
``01--------`` fields hero A (10000001) at position 1; right lineup
``--02------`` fields hero B (10000002) at position 7.  A summon appears once.
"""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import Row

from arenaflow.operators.intervals import merge_intervals
from arenaflow.plans import hero_reports, timelines

A, B, SUMMON = 10000001, 10000002, 10219399
LANDED = datetime.datetime(2026, 1, 2, 3, 4, 5)

# (actor, pos, side, frame, hp, max_hp, state, buff_effects); unlisted fields are constant.
FRAMES = [
    (A, 1, 1, 1, 1000.0, 1000.0, 1, ""),
    (A, 1, 1, 30, 900.0, 1000.0, 1, "4:1"),
    (A, 1, 1, 45, 900.0, 1200.0, 1, "4:2,6:1"),
    (A, 1, 1, 60, 900.0, 1200.0, 1, "6:1"),
    (A, 1, 1, 75, 900.0, 1200.0, 1, ""),
    (A, 1, 1, 90, 900.0, 1200.0, 1, ""),
    (A, 1, 1, 120, 150.0, 1100.0, 1, "4:1"),
    (A, 1, 1, 140, 150.0, 1100.0, 1, "4:3"),
    (B, 7, -1, 1, 500.0, 500.0, 1, ""),
    (B, 7, -1, 100, 0.0, 500.0, 4, ""),
    (SUMMON, 11, 1, 50, 10.0, 10.0, 1, ""),
]

# Damage ids of three skills, in slots 0, 1 and 99.
SKILLS = [(501, 1000100), (502, 1000101), (503, 1000199)]


def _frame_rows():
    rows = []
    for seq, (actor, pos, side, frame, hp, max_hp, state, effects) in enumerate(
            sorted(FRAMES, key=lambda r: r[3]), start=1):
        rows.append(Row(battle_id=1, seq=seq, frame=frame, pos=pos, side=side, actor_id=actor,
                        actor_type=2 if actor == SUMMON else 1, state=state, hp=hp, mp=0.0, ad=50.0,
                        max_hp=max_hp, hp_regeneration=0.0, mp_regeneration=0.0, hast=0.0, ad_reduction=0.0,
                        ap_reduction=0.0, take_heal_rate=1.0, shield=0, crit=0.0, aspd=1.0, buffs="",
                        buff_effects=effects, landed_at=LANDED))
    return rows


def _write(spark, folder, name, rows, schema=None):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def battle_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(spark, folder, "battles", [Row(
        battle_id=1, run_id=1, task_id="t1", nm_version="0.0.1", proc_version="1", list_version="30101",
        left_id="01--------", right_id="--02------", random_seed=1, result=2, last_frame=140,
        last_time=4.7, execute_time=0.26, is_fight_time_over=False, logtime=1767225600)])
    _write(spark, folder, "frame_log", _frame_rows())
    common = dict(battle_id=1, time=0.0, landed_at=LANDED)
    damage = [(1, 10, 100.0, 501, True), (2, 20, 50.0, 502, False), (3, 30, 0.0, 502, True),
              (4, 40, 301.0, 502, True), (5, 50, 99.0, 503, True)]
    _write(spark, folder, "damage_log", [Row(
        seq=s, frame=f, source_pos=1, target_pos=7, damage=d, damage_id=i, damage_type=1, is_hit=h,
        is_crit=False, is_killed=False, source_actor_type=1, target_actor_type=1, **common)
        for s, f, d, i, h in damage])
    _write(spark, folder, "take_damage_log", [Row(
        seq=s, frame=f, source_pos=1, target_pos=7, damage=d, damage_type=1, damage_status=0,
        is_interrupt=False, **common) for s, f, d in [(1, 10, 100.0), (2, 40, 301.0), (3, 50, 99.0)]])
    _write(spark, folder, "heal_log", [Row(
        seq=1, frame=15, source_pos=1, target_pos=1, heal=10.9, skill_id="1000100", heal_type=1, **common)])
    _write(spark, folder, "energy_log", [Row(
        seq=s, frame=f, source_pos=1, target_pos=1, energy_recovery=e, energy_recovery_type=1,
        skill_id="1000101", **common) for s, f, e in [(1, 5, 100.0), (2, 25, -100.0), (3, 35, 30.0)]])
    _write(spark, folder, "cast_log", [Row(
        seq=s, frame=f, source_pos=1, target_pos=7, skill_id=k, is_base_attack=False, is_manual=False, **common)
        for s, f, k in [(1, 9, "1000100"), (2, 19, "1000101"), (3, 39, "1000101")]])
    _write(spark, folder, "skill_dim", [Row(
        damage_id=d, skill_id=k, skill_name="s", skill_desc="d", hero_name="h", damage_name="n",
        damage_desc="d", derive_skill_name="", derive_hero_id=0) for d, k in SKILLS])
    return folder


def test_hero_statistics(spark, battle_dir):
    rows = {r["actor_id"]: r for r in hero_reports.battle_hero_stats(spark, battle_dir).collect()}
    assert set(rows) == {A, B}
    a, b = rows[A], rows[B]
    assert (a.last_is_dead, a.last_hp, a.max_max_hp, a.last_hp_rate) == (False, 150.0, 1200.0, "0.12")
    assert (b.last_is_dead, b.last_hp, b.max_max_hp, b.last_hp_rate) == (True, 0.0, 500.0, "0.00")
    assert (a.last_frame, a.invalid_fight_time, a.valid_fight_time) == (140, 65, 75)
    assert (b.last_frame, b.invalid_fight_time, b.valid_fight_time) == (100, 0, 100)
    assert (a.accum_damage, a.damage_persec, a.valid_damage_persec) == (500.0, "125.00", "250.00")
    assert (b.accum_take_damage, b.take_damage_persec, b.valid_take_damage_persec) == (500.0, "166.67", "166.67")
    assert (a.accum_heal, a.heal_persec, a.valid_heal_persec) == (10.9, "2.50", "5.00")
    assert (a.accum_energy_recovery, a.energy_recovery_persec, a.valid_energy_recovery_persec) == (
        30.0, "7.50", "15.00")
    assert (a.skill0_cast_count, a.skill0_accum_damage, a.skill0_damage_cast_count, a.skill0_damage_persec) == (
        1, 100.0, 1, "25.00")
    assert (a.skill1_cast_count, a.skill1_accum_damage, a.skill1_damage_cast_count, a.skill1_damage_persec) == (
        2, 301.0, 1, "75.25")
    assert b.accum_damage is None and b.damage_persec is None and a.accum_take_damage is None
    assert all(a[f"skill{n}_cast_count"] is None for n in range(2, 11))


def test_change_points(spark, battle_dir):
    got = {(r.actor_id, r.frame): (tuple(r.changed), r.buff_effects)
           for r in timelines.frame_change_points(spark, battle_dir).collect()}
    assert got[(A, 1)][0][0] == "hp" and len(got[(A, 1)][0]) == 15
    assert got[(A, 30)] == (("hp", "buff_effects"), "4:1")
    assert got[(A, 45)] == (("max_hp", "buff_effects"), "6:1")
    assert got[(A, 60)] == (("buff_effects",), "4:0")
    assert got[(A, 75)] == (("buff_effects",), "6:0")
    assert got[(A, 120)] == (("hp", "max_hp", "buff_effects"), "4:1")
    assert got[(B, 100)] == (("hp",), None)
    assert set(got) == {(A, 1), (A, 30), (A, 45), (A, 60), (A, 75), (A, 120), (B, 1), (B, 100)}


def test_running_totals(spark, battle_dir):
    def series(df, col):
        return [r[col] for r in df.orderBy("frame", "seq").collect()]
    assert series(timelines.running_damage(spark, battle_dir), "accum_damage") == [100.0, 150.0, 451.0, 550.0]
    assert series(timelines.running_damage_taken(spark, battle_dir), "accum_take_damage") == [100.0, 401.0, 500.0]
    assert series(timelines.running_healing(spark, battle_dir), "accum_heal") == [10.9]
    assert series(timelines.running_energy(spark, battle_dir), "accum_energy_recovery") == [100.0, 0.0, 30.0]


def test_disabled_intervals(spark, battle_dir):
    spells = sorted((r.effect_id, r.start_frame, r.end_frame)
                    for r in timelines.disabled_intervals(spark, battle_dir).collect())
    assert spells == [(4, 30, 60), (4, 120, 140), (6, 45, 75)]
    merged = sorted((r.start_frame, r.end_frame)
                    for r in timelines.merged_disabled_intervals(spark, battle_dir).collect())
    assert merged == [(30, 75), (120, 140)]


def test_merge_touching_nested_and_repeated_intervals(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 5, 9), (1, 2, 3), (1, 10, 12), (1, 10, 12), (1, 10, 11)],
                               "k int, start_frame int, end_frame int")
    got = sorted((r.start_frame, r.end_frame) for r in merge_intervals(df, ["k"]).collect())
    assert got == [(1, 9), (10, 12)]
