"""Properties of the time-series and statistics jobs, checked on the stored tables and on generated input."""

from __future__ import annotations

import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from arenaflow.operators.intervals import merge_intervals
from arenaflow.operators.timeline import TRACKED_FIELDS
from arenaflow.plans import hero_reports as hr
from arenaflow.plans import timelines as tls
from arenaflow.sources.tables import Tables

from telemetry_tables import rows_of, tables_dir

HERO = ["battle_id", "side", "actor_id"]


def _brute_union(intervals):
    covered = set()
    for a, b in intervals:
        covered.update(range(a, b))
    return covered


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 25)), min_size=1, max_size=12))
def test_merge_is_disjoint_idempotent_and_covers_the_union(spark, raw):
    intervals = [(a, a + n) for a, n in raw]
    df = spark.createDataFrame([(1, a, b) for a, b in intervals], "k int, start_frame int, end_frame int")
    merged = sorted((r.start_frame, r.end_frame) for r in merge_intervals(df, ["k"]).collect())
    assert all(a < b for a, b in merged)
    assert all(b1 < a2 for (_, b1), (a2, _) in zip(merged, merged[1:]))
    assert _brute_union(merged) == _brute_union(intervals)
    again = spark.createDataFrame([(1, a, b) for a, b in merged], "k int, start_frame int, end_frame int")
    assert sorted((r.start_frame, r.end_frame) for r in merge_intervals(again, ["k"]).collect()) == merged


def test_last_running_total_equals_the_hero_total(spark):
    d = tables_dir("odd")
    pairs = [(tls.running_damage_taken, hr.hero_damage_taken, "accum_take_damage"),
             (tls.running_healing, hr.hero_healing, "accum_heal"),
             (tls.running_energy, hr.hero_energy, "accum_energy_recovery")]
    for running, total, col in pairs:
        last = running(spark, d).groupBy(*HERO).agg(
            F.max_by(col, F.struct("frame", "seq")).alias("last"))
        joined = total(spark, d).join(last, HERO, "left").collect()
        for r in joined:
            expected = 0.0 if r[col] is None else r[col]
            assert abs((r["last"] or 0.0) - expected) < 1e-6, (col, r)


def test_forward_filling_change_points_restores_the_frames(spark):
    d = tables_dir("odd")
    t = Tables(spark, d)
    frames = hr.hero_frames(t)
    cps = tls.frame_change_points(spark, d)
    scalars = [c for c in TRACKED_FIELDS if c not in ("buff_effects",)]
    w = Window.partitionBy(*HERO).orderBy("frame", "seq").rowsBetween(Window.unboundedPreceding, 0)
    # A field absent from a change point keeps its previous value; a listed field takes the row's value.
    filled = (frames.select(*HERO, "frame", "seq").join(cps, [*HERO, "frame", "seq"], "left")
              .select(*HERO, "frame", "seq", *[
                  F.last(F.when(F.array_contains("changed", c), F.struct(F.col(c).alias("v"))), True)
                  .over(w)["v"].alias(c) for c in scalars]))
    assert rows_of(filled) == rows_of(frames.select(*HERO, "frame", "seq", *scalars))


def test_statistics_do_not_depend_on_partitioning(spark):
    d = tables_dir("odd")
    base = rows_of(hr.battle_hero_stats(spark, d))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert rows_of(hr.battle_hero_stats(spark, d)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_batch_plans_stay_in_the_jvm(spark):
    d = tables_dir("sf0.001")
    for job in (hr.battle_hero_stats, tls.frame_change_points, tls.merged_disabled_intervals, hr.skill_slot_pivot):
        plan = job(spark, d)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
