"""How often the frames, the widest table, cross the network, and that replays still count once."""

from __future__ import annotations

from pyspark.sql import functions as F

from arenaflow.functions.effects import effect_entries
from arenaflow.operators import attribution as attr
from arenaflow.operators import hero_stats as hs
from arenaflow.operators import timeline as tl
from arenaflow.operators import warehouse as wh
from arenaflow.streaming import running_totals as rt

FRAME = ("battle_id long, seq int, frame int, side int, actor_id long, state int, "
         + ", ".join(f"{c} {'string' if c.startswith('buff') else 'double'}" for c in tl.TRACKED_FIELDS))
BATTLE = "battle_id long, left_id string, right_id string"


def frame(seq: int, at: int, hp: float, effects: str) -> tuple:
    return (1, seq, at, 1, 10000011, 1, *[hp if c == "hp" else effects if c == "buff_effects" else None for c in tl.TRACKED_FIELDS])


def inputs(spark):
    rows = [frame(1, 1, 9.0, "4:1"), frame(2, 5, 9.0, "4:2"), frame(3, 8, 7.0, "6:1")]
    return spark.createDataFrame(rows + rows, FRAME), spark.createDataFrame([(1, "11", "")], BATTLE)


def plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString() + df._jdf.queryExecution().executedPlan().toString()


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_change_points_shuffle_frames_once_and_ignore_replays(spark):
    frames, battles = inputs(spark)
    found = tl.frame_change_points(attr.exclude_summons(frames, F.broadcast(battles), replays_removed=True))
    assert [(r.seq, r.hp, r.buff_effects) for r in found.orderBy("seq").collect()] == [(1, 9.0, "4:1"), (3, 7.0, "6:1,4:0")]
    assert shuffles(found) == 1


def test_fielded_frames_are_shuffled_once(spark):
    frames, battles = inputs(spark)
    found = attr.exclude_summons(frames, F.broadcast(battles))
    assert found.count() == 3 and shuffles(found) == 1
    assert shuffles(attr.per_battle(frames)) == 1


def test_final_state_and_fight_time_need_no_sorted_frames_and_ignore_replays(spark):
    frames, _ = inputs(spark)
    last = hs.final_state(frames)
    assert [tuple(r)[3:6] for r in last.collect()] == [(8, 7.0, 1)]
    assert "Sort" not in plan(last)
    stats = hs.frame_stats(frames).first()
    assert (stats.last_frame, stats.last_hp, stats.invalid_fight_time) == (8, 7.0, 7)


def test_effects_of_a_row_are_read_once(spark):
    frames, _ = inputs(spark)
    text = tl.decode_effect_maps(frames)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("regexp_extract_all") == 2


def test_entries_with_odd_spacing_and_parts(spark):
    text = " 4 : 2 ,x:1,5:1:1,,6:+3,7,-8:1, 4:9"
    got = spark.range(1).select(effect_entries(F.lit(text)).alias("e")).first()["e"]
    assert [tuple(e) for e in got] == [(4, 2), (6, 3), (-8, 1), (4, 9)]


def test_lines_of_rows_partitioned_by_battle_are_written_without_another_shuffle(spark):
    frames, _ = inputs(spark)
    lines = attr.per_battle(frames).select("battle_id", "seq", F.lit("1").alias("nm_version"), F.lit("line").alias("line"))
    assert shuffles(wh.in_file_order(lines)) == 1


def test_topic_records_are_written_without_sorting_them(spark, scratch_dir):
    path = f"{scratch_dir}/topics"
    records = spark.range(20).selectExpr("concat('t', id % 3) AS topic", "CAST(NULL AS string) AS key", "CAST(id AS string) AS value")
    wh.write_topic_records(records, path)
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    written = executions.last().physicalPlanDescription()
    assert "InsertIntoHadoopFsRelationCommand" in written and "Sort" not in written
    assert sorted((r.topic, int(r.value)) for r in spark.read.parquet(path).collect()) == sorted((f"t{i % 3}", i) for i in range(20))


def test_states_are_restored_with_one_shuffle_and_one_sort(spark):
    frames, battles = inputs(spark)
    points = tl.frame_change_points(attr.exclude_summons(frames, F.broadcast(battles), replays_removed=True)).localCheckpoint()
    states = tl.restore_frame_states(points)
    assert [(r.seq, r.hp, r.effect_ids) for r in states.orderBy("seq").collect()] == [(1, 9.0, [4]), (3, 7.0, [6])]
    assert shuffles(states) == 1
    assert states._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


def test_running_totals_of_all_logs_take_one_shuffle_and_stay_apart(spark):
    _, battles = inputs(spark)
    # Made-up events of the one hero, at position 1, each delivered twice.
    events = [(kind, 1, seq, seq, 1, 1, amount) for kind in ("damage_log", "take_damage_log", "heal_log", "energy_log")
              for seq, amount in ((1, 2.0), (2, 0.0), (3, 5.0))]
    rows = spark.createDataFrame(events * 2, "kind string, battle_id long, seq int, frame int, source_pos int, target_pos int, amount double")
    found = rt.running_totals(attr.per_battle(rows, ["kind", "battle_id", "seq"]), F.broadcast(battles))
    assert shuffles(found) == 1
    assert sorted((r.kind, r.seq, r.accum) for r in found.collect()) == sorted(
        (kind, seq, accum) for kind in ("damage_log", "take_damage_log", "heal_log", "energy_log") for seq, accum in ((1, 2.0), (3, 7.0)))
