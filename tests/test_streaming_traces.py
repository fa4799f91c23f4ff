"""Statistics streamed from whole-battle traces equal the batch operators on the same traces.

The traces are made up for the test.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from arenaflow.streaming import battle_stats

from telemetry_tables import norm

FRAME = "struct<frame:int,pos:int,side:int,actor_id:bigint,actor_type:int,state:int,hp:double,max_hp:double," \
        "buff_effects:string>"
DAMAGE = "struct<frame:int,source_pos:int,target_pos:int,damage:double,damage_id:bigint,is_hit:boolean," \
         "is_crit:boolean,is_killed:boolean,source_actor_type:int,target_actor_type:int>"
SCHEMA = (f"battle_id bigint, left_id string, right_id string, result int, last_frame int, last_time double, "
          f"execute_time double, is_fight_time_over boolean, frames array<{FRAME}>, damage array<{DAMAGE}>")


def _trace(battle_id, hero, hp_end):
    frames = [(1, 1, 1, hero, 1, 1, 100.0, 100.0, ""), (40, 1, 1, hero, 1, 1, 90.0, 100.0, "4:1"),
              (70, 1, 1, hero, 1, 4, hp_end, 100.0, "")]
    damage = [(10, 1, 6, 30.0, 501, True, False, False, 1, 1), (20, 1, 6, 5.0, 502, False, False, False, 1, 1)]
    return (battle_id, f"{hero - 10000000:02d}--------", "----------", 1, 70, 2.3, 0.1, False, frames, damage)


def test_streamed_traces_equal_the_batch(spark):
    traces = [_trace(1, 10000001, 0.0), _trace(2, 10000002, 50.0), _trace(3, 10000003, 10.0)]
    dim = spark.createDataFrame([(501, 1000100), (502, 1000101)], "damage_id bigint, skill_id bigint")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, checkpoint = (os.path.join(base, p) for p in ("landing", "out", "checkpoint"))
    for part in (traces[:2], traces[2:]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        battle_stats.stream_battle_stats(stream, dim, out, checkpoint).awaitTermination()
    got = battle_stats.read_output(spark, out, "battle_hero_stats")
    want = battle_stats.trace_outputs(spark.createDataFrame(traces, SCHEMA), dim)["battle_hero_stats"]
    assert Counter(norm(tuple(r)) for r in got.select(*want.columns).collect()) == Counter(
        norm(tuple(r)) for r in want.collect())
    rows = {r.actor_id: r for r in got.collect()}
    assert rows[10000001].last_is_dead and rows[10000001].invalid_fight_time == 30
    assert rows[10000002].accum_damage == 30.0 and rows[10000002].skill0_damage_cast_count == 1
