"""Streaming change points: a late row rewrites the change points after it, replays count once,
and a restart from the checkpoint neither loses nor repeats rows.

The battle and its frames are made up for the test.
"""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import Row

from arenaflow.operators import attribution as attr
from arenaflow.operators import timeline as tl
from arenaflow.streaming import change_points as cp
from arenaflow.streaming import incremental

T0 = datetime.datetime(2026, 1, 1)
HERO = 10000001


def _frame(seq, frame, hp):
    return Row(battle_id=1, seq=seq, frame=frame, pos=1, side=1, actor_id=HERO, actor_type=1, state=1, hp=hp,
               mp=0.0, ad=1.0, max_hp=100.0, hp_regeneration=0.0, mp_regeneration=0.0, hast=0.0,
               ad_reduction=0.0, ap_reduction=0.0, take_heal_rate=1.0, shield=0, crit=0.0, aspd=1.0, buffs="",
               buff_effects="", landed_at=T0)


def test_late_row_replay_and_restart(spark):
    battles = spark.createDataFrame([Row(battle_id=1, left_id="01--------", right_id="----------")])
    first = [_frame(1, 1, 100.0), _frame(3, 3, 90.0), _frame(4, 4, 90.0)]
    # Frame 2 lands late with hp 90, so frame 3 no longer changes anything; frame 3 is replayed.
    second = [_frame(2, 2, 90.0), _frame(3, 3, 90.0)]
    schema = spark.createDataFrame(first).schema
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, store, checkpoint = (os.path.join(base, p) for p in ("landing", "store", "checkpoint"))

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        cp.stream_change_points(stream, battles, store, checkpoint).awaitTermination()

    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(landing)
    run()
    after_first = {r.frame: tuple(r.changed) for r in cp.change_points(spark, store).collect()}
    assert after_first[3] == ("hp",) and 4 not in after_first

    compacted = os.path.join(base, "compacted")
    incremental.compact(spark, store, compacted, cp.KEYS)
    store = compacted  # the stream goes on in the compacted store
    assert {r.frame: tuple(r.changed) for r in cp.change_points(spark, store).collect()} == after_first

    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(landing)
    run()
    final = cp.change_points(spark, store)
    got = sorted((r.frame, tuple(r.changed), r.hp) for r in final.collect())
    everything = spark.createDataFrame(first + second, schema)
    want = sorted((r.frame, tuple(r.changed), r.hp)
                  for r in tl.frame_change_points(attr.exclude_summons(everything, battles)).collect())
    assert got == want
    assert [f for f, _, _ in got] == [1, 2]
