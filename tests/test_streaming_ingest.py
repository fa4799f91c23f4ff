"""Streaming record ingest: a record delivered twice lands once, also across a restart.

The records are made up for the test.
"""

from __future__ import annotations

import json
import os
import tempfile

from arenaflow.streaming import ingest


def _record(seed, logtime=1767225600):
    return json.dumps({"battle_gra_id": f"9.4.2_7_88_1112------_2122------_{seed}", "proc_version": "7",
                       "nm_version": "9.4.2", "list_version": "88", "logtime": str(logtime), "result": 1,
                       "last_frame": 90 + seed, "last_time": f"{3 + seed / 30:.2f}", "execute_time": "1.5"})


def test_twice_delivered_records_land_once(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, checkpoint = (os.path.join(base, p) for p in ("landing", "table", "checkpoint"))

    def deliver(lines):
        spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.mode("append").text(landing)

    def run():
        ingest.stream_ingest(spark.readStream.text(landing), table, checkpoint).awaitTermination()

    deliver([_record(1), _record(2), "not json", _record(1)])
    run()
    deliver([_record(2), _record(3, 1767312000), "not json"])
    run()
    rows = ingest.battle_table(spark, table).collect()
    keys = sorted(r.battle_gra_id for r in rows if r.battle_gra_id)
    assert keys == [f"9.4.2_7_88_1112------_2122------_{s}" for s in (1, 2, 3)]
    assert sum(1 for r in rows if r.battle_gra_id is None) == 1
    days = sorted({(r.year, r.month, r.day) for r in rows if r.year})
    assert days == [("2026", "01", "01"), ("2026", "01", "02")]
    rows = ingest.stored_batch(spark, spark.createDataFrame([(_record(4),)], "value string"), table, 99)
    plan = ingest.landed_keys(ingest.read_table(spark, table), rows)._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan  # only the partitions of the batch's own records are read
