"""Tables stored bucketed by battle give the same results with no shuffle of the frames."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import functions as F

from arenaflow.plans import hero_reports as hr
from arenaflow.plans import timelines as tls
from arenaflow.sources.tables import store_by_battle

from telemetry_tables import rows_of, tables_dir


def _shuffles(df) -> int:
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"Exchange hashpartitioning|ShuffleQueryStage", plan))


def test_bucketed_tables_skip_the_battle_shuffles(spark):
    d = tables_dir("odd")
    catalog = store_by_battle(spark, d, f"arenaflow_{uuid.uuid4().hex[:8]}", 8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (tls.frame_change_points, hr.battle_hero_stats, tls.running_damage):
            assert rows_of(job(spark, catalog)) == rows_of(job(spark, d)), job.__name__
        assert _shuffles(tls.frame_change_points(spark, catalog)) == 0
        assert _shuffles(tls.frame_change_points(spark, d)) > 0
        assert spark.table(catalog.split(":", 1)[1] + ".frame_log").where(F.col("seq").isNull()).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
