"""Long effect texts stay out of the shuffles of the hero statistics."""

from __future__ import annotations

import re

import pytest

from arenaflow.plans import hero_reports

from telemetry_tables import tables_dir


@pytest.mark.parametrize("job", [hero_reports.battle_hero_stats, hero_reports.hero_fight_time])
def test_no_exchange_carries_effect_maps(spark, job):
    formatted = job(spark, tables_dir("sf0.001"))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    exchanges = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", formatted)
    assert exchanges and not any("buff" in columns for columns in exchanges)
