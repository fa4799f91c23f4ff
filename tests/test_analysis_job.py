"""The whole analysis job: each topic holds exactly the rows of its batch job, gated by the run switches."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arenaflow.operators import records as rec
from arenaflow.plans import analysis_jobs as aj
from arenaflow.plans import hero_reports as hr
from arenaflow.plans import timelines as tls
from arenaflow.sources.tables import EVENT_LOGS, Tables

from telemetry_tables import tables_dir

DIR = "sf0.001"


def _topic_counts(df):
    return {r["topic"]: r["count"] for r in df.groupBy("topic").count().collect()}


def _records(spark, runs):
    t = Tables(spark, tables_dir(DIR))
    return aj.analysis_records(t.frame_log, {k: t.log(k) for k in EVENT_LOGS}, t.battles, runs, t.skill_dim)


def _runs(spark, jp, stats):
    # A made-up run table over the stored battles' run ids, with chosen switches.
    t = Tables(spark, tables_dir(DIR))
    return t.battles.select("run_id").distinct().select(
        "run_id", F.lit(jp).alias("analyze_jp"), F.lit(stats).alias("analyze_stats"))


@pytest.fixture(scope="module")
def expected(spark):
    d = tables_dir(DIR)
    jobs = {"sim_Damage": hr.damage_events, "sim_TakeDamage": hr.take_damage_events, "sim_Heal": hr.heal_events,
            "sim_EnergyRecovery": hr.energy_events, "sim_CastSkill": hr.cast_skill_events,
            "sim_Damage_JP": tls.running_damage, "sim_TakeDamage_JP": tls.running_damage_taken,
            "sim_Heal_JP": tls.running_healing, "sim_EnergyRecovery_JP": tls.running_energy,
            "sim_FrameStatue_JP": tls.frame_change_points, "sim_Battle": hr.battle_summary,
            "sim_BattleHero": hr.battle_hero_stats}
    return {topic: job(spark, d).count() for topic, job in jobs.items()}


def test_every_output_when_both_switches_are_on(spark, expected):
    got = _topic_counts(aj.analyze_battle_logs(spark, tables_dir(DIR)))
    assert got == expected


@pytest.mark.parametrize("jp,stats", [("1", "0"), ("0", "1"), ("0", "0")])
def test_switches_choose_outputs(spark, expected, jp, stats):
    got = _topic_counts(_records(spark, _runs(spark, jp, stats)))
    summary = {"sim_Battle", "sim_BattleHero"}
    want = {k: v for k, v in expected.items()
            if (k in summary and stats == "1") or (k not in summary and jp == "1")}
    assert got == want


def test_each_log_is_read_once_for_each_kind_of_output(spark):
    leaves = _records(spark, _runs(spark, "1", "1"))._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size()) if leaves.apply(i).toString().startswith("Relation")]
    read = Counter(scan.relation().location().rootPaths().mkString().rsplit("/", 1)[-1] for scan in scans)
    assert {log: read[f"{log}.parquet"] for log in ("frame_log", *EVENT_LOGS)} == dict.fromkeys(("frame_log", *EVENT_LOGS), 2)


def test_records_carry_every_key(spark):
    df = aj.analyze_battle_logs(spark, tables_dir(DIR))
    keys = {k: ["battle_gra_id", "proc_version", "nm_version", "list_version", "logtime"] + [f[0] for f in fields]
            for k, fields in [*rec.EVENT_RECORDS.values(), *rec.RUNNING_RECORDS.values(),
                              rec.CHANGE_POINT_RECORD, rec.HERO_RECORD]}
    for row in df.groupBy("topic").agg(F.collect_list("value").alias("v")).collect():
        kind = row["topic"][len("sim_"):]
        if kind == "Battle":
            continue
        for value in row["v"][:50]:
            assert list(json.loads(value)) == keys[kind]


def test_hero_table_round_trip(spark):
    """The loaded hero table holds the statistics rows it was loaded from, with 69 columns."""
    d = tables_dir(DIR)
    table = aj.load_battle_hero_table(spark, d)
    assert len(table.columns) == 69 + 4
    stats = hr.battle_hero_stats(spark, d)
    assert table.count() == stats.count()
    got = sorted((r.fightActor_id, r.side, r.last_frame, r.accum_damage, r.skill0_damage_cast_coount)
                 for r in table.collect())
    want = sorted((str(r.actor_id), r.side, r.last_frame or 0,
                   "" if r.accum_damage is None else repr(r.accum_damage), r.skill0_damage_cast_count or 0)
                  for r in stats.collect())
    assert got == want
