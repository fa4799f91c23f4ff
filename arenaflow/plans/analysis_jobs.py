"""The whole analysis job: battle logs in, every requested output out as topic records.

A run asks for change-point outputs (``analyze_jp``) and summary outputs
(``analyze_stats``).  Change-point outputs are the attributed event records,
the running totals and the frame change points; summary outputs are the
battle summaries and the per-hero statistics.  All outputs of all battles
are computed in one Spark job.  Each log is read once for the change-point
outputs, an event and its running total being encoded together, and once,
with far fewer columns, for the statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.operators import attribution as attr
from arenaflow.operators import hero_stats as hs
from arenaflow.operators import records as rec
from arenaflow.operators import timeline as tl
from arenaflow.operators import warehouse as wh
from arenaflow.session import new_output_dir
from arenaflow.sources.tables import EVENT_LOGS, Tables

SWITCH_ON = "1"


def battles_with_switches(battles: DataFrame, runs: DataFrame) -> DataFrame:
    """Battles with their run's two output switches as booleans."""
    switches = runs.select(
        "run_id", (F.trim("analyze_jp") == SWITCH_ON).alias("_jp"),
        (F.trim("analyze_stats") == SWITCH_ON).alias("_stats"))
    return battles.join(switches, "run_id", "inner")


def change_point_records(frames: DataFrame, logs: dict[str, DataFrame], battles: DataFrame,
                         bucketed: bool = False, **encoding) -> DataFrame:
    """Event records, running totals and frame change points of ``battles``, one pass over each log.

    Casts without an owner are records too. ``encoding`` goes to :func:`rec.encode_records`.
    """
    totals = {log: (amount, total) for log, amount, total in hs.HERO_TOTALS}
    rows = attr.exclude_summons(frames, battles, replays_removed=True)
    out = [rec.encode_records(rec.change_point_rows(tl.frame_change_points(rows)), battles, rec.CHANGE_POINT_RECORD, **encoding)]
    for kind in EVENT_LOGS:
        events = attr.event_records(attr.per_battle(logs[kind], bucketed=bucketed), battles, kind, replays_removed=True,
                                    keep_unowned=kind == "cast_log")
        if kind in totals:
            amount, total = totals[kind]
            out.append(rec.encode_both(tl.with_running_total(events, amount, total), battles, rec.EVENT_RECORDS[kind],
                                       rec.RUNNING_RECORDS[kind], tl.moves_total(amount), **encoding))
        else:
            out.append(rec.encode_records(events, battles, rec.EVENT_RECORDS[kind], **encoding))
    return reduce(DataFrame.unionByName, out)


def hero_stat_records(frames: DataFrame, logs: dict[str, DataFrame], battles: DataFrame, skill_dim: DataFrame,
                      bucketed: bool = False, **encoding) -> DataFrame:
    """Per-hero statistics of ``battles`` as BattleHero topic records."""
    rows = hs.flag_disabled(attr.exclude_summons(frames, battles, replays_removed=True))
    events = {k: attr.event_records(attr.per_battle(logs[k], bucketed=bucketed), battles, k, replays_removed=True)
              for k in EVENT_LOGS}
    stats = hs.battle_hero_stats(attr.decode_roster(battles), rows, events, skill_dim)
    return rec.encode_records(stats, battles, rec.HERO_RECORD, **encoding)


def analysis_records(frames: DataFrame, logs: dict[str, DataFrame], battles: DataFrame, runs: DataFrame,
                     skill_dim: DataFrame, bucketed: bool = False, keep: tuple[str, ...] = (),
                     typed_nulls: bool = False) -> DataFrame:
    """``topic, key, value, battle_id`` and the battle columns ``keep`` of every output the battles' runs ask for."""
    b = battles_with_switches(battles, runs)
    jp = b.where("_jp").drop("_jp", "_stats")
    st = b.where("_stats").drop("_jp", "_stats")
    encoding = {"keep": keep, "typed_nulls": typed_nulls}
    return (change_point_records(frames, logs, jp, bucketed, **encoding)
            .unionByName(wh.battle_records(st, keep).select("topic", "key", "value", "battle_id", *keep))
            .unionByName(hero_stat_records(frames, logs, st, skill_dim, bucketed, **encoding)))


def analyze_battle_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole analysis over every battle and publish its records (files by topic), read back."""
    t = Tables(spark, tables_dir)
    records = analysis_records(t.frame_log, {k: t.log(k) for k in EVENT_LOGS}, t.battles, t.run_requests, t.skill_dim,
                               t.bucketed_by_battle)
    path = new_output_dir(spark, "analysis_topics")
    wh.write_topic_records(records, path)
    return spark.read.schema("key string, value string, topic string").parquet(path).select("topic", "key", "value")


def load_hero_lines(spark: SparkSession, lines: DataFrame, path: str, table: str | None = None) -> DataFrame:
    """Shred landed hero-statistics lines (column ``value``) into the partitioned hero table at ``path``.

    Only the partitions present in ``lines`` are replaced; with ``table`` the table is declared over
    ``path``.  Returns the table as stored, partition values as text.
    """
    rows = rec.shred_hero_records(lines)
    wh.overwrite_partitions(rows, path, wh.PARTITION_COLUMNS)
    if table:
        wh.register_table(spark, table, path, rows.schema, wh.PARTITION_COLUMNS)
    return (spark.read.schema(rows.schema).parquet(path)
            .select(*rec.HERO_TABLE_COLUMNS, *wh.PARTITION_COLUMNS))


def load_battle_hero_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 69-column hero table, partitioned by pass and date, loaded from published hero records."""
    t = Tables(spark, tables_dir)
    records = hero_stat_records(t.frame_log, {k: t.log(k) for k in EVENT_LOGS}, t.battles, t.skill_dim, t.bucketed_by_battle)
    return load_hero_lines(spark, records.select("value"), new_output_dir(spark, "battle_hero_table"))
