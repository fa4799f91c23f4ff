"""Pair attempts and their outcomes; warehouse views restricted to successful matchups.

A pair attempt plays every seed of a matchup and ends in Success or an error.
A failed attempt leaves the rows it produced before failing, so readers see
event data only through successful matchups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.functions.roster import row_key
from arenaflow.operators.attribution import drop_replays

PAIR_KEY = ["nm_version", "proc_version", "left_id", "right_id"]
MATCHUP_KEY = ["run_id", "list_version", "left_id", "right_id"]

# Outcome statuses, in the order they are tested.
SUCCESS, SDK_ERROR, KAFKA_ERROR, MEMORY_ERROR, OTHER_ERROR = (
    "Success", "SDK_Error", "Kafka_Error", "Memory_Error", "Other_Error")


def outcome_status(error_class: Column, message: Column) -> Column:
    """Status of an attempt: simulator failure, transport failure (including a closed producer),
    out of memory, anything else; no error is Success."""
    return (F.when(error_class.isNull(), SUCCESS)
            .when(error_class == "SDK_error", SDK_ERROR)
            .when((error_class == "KafkaError")
                  | ((error_class == "AssertionError") & F.lower(message).contains("closed")), KAFKA_ERROR)
            .when(error_class == "MemoryError", MEMORY_ERROR)
            .otherwise(OTHER_ERROR))


def classify_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.withColumn("status", outcome_status(F.col("error_class"), F.col("error_message")))


def pair_status_records(outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """One record per attempt, routed by status (``topic``); transport failures give none."""
    classified = classify_outcomes(outcomes).where(F.col("status") != KAFKA_ERROR)
    ok = F.col("status") == SUCCESS
    return (classified.join(runs.select("run_id", "logtime"), "run_id", "left")
            .select("task_id",
                    row_key(*[F.col(c) for c in ("nm_version", "proc_version", "list_version",
                                                  "left_id", "right_id")]).alias("pair_gra_id"),
                    F.col("status").alias("topic"), "nm_version", "proc_version", "list_version", "logtime",
                    "left_id", "right_id", "random_seed_start", "random_seed_end",
                    F.when(ok, F.col("use_frame")).alias("use_frame"),
                    F.when(ok, F.col("use_time")).alias("use_time")))


def failed_matchups(outcomes: DataFrame) -> DataFrame:
    """Matchups whose attempts all failed, with the attempt count and the latest attempt's status."""
    last = F.max_by(F.col("status"), F.struct("finished_at", "task_id"))
    return (classify_outcomes(outcomes)
            .groupBy(*MATCHUP_KEY)
            .agg(F.count(F.lit(1)).alias("n_attempts"),
                 F.sum(F.when(F.col("error_class").isNull(), 1)).alias("_ok"),
                 last.alias("last_status"))
            .where(F.col("_ok").isNull())
            .drop("_ok"))


def successes(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("error_class").isNull())


def success_view(outcomes: DataFrame, battles: DataFrame, log: DataFrame) -> DataFrame:
    """Warehouse view: each success record joined to the log rows of battles of its pair.

    Matches on versions and lineups only (seed range and list version are not
    compared), keeps replays, repeats rows for repeated successes and gives a
    row of nulls for a success without rows.  It is computed as an inner join
    plus the unmatched successes, rather than one outer join, so a pair with a
    very large share of the rows can be split across tasks by adaptive skew
    handling.
    """
    cols = log.columns
    keyed = log.join(battles.select("battle_id", *PAIR_KEY), "battle_id", "inner")
    ok = successes(outcomes).select(*PAIR_KEY)
    matched = ok.join(keyed, PAIR_KEY, "inner").select(*cols)
    present = keyed.select(*PAIR_KEY).distinct()
    empty = ok.join(present, PAIR_KEY, "left_anti").select(
        *[F.lit(None).cast(log.schema[c].dataType).alias(c) for c in cols])
    return matched.unionByName(empty)


def successful_battles(battles: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Battles covered by a success of the same run, list version and lineups, seed in its range."""
    ok = successes(outcomes).select(*[F.col(c).alias(f"_o_{c}") for c in MATCHUP_KEY],
                                    "random_seed_start", "random_seed_end")
    cond = [battles[c] == ok[f"_o_{c}"] for c in MATCHUP_KEY] + [
        battles["random_seed"].between(ok["random_seed_start"], ok["random_seed_end"])]
    return battles.join(ok, cond, "left_semi")


def successful_only(log: DataFrame, battles: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Log rows of successful battles, each event once, however many successes cover it."""
    ids = successful_battles(battles, outcomes).select("battle_id")
    return drop_replays(log).join(ids, "battle_id", "left_semi")


def recent_tasks(outcomes: DataFrame, now: Column, minutes: int) -> DataFrame:
    cutoff = now - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return (outcomes.where((F.col("finished_at") > cutoff) & (F.col("finished_at") <= now))
            .select("task_id").where(F.col("task_id").isNotNull()).distinct())


def retain_recent(log: DataFrame, battles: DataFrame, outcomes: DataFrame, now: Column | None = None,
                  minutes: int = 20) -> DataFrame:
    """Log rows whose battle belongs to a task finished in the last ``minutes`` before ``now``.

    ``now`` defaults to the latest finish time in ``outcomes``.  Rows of
    unknown battles or null tasks are dropped; a null among the recent task
    ids does not stop the sweep.
    """
    if now is None:
        now = outcomes.select(F.max("finished_at")).scalar()
    keep = (battles.select("battle_id", "task_id")
            .join(recent_tasks(outcomes, now, minutes), "task_id", "left_semi")
            .select("battle_id"))
    return log.join(keep, "battle_id", "left_semi")


def union_outcomes(logs: dict[str, DataFrame]) -> DataFrame:
    """One outcome table from per-status logs, with ``status``; columns missing from a log are null."""
    parts = [log.select(F.lit(status).alias("status"), *log.columns) for status, log in logs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
