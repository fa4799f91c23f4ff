"""Simulations side by side: the same matchups in two versions, and repeats that ought to be equal."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINEUPS = ["left_id", "right_id"]
SIMULATION = ["nm_version", *LINEUPS, "random_seed"]

# What a battle's header says about its course.
HEADER_FIELDS = ("result", "last_frame", "last_time", "is_fight_time_over")
# Columns of a log that say where a row belongs, not what happened.
ROW_PLACE = ("battle_id", "landed_at")
# Repeats that are compared with their first battle in one task.
BLOCK_REPEATS = 100


def version_changes(battles: DataFrame, margins: DataFrame, releases: DataFrame) -> DataFrame:
    """Per lineup pair and two versions that share seeds: how many results changed, and the margins by how much.

    ``releases`` holds each version's ``first_run``, which tells old from new.
    """
    latest = battles.groupBy(*SIMULATION).agg(F.max(F.struct("battle_id", "result")).alias("_latest"))
    runs = (latest.select(*SIMULATION, "_latest.*").join(margins, "battle_id", "left").join(releases, "nm_version")
            .groupBy(*LINEUPS, "random_seed")  # one row for each version at most
            .agg(F.sort_array(F.collect_list(F.struct("first_run", "nm_version", "result", "margin"))).alias("_runs")))
    later = lambda old, i: F.transform(F.slice("_runs", i + 2, F.size("_runs")), lambda new: F.struct(old.alias("old"), new.alias("new")))
    pairs = (runs.where(F.size("_runs") > 1)
             .select(*LINEUPS, F.inline(F.flatten(F.transform("_runs", later)))))
    change = F.col("new.margin") - F.col("old.margin")
    return pairs.groupBy(F.col("old.nm_version").alias("old_version"), F.col("new.nm_version").alias("new_version"), *LINEUPS).agg(
        F.count("*").alias("n_seeds"), F.count_if(~F.col("old.result").eqNullSafe(F.col("new.result"))).alias("n_changed"),
        F.avg(change).alias("margin_change"), F.stddev_pop(change).alias("sd_margin_change"))


def _digest(columns: list[str]) -> list[Column]:
    """Two independent 64-bit hashes of a row. Hashing skips nulls, so it is told where they are."""
    parts = [part for name in columns for part in (F.col(name).isNull(), F.col(name))]
    return [F.xxhash64(F.lit(seed), *parts).alias(f"_hash{seed}") for seed in (1, 2)]


def _frame_digests(log: str, rows: DataFrame) -> DataFrame:
    """One digest for the set of rows that a battle's log holds for a frame."""
    rows = rows.select("battle_id", "frame", *_digest([name for name in rows.columns if name not in ROW_PLACE]))
    return (rows.distinct().groupBy("battle_id", F.lit(log).alias("log"), "frame")
            .agg(F.struct(F.count("*"), F.bit_xor("_hash1"), F.bit_xor("_hash2")).alias("digest")))


def compare_repeats(battles: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """What differs between each repeated battle and the first one of its version, lineups and seed, and from which frame.

    Logs shrink to one digest for each frame before they meet. A first battle's digests are copied once for each
    ``BLOCK_REPEATS`` repeats, so a simulation repeated very often is compared in many tasks.
    """
    header = F.struct("battle_id", *HEADER_FIELDS)
    groups = (battles.groupBy(*SIMULATION).agg(F.min(header).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
              .withColumn("_blocks", F.ceil(F.col("_n") / BLOCK_REPEATS)))
    members = battles.join(groups, SIMULATION).select(
        "battle_id", F.col("_first.battle_id").alias("first_battle_id"), F.pmod(F.xxhash64("battle_id"), "_blocks").alias("_block"),
        F.array_compact(F.array(*(F.when(~F.col(name).eqNullSafe(F.col(f"_first.{name}")), name) for name in HEADER_FIELDS)))
        .alias("_header"))
    repeats = members.where("battle_id != first_battle_id")
    digests = reduce(DataFrame.unionByName, (
        _frame_digests(log, rows.join(members.select("battle_id"), "battle_id", "left_semi")) for log, rows in logs.items()))
    blocks = groups.select(F.col("_first.battle_id").alias("battle_id"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_block"))
    first = (digests.join(blocks, "battle_id").withColumnRenamed("battle_id", "first_battle_id")
             .join(repeats.select("battle_id", "first_battle_id", "_block"), ["first_battle_id", "_block"]))
    own = digests.join(repeats.select("battle_id"), "battle_id", "left_semi")
    differing = (own.unionByName(first.select(*own.columns)).groupBy("battle_id", "log", "frame")
                 .agg(F.count("*").alias("_n"), F.min("digest").alias("_low"), F.max("digest").alias("_high"))
                 .where("_n = 1 OR _low != _high"))
    found = differing.groupBy("battle_id").agg(F.collect_set("log").alias("_logs"), F.min("frame").alias("first_frame"))
    in_order = F.filter(F.lit(list(logs)), lambda log: F.array_contains("_logs", log))
    return repeats.join(found, "battle_id", "left").select(
        "battle_id", "first_battle_id",
        F.concat("_header", F.coalesce(in_order, F.array().cast("array<string>"))).alias("differs"), "first_frame")
