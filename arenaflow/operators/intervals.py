"""Disabled intervals of heroes and interval merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.functions.effects import DISABLING_EFFECTS, effect_ids
from arenaflow.operators.attribution import HERO_KEY
from arenaflow.operators.hero_stats import hero_window


def disabled_intervals(hero_frames: DataFrame, effects: tuple[int, ...] = DISABLING_EFFECTS) -> DataFrame:
    """One half-open interval ``[start_frame, end_frame)`` per spell of each effect.

    A spell starts at a row where the effect is present and the previous row
    lacks it, and ends at the frame of the next row that lacks it, or at the
    hero's last frame.  Spells are numbered by a running count of starts, so a
    spell is one group of an aggregate on the already partitioned rows.
    """
    w = hero_window()
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = hero_frames.select(*HERO_KEY, "frame", "seq", effect_ids(F.col("buff_effects")).alias("_ids"))
    flags = base.select(
        *HERO_KEY, "frame", "seq",
        F.lead("frame").over(w).alias("_next"),
        F.max("frame").over(whole).alias("_last"),
        *[F.array_contains("_ids", F.lit(e).cast("bigint")).alias(f"_on{e}") for e in effects],
        *[F.coalesce(F.lag(F.array_contains("_ids", F.lit(e).cast("bigint"))).over(w), F.lit(False))
          .alias(f"_was{e}") for e in effects])
    spells = flags.select(
        "*", *[F.sum((F.col(f"_on{e}") & ~F.col(f"_was{e}")).cast("int")).over(running).alias(f"_spell{e}")
               for e in effects])
    per_effect = spells.select(
        *HERO_KEY, "frame", "_next", "_last",
        F.inline(F.array(*[F.struct(F.lit(e).cast("bigint").alias("effect_id"),
                                    F.col(f"_on{e}").alias("_on"),
                                    F.col(f"_spell{e}").alias("_spell")) for e in effects])))
    return (per_effect.where("_on")
            .groupBy(*HERO_KEY, "effect_id", "_spell")
            .agg(F.min("frame").alias("start_frame"),
                 F.coalesce(F.max("_next"), F.max("_last")).alias("end_frame"))
            .drop("_spell"))


def merge_intervals(intervals: DataFrame, keys: list[str], start: str = "start_frame",
                    end: str = "end_frame") -> DataFrame:
    """Merge intervals per key where they overlap, nest or touch; empty ones are dropped first.

    Intervals sharing a start are first reduced to the longest one, so the
    order by start is total and both window passes see the same sequence.
    Sorted by start, an interval opens a new group when it starts after every
    earlier interval has ended; the groups are then aggregated.  Every step
    is keyed by ``keys``, so input partitioned on a prefix of them is not
    shuffled again.
    """
    w = Window.partitionBy(*keys).orderBy(start)
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    by_start = (intervals.where(F.col(start) < F.col(end))
                .groupBy(*keys, start).agg(F.max(end).alias(end)))
    opened = by_start.select(
        *keys, start, end,
        F.when(prev_end.isNull() | (F.col(start) > prev_end), 1).otherwise(0).alias("_opens"))
    grouped = opened.withColumn(
        "_group", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (grouped.groupBy(*keys, "_group")
            .agg(F.min(start).alias(start), F.max(end).alias(end))
            .drop("_group"))


def merged_disabled_intervals(hero_frames: DataFrame) -> DataFrame:
    """Each hero's disabled intervals of all disabling effects, merged."""
    return merge_intervals(disabled_intervals(hero_frames).drop("effect_id"), HERO_KEY)
