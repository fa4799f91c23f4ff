"""Per-hero time series: change points, effect transitions and running totals.

All windows partition on the hero key and order by ``(frame, seq)`` with
ROWS frames, so rows sharing a frame are taken one at a time, never grouped.
A hero's rows are a slice of one battle; Spark sorts each window partition
with its external sorter and streams the running frames, so a long series
spills instead of being held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.functions.formatting import exact_sum
from arenaflow.functions.effects import effect_entries, effect_ids, first_entries, canonical_entries, transition_text
from arenaflow.operators.attribution import HERO_KEY, per_battle
from arenaflow.operators.hero_stats import hero_window

# Frame fields tracked by the change points, in output order.
TRACKED_FIELDS = ("hp", "mp", "ad", "max_hp", "hp_regeneration", "mp_regeneration", "hast",
                  "ad_reduction", "ap_reduction", "take_heal_rate", "shield", "crit", "aspd",
                  "buffs", "buff_effects")



def _no_ids():
    return F.array().cast("array<bigint>")


def frame_change_points(hero_frames: DataFrame) -> DataFrame:
    """Sparse change points of each hero's frame state.

    The first row carries every tracked field.  A later row appears only if a
    tracked field differs from the previous row (null equals null; ``buffs`` as
    text; ``buff_effects`` by its set of ids) and carries only the changed
    fields; ``changed`` names them.  ``buff_effects`` holds the raw text on a
    first row and the transitions (``id:1`` appeared, ``id:0`` vanished) after.

    Replays may be present: a copy follows its row and changes nothing, so it gives no change point.
    """
    w = hero_window()
    scalars = [c for c in TRACKED_FIELDS if c != "buff_effects"]
    lagged = hero_frames.select(
        *HERO_KEY, "seq", "frame", *TRACKED_FIELDS,
        (F.row_number().over(w) == 1).alias("_first"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in TRACKED_FIELDS])
    # Effect maps are read only where their text changed.
    same_text = F.col("buff_effects").eqNullSafe(F.col("_prev_buff_effects"))
    lagged = lagged.select("*", *[F.when(~same_text, effect_ids(F.col(c))).alias(ids)
                                  for c, ids in (("buff_effects", "_ids"), ("_prev_buff_effects", "_prev_ids"))])
    first = F.col("_first")
    changed = {c: ~F.col(c).eqNullSafe(F.col(f"_prev_{c}")) for c in scalars}
    changed["buff_effects"] = ~F.col("_ids").eqNullSafe(F.col("_prev_ids"))
    names = F.array_compact(F.array(*[F.when(changed[c], F.lit(c)) for c in TRACKED_FIELDS]))
    all_names = F.array(*[F.lit(c) for c in TRACKED_FIELDS])
    effects = (F.when(first, F.col("buff_effects"))
               .when(changed["buff_effects"],
                     transition_text(F.array_except("_ids", "_prev_ids"), F.array_except("_prev_ids", "_ids"))))
    out = lagged.select(
        "battle_id", "seq", "side", "actor_id", "frame",
        F.when(first, all_names).otherwise(names).alias("changed"),
        *[F.when(first | changed[c], F.col(c)).alias(c) for c in scalars],
        effects.alias("buff_effects"))
    return out.where(F.size("changed") > 0)


def _with_present_effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put ``effect_ids`` in place of ``_first, _appeared, _vanished`` on the rows of whole heroes, one after the other."""
    present: set[int] = set()
    for batch in batches:
        first, appeared, vanished = (batch[c] for c in ("_first", "_appeared", "_vanished"))
        moves = pc.or_(first, pc.is_valid(appeared)).to_numpy(zero_copy_only=False)
        states = [sorted(present)]  # the effects before the batch, then after each row that can change them
        at = pa.array(np.flatnonzero(moves))
        for starts, up, down in zip(*(column.take(at).to_pylist() for column in (first, appeared, vanished))):
            if starts:
                present = set()
            present.difference_update(down or ())
            present.update(up or ())
            states.append(sorted(present))
        ids = pa.array(states, pa.list_(pa.int64())).take(pa.array(np.cumsum(moves)))
        yield batch.drop_columns(["_first", "_appeared", "_vanished"]).append_column("effect_ids", ids)


def restore_frame_states(change_points: DataFrame) -> DataFrame:
    """Each change point with its hero's full state: every field, and the sorted ids of the effects present.

    A field keeps the value, which may be null, of the latest row that lists it as changed. The effects are followed
    along a hero's ordered rows, so the change points are shuffled and sorted once, and only one hero's present
    effects are held in memory.
    """
    w = hero_window()
    scalars = [c for c in TRACKED_FIELDS if c != "buff_effects"]
    # Bits take the place of the changed fields' names, which would be shuffled and sorted with every row.
    set_bits = lambda is_set: reduce(Column.bitwiseOR, [F.when(is_set(c), 1 << i).otherwise(0) for i, c in enumerate(scalars)])
    filled = reduce(Column.__add__, [F.col(c).isNotNull().cast("int") for c in TRACKED_FIELDS])
    # Only changed fields are filled, so names are compared only on rows where a field changed to null.
    bits = (F.when(F.size("changed") == filled, set_bits(lambda c: F.col(c).isNotNull()))
            .otherwise(set_bits(lambda c: F.array_contains("changed", c))))
    latest = lambda i, c: F.last(F.when(F.col("_bits").bitwiseAND(1 << i) != 0, F.struct(c)), ignorenulls=True).over(w)
    rows = (change_points.select(*HERO_KEY, "seq", "frame", bits.alias("_bits"), *scalars, "buff_effects")
            .select(*HERO_KEY, "seq", "frame", "buff_effects", (F.row_number().over(w) == 1).alias("_first"),
                    *[latest(i, c).alias(f"_{c}") for i, c in enumerate(scalars)])
            .withColumn("_entries", F.when(F.col("buff_effects").isNotNull(), effect_entries(F.col("buff_effects"))))
            .withColumn("_entries", first_entries(F.col("_entries"))))
    ids = lambda keep: F.filter("_entries", keep)["effect_id"]
    full = rows.select(
        "battle_id", "seq", "side", "actor_id", "frame", *[F.col(f"_{c}.{c}").alias(c) for c in scalars], "_first",
        ids(lambda e: F.col("_first") | (e["count"] != 0)).alias("_appeared"),  # a first row lists the effects with their stacks
        ids(lambda e: ~F.col("_first") & (e["count"] == 0)).alias("_vanished"))
    in_order = full.sortWithinPartitions(*HERO_KEY, "frame", "seq")  # as the windows leave them
    stored = T.StructType(full.drop("_first", "_appeared", "_vanished").schema.fields)
    return in_order.mapInArrow(_with_present_effects, stored.add("effect_ids", T.ArrayType(T.LongType())))


def effect_transitions(hero_frames: DataFrame) -> DataFrame:
    """One row per hero row and effect id whose presence changed: 1 appeared, 0 vanished."""
    w = hero_window()
    ids = effect_ids(F.col("buff_effects"))
    prev = F.coalesce(F.lag(ids).over(w), _no_ids())
    with_prev = hero_frames.select(*HERO_KEY, "seq", "frame", ids.alias("_ids"), prev.alias("_prev"))
    changes = F.concat(
        F.transform(F.array_except("_ids", "_prev"),
                    lambda i: F.struct(i.alias("effect_id"), F.lit(1).alias("change"))),
        F.transform(F.array_except("_prev", "_ids"),
                    lambda i: F.struct(i.alias("effect_id"), F.lit(0).alias("change"))))
    return with_prev.select("battle_id", "seq", "side", "actor_id", "frame", F.inline(changes))


def moves_total(amount: str) -> Column:
    """Whether an event changes the running total: its amount is neither null nor zero."""
    return F.col(amount).isNotNull() & (F.col(amount) != 0)


def with_running_total(events: DataFrame, amount: str, alias: str, apart: tuple[str, ...] = ()) -> DataFrame:
    """Every event with the sum of ``amount`` over its hero's events so far; events that differ in ``apart`` do not add up."""
    so_far = hero_window(*apart).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumn(alias, exact_sum(F.col(amount), so_far))


def running_total(events: DataFrame, amount: str, alias: str) -> DataFrame:
    """Running sum of ``amount`` per hero, one row per event with a non-null, non-zero amount."""
    return (with_running_total(events.where(moves_total(amount)), amount, alias)
            .select("battle_id", "seq", "side", "actor_id", "frame", alias))


def with_entries(frames: DataFrame) -> DataFrame:
    """``battle_id, seq`` and the effect entries of every frame row, replays removed."""
    rows = per_battle(frames.select("battle_id", "seq", "buff_effects"))
    return rows.select("battle_id", "seq", effect_entries(F.col("buff_effects")).alias("_entries"))


def decode_effect_maps(frames: DataFrame) -> DataFrame:
    """One row per frame row and effect entry: ``effect_id, count`` (first count of a repeated id)."""
    return with_entries(frames).select("battle_id", "seq", F.inline(first_entries(F.col("_entries"))))


def canonical_effect_maps(frames: DataFrame) -> DataFrame:
    """Every frame row's effects as ``id:count`` text sorted by id; '' when none."""
    return with_entries(frames).select("battle_id", "seq", canonical_entries(F.col("_entries")).alias("effects"))
