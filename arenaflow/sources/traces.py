"""Nested battle traces.

A trace is one row per battle: the battle header fields plus six arrays of
structs, one per child table (frames and the five combat logs), each in the
order the battle produced them.  Unnesting keeps the battle key on every
child row and numbers each array from 1 as ``seq``.  ``posexplode`` works
row by row inside the scan's tasks, so unnesting needs no shuffle; a trace is
one battle, bounded by the length of a fight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Array field of the trace for each child table.
TRACE_ARRAYS = {
    "frame_log": "frames",
    "damage_log": "damage",
    "take_damage_log": "take_damage",
    "heal_log": "heal",
    "energy_log": "energy_recovery",
    "cast_log": "cast_skill",
}


def explode_battle_trace(traces: DataFrame, key: str = "battle_id") -> dict[str, DataFrame]:
    """``{"battles": header, "<log>": child table}`` from traces; a missing or null array gives no rows."""
    arrays = [c for c in TRACE_ARRAYS.values() if c in traces.columns]
    out = {"battles": traces.drop(*arrays)}
    for table, field in TRACE_ARRAYS.items():
        if field not in traces.columns:
            continue
        out[table] = (traces.select(key, F.posexplode(field).alias("_pos", "_row"))
                      .select(key, (F.col("_pos") + 1).cast("int").alias("seq"), "_row.*"))
    return out
