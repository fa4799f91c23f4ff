"""Frame change points computed as frame rows arrive (late rows and replays included)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from arenaflow.operators import attribution as attr
from arenaflow.operators import timeline as tl
from arenaflow.streaming import incremental as inc

# A hero's change points depend on its own rows only, so a late row recomputes one hero.
KEYS = ["battle_id", "side", "actor_id"]


def stream_change_points(frames: DataFrame, battles: DataFrame, store: str, checkpoint: str,
                         **trigger) -> StreamingQuery:
    """Keep the change points of every hero with landed frame rows up to date under ``store``.

    ``frames`` is a streaming DataFrame of frame rows; ``battles`` the battle
    headers (a static table).  Read the answer with :func:`change_points`.
    """
    def compute(rows: DataFrame) -> DataFrame:
        return tl.frame_change_points(attr.exclude_summons(rows, battles, replays_removed=True))

    return inc.start_recompute_stream(frames, KEYS, compute, store, checkpoint, **trigger)


def change_points(spark, store: str) -> DataFrame:
    """The current change points of every hero seen so far."""
    out = inc.final_result(spark, store, KEYS)
    return out.select("battle_id", "seq", "side", "actor_id", "frame", "changed", *tl.TRACKED_FIELDS)
