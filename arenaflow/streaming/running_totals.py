"""Running damage, damage taken, healing and energy totals kept up to date as event rows arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arenaflow.operators import attribution as attr
from arenaflow.operators import timeline as tl
from arenaflow.operators.hero_stats import HERO_TOTALS
from arenaflow.streaming import incremental as inc

KEYS = ["kind", "battle_id"]
# The narrow event form shared by the four logs.
EVENT_COLUMNS = ["kind", "battle_id", "seq", "frame", "source_pos", "target_pos", "amount"]
_AMOUNT = {"damage_log": "damage", "take_damage_log": "damage", "heal_log": "heal", "energy_log": "energy_recovery"}


def narrow_events(logs: dict[str, DataFrame]) -> DataFrame:
    """The four logs (streaming or not) as one table of ``EVENT_COLUMNS``."""
    return reduce(DataFrame.unionByName, [
        log.select(F.lit(kind).alias("kind"), "battle_id", "seq", "frame", "source_pos", "target_pos",
                   F.col(_AMOUNT[kind]).cast("double").alias("amount"))
        for kind, log in logs.items()])


def running_totals(events: DataFrame, battles: DataFrame) -> DataFrame:
    """``kind, battle_id, seq, side, actor_id, frame, accum`` for narrow events of the four logs.

    ``events`` must hold each ``(kind, battle_id, seq)`` once.
    """
    kind = F.col("kind")
    # The logs go through one join and one window together, so that their rows are read and shuffled once.
    owner = F.coalesce(*[F.when(kind == log, F.col(attr.OWNER_POSITION[log])) for log, _, _ in HERO_TOTALS])
    owned = attr.with_owner(events.where(tl.moves_total("amount")), battles, owner)
    return (tl.with_running_total(owned, "amount", "accum", apart=("kind",))
            .select("kind", "battle_id", "seq", "side", "actor_id", "frame", "accum"))


def stream_running_totals(logs: dict[str, DataFrame], battles: DataFrame, store: str, checkpoint: str,
                          **trigger) -> StreamingQuery:
    """Keep every hero's four running totals up to date under ``store`` as the four log streams arrive."""
    def compute(rows: DataFrame) -> DataFrame:
        return running_totals(attr.per_battle(rows, ["kind", "battle_id", "seq"]), battles)

    return inc.start_recompute_stream(narrow_events(logs), KEYS, compute, store, checkpoint, **trigger)


def totals(spark, store: str) -> DataFrame:
    """The current running totals of every battle and log seen so far."""
    out = inc.final_result(spark, store, KEYS)
    return out.select("kind", "battle_id", "seq", "side", "actor_id", "frame", "accum")
