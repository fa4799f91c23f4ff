"""Battle summaries and per-hero statistics produced as whole battle traces arrive.

A trace holds a complete battle, so every micro-batch is a set of finished
battles: it is unnested and run through the batch operators, and the result
is written to a folder named by the batch id (replaced whole if the batch
runs again after a restart).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from arenaflow.operators import attribution as attr
from arenaflow.operators import hero_stats as hs
from arenaflow.sources.tables import EVENT_LOGS
from arenaflow.sources.traces import explode_battle_trace


def trace_outputs(traces: DataFrame, skill_dim: DataFrame) -> dict[str, DataFrame]:
    """``battle_summary`` and ``battle_hero_stats`` of the battles in ``traces``.

    A log the traces do not carry counts as a log without events.
    """
    parts = explode_battle_trace(traces)
    battles = parts["battles"]
    logs = {k: attr.event_records(attr.per_battle(parts[k]), battles, k, replays_removed=True)
            for k in EVENT_LOGS if k in parts}
    return {"battle_summary": attr.battle_summary(battles),
            "battle_hero_stats": hs.battle_hero_stats(attr.decode_roster(battles),
                                                      attr.exclude_summons(hs.flag_disabled(parts["frame_log"]), battles,
                                                                           replays_removed=True), logs, skill_dim)}


def stream_battle_stats(traces: DataFrame, skill_dim: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Write the summaries and hero statistics of arriving traces under ``out``."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        for name, df in trace_outputs(batch, skill_dim).items():
            df.write.mode("overwrite").parquet(f"{out.rstrip('/')}/{name}/batch={batch_id}")

    return (traces.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=available_now).start())


def read_output(spark: SparkSession, out: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{out.rstrip('/')}/{name}").drop("batch")
