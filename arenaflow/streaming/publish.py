"""Publishing pair results with a completion marker.

Pair attempts arrive as a stream.  For each micro-batch the data records of
the attempts' battles (damage events and frame change points) are written
first, and the attempts' status records (Success or the error status)
afterwards, each into a folder named by the batch id and replaced whole if
the batch runs again.  A Success record is therefore only ever visible
after all data of its attempt, and a restart neither loses nor repeats
records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arenaflow.operators import attribution as attr
from arenaflow.operators import outcomes as oc
from arenaflow.operators import records as rec
from arenaflow.operators import timeline as tl


def data_records(battles: DataFrame, damage_log: DataFrame, frame_log: DataFrame) -> DataFrame:
    """Damage event and frame change-point records of the given battles, with ``task_id``."""
    damage = rec.encode_records(attr.event_records(damage_log, battles, "damage_log"), battles,
                                rec.EVENT_RECORDS["damage_log"])
    frames = tl.frame_change_points(attr.exclude_summons(frame_log, battles, replays_removed=True))
    changes = rec.encode_records(rec.change_point_rows(frames), battles, rec.CHANGE_POINT_RECORD)
    tasks = battles.select("battle_id", "task_id")
    return damage.unionByName(changes).join(tasks, "battle_id", "inner")


def publish_batch(spark: SparkSession, attempts: DataFrame, batch_id: int, battles: DataFrame,
                  damage_log: DataFrame, frame_log: DataFrame, runs: DataFrame, out: str) -> None:
    """Write one micro-batch: data records first, then the status records of its attempts."""
    tasks = attempts.select("task_id").distinct()
    mine = battles.join(tasks, "task_id", "left_semi")
    ids = mine.select("battle_id")
    # The range of the batch's battle ids is pushed into the log scans, which skip row groups
    # outside it; the semi-join then keeps exactly the batch's battles.
    bounds = mine.agg(F.min("battle_id").alias("lo"), F.max("battle_id").alias("hi")).first()
    in_range = F.col("battle_id").between(F.lit(bounds["lo"]), F.lit(bounds["hi"]))
    data = data_records(mine, damage_log.where(in_range).join(ids, "battle_id", "left_semi"),
                        frame_log.where(in_range).join(ids, "battle_id", "left_semi"))
    base = out.rstrip("/")
    data.write.mode("overwrite").partitionBy("topic").parquet(f"{base}/data/batch={batch_id}")
    markers = oc.pair_status_records(attempts, runs)
    markers.write.mode("overwrite").partitionBy("topic").parquet(f"{base}/markers/batch={batch_id}")


def stream_publish_with_marker(attempts: DataFrame, battles: DataFrame, damage_log: DataFrame,
                               frame_log: DataFrame, runs: DataFrame, out: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Publish every arriving pair attempt's data and then its status record under ``out``."""
    spark = attempts.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        publish_batch(spark, batch, batch_id, battles, damage_log, frame_log, runs, out)

    return (attempts.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=available_now).start())


def published(spark: SparkSession, out: str) -> DataFrame:
    """Status records with the number of data records published for their attempt, ``data_records``."""
    base = out.rstrip("/")
    data = spark.read.parquet(f"{base}/data").groupBy("task_id").agg(F.count(F.lit(1)).alias("data_records"))
    markers = spark.read.parquet(f"{base}/markers")
    return (markers.join(data, "task_id", "left")
            .select("task_id", "pair_gra_id", "topic", F.coalesce("data_records", F.lit(0)).alias("data_records")))
