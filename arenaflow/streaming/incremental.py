"""Keyed recomputation on arrival: exact streaming twins of batch jobs over late, replayed rows.

Rows of a battle may land hours or days late, and a late row changes every
change point or running total after it.  So each micro-batch

1. appends its rows to a landed table partitioned by ``battle_id`` block,
2. recomputes the batch job for the keys (battles) that the micro-batch
   touched, from all landed rows of those keys: the scan reads only the
   blocks of those battles (their ids are a handful of values per batch),
   then a semi-join with the touched keys keeps their rows, and
3. writes that result as a new version of those keys, in a folder named by
   the batch id, with the list of keys it covers.

The final answer keeps, for each key, its latest version.  A micro-batch
that runs again after a restart overwrites its own version folder and lands
rows that replay removal drops, so nothing is lost or repeated.  Every file
lives under the shared folder given by the caller.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


# Battles per landed-table partition: late rows of old battles touch few partitions.
BLOCK_SIZE = 4096
VERSION = "_version"
BLOCK = "_block"


def _paths(store: str) -> dict[str, str]:
    base = store.rstrip("/")
    return {"landed": f"{base}/landed", "results": f"{base}/results", "touched": f"{base}/touched"}


def recompute_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str, keys: list[str],
                    compute: Callable[[DataFrame], DataFrame]) -> None:
    """Land one micro-batch and write the recomputed version of the keys it touched.

    ``keys`` must start with ``battle_id`` (it places rows in landed blocks).
    """
    p = _paths(store)
    block = (F.col("battle_id") / F.lit(BLOCK_SIZE)).cast("bigint")
    batch.withColumn(BLOCK, block).write.mode("append").partitionBy(BLOCK).parquet(p["landed"])
    touched = batch.select(*keys).distinct().withColumn(BLOCK, block)
    version = F.lit(batch_id).cast("bigint")
    touched.withColumn(VERSION, version).write.mode("overwrite").parquet(f"{p['touched']}/{VERSION}={batch_id}")
    # Read back by version, the keys count as selective, so their blocks prune the landed scan at run time.
    mine = spark.read.parquet(f"{p['touched']}/{VERSION}={batch_id}").where(F.col(VERSION) == batch_id).drop(VERSION)
    rows = spark.read.parquet(p["landed"]).join(mine, [BLOCK, *keys], "left_semi").drop(BLOCK)
    (compute(rows).withColumn(VERSION, version)
     .write.mode("overwrite").parquet(f"{p['results']}/{VERSION}={batch_id}"))


def start_recompute_stream(stream: DataFrame, keys: list[str], compute: Callable[[DataFrame], DataFrame],
                           store: str, checkpoint: str, available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; ``compute`` maps landed rows of some keys to their complete result rows."""
    spark = stream.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is read twice (landing, touched keys); keep it instead of rescanning the source.
        batch = batch.persist()
        try:
            recompute_batch(spark, batch, batch_id, store, keys, compute)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start()


def final_result(spark: SparkSession, store: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The latest version of every key's result rows."""
    p = _paths(store)
    touched = spark.read.parquet(p["touched"])
    latest = touched.groupBy(*keys).agg(F.max(VERSION).alias(VERSION))
    reader = spark.read.schema(schema) if schema else spark.read
    results = reader.parquet(p["results"])
    return results.join(latest, [*keys, VERSION], "left_semi").drop(VERSION)


def compact(spark: SparkSession, store: str, into: str, keys: list[str]) -> None:
    """Copy a store to the new folder ``into`` with few files and only the latest version of every key.

    Run it between two runs of a stream; the next one continues in ``into`` with its old checkpoint.  The
    old store is left to its owner to delete.
    """
    old, new = _paths(store), _paths(into)
    spark.read.parquet(old["landed"]).repartition(BLOCK).write.partitionBy(BLOCK).parquet(new["landed"])
    latest = spark.read.parquet(old["touched"]).groupBy(*keys, BLOCK).agg(F.max(VERSION).alias(VERSION))
    latest.repartition(VERSION).write.partitionBy(VERSION).parquet(new["touched"])
    results = spark.read.parquet(old["results"]).join(latest, [*keys, VERSION], "left_semi")
    results.repartition(VERSION).write.partitionBy(VERSION).parquet(new["results"])
