"""Continuous landing of battle topic records into the date-partitioned battle table.

Each micro-batch shreds its distinct record lines and appends only records
the table does not hold yet.  Every stored row carries ``record_key`` (a
SHA-256 of the record text).  The batch's rows are stored first and read back
filtered on their batch, which counts as selective: joining them to the
table's partition columns then prunes the table at run time to the
partitions that the batch's records belong to.  Malformed records (null
partition values) are checked against the default partition.
A micro-batch that runs again after a restart finds its records already
landed and appends nothing twice; a record delivered twice lands once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from arenaflow.operators import warehouse as wh

RECORD_KEY = "record_key"
BATCH = "_batch"
TABLE_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c in ("result", "last_frame") else T.StringType())
     for c in wh.BATTLE_TABLE_COLUMNS] + [T.StructField(RECORD_KEY, T.StringType())])


def create_table(spark: SparkSession, path: str) -> None:
    """An empty battle table at ``path`` (no partitions yet); harmless if it already has rows."""
    spark.createDataFrame([], TABLE_SCHEMA).write.mode("append").partitionBy(*wh.PARTITION_COLUMNS).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def landed_keys(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Keys of the ``rows`` that ``table`` holds already."""
    parts = wh.PARTITION_COLUMNS
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in parts])
    probe = rows.select(*parts, RECORD_KEY)
    return (table.where(~any_null).join(probe.where(~any_null), [*parts, RECORD_KEY], "left_semi")
            .unionByName(table.where(any_null).join(probe.where(any_null), RECORD_KEY, "left_semi"))
            .select(RECORD_KEY))


def stored_batch(spark: SparkSession, lines: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The distinct records of ``lines`` as table rows, kept beside the table at ``path``."""
    keyed = lines.select("value").distinct().withColumn(RECORD_KEY, F.sha2(F.col("value"), 256))
    rows = wh.shred_battle_records(keyed, keep=(RECORD_KEY,)).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
    folder = f"{path.rstrip('/')}_batches/{batch_id}"
    rows.write.mode("overwrite").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder).where(F.col(BATCH) == batch_id)


def land_new_records(spark: SparkSession, lines: DataFrame, path: str, batch_id: int) -> None:
    """Append the records of ``lines`` (column ``value``) that the table at ``path`` does not hold."""
    rows = stored_batch(spark, lines, path, batch_id)
    new = rows.join(landed_keys(read_table(spark, path), rows), RECORD_KEY, "left_anti")
    (new.select(*[f.name for f in TABLE_SCHEMA]).write.mode("append")
     .partitionBy(*wh.PARTITION_COLUMNS).parquet(path))


def stream_ingest(records: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Land a stream of record lines (column ``value``) into the battle table at ``path``."""
    spark = records.sparkSession
    create_table(spark, path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        land_new_records(spark, batch, path, batch_id)

    writer = records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start()


def battle_table(spark: SparkSession, path: str) -> DataFrame:
    """The landed battle table, in its published column order."""
    return read_table(spark, path).select(*wh.BATTLE_TABLE_COLUMNS)
