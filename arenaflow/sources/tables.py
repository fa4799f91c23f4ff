"""Access to the stored telemetry tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.

A tables folder written ``catalog:<database>`` names catalog tables instead,
as :func:`store_by_battle` writes them: the battle header, the frames and
the five logs bucketed and sorted by ``battle_id``.  Jobs reading those skip
the shuffles that bring a battle's rows together, because the storage
already has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The five combat event logs, by table name.
EVENT_LOGS = ("damage_log", "take_damage_log", "heal_log", "energy_log", "cast_log")

TABLE_NAMES = ("run_requests", "lineup_lines", "pair_outcomes", "battles", "frame_log",
               *EVENT_LOGS, "skill_dim")


CATALOG_PREFIX = "catalog:"
# Tables with a battle_id column, stored bucketed by it.
BATTLE_KEYED = ("battles", "frame_log", *EVENT_LOGS)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table (a Parquet dataset, or a catalog table for ``catalog:<database>``)."""
    if tables_dir.startswith(CATALOG_PREFIX):
        return spark.table(f"{tables_dir[len(CATALOG_PREFIX):]}.{name}")
    return spark.read.parquet(table_path(tables_dir, name))


def store_by_battle(spark: SparkSession, tables_dir: str, database: str, buckets: int) -> str:
    """Copy every table into catalog tables of ``database``; battle-keyed ones bucketed by ``battle_id``.

    The database lives under the shared folder.  Rows are bucketed into
    ``buckets`` files per table and sorted by ``(battle_id, seq)`` inside
    each, so jobs partitioned by battle read them without a shuffle.
    Returns the tables folder name (``catalog:<database>``) to give to jobs.
    """
    from arenaflow.session import new_output_dir

    location = new_output_dir(spark, f"warehouse_{database}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name in TABLE_NAMES:
        df = read_table(spark, tables_dir, name)
        writer = df.write.mode("overwrite").format("parquet")
        if name in BATTLE_KEYED:
            order = ["battle_id", "seq"] if "seq" in df.columns else ["battle_id"]
            writer = writer.bucketBy(buckets, "battle_id").sortBy(*order)
        writer.saveAsTable(f"{database}.{name}")
    return f"{CATALOG_PREFIX}{database}"


class Tables:
    """Lazy handles on every table in one folder: ``Tables(spark, d).battles``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        # Catalog tables are stored bucketed by battle: no shuffle is needed to group a battle's rows.
        self.bucketed_by_battle = tables_dir.startswith(CATALOG_PREFIX)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def log(self, kind: str) -> DataFrame:
        if kind not in EVENT_LOGS:
            raise ValueError(f"unknown event log {kind!r}")
        return read_table(self.spark, self.tables_dir, kind)
