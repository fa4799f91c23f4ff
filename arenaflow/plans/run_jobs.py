"""A run as its owner sees it: its published output, with outcomes last, and its progress."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions.formatting import exact_sum
from arenaflow.functions.wire import json_int_field, json_text_field
from arenaflow.operators import matchups as mu
from arenaflow.operators import outcomes as oc
from arenaflow.operators import warehouse as wh
from arenaflow.plans.analysis_jobs import analysis_records
from arenaflow.plans.matchup_jobs import COUNT_TASKS_SQL, PENDING_MATCHUPS_SQL
from arenaflow.plans.outcome_jobs import STATUS_CASE
from arenaflow.session import new_output_dir
from arenaflow.sources.tables import EVENT_LOGS, Tables

PUBLISHED_SCHEMA = "key string, value string, battle_id long, task_id string, topic string"

# Wire keys of an outcome record whose columns have other names; they are integers.
SEED_KEYS = {"random_seed_start": "randomSeed_start", "random_seed_end": "randomSeed_end"}


def outcome_records(outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """The status record of each attempt as a topic record; attempts that failed in transport give none."""
    rows = oc.pair_status_records(outcomes, runs)
    types = {field.name: field.dataType for field in rows.schema.fields}
    first = ["pair_gra_id", "proc_version", "nm_version", "list_version", "logtime"]
    texts = [name for name in rows.columns if name not in (*first, *SEED_KEYS, "task_id", "topic")]
    text = lambda name: json_text_field(F.col(name), types[name]).alias(name)
    value = F.struct(*map(text, first), *map(text, texts),
                     *[json_int_field(F.col(name)).alias(key) for name, key in SEED_KEYS.items()])
    return rows.select(F.concat(F.lit(f"{wh.TOPIC_PREFIX}_"), "topic").alias("topic"), F.lit(None).cast("string").alias("key"),
                       F.to_json(value).alias("value"), F.lit(None).cast("long").alias("battle_id"), "task_id")


def publish_in_order(data: DataFrame, outcomes: DataFrame, write: Callable[[DataFrame], None]) -> None:
    """Write all data records, and only when every one of them is stored the outcome records.

    So whoever reads an attempt's outcome finds the rest of its output complete. If writing stops earlier, no outcome
    is published, and the run counts as unfinished.
    """
    write(data)
    write(outcomes)


def publish_run_records(spark: SparkSession, tables_dir: str, kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Every record the runs' switches ask for, then each attempt's outcome record, as topic records; read back from files."""
    t = Tables(spark, tables_dir)
    data = analysis_records(t.frame_log, {k: t.log(k) for k in EVENT_LOGS}, t.battles, t.run_requests, t.skill_dim,
                            t.bucketed_by_battle, keep=("task_id",), typed_nulls=True)
    outcomes = outcome_records(t.pair_outcomes, t.run_requests)
    path = new_output_dir(spark, "run_records")
    publish_in_order(data, outcomes, lambda records: wh.write_topic_records(records, path, keep=("battle_id", "task_id")))
    published = spark.read.schema(PUBLISHED_SCHEMA).parquet(path).select("task_id", "topic", "battle_id", "key", "value")
    if kafka_options:
        is_outcome = F.col("battle_id").isNull()
        publish_in_order(published.where(~is_outcome), published.where(is_outcome),
                         lambda records: wh.write_topic_records(records, kafka_options=kafka_options))
    return published


def incomplete_successes(outcomes: DataFrame, battles: DataFrame) -> DataFrame:
    """Successful attempts that lack a battle for some seed of their range.

    An attempt's distinct seeds are counted against the length of its range, which is never expanded.
    """
    wanted = (F.col("random_seed_end").cast("long") - F.col("random_seed_start") + 1)
    ranges = oc.successes(outcomes).where(wanted > 0).select("run_id", "task_id", "random_seed_start", "random_seed_end", wanted.alias("_wanted"))
    played = (battles.select("task_id", "random_seed").join(ranges, "task_id")
              .where(F.col("random_seed").between(F.col("random_seed_start"), F.col("random_seed_end")))
              .groupBy("task_id").agg(F.count_distinct("random_seed").alias("_played")))
    return ranges.join(played, "task_id", "left").where(F.coalesce("_played", F.lit(0)) < F.col("_wanted")).select("run_id", "task_id")


# Statuses counted by the run report, and the names of their columns.
STATUS_COUNTS = {oc.SUCCESS: "n_success", oc.SDK_ERROR: "n_sdk_error", oc.KAFKA_ERROR: "n_kafka_error",
                 oc.MEMORY_ERROR: "n_memory_error", oc.OTHER_ERROR: "n_other_error"}


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's progress and health: matchups done, attempts by outcome, and successes whose battles are incomplete."""
    t = Tables(spark, tables_dir)
    valid, _ = mu.parse_lineup_lines(t.lineup_lines)
    manifest = mu.manifest(t.run_requests, valid, spark.sparkContext.defaultParallelism)
    pending = mu.pending_matchups(manifest, t.pair_outcomes).groupBy("run_id").agg(F.count("*").alias("_pending"))
    attempts = oc.classify_outcomes(t.pair_outcomes).groupBy("run_id").agg(
        *[F.count_if(F.col("status") == status).alias(name) for status, name in STATUS_COUNTS.items()],
        exact_sum(F.col("use_time")).alias("use_time"), F.max("finished_at").alias("last_finished_at"))
    incomplete = incomplete_successes(t.pair_outcomes, t.battles).groupBy("run_id").agg(F.count("*").alias("n_incomplete"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (mu.count_tasks(t.run_requests, valid).join(pending, "run_id", "left").join(attempts, "run_id", "left")
            .join(incomplete, "run_id", "left")
            .select("run_id", "n_pairs", "n_battles", (F.col("n_pairs") - F.coalesce("_pending", F.lit(0))).alias("n_done"),
                    *map(count, STATUS_COUNTS.values()), count("n_incomplete"),
                    F.coalesce("use_time", F.lit(0.0)).alias("use_time"), "last_finished_at"))


# --- the same results in plain SQL ----------------------------------------------------

RUN_REPORT_SQL = f"""
SELECT t.run_id, t.n_pairs, t.n_battles, t.n_pairs - (SELECT count(*) FROM ({PENDING_MATCHUPS_SQL}) p WHERE p.run_id = t.run_id) AS n_done,
       """ + ",\n       ".join(f"count(*) FILTER (WHERE status = '{status}') AS {name}" for status, name in STATUS_COUNTS.items()) + f""",
       count(*) FILTER (WHERE status = 'Success' AND EXISTS (
         SELECT 1 FROM range(o.random_seed_start, o.random_seed_end + 1) s(seed)
         WHERE NOT EXISTS (SELECT 1 FROM battles b WHERE b.task_id = o.task_id AND b.random_seed = s.seed))) AS n_incomplete,
       coalesce(sum(use_time), 0.0) AS use_time, max(finished_at) AS last_finished_at
FROM ({COUNT_TASKS_SQL}) t
LEFT JOIN (SELECT *, {STATUS_CASE} AS status FROM pair_outcomes) o ON o.run_id = t.run_id
GROUP BY t.run_id, t.n_pairs, t.n_battles"""
