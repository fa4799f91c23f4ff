"""Jobs that compare simulations: between versions, between repeats, and between what was expected and what came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.operators import attribution as attr
from arenaflow.operators import comparisons as co
from arenaflow.operators import strength as st
from arenaflow.plans.balance_reports import COUNTED, FINAL_STATES, MARGINS, counted_margins
from arenaflow.plans.matchup_jobs import pending_matchups
from arenaflow.plans.sql_common import HERO_FRAMES, ROSTER, owned_log, with_ctes
from arenaflow.session import new_output_dir
from arenaflow.sources.tables import EVENT_LOGS, Tables

LOGS = ("frame_log", *EVENT_LOGS)


def _stored_margins(spark: SparkSession, t: Tables) -> tuple[DataFrame, DataFrame]:
    """Counted battles and margins, written once: the strengths and what is measured against them both read them."""
    battles, margins = counted_margins(t)
    path = new_output_dir(spark, "margins")
    battles.select("battle_id", "nm_version", "left_id", "right_id").join(margins, "battle_id").write.parquet(path)
    stored = spark.read.parquet(path)
    return stored.drop("margin"), stored.select("battle_id", "margin")


def compare_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a new version changed: the same matchups and seeds, simulated in two versions, side by side."""
    t = Tables(spark, tables_dir)
    releases = t.battles.groupBy("nm_version").agg(F.min("logtime").alias("first_run"))
    return co.version_changes(*counted_margins(t), releases)


def compare_repeated_battles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether simulations are reproducible: what differs between battles of one version, matchup and seed, and from when."""
    t = Tables(spark, tables_dir)
    return co.compare_repeats(t.battles, {"frame_log": t.frame_log} | {log: t.log(log) for log in EVENT_LOGS})


def hero_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which heroes do better or worse beside or against each other than their separate strengths explain."""
    battles, margins = _stored_margins(spark, Tables(spark, tables_dir))
    return st.hero_interactions(battles, margins, st.hero_strength(battles, margins))


def forecast_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected margin of every matchup that a run still has to play, so that close ones can go first."""
    t = Tables(spark, tables_dir)
    return st.forecast_margins(pending_matchups(spark, tables_dir), t.run_requests, st.hero_strength(*counted_margins(t)))


def skill_balance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each hero uses its skills, and what they add to its damage and kills, by version."""
    t = Tables(spark, tables_dir)
    battles = st.counted_battles(t.battles, t.pair_outcomes)
    records = lambda log: attr.event_records(t.log(log), battles, log)
    return st.skill_balance(battles, records("damage_log"), records("cast_log"), t.skill_dim)


# --- the same results in plain SQL ----------------------------------------------------

COMPARE_VERSIONS_SQL = with_ctes(COUNTED, ROSTER, HERO_FRAMES, FINAL_STATES, MARGINS, """latest AS (
  SELECT c.*, m.margin, (SELECT min(logtime) FROM battles b WHERE b.nm_version = c.nm_version) AS first_run
  FROM counted c LEFT JOIN margins m USING (battle_id)
  QUALIFY row_number() OVER (PARTITION BY c.nm_version, left_id, right_id, random_seed ORDER BY battle_id DESC) = 1
)""", body="""
SELECT o.nm_version AS old_version, n.nm_version AS new_version, o.left_id, o.right_id, count(*) AS n_seeds,
       count(*) FILTER (WHERE o.result IS DISTINCT FROM n.result) AS n_changed,
       avg(n.margin - o.margin) AS margin_change, stddev_pop(n.margin - o.margin) AS sd_margin_change
FROM latest o JOIN latest n ON o.left_id = n.left_id AND o.right_id = n.right_id AND o.random_seed = n.random_seed
  AND (o.first_run, o.nm_version) < (n.first_run, n.nm_version)
GROUP BY ALL""")


def _differing_rows(log: str) -> str:
    """Rows of ``log`` that only one of a repeat and its first battle has."""
    of = lambda battle: (f"SELECT r.battle_id AS repeat_id, x.* EXCLUDE (battle_id, landed_at) "
                         f"FROM repeats r JOIN {log} x ON x.battle_id = r.{battle}")
    own, first = of("battle_id"), of("first_battle_id")
    return f"""{log}_differing AS (
  SELECT repeat_id, '{log}' AS log, frame FROM (({own} EXCEPT {first}) UNION ALL ({first} EXCEPT {own}))
)"""


COMPARE_REPEATED_BATTLES_SQL = with_ctes(f"""repeats AS (
  SELECT b.*, f.battle_id AS first_battle_id, list_filter([{", ".join(
      f"CASE WHEN b.{name} IS DISTINCT FROM f.{name} THEN '{name}' END" for name in co.HEADER_FIELDS)}], lambda x: x IS NOT NULL) AS header
  FROM (SELECT *, min(battle_id) OVER (PARTITION BY nm_version, left_id, right_id, random_seed) AS first_id FROM battles) b
  JOIN battles f ON f.battle_id = b.first_id WHERE b.battle_id <> b.first_id
)""", *map(_differing_rows, LOGS), "differing AS (" + " UNION ALL ".join(f"SELECT * FROM {log}_differing" for log in LOGS) + ")", body=f"""
SELECT battle_id, first_battle_id,
       list_concat(header, list_filter({list(LOGS)}, lambda x: list_contains(coalesce(logs, []), x))) AS differs, first_frame
FROM repeats LEFT JOIN (SELECT repeat_id, list(DISTINCT log) AS logs, min(frame) AS first_frame FROM differing GROUP BY repeat_id)
  ON repeat_id = battle_id""")

SKILL_BALANCE_REPORT_SQL = with_ctes(COUNTED, ROSTER, owned_log("damage_log", "dealt"), owned_log("cast_log", "used"), """hits AS (
  SELECT c.nm_version, d.actor_id, s.skill_id, coalesce(d.damage > 0 AND d.is_hit, false) AS counts, d.damage, d.is_killed
  FROM dealt d JOIN counted c USING (battle_id) LEFT JOIN skill_dim s USING (damage_id)
),
casts AS (
  SELECT c.nm_version, u.actor_id, TRY_CAST(trim(u.skill_id) AS BIGINT) AS skill_id
  FROM used u JOIN counted c USING (battle_id) WHERE regexp_full_match(trim(u.skill_id), '[+-]?[0-9]+')
),
skills AS (
  SELECT nm_version, actor_id, skill_id FROM casts UNION SELECT nm_version, actor_id, skill_id FROM hits WHERE counts AND skill_id IS NOT NULL
),
sums AS (
  SELECT k.*,
         (SELECT count(*) FROM casts c WHERE c.nm_version = k.nm_version AND c.actor_id = k.actor_id AND c.skill_id = k.skill_id) AS casts,
         (SELECT count(*) FROM hits h
          WHERE counts AND h.nm_version = k.nm_version AND h.actor_id = k.actor_id AND h.skill_id = k.skill_id) AS hits,
         coalesce((SELECT CAST(sum(CAST(damage AS DECIMAL(38, 10))) AS DOUBLE) FROM hits h
                   WHERE counts AND h.nm_version = k.nm_version AND h.actor_id = k.actor_id AND h.skill_id = k.skill_id), 0) AS damage,
         (SELECT count(*) FROM hits h
          WHERE is_killed AND h.nm_version = k.nm_version AND h.actor_id = k.actor_id AND h.skill_id = k.skill_id) AS kills,
         (SELECT CAST(sum(CAST(damage AS DECIMAL(38, 10))) AS DOUBLE) FROM hits h WHERE counts AND h.nm_version = k.nm_version AND h.actor_id = k.actor_id) AS all_damage
  FROM skills k
)""", body="""
SELECT nm_version, actor_id, skill_id, (SELECT arg_min_null(skill_name, damage_id) FROM skill_dim d WHERE d.skill_id = s.skill_id) AS skill_name,
       casts, hits, damage, kills, damage / nullif(casts, 0) AS damage_per_cast, damage / nullif(all_damage, 0) AS damage_share
FROM sums s""")
