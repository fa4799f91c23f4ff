"""Reports across battles: hero strength, matchup results and the balance of heroes between simulation versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenaflow.operators import attribution as attr
from arenaflow.operators import hero_stats as hs
from arenaflow.operators import strength as st
from arenaflow.plans.sql_common import HERO_FRAMES, HERO_FRAME_IDS, MERGED, ROSTER, SPELLS, owned_log, with_ctes
from arenaflow.sources.tables import Tables


def counted_margins(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The battles that comparisons count, and their margins."""
    battles = st.counted_battles(t.battles, t.pair_outcomes)
    frames = t.frame_log.select("battle_id", "seq", "frame", "side", "actor_id", "hp", "max_hp", "state")
    return battles, st.battle_margins(hs.final_state(attr.exclude_summons(frames, battles)))


def hero_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hero's own contribution to winning margins, apart from the team mates and opponents it fought with."""
    return st.hero_strength(*counted_margins(Tables(spark, tables_dir)))


def matchup_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lineup wins each simulated matchup, and how surely across its random seeds."""
    return st.matchup_results(*counted_margins(Tables(spark, tables_dir)))


def hero_balance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each hero is fielded, dies and is disabled, and what it deals, takes and heals per second, by version."""
    t = Tables(spark, tables_dir)
    battles = st.counted_battles(t.battles, t.pair_outcomes)
    frames = attr.per_battle(hs.flag_disabled(t.frame_log), bucketed=t.bucketed_by_battle)
    stats = hs.frame_stats(attr.exclude_summons(frames, battles, replays_removed=True))
    return st.hero_balance(battles, stats, {log: attr.event_records(t.log(log), battles, log) for log, _, _ in st.BALANCE_TOTALS})


# --- the same results in plain SQL ----------------------------------------------------

COUNTED = """counted AS (
  SELECT b.* FROM battles b
  WHERE EXISTS (SELECT 1 FROM pair_outcomes o
                WHERE o.error_class IS NULL AND o.run_id = b.run_id AND o.list_version = b.list_version
                  AND o.left_id = b.left_id AND o.right_id = b.right_id
                  AND b.random_seed BETWEEN o.random_seed_start AND o.random_seed_end)
  QUALIFY row_number() OVER (PARTITION BY nm_version, proc_version, list_version, left_id, right_id, random_seed
                             ORDER BY battle_id DESC) = 1
)"""

FINAL_STATES = """final_states AS (
  SELECT battle_id, side, actor_id, arg_max_null(hp, (frame, seq)) AS last_hp, arg_max_null(state, (frame, seq)) AS last_state,
         arg_max_null(frame, (frame, seq)) AS last_frame, max(max_hp) AS max_max_hp
  FROM hero_frames GROUP BY battle_id, side, actor_id
)"""

MARGINS = """health AS (
  SELECT battle_id, side, sum(last_hp) / nullif(sum(max_max_hp), 0) AS health FROM final_states
  WHERE last_hp IS NOT NULL AND max_max_hp IS NOT NULL GROUP BY battle_id, side
),
margins AS (
  SELECT l.battle_id, l.health - r.health AS margin FROM health l JOIN health r USING (battle_id) WHERE l.side = 1 AND r.side = -1
)"""

MATCHUP_RESULTS_SQL = with_ctes(COUNTED, ROSTER, HERO_FRAMES, FINAL_STATES, MARGINS, """by_result AS (
  SELECT nm_version, left_id, right_id, result, count(*) AS n FROM counted WHERE result IS NOT NULL GROUP BY ALL
)""", body="""
SELECT c.nm_version, c.left_id, c.right_id, count(*) AS n_battles, count(*) FILTER (WHERE is_fight_time_over) AS n_timeouts,
       (SELECT r.result FROM by_result r WHERE r.nm_version = c.nm_version AND r.left_id = c.left_id AND r.right_id = c.right_id
        ORDER BY n DESC, result LIMIT 1) AS result,
       (SELECT max(n) / sum(n) FROM by_result r
        WHERE r.nm_version = c.nm_version AND r.left_id = c.left_id AND r.right_id = c.right_id) AS agreement,
       avg(margin) AS mean_margin, stddev_pop(margin) AS sd_margin
FROM counted c LEFT JOIN margins m USING (battle_id) GROUP BY c.nm_version, c.left_id, c.right_id""")

HERO_BALANCE_REPORT_SQL = with_ctes(
    COUNTED, ROSTER, HERO_FRAMES, HERO_FRAME_IDS, SPELLS, MERGED, FINAL_STATES,
    owned_log("damage_log", "dealt"), owned_log("take_damage_log", "taken"), owned_log("heal_log", "healed"), """heroes AS (
  SELECT DISTINCT c.nm_version, r.battle_id, r.side, r.actor_id FROM roster r JOIN counted c USING (battle_id)
),
measured AS (
  SELECT h.*, f.last_frame, f.last_state = 4 AS dead,
         coalesce((SELECT sum(m.end_frame - m.start_frame) FROM merged m
                   WHERE m.battle_id = h.battle_id AND m.side = h.side AND m.actor_id = h.actor_id), 0) AS disabled,
         (SELECT sum(damage) FROM dealt d WHERE damage > 0 AND is_hit
            AND d.battle_id = h.battle_id AND d.side = h.side AND d.actor_id = h.actor_id) AS damage,
         (SELECT sum(damage) FROM taken d
          WHERE d.battle_id = h.battle_id AND d.side = h.side AND d.actor_id = h.actor_id) AS take_damage,
         (SELECT sum(heal) FROM healed d
          WHERE d.battle_id = h.battle_id AND d.side = h.side AND d.actor_id = h.actor_id) AS heal
  FROM heroes h JOIN final_states f USING (battle_id, side, actor_id)
),
rates AS (
  SELECT nm_version, actor_id, count(*) FILTER (WHERE dead) / count(*) AS death_rate,
         coalesce(sum(damage), 0) / (nullif(sum(last_frame), 0) / 30) AS damage_persec,
         coalesce(sum(take_damage), 0) / (nullif(sum(last_frame), 0) / 30) AS take_damage_persec,
         coalesce(sum(heal), 0) / (nullif(sum(last_frame), 0) / 30) AS heal_persec,
         sum(disabled) / nullif(sum(last_frame), 0) AS disabled_share
  FROM measured GROUP BY nm_version, actor_id
)""", body="""
SELECT nm_version, actor_id, n_battles,
       n_battles / (SELECT count(*) FROM counted c WHERE c.nm_version = p.nm_version) AS pick_rate,
       death_rate, damage_persec, take_damage_persec, heal_persec, disabled_share
FROM (SELECT nm_version, actor_id, count(DISTINCT battle_id) AS n_battles FROM heroes GROUP BY ALL) p
LEFT JOIN rates USING (nm_version, actor_id)""")
