"""Jobs over hero time series: change points, effects, disabled intervals, running totals.

Frames and events are hash-partitioned on ``battle_id`` once; replay
removal, the roster join and the hero windows all reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenaflow.operators import intervals as iv
from arenaflow.operators import timeline as tl
from arenaflow.plans.hero_reports import events, fielded_frames, hero_frames
from arenaflow.plans.sql_common import HERO_FRAMES, HERO_FRAME_IDS, MERGED, ROSTER, SPELLS, owned_log, with_ctes
from arenaflow.session import new_output_dir
from arenaflow.sources.tables import Tables


def frame_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse change points of each hero's frame state."""
    return tl.frame_change_points(fielded_frames(Tables(spark, tables_dir)))


_SCALARS = [c for c in tl.TRACKED_FIELDS if c != "buff_effects"]
_CP_PREV = ",\n         ".join(
    f"lag({c}) OVER w AS prev_{c}" for c in _SCALARS)
_CP_CHANGED = ",\n    ".join(
    f"CASE WHEN {c} IS DISTINCT FROM prev_{c} THEN '{c}' END" for c in _SCALARS)
FRAME_CHANGE_POINTS_SQL = with_ctes(ROSTER, HERO_FRAMES, HERO_FRAME_IDS, f"""lagged AS (
  SELECT *, row_number() OVER w = 1 AS is_first,
         {_CP_PREV},
         lag(ids) OVER w AS prev_ids
  FROM hero_frame_ids
  WINDOW w AS (PARTITION BY battle_id, side, actor_id ORDER BY frame, seq)
)""", f"""marked AS (
  SELECT *, list_filter([
    {_CP_CHANGED},
    CASE WHEN ids IS DISTINCT FROM prev_ids THEN 'buff_effects' END], lambda x: x IS NOT NULL) AS changes
  FROM lagged
)""", body="""
SELECT battle_id, seq, side, actor_id, frame,
       CASE WHEN is_first THEN [""" + ", ".join(f"'{c}'" for c in tl.TRACKED_FIELDS) + """] ELSE changes END AS changed,
""" + ",\n".join(f"       CASE WHEN is_first OR list_contains(changes, '{c}') THEN {c} END AS {c}" for c in _SCALARS) + """,
       CASE WHEN is_first THEN buff_effects
            WHEN list_contains(changes, 'buff_effects') THEN array_to_string(list_concat(
              list_transform(list_sort(list_filter(ids, lambda x: NOT list_contains(coalesce(prev_ids, []), x))),
                             lambda x: x::VARCHAR || ':1'),
              list_transform(list_sort(list_filter(coalesce(prev_ids, []), lambda x: NOT list_contains(ids, x))),
                             lambda x: x::VARCHAR || ':0')), ',') END AS buff_effects
FROM marked WHERE is_first OR len(changes) > 0""")


def restore_frame_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full state of each hero at every change point, rebuilt from the stored change points alone."""
    path = new_output_dir(spark, "change_points")
    frame_change_points(spark, tables_dir).write.parquet(path)
    return tl.restore_frame_states(spark.read.parquet(path))


RESTORE_FRAME_STATES_SQL = with_ctes(ROSTER, HERO_FRAMES, HERO_FRAME_IDS, f"points AS ({FRAME_CHANGE_POINTS_SQL})", body=f"""
SELECT battle_id, seq, f.side, f.actor_id, f.frame, {", ".join(f"f.{c}" for c in _SCALARS)}, f.ids AS effect_ids
FROM points JOIN hero_frame_ids f USING (battle_id, seq)""")


def effect_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appearances (1) and disappearances (0) of status effects between a hero's consecutive frames."""
    return tl.effect_transitions(hero_frames(Tables(spark, tables_dir)))


EFFECT_TRANSITIONS_SQL = with_ctes(ROSTER, HERO_FRAMES, HERO_FRAME_IDS, """lagged AS (
  SELECT *, coalesce(lag(ids) OVER (PARTITION BY battle_id, side, actor_id ORDER BY frame, seq), []) AS prev_ids
  FROM hero_frame_ids
)""", body="""
SELECT battle_id, seq, side, actor_id, frame, effect_id, 1 AS change
FROM (SELECT *, unnest(ids) AS effect_id FROM lagged) WHERE NOT list_contains(prev_ids, effect_id)
UNION ALL
SELECT battle_id, seq, side, actor_id, frame, effect_id, 0 AS change
FROM (SELECT *, unnest(prev_ids) AS effect_id FROM lagged) WHERE NOT list_contains(ids, effect_id)""")


def disabled_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One half-open frame interval per spell of effect 4 or 6 on each hero."""
    return iv.disabled_intervals(hero_frames(Tables(spark, tables_dir))).select(
        "battle_id", "side", "actor_id", "effect_id", "start_frame", "end_frame")


DISABLED_INTERVALS_SQL = with_ctes(ROSTER, HERO_FRAMES, HERO_FRAME_IDS, SPELLS, body="""
SELECT battle_id, side, actor_id, effect_id, start_frame, end_frame FROM spells""")


def merged_disabled_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hero's disabling intervals merged where they overlap, nest or touch."""
    return iv.merged_disabled_intervals(hero_frames(Tables(spark, tables_dir)))


MERGED_DISABLED_INTERVALS_SQL = with_ctes(ROSTER, HERO_FRAMES, HERO_FRAME_IDS, SPELLS, MERGED, body="""
SELECT battle_id, side, actor_id, start_frame, end_frame FROM merged""")


def _running(spark: SparkSession, tables_dir: str, kind: str, amount: str, alias: str) -> DataFrame:
    return tl.running_total(events(Tables(spark, tables_dir), kind, per_battle=True), amount, alias)


def running_damage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running damage dealt per hero, one row per non-zero event (misses and negatives count)."""
    return _running(spark, tables_dir, "damage_log", "damage", "accum_damage")


def running_damage_taken(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running damage taken per hero, one row per non-zero event."""
    return _running(spark, tables_dir, "take_damage_log", "take_damage", "accum_take_damage")


def running_healing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running healing per hero, one row per non-zero event."""
    return _running(spark, tables_dir, "heal_log", "heal", "accum_heal")


def running_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running energy per hero, one row per non-zero event; spending lowers it."""
    return _running(spark, tables_dir, "energy_log", "energy_recovery", "accum_energy_recovery")


def _running_sql(kind: str, amount: str, alias: str) -> str:
    return with_ctes(ROSTER, owned_log(kind, "ev"), body=f"""
SELECT battle_id, seq, side, actor_id, frame,
       sum({amount}::DECIMAL(38,10)) OVER (PARTITION BY battle_id, side, actor_id ORDER BY frame, seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS {alias}
FROM ev WHERE {amount} IS NOT NULL AND {amount} <> 0""")


RUNNING_DAMAGE_SQL = _running_sql("damage_log", "damage", "accum_damage")
RUNNING_DAMAGE_TAKEN_SQL = _running_sql("take_damage_log", "damage", "accum_take_damage")
RUNNING_HEALING_SQL = _running_sql("heal_log", "heal", "accum_heal")
RUNNING_ENERGY_SQL = _running_sql("energy_log", "energy_recovery", "accum_energy_recovery")


def decode_effect_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frame row's effect map unpacked to one row per effect with its stack count."""
    return tl.decode_effect_maps(Tables(spark, tables_dir).frame_log)


_ENTRIES = r"""entries AS (
  SELECT battle_id, seq, CAST(trim(split_part(e, ':', 1)) AS BIGINT) AS effect_id,
         CAST(trim(split_part(e, ':', 2)) AS INTEGER) AS count, i
  FROM (SELECT battle_id, seq, trim(unnest(string_split(coalesce(buff_effects, ''), ','))) AS e,
               generate_subscripts(string_split(coalesce(buff_effects, ''), ','), 1) AS i
        FROM (SELECT DISTINCT ON (battle_id, seq) * FROM frame_log))
  WHERE regexp_full_match(e, '[+-]?[0-9]+ *: *[+-]?[0-9]+')
),
first_entries AS (
  SELECT battle_id, seq, effect_id, arg_min(count, i) AS count FROM entries GROUP BY ALL
)"""

DECODE_EFFECT_MAPS_SQL = with_ctes(_ENTRIES, body="SELECT battle_id, seq, effect_id, count FROM first_entries")


def canonical_effect_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frame row's effect map as canonical text sorted by effect id."""
    return tl.canonical_effect_maps(Tables(spark, tables_dir).frame_log)


CANONICAL_EFFECT_MAPS_SQL = with_ctes(_ENTRIES, body="""
SELECT f.battle_id, f.seq,
       coalesce((SELECT string_agg(e.effect_id::VARCHAR || ':' || e.count::VARCHAR, ',' ORDER BY e.effect_id)
                 FROM first_entries e WHERE e.battle_id = f.battle_id AND e.seq = f.seq), '') AS effects
FROM (SELECT DISTINCT battle_id, seq FROM frame_log) f""")
