"""Shared pieces of the plain-SQL statements of the jobs.

Several jobs come with a statement of their result in standard SQL over the
stored tables (registered as views under their table names).  The tests run
these statements in DuckDB and compare them with the Spark jobs.  They are
written for clarity, not speed: correlated subqueries and cross products of
tiny tables are fine here.
"""

from __future__ import annotations


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


# One row per battle and occupied position (side 1 for positions 1-5, -1 for 6-10).
ROSTER = """roster AS (
  SELECT battle_id, pos, CASE WHEN pos <= 5 THEN 1 ELSE -1 END AS side,
         10000000 + TRY_CAST(slot AS BIGINT) AS actor_id
  FROM (SELECT b.battle_id, p.pos,
               CASE WHEN p.pos <= 5 THEN substr(b.left_id, 2 * p.pos - 1, 2)
                    ELSE substr(b.right_id, 2 * (p.pos - 5) - 1, 2) END AS slot
        FROM battles b CROSS JOIN range(1, 11) AS p(pos)) s
  WHERE regexp_full_match(slot, '[0-9]{2}')
)"""


def distinct_log(name: str, alias: str | None = None) -> str:
    """A log with replays (rows equal in battle_id, seq) removed."""
    return f"{alias or name + '_once'} AS (SELECT DISTINCT ON (battle_id, seq) * FROM {name})"


# Owner position of each log.
OWNER = {"damage_log": "source_pos", "take_damage_log": "target_pos", "heal_log": "source_pos",
         "energy_log": "target_pos", "cast_log": "source_pos"}


def owned_log(name: str, alias: str) -> str:
    """Log rows once each, with the owning hero's side and actor_id; unowned rows dropped."""
    return f"""{alias} AS (
  SELECT d.*, r.side, r.actor_id
  FROM (SELECT DISTINCT ON (battle_id, seq) * FROM {name}) d
  JOIN roster r ON r.battle_id = d.battle_id AND r.pos = d.{OWNER[name]}
)"""


HERO_FRAMES = """hero_frames AS (
  SELECT f.* FROM (SELECT DISTINCT ON (battle_id, seq) * FROM frame_log) f
  WHERE EXISTS (SELECT 1 FROM roster r WHERE r.battle_id = f.battle_id AND r.actor_id = f.actor_id)
)"""

# Effect ids present on each hero frame row.
HERO_FRAME_IDS = r"""hero_frame_ids AS (
  SELECT *, list_sort(list_distinct(list_transform(
           list_filter(string_split(coalesce(buff_effects, ''), ','),
                       lambda x: regexp_full_match(trim(x), '[+-]?[0-9]+ *: *[+-]?[0-9]+')),
           lambda x: CAST(trim(split_part(trim(x), ':', 1)) AS BIGINT)))) AS ids
  FROM hero_frames
)"""

# One row per spell of effect 4 or 6: [start_frame, end_frame).
SPELLS = """flagged AS (
  SELECT battle_id, side, actor_id, frame, seq, e.effect_id,
         list_contains(ids, e.effect_id) AS present,
         lag(list_contains(ids, e.effect_id)) OVER (
           PARTITION BY battle_id, side, actor_id, e.effect_id ORDER BY frame, seq) AS prev_present,
         max(frame) OVER (PARTITION BY battle_id, side, actor_id, e.effect_id) AS last_frame
  FROM hero_frame_ids CROSS JOIN (VALUES (4::BIGINT), (6::BIGINT)) AS e(effect_id)
),
spells AS (
  SELECT s.battle_id, s.side, s.actor_id, s.effect_id, s.frame AS start_frame,
         coalesce((SELECT min(a.frame) FROM flagged a
                   WHERE a.battle_id = s.battle_id AND a.side = s.side AND a.actor_id = s.actor_id
                     AND a.effect_id = s.effect_id AND NOT a.present
                     AND (a.frame > s.frame OR (a.frame = s.frame AND a.seq > s.seq))),
                  s.last_frame) AS end_frame
  FROM flagged s
  WHERE s.present AND NOT coalesce(s.prev_present, false)
)"""

MERGED = """nonempty AS (
  SELECT battle_id, side, actor_id, start_frame, max(end_frame) AS end_frame
  FROM spells WHERE start_frame < end_frame GROUP BY ALL
),
prev_ends AS (
  SELECT *, max(end_frame) OVER (PARTITION BY battle_id, side, actor_id ORDER BY start_frame
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM nonempty
),
grouped AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start_frame > prev_end THEN 1 ELSE 0 END) OVER (
           PARTITION BY battle_id, side, actor_id ORDER BY start_frame
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM prev_ends
),
merged AS (
  SELECT battle_id, side, actor_id, min(start_frame) AS start_frame, max(end_frame) AS end_frame
  FROM grouped GROUP BY battle_id, side, actor_id, grp
)"""
