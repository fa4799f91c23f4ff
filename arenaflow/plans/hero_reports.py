"""Jobs over one battle's heroes: rosters, attributed events, final state, totals and skills.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.operators import attribution as attr
from arenaflow.operators import hero_stats as hs
from arenaflow.plans.sql_common import HERO_FRAMES, HERO_FRAME_IDS, MERGED, ROSTER, SPELLS, owned_log, with_ctes
from arenaflow.sources.tables import EVENT_LOGS, Tables


def hero_frames(t: Tables) -> DataFrame:
    """Frame rows of fielded heroes, replays removed, partitioned by battle (see :func:`attr.per_battle`)."""
    return attr.per_battle(fielded_frames(t), bucketed=t.bucketed_by_battle)


def fielded_frames(t: Tables) -> DataFrame:
    """Frame rows of fielded heroes as delivered, for results that copies of a row cannot change."""
    return attr.exclude_summons(t.frame_log, t.battles, replays_removed=True)


def statistics_frames(t: Tables) -> DataFrame:
    """:func:`fielded_frames` with a ``disabled`` flag in place of the effect maps."""
    return hs.flag_disabled(fielded_frames(t))


def events(t: Tables, kind: str, per_battle: bool = False) -> DataFrame:
    """Attributed event records of one log (see :func:`attr.event_records`)."""
    if per_battle:
        log = attr.per_battle(t.log(kind), bucketed=t.bucketed_by_battle)
        return attr.event_records(log, t.battles, kind, replays_removed=True)
    return attr.event_records(t.log(kind), t.battles, kind)


# --- rosters and attribution ---------------------------------------------------------

def decode_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each battle's heroes by position and side."""
    return attr.decode_roster(Tables(spark, tables_dir).battles)


DECODE_ROSTER_SQL = with_ctes(ROSTER, body="SELECT battle_id, CAST(pos AS INTEGER) AS pos, side, actor_id FROM roster")


def battle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per battle: outcome, durations, timeout flag and the ten fielded heroes."""
    return attr.battle_summary(Tables(spark, tables_dir).battles)


BATTLE_SUMMARY_SQL = with_ctes(ROSTER, body="""
SELECT b.battle_id, b.result, b.last_frame, b.last_time, b.execute_time, b.is_fight_time_over,
""" + ",\n".join(f"  (SELECT r.actor_id FROM roster r WHERE r.battle_id = b.battle_id AND r.pos = {p}) AS fight_actor{p}"
                 for p in range(1, 11)) + "\nFROM battles b")


def distinct_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct actors seen in each battle's frames, summons included, with their row counts."""
    return attr.distinct_actors(Tables(spark, tables_dir).frame_log)


DISTINCT_ACTORS_SQL = """
SELECT battle_id, side, actor_id, count(DISTINCT seq) AS n_rows
FROM frame_log GROUP BY battle_id, side, actor_id"""


def exclude_summons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame rows of fielded heroes only, whatever their side."""
    return hero_frames(Tables(spark, tables_dir))


EXCLUDE_SUMMONS_SQL = with_ctes(ROSTER, HERO_FRAMES, body="SELECT * FROM hero_frames")


def event_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combat events whose owning position names no hero, with the reason."""
    t = Tables(spark, tables_dir)
    return attr.event_rejects({k: t.log(k) for k in EVENT_LOGS}, t.battles)


EVENT_REJECTS_SQL = with_ctes(ROSTER, body="\nUNION ALL\n".join(f"""
SELECT '{k}' AS kind, e.battle_id, e.seq, e.{pos} AS owner_pos,
       CASE WHEN NOT EXISTS (SELECT 1 FROM battles b WHERE b.battle_id = e.battle_id) THEN 'no_battle'
            WHEN e.{pos} IS NULL OR e.{pos} NOT BETWEEN 1 AND 10 THEN 'out_of_range'
            WHEN NOT EXISTS (SELECT 1 FROM roster r WHERE r.battle_id = e.battle_id AND r.pos = e.{pos})
              THEN 'empty_slot' END AS reason
FROM (SELECT DISTINCT ON (battle_id, seq) * FROM {k}) e
WHERE NOT EXISTS (SELECT 1 FROM roster r WHERE r.battle_id = e.battle_id AND r.pos = e.{pos})"""
    for k, pos in attr.OWNER_POSITION.items()))


def damage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damage events with their owning hero (the source)."""
    return events(Tables(spark, tables_dir), "damage_log")


def take_damage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damage-taken events with their owning hero (the target)."""
    return events(Tables(spark, tables_dir), "take_damage_log")


def heal_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heal events with their owning hero (the source)."""
    return events(Tables(spark, tables_dir), "heal_log")


def energy_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy events with their owning hero (the target)."""
    return events(Tables(spark, tables_dir), "energy_log")


def cast_skill_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All skill casts, those of summons included, with the hero that owns them (the source) if there is one."""
    t = Tables(spark, tables_dir)
    return attr.event_records(t.cast_log, t.battles, "cast_log", keep_unowned=True)


def _events_sql(kind: str, cols: str) -> str:
    return with_ctes(ROSTER, owned_log(kind, "ev"), body=f"SELECT {cols} FROM ev")


DAMAGE_EVENTS_SQL = _events_sql(
    "damage_log", "battle_id, seq, frame, side, actor_id, source_pos, target_pos, damage_id, damage, "
                  "is_hit, is_crit, is_killed, source_actor_type, target_actor_type")
TAKE_DAMAGE_EVENTS_SQL = _events_sql(
    "take_damage_log", "battle_id, seq, frame, side, actor_id, source_pos, target_pos, damage AS take_damage")
HEAL_EVENTS_SQL = _events_sql(
    "heal_log", "battle_id, seq, frame, side, actor_id, source_pos, target_pos, skill_id, heal")
ENERGY_EVENTS_SQL = _events_sql(
    "energy_log", "battle_id, seq, frame, side, actor_id, source_pos, target_pos, energy_recovery, "
                  "energy_recovery_type")
CAST_SKILL_EVENTS_SQL = with_ctes(ROSTER, body="""
SELECT e.battle_id, e.seq, e.frame, r.side, r.actor_id, e.source_pos, e.target_pos, e.skill_id
FROM (SELECT DISTINCT ON (battle_id, seq) * FROM cast_log) e
LEFT JOIN roster r ON r.battle_id = e.battle_id AND r.pos = e.source_pos
WHERE e.battle_id IN (SELECT battle_id FROM battles)""")


def damage_to_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every damage event with the skill and slot of its damage id (null when unknown)."""
    t = Tables(spark, tables_dir)
    dmg = attr.drop_replays(t.damage_log.select("battle_id", "seq", "damage_id"))
    return hs.with_skill(dmg, t.skill_dim).select("battle_id", "seq", "damage_id", "skill_id", "skill_slot")


DAMAGE_TO_SKILL_SQL = """
SELECT d.battle_id, d.seq, d.damage_id, s.skill_id, CAST(s.skill_id % 100 AS INTEGER) AS skill_slot
FROM (SELECT DISTINCT ON (battle_id, seq) * FROM damage_log) d
LEFT JOIN skill_dim s ON s.damage_id = d.damage_id"""


# --- final state and totals ----------------------------------------------------------

def hero_final_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hero's last HP, frame and state, and the largest max HP seen."""
    t = Tables(spark, tables_dir)
    # A summon is told by its battle and actor, so the few rows of the result are tested instead of all frames.
    return attr.exclude_summons(hs.final_state(t.frame_log), t.battles, replays_removed=True)


HERO_FINAL_STATE_SQL = with_ctes(ROSTER, HERO_FRAMES, """ranked AS (
  SELECT *, row_number() OVER (PARTITION BY battle_id, side, actor_id ORDER BY frame DESC, seq DESC) AS rn,
         max(max_hp) OVER (PARTITION BY battle_id, side, actor_id) AS max_max_hp
  FROM hero_frames
)""", body="""
SELECT battle_id, side, actor_id, frame AS last_frame, hp AS last_hp, state AS last_state, max_max_hp,
       state = 4 AS last_is_dead
FROM ranked WHERE rn = 1""")


def hero_damage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damage dealt per hero: positive amounts that hit."""
    return hs.damage_total(events(Tables(spark, tables_dir), "damage_log"))


def hero_damage_taken(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damage taken per hero."""
    return hs.column_total(events(Tables(spark, tables_dir), "take_damage_log"), "take_damage", "accum_take_damage")


def hero_healing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Healing done per hero."""
    return hs.column_total(events(Tables(spark, tables_dir), "heal_log"), "heal", "accum_heal")


def hero_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed energy change per hero; spending lowers it."""
    return hs.column_total(events(Tables(spark, tables_dir), "energy_log"), "energy_recovery",
                           "accum_energy_recovery")


def _total_sql(kind: str, expr: str, alias: str) -> str:
    return with_ctes(ROSTER, owned_log(kind, "ev"),
                     body=f"SELECT battle_id, side, actor_id, sum(({expr})::DECIMAL(38,10))::DOUBLE AS {alias} FROM ev GROUP BY ALL")


HERO_DAMAGE_SQL = _total_sql("damage_log", "CASE WHEN damage > 0 AND is_hit THEN damage END", "accum_damage")
HERO_DAMAGE_TAKEN_SQL = _total_sql("take_damage_log", "damage", "accum_take_damage")
HERO_HEALING_SQL = _total_sql("heal_log", "heal", "accum_heal")
HERO_ENERGY_SQL = _total_sql("energy_log", "energy_recovery", "accum_energy_recovery")


# --- skills ---------------------------------------------------------------------------

def _skill_damage_stats(t: Tables) -> DataFrame:
    return hs.skill_damage_stats(events(t, "damage_log"), t.skill_dim)


def skill_damage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damage per hero and skill over damaging hits."""
    return _skill_damage_stats(Tables(spark, tables_dir)).select(
        *attr.HERO_KEY, "skill_id", "skill_slot", "skill_damage")


def skill_hit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damaging hits per hero and skill."""
    return _skill_damage_stats(Tables(spark, tables_dir)).select(
        *attr.HERO_KEY, "skill_id", "skill_slot", "hit_count")


def skill_cast_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Casts per hero and skill."""
    return hs.skill_casts(events(Tables(spark, tables_dir), "cast_log")).select(
        *attr.HERO_KEY, "skill_id", "skill_slot", "cast_count")


_HITS = """hits AS (
  SELECT ev.battle_id, ev.side, ev.actor_id, s.skill_id, ev.damage
  FROM ev JOIN skill_dim s ON s.damage_id = ev.damage_id
  WHERE ev.damage > 0 AND ev.is_hit
)"""
_SKILL_HITS = with_ctes(ROSTER, owned_log("damage_log", "ev"), _HITS, body="")

SKILL_DAMAGE_SQL = _SKILL_HITS + """SELECT battle_id, side, actor_id, skill_id, CAST(skill_id % 100 AS INTEGER) AS skill_slot,
       sum(damage::DECIMAL(38,10))::DOUBLE AS skill_damage FROM hits GROUP BY ALL"""
SKILL_HIT_COUNT_SQL = _SKILL_HITS + """SELECT battle_id, side, actor_id, skill_id, CAST(skill_id % 100 AS INTEGER) AS skill_slot,
       count(*) AS hit_count FROM hits GROUP BY ALL"""
_CASTS = owned_log("cast_log", "casts_raw") + """,
casts AS (
  SELECT battle_id, side, actor_id, CAST(trim(skill_id) AS BIGINT) AS skill_id
  FROM casts_raw WHERE regexp_full_match(trim(skill_id), '[+-]?[0-9]+')
)"""
SKILL_CAST_COUNT_SQL = with_ctes(ROSTER, _CASTS, body="""
SELECT battle_id, side, actor_id, skill_id, CAST(skill_id % 100 AS INTEGER) AS skill_slot, count(*) AS cast_count
FROM casts GROUP BY ALL""")


def skill_slot_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hero, skill slots 0-10 as columns of casts, damage, hits and damage per second."""
    t = Tables(spark, tables_dir)
    last = hs.final_state(fielded_frames(t)).select(*attr.HERO_KEY, "last_frame")
    return hs.skill_slot_pivot(events(t, "damage_log"), events(t, "cast_log"), t.skill_dim, last)


def _slot_sums() -> str:
    cols = []
    for n in hs.SKILL_SLOTS:
        cols += [
            f"sum(CASE WHEN slot = {n} THEN cast_count END)::BIGINT AS skill{n}_cast_count",
            f"sum(CASE WHEN slot = {n} THEN skill_damage END) AS skill{n}_accum_damage",
            f"sum(CASE WHEN slot = {n} THEN hit_count END)::BIGINT AS skill{n}_damage_cast_count"]
    return ",\n    ".join(cols)


# Per hero and skill, then per hero and slot 0-10 (needs ev, casts and hits).
_SLOT_PIVOT = """per_skill AS (
  SELECT battle_id, side, actor_id, skill_id, NULL::BIGINT AS cast_count, sum(damage::DECIMAL(38,10))::DOUBLE AS skill_damage,
         count(*) AS hit_count
  FROM hits GROUP BY battle_id, side, actor_id, skill_id
  UNION ALL
  SELECT battle_id, side, actor_id, skill_id, count(*), NULL, NULL FROM casts GROUP BY ALL
),
slot_pivot AS (
  SELECT battle_id, side, actor_id, """ + _slot_sums() + """
  FROM (SELECT *, skill_id % 100 AS slot FROM per_skill) GROUP BY battle_id, side, actor_id
)"""


def _slot_outer(p: str, f: str) -> list[str]:
    outer = []
    for n in hs.SKILL_SLOTS:
        outer += [f"{p}.skill{n}_cast_count", f"{p}.skill{n}_accum_damage", f"{p}.skill{n}_damage_cast_count",
                  f"CASE WHEN {p}.skill{n}_accum_damage <> 0 AND {f}.last_frame // 30 <> 0 "
                  f"THEN printf('%.2f', {p}.skill{n}_accum_damage / ({f}.last_frame // 30)) END AS skill{n}_damage_persec"]
    return outer


def _pivot_sql() -> str:
    return with_ctes(ROSTER, HERO_FRAMES, owned_log("damage_log", "ev"), _CASTS, _HITS, _SLOT_PIVOT, """last_frames AS (
  SELECT battle_id, side, actor_id, arg_max(frame, (frame, seq)) AS last_frame FROM hero_frames GROUP BY ALL
)""", body="SELECT p.battle_id, p.side, p.actor_id, " + ", ".join(_slot_outer("p", "f")) + """
FROM slot_pivot p LEFT JOIN last_frames f USING (battle_id, side, actor_id)""")


SKILL_SLOT_PIVOT_SQL = _pivot_sql()


# --- fight time -----------------------------------------------------------------------

def hero_fight_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames each hero spent disabled (effects 4 or 6, overlaps once) and its remaining valid frames."""
    return hs.fight_time(statistics_frames(Tables(spark, tables_dir)))


HERO_FIGHT_TIME_SQL = with_ctes(ROSTER, HERO_FRAMES, HERO_FRAME_IDS, SPELLS, MERGED, body="""
SELECT h.battle_id, h.side, h.actor_id, h.last_frame,
       CAST(coalesce(m.invalid, 0) AS BIGINT) AS invalid_fight_time,
       CAST(h.last_frame - coalesce(m.invalid, 0) AS BIGINT) AS valid_fight_time
FROM (SELECT battle_id, side, actor_id, max(frame) AS last_frame FROM hero_frames GROUP BY ALL) h
LEFT JOIN (SELECT battle_id, side, actor_id, sum(end_frame - start_frame) AS invalid FROM merged GROUP BY ALL) m
  USING (battle_id, side, actor_id)""")


# --- the whole statistics row ---------------------------------------------------------

def battle_hero_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One statistics row per occupied lineup slot: final state, fight time, totals, rates and skill slots.

    Frames and logs are each hash-partitioned on ``battle_id`` once; replay
    removal, attribution, the hero windows and the per-hero aggregates all
    reuse that partitioning.
    """
    t = Tables(spark, tables_dir)
    logs = {k: events(t, k, per_battle=True) for k in EVENT_LOGS}
    return hs.battle_hero_stats(attr.decode_roster(t.battles), statistics_frames(t), logs, t.skill_dim)


def _rate_sql(total: str, frames: str, alias: str) -> str:
    return (f"CASE WHEN {frames} // 30 <> 0 THEN printf('%.2f', trunc({total})::BIGINT / ({frames} // 30)) END"
            f" AS {alias}")


def _hero_stats_sql() -> str:
    totals, rates = [], []
    for log, amount, total in hs.HERO_TOTALS:
        cond = "kind = '%s'" % log + (" AND amount > 0 AND is_hit" if log == "damage_log" else "")
        totals.append(f"sum(CASE WHEN {cond} THEN amount::DECIMAL(38,10) END)::DOUBLE AS {total}")
        name = total[len("accum_"):]
        rates += [f"t.{total}", _rate_sql(f"t.{total}", "f.last_frame", f"{name}_persec"),
                  _rate_sql(f"t.{total}", "f.valid_fight_time", f"valid_{name}_persec")]
    amounts = "\n  UNION ALL\n".join(
        f"  SELECT battle_id, side, actor_id, '{log}' AS kind, "
        f"{'damage' if log in ('damage_log', 'take_damage_log') else amount} AS amount, "
        f"{'is_hit' if log == 'damage_log' else 'NULL::BOOLEAN'} AS is_hit FROM {log}_ev"
        for log, amount, _ in hs.HERO_TOTALS)
    owned = [owned_log(log, f"{log}_ev") for log, _, _ in hs.HERO_TOTALS]
    return with_ctes(ROSTER, HERO_FRAMES, HERO_FRAME_IDS, SPELLS, MERGED, *owned,
                     owned_log("damage_log", "ev"), _CASTS, _HITS, _SLOT_PIVOT, """ranked AS (
  SELECT *, row_number() OVER (PARTITION BY battle_id, side, actor_id ORDER BY frame DESC, seq DESC) AS rn,
         max(max_hp) OVER (PARTITION BY battle_id, side, actor_id) AS max_max_hp
  FROM hero_frames
),
fin AS (
  SELECT r.battle_id, r.side, r.actor_id, r.frame AS last_frame, r.hp AS last_hp, r.state = 4 AS last_is_dead,
         r.max_max_hp, CAST(coalesce(m.invalid, 0) AS BIGINT) AS invalid_fight_time,
         CAST(r.frame - coalesce(m.invalid, 0) AS BIGINT) AS valid_fight_time
  FROM ranked r
  LEFT JOIN (SELECT battle_id, side, actor_id, sum(end_frame - start_frame) AS invalid FROM merged GROUP BY ALL) m
    USING (battle_id, side, actor_id)
  WHERE r.rn = 1
),
tot AS (
  SELECT battle_id, side, actor_id, """ + ",\n         ".join(totals) + """
  FROM (
""" + amounts + """
  ) GROUP BY battle_id, side, actor_id
)""", body="""SELECT r.battle_id, r.side, r.actor_id, f.last_is_dead, f.max_max_hp, f.last_hp,
       CASE WHEN f.max_max_hp <> 0 THEN printf('%.2f', f.last_hp / f.max_max_hp) END AS last_hp_rate,
       f.last_frame, f.valid_fight_time, f.invalid_fight_time,
       """ + ",\n       ".join(rates) + ",\n       " + ",\n       ".join(_slot_outer("p", "f")) + """
FROM roster r
LEFT JOIN fin f ON f.battle_id = r.battle_id AND f.side = r.side AND f.actor_id = r.actor_id
LEFT JOIN tot t ON t.battle_id = r.battle_id AND t.side = r.side AND t.actor_id = r.actor_id
LEFT JOIN slot_pivot p ON p.battle_id = r.battle_id AND p.side = r.side AND p.actor_id = r.actor_id""")


BATTLE_HERO_STATS_SQL = _hero_stats_sql()
