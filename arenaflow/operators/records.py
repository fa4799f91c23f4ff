"""Topic records: every analysis output as keyless JSON text, one topic per record kind.

Each record starts with five common fields (the battle key text, the pass,
the simulation version, the list version and the run time), followed by the
fields of its kind.  Fields are either JSON integers (null becomes 0) or
text (null becomes '', booleans are ``true``/``false``, doubles are written
in plain decimal).  Every key is present in every record.  With ``typed_nulls``
a null becomes the text of its type's default instead: ``0``, ``0.0``, ``false`` or ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from arenaflow.functions.wire import json_int_field, plain_double_texts, text_value
from arenaflow.operators.hero_stats import HERO_TOTALS, SKILL_SLOTS
from arenaflow.operators.warehouse import TOPIC_PREFIX, battle_key

INT, TEXT = "int", "text"

# Fields of each record kind after the common ones: (wire key, column, JSON type).
_POSITIONS = [("source_card_pos", "source_pos", INT), ("target_card_pos", "target_pos", INT)]
EVENT_RECORDS = {
    "damage_log": ("Damage", [("frame", "frame", INT), ("damage_id", "damage_id", TEXT), *_POSITIONS,
                              ("damage", "damage", TEXT), ("is_hit", "is_hit", TEXT), ("is_crit", "is_crit", TEXT),
                              ("is_killed", "is_killed", TEXT), ("targetActorType", "target_actor_type", INT),
                              ("sourceActorType", "source_actor_type", INT)]),
    "take_damage_log": ("TakeDamage", [("frame", "frame", INT), *_POSITIONS, ("takeDamage", "take_damage", TEXT)]),
    "heal_log": ("Heal", [("frame", "frame", INT), ("skill_id", "skill_id", TEXT), *_POSITIONS,
                          ("heal", "heal", TEXT)]),
    "energy_log": ("EnergyRecovery", [("frame", "frame", INT), *_POSITIONS,
                                      ("energy_recovery", "energy_recovery", TEXT),
                                      ("energy_recovery_type", "energy_recovery_type", INT)]),
    "cast_log": ("CastSkill", [("frame", "frame", INT), ("skill_id", "skill_id", TEXT), *_POSITIONS]),
}

# Wire names of the four hero totals, by log.
WIRE_TOTAL_NAMES = {"damage_log": "damage", "take_damage_log": "takeDamage", "heal_log": "heal",
                    "energy_log": "energyRecovery"}

_HERO = [("frame", "frame", INT), ("side", "side", INT), ("fightActor_id", "actor_id", TEXT)]
RUNNING_RECORDS = {
    "damage_log": ("Damage_JP", [*_HERO, ("accum_damage", "accum_damage", TEXT)]),
    "take_damage_log": ("TakeDamage_JP", [*_HERO, ("accum_takeDamage", "accum_take_damage", TEXT)]),
    "heal_log": ("Heal_JP", [*_HERO, ("accum_heal", "accum_heal", TEXT)]),
    "energy_log": ("EnergyRecovery_JP", [*_HERO, ("accum_energyRecovery", "accum_energy_recovery", TEXT)]),
}

CHANGE_POINT_RECORD = ("FrameStatue_JP", [
    *_HERO, ("HP", "hp", TEXT), ("MP", "mp", TEXT), ("AD", "ad", TEXT), ("maxHP", "max_hp", TEXT),
    ("HP_regeneration", "hp_regeneration", TEXT), ("MP_regeneration", "mp_regeneration", TEXT),
    ("hast", "hast", TEXT), ("AD_reduction", "ad_reduction", TEXT), ("AP_reduction", "ap_reduction", TEXT),
    ("takeHeal_rate", "take_heal_rate", TEXT), ("shield", "shield", TEXT), ("crit", "crit", TEXT),
    ("aspd", "aspd", TEXT), ("buffs", "buffs", TEXT), ("buff_effects", "buff_effects", TEXT),
    ("changed", "changed_text", TEXT)])


def _hero_record_fields() -> list[tuple[str, str, str]]:
    fields = [("side", "side", INT), ("fightActor_id", "actor_id", TEXT), ("last_is_dead", "last_is_dead", TEXT),
              ("max_MaxHP", "max_max_hp", TEXT), ("last_HP", "last_hp", TEXT),
              ("last_HP_rate", "last_hp_rate", TEXT), ("last_frame", "last_frame", INT),
              ("valid_fight_time", "valid_fight_time", INT), ("invalid_fight_time", "invalid_fight_time", INT)]
    for log, _, total in HERO_TOTALS:
        wire, name = WIRE_TOTAL_NAMES[log], total[len("accum_"):]
        fields += [(f"accum_{wire}", total, TEXT), (f"{wire}_persec", f"{name}_persec", TEXT),
                   (f"valid_{wire}_persec", f"valid_{name}_persec", TEXT)]
    for n in SKILL_SLOTS:
        # The hit-count key keeps the spelling that the loaded tables use.
        fields += [(f"skill{n}_cast_count", f"skill{n}_cast_count", INT),
                   (f"skill{n}_accum_damage", f"skill{n}_accum_damage", TEXT),
                   (f"skill{n}_damage_cast_coount", f"skill{n}_damage_cast_count", INT),
                   (f"skill{n}_damage_persec", f"skill{n}_damage_persec", TEXT)]
    return fields


HERO_RECORD = ("BattleHero", _hero_record_fields())
COMMON_FIELDS = ["battle_gra_id", "proc_version", "nm_version", "list_version", "logtime"]


def battle_fields(battles: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``battle_id``, the columns of ``keep`` and the five common record fields of each battle."""
    return battles.select("battle_id", *keep, battle_key(battles).alias("battle_gra_id"),
                          *[F.coalesce(F.trim(c), F.lit("")).alias(c)
                            for c in ("proc_version", "nm_version", "list_version")],
                          F.coalesce(F.col("logtime").cast("string"), F.lit("")).alias("logtime"))


# Records with more double fields than this convert them in one array transform, which keeps
# the generated code of the encoding stage small.
_WIDE_RECORD_DOUBLES = 4


def _is_double(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))


def _null_text(dtype: T.DataType, typed_nulls: bool) -> Column:
    defaults = {T.DoubleType: "0.0", T.FloatType: "0.0", T.BooleanType: "false", T.IntegerType: "0", T.LongType: "0"}
    return F.lit(defaults.get(type(dtype), "") if typed_nulls else "")


def _field(df: DataFrame, column: str, kind: str, double_texts: dict[str, Column], typed_nulls: bool) -> Column:
    if kind == INT:
        return json_int_field(F.col(column).cast("int"))
    dtype = df.schema[column].dataType
    text = double_texts[column] if column in double_texts else text_value(F.col(column), dtype)
    return F.coalesce(text, _null_text(dtype, typed_nulls))


def _value(joined: DataFrame, fields: list[tuple[str, str, str]], double_texts: dict[str, Column],
           typed_nulls: bool) -> Column:
    """JSON text of a record over rows that carry its columns and the common fields."""
    return F.to_json(F.struct(*[F.col(c) for c in COMMON_FIELDS],
                              *[_field(joined, col, t, double_texts, typed_nulls).alias(key) for key, col, t in fields]))


def _topic(record: tuple[str, list]) -> Column:
    return F.lit(f"{TOPIC_PREFIX}_{record[0]}")


def encode_records(rows: DataFrame, battles: DataFrame, record: tuple[str, list], keep: tuple[str, ...] = (),
                   typed_nulls: bool = False) -> DataFrame:
    """``topic, key, value, battle_id`` for rows that carry ``battle_id`` and the record's columns.

    Battle columns named in ``keep`` come after these.

    The common fields come from a join with the battle table on
    ``battle_id``; a battle table small enough is broadcast, otherwise both
    sides meet in a sort-merge join on that key.
    """
    joined = rows.join(battle_fields(battles, keep), "battle_id", "inner")
    doubles = [col for _, col, t in record[1] if t == TEXT and _is_double(joined, col)]
    double_texts = {}
    if len(doubles) > _WIDE_RECORD_DOUBLES:
        joined = joined.withColumn("_double_texts", plain_double_texts([F.col(c) for c in doubles]))
        double_texts = {c: F.col("_double_texts")[i] for i, c in enumerate(doubles)}
    return joined.select(_topic(record).alias("topic"), F.lit(None).cast("string").alias("key"),
                         _value(joined, record[1], double_texts, typed_nulls).alias("value"), "battle_id", *keep)


def encode_both(rows: DataFrame, battles: DataFrame, always: tuple[str, list], sometimes: tuple[str, list],
                condition: Column, keep: tuple[str, ...] = (), typed_nulls: bool = False) -> DataFrame:
    """:func:`encode_records` for two narrow records of each row in one pass, the second where ``condition`` holds."""
    joined = (rows.join(battle_fields(battles, keep), "battle_id", "inner")
              .withColumn("_second", F.explode(F.array(F.lit(False), F.lit(True))))
              .where(~F.col("_second") | condition))
    choose = lambda one, other: F.when(F.col("_second"), other).otherwise(one)
    return joined.select(choose(_topic(always), _topic(sometimes)).alias("topic"), F.lit(None).cast("string").alias("key"),
                         choose(_value(joined, always[1], {}, typed_nulls),
                                _value(joined, sometimes[1], {}, typed_nulls)).alias("value"), "battle_id", *keep)


def change_point_rows(change_points: DataFrame) -> DataFrame:
    """Change points with ``changed`` as comma-joined text, so "unchanged" and "now empty" differ on the wire."""
    return change_points.withColumn("changed_text", F.array_join("changed", ","))



# --- the loaded hero-statistics table -------------------------------------------------

# Columns of the hero table: the record's fields with the pass moved to the partition columns.
HERO_TABLE_COLUMNS = ["battle_gra_id", "nm_version", "list_version", "logtime", *[k for k, _, _ in HERO_RECORD[1]]]
HERO_INT_COLUMNS = [k for k, _, t in HERO_RECORD[1] if t == INT]


def shred_hero_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Landed hero-statistics JSON lines as typed table rows plus ``proc_version, year, month, day``.

    One ``from_json`` reads every key as text; the integer fields are cast
    (null when missing or not an integer); a malformed line gives nulls.
    """
    from arenaflow.functions.wire import int_text
    from arenaflow.operators.warehouse import PARTITION_COLUMNS, date_parts, parse_json_text, run_date

    rec = parse_json_text(lines, [*HERO_TABLE_COLUMNS, "proc_version"], value)
    parsed = lines.select(rec.alias("_r"))
    cols = [int_text(F.col(f"_r.{c}")).alias(c) if c in HERO_INT_COLUMNS else F.col(f"_r.{c}").alias(c)
            for c in HERO_TABLE_COLUMNS]
    date = run_date(F.col("_r.logtime").try_cast("bigint"))
    out = parsed.select(*cols, F.col("_r.proc_version").alias("proc_version"), *date_parts(date))
    return out.select(*HERO_TABLE_COLUMNS, *PARTITION_COLUMNS)
