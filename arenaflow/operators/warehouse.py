"""Warehouse formats: topic records, landed JSON, partitioned tables and the legacy text layout.

Records leave the engine as JSON text (one topic per record kind) or as
U+0001-delimited lines.  Landed JSON is shredded into typed, partitioned
tables with one ``from_json`` per row.  Loads replace only the partitions
they write, so reloading a day is idempotent and other days stay untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.functions.roster import position_heroes, row_key
from arenaflow.functions.wire import (LEGACY_SEPARATOR, bool_text, int_text, json_int_field, json_text_field,
                                      plain_double_texts, text_value)
from arenaflow.session import unsorted_writes

# Zone of the calendar dates used as partition values.
PARTITION_ZONE = "Asia/Shanghai"
BATTLE_KEY = ["nm_version", "proc_version", "list_version", "left_id", "right_id", "random_seed"]
TOPIC_PREFIX = "sim"


def run_date(logtime: Column, zone: str = PARTITION_ZONE) -> Column:
    """Calendar date of epoch seconds in ``zone``, whatever the session time zone."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(logtime), zone))
    return F.date_from_unix_date(F.floor(local_seconds / 86400).cast("int"))


def date_parts(date: Column) -> list[Column]:
    """``year, month, day`` text, zero-padded to 4, 2 and 2 digits (null for a null date)."""
    return [F.when(date.isNotNull(), F.lpad(F.year(date).cast("string"), 4, "0")).alias("year"),
            F.when(date.isNotNull(), F.lpad(F.month(date).cast("string"), 2, "0")).alias("month"),
            F.when(date.isNotNull(), F.lpad(F.dayofmonth(date).cast("string"), 2, "0")).alias("day")]


def run_time_columns(battles: DataFrame, zone: str = PARTITION_ZONE) -> DataFrame:
    """Each battle's run time as an instant and as year, month and day partition values."""
    return battles.select("battle_id", F.timestamp_seconds("logtime").alias("logtime_ts"),
                          *date_parts(run_date(F.col("logtime"), zone)))


def battle_key(df: DataFrame) -> Column:
    return row_key(*[F.col(c) for c in BATTLE_KEY])


def battle_records(battles: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Battle summaries as topic records: ``topic, key, value, battle_gra_id, battle_id``, and the columns of ``keep``.

    The value is JSON with every field present; ``result`` and
    ``last_frame`` are integers and everything else text, with wire defaults
    for nulls and empty slots as ''.
    """
    s = battles.schema
    heroes = position_heroes(F.col("left_id"), F.col("right_id"))
    fields = [battle_key(battles).alias("battle_gra_id"),
              *[json_text_field(F.col(c), s[c].dataType).alias(c)
                for c in ("proc_version", "nm_version", "list_version", "logtime")],
              json_int_field(F.col("result")).alias("result"),
              json_int_field(F.col("last_frame")).alias("last_frame"),
              json_text_field(F.col("last_time"), T.DoubleType()).alias("last_time"),
              json_text_field(F.col("execute_time"), T.DoubleType()).alias("execute_time"),
              json_text_field(F.col("is_fight_time_over"), T.BooleanType()).alias("isFightTimeOver"),
              *[F.coalesce(heroes[i].cast("string"), F.lit("")).alias(f"fightActor{i + 1}") for i in range(10)]]
    return battles.select(
        F.lit(f"{TOPIC_PREFIX}_Battle").alias("topic"), F.lit(None).cast("string").alias("key"),
        F.to_json(F.struct(*fields)).alias("value"), battle_key(battles).alias("battle_gra_id"), "battle_id", *keep)


def write_topic_records(records: DataFrame, path: str | None = None,
                        kafka_options: dict[str, str] | None = None, keep: tuple[str, ...] = ()) -> None:
    """Publish ``topic, key, value`` rows: to Kafka when options are given, else as files by topic.

    Files also carry the columns of ``keep``.
    """
    if kafka_options:
        records.select("topic", "key", "value").write.format("kafka").options(**kafka_options).save()
    else:
        with unsorted_writes(records.sparkSession):
            (records.select("topic", "key", "value", *keep).write.mode("append").option("compression", "zstd")
             .partitionBy("topic").parquet(path))


# Top-level text fields of a landed battle record that the battle table keeps.
BATTLE_JSON_FIELDS = ["battle_gra_id", "proc_version", "nm_version", "list_version", "left_id", "right_id",
                      "logtime", "result", "last_frame", "last_time", "execute_time"]
BATTLE_TABLE_COLUMNS = ["battle_gra_id", "nm_version", "list_version", "left_id", "right_id", "result",
                        "last_frame", "last_time", "execute_time", "proc_version", "year", "month", "day"]
PARTITION_COLUMNS = ["proc_version", "year", "month", "day"]


def parse_json_text(lines: DataFrame, fields: list[str], value: str = "value") -> Column:
    """One pass of ``from_json`` reading the named top-level keys as text (numbers keep their text)."""
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return F.from_json(F.col(value), schema, {"mode": "PERMISSIVE"})


def shred_battle_records(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Landed battle JSON lines as typed rows of the battle table; a malformed line gives nulls.

    Columns named in ``keep`` are carried through after the table columns.
    """
    rec = parse_json_text(lines, BATTLE_JSON_FIELDS, value)
    date = run_date(F.col("_r.logtime").try_cast("bigint"))
    parts = date_parts(date)
    return lines.select(rec.alias("_r"), *keep).select(
        "_r.battle_gra_id", "_r.nm_version", "_r.list_version", "_r.left_id", "_r.right_id",
        int_text(F.col("_r.result")).alias("result"), int_text(F.col("_r.last_frame")).alias("last_frame"),
        "_r.last_time", "_r.execute_time", "_r.proc_version", *parts, *keep)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], keep_unplaced: bool = False) -> None:
    """Write ``df`` partitioned, replacing only the partitions present in it.

    Rows without partition values all go to one partition.  With ``keep_unplaced`` they are added to
    those of earlier loads instead of replacing them.
    """
    if keep_unplaced:
        placed = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in partition_cols])
        df.where(~placed).write.mode("append").partitionBy(*partition_cols).parquet(path)
        df = df.where(placed)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def replace_partition(rows: DataFrame, table: str, partition: dict[str, str]) -> None:
    """Replace exactly one named partition of a catalog table by ``rows``; without rows it ends empty.

    Dynamic overwriting replaces only partitions that the new rows fall into, so it cannot clear one.
    """
    text = lambda value: "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spec = ", ".join(f"`{name}` = {text(value)}" for name, value in partition.items())
    rows.select(*[c for c in rows.sparkSession.table(table).columns if c not in partition]).createOrReplaceTempView("_partition_rows")
    rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT * FROM _partition_rows")
    rows.sparkSession.catalog.dropTempView("_partition_rows")


def register_table(spark: SparkSession, table: str, path: str, schema: T.StructType,
                   partition_cols: list[str]) -> None:
    """Declare the partitioned table over ``path`` once and attach every partition found there.

    Both steps are idempotent, so a reload may run them again.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_cols)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
              f"PARTITIONED BY ({parts}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def select_partition(table: DataFrame, proc_version: str, year: str, month: str, day: str) -> DataFrame:
    """Rows of one pass and one day; equality on partition columns prunes the scan to that folder."""
    return table.where((F.col("proc_version") == proc_version) & (F.col("year") == year)
                       & (F.col("month") == month) & (F.col("day") == day))


# --- legacy delimited text ------------------------------------------------------------

# Battle fields that start every legacy event line.
LEGACY_BATTLE_FIELDS = [("nm_version", T.StringType()), ("list_version", T.StringType()),
                        ("proc_version", T.StringType()), ("left_id", T.StringType()),
                        ("right_id", T.StringType()), ("random_seed", T.IntegerType()),
                        ("result", T.IntegerType()), ("last_time", T.DoubleType())]

# Fields of each legacy layout after the battle fields: (name, type).  A name that is a column of
# the log is written from it; a type of None marks a field the log does not carry (written as '', read as text).
_I, _L, _D, _S, _B = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType(), T.BooleanType()
LEGACY_DAMAGE_FIELDS = [("frame", _I), ("source_pos", _I), ("target_pos", _I), ("time", _D), ("damage", _D),
                        ("damage_type", _I), ("damageSource", None), ("damageStatus", None),
                        ("buffReduce", None), ("damage_id", _L), ("is_crit", _B),
                        ("is_hit", _B), ("is_killed", _B), ("linkReduce", None),
                        ("shieldReduce", None), ("sourceId", None), ("targetId", None),
                        ("source_actor_type", _I), ("target_actor_type", _I)]
LEGACY_TAKE_DAMAGE_FIELDS = [("frame", _I), ("source_pos", _I), ("target_pos", _I), ("time", _D), ("damage", _D),
                             ("damage_type", _I), ("damage_status", _I), ("is_interrupt", _B),
                             ("sourceActorType", None), ("targetActorType", None)]
LEGACY_HEAL_FIELDS = [("frame", _I), ("source_pos", _I), ("target_pos", _I), ("time", _D), ("heal", _D),
                      ("skill_id", _S), ("heal_type", _I), ("sourceActorType", None), ("targetActorType", None)]
LEGACY_ENERGY_FIELDS = [("frame", _I), ("source_pos", _I), ("energy_recovery_type", _I), ("energy_recovery", _D),
                        ("skill_id", _S), ("target_pos", _I), ("targetId", None), ("time", _D),
                        ("sourceActorType", None), ("targetActorType", None)]
LEGACY_CAST_FIELDS = [("frame", _I), ("source_pos", _I), ("target_pos", _I), ("time", _D), ("skill_id", _S),
                      ("is_base_attack", _B), ("is_manual", _B), ("sourceActorType", None),
                      ("targetActorType", None)]

# The 61 frame-state fields of the legacy frame layout, in order, and the frame_log column of each
# field the stored frames carry; the other fields are written as ''.
LEGACY_FRAME_NAMES = (
    "frame AD ADMultiplier ADReduction AD_IMMUNE APMultiplier APReduction AP_IMMUNE AntiCrit AntiDamage "
    "Aspd Combat Crit CritDamage DamageAbsorbRate DamageMultiplier DamageReduction Def DefBreak Elements "
    "Flee HP HPRegeneration Hast HealRate Hit Insight LifeSteal MP MPReductionRate MPRegeneration MaxHP "
    "Mdef MdefBreak PerfectDodge S1Level S2Level SkillDamageEnhancement SkillDamageReduction SkinID Speed "
    "TakeHealRate TakeMPRate Toughness display_script_name isCopyActor wuxing BuffEffects Buffs CardName "
    "Direction FightActorId Pos1 Pos2 Side State ViperCount ActorType Id shield Pos").split()
LEGACY_FRAME_COLUMNS = {
    "frame": ("frame", _I), "AD": ("ad", _D), "ADReduction": ("ad_reduction", _D),
    "APReduction": ("ap_reduction", _D), "Aspd": ("aspd", _D), "Crit": ("crit", _D), "HP": ("hp", _D),
    "HPRegeneration": ("hp_regeneration", _D), "Hast": ("hast", _D), "MP": ("mp", _D),
    "MPRegeneration": ("mp_regeneration", _D), "MaxHP": ("max_hp", _D), "TakeHealRate": ("take_heal_rate", _D),
    "BuffEffects": ("buff_effects", _S), "Buffs": ("buffs", _S), "FightActorId": ("actor_id", _L),
    "Side": ("side", _I), "State": ("state", _I), "ActorType": ("actor_type", _I), "shield": ("shield", _I)}
LEGACY_FRAME_FIELDS = [LEGACY_FRAME_COLUMNS.get(n, (n, None)) for n in LEGACY_FRAME_NAMES]

# Layout of each log written with the battle fields in front.
LEGACY_LAYOUTS = {"damage_log": LEGACY_DAMAGE_FIELDS, "take_damage_log": LEGACY_TAKE_DAMAGE_FIELDS,
                  "heal_log": LEGACY_HEAL_FIELDS, "energy_log": LEGACY_ENERGY_FIELDS,
                  "cast_log": LEGACY_CAST_FIELDS, "frame_log": LEGACY_FRAME_FIELDS}

# Outcome logs: pair fields, then (for Success only) the battle lengths and the time used.
LEGACY_OUTCOME_FIELDS = [("nm_version", _S), ("list_version", _S), ("proc_version", _S), ("left_id", _S),
                         ("left_id_end", _S), ("right_id", _S), ("right_id_end", _S),
                         ("random_seed_start", _I), ("random_seed_end", _I)]
LEGACY_SUCCESS_FIELDS = LEGACY_OUTCOME_FIELDS + [("use_frame", _S), ("use_time", _D)]


# Layouts with more double fields than this convert them in one array transform.
_WIDE_LAYOUT_DOUBLES = 4


def _field_text(c: str, t: T.DataType | None, double_texts: dict[str, Column] | None = None) -> Column:
    if t is None:
        return F.lit("")
    text = double_texts[c] if double_texts and c in double_texts else text_value(F.col(c), t)
    if isinstance(t, T.DoubleType):
        text = F.regexp_replace(text, r"\.0$", "")  # 90, not 90.0: the shortest text of the number
    return F.coalesce(text, F.lit(""))


def delimited_lines(rows: DataFrame, battles: DataFrame, fields: list) -> DataFrame:
    """``battle_id, seq, nm_version, line``: rows of a log in its legacy layout, battle fields first."""
    b = battles.select("battle_id", *[F.col(c).alias(f"_b_{c}") for c, _ in LEGACY_BATTLE_FIELDS])
    joined = rows.join(b, "battle_id", "inner")
    layout = [(f"_b_{c}", t) for c, t in LEGACY_BATTLE_FIELDS] + list(fields)
    doubles = [c for c, t in layout if isinstance(t, T.DoubleType)]
    double_texts = None
    if len(doubles) > _WIDE_LAYOUT_DOUBLES:
        joined = joined.withColumn("_double_texts", plain_double_texts([F.col(c) for c in doubles]))
        double_texts = {c: F.col("_double_texts")[i] for i, c in enumerate(doubles)}
    parts = [_field_text(c, t, double_texts) for c, t in layout]
    return joined.select("battle_id", "seq", F.col("_b_nm_version").alias("nm_version"),
                         F.concat_ws(LEGACY_SEPARATOR, *parts).alias("line"))


def delimited_damage_lines(damage_events: DataFrame, battles: DataFrame) -> DataFrame:
    """``battle_id, seq, nm_version, line``: damage events in the 27-field legacy layout."""
    return delimited_lines(damage_events, battles, LEGACY_DAMAGE_FIELDS)


def outcome_lines(outcomes: DataFrame, success: bool) -> DataFrame:
    """``task_id, seq, nm_version, line``: pair outcomes in the error (9) or Success (11) layout.

    The legacy range fields hold one lineup each, so a range's start and end are the same lineup.
    """
    fields = LEGACY_SUCCESS_FIELDS if success else LEGACY_OUTCOME_FIELDS
    rows = outcomes.withColumn("left_id_end", F.col("left_id")).withColumn("right_id_end", F.col("right_id"))
    return rows.select("task_id", F.lit(0).alias("seq"), F.col("nm_version"),
                       F.concat_ws(LEGACY_SEPARATOR, *[_field_text(c, t) for c, t in fields]).alias("line"))


def in_file_order(lines: DataFrame) -> DataFrame:
    """Lines with each battle in one partition, in ``seq`` order; lines partitioned by battle are not shuffled again."""
    return lines.repartition("battle_id").sortWithinPartitions("nm_version", "battle_id", "seq")


def write_delimited(lines: DataFrame, path: str) -> None:
    """Text files partitioned by ``nm_version``, each battle's lines in ``seq`` order."""
    in_file_order(lines).select("nm_version", "line").write.mode("overwrite").partitionBy("nm_version").text(path)


def _typed(field: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return bool_text(field)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        t = F.trim(field)
        return F.when(t.rlike("^[+-]?[0-9]+$"), t.try_cast(dtype))
    if isinstance(dtype, T.DoubleType):
        return F.when(field != "", F.trim(field).try_cast("double"))
    return F.when(field != "", field)


def read_delimited(spark: SparkSession, path: str, fields: list) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined lines (wrong field count) of a delimited log partitioned by ``nm_version``.

    ``fields`` is the whole layout.  Each row carries ``_pos``, increasing in
    read order: file by file, and line by line within a file, as a text scan
    returns them.  Empty or unparsable fields are null; fields that the stored logs
    do not carry are returned as text.
    """
    raw = (spark.read.schema("value string, nm_version string").text(path)
           .select("value", "nm_version", F.col("_metadata.file_path").alias("file_path"),
                   F.monotonically_increasing_id().alias("_pos")))
    parts = F.split("value", LEGACY_SEPARATOR, -1)
    good = raw.where(F.size(parts) == len(fields))
    bad = raw.where(F.size(parts) != len(fields)).select("file_path", F.col("value").alias("line"),
                                                         F.lit("field_count").alias("reason"))
    typed = good.select(
        F.col("nm_version").alias("_partition"), "_pos",
        *[_typed(parts[i], t).alias(c) for i, (c, t) in enumerate(fields)])
    return typed, bad


def ingest_delimited(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed legacy damage rows and the quarantined lines (wrong field count)."""
    return read_delimited(spark, path, LEGACY_BATTLE_FIELDS + LEGACY_DAMAGE_FIELDS)
