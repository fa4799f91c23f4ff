"""Per-hero statistics of a battle.

A hero is ``(battle_id, side, actor_id)``.  Frames are ordered per hero by
``(frame, seq)``.  Totals are conditional sums computed in one aggregate per
input; partial aggregation happens before the shuffle on the hero key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.functions.effects import DISABLING_EFFECTS, effect_ids
from arenaflow.functions.formatting import exact_sum, rate, two_decimals
from arenaflow.operators.attribution import HERO_KEY

# Hero state value meaning dead.
DEAD_STATE = 4
# Skill slots that get their own columns in the hero statistics.
SKILL_SLOTS = tuple(range(11))


def hero_window(*apart: str) -> Window:
    return Window.partitionBy(*HERO_KEY, *apart).orderBy("frame", "seq")


def last_values(*columns: str) -> list[Column]:
    """Aggregates giving ``last_<column>`` from the hero's last row by ``(frame, seq)``, nulls kept.

    Both numbers are ordered as one, which Spark aggregates by hashing, without sorting the frames.
    """
    lowest = F.lit(-2**31)
    place = F.coalesce("frame", lowest).cast("bigint") * 2**32 + F.coalesce("seq", lowest)
    return [F.max_by(c, place).alias(f"last_{c}") for c in columns]


def final_state(hero_frames: DataFrame) -> DataFrame:
    """Last frame, HP and state from the hero's last row (nulls kept) and the largest max HP; replays may be present."""
    return (hero_frames.groupBy(*HERO_KEY)
            .agg(*last_values("frame", "hp", "state"), F.max("max_hp").alias("max_max_hp"))
            .select(*HERO_KEY, "last_frame", "last_hp", "last_state", "max_max_hp",
                    (F.col("last_state") == DEAD_STATE).alias("last_is_dead")))


def damage_qualifies(damage: str = "damage", is_hit: str = "is_hit") -> Column:
    """Damage that counts toward a hero's total: a positive amount that hit."""
    return (F.col(damage) > 0) & F.col(is_hit)


def damage_total(damage_events: DataFrame) -> DataFrame:
    return damage_events.groupBy(*HERO_KEY).agg(
        exact_sum(F.when(damage_qualifies(), F.col("damage"))).alias("accum_damage"))


def column_total(events: DataFrame, col: str, alias: str) -> DataFrame:
    """Unfiltered sum of one amount per hero (null amounts skipped)."""
    return events.groupBy(*HERO_KEY).agg(exact_sum(F.col(col)).alias(alias))


def disabled_now(buff_effects: str = "buff_effects") -> Column:
    """Whether a disabling effect is present on a frame row."""
    return F.arrays_overlap(effect_ids(F.col(buff_effects)),
                            F.array(*[F.lit(e).cast("bigint") for e in DISABLING_EFFECTS]))


def flag_disabled(frames: DataFrame) -> DataFrame:
    """Frames with ``disabled`` in place of their effect maps, so that no long text is shuffled for the statistics."""
    return frames.withColumn("disabled", disabled_now()).drop("buffs", "buff_effects")


def with_disabled_span(hero_frames: DataFrame) -> DataFrame:
    """Adds ``disabled_span``: frames until the hero's next row while disabled, else 0.

    The union of all spells of the disabling effects is exactly the union of
    the segments [frame, next frame) of rows where one of them is present, and
    those segments are disjoint, so its length is the sum of the spans.
    """
    nxt = F.lead("frame").over(hero_window())
    disabled = F.col("disabled") if "disabled" in hero_frames.columns else disabled_now()
    return hero_frames.withColumn(
        "disabled_span",
        F.when(disabled, F.coalesce(nxt, F.col("frame")) - F.col("frame")).otherwise(0))


def fight_time(hero_frames: DataFrame) -> DataFrame:
    """``last_frame``, ``invalid_fight_time`` (disabled frames) and ``valid_fight_time`` per hero."""
    return (with_disabled_span(hero_frames)
            .groupBy(*HERO_KEY)
            .agg(F.max("frame").alias("last_frame"),
                 F.sum("disabled_span").cast("bigint").alias("invalid_fight_time"))
            .withColumn("valid_fight_time", (F.col("last_frame") - F.col("invalid_fight_time")).cast("bigint")))


def skill_id_from_text(text: Column) -> Column:
    """A skill id written as text: the trimmed text as an integer, null if blank or not one."""
    t = F.trim(text)
    return F.when(t.rlike("^[+-]?[0-9]+$"), t.try_cast("bigint"))


def skill_slot(skill_id: Column) -> Column:
    """Slot of a skill: the last two digits of its id."""
    return (skill_id % 100).cast("int")


def with_skill(damage_events: DataFrame, skill_dim: DataFrame) -> DataFrame:
    """Adds ``skill_id`` and ``skill_slot`` through the damage id; unknown ids give nulls.

    The dimension is one row per damage id of the game's skill set (a fixed
    few hundred rows), so it is broadcast (after a size check) and the event
    side is not shuffled.
    """
    dim = skill_dim.select("damage_id", "skill_id")
    return (damage_events.join(dim, "damage_id", "left")
            .withColumn("skill_slot", skill_slot(F.col("skill_id"))))


def skill_damage_stats(damage_events: DataFrame, skill_dim: DataFrame) -> DataFrame:
    """Per hero and skill: damage and number of hits over qualifying damage, known skills only."""
    return (with_skill(damage_events, skill_dim)
            .where(F.col("skill_id").isNotNull() & damage_qualifies())
            .groupBy(*HERO_KEY, "skill_id")
            .agg(F.first("skill_slot").alias("skill_slot"),
                 exact_sum(F.col("damage")).alias("skill_damage"),
                 F.count(F.lit(1)).alias("hit_count")))


def skill_casts(cast_events: DataFrame) -> DataFrame:
    """Per hero and skill: number of casts; blank or non-integer skill ids are left out."""
    return (cast_events.withColumn("skill_id", skill_id_from_text(F.col("skill_id")))
            .where(F.col("skill_id").isNotNull())
            .groupBy(*HERO_KEY, "skill_id")
            .agg(F.count(F.lit(1)).alias("cast_count"))
            .withColumn("skill_slot", skill_slot(F.col("skill_id"))))


def slot_columns(slot: Column, is_cast: Column, is_damage: Column, amount: Column) -> list[Column]:
    """Aggregates of the skill slot columns over rows tagged as casts or qualifying damage.

    Summing ``when(cond, 1)`` rather than counting keeps "no such row" null,
    and skills that share a slot add up.
    """
    out = []
    for n in SKILL_SLOTS:
        in_slot = slot == n
        out += [F.sum(F.when(is_cast & in_slot, F.lit(1).cast("bigint"))).alias(f"skill{n}_cast_count"),
                exact_sum(F.when(is_damage & in_slot, amount)).alias(f"skill{n}_accum_damage"),
                F.sum(F.when(is_damage & in_slot, F.lit(1).cast("bigint"))).alias(f"skill{n}_damage_cast_count")]
    return out


def slot_rate_columns(last_frame: Column) -> list[Column]:
    """``skillN_damage_persec`` from ``skillN_accum_damage`` and the hero's last frame."""
    return [two_decimals(rate(F.col(f"skill{n}_accum_damage"), last_frame,
                              truncate_numerator=False, zero_is_null=True))
            .alias(f"skill{n}_damage_persec") for n in SKILL_SLOTS]


def pivot_column_order() -> list[str]:
    cols = []
    for n in SKILL_SLOTS:
        cols += [f"skill{n}_cast_count", f"skill{n}_accum_damage",
                 f"skill{n}_damage_cast_count", f"skill{n}_damage_persec"]
    return cols


def skill_rows(damage_events: DataFrame, cast_events: DataFrame, skill_dim: DataFrame) -> DataFrame:
    """Casts and qualifying damage hits of known skills, tagged, one row per event."""
    dmg = (with_skill(damage_events, skill_dim)
           .where(F.col("skill_id").isNotNull() & damage_qualifies())
           .select(*HERO_KEY, "skill_slot", F.lit(False).alias("is_cast"), F.col("damage").alias("amount")))
    casts = (cast_events.withColumn("skill_id", skill_id_from_text(F.col("skill_id")))
             .where(F.col("skill_id").isNotNull())
             .select(*HERO_KEY, skill_slot(F.col("skill_id")).alias("skill_slot"),
                     F.lit(True).alias("is_cast"), F.lit(None).cast("double").alias("amount")))
    return dmg.unionByName(casts)


def skill_slot_pivot(damage_events: DataFrame, cast_events: DataFrame, skill_dim: DataFrame,
                     last_frames: DataFrame) -> DataFrame:
    """Per hero with a skill row: slots 0-10 as casts, damage, hits and damage per second.

    One aggregate over the tagged cast and hit rows fills all 44 columns;
    slots above 10 count toward nothing here.  ``last_frames`` holds
    ``HERO_KEY + last_frame``.
    """
    rows = skill_rows(damage_events, cast_events, skill_dim)
    pivot = rows.groupBy(*HERO_KEY).agg(
        *slot_columns(F.col("skill_slot"), F.col("is_cast"), ~F.col("is_cast"), F.col("amount")))
    return (pivot.join(last_frames.select(*HERO_KEY, "last_frame"), HERO_KEY, "left")
            .select(*HERO_KEY, *slot_rate_columns(F.col("last_frame")),
                    *[c for c in pivot.columns if c not in HERO_KEY])
            .select(*HERO_KEY, *pivot_column_order()))


# --- the whole per-hero statistics row -------------------------------------------------

# Event logs summed into the hero totals: (log, amount column of its event record, total name).
HERO_TOTALS = (("damage_log", "damage", "accum_damage"),
               ("take_damage_log", "take_damage", "accum_take_damage"),
               ("heal_log", "heal", "accum_heal"),
               ("energy_log", "energy_recovery", "accum_energy_recovery"))


def frame_stats(hero_frames: DataFrame) -> DataFrame:
    """Final state and fight time per hero from one pass over its ordered frames.

    ``last_frame, last_hp, last_is_dead, max_max_hp, invalid_fight_time,
    valid_fight_time``.  The window and the aggregate share the hero key, so
    frames are shuffled once.  Replays may be present: no frames pass between
    a row and its copy.
    """
    return (with_disabled_span(hero_frames)
            .groupBy(*HERO_KEY)
            .agg(*last_values("frame", "hp", "state"), F.max("max_hp").alias("max_max_hp"),
                 F.sum("disabled_span").cast("bigint").alias("invalid_fight_time"))
            .select(*HERO_KEY, "last_frame", "last_hp",
                    (F.col("last_state") == DEAD_STATE).alias("last_is_dead"),
                    "max_max_hp", "invalid_fight_time",
                    (F.col("last_frame") - F.col("invalid_fight_time")).cast("bigint").alias("valid_fight_time")))


def tagged_events(events: dict[str, DataFrame], skill_dim: DataFrame) -> DataFrame:
    """The five attributed logs as one narrow table: ``HERO_KEY, kind, amount, counts, skill_slot``.

    ``counts`` marks rows that enter the hero's damage total (positive hits);
    ``skill_slot`` is set for damage of a known skill and for casts.  A log
    missing from ``events`` has no events, so its totals stay null.
    """
    parts = []
    for kind, amount, _ in HERO_TOTALS:
        if kind not in events:
            continue
        ev = events[kind]
        if kind == "damage_log":
            ev = with_skill(ev, skill_dim)
            counts = damage_qualifies()
            slot = F.when(F.col("skill_id").isNotNull(), F.col("skill_slot"))
        else:
            counts = F.lit(True)
            slot = F.lit(None).cast("int")
        parts.append(ev.select(*HERO_KEY, F.lit(kind).alias("kind"), F.col(amount).cast("double").alias("amount"),
                               counts.alias("counts"), slot.alias("skill_slot")))
    if "cast_log" in events:
        casts = events["cast_log"].select(*HERO_KEY, skill_id_from_text(F.col("skill_id")).alias("_skill"))
        parts.append(casts.where(F.col("_skill").isNotNull()).select(
            *HERO_KEY, F.lit("cast_log").alias("kind"), F.lit(None).cast("double").alias("amount"),
            F.lit(True).alias("counts"), skill_slot(F.col("_skill")).alias("skill_slot")))
    if not parts:
        raise ValueError("battle_hero_stats needs at least one event log")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def event_stats(tagged: DataFrame) -> DataFrame:
    """Per hero: the four totals and the 33 skill slot counters, in one aggregate.

    Partial aggregation runs before the shuffle on the hero key, so only a
    few rows per hero and map task cross the network.
    """
    kind = F.col("kind")
    totals = [exact_sum(F.when((kind == log) & F.col("counts"), F.col("amount"))).alias(name)
              for log, _, name in HERO_TOTALS]
    slots = slot_columns(F.col("skill_slot"), kind == "cast_log",
                         (kind == "damage_log") & F.col("counts") & F.col("skill_slot").isNotNull(),
                         F.col("amount"))
    return tagged.groupBy(*HERO_KEY).agg(*totals, *slots)


def total_rate_columns(name: str, total: str) -> list[Column]:
    """``<name>_persec`` over the hero's whole seconds and ``valid_<name>_persec`` over its valid seconds."""
    return [two_decimals(rate(F.col(total), F.col("last_frame"))).alias(f"{name}_persec"),
            two_decimals(rate(F.col(total), F.col("valid_fight_time"))).alias(f"valid_{name}_persec")]


def hero_stats_columns() -> list[str]:
    cols = ["battle_id", "side", "actor_id", "last_is_dead", "max_max_hp", "last_hp", "last_hp_rate",
            "last_frame", "valid_fight_time", "invalid_fight_time"]
    for _, _, total in HERO_TOTALS:
        name = total[len("accum_"):]
        cols += [total, f"{name}_persec", f"valid_{name}_persec"]
    return cols + pivot_column_order()


def battle_hero_stats(roster: DataFrame, hero_frames: DataFrame, events: dict[str, DataFrame],
                      skill_dim: DataFrame) -> DataFrame:
    """One statistics row per occupied lineup slot (a hero fielded twice gets two equal rows).

    Final state, disabled and valid fight time, the four totals with their
    rates over whole and valid seconds, and skill slots 0-10.  A hero with no
    frames keeps its totals, and its rates are null.
    """
    fs = frame_stats(hero_frames)
    es = event_stats(tagged_events(events, skill_dim))
    stats = fs.join(es, HERO_KEY, "full")
    rates = [two_decimals(F.try_divide(F.col("last_hp"), F.col("max_max_hp"))).alias("last_hp_rate")]
    for _, _, total in HERO_TOTALS:
        rates += total_rate_columns(total[len("accum_"):], total)
    rates += slot_rate_columns(F.col("last_frame"))
    return (roster.select(*HERO_KEY)
            .join(stats, HERO_KEY, "left")
            .select("*", *rates)
            .select(*hero_stats_columns()))
