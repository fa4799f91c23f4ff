"""Comparisons across battles: which battles count, by how much a side won, and each hero's share in that.

A battle counts if its attempt succeeded. Simulations repeated with the same versions, lineups and seed count once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.functions.formatting import FRAMES_PER_SECOND, exact_sum
from arenaflow.functions.roster import LEFT_SIDE, RIGHT_SIDE, SLOTS_PER_LINEUP, position_heroes
from arenaflow.operators.attribution import HERO_KEY, decode_roster
from arenaflow.operators.hero_stats import damage_qualifies, skill_id_from_text, with_skill
from arenaflow.operators.outcomes import successful_battles
from arenaflow.operators.warehouse import BATTLE_KEY

MATCHUP = ["nm_version", "left_id", "right_id"]


def counted_battles(battles: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Successful battles; of repeated simulations only the one with the greatest id."""
    others = [name for name in battles.columns if name not in (*BATTLE_KEY, "battle_id")]
    return (successful_battles(battles, outcomes).groupBy(*BATTLE_KEY)
            .agg(F.max(F.struct("battle_id", *others)).alias("_latest"))
            .select("_latest.*", *BATTLE_KEY).select(*battles.columns))


def battle_margins(states: DataFrame) -> DataFrame:
    """``battle_id, margin``: the left side's share of health left minus the right side's; null if either has none.

    ``states`` holds the heroes' final states.
    """
    def health(side: int) -> Column:
        of_side = lambda column: exact_sum(F.when(F.col("side") == side, F.col(column)))
        return F.try_divide(of_side("last_hp"), of_side("max_max_hp"))

    return (states.where(F.col("last_hp").isNotNull() & F.col("max_max_hp").isNotNull())
            .groupBy("battle_id").agg((health(LEFT_SIDE) - health(RIGHT_SIDE)).alias("margin")))


def _solve(version: pa.Table) -> pa.Table:
    """Strengths of one version from its summed products: at most one row for each pair of heroes."""
    heroes, places = np.unique(version["actor_id"].to_numpy(), return_inverse=True)
    others = np.searchsorted(heroes, version["other_id"].to_numpy())
    products = np.eye(len(heroes))
    np.add.at(products, (places, others), version["product"].to_numpy())
    own = places == others
    response, battles = np.zeros(len(heroes)), np.zeros(len(heroes), np.int64)
    response[places[own]] = version["response"].to_numpy()[own]
    battles[places[own]] = version["n_battles"].to_numpy()[own]
    return pa.table({"nm_version": pa.repeat(version["nm_version"][0], len(heroes)), "actor_id": heroes,
                     "n_battles": battles, "strength": np.linalg.solve(products, response)})


def hero_strength(battles: DataFrame, margins: DataFrame) -> DataFrame:
    """Ridge regression of the margins on the heroes fielded, for each simulation version.

    A hero counts +1 for each left slot and -1 for each right slot, so swapping the sides changes nothing. Each battle
    adds the products of its (at most ten) heroes, which Spark sums before the shuffle; what is left to solve is as
    large as the game's set of heroes, whatever the number of battles.
    """
    heroes = position_heroes(F.col("left_id"), F.col("right_id"))
    slots = lambda hero, start: F.size(F.filter(F.slice("_heroes", start, SLOTS_PER_LINEUP), lambda one: one == hero))
    fielded = F.transform(F.array_distinct(F.array_compact("_heroes")), lambda hero: F.struct(
        hero.alias("actor_id"), (slots(hero, 1) - slots(hero, SLOTS_PER_LINEUP + 1)).cast("double").alias("x")))
    rows = (battles.join(margins.where("margin is not null"), "battle_id")
            .select("nm_version", "margin", heroes.alias("_heroes")).select("nm_version", "margin", fielded.alias("_fielded"))
            .select("nm_version", "margin", "_fielded", F.inline("_fielded"))
            .select("nm_version", "margin", "actor_id", "x", F.explode("_fielded").alias("_other")))
    own = F.col("actor_id") == F.col("_other.actor_id")
    sums = rows.groupBy("nm_version", "actor_id", F.col("_other.actor_id").alias("other_id")).agg(
        F.sum(F.col("x") * F.col("_other.x")).alias("product"), F.count("*").alias("n_battles"),
        F.sum(F.when(own, F.col("x") * F.col("margin")).otherwise(0.0)).alias("response"))
    return sums.groupBy("nm_version").applyInArrow(_solve, "nm_version string, actor_id long, n_battles long, strength double")


def _strength_maps(strengths: DataFrame) -> DataFrame:
    """``nm_version, _strengths``: hero id to strength; lineups can name a hundred heroes at most."""
    entries = F.collect_list(F.struct("actor_id", "strength"))
    return strengths.groupBy("nm_version").agg(F.map_from_entries(entries).alias("_strengths"))


def _lineup_heroes(side: int) -> Column:
    start = 1 if side == LEFT_SIDE else SLOTS_PER_LINEUP + 1
    return F.array_compact(F.slice(position_heroes(F.col("left_id"), F.col("right_id")), start, SLOTS_PER_LINEUP))


def _expected_margin() -> Column:
    """The left lineup's summed strengths minus the right one's, whatever the order of their slots."""
    side = lambda heroes: F.aggregate(F.sort_array(heroes), F.lit(0.0), lambda total, hero: total + F.coalesce(
        F.try_element_at("_strengths", hero), F.lit(0.0)))
    return side(_lineup_heroes(LEFT_SIDE)) - side(_lineup_heroes(RIGHT_SIDE))


def forecast_margins(matchups: DataFrame, runs: DataFrame, strengths: DataFrame) -> DataFrame:
    """Add the expected ``margin`` to matchups of ``runs``, and ``n_unknown``: slots whose hero has no strength yet."""
    of_run = runs.select("run_id", "nm_version").join(_strength_maps(strengths), "nm_version", "left").drop("nm_version")
    fielded = F.concat(_lineup_heroes(LEFT_SIDE), _lineup_heroes(RIGHT_SIDE))
    unknown = F.filter(fielded, lambda hero: F.try_element_at("_strengths", hero).isNull())
    return (matchups.join(of_run, "run_id").withColumns({"margin": _expected_margin(), "n_unknown": F.size(unknown)})
            .drop("_strengths"))


def hero_interactions(battles: DataFrame, margins: DataFrame, strengths: DataFrame) -> DataFrame:
    """How much better a side does than its heroes' strengths explain, for every two heroes side by side or opposed.

    Heroes fielded on both sides of a battle are left out there. Each battle adds at most 45 pairs, which Spark sums
    before the shuffle; the other order of each pair follows from its mean.
    """
    left, right = _lineup_heroes(LEFT_SIDE), _lineup_heroes(RIGHT_SIDE)
    on_side = lambda heroes, side: F.transform(heroes, lambda hero: F.struct(hero.alias("hero"), F.lit(side).alias("side")))
    members = F.sort_array(F.concat(on_side(F.array_except(left, right), LEFT_SIDE), on_side(F.array_except(right, left), RIGHT_SIDE)))
    later = lambda one, i: F.transform(F.slice("_members", i + 2, 2 * SLOTS_PER_LINEUP), lambda other: F.struct(
        one.alias("one"), other.alias("other")))
    pairs = (battles.join(margins.where("margin is not null"), "battle_id").join(_strength_maps(strengths), "nm_version")
             .select("nm_version", (F.col("margin") - _expected_margin()).alias("_surplus"), members.alias("_members"))
             .select("nm_version", "_surplus", F.inline(F.flatten(F.transform("_members", later)))))
    relation = F.when(F.col("one.side") == F.col("other.side"), "ally").otherwise("enemy")
    means = pairs.groupBy("nm_version", F.col("one.hero").alias("_one"), F.col("other.hero").alias("_other"), relation.alias("relation")).agg(
        F.count("*").alias("n_battles"), F.avg(F.col("_surplus") * F.col("one.side")).alias("_effect"))
    seen_by = lambda hero, other, effect: F.struct(F.col(hero).alias("actor_id"), F.col(other).alias("other_id"), effect.alias("effect"))
    opposite = F.when(F.col("relation") == "ally", F.col("_effect")).otherwise(-F.col("_effect"))
    return (means.select("nm_version", "relation", "n_battles", F.inline(F.array(
                seen_by("_one", "_other", F.col("_effect")), seen_by("_other", "_one", opposite))))
            .select("nm_version", "actor_id", "other_id", "relation", "n_battles", "effect"))


def skill_balance(battles: DataFrame, damage: DataFrame, casts: DataFrame, skill_dim: DataFrame) -> DataFrame:
    """Per version, hero and skill: casts, hits, damage and kills, and the skill's share in the hero's damage.

    ``damage`` and ``casts`` are event records of ``battles``. Skills that were neither cast nor hit give no row.
    """
    qualifies = F.coalesce(damage_qualifies(), F.lit(False))
    events = with_skill(damage, skill_dim).select(
        "battle_id", "actor_id", F.col("skill_id").cast("long").alias("skill_id"), F.lit(0).alias("_cast"),
        qualifies.cast("int").alias("_hit"), F.when(qualifies, F.col("damage")).alias("_damage"),
        F.coalesce("is_killed", F.lit(False)).cast("int").alias("_kill"))
    used = casts.select("battle_id", "actor_id", skill_id_from_text(F.col("skill_id")).alias("skill_id"), F.lit(1).alias("_cast"),
                        F.lit(0).alias("_hit"), F.lit(None).cast("double").alias("_damage"), F.lit(0).alias("_kill"))
    per_skill = (events.unionByName(used.where("skill_id is not null")).join(battles.select("battle_id", "nm_version"), "battle_id")
                 .groupBy("nm_version", "actor_id", "skill_id")
                 .agg(F.sum("_cast").alias("casts"), F.sum("_hit").alias("hits"), exact_sum(F.col("_damage")).alias("_damage"),
                      F.sum("_kill").alias("kills")))
    all_damage = exact_sum(F.col("_damage"), Window.partitionBy("nm_version", "actor_id"))
    names = skill_dim.where("skill_id is not null").groupBy(F.col("skill_id").cast("long").alias("skill_id")).agg(
        F.min_by("skill_name", "damage_id").alias("skill_name"))
    return (per_skill.withColumns({"damage": F.coalesce("_damage", F.lit(0.0)), "_all": all_damage})
            .where("skill_id is not null AND (casts > 0 OR hits > 0)").join(names, "skill_id", "left")
            .select("nm_version", "actor_id", "skill_id", "skill_name", "casts", "hits", "damage", "kills",
                    F.try_divide("damage", "casts").alias("damage_per_cast"), F.try_divide("damage", "_all").alias("damage_share")))


def matchup_results(battles: DataFrame, margins: DataFrame) -> DataFrame:
    """Per version and lineup pair: the most frequent result (the smallest on a tie), its share, and the mean margin."""
    by_result = battles.groupBy(*MATCHUP, "result").agg(F.count("*").alias("_n"))
    known = F.col("result").isNotNull()
    results = by_result.groupBy(*MATCHUP).agg(
        F.max(F.when(known, F.struct("_n", (-F.col("result")).alias("_less")))).alias("_most"),
        F.sum(F.when(known, F.col("_n"))).alias("_known"))
    measures = battles.join(margins, "battle_id", "left").groupBy(*MATCHUP).agg(
        F.count("*").alias("n_battles"), F.count_if(F.coalesce("is_fight_time_over", F.lit(False))).alias("n_timeouts"),
        F.avg("margin").alias("mean_margin"), F.stddev_pop("margin").alias("sd_margin"))
    return measures.join(results, MATCHUP).select(
        *MATCHUP, "n_battles", "n_timeouts", (-F.col("_most._less")).cast("int").alias("result"),
        (F.col("_most._n") / F.col("_known")).alias("agreement"), "mean_margin", "sd_margin")


# Amounts of the balance report: log, amount column of its event record, name of the rate.
BALANCE_TOTALS = (("damage_log", "damage", "damage_persec"), ("take_damage_log", "take_damage", "take_damage_persec"),
                  ("heal_log", "heal", "heal_persec"))


def hero_balance(battles: DataFrame, frame_stats: DataFrame, events: dict[str, DataFrame]) -> DataFrame:
    """Per version and hero: how often it is fielded, dies and is disabled, and its totals per second.

    ``frame_stats`` and ``events`` are those of ``battles``. Rates are ratios of sums, so long battles weigh more.
    """
    amounts = None
    for log, amount, name in BALANCE_TOTALS:
        own = events[log].where(damage_qualifies()) if log == "damage_log" else events[log]
        own = own.select(*HERO_KEY, F.lit(name).alias("_kind"), F.col(amount).alias("_amount"))
        amounts = own if amounts is None else amounts.unionByName(own)
    totals = amounts.groupBy(*HERO_KEY).agg(
        *[exact_sum(F.when(F.col("_kind") == name, F.col("_amount"))).alias(name) for _, _, name in BALANCE_TOTALS])
    heroes = decode_roster(battles).select(*HERO_KEY).distinct().join(battles.select("battle_id", "nm_version"), "battle_id")
    seen = F.col("last_frame").isNotNull()
    frames = F.sum("last_frame")
    share = lambda part: F.try_divide(part, frames)
    per_hero = heroes.join(frame_stats, HERO_KEY, "left").join(totals, HERO_KEY, "left").groupBy("nm_version", "actor_id").agg(
        F.count_distinct("battle_id").alias("n_battles"),
        F.try_divide(F.count_if(F.coalesce("last_is_dead", F.lit(False))), F.count_if(seen)).alias("death_rate"),
        *[share(F.coalesce(exact_sum(F.when(seen, F.col(name))), F.lit(0.0)) * FRAMES_PER_SECOND).alias(name)
          for _, _, name in BALANCE_TOTALS],
        share(F.sum("invalid_fight_time")).alias("disabled_share"))
    n_battles = battles.groupBy("nm_version").agg(F.count("*").alias("_all"))
    return per_hero.join(n_battles, "nm_version").select(
        "nm_version", "actor_id", "n_battles", (F.col("n_battles") / F.col("_all")).alias("pick_rate"), "death_rate",
        *[name for _, _, name in BALANCE_TOTALS], "disabled_share")
