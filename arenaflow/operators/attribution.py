"""Who owns an event or a frame row.

Events and frames carry positions, not hero ids.  The battle header's two
lineups say which hero stands at each position.  These operators join each
log to the battle rosters on ``battle_id`` (an equi-join that Spark runs as a
broadcast join while the battle table is small and as a sort-merge join,
with adaptive skew splitting, once it is not) and resolve the owner.

Rows of a log that agree in ``(battle_id, seq)`` are replays of one event;
they are removed before anything is counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.functions.roster import hero_at, position_heroes, side_of

HERO_KEY = ["battle_id", "side", "actor_id"]
EVENT_KEY = ["battle_id", "seq"]

# Which position owns an event: the source for damage, heal and casts, the
# target for damage taken and energy changes.
OWNER_POSITION = {
    "damage_log": "source_pos",
    "take_damage_log": "target_pos",
    "heal_log": "source_pos",
    "energy_log": "target_pos",
    "cast_log": "source_pos",
}


def battle_rosters(battles: DataFrame) -> DataFrame:
    """``battle_id, heroes``: the 10 hero ids by position of every battle."""
    return battles.select("battle_id", position_heroes(F.col("left_id"), F.col("right_id")).alias("heroes"))


def drop_replays(log: DataFrame, key: list[str] = EVENT_KEY) -> DataFrame:
    """One row per ``(battle_id, seq)``; replays are identical copies, so any one is kept."""
    return log.dropDuplicates(key)


def per_battle(rows: DataFrame, key: list[str] = EVENT_KEY, bucketed: bool = False) -> DataFrame:
    """Rows once each, hash-partitioned on ``battle_id``.

    Rows cross the network once.  Replays are removed inside the battle
    partitions, and every hero window, aggregate and join on the battle or
    hero key downstream reuses that partitioning.  Rows read from a table
    bucketed by ``battle_id`` are partitioned already.
    """
    return drop_replays(rows if bucketed else rows.repartition("battle_id"), key)


def attribute_events(log: DataFrame, battles: DataFrame, kind: str, replays_removed: bool = False,
                     keep_unowned: bool = False) -> DataFrame:
    """Events of ``kind`` with their owner's ``side`` and ``actor_id``.

    Events whose owner position names no hero (off the board, an empty slot,
    or a battle missing from the header table) are dropped here and reported
    by :func:`event_rejects`.  With ``keep_unowned`` those of known battles
    are kept, with null ``side`` and ``actor_id``.
    """
    return with_owner(log if replays_removed else drop_replays(log), battles, F.col(OWNER_POSITION[kind]), keep_unowned)


def with_owner(events: DataFrame, battles: DataFrame, owner: Column, keep_unowned: bool = False) -> DataFrame:
    """Events with ``side`` and ``actor_id`` of the hero at position ``owner``, as :func:`attribute_events` gives them."""
    owned = (events.join(battle_rosters(battles), "battle_id", "inner")
             .withColumn("actor_id", hero_at(F.col("heroes"), owner)))
    if not keep_unowned:
        owned = owned.where(F.col("actor_id").isNotNull())
    return owned.withColumn("side", F.when(F.col("actor_id").isNotNull(), side_of(owner))).drop("heroes")


def event_rejects(logs: dict[str, DataFrame], battles: DataFrame) -> DataFrame:
    """Events that no hero owns, with the reason: ``no_battle``, ``out_of_range`` or ``empty_slot``."""
    rosters = battle_rosters(battles).withColumn("known", F.lit(True))
    parts = []
    for kind, log in logs.items():
        owner = F.col(OWNER_POSITION[kind])
        ev = drop_replays(log.select("battle_id", "seq", owner.alias("owner_pos")))
        parts.append(
            ev.join(rosters, "battle_id", "left")
            .select(F.lit(kind).alias("kind"), "battle_id", "seq", "owner_pos",
                    F.when(F.col("known").isNull(), "no_battle")
                    .when(F.col("owner_pos").isNull() | ~F.col("owner_pos").between(1, 10), "out_of_range")
                    .when(hero_at(F.col("heroes"), F.col("owner_pos")).isNull(), "empty_slot")
                    .alias("reason"))
            .where(F.col("reason").isNotNull()))
    return reduce(DataFrame.unionByName, parts)


def exclude_summons(frames: DataFrame, battles: DataFrame, replays_removed: bool = False) -> DataFrame:
    """Frame rows of fielded heroes only: the actor must appear in either lineup (side ignored).

    Summons go first, so that they are neither shuffled nor compared.  ``replays_removed`` keeps the
    other rows as they are: use it too where copies of a row cannot change the result.
    """
    fielded = (frames.join(battle_rosters(battles), "battle_id", "inner")
               .where(F.array_contains(F.col("heroes"), F.col("actor_id")))
               .drop("heroes"))
    return fielded if replays_removed else per_battle(fielded)


def decode_roster(battles: DataFrame) -> DataFrame:
    """One row per battle and occupied position: ``battle_id, pos, side, actor_id``."""
    return (battle_rosters(battles)
            .select("battle_id", F.posexplode("heroes").alias("i", "actor_id"))
            .where(F.col("actor_id").isNotNull())
            .select("battle_id", (F.col("i") + 1).cast("int").alias("pos"),
                    side_of(F.col("i") + 1).alias("side"), "actor_id"))


# Projections of the attributed event records, by log.
EVENT_RECORD_COLUMNS = {
    "damage_log": ["battle_id", "seq", "frame", "side", "actor_id", "source_pos", "target_pos",
                   "damage_id", "damage", "is_hit", "is_crit", "is_killed",
                   "source_actor_type", "target_actor_type"],
    "take_damage_log": ["battle_id", "seq", "frame", "side", "actor_id", "source_pos", "target_pos",
                        "damage AS take_damage"],
    "heal_log": ["battle_id", "seq", "frame", "side", "actor_id", "source_pos", "target_pos",
                 "skill_id", "heal"],
    "energy_log": ["battle_id", "seq", "frame", "side", "actor_id", "source_pos", "target_pos",
                   "energy_recovery", "energy_recovery_type"],
    "cast_log": ["battle_id", "seq", "frame", "side", "actor_id", "source_pos", "target_pos", "skill_id"],
}


def event_records(log: DataFrame, battles: DataFrame, kind: str, replays_removed: bool = False,
                  keep_unowned: bool = False) -> DataFrame:
    """Attributed events of one log, projected to the event record of that log."""
    columns = [F.expr(c) for c in EVENT_RECORD_COLUMNS[kind]]
    return attribute_events(log, battles, kind, replays_removed, keep_unowned).select(*columns)


def battle_summary(battles: DataFrame) -> DataFrame:
    """One row per battle: outcome, durations, timeout flag and the hero at each of the 10 positions."""
    heroes = position_heroes(F.col("left_id"), F.col("right_id"))
    return battles.select(
        "battle_id", "result", "last_frame", "last_time", "execute_time", "is_fight_time_over",
        *[heroes[i].alias(f"fight_actor{i + 1}") for i in range(10)])


def distinct_actors(frames: DataFrame) -> DataFrame:
    """Distinct ``(battle_id, side, actor_id)`` in frames, summons included, with distinct ``seq`` count."""
    return (drop_replays(frames.select("battle_id", "seq", "side", "actor_id"))
            .groupBy(*HERO_KEY).agg(F.count(F.lit(1)).alias("n_rows")))
