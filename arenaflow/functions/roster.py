"""Lineup decoding.

A lineup is 10 characters: 5 slots of 2 characters.  A slot of two ASCII
digits v fields hero ``10000000 + v``; anything else (``--`` in practice) is
an empty slot.  Positions 1-5 are the left lineup's slots (side 1) and
positions 6-10 the right lineup's (side -1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hero ids are this base plus the two-digit slot value.
HERO_ID_BASE = 10000000
SLOTS_PER_LINEUP = 5
LEFT_SIDE, RIGHT_SIDE = 1, -1


def slot_hero(lineup: Column, slot: int) -> Column:
    """Hero id in 1-based ``slot`` of a lineup, null for an empty slot."""
    text = F.substring(lineup, 2 * slot - 1, 2)
    return F.when(text.rlike("^[0-9]{2}$"),
                  (F.lit(HERO_ID_BASE) + text.cast("int")).cast("bigint"))


def position_heroes(left: Column, right: Column) -> Column:
    """Array of the 10 hero ids by position (index 0 is position 1); nulls mark empty slots."""
    return F.array(*[slot_hero(left, s) for s in range(1, SLOTS_PER_LINEUP + 1)],
                   *[slot_hero(right, s) for s in range(1, SLOTS_PER_LINEUP + 1)])


def side_of(pos: Column) -> Column:
    """Side of a fielded position: 1 for 1-5, -1 for 6-10, null otherwise."""
    return (F.when(pos.between(1, 5), F.lit(LEFT_SIDE))
            .when(pos.between(6, 10), F.lit(RIGHT_SIDE)))


def hero_at(heroes: Column, pos: Column) -> Column:
    """Hero at position ``pos`` of a ``position_heroes`` array; null off the board or empty."""
    return F.when(pos.between(1, 10), F.get(heroes, pos - 1))


def lineup_is_valid(lineup: Column) -> Column:
    """Exactly 10 characters, every slot two digits or ``--``, at least one hero."""
    return (lineup.rlike("^([0-9]{2}|--){5}$") & (F.length(lineup) == 10) & (lineup != F.lit("-" * 10)))


def row_key(*cols: Column) -> Column:
    """``_``-joined key text (pair and battle keys); a null part becomes ''."""
    return F.concat_ws("_", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
