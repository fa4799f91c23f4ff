"""The damage-to-skill dimension.

One row per damage id of the game's skill set (a few hundred rows, fixed by
game content).  Skills are identified by ``skill_id``; its last two digits
are the skill slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DimensionKeyError(ValueError):
    """The dimension's key column has a null or a repeated value."""


def load_skill_dim(dim: DataFrame) -> DataFrame:
    """``damage_id, skill_id, skill_slot``; raises :class:`DimensionKeyError` if the key is not unique.

    The check is one small aggregate over the dimension before it is used.
    """
    stats = dim.agg(F.count(F.lit(1)).alias("rows"), F.count("damage_id").alias("keys"),
                    F.count_distinct("damage_id").alias("distinct_keys")).first()
    if stats["keys"] != stats["rows"]:
        raise DimensionKeyError(f"{stats['rows'] - stats['keys']} skill_dim rows have a null damage_id")
    if stats["distinct_keys"] != stats["keys"]:
        raise DimensionKeyError(f"{stats['keys'] - stats['distinct_keys']} repeated damage_id values in skill_dim")
    return dim.select("damage_id", "skill_id", (F.col("skill_id") % 100).cast("int").alias("skill_slot"))
