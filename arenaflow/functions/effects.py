"""Status-effect maps.

Frames carry effects as ``id:count,id:count`` text.  Parts are split on ','
and trimmed; a part counts only if it is two integers around ':'.  Blank or
null text means no effects.  Parsing stays in JVM expressions (higher-order
functions), so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Effects that disable a hero: time spent under them is not valid fight time.
DISABLING_EFFECTS = (4, 6)

# A whole part between commas: two integers around ':', with spaces around them.
_ENTRY = "(?<![^,]) *+([+-]?[0-9]++) *+: *+([+-]?[0-9]++) *+(?![^,])"


def _entry_numbers(text: Column, group: int) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_ENTRY), F.lit(group))


def effect_entries(text: Column) -> Column:
    """Array of struct(effect_id bigint, count int) in text order, malformed parts skipped."""
    return F.zip_with(_entry_numbers(text, 1), _entry_numbers(text, 2), lambda i, n: F.struct(
        i.try_cast("bigint").alias("effect_id"), n.try_cast("int").alias("count")))


def first_entries(entries: Column) -> Column:
    """Entries with a repeated id reduced to the first occurrence (text order kept).

    Give a column that holds the entries: an expression would be computed again for each of them.
    """
    return F.filter(entries, lambda e, i: F.array_position(entries["effect_id"], e["effect_id"]) == i + 1)


def effect_ids(text: Column) -> Column:
    """Sorted distinct effect ids present in the text."""
    return F.array_sort(F.array_distinct(
        F.transform(_entry_numbers(text, 1), lambda i: i.try_cast("bigint"))))


def has_effect(text: Column, effect_id: int) -> Column:
    return F.array_contains(effect_ids(text), F.lit(effect_id).cast("bigint"))


def canonical_text(text: Column) -> Column:
    """Entries as ``id:count`` ascending by id, first count of a repeated id; '' if none."""
    return canonical_entries(effect_entries(text))


def canonical_entries(entries: Column) -> Column:
    """:func:`canonical_text` of a column of effect entries."""
    entries = F.array_sort(first_entries(entries),
                           lambda a, b: F.when(a["effect_id"] < b["effect_id"], -1)
                           .when(a["effect_id"] > b["effect_id"], 1).otherwise(0))
    return F.array_join(F.transform(entries, lambda e: F.concat(
        e["effect_id"].cast("string"), F.lit(":"), e["count"].cast("string"))), ",")


def transition_text(appeared: Column, vanished: Column) -> Column:
    """``id:1`` for each appeared id then ``id:0`` for each vanished id, each group ascending."""
    up = F.transform(F.array_sort(appeared), lambda i: F.concat(i.cast("string"), F.lit(":1")))
    down = F.transform(F.array_sort(vanished), lambda i: F.concat(i.cast("string"), F.lit(":0")))
    return F.array_join(F.concat(up, down), ",")
