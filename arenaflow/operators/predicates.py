"""Event filters built from ordinary Column predicates.

A filter is the AND of greater-than and equality tests on event columns.  A
test whose column is null fails, so a row with a missing value never passes
(rather than making the whole condition null).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greater_than(column: str, value) -> Column:
    return F.coalesce(F.col(column) > F.lit(value), F.lit(False))


def equals(column: str, value) -> Column:
    return F.coalesce(F.col(column) == F.lit(value), F.lit(False))


def all_of(*conditions: Column) -> Column:
    """True only where every condition is true; a null condition counts as false."""
    return reduce(lambda a, b: a & b, [F.coalesce(c, F.lit(False)) for c in conditions], F.lit(True))


def filter_events(events: DataFrame, *conditions: Column) -> DataFrame:
    """Rows of ``events`` meeting every condition."""
    return events.where(all_of(*conditions))
