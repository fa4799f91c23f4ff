"""Generic per-key aggregates.

Every aggregate here is an ordinary ``groupBy().agg()``: Spark computes a
partial aggregate before the shuffle, so a key that holds a large share of
the rows is reduced on the map side and never gathered into one task.
Several aggregates over one key should go into one call so the data is read
and shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def agg_max(df: DataFrame, keys: list[str], cols: Iterable[str]) -> DataFrame:
    """Largest non-null value of each column per key."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(f"max_{c}") for c in cols])


def agg_last(df: DataFrame, keys: list[str], cols: Iterable[str],
             order: Iterable[str] = ("frame", "seq")) -> DataFrame:
    """Value of each column in the last row by ``order``, even when that value is null."""
    ordering = F.struct(*order)
    cols = list(cols)
    last = F.max_by(F.struct(*cols), ordering)
    return (df.groupBy(*keys).agg(last.alias("_last"))
            .select(*keys, *[F.col(f"_last.{c}").alias(f"last_{c}") for c in cols]))


def agg_sum_where(df: DataFrame, keys: list[str], conditions: Mapping[str, Column]) -> DataFrame:
    """Sum of each column over the rows meeting its condition; null when no row qualifies."""
    return df.groupBy(*keys).agg(
        *[F.sum(F.when(cond, F.col(c))).alias(f"sum_{c}") for c, cond in conditions.items()])


def agg_group_sum(df: DataFrame, keys: list[str], by: list[str], col: str,
                  condition: Column | None = None) -> DataFrame:
    """Sum of ``col`` per key and sub-key over qualifying rows; sub-keys with none are absent."""
    if condition is not None:
        df = df.where(condition)
    return df.groupBy(*keys, *by).agg(F.sum(col).alias(f"sum_{col}"))


def agg_group_count(df: DataFrame, keys: list[str], by: list[str],
                    condition: Column | None = None) -> DataFrame:
    """Number of qualifying rows per key and sub-key."""
    if condition is not None:
        df = df.where(condition)
    return df.groupBy(*keys, *by).agg(F.count(F.lit(1)).alias("count"))
