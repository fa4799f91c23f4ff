"""Reconciliation of a published log with its warehouse copy.

Counts are compared per key with two aggregates and a full outer join, so a
key missing on either side shows up with a zero.  Content is compared with
``exceptAll`` in both directions, which keeps multiplicities: a row sent
three times and loaded once differs by two copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_counts(sent: DataFrame, loaded: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, sent, loaded, difference`` for every key on either side."""
    s = sent.groupBy(*keys).agg(F.count(F.lit(1)).alias("sent"))
    lo = loaded.groupBy(*keys).agg(F.count(F.lit(1)).alias("loaded"))
    return (s.join(lo, keys, "full")
            .select(*keys, F.coalesce("sent", F.lit(0)).alias("sent"), F.coalesce("loaded", F.lit(0)).alias("loaded"))
            .withColumn("difference", F.col("sent") - F.col("loaded")))


def reconcile_content(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows of ``source`` missing from ``loaded`` and the reverse, with ``direction``; repeats count."""
    cols = source.columns
    loaded = loaded.select(*cols)
    return (source.exceptAll(loaded).withColumn("direction", F.lit("source_only"))
            .unionByName(loaded.exceptAll(source.select(*cols)).withColumn("direction", F.lit("loaded_only"))))
