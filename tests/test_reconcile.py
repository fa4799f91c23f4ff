"""Reconciling a published log with its warehouse copy."""

from __future__ import annotations

from arenaflow.operators.reconcile import reconcile_content, reconcile_counts


def test_counts_cover_keys_on_either_side(spark):
    # Made-up rows: battle 1 sent three times and loaded twice, battle 2 only sent, battle 3 only loaded.
    sent = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 1)], "battle_id bigint, seq int")
    loaded = spark.createDataFrame([(1, 1), (1, 2), (3, 1)], "battle_id bigint, seq int")
    got = {r.battle_id: (r.sent, r.loaded, r.difference)
           for r in reconcile_counts(sent, loaded, ["battle_id"]).collect()}
    assert got == {1: (3, 2, 1), 2: (1, 0, 1), 3: (0, 1, -1)}


def test_content_keeps_multiplicities_in_both_directions(spark):
    source = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None)], "k int, v string")
    loaded = spark.createDataFrame([(1, "a"), (3, "c"), (2, None)], "k int, v string")
    got = sorted((r.direction, r.k, r.v) for r in reconcile_content(source, loaded).collect())
    assert got == [("loaded_only", 3, "c"), ("source_only", 1, "a"), ("source_only", 1, "a")]
