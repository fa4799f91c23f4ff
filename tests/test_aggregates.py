"""The generic per-key aggregates against plain Python over made-up rows with nulls."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from arenaflow.operators import aggregates as ag

random.seed(3)
# Made-up rows: key, frame, seq, value (sometimes null), flag (sometimes null), group.
ROWS = [(k, f, s, random.choice([None, float(random.randint(-5, 20))]), random.choice([None, True, False]),
         random.choice(["a", "b", "c"]))
        for k in range(4) for f in range(6) for s in random.sample(range(50), 2)]
SCHEMA = "k int, frame int, seq int, v double, flag boolean, g string"


def test_max_and_last(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.k: (r.max_v, r.last_v) for r in ag.agg_max(df, ["k"], ["v"]).join(
        ag.agg_last(df, ["k"], ["v"]), "k").collect()}
    for k in range(4):
        rows = [r for r in ROWS if r[0] == k]
        values = [r[3] for r in rows if r[3] is not None]
        last = max(rows, key=lambda r: (r[1], r[2]))[3]
        assert got[k] == (max(values) if values else None, last)


def test_sum_where_is_null_when_nothing_qualifies(spark):
    df = spark.createDataFrame(ROWS + [(9, 0, 0, 5.0, False, "a")], SCHEMA)
    got = {r.k: r.sum_v for r in ag.agg_sum_where(df, ["k"], {"v": F.col("flag") & (F.col("v") > 0)}).collect()}
    for k in [*range(4), 9]:
        picked = [r[3] for r in ROWS + [(9, 0, 0, 5.0, False, "a")] if r[0] == k and r[4] and r[3] and r[3] > 0]
        assert got[k] == (sum(picked) if picked else None)


def test_group_sum_and_count(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    cond = F.col("flag")
    sums = {(r.k, r.g): r.sum_v for r in ag.agg_group_sum(df, ["k"], ["g"], "v", cond).collect()}
    counts = {(r.k, r.g): r["count"] for r in ag.agg_group_count(df, ["k"], ["g"], cond).collect()}
    kept = [r for r in ROWS if r[4]]
    assert set(counts) == {(r[0], r[5]) for r in kept}
    for key in counts:
        members = [r for r in kept if (r[0], r[5]) == key]
        assert counts[key] == len(members)
        values = [r[3] for r in members if r[3] is not None]
        assert sums[key] == (sum(values) if values else None)
