"""Every legacy delimited layout reads back exactly the typed values written into it."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arenaflow.operators import attribution as attr
from arenaflow.operators import warehouse as wh
from arenaflow.sources.tables import Tables

from telemetry_tables import norm, tables_dir


@pytest.mark.parametrize("kind", sorted(wh.LEGACY_LAYOUTS))
@pytest.mark.parametrize("dir_name", ["sf0.001", "odd"])
def test_round_trip(spark, kind, dir_name):
    t = Tables(spark, tables_dir(dir_name))
    fields = wh.LEGACY_LAYOUTS[kind]
    rows = (attr.exclude_summons(t.frame_log, t.battles) if kind == "frame_log"
            else attr.attribute_events(getattr(t, kind), t.battles, kind))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/legacy"
    wh.write_delimited(wh.delimited_lines(rows, t.battles, fields), path)
    typed, bad = wh.read_delimited(spark, path, wh.LEGACY_BATTLE_FIELDS + fields)
    assert bad.count() == 0
    carried = [c for c, dtype in fields if dtype is not None]
    battle = [F.trim(c).alias(c) if dtype == wh.T.StringType() else F.col(c)
              for c, dtype in wh.LEGACY_BATTLE_FIELDS]
    want = rows.join(t.battles.select("battle_id", *battle), "battle_id").select(
        *[c for c, _ in wh.LEGACY_BATTLE_FIELDS],
        *[F.when(F.trim(c) != "", F.col(c)).alias(c) if dtype == wh.T.StringType() else F.col(c).cast(dtype)
          for c, dtype in fields if dtype is not None])
    got = typed.select(*[c for c, _ in wh.LEGACY_BATTLE_FIELDS], *carried)
    assert Counter(norm(tuple(r)) for r in got.collect()) == Counter(norm(tuple(r)) for r in want.collect())
