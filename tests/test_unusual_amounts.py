"""Amounts, lines and manifests outside the usual range lose nothing."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from arenaflow.functions.formatting import exact_sum
from arenaflow.functions.roster import lineup_is_valid
from arenaflow.operators import timeline
from arenaflow.operators import warehouse as wh

from telemetry_tables import tables_dir


def test_sums_keep_unusual_amounts(spark):
    rows = spark.createDataFrame([("large", 1e30), ("large", 1.0), ("nan", float("nan")), ("nan", 2.0), ("inf", float("inf")), ("fine", 1e-12),
                                  ("fine", 1e-12), ("plain", 0.1), ("plain", 0.2), ("none", None)], "kind string, x double")
    got = {r.kind: r.total for r in rows.groupBy("kind").agg(exact_sum(F.col("x")).alias("total")).collect()}
    assert got["large"] == 1e30 and math.isnan(got["nan"]) and got["inf"] == math.inf and got["fine"] == 2e-12
    assert got["plain"] == 0.3 and got["none"] is None


def test_running_totals_keep_unusual_amounts(spark):
    rows = spark.createDataFrame([(1, i, 1, 7, i, x) for i, x in enumerate([0.1, 0.2, 1e30])],
                                 "battle_id long, seq int, side int, actor_id long, frame int, damage double")
    assert [r.total for r in timeline.running_total(rows, "damage", "total").orderBy("seq").collect()] == [0.1, 0.3, 1e30]


def test_every_legacy_field_is_read(spark):
    fields = wh.LEGACY_BATTLE_FIELDS + wh.LEGACY_FRAME_FIELDS
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/frames"
    line = wh.LEGACY_SEPARATOR.join(str(i) for i in range(len(fields)))  # made up: every field is its own number
    spark.createDataFrame([(line, "1")], "value string, nm_version string").write.partitionBy("nm_version").text(path)
    typed, bad = wh.read_delimited(spark, path, fields)
    row = typed.first()
    assert bad.count() == 0 and len(row) == len(fields) + 2
    assert [float(value) for i, value in enumerate(row[2:]) if fields[i][1] != wh.T.BooleanType()] == list(range(len(fields)))


def test_a_lineup_has_ten_characters(spark):
    rows = spark.createDataFrame([("0102030405",), ("0102030405\r",), ("0102030405\n",)], "lineup string")
    assert [r[0] for r in rows.select(lineup_is_valid(F.col("lineup"))).collect()] == [True, False, False]
