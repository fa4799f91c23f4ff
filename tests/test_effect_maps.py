"""Effect-map text: parsing, canonical form and presence of disabling effects."""

from __future__ import annotations

from pyspark.sql import functions as F

from arenaflow.functions.effects import canonical_text, effect_entries, effect_ids, has_effect


def _eval(spark, texts, expr):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_canonical_text_ignores_order_and_spacing(spark):
    # Made-up maps: the same effects written in different orders and spacings.
    same = ["550002:1,4:2,2300001:1", " 4:2 , 2300001:1,550002:1", "2300001:1,550002:1,4:2,"]
    assert set(_eval(spark, same, canonical_text)) == {"4:2,550002:1,2300001:1"}


def test_malformed_parts_blank_maps_and_repeated_ids(spark):
    texts = ["4:1,x:2,6,7:y,9:3", "", " ", None, "6:1,6:5"]
    assert _eval(spark, texts, canonical_text) == ["4:1,9:3", "", "", "", "6:1"]
    assert _eval(spark, texts, effect_ids) == [[4, 9], [], [], [], [6]]
    assert _eval(spark, texts, lambda c: has_effect(c, 6)) == [False, False, False, False, True]
    entries = _eval(spark, ["6:1,6:5"], effect_entries)[0]
    assert [(e.effect_id, e["count"]) for e in entries] == [(6, 1), (6, 5)]
