"""Unnesting battle traces: header and child tables, positions numbered from 1."""

from __future__ import annotations

from arenaflow.sources.traces import explode_battle_trace


def test_unnest_numbers_positions_and_keeps_the_key(spark):
    # Two made-up traces: one with two frames and a hit, one with no frames and a null damage list.
    traces = spark.createDataFrame(
        [(1, "0110------", 2, [(1, 100.0), (1, 90.0)], [(5, 10.0)]),
         (2, "02--------", 1, [], None)],
        "battle_id bigint, left_id string, result int, "
        "frames array<struct<frame:int,hp:double>>, damage array<struct<frame:int,damage:double>>")
    out = explode_battle_trace(traces)
    assert set(out) == {"battles", "frame_log", "damage_log"}
    assert out["battles"].columns == ["battle_id", "left_id", "result"]
    assert sorted(map(tuple, out["frame_log"].collect())) == [(1, 1, 1, 100.0), (1, 2, 1, 90.0)]
    assert out["frame_log"].columns == ["battle_id", "seq", "frame", "hp"]
    assert [tuple(r) for r in out["damage_log"].collect()] == [(1, 1, 5, 10.0)]
    assert out["battles"].count() == 2
