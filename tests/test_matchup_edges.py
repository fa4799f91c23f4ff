"""Matchup bookkeeping on small made-up runs and list files."""

from __future__ import annotations
from arenaflow.operators import warehouse as wh


def _runs(spark, rand_start=1, rand_end=3, files="enum_list30101.list"):
    return spark.createDataFrame(
        [(1, files, rand_start, rand_end, "0.0.1", "1", "1", "1", 1767225600)],
        "run_id bigint, file_names string, rand_start int, rand_end int, nm_version string, proc_version string, "
        "analyze_jp string, analyze_stats string, logtime bigint")


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_malformed_json_gives_a_row_of_nulls(spark):
    # Made-up landed lines: one that is not JSON and one JSON array.
    lines = spark.createDataFrame([("not json",), ("[1, 2]",)], "value string")
    rows = wh.shred_battle_records(lines).collect()
    assert len(rows) == 2 and all(all(v is None for v in r) for r in rows)
