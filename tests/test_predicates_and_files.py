"""Event filters, and lineup list files read back into the stored line table."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from arenaflow.operators.predicates import equals, filter_events, greater_than
from arenaflow.sources.lineups import read_lineup_files, write_lineup_file
from arenaflow.sources.tables import Tables

from telemetry_tables import tables_dir


def test_conditions_and_null_operands_fail(spark):
    # Made-up events: a hit, a miss, a zero hit and one with missing values.
    df = spark.createDataFrame([(1, 10.0, True), (2, 5.0, False), (3, 0.0, True), (4, None, None)],
                               "seq int, damage double, is_hit boolean")
    kept = filter_events(df, greater_than("damage", 0), equals("is_hit", True))
    assert [r.seq for r in kept.collect()] == [1]
    assert filter_events(df).count() == 4


def test_list_files_read_back_as_the_line_table(spark):
    lines = Tables(spark, tables_dir("odd")).lineup_lines.dropDuplicates(["file_name", "line_no"])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for (name,) in lines.select("file_name").distinct().collect():
        path = os.path.join(folder, name)
        write_lineup_file(lines.where(lines.file_name == name), path)
        back = read_lineup_files(spark, [path])
        got = Counter((r.line_no, r.line) for r in back.collect())
        want = Counter((r.line_no, r.line) for r in lines.where(lines.file_name == name).collect())
        assert got == want, name


def test_line_numbers_span_splits(spark):
    # A made-up list long enough to be read in several splits.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "pair_list30101.list")
    with open(path, "w") as f:
        for i in range(1, 20001):
            f.write(f"{i:010d}\t{i:010d}\r\n" if i % 7 == 0 else f"{i:010d}\t{i:010d}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 1
        rows = read_lineup_files(spark, [path]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r.line_no for r in rows) == list(range(1, 20001))
    assert all(r.line.startswith(f"{r.line_no:010d}\t") and r.line.endswith("\r") == (r.line_no % 7 == 0)
               for r in rows)
