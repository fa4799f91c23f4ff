"""Outcome records come last, gaps in seed ranges are found, days are replaced and names answer SQL."""

from __future__ import annotations

import json

import pytest
from arenaflow.plans import  run_jobs

from telemetry_tables import tables_dir


def test_no_outcome_is_published_before_all_data(spark):
    data, outcomes, written = spark.range(3), spark.range(1), []

    def stops_at(step):
        def write(records):
            if len(written) == step:
                raise OSError("stopped")
            written.append(records)
        return write

    for step, expected in ((0, []), (1, [data])):
        written.clear()
        with pytest.raises(OSError):
            run_jobs.publish_in_order(data, outcomes, stops_at(step))
        assert written == expected
    written.clear()
    run_jobs.publish_in_order(data, outcomes, stops_at(9))
    assert written == [data, outcomes]


def test_missing_seeds_are_found_without_expanding_ranges(spark):
    outcomes = spark.createDataFrame(
        [(1, "whole", None, 5, 7), (1, "gap", None, 5, 7), (1, "repeated", None, 5, 7), (1, "inverted", None, 7, 5),
         (1, "none", None, 1, 1), (1, "failed", "MemoryError", 5, 7), (1, "huge", None, -2**31, 2**31 - 1)],
        "run_id long, task_id string, error_class string, random_seed_start int, random_seed_end int")
    seeds = {"whole": [5, 6, 7, 8], "gap": [5, 7], "repeated": [5, 5, 7], "huge": [0]}
    battles = spark.createDataFrame([(task, seed) for task, played in seeds.items() for seed in played], "task_id string, random_seed int")
    assert {row.task_id for row in run_jobs.incomplete_successes(outcomes, battles).collect()} == {"gap", "repeated", "none", "huge"}
