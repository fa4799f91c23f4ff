"""The command line finds every job and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from arenaflow import __main__ as cli

from telemetry_tables import tables_dir


def test_runs_a_job(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "hero_damage")
    assert cli.main(["hero_damage", tables_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == cli.jobs()["hero_damage"](spark, tables_dir("sf0.001")).count()
