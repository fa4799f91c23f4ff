"""Command line: run one job over a tables folder and write its result as Parquet.

    python -m arenaflow battle_hero_stats /data/telemetry /data/out/hero_stats
    python -m arenaflow --list

The job's own sinks (topic files, loaded tables, snapshots) go under
``spark.checkpoint.dir``, which must name shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from arenaflow.plans import (analysis_jobs, balance_reports, catalog_jobs, hero_reports, matchup_jobs, outcome_jobs, run_jobs,
                             timelines, warehouse_jobs)

MODULES = (hero_reports, timelines, matchup_jobs, outcome_jobs, warehouse_jobs, analysis_jobs, balance_reports, run_jobs, catalog_jobs)


def _is_job(fn) -> bool:
    """A job takes ``(spark, tables_dir)`` and nothing else that lacks a default."""
    try:
        params = list(inspect.signature(fn).parameters.values())
    except (TypeError, ValueError):
        return False
    rest_optional = all(p.default is not p.empty or p.kind is p.VAR_KEYWORD for p in params[2:])
    return [p.name for p in params[:2]] == ["spark", "tables_dir"] and rest_optional


def jobs() -> dict:
    """Every job of ``(spark, tables_dir)`` in the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == module.__name__
                    and _is_job(fn)):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="arenaflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.tables_dir or not args.output:
        parser.error("give a listed job, a tables folder and an output folder")
    from arenaflow.session import build_session
    spark = build_session(app_name=f"arenaflow-{args.job}")
    available[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
