"""arenaflow: battle-telemetry analytics on Apache Spark.

The package turns the logs of simulated 5-versus-5 card battles (battle
headers, per-frame state snapshots and five combat event logs) into change
points, running totals, status-effect intervals, per-hero and per-skill
statistics, warehouse tables and matchup bookkeeping.  Every job is a
DataFrame plan over many battles at once.

Layout:
    sources    readers and writers of the tables, list files and text formats
    functions  column expressions (lineup decoding, effect maps, wire values)
    operators  DataFrame -> DataFrame building blocks
    plans      whole jobs of (spark, tables_dir) that read the stored tables
    streaming  Structured Streaming twins of the batch jobs
"""

__version__ = "0.1.0"
