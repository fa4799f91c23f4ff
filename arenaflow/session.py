"""Session construction and shared-folder helpers.

Jobs that write files (sinks, streaming checkpoints, snapshots) place them
under the folder the cluster names in ``spark.checkpoint.dir``: on a cluster
that is shared storage that every executor and a restarted driver can reach.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


# Target size of a shuffle partition after adaptive coalescing, and of a file split on read.
PARTITION_BYTES = str(128 * 1024 * 1024)


def build_session(app_name: str = "arenaflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so shuffle partitions are coalesced at run
    time to about ``PARTITION_BYTES`` each and skewed join partitions are
    split.  On a large input, ``shuffle_partitions`` should be large enough
    that the biggest shuffle (the frames, partitioned by battle) gives
    partitions of that size before coalescing, e.g. input bytes / 128 MiB.
    The session time zone is pinned to UTC; jobs that need a calendar zone
    name it explicitly.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", PARTITION_BYTES)
               .config("spark.sql.files.maxPartitionBytes", PARTITION_BYTES)
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode (one machine) an unset folder is replaced by a new scratch
    folder, set for the session.  On a cluster it raises if unset and
    ``required`` is true: writing job output to a machine-local folder would
    lose it when an executor goes away.
    """
    path = None
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and required and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="arenaflow-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write files")
    return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/arenaflow/{name}-{uuid.uuid4().hex[:12]}"


# Partition values that a writing task keeps a file open for.
OPEN_FILES = 32


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes inside keep a file open for each partition value instead of sorting their rows by it.

    Without this every row is sorted, and on large inputs spilled, just to be written. It is meant for few partition
    values; a task that meets more than ``OPEN_FILES`` sorts what is left of its rows.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(OPEN_FILES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
