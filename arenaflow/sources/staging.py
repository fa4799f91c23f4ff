"""Landed JSON records in a staging folder.

The landing hop writes one JSON document per line into folders named by
bare values, ``<root>/<proc_version>/<year>/<month>/<day>/``, not the
``key=value`` form that Spark discovers by itself.  The partition values are
taken from each file's path, so a landed folder is attached as soon as its
files are there, and reading it again gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAGING_PARTITIONS = ["proc_version", "year", "month", "day"]
_PATH = r"/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$"


def read_json_staging(spark: SparkSession, root: str) -> DataFrame:
    """``value`` and the four partition values of every landed line under ``root``."""
    lines = spark.read.text(f"{root.rstrip('/')}/*/*/*/*")
    path = F.col("_metadata.file_path")
    return lines.select("value", *[F.regexp_extract(path, _PATH, i + 1).alias(f"staged_{c}")
                                   for i, c in enumerate(STAGING_PARTITIONS)])
