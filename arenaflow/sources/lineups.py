"""Lineup list files.

A run names its list files in ``file_names`` (``;``-separated).  Three kinds:
``pair_list<V>.list`` holds ``left TAB right`` per line, ``enum_list<V>.list``
one lineup per line, ``rerun_list<NN>.list`` ``left TAB right TAB version``.
The files are read into rows ``(file_name, line_no, line)``; that is also the
shape of the stored ``lineup_lines`` table, so every job below works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lineup_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read list files into ``(file_name, line_no, line)`` with 1-based line numbers.

    Files are read as ordinary split text (lines end at ``\\n`` only, so a
    carriage return stays in the line).  A line's number is the number of
    lines in the earlier splits of its file plus its rank within its split:
    splits are counted in one small aggregate, and each split is ranked in
    its own task by read position.  No file is ever read whole by one task.
    """
    raw = (spark.read.option("lineSep", "\n").text(paths)
           .select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line")))
    counts = raw.groupBy("_path", "_split").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_path", "_split", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy("_path", "_split").orderBy("_pos"))
    return (raw.join(offsets, ["_path", "_split"])
            .select("file_name", (F.col("_offset") + rank).cast("int").alias("line_no"), "line"))


def write_lineup_file(lines: DataFrame, path: str) -> None:
    """Write ``line`` values of one list (ordered by ``line_no``) as a text file folder."""
    lines.orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(path)
