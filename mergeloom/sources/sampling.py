"""Samples of the raw feeds for quick profiling runs.

Both samplers are bounded top-k selections: Spark keeps at most k rows per task
before anything is shuffled or returned, so a sample costs one scan whatever the
feed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergeloom.sources import feeds


def head_lines(lines: DataFrame, n: int = 10_000) -> DataFrame:
    """The first ``n`` lines by (file_name, line_no).

    Files are chosen first: lines per file (one row per file), the first files by name until
    they hold ``n`` lines (at most ``n`` files, so a bounded window and broadcast), then the lines
    of each are ranked up to the remaining budget. No step moves more than ``n`` lines of a file or
    ``n`` files per task."""
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    first_files = per_file.orderBy("file_name").limit(n)
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    budget = (first_files.withColumn("before", F.coalesce(F.sum("n_lines").over(before), F.lit(0)))
              .filter(F.col("before") < n).select("file_name", (F.lit(n) - F.col("before")).alias("budget")))
    rank = F.row_number().over(Window.partitionBy("file_name").orderBy("line_no"))
    return (lines.join(F.broadcast(budget), "file_name").withColumn("rank", rank)
            .filter(F.col("rank") <= n).filter(F.col("rank") <= F.col("budget")).drop("budget", "rank"))


def sample_head(lines: DataFrame, n: int = 10_000) -> DataFrame:
    """The first ``n`` lines by (file_name, line_no) that are non-blank JSON objects: ``line_id, v``."""
    head = head_lines(lines.select("line_id", "file_name", "line_no", "line"), n)
    return feeds.feed1_parsed(head).filter(F.col("v").isNotNull()).select("line_id", "v")


def two_stage_records(files: DataFrame, files_n: int = 50, per_file: int = 200, seed: int = 42) -> DataFrame:
    """Up to ``files_n`` files chosen by a seeded hash, then up to ``per_file`` records of each, also by
    a seeded hash, as parsed records. Only the chosen files are parsed. The same seed and input give
    the same rows."""
    chosen = (files.select("file_name", F.xxhash64("file_name", F.lit(seed)).alias("h"))
              .orderBy("h", "file_name").limit(files_n).select("file_name"))
    # at most files_n names: a broadcast of proven size
    picked = feeds.feed2_records(files.join(F.broadcast(chosen), "file_name", "left_semi"), spread=None)
    rank = F.xxhash64("file_name", "record_index", F.lit(seed))
    w = Window.partitionBy("file_name").orderBy(rank, "record_index")
    return picked.withColumn("n", F.row_number().over(w)).filter(F.col("n") <= per_file).drop("n")


def sample_two_stage(files: DataFrame, files_n: int = 50, per_file: int = 200, seed: int = 42) -> DataFrame:
    """``file_name, record_index`` of the records that :func:`two_stage_records` draws."""
    return two_stage_records(files, files_n, per_file, seed).select("file_name", "record_index")
