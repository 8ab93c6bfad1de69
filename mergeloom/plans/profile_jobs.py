"""Profiling jobs over both raw feeds, and over samples of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeloom import people
from mergeloom.operators import profile as P
from mergeloom.plans.context import FeedSet
from mergeloom.session import TableStore
from mergeloom.sources import feeds, sampling


def profile_records(records1: DataFrame, records2: DataFrame) -> DataFrame:
    """Both feeds' parsed records with a source name and their record order (file, then position)."""
    r1 = records1.select(F.lit(people.SOURCE_1).alias("source"), "record_ref",
                            F.col("file_name").alias("ord_file"), F.col("line_no").alias("ord_pos"), "v")
    r2 = records2.select(F.lit(people.SOURCE_2).alias("source"), "record_ref",
                            F.col("file_name").alias("ord_file"), F.col("record_index").alias("ord_pos"), "v")
    return r1.unionByName(r2)


def _all_records(spark: SparkSession, folder: str) -> DataFrame:
    fs = FeedSet(spark, folder)
    return profile_records(fs.records1, fs.records2)


def _paths(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    records = _all_records(spark, folder)
    return records, P.explode_json_paths(records)


def explode_json_paths(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record and field path: source, record_ref, path, type, value (compact JSON)."""
    _, paths = _paths(spark, folder)
    return paths.select("source", "record_ref", "path", F.col("kind").alias("type"), F.col("json").alias("value"))


def profile_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Present, null and empty rates and completeness per field path of each feed."""
    records, paths = _paths(spark, folder)
    return P.profile_completeness(P.path_stats(paths), P.record_counts(records))


def profile_types(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each JSON type per field path of each feed."""
    _, paths = _paths(spark, folder)
    return P.profile_types(paths)


def profile_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, maximum and mean length of non-empty strings and arrays per field path."""
    _, paths = _paths(spark, folder)
    return P.profile_lengths(P.path_stats(paths))


def profile_numerics(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, maximum and mean of the numbers per field path."""
    _, paths = _paths(spark, folder)
    return P.profile_numerics(P.path_stats(paths))


def profile_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The first three non-null, non-empty values per field path in record order, shortened for display."""
    _, paths = _paths(spark, folder)
    return P.profile_examples(paths)


def _issues(records: DataFrame, paths: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    stats = P.path_stats(paths)
    totals = P.record_counts(records)
    issues = P.detect_quality_issues(P.profile_completeness(stats, totals), stats, totals)
    return stats, totals, issues


def detect_quality_issues(spark: SparkSession, folder: str) -> DataFrame:
    """High null rates, high empty rates, mixed types and sparse fields on top-level and first-level paths."""
    records, paths = _paths(spark, folder)
    return _issues(records, paths)[2]


def top_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's five most severe quality issues."""
    records, paths = _paths(spark, folder)
    return P.top_issues(_issues(records, paths)[2])


def profile_tables(records: DataFrame, store: TableStore, prefix: str = "") -> DataFrame:
    """Profile ``records`` fully: save the per-path profile and the issue list, return the summary."""
    paths = P.explode_json_paths(records)
    stats = store.save(P.path_stats(paths), prefix + "path_stats")
    totals = store.save(P.record_counts(records), prefix + "record_counts")
    completeness = P.profile_completeness(stats, totals)
    profile = (completeness
               .join(P.profile_lengths(stats), ["source", "path"], "left")
               .join(P.profile_numerics(stats), ["source", "path"], "left")
               .join(stats.select("source", "path", "types"), ["source", "path"], "left"))
    store.save(profile, prefix + "field_profile")
    issues = store.save(P.detect_quality_issues(completeness, stats, totals), prefix + "quality_issues")
    store.save(P.top_issues(issues), prefix + "top_issues")
    return P.profile_summary(totals, stats, issues)


def profile_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: records, top-level fields, issues and the top issue; the path profiles, issue lists
    and top five issues per feed are saved as tables."""
    records = _all_records(spark, folder)
    return profile_tables(records, TableStore(spark))


def sampled_profile(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """The same profile over the samples: feed 1's first 10,000 lines and feed 2's 50-file,
    200-record draw; nothing else is parsed. Output as :func:`profile_sources`."""
    fs = FeedSet(spark, folder)
    records = profile_records(feeds.feed1_records(sampling.head_lines(fs.lines)),
                              sampling.two_stage_records(fs.files, seed=seed))
    return profile_tables(records, TableStore(spark), prefix="sample_")


def profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct non-null values of every top-level field per feed."""
    return P.profile_cardinality(_all_records(spark, folder))


def approx_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-null values of every top-level field per feed."""
    return P.approx_cardinality(_all_records(spark, folder))


def value_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Shape patterns of every top-level string field per feed, with their record counts."""
    return P.value_patterns(_all_records(spark, folder))


def sample_head(spark: SparkSession, folder: str, n: int = 10_000) -> DataFrame:
    """line_id of the first ``n`` feed 1 lines in file order that parse as JSON objects."""
    return sampling.sample_head(FeedSet(spark, folder).lines, n).select("line_id")


def sample_two_stage(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """file_name, record_index of up to 50 seeded-random files and up to 200 records of each."""
    return sampling.sample_two_stage(FeedSet(spark, folder).files, seed=seed)
