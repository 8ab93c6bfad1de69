"""Counts and checks over the layers of the merge.

Every audit is a global or grouped aggregate, which Spark runs as a partial
aggregate before the shuffle, so a hot key (such as '' for private profiles)
collapses to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeloom.functions import json as J


def validate_source(records: DataFrame, source: str, key: str, name: str, experience: str,
                    last_updated: str | None = None) -> DataFrame:
    """Records and JSON-null-or-absent counts of the key, name, timestamp and experience fields."""
    v = F.col("v")

    def nulls(field: str) -> Column:
        return F.count_if(J.is_null_or_absent(v, field)).cast("bigint")

    return records.agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        nulls(key).alias("null_key"),
        nulls(name).alias("null_name"),
        (nulls(last_updated) if last_updated else F.lit(None).cast("bigint")).alias("null_last_updated"),
        nulls(experience).alias("null_experience"),
    )


def repeated_keys(canonical: DataFrame, key: str = "linkedin_id") -> DataFrame:
    """Every key that occurs in more than one row, with its row count."""
    return (canonical.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .filter(F.col("rows") > 1))


def duplicate_keys(canonical: DataFrame, key: str = "linkedin_id", limit: int = 10) -> DataFrame:
    """The ``limit`` keys with the most rows among keys that occur more than once (ties by key)."""
    return repeated_keys(canonical, key).orderBy(F.col("rows").desc(), F.col(key).asc()).limit(limit)


def provenance_distribution(canonical: DataFrame) -> DataFrame:
    """Rows per comma-joined list of contributing feeds, largest first."""
    return (canonical.groupBy(F.array_join("provenance.source_systems", ",").alias("sources"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .orderBy(F.col("rows").desc(), F.col("sources")))


def error_count_histogram(canonical: DataFrame) -> DataFrame:
    """Rows per number of normalization errors, ascending."""
    return (canonical.groupBy(F.array_size("normalization_errors").cast("int").alias("errors"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .orderBy("errors"))


def rows_with_errors(canonical: DataFrame, error: str | None = None) -> DataFrame:
    """Rows with at least one error; with ``error``, one row per matching error entry."""
    if error is None:
        return canonical.filter(F.array_size("normalization_errors") > 0).withColumn(
            "error_count", F.array_size("normalization_errors").cast("int"))
    return (canonical.select("*", F.explode("normalization_errors").alias("e"))
            .filter(F.col("e.error") == error))


def error_distribution(canonical: DataFrame) -> DataFrame:
    """Occurrences per (field, error) over every row's error list, largest first."""
    return (canonical.select(F.inline("normalization_errors"))
            .groupBy("field", "error").agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
            .orderBy(F.col("occurrences").desc(), "field", "error"))


def key_overlap(keys_1: DataFrame, keys_2: DataFrame, key: str = "key") -> DataFrame:
    """Distinct keys only in the first input, only in the second, and in both.

    Each side is reduced to its distinct keys (partial aggregation first), the two are
    combined with a side bit and grouped once more; no join is needed.
    """
    tagged = (keys_1.select(F.col(key).alias("k"), F.lit(1).alias("side"))
              .unionByName(keys_2.select(F.col(key).alias("k"), F.lit(2).alias("side")))
              .filter(F.col("k").isNotNull()))
    per_key = tagged.groupBy("k").agg(F.bit_or("side").alias("sides"))
    return per_key.agg(
        F.count_if(F.col("sides") == 1).cast("bigint").alias("only_1"),
        F.count_if(F.col("sides") == 2).cast("bigint").alias("only_2"),
        F.count_if(F.col("sides") == 3).cast("bigint").alias("both"),
    )
