"""Counts over the merged rows computed from per-key aggregates, without building the rows.

A key with a rows in feed 1 and b in feed 2 gives a*b merged rows when both are present,
else a or b; a merged row's errors are its feed 1 row's plus its feed 2 row's. So every
count the merge audits need follows from one grouped aggregate over the records: rows per
(key, feed, error count). That aggregate runs partially in each task, so a key holding a
third of a feed shrinks to a few rows before the shuffle, and the merged rows (which grow
as a*b for repeated keys) are never materialized. Every consumer below reads the same
aggregate, whose shuffle Spark computes once and reuses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCES_BOTH = "source_1,source_2"


def record_keys(records: DataFrame, key: Column, errors: Column) -> DataFrame:
    """One row per record: its key ``k`` and its errors as (field, error) pairs ``errs``."""
    return records.select(key.alias("k"), F.transform(errors, lambda x: F.struct(
        x["field"].alias("field"), x["error"].alias("error"))).alias("errs"))


def key_groups(keys_1: DataFrame, keys_2: DataFrame) -> DataFrame:
    """``k, side, errs, e, n``: rows per key (null for records staging drops), feed and error list.

    Inputs come from :func:`record_keys`."""
    tagged = (keys_1.select("k", F.lit(1).alias("side"), "errs")
              .unionByName(keys_2.select("k", F.lit(2).alias("side"), "errs")))
    return (tagged.groupBy("k", "side", "errs").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            .withColumn("e", F.array_size("errs")))


def merged_groups(groups: DataFrame) -> DataFrame:
    """``k, errors, rows, sources``: the merged rows of each key, grouped by error count.

    A key's feed 1 groups pair with its feed 2 groups (a handful of rows per key)."""
    staged = groups.filter(F.col("k").isNotNull())
    h1 = staged.filter(F.col("side") == 1).select("k", F.col("e").alias("e1"), F.col("n").alias("n1"))
    h2 = staged.filter(F.col("side") == 2).select("k", F.col("e").alias("e2"), F.col("n").alias("n2"))
    pairs = h1.join(h2, "k", "full_outer")
    sources = (F.when(F.col("n1").isNotNull() & F.col("n2").isNotNull(), F.lit(SOURCES_BOTH))
               .when(F.col("n1").isNotNull(), F.lit("source_1")).otherwise(F.lit("source_2")))
    return pairs.select(
        "k",
        (F.coalesce("e1", F.lit(0)) + F.coalesce("e2", F.lit(0))).cast("int").alias("errors"),
        (F.coalesce("n1", F.lit(1)) * F.coalesce("n2", F.lit(1))).cast("bigint").alias("rows"),
        sources.alias("sources"),
    )


def layer_counts(groups: DataFrame) -> DataFrame:
    """``layer, row_count`` for raw and staged feeds and the canonical table."""
    counted = groups.groupBy("side").agg(F.sum("n").alias("raw"),
                                         F.sum(F.when(F.col("k").isNotNull(), F.col("n"))).alias("staged"))
    # both feeds always get their rows, with 0 for a feed that holds no records
    sides = groups.sparkSession.range(1, 3).select(F.col("id").cast("int").alias("side"))
    per_side = sides.join(F.broadcast(counted), "side", "left").select(
        "side", F.coalesce(F.col("raw"), F.lit(0)).alias("raw"), "staged")
    canonical = merged_groups(groups).agg(F.sum("rows").alias("rows"))
    raw_and_staged = per_side.select(F.inline(F.array(
        F.struct(F.concat(F.lit("raw_source_"), F.col("side").cast("string")).alias("layer"),
                 F.col("raw").alias("row_count")),
        F.struct(F.concat(F.lit("stg_source_"), F.col("side").cast("string")).alias("layer"),
                 F.coalesce(F.col("staged"), F.lit(0)).alias("row_count")))))
    return raw_and_staged.unionByName(canonical.select(
        F.lit("people_canonical").alias("layer"), F.coalesce(F.col("rows"), F.lit(0)).alias("row_count"))).select(
        "layer", F.col("row_count").cast("bigint").alias("row_count"))


def provenance_distribution(groups: DataFrame) -> DataFrame:
    return (merged_groups(groups).groupBy("sources").agg(F.sum("rows").cast("bigint").alias("rows"))
            .orderBy(F.col("rows").desc(), "sources"))


def error_count_histogram(groups: DataFrame) -> DataFrame:
    return (merged_groups(groups).groupBy("errors").agg(F.sum("rows").cast("bigint").alias("rows"))
            .orderBy("errors"))


def repeated_keys(groups: DataFrame) -> DataFrame:
    """Keys with more than one merged row: ``linkedin_id, rows``."""
    return (merged_groups(groups).groupBy(F.col("k").alias("linkedin_id"))
            .agg(F.sum("rows").cast("bigint").alias("rows")).filter(F.col("rows") > 1))


def duplicate_keys(groups: DataFrame, limit: int = 10) -> DataFrame:
    return repeated_keys(groups).orderBy(F.col("rows").desc(), F.col("linkedin_id")).limit(limit)


def error_distribution(groups: DataFrame) -> DataFrame:
    """Occurrences per (field, error) over the merged rows' error lists.

    A feed 1 error of a key repeats once per feed 2 row of that key (once when there is
    none), and the other way round."""
    staged = groups.filter(F.col("k").isNotNull())
    per_key = (staged.groupBy("k")
               .agg(F.sum(F.when(F.col("side") == 1, F.col("n"))).alias("a"),
                    F.sum(F.when(F.col("side") == 2, F.col("n"))).alias("b")))
    entries = staged.filter(F.col("e") > 0).select("k", "side", "n", F.explode("errs").alias("x"))
    other = F.when(F.col("side") == 1, F.col("b")).otherwise(F.col("a"))
    weighted = entries.join(per_key, "k").select(
        F.col("x.field").alias("field"), F.col("x.error").alias("error"),
        (F.col("n") * F.coalesce(other, F.lit(1))).alias("occurrences"))
    return (weighted.groupBy("field", "error").agg(F.sum("occurrences").cast("bigint").alias("occurrences"))
            .orderBy(F.col("occurrences").desc(), "field", "error"))
