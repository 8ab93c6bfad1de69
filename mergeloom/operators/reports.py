"""Reports over exported people, merged histories and deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergeloom.functions import json as J
from mergeloom.functions.dates import ts_literal

MICROS_PER_DAY = 86_400_000_000
FRESHNESS_BUCKETS = [(30, "under_30"), (90, "30_89"), (180, "90_179"), (365, "180_364")]


def portfolio_by_country(export: DataFrame) -> DataFrame:
    """Rows and distinct people per (country, category); null country is its own group."""
    return export.groupBy("location_country", "primary_portfolio").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("linkedin_id").cast("bigint").alias("people"))


def tenure_quantiles(export: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of years per category.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most n/accuracy)
    and returns values that occur in the group."""
    dated = export.filter(F.col("years_of_experience").isNotNull())
    q = F.percentile_approx("years_of_experience", [0.5, 0.9], accuracy)
    return dated.groupBy("primary_portfolio").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")).select(
        "primary_portfolio", "n", F.get("q", 0).cast("double").alias("p50"), F.get("q", 1).cast("double").alias("p90"))


def company_headcount(canonical: DataFrame) -> DataFrame:
    """Distinct people per company with a current entry, and with only former entries there."""
    entries = canonical.select("linkedin_id", F.explode("experience").alias("e")).select(
        "linkedin_id", F.col("e.company_name").alias("company_name"), F.col("e.is_current").alias("is_current"))
    per_person = (entries.filter(F.col("company_name").isNotNull() & (F.col("company_name") != ""))
                  .groupBy("company_name", "linkedin_id")
                  .agg(F.max(F.coalesce(F.col("is_current"), F.lit(False))).alias("any_current"),
                       F.max(F.col("is_current") == F.lit(False)).alias("any_former")))
    return per_person.groupBy("company_name").agg(
        F.count_if("any_current").cast("bigint").alias("current_people"),
        F.count_if(F.coalesce(F.col("any_former"), F.lit(False)) & ~F.col("any_current")).cast("bigint")
        .alias("former_people"))


def freshness_bucket(last_updated: Column, as_of: datetime) -> Column:
    """'under_30' ... '365_plus' by whole days from ``last_updated`` to ``as_of``; 'future' and 'unknown'."""
    age = F.floor((F.unix_micros(ts_literal(as_of)) - F.unix_micros(last_updated)) / MICROS_PER_DAY)
    chain = F.when(last_updated.isNull(), F.lit("unknown")).when(age < 0, F.lit("future"))
    for limit, name in FRESHNESS_BUCKETS:
        chain = chain.when(age < limit, F.lit(name))
    return chain.otherwise(F.lit("365_plus"))


def profile_freshness(staged: DataFrame, as_of: datetime) -> DataFrame:
    return staged.groupBy(freshness_bucket(F.col("last_updated"), as_of).alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))


def earlier_maximum(rows: DataFrame, order: str, value: str, buckets: int) -> DataFrame:
    """Per distinct ``order`` value, the maximum ``value`` over rows with a strictly smaller ``order``.

    A distributed prefix scan: quantile bounds of ``order`` (``buckets`` - 1 values from a
    bounded sketch) split the rows into buckets; each bucket's running maximum is a window
    over that bucket alone, and the maxima of all earlier buckets come from one row per
    bucket. Returns ``order, earlier_max``."""
    per_key = rows.groupBy(order).agg(F.max(value).alias("key_max"))
    micros = F.unix_micros(F.col(order))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = per_key.agg(F.percentile_approx(micros, probs, 10_000).alias("b")).first()["b"] if probs else []
    bounds = sorted(set(bounds or []))
    bucket = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>"), lambda b: b < micros)) \
        if bounds else F.lit(0)
    keyed = per_key.withColumn("bucket", bucket)
    bucket_max = keyed.groupBy("bucket").agg(F.max("key_max").alias("bucket_max"))
    # one row per bucket: the window and the broadcast are bounded by ``buckets``
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = bucket_max.select("bucket", F.max("bucket_max").over(before).alias("prior_max"))
    within = Window.partitionBy("bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    running = keyed.withColumn("running", F.max("key_max").over(within))
    return running.join(F.broadcast(prior), "bucket").select(
        order, F.greatest(F.col("prior_max"), F.col("running")).alias("earlier_max"))


def delivery_report(file_counts: DataFrame, buckets: int | None = None) -> DataFrame:
    """Per UTC delivery date: files, broken files, records and files that arrived out of name order.

    A file is out of order when a strictly earlier delivery had a larger name."""
    buckets = buckets or file_counts.sparkSession.sparkContext.defaultParallelism
    earlier = earlier_maximum(file_counts, "delivered_at", "file_name", buckets)
    flagged = file_counts.join(earlier, "delivered_at").withColumn(
        "late", F.coalesce(F.col("file_name") < F.col("earlier_max"), F.lit(False)))
    return flagged.groupBy(F.to_date("delivered_at").alias("delivery_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.count_if("failed").cast("bigint").alias("broken"),
        F.sum(F.coalesce(F.col("loaded_rows"), F.lit(0))).cast("bigint").alias("records"),
        F.count_if("late").cast("bigint").alias("out_of_order"))


def company_facts(records1: DataFrame) -> DataFrame:
    """Per feed 1 company name, the (industry, size) pair seen most often.

    Pairs with a null part rank below complete pairs; ties go to the smaller industry, then
    size. Pair counts are a partial aggregate, the pick a ``min_by`` per name."""
    companies = records1.select(F.explode(F.coalesce(J.array(F.col("v"), "experienceList"),
                                                     F.array().cast("array<variant>"))).alias("c"))
    pairs = companies.select(
        J.string(F.col("c"), "companyName").alias("company_name"),
        J.string(F.col("c"), "companyIndustry").alias("industry"),
        J.integer(F.col("c"), "companySize").alias("company_size"),
    ).filter(F.col("company_name").isNotNull())
    counted = pairs.groupBy("company_name", "industry", "company_size").agg(F.count(F.lit(1)).alias("n"))
    rank = F.struct((F.col("industry").isNull() | F.col("company_size").isNull()).alias("incomplete"),
                    (-F.col("n")).alias("neg_n"), F.col("industry"), F.col("company_size"))
    best = counted.groupBy("company_name").agg(
        F.min_by(F.struct("industry", "company_size"), rank).alias("best"))
    return best.select("company_name", "best.industry", "best.company_size")


def enrich_entries(entries: DataFrame, facts: DataFrame) -> DataFrame:
    """Feed 2 history entries with the facts of the exactly equal company name (null when none)."""
    return entries.join(facts, "company_name", "left")
