"""Jobs beyond the core merge: alternative history rules, cast checks, quarantine, the third feed,
sync comparisons, snapshots, clustered storage and reports. Each takes ``(spark, folder)``."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeloom import people
from mergeloom.functions import json as J
from mergeloom.functions.dates import utc_date
from mergeloom.operators import derive, feed3, identity, merge, quality, reports, sync
from mergeloom.operators import normalize as N
from mergeloom.operators.export import EXPORT_COLUMNS
from mergeloom.plans.context import FeedSet
from mergeloom.plans.merge_jobs import REFS
from mergeloom.session import TableStore, lasting_folder
from mergeloom.sources import documents, feeds, sinks

SNAPSHOT_ID = 1


# ---------------------------------------------------------------- alternative history rules

def dedupe_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per merged row, history entries kept once per shared id (feed 1 preferred), with counts."""
    c = FeedSet(spark, folder, merged=["experience", "education"]).matched
    exp = F.concat(F.coalesce("s1_experience", N.empty(N.EXPERIENCE)), F.coalesce("s2_experience", N.empty(N.EXPERIENCE)))
    edu = F.concat(F.coalesce("s1_education", N.empty(N.EDUCATION)), F.coalesce("s2_education", N.empty(N.EDUCATION)))
    kept_exp = derive.dedupe_by_id(exp, derive.shared_experience_id)
    kept_edu = derive.dedupe_by_id(edu, derive.shared_education_id)
    return c.select(*REFS, kept_exp.alias("x"), kept_edu.alias("d")).select(
        *REFS, F.array_size("x").cast("int").alias("n_experience"), F.array_size("d").cast("int").alias("n_education"),
        F.size(F.filter("x", lambda e: e["source_system"] == people.SOURCE_2)).cast("int").alias("from_source_2"))


def years_non_overlapping(spark: SparkSession, folder: str) -> DataFrame:
    """Years of experience of every merged row as the length of the union of its dated intervals."""
    fs = FeedSet(spark, folder, merged=["experience"])
    return fs.canonical.select(*REFS, derive.years_non_overlapping(F.col("experience"), fs.as_of).alias("years"))


def classify_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Title of the most recent dated job of every merged row and its category by the keyword rules."""
    c = FeedSet(spark, folder, merged=["experience"]).canonical
    return c.select(*REFS, derive.most_recent_title(F.col("experience")).alias("title")).withColumn(
        "primary_portfolio", derive.classify(F.col("title")))


# ---------------------------------------------------------------- checks and rejects

def checked_cast(spark: SparkSession, folder: str) -> DataFrame:
    """One row per numeric or timestamp value of a staged record that fails its cast, with the raw text."""
    fs = FeedSet(spark, folder)
    kept1 = fs.records1.filter(N.key_source_1(F.col("v")).isNotNull())
    kept2 = fs.unmoved_records2.filter(N.key_source_2(F.col("v")).isNotNull())
    return quality.checked_cast(kept1, people.SOURCE_1, ["linkedinConnections", "linkedinFollowers"],
                                ["lastUpdated"]).unionByName(
        quality.checked_cast(kept2, people.SOURCE_2, ["connections", "followers"]))


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines, files and null-key records, written as the table ``quarantine``; the
    rejected share of each feed is written beside it as ``quarantine_share``."""
    fs = FeedSet(spark, folder)
    rejects = quality.quarantine(feeds.feed1_parsed(fs.lines), fs.files.select(
        "file_name", "content", feeds.file_array("content").alias("records")),
        fs.records1, fs.unmoved_records2, N.key_source_1(F.col("v")), N.key_source_2(F.col("v")))
    store = TableStore(spark)
    stored = store.save(rejects, "quarantine")
    inputs = (fs.lines.filter(~F.col("line").rlike(feeds.BLANK_LINE))
              .agg(F.lit(people.SOURCE_1).alias("source_system"), F.count(F.lit(1)).alias("inputs"))
              .unionByName(fs.files.agg(F.lit(people.SOURCE_2).alias("source_system"),
                                        F.count(F.lit(1)).alias("inputs"))))
    store.save(quality.rejected_share(stored, inputs), "quarantine_share")
    return stored


# ---------------------------------------------------------------- third feed

def resolve_latest_non_null(spark: SparkSession, folder: str) -> DataFrame:
    """Each slug's current profile from the third feed's update log: per field the newest non-null value."""
    return feed3.resolve_latest_non_null(FeedSet(spark, folder).feed3)


def merge_n_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The merged rows of feeds 1 and 2 joined with the third feed on the slug, with priority 1, 2, 3."""
    fs = FeedSet(spark, folder, merged=["identity", "social_metrics"])
    keys = fs.stored_staged1.select("linkedin_id").unionByName(fs.stored_staged2.select("linkedin_id")).distinct()
    return feed3.merge_with_feed3(fs.matched, feed3.resolve_latest_non_null(fs.feed3), keys)


def identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Slugs linked transitively through shared member ids across the three feeds."""
    fs = FeedSet(spark, folder)
    store = TableStore(spark)
    pairs = store.save(_identity_pairs(fs), "identity_pairs")
    edges = pairs.filter(F.col("member").isNotNull())
    rounds = itertools.count()
    return feed3.identity_components(edges, pairs.select("slug"),
                                     lambda df: store.save(df, f"identity_labels_{next(rounds)}"))


def _identity_pairs(fs: FeedSet) -> DataFrame:
    v = F.col("v")
    s1 = fs.records1.select(J.string(v, "linkedinID").alias("slug"),
                            identity.member_id(J.string(v, "linkedinNumID")).alias("member"))
    s2 = fs.unmoved_records2.select(J.string(v, "linkedin_id").alias("slug"),
                                    identity.member_id(J.string(v, "linkedin_num_id")).alias("member"))
    s3 = fs.feed3.select(F.col("profile_slug").alias("slug"), F.col("member_num_id").cast("string").alias("member"))
    return s1.unionByName(s2).unionByName(s3).filter(F.col("slug").isNotNull() & (F.col("slug") != "")).distinct()


def slug_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Slugs ending in -old with the smallest current slug that shares their member id, across all feeds."""
    return feed3.slug_renames(_identity_pairs(FeedSet(spark, folder)))


def field_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often the two feeds disagree on each field for people found in both."""
    return merge.field_disagreement(FeedSet(spark, folder, merged=["identity", "location", "social_metrics"]).matched)


# ---------------------------------------------------------------- sync with the serving store

def _export(fs: FeedSet) -> DataFrame:
    return fs.export.select(*EXPORT_COLUMNS)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Documents added, removed or changed between the last sync and the current export."""
    fs = FeedSet(spark, folder)
    return sync.snapshot_diff(_export(fs), fs.synced)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The export checked against fixed quality rules and the size of the last sync, one row per rule."""
    fs = FeedSet(spark, folder, merged=["identity"])
    return sync.quality_gate(_export(fs), fs.synced)


def write_snapshot(spark: SparkSession, folder: str, snapshot_id: int = SNAPSHOT_ID, keep: int = 7) -> DataFrame:
    """Write the export as ``snapshot_id``, log it, and repoint the view ``firestore_export_current``
    only when every quality-gate rule passes. Returns this run's log row."""
    fs = FeedSet(spark, folder)
    store = TableStore(spark)
    export = store.save(_export(fs), "firestore_export")
    gate = sync.quality_gate(export, fs.synced)
    passed = gate.agg(F.bool_and("passed").alias("ok")).collect()[0]["ok"]
    snapshots = sinks.SnapshotStore(spark, lasting_folder(spark, "snapshots", folder), keep=keep)
    row = snapshots.write(export, snapshot_id, fs.as_of, promote=bool(passed))
    snapshots.publish_current("firestore_export_current")
    return row


def triage_record_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Previously synced documents missing from the export: overall, by country and by feed."""
    fs = FeedSet(spark, folder, merged=[])
    return sync.triage_record_loss(_export(fs), fs.synced)


def delta_export(spark: SparkSession, folder: str, batch_size: int = 500) -> DataFrame:
    """Export rows that are new or changed since the last sync, numbered into batches of
    ``batch_size``; each batch is written as its own folder for parallel upload, and read back from there."""
    fs = FeedSet(spark, folder)
    store = TableStore(spark)
    selected = store.save(sync.changed_rows(_export(fs), fs.synced).select("doc_id", "sync_hash"), "delta_rows")
    batched = sync.delta_batches(sync.number_rows(selected), batch_size).select("doc_id", "sync_hash", "batch")
    path = store.path("delta_batches")
    sinks.write_batches(batched, path)
    return spark.read.schema(batched.schema).parquet(path)


def sync_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the document store in line with the export and return its documents.

    New and changed documents are written and vanished ones deleted, in batches of at most 500; a run that was stopped
    is finished first. ``sync_report`` tells how many were written, deleted and left alone, and
    ``export_rows_without_id`` holds the rows that name no document."""
    fs = FeedSet(spark, folder)
    rows = fs.store.save(fs.export.select("source_1_ref", "source_2_ref", "doc_id", *documents.VALUES), "export_rows", publish=False)
    fs.store.save(rows.filter("doc_id IS NULL OR doc_id = ''"), "export_rows_without_id")
    target = documents.DocumentStore(spark, lasting_folder(spark, "documents", folder), fs.synced)
    target.deliver()
    planned = fs.store.save(target.plan(sync.newest_rows(rows), fs.as_of), "sync_plan", publish=False)
    fs.store.save(planned.groupBy("action").agg(F.count("*").alias("documents")), "sync_report")
    target.queue(planned)
    target.deliver()
    return target.current()


# ---------------------------------------------------------------- storage and reports

def write_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows with derived fields, stored partitioned by merge date and ordered by slug;
    returns rows per stored partition, read back from the files."""
    fs = FeedSet(spark, folder)
    path = fs.store.path("people_canonical_clustered")
    # stored first: finding the ranges reads the rows once more, and must not merge them again
    sinks.write_clustered(fs.store.save(fs.derived, "people_canonical"), path, utc_date(F.col("provenance.last_merged_at")))
    stored = spark.read.parquet(path)
    return stored.groupBy("merge_date").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def enrich_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Feed 2 history entries with feed 1's most common industry and size for the same company name."""
    fs = FeedSet(spark, folder)
    v = F.col("v")
    kept = fs.unmoved_records2.filter(N.key_source_2(v).isNotNull())
    entries = kept.select("file_name", "record_index", F.posexplode(N._variants(v, "experience")).alias("i", "x"))
    entries = entries.select("file_name", "record_index", F.col("i").cast("int").alias("entry_index"),
                             J.string(F.col("x"), "company").alias("company_name"))
    return reports.enrich_entries(entries, reports.company_facts(fs.records1)).select(
        "file_name", "record_index", "entry_index", "company_name", "industry", "company_size")


def portfolio_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Exported rows and distinct people per country and job category."""
    return reports.portfolio_by_country(_export(FeedSet(spark, folder, merged=["identity", "location"])))


def tenure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Count, median and 90th percentile of years of experience per job category."""
    return reports.tenure_quantiles(_export(FeedSet(spark, folder, merged=["identity", "experience"])))


def company_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct current and former people per company over the merged histories."""
    return reports.company_headcount(FeedSet(spark, folder, merged=["experience"]).canonical)


def profile_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Staged feed 1 rows by the age of their last update at the run time."""
    fs = FeedSet(spark, folder)
    return reports.profile_freshness(fs.staged1, fs.as_of)


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Feed 2 deliveries per UTC day: files, broken files, records and files that arrived out of name order."""
    return reports.delivery_report(feeds.file_load_counts(FeedSet(spark, folder).files))
