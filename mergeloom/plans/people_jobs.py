"""Jobs about people rather than records. Each takes ``(spark, folder)``."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeloom.functions import json as J
from mergeloom.operators import careers, erasure, history, identity, network
from mergeloom.operators import normalize as N
from mergeloom.operators.merge import CANONICAL_STRUCTS
from mergeloom.plans import extra_jobs
from mergeloom.plans.context import FeedSet
from mergeloom.plans.merge_jobs import REFS
from mergeloom.session import lasting_folder
from mergeloom.sources import catalog


def _checkpoint(fs: FeedSet, name: str):
    """Stores a step's rows and returns them as read from there."""
    steps = itertools.count()
    return lambda df: fs.store.save(df, f"{name}_{next(steps)}", publish=False)


def _records_by_person(fs: FeedSet, fields: list[str] | None = None, experience_2=N.parse_experience) -> DataFrame:
    """Every record with its person; with ``fields``, only these beside what names the record."""
    records = identity.person_records(fs.records1, fs.unmoved_records2, fs.feed3, experience_2)
    if fields is not None:
        records = records.select("source_system", "record_ref", "slug", "member", "age", *fields)
    checkpoint = _checkpoint(fs, "persons")
    return checkpoint(identity.assign_persons(checkpoint(records), checkpoint))


def _published(fs: FeedSet, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the lasting table ``name``, in place of what it was."""
    path = f"{lasting_folder(fs.spark, name, fs.folder)}/{fs.store.root.rsplit('/', 1)[-1]}"
    df.write.mode("errorifexists").parquet(path)
    catalog.publish_table(fs.spark, name, path)
    return fs.spark.read.parquet(path)


def consolidate_people(spark: SparkSession, folder: str) -> DataFrame:
    """Each person once, with the newest known value of every field from all three feeds, published as the table
    ``people_consolidated``."""
    fs = FeedSet(spark, folder)
    return _published(fs, identity.consolidate_people(_records_by_person(fs)), "people_consolidated")


def probable_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of people without a common slug or member id who have the same name and much the same career."""
    fs = FeedSet(spark, folder)
    return identity.probable_duplicates(_records_by_person(fs), _checkpoint(fs, "jobs"))


def merge_with_identity(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical merge by person instead of by exact slug, published as the table ``people_by_identity``; keys
    of several rows are stored beside it as ``people_by_identity_repeated``."""
    fs = FeedSet(spark, folder)
    merged = identity.merge_by_person(fs.stored_staged1, fs.stored_staged2, extra_jobs.identity_components(spark, folder),
                                      fs.as_of)
    flat = N.flatten_structs(merged, CANONICAL_STRUCTS)
    rest = [c for c in flat.columns if c not in (*REFS, "component_id", "canonical_id", "linkedin_id")]
    stored = _published(fs, flat.select(*REFS, "component_id", "canonical_id", "linkedin_id", *rest), "people_by_identity")
    fs.store.save(stored.groupBy("component_id").agg(F.count("*").alias("rows")).filter("rows > 1"),
                  "people_by_identity_repeated")
    return stored


def fill_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Feed 2's records with the country and region they lack, learned from feed 1's location hierarchy."""
    fs = FeedSet(spark, folder)
    v = F.col("v")
    places1 = fs.records1.select(N.key_source_1(v).alias("linkedin_id"), N.location_source_1(v).alias("l")).filter(
        "linkedin_id IS NOT NULL").select("linkedin_id", "l.country", "l.region", "l.locality")
    places2 = fs.unmoved_records2.select("file_name", "record_index", N.key_source_2(v).alias("linkedin_id"),
                                         N.location_source_2(v).alias("l")).filter("linkedin_id IS NOT NULL").select(
        "file_name", "record_index", "linkedin_id", "l.country_code", "l.locality")
    places1, places2 = (fs.store.save(df, name, publish=False) for df, name in ((places1, "places_1"), (places2, "places_2")))
    return careers.fill_locations(places1, places2).drop("linkedin_id")


def talent_flow(spark: SparkSession, folder: str) -> DataFrame:
    """How many people moved from each company to each next one."""
    return careers.talent_flow(FeedSet(spark, folder).both_staged())


def career_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's jobs from both feeds, every job once, those inside feed 2's grouped entries included."""
    return history.career_history(_records_by_person(FeedSet(spark, folder), ["experience"], N.parse_positions))


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of each person at any past time, published as the table ``people_history``."""
    fs = FeedSet(spark, folder)
    return _published(fs, history.profile_history(_records_by_person(fs, history.STATE), _checkpoint(fs, "states")), "people_history")


def profile_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile's place in the network of profiles viewed together, those included that no feed has yet."""
    fs = FeedSet(spark, folder)
    checkpoint, v = _checkpoint(fs, "ranks"), F.col("v")
    viewed = checkpoint(fs.unmoved_records2.select(N.key_source_2(v).alias("slug"), F.array_distinct(F.transform(
        F.coalesce(J.array(v, "people_also_viewed"), N.empty("variant")),
        lambda p: F.substring_index(J.string(p, "profile_link"), "/", -1))).alias("targets")))
    own = viewed.filter("slug != ''").select("slug")
    links = checkpoint(viewed.filter("slug != ''").select("slug", F.explode("targets").alias("target")).filter(
        "target != '' AND target != slug").distinct())
    known = own.unionByName(fs.records1.select(N.key_source_1(v).alias("slug"))).unionByName(
        fs.feed3.select(F.col("profile_slug").alias("slug"))).distinct().withColumn("known", F.lit(True))
    scores = network.page_rank(links, own.unionByName(links.select(F.col("target").alias("slug"))).distinct(), checkpoint)
    linked = links.groupBy(F.col("target").alias("slug")).agg(F.count("*").alias("n"))
    return scores.join(linked, "slug", "left").join(known, "slug", "left").select(
        "slug", F.coalesce("n", F.lit(0)).cast("bigint").alias("in_links"), F.coalesce("known", F.lit(False)).alias("in_feeds"), "score")


def erase_withdrawn_people(spark: SparkSession, folder: str) -> DataFrame:
    """Erase everyone whose profile was withdrawn; returns what was erased.

    The four tables are written without them to a new folder that every job can read, ``erased`` under the run's
    folder, with ``unreadable`` beside it for lines and files that can't be searched. Published tables of people are
    replaced by ones without them. Files of the former tables are left to the storage's retention."""
    fs = FeedSet(spark, folder)
    withdrawn = fs.store.save(erasure.withdrawn_records(_records_by_person(fs, []), fs.feed3), "withdrawn", publish=False)
    gone = fs.store.save(erasure.erased(withdrawn, fs.synced), "erased_records")
    target = fs.store.folder("erased")
    for name, table in {
        "feed1_lines": erasure.without(fs.lines, "line_id", gone, "feed1_lines"),
        "feed2_files": erasure.files_without(fs.files, gone),
        "feed3_records": erasure.without(fs.feed3, "record_id", gone, "feed3_records"),
        "synced_docs": erasure.without(fs.synced, "doc_id", gone, "synced_docs"),
        "unreadable": erasure.unreadable(fs.lines, fs.files),
    }.items():
        table.write.mode("errorifexists").parquet(f"{target}/{name}.parquet")
    people = withdrawn.select("person_id").distinct()
    for name in ("people_consolidated", "people_history"):
        if catalog.is_published(spark, name):
            _published(fs, catalog.table(spark, name).join(people, "person_id", "left_anti"), name)
    return gone
