"""Ready-made jobs over a folder of feed tables: reading, staging, merging, deriving, exporting, auditing.

Each job takes ``(spark, folder)`` where ``folder`` holds the raw tables as
``<name>.parquet`` and returns a DataFrame with the columns documented on the job.
Jobs whose purpose includes writing (staged, canonical, derived tables) write into a
new run folder under the session's shared folder (see :class:`mergeloom.session.TableStore`)
and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeloom import people
from mergeloom.functions import json as J
from mergeloom.functions.text import collapse_whitespace, strip_whitespace
from mergeloom.operators import audit, derive, merge_stats, normalize as N
from mergeloom.operators.export import EXPORT_COLUMNS, last_modified as last_modified_of
from mergeloom.operators.merge import CANONICAL_COLUMNS, CANONICAL_STRUCTS
from mergeloom.plans.context import FeedSet
from mergeloom.session import TableStore
from mergeloom.sources import feeds, sinks

REFS = ["source_1_ref", "source_2_ref"]


def _staged_output(df: DataFrame) -> DataFrame:
    return N.flatten_structs(df.select(*N.STAGED_COLUMNS), N.STAGED_STRUCTS)


def _canonical_output(df: DataFrame) -> DataFrame:
    return N.flatten_structs(df.select(*CANONICAL_COLUMNS), CANONICAL_STRUCTS)


# ---------------------------------------------------------------- reading

def read_jsonl(spark: SparkSession, folder: str, max_bad_lines: int = 1000) -> DataFrame:
    """Feed 1 lines with a fixed field set; bad lines skipped, failing beyond ``max_bad_lines``.

    Columns: line_id, source_id, linkedin_id, full_name, last_updated, connections, followers, companies.
    """
    fs = FeedSet(spark, folder)
    records, obs = feeds.feed1_records_checked(fs.lines, max_bad_lines)
    v = F.col("v")
    out = records.select(
        "line_id",
        J.string(v, "id").alias("source_id"),
        J.string(v, "linkedinID").alias("linkedin_id"),
        J.string(v, "fullName").alias("full_name"),
        J.string(v, "lastUpdated").alias("last_updated"),
        J.integer(v, "linkedinConnections").alias("connections"),
        J.integer(v, "linkedinFollowers").alias("followers"),
        J.array_size(v, "experienceList").alias("companies"),
    )
    stored = TableStore(spark).save(out, "raw_source_1", publish=False)
    feeds.enforce_budget(obs, max_bad_lines)
    return TableStore.publish(stored, "raw_source_1")


def read_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per feed 2 record: file_name, record_index, linkedin_id, name, position, experience_entries."""
    r = FeedSet(spark, folder).unmoved_records2
    v = F.col("v")
    return r.select(
        "file_name", "record_index",
        J.string(v, "linkedin_id").alias("linkedin_id"),
        J.string(v, "name").alias("name"),
        J.string(v, "position").alias("position"),
        J.array_size(v, "experience").alias("experience_entries"),
    )


def read_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed 2 record as JSON text: file_name, record_index, json_line."""
    return feeds.raw_record_lines(FeedSet(spark, folder).files)


def extract_json_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Feed 2's text fields read as text, counts cast safely, and array sizes."""
    r = FeedSet(spark, folder).unmoved_records2
    v = F.col("v")
    text_fields = ["name", "first_name", "last_name", "position", "about", "location", "city", "country_code"]
    return r.select(
        "file_name", "record_index",
        J.text(v, "linkedin_id").alias("linkedin_id"),
        J.text(v, "id").alias("source_id"),
        *[J.text(v, f).alias(f) for f in text_fields],
        J.integer_text(v, "connections").alias("connections"),
        J.integer_text(v, "followers").alias("followers"),
        J.array_size(v, "experience").alias("n_experience"),
        J.array_size(v, "education").alias("n_education"),
        J.array_size(v, "certifications").alias("n_certifications"),
    )


# ---------------------------------------------------------------- staging components

def tag_errors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per normalization error of every parsed record (null keys included), in rule order."""
    fs = FeedSet(spark, folder)
    errs = (fs.records1.select(F.lit(people.SOURCE_1).alias("source_system"), "record_ref",
                               N.errors_source_1(F.col("v")).alias("errs"))
            .unionByName(fs.unmoved_records2.select(F.lit(people.SOURCE_2).alias("source_system"), "record_ref",
                                            N.errors_source_2(F.col("v")).alias("errs"))))
    return errs.select("source_system", "record_ref", F.posexplode("errs").alias("error_index", "e")).select(
        "source_system", "record_ref", (F.col("error_index") + 1).cast("int").alias("error_index"),
        F.col("e.field").alias("field"), F.col("e.error").alias("error"), F.col("e.raw_value").alias("raw_value"))


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Records, kept and dropped per feed, where a key that is null, absent or not a string is dropped."""
    fs = FeedSet(spark, folder)

    def counts(records: DataFrame, source: str, key) -> DataFrame:
        k = key(F.col("v"))
        return records.agg(
            F.lit(source).alias("source_system"),
            F.count(F.lit(1)).cast("bigint").alias("records"),
            F.count_if(k.isNotNull()).cast("bigint").alias("kept"),
            F.count_if(k.isNull()).cast("bigint").alias("dropped"),
        )

    return counts(fs.records1, people.SOURCE_1, N.key_source_1).unionByName(
        counts(fs.unmoved_records2, people.SOURCE_2, N.key_source_2))


def clean_names(spark: SparkSession, folder: str) -> DataFrame:
    """Feed 2 names: whitespace runs collapsed and trimmed for the full name, first and last only trimmed."""
    r = FeedSet(spark, folder).unmoved_records2
    v = F.col("v")
    raw = J.text(v, "name")
    return r.select(
        "file_name", "record_index", raw.alias("raw_name"), collapse_whitespace(raw).alias("full_name"),
        strip_whitespace(J.text(v, "first_name")).alias("first_name"),
        strip_whitespace(J.text(v, "last_name")).alias("last_name"),
    )


def build_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Identity fields and the one-entry lineage of every staged record of both feeds."""
    s = FeedSet(spark, folder).both_staged()
    lin = F.get(F.col("identity_sources"), 0)
    return s.select(
        "source_system", "record_ref",
        *[F.col("identity")[f].alias(f) for f in ["full_name", "first_name", "last_name", "headline", "about"]],
        lin["full_name"].alias("lineage_full_name"), lin["headline"].alias("lineage_headline"),
        lin["about"].alias("lineage_about"), lin["last_updated"].alias("lineage_last_updated"),
    )


def normalize_location(spark: SparkSession, folder: str) -> DataFrame:
    """Location of every staged record of both feeds: display text, country, region, locality, country code and location ids."""
    s = FeedSet(spark, folder).both_staged()
    return s.select("source_system", "record_ref", "location.*")


def build_social_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Connections, followers and their observation time for every staged record of both feeds."""
    s = FeedSet(spark, folder).both_staged()
    return s.select("source_system", "record_ref", "social_metrics.*")


def flatten_positions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per feed 1 position with its company and position indexes."""
    fs = FeedSet(spark, folder)
    v = F.col("v")
    kept = fs.records1.filter(N.key_source_1(v).isNotNull())
    companies = kept.select("line_id", "v", F.posexplode(N._variants(v, "experienceList")).alias("ci", "company"))
    positions = companies.select(
        "line_id", "ci", "company", F.posexplode(N._variants(F.col("company"), "positionList")).alias("pi", "p"))
    e = N.position_entry(F.col("company"), F.col("p"))
    return positions.select(
        "line_id", F.col("ci").cast("int").alias("company_index"), F.col("pi").cast("int").alias("position_index"),
        e.alias("e")).select(
        "line_id", "company_index", "position_index", "e.experience_id", "e.company_name",
        "e.company_linkedin_id", "e.title", "e.start_date", "e.end_date", "e.location", "e.description",
        "e.is_current")


def parse_experience(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of every kept feed 2 record's experience array."""
    fs = FeedSet(spark, folder)
    v = F.col("v")
    kept = fs.unmoved_records2.filter(N.key_source_2(v).isNotNull())
    rows = kept.select("file_name", "record_index", F.posexplode(N._variants(v, "experience")).alias("i", "x"))
    return rows.select("file_name", "record_index", F.col("i").cast("int").alias("entry_index"),
                       N.experience_entry(F.col("x")).alias("e")).select(
        "file_name", "record_index", "entry_index", "e.experience_id", "e.company_name", "e.company_linkedin_id",
        "e.title", "e.start_date", "e.end_date", "e.location", "e.description", "e.is_current")


def normalize_education(spark: SparkSession, folder: str) -> DataFrame:
    """One row per education entry of every staged record of both feeds, with its deterministic id."""
    fs = FeedSet(spark, folder)
    v = F.col("v")
    e1 = fs.records1.filter(N.key_source_1(v).isNotNull()).select(
        F.lit(people.SOURCE_1).alias("source_system"), "record_ref",
        F.posexplode(N.education_source_1(v)).alias("entry_index", "e"))
    e2 = fs.unmoved_records2.filter(N.key_source_2(v).isNotNull()).select(
        F.lit(people.SOURCE_2).alias("source_system"), "record_ref",
        F.posexplode(N.education_source_2(v)).alias("entry_index", "e"))
    return e1.unionByName(e2).select(
        "source_system", "record_ref", F.col("entry_index").cast("int").alias("entry_index"),
        "e.education_id", "e.institution_name", "e.degree", "e.field_of_study", "e.start_date", "e.end_date")


def parse_certifications(spark: SparkSession, folder: str) -> DataFrame:
    """One row per certification of every staged feed 2 record: title, issuer and credential id."""
    fs = FeedSet(spark, folder)
    v = F.col("v")
    rows = fs.unmoved_records2.filter(N.key_source_2(v).isNotNull()).select(
        "file_name", "record_index", F.posexplode(N.parse_certifications(v)).alias("entry_index", "c"))
    return rows.select("file_name", "record_index", F.col("entry_index").cast("int").alias("entry_index"),
                       "c.title", "c.issuing_org", "c.issue_date", "c.credential_id")


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Skills, certification count and the seven signal flags of every staged record, as padded to the shared schema."""
    s = FeedSet(spark, folder).both_staged()
    return N.flatten_structs(s.select(
        "source_system", "record_ref", "skills",
        F.array_size("certifications").cast("int").alias("certifications_count"), "computed_signals"),
        ["computed_signals"])


def classify_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Job category of every staged record from the keyword rules over its headline."""
    s = FeedSet(spark, folder).both_staged()
    return s.select("source_system", "record_ref", F.col("identity.headline").alias("headline"),
                    derive.classify_headline(F.col("identity.headline")).alias("primary_portfolio"))


def years_of_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Years of experience of every staged record: the plain sum of its dated history spans up to the run date."""
    fs = FeedSet(spark, folder)
    return fs.both_staged().select("source_system", "record_ref",
                                   derive.years_of_experience(F.col("experience"), fs.as_of)
                                   .alias("years_of_experience"))


# ---------------------------------------------------------------- staging, merge, derive, export

def stage_source_1(spark: SparkSession, folder: str, max_bad_lines: int = 1000) -> DataFrame:
    """Staged feed 1 (flattened structs), written as the table ``stg_source_1``."""
    fs = FeedSet(spark, folder)
    records, obs = feeds.feed1_records_checked(fs.lines, max_bad_lines)
    stored = TableStore(spark).save(N.stage_source_1(records), "stg_source_1", publish=False)
    feeds.enforce_budget(obs, max_bad_lines)
    return _staged_output(TableStore.publish(stored, "stg_source_1"))


def stage_source_2(spark: SparkSession, folder: str) -> DataFrame:
    """Staged feed 2 (flattened structs) stamped with the run time, written as ``stg_source_2``."""
    fs = FeedSet(spark, folder)
    stored = TableStore(spark).save(fs.staged2, "stg_source_2")
    return _staged_output(stored)


def merge_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows (flattened), written as ``people_canonical``; keys occurring more than once are
    written beside it as ``canonical_duplicate_keys``."""
    fs = FeedSet(spark, folder)
    store = TableStore(spark)
    stored = store.save(fs.canonical, "people_canonical")
    store.save(audit.repeated_keys(stored), "canonical_duplicate_keys")
    return _canonical_output(stored)


def derive_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Category, years and method label per canonical row; the canonical table is stored again with them."""
    fs = FeedSet(spark, folder)
    stored = TableStore(spark).save(fs.derived, "people_canonical")
    return stored.select("canonical_id", "linkedin_id", "derived_fields.*")


def export_view(spark: SparkSession, folder: str) -> DataFrame:
    """The 23-column serving view, published as the session view ``firestore_export``."""
    fs = FeedSet(spark, folder)
    return sinks.publish_view(fs.export.select(*EXPORT_COLUMNS), "firestore_export")


# ---------------------------------------------------------------- merge components

def match_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The merged rows of both staged feeds, named by their source references, with key and hashed canonical id."""
    return FeedSet(spark, folder, merged=[]).canonical.select(*REFS, "linkedin_id", "canonical_id")


def resolve_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Identity and location fields of every merged row, feed 1 first unless null."""
    c = FeedSet(spark, folder, merged=["identity", "location"]).canonical
    return c.select(*REFS, "identity.*", "location.display_string", "location.locality", "location.country_code",
                    "location.country", "location.region", "location.location_ids")


def resolve_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Connections and followers of every merged row, by observation time."""
    return FeedSet(spark, folder, merged=["social_metrics"]).canonical.select(*REFS, "social_metrics.*")


def concat_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Identity lineage and normalization errors of every merged row, feed 1 first, duplicates kept."""
    columns = ["identity_sources", "normalization_errors"]
    return FeedSet(spark, folder, merged=columns).canonical.select(*REFS, *columns)


def union_distinct_structs(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and counts of the history entries kept by the distinct union of both feeds."""
    c = FeedSet(spark, folder, merged=["experience", "education"]).canonical
    return c.select(
        *REFS,
        F.array_sort(F.transform("experience", lambda e: e["experience_id"])).alias("experience_ids"),
        F.array_sort(F.transform("education", lambda e: e["education_id"])).alias("education_ids"),
        F.array_size("experience").cast("int").alias("n_experience"),
        F.array_size("education").cast("int").alias("n_education"),
    )


def union_skills(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted, case-sensitive distinct skills of every merged row."""
    return FeedSet(spark, folder, merged=["skills"]).canonical.select(*REFS, "skills")


def carry_exclusive(spark: SparkSession, folder: str) -> DataFrame:
    """Certification count from feed 2 and the seven signals from feed 1 of every merged row."""
    c = FeedSet(spark, folder, merged=["certifications", "computed_signals"]).canonical
    return N.flatten_structs(c.select(*REFS, F.array_size("certifications").cast("int").alias("certifications_count"),
                                      "computed_signals"), ["computed_signals"])


def build_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Contributing feeds, their ids and timestamps, merge times, version and document id of every merged row."""
    c = FeedSet(spark, folder, merged=["source_id", "last_updated"]).canonical
    return c.select(*REFS, "provenance.*", F.col("sync_metadata.firestore_doc_id").alias("firestore_doc_id"))


def last_modified(spark: SparkSession, folder: str) -> DataFrame:
    """Last-modified time of every merged row: the latest of both feed timestamps and the merge time."""
    c = FeedSet(spark, folder, merged=["last_updated"]).canonical
    return c.select(*REFS, last_modified_of(F.col("provenance")).alias("last_modified_at"))


def sync_hash(spark: SparkSession, folder: str) -> DataFrame:
    """The change hash of every exported row."""
    return FeedSet(spark, folder).export.select(*REFS, "sync_hash")


# ---------------------------------------------------------------- audits

def validate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Records and null key, name, timestamp and experience counts of each raw feed."""
    fs = FeedSet(spark, folder)
    return audit.validate_source(fs.records1, people.SOURCE_1, "linkedinID", "fullName", "experienceList",
                                 "lastUpdated").unionByName(
        audit.validate_source(fs.unmoved_records2, people.SOURCE_2, "linkedin_id", "name", "experience"))


def _key_groups(fs: FeedSet) -> DataFrame:
    v = F.col("v")
    return merge_stats.key_groups(
        merge_stats.record_keys(fs.records1, N.key_source_1(v), N.errors_source_1(v)),
        merge_stats.record_keys(fs.unmoved_records2, N.key_source_2(v), N.errors_source_2(v)))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per layer; fails while running when feed 2 holds no records. The canonical count
    follows from per-key counts, without building the merged rows."""
    counts = merge_stats.layer_counts(_key_groups(FeedSet(spark, folder)))
    feed2 = F.col("layer") == "raw_source_2"
    return counts.withColumn("row_count", F.when(feed2 & (F.col("row_count") == 0), F.raise_error(
        F.lit("feed 2 holds no records: load it before merging")).cast("bigint")).otherwise(F.col("row_count")))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The ten keys with the most canonical rows among keys with more than one."""
    return merge_stats.duplicate_keys(_key_groups(FeedSet(spark, folder)))


def provenance_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows per combination of contributing feeds, largest first."""
    return merge_stats.provenance_distribution(_key_groups(FeedSet(spark, folder)))


def error_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows per number of normalization errors, ascending."""
    return merge_stats.error_count_histogram(_key_groups(FeedSet(spark, folder)))


def rows_with_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows with at least one normalization error, with their error count."""
    c = FeedSet(spark, folder, merged=["normalization_errors"]).canonical
    return audit.rows_with_errors(c).select(*REFS, "linkedin_id", "error_count")


def error_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each (field, error) over all canonical rows, largest first."""
    return merge_stats.error_distribution(_key_groups(FeedSet(spark, folder)))


def key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keys only in feed 1, only in feed 2 and in both, before any merge."""
    fs = FeedSet(spark, folder)
    return audit.key_overlap(fs.records1.select(N.key_source_1(F.col("v")).alias("key")),
                             fs.unmoved_records2.select(N.key_source_2(F.col("v")).alias("key")))
