"""The end-to-end merge run: validate, stage, merge, derive, export, verify.

Each step writes its table, so the next step starts from stored files (a lost executor
costs one step, not the whole lineage), and each step's failure stops the run. The
validation counts are gathered while the feeds are staged (one parse per feed); feed 2 is
staged first so that an empty feed 2 stops the run before anything else is written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mergeloom import DEFAULT_AS_OF, people
from mergeloom.functions import json as J
from mergeloom.operators import audit
from mergeloom.operators.derive import with_derived_fields
from mergeloom.operators.export import export_view
from mergeloom.operators.merge import merge_canonical
from mergeloom.operators.normalize import stage_source_1, stage_source_2
from mergeloom.session import TableStore, prepare_session
from mergeloom.sources import feeds


class PipelineError(RuntimeError):
    """A step of the run failed its check."""


def _observe_validation(records: DataFrame, name: str, key: str, person: str, experience: str,
                        last_updated: str | None) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    v = F.col("v")
    metrics = [F.count(F.lit(1)).alias("total_rows"),
               F.count_if(J.is_null_or_absent(v, key)).alias("null_key"),
               F.count_if(J.is_null_or_absent(v, person)).alias("null_name"),
               F.count_if(J.is_null_or_absent(v, experience)).alias("null_experience")]
    if last_updated:
        metrics.append(F.count_if(J.is_null_or_absent(v, last_updated)).alias("null_last_updated"))
    return records.observe(obs, *metrics), obs


def run_pipeline(spark: SparkSession, lines: DataFrame, files: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                 store: TableStore | None = None, max_bad_lines: int = 1000) -> tuple[DataFrame, dict]:
    """Run every step over raw feed 1 lines and feed 2 files; return the checks and the stored layers."""
    prepare_session(spark)
    store = store or TableStore(spark)

    records2, obs2 = _observe_validation(feeds.feed2_records(files), "validate_source_2", "linkedin_id", "name",
                                         "experience", None)
    s2 = store.save(stage_source_2(records2, as_of), "stg_source_2", publish=False)
    raw2 = obs2.get
    if not raw2.get("total_rows"):
        raise PipelineError("feed 2 holds no records: load it before merging")
    store.publish(s2, "stg_source_2")

    parsed1, bad_lines = feeds.feed1_records_checked(lines, max_bad_lines)
    records1, obs1 = _observe_validation(parsed1, "validate_source_1", "linkedinID", "fullName", "experienceList",
                                         "lastUpdated")
    s1 = store.save(stage_source_1(records1), "stg_source_1", publish=False)
    feeds.enforce_budget(bad_lines, max_bad_lines)
    store.publish(s1, "stg_source_1")
    raw1 = obs1.get

    derived = store.save(with_derived_fields(merge_canonical(s1, s2, as_of), as_of), "people_canonical")
    export = export_view(derived)
    export.createOrReplaceTempView("firestore_export")

    counts = spark.createDataFrame(
        [("raw_count", people.SOURCE_1, int(raw1["total_rows"])),
         ("raw_count", people.SOURCE_2, int(raw2["total_rows"]))],
        "check string, item string, value bigint")
    checks = (counts
              .unionByName(s1.agg(F.lit("staged_count").alias("check"), F.lit(people.SOURCE_1).alias("item"),
                                  F.count(F.lit(1)).cast("bigint").alias("value")))
              .unionByName(s2.agg(F.lit("staged_count").alias("check"), F.lit(people.SOURCE_2).alias("item"),
                                  F.count(F.lit(1)).cast("bigint").alias("value")))
              .unionByName(derived.agg(F.lit("canonical_count").alias("check"), F.lit("canonical").alias("item"),
                                       F.count(F.lit(1)).cast("bigint").alias("value")))
              .unionByName(audit.provenance_distribution(derived).select(
                  F.lit("provenance").alias("check"), F.col("sources").alias("item"), F.col("rows").alias("value")))
              .unionByName(audit.error_count_histogram(derived).select(
                  F.lit("error_count").alias("check"), F.col("errors").cast("string").alias("item"),
                  F.col("rows").alias("value")))
              .unionByName(audit.repeated_keys(derived).select(
                  F.lit("duplicate_key").alias("check"), F.col("linkedin_id").alias("item"),
                  F.col("rows").alias("value"))))
    validation = {"source_1": raw1, "source_2": raw2}
    return store.save(checks, "verification"), {"staged_1": s1, "staged_2": s2, "canonical": derived,
                                               "export": export, "validation": validation}


def run_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """The verification checks (``check, item, value``) of a full run over the feed tables in ``folder``."""
    folder = folder.rstrip("/")
    read = spark.read
    lines = read.schema(feeds.RAW_SCHEMAS["feed1_lines"]).parquet(f"{folder}/feed1_lines.parquet")
    files = read.schema(feeds.RAW_SCHEMAS["feed2_files"]).parquet(f"{folder}/feed2_files.parquet")
    lines = feeds.spread_small_input(lines, "line_id")
    files = feeds.spread_small_input(files, "file_name")
    checks, _ = run_pipeline(spark, lines, files)
    return checks
