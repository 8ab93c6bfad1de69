"""Jobs that leave tables for later sessions: the kept canonical table and a release of all layers."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeloom.functions import json as J
from mergeloom.operators.export import EXPORT_COLUMNS
from mergeloom.plans.context import FeedSet
from mergeloom.session import lasting_folder
from mergeloom.sources import catalog
from mergeloom.sources.kept import KeptCanonical

#: When the quarterly refreshes run.
QUARTERS = [datetime(2025, 4, 1, tzinfo=timezone.utc), datetime(2025, 7, 1, tzinfo=timezone.utc),
            datetime(2025, 10, 1, tzinfo=timezone.utc), datetime(2026, 1, 1, tzinfo=timezone.utc)]


def refresh_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Four quarterly refreshes of the kept canonical table, and its rows after the last.

    The first takes all feed 1 lines; each takes the feed 2 files delivered before it, the last one all that are
    left. The table stays in the shared folder under a name made from ``folder`` and in the catalog as
    ``people_canonical_kept``. Calling the job again finds its runs finished and changes nothing, so a new
    delivery needs a new run time (:meth:`mergeloom.sources.kept.KeptCanonical.refresh`) or a new folder."""
    fs = FeedSet(spark, folder)
    kept = KeptCanonical(spark, lasting_folder(spark, "refresh_canonical", folder))
    for as_of in QUARTERS:
        files = fs.table("feed2_files")
        if as_of != QUARTERS[-1]:
            files = files.filter(F.col("delivered_at") < F.lit(as_of))
        kept.refresh(as_of, files, fs.lines if as_of == QUARTERS[0] else None)
    catalog.publish_view(spark, "people_canonical_kept", kept.view_sql())
    return kept.table().select(
        "source_1_ref", "source_2_ref", "linkedin_id", "provenance.source_systems", "identity.full_name",
        "identity.headline", "provenance.first_seen_at", "provenance.last_merged_at", "provenance.record_version")


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw, staged, canonical and export layers, publish them under lasting names, and count what a new
    session reads by these names (``dataset, kind, row_count, distinct_keys``)."""
    fs = FeedSet(spark, folder)
    v = F.col("v")
    raw_1 = fs.records1.select("file_name", "line_no", "line_id", J.string(v, "linkedinID").alias("linkedin_id"),
                               J.as_json(v).alias("json_line"))
    raw_2 = fs.unmoved_records2.select("file_name", "record_index", J.string(v, "linkedin_id").alias("linkedin_id"),
                                       J.as_json(v).alias("json_line"))
    root = f"{lasting_folder(spark, 'releases', folder)}/{fs.store.root.rsplit('/', 1)[-1]}"
    layers = {"raw_source_1": raw_1, "raw_source_2": raw_2, "stg_source_1": fs.stored_staged1,
              "stg_source_2": fs.stored_staged2, "people_canonical": fs.derived, "export": None}
    for name, rows in layers.items():
        if name == "export":
            rows = fs.export_of(spark.read.parquet(f"{root}/people_canonical")).select(*EXPORT_COLUMNS)
        rows.write.mode("errorifexists").parquet(f"{root}/{name}")
    catalog.publish_release(spark, {name: f"{root}/{name}" for name in layers if name != "export"},
                            {"firestore_export": f"SELECT * FROM parquet.`{root}/export`"})
    later = spark.newSession()
    found = []
    for name in [*list(layers)[:-1], "firestore_export"]:
        key = "doc_id" if name == "firestore_export" else "linkedin_id"
        counts = later.table(name).agg(F.count("*").alias("rows"), F.count_distinct(key).alias("keys")).collect()[0]
        found.append((name, "view" if name == "firestore_export" else "table", counts["rows"], counts["keys"]))
    return spark.createDataFrame(found, "dataset string, kind string, row_count bigint, distinct_keys bigint")
