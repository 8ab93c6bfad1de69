"""Erasing people from the feeds' tables and the document store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeloom import people
from mergeloom.functions import json as J
from mergeloom.sources import feeds

#: The table that holds each feed's records.
DATASETS = {people.SOURCE_1: "feed1_lines", people.SOURCE_2: "feed2_files", people.SOURCE_3: "feed3_records"}
DOCUMENTS = "synced_docs"


def withdrawn_records(records: DataFrame, updates: DataFrame) -> DataFrame:
    """All records, of any feed, of people whose newest row in the update log says that they are deleted.
    ``records`` need ``person_id``."""
    newest = records.filter(F.col("source_system") == people.SOURCE_3).groupBy("person_id").agg(
        F.max_by("record_ref", "age").alias("record_ref"))
    deleted = updates.filter("is_deleted").select(F.col("record_id").cast("string").alias("record_ref")).distinct()
    return records.join(newest.join(deleted, "record_ref").select("person_id"), "person_id").select(
        "person_id", "source_system", "record_ref", "slug")


def erased(withdrawn: DataFrame, documents: DataFrame) -> DataFrame:
    """What has to go, as ``dataset, record_ref, person_id``: the ``withdrawn`` records and the documents named after
    one of their slugs."""
    dataset = F.create_map(*[F.lit(x) for pair in DATASETS.items() for x in pair])[F.col("source_system")]
    slugs = withdrawn.filter("slug IS NOT NULL").select(F.col("slug").alias("doc_id"), "person_id").distinct()
    return withdrawn.select(dataset.alias("dataset"), "record_ref", "person_id").unionByName(
        documents.select("doc_id").join(slugs, "doc_id").select(F.lit(DOCUMENTS).alias("dataset"), F.col("doc_id").alias("record_ref"), "person_id"))


def without(table: DataFrame, key: str, gone: DataFrame, dataset: str) -> DataFrame:
    """``table`` without the rows of ``dataset`` in ``gone``, which name their ``key`` as text."""
    refs = gone.filter(F.col("dataset") == dataset).select(F.col("record_ref").cast(table.schema[key].dataType).alias(key))
    return table.join(refs, key, "left_anti").select(table.columns)


def files_without(files: DataFrame, gone: DataFrame) -> DataFrame:
    """Feed 2 files without the records in ``gone``. A file that loses none keeps its text; the others are written
    anew from the records that stay."""
    of_file = gone.filter(F.col("dataset") == DATASETS[people.SOURCE_2]).groupBy(
        F.regexp_extract("record_ref", "(?s)^(.*)#[0-9]+$", 1).alias("file_name")).agg(
        F.collect_set(F.substring_index("record_ref", "#", -1).cast("int")).alias("gone"))
    kept = F.filter(feeds.file_array("content"), lambda _, i: ~F.array_contains("gone", i))
    text = F.concat(F.lit("["), F.array_join(F.transform(kept, J.as_json), ","), F.lit("]"))
    return files.join(of_file, "file_name", "left").withColumn(
        "content", F.when(F.col("gone").isNull(), F.col("content")).otherwise(text)).select(files.columns)


def unreadable(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines and files that can't be read and may still hold erased people: ``dataset, record_ref``."""
    bad = feeds.feed1_parsed(lines).filter("is_bad").select(
        F.lit(DATASETS[people.SOURCE_1]).alias("dataset"), F.col("line_id").cast("string").alias("record_ref"))
    return bad.unionByName(feeds.feed2_file_arrays(files).filter("records IS NULL").select(
        F.lit(DATASETS[people.SOURCE_2]).alias("dataset"), F.col("file_name").alias("record_ref")))
