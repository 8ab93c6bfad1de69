"""Readers for the raw feeds.

Feed 1 arrives as JSONL lines (``line_id, file_name, line_no, line``); feed 2 as whole
delivered files (``file_name, delivered_at, content``) holding a JSON array of records
or one bare object. Both readers parse every record exactly once into a ``variant``
column ``v`` and keep a ``record_ref`` that names the record in reports:

* feed 1: the ``line_id`` as decimal text;
* feed 2: ``file_name#record_index`` with a 0-based index into the file's array.

A JSON-array file cannot be split, so its top-level parse runs in one task; the
records it yields are then hash-spread over the cluster so that one large delivery
does not make the rest of the job one straggler task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from mergeloom.functions import json as J

BLANK_LINE = r"^[ \t\n\r\f]*$"

#: Explicit schemas of the raw tables, so reads never infer and read only these columns.
RAW_SCHEMAS = {
    "feed1_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "feed2_files": "file_name string, delivered_at timestamp, content string",
    "feed3_records": ("record_id bigint, member_num_id bigint, profile_slug string, full_name string, "
                      "headline string, city string, country_code string, connections bigint, followers bigint, "
                      "updated_at timestamp, is_deleted boolean"),
    "synced_docs": ("doc_id string, sync_hash string, last_synced_at timestamp, location_country string, "
                    "source_systems array<string>, primary_portfolio string"),
}


class BadRecordBudgetExceeded(RuntimeError):
    """More lines failed to parse than the read allows."""


def spread_small_input(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a batch input over the session's cores when it has fewer splits than cores.

    A small table in one file is one split, so its parse would run in one task; a large
    input already has many splits and is returned unchanged."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, key)
    return df


def _first_char(c: str) -> Column:
    return F.regexp_extract(F.col(c), r"^[ \t\n\r]*(.)", 1)


def feed1_parsed(lines: DataFrame) -> DataFrame:
    """Every line with its parse: ``v`` is the record when the line is a JSON object, else null.

    Adds ``is_blank`` (empty or whitespace-only) and ``is_bad`` (non-blank, not a JSON object).
    The parse sits behind a generator so that later filters never re-parse the line.
    """
    parsed = lines.select(
        "line_id", "file_name", "line_no", "line",
        F.explode(F.array(F.when(_first_char("line") == "{", J.parse(F.col("line"))))).alias("v"),
    )
    blank = F.col("line").rlike(BLANK_LINE)
    return parsed.withColumn("is_blank", blank).withColumn("is_bad", ~blank & F.col("v").isNull())


def feed1_records(lines: DataFrame) -> DataFrame:
    """Feed 1 records: non-blank lines that parse as a JSON object; repeats kept."""
    return (
        feed1_parsed(lines)
        .filter(F.col("v").isNotNull())
        .select("line_id", "file_name", "line_no", F.col("line_id").cast("string").alias("record_ref"), "v")
    )


def feed1_records_checked(lines: DataFrame, max_bad_lines: int = 1000) -> tuple[DataFrame, Observation]:
    """Feed 1 records plus an observation of the bad-line count.

    The count is gathered while the records are consumed by an action; call
    :func:`enforce_budget` after that action. One pass parses and counts.
    """
    obs = Observation("feed1_bad_lines")
    parsed = feed1_parsed(lines).observe(obs, F.count_if(F.col("is_bad")).alias("bad_lines"))
    records = parsed.filter(F.col("v").isNotNull()).select(
        "line_id", "file_name", "line_no", F.col("line_id").cast("string").alias("record_ref"), "v")
    return records, obs


def enforce_budget(obs: Observation, max_bad_lines: int = 1000) -> int:
    bad = obs.get.get("bad_lines", 0) or 0
    if bad > max_bad_lines:
        raise BadRecordBudgetExceeded(f"{bad} bad lines exceed the budget of {max_bad_lines}")
    return bad


def file_array(content: str = "content") -> Column:
    """The file's records as ``array<variant>``: its top-level array, a one-element array for a lone
    object, or an empty one for any other valid JSON value; null when the content is not valid JSON.

    Like :func:`mergeloom.functions.json.parse`, it reads the content as the first of two elements, so
    that nothing may follow it, but with each record parsed by itself."""
    first, text = _first_char(content), F.col(content)
    mark = F.xxhash64(text)

    def checked(before: str, behind: str) -> Column:
        return F.from_json(F.concat(F.lit(before), text, F.lit(behind + ",["), mark.cast("string"), F.lit("]]")),
                           "array<array<variant>>")

    def whole(parts: Column) -> Column:
        return (F.size(parts) == 2) & (F.try_variant_get(F.get(F.get(parts, F.lit(1)), F.lit(0)), "$", "bigint") == mark)

    array, lone = checked("[", ""), checked("[[", "]")
    return (F.when(first == "[", F.when(whole(array), F.get(array, F.lit(0))))
            .when(first == "{", F.when(whole(lone) & (F.size(F.get(lone, F.lit(0))) == 1), F.get(lone, F.lit(0))))
            .when(J.parse(text).isNotNull(), F.array().cast("array<variant>")))


def feed2_file_arrays(files: DataFrame) -> DataFrame:
    """One row per delivered file with its parsed record array ``records`` (null when broken)."""
    return files.select("file_name", "delivered_at", file_array("content").alias("records"))


def feed2_records(files: DataFrame, spread: int | None = 0) -> DataFrame:
    """Feed 2 records: each element of a valid file's top-level array, or its lone object.

    Columns ``file_name, delivered_at, record_index, record_ref, v``. Repeats are kept,
    broken files and empty arrays give nothing. ``spread`` hash-partitions the records
    by their reference after the file parse (0 uses the shuffle partition count, None
    keeps the file's task).
    """
    # the outer form keeps Spark from adding a size filter that would parse the file a second time
    records = (
        feed2_file_arrays(files)
        .select("file_name", "delivered_at", F.posexplode_outer("records").alias("record_index", "v"))
        .filter(F.col("record_index").isNotNull())
        .withColumn("record_index", F.col("record_index").cast("bigint"))
        .withColumn("record_ref", F.concat(F.col("file_name"), F.lit("#"), F.col("record_index").cast("string")))
    )
    if spread is None:
        return records
    if spread == 0:
        return records.repartition("file_name", "record_index")
    return records.repartition(spread, "file_name", "record_index")


def raw_record_lines(files: DataFrame, spread: int | None = 0) -> DataFrame:
    """Each feed 2 record kept as JSON text (``json_line``), so field types never fail a load."""
    return feed2_records(files, spread).select(
        "file_name", "record_index", J.as_json(F.col("v")).alias("json_line"))


def file_load_counts(files: DataFrame) -> DataFrame:
    """Per delivered file: records it holds (0 for ``[]``, 1 for a lone object, null when broken)."""
    loaded = F.array_size("records").cast("bigint")
    return feed2_file_arrays(files).select(
        "file_name", "delivered_at", loaded.alias("loaded_rows"), loaded.isNull().alias("failed"))
