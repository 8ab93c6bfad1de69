"""Schema-free profiling of raw JSON records, distributed over the whole feed.

``explode_json_paths`` turns every record into one row per field path (up to four
segments) with the value's JSON type and compact text. Every profile below is a
grouped aggregate over those rows by ``(source, path)``: Spark combines partial
aggregates in each task before the shuffle, so the cost is one pass over the
records and a shuffle of a few rows per path and task, whatever the record count.

Path rules: each key of a record is a path. An object value adds its keys as
``path.key``; an array whose first element is an object adds that element's keys as
``path[].key``. Descent stops below the fourth segment.

Paths are built per record with higher-order functions and exploded once; the outer
form of ``explode`` with an explicit filter keeps Spark from adding a size check that
would build the path array a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergeloom.functions import json as J
from mergeloom.functions.text import percent_text, ratio_half_up, shape_pattern

MAX_LEVELS = 4
SEVERITY_RANK = {"HIGH": 0, "MEDIUM": 1, "LOW": 2}
RULE_RANK = {"HIGH_NULL_RATE": 0, "HIGH_EMPTY_RATE": 1, "TYPE_INCONSISTENCY": 2, "SPARSE_FIELD": 3}


def json_kind(text: Column, value: Column) -> Column:
    """The JSON type name of a value and its compact text: str, int, float, bool, list, dict or NoneType.

    A number with a fraction or exponent is a float, however its text came out."""
    kind = F.schema_of_variant(value)
    whole = kind.isin(J.INTEGER_TYPES) | (kind.rlike(r"^DECIMAL\([0-9]+,0\)$") & ~kind.rlike(J.WHOLE_FRACTION))
    first = F.substring(text, 1, 1)
    # a number beyond a double's range comes out as text
    return (F.when(first == "{", "dict").when(first == "[", "list").when((first == '"') & (kind != "DOUBLE"), "str")
            .when(first == "n", "NoneType").when(first.isin("t", "f"), "bool")
            .when(whole, "int").otherwise("float"))


PATH = "struct<path:string,value:variant>"


def _as_object(value: Column) -> Column:
    """An object's fields as ``map<string,variant>``; null for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def _children(p: Column) -> Column:
    """Paths one level below path entry ``p``: the keys of an object value as ``path.key``, or of
    the first element of an array when that element is an object, as ``path[].key``."""
    own = _as_object(p["value"])
    child = F.coalesce(own, F.try_variant_get(p["value"], "$[0]", "map<string,variant>"))
    sep = F.when(own.isNotNull(), F.lit(".")).otherwise(F.lit("[]."))
    return F.transform(F.coalesce(F.map_entries(child), F.array().cast("array<struct<key:string,value:variant>>")),
                       lambda c: F.struct(F.concat(p["path"], sep, c["key"]).alias("path"),
                                          c["value"].alias("value")))


def _describe(rows: DataFrame) -> DataFrame:
    with_json = rows.withColumn("json", F.to_json("value"))
    return with_json.withColumn("kind", json_kind(F.col("json"), F.col("value")))


def explode_json_paths(records: DataFrame) -> DataFrame:
    """Records (``source, record_ref, ord_file, ord_pos, v``) to path rows:
    ``source, record_ref, ord_file, ord_pos, path, value (variant), json, kind``.

    Each level of paths is an array column computed from the previous level in its own
    projection, so every level is built once per record; one explode then emits them all."""
    keep = ["source", "record_ref", "ord_file", "ord_pos"]
    top = F.transform(F.coalesce(F.map_entries(_as_object(F.col("v"))),
                                 F.array().cast("array<struct<key:string,value:variant>>")),
                      lambda e: F.struct(e["key"].alias("path"), e["value"].alias("value")))
    levels = ["l1"]
    rows = records.select(*keep, top.alias("l1"))
    for depth in range(2, MAX_LEVELS + 1):
        name = f"l{depth}"
        rows = rows.select(*keep, *levels, F.flatten(F.transform(levels[-1], _children)).alias(name))
        levels.append(name)
    exploded = rows.select(*keep, F.explode_outer(F.concat(*levels)).alias("p")).filter(F.col("p").isNotNull())
    return _describe(exploded.select(*keep, F.col("p.path").alias("path"), F.col("p.value").alias("value")))


def _is_empty(json: Column) -> Column:
    return json.isin('""', "[]", "{}")


def path_stats(paths: DataFrame) -> DataFrame:
    """One aggregate pass: per (source, path) presence, null and empty counts, types, lengths and numbers."""
    kind, json, value = F.col("kind"), F.col("json"), F.col("value")
    non_empty = (kind != "NoneType") & ~_is_empty(json)
    length = (F.when(non_empty & (kind == "str"), F.length(F.try_variant_get(value, "$", "string")))
              .when(non_empty & (kind == "list"), F.array_size(F.try_variant_get(value, "$", "array<variant>"))))
    number = F.when(kind.isin("int", "float"), F.try_variant_get(value, "$", "decimal(38,9)"))
    number_double = F.when(kind.isin("int", "float"), F.try_variant_get(value, "$", "double"))
    return paths.groupBy("source", "path").agg(
        F.count(F.lit(1)).cast("bigint").alias("present"),
        F.count_if(kind == "NoneType").cast("bigint").alias("nulls"),
        F.count_if(_is_empty(json)).cast("bigint").alias("empties"),
        F.sort_array(F.collect_set("kind")).alias("types"),
        F.min(length).cast("bigint").alias("min_length"),
        F.max(length).cast("bigint").alias("max_length"),
        F.sum(length).cast("bigint").alias("sum_length"),
        F.count(length).cast("bigint").alias("n_length"),
        F.min(number_double).alias("min_value"),
        F.max(number_double).alias("max_value"),
        # exact where all numbers fit the decimal, else over all of them as doubles
        F.when(F.count(number) == F.count(number_double), F.round(F.avg(number), 2).cast("double"))
        .otherwise(F.round(F.avg(number_double), 2)).alias("avg_number"),
        F.count(number_double).cast("bigint").alias("n_number"),
    )


def record_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("source").agg(F.count(F.lit(1)).cast("bigint").alias("records"))


def profile_completeness(stats: DataFrame, totals: DataFrame) -> DataFrame:
    """Present, null, empty rates and completeness per path, rounded half up to 4 places.

    ``totals`` is one row per source, so the join is broadcast: its size is the number of feeds."""
    joined = stats.join(F.broadcast(totals), "source")
    present, nulls, empties = F.col("present"), F.col("nulls"), F.col("empties")
    return joined.select(
        "source", "path", "present",
        ratio_half_up(present, F.col("records"), 4).alias("present_rate"),
        ratio_half_up(nulls, present, 4).alias("null_rate"),
        ratio_half_up(empties, present, 4).alias("empty_rate"),
        ratio_half_up(present - nulls - empties, present, 4).alias("completeness"),
    )


def profile_types(paths: DataFrame) -> DataFrame:
    return (paths.groupBy("source", "path", F.col("kind").alias("type"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences")))


def profile_lengths(stats: DataFrame) -> DataFrame:
    return stats.filter(F.col("n_length") > 0).select(
        "source", "path", "min_length", "max_length",
        ratio_half_up(F.col("sum_length"), F.col("n_length"), 2).alias("avg_length"))


def profile_numerics(stats: DataFrame) -> DataFrame:
    return stats.filter(F.col("n_number") > 0).select(
        "source", "path", "min_value", "max_value",
        F.col("avg_number").alias("avg_value"))


def example_text(json: Column, kind: Column, value: Column) -> Column:
    """Display form: long strings cut to 100 characters plus '...', long containers as 'list[N items]'."""
    s = F.try_variant_get(value, "$", "string")
    n_items = F.coalesce(F.array_size(F.try_variant_get(value, "$", "array<variant>")),
                         F.size(F.try_variant_get(value, "$", "map<string,variant>")))
    return (F.when(kind == "str", F.when(F.length(s) > 100, F.concat(F.substring(s, 1, 100), F.lit("..."))).otherwise(s))
            .when(kind.isin("list", "dict") & (F.length(json) > 100),
                  F.concat(kind, F.lit("["), n_items.cast("string"), F.lit(" items]")))
            .otherwise(json))


def profile_examples(paths: DataFrame, n: int = 3) -> DataFrame:
    """First ``n`` non-null, non-empty values per path in record order.

    The row-number filter is planned with a per-task group limit, so each task sends at
    most ``n`` rows per path to the shuffle. That limit sorts all of a task's rows, so these
    hold the short display form already and not the values, of which a path's hold those below it again."""
    candidates = paths.filter((F.col("kind") != "NoneType") & ~_is_empty(F.col("json"))).select(
        "source", "path", "ord_file", "ord_pos", example_text(F.col("json"), F.col("kind"), F.col("value")).alias("example"))
    w = Window.partitionBy("source", "path").orderBy("ord_file", "ord_pos")
    first = candidates.withColumn("example_index", F.row_number().over(w)).filter(F.col("example_index") <= n)
    return first.select("source", "path", F.col("example_index").cast("int").alias("example_index"), "example")


def detect_quality_issues(completeness: DataFrame, stats: DataFrame, totals: DataFrame) -> DataFrame:
    """The four issue rules on paths with at most one dot; one row per raised issue."""
    df = (completeness.join(stats.select("source", "path", "types"), ["source", "path"])
          .join(F.broadcast(totals), "source")
          .filter(F.size(F.split(F.col("path"), r"\.", -1)) <= 2))
    null_rate, empty_rate, present_rate = F.col("null_rate"), F.col("empty_rate"), F.col("present_rate")
    types = F.col("types")
    type_list = F.concat(F.lit("['"), F.array_join(types, "', '"), F.lit("']"))

    def issue(cond: Column, name: str, severity: Column, metric: Column) -> Column:
        return F.when(cond, F.struct(F.lit(name).alias("issue"), severity.alias("severity"), metric.alias("metric")))

    issues = F.array_compact(F.array(
        issue(null_rate > 0.5, "HIGH_NULL_RATE", F.when(null_rate >= 0.9, "HIGH").otherwise("MEDIUM"),
              percent_text(null_rate, " null")),
        issue(empty_rate > 0.3, "HIGH_EMPTY_RATE", F.lit("MEDIUM"), percent_text(empty_rate, " empty")),
        issue((F.size(types) > 1) & ~F.array_contains(types, "NoneType"), "TYPE_INCONSISTENCY", F.lit("HIGH"),
              F.concat(F.lit("Mixed types: "), type_list)),
        issue(present_rate < 0.5, "SPARSE_FIELD", F.lit("LOW"),
              percent_text(present_rate, " of records", "Only present in ")),
    ))
    return df.select("source", "path", F.col("records").alias("sample_size"), F.inline(issues)).select(
        "source", "path", "issue", "severity", "metric", "sample_size")


def _rank_map(mapping: dict[str, int], c: Column) -> Column:
    expr = None
    for k, r in mapping.items():
        expr = F.when(c == k, r) if expr is None else expr.when(c == k, r)
    return expr.otherwise(len(mapping))


def ranked_issues(issues: DataFrame) -> DataFrame:
    """Issues with their rank per source: severity, then path, then rule order."""
    w = Window.partitionBy("source").orderBy(_rank_map(SEVERITY_RANK, F.col("severity")), F.col("path"),
                                             _rank_map(RULE_RANK, F.col("issue")))
    return issues.withColumn("rank", F.row_number().over(w).cast("int"))


def top_issues(issues: DataFrame, k: int = 5) -> DataFrame:
    return ranked_issues(issues).filter(F.col("rank") <= k).select("source", "rank", "path", "issue", "severity")


def profile_summary(totals: DataFrame, paths_stats: DataFrame, issues: DataFrame) -> DataFrame:
    """Per source: records, top-level fields, issue count and the first issue."""
    fields = (paths_stats.filter(~F.col("path").contains("."))
              .groupBy("source").agg(F.count(F.lit(1)).cast("bigint").alias("top_level_fields")))
    counts = issues.groupBy("source").agg(F.count(F.lit(1)).cast("bigint").alias("issues"))
    first = ranked_issues(issues).filter(F.col("rank") == 1).select(
        "source", F.col("path").alias("top_issue_path"), F.col("issue").alias("top_issue"))
    return (totals.join(fields, "source", "left").join(counts, "source", "left").join(first, "source", "left")
            .select("source", "records", F.coalesce("top_level_fields", F.lit(0)).cast("bigint").alias("top_level_fields"),
                    F.coalesce("issues", F.lit(0)).cast("bigint").alias("issues"), "top_issue_path", "top_issue"))


def top_level_values(records: DataFrame) -> DataFrame:
    """One row per record and top-level field: ``source, path, value, json, kind``."""
    return _describe(records.select("source", F.explode_outer(F.try_variant_get("v", "$", "map<string,variant>"))
                                    .alias("path", "value")).filter(F.col("path").isNotNull()))


def profile_cardinality(records: DataFrame) -> DataFrame:
    """Exact distinct non-null values per top-level field, compared as parsed JSON (object keys are
    stored sorted, so the compact text is a canonical form). Only 128-bit digests are shuffled."""
    vals = top_level_values(records)
    return vals.groupBy("source", "path").agg(
        F.count_distinct(F.when(F.col("kind") != "NoneType", F.unhex(F.md5("json")))).cast("bigint").alias("distinct_values"))


def approx_cardinality(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per top-level field (relative std. dev. ``rsd``)."""
    vals = top_level_values(records)
    return vals.groupBy("source", "path").agg(
        F.approx_count_distinct(F.when(F.col("kind") != "NoneType", F.col("json")), rsd)
        .cast("double").alias("distinct_estimate"))


def value_patterns(records: DataFrame) -> DataFrame:
    """Shape patterns (A, a, 9 for ASCII letters and digits) of each top-level string field."""
    vals = top_level_values(records).filter(F.col("kind") == "str")
    pattern = shape_pattern(F.try_variant_get("value", "$", "string"))
    return vals.groupBy("source", "path", pattern.alias("pattern")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"))
