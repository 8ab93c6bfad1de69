"""Strict parsing of lines and files, JSON number types, and the field profile of a few records.

All records are made up for the tests; some are broken on purpose."""

from __future__ import annotations

from pyspark.sql import functions as F

from mergeloom.functions import json as J
from mergeloom.functions.dates import parse_instant
from mergeloom.operators import normalize, profile
from mergeloom.sources import feeds, sampling
from tests.conftest import files_df, lines_df


def test_lines_must_hold_one_object_and_nothing_else(spark):
    good = ['{"id":"x"}', '  {"id":"y"}  ', '{}']
    bad = ['{"id":"x"}{"id":"y"}', '{"id":"x"} tail', '{"id":"x"},{"id":"y"}', '{"id":', "[1]", "5", '{"id":"x"}]']
    rows = feeds.feed1_parsed(lines_df(spark, good + bad + ["", " "])).orderBy("line_id").collect()
    assert [r.is_bad for r in rows] == [False] * 3 + [True] * 7 + [False] * 2
    assert [r.v is not None for r in rows] == [True] * 3 + [False] * 9


def test_files_must_hold_one_value_and_nothing_else(spark):
    counts = {'[{"id":1},{"id":2}]': 2, '{"id":1}': 1, "[]": 0, " [ {} ] ": 1, "5": 0, '"text"': 0, "null": 0,
              '[{"id":1}][{"id":2}]': None, '{"id":1},{"id":2}': None, '{"id":1}{"id":2}': None, '[{"id":1}] tail': None,
              '[{"id":1}': None, "": None, "text": None, "[1],[2]": None}
    found = feeds.file_load_counts(files_df(spark, list(counts))).orderBy("file_name").collect()
    assert {text: r.loaded_rows for text, r in zip(counts, found)} == counts
    assert all(r.failed == (r.loaded_rows is None) for r in found)
    assert feeds.feed2_records(files_df(spark, list(counts))).count() == 4


def test_numbers_keep_their_kind(spark):
    values = ["1", "1.0", "100.0", "1e2", "2.5", "1e30", "1E400", "12345678901234567890", "-7", '"151"', "true", "null", "[1]"]
    rows = (lines_df(spark, [f'{{"n":{v}}}' for v in values]).withColumn("v", J.parse(F.col("line"))).orderBy("line_id")
            .select(profile.json_kind(F.to_json(J.get(F.col("v"), "n")), J.get(F.col("v"), "n")).alias("kind"),
                    J.integer_text(F.col("v"), "n").alias("whole"), J.text(F.col("v"), "n").alias("text")).collect())
    assert [r.kind for r in rows] == ["int", "float", "float", "float", "float", "float", "float", "int", "int", "str", "bool",
                                      "NoneType", "list"]
    assert [r.whole for r in rows] == [1, None, None, None, None, None, None, None, -7, 151, None, None, None]
    assert rows[1].text == "1.0" and rows[0].text == "1"


def records_of(spark, lines):
    return (lines_df(spark, lines).withColumn("v", J.parse(F.col("line"))).withColumns({
        "source": F.lit("s"), "record_ref": F.col("line_id").cast("string"), "ord_file": F.lit(""), "ord_pos": F.col("line_id")}))


def test_quality_issues_and_their_rank(spark):
    records = records_of(spark, ['{"m":1,"n":null,"f":1.0,"e":""}', '{"m":"x","n":null,"f":2.5,"e":"y"}', '{"m":2,"n":null,"f":3.0,"s":1}'])
    stats, totals = profile.path_stats(profile.explode_json_paths(records)), profile.record_counts(records)
    issues = profile.detect_quality_issues(profile.profile_completeness(stats, totals), stats, totals)
    ranked = profile.ranked_issues(issues).orderBy("rank").collect()
    assert [(r.path, r.issue, r.severity) for r in ranked] == [
        ("m", "TYPE_INCONSISTENCY", "HIGH"), ("n", "HIGH_NULL_RATE", "HIGH"), ("e", "HIGH_EMPTY_RATE", "MEDIUM"),
        ("s", "SPARSE_FIELD", "LOW")]


def test_profile_of_three_records(spark):
    records = records_of(spark, ['{"a":1.0,"b":"xy","c":[{"d":1},{"e":2}]}', '{"a":2.5,"b":"","c":[]}', '{"a":1e30,"b":null}'])
    paths = profile.explode_json_paths(records)
    stats = profile.path_stats(paths)
    full = {r.path: tuple(r)[2:] for r in profile.profile_completeness(stats, profile.record_counts(records)).collect()}
    assert full == {"a": (3, 1.0, 0.0, 0.0, 1.0), "b": (3, 1.0, 0.3333, 0.3333, 0.3333), "c": (2, 0.6667, 0.0, 0.5, 0.5),
                    "c[].d": (1, 0.3333, 0.0, 0.0, 1.0)}
    assert {(r.path, r.type): r.occurrences for r in profile.profile_types(paths).collect()} == {
        ("a", "float"): 3, ("b", "str"): 2, ("b", "NoneType"): 1, ("c", "list"): 2, ("c[].d", "int"): 1}
    assert {r.path: tuple(r)[2:] for r in profile.profile_lengths(stats).collect()} == {"b": (2, 2, 2.0), "c": (2, 2, 2.0)}
    numbers = {r.path: r for r in profile.profile_numerics(stats).collect()}
    assert (numbers["a"].min_value, numbers["a"].max_value) == (1.0, 1e30) and numbers["a"].avg_value > 3e29


def test_end_date_that_is_no_text_counts_as_current(spark):
    row = (lines_df(spark, ['{"experience":[{"end_date":{"x":1}},{"end_date":"Present"},{"end_date":"Jan 2020"},{}]}'])
           .select(normalize.parse_experience(J.parse(F.col("line"))).alias("e")).first())
    assert [e.is_current for e in row.e] == [True, True, False, True]


def test_head_sample_follows_rank_where_line_numbers_have_gaps(spark):
    rows = [(1, "a", 5, "{}"), (2, "a", 9, "{}"), (3, "b", 2, "{}"), (4, "b", 40, "{}"), (5, "b", 3, "{}")]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")
    assert sorted(r.line_id for r in sampling.sample_head(lines, 4).collect()) == [1, 2, 3, 5]


def test_hour_only_offset(spark):
    row = spark.sql("select '2025-01-02T03:04:05+00' as s").select(parse_instant(F.col("s")).cast("string").alias("t")).first()
    assert row.t == "2025-01-02 03:04:05"


def test_examples_are_the_first_three_and_shortened(spark):
    long = "x" * 101
    values = ["null", '""', f'"{long}"', "[]", "[1,2]", '{"k":"' + long + '"}', "5"]
    rows = profile.profile_examples(profile.explode_json_paths(records_of(spark, [f'{{"a":{v}}}' for v in values])))
    assert [r.example for r in rows.filter("path = 'a'").orderBy("example_index").collect()] == [
        "x" * 100 + "...", "[1,2]", "dict[1 items]"]


def test_examples_are_ranked_by_short_rows(spark):
    plan = profile.profile_examples(profile.explode_json_paths(records_of(spark, ['{"a":1}'])))._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "WindowGroupLimit":
        plan = plan.children().apply(0)
    names = {c.split("#")[0] for c in plan.output().mkString(",").split(",")}
    assert "example" in names and not names & {"value", "json", "kind"}
