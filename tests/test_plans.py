"""Physical plans: staging is shuffle-free, the merge shuffles each side once, nothing runs Python."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from mergeloom import DEFAULT_AS_OF
from mergeloom.operators.merge import match_sources, merge_canonical
from mergeloom.operators.normalize import stage_source_1, stage_source_2
from mergeloom.sources import feeds
from tests.conftest import files_df, lines_df


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _inputs(spark):
    # made-up one-record feeds; the plans do not depend on the values
    lines = lines_df(spark, [{"linkedinID": "a", "experienceList": []}])
    files = files_df(spark, [[{"linkedin_id": "a"}]])
    return lines, files


def test_feed1_staging_has_no_exchange(spark):
    lines, _ = _inputs(spark)
    plan = _plan(stage_source_1(feeds.feed1_records(lines)))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_merge_shuffles_each_side_once(spark):
    lines, files = _inputs(spark)
    s1 = stage_source_1(feeds.feed1_records(lines))
    s2 = stage_source_2(feeds.feed2_records(files, spread=None), DEFAULT_AS_OF)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(merge_canonical(s1, s2, DEFAULT_AS_OF))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Python" not in plan
    # pairs from an inner join, the rest from anti joins: adaptive execution can split all of them
    assert "FullOuter" not in plan and "BroadcastExchange" not in plan
    assert len(re.findall(r"SortMergeJoin .*Inner", plan)) == 1
    assert len(re.findall(r"SortMergeJoin .*LeftAnti", plan)) == 2


def test_keys_repeated_on_either_side_give_all_pairs(spark):
    s1 = stage_source_1(feeds.feed1_records(lines_df(spark, [
        {"linkedinID": ""}, {"linkedinID": ""}, {"linkedinID": ""}, {"linkedinID": "a"}, {"linkedinID": "b"},
        {"linkedinID": "b"}])))
    s2 = stage_source_2(feeds.feed2_records(files_df(spark, [[
        {"linkedin_id": "b"}, {"linkedin_id": "b"}, {"linkedin_id": "b"}, {"linkedin_id": "c"}]])), DEFAULT_AS_OF)
    keys = [r.linkedin_id for r in merge_canonical(s1, s2, DEFAULT_AS_OF).select("linkedin_id").collect()]
    assert sorted(keys) == [""] * 3 + ["a"] + ["b"] * 6 + ["c"]


def test_pairs_of_a_heavy_key_are_spread(spark):
    """One key in 300 rows of one side and 200 of the other makes 60,000 pairs: no task may make most of them."""
    one = spark.range(320).selectExpr("CAST(id AS string) AS record_ref", "IF(id < 300, '', CAST(id AS string)) AS linkedin_id")
    two = spark.range(330).selectExpr("CAST(id AS string) AS record_ref", "IF(id < 200, '', CAST(id AS string)) AS linkedin_id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        plain, cut = (match_sources(one, two, part_pairs=n).select("source_1_ref", "source_2_ref", "linkedin_id").cache()
                      for n in (10**9, 1_000))
        pairs = [df.filter("linkedin_id = ''").groupBy(F.spark_partition_id()).count().agg(F.max("count")).collect()[0][0]
                 for df in (plain, cut)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert pairs[0] == 60_000 and pairs[1] < 15_000
    assert plain.count() == cut.count() == 60_000 + 20 + 110
    assert plain.exceptAll(cut).count() == 0
