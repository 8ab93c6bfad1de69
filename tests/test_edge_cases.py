"""Edge cases of readers, staging, merge rules, derived fields, hashing and profiling.

All records here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mergeloom import DEFAULT_AS_OF
from mergeloom.operators import derive, profile as P
from mergeloom.operators.export import export_view
from mergeloom.operators.merge import merge_canonical
from mergeloom.operators.normalize import stage_source_1, stage_source_2
from mergeloom.plans import merge_jobs
from mergeloom.sources import feeds
from tests.conftest import files_df, lines_df, write_feeds


def _stage2(spark, records):
    return stage_source_2(feeds.feed2_records(files_df(spark, [records])), DEFAULT_AS_OF)


def test_bad_line_budget(spark, scratch_folder):
    lines = [{"linkedinID": "a"}] + ["{not json"] * 3 + ["   ", ""]
    folder = write_feeds(spark, scratch_folder, lines=lines_df(spark, lines))
    assert merge_jobs.read_jsonl(spark, folder, max_bad_lines=3).count() == 1
    with pytest.raises(feeds.BadRecordBudgetExceeded):
        merge_jobs.read_jsonl(spark, folder, max_bad_lines=2)


def test_file_shapes(spark):
    files = files_df(spark, [[{"a": 1}, {"a": 2}], {"a": 3}, [], '[{"a": 1}, {"a"', "  \n[\n  {\"a\": 4}\n]\n"])
    counts = {r.file_name[-8:]: (r.loaded_rows, r.failed) for r in feeds.file_load_counts(files).collect()}
    assert sorted(counts.values(), key=repr) == sorted([(2, False), (1, False), (0, False), (None, True), (1, False)],
                                                       key=repr)
    recs = feeds.feed2_records(files).collect()
    assert len(recs) == 4
    assert sorted(r.record_index for r in recs) == [0, 0, 0, 1]


def test_connections_cast(spark):
    rows = _stage2(spark, [{"linkedin_id": "a", "connections": 151}, {"linkedin_id": "b", "connections": "151"},
                           {"linkedin_id": "c", "connections": "500+"}, {"linkedin_id": "d", "connections": "1.5"}])
    got = {r.linkedin_id: r.social_metrics.connections for r in rows.collect()}
    assert got == {"a": 151, "b": 151, "c": None, "d": None}


def test_names_and_keys(spark):
    rows = _stage2(spark, [{"linkedin_id": "a", "name": " Pat Example"}, {"linkedin_id": None, "name": "x"},
                           {"linkedin_id": "", "name": "Pat\t\tLee ", "first_name": " Pat ", "last_name": "Lee  Z "},
                           {"name": "no key"}])
    got = {r.linkedin_id: r for r in rows.collect()}
    assert set(got) == {"a", ""}
    assert got["a"].identity.full_name == "Pat Example" and got["a"].normalization_errors == []
    assert got[""].identity.full_name == "Pat Lee"
    assert (got[""].identity.first_name, got[""].identity.last_name) == ("Pat", "Lee  Z")
    assert [e.error for e in got[""].normalization_errors] == ["EXTRA_WHITESPACE"]


def test_positions_and_dates(spark):
    line = {"linkedinID": "a", "lastUpdated": "2024-05-01", "experienceList": [
        {"companyID": "c0", "companyName": "Empty", "positionList": []},
        {"companyID": "c1", "companyName": "NoList"},
        {"companyID": "c2", "companyName": "Two", "positionList": [
            {"title": "A", "startDate": "2019-05", "endDate": None},
            {"title": "B", "startDate": "2019-05-02", "endDate": "unknown"}]}]}
    r = stage_source_1(feeds.feed1_records(lines_df(spark, [line]))).collect()[0]
    assert r.last_updated.isoformat().startswith("2024-05-01T00:00")
    assert len(r.experience) == 2
    by_title = {e.title: e for e in r.experience}
    assert by_title["A"].start_date is None and by_title["A"].is_current is True
    assert str(by_title["B"].start_date) == "2019-05-02" and by_title["B"].is_current is False


def test_month_year_dates(spark):
    rows = _stage2(spark, [{"linkedin_id": "a", "experience": [
        {"company": "X", "title": "T", "start_date": "2019", "end_date": "October 2024"},
        {"company": "Y", "title": "G", "positions": [{"title": "inner"}]},
        "a plain string"]}])
    exp = rows.collect()[0].experience
    assert len(exp) == 3
    x = [e for e in exp if e.company_name == "X"][0]
    assert x.start_date is None and x.end_date is None and x.is_current is False
    y = [e for e in exp if e.company_name == "Y"][0]
    assert y.title == "G" and y.start_date is None and y.is_current is True


def test_duplicate_keys_multiply(spark):
    s1 = stage_source_1(feeds.feed1_records(lines_df(spark, [{"linkedinID": "k", "fullName": "a"}] * 2)))
    s2 = _stage2(spark, [{"linkedin_id": "k"}] * 3 + [{"linkedin_id": "K"}])
    merged = merge_canonical(s1, s2, DEFAULT_AS_OF)
    assert merged.filter(F.col("linkedin_id") == "k").count() == 6
    assert merged.count() == 7


def test_priority_and_recency(spark):
    s1 = stage_source_1(feeds.feed1_records(lines_df(spark, [
        {"linkedinID": "e", "headline": "", "lastUpdated": "2026-06-01T00:00:00Z", "linkedinConnections": None,
         "linkedinFollowers": 5},
        {"linkedinID": "n", "headline": "One", "linkedinConnections": 7}])))
    s2 = _stage2(spark, [{"linkedin_id": "e", "position": "Text", "connections": 9, "followers": 9}])
    got = {r.linkedin_id: r for r in merge_canonical(s1, s2, DEFAULT_AS_OF).collect()}
    assert got["e"].identity.headline == ""
    assert got["e"].social_metrics.connections is None and got["e"].social_metrics.followers == 5
    assert got["n"].social_metrics.connections == 7
    assert got["n"].social_metrics.metrics_as_of.year == 1970


def test_identical_entries_collapse(spark):
    pos = {"title": "A", "startDate": "2020-01-01"}
    line = {"linkedinID": "a", "experienceList": [{"companyID": "c", "positionList": [pos, pos]}]}
    s1 = stage_source_1(feeds.feed1_records(lines_df(spark, [line])))
    s2 = _stage2(spark, [{"linkedin_id": "zz"}])
    got = {r.linkedin_id: r for r in merge_canonical(s1, s2, DEFAULT_AS_OF).collect()}
    assert len(got["a"].experience) == 1


@pytest.mark.parametrize("headline,category", [
    ("ML Engineer", "Software Engineering"), ("Business Developer", "Software Engineering"),
    ("Recruiter", "Design"), ("Talent Acquisition", "Design"), ("Doctor", "Executive"),
    ("Event Coordinator", "Executive"), ("Head of HR", "Executive"), (None, "Other"), ("Nurse", "Other"),
    ("HR Partner", "Human Resources"), ("Data Scientist", "Data Science"),
])
def test_headline_rules(spark, headline, category):
    df = spark.createDataFrame([(headline,)], "h string")
    assert df.select(derive.classify_headline(F.col("h"))).collect()[0][0] == category


def test_years_null_without_dates(spark):
    s2 = _stage2(spark, [{"linkedin_id": "a", "experience": [{"company": "X", "start_date": None}]},
                         {"linkedin_id": "b", "experience": [{"company": "X", "start_date": "Jan 2025",
                                                             "end_date": "2019"}]}])
    got = {r.linkedin_id: r.y for r in s2.select(
        "linkedin_id", derive.years_of_experience(F.col("experience"), DEFAULT_AS_OF).alias("y")).collect()}
    assert got == {"a": None, "b": 1.0}


def test_hash_laws(spark):
    base = {"linkedin_id": "a", "name": "Pat", "first_name": "Pat", "connections": None, "skills": None,
            "experience": [{"company": "X", "title": "T", "start_date": "Jan 2020"},
                           {"company": "Y", "title": "U", "start_date": "Feb 2021"}]}
    variants = [
        base,
        {**base, "first_name": "Patricia"},
        {**base, "country_code": "US"},
        {**base, "experience": list(reversed(base["experience"]))},
        {**base, "connections": 0},
    ]
    hashes = []
    for rec in variants:
        s2 = _stage2(spark, [rec])
        s1 = stage_source_1(feeds.feed1_records(lines_df(spark, [{"linkedinID": "other"}])))
        canonical = derive.with_derived_fields(merge_canonical(s1, s2, DEFAULT_AS_OF), DEFAULT_AS_OF)
        hashes.append(export_view(canonical).filter(F.col("doc_id") == "a").collect()[0].sync_hash)
    assert len(set(hashes)) == 1
    changed = {**base, "name": "Pat B"}
    s2 = _stage2(spark, [changed])
    s1 = stage_source_1(feeds.feed1_records(lines_df(spark, [{"linkedinID": "other"}])))
    canonical = derive.with_derived_fields(merge_canonical(s1, s2, DEFAULT_AS_OF), DEFAULT_AS_OF)
    assert export_view(canonical).filter(F.col("doc_id") == "a").collect()[0].sync_hash != hashes[0]


def _profile_records(spark, objects):
    df = lines_df(spark, objects)
    return feeds.feed1_records(df).select(F.lit("source_1").alias("source"), "record_ref",
                                          F.col("file_name").alias("ord_file"), F.col("line_no").alias("ord_pos"), "v")


def test_paths_and_depth(spark):
    recs = _profile_records(spark, [{"a": [{"x": 1}, {"y": 2}]}, {"b": {"c": {"d": {"e": {"f": 1}}}}}])
    paths = {r.path for r in P.explode_json_paths(recs).collect()}
    assert paths == {"a", "a[].x", "b", "b.c", "b.c.d", "b.c.d.e"}


def test_completeness_rates(spark):
    recs = _profile_records(spark, [{"a": 1}, {"a": None}, {"a": ""}, {}])
    totals = P.record_counts(recs)
    stats = P.path_stats(P.explode_json_paths(recs))
    r = P.profile_completeness(stats, totals).collect()[0]
    assert (r.present, r.present_rate, r.null_rate, r.empty_rate, r.completeness) == (3, 0.75, 0.3333, 0.3333, 0.3333)


def test_type_inconsistency(spark):
    def issues(objs):
        recs = _profile_records(spark, objs)
        totals = P.record_counts(recs)
        stats = P.path_stats(P.explode_json_paths(recs))
        return {r.issue for r in P.detect_quality_issues(P.profile_completeness(stats, totals), stats, totals)
                .filter(F.col("path") == "end_year").collect()}
    assert "TYPE_INCONSISTENCY" in issues([{"end_year": 2022}, {"end_year": "2022-05"}])
    assert "TYPE_INCONSISTENCY" not in issues([{"end_year": 2022}, {"end_year": "2022-05"}, {"end_year": None}])


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_out_of_order_deliveries(spark, buckets):
    import random
    from datetime import datetime, timedelta

    from mergeloom.operators.reports import delivery_report
    rnd = random.Random(7)
    # made-up delivery metadata: repeated delivery times and names out of order
    rows = [(f"f{rnd.randint(0, 99):03d}-{i}", datetime(2025, 1, 1) + timedelta(hours=rnd.randint(0, 60)),
             rnd.choice([None, 0, 4]), False) for i in range(120)]
    df = spark.createDataFrame(rows, "file_name string, delivered_at timestamp, loaded_rows bigint, failed boolean")
    want = {}
    for f, t, n, _ in rows:
        late = any(t2 < t and f2 > f for f2, t2, _, _ in rows)
        files, recs, lates = want.get(t.date(), (0, 0, 0))
        want[t.date()] = (files + 1, recs + (n or 0), lates + late)
    got = {r.delivery_date: (r.files, r.records, r.out_of_order) for r in delivery_report(df, buckets).collect()}
    assert got == want


def test_head_lines_across_files(spark):
    from mergeloom.sources.sampling import head_lines
    # made-up line table: three files of 3, 1 and 4 lines, listed out of order
    rows = [(i, name, no, "{}") for i, (name, no) in enumerate(
        [("b", 1), ("a", 2), ("c", 4), ("a", 1), ("c", 1), ("a", 3), ("c", 2), ("c", 3)])]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")
    for n in (1, 3, 4, 5, 8, 20):
        got = sorted((r.file_name, r.line_no) for r in head_lines(df, n).collect())
        want = sorted((f, no) for _, f, no, _ in rows)[:n]
        assert got == want


def test_identity_components_long_chain(spark, scratch_folder):
    from mergeloom.operators.feed3 import identity_components
    from mergeloom.session import TableStore
    # made-up chain s00 - m0 - s01 - m1 - ... and a separate pair, listed in shuffled order
    edges = [(f"s{i:02d}", i) for i in range(30)] + [(f"s{i + 1:02d}", i) for i in range(30)] + [("x", 99), ("y", 99)]
    df = spark.createDataFrame(edges[::-1], "slug string, member bigint")
    store = TableStore(spark)
    counter = iter(range(1000))
    out = {r.slug: (r.component_id, r.component_size) for r in identity_components(
        df, df.select("slug").union(spark.createDataFrame([("lonely",)], "slug string")),
        lambda d: store.save(d, f"labels_{next(counter)}")).collect()}
    assert all(out[f"s{i:02d}"] == ("s00", 31) for i in range(31))
    assert out["x"] == out["y"] == ("x", 2)
    assert out["lonely"] == ("lonely", 1)


def test_runs_stop_without_feed_2(spark, scratch_folder):
    from mergeloom.plans import pipeline
    # made-up feeds: one person in feed 1, and feed 2 deliveries that hold no records
    folder = write_feeds(spark, scratch_folder, lines=lines_df(spark, [{"linkedinID": "a"}]),
                         files=files_df(spark, [[], "[{broken"]))
    with pytest.raises(pipeline.PipelineError):
        pipeline.run_end_to_end(spark, folder)
    with pytest.raises(Exception, match="feed 2 holds no records"):
        merge_jobs.stage_counts(spark, folder).collect()


def test_run_end_to_end_checks(spark, scratch_folder):
    from mergeloom.plans import pipeline
    # made-up feeds: a key in both feeds twice on one side, one error, one person per feed only
    lines = lines_df(spark, [{"linkedinID": "a", "lastUpdated": "2025-01-01"}, {"linkedinID": "b"},
                             {"linkedinID": "a", "lastUpdated": "2025-01-01"}])
    files = files_df(spark, [[{"linkedin_id": "a", "name": "A  B"}, {"linkedin_id": "c"}]])
    folder = write_feeds(spark, scratch_folder, lines=lines, files=files)
    checks = {(r.check, r.item): r.value for r in pipeline.run_end_to_end(spark, folder).collect()}
    assert checks == {
        ("raw_count", "source_1"): 3, ("raw_count", "source_2"): 2,
        ("staged_count", "source_1"): 3, ("staged_count", "source_2"): 2,
        ("canonical_count", "canonical"): 4,
        ("provenance", "source_1,source_2"): 2, ("provenance", "source_1"): 1, ("provenance", "source_2"): 1,
        ("error_count", "0"): 1, ("error_count", "1"): 3,
        ("duplicate_key", "a"): 2,
    }


def test_hash_ignores_skill_order(spark):
    hashes = set()
    for skills in (["SQL", "Go", "sql"], ["sql", "SQL", "Go", "Go"]):
        # made-up person whose skills differ only in order and repeats
        s1 = stage_source_1(feeds.feed1_records(lines_df(spark, [{"linkedinID": "a", "skills": skills}])))
        s2 = _stage2(spark, [{"linkedin_id": "zz"}])
        canonical = derive.with_derived_fields(merge_canonical(s1, s2, DEFAULT_AS_OF), DEFAULT_AS_OF)
        hashes.add(export_view(canonical).filter(F.col("doc_id") == "a").collect()[0].sync_hash)
    assert len(hashes) == 1
