"""Jobs over a few made-up people, against rows written out by hand."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from mergeloom import people
from mergeloom.plans import extra_jobs, merge_jobs, profile_jobs
from mergeloom.plans.context import FeedSet
from tests.conftest import files_df, lines_df, write_feeds

# made up for the test
FEED_1 = [
    {"id": "1", "linkedinID": "ann", "fullName": "Ann A", "headline": "Nurse", "skills": ["b", "a", "b"],
     people.SIGNALS[0][0]: True, people.SIGNALS[1][0]: False, "linkedinConnections": 5},
    {"id": "2", "linkedinID": "", "fullName": "Hidden"},
]
FEED_2 = [
    {"linkedin_id": "ann", "name": "Ann Other", "connections": 9,
     "certifications": [{"title": "T1", "subtitle": "Org", "credential_id": "C1"}, {"title": "T2"}]},
    {"linkedin_id": None, "name": "No key", "certifications": [{"title": "lost"}]},
    {"linkedin_id": "bob", "name": "Bob", "position": "Clerk"},
]
FEED_3 = "record_id bigint, member_num_id bigint, profile_slug string, full_name string, headline string, " \
         "city string, country_code string, connections bigint, followers bigint, updated_at timestamp, is_deleted boolean"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    feed3 = spark.createDataFrame([
        (1, 7, "bob", "Bob Three", "Chef", None, None, 3, None, None, False),
        (2, 8, "cat", "Cat", "Vet", None, None, 4, None, None, False)], FEED_3)
    return write_feeds(spark, str(tmp_path_factory.mktemp("feeds")), lines_df(spark, FEED_1),
                       files_df(spark, [FEED_2]), feed3)


def test_raw_records_are_kept_as_text(spark, folder):
    rows = sorted(merge_jobs.read_raw_records(spark, folder).collect(), key=lambda r: r.record_index)
    assert [r.record_index for r in rows] == [0, 1, 2]
    assert [json.loads(r.json_line) for r in rows] == FEED_2


def test_certifications(spark, folder):
    rows = merge_jobs.parse_certifications(spark, folder).collect()
    assert sorted((r.record_index, r.entry_index, r.title, r.issuing_org, r.issue_date, r.credential_id)
                  for r in rows) == [(0, 0, "T1", "Org", None, "C1"), (0, 1, "T2", None, None, None)]


def test_shared_schema_padding(spark, folder):
    rows = {r[1]: tuple(r)[2:] for r in merge_jobs.conform_to_schema(spark, folder).collect()}
    no_signals = (None,) * len(people.SIGNALS)
    file = "scrape/test-000.json#"
    assert rows == {
        "0": (["b", "a", "b"], 0, True, False, *no_signals[2:]), "1": ([], 0, *no_signals),
        file + "0": ([], 2, *no_signals), file + "2": ([], 0, *no_signals)}


def test_three_feeds(spark, folder):
    rows = {r.linkedin_id: (r.source_3_slug, r.source_systems, r.full_name, r.headline, r.connections)
            for r in extra_jobs.merge_n_sources(spark, folder).collect()}
    assert rows == {
        "ann": (None, ["source_1", "source_2"], "Ann A", "Nurse", 9),
        "": (None, ["source_1"], "Hidden", None, None),
        "bob": ("bob", ["source_2", "source_3"], "Bob", "Clerk", 3),
        "cat": ("cat", ["source_3"], "Cat", "Vet", 4)}


def test_derived_fields_per_merged_row(spark, folder):
    rows = merge_jobs.derive_fields(spark, folder).collect()
    first_refs = F.expr("record_ref = coalesce(source_1_ref, source_2_ref)")
    staged = merge_jobs.classify_headline(spark, folder).join(merge_jobs.match_sources(spark, folder), first_refs)
    assert ({r.linkedin_id: r.primary_portfolio for r in rows}
            == {r.linkedin_id: r.primary_portfolio for r in staged.collect()})
    assert {r.computation_method for r in rows} == {people.COMPUTATION_METHOD}
    assert {r.years_of_experience for r in rows} <= {None, 0.0}


def test_estimates_equal_exact_counts_when_few(spark, folder):
    exact = {(r.source, r.path): r.distinct_values for r in profile_jobs.profile_cardinality(spark, folder).collect()}
    near = {(r.source, r.path): r.distinct_estimate for r in profile_jobs.approx_cardinality(spark, folder).collect()}
    assert exact["source_2", "linkedin_id"] == 2 and exact["source_1", "fullName"] == 2
    assert near == exact


def test_merge_stores_only_the_fields_a_job_names(spark, folder):
    stored = FeedSet(spark, folder, merged=["skills"]).stored_staged1
    written = spark.read.parquet(stored.inputFiles()[0])
    assert written.columns == ["record_ref", "linkedin_id", "skills"]
    assert [r.skills for r in merge_jobs.union_skills(spark, folder).filter("source_1_ref = '0'").collect()] == [["a", "b"]]


@pytest.mark.parametrize("job", [merge_jobs.key_overlap, merge_jobs.validate_sources, merge_jobs.clean_names])
def test_whole_records_are_not_shuffled(spark, folder, job):
    plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "record_index#" not in "".join(line for line in plan.splitlines() if "Exchange" in line)
