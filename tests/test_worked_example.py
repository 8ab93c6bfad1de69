"""One person in both feeds, carried through staging, merge, derived fields and export.

The two records are made up for the test."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F

from mergeloom import DEFAULT_AS_OF
from mergeloom.operators.derive import with_derived_fields
from mergeloom.operators.export import export_view
from mergeloom.operators.merge import merge_canonical
from mergeloom.operators.normalize import stage_source_1, stage_source_2
from mergeloom.sources import feeds
from tests.conftest import files_df, lines_df

FEED_1 = {
    "id": "a1", "linkedinID": "pat-example", "fullName": "Pat Example", "headline": "Backend Developer",
    "about": None, "lastUpdated": "2025-06-01T00:00:00Z", "linkedinConnections": 100, "linkedinFollowers": 10,
    "skills": ["SQL", "Go", "SQL"],
    "experienceList": [{"companyID": "c1", "companyName": "Acme", "positionList": [
        {"title": "Engineer", "startDate": "2020-01-01T00:00:00Z", "endDate": "2022-01-01T00:00:00Z"}]}],
}
FEED_2 = {
    "id": "b1", "linkedin_id": "pat-example", "name": "Pat  Example", "position": "Founder", "about": "Hello",
    "connections": 120, "followers": None, "country_code": "US",
    "experience": [
        {"company": "Acme", "company_id": "acme", "title": "Engineer", "start_date": "Jan 2020", "end_date": "Jan 2022"},
        {"company": "Beta", "title": "Lead", "start_date": "Jan 2021", "end_date": "Present"},
    ],
}


def _person(spark):
    s1 = stage_source_1(feeds.feed1_records(lines_df(spark, [FEED_1])))
    s2 = stage_source_2(feeds.feed2_records(files_df(spark, [[FEED_2]])), DEFAULT_AS_OF)
    canonical = with_derived_fields(merge_canonical(s1, s2, DEFAULT_AS_OF), DEFAULT_AS_OF)
    return canonical


def test_merged_person(spark):
    rows = _person(spark).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.canonical_id == "a767311d261fa64bea9d7af924977b4a"
    assert (r.identity.full_name, r.identity.headline, r.identity.about) == ("Pat Example", "Backend Developer", "Hello")
    assert (r.social_metrics.connections, r.social_metrics.followers) == (120, 10)
    ids = sorted(e.experience_id for e in r.experience)
    assert len(r.experience) == 3
    assert "72eab993c7a5c03e6b455a1b395ff0ec" in ids
    assert "fc7a88d3d7bed7fa72385e6f8b9442aa" in ids
    assert r.skills == ["Go", "SQL"]
    assert r.derived_fields.primary_portfolio == "Software Engineering"
    assert r.derived_fields.years_of_experience == 9.0
    assert [(e.field, e.error, e.raw_value) for e in r.normalization_errors] == [
        ("full_name", "EXTRA_WHITESPACE", "Pat  Example")]
    assert r.provenance.source_systems == ["source_1", "source_2"]


def test_experience_ids_are_md5_of_their_parts(spark):
    assert hashlib.md5(b"c1Engineer2020-01-01 00:00:00+00").hexdigest() == "72eab993c7a5c03e6b455a1b395ff0ec"
    assert hashlib.md5(b"acmeEngineerJan 2020").hexdigest() == "fc7a88d3d7bed7fa72385e6f8b9442aa"


def test_export_row(spark):
    out = export_view(_person(spark)).collect()[0]
    assert out.doc_id == out.linkedin_id == "pat-example"
    assert out.source_systems == ["source_1", "source_2"]
    experience = json.loads(out.experience_json)
    assert [e["experience_id"] for e in experience] == sorted(e["experience_id"] for e in experience)
    assert all("description" in e for e in experience)
    assert len(out.sync_hash) == 32
    assert out.last_modified_at.year == 2026


def test_years_without_overlap(spark):
    from mergeloom.operators.derive import years_non_overlapping
    r = _person(spark).select(years_non_overlapping(F.col("experience"), DEFAULT_AS_OF).alias("y")).collect()[0]
    assert r.y == 6.0
