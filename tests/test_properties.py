"""Properties of the merge over generated feeds: partitioning never changes rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mergeloom import DEFAULT_AS_OF
from mergeloom.operators.export import export_view
from mergeloom.operators.derive import with_derived_fields
from mergeloom.operators.merge import merge_canonical
from mergeloom.operators.normalize import stage_source_1, stage_source_2
from mergeloom.sources import feeds
from tests.conftest import files_df, lines_df

# generated people: a few slugs (with '' and a case variant) so keys repeat on both sides
KEYS = st.sampled_from(["", "a", "A", "b", "c-old", None])
SKILLS = st.lists(st.sampled_from(["SQL", "sql", "Go", None]), max_size=3)
PERSON_1 = st.fixed_dictionaries({"linkedinID": KEYS, "fullName": st.sampled_from(["Ann", "", None]),
                                  "lastUpdated": st.sampled_from(["2025-06-01", "2026-06-01T00:00:00Z", None, "x"]),
                                  "linkedinConnections": st.sampled_from([1, None, "5+"]), "skills": SKILLS})
PERSON_2 = st.fixed_dictionaries({"linkedin_id": KEYS, "name": st.sampled_from(["Ann  B", "Bo", None]),
                                  "connections": st.sampled_from([3, "4", "500+", None])})


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(PERSON_1, min_size=1, max_size=8), st.lists(PERSON_2, min_size=1, max_size=8))
def test_merge_is_independent_of_layout(spark, people_1, people_2):
    s1 = stage_source_1(feeds.feed1_records(lines_df(spark, people_1)))
    s2 = stage_source_2(feeds.feed2_records(files_df(spark, [people_2])), DEFAULT_AS_OF)

    def rows(a, b):
        merged = with_derived_fields(merge_canonical(a, b, DEFAULT_AS_OF), DEFAULT_AS_OF)
        return sorted(map(repr, export_view(merged, keep=["source_1_ref", "source_2_ref"]).collect()))

    base = rows(s1, s2)
    assert rows(s1.repartition(3), s2.repartition(2)) == base
    assert rows(s1.coalesce(1), s2) == base
    counts_1, counts_2 = {}, {}
    for p in people_1:
        if isinstance(p["linkedinID"], str):
            counts_1[p["linkedinID"]] = counts_1.get(p["linkedinID"], 0) + 1
    for p in people_2:
        if isinstance(p["linkedin_id"], str):
            counts_2[p["linkedin_id"]] = counts_2.get(p["linkedin_id"], 0) + 1
    expected = sum(counts_1.get(k, 1) * counts_2.get(k, 1) for k in set(counts_1) | set(counts_2))
    assert len(base) == expected
