"""Jobs about people against a plain-Python statement of their rules."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime, timezone
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from mergeloom.operators import careers, identity
from mergeloom.plans import extra_jobs
from tests.conftest import files_df, lines_df, write_feeds

SCALES = ["sf0.001", "odd"]
OLDEST = datetime(1, 1, 1, tzinfo=timezone.utc)


def digits(text):
    return str(int(text)) if isinstance(text, str) and re.fullmatch("[0-9]+", text) else None


def made_up_careers(spark, people):
    """Records with ``person_id``, full name and jobs given as company letters, all begun in one month."""
    rows = [(str(i), name, list(jobs)) for i, (name, jobs) in enumerate(people)]
    return spark.createDataFrame(rows, "person_id string, full_name string, jobs array<string>").withColumn(
        "experience", F.transform("jobs", lambda c: F.struct(c.alias("company_name"), F.lit("2020-01-05").cast("date").alias("start_date"))))


@pytest.mark.parametrize("least", [0.5, 0.7, 1.0])
def test_similar_careers_meet_over_rare_jobs(spark, least):
    import random
    rng = random.Random(1)
    people = [(rng.choice(["Ann Lee", "ann  lee ", "Bo"]), "".join(rng.sample("abcdefghijkl", rng.randint(0, 10)))) for _ in range(150)]
    rows = identity.probable_duplicates(made_up_careers(spark, people), lambda df: df, least).collect()
    expected = set()
    for (i, a), (j, b) in combinations(enumerate(people), 2):
        both, either = len(set(a[1]) & set(b[1])), len(set(a[1]) | set(b[1]))
        if a[0][0].lower() == b[0][0].lower() and either and both / either >= least:
            expected.add((*sorted([str(i), str(j)]), both))
    assert {(r.person_a, r.person_b, r.shared_jobs) for r in rows} == expected and len(rows) == len(expected)


def test_a_common_name_alone_makes_no_pairs(spark):
    """20,000 namesakes with a common employer but else different careers would make 200 million pairs."""
    people = spark.range(20_000).select(F.col("id").cast("string").alias("person_id"), F.lit("Jo Doe").alias("full_name"), F.transform(
        F.array(F.lit("same"), *[F.concat(F.lit(f"c{k}-"), F.col("id")) for k in range(3)]),
        lambda c: F.struct(c.alias("company_name"), F.lit("2020-01-05").cast("date").alias("start_date"))).alias("experience"))
    assert identity.probable_duplicates(people, lambda df: df).count() == 0


def by_frequency(counts):
    return min(counts, key=lambda k: (-counts[k], k)) if counts else None


def test_repeated_keys_vote_by_pairs(spark):
    """Three records against four are twelve pairs, which outvote ten single ones."""
    one = [("x", "Chad", "R", "L")] * 3 + [(str(i), "Mali", "R", "L") for i in range(10)] + [("", "Peru", "R", "L")] * 50
    two = [("x", "TD", "L")] * 4 + [(str(i), "TD", "L") for i in range(10)] + [("", "TD", ""), ("y", "", None), ("z", None, "L")]
    places1 = spark.createDataFrame(one, "linkedin_id string, country string, region string, locality string")
    places2 = spark.createDataFrame(two, "linkedin_id string, country_code string, locality string")
    found = Counter(tuple(r) for r in careers.fill_locations(places1, places2).collect())
    assert found == Counter({**{(str(i), "TD", "L", "Chad", "R"): 1 for i in range(10)}, ("x", "TD", "L", "Chad", "R"): 4,
                             ("", "TD", "", "Chad", None): 1, ("y", "", None, None, None): 1, ("z", None, "L", None, None): 1})


def test_member_ids_of_any_length(spark, scratch_folder):
    """Made-up people whose ids have more digits than a decimal holds, with and without zeros in front."""
    long = "9" * 45
    folder = write_feeds(spark, scratch_folder, lines=lines_df(spark, [
        {"linkedinID": "b", "linkedinNumID": long}, {"linkedinID": "c-old", "linkedinNumID": "007"}]),
        files=files_df(spark, [[{"linkedin_id": "a", "linkedin_num_id": "00" + long}, {"linkedin_id": "d", "linkedin_num_id": "7"},
                                {"linkedin_id": "e", "linkedin_num_id": "7"}]]),
        feed3=spark.createDataFrame([], "record_id bigint, member_num_id bigint, profile_slug string, full_name string, "
                                        "headline string, city string, country_code string, connections bigint, followers bigint, "
                                        "updated_at timestamp, is_deleted boolean"))
    assert {r.slug: r.component_id for r in extra_jobs.identity_components(spark, folder).collect()} == {
        "a": "a", "b": "a", "c-old": "c-old", "d": "c-old", "e": "c-old"}
    assert [tuple(r) for r in extra_jobs.slug_renames(spark, folder).collect()] == [("c-old", "7", "d", 2)]
