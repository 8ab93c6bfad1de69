"""People: the records of all feeds that belong to one person, and what follows from them.

Records that share a slug or a member id are one person, also through others. :func:`person_records` brings the
three feeds' records to one shape, :func:`assign_persons` names each record's person, and the other functions
work on the result: one row per person, pairs of people who may be the same, and the merge by person.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeloom import people
from mergeloom.functions import json as J
from mergeloom.functions.text import collapse_whitespace
from mergeloom.operators import normalize as N
from mergeloom.operators.derive import shared_education_id, shared_experience_id
from mergeloom.operators.feed3 import identity_components
from mergeloom.operators.merge import match_sources, resolve_matched

#: Fields of which a person has the newest value.
NEWEST = ["full_name", "headline", "about", "city", "connections", "followers"]
#: By how much products of sizes and similarities may be off; bounds are looser by it, the last check is exact.
ROUNDING = 1e-9
HISTORIES = {"experience": shared_experience_id, "education": shared_education_id}


def member_id(text: Column) -> Column:
    """Digit text as a number of any length: without zeros in front. Other text gives null."""
    return F.when(text.rlike("^[0-9]+$"), F.regexp_replace(text, "^0+(?=[0-9])", ""))


def _order(source_rank: int, time: Column, file_name: Column, number: Column) -> Column:
    """What makes a record newer: a time at all, its time, its feed's rank, then its place in the feed."""
    return F.struct(time.isNotNull().alias("timed"), time.alias("time"), F.lit(source_rank).alias("rank"),
                    file_name.alias("file"), number.cast("bigint").alias("number"))


def person_records(records1: DataFrame, records2: DataFrame, updates: DataFrame,
                   experience_2: Callable[[Column], Column] = N.parse_experience) -> DataFrame:
    """Every record of the three feeds: ``source_system, record_ref, slug, member``, the order of its age, the
    fields in ``NEWEST``, ``skills``, ``experience`` and ``education``. ``records1`` and ``records2`` are parsed
    records (null keys included), ``updates`` the third feed's log, whose copies count once; ``experience_2`` reads
    the jobs of a feed 2 record."""
    v, none = F.col("v"), F.lit("")
    first, second = N.identity_source_1(v), N.identity_source_2(v)
    times = datetime(1970, 1, 1)  # only needed to build the metrics of feed 2, whose time is not read
    metrics_1, metrics_2 = N.social_metrics_source_1(v), N.social_metrics_source_2(v, times)

    def shaped(df: DataFrame, source: str, ref, slug, member, order, fields, skills, experience, education) -> DataFrame:
        return df.select(F.lit(source).alias("source_system"), ref.alias("record_ref"),
                         F.when(slug != "", slug).alias("slug"), member.alias("member"), order.alias("age"),
                         *[c.alias(name) for name, c in zip(NEWEST, fields, strict=True)],
                         skills.alias("skills"), experience.alias("experience"), education.alias("education"))

    one = shaped(records1, people.SOURCE_1, F.col("record_ref"), N.key_source_1(v), member_id(J.string(v, "linkedinNumID")),
                 _order(3, N.last_updated_source_1(v), none, F.col("line_id")),
                 [first["full_name"], first["headline"], first["about"], N.location_source_1(v)["locality"],
                  metrics_1["connections"], metrics_1["followers"]],
                 N.skills_source_1(v), N.flatten_positions(v), N.education_source_1(v))
    two = shaped(records2, people.SOURCE_2, F.col("record_ref"), N.key_source_2(v), member_id(J.string(v, "linkedin_num_id")),
                 _order(2, F.col("delivered_at"), F.col("file_name"), F.col("record_index")),
                 [second["full_name"], second["headline"], second["about"], N.location_source_2(v)["locality"],
                  metrics_2["connections"], metrics_2["followers"]],
                 N.empty("string"), experience_2(v), N.education_source_2(v))
    three = shaped(updates.dropDuplicates(["record_id"]), people.SOURCE_3, F.col("record_id").cast("string"),
                   F.col("profile_slug"), F.col("member_num_id").cast("string"),
                   _order(1, F.col("updated_at"), none, F.col("record_id")),
                   [F.col("full_name"), F.col("headline"), F.lit(None).cast("string"), F.col("city"), F.col("connections"),
                    F.col("followers")], N.empty("string"), N.empty(N.EXPERIENCE), N.empty(N.EDUCATION))
    return one.unionByName(two).unionByName(three)


def assign_persons(records: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``records`` (stored) with ``person_id``: the smallest slug of the person; without slugs ``id:`` and the
    member id; a record with neither is a person by itself, named after it."""
    links = checkpoint(records.select("slug", "member").distinct())
    both = links.filter("slug IS NOT NULL AND member IS NOT NULL")
    of_slug = checkpoint(identity_components(both, links.filter("slug IS NOT NULL").select("slug"), checkpoint)
                         .select("slug", F.col("component_id").alias("by_slug")))
    of_member = both.join(of_slug, "slug").groupBy("member").agg(F.min("by_slug").alias("by_member"))
    named = links.join(of_slug, "slug", "left").join(of_member, "member", "left").select(
        F.col("slug").alias("s"), F.col("member").alias("m"),
        F.coalesce("by_slug", "by_member", F.concat(F.lit("id:"), F.col("member"))).alias("linked"))
    linked = records.filter("slug IS NOT NULL OR member IS NOT NULL")
    alone = records.filter("slug IS NULL AND member IS NULL")
    # text keys instead of null-safe ones, so that the join stays one that can be split where a key is heavy
    key = [F.coalesce(c, F.lit("\x00")) for c in (F.col("slug"), F.col("member"), F.col("s"), F.col("m"))]
    return (linked.join(named, (key[0] == key[2]) & (key[1] == key[3])).withColumn("person_id", F.col("linked"))
            .drop("s", "m", "linked")
            .unionByName(alone.withColumn("person_id", F.concat_ws(":", "source_system", "record_ref"))))


def consolidate_people(records: DataFrame) -> DataFrame:
    """One row per person from records with ``person_id``: their slugs, feeds and skills, the newest non-null value
    of each field, and each job and degree once, as feed 1 has it if it does.

    Entries are reduced per person and id before a person's are put together, so a person with very many
    records is spread over tasks until only distinct entries are left."""
    whole = records.groupBy("person_id").agg(
        F.array_sort(F.collect_set("slug")).alias("slugs"),
        F.array_sort(F.collect_set("source_system")).alias("source_systems"),
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("age"))).alias(f) for f in NEWEST])
    skills = (records.select("person_id", F.explode("skills").alias("skill")).distinct().groupBy("person_id")
              .agg(F.array_sort(F.collect_list("skill")).alias("skills")))
    result = whole.join(skills, "person_id", "left")
    for column, shared_id in HISTORIES.items():
        entries = records.select("person_id", F.explode(column).alias("e"))
        kept = entries.groupBy("person_id", shared_id(F.col("e")).alias("id")).agg(
            F.min(F.struct(F.col("e.source_system").alias("source"), F.col("e").alias("entry"))).alias("first"))
        result = result.join(kept.groupBy("person_id").agg(
            F.array_sort(F.collect_list("first.entry")).alias(column)), "person_id", "left")
    kinds = {"skills": "string", "experience": N.EXPERIENCE, "education": N.EDUCATION}
    result = result.withColumns({c: F.coalesce(F.col(c), N.empty(kind)) for c, kind in kinds.items()})
    return result.select("person_id", "slugs", "source_systems", *NEWEST, *kinds,
                         F.size("experience").alias("n_experience"), F.size("education").alias("n_education"))


def probable_duplicates(records: DataFrame, checkpoint: Callable[[DataFrame], DataFrame],
                        least: float = 0.5) -> DataFrame:
    """Pairs of people with a name in common whose sets of jobs (company and start month) have a Jaccard similarity
    of ``least`` or more: ``person_a, person_b, shared_jobs, similarity``.

    Two such people share one of their rarest jobs: of n jobs, all but ``ceil(least * n) - 1`` are enough to look
    at, in the order of how many people with the same name have them. So people meet over a name and a rare job,
    never over a name alone."""
    jobs = checkpoint(records.select("person_id", F.explode("experience").alias("e")).filter(
        "e.company_name IS NOT NULL AND e.start_date IS NOT NULL").select(
        "person_id", F.struct(F.col("e.company_name").alias("company"), F.trunc("e.start_date", "month").alias("month"))
        .alias("job")).distinct())
    name = F.lower(collapse_whitespace(F.col("full_name")))
    names = records.select("person_id", name.alias("name")).filter("name != ''").distinct()
    named = names.join(jobs, "person_id")
    shared = named.groupBy("name", "job").agg(F.count("*").alias("people")).filter("people > 1")
    ranked = named.join(shared, ["name", "job"], "left").groupBy("name", "person_id").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("people", F.lit(1)).alias("people"), "job"))).alias("jobs"))
    size = F.size("jobs")
    rare = ranked.select("name", "person_id", size.alias("n"), F.explode(
        F.slice("jobs", 1, (size - F.ceil(size * least - ROUNDING) + 1).cast("int"))).alias("j")).filter("j.people > 1").select(
        "name", "person_id", "n", "j.job")
    a, b = (rare.withColumnsRenamed({"person_id": f"person_{x}", "n": f"n_{x}"}) for x in "ab")
    sizes = F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * least - ROUNDING
    near = a.join(b, ["name", "job"]).filter((F.col("person_a") < F.col("person_b")) & sizes)
    sets = jobs.groupBy("person_id").agg(F.collect_list("job").alias("jobs"))
    pairs = near.select("person_a", "person_b").distinct()
    for x in "ab":
        pairs = pairs.join(sets.withColumnsRenamed({"person_id": f"person_{x}", "jobs": f"jobs_{x}"}), f"person_{x}")
    common = F.size(F.array_intersect("jobs_a", "jobs_b")).cast("bigint")
    return (pairs.select("person_a", "person_b", common.alias("shared_jobs"),
                         (common / (F.size("jobs_a") + F.size("jobs_b") - common)).alias("similarity"))
            .filter(F.col("similarity") >= least))


def merge_by_person(staged1: DataFrame, staged2: DataFrame, components: DataFrame, as_of: datetime) -> DataFrame:
    """The canonical merge with each slug's ``component_id`` as the key instead of the slug itself; the slug ''
    names no person and stays a key of its own. ``linkedin_id`` is feed 1's slug, else feed 2's."""
    def keyed(staged: DataFrame) -> DataFrame:
        named = components.select(F.col("slug").alias("linkedin_id"), F.col("component_id").alias("person_key"))
        return staged.filter("linkedin_id != ''").join(named, "linkedin_id").unionByName(
            staged.filter("linkedin_id = ''").withColumn("person_key", F.lit("")))

    matched = match_sources(keyed(staged1), keyed(staged2), "person_key")
    own = F.coalesce("s1_linkedin_id", "s2_linkedin_id").alias("own_slug")
    merged = resolve_matched(matched, as_of, [own]).withColumnsRenamed({"linkedin_id": "component_id"})
    return merged.withColumnRenamed("own_slug", "linkedin_id")
