"""Derived fields: job category and years of experience, plus the alternative rules.

All rules are column expressions over a row's own history array, so deriving adds
no shuffle to the merge plan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeloom import people
from mergeloom.functions.cache import per_application
from mergeloom.functions.dates import date_literal
from mergeloom.functions.text import md5_of

DAYS_PER_YEAR = 365.25


def classify(text: Column, rules: list[tuple[str, list[str]]] = people.CATEGORY_RULES,
             default: str = people.OTHER_CATEGORY) -> Column:
    """The first category with a keyword contained in the lower-cased text; ``default`` for null or no match."""
    lowered = F.lower(text)
    chain = None
    for category, keywords in rules:
        cond = None
        for kw in keywords:
            hit = lowered.contains(kw)
            cond = hit if cond is None else (cond | hit)
        chain = F.when(cond, F.lit(category)) if chain is None else chain.when(cond, F.lit(category))
    return chain.otherwise(F.lit(default))


def classify_headline(headline: Column) -> Column:
    """The job category of a headline by the person configuration's keyword rules."""
    return classify(headline)


def _round_years(days: Column) -> Column:
    return F.round(days.cast("double") / F.lit(DAYS_PER_YEAR), 1)


def years_of_experience(experience: Column, as_of: datetime) -> Column:
    """Plain sum of (end, or the as_of date, minus start) days over dated entries, in years to one
    decimal. Overlaps both count and negative spans subtract; null when no entry has a start."""
    today = date_literal(as_of)
    dated = F.filter(experience, lambda e: e["start_date"].isNotNull())
    days = F.aggregate(dated, F.lit(0).cast("bigint"),
                       lambda acc, e: acc + F.datediff(F.coalesce(e["end_date"], today), e["start_date"]))
    return F.when(F.array_size(dated) > 0, _round_years(days))


def years_non_overlapping(experience: Column, as_of: datetime) -> Column:
    """Length of the union of the dated intervals [start, end or as_of) in years to one decimal.

    Intervals are sorted by start and folded with a running (covered days, current end)."""
    today = date_literal(as_of)
    spans = F.transform(
        F.filter(experience, lambda e: e["start_date"].isNotNull()),
        lambda e: F.struct(e["start_date"].alias("s"), F.coalesce(e["end_date"], today).alias("e")),
    )
    ordered = F.array_sort(spans)
    init = F.struct(F.lit(0).cast("bigint").alias("days"), F.lit(None).cast("date").alias("reach"))

    def step(acc: Column, x: Column) -> Column:
        start = F.when(acc["reach"].isNull(), x["s"]).otherwise(F.greatest(x["s"], acc["reach"]))
        gain = F.greatest(F.datediff(x["e"], start), F.lit(0)).cast("bigint")
        reach = F.when(acc["reach"].isNull(), F.greatest(x["e"], x["s"])).otherwise(
            F.greatest(acc["reach"], x["e"]))
        return F.struct((acc["days"] + gain).alias("days"), reach.alias("reach"))

    days = F.aggregate(ordered, init, step)["days"]
    return F.when(F.array_size(spans) > 0, _round_years(days))


def most_recent_title(experience: Column) -> Column:
    """Title of the dated entry with the latest start; ties: a current one first, then the
    smallest title (null last). Null when no entry has a start date."""
    dated = F.filter(experience, lambda e: e["start_date"].isNotNull())
    keyed = F.transform(dated, lambda e: F.struct(
        e["start_date"].alias("start"),
        F.coalesce(e["is_current"], F.lit(False)).alias("current"),
        e["title"].isNull().alias("title_missing"),
        e["title"].alias("title"),
    ))
    # ascending sort, so negate what should win: latest start, current, title present, smallest title
    ranked = F.array_sort(keyed, lambda a, b: _compare_recent(a, b))
    return F.when(F.array_size(keyed) > 0, F.get(ranked, 0)["title"])


def _compare_recent(a: Column, b: Column) -> Column:
    def cmp(x: Column, y: Column) -> Column:
        return F.when(x < y, -1).when(x > y, 1).otherwise(0)

    by_start = cmp(b["start"], a["start"])
    by_current = cmp(b["current"].cast("int"), a["current"].cast("int"))
    by_missing = cmp(a["title_missing"].cast("int"), b["title_missing"].cast("int"))
    by_title = F.when(a["title"].isNull() | b["title"].isNull(), 0).otherwise(cmp(a["title"], b["title"]))
    return (F.when(by_start != 0, by_start).when(by_current != 0, by_current)
            .when(by_missing != 0, by_missing).otherwise(by_title))


def with_derived_fields(canonical: DataFrame, as_of: datetime) -> DataFrame:
    """Set ``derived_fields`` on every canonical row: category from the headline, plain-sum years."""
    return canonical.withColumn("derived_fields", _derived_column(as_of))


@per_application
def _derived_column(as_of: datetime) -> Column:
    return F.struct(
        classify_headline(F.col("identity.headline")).alias("primary_portfolio"),
        years_of_experience(F.col("experience"), as_of).alias("years_of_experience"),
        F.lit(people.COMPUTATION_METHOD).alias("computation_method"),
    )


def shared_experience_id(e: Column) -> Column:
    """An id both feeds agree on: company id or name, title and start date (yyyy-MM-dd)."""
    return md5_of(F.coalesce(e["company_linkedin_id"], e["company_name"]), e["title"],
                  F.date_format(e["start_date"], "yyyy-MM-dd"))


def shared_education_id(e: Column) -> Column:
    return md5_of(e["institution_name"], e["degree"], F.date_format(e["start_date"], "yyyy-MM-dd"))


def dedupe_by_id(entries: Column, id_of, preferred_source: str = people.SOURCE_1) -> Column:
    """Keep one entry per shared id; an id that the preferred feed has keeps that feed's entry.

    Entries are tagged with their id and a preference rank, sorted, and an entry is kept
    when its id differs from the previous one. The sorted array is bound to a lambda variable, so
    that it is sorted once and not again for every entry."""
    tagged = F.transform(entries, lambda e: F.struct(
        id_of(e).alias("sid"),
        F.when(e["source_system"] == preferred_source, 0).otherwise(1).alias("rank"),
        e.alias("entry"),
    ))
    ordered = F.array_sort(tagged, lambda a, b: F.when(a["sid"] < b["sid"], -1).when(a["sid"] > b["sid"], 1)
                           .otherwise(a["rank"] - b["rank"]))
    kept = F.transform(F.array(ordered), lambda all_: F.filter(
        all_, lambda t, i: (i == 0) | (t["sid"] != F.get(all_, i - 1)["sid"])))
    return F.transform(F.get(kept, F.lit(0)), lambda t: t["entry"])
