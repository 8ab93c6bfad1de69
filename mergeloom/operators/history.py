"""What records with a ``person_id`` tell over time: every job of a person once, and what was known of them when."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergeloom import people
from mergeloom.functions.text import collapse_whitespace

#: Fields of a person whose changes are kept.
STATE = ["full_name", "headline", "city", "connections", "followers"]
#: The day that stands for records without a time, before all others.
UNTIMED = "0001-01-01"


def career_history(records: DataFrame) -> DataFrame:
    """One row per person and job, from the records' ``experience``.

    Entries with the same start month, company and title, whatever their case and spacing, are one job. It is told
    as feed 1 has it, else as the newest record does; a location or description that is missing there comes from the
    next entry that has one. Entries without a company are left out."""
    entries = records.select("person_id", "age", F.posexplode("experience").alias("place", "e")).select(
        "person_id", "e.*", F.struct((F.col("e.source_system") == people.SOURCE_1).alias("first"), "age",
                                     (-F.col("place")).alias("place")).alias("rank"))
    company, title = (F.lower(collapse_whitespace(F.col(c))) for c in ("company_name", "title"))
    told = ["company_name", "title", "start_date", "end_date", "is_current"]
    jobs = entries.filter(company != "").groupBy(
        "person_id", F.trunc("start_date", "month").alias("month"), company.alias("company"), title.alias("job")).agg(
        F.max_by(F.struct(*told), "rank").alias("told"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("rank"))).alias(c) for c in ("location", "description")],
        F.array_sort(F.collect_set("source_system")).alias("source_systems"))
    return jobs.select("person_id", "told.*", "location", "description", "source_systems")


def profile_history(records: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per person and longest period in which the newest known values in ``STATE`` stay the same, with
    ``valid_from`` and ``valid_to``. Records without a time count as older than all others.

    A person's moments are ordered within each day, and the days among themselves, so that nobody's records, however
    many there are, have to be ordered in one task."""
    moments = records.groupBy("person_id", F.col("age.time").alias("time")).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("age"))).alias(c) for c in STATE]).withColumn(
        "day", F.coalesce(F.to_date("time"), F.lit(UNTIMED).cast("date")))
    days, in_day = Window.partitionBy("person_id").orderBy("day"), Window.partitionBy("person_id", "day").orderBy("time")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    newest = moments.groupBy("person_id", "day").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("time"))).alias(c) for c in STATE])
    before = newest.select("person_id", "day", F.when(F.row_number().over(days) > 1, F.struct(
        *[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in STATE])).alias("before"))
    state = F.struct(*[F.coalesce(F.last(c, ignorenulls=True).over(in_day), F.col(f"before.{c}")).alias(c) for c in STATE])
    states = moments.join(before, ["person_id", "day"]).select("person_id", "day", "time", "before", state.alias("state"))
    last = F.coalesce(F.lag("state").over(in_day), F.col("before"))
    starts = checkpoint(states.withColumn("last", last).filter(F.col("last").isNull() | ~F.col("last").eqNullSafe(F.col("state")))
                        .select("person_id", "day", "time", "state"))
    following = starts.groupBy("person_id", "day").agg(F.min("time").alias("first")).select(
        "person_id", "day", F.lead("first").over(days).alias("next"))
    return starts.join(following, ["person_id", "day"]).select(
        "person_id", F.col("time").alias("valid_from"), F.coalesce(F.lead("time").over(in_day), F.col("next")).alias("valid_to"),
        "state.*")
