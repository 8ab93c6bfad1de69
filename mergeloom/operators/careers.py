"""What histories and locations tell across people: moves between employers, and places filled in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def talent_flow(staged: DataFrame) -> DataFrame:
    """People per move from one company to the next (``from_company, to_company, people``), from staged rows of
    both feeds.

    A person's jobs are distinct (company, start month) pairs; every company of one month leads to every other
    company of the person's next month. A slug of '' names no person."""
    jobs = (staged.filter("linkedin_id != ''").select("linkedin_id", F.explode("experience").alias("e"))
            .filter("e.company_name != '' AND e.start_date IS NOT NULL")
            .select("linkedin_id", F.trunc("e.start_date", "month").alias("month"), "e.company_name").distinct())
    months = jobs.groupBy("linkedin_id", "month").agg(F.collect_list("company_name").alias("companies"))
    following = F.lead("companies").over(Window.partitionBy("linkedin_id").orderBy("month"))
    moves = (months.withColumn("next", following).filter("next IS NOT NULL")
             .select("linkedin_id", F.explode("companies").alias("from_company"), "next")
             .select("linkedin_id", "from_company", F.explode("next").alias("to_company"))
             .filter("from_company != to_company").distinct())
    return moves.groupBy("from_company", "to_company").agg(F.count("*").alias("people"))


def _known(column: str) -> Column:
    return F.when(F.col(column) != "", F.col(column))


def _most_frequent(counted: DataFrame, by: list[str], value: str) -> DataFrame:
    """Per ``by``, the ``value`` with the greatest ``n``; ties go to the smaller one."""
    return counted.groupBy(*by).agg(F.min(F.struct((-F.col("n")).alias("n"), F.col(value))).alias("best")).select(
        *by, F.col(f"best.{value}").alias(value))


def fill_locations(places1: DataFrame, places2: DataFrame) -> DataFrame:
    """``places2`` (feed 2's ``linkedin_id, country_code, locality`` and further columns) with the country of its
    code and the region of its place, as learned from ``places1`` (feed 1's ``linkedin_id, country, region, locality``).

    A code's country is the one that most pairs of records with the same slug give it. The pairs aren't built: a
    slug with a records of one country and b of one code stands for a * b of them."""
    keyed1 = places1.filter("linkedin_id != ''").groupBy("linkedin_id", _known("country").alias("country")).count()
    keyed2 = places2.filter("linkedin_id != ''").groupBy("linkedin_id", _known("country_code").alias("code")).agg(
        F.count("*").alias("others"))
    votes = (keyed1.filter("country IS NOT NULL").join(keyed2.filter("code IS NOT NULL"), "linkedin_id")
             .groupBy("code", "country").agg(F.sum(F.col("count").cast("decimal(38,0)") * F.col("others")).alias("n")))
    regions = (places1.select(*[_known(c).alias(c) for c in ("country", "region", "locality")]).dropna()
               .groupBy("country", "locality", "region").agg(F.count("*").alias("n")))
    countries = _most_frequent(votes, ["code"], "country").withColumnRenamed("code", "country_code")
    return (places2.join(countries, "country_code", "left")
            .join(_most_frequent(regions, ["country", "locality"], "region"), ["country", "locality"], "left")
            .select(*places2.columns, "country", "region"))
