"""Normalization of each feed to the shared staged schema.

Each builder maps a parsed record (variant column ``v``) to one part of the staged
row; ``stage_source_1`` and ``stage_source_2`` assemble them. Staging is one
projection and one filter per feed: no shuffle, and every rule is a built-in
expression or a higher-order function over the record's own arrays.

The staged row (shared by both feeds)::

    record_ref, linkedin_id, identity, identity_sources, location, social_metrics,
    experience, education, certifications, skills, computed_signals,
    source_id, source_system, last_updated, normalization_errors
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeloom import people
from mergeloom.functions import json as J
from mergeloom.functions.cache import per_application
from mergeloom.functions.dates import (
    instant_text, parse_instant, parse_month_year, ts_literal, utc_date,
)
from mergeloom.functions.text import collapse_whitespace, has_whitespace_run, md5_of, strip_whitespace

IDENTITY_SOURCE = "struct<source_system:string,full_name:string,headline:string,about:string,last_updated:timestamp>"
EXPERIENCE = ("struct<experience_id:string,company_name:string,company_linkedin_id:string,title:string,"
              "start_date:date,end_date:date,location:string,description:string,is_current:boolean,"
              "source_system:string>")
EDUCATION = ("struct<education_id:string,institution_name:string,degree:string,field_of_study:string,"
             "start_date:date,end_date:date,source_system:string>")
CERTIFICATION = "struct<title:string,issuing_org:string,issue_date:date,credential_id:string>"
ERROR = "struct<field:string,error:string,raw_value:string>"
SIGNALS = "struct<" + ",".join(f"{name}:boolean" for _, name in people.SIGNALS) + ">"

STAGED_COLUMNS = [
    "linkedin_id", "identity", "identity_sources", "location", "social_metrics", "experience", "education",
    "certifications", "skills", "computed_signals", "source_id", "source_system", "last_updated",
    "normalization_errors",
]


def empty(element_type: str) -> Column:
    """A typed empty array."""
    return F.array().cast(f"array<{element_type}>")


def _variants(v: Column, key: str) -> Column:
    return F.coalesce(J.array(v, key), empty("variant"))


# ---------------------------------------------------------------- keys and errors

def key_source_1(v: Column) -> Column:
    """Feed 1's join key: ``linkedinID`` when it is a JSON string (untrimmed), else null."""
    return J.string(v, "linkedinID")


def key_source_2(v: Column) -> Column:
    return J.string(v, "linkedin_id")


def last_updated_source_1(v: Column) -> Column:
    """``lastUpdated`` as an ISO 8601 instant or a yyyy-MM-dd date at midnight UTC, else null."""
    return parse_instant(J.string(v, "lastUpdated"))


def _error(field: str, error: str, raw: Column | None = None) -> Column:
    return F.struct(F.lit(field).alias("field"), F.lit(error).alias("error"),
                    (raw if raw is not None else F.lit("")).alias("raw_value"))


def errors_source_1(v: Column) -> Column:
    """Rule order: missing key, then missing or unparsable ``lastUpdated``."""
    return F.array_compact(F.array(
        F.when(J.is_null_or_absent(v, "linkedinID"), _error("linkedin_id", "NULL_VALUE")),
        F.when(last_updated_source_1(v).isNull(), _error("last_updated", "NULL_VALUE")),
    )).cast(f"array<{ERROR}>")


def errors_source_2(v: Column) -> Column:
    """Rule order: missing key, then a full name with a whitespace run (raw name kept)."""
    name = J.string(v, "name")
    return F.array_compact(F.array(
        F.when(J.is_null_or_absent(v, "linkedin_id"), _error("linkedin_id", "NULL_VALUE")),
        F.when(has_whitespace_run(name), _error("full_name", "EXTRA_WHITESPACE", name)),
    )).cast(f"array<{ERROR}>")


# ---------------------------------------------------------------- identity

def identity_source_1(v: Column) -> Column:
    return F.struct(
        J.string(v, "fullName").alias("full_name"),
        J.string(v, "firstName").alias("first_name"),
        J.string(v, "lastName").alias("last_name"),
        J.string(v, "headline").alias("headline"),
        J.string(v, "about").alias("about"),
    )


def identity_source_2(v: Column) -> Column:
    return F.struct(
        collapse_whitespace(J.string(v, "name")).alias("full_name"),
        strip_whitespace(J.string(v, "first_name")).alias("first_name"),
        strip_whitespace(J.string(v, "last_name")).alias("last_name"),
        J.string(v, "position").alias("headline"),
        J.string(v, "about").alias("about"),
    )


def lineage(identity: Column, source_system: str, last_updated: Column) -> Column:
    """One-entry identity lineage: the feed's own name, headline and about with its timestamp."""
    return F.array(F.struct(
        F.lit(source_system).alias("source_system"),
        identity["full_name"].alias("full_name"),
        identity["headline"].alias("headline"),
        identity["about"].alias("about"),
        last_updated.alias("last_updated"),
    ))


# ---------------------------------------------------------------- location and metrics

def location_source_1(v: Column) -> Column:
    return F.struct(
        J.string(v, "location").alias("display_string"),
        J.string(v, "locationDetails.country.name").alias("country"),
        J.string(v, "locationDetails.region.name").alias("region"),
        J.string(v, "locationDetails.locality.name").alias("locality"),
        F.lit(None).cast("string").alias("country_code"),
        F.transform(_variants(v, "locationIDList"), lambda e: J.integer(e)).alias("location_ids"),
    )


def location_source_2(v: Column) -> Column:
    return F.struct(
        J.string(v, "location").alias("display_string"),
        F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("string").alias("region"),
        J.string(v, "city").alias("locality"),
        J.string(v, "country_code").alias("country_code"),
        empty("bigint").alias("location_ids"),
    )


def social_metrics_source_1(v: Column) -> Column:
    return F.struct(
        J.integer(v, "linkedinConnections").alias("connections"),
        J.integer(v, "linkedinFollowers").alias("followers"),
        last_updated_source_1(v).alias("metrics_as_of"),
    )


def social_metrics_source_2(v: Column, as_of: datetime) -> Column:
    return F.struct(
        J.integer_text(v, "connections").alias("connections"),
        J.integer_text(v, "followers").alias("followers"),
        ts_literal(as_of).alias("metrics_as_of"),
    )


# ---------------------------------------------------------------- histories

def position_entry(company: Column, position: Column, source_system: str = people.SOURCE_1) -> Column:
    """One history entry from a feed 1 company and one of its positions."""
    start_raw = J.text(position, "startDate")
    start = parse_instant(J.string(position, "startDate"))
    end = parse_instant(J.string(position, "endDate"))
    company_id = J.text(company, "companyID")
    title = J.text(position, "title")
    return F.struct(
        md5_of(company_id, title, instant_text(start, start_raw)).alias("experience_id"),
        J.text(company, "companyName").alias("company_name"),
        company_id.alias("company_linkedin_id"),
        title.alias("title"),
        utc_date(start).alias("start_date"),
        utc_date(end).alias("end_date"),
        J.text(position, "location").alias("location"),
        J.text(position, "description").alias("description"),
        J.is_null_or_absent(position, "endDate").alias("is_current"),
        F.lit(source_system).alias("source_system"),
    )


def flatten_positions(v: Column) -> Column:
    """Feed 1: one entry per position of every company; companies without positions give none."""
    return F.flatten(F.transform(
        _variants(v, "experienceList"),
        lambda company: F.transform(_variants(company, "positionList"), lambda p: position_entry(company, p)),
    )).cast(f"array<{EXPERIENCE}>")


def experience_entry(e: Column, source_system: str = people.SOURCE_2, group: Column | None = None) -> Column:
    """One history entry from a feed 2 experience element (grouped and non-object elements included), or from a
    position in the element ``group``, which has the company."""
    start_raw = J.string(e, "start_date")
    end_raw = J.string(e, "end_date")
    company = J.string(e if group is None else group, "company")
    company_id = J.string(e if group is None else group, "company_id")
    title = J.string(e, "title")
    return F.struct(
        md5_of(F.coalesce(company_id, company), title, J.text(e, "start_date")).alias("experience_id"),
        company.alias("company_name"),
        company_id.alias("company_linkedin_id"),
        title.alias("title"),
        parse_month_year(start_raw).alias("start_date"),
        parse_month_year(end_raw).alias("end_date"),
        J.string(e, "location").alias("location"),
        J.string(e, "description").alias("description"),
        (F.coalesce(J.text(e, "end_date"), F.lit("Present")) == F.lit("Present")).alias("is_current"),
        F.lit(source_system).alias("source_system"),
    )


def parse_experience(v: Column) -> Column:
    """Feed 2: one entry per element of ``experience``."""
    return F.transform(_variants(v, "experience"), lambda e: experience_entry(e)).cast(f"array<{EXPERIENCE}>")


def parse_positions(v: Column) -> Column:
    """Feed 2, with the jobs inside grouped elements: an element with a non-empty ``positions`` array gives one entry
    per object in it instead of one for itself."""
    def entries(e: Column) -> Column:
        positions = F.filter(_variants(e, "positions"), lambda p: J.type_name(p).startswith("OBJECT"))
        return F.when(J.array_size(e, "positions") > 0, F.transform(positions, lambda p: experience_entry(p, group=e))).otherwise(
            F.array(experience_entry(e)))

    return F.flatten(F.transform(_variants(v, "experience"), entries)).cast(f"array<{EXPERIENCE}>")


def education_entry_source_1(e: Column) -> Column:
    name = J.string(e, "name")
    subject = J.string(e, "subject")
    start = parse_instant(J.string(e, "startDate"))
    return F.struct(
        md5_of(name, subject, instant_text(start, J.text(e, "startDate"))).alias("education_id"),
        name.alias("institution_name"),
        F.lit(None).cast("string").alias("degree"),
        subject.alias("field_of_study"),
        utc_date(start).alias("start_date"),
        utc_date(parse_instant(J.string(e, "endDate"))).alias("end_date"),
        F.lit(people.SOURCE_1).alias("source_system"),
    )


def education_entry_source_2(e: Column) -> Column:
    title = J.string(e, "title")
    degree = J.string(e, "degree")
    return F.struct(
        md5_of(title, degree).alias("education_id"),
        title.alias("institution_name"),
        degree.alias("degree"),
        J.string(e, "field").alias("field_of_study"),
        F.lit(None).cast("date").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(people.SOURCE_2).alias("source_system"),
    )


def education_source_1(v: Column) -> Column:
    return F.transform(_variants(v, "educationList"), education_entry_source_1).cast(f"array<{EDUCATION}>")


def education_source_2(v: Column) -> Column:
    return F.transform(_variants(v, "education"), education_entry_source_2).cast(f"array<{EDUCATION}>")


def certification_entry(e: Column) -> Column:
    return F.struct(
        J.string(e, "title").alias("title"),
        J.string(e, "subtitle").alias("issuing_org"),
        F.lit(None).cast("date").alias("issue_date"),
        J.string(e, "credential_id").alias("credential_id"),
    )


def parse_certifications(v: Column) -> Column:
    return F.transform(_variants(v, "certifications"), certification_entry).cast(f"array<{CERTIFICATION}>")


# ---------------------------------------------------------------- padding to the shared schema

def skills_source_1(v: Column) -> Column:
    """Skills as given: order, repeats, case and null elements kept; empty when absent."""
    return F.transform(_variants(v, "skills"), lambda e: J.string(e))


def signals_source_1(v: Column) -> Column:
    return F.struct(*[J.boolean(v, raw).alias(name) for raw, name in people.SIGNALS])


# ---------------------------------------------------------------- staging

@per_application
def _staged_columns_1() -> list[Column]:
    v = F.col("v")
    return [
        F.col("record_ref"),
        key_source_1(v).alias("linkedin_id"),
        identity_source_1(v).alias("identity"),
        location_source_1(v).alias("location"),
        social_metrics_source_1(v).alias("social_metrics"),
        flatten_positions(v).alias("experience"),
        education_source_1(v).alias("education"),
        empty(CERTIFICATION).alias("certifications"),
        skills_source_1(v).alias("skills"),
        signals_source_1(v).alias("computed_signals"),
        J.text(v, "id").alias("source_id"),
        F.lit(people.SOURCE_1).alias("source_system"),
        last_updated_source_1(v).alias("last_updated"),
        errors_source_1(v).alias("normalization_errors"),
        lineage(F.col("identity"), people.SOURCE_1, F.col("last_updated")).alias("identity_sources"),
    ]


@per_application
def _staged_columns_2(as_of: datetime) -> list[Column]:
    v = F.col("v")
    return [
        F.col("record_ref"),
        key_source_2(v).alias("linkedin_id"),
        identity_source_2(v).alias("identity"),
        location_source_2(v).alias("location"),
        social_metrics_source_2(v, as_of).alias("social_metrics"),
        parse_experience(v).alias("experience"),
        education_source_2(v).alias("education"),
        parse_certifications(v).alias("certifications"),
        empty("string").alias("skills"),
        F.lit(None).cast(SIGNALS).alias("computed_signals"),
        J.text(v, "id").alias("source_id"),
        F.lit(people.SOURCE_2).alias("source_system"),
        ts_literal(as_of).alias("last_updated"),
        errors_source_2(v).alias("normalization_errors"),
        lineage(F.col("identity"), people.SOURCE_2, F.col("last_updated")).alias("identity_sources"),
    ]


def _stage(records: DataFrame, columns: list[Column]) -> DataFrame:
    # the lineage column refers to identity and last_updated, so it is added in a second projection
    rows = records.select(*columns[:-1]).withColumn("identity_sources", columns[-1])
    return rows.filter(F.col("linkedin_id").isNotNull()).select("record_ref", *STAGED_COLUMNS)


def stage_source_1(records: DataFrame) -> DataFrame:
    """Feed 1 records (``record_ref, v``) to staged rows; records whose key is null are dropped."""
    return _stage(records, _staged_columns_1())


def stage_source_2(records: DataFrame, as_of: datetime) -> DataFrame:
    """Feed 2 records (``record_ref, v``) to staged rows stamped with ``as_of``; null keys dropped."""
    return _stage(records, _staged_columns_2(as_of))


def flatten_structs(df: DataFrame, structs: list[str]) -> DataFrame:
    """Expand struct columns into ``struct_field`` columns, keeping column order."""
    cols = []
    for field in df.schema.fields:
        if field.name in structs:
            cols += [F.col(field.name)[f.name].alias(f"{field.name}_{f.name}") for f in field.dataType.fields]
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


STAGED_STRUCTS = ["identity", "location", "social_metrics", "computed_signals"]
