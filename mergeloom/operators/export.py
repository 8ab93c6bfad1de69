"""The flat serving view: 23 columns with JSON-text histories, last-modified time and change hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeloom.functions.cache import per_application
from mergeloom.functions.dates import epoch

JSON_OPTIONS = {"ignoreNullFields": "false"}

EXPORT_COLUMNS = [
    "doc_id", "linkedin_id", "full_name", "first_name", "last_name", "headline", "about", "location_display",
    "location_country", "location_country_code", "connections", "followers", "primary_portfolio",
    "years_of_experience", "experience_json", "education_json", "certifications_json", "skills",
    "computed_likely_to_explore", "computed_potential_to_leave", "source_systems", "last_modified_at", "sync_hash",
]


def history_json(entries: Column) -> Column:
    """Entries sorted (by id, then the other fields) as JSON text with null fields written."""
    return F.to_json(F.array_sort(entries), JSON_OPTIONS)


def last_modified(provenance: Column) -> Column:
    """Greatest of both feed timestamps (null counting as the epoch) and the merge time."""
    return F.greatest(
        F.coalesce(provenance["source_1_last_updated"], epoch()),
        F.coalesce(provenance["source_2_last_updated"], epoch()),
        provenance["last_merged_at"],
    )


def sync_hash(full_name: Column, headline: Column, about: Column, display: Column, connections: Column,
              followers: Column, portfolio: Column, years: Column, experience_json: Column,
              education_json: Column, certifications_json: Column, skills: Column) -> Column:
    """MD5 of the 12 synced parts joined with no separator; null text is '' and null numbers 0.

    Skills are sorted before joining and histories are sorted JSON, so reordering either
    keeps the hash."""
    def txt(c: Column) -> Column:
        return F.coalesce(c, F.lit(""))

    def num(c: Column) -> Column:
        return F.coalesce(c, F.lit(0)).cast("string")

    return F.md5(F.concat(
        txt(full_name), txt(headline), txt(about), txt(display), num(connections), num(followers),
        txt(portfolio), F.format_string("%.1f", F.coalesce(years, F.lit(0.0))),
        txt(experience_json), txt(education_json), txt(certifications_json),
        F.array_join(F.array_sort(F.coalesce(skills, F.array().cast("array<string>"))), ","),
    ))


def export_view(canonical: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flatten canonical rows (after derived fields) to the 23 serving columns; ``keep`` carries extra columns."""
    flat = canonical.select(*(keep or []), *_flat_columns())
    return flat.withColumn("sync_hash", _hash_column())


@per_application
def _flat_columns() -> list[Column]:
    exp = history_json(F.col("experience"))
    edu = history_json(F.col("education"))
    cert = history_json(F.col("certifications"))
    return [
        F.col("linkedin_id").alias("doc_id"),
        F.col("linkedin_id"),
        F.col("identity.full_name").alias("full_name"),
        F.col("identity.first_name").alias("first_name"),
        F.col("identity.last_name").alias("last_name"),
        F.col("identity.headline").alias("headline"),
        F.col("identity.about").alias("about"),
        F.col("location.display_string").alias("location_display"),
        F.col("location.country").alias("location_country"),
        F.col("location.country_code").alias("location_country_code"),
        F.col("social_metrics.connections").alias("connections"),
        F.col("social_metrics.followers").alias("followers"),
        F.col("derived_fields.primary_portfolio").alias("primary_portfolio"),
        F.col("derived_fields.years_of_experience").alias("years_of_experience"),
        exp.alias("experience_json"),
        edu.alias("education_json"),
        cert.alias("certifications_json"),
        F.col("skills"),
        F.col("computed_signals.likely_to_explore").alias("computed_likely_to_explore"),
        F.col("computed_signals.potential_to_leave").alias("computed_potential_to_leave"),
        F.col("provenance.source_systems").alias("source_systems"),
        last_modified(F.col("provenance")).alias("last_modified_at"),
    ]


@per_application
def _hash_column() -> Column:
    return sync_hash(
        F.col("full_name"), F.col("headline"), F.col("about"), F.col("location_display"), F.col("connections"),
        F.col("followers"), F.col("primary_portfolio"), F.col("years_of_experience"), F.col("experience_json"),
        F.col("education_json"), F.col("certifications_json"), F.col("skills"),
    )
