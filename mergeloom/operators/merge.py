"""Merge of the staged feeds into canonical person rows, with field-level rules and provenance.

``match_sources`` pairs feed 1 and feed 2 rows with exactly equal keys and keeps the
unmatched rows of both sides: the rows of a full outer join. One key ('' for private
profiles) may hold a large share of a feed, and a full outer sort-merge join sends every
row of a key to one task, so the rows come from an inner and two anti joins instead, which
adaptive execution can split (see :func:`match_sources`).

The merged frame keeps each side's staged columns under ``s1_`` and ``s2_`` prefixes;
the rule functions below turn them into canonical columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeloom import people
from mergeloom.functions.cache import per_application
from mergeloom.functions.dates import epoch, ts_literal
from mergeloom.operators.normalize import CERTIFICATION, EDUCATION, ERROR, EXPERIENCE, IDENTITY_SOURCE, empty

DERIVED = "struct<primary_portfolio:string,years_of_experience:double,computation_method:string>"

CANONICAL_COLUMNS = [
    "canonical_id", "linkedin_id", "identity", "identity_sources", "location", "social_metrics", "experience",
    "education", "certifications", "skills", "computed_signals", "derived_fields", "provenance", "sync_metadata",
    "normalization_errors",
]
CANONICAL_STRUCTS = ["identity", "location", "social_metrics", "computed_signals", "derived_fields", "provenance",
                     "sync_metadata"]


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


#: Pairs of one key that one part of the join makes, and keys that are cut into such parts.
PART_PAIRS, CUT_KEYS = 1_000_000, 1_000


def _pairs(a: DataFrame, b: DataFrame, k1: str, k2: str, part_pairs: int) -> DataFrame:
    """The inner join of both sides, with the pairs of heavy keys cut into a grid.

    A key with many narrow rows on both sides makes far more pairs than its bytes suggest, by which adaptive
    execution splits. So each side's rows of such a key are dealt into groups, and every group of one side meets
    every group of the other in a part of its own. At most ``CUT_KEYS`` keys, those with the most pairs, are cut:
    any other makes less than a thousandth of their pairs."""
    counts = (a.groupBy(F.col(k1).alias("key")).agg(F.count("*").alias("n1"))
              .join(b.groupBy(F.col(k2).alias("key")).agg(F.count("*").alias("n2")), "key"))
    product = F.col("n1").cast("double") * F.col("n2")
    heavy = counts.filter(product > part_pairs).orderBy(product.desc()).limit(CUT_KEYS).collect()
    if not heavy:
        return a.join(b, F.col(k1) == F.col(k2))
    size = math.isqrt(part_pairs)
    grid = F.broadcast(a.sparkSession.createDataFrame(
        [(row["key"], -(-row["n1"] // size), -(-row["n2"] // size)) for row in heavy],
        "cut_key string, groups_1 bigint, groups_2 bigint"))

    def dealt(side: DataFrame, key: str, ref: str, own: str, other: str) -> DataFrame:
        groups = {name: F.coalesce(F.col(f"groups_{name}"), F.lit(1)) for name in (own, other)}
        return (side.join(grid, F.col(key) == F.col("cut_key"), "left")
                .withColumn(f"group_{own}", F.pmod(F.xxhash64(ref), groups[own]))
                .withColumn(f"group_{other}", F.explode(F.sequence(F.lit(0).cast("bigint"), groups[other] - 1)))
                .drop("cut_key", "groups_1", "groups_2"))

    left = dealt(a, k1, "s1_record_ref", "1", "2")
    right = dealt(b, k2, "s2_record_ref", "2", "1").withColumnsRenamed({"group_1": "with_1", "group_2": "with_2"})
    return left.join(right, (F.col(k1) == F.col(k2)) & (F.col("group_1") == F.col("with_1"))
                     & (F.col("group_2") == F.col("with_2"))).drop("group_1", "group_2", "with_1", "with_2")


def match_sources(s1: DataFrame, s2: DataFrame, key: str = "linkedin_id", part_pairs: int = PART_PAIRS) -> DataFrame:
    """Rows of the full outer equi-join of two staged feeds on ``key`` (a key with a rows in
    s1 and b in s2 gives a*b rows), with ``linkedin_id`` and ``canonical_id`` set.

    One key (such as '' for private profiles) can hold a large share of a feed, and a full outer join
    would put all of it in one task. So pairs come from an inner join, and the rows that the other side
    lacks from anti joins against its distinct keys; adaptive execution splits all three where a key
    is heavy, and keys that make very many pairs are cut into a grid before it (:func:`_pairs`).

    Pass staged tables that are stored (or cheap to recompute): each side is scanned by
    several branches.

    Output: ``source_1_ref, source_2_ref, linkedin_id, canonical_id`` and every staged
    column prefixed ``s1_`` / ``s2_`` (null on a missing side).
    """
    a = _prefixed(s1, "s1_")
    b = _prefixed(s2, "s2_")
    k1, k2 = "s1_" + key, "s2_" + key
    keys_1, keys_2 = a.select(k1).distinct(), b.select(k2).distinct()
    pairs = _pairs(a, b, k1, k2, part_pairs)
    merged = (pairs.unionByName(a.join(keys_2, F.col(k1) == F.col(k2), "left_anti"), allowMissingColumns=True)
              .unionByName(b.join(keys_1, F.col(k1) == F.col(k2), "left_anti"), allowMissingColumns=True))
    key_col = F.coalesce(F.col(k1), F.col(k2))
    return merged.select(
        F.col("s1_record_ref").alias("source_1_ref"),
        F.col("s2_record_ref").alias("source_2_ref"),
        key_col.alias("linkedin_id"),
        F.md5(key_col).alias("canonical_id"),
        *[c for c in merged.columns if c not in ("s1_record_ref", "s2_record_ref")],
    )


def _s1(struct: str, field: str) -> Column:
    return F.col("s1_" + struct)[field]


def _s2(struct: str, field: str) -> Column:
    return F.col("s2_" + struct)[field]


def resolve_identity() -> Column:
    """Each identity field: feed 1's value unless null ('' wins), else feed 2's."""
    fields = ["full_name", "first_name", "last_name", "headline", "about"]
    return F.struct(*[F.coalesce(_s1("identity", f), _s2("identity", f)).alias(f) for f in fields])


def resolve_location() -> Column:
    """Display, locality and country code by priority; country, region and ids from feed 1 only."""
    return F.struct(
        F.coalesce(_s1("location", "display_string"), _s2("location", "display_string")).alias("display_string"),
        _s1("location", "country").alias("country"),
        _s1("location", "region").alias("region"),
        F.coalesce(_s1("location", "locality"), _s2("location", "locality")).alias("locality"),
        F.coalesce(_s1("location", "country_code"), _s2("location", "country_code")).alias("country_code"),
        F.coalesce(_s1("location", "location_ids"), empty("bigint")).alias("location_ids"),
    )


def resolve_social_metrics() -> Column:
    """Feed 1 wins when its observation time is at least feed 2's (null counting as the epoch),
    even with null values; otherwise feed 2's value unless null, else feed 1's."""
    t1, t2 = _s1("social_metrics", "metrics_as_of"), _s2("social_metrics", "metrics_as_of")
    s1_wins = t1.isNotNull() & (t1 >= F.coalesce(t2, epoch()))

    def pick(field: str) -> Column:
        a, b = _s1("social_metrics", field), _s2("social_metrics", field)
        return F.when(s1_wins, a).otherwise(F.coalesce(b, a))

    return F.struct(
        pick("connections").alias("connections"),
        pick("followers").alias("followers"),
        F.greatest(F.coalesce(t1, epoch()), F.coalesce(t2, epoch())).alias("metrics_as_of"),
    )


def concat_lineage(column: str, element_type: str) -> Column:
    """Feed 1's array followed by feed 2's; a missing side adds nothing; duplicates kept."""
    return F.concat(F.coalesce(F.col("s1_" + column), empty(element_type)),
                    F.coalesce(F.col("s2_" + column), empty(element_type)))


def union_distinct_structs(column: str, element_type: str) -> Column:
    """Both feeds' entries, keeping one of each group equal in every field (source included), sorted."""
    return F.array_sort(F.array_distinct(concat_lineage(column, element_type)))


def union_skills() -> Column:
    """Distinct non-null skills of both feeds, case-sensitive, sorted by code point."""
    both = concat_lineage("skills", "string")
    return F.array_sort(F.array_distinct(F.filter(both, lambda s: s.isNotNull())))


def build_provenance(as_of: datetime) -> Column:
    has_1, has_2 = F.col("source_1_ref").isNotNull(), F.col("source_2_ref").isNotNull()
    now = ts_literal(as_of)
    return F.struct(
        F.array_compact(F.array(F.when(has_1, F.lit(people.SOURCE_1)),
                                F.when(has_2, F.lit(people.SOURCE_2)))).alias("source_systems"),
        F.col("s1_source_id").alias("source_1_id"),
        F.col("s2_source_id").alias("source_2_id"),
        F.col("s1_last_updated").alias("source_1_last_updated"),
        F.col("s2_last_updated").alias("source_2_last_updated"),
        now.alias("first_seen_at"),
        now.alias("last_merged_at"),
        F.lit(1).cast("bigint").alias("record_version"),
    )


def merge_canonical(s1: DataFrame, s2: DataFrame, as_of: datetime) -> DataFrame:
    """Canonical rows from two staged feeds: ``source_1_ref, source_2_ref`` then the 15 canonical columns.

    ``derived_fields`` is null here; :func:`mergeloom.operators.derive.with_derived_fields` fills it.
    """
    return resolve_matched(match_sources(s1, s2), as_of)


def resolve_matched(m: DataFrame, as_of: datetime, keep: Sequence[Column] = ()) -> DataFrame:
    """Apply every merge rule to the output of :func:`match_sources`; ``keep`` adds columns made from it."""
    return m.select(*_canonical_columns(as_of), *keep)


@per_application
def _canonical_columns(as_of: datetime) -> list[Column]:
    return [
        F.col("source_1_ref"), F.col("source_2_ref"), F.col("canonical_id"), F.col("linkedin_id"),
        resolve_identity().alias("identity"),
        concat_lineage("identity_sources", IDENTITY_SOURCE).alias("identity_sources"),
        resolve_location().alias("location"),
        resolve_social_metrics().alias("social_metrics"),
        union_distinct_structs("experience", EXPERIENCE).alias("experience"),
        union_distinct_structs("education", EDUCATION).alias("education"),
        F.coalesce(F.col("s2_certifications"), empty(CERTIFICATION)).alias("certifications"),
        union_skills().alias("skills"),
        F.col("s1_computed_signals").alias("computed_signals"),
        F.lit(None).cast(DERIVED).alias("derived_fields"),
        build_provenance(as_of).alias("provenance"),
        F.struct(
            F.col("linkedin_id").alias("firestore_doc_id"),
            F.lit(None).cast("timestamp").alias("last_synced_at"),
            F.lit(None).cast("string").alias("sync_hash"),
        ).alias("sync_metadata"),
        concat_lineage("normalization_errors", ERROR).alias("normalization_errors"),
    ]


#: Fields compared by :func:`field_disagreement`: (name, feed 1 value, feed 2 value).
COMPARED_FIELDS = [
    ("full_name", "identity", "full_name"), ("headline", "identity", "headline"), ("about", "identity", "about"),
    ("location_display", "location", "display_string"), ("locality", "location", "locality"),
    ("connections", "social_metrics", "connections"), ("followers", "social_metrics", "followers"),
]


def field_disagreement(matched: DataFrame) -> DataFrame:
    """For people found in both feeds: per field, pairs where both feeds give a value, pairs where
    the values differ, and the share that differ (``field, compared, differing, share``)."""
    pairs = matched.filter(F.col("source_1_ref").isNotNull() & F.col("source_2_ref").isNotNull())
    entries = F.array(*[F.struct(
        F.lit(name).alias("field"),
        (_s1(struct, f).isNotNull() & _s2(struct, f).isNotNull()).alias("compared"),
        (_s1(struct, f) != _s2(struct, f)).alias("differ")) for name, struct, f in COMPARED_FIELDS])
    per_field = pairs.select(F.inline(entries)).groupBy("field").agg(
        F.count_if("compared").cast("bigint").alias("compared"),
        F.count_if(F.col("compared") & F.col("differ")).cast("bigint").alias("differing"))
    return per_field.withColumn("share", F.when(F.col("compared") > 0, F.col("differing") / F.col("compared")))
