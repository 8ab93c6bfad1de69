"""The third vendor's update log: latest values per person, three-feed merge, and identity linking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeloom import people

FEED3_FIELDS = ["full_name", "headline", "city", "country_code", "connections", "followers"]


def recency_key(updated_at: str = "updated_at", record_id: str = "record_id") -> Column:
    """Order of updates: rows with a time above rows without, then by time, then by the larger record id."""
    return F.struct(F.col(updated_at).isNotNull().alias("timed"), F.col(updated_at).alias("at"),
                    F.col(record_id).alias("id"))


def resolve_latest_non_null(updates: DataFrame, key: str = "profile_slug",
                            fields: list[str] = FEED3_FIELDS) -> DataFrame:
    """One row per key: per field the value of the newest update where it is not null; ``updated_at``
    the latest time; ``is_deleted`` from the newest update. Repeated rows change nothing.

    One grouped aggregate: ``max_by`` runs as a partial aggregate, so a key with many
    updates is combined inside each task before the shuffle."""
    order = recency_key()
    return (updates.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(*[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f) for f in fields],
                 F.max("updated_at").alias("updated_at"),
                 F.max_by(F.col("is_deleted"), order).alias("is_deleted")))


def merge_with_feed3(merged: DataFrame, latest: DataFrame, merged_keys: DataFrame) -> DataFrame:
    """Merged feed 1/feed 2 rows (``matched`` columns) joined with one feed 3 row per slug.

    Each merged row meets at most one feed 3 row, so a left join keeps the merged rows
    (adaptive execution splits a hot key on its left side) and an anti join against
    ``merged_keys`` (the distinct staged keys of both feeds, column ``linkedin_id``) adds the feed 3
    slugs that meet none without building the merged rows a second time."""
    f3 = latest.select(*[F.col(c).alias("s3_" + c) for c in latest.columns])
    left = merged.join(f3, merged["linkedin_id"] == f3["s3_profile_slug"], "left")
    only_3 = f3.join(merged_keys, f3["s3_profile_slug"] == merged_keys["linkedin_id"], "left_anti")
    rows = left.unionByName(only_3, allowMissingColumns=True)
    has = {1: F.col("source_1_ref").isNotNull(), 2: F.col("source_2_ref").isNotNull(),
           3: F.col("s3_profile_slug").isNotNull()}
    return rows.select(
        "source_1_ref", "source_2_ref",
        F.coalesce(F.col("linkedin_id"), F.col("s3_profile_slug")).alias("linkedin_id"),
        F.col("s3_profile_slug").alias("source_3_slug"),
        F.array_compact(F.array(*[F.when(has[i], F.lit(s)) for i, s in
                                  [(1, people.SOURCE_1), (2, people.SOURCE_2), (3, people.SOURCE_3)]]))
        .alias("source_systems"),
        F.coalesce(F.col("s1_identity.full_name"), F.col("s2_identity.full_name"), F.col("s3_full_name"))
        .alias("full_name"),
        F.coalesce(F.col("s1_identity.headline"), F.col("s2_identity.headline"), F.col("s3_headline"))
        .alias("headline"),
        F.coalesce(F.col("s2_social_metrics.connections"), F.col("s1_social_metrics.connections"),
                   F.col("s3_connections")).alias("connections"),
    )


def identity_components(edges: DataFrame, nodes: DataFrame, checkpoint) -> DataFrame:
    """Connected components of slugs linked through shared member ids.

    ``edges`` holds ``(slug, member)`` pairs, ``nodes`` every slug. Each round sends the
    smallest label among a member's slugs to all of them (two grouped minimums, both
    partial aggregates), then lets every slug take the label of the slug its label names
    (pointer jumping, which halves long chains each round). Labels only decrease, so the
    loop ends when a round changes none; they converge to the smallest slug of each
    component. ``checkpoint`` (a DataFrame -> DataFrame function writing to the shared
    folder) cuts the lineage every round. Returns ``slug, component_id, component_size``.
    """
    edges = edges.dropDuplicates(["slug", "member"])
    labels = checkpoint(nodes.select("slug").distinct().withColumn("label", F.col("slug")))
    while True:
        member_min = edges.join(labels, "slug").groupBy("member").agg(F.min("label").alias("m_label"))
        pushed = edges.join(member_min, "member").groupBy("slug").agg(F.min("m_label").alias("pushed"))
        stepped = (labels.join(pushed, "slug", "left")
                   .select("slug", F.col("label").alias("old"),
                           F.least(F.col("label"), F.coalesce(F.col("pushed"), F.col("label"))).alias("label")))
        targets = labels.select(F.col("slug").alias("label"), F.col("label").alias("target_label"))
        jumped = stepped.join(targets, "label", "left").select(
            "slug", "old", F.least(F.col("label"), F.coalesce(F.col("target_label"), F.col("label"))).alias("label"))
        updated = checkpoint(jumped)
        changed = updated.filter(F.col("label") != F.col("old")).limit(1).count()
        labels = updated.select("slug", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return labels.join(sizes, "label").select("slug", F.col("label").alias("component_id"), "component_size")


def slug_renames(pairs: DataFrame, old_suffix: str = "-old") -> DataFrame:
    """Renamed people: each slug ending in ``old_suffix`` and each of its member ids that other slugs carry too, with
    the smallest of these and their number (``old_slug, member, new_slug, new_slugs``). ``pairs`` holds distinct
    ``slug, member``; a placeholder id that very many slugs carry adds one row per old slug."""
    known = pairs.filter("member IS NOT NULL")
    old = F.col("slug").endswith(old_suffix)
    new = known.filter(~old).groupBy("member").agg(F.min("slug").alias("new_slug"), F.count("*").alias("new_slugs"))
    return known.filter(old).withColumnRenamed("slug", "old_slug").join(new, "member").select(
        "old_slug", "member", "new_slug", "new_slugs")
