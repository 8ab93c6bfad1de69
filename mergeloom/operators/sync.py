"""Comparing a new export with the documents synced last time: diffs, gates, loss triage, deltas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergeloom import people

GROUPS = "array<struct<dimension:string,value:string>>"
CURRENT_MARKER = "_current"


def snapshot_diff(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Added, removed and changed documents (``doc_id, change_type, previous_hash, current_rows``).

    A document is changed when it is in both and none of its current rows carries the
    previous hash. The export is read once: each row is matched to the previous document on
    (doc_id, sync_hash), which spreads a document with many rows over many tasks, then rows
    are counted per document (a partial aggregate) and the one row per document meets the
    previous documents in a full outer join."""
    prev = previous.select("doc_id", F.col("sync_hash").alias("previous_hash"))
    tagged = current.select("doc_id", "sync_hash").join(
        previous.select("doc_id", "sync_hash", F.lit(1).alias("hit")), ["doc_id", "sync_hash"], "left")
    per_doc = tagged.groupBy("doc_id").agg(F.count(F.lit(1)).cast("bigint").alias("current_rows"),
                                           F.max("hit").alias("same"))
    both = per_doc.join(prev, "doc_id", "full_outer").withColumn(
        "current_rows", F.coalesce(F.col("current_rows"), F.lit(0)).cast("bigint"))
    change = (F.when(F.col("previous_hash").isNull(), F.lit("added"))
              .when(F.col("current_rows") == 0, F.lit("removed"))
              .when(F.col("same").isNull(), F.lit("changed")))
    return both.select("doc_id", change.alias("change_type"), "previous_hash", "current_rows").filter(
        F.col("change_type").isNotNull())


def quality_gate(export: DataFrame, previous: DataFrame, known_categories: list[str] = people.KNOWN_CATEGORIES,
                 max_null_pk: float = 0.001, max_null_name: float = 0.01,
                 stability: tuple[float, float] = (0.9, 1.1)) -> DataFrame:
    """One row per rule: ``rule_id, observed, passed``, from one global aggregate over the export
    rows and the previous documents together."""
    tagged = (export.select(F.lit(True).alias("current"), "linkedin_id", "full_name", "primary_portfolio")
              .unionByName(previous.select(F.lit(False).alias("current"), F.lit(None).cast("string").alias("linkedin_id"),
                                           F.lit(None).cast("string").alias("full_name"),
                                           F.lit(None).cast("string").alias("primary_portfolio"))))
    cur = F.col("current")
    known = F.coalesce(F.col("primary_portfolio").isin(known_categories), F.lit(False))
    stats = tagged.agg(
        F.count_if(cur).alias("rows"),
        F.count_if(cur & F.col("linkedin_id").isNull()).alias("null_pk"),
        F.count_if(cur & F.col("full_name").isNull()).alias("null_name"),
        F.count_distinct(F.when(cur, F.col("linkedin_id"))).alias("distinct_keys"),
        F.count_if(cur & ~known).alias("unknown"),
        F.count_if(~cur).alias("previous_rows"),
    )
    rows = F.col("rows").cast("double")

    def share(c: str) -> Column:
        return F.when(rows > 0, F.col(c) / rows).otherwise(F.lit(0.0))

    ratio = F.when(F.col("previous_rows") > 0, rows / F.col("previous_rows"))
    rules = [
        ("null_pk_check", share("null_pk"), lambda o: o < max_null_pk),
        ("full_name_null_rate", share("null_name"), lambda o: o < max_null_name),
        ("unique_key", F.when(rows > 0, F.col("distinct_keys") / rows), lambda o: o == 1.0),
        ("known_categories", F.col("unknown").cast("double"), lambda o: o == 0.0),
        ("record_count_stability", ratio, lambda o: (o >= stability[0]) & (o <= stability[1])),
    ]
    entries = F.array(*[F.struct(F.lit(rid).alias("rule_id"), obs.cast("double").alias("observed"),
                                 F.coalesce(test(obs.cast("double")), F.lit(False)).alias("passed"))
                        for rid, obs, test in rules])
    return stats.select(F.inline(entries))


def triage_record_loss(export: DataFrame, previous: DataFrame) -> DataFrame:
    """Previously synced documents missing from the export: overall, by country and by source feed.

    The export's distinct ids meet the previous documents in one full outer join (one row
    per id on each side); every previous document is counted in its groups and the current
    ids in a marker group, all in one aggregate whose result has one row per group."""
    current_ids = export.select("doc_id").distinct().withColumn("current", F.lit(True))
    prev = previous.select("doc_id", "location_country", "source_systems", F.lit(True).alias("previous"))
    joined = current_ids.join(prev, "doc_id", "full_outer")
    in_prev = F.coalesce(F.col("previous"), F.lit(False))
    in_cur = F.coalesce(F.col("current"), F.lit(False))
    groups = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("").alias("value")),
        F.struct(F.lit("country").alias("dimension"), F.coalesce(F.col("location_country"), F.lit("")).alias("value")),
    )
    by_source = F.transform(F.coalesce(F.col("source_systems"), F.array().cast("array<string>")),
                            lambda s: F.struct(F.lit("source").alias("dimension"), s.alias("value")))
    marker = F.array(F.struct(F.lit(CURRENT_MARKER).alias("dimension"), F.lit("").alias("value")))
    member = F.concat(F.when(in_prev, F.concat(groups, by_source)).otherwise(F.array().cast(GROUPS)),
                      F.when(in_cur, marker).otherwise(F.array().cast(GROUPS)))
    counts = (joined.select(in_prev.alias("p"), in_cur.alias("c"), F.explode(member).alias("g"))
              .groupBy(F.col("g.dimension").alias("dimension"), F.col("g.value").alias("value"))
              .agg(F.count_if("p").cast("bigint").alias("previous"),
                   F.count_if(F.col("p") & ~F.col("c")).cast("bigint").alias("vanished"),
                   F.count_if("c").cast("bigint").alias("current")))
    # one partition over the per-group counts: a few hundred rows (countries and feeds)
    everything = Window.partitionBy()
    current_docs = F.max(F.when(F.col("dimension") == CURRENT_MARKER, F.col("current"))).over(everything)
    previous_docs = F.max(F.when(F.col("dimension") == "all", F.col("previous"))).over(everything)
    pct = F.when(previous_docs > 0, (F.coalesce(current_docs, F.lit(0)) - previous_docs) / previous_docs * 100)
    return (counts.withColumn("pct_change", pct.cast("double"))
            .filter(F.col("dimension") != CURRENT_MARKER)
            .select("dimension", "value", "previous", "vanished",
                    (F.col("vanished") / F.col("previous")).cast("double").alias("vanished_share"), "pct_change"))


def changed_rows(export: DataFrame, previous: DataFrame) -> DataFrame:
    """Export rows whose (doc_id, sync_hash) is not among the synced documents: new or changed."""
    return export.join(previous.select("doc_id", "sync_hash"), ["doc_id", "sync_hash"], "left_anti")


def newest_rows(export: DataFrame) -> DataFrame:
    """One export row per document: that of the newest feed 1 line, then of the last feed 2 record. Rows without a
    document id are left out."""
    ref = F.col("source_2_ref")
    order = F.struct(F.col("source_1_ref").cast("bigint").alias("line"), F.regexp_extract(ref, "(?s)^(.*)#[0-9]+$", 1).alias("file"),
                     F.substring_index(ref, "#", -1).cast("bigint").alias("record"))
    values = [c for c in export.columns if c not in ("doc_id", "source_1_ref", "source_2_ref")]
    return export.filter("doc_id != ''").groupBy("doc_id").agg(F.max_by(F.struct(*values), order).alias("row")).select("doc_id", "row.*")


def number_rows(stored: DataFrame) -> DataFrame:
    """Consecutive 0-based ``row_number`` over a stored table without moving its rows.

    Each task's rows are numbered from its partition's offset; the offsets come from a
    per-partition count (one row per partition). Use on a written table, whose split
    into partitions is stable between the two passes."""
    tagged = stored.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.sum("_n").over(before).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    # one row per partition: a broadcast of proven size
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn("row_number", F.coalesce(F.col("_offset"), F.lit(0)) + local)
            .drop("_pid", "_mid", "_offset"))


def delta_batches(numbered: DataFrame, batch_size: int = 500) -> DataFrame:
    """Batch numbers from consecutive row numbers: every batch holds ``batch_size`` rows but the last."""
    return numbered.withColumn("batch", F.floor(F.col("row_number") / batch_size).cast("int"))
