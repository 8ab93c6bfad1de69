"""Careers, past states, ranks, erasures and document syncs against plain-Python statements of their rules."""

from __future__ import annotations
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from mergeloom import DEFAULT_AS_OF
from mergeloom.operators import history
from mergeloom.sources import documents


def exact_ranks(links, nodes):
    at = {slug: i for i, slug in enumerate(sorted(nodes))}
    step = np.full((len(at), len(at)), 1 / len(at))
    for slug in {a for a, _ in links}:
        targets = [at[b] for a, b in links if a == slug]
        step[:, at[slug]] = 0
        step[targets, at[slug]] = 1 / len(targets)
    scores = np.linalg.solve(np.eye(len(at)) - 0.85 * step, np.full(len(at), 0.15 / len(at)))
    return {slug: scores[i] for slug, i in at.items()}


def made_up_documents(spark, hashes):
    return spark.createDataFrame([(str(i), h, None, ["source_1"], "Other") for i, h in enumerate(hashes) if h],
                                 "doc_id string, sync_hash string, location_country string, source_systems array<string>, primary_portfolio string")


def test_a_stopped_sync_is_finished_without_repeats(spark, scratch_folder):
    start = made_up_documents(spark, ["a"] * 30).withColumn("last_synced_at", F.lit("2020-01-01").cast("timestamp"))
    store = documents.DocumentStore(spark, scratch_folder, start, batch_size=4)
    wanted = made_up_documents(spark, ["a"] * 10 + ["b"] * 15 + [None] * 5 + ["c"] * 3)
    store.queue(store.plan(wanted, DEFAULT_AS_OF).coalesce(1).persist())  # and here the run stops
    for _ in range(2):
        again = documents.DocumentStore(spark, scratch_folder, start, batch_size=4)
        again.deliver()
        assert {r.doc_id: r.sync_hash for r in again.current().collect()} == {r.doc_id: r.sync_hash for r in wanted.collect()}
        assert {r.action for r in again.plan(wanted, DEFAULT_AS_OF).collect()} == {"left"}
        delivered = spark.read.parquet(f"{scratch_folder}/delivered")
        assert delivered.count() == 23
        assert delivered.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 4


def test_a_person_with_records_on_many_days(spark):
    """One made-up person, 5,000 records, who alternates between two headlines every hundred records."""
    n = F.col("id")
    records = spark.range(5000).select(
        F.lit("p").alias("person_id"), F.struct(F.lit(True).alias("timed"), F.timestamp_seconds(n * 7200).alias("time"),
                                               F.lit(1).alias("rank"), F.lit("").alias("file"), n.alias("number")).alias("age"),
        F.when(n == 3, "Jo").alias("full_name"), F.when(n % 100 == 0, F.concat(F.lit("h"), (n / 100 % 2).cast("int"))).alias("headline"),
        F.lit(None).cast("string").alias("city"), F.lit(1).alias("connections"), F.lit(2).alias("followers"))
    rows = history.profile_history(records, lambda df: df.persist()).orderBy("valid_from").collect()
    assert len(rows) == 51 and [r.headline for r in rows[1:]] == ["h0", "h1"] * 25
    assert all(a.valid_to == b.valid_from for a, b in zip(rows, rows[1:])) and rows[-1].valid_to is None
    assert rows[0].full_name is None and rows[-1].full_name == "Jo" and rows[0].valid_from.date() >= date(1969, 12, 31)
