"""Writers, checked by reading back what they wrote in a fresh folder."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from mergeloom.functions.dates import utc_date
from mergeloom.plans import extra_jobs
from mergeloom.plans.context import FeedSet
from mergeloom.sources import sinks
from tests.conftest import data_dir


def test_clustered_write_round_trip(spark):
    folder = data_dir("sf0.001")
    fs = FeedSet(spark, folder)
    out = tempfile.mkdtemp(prefix="clustered-", dir="/tmp") + "/t"
    rows = fs.derived.select("source_1_ref", "source_2_ref", "linkedin_id", "provenance")
    sinks.write_clustered(rows, out, utc_date(F.col("provenance.last_merged_at")), partitions=3)
    back = spark.read.parquet(out)
    assert sorted(map(repr, back.drop("merge_date").select(*rows.columns).collect())) == \
        sorted(map(repr, rows.collect()))
    for part in [p for p in os.listdir(out) if p.startswith("merge_date=")]:
        for f in [x for x in os.listdir(f"{out}/{part}") if x.endswith(".parquet")]:
            keys = [r.linkedin_id for r in spark.read.parquet(f"{out}/{part}/{f}").collect()]
            assert keys == sorted(keys)


def test_snapshot_promotion_and_rollback(spark):
    root = tempfile.mkdtemp(prefix="snapshots-", dir="/tmp")
    store = sinks.SnapshotStore(spark, root, keep=2)
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    df = spark.range(5).withColumnRenamed("id", "x")
    assert store.current_path() is None
    store.write(df, 1, at, promote=True)
    first = store.current_path()
    store.write(df.limit(3), 2, at, promote=False)
    assert store.current_path() == first
    row = store.write(df.limit(4), 3, at, promote=True).collect()[0]
    assert (row.snapshot_id, row.row_count, row.status) == (3, 4, "promoted")
    assert spark.read.parquet(store.current_path()).count() == 4
    store.write(df.limit(2), 3, at, promote=True)
    assert spark.read.parquet(store.current_path()).count() == 2
    assert store.rollback(at) == first
    assert store.publish_current("current_test_view").count() == 5
    log = {r.snapshot_id: r.status for r in store.log().collect()}
    assert log == {1: "promoted", 2: "failed", 3: "rolled_back"}


def test_write_snapshot_job(spark):
    folder = data_dir("sf0.001")
    row = extra_jobs.write_snapshot(spark, folder).collect()[0]
    gate = extra_jobs.quality_gate(spark, folder).collect()
    assert row.status == ("promoted" if all(r.passed for r in gate) else "failed")
    assert row.row_count == FeedSet(spark, folder).export.count()
