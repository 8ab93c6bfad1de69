"""Tables that later sessions find: the kept canonical table and published names."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from mergeloom.sources import catalog
from mergeloom.sources.kept import KeptCanonical
from tests.conftest import files_df, lines_df


def micros(moment):
    return int(moment.timestamp() * 1_000_000)


def test_only_touched_buckets_get_new_files(spark, scratch_folder):
    kept = KeptCanonical(spark, f"{scratch_folder}/kept", buckets=40)
    first, second, third = (datetime(2025, month, 1, tzinfo=timezone.utc) for month in (1, 2, 3))
    # made-up people
    files = files_df(spark, [[{"linkedin_id": f"p{i}", "name": "Old"} for i in range(60)]])
    more = files_df(spark, ["not used", [{"linkedin_id": "p7", "name": "New"}]]).filter("file_name LIKE '%001%'")
    assert kept.refresh(first, files, lines_df(spark, [{"linkedinID": "p1", "fullName": "One"}]))
    before = set(kept.table().inputFiles())
    assert kept.refresh(second, files.union(more))
    after = kept.table()
    changed = set(after.inputFiles()) ^ before
    assert changed and len({f.split("bucket=")[1].split("/")[0] for f in changed}) == 1
    versions = {(r.linkedin_id, r.provenance.record_version) for r in after.collect()}
    assert versions == {(f"p{i}", 2 if i == 7 else 1) for i in range(60)}
    assert after.count() == 61
    assert not kept.refresh(second, files)
    assert kept.refresh(third, files)  # nothing new: an empty run
    assert set(kept.table().inputFiles()) == set(after.inputFiles())


@pytest.mark.parametrize("sent", [0, 1_000_000])
def test_refreshes_write_touched_people_only(spark, scratch_folder, monkeypatch, sent):
    monkeypatch.setattr("mergeloom.sources.kept.SENT_PEOPLE", sent)
    kept = KeptCanonical(spark, f"{scratch_folder}/kept", buckets=2)
    # made-up people, twenty to a bucket or so
    files = files_df(spark, [[{"linkedin_id": f"p{i}", "name": "Old"} for i in range(40)], [{"linkedin_id": "p7", "name": "New"}],
                             [{"linkedin_id": "p7", "name": "Newer"}, {"linkedin_id": "p8", "name": "Newer"}]])
    for i in range(3):
        assert kept.refresh(datetime(2025, 1 + i, 1, tzinfo=timezone.utc), files.filter(f"file_name <= 'scrape/test-00{i}.json'"))
    stored = spark.read.parquet(f"{scratch_folder}/kept/rows")
    assert {r["attempt"]: r["count"] for r in stored.groupBy("attempt").count().collect()} == dict(
        zip((run["attempt"] for run in kept.runs()), (40, 2, 5), strict=True))
    expected = sorted([("p7", "New", 3), ("p7", "Newer", 3), ("p7", "Old", 3), ("p8", "Newer", 2), ("p8", "Old", 2),
                       *((f"p{i}", "Old", 1) for i in range(40) if i not in (7, 8))])
    for rows in (kept.table(), spark.sql(kept.view_sql())):
        assert sorted((r.linkedin_id, r.identity.full_name, r.provenance.record_version) for r in rows.collect()) == expected


def test_names_are_replaced_in_one_step_and_kept_after_a_failure(spark, scratch_folder):
    paths = [f"{scratch_folder}/v{i}" for i in range(3)]
    spark.range(5).write.parquet(paths[0])
    spark.range(9).write.parquet(paths[1])
    spark.range(3).selectExpr("id", "'x' AS other").write.parquet(paths[2])

    def release(path):
        catalog.publish_release(spark, {"numbers": path}, {"numbers_view": f"SELECT id FROM parquet.`{path}`"})

    release(paths[0])
    assert [spark.newSession().table(n).count() for n in ("numbers", "numbers_view")] == [5, 5]
    release(paths[1])
    with pytest.raises(Exception, match="missing"):
        catalog.publish_release(spark, {"numbers": paths[2], "fresh": paths[0], "broken": f"{scratch_folder}/missing"}, {})
    assert [spark.newSession().table(n).count() for n in ("numbers", "numbers_view")] == [9, 9]
    assert not spark.catalog.tableExists("fresh")
    release(paths[2])
    assert spark.newSession().table("numbers").columns == ["id", "other"]
    spark.sql(f"CREATE TABLE own_numbers USING parquet LOCATION '{paths[0]}'")
    with pytest.raises(ValueError, match="another table"):
        catalog.publish_table(spark, "own_numbers", paths[1])
