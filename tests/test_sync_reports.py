"""Sync comparisons and reports against plain Python over the collected export rows."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from mergeloom import people
from mergeloom.plans import extra_jobs, merge_jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    folder = data_dir(request.param)
    export = merge_jobs.export_view(spark, folder).collect()
    synced = pq.read_table(f"{folder}/synced_docs.parquet").to_pylist()
    return folder, export, synced


def test_snapshot_diff(spark, case):
    folder, export, synced = case
    prev = {d["doc_id"]: d["sync_hash"] for d in synced}
    rows = {}
    for r in export:
        rows.setdefault(r.doc_id, []).append(r.sync_hash)
    expected = {}
    for doc, hashes in rows.items():
        if doc not in prev:
            expected[doc] = ("added", None, len(hashes))
        elif prev[doc] not in hashes:
            expected[doc] = ("changed", prev[doc], len(hashes))
    for doc, h in prev.items():
        if doc not in rows:
            expected[doc] = ("removed", h, 0)
    got = {r.doc_id: (r.change_type, r.previous_hash, r.current_rows)
           for r in extra_jobs.snapshot_diff(spark, folder).collect()}
    assert got == expected


def test_triage_record_loss(spark, case):
    folder, export, synced = case
    current = {r.doc_id for r in export}
    expected = {}
    for d in synced:
        groups = [("all", ""), ("country", d["location_country"] or "")] + [("source", s) for s in d["source_systems"]]
        for g in groups:
            p, v = expected.get(g, (0, 0))
            expected[g] = (p + 1, v + (d["doc_id"] not in current))
    pct = (len(current) - len(synced)) / len(synced) * 100
    got = {(r.dimension, r.value): r for r in extra_jobs.triage_record_loss(spark, folder).collect()}
    assert {k: (r.previous, r.vanished) for k, r in got.items()} == expected
    assert all(abs(r.pct_change - pct) < 1e-9 for r in got.values())
    assert all(abs(r.vanished_share - r.vanished / r.previous) < 1e-12 for r in got.values())


def test_quality_gate(spark, case):
    folder, export, synced = case
    n = len(export)
    got = {r.rule_id: (r.observed, r.passed) for r in extra_jobs.quality_gate(spark, folder).collect()}
    unique = len({r.linkedin_id for r in export if r.linkedin_id is not None}) / n
    assert got["unique_key"] == (pytest.approx(unique), unique == 1)
    unknown = sum(r.primary_portfolio not in people.KNOWN_CATEGORIES for r in export)
    assert got["known_categories"] == (float(unknown), unknown == 0)
    ratio = n / len(synced)
    assert got["record_count_stability"] == (pytest.approx(ratio), 0.9 <= ratio <= 1.1)


def test_delta_export(spark, case):
    folder, export, synced = case
    prev = {(d["doc_id"], d["sync_hash"]) for d in synced}
    want = sorted((r.doc_id, r.sync_hash) for r in export if (r.doc_id, r.sync_hash) not in prev)
    got = extra_jobs.delta_export(spark, folder, batch_size=7).collect()
    assert sorted((r.doc_id, r.sync_hash) for r in got) == want
    sizes = {}
    for r in got:
        sizes[r.batch] = sizes.get(r.batch, 0) + 1
    assert sorted(sizes) == list(range(len(sizes)))
    assert sum(1 for s in sizes.values() if s != 7) <= 1 and max(sizes.values()) <= 7


def test_reports(spark, case):
    folder, export, _ = case
    groups = {}
    for r in export:
        g = groups.setdefault((r.location_country, r.primary_portfolio), [0, set()])
        g[0] += 1
        if r.linkedin_id is not None:
            g[1].add(r.linkedin_id)
    got = {(r.location_country, r.primary_portfolio): (r.rows, r.people)
           for r in extra_jobs.portfolio_by_country(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in groups.items()}
    years = {}
    for r in export:
        if r.years_of_experience is not None:
            years.setdefault(r.primary_portfolio, []).append(r.years_of_experience)
    for r in extra_jobs.tenure_quantiles(spark, folder).collect():
        values = sorted(years[r.primary_portfolio])
        assert r.n == len(values)
        for q, got_value in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == got_value]
            assert ranks and min(abs(rank - q * len(values)) for rank in ranks) <= max(0.01 * len(values), 1)
