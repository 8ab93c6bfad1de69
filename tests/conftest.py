"""Shared fixtures: one local Spark session, helpers that build small feed tables, and the
folder of generated tables (from TEST_DATA_DIR)."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

import pytest

from mergeloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mergeloom-tests-", dir="/tmp")
    session = build_session("local[4]", **{"spark.sql.shuffle.partitions": "4",
                                           "spark.checkpoint.dir": f"{scratch}/checkpoints"})
    yield session


def data_dir(scale: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def lines_df(spark, records):
    """Feed 1 lines from Python values: dicts become JSON lines, strings are used as raw lines."""
    rows = []
    for i, r in enumerate(records):
        line = r if isinstance(r, str) else json.dumps(r)
        rows.append((i, "people-test.jsonl", i + 1, line))
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def files_df(spark, contents, start=datetime(2025, 1, 1, tzinfo=timezone.utc)):
    """Feed 2 files from Python values: lists and dicts become JSON text, strings are used as is."""
    rows = []
    for i, c in enumerate(contents):
        text = c if isinstance(c, str) else json.dumps(c)
        rows.append((f"scrape/test-{i:03d}.json", start.replace(day=1 + i % 28), text))
    return spark.createDataFrame(rows, "file_name string, delivered_at timestamp, content string")


def write_feeds(spark, folder, lines=None, files=None, feed3=None, synced=None):
    """Write test tables as ``<name>.parquet`` so folder-level jobs can read them."""
    if lines is not None:
        lines.coalesce(1).write.parquet(f"{folder}/feed1_lines.parquet")
    if files is not None:
        files.coalesce(1).write.parquet(f"{folder}/feed2_files.parquet")
    if feed3 is not None:
        feed3.coalesce(1).write.parquet(f"{folder}/feed3_records.parquet")
    if synced is not None:
        synced.coalesce(1).write.parquet(f"{folder}/synced_docs.parquet")
    return folder


@pytest.fixture
def scratch_folder():
    return tempfile.mkdtemp(prefix="mergeloom-case-", dir="/tmp")
