"""Plain SQL (DuckDB dialect) that states the result of some jobs independently of Spark.

The files in ``sql/`` are written over the raw tables registered as views under their
names. Each job's text is the shared record definitions, any shared step it builds
on, and its own query. Tests compare each job's DataFrame with its SQL's result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

#: Shared steps each job's SQL builds on, in order; jobs not listed use the record definitions.
PARTS = {
    "stage_counts": ["_records", "merge_counts"],
    "provenance_distribution": ["_records", "merge_counts"],
    "duplicate_keys": ["_records", "merge_counts"],
    "resolve_latest_non_null": [],
    "clean_names": ["_records", "_text_fields"],
    "match_sources": ["_records", "_last_updated", "_merged"],
    "error_count_histogram": ["_records", "_last_updated", "_merged"],
    "rows_with_errors": ["_records", "_last_updated", "_merged"],
    "error_distribution": ["_records", "_last_updated", "_merged"],
    "profile_freshness": ["_records", "_last_updated"],
    "checked_cast": ["_records", "_last_updated"],
    "build_provenance": ["_records", "_last_updated", "_merged"],
    "last_modified": ["_records", "_last_updated", "_merged"],
    "union_skills": ["_records", "_last_updated", "_merged"],
    "carry_exclusive": ["_records", "_last_updated", "_merged"],
    "build_social_metrics": ["_records", "_last_updated"],
}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def plain_sql() -> dict[str, str]:
    """Job name to its complete SQL text."""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        name = path.stem
        if name.startswith("_") or name == "merge_counts":
            continue
        parts = PARTS.get(name, ["_records"])
        out[name] = "\n".join([*(_read(p) for p in parts), _read(name)])
    return out
