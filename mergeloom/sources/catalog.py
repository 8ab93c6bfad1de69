"""Lasting names: tables and views in the session catalog over stored files.

Any later session that uses the same catalog finds them: with a metastore every one, otherwise those of the same
Spark application. A name is repointed in one step after its new files are complete, and readers that began
before go on with the old files. Only names that this module made are ever replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARK = "mergeloom.published"


def _columns(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _entry(spark: SparkSession, name: str) -> tuple[str, str, str] | None:
    """(type, location, view text) that the catalog has for ``name``; None if it has none."""
    if not spark.catalog.tableExists(f"spark_catalog.{spark.catalog.currentDatabase()}.{name}"):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED spark_catalog.{spark.catalog.currentDatabase()}.{name}").collect()
    found = {row["col_name"]: row["data_type"] for row in rows}
    marked = MARK in " ".join(str(found.get(k)) for k in ("Table Properties", "Comment"))
    if not marked:
        raise ValueError(f"the catalog has another table or view named {name}")
    return found["Type"], found.get("Location", ""), found.get("View Text", "")


def is_published(spark: SparkSession, name: str) -> bool:
    return _entry(spark, name) is not None


def table(spark: SparkSession, name: str) -> DataFrame:
    """The published table or view ``name``, even where a session view has the same name."""
    return spark.table(f"spark_catalog.{spark.catalog.currentDatabase()}.{name}")


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Make ``name`` stand for the Parquet files at ``path``, whatever it stood for before."""
    stored = spark.read.parquet(path)
    entry = _entry(spark, name)
    full = f"spark_catalog.{spark.catalog.currentDatabase()}.{name}"
    if entry and entry[0] == "EXTERNAL" and _columns(spark.table(full)) == _columns(stored):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
    else:
        if entry:  # other columns: an external table's entry goes, its files stay
            spark.sql(f"DROP {'VIEW' if entry[0] == 'VIEW' else 'TABLE'} {full}")
        spark.sql(f"CREATE TABLE {full} ({_columns(stored)}) USING parquet TBLPROPERTIES ('{MARK}' = 'true') LOCATION '{path}'")
    spark.catalog.refreshTable(full)


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Make ``name`` a lasting view of ``query``, which may read stored files and lasting names only."""
    _entry(spark, name)
    full = f"spark_catalog.{spark.catalog.currentDatabase()}.{name}"
    spark.sql(f"CREATE OR REPLACE VIEW {full} TBLPROPERTIES ('{MARK}' = 'true') AS {query}")


def publish_release(spark: SparkSession, tables: dict[str, str], views: dict[str, str]) -> None:
    """Publish several tables (name: path) and views (name: query); if one fails, all names keep what they had."""
    before = {name: _entry(spark, name) for name in [*tables, *views]}
    try:
        for name, path in tables.items():
            publish_table(spark, name, path)
        for name, query in views.items():
            publish_view(spark, name, query)
    except Exception:
        for name, entry in before.items():
            if entry and entry[0] == "VIEW":
                publish_view(spark, name, entry[2])
            elif entry:
                publish_table(spark, name, entry[1])
            elif made := _entry(spark, name):
                spark.sql(f"DROP {'VIEW' if made[0] == 'VIEW' else 'TABLE'} {name}")
        raise
