"""A folder of feed tables and the lazily built layers of the merge over it."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeloom import DEFAULT_AS_OF
from mergeloom.operators.derive import with_derived_fields
from mergeloom.operators.export import export_view
from mergeloom.operators.merge import match_sources, resolve_matched
from mergeloom.operators.normalize import stage_source_1, stage_source_2
from mergeloom.session import TableStore, prepare_session
from mergeloom.sources import feeds


class FeedSet:
    """The raw tables in ``folder`` (``<name>.parquet``) and every layer derived from them.

    Layers are DataFrames, built once per instance and only planned, never executed,
    until a job runs an action on them. The merge reads staged feeds that were stored; a job
    that needs only some staged columns of them names these as ``merged``, and the others are
    neither stored nor shuffled but null in the merged rows.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                 merged: Collection[str] | None = None):
        prepare_session(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.as_of = as_of
        self.merged = merged

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in feeds.RAW_SCHEMAS:
            reader = reader.schema(feeds.RAW_SCHEMAS[name])
        return reader.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def lines(self) -> DataFrame:
        return feeds.spread_small_input(self.table("feed1_lines"), "line_id")

    @cached_property
    def files(self) -> DataFrame:
        return feeds.spread_small_input(self.table("feed2_files"), "file_name")

    @cached_property
    def feed3(self) -> DataFrame:
        return self.table("feed3_records")

    @cached_property
    def synced(self) -> DataFrame:
        return self.table("synced_docs")

    @cached_property
    def records1(self) -> DataFrame:
        return feeds.feed1_records(self.lines)

    @cached_property
    def records2(self) -> DataFrame:
        return feeds.feed2_records(self.files)

    @cached_property
    def unmoved_records2(self) -> DataFrame:
        """Feed 2 records in the task that parsed their file, for jobs that take a few fields of each:
        whole records never cross the network."""
        return feeds.feed2_records(self.files, spread=None)

    @cached_property
    def staged1(self) -> DataFrame:
        return stage_source_1(self.records1)

    @cached_property
    def staged2(self) -> DataFrame:
        return stage_source_2(self.records2, self.as_of)

    @cached_property
    def store(self) -> TableStore:
        return TableStore(self.spark)

    @cached_property
    def stored_staged1(self) -> DataFrame:
        """Staged feed 1 written once, for plans that read it from several branches."""
        return self._stored(self.staged1, "stg_source_1")

    @cached_property
    def stored_staged2(self) -> DataFrame:
        return self._stored(self.staged2, "stg_source_2")

    def _stored(self, staged: DataFrame, name: str) -> DataFrame:
        if self.merged is None:
            return self.store.save(staged, name)
        kept = ["record_ref", "linkedin_id", *self.merged]
        stored = self.store.save(staged.select(*kept), f"{name}_fields", publish=False)
        return stored.select(*[F.col(f.name) if f.name in kept else F.lit(None).cast(f.dataType).alias(f.name)
                               for f in staged.schema])

    @cached_property
    def matched(self) -> DataFrame:
        return match_sources(self.stored_staged1, self.stored_staged2)

    @cached_property
    def canonical(self) -> DataFrame:
        return resolve_matched(self.matched, self.as_of)

    @cached_property
    def derived(self) -> DataFrame:
        return with_derived_fields(self.canonical, self.as_of)

    @cached_property
    def export(self) -> DataFrame:
        return self.export_of(self.derived)

    @staticmethod
    def export_of(derived: DataFrame) -> DataFrame:
        return export_view(derived, keep=["source_1_ref", "source_2_ref"])

    def both_staged(self) -> DataFrame:
        """Staged rows of both feeds with their ``record_ref``, for jobs that take a few columns of them."""
        return self.staged1.unionByName(stage_source_2(self.unmoved_records2, self.as_of))
