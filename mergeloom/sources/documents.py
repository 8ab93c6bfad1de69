"""A store of documents that is brought in line with an export, in small batches that are each delivered once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeloom.functions.dates import ts_literal

VALUES = ["sync_hash", "location_country", "source_systems", "primary_portfolio"]
CHANGES = ("doc_id string, sync_hash string, location_country string, source_systems array<string>, "
           "primary_portfolio string, last_synced_at timestamp, deleted boolean, sequence bigint")
#: Files, each one batch of documents, that are delivered together; a run that stops repeats none that were finished.
BATCHES_AT_ONCE = 10_000


class DocumentStore:
    """Documents that began as ``start`` (``doc_id``, ``VALUES``, ``last_synced_at``) and what was changed since.

    Changes are first written to ``outbox/`` in files of at most ``batch_size`` documents. A stream delivers these
    files to ``delivered/``; its checkpoint knows which ones are done, so after a stop the next sync goes on where
    the last one was."""

    def __init__(self, spark: SparkSession, root: str, start: DataFrame, batch_size: int = 500):
        self.spark, self.root, self.start, self.batch_size = spark, root.rstrip("/"), start, batch_size

    def _exists(self, part: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{part}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def _changes(self) -> DataFrame:
        """Everything delivered so far, with the documents of the start before it."""
        begun = self.start.select("doc_id", *VALUES, "last_synced_at", F.lit(False).alias("deleted"), F.lit(0).cast("bigint").alias("sequence"))
        if not self._exists("delivered"):
            return begun
        return begun.unionByName(self.spark.read.schema(CHANGES).parquet(f"{self.root}/delivered"))

    def current(self) -> DataFrame:
        """The documents as they are now."""
        newest = self._changes().groupBy("doc_id").agg(
            F.max_by(F.struct("deleted", "last_synced_at", *VALUES), "sequence").alias("d"))
        return newest.filter("NOT d.deleted").select("doc_id", "d.sync_hash", "d.last_synced_at", "d.location_country",
                                                     "d.source_systems", "d.primary_portfolio")

    def plan(self, wanted: DataFrame, as_of: datetime) -> DataFrame:
        """What has to happen to each document so that the store holds ``wanted`` (``doc_id``, ``VALUES``): rows of
        ``CHANGES`` with the ``action`` written, deleted or left."""
        sequence = (self._changes().agg(F.max("sequence")).first()[0] or 0) + 1
        held = self.current().select("doc_id", F.struct("sync_hash").alias("held"))
        both = wanted.select("doc_id", F.struct(*VALUES).alias("new")).join(held, "doc_id", "full_outer")
        action = (F.when(F.col("new").isNull(), "deleted").when(F.col("held").isNull(), "written")
                  .when(F.col("new.sync_hash").eqNullSafe(F.col("held.sync_hash")), "left").otherwise("written"))
        return both.select("doc_id", *[F.col(f"new.{c}").alias(c) for c in VALUES], ts_literal(as_of).alias("last_synced_at"),
                           F.col("new").isNull().alias("deleted"), F.lit(sequence).cast("bigint").alias("sequence"), action.alias("action"))

    def queue(self, planned: DataFrame) -> None:
        """Put the changes of a plan into the outbox."""
        (planned.filter("action != 'left'").drop("action").write.mode("append")
         .option("maxRecordsPerFile", self.batch_size).parquet(f"{self.root}/outbox"))

    def deliver(self) -> None:
        """Deliver the batches in the outbox that were not delivered yet."""
        if self._exists("outbox"):
            waiting = self.spark.readStream.schema(CHANGES).option("maxFilesPerTrigger", BATCHES_AT_ONCE).parquet(f"{self.root}/outbox")
            waiting.writeStream.format("parquet").option("path", f"{self.root}/delivered").option(
                "checkpointLocation", f"{self.root}/checkpoint").option("maxRecordsPerFile", self.batch_size).trigger(
                availableNow=True).start().awaitTermination()
