"""Writers: clustered canonical tables, numbered snapshots with promotion, and batch outputs."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeloom.functions.dates import ts_literal
from mergeloom.session import TableStore

PROMOTED = "promoted"
FAILED = "failed"
ROLLED_BACK = "rolled_back"


def write_table(df: DataFrame, name: str, store: TableStore) -> DataFrame:
    """Replace table ``name`` with ``df``: a new folder in the run's store, and the session name
    repointed to it. Readers of the previous version keep reading it until they re-resolve."""
    return store.save(df, name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the session view ``name`` over ``df`` (computed on read)."""
    df.createOrReplaceTempView(name)
    return df


def write_clustered(df: DataFrame, path: str, date_col: F.Column, key: str = "linkedin_id",
                    partitions: int | None = None) -> None:
    """Write ``df`` partitioned by ``merge_date`` with rows ordered by ``key`` inside each file.

    Rows are range-partitioned on (date, key, row hash) so that one hot key or one date
    still spreads over many tasks; each task sorts its rows by (date, key) before writing."""
    with_date = df.withColumn("merge_date", date_col)
    spread = F.xxhash64(*[F.col(c) for c in df.columns if c != "merge_date"][:4])
    ranged = (with_date.repartitionByRange(partitions, "merge_date", key, spread) if partitions
              else with_date.repartitionByRange("merge_date", key, spread))
    ranged.sortWithinPartitions("merge_date", key).write.mode("errorifexists").partitionBy("merge_date").parquet(path)


def write_batches(df: DataFrame, path: str, batch_col: str = "batch") -> None:
    """One output folder per batch (``batch=N``) so each batch can be uploaded in parallel."""
    df.write.mode("errorifexists").partitionBy(batch_col).parquet(path)


class SnapshotStore:
    """Numbered snapshots of a table with a status log and a ``current`` pointer.

    Layout under ``root``: ``data/snapshot_id=N/attempt=<id>/`` per write and ``log/`` with one
    appended row per event. Rewriting a snapshot id adds a new attempt and a new log row;
    readers use the newest log row per id. The current snapshot is the newest promoted one
    that has not been rolled back; at most ``keep`` promoted snapshots stay listed as kept.
    Nothing is deleted: expiring old files is left to the storage's retention policy.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 7):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    def _log_exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.log_path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def log(self) -> DataFrame:
        """The newest event per snapshot id: ``snapshot_id, created_at, row_count, status, path, seq``."""
        if self._log_exists():
            events = self.spark.read.parquet(self.log_path)
        else:
            return self.spark.createDataFrame(
                [], "snapshot_id bigint, created_at timestamp, row_count bigint, status string, path string, seq string")
        latest = events.groupBy("snapshot_id").agg(F.max_by(F.struct(*events.columns), "seq").alias("e"))
        return latest.select("e.*")

    def write(self, df: DataFrame, snapshot_id: int, created_at: datetime, promote: bool) -> DataFrame:
        """Write ``df`` as ``snapshot_id``; promote it when ``promote`` is true. Returns the log row."""
        path = f"{self.root}/data/snapshot_id={snapshot_id}/attempt={uuid.uuid4().hex}"
        stored_rows = self._write_counted(df, path)
        status = PROMOTED if promote else FAILED
        self._append(snapshot_id, created_at, stored_rows, status, path)
        return self.log().filter(F.col("snapshot_id") == snapshot_id).select(
            "snapshot_id", "created_at", "row_count", "status")

    def _write_counted(self, df: DataFrame, path: str) -> int:
        from pyspark.sql import Observation
        obs = Observation("snapshot_rows")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        return int(obs.get.get("rows", 0))

    def _append(self, snapshot_id: int, created_at: datetime, rows: int, status: str, path: str) -> None:
        seq = f"{self.spark.read.parquet(self.log_path).count() if self._log_exists() else 0:012d}"
        event = self.spark.range(1).select(
            F.lit(snapshot_id).cast("bigint").alias("snapshot_id"), ts_literal(created_at).alias("created_at"),
            F.lit(rows).cast("bigint").alias("row_count"), F.lit(status).alias("status"), F.lit(path).alias("path"),
            F.lit(seq).alias("seq"))
        event.write.mode("append").parquet(self.log_path)

    def promoted(self) -> DataFrame:
        """Promoted snapshots still kept, newest first."""
        return (self.log().filter(F.col("status") == PROMOTED)
                .orderBy(F.col("snapshot_id").desc()).limit(self.keep))

    def current_path(self) -> str | None:
        rows = self.promoted().select("path").limit(1).collect()
        return rows[0]["path"] if rows else None

    def publish_current(self, view: str) -> DataFrame | None:
        """Point the session view ``view`` at the current snapshot (unchanged when there is none)."""
        path = self.current_path()
        if path is None:
            return None
        current = self.spark.read.parquet(path)
        current.createOrReplaceTempView(view)
        return current

    def rollback(self, created_at: datetime) -> str | None:
        """Mark the current snapshot rolled back, so the previous promoted one becomes current."""
        rows = self.promoted().limit(1).collect()
        if not rows:
            return None
        r = rows[0]
        self._append(r["snapshot_id"], created_at, r["row_count"], ROLLED_BACK, r["path"])
        return self.current_path()
