"""Session settings and the run folder that jobs write their tables into."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs rely on: UTC timestamps, adaptive execution with skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

#: Extra settings for a single-machine session (tests and local runs).
LOCAL_CONF = {
    "spark.driver.memory": "8g",
    "spark.sql.shuffle.partitions": "8",
}


def build_session(master: str = "local[*]", app_name: str = "mergeloom", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    local = LOCAL_CONF if master.startswith("local") else {}
    for key, value in {**RECOMMENDED_CONF, **local, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Pin the session settings the feed rules depend on.

    Dates are derived from UTC instants, so the session zone is UTC whatever the host's.
    A JSON object that repeats a key keeps the last value, as common JSON readers do,
    instead of failing the whole record."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables: the session's ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a fresh temporary folder,
    which is then also registered as the checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for the cluster's written tables")
    folder = tempfile.mkdtemp(prefix="mergeloom-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


class TableStore:
    """Tables written by one run, each in its own new folder under the shared folder.

    ``save`` writes a DataFrame as Parquet, points the session table ``name`` at it
    (replacing what that name meant before) and returns the stored table, which also
    cuts the lineage so later stages restart from the written files after a lost
    executor. Nothing is ever deleted: a replaced table's folder stays for the
    retention policy of the shared folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        base = root.rstrip("/") if root else shared_folder(spark)
        self.root = f"{base}/mergeloom-runs/{uuid.uuid4().hex}"
        self._versions: dict[str, int] = {}

    def path(self, name: str) -> str:
        version = self._versions.get(name, 0) + 1
        self._versions[name] = version
        return f"{self.root}/{name}" if version == 1 else f"{self.root}/{name}-v{version}"

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
             sort_within: list[str] | None = None, publish: bool = True) -> DataFrame:
        """Write ``df`` as table ``name``; with ``publish`` the session name points at it at once,
        otherwise call :meth:`publish` after the checks that must pass first."""
        path = self.path(name)
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        stored = self.spark.read.parquet(path)
        if publish:
            stored.createOrReplaceTempView(name)
        return stored

    @staticmethod
    def publish(stored: DataFrame, name: str) -> DataFrame:
        stored.createOrReplaceTempView(name)
        return stored

    def folder(self, name: str) -> str:
        """A new folder for outputs that are not single tables (streams, batches)."""
        return self.path(name)


def lasting_folder(spark: SparkSession, job: str, source: str) -> str:
    """Where a job keeps what its next run over the same source folder continues from: stream
    checkpoints and targets, snapshots and their log. The same job and source give the same folder."""
    digest = hashlib.md5(source.rstrip("/").encode("utf-8"), usedforsecurity=False).hexdigest()
    return f"{shared_folder(spark)}/mergeloom-tables/{job}-{digest}"
