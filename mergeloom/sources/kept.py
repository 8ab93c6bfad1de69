"""A canonical table that is kept between runs and refreshed with what is new.

Staged records and canonical rows lie in buckets by key. A refresh stages only new lines and files, merges
the people they touch anew from all of their records, and writes new versions of these people's rows;
all others stay as they were stored. Whoever reads the table takes each person's newest version. A log row,
written last, makes a run's versions count all at once, so a run that stopped half-way has no effect and can
be repeated. No file is ever deleted.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from mergeloom import people
from mergeloom.functions.dates import ts_literal
from mergeloom.operators.merge import match_sources, resolve_matched
from mergeloom.operators.normalize import stage_source_1, stage_source_2
from mergeloom.sources import feeds

LOG = "run timestamp, attempt string, buckets array<int>, bucket_count int"
#: Input bytes that one bucket stands for.
BUCKET_BYTES = 256 << 20
#: New records up to which their people are sent to every executor, so that the records kept from before stay in place.
SENT_PEOPLE = 1_000_000


class KeptCanonical:
    """The canonical table under ``root``: ``records/``, ``touched/``, ``rows/`` and ``files/`` by attempt, and ``log/``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def runs(self) -> list:
        """The finished runs, oldest first."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/log")
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return []
        log = self.spark.read.schema(LOG).parquet(f"{self.root}/log").orderBy("run")
        return log.withColumn("run", F.unix_micros("run")).collect()

    def _read(self, part: str, attempts: list[str]) -> DataFrame:
        return self.spark.read.option("basePath", f"{self.root}/{part}").parquet(
            *[f"{self.root}/{part}/attempt={a}" for a in attempts])

    def _write(self, df: DataFrame, part: str, attempt: str, bucketed: bool = True) -> None:
        if bucketed:  # a bucket's rows come together in as many tasks as their size asks for
            df = df.hint("rebalance", "bucket")
        writer = df.write.mode("errorifexists")
        (writer.partitionBy("bucket") if bucketed else writer).parquet(f"{self.root}/{part}/attempt={attempt}")

    def refresh(self, as_of: datetime, files: DataFrame, lines: DataFrame | None = None) -> bool:
        """Take the ``files`` that no earlier run took, and ``lines`` (which must be new), as of ``as_of``.

        Returns whether anything was done: a run with the same ``as_of`` that finished is not repeated."""
        finished = self.runs()
        if any(row["run"] == as_of.timestamp() * 1_000_000 for row in finished):
            return False
        attempt = f"run-{uuid.uuid4().hex}"
        taken = [row["attempt"] for row in finished]
        if taken:
            files = files.join(self._read("files", taken).select("file_name"), "file_name", "left_anti")
        self._write(files.select("file_name"), "files", attempt, bucketed=False)
        buckets = finished[0]["bucket_count"] if finished else self.buckets or _buckets_for(files, lines)
        staged = stage_source_2(feeds.feed2_records(files), as_of)
        if lines is not None:
            staged = staged.unionByName(stage_source_1(feeds.feed1_records(lines)))
        self._write(staged.withColumns({"run": ts_literal(as_of), "bucket": _bucket("linkedin_id", buckets)}),
                    "records", attempt)
        schema = StructType([*staged.schema.fields, StructField("bucket", IntegerType())])  # there may be no file
        new = self.spark.read.schema(schema).parquet(f"{self.root}/records/attempt={attempt}")
        sizes = {row["bucket"]: row["count"] for row in new.groupBy("bucket").count().collect()}
        touched = sorted(sizes)
        if touched:
            holding = [row["attempt"] for row in finished if set(row["buckets"]) & set(touched)]
            records = new.withColumns({"first": ts_literal(as_of), "last": ts_literal(as_of), "runs": F.lit(1).cast("bigint")})
            if holding:  # found once and stored, as the merge reads them in several branches
                known = self._read("records", [*holding, attempt]).filter(F.col("bucket").isin(touched)).drop("attempt")
                touches = known.join(new.select("linkedin_id").distinct(), "linkedin_id", "left_semi").groupBy("linkedin_id").agg(
                    F.min("run").alias("first"), F.max("run").alias("last"), F.count_distinct("run").alias("runs"))
                if sum(sizes.values()) <= SENT_PEOPLE:
                    touches = F.broadcast(touches)
                self._write(known.join(touches, "linkedin_id"), "touched", attempt, bucketed=False)
                records = self._read("touched", [attempt])
            rows = self._merged(records, as_of)
            self._write(rows.withColumn("bucket", _bucket("linkedin_id", buckets)), "rows", attempt)
        entry = self.spark.range(1).select(
            ts_literal(as_of).alias("run"), F.lit(attempt).alias("attempt"),
            F.lit(touched).cast("array<int>").alias("buckets"), F.lit(buckets).cast("int").alias("bucket_count"))
        entry.write.mode("append").parquet(f"{self.root}/log")
        return True

    @staticmethod
    def _merged(records: DataFrame, as_of: datetime) -> DataFrame:
        """Canonical rows of the records, which name the first, the last and the number of runs that touched their person."""
        staged = records.drop("run", "bucket", "attempt")
        matched = match_sources(staged.filter(F.col("source_system") == people.SOURCE_1),
                                staged.filter(F.col("source_system") == people.SOURCE_2))
        times = {c: F.coalesce(f"s1_{c}", f"s2_{c}") for c in ("first", "last", "runs")}
        rows = resolve_matched(matched, as_of, [time.alias(c) for c, time in times.items()])
        provenance = (F.col("provenance").withField("first_seen_at", F.col("first"))
                      .withField("last_merged_at", F.col("last")).withField("record_version", F.col("runs")))
        return rows.withColumn("provenance", provenance).drop(*times)

    def table(self) -> DataFrame:
        """The canonical rows as of the last finished run, with their ``bucket``."""
        attempts = [row["attempt"] for row in self.runs() if row["buckets"]]
        if not attempts:
            raise FileNotFoundError(f"no finished run under {self.root}")
        order = F.create_map(*[F.lit(x) for pair in zip(attempts, range(len(attempts)), strict=True) for x in pair])
        rows = self._read("rows", attempts).withColumn("version", order[F.col("attempt")]).drop("attempt")
        newest = rows.groupBy(F.col("linkedin_id").alias("person")).agg(F.max("version").alias("newest"))
        return rows.join(newest, (F.col("linkedin_id") == F.col("person")) & (F.col("version") == F.col("newest"))).drop(
            "version", "person", "newest")

    def view_sql(self) -> str:
        """A query that gives the rows of the last finished run whenever it is read, for a view in the catalog."""
        return (f"WITH stored AS (SELECT r.*, l.run FROM parquet.`{self.root}/rows` r JOIN parquet.`{self.root}/log` l "
                f"ON r.attempt = l.attempt) SELECT s.* EXCEPT (attempt, bucket, run) FROM stored s JOIN "
                f"(SELECT linkedin_id AS person, max(run) AS newest FROM stored GROUP BY linkedin_id) "
                f"ON s.linkedin_id = person AND s.run = newest")


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _buckets_for(*inputs: DataFrame | None) -> int:
    """As many buckets as the inputs' stored size asks for."""
    sizes = [int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) for df in inputs if df is not None]
    return 8 + sum(sizes) // BUCKET_BYTES
