"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text bytes that one step inside a Python task works on at a time.
SLICE_BYTES = 8 << 20


def find_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver has it, whatever folder they start in."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    find_package(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def id_remainder(doc_id: Column | str, divisor: int) -> Column:
    """crc32 of the id's decimal text, modulo ``divisor``: a repeatable split of documents into folds."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(key.cast("string").cast("binary")) % divisor


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts hold about ``most`` bytes together, so that
    memory follows this bound and not the row count; a longer single text is a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if len(sizes) > start:
            yield batch.slice(start)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of each text; a null counts as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


class Remembered(dict):
    """What a worker has found out about pieces of text, until these and the results take up ``most`` bytes or so."""

    def __init__(self, most: int = 128 << 20):
        super().__init__()
        self.most, self.held = most, 0

    def make_room(self) -> None:
        """Forget everything if there is too much of it."""
        if self.held > self.most:
            self.clear()
            self.held = 0

    def learn(self, found: dict) -> None:
        self.held += sum(map(len, found)) + 150 * len(found)
        self.update(found)
