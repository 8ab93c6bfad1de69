"""Compressing vectors to short codes: each of their parts becomes the number of its nearest codebook entry.

The codebooks are fitted by ball k-means over all vectors. The parts that an entry holds form a ball around
it. Only entries closer than twice the ball's radius can take any of them; a part nearer to its entry than
half the way to the next one (the ball's stable core) stays without any comparison, and each other part is
compared only with the entries whose ring it lies in. All numbers are integers, so results don't depend on
how the vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeloom.llm.common import find_package
from mergeloom.session import TableStore

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Components are held within this bound (floats of up to 262,144), so that squared distances fit 64 bits.
LARGEST = 1 << 26
#: Vectors assigned at once, and (part, entry) pairs compared at once.
ROWS, PAIRS = 8_192, 1 << 18


def whole_numbers(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` components as integers ``floor(256 * x)``."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, size)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def nearest_entries(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of all ``entries`` (ties: the first) to each row, and its squared distance."""
    best, far = np.zeros(len(values), np.int64), squared_distances(values, entries[0])
    for i in range(1, len(entries)):
        own = squared_distances(values, entries[i])
        closer = own < far
        best[closer], far[closer] = i, own[closer]
    return best, far


def reassign(values: np.ndarray, home: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same as :func:`nearest_entries`, for rows that belonged to the entries ``home`` before these moved."""
    best, far = home.copy(), squared_distances(values, entries[home])
    between = squared_distances(entries[:, None], entries[None])
    order = np.argsort(between, axis=1, kind="stable")
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, home, far)
    for ball in np.unique(home):
        # an entry at distance d can be as near as the ball's own only to rows at distance d / 2 or more
        rings = between[ball, order[ball]]
        neighbours = order[ball, :np.searchsorted(rings, 4 * radius[ball], side="right")]
        rings = rings[:len(neighbours)]
        members = np.flatnonzero(home == ball)
        reach = np.searchsorted(rings, 4 * far[members], side="right")
        members, reach = members[reach > 1], reach[reach > 1]
        for some, ends in _bounded(members, reach):
            row = np.repeat(np.arange(len(some)), ends)
            starts = np.cumsum(ends) - ends
            entry = neighbours[np.arange(len(row)) - np.repeat(starts, ends)]
            own = squared_distances(values[some][row], entries[entry])
            least = np.minimum.reduceat(own, starts)
            far[some] = least
            best[some] = np.minimum.reduceat(np.where(own == least[row], entry, len(entries)), starts)
    return best, far


def _bounded(members: np.ndarray, reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut rows into runs that have about ``PAIRS`` comparisons together."""
    cuts = np.flatnonzero(np.diff(np.cumsum(reach) // PAIRS)) + 1
    yield from ((m, r) for m, r in zip(np.split(members, cuts), np.split(reach, cuts), strict=True) if len(m))


def _assign(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` (vec_id, label, part values, code) with each part's code and distance for ``codebooks``
    (part, entry, component); an empty code stands for parts that have had none yet."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                values = np.frombuffer(b"".join(batch.column("components").to_pylist()), np.int32).astype(np.int64)
                values = values.reshape(batch.num_rows, len(codebooks), -1)
                before = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8)
                before = before.reshape(batch.num_rows, -1).astype(np.int64)
                codes, error = np.zeros(values.shape[:2], np.uint8), np.zeros(len(values), np.int64)
                for part, entries in enumerate(codebooks):
                    own = np.ascontiguousarray(values[:, part])
                    best, far = reassign(own, before[:, part], entries) if before.size else nearest_entries(own, entries)
                    codes[:, part] = best
                    error += far
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), batch.column("components"),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                    ["vec_id", "label", "components", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.select("vec_id", "label", "components", "code").mapInArrow(
        assign, f"vec_id {kinds['vec_id']}, label {kinds['label']}, components binary, code binary, error bigint")


def _member_sums(assigned: DataFrame, shape: tuple[int, int, int]) -> DataFrame:
    """(part, entry, members, sums) over all rows: each task adds up its own first."""
    parts, entries, width = shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)
            values = np.frombuffer(b"".join(batch.column("components").to_pylist()), np.int32).reshape(-1, parts, width)
            place = (codes + np.arange(parts) * entries).ravel()
            np.add.at(sums, place, values.reshape(-1, width))
            members += np.bincount(place, minlength=len(members))
        used = np.flatnonzero(members)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(members[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))],
            ["place", "members", "sums"])

    partial = assigned.select("components", "code").mapInArrow(add, "place bigint, members bigint, sums array<bigint>")
    return partial.groupBy("place").agg(
        F.sum("members").alias("members"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))


def compress_vectors(vectors: DataFrame, column: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Return (vec_id, label, code, error) for each usable row, and the codebooks (part, entry, component).

    ``code`` holds one byte per part; ``error`` sums the squared distances to the entries. Codebooks start as
    the parts of the ``entries`` rows with the smallest vec_id (ties: smaller components) and are fitted in
    ``rounds``; unused entries stay. Left out are rows whose vector is null, holds a null or non-finite
    component, or has not the length of that first row. That length must be a multiple of ``parts``. Repeated
    rows count each; other columns are not read; an empty table gives no rows and empty codebooks."""
    spark = vectors.sparkSession
    find_package(spark)
    store = TableStore(spark)
    usable = vectors.select("vec_id", "label", F.col(column).cast("array<double>").alias("vector")).filter(
        (F.size("vector") > 0) & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    first = usable.orderBy("vec_id", "vector").select(F.size("vector").alias("size")).limit(1).collect()
    size = first[0]["size"] if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    usable = usable.filter(F.size("vector") == size)
    seeds = usable.orderBy("vec_id", "vector").select("vector").limit(entries).collect()
    start = whole_numbers(pa.array([row["vector"] for row in seeds], pa.list_(pa.float64())), size)
    codebooks = start.reshape(len(seeds), parts, size // parts).transpose(1, 0, 2).copy()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whole_numbers(batch.column("vector"), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([v.tobytes() for v in values.astype(np.int32)], pa.binary()),
                 pa.array([b""] * batch.num_rows, pa.binary())], ["vec_id", "label", "components", "code"])

    kinds = {f.name: f.dataType.simpleString() for f in usable.schema}
    rows = usable.mapInArrow(
        convert, f"vec_id {kinds['vec_id']}, label {kinds['label']}, components binary, code binary")
    for number in range(rounds if seeds else 0):
        rows = store.save(_assign(rows, codebooks), f"assigned_{number}", publish=False)
        for row in _member_sums(rows, codebooks.shape).collect():  # at most one row per codebook entry
            part, entry = divmod(row["place"], codebooks.shape[1])
            codebooks[part, entry] = np.array(row["sums"]) // row["members"]
    return _assign(rows, codebooks).select("vec_id", "label", "code", "error"), codebooks


def label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the error summed over all rows of the same label; nulls count as one label."""
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding's code, its error and that of its label, with a digest of the codebooks."""
    coded, codebooks = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    coded = TableStore(spark).save(coded, "vector_codes", publish=False)
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    return label_errors(coded).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                                      F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"))
