"""Packing documents into training sequences of a fixed length, with as few sequences as possible.

Documents are encoded once; only lengths and checksums are kept. How often each length occurs is a
histogram of at most ``limit`` numbers, whatever the corpus, and the plan is made from it alone: patterns
of one to three lengths that fill a sequence exactly get repeat counts by non-negative least squares, and
what rounding leaves over is packed by best fit. The plan names places for the n-th piece of each length,
so every task finds its own pieces' places without seeing any other piece.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergeloom.llm.common import read_documents, slices, texts
from mergeloom.session import TableStore

#: Bytes of words and ids that a worker remembers, with what Python adds to each; beyond it, it starts anew.
REMEMBERED_BYTES = 128 << 20
#: Bytes of words that one call of the tokenizer gets.
CALL_BYTES = 1 << 16
#: Passes over all patterns when their repeat counts are fitted.
SWEEPS = 12


class WordEncoder:
    """Ids of whole texts, as little-endian unsigned 32-bit numbers, put together from those of their words.

    Words are cut at ASCII white space and each is encoded once: many in one call, joined by a special
    token, at which the tokenizer cuts by itself. A tokenizer that keeps white space, or has no special
    token, gets whole texts instead."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        described = json.loads(definition)
        special = [t["content"] for t in described["added_tokens"] if t["special"] and not (t["lstrip"] or t["rstrip"])]
        self.mark = special[0] if special else ""
        self.by_word = bool(special) and self._ids("a b\n c") == b"".join(map(self._ids, "abc"))
        self.lowers = '"Lowercase"' in json.dumps(described["normalizer"])
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[bytes]) -> None:
        mark, end = self.mark, self.tokenizer.token_to_id(self.mark)
        encoded = self.tokenizer.encode(mark.join(w.decode("utf-8") for w in words), add_special_tokens=False).ids
        ids = np.array(encoded, "<u4")
        stops = np.append(np.flatnonzero(ids == end), len(ids)) * 4
        raw, start = ids.tobytes(), 0
        for word, stop in zip(words, stops.tolist(), strict=True):
            self.known[word] = raw[start:stop]
            start = stop + 4

    def encode(self, whole: list[bytes]) -> Iterator[bytes]:
        """The ids of each text."""
        if not self.by_word:
            yield from (self._ids(t.decode("utf-8")) for t in whole)
            return
        # a mark above a letter may join it to one character, but not always to the same as above its capital
        split = [(t.lower() if self.lowers and b"\xcc" not in t and b"\xcd" not in t and b"<" not in t else t).split()
                 for t in whole]
        if self.held > REMEMBERED_BYTES:
            self.known.clear()
            self.held = 0
        unseen = set().union(*split).difference(self.known)
        batch, size, mark = [], 0, self.mark.encode("utf-8")
        for word in unseen:
            self.held += 2 * len(word) + 150
            if mark in word:
                self.known[word] = self._ids(word.decode("utf-8"))
                continue
            batch.append(word)
            size += len(word)
            if size > CALL_BYTES:
                self._learn(batch)
                batch, size = [], 0
        if batch:
            self._learn(batch)
        known = self.known
        for words in split:
            yield b"".join(map(known.__getitem__, words))


@functools.lru_cache(maxsize=2)
def _encoder(definition: bytes) -> WordEncoder:
    return WordEncoder(definition)


def cut_documents(docs: DataFrame, tokenizer_file: str, limit: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, task, nth): each document's ids with ``end_id`` behind them,
    cut into pieces of ``limit``. ``nth`` counts the pieces of one length within the task that wrote them."""
    with open(tokenizer_file, "rb") as file:
        definition = file.read()
    end, step = np.array([end_id], "<u4").tobytes(), 4 * limit

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = _encoder(definition), TaskContext.get().partitionId(), Counter()
        for batch in slices(batches):
            rows, which = [], []
            for i, ids in enumerate(encoder.encode(texts(batch))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    length = len(part) // 4
                    which.append(i)
                    rows.append((piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            columns = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(which, pa.int64())), pa.array(columns[0].astype(np.int32)),
                 *map(pa.array, columns[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, task bigint, nth bigint")


def full_patterns(counts: np.ndarray) -> np.ndarray:
    """All ways to fill a sequence exactly with one, two or three of the lengths that occur, longest first:
    one row each, padded with length 0."""
    limit = len(counts) - 1
    present = np.flatnonzero(counts[1:]) + 1
    a, b = np.meshgrid(present, present, indexing="ij")
    rest = limit - a - b
    there = np.append(counts > 0, False)
    there[0] = True
    found = (a >= b) & (rest <= b) & (rest >= 0) & there[np.maximum(rest, 0)]
    patterns = np.stack([a[found], b[found], rest[found]], axis=1)
    alone = np.array([[limit, 0, 0]]) if counts[limit] else np.zeros((0, 3), int)
    patterns = np.concatenate([alone, patterns])
    # those of few pieces, and of long ones, come first: short pieces are the easiest to place later
    return patterns[np.lexsort((-patterns[:, 0], patterns[:, 2] > 0))]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each pattern, so that their lengths come close to ``counts``: non-negative least
    squares by coordinate descent. One step sets one pattern's count to its best value, the others being fixed."""
    left = counts.astype(float).tolist()
    left[0] = 0.0
    uses = []
    for pattern in patterns.tolist():
        times = Counter(length for length in pattern if length)
        uses.append((tuple(times.items()), sum(n * n for n in times.values())))
    repeats = [0.0] * len(uses)
    active = range(len(uses))
    for _ in range(SWEEPS):
        moved = []
        for i in active:
            parts, norm = uses[i]
            best = repeats[i] + sum([n * left[length] for length, n in parts]) / norm
            change = (best if best > 0 else 0.0) - repeats[i]
            if change:
                repeats[i] += change
                for length, n in parts:
                    left[length] -= n * change
                moved.append(i)
        active = moved
    return np.array(repeats)


def best_fit(left: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Pack all of ``left`` (pieces by length), emptying it: the longest piece first, then always the longest
    that still fits. Equal sequences are one (lengths, repeats) pair, so steps follow lengths and not pieces."""
    limit = len(left) - 1
    while True:
        present = np.flatnonzero(left)
        if not len(present):
            return
        lengths: list[int] = []
        used, room = Counter(), limit
        while room:
            i = np.searchsorted(present, room, side="right") - 1
            while i >= 0 and left[present[i]] <= used[int(present[i])]:
                i -= 1
            if i < 0:
                break
            length = int(present[i])
            lengths.append(length)
            used[length] += 1
            room -= length
        repeats = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= n * repeats
        yield lengths, repeats


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """(lengths of a sequence's pieces, number of such sequences) for all pieces; ``counts[n]`` of them have
    length n, and the longest possible length is the last index."""
    left = counts.astype(np.int64).copy()
    left[0] = 0
    patterns = full_patterns(left)
    plan = []
    repeats = np.rint(fit_repeats(patterns, left)).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable"):
        if not repeats[i]:
            break
        times = Counter(length for length in patterns[i].tolist() if length)
        n = min(int(repeats[i]), *(int(left[length]) // k for length, k in times.items()))
        if n:
            plan.append((list(times.elements()), n))
            for length, k in times.items():
                left[length] -= k * n
    return plan + list(best_fit(left))


def _places(plan: list[tuple[list[int], int]], limit: int) -> dict[str, np.ndarray]:
    """For each length, the runs of pieces that go to the same place of successive sequences."""
    taken, rows, first = np.zeros(limit + 1, np.int64), [], 0
    for lengths, repeats in plan:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], first, offset))
            taken[length] += repeats
            offset += length
        first += repeats
    table = np.array(rows, np.int64).reshape(-1, 4)
    table = table[np.lexsort((table[:, 1], table[:, 0]))].T
    return {"length": table[0], "nth": table[1], "sequence": table[2], "offset": table[3]}


def pack_documents(docs: DataFrame, tokenizer_file: str, limit: int = 2048, end_id: int = 0) -> DataFrame:
    """Return (doc_id, piece, start, length, ids_crc32, sequence_id, offset), one row per piece.

    A document is its ids and ``end_id``; only one longer than ``limit`` is cut. A null or empty text is
    ``end_id`` alone. Repeated rows are packed each; other columns are not read; an empty table gives no rows."""
    store = TableStore(docs.sparkSession)
    pieces = store.save(cut_documents(docs, tokenizer_file, limit, end_id), "pieces", publish=False)
    runs = store.save(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece_runs", publish=False)
    counts = np.zeros(limit + 1, np.int64)
    for row in runs.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``limit`` rows
        counts[row["length"]] = row["n"]
    places = _places(plan_sequences(counts), limit)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    numbered = pieces.join(runs, ["length", "task"]).withColumn("nth", F.col("nth") + F.col("before"))
    starts = np.searchsorted(places["length"], np.arange(limit + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(c).to_numpy() for c in ("length", "nth"))
            run = np.zeros(len(nth), np.int64)
            for one in np.unique(length):
                own = length == one
                first, last = starts[one], starts[one + 1]
                run[own] = first + np.searchsorted(places["nth"][first:last], nth[own], side="right") - 1
            sequence = places["sequence"][run] + nth - places["nth"][run]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(sequence), pa.array(places["offset"][run])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "nth").mapInArrow(
        place, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
               "sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return pack_documents(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
