"""Removal of long repeated passages with a logarithmic family of suffix indexes.

Of all suffixes, only those are indexed from which a repetition can be told: in every 100 bytes the
window with the smallest hash marks an anchor, so two equal strings have their anchors at the same
place. The 100-byte strings around one anchor form a run. Runs that repeat whole are found by one
digest; where runs share an anchor but differ, each of their strings is looked up by itself.

Either search works alike. Each block of documents brings its suffixes in sorted order, told apart by
a digest of the compared bytes, and each at most once. They are dealt out by digest, so that no
string can crowd a task, however many documents hold it. There, block after block is merge-scanned
against the sorted levels of those before it and becomes a level itself; levels of like size are merged,
so their number grows with the logarithm of the text. The way back finds what lies behind a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeloom.llm.common import read_documents, slices, texts
from mergeloom.session import TableStore

#: Bytes of a repeated string, and of the windows that anchors are chosen among.
LENGTH, ANCHOR = 100, 24
#: Bytes of text in a block, bytes hashed at a time, and bytes of text whose suffixes share a task.
BLOCK_BYTES, PART_BYTES, SHARE_BYTES = 8 << 20, 1 << 19, 48 << 20
#: Odd multipliers that mix bits: the golden ratio's, and others as common in hashing.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93], np.uint64)
_POSITION = np.uint64((1 << 20) - 1)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = x * MIX[0]
    x ^= x >> np.uint64(32)
    x *= MIX[4]
    return x ^ (x >> np.uint64(29))


def _words(part: bytes) -> np.ndarray:
    """The eight bytes from each position on, scrambled."""
    result = np.empty(len(part) - 7, np.uint64)
    for offset in range(8):
        own = np.frombuffer(part, "<u8", (len(part) - offset) // 8, offset)
        result[offset::8] = own
    return _scramble(result)


class Runs:
    """The runs of one document's 100-byte strings: first and last start, anchor and whole digest."""

    def __init__(self, text: bytes):
        found = [self._of_part(text, at) for at in range(0, max(len(text) - LENGTH + 1, 0), PART_BYTES)]
        self.text = text
        self.first, self.last, self.anchor, self.whole = (
            np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64 if i < 2 else np.uint64) for i in range(4))

    @staticmethod
    def _of_part(text: bytes, at: int) -> tuple[np.ndarray, ...]:
        part = text[at:at + PART_BYTES + LENGTH - 1]
        words = _words(part)
        n = len(part) - ANCHOR + 1
        anchors = _scramble(words[:n] * MIX[1] + words[8:n + 8] * MIX[2] + words[16:n + 16] * MIX[3])
        least, span, width = (anchors & ~_POSITION) | np.arange(n, dtype=np.uint64), 1, LENGTH - ANCHOR + 1
        while 2 * span <= width:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
        chosen = (least & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], len(chosen)) - 1
        whole = _scramble(string_digests(words, first) * MIX[1] + string_digests(words, last) * MIX[2]
                          + (last - first).astype(np.uint64))
        return first + at, last + at, anchors[chosen[first]], whole

    def strings(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(starts, digests) of every string in the chosen runs."""
        starts, digests = [], []
        for at in range(0, len(self.text), PART_BYTES):
            own = which[(self.first[which] >= at) & (self.first[which] < at + PART_BYTES)]
            if len(own):
                size = self.last[own] - self.first[own] + 1
                each = np.repeat(self.first[own] - np.cumsum(size) + size, size) + np.arange(size.sum())
                starts.append(each)
                digests.append(string_digests(_words(self.text[at:at + PART_BYTES + LENGTH - 1]), each - at))
        return (np.concatenate(starts), np.concatenate(digests)) if starts else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def string_digests(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A digest of the ``LENGTH`` bytes from each start on."""
    result = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        result = (result ^ words[starts + offset]) * MIX[1]
        result ^= result >> np.uint64(31)
    return result


class IndexFamily:
    """Levels of sorted suffix digests, each with the smallest and largest value seen with it."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def scan(self, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted ``keys``: whether any level has them with a smaller value, and with a larger one."""
        smaller, larger = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
        for level, low, high in self.levels:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            same = level[at] == keys
            smaller |= same & (low[at] < values)
            larger |= same & (high[at] > values)
        return smaller, larger

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Append a level and merge those at the end that are of like size."""
        if len(keys):
            self.levels.append((keys, values, values))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            merged = [np.concatenate(both) for both in zip(self.levels.pop(), self.levels.pop(), strict=True)]
            order = np.argsort(merged[0], kind="stable")
            keys, low, high = (m[order] for m in merged)
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            self.levels.append((keys[starts], np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))


SUFFIXES = "kind int, share bigint, block bigint, keys binary, held binary, ids binary"
ANSWERS = "kind int, share bigint, block bigint, smaller binary, larger binary"


def look_up(suffixes: DataFrame) -> DataFrame:
    """Answer every block's suffixes: packed bits that tell, in their order, whether the corpus has the
    same suffix with a smaller value, and with a larger one."""
    def look(table: pa.Table) -> pa.Table:
        rows = []
        for row in table.to_pylist():
            keys, ids = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["ids"], np.int64)
            held = np.frombuffer(row["held"], f"u{len(row['held']) // len(keys)}")
            rows.append((row, keys, ids[held] if len(ids) else held.astype(np.int64)))
        order, hits = sorted(range(len(rows)), key=lambda i: int(rows[i][2].min())), [np.zeros((2, len(keys)), bool) for _, keys, _ in rows]
        for way in (order, order[::-1]):  # blocks may overlap in their ids, so those behind a block count too
            family = IndexFamily()
            for i in way:
                hits[i] |= family.scan(*rows[i][1:])
                family.add(*rows[i][1:])
        found = [[np.packbits(bits).tobytes() for bits in both] for both in hits]
        return pa.table({**{c: table.column(c) for c in ("kind", "share", "block")},
                         "smaller": pa.array([f[0] for f in found], pa.binary()),
                         "larger": pa.array([f[1] for f in found], pa.binary())})

    return suffixes.groupBy("kind", "share").applyInArrow(look, ANSWERS)


class Suffixes:
    """The distinct suffixes of a block in sorted order, dealt out to shares of the index."""

    def __init__(self, kind: int, keys: np.ndarray, held: np.ndarray, shares: int):
        self.kind = kind
        self.distinct, self.first, self.entry = np.unique(keys, return_index=True, return_inverse=True)
        self.held = held[self.first]
        share = (_scramble(self.distinct) >> np.uint64(33)) % np.uint64(shares)
        self.order = np.argsort(share, kind="stable")
        self.bounds = np.searchsorted(share[self.order], np.arange(shares + 1, dtype=np.uint64))

    def rows(self, block: int, ids: np.ndarray) -> Iterator[tuple]:
        """What each share gets: its suffixes, and of ``ids`` only those that these are held by, so that a block
        sends no more of them than it has suffixes, into however many shares the index is dealt."""
        for share in np.flatnonzero(np.diff(self.bounds)).tolist():
            own = self.order[self.bounds[share]:self.bounds[share + 1]]
            held, needed = self.held[own], ids
            if len(ids):
                named, held = np.unique(held, return_inverse=True)
                needed, held = ids[named], held.astype(np.min_scalar_type(len(named)))
            yield self.kind, share, block, self.distinct[own].tobytes(), held.tobytes(), needed.tobytes()

    def answers(self, found: list[dict], column: str) -> np.ndarray:
        """The bits that came back, by distinct suffix."""
        result = np.zeros(len(self.distinct), bool)
        for row in found:
            if row["kind"] == self.kind:
                own = self.order[self.bounds[row["share"]]:self.bounds[row["share"] + 1]]
                result[own] = np.unpackbits(np.frombuffer(row[column], np.uint8), count=len(own))
        return result


class Block:
    """Some documents in order of doc_id, with their runs and what becomes known of them."""

    def __init__(self, row: dict, shares: int):
        import zstandard

        whole, ends = zstandard.ZstdDecompressor().decompress(row["texts"]), np.cumsum(row["sizes"]).tolist()
        self.block, self.ids, self.shares = row["block"], np.array(row["doc_ids"], np.int64), shares
        self.texts = [whole[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        self.runs = [Runs(t) for t in self.texts]
        self.doc = np.repeat(np.arange(len(self.runs), dtype=np.uint16 if len(self.runs) < 1 << 16 else np.uint32),
                             [len(r.first) for r in self.runs])
        anchor, whole_run = (np.concatenate([getattr(r, c) for r in self.runs] or [np.zeros(0, np.uint64)]) for c in ("anchor", "whole"))
        self.whole = Suffixes(0, whole_run, self.doc, shares)
        # of each run content only the first in the block asks whether its anchor has others
        firsts = self.whole.first
        self.anchors = Suffixes(1, anchor[firsts], (whole_run[firsts] & np.uint64(0xFFFFFFFF)).astype(np.uint32), shares)

    def repeated_runs(self, found: list[dict]) -> np.ndarray:
        """Which runs have, whole, an equal before them."""
        first = np.zeros(len(self.doc), bool)
        first[self.whole.first] = True
        return ~first | self.whole.answers(found, "smaller")[self.whole.entry]

    def open_strings(self, found: list[dict]) -> tuple[np.ndarray, np.ndarray, Suffixes]:
        """(document, start) of the strings in runs that are new but share their anchor with other runs."""
        anchors = self.anchors
        mixed = anchors.answers(found, "smaller") | anchors.answers(found, "larger") | (np.bincount(anchors.entry, minlength=len(anchors.distinct)) > 1)
        asked = np.zeros(len(self.doc), bool)
        asked[self.whole.first] = mixed[anchors.entry]
        asked &= ~self.repeated_runs(found)
        parts, at = [], 0
        for i, runs in enumerate(self.runs):
            own = np.flatnonzero(asked[at:at + len(runs.first)])
            at += len(runs.first)
            if len(own):
                starts, digests = runs.strings(own)
                parts.append((np.full(len(starts), i, self.doc.dtype), starts, digests))
        docs, starts, digests = ((np.concatenate(p) for p in zip(*parts, strict=True)) if parts else
                                 (np.zeros(0, self.doc.dtype), np.zeros(0, np.int64), np.zeros(0, np.uint64)))
        return docs, starts, Suffixes(2, digests, docs, self.shares)

    def kept(self, found: list[dict]) -> Iterator[tuple[int, int, int, int, bytes]]:
        """(doc_id, bytes, bytes removed, spans removed, what is left) of each document."""
        repeated = self.repeated_runs(found)
        docs, starts, strings = self.open_strings(found)
        first = np.zeros(len(docs), bool)
        first[strings.first] = True
        again = ~first | strings.answers(found, "smaller")[strings.entry]
        docs, starts, at = docs[again], starts[again], 0
        bounds = np.searchsorted(docs, np.arange(len(self.runs) + 1))
        for i, (runs, text) in enumerate(zip(self.runs, self.texts, strict=True)):
            own = np.flatnonzero(repeated[at:at + len(runs.first)])
            at += len(runs.first)
            single = starts[bounds[i]:bounds[i + 1]]
            if not len(own) and not len(single):
                yield int(self.ids[i]), len(text), 0, 0, text
                continue
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, np.concatenate([runs.first[own], single]), 1)
            np.add.at(change, np.concatenate([runs.last[own], single]) + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            yield int(self.ids[i]), len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()


def _table(rows: list[tuple], schema: list[tuple[str, pa.DataType]]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(schema, columns, strict=True)})


_SUFFIX_TYPES = [("kind", pa.int32()), ("share", pa.int64()), ("block", pa.int64()), *((c, pa.binary()) for c in ("keys", "held", "ids"))]


def pack(docs: DataFrame) -> DataFrame:
    """Documents in blocks of bounded size: (doc_ids, sizes, texts), the texts compressed together."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        for batch in slices(batches, most=BLOCK_BYTES):
            rows = sorted(zip(batch.column("doc_id").to_pylist(), texts(batch), strict=True), key=lambda r: r[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array([[r[0] for r in rows]], pa.list_(pa.int64())), pa.array([[len(r[1]) for r in rows]], pa.list_(pa.int64())),
                 pa.array([zstandard.ZstdCompressor(level=3).compress(b"".join(r[1] for r in rows))], pa.binary())],
                ["doc_ids", "sizes", "texts"])

    return docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        collect, "doc_ids array<bigint>, sizes array<bigint>, texts binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Return (doc_id, n_bytes, n_removed, n_spans, kept): each text without the bytes that lie in a string of
    ``LENGTH`` bytes which also starts earlier, in a smaller doc_id or before in the same text.

    Strings are judged on the input and never cross documents; ``kept`` may therefore end inside a
    character and is binary. A null text counts as empty. Rows without doc_id have no place in the order
    and are left out; of rows that share a doc_id, those in other blocks do not count as earlier. Other
    columns are not read; an empty table gives no rows."""
    store = TableStore(docs.sparkSession)
    blocks = store.save(pack(docs).withColumn("block", F.monotonically_increasing_id()), "text_blocks", publish=False)
    total = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    shares = math.ceil(total / SHARE_BYTES) or 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, shares)
                rows = [*block.whole.rows(block.block, block.ids), *block.anchors.rows(block.block, block.ids[:0])]
                yield from _table(rows, _SUFFIX_TYPES).to_batches()

    def ask_more(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        for row in left.to_pylist():
            block = Block(row, shares)
            rows += block.open_strings(right.to_pylist())[2].rows(block.block, block.ids)
        return _table(rows, _SUFFIX_TYPES)

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = [kept for row in left.to_pylist() for kept in Block(row, shares).kept(right.to_pylist())]
        return _table(rows, [("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")), ("kept", pa.binary())])

    by_block = blocks.groupBy("block")
    runs = store.save(look_up(blocks.mapInArrow(ask, SUFFIXES)), "run_answers", publish=False)
    strings = look_up(by_block.cogroup(runs.groupBy("block")).applyInArrow(ask_more, SUFFIXES))
    answers = runs.unionByName(store.save(strings, "string_answers", publish=False))
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        finish, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What long repeated passages take up in every document, and a digest of the text without them."""
    found = remove_repeats(read_documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
