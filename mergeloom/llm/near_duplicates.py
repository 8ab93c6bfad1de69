"""Near duplicates by SimHash, compared in bit-sliced form.

Texts with equal fingerprints are one node from the start. Two fingerprints that differ in at most
``radius`` bits agree on at least two of ``radius + 2`` parts of their bits, so only fingerprints that
share two parts are compared: block against block, with the bits of a block stored as planes and
the distances of many fingerprints counted at once in carry-save form. A block gives each of its
fingerprints the smallest one it is linked to, never all pairs; connected components do the rest.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeloom.llm.common import read_documents, slices, texts
from mergeloom.operators.feed3 import identity_components
from mergeloom.session import TableStore

SEED, SHINGLE_WORDS, RADIUS = 42, 3, 2
#: Fingerprints compared as one block; groups beyond it are compared block by block, by as many tasks.
BLOCK = 4_096
#: Bit planes added between two looks at whether a block can be abandoned, and fingerprints held against it at once.
PLANES, QUERIES = 8, 256


def fingerprints_of(batch_texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text as an unsigned 64-bit number; a text without words has 0."""
    import xxhash

    hashes, counts = [], []
    for text in batch_texts:
        words = text.lower().split()  # of bytes: ASCII capitals and white space only
        shingles = (zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words
                    else [words] if words else [])
        own = [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles]
        counts.append(len(own))
        hashes += own
    n, result = np.array(counts), np.zeros(len(counts), np.uint64)
    if not hashes:
        return result
    values, filled = np.array(hashes, np.uint64), n > 0
    starts = (np.cumsum(n) - n)[filled]
    for bit in range(64):
        ones = np.add.reduceat((values >> np.uint64(bit)) & np.uint64(1), starts)
        result[filled] |= (2 * ones > n[filled]).astype(np.uint64) << np.uint64(bit)
    return result


def fingerprint_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed 64-bit number."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = fingerprints_of(texts(batch), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values)], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(convert, f"doc_id {kind}, fingerprint bigint")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows of packed bits: row b holds bit b of all values, padded with zeros to whole 64-bit words."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[:len(values)] = values
    return np.stack([np.packbits(((padded >> np.uint64(b)) & np.uint64(1)).astype(np.uint8), bitorder="little")
                     .view(np.uint64) for b in range(64)])


def within_radius(queries: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """Packed bits per query: which values of the block differ from it in at most ``radius`` bits.

    Counters start so high that ``radius + 1`` differences overflow them."""
    width = (radius + 1).bit_length()
    start = (1 << width) - 1 - radius
    shape, full = (len(queries), planes.shape[1]), ~np.uint64(0)
    counters = [np.full(shape, full if start >> i & 1 else 0, np.uint64) for i in range(width)]
    over = np.zeros(shape, np.uint64)
    for bit in range(64):
        carry = planes[bit] ^ np.where((queries >> np.uint64(bit)) & np.uint64(1), full, np.uint64(0))[:, None]
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        over |= carry
        if bit % PLANES == PLANES - 1 and (over == full).all():
            break
    return ~over


def link_block(left: np.ndarray, right: np.ndarray | None, radius: int) -> list[tuple[int, int]]:
    """(fingerprint, smallest linked one) for the distinct values of a block, or of two against each other."""
    values = left if right is None else np.concatenate([left, right])
    label, first = np.arange(len(values)), 0 if right is None else len(left)
    planes = bit_planes(values[first:])
    for at in range(0, len(left), QUERIES):
        near = within_radius(left[at:at + QUERIES], planes, radius)
        bits = np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, :len(values) - first]
        for query in np.flatnonzero(bits.sum(axis=1) > (right is None)):
            roots = np.unique(np.append(label[np.flatnonzero(bits[query]) + first], label[at + query]))
            if len(roots) > 1:
                label[np.isin(label, roots)] = roots[0]
    linked = np.flatnonzero(np.bincount(label, minlength=len(values))[label] > 1)
    smallest: dict[int, int] = {}
    for i in linked:
        smallest[label[i]] = min(smallest.get(label[i], int(values[i])), int(values[i]))
    return [(int(values[i]), smallest[label[i]]) for i in linked]


def link_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(slug, member) pairs: distinct fingerprints and a linked one that stands for their links."""
    parts = radius + 2
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in itertools.pairwise(cuts)]
    signed = [(a | b) - (1 << 64 if (a | b) >> 63 else 0) for a, b in itertools.combinations(masks, 2)]
    keyed = (fingerprints.select("fingerprint").distinct()
             .select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed)))
                     .alias("combination", "key")))
    sizes = keyed.groupBy("combination", "key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).filter("blocks > 1")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    blocked = (keyed.join(sizes, ["combination", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
               .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("combination", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                       (F.col("own") > F.col("other")).alias("second"), "fingerprint"))
    group = ["combination", "key", "a", "b"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, second, values in _groups(batches, group):
            pairs = (link_block(values[~second], values[second], radius) if keys[2] != keys[3]
                     else link_block(values, None, radius) if len(values) > 1 else [])
            if pairs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(column, np.uint64).view(np.int64)) for column in zip(*pairs, strict=True)],
                    ["slug", "member"])

    return (blocked.repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(link, "slug bigint, member bigint").distinct())


def _groups(batches: Iterator[pa.RecordBatch], group: list[str]) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """(key, second, fingerprints) for each run of rows with one key that has several rows, in sorted batches."""
    held: list[np.ndarray] = []
    for batch in itertools.chain(batches, [None]):
        if batch is None:
            rows = np.concatenate(held, axis=1) if held else np.zeros((len(group) + 2, 0), np.int64)
            ends = [rows.shape[1]]
        else:
            own = np.stack([batch.column(c).cast(pa.int64()).to_numpy() for c in (*group, "second", "fingerprint")])
            rows = np.concatenate([*held, own], axis=1)
            ends = []
        edges = np.flatnonzero((np.diff(rows[:len(group)], axis=1) != 0).any(axis=0)) + 1
        starts = np.concatenate([[0], edges]).astype(int)
        stops = np.concatenate([edges, ends]).astype(int)
        held = [] if batch is None else [rows[:, starts[-1]:]]
        for start, stop in zip(starts, stops, strict=False):
            if stop - start > 1:
                yield (tuple(rows[:len(group), start].tolist()), rows[-2, start:stop].astype(bool),
                       rows[-1, start:stop].copy().view(np.uint64))


def group_near_duplicates(docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return (doc_id, fingerprint, component_id), one row per input row.

    ``component_id`` is the smallest doc_id reachable over links of at most ``radius`` differing bits.
    Texts without words, null ones too, have fingerprint 0 and are linked like any other. Repeated rows
    stay repeated. Other columns are not read; an empty table gives no rows."""
    store = TableStore(docs.sparkSession)
    rounds = itertools.count()
    prints = store.save(fingerprint_documents(docs, shingle_words), "fingerprints", publish=False)
    links = store.save(link_fingerprints(prints, radius), "fingerprint_links", publish=False)
    joined = identity_components(links, links.select("slug"),
                                 lambda df: store.save(df, f"fingerprint_labels_{next(rounds)}", publish=False))
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    named = least.join(joined.select(F.col("slug").alias("fingerprint"), F.col("component_id").alias("label")),
                       "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    components = named.groupBy("label").agg(F.min("least").alias("component_id"))
    by_print = store.save(named.join(components, "label").select("fingerprint", "component_id"), "fingerprint_components",
                          publish=False)
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs``, with all their columns, but for documents of which a near duplicate with a
    smaller doc_id exists. Rows without doc_id stay."""
    grouped = group_near_duplicates(docs, radius, shingle_words)
    dropped = grouped.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = group_near_duplicates(read_documents(spark, folder))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
