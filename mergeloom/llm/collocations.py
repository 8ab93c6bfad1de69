"""Phrases whose words occur together far more often than apart, per language.

The texts form a weighted de Bruijn graph: its nodes are pairs of successive words, its edges triples, which
join two overlapping pairs. Only edges are counted in the texts. What leaves a pair along its edges, and what
ends a piece of text there, adds up to the count of the pair; the same over a word's pairs gives the count of
the word. A pair whose whole flow leaves by one edge is compacted into it at once: the triple says it all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as pv
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergeloom.llm.common import read_documents, slices, texts
from mergeloom.session import TableStore

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: A byte that no UTF-8 text holds marks the ends of pieces.
END = b"\xff"
_ENDS = bytes.maketrans(PIECE_ENDS, END * len(PIECE_ENDS))
#: Text bytes whose edges one bucket gets on average; a bucket is merged in memory.
BUCKET_BYTES = 4 << 20
#: Text bytes whose edges are counted together before they leave their task.
SLICE_BYTES = 8 << 20
SCORE_SCALE = 1_000_000


def count_edges(whole: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words, and (first word, second word, third word, count) of each distinct triple, with words as
    places among the distinct ones; the empty word is a piece's end."""
    words = (b" " + END + b" ").join(t.lower().translate(_ENDS).replace(END, b" " + END + b" ") for t in whole).split()
    coded = pa.array([*words, END, END, END], pa.binary()).dictionary_encode()
    del words
    names, ids = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    end = pc.index(names, pa.scalar(END, pa.binary())).as_py()
    a, b, c = ids[:-2], ids[1:-1], np.where(ids[1:-1] == end, end, ids[2:])
    inside = a != end
    nodes, pairs = pd.factorize(a[inside] * len(names) + b[inside])
    edges, triples = pd.factorize(nodes * len(names) + c[inside])
    counts = np.bincount(edges, minlength=len(triples))
    node, third = np.divmod(triples, len(names))
    first, second = np.divmod(pairs[node], len(names))
    names = pc.if_else(pc.equal(names, pa.scalar(END, pa.binary())), pa.scalar(b"", pa.binary()), names)
    return names, first, second, third, counts


def edge_runs(docs: DataFrame, buckets: int) -> DataFrame:
    """(lang, bucket, edges): the edges of a stretch of text as lines, each pair of words in the same bucket."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, whole in _by_language(batches):
            names, first, second, third, counts = count_edges(whole)
            hashed = pd.util.hash_array(np.array(names.to_pylist(), object), categorize=False)
            own = ((hashed[first] * np.uint64(31) + hashed[second]) % np.uint64(buckets)).astype(np.int64)
            words = (names.take(pa.array(w)) for w in (first, second, third))
            nodes = pc.binary_join_element_wise(next(words), next(words), pa.scalar(b" ", pa.binary()))
            lines = pc.binary_join_element_wise(nodes, next(words), pa.array(counts).cast(pa.string()).cast(pa.binary()),
                                                pa.scalar(b"\t", pa.binary()))
            order = np.argsort(own, kind="stable")
            starts = np.flatnonzero(np.diff(own[order], prepend=-1))
            runs = pa.ListArray.from_arrays(pa.array([*starts.tolist(), len(order)], pa.int32()), lines.take(pa.array(order)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(starts), pa.string()), pa.array(own[order][starts]),
                 pc.binary_join(runs, pa.scalar(b"\n", pa.binary()))], ["lang", "bucket", "edges"])

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        convert, "lang string, bucket bigint, edges binary")


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language, gathered up to about ``SLICE_BYTES``."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in slices(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), texts(batch), strict=True):
            held.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
        while sum(sizes.values()) > SLICE_BYTES:
            largest = max(sizes, key=sizes.get)
            del sizes[largest]
            yield largest, held.pop(largest)
    yield from held.items()


def merge_edges(runs: DataFrame, least: int) -> DataFrame:
    """(lang, first, second, third, n, node, compact) from the runs of all texts.

    Rows with ``third`` are edges and those with ``second`` alone nodes, of ``least`` or more occurrences each;
    ``node`` is the count of an edge's first two words, ``compact`` says that an edge takes at least half of a
    node's flow. Rows with neither are shares of the count of a word, which its other pairs add to."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, payloads in _by_bucket(batches):
            whole = b"\n".join(payloads)
            lines = pv.read_csv(
                pa.BufferReader(whole),
                pv.ReadOptions(use_threads=False, block_size=len(whole) + 1, column_names=["node", "third", "n"]),
                pv.ParseOptions(delimiter="\t", quote_char=False, ignore_empty_lines=False),
                pv.ConvertOptions(column_types={"node": pa.binary(), "third": pa.binary(), "n": pa.int64()}))
            edges = lines.group_by(["node", "third"], use_threads=False).aggregate([("n", "sum")]).combine_chunks()
            inner = pc.if_else(pc.equal(pc.binary_length(edges["third"]), 0), 0, edges["n_sum"])
            nodes = edges.append_column("inner", inner).group_by("node", use_threads=False).aggregate(
                [("n_sum", "sum"), ("inner", "max")]).combine_chunks()
            flow, most = nodes["n_sum_sum"].to_numpy(), nodes["inner_max"].to_numpy()
            pairs = pc.split_pattern(nodes["node"].cast(pa.string()), " ", max_splits=1).combine_chunks()
            first, second = pc.list_element(pairs, 0), pc.list_element(pairs, 1)
            words = pa.table({"first": first, "n": flow}).group_by("first", use_threads=False).aggregate([("n", "sum")])
            often = np.flatnonzero((flow >= least) & (pc.binary_length(second).to_numpy(zero_copy_only=False) > 0))
            strong = edges.filter(pc.and_(pc.greater_equal(edges["n_sum"], least), pc.greater(inner, 0)))
            at = pc.index_in(strong["node"], nodes["node"]).to_numpy()
            yield from _rows(lang, first.take(pa.array(at)), second.take(pa.array(at)), strong["third"].cast(pa.string()),
                             strong["n_sum"].to_numpy(), flow[at], np.zeros(len(at), bool))
            yield from _rows(lang, first.take(pa.array(often)), second.take(pa.array(often)), None, flow[often], flow[often],
                             (most[often] >= least) & (2 * most[often] >= flow[often]))
            yield from _rows(lang, words["first"], None, None, words["n_sum"].to_numpy(), words["n_sum"].to_numpy(),
                             np.zeros(len(words), bool))

    return runs.repartition("lang", "bucket").sortWithinPartitions("lang", "bucket").mapInArrow(
        merge, "lang string, first string, second string, third string, n bigint, node bigint, compact boolean")


def _rows(lang, first, second, third, n, node, compact) -> Iterator[pa.RecordBatch]:
    nothing = pa.nulls(len(n), pa.string())
    yield from pa.table(
        [pa.array([lang] * len(n), pa.string()), first, nothing if second is None else second,
         nothing if third is None else third, pa.array(n), pa.array(node), pa.array(compact)],
        ["lang", "first", "second", "third", "n", "node", "compact"]).to_batches(max_chunksize=100_000)


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The runs of one bucket after the other, from rows sorted by language and bucket."""
    key, held = None, []
    for batch in batches:
        for lang, bucket, edges in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if key != (lang, bucket):
                if held:
                    yield key[0], held
                key, held = (lang, bucket), []
            held.append(edges)
    if held:
        yield key[0], held


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * a * a / (left * right)), exact for counts of up to 14 digits."""
    a, left, right = (c.cast("decimal(14,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(SCORE_SCALE).cast("decimal(7,0)"), left * right)


def find_collocations(docs: DataFrame, least: int = 10, top: int = 2000) -> DataFrame:
    """Return (lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of two or three words.

    ASCII capitals are lowered; words are cut at spaces and tabs, and no phrase crosses ``.,;:!?`` or a line's
    end. A phrase occurs ``a >= least`` times; its weakest cut has parts that occur ``l`` and ``r`` times; ``n``
    counts all words. Pairs found within a triple half the time or more are left out. Ties go to the greater
    ``a``, then to the smaller phrase. Null texts count as empty, a null language as ``und``; repeated rows count
    each; other columns are not read; an empty table gives no rows."""
    store = TableStore(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    graph = store.save(merge_edges(edge_runs(docs, 1 + size // BUCKET_BYTES), least), "phrase_graph", publish=False)
    words = store.save(graph.filter("second IS NULL").groupBy("lang", "first").agg(F.sum("n").alias("n")), "word_counts",
                       publish=False)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = words.filter(F.col("n") >= least).select("lang", F.col("first").alias("word"), F.col("n").alias("of_word"))
    nodes, edges = graph.filter("second IS NOT NULL AND third IS NULL"), graph.filter("third IS NOT NULL")

    def with_count(rows: DataFrame, word: str, name: str) -> DataFrame:
        return rows.join(words.withColumnsRenamed({"word": word, "of_word": name}), ["lang", word])

    into = edges.groupBy("lang", F.col("second").alias("first"), F.col("third").alias("second")).agg(F.max("n").alias("most"))
    pairs = (with_count(with_count(nodes.filter(~F.col("compact")), "first", "l"), "second", "r")
             .join(into, ["lang", "first", "second"], "left").filter(F.coalesce(2 * F.col("most") < F.col("n"), F.lit(True)))
             .select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), F.col("n").alias("a"), "l", "r",
                     _score(F.col("n"), F.col("l"), F.col("r")).alias("score")))
    behind = nodes.select("lang", F.col("first").alias("second"), F.col("second").alias("third"), F.col("n").alias("r1"))
    triples = with_count(with_count(edges, "first", "l1"), "third", "r2").join(behind, ["lang", "second", "third"])
    cuts = [F.struct(_score(F.col("n"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("cut"),
                     F.col(left).alias("l"), F.col(right).alias("r")) for k, left, right in ((1, "l1", "r1"), (2, "node", "r2"))]
    triples = triples.select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), F.col("n").alias("a"),
                             F.least(*cuts).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # a language's best are among the best of its parts, so no task sorts all of its phrases
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*best)
    ranked = pairs.unionByName(triples).withColumn("rank", F.row_number().over(parts)).filter(F.col("rank") <= top)
    ranked = (ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint"))
              .filter(F.col("rank") <= top))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return find_collocations(read_documents(spark, folder))
