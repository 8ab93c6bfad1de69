"""Document fingerprints: a Merkle tree over the paragraphs and sections of a text.

Lines are paragraphs, blank lines end sections. A section's digest covers its paragraphs' digests
and the root covers the sections', so equal roots mean equal texts, and where roots differ only the
differing branches need a look to find the edited paragraphs. A fingerprint is the root followed by
the smallest digests of the text's phrases, which tell how much two texts have in common. All of it
is made of column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mergeloom.llm.common import read_documents
from mergeloom.session import TableStore

#: Phrases are up to six words with the white space behind them, counted from each paragraph's start.
PHRASES = r"(?:\S++[ \t]*+){1,6}+\n?+|\s"
#: Phrase digests that a fingerprint keeps.
SKETCH = 64


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ""), 256)


def merkle_tree(text: Column) -> Column:
    """struct<root, sections: array<struct<digest, paragraphs: array<string>>>>; a null text counts as empty."""
    def section(content: Column) -> Column:
        paragraphs = F.transform(F.split(content, r"(?<=\n)"), lambda p: F.sha2(p, 256))
        return F.struct(_digest(paragraphs).alias("digest"), paragraphs.alias("paragraphs"))

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), r"(?<=\n\n)"), section)
    return F.struct(_digest(F.transform(sections, lambda s: s.digest)).alias("root"), sections.alias("sections"))


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Where the text behind tree ``new`` differs from ``old``: (section, paragraph) positions from 0.

    Branches with equal digests are skipped; a paragraph without a counterpart counts as changed."""
    def within(section: Column, i: Column) -> Column:
        before = F.get(old.sections, i)
        places = F.transform(section.paragraphs, lambda p, k: F.when(
            ~F.get(before.paragraphs, k).eqNullSafe(p), F.struct(i.alias("section"), k.alias("paragraph"))))
        return F.when(~before.digest.eqNullSafe(section.digest), F.array_compact(places))

    return F.when(old.root == new.root, F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(
        F.flatten(F.array_compact(F.transform(new.sections, within))))


def sketch(text: Column) -> Column:
    """The smallest distinct 32-bit digests of the text's phrases, in order."""
    phrases = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PHRASES), F.lit(0))
    digests = F.transform(phrases, lambda p: F.shiftrightunsigned(F.xxhash64(p), 32))
    return F.slice(F.sort_array(F.array_distinct(digests)), 1, SKETCH)


def as_fingerprint(root: Column, digests: Column) -> Column:
    listed = F.transform(digests, lambda d: F.lpad(F.lower(F.hex(d)), 8, "0"))
    return F.concat(root, F.lit(":"), F.array_join(listed, ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of phrases that two texts have in common, from 0 to 1, by their sketches."""
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), smallest))
    return F.when(F.size(smallest) == 0, 1.0).otherwise(2 * shared / (F.size(smallest) + shared))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return (doc_id, tree, fingerprint), one row per input row.

    Equal texts have equal fingerprints; a null text has that of an empty one. Repeated rows stay
    repeated, other columns are not read, and an empty table gives no rows."""
    tree = merkle_tree(F.col("text"))
    return docs.select("doc_id", tree.alias("tree"),
                       as_fingerprint(tree.root, sketch(F.col("text"))).alias("fingerprint"))


def neighbours(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, previous, previous_chars): for each document the one before it in descending
    order of doc_id, the order being closed to a circle.

    Only ids and lengths move: they are sorted by range, each range gets its neighbours within itself,
    and the first of a range takes the last of the range before."""
    ranges = TableStore(docs.sparkSession).save(
        docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"))
        .repartitionByRange(F.desc("doc_id")).withColumn("range", F.spark_partition_id()), "ranges", publish=False)
    last = ranges.groupBy("range").agg(F.min_by(F.struct("doc_id", "n_chars"), "doc_id").alias("last"))
    order = Window.orderBy("range")  # one row per range
    before = last.select("range", F.coalesce(F.lag("last").over(order),
                                             F.last("last").over(order.rowsBetween(0, Window.unboundedFollowing)))
                         .alias("before"))
    inner = F.lag(F.struct("doc_id", "n_chars")).over(Window.partitionBy("range").orderBy(F.desc("doc_id")))
    return (ranges.withColumn("inner", inner).join(before, "range").withColumn("found", F.coalesce("inner", "before"))
            .select("doc_id", "n_chars", F.col("found.doc_id").alias("previous"), F.col("found.n_chars").alias("previous_chars")))


def edited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How fingerprints react to edits: each document against itself with its second half replaced by the
    beginning of the next document (in descending order of doc_id), and against that next document.

    doc_id must not repeat."""
    docs = read_documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed = docs.join(neighbours(docs).hint("shuffle_hash"), "doc_id")
    following = placed.select(F.col("previous").alias("doc_id"), sketch(F.col("text")).alias("next_sketch"),
                              F.left("text", F.floor(F.col("previous_chars") / 2).cast("int")).alias("next_start"))
    kept = F.left("text", F.ceil(F.col("n_chars") / 2).cast("int"))
    both = (placed.select("doc_id", "n_chars", "text").join(following, "doc_id")
            .withColumn("edited", F.concat(kept, "next_start"))
            .withColumn("sketch", sketch(F.col("text"))).withColumn("edited_sketch", sketch(F.col("edited"))))
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_fingerprint(merkle_tree(F.col("text")).root, F.col("sketch")).alias("fingerprint"),
        as_fingerprint(merkle_tree(F.col("edited")).root, F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
