"""Language identification by compression.

A zstandard dictionary of raw text is made for every language in the labels. A text's
letters are compressed with each of them, in blocks of half a kilobyte, so that the dictionary and not the
text's own beginning decides at every point of a long text. The language whose dictionary gives
the fewest bytes wins; where the runner-up is nearly as small, the document is rejected.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeloom.llm.common import id_remainder, read_documents, slices, texts

#: Label of a text without letters.
UNDETERMINED = "und"
#: Bound of the sample that a dictionary is made of: texts per language, and characters of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 512, 200
#: Bytes compressed at a time, and zstandard's level.
BLOCK_BYTES, LEVEL = 512, 6
#: zstandard stores so few bytes as they are; written three times over they are compressed.
SHORT_BYTES = 64
#: Runs of anything but letters; each counts as one space.
NO_LETTERS = re.compile(r"[\W\d_]+")
#: The runner-up must be larger than the winner by this share, or the document is rejected.
MARGIN = 0.001


def learn_dictionaries(labelled: DataFrame, lang: Column | str = "lang") -> dict[str, bytes]:
    """Raw-content dictionaries by language, from (text, lang) rows.

    The sample is bounded: of ``SAMPLE_TEXTS`` groups by text hash, the text with the smallest
    hash in each language. Copies share a hash, so no group of copies can fill a dictionary. The hash also
    chooses the place in the text that is taken, so that a common header can't fill one either."""
    lang = F.col(lang) if isinstance(lang, str) else lang
    places = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    place = (F.pmod(F.shiftright("hash", 16), places) + 1).cast("int")
    rows = (labelled.select(lang.alias("lang"), "text").filter("lang is not null and trim(text) != ''")
            .withColumn("hash", F.xxhash64("text"))
            .select("lang", "hash", F.substring("text", place, F.lit(SAMPLE_CHARS)).alias("part"))
            .groupBy("lang", F.pmod("hash", F.lit(SAMPLE_TEXTS)).alias("slot"))
            .agg(F.min_by("part", "hash").alias("part")).collect())
    found: dict[str, list[str]] = {}
    for row in sorted(rows):
        found.setdefault(row.lang, []).append(row.part)
    return {name: _letters(" ".join(parts)) for name, parts in found.items()}


@functools.lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]):
    import zstandard

    made = []
    for _, content in dictionaries:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False,
                                             write_checksum=False, write_dict_id=False))
    return made


def _letters(text: str) -> bytes:
    return NO_LETTERS.sub(" ", text.lower()).encode("utf-8")


def identify(dictionaries: dict[str, bytes], text: bytes) -> tuple[str, float, float]:
    """(language, score from 0 to 1, margin to the runner-up as a share of the winner's size)."""
    names, whole = sorted(dictionaries), text.decode("utf-8")
    if not names or not any(map(str.isalpha, whole)):
        return UNDETERMINED, 0.0, 0.0
    letters = _letters(whole)
    if len(letters) < SHORT_BYTES:
        letters *= 3
    blocks = [letters[i:i + BLOCK_BYTES] for i in range(0, len(letters), BLOCK_BYTES)]
    compressors = _compressors(tuple((n, dictionaries[n]) for n in names))
    sizes = [sum(len(c.compress(b)) for b in blocks) for c in compressors]
    best = min(range(len(names)), key=sizes.__getitem__)
    others = [s for i, s in enumerate(sizes) if i != best]
    margin = (min(others) - sizes[best]) / sizes[best] if others else 1.0
    return names[best], 1 / sum(math.exp(max(-700, 0.5 * (sizes[best] - s))) for s in sizes), margin


def _judged(dictionaries: dict[str, bytes], batch: pa.RecordBatch, margin: float) -> list[tuple[str, float, bool]]:
    found = (identify(dictionaries, text) for text in texts(batch))
    return [(lang, score, lang == UNDETERMINED or gap < margin) for lang, score, gap in found]


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """Return (doc_id, lang_pred, score, rejected), one row per input row, from ``text`` alone.

    A null text, one without any letter, and any text when no language was learned gives ``und``
    with score 0, rejected. Ties go to the alphabetically first language. Other columns are not read."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lang, score, rejected = zip(*_judged(dictionaries, batch, margin), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(rejected, pa.bool_())], ["doc_id", "lang_pred", "score", "rejected"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """The rows whose language is certain, unchanged and with all their columns. Null texts and texts without
    letters have no language and go."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array([not rejected for *_, rejected in _judged(dictionaries, batch, margin)]))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents is held out of learning, to measure accuracy."""
    docs = read_documents(spark, folder)
    held_out = id_remainder("doc_id", 5) == 0
    found = identify_languages(docs, learn_dictionaries(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
