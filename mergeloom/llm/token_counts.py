"""Token counts: how many tokens a tokenizer makes of each whole text.

Texts are cut at ASCII white space, which no token of a white-space-dropping tokenizer
crosses, so the pieces can be encoded apart and their lengths added up. Each distinct piece
is encoded once per worker, in batches of about equal bytes, and only its length is kept.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mergeloom.llm.common import Remembered, read_documents, slices, texts

#: Bytes that one call of the tokenizer gets.
BATCH_BYTES = 1 << 18


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, Remembered()


def _byte_batches(pieces: list[bytes], most: int) -> Iterator[list[str]]:
    """Group pieces, longest first, into batches that hold about ``most`` bytes each."""
    batch, held = [], 0
    for piece in sorted(pieces, key=len, reverse=True):
        if batch and held + len(piece) > most:
            yield batch
            batch, held = [], 0
        batch.append(piece.decode("utf-8"))
        held += len(piece)
    if batch:
        yield batch


def _parts(piece: bytes) -> tuple[bytes, ...]:
    """A word and the full stops or commas behind it: the tokenizer splits between a letter and those
    itself. ASCII capitals are lowered as it would, but for what may be a special token's string."""
    if b"<|" in piece:
        return (piece,)
    word = piece.lower().rstrip(b".,")
    return (word, piece[len(word):]) if word[-1:].isalpha() and len(word) < len(piece) else (piece.lower(),)


def piece_lengths(definition: bytes, wanted: set[bytes]) -> dict[bytes, int]:
    """Token counts by piece, holding at least the ``wanted`` ones."""
    tokenizer, known = _tokenizer(definition)
    known.make_room()
    parts = {piece: _parts(piece) for piece in wanted if piece not in known}
    unseen = {part for both in parts.values() for part in both if part not in known}
    for batch in _byte_batches(list(unseen), BATCH_BYTES):
        encoded = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        known.learn(dict(zip((p.encode("utf-8") for p in batch), map(len, encoded), strict=True)))
    known.learn({piece: sum(map(known.__getitem__, both)) for piece, both in parts.items()})
    return known


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens, over_limit), one row per input row.

    ``tokenizer_file`` is a ``tokenizers`` JSON file whose pre-tokenizer drops white space. No
    begin, end or other special token is added. A null or empty text has 0 bytes and 0 tokens;
    repeated rows are counted each; other columns are not read; an empty table gives no rows."""
    with open(tokenizer_file, "rb") as file:
        definition = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            whole = texts(batch)
            pieces = [t.split() for t in whole]
            lengths = piece_lengths(definition, set().union(*pieces))
            counts = [sum(map(lengths.__getitem__, p)) for p in pieces]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, whole), pa.int64()), pa.array(counts, pa.int64()),
                 pa.array([n > limit for n in counts], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, to plan training runs and find texts beyond the context length."""
    return count_tokens(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
