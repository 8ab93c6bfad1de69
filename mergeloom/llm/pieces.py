"""SentencePiece encoding and decoding without the library's encoder.

An Aho-Corasick automaton over the pieces reads a text once. At each position its output links give
every piece that ends there, longest first; a piece extends the path to where it starts if the two
pieces that meet there would stay apart when their text is merged pair by pair. Exactly one piece
passes, so the path is the library's own segmentation for a BPE model. No piece crosses from a word
to the space behind it, so words are encoded apart and remembered.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mergeloom.llm.common import Remembered, read_documents, slices

#: How the model writes a space, and the words of a text with the spaces before them.
SPACE = "▁"
WORDS = re.compile(r" +[^ ]*")


class PieceCodec:
    """Encodes and decodes with the pieces and scores of a BPE model that has byte pieces and no normalization."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes: list[bytes] = []
        self.byte_ids: dict[int, int] = {}
        automaton = ahocorasick.Automaton()
        for i in range(source.get_piece_size()):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_ids[value] = i
                self.bytes.append(bytes([value]))
            elif source.is_control(i) or source.is_unknown(i):
                self.bytes.append(b"")
            else:
                text = piece.replace(SPACE, " ")
                self.ids[text], self.scores[text] = i, source.get_score(i)
                self.bytes.append(text.encode("utf-8"))
                automaton.add_word(text, text)
        automaton.make_automaton()
        self.automaton = automaton
        self.apart = Remembered()
        self.known = Remembered()

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by the model's rule: merge the best-scored neighbours, leftmost first, until none is left."""
        parts = list(text)
        while True:
            pairs = [(self.scores[a + b], -i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in self.scores]
            if not pairs:
                return parts
            i = -max(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def stay_apart(self, left: str, right: str) -> bool:
        key = (left, right)
        if key not in self.apart:
            self.apart.learn({key: self.merged(left + right) == [left, right]})
        return self.apart[key]

    def segment(self, word: str) -> list[str]:
        """The pieces of one word; characters that no piece holds stand alone."""
        last: list[str] = [""] * (len(word) + 1)
        for end, piece in self.automaton.iter(word):
            if not last[end + 1]:
                start = end + 1 - len(piece)
                before = last[start] or (word[start - 1] if start else "")
                if not before or self.stay_apart(before, piece):
                    last[end + 1] = piece
        pieces, at = [], len(word)
        while at:
            pieces.append(last[at] or word[at - 1])
            at -= len(pieces[-1])
        return pieces[::-1]

    def encode_word(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.segment(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.byte_ids[b] for b in piece.encode("utf-8")]
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a whole text, without begin or end. The sign by which the model writes a space is
        encoded as bytes where the text itself has it, so that decoding gives it back."""
        if not text:
            return np.zeros(0, np.int32)
        words, known = WORDS.findall(" " + text), self.known
        known.make_room()
        self.apart.make_room()
        known.learn({word: self.encode_word(word) for word in set(words) if word not in known})
        return np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that encoding puts first."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


@functools.lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _list_array(parts: list[np.ndarray | None]) -> pa.Array:
    offsets = np.cumsum([0, *(0 if p is None else len(p) for p in parts)]).astype(np.int32)
    values = np.concatenate([p for p in parts if p is not None] or [np.zeros(0, np.int32)])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values), mask=pa.array([p is None for p in parts]))


def encode_documents(docs: DataFrame, model_file: str, ids: str = "piece_ids", exact: str = "exact") -> DataFrame:
    """All rows and columns of ``docs`` with the piece ids of ``text`` and whether they decode to that very text.

    A null text gives null ids and a null flag, an empty one no ids. Columns of ``docs`` with these names
    are replaced. An empty table gives no rows."""
    with open(model_file, "rb") as file:
        model = file.read()
    kept = [c for c in docs.columns if c not in (ids, exact)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in slices(batches):
            whole = batch.column("text").to_pylist()
            parts = [None if t is None else codec.encode(t) for t in whole]
            same = [None if t is None else codec.decode(p) == t for t, p in zip(whole, parts, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, _list_array(parts), pa.array(same, pa.bool_())],
                                             [*kept, ids, exact])

    schema = docs.select(*kept).schema.add(ids, T.ArrayType(T.IntegerType())).add(exact, "boolean")
    return docs.select(*kept).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model_file: str, ids: str = "piece_ids") -> DataFrame:
    """Return (doc_id, text) from piece ids; null ids give a null text."""
    with open(model_file, "rb") as file:
        model = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            whole = [None if p is None else codec.decode(np.array(p, np.int32)) for p in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(whole, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", ids).mapInArrow(decode, f"doc_id {kind}, text string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, ready for training, with a check that they decode to its text."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return encode_documents(docs, default_model()).drop("text")
