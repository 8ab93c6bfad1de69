"""Packing: ids as the tokenizer gives them, no gaps, and close to the fewest possible sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from mergeloom.llm import packing

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def documents(spark, texts):
    """Documents with further columns that have the names of result columns."""
    return spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, length int, task int")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_hold_the_tokenizers_ids(spark, name):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    odd = ["H̱ALLO ẖallo J̌", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", " x Y", "it's 12,5%",
           "日本語の文章", "\U0001f600 \x00 \x1c", "  ", "CafÉ CAFÉ", "ΣΑΣ İ"]
    rng = random.Random(1)
    mixed = [rng.choice([" ", "", "\n"]).join(rng.choices(odd, k=rng.randint(1, 30))) for _ in range(200)]
    texts = [None, "", *odd, *mixed, "word " * 5000, "x" * 20_000, *mixed[:20]]
    rows = packing.pack_documents(documents(spark, texts).repartition(3), os.path.join(TOKENIZERS, name), 300, 9).collect()
    expected = set()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        expected |= {(i, at // 300, at, len(ids[at:at + 300]), zlib.crc32(np.array(ids[at:at + 300], "<u4").tobytes()))
                     for at in range(0, len(ids), 300)}
    assert len(rows) == len(expected)
    assert {tuple(r)[:5] for r in rows} == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]]
        assert ends[-1] <= 300


@pytest.mark.parametrize("kind", ["spread", "one length", "long", "few"])
def test_the_plan_places_every_piece_in_few_sequences(kind):
    rng = np.random.default_rng(5)
    lengths = {"spread": np.minimum(rng.lognormal(4.5, 1, 20_000), 512).astype(int) + 0, "one length": np.full(999, 200),
               "long": rng.integers(257, 513, 5_000), "few": np.array([512, 1, 300, 212])}[kind]
    counts = np.bincount(np.maximum(lengths, 1), minlength=513)
    plan = packing.plan_sequences(counts)
    placed = np.zeros(513, int)
    for parts, repeats in plan:
        assert sum(parts) <= 512
        np.add.at(placed, parts, repeats)
    assert (placed == counts).all()
    used = sum(repeats for _, repeats in plan)
    least = {"one length": 500, "long": 5_000}.get(kind, -(-int(counts @ np.arange(513)) // 512))
    assert used <= least * 1.002 + 1


def test_an_empty_table(spark):
    empty = documents(spark, ["a"]).limit(0)
    assert packing.pack_documents(empty, os.path.join(TOKENIZERS, "word_bpe_49k.json")).collect() == []
