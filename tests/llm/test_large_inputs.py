"""Large inputs: a benchmark of thousands of items, a text full of credentials, a vocabulary beyond its bound."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mergeloom.llm import decontamination, language_model, secret_scan
from mergeloom.llm.common import find_package


@pytest.fixture(scope="module")
def found(spark):
    """3,000 made-up items over 800 words; each of 450 documents holds one, some with up to 18% of its words changed."""
    find_package(spark)
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(800)]
    weights = [1 / (i + 5) for i in range(800)]
    items = [rng.choices(words, weights, k=rng.randint(12, 80)) for _ in range(3_000)]
    docs = []
    for i, item in enumerate(items[:450]):
        held, prose = list(item), rng.choices(words, weights, k=300)
        for at in rng.sample(range(len(held)), int(len(held) * (0, 0.1, 0.18)[i % 3])):
            held[at] = rng.choice(words)
        docs.append((i, " ".join(prose[:150] + held + prose[150:])))
    clean = [(1_000 + i, " ".join(rng.choices(words, weights, k=400))) for i in range(100)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    texts = spark.createDataFrame(docs + clean, "doc_id long, text string").repartition(4)
    return {(r.doc_id, r.item_id) for r in decontamination.find_contamination(texts, benchmark).collect()}


def test_every_verbatim_copy_is_found(found):
    assert {(i, i) for i in range(0, 450, 3)} <= found


def test_nearly_all_changed_copies_are_found(found):
    changed = {(i, i) for i in range(450) if i % 3}
    assert len(changed & found) >= 0.95 * len(changed)


def test_nothing_else_is_found(found):
    assert len(found - {(i, i) for i in range(450)}) <= 2


def test_a_long_text_full_of_credentials_is_scanned_as_its_parts_are():
    """The credentials are made up. Each line's spans are the same in a text of 4,000 such lines, found in seconds."""
    rng = random.Random(4)

    def key(length):
        return "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=length))

    learned = secret_scan.learn_format([key(20) for _ in range(300)])
    learned.prose = np.full((256, 256), -2.4, np.float32)
    lines = [f'password = "{key(24)}" and {key(20)}, AKIA{key(16)} token: {"0123456789abcdef" * 2} ' for _ in range(4_000)]
    expected, at = [], 0
    for line in lines:
        expected += [(at + start, at + end, kind) for start, end, kind in secret_scan.secret_spans({"access": learned}, line)[1]]
        at += len(line)
    began = time.monotonic()
    assert secret_scan.secret_spans({"access": learned}, "".join(lines))[1] == expected
    assert time.monotonic() - began < 20


def test_the_head_of_the_vocabulary_is_bounded(spark, monkeypatch):
    counts = spark.range(1, 5_000).selectExpr("CAST(CAST(id AS string) AS binary) AS word", "CAST(1000000 / id AS bigint) AS n")
    for most in (7, 100, 10_000):
        monkeypatch.setattr(language_model, "HEAD_WORDS", most)
        head = language_model.summarize(counts, 3).head
        assert most * 0.7 <= len(head) <= most or len(head) == 4_999
        assert sorted(int(w) for w in head) == list(range(1, len(head) + 1))


def test_the_latent_space_is_fitted_on_every_document(spark):
    # made-up texts of made-up words
    texts = [" ".join(f"w{(i * 7919 + k * k * (i % 13 + 1)) % 60}" for k in range(6)) for i in range(12_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = [(i, " ".join(f"w{k}" for k in range(i * 20, i * 20 + 20))) for i in range(3)]
    index = next(decontamination.build_indexes(docs, spark.createDataFrame(items, "item_id bigint, text string")))

    def squared(passages):
        rows = np.zeros((len(passages), len(index.weights)))
        for row, words in zip(rows, passages, strict=True):
            np.add.at(row, words, index.weights[words])
        lengths = [np.linalg.norm(index.weights[words].astype(float)) for words in passages]
        rows /= np.array(lengths)[:, None]
        return rows.T @ rows

    of_texts = squared([p for t in texts if len(p := [index.numbers[w.encode()] for w in t.split()]) > 1])
    both = of_texts + squared([item.words for item in index.items]) * len(texts) / len(items)
    basis = np.random.default_rng(0).standard_normal(index.space.shape)
    for _ in range(decontamination.ITERATIONS):
        basis = both @ np.linalg.qr(basis)[0]
    assert np.allclose(index.space, np.linalg.qr(basis)[0] * index.weights[:, None], atol=1e-4)


def test_passages_with_one_benchmark_word_count_in_the_latent_space(spark):
    # made-up texts of made-up words, of which most hold one benchmark word
    texts = [f"other w{i * i % 60} words" for i in range(3_000)] + [f"w{i % 60} w{i * 7 % 60}" for i in range(1, 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = [(i, " ".join(f"w{k}" for k in range(i * 20, i * 20 + 20))) for i in range(3)]
    index = next(decontamination.build_indexes(docs, spark.createDataFrame(items, "item_id bigint, text string")))

    def squared(passages):
        rows = np.zeros((len(passages), len(index.weights)))
        for row, words in zip(rows, passages, strict=True):
            np.add.at(row, words, index.weights[words] / np.linalg.norm(index.weights[words].astype(float)))
        return rows.T @ rows

    of_texts = squared([[index.numbers[w.encode()] for w in t.split() if w.encode() in index.numbers] for t in texts])
    both = of_texts + squared([item.words for item in index.items]) * len(texts) / len(items)
    basis = np.random.default_rng(0).standard_normal(index.space.shape)
    for _ in range(decontamination.ITERATIONS):
        basis = both @ np.linalg.qr(basis)[0]
    assert np.allclose(index.space, np.linalg.qr(basis)[0] * index.weights[:, None], atol=1e-4)


def test_workers_get_texts_in_batches_of_bounded_size(spark):
    docs = spark.range(0, 3_000, 1, 1).select(F.repeat(F.lit("word "), 1_000).alias("text"))

    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    corpus_pipeline.prepare_workers(spark)
    try:
        sizes = [row.size for row in docs.mapInArrow(measure, "size bigint").collect()]
    finally:
        spark.conf.set(setting, before)
    assert max(sizes) < 1.1 * corpus_pipeline.BATCH_BYTES and sum(sizes) > 15_000_000
