"""Vector codes against a plain search for the nearest entries."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from mergeloom.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, error int"


def table(spark, rows):
    """Vectors with further columns that have the names of result columns."""
    return spark.createDataFrame([(*row, "c", 1) for row in rows], SCHEMA)


def by_plain_search(rows, entries, rounds, parts=16):
    kept = sorted((i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int).tolist()) for i, v, _ in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    values = np.array([v for _, v in kept]).reshape(len(kept), parts, -1)
    books = values[:entries].transpose(1, 0, 2).copy()
    for number in range(rounds + 1):
        far = ((values[:, :, None] - books[None]) ** 2).sum(-1)
        codes = far.argmin(-1)
        for part in range(parts if number < rounds else 0):
            for entry in set(codes[:, part].tolist()):
                own = values[codes[:, part] == entry, part]
                books[part, entry] = own.sum(0) // len(own)
    return sorted(zip((i for i, _ in kept), (bytes(c.tolist()) for c in codes), far.min(-1).sum(-1).tolist())), books


@pytest.mark.parametrize("steps", [3, 1000])
def test_equals_plain_search(spark, steps):
    """Few distinct values make many ties and equal entries."""
    rng = random.Random(steps)
    rows = [(rng.randrange(500), [rng.randrange(-steps, steps) / steps for _ in range(32)], rng.choice([1, 2, None]))
            for _ in range(600)]
    odd = [(1, None, 1), (2, [], 1), (3, [math.nan] * 32, 1), (4, [math.inf] * 32, 2), (5, [None] + [0.5] * 31, 2),
           (6, [0.1] * 48, 2)]
    coded, books = vector_codes.compress_vectors(table(spark, rows + odd).repartition(5), entries=20, rounds=3)
    expected, expected_books = by_plain_search(rows, 20, 3)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == expected
    assert (books == expected_books).all()


def test_errors_by_label(spark):
    coded = spark.createDataFrame([(1, None, b"", 5), (2, None, b"", 7), (3, 4, b"", 1)],
                                  "vec_id int, label int, code binary, error long")
    assert {r.vec_id: r.label_error for r in vector_codes.label_errors(coded).collect()} == {1: 12, 2: 12, 3: 1}


def test_few_vectors_and_an_empty_table(spark):
    rows = [(1, [3e38] * 16, 1), (2, [0.0] * 16, 1)]
    coded, books = vector_codes.compress_vectors(table(spark, rows))
    assert books.shape == (16, 2, 1)
    assert sorted((r.vec_id, r.error) for r in coded.collect()) == [(1, 0), (2, 0)]
    assert vector_codes.compress_vectors(table(spark, []))[0].collect() == []
