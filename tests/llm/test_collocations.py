"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from mergeloom.llm import collocations

SCHEMA = "doc_id bigint, text string, lang string, n bigint, word string, phrase string"


def table(spark, rows):
    """Documents with further columns that have the names of result columns."""
    return spark.createDataFrame([(i, text, lang, 7, "w", "p") for i, (text, lang) in enumerate(rows)], SCHEMA)


def by_counting(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            inside = (q for q, b in f.items() if len(q) == 3 and b >= least and p in (q[:2], q[1:]) and 100 * b >= 50 * a)
            if len(p) > 1 and a >= least and not (len(p) == 2 and any(inside)):
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(result)


def test_equals_a_plain_count(spark):
    rng = random.Random(3)
    words = ["New", "york", "city", "a", "the", 'quo"te', "x\x00y", " ", "Ärger", "tab\tbed", "-1", "NULL", ""]
    rows = [(rng.choice([" ", "  ", ", ", "\n"]).join(rng.choice(words[:rng.randint(2, 13)]) for _ in range(60)),
             rng.choice(["en", "e n", None, ""])) for _ in range(60)]
    rows += [(None, "en"), ("", None), ("...", "fr"), ("one", "fr")] + rows[:5] * 3
    for top in (5, 2000):
        found = collocations.find_collocations(table(spark, rows), least=10, top=top)
        assert sorted(map(tuple, found.collect())) == by_counting(rows, 10, top)


def test_many_buckets_and_slices_give_the_same(spark, monkeypatch):
    rows = [(f"the old house {i % 7} stood by the old mill, the old house fell", "en") for i in range(80)]
    monkeypatch.setattr(collocations, "BUCKET_BYTES", 50)
    found = collocations.find_collocations(table(spark, rows).repartition(4))
    assert sorted(map(tuple, found.collect())) == by_counting(rows, 10, 2000)


def test_very_long_words_and_an_empty_table(spark):
    rows = [("x" * 3_000_000 + " b", "en"), ("a b " * 20, "en")]
    found = collocations.find_collocations(table(spark, rows))
    assert sorted(map(tuple, found.collect())) == by_counting(rows, 10, 2000)
    assert collocations.find_collocations(table(spark, rows).limit(0)).collect() == []
