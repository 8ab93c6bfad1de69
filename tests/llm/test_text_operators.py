"""Every text operator on odd rows, and against plain statements of its result.

All texts, credentials and insults are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mergeloom.llm import (decontamination, fingerprints, language_id, language_model, near_duplicates, pieces,
                           repeated_text, secret_scan, token_counts, toxicity)
from mergeloom.llm.common import Remembered, find_package

SCHEMA = "doc_id bigint, text string, lang string, score string, n_tokens string"
ENGLISH = "the house by the river was old and the people of the town had left it to the wind and the rain".split()
GERMAN = "das haus an dem fluss war alt und die leute aus der stadt hatten es dem wind und dem regen gelassen".split()


def sentence(words, seed, n=40):
    pick = random.Random(seed)
    return " ".join(pick.choice(words) for _ in range(n))


def made(spark, texts, **lang):
    find_package(spark)
    return spark.createDataFrame([(i, t, lang.get("lang"), "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and blank texts, a very long one, ties, a repeated row and columns with clashing names."""
    long = " ".join(sentence(ENGLISH, i, 100) for i in range(120))
    rows = made(spark, [None, "", " \n\t", "a", long, "Ärger 日本語 𐍈 ▁ <|endoftext|> é́", "a", "one two three\n\nfour."])
    return rows.unionByName(rows.filter("doc_id = 3")).persist()


def rows_by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_token_counts_equal_the_library(spark, odd):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    found = token_counts.count_tokens(odd, file).collect()
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    assert len(found) == 9
    for r in found:
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False))
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len(texts[r.doc_id].encode()), n > 2048)
    assert token_counts.count_tokens(odd.limit(0), file).count() == 0


def test_languages_are_told_apart_and_odd_texts_undetermined(spark, odd):
    learned = made(spark, [sentence(ENGLISH, i) for i in range(30)], lang="en").unionByName(
        made(spark, [sentence(GERMAN, i) for i in range(30)], lang="de"))
    dictionaries = language_id.learn_dictionaries(learned)
    new = made(spark, [sentence(ENGLISH, 99), sentence(GERMAN, 99), sentence(GERMAN, 98, 4)])
    assert [r.lang_pred for r in language_id.identify_languages(new, dictionaries).orderBy("doc_id").collect()] == ["en", "de", "de"]
    found = rows_by_id(language_id.identify_languages(odd, dictionaries))
    assert all(found[i].lang_pred == "und" and found[i].rejected for i in (0, 1, 2)) and found[4].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = language_id.keep_identified(new, dictionaries)
    assert kept.columns == new.columns and kept.count() == 3
    assert {r.lang_pred for r in language_id.identify_languages(new, {}).collect()} == {"und"}


def test_secrets_by_pattern_and_by_learned_format(spark, odd):
    digits = random.Random(1)
    keys = ["".join(digits.choice("ABCDEFGHJKLMNPQRST23456789") for _ in range(24)) for _ in range(400)]
    docs = made(spark, [f"token = {k}" for k in keys[:-1]] + [f"here {keys[-1]} and ordinaryLongWordWithoutDigits 192.168.10.11",
                                                              "secret=short token=secret=abcdefghijkl"])
    formats = secret_scan.learn_formats(docs)
    found = rows_by_id(secret_scan.find_secrets(docs, formats))
    assert [(s.start, s.end, s.kind) for s in found[0].base] == [(0, 32, "assign")]
    assert not found[399].base and [(s.start, s.end) for s in found[399].spans] == [(5, 29)]
    assert [(s.start, s.end) for s in found[400].base] == [(13, 38)]
    clean = rows_by_id(secret_scan.redact_secrets(docs, formats))
    assert clean[0].text == "[assign]" and keys[-1] not in clean[399].text
    assert secret_scan.find_secrets(odd, formats).filter(F.size("spans") > 0).count() == 0
    assert rows_by_id(secret_scan.redact_secrets(odd, {}))[0].text is None


def test_secrets_are_found_inside_longer_runs_and_in_every_learned_shape(spark):
    digits = random.Random(4)

    def keys(letters, n):  # made up for the test
        return ["".join(digits.choice(letters) for _ in range(n)) for _ in range(300)]

    long, short, plain = keys("ABCDEFGHJKLMNPQRST23456789", 24), keys("uvwxyz23456789", 13), keys("bcdfghjklmnpqrstvwxz", 20)
    dotted = [f"{a[:10]}.{a[10:]}" for a in keys("UVWXYZ23456789", 20)]
    hidden = [f"AWS_KEY={long[0]}", f"see https://host.example/a?sig={long[1]}&b=1", f"host/path/{long[2]}/x", f"so {short[0]}.",
              f"so {dotted[0]} it", f"so {plain[0]} it"]
    prose = ["the responsibilities of administrators and the characteristics of misunderstandings " * 20]
    docs = made(spark, hidden + prose + [f"token = {k}" for kind in (long, short, plain, dotted) for k in kind[3:]])
    clean = rows_by_id(secret_scan.redact_secrets(docs, secret_scan.learn_formats(docs)))
    assert [clean[i].text for i in range(6)] == [
        "AWS_KEY=[assign]", "see https://host.example/a?sig=[assign]&b=1", "host/path/[assign]/x", "so [assign].",
        "so [assign] it", "so [assign] it"]
    assert clean[6].text == prose[0]


def test_contamination_is_found_in_paraphrase_and_not_elsewhere(spark, odd):
    words = [f"w{i}" for i in range(2000)]
    items = [sentence(words, i, 30) for i in range(20)]
    changed = items[3].split()
    changed[5] = changed[17] = "other"
    docs = made(spark, [sentence(words, 100 + i, 300) for i in range(40)]
                + [sentence(words, 500, 200) + " " + items[2] + " " + sentence(words, 501, 50), " ".join(changed)])
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "w1 w2")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert found == {(40, 2), (41, 3)}
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.count() == 40 and kept.columns == docs.columns
    assert decontamination.find_contamination(odd, benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark.limit(0)).count() == 0


def test_short_items_and_items_without_spaces_are_found(spark):
    pick = random.Random(5)
    han = ["".join(chr(0x4e00 + pick.randrange(3000)) for _ in range(40)) for _ in range(6)]
    items = ["Who wrote Faust?", han[0], han[1][:7] + "？", "ใครเขียนเรื่องนี้", "«Où est—la gare»", "?!"]
    changed = han[0][:9] + "一" + han[0][10:]
    texts = ["Tell me: who wrote “Faust”… now", f"{han[2]}{changed}{han[3]}", f"{han[4]}，{han[1][:7]}。{han[5]}", "เขาถามว่าใครเขียนเรื่องนี้ครับ",
             "où est la gare", "who once wrote faust", han[1][:3] + han[2] + han[1][3:7], "who wrote", "faust"]
    docs = made(spark, texts)
    for chosen in (range(6), (0, 2, 3, 4, 5)):  # with and without an item that is long enough for paraphrases
        benchmark = spark.createDataFrame([(i, items[i]) for i in chosen], "item_id bigint, text string")
        found = {(r.doc_id, r.item_id) for r in decontamination.find_contamination(docs, benchmark).collect()}
        assert found == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4)} - ({(1, 1)} if 1 not in chosen else set())
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [1, 5, 6, 7, 8]


def test_common_subsequence():
    pick = random.Random(2)
    for _ in range(50):
        a, b = ([pick.randrange(5) for _ in range(pick.randrange(1, 90))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = _next_row(row, x, b)
        assert decontamination.common_subsequence(a, b) == row[-1]


def _next_row(row, x, b):
    new = [0]
    for j, y in enumerate(b):
        new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
    return new


def test_toxic_terms_are_learned_and_misspellings_and_quotes_weighed(spark, odd):
    words = [f"{a}{b}lum" for a in "bcdfghjk" for b in "aeiou"]
    texts = [sentence(words, i, 30) + (" grumbold " if i % 4 == 0 else " ") + sentence(words, 900 + i, 10) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(500, None)], "doc_id bigint, toxic int")
    lexicon = toxicity.learn_lexicon(made(spark, texts), labels)
    assert list(lexicon) == ["grumbold"]
    scorer = toxicity.Scorer(lexicon)
    plain, misspelled, quoted, none = map(scorer.score, ("you grumbold", "you grumbld", 'they said "grumbold" twice', "you there"))
    assert plain >= misspelled >= 0.7 > quoted > none == 0
    assert scorer.score('they said "grumbld" twice') < 0.7
    assert {r.score for r in toxicity.score_toxicity(odd, lexicon).collect()} == {0.0}


def test_ordinary_words_that_resemble_a_toxic_term_stay_harmless(spark):
    words = [f"{a}{b}lum" for a in "bcdfghjk" for b in "aeiou"]
    extra = ["grumbold", "grumbolt", "grumbolt", "grumbald"]  # the last one misspells the first, alone in its text
    toxic = [i % 4 in (0, 3) for i in range(200)]
    texts = [f"{sentence(words, i, 30)} {extra[i % 4]} {sentence(words, 900 + i, 10)}" for i in range(200)]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id bigint, toxic int")
    scorer = toxicity.Scorer(toxicity.learn_lexicon(made(spark, texts), labels))
    assert scorer.score("a grumbolt") < 0.1 and min(map(scorer.score, ("a grumbald", "a grumbold", "a grumbxld"))) >= 0.7


def test_repeated_bytes_equal_brute_force(spark, odd):
    passage = sentence([f"v{i}" for i in range(500)], 7, 60)
    texts = [sentence([f"u{i}" for i in range(900)], i, 80) for i in range(12)]
    texts = [t[:200] + passage + t[200:] if i % 3 else t for i, t in enumerate(texts)] + ["ab" * 400, "é" * 130, None, "", texts[0]]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        want[i] = (len(data), int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    found = repeated_text.remove_repeats(made(spark, texts).repartition(3)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == want
    assert repeated_text.remove_repeats(odd).count() == 9 and repeated_text.remove_repeats(odd.limit(0)).count() == 0


def test_an_index_in_many_shares_gives_the_same_and_costs_no_more(spark, monkeypatch):
    passage = sentence([f"v{i}" for i in range(500)], 7, 60)
    texts = [sentence([f"u{i}" for i in range(900)], i, 80) + passage * (i % 2) for i in range(40)]
    docs = made(spark, texts).repartition(5)
    one = sorted(repeated_text.remove_repeats(docs).collect())
    monkeypatch.setattr(repeated_text, "SHARE_BYTES", 500)
    assert sorted(repeated_text.remove_repeats(docs).collect()) == one and sum(r.n_removed > 0 for r in one) == 19
    keys, ids = np.arange(5000, dtype=np.uint64), np.arange(3000, dtype=np.int64)
    for shares in (1, 100, 4000):
        rows = repeated_text.Suffixes(0, keys, (keys % np.uint64(3000)).astype(np.uint16), shares).rows(0, ids)
        assert sum(len(r[5]) for r in rows) <= keys.nbytes


def test_languages_of_texts_without_letters_and_under_a_common_header(spark):
    header = "lorem ipsum dolor sit amet " * 20
    texts = [(header + sentence(words, i, 300), lang) for i in range(60) for words, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    found = language_id.learn_dictionaries(spark.createDataFrame(texts, "text string, lang string"))
    assert language_id.identify(found, "½ ② 12 %".encode())[0] == "und"
    for i in range(20):
        assert language_id.identify(found, sentence(ENGLISH, 500 + i).encode())[0] == "en"
        assert language_id.identify(found, sentence(GERMAN, 500 + i).encode())[0] == "de"


def test_memory_of_pieces_is_bounded_by_bytes():
    memory = Remembered(most=10_000)
    for i in range(20):
        memory.make_room()
        memory.learn({str(i) * 4000: i})
        assert sum(map(len, memory)) <= 16_000


def test_pieces_equal_the_library_and_decode_to_the_text(spark, odd):
    from sentencepiece import SentencePieceProcessor

    model = pieces.default_model()
    library = SentencePieceProcessor(model_file=model)
    encoded = pieces.encode_documents(odd.withColumn("exact", F.lit("clash")), model)
    assert encoded.filter("not exact").count() == 0 and encoded.count() == 9
    found, texts = rows_by_id(encoded), {r.doc_id: r.text for r in odd.collect()}
    assert found[0].piece_ids is None and found[1].piece_ids == []
    assert all(found[i].piece_ids == library.encode(texts[i]) for i in (2, 3, 4, 7))
    assert {r.doc_id: r.text for r in pieces.decode_documents(encoded, model).collect()} == texts


def test_near_duplicates_equal_brute_force(spark, odd, monkeypatch):
    pick = random.Random(3)
    values = [pick.getrandbits(64) for _ in range(40)]
    for _ in range(300):
        values.append(pick.choice(values) ^ (1 << pick.randrange(64)))
    values = sorted({v - (1 << 64 if v >> 63 else 0) for v in values})
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)  # so that groups are compared block by block
    find_package(spark)
    links = near_duplicates.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint bigint")).collect()

    def components(pairs):
        name = {v: v for v in values}
        for _ in values:
            changed = False
            for a, b in pairs:
                low = min(name[a], name[b])
                changed |= name[a] != low or name[b] != low
                name[a] = name[b] = low
            if not changed:
                return name

    near = [(a, b) for i, a in enumerate(values) for b in values[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert components([(r.slug, r.member) for r in links]) == components(near)
    found = rows_by_id(near_duplicates.group_near_duplicates(odd))
    assert [found[i].component_id for i in range(4)] == [0, 0, 0, 3] and found[6].component_id == 3
    assert sorted(r.doc_id for r in near_duplicates.keep_one_of_each(odd).collect()) == [0, 3, 3, 4, 5, 7]


def test_language_model_base_score_and_total_probability(spark, odd):
    texts = ["a b a c", "a b", "A  b d", None, ""]
    found = rows_by_id(language_model.score_texts(made(spark, texts), F.col("doc_id") != 2))
    counts = Counter("a b a c a b".split()) | Counter(end=4)
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        words = [*(text or "").lower().split(), "end"]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, base) and r.score < 0
    assert language_model.score_texts(odd, F.lit(True)).count() == 9
    assert language_model.score_texts(odd.limit(0), F.lit(True)).count() == 0


def test_forward_recursion_sums_over_all_paths():
    model = language_model.HiddenMarkovModel.untrained(5, 3)
    row = np.array([[1, 4, 2]], np.uint16)
    total = sum(model.start[a] * model.makes[1, a] * model.moves[a, b] * model.makes[4, b] * model.moves[b, c] * model.makes[2, c]
                for a in range(3) for b in range(3) for c in range(3))
    assert math.isclose(model.forward(row, np.array([3]))[0][0], math.log10(total))


def test_fingerprints_tell_equal_texts_and_locate_edits(spark, odd):
    found = rows_by_id(fingerprints.fingerprint_documents(odd))
    assert found[3].fingerprint == found[6].fingerprint and found[0].fingerprint == found[1].fingerprint
    assert len({r.fingerprint for r in found.values()}) == 6
    pair = spark.createDataFrame([("a b\nc d\n\ne f\ng", "a b\nc X\n\ne f\ng"), ("x", "x"), (None, "q")], "old string, new string")
    trees = pair.select(*(fingerprints.merkle_tree(F.col(c)).alias(c) for c in pair.columns))
    places = trees.select(fingerprints.changed_paragraphs(F.col("old"), F.col("new")).alias("p")).collect()
    assert [[tuple(p) for p in r.p] for r in places] == [[(0, 1)], [], [(0, 0)]]


def test_edited_documents_follow_descending_ids(spark, scratch_folder):
    texts = {i * 7: sentence(ENGLISH, i, 5 + i) for i in range(9)} | {100: None, 101: "é"}
    find_package(spark)
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(f"{scratch_folder}/documents.parquet")
    order = sorted(texts, reverse=True)
    for r in fingerprints.edited_documents(spark, scratch_folder).collect():
        own, following = texts[r.doc_id] or "", texts[order[(order.index(r.doc_id) + 1) % len(order)]] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and 0 <= r.near_next <= 1
        assert (r.fingerprint == r.edited_fingerprint) == (own == edited)
