"""Language-model scores from a hidden Markov model over word classes.

The most frequent words are classes of their own; all others share classes by their last letters,
within which a word's share follows from its count. Latent states produce classes: Baum-Welch sums
expected counts over all partitions in each round, and the scaled forward recursion then gives the
exact likelihood of every whole text. A unigram score with add-one smoothing stands beside it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeloom.llm.common import id_remainder, read_documents, slices, texts
from mergeloom.session import TableStore

#: Words whose counts every worker gets, and how many of them are classes of their own.
HEAD_WORDS, OWN_CLASSES = 100_000, 4_000
#: Classes that the other words share by their last bytes.
SHARED_CLASSES, LAST_BYTES = 1_000, 3
STATES, ROUNDS = 8, 4
#: Words of a text that training looks at together; scoring always reads whole texts.
SEGMENT = 64
#: Distinct words a task counts before it hands them on, and weight of each unseen class in a state.
COUNTED, SMOOTHING = 1_000_000, 0.01


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased (ASCII) words between ASCII white space."""
    return text.lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()),
                                               pa.array(list(seen.values()), pa.int64())], ["word", "n"])
        seen: Counter = Counter()
        for batch in slices(batches):
            for text in texts(batch):
                seen.update(words_of(text))
            if len(seen) > COUNTED:
                yield emit()
                seen.clear()
        yield emit()

    return docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """What workers need to know of the counts: the head words in order, and each shared class's log10 normalizer."""

    head: dict[bytes, tuple[int, float]]
    normalizers: np.ndarray
    end: float
    tokens: int
    distinct: int

    @property
    def own(self) -> int:
        return min(len(self.head), OWN_CLASSES)


def _least_count(counts: DataFrame) -> int:
    """A count that at most ``HEAD_WORDS`` words have or exceed, found in a histogram with eight bins an octave, so
    that no more words than these ever leave their tasks."""
    bins = counts.groupBy(F.floor(8 * F.log2("n")).alias("bin")).agg(F.count("*").alias("words"), F.min("n").alias("n"),
                                                                      F.max("n").alias("most"))
    least, words = None, 0
    for row in sorted(bins.collect(), key=lambda r: r["n"], reverse=True):  # at most 8 * 63 rows
        words += row["words"]
        if words > HEAD_WORDS:
            return least or row["most"] + 1
        least = row["n"]
    return least or 1


def summarize(counts: DataFrame, texts_learned: int) -> Vocabulary:
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    top = counts.filter(F.col("n") >= _least_count(counts)).orderBy(F.desc("n"), "word").collect()
    head = {bytes(r.word): (i, float(np.log10(r.n + 1))) for i, r in enumerate(top)}
    ending = F.expr(f"substring(word, greatest(length(word) - {LAST_BYTES - 1}, 1), {LAST_BYTES})")
    sums = {r["class"]: (r.n, r.distinct) for r in counts.groupBy((F.crc32(ending) % SHARED_CLASSES).alias("class"))
            .agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()}
    mass = np.array([sum(sums.get(i, (0, 0))) for i in range(SHARED_CLASSES)], float)
    for row in top[:OWN_CLASSES]:
        mass[zlib.crc32(bytes(row.word)[-LAST_BYTES:]) % SHARED_CLASSES] -= row.n + 1
    return Vocabulary(head, np.log10(mass + 1), float(np.log10(texts_learned + 1)), total.n + texts_learned,
                      total.distinct + (texts_learned > 0))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per row: ids, token counts, what the head words add to the scores, the classes as 16-bit numbers
    (0 is the end, then own, then shared classes), and the words outside the head with their counts."""
    own = vocabulary.own

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, normalizers = vocabulary.head, vocabulary.normalizers
        for batch in slices(batches):
            rows = []
            for text in texts(batch):
                words = words_of(text)
                found = [head.get(w) for w in words]
                tail = Counter(w for w, f in zip(words, found, strict=True) if f is None)
                classes = np.array([1 + f[0] if f and f[0] < own else 1 + own + zlib.crc32(w[-LAST_BYTES:]) % SHARED_CLASSES
                                    for w, f in zip(words, found, strict=True)] + [0], np.uint16)
                shared = classes[classes > own].astype(int) - 1 - own
                within = sum(f[1] for f in found if f and f[0] >= own) - float(normalizers[shared].sum())
                known = sum(f is not None for f in found) + (vocabulary.end > 0)
                rows.append((len(words) + 1, known, sum(f[1] for f in found if f) + vocabulary.end, within,
                             classes.tobytes(), list(tail), list(tail.values())))
            columns = list(zip(*rows, strict=True))
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.binary()),
                     pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("learned"), *map(pa.array, columns, kinds)],
                ["doc_id", "learned", "n_tokens", "known", "log_counts", "within", "classes", "words", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "learned", "text").mapInArrow(
        encode, f"doc_id {kind}, learned boolean, n_tokens bigint, known bigint, log_counts double, within double, "
                "classes binary, words array<binary>, times array<bigint>")


@dataclass
class HiddenMarkovModel:
    start: np.ndarray  # by state
    moves: np.ndarray  # from state to state
    makes: np.ndarray  # by class and state

    @classmethod
    def untrained(cls, classes: int, states: int = STATES) -> HiddenMarkovModel:
        noise = np.random.default_rng(0).uniform(0.5, 1.5, (classes, states))
        stay = np.full((states, states), 0.2 / states) + 0.8 * np.eye(states)
        return cls(np.full(states, 1 / states), stay, noise / noise.sum(axis=0))

    def forward(self, rows: np.ndarray, lengths: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list, list]:
        """log10 likelihood of each class sequence (rows sorted by falling length), and with ``keep``
        the scaled forward values and scales of every step."""
        scores, alphas, scales = np.zeros(len(rows)), [], []
        alpha = np.broadcast_to(self.start, (len(rows), len(self.start)))
        for t in range(int(lengths[0]) if len(rows) else 0):
            active = np.searchsorted(-lengths, -t, "left")
            alpha = (alpha[:active] @ self.moves if t else alpha[:active]) * self.makes[rows[:active, t]]
            scale = alpha.sum(axis=1)
            alpha = alpha / scale[:, None]
            scores[:active] += np.log10(scale)
            if keep:
                alphas.append(alpha)
                scales.append(scale)
        return scores, alphas, scales

    def expected(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expected counts, stacked: one row of starts, then moves by state, then classes, each by state."""
        states = len(self.start)
        _, alphas, scales = self.forward(rows, lengths, keep=True)
        moves, gammas, seen = np.zeros((states, states)), [], []
        beta = np.zeros((0, states))
        for t in range(len(alphas) - 1, -1, -1):
            alpha = alphas[t]
            if len(beta):
                later = beta * self.makes[rows[:len(beta), t + 1]] / scales[t + 1][:, None]
                moves += alpha[:len(beta)].T @ later
                beta = later @ self.moves.T
            beta = np.concatenate([beta, np.ones((len(alpha) - len(beta), states))])
            gammas.append(alpha * beta)
            seen.append(rows[:len(alpha), t])
        gamma, classes = np.concatenate(gammas), np.concatenate(seen)
        made = np.stack([np.bincount(classes, gamma[:, k], len(self.makes)) for k in range(states)], axis=1)
        return np.concatenate([gammas[-1].sum(axis=0)[None], moves * self.moves, made])

    def updated(self, counts: np.ndarray) -> HiddenMarkovModel:
        states = len(self.start)
        start, moves, made = counts[0], counts[1:1 + states] + SMOOTHING, counts[1 + states:] + SMOOTHING
        return HiddenMarkovModel((start + SMOOTHING) / (start + SMOOTHING).sum(), moves / moves.sum(axis=1, keepdims=True),
                                 made / made.sum(axis=0))


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, lengths, order): sequences by falling length in one matrix."""
    lengths = np.array([len(s) for s in sequences])
    order = np.argsort(-lengths, kind="stable")
    rows = np.zeros((len(sequences), int(lengths.max(initial=0))), np.uint16)
    for to, i in enumerate(order):
        rows[to, :lengths[i]] = sequences[i]
    return rows, lengths[order], order


def train(encoded: DataFrame, classes: int, rounds: int = ROUNDS) -> HiddenMarkovModel:
    """Baum-Welch over all rows of ``encoded``: every task sums its expected counts, Spark adds them up."""
    model = HiddenMarkovModel.untrained(classes)
    for _ in range(rounds):
        model = model.updated(_expected_counts(encoded, model))
    return model


def _expected_counts(encoded: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    height, states = 1 + len(model.start) + len(model.makes), len(model.start)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((height, states))
        for batch in slices(batches, "classes", 1 << 20):
            whole = [np.frombuffer(c, np.uint16) for c in batch.column("classes").to_pylist()]
            parts = [w[i:i + SEGMENT] for w in whole for i in range(0, len(w), SEGMENT)]
            rows, lengths, _ = _padded(parts)
            total += model.expected(rows, lengths)
        filled = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(filled), *(pa.array(total[filled, k]) for k in range(states))],
                                         ["row", *(f"s{k}" for k in range(states))])

    schema = "row bigint, " + ", ".join(f"s{k} double" for k in range(states))
    sums = (encoded.select("classes").mapInArrow(count, schema).groupBy("row")
            .agg(*(F.sum(f"s{k}").alias(f"s{k}") for k in range(states))).collect())
    result = np.zeros((height, states))
    for row in sums:
        result[row[0]] = row[1:]
    return result


def score_classes(encoded: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """The rows of ``encoded`` without their sequences, with ``forward``: log10 likelihood of the whole class sequence."""
    kept = [c for c in encoded.columns if c not in ("classes", "words", "times")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "classes", 4 << 20):
            # texts of like length go together, so that one long text doesn't pad all others
            whole = [np.frombuffer(c, np.uint16) for c in batch.column("classes").to_pylist()]
            scores = np.zeros(len(whole))
            by_size: dict[int, list[int]] = {}
            for i, sequence in enumerate(whole):
                by_size.setdefault(len(sequence).bit_length() // 2, []).append(i)
            for members in by_size.values():
                rows, lengths, order = _padded([whole[i] for i in members])
                scores[np.array(members)[order]] = model.forward(rows, lengths)[0]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores)], [*kept, "forward"])

    return encoded.select(*kept, "classes").mapInArrow(score, encoded.select(*kept).schema.add("forward", "double"))


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Return (doc_id, learned, n_tokens, n_known, train_tokens, base_score, score), one row per input row.

    ``learned`` says which rows the counts and the model are learned from. Tokens are the words and one
    end; ``n_known`` of them occur in the learned texts, which have ``train_tokens``. Scores are log10
    probabilities. A null or empty text is just its end; repeated rows are scored each; other columns
    are not read; an empty table gives no rows."""
    store = TableStore(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    source = docs.filter("learned")
    counts = store.save(count_words(source), "word_counts", publish=False)
    vocabulary = summarize(counts, source.count())
    encoded = store.save(encode_texts(docs, vocabulary).withColumn("row", F.monotonically_increasing_id()), "word_classes",
                         publish=False)
    model = train(encoded.filter("learned"), 1 + vocabulary.own + SHARED_CLASSES)
    rare = (encoded.select("row", F.explode(F.arrays_zip("words", "times")).alias("w"))
            .select("row", F.col("w.words").alias("word"), F.col("w.times").alias("times")).join(counts, "word")
            .groupBy("row").agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_log")))
    size = vocabulary.tokens + vocabulary.distinct + 1
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return (score_classes(encoded, model).join(rare, "row", "left")
            .select("doc_id", "learned", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                    (F.col("log_counts") + rare_log - F.col("n_tokens") * float(np.log10(size))).alias("base_score"),
                    (F.col("forward") + F.col("within") + rare_log).alias("score")))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of the corpus; a seventh of it is held out of learning."""
    scored = score_texts(read_documents(spark, folder), id_remainder("doc_id", 7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
