"""Toxicity scores from a learned lexicon that tolerates misspellings.

Terms are word beginnings that occur, in varied surroundings, almost only in texts labelled toxic.
They form a trie, which is intersected with the Levenshtein automaton of distance one while a word
is read: the reachable (trie node, edits) sets are built on demand and remembered, so most words
are refused after two or three letters. Each match counts by its precision in the labelled texts,
measured apart for misspellings, and much less if its surroundings mark it as a quotation.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeloom.llm.common import id_remainder, read_documents, slices, texts

WORD = re.compile(r"[^\W\d_]+")
#: About how many labelled documents the lexicon is learned from at most.
SAMPLE_LABELS = 20_000
#: A term is this many letters at least, seen before so many different words in toxic texts, and
#: in so few other texts for each of those.
TERM_LETTERS, TERM_CONTEXTS, OTHERS = 4, 8, 0.02
#: Share of its contexts that a beginning must keep to be replaced by a longer one.
KEPT = 0.95
#: Letters that a term needs before one edit is allowed.
EDITABLE_LETTERS = 5
#: Characters around a match that are searched for quotation marks, and the weight of a quoted match.
WINDOW, QUOTED = 80, 0.3
OPENING, CLOSING = "\"“„«‹", "\"”“»›"
#: Words that a worker remembers as harmless.
REMEMBERED = 1_000_000


class Weights(NamedTuple):
    """What a match of one term counts: as it is, one edit away, and as certain words one edit away."""

    exact: float
    near: float
    words: dict[str, float]


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> dict[str, Weights]:
    """Terms with their weights, from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Labels that are null are ignored; the sample is bounded by ``SAMPLE_LABELS``, chosen by id hash."""
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = max(1, math.ceil(known.count() / SAMPLE_LABELS))
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            toxic, other = set(), Counter()
            for text, label in zip(texts(batch), batch.column("toxic").to_pylist(), strict=True):
                words = WORD.findall(text.decode("utf-8").lower())
                if label:
                    toxic.update((w[:n], following) for w, following in zip(words, [*words[1:], ""], strict=True)
                                 for n in range(TERM_LETTERS, len(w) + 1))
                else:
                    other.update({w[:n] for w in set(words) for n in range(TERM_LETTERS, len(w) + 1)})
            yield pa.RecordBatch.from_arrays(
                [pa.array([t for t, _ in toxic] + list(other), pa.string()),
                 pa.array([f for _, f in toxic] + [None] * len(other), pa.string()),
                 pa.array([0] * len(toxic) + list(other.values()), pa.int64())], ["term", "following", "others"])

    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    terms = (labelled.mapInArrow(beginnings, "term string, following string, others bigint")
             .groupBy("term", "following").agg(F.sum("others").alias("others"))
             .groupBy("term").agg(F.count("following").alias("contexts"), F.sum("others").alias("others"))
             .filter((F.col("contexts") >= TERM_CONTEXTS) & (F.col("others") <= OTHERS * F.col("contexts"))))
    found = {row.term: (row.contexts, row.others) for row in terms.collect()}
    return weigh_misspellings(labelled, choose_terms(found))


def choose_terms(found: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Of beginnings that include each other, the shortest, extended as long as it keeps nearly all contexts."""
    longer: dict[str, list[str]] = {}
    for term in found:
        longer.setdefault(term[:-1], []).append(term)
    lexicon = {}
    for term in found:
        if term[:-1] in found:
            continue
        while same := [t for t in longer.get(term, []) if found[t][0] >= KEPT * found[term][0]]:
            term = same[0]
        contexts, others = found[term]
        lexicon[term] = contexts / (contexts + others + 1)
    return lexicon


def weigh_misspellings(labelled: DataFrame, precision: dict[str, float]) -> dict[str, Weights]:
    """Add to each term the measured precision of words one edit away, from ``labelled`` (text, toxic).

    Only texts without an exact match tell what the misspelling itself is worth. An ordinary word that
    resembles a term gets a weight of its own; words seen once stand for those not seen, and a term
    without any is trusted as much misspelled as it is otherwise."""
    if not precision:
        return {}

    def near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(precision)
        for batch in slices(batches):
            seen, toxic = Counter(), Counter()
            for text, label in zip(texts(batch), batch.column("toxic").to_pylist(), strict=True):
                lower = text.decode("utf-8").lower()
                plain = [m for m in finder.find(lower) if not m.quoted]
                if all(m.edits for m in plain):
                    near = {(m.term, lower[m.start:m.end]) for m in plain}
                    seen.update(near)
                    toxic.update(near if label else ())
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([pair[i] for pair in seen], pa.string()) for i in (0, 1)),
                 pa.array([toxic[pair] for pair in seen], pa.int64()), pa.array(list(seen.values()), pa.int64())],
                ["term", "word", "toxic", "seen"])

    counts: dict[str, dict[str, tuple[int, int]]] = {term: {} for term in precision}
    for row in (labelled.mapInArrow(near_words, "term string, word string, toxic bigint, seen bigint")
                .groupBy("term", "word").agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")).collect()):
        counts[row.term][row.word] = row.toxic, row.seen
    lexicon = {}
    for term, exact in precision.items():
        once = [toxic for toxic, seen in counts[term].values() if seen == 1]
        near = (sum(once) + exact) / (len(once) + 1)
        lexicon[term] = Weights(exact, near, {w: (toxic + near) / (seen + 1) for w, (toxic, seen) in counts[term].items()})
    return lexicon


class FuzzyTrie:
    """The lexicon's trie, read through the Levenshtein automaton of distance one."""

    def __init__(self, lexicon: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        for term in lexicon:
            node = 0
            for letter in term:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.term.append(None)
                node = self.next[node][letter]
            self.term[node] = term
        self.moves: dict[tuple[frozenset, str], frozenset] = {}

    def _move(self, states: frozenset, letter: str) -> frozenset:
        reached = set()
        for node, edits in states:
            following = self.next[node]
            if letter in following:
                reached.add((following[letter], edits))
            if not edits:
                reached.add((node, 1))  # the letter was inserted
                for target in following.values():
                    reached.add((target, 1))  # it replaces another
                    if letter in self.next[target]:
                        reached.add((self.next[target][letter], 1))  # the one before it is missing
        return frozenset(reached)

    def match(self, word: str) -> tuple[str, int] | None:
        """(term, edits): a term that the word begins with, or else one that the whole word is one edit from."""
        states = frozenset({(0, 0)})
        for letter in word:
            key = (states, letter)
            if key not in self.moves:
                self.moves[key] = self._move(states, letter)
            states = self.moves[key]
            if not states:
                return None
            for node, edits in states:
                if not edits and self.term[node]:
                    return self.term[node], 0
        ends = {self.term[node] for node, _ in states}
        ends |= {self.term[t] for node, edits in states if not edits for t in self.next[node].values()}
        near = sorted(t for t in ends if t and len(t) >= EDITABLE_LETTERS and len(word) >= EDITABLE_LETTERS)
        return (near[0], 1) if near else None


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether the nearest quotation marks on both sides, within the window, open before and close behind."""
    before = [c for c in text[max(0, start - WINDOW):start] if c in OPENING + CLOSING]
    behind = next((c for c in text[end:end + WINDOW] if c in OPENING + CLOSING), "")
    if not before or not behind:
        return False
    if before[-1] == '"':
        return behind == '"' and before.count('"') % 2 == 1
    return before[-1] in OPENING and behind in CLOSING


class Match(NamedTuple):
    start: int
    end: int
    term: str
    edits: int
    quoted: bool


class Finder:
    """Finds terms in texts, remembering words that match nothing."""

    def __init__(self, lexicon: Iterable[str]):
        self.trie, self.harmless = FuzzyTrie(lexicon), set()

    def find(self, lower: str) -> list[Match]:
        """Every match in a lower-cased text."""
        if len(self.harmless) > REMEMBERED:
            self.harmless.clear()
        found = {}
        for word in set(WORD.findall(lower)) - self.harmless:
            if match := self.trie.match(word):
                found[word] = match
            else:
                self.harmless.add(word)
        if not found:
            return []
        return [Match(*m.span(), *found[m[0]], is_quoted(lower, *m.span())) for m in WORD.finditer(lower) if m[0] in found]


class Scorer:
    """Scores texts with one lexicon."""

    def __init__(self, lexicon: dict[str, Weights]):
        self.lexicon, self.finder = lexicon, Finder(lexicon)

    def matches(self, text: str) -> list[tuple[int, int, str, float]]:
        """(start, end, term, weight) of every match."""
        lower, result = text.lower(), []
        for start, end, term, edits, quoted in self.finder.find(lower):
            own = self.lexicon[term]
            weight = own.words.get(lower[start:end], own.near) if edits else own.exact
            result.append((start, end, term, weight * (QUOTED if quoted else 1)))
        return result

    def score(self, text: str) -> float:
        """Chance that at least one match is abuse."""
        return 1 - math.prod(1 - weight for *_, weight in self.matches(text))


def score_toxicity(docs: DataFrame, lexicon: dict[str, Weights], threshold: float = 0.7) -> DataFrame:
    """Return (doc_id, score, predicted), one row per input row, from ``text`` alone.

    A null or empty text, and any text under an empty lexicon, scores 0. Other columns are not read."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        for batch in slices(batches):
            scores = [scorer.score(t.decode("utf-8")) for t in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()),
                 pa.array([int(s >= threshold) for s in scores], pa.int32())], ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out of learning, to measure accuracy."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(id_remainder("doc_id", 3) != 1)
    scores = score_toxicity(docs, learn_lexicon(docs, labels))
    return scores.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
