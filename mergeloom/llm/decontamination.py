"""Benchmark decontamination by latent semantic retrieval.

Passages are weighted by TF-IDF over the benchmark's own words and projected to a latent space that a
distributed randomised SVD finds. Windows of every text are compared with the items there by cosine;
a candidate counts once the longest common subsequence of words covers most of the item and its
answer, so that paraphrases which swap some words are found and look-alikes are not. The latent space of a
large benchmark is coarse, so a text is also compared where it has a run of an item's words. Items too short for
that are found where their very words follow each other. Benchmarks are searched in blocks of bounded
size, each against all texts.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeloom.llm.common import read_documents, slices, texts
from mergeloom.session import TableStore

#: ASCII characters that separate words.
SPACED = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))
#: Scripts written without spaces, whose characters count as words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf"
                      "\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
#: Punctuation, symbols and spaces beyond ASCII.
PUNCTUATION = re.compile("[" + "".join(c for c in map(chr, range(128, 0x10000)) if unicodedata.category(c)[0] in "PSZ")
                         + "\U0001f000-\U0001fbff]")
#: Characters of an unspaced script that tell as much as one word.
CHARACTERS_A_WORD = 3
#: Characters of benchmark text per block, and items with fewer words, of which prose may hold most by chance.
BLOCK_CHARS, LEAST_WORDS = 2_000_000, 8
#: Latent dimensions at least and at most, items that ask for one more, and power iterations.
DIMENSIONS, MOST_DIMENSIONS, ITEMS_A_DIMENSION, ITERATIONS = 32, 96, 16, 2
#: Words that follow each other in an item and a text, at which the two are compared whatever their latent vectors say;
#: of an item's runs, those that at most so many items share are looked for, or else its rarest one.
RUN, SHARED_BY = 5, 20
#: Least cosine of a candidate, and least share of an item's and of its answer's words in common order.
COSINE, COVERED, ANSWERED = 0.3, 0.8, 0.5
#: Least share of an item's own latent length that a window must have in the item's direction.
PRESENT = 0.6
#: Places of the table that tells which items have which words; a prime, so that these spread.
HELD = 8_388_593
#: Words whose latent vectors are held at once, (window, item) pairs compared at once, words looked up at once, and
#: words of the windows that are compared at once.
LINE_PART, PAIRS, LOOKED_UP, WINDOW_WORDS = 1 << 16, 1 << 21, 1 << 20, 1 << 19
#: 64-bit numbers whose bits tell roughly which words an item or a window has.
SIGNATURE = 4
#: Words in a passage that the projection is fitted on, passages projected at once, and bytes of word numbers read at once.
PASSAGE, PROJECTED, NUMBER_BYTES = 64, 256, 2 << 20
#: Text bytes searched at once, for which numbers and latent vectors take many times as much.
SEARCHED_BYTES = 2 << 20


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words, between anything that is no letter or digit; single characters in scripts without spaces."""
    lower = text.decode("utf-8").lower()
    if not lower.isascii():
        lower = UNSPACED.sub(r" \g<0> ", PUNCTUATION.sub(" ", lower))
    return lower.encode("utf-8").translate(SPACED).split()


def is_short(text: str, words: list[bytes]) -> bool:
    """Whether an item has too few words to be told from prose that shares most of them."""
    single = len(UNSPACED.findall(PUNCTUATION.sub(" ", text.lower())))
    return len(words) - single + single / CHARACTERS_A_WORD < LEAST_WORDS


def common_subsequence(pattern: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, one machine-word operation per word and 64 pattern words."""
    places: dict[int, int] = {}
    for i, word in enumerate(pattern):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(pattern)) - 1
    row = full
    for word in words:
        if hits := places.get(word, 0) & row:
            row = ((row + hits) | (row - hits)) & full
    return len(pattern) - row.bit_count()


@dataclass
class Item:
    item_id: object
    words: list[int]  # word numbers, from 1
    answer: list[int]  # the last sentence, or the last quarter where there is only one


@dataclass
class Index:
    """One block of benchmark items with the weights and the latent space to find them by."""

    numbers: dict[bytes, int]
    items: list[Item]
    weights: np.ndarray  # by word number; 0 is any other word
    space: np.ndarray  # word numbers by dimensions, weighted
    short: dict[tuple[int, ...], list[object]]  # ids of the items that are searched by their exact words

    def __post_init__(self) -> None:
        self.begins = np.zeros(len(self.weights), bool)
        self.begins[[words[0] for words in self.short]] = True
        self.keys = {n: np.unique([self._key(np.array([w]))[0] for w in self.short if len(w) == n])
                     for n in sorted(set(map(len, self.short)))}
        # which items have which words, folded to a fixed size: a few pairs too many pass to the exact check
        self.held = np.zeros(HELD, bool)
        for i, item in enumerate(self.items):
            self.held[(i * len(self.weights) + np.array(item.words)) % HELD] = True
        self._index_runs()
        own = np.arange(len(self.weights)) * 2_654_435_761 % (64 * SIGNATURE)
        self.bits = np.where(np.arange(SIGNATURE) == own[:, None] // 64, np.uint64(1) << (own[:, None] % 64).astype(np.uint64), np.uint64(0))
        groups: dict[int, list[int]] = {}
        for i, item in enumerate(self.items):
            groups.setdefault(max(32, 1 << (len(item.words) - 1).bit_length()), []).append(i)
        self.groups = []
        for size, members in sorted(groups.items()):
            latent = np.stack([self.space[self.items[i].words].sum(axis=0) for i in members])
            self.groups.append((size, members, latent, np.array([self._least_mass(self.items[i].words) for i in members]),
                                np.concatenate([self._signed(np.array([self.items[i].words])) for i in members])))

    def _index_runs(self) -> None:
        """Runs of words, sorted by their keys, with the items and the places there that they are from."""
        rows = []
        for i, item in enumerate(self.items):
            keys = self._key(np.lib.stride_tricks.sliding_window_view(np.array(item.words), RUN))
            rows.append(np.stack([keys, np.full(len(keys), i), np.arange(len(keys))]))
        runs = np.concatenate(rows, axis=1) if rows else np.zeros((3, 0), np.int64)
        _, which, counts = np.unique(runs[0], return_inverse=True, return_counts=True)
        holders = counts[which]
        rarest = np.full(len(self.items), len(which) + 1)
        np.minimum.at(rarest, runs[1], holders)
        runs = runs[:, holders <= np.maximum(SHARED_BY, rarest[runs[1]])]
        self.runs = runs[:, np.argsort(runs[0], kind="stable")]
        self.run_places = np.zeros(HELD, bool)
        self.run_places[self.runs[0] % HELD] = True

    def _shared_runs(self, line: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, place in the line where it would begin) for runs of words that both have, each pair once."""
        for first in range(0, len(line) - RUN + 1, LINE_PART):
            words = np.lib.stride_tricks.sliding_window_view(line[first:first + LINE_PART + RUN - 1], RUN)
            keys = self._key(words)
            places = np.flatnonzero(self.run_places[keys % HELD])
            starts, stops = (np.searchsorted(self.runs[0], keys[places], side) for side in ("left", "right"))
            times = stops - starts
            run = np.repeat(starts - (np.cumsum(times) - times), times) + np.arange(times.sum())
            begins = first + np.repeat(places, times) - self.runs[2][run]
            found = np.unique(np.stack([begins, self.runs[1][run]]), axis=1)
            yield from ((item, begin) for begin, item in found.T.tolist())

    @staticmethod
    def _key(words: np.ndarray) -> np.ndarray:
        """A number for each row of words; different rows may share one."""
        key = np.zeros(len(words), np.int64)
        for column in words.T:
            key = key * 1_000_003 + column
        return key

    def _exact(self, line: np.ndarray) -> Iterator[tuple[int, object]]:
        """(place, item id) wherever the words of a short item follow each other."""
        places = np.flatnonzero(self.begins[line])
        for length, keys in self.keys.items():
            for first in range(0, len(places), LINE_PART):
                some = places[first:first + LINE_PART]
                words = line[some[:, None] + np.arange(length)]
                hits = np.isin(self._key(words), keys)
                for place, own in zip(some[hits].tolist(), words[hits].tolist(), strict=True):
                    yield from ((place, item) for item in self.short.get(tuple(own), ()))

    def _least_mass(self, words: list[int]) -> float:
        """What a text keeps of an item's squared weights if it lacks the heaviest words it may lack."""
        masses = np.sort(self.weights[words] ** 2)
        return float(masses[:math.ceil(COVERED * len(words))].sum()) * (1 - 1e-9)

    def _signed(self, words: np.ndarray) -> np.ndarray:
        """The bits of all words of each row together."""
        return np.bitwise_or.reduce(self.bits[words], axis=1)

    def _overlapping(self, line: np.ndarray, width: int, windows: np.ndarray, members: list[int], signed: np.ndarray,
                     window: np.ndarray, member: np.ndarray) -> Iterator[tuple[int, int]]:
        """The near pairs whose window has enough words of the item, in any order."""
        sizes = np.array([len(self.items[i].words) for i in members])
        # each bit that only the item has is a word that the window lacks
        there = self._signed(line[windows[:, None] + np.arange(width)])
        lacking = np.bitwise_count(signed[member] & ~there[window]).sum(axis=1, dtype=np.int64)
        some = lacking <= (1 - COVERED) * sizes[member] + 1e-9
        window, member = window[some], member[some]
        for first in range(0, len(window), LOOKED_UP // width):
            pairs = slice(first, first + LOOKED_UP // width)
            words = line[windows[window[pairs]][:, None] + np.arange(width)]
            keys = (np.array(members)[member[pairs]][:, None] * len(self.weights) + words).ravel()
            shared = self.held[keys % len(self.held)].reshape(words.shape).sum(axis=1)
            enough = shared >= COVERED * sizes[member[pairs]]
            yield from zip(window[pairs][enough].tolist(), member[pairs][enough].tolist(), strict=True)

    def _covered(self, item: Item, words: list[int]) -> float:
        """The share of the item's words that ``words`` have in order; 0 unless it and that of its answer are enough."""
        covered = common_subsequence(item.words, words) / len(item.words)
        enough = covered >= COVERED and common_subsequence(item.answer, words) >= ANSWERED * len(item.answer)
        return covered if enough else 0.0

    def number(self, text: bytes) -> list[int]:
        return list(map(self.numbers.get, words_of(text), repeat(0)))

    def _summed(self, line: np.ndarray) -> np.ndarray:
        """Latent vectors of every eight words."""
        return np.concatenate([self.space[line[i:i + LINE_PART]].reshape(-1, 8, self.space.shape[1]).sum(axis=1)
                               for i in range(0, len(line), LINE_PART)])

    def search(self, whole: list[bytes]) -> list[dict[object, tuple[float, int]]]:
        """Per text: covered share and first word of the best match, by item."""
        longest = max(2 * max((size for size, *_ in self.groups), default=0), max(self.keys, default=0))
        numbered = [self.number(t) for t in whole]
        starts = np.cumsum([0, *(len(n) + longest for n in numbered)])
        line = np.zeros(-(-(int(starts[-1]) + longest) // 64) * 64, np.int32)
        for start, words in zip(starts, numbered, strict=False):
            line[start:start + len(words)] = words
        mass = np.concatenate([[0.0], np.cumsum(self.weights[line].astype(np.float64) ** 2)])
        found: list[dict[object, tuple[float, int]]] = [{} for _ in whole]
        for place, item in self._exact(line) if self.short else ():
            text = int(np.searchsorted(starts, place, "right")) - 1
            found[text].setdefault(item, (1.0, place - int(starts[text])))

        def keep(item: Item, begin: int, words: list[int]) -> None:
            if covered := self._covered(item, words):
                text = int(np.searchsorted(starts, begin + next(i for i, w in enumerate(words) if w), "right")) - 1
                best = found[text].get(item.item_id)
                if best is None or covered > best[0]:
                    found[text][item.item_id] = (covered, max(0, int(begin - starts[text])))

        for number, begin in self._shared_runs(line) if self.items else ():
            item = self.items[number]
            spare = len(item.words) // 4
            keep(item, max(0, begin - spare), line[max(0, begin - spare):begin + len(item.words) + spare].tolist())
        eights = self._summed(line) if self.groups else None
        for size, members, latent, least, signed in self.groups:
            step, width, lengths = size // 4, size + size // 4, np.linalg.norm(latent, axis=1)
            steps = eights[:len(eights) // (step // 8) * (step // 8)].reshape(-1, step // 8, eights.shape[1]).sum(axis=1)
            at_once = max(1, min(PAIRS // len(members), WINDOW_WORDS // width))
            for first in range(0, len(steps) - 4, at_once):
                part = steps[first:first + at_once + 4]
                vectors = part[:-4] + part[1:-3] + part[2:-2] + part[3:-1] + part[4:]
                some = (first + np.arange(len(vectors))) * step
                alike = vectors @ latent.T
                window, member = np.nonzero(alike >= PRESENT * lengths ** 2)
                near = (mass[some + width] - mass[some])[window] >= least[member] - 1e-6
                near &= alike[window, member] >= COSINE * np.linalg.norm(vectors, axis=1)[window] * lengths[member]
                for one, other in self._overlapping(line, width, some, members, signed, window[near], member[near]):
                    keep(self.items[members[other]], int(some[one]), line[some[one]:some[one] + width].tolist())
        return found


def _answer(text: str, numbers: dict[bytes, int], words: list[int]) -> list[int]:
    last = re.split(r"(?<=[.!?])\s+", text.strip())[-1]
    answer = [numbers[w] for w in words_of(last.encode("utf-8"))]
    return answer if 0 < len(answer) < len(words) else words[-max(1, len(words) // 4):]


def build_indexes(docs: DataFrame, benchmark: DataFrame) -> Iterator[Index]:
    """An index for each block of ``benchmark`` (item_id, text), with word statistics over all of ``docs``.

    Null texts and items without any word are left out."""
    usable = benchmark.filter(F.col("text").isNotNull()).select("item_id", "text").distinct()
    blocks = math.ceil((usable.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    n_docs = docs.count() if blocks else 0
    for block in range(blocks):
        rows = sorted(usable.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect(), key=lambda r: (r.text, str(r.item_id)))
        split = [(r, w) for r in rows if (w := words_of(r.text.encode("utf-8")))]
        if not split:
            continue
        numbers = {w: i + 1 for i, w in enumerate(sorted({w for _, words in split for w in words}))}
        items, short = [], {}
        for r, words in split:
            own = [numbers[w] for w in words]
            if is_short(r.text, words):
                short.setdefault(tuple(own), []).append(r.item_id)
            else:
                items.append(Item(r.item_id, own, _answer(r.text, numbers, own)))
        if not items:
            yield Index(numbers, items, np.zeros(len(numbers) + 1, np.float32), np.zeros((len(numbers) + 1, 1), np.float32), short)
            continue
        texts_by_number = TableStore(docs.sparkSession).save(_numbered(docs, numbers), "texts_by_number", publish=False)
        weights = np.log((n_docs + 2) / (1 + _document_frequencies(texts_by_number, len(numbers)))).astype(np.float32)
        weights[0] = 0
        yield Index(numbers, items, weights, _latent_space(texts_by_number, items, weights), short)


def _numbered(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """The word numbers of every text as 32-bit integers; 0 is any word that the benchmark lacks."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [np.fromiter(map(numbers.get, words_of(text), repeat(0)), np.int32).tobytes() for text in texts(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["words"])

    return docs.select("text").mapInArrow(number, "words binary")


def _word_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in slices(batches, "words", NUMBER_BYTES):
        yield [np.frombuffer(words, np.int32) for words in batch.column("words").to_pylist()]


def _document_frequencies(texts_by_number: DataFrame, n_words: int) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_words + 1, np.int64)
        for numbered in _word_numbers(batches):
            for words in numbered:
                total[words] += 1  # once for each word, however often the text has it
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["word", "n"])

    result = np.zeros(n_words + 1)
    for row in texts_by_number.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect():
        result[row[0]] = row[1]
    return result


def _passages(numbered: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The texts cut into rows of ``PASSAGE`` words: those with several benchmark words, and the words that are a row's only one."""
    starts = np.cumsum([0, *(-(-len(words) // PASSAGE) * PASSAGE for words in numbered)])
    line = np.zeros(int(starts[-1]), np.int64)
    for start, words in zip(starts.tolist(), numbered, strict=False):
        line[start:start + len(words)] = words
    rows = line.reshape(-1, PASSAGE)
    filled = np.count_nonzero(rows, axis=1)
    return rows[filled > 1], rows[filled == 1].max(axis=1)


def _product(passages: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The passages' matrix, transposed, times itself times the basis; passages have length one."""
    own = weights[passages].astype(float)
    own /= np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-12)
    projected = np.concatenate([np.zeros((0, basis.shape[1])), *(
        (own[i:i + PROJECTED, None] @ basis[passages[i:i + PROJECTED]])[:, 0] for i in range(0, len(own), PROJECTED))])
    words = passages.ravel()
    return np.stack([np.bincount(words, (own * column[:, None]).ravel(), len(weights)) for column in projected.T], axis=1)


def _latent_space(texts_by_number: DataFrame, items: list[Item], weights: np.ndarray) -> np.ndarray:
    """Randomised SVD of the TF-IDF passages: the item texts, and all passages of all documents.

    Each pass multiplies a random basis by the passages' matrix and its transpose where the passages
    are; only a product with one row per benchmark word comes back to be made orthogonal. The items
    weigh as much as all other passages together, so that the space tells them apart."""
    dimensions = min(MOST_DIMENSIONS, max(DIMENSIONS, len(items) // ITEMS_A_DIMENSION))
    size = min(dimensions, len(weights) - 1)
    basis = np.random.default_rng(0).standard_normal((len(weights), size))
    schema = "word bigint, " + ", ".join(f"d{k} double" for k in range(size))
    for _ in range(ITERATIONS):
        basis = np.linalg.qr(basis)[0]

        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros(basis.shape)
            for numbered in _word_numbers(batches):
                passages, single = _passages(numbered)
                total += _product(passages, weights, basis)
                total += np.bincount(single, minlength=len(weights))[:, None] * basis  # a single word has length one
                total[0] += len(passages) + len(single)  # the row of all other words, which weigh nothing
            filled = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(filled), *(pa.array(total[filled, k]) for k in range(size))],
                                             ["word", *(f"d{k}" for k in range(size))])

        of_texts, of_items = np.zeros(basis.shape), np.zeros(basis.shape)
        for row in texts_by_number.mapInArrow(multiply, schema).groupBy("word").agg(*(F.sum(f"d{k}") for k in range(size))).collect():
            of_texts[row[0]] = row[1:]
        share_of_items = max(1.0, of_texts[0, 0] / len(items))
        of_texts[0] = 0
        for item in items:
            own = weights[item.words].astype(float)
            own /= max(float(np.linalg.norm(own)), 1e-12)
            np.add.at(of_items, item.words, own[:, None] * (own @ basis[item.words]))
        basis = of_texts + of_items * share_of_items
    return (np.linalg.qr(basis)[0] * weights[:, None]).astype(np.float32)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return (doc_id, item_id, covered, first_word): each document with each benchmark item it holds.

    ``covered`` is the share of the item's words found in order, ``first_word`` about where. Documents
    without a match, null and empty texts among them, give no row; repeated rows give theirs each."""
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, covered double, first_word bigint"
    item_type = pa.int64() if kinds[1] == "bigint" else None
    result = docs.sparkSession.createDataFrame([], schema)
    for index in build_indexes(docs, benchmark):
        def search(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, most=SEARCHED_BYTES):
                found = index.search(texts(batch))
                rows = [(i, item, *match) for i, own in enumerate(found) for item, match in own.items()]
                if rows:
                    at, item, covered, first = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(at)), pa.array(item, item_type), pa.array(covered), pa.array(first)],
                        ["doc_id", "item_id", "covered", "first_word"])

        result = result.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    kept = docs
    for index in build_indexes(docs, benchmark):
        def keep(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, most=SEARCHED_BYTES):
                found = index.search(texts(batch))
                yield batch.filter(pa.array([not own for own in found], pa.bool_()))

        kept = kept.mapInArrow(keep, docs.schema)
    return kept


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items, to keep test questions out of training text."""
    return find_contamination(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
