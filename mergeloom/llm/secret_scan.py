"""Secret scans: patterns for known credential kinds, and automata that learned their formats.

The patterns find credentials by their surroundings or prefix. Their values, labelled by kind,
train one probabilistic automaton each: a prefix tree of the values whose states are merged when
their counts are statistically compatible (Hoeffding's bound). Every other credential-like run of
characters, and every part of it between separators, is then scored by how likely each format produces
it, so that a key pasted without its usual name in front, or inside an address, is found too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeloom.llm.common import read_documents, slices, texts

#: Kinds in the order in which spans at one position are listed, with pattern and least length of the value.
KINDS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 12),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]+)"), 16),
}
#: What a text must hold (in lower case) for the first pattern to be worth a search.
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: A run of hexadecimal digits of the least length, to skip the many single letters in prose.
LONG_HEX = re.compile(r"[0-9a-f]{16,}")
#: Characters of credentials, and those among them that may also part one from a name or path around it.
CHARACTERS, SEPARATOR = "[A-Za-z0-9+/_.=-]", re.compile(r"[+/_.=-]")
#: Bound of the labelled sample: values per kind.
SAMPLE_VALUES = 2_000
#: Confidence parameter of the compatibility test, and the share of labelled values that may score below the threshold.
ALPHA, MISSED = 0.05, 0.01

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of each pattern match whose value is long enough, by start and kind."""
    found = []
    lower = text.lower()
    for kind, (pattern, least) in KINDS.items():
        if kind == "assign" and not any(name in lower for name in ASSIGNED_NAMES):
            continue
        search = LONG_HEX if kind == "hex" else pattern
        found += [(m.start(), m.end(), kind, m[m.re.groups]) for m in search.finditer(text) if len(m[m.re.groups]) >= least]
    order = list(KINDS)
    return sorted(found, key=lambda s: (s[0], order.index(s[2])))


class Automaton:
    """A probabilistic automaton: per state, counts of the next symbol (``""`` ends) and its target.

    ``shortest`` is the least length of a value, and ``prose`` the log10 probability of each byte after
    each other one in ordinary text, which a value without digits must resemble less than the format."""

    def __init__(self, counts: list[Counter], targets: list[dict[str, int]], threshold: float = -math.inf, shortest: int = 1):
        self.counts, self.targets, self.threshold, self.shortest = counts, targets, threshold, shortest
        self.totals = [c.total() for c in counts]
        self.prose: np.ndarray | None = None

    def likelihood(self, value: str) -> float:
        """Mean log10 probability of a symbol, the end included; minus infinity where no path exists."""
        state, total = 0, 0.0
        for symbol in (*value, ""):
            seen = self.counts[state].get(symbol, 0)
            if not seen:
                return -math.inf
            total += math.log10(seen / self.totals[state])
            state = self.targets[state].get(symbol, 0)
        return total / (len(value) + 1)

    def accepted(self, run: str, start: int, cuts: set[int]) -> Iterator[tuple[int, float]]:
        """(end, likelihood) of each value of this format that begins at ``start`` and ends at a cut."""
        state, total = 0, 0.0
        for at in range(start, len(run) + 1):
            if at in cuts and (last := self.counts[state].get("", 0)):
                score = (total + math.log10(last / self.totals[state])) / (at - start + 1)
                if score >= self.threshold and not self._is_prose(run[start:at], score):
                    yield at, score
            seen = self.counts[state].get(run[at:at + 1], 0) if at < len(run) else 0
            if not seen:
                return
            total += math.log10(seen / self.totals[state])
            state = self.targets[state].get(run[at], 0)

    def _is_prose(self, value: str, score: float) -> bool:
        if self.prose is None or any(c.isdigit() for c in value):
            return False
        letters = np.frombuffer(f" {value.lower()} ".encode(), np.uint8)
        return float(self.prose[letters[:-1], letters[1:]].mean()) >= score


def _compatible(counts: list[Counter], targets: list[dict[str, int]], a: int, b: int) -> bool:
    """Whether two states, and those that follow them, have frequencies that chance alone may tell apart."""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        n, m = counts[a].total(), counts[b].total()
        bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        for symbol in counts[a].keys() | counts[b].keys():
            if abs(counts[a][symbol] / n - counts[b][symbol] / m) > bound:
                return False
            if symbol in targets[a] and symbol in targets[b]:
                pairs.append((targets[a][symbol], targets[b][symbol]))
    return True


def learn_format(values: Iterable[str]) -> Automaton:
    """Infer the automaton of one credential format from its labelled values.

    Lengths are part of a format, so only states at one depth are merged: the result has no loops,
    and a value of another length than any labelled one has no path."""
    values = sorted(values)
    counts, targets = [Counter()], [{}]
    for value in values:
        state = 0
        for symbol in value:
            counts[state][symbol] += 1
            if symbol not in targets[state]:
                targets[state][symbol] = len(counts)
                counts.append(Counter())
                targets.append({})
            state = targets[state][symbol]
        counts[state][""] += 1

    def fold(into: int, other: int) -> None:
        pairs = [(into, other)]
        while pairs:
            into, other = pairs.pop()
            if into == other:
                continue
            counts[into].update(counts[other])
            for symbol, target in targets[other].items():
                if symbol in targets[into]:
                    pairs.append((targets[into][symbol], target))
                else:
                    targets[into][symbol] = target

    level = [0]
    while level:
        kept: list[int] = []
        moved: dict[int, int] = {}
        following = dict.fromkeys(t for s in level for t in targets[s].values())
        for state in sorted(following, key=lambda s: -counts[s].total()):
            same = next((k for k in kept if _compatible(counts, targets, k, state)), None)
            if same is None:
                kept.append(state)
            else:
                fold(same, state)
                moved[state] = same
        for state in level:
            targets[state] = {symbol: moved.get(t, t) for symbol, t in targets[state].items()}
        level = kept
    automaton = Automaton(counts, targets, shortest=min(map(len, values), default=1))
    scores = sorted(map(automaton.likelihood, values))
    if scores:
        automaton.threshold = scores[int(MISSED * len(scores))]
    return automaton


def learn_formats(docs: DataFrame) -> dict[str, Automaton]:
    """One automaton per kind, from the values that the patterns find in ``docs``.

    The sample is bounded: of ``SAMPLE_VALUES`` groups by hash, the value with the smallest hash per
    kind, so that a value repeated in many copies counts once. Pairs of bytes outside these values are
    counted over all texts, as a picture of ordinary prose."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, prose = set(), []
            for text in texts(batch):
                if spans := pattern_spans(decoded := text.decode("utf-8")):
                    found.update((kind, value) for *_, kind, value in spans)
                    text = redact(decoded, [(start, end, " ") for start, end, *_ in spans]).encode("utf-8")
                prose.append(text)
            pairs = np.frombuffer(b" ".join(prose).lower(), np.uint8).astype(np.uint16)
            pairs = np.bincount((pairs[:-1] << 8) | pairs[1:], minlength=1 << 16)
            filled, found = np.flatnonzero(pairs), sorted(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found] + [None] * len(filled), pa.string()),
                 pa.array([f[1] for f in found] + list(map(str, filled.tolist())), pa.string()),
                 pa.array([1] * len(found) + pairs[filled].tolist(), pa.int64())], ["kind", "value", "n"])

    slot = F.when(F.col("kind").isNull(), F.col("value").cast("long")).otherwise(F.pmod("hash", F.lit(SAMPLE_VALUES)))
    rows = (docs.select("text").mapInArrow(label, "kind string, value string, n bigint")
            .withColumn("hash", F.xxhash64("value"))
            .groupBy("kind", slot.alias("slot"))
            .agg(F.min_by("value", "hash").alias("value"), F.sum("n").alias("n")).collect())
    by_kind: dict[str, list[str]] = {}
    prose = np.ones((256, 256))
    for row in rows:
        if row.kind is None:
            prose[divmod(row.slot, 256)] += row.n
        else:
            by_kind.setdefault(row.kind, []).append(row.value)
    prose = np.log10(prose / prose.sum(axis=1, keepdims=True)).astype(np.float32)
    formats = {kind: learn_format(by_kind[kind]) for kind in KINDS if kind in by_kind}
    for automaton in formats.values():
        automaton.prose = prose
    return formats


def learned_spans(formats: dict[str, Automaton], run: str, taken: list[tuple[int, int]]) -> list[Span]:
    """Parts of a run of credential characters that a format accepts, under the likeliest one's kind.

    A part begins and ends at the run's ends or beside separators and leaves out the places ``taken``;
    of parts that overlap, the longest counts."""
    cuts = {0, len(run)}.union(*(m.span() for m in SEPARATOR.finditer(run)))
    fits: dict[tuple[int, int], tuple[float, str]] = {}
    for start in cuts:
        for kind, automaton in formats.items():
            for end, score in automaton.accepted(run, start, cuts):
                fits[start, end] = max(fits.get((start, end), (-math.inf, "")), (score, kind))
    found: list[Span] = []
    free = bytearray(b"1" * len(run))
    for start, end in taken:
        free[start:end] = b"0" * (end - start)
    for start, end in sorted(fits, key=lambda s: (s[0] - s[1], s[0])):
        if b"0" not in free[start:end]:
            free[start:end] = b"0" * (end - start)
            found.append((start, end, fits[start, end][1]))
    return found


def secret_spans(formats: dict[str, Automaton], text: str) -> tuple[list[Span], list[Span]]:
    """(pattern spans, all spans) of a text: the latter with what the learned formats accept between
    the pattern spans."""
    base = [(start, end, kind) for start, end, kind, _ in pattern_spans(text)]
    added = []
    if formats:
        least = min(f.shortest for f in formats.values())
        # spans of one kind follow each other, so each kind's are walked once, together with the runs
        following = {kind: sorted(span[:2] for span in base if span[2] == kind) for kind in KINDS}
        next_of = dict.fromkeys(KINDS, 0)
        for match in re.finditer(f"{CHARACTERS}{{{least},}}", text):
            at, taken = match.start(), []
            for kind, spans in following.items():
                i = next_of[kind]
                while i < len(spans) and spans[i][1] <= at:
                    i += 1
                next_of[kind] = i
                while i < len(spans) and spans[i][0] < match.end():
                    taken.append((max(spans[i][0] - at, 0), min(spans[i][1], match.end()) - at))
                    i += 1
            added += [(at + start, at + end, kind) for start, end, kind in learned_spans(formats, match[0], taken)]
    order = list(KINDS)
    return base, sorted(base + added, key=lambda s: (s[0], order.index(s[2])))


def find_secrets(docs: DataFrame, formats: dict[str, Automaton]) -> DataFrame:
    """Return (doc_id, base, spans) with both lists of :func:`secret_spans` as (start, end, kind) arrays.

    Positions count code points, the end is exclusive. One row per input row; a null or empty text
    has no spans; other columns are not read; an empty table gives no rows."""
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            both = [secret_spans(formats, t.decode("utf-8")) for t in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 *(pa.array([[dict(zip(("start", "end", "kind"), s, strict=True)) for s in b[i]] for b in both], span)
                   for i in (0, 1))], ["doc_id", "base", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    listed = "array<struct<start:int,end:int,kind:string>>"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, base {listed}, spans {listed}")


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by ``[kind]``; overlapping spans become one."""
    parts, at = [], 0
    for start, end, kind in spans:
        if end <= at:
            continue
        parts += [text[at:start], f"[{kind}]" if start >= at else ""]
        at = end
    return "".join(parts) + text[at:]


def redact_secrets(docs: DataFrame, formats: dict[str, Automaton]) -> DataFrame:
    """All rows and columns of ``docs`` with the secrets in ``text`` redacted; null texts stay null.
    A column ``n_chars`` follows the new text."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            new = [t and redact(t, secret_spans(formats, t)[1]) for t in batch.column("text").to_pylist()]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["text"] = pa.array(new, batch.schema.field("text").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)

    cleaned = docs.mapInArrow(clean, docs.schema)
    if "n_chars" not in docs.columns:
        return cleaned
    kind = docs.schema["n_chars"].dataType
    return cleaned.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast(kind))
                              .otherwise(F.col("n_chars")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per kind, where they are, and a digest to compare scans by."""
    docs = read_documents(spark, folder)
    found = find_secrets(docs, learn_formats(docs))

    def listed(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
