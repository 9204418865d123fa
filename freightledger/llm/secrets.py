"""Credentials in texts, by fixed patterns and by formats learnt from them.

The patterns find credentials that are named or have a well-known shape. What they
find are labelled examples of formats. For each kind, a probabilistic automaton is
inferred from them: the examples form a prefix tree, and states whose futures look
statistically alike are merged. Every other token that is as long as a credential may be is then
scored by how much more likely these automata make it than those learnt from ordinary
tokens: one each from numbers, short and long ones, as numbers and long ones are rare.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections import defaultdict
from functools import lru_cache
from math import log, sqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightledger.llm.hashing import slices

KINDS = ("assign", "access", "hex", "inferred")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LETTER = re.compile("[A-Za-z]")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
# Quick tests that a text may hold a match at all.
_HINTS = (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]", r"AKIA[A-Z0-9]{12}",
          r"[0-9a-f]{32}")

EXAMPLES = 400      # examples of each kind that an automaton is inferred from, at most
LONGEST = 1_000     # characters of an example; longer credentials are scored, but not learnt from
LONG = 20           # characters from which an ordinary token counts as long
CONFIDENCE = 0.01   # chance of keeping apart two states that are alike
LEAST_ODDS = log(1e6)   # log of how much likelier a token must be as a credential


_CLASSES = str.maketrans("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
                         "d" * 10 + "h" * 6 + "l" * 20 + "u" * 26)


def symbols(token: str) -> str:
    """The token with each letter and digit replaced by its class."""
    return token.translate(_CLASSES)


_CLASS_SIZES = {"d": 10, "h": 6, "l": 20, "u": 26}


class Automaton:
    """A probabilistic automaton inferred by merging compatible states of a prefix tree."""

    def __init__(self, examples: list[str]):
        self.visits, self.ends, self.next = [0], [0], [{}]
        self.counts: list[dict[str, int]] = [defaultdict(int)]
        for example in sorted(examples):
            state = 0
            self.visits[0] += 1
            for symbol in symbols(example):
                self.counts[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.visits)
                    self.visits.append(0)
                    self.ends.append(0)
                    self.next.append({})
                    self.counts.append(defaultdict(int))
                state = self.next[state][symbol]
                self.visits[state] += 1
            self.ends[state] += 1
        self._merge_states()

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        bound = sqrt(0.5 * log(2 / CONFIDENCE)) * (1 / sqrt(n) + 1 / sqrt(m))
        return abs(a / n - b / m) > bound

    def _compatible(self, one: int, other: int) -> bool:
        """Whether both states, and those that follow, end and go on alike."""
        work = [(one, other)]
        while work:
            p, q = work.pop()
            n, m = self.visits[p], self.visits[q]
            if self._differ(self.ends[p], n, self.ends[q], m):
                return False
            for symbol in self.next[p].keys() | self.next[q].keys():
                if self._differ(self.counts[p].get(symbol, 0), n, self.counts[q].get(symbol, 0), m):
                    return False
                if symbol in self.next[p] and symbol in self.next[q]:
                    work.append((self.next[p][symbol], self.next[q][symbol]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a tree state and its subtree to another state."""
        work = [(into, state)]
        while work:
            p, q = work.pop()
            self.visits[p] += self.visits[q]
            self.ends[p] += self.ends[q]
            for symbol, target in self.next[q].items():
                self.counts[p][symbol] += self.counts[q][symbol]
                if symbol in self.next[p]:
                    work.append((self.next[p][symbol], target))
                else:
                    self.next[p][symbol] = target

    def _merge_states(self) -> None:
        kept = [0]
        border = [(0, symbol) for symbol in sorted(self.next[0])]
        while border:
            parent, symbol = border.pop(0)
            state = self.next[parent][symbol]
            if state in kept:
                continue
            match = next((other for other in kept if self._compatible(other, state)), None)
            if match is None:
                kept.append(state)
                border += [(state, s) for s in sorted(self.next[state])]
            else:
                self.next[parent][symbol] = match
                self._fold(match, state)
                border += [(match, s) for s in sorted(self.next[match]) if self.next[match][s] not in kept]

    def log_likelihood(self, shape: str) -> float:
        """Of a token with these ``symbols`` and its end; unseen steps have a small chance and restart."""
        state, total = 0, 0.0
        for symbol in shape:
            total += log((self.counts[state].get(symbol, 0) + 0.01) / (self.visits[state] + 1))
            total -= log(_CLASS_SIZES.get(symbol, 1))
            state = self.next[state].get(symbol, 0)
        return total + log((self.ends[state] + 0.01) / (self.visits[state] + 1))


def known_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and credential of what the patterns match, in order."""
    found = [("assign", m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(kind, m.start(), m.end(), m[0]) for kind, pattern in (("access", _ACCESS), ("hex", _HEX))
              for m in pattern.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def other_tokens(text: str, spans: list[tuple[str, int, int, str]]) -> list[tuple[int, int, str]]:
    """Start, end and characters of the tokens that no span, given by start, overlaps."""
    found, i, taken = [], 0, 0
    for match in _TOKEN.finditer(text):
        start, end = match.span()
        while i < len(spans) and spans[i][1] < end:
            taken = max(taken, spans[i][2])
            i += 1
        if taken <= start:
            found.append((start, end, match[0]))
    return found


def _texts(batches):
    """Each part of a batch, with its texts and what the patterns match in them."""
    for batch in batches:
        for part in slices(batch, "text", 4 << 20):
            column = part.column("text")
            hints = [pc.fill_null(pc.match_substring_regex(column, hint), False) for hint in _HINTS]
            some = pc.or_(pc.or_(hints[0], hints[1]), hints[2]).to_pylist()
            texts = [text or "" for text in column.to_pylist()]
            yield part, texts, [known_spans(text) if hint else [] for text, hint in zip(texts, some)]


def _first(values: set[str]) -> set[str]:
    """The examples that come first in an order which has nothing to do with their look."""
    return set(heapq.nsmallest(EXAMPLES, values, key=lambda value: (zlib.crc32(value.encode()), value)))


def _ordinary_kind(token: str) -> str:
    if not _LETTER.search(token):
        return "number"
    return "long" if len(token) >= LONG else "short"


def _examples(documents: DataFrame) -> dict[str, list[str]]:
    """Up to ``EXAMPLES`` different credentials of each kind, and of ordinary tokens."""
    def run(batches):
        chosen = defaultdict(set)
        for _, texts, known in _texts(batches):
            for text, spans in zip(texts, known):
                for kind, _, _, value in spans:
                    chosen[kind].add(value)
                for _, _, token in other_tokens(text, spans):
                    chosen[_ordinary_kind(token)].add(token)
            for kind, values in chosen.items():
                chosen[kind] = _first({value for value in values if len(value) <= LONGEST})
        rows = [(kind, value) for kind, values in chosen.items() for value in values]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.string()) for i in (0, 1)],
                                         names=["kind", "value"])

    order = Window.partitionBy("kind").orderBy(F.crc32(F.col("value").cast("binary")), "value")
    rows = (documents.select("text").mapInArrow(run, "kind string, value string").distinct()
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= EXAMPLES).collect())
    found = defaultdict(list)
    for row in rows:
        found[row["kind"]].append(row["value"])
    return found


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, known, inferred`` for every row: arrays of (kind, start, end) in order.

    Spans count code points, ends excluded. ``known`` holds what the patterns
    match, each kind on its own. ``inferred`` holds other tokens of 8 characters
    or more, as short as a named credential may be, that look like these credentials.
    Automata are inferred from at most ``EXAMPLES`` different examples of a kind, chosen by
    checksum from the whole corpus. Without known credentials or ordinary tokens nothing is
    inferred. Null and empty texts have no spans, equal texts have equal ones, and
    an empty table gives no rows. Other columns are ignored.
    """
    documents = documents.select(F.col(id_column).cast("bigint").alias("doc_id"),
                                 F.col(text_column).cast("string").alias("text"))
    examples = _examples(documents)
    formats = [Automaton(examples[kind]) for kind in KINDS if examples[kind]]
    ordinary = [Automaton(examples[kind]) for kind in ("number", "short", "long") if examples[kind]]
    spans = "array<struct<kind:string,start:int,end:int>>"
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches):
        def score(shape: str) -> bool:
            return (max(a.log_likelihood(shape) for a in formats)
                    - max(a.log_likelihood(shape) for a in ordinary)) > LEAST_ODDS

        known_shapes = lru_cache(1 << 18)(score)

        def suspicious(token: str) -> bool:
            return (known_shapes if len(token) <= 64 else score)(symbols(token))

        for part, texts, known in _texts(batches):
            inferred = [[("inferred", start, end) for start, end, token in other_tokens(text, taken)
                         if suspicious(token)] if formats and ordinary else []
                        for text, taken in zip(texts, known)]
            lists = [pa.array([[dict(zip(("kind", "start", "end"), span)) for span in row] for row in rows], arrow)
                     for rows in (known, inferred)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *lists], names=["doc_id", "known", "inferred"])

    return documents.mapInArrow(run, f"doc_id bigint, known {spans}, inferred {spans}")
