"""Packing documents into training sequences of a fixed number of tokens.

The number of ways to fill a sequence depends only on lengths, and there are at
most ``capacity`` of those. So the plan is made from the histogram of lengths,
whose size is bounded, and the documents take their places in it in parallel.

The plan follows the linear grouping scheme for bin packing:

1. Large lengths are put in order, cut into groups of equally many documents
   and rounded up to the largest of their group, which leaves few sizes.
2. A linear program over these sizes chooses how often to use each way of
   filling a sequence (columns come from a knapsack).
3. The documents themselves, never longer than their rounded size, take the
   slots. What rounding down left over, and all small documents, go where they
   fit best, the longest first.

What counts as large matters: small documents fill the gaps that rounding
leaves. The plan is made for a few such limits until one is nearly full.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightledger.llm.hashing import slices
from freightledger.llm.tokenizer import Encoder, read_vocabulary
from freightledger.session import stored

SMALL = (1 / 3, 1 / 4, 1 / 16)  # shares of a sequence up to which lengths aren't rounded, as tried
GROUPS = 64         # groups of equally many large documents


def _fill(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill a sequence: its value and the count of each size."""
    best = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        total = best[room - sizes[fits]] + values[fits]
        top = int(total.argmax())
        if total[top] > best[room - 1] + 1e-12:
            best[room], last[room] = total[top], fits[top]
        else:
            best[room] = best[room - 1]
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= int(sizes[last[room]])
    return float(best[capacity]), counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Ways to fill a sequence and how often to use each, by column generation.

    Counts are rounded down, so a few documents of each size may be left over.
    """
    basis = np.diag((capacity // sizes).astype(float))
    cost = np.ones(len(sizes))
    for _ in range(40 * len(sizes)):
        level = np.linalg.solve(basis, demand)
        price = np.linalg.solve(basis.T, cost)
        if price.min() < -1e-9:  # more room than needed for a size
            column, worth = np.zeros(len(sizes)), 0.0
            column[price.argmin()] = -1
        else:
            value, column = _fill(price, sizes, capacity)
            worth = 1.0
            if value <= 1 + 1e-7:
                break
        step = np.linalg.solve(basis, column)
        ratio = np.where(step > 1e-9, np.maximum(level, 0) / np.maximum(step, 1e-9), np.inf)
        leaves = int(ratio.argmin())
        basis[:, leaves], cost[leaves] = column, worth
    level = np.linalg.solve(basis, demand)
    return [(basis[:, j].astype(int), int(level[j] + 1e-6)) for j in range(len(sizes))
            if cost[j] and level[j] >= 1 - 1e-6]


class _Plan:
    """Places for all documents of each length, a row for many alike sequences."""

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.capacity, self.left = capacity, dict(histogram)
        self.next_rank = dict.fromkeys(histogram, 0)
        self.sequences = 0
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.free: list[tuple[int, int, int]] = []  # room, first sequence, sequences

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def put(self, length: int, first: int, count: int, each: int, offset: int, items: int) -> None:
        """``items`` documents of a length go to ``count`` sequences, ``each`` side by side."""
        self.rows.append((length, self.next_rank[length], each, first, offset))
        self.next_rank[length] += items
        self.left[length] -= items

    def close(self, first: int, count: int, used: int) -> None:
        if count and used < self.capacity:
            insort(self.free, (self.capacity - used, first, count))

    def substitute(self, pattern: np.ndarray, count: int, groups: list[list[int]]) -> None:
        """Fill ``count`` sequences of a pattern with real documents of its groups."""
        slots = [group for group, copies in zip(groups, pattern) for _ in range(copies)]
        while count:
            run, used, first = count, 0, self.sequences
            chosen: dict[int, int] = {}
            for group in slots:  # the longest documents left in each group
                length = next((x for x in group if self.left[x] > chosen.get(x, 0)), None)
                if length is not None:
                    chosen[length] = chosen.get(length, 0) + 1
            if not chosen:
                return
            run = min(run, *(self.left[x] // each for x, each in chosen.items()))
            self.open(run)
            for length, each in chosen.items():
                self.put(length, first, run, each, used, run * each)
                used += length * each
            self.close(first, run, used)
            count -= run

    def best_fit(self, length: int) -> None:
        """Put what is left of a length where the least room remains."""
        while items := self.left[length]:
            at = bisect_left(self.free, (length, -1, -1))
            if at == len(self.free):
                each = self.capacity // length
                count = -(-items // each)
                self.free.append((self.capacity, self.open(count), count))
                at = len(self.free) - 1
            room, first, count = self.free.pop(at)
            each = min(room // length, items)
            full = min(count, items // each)
            self.put(length, first, full, each, self.capacity - room, full * each)
            self.close(first, full, self.capacity - room + each * length)
            self.close(first + full, count - full, self.capacity - room)


def _grouped_plan(histogram: dict[int, int], capacity: int, groups: int, small: float) -> _Plan:
    plan = _Plan(histogram, capacity)
    large = sorted((length for length in plan.left if length > small * capacity), reverse=True)
    if large:
        counts = np.array([plan.left[length] for length in large], float)
        middle = np.cumsum(counts) - counts / 2
        group = (middle * groups / counts.sum()).astype(int)
        members = [[large[i] for i in np.flatnonzero(group == g)] for g in np.unique(group)]
        sizes = np.array([m[0] for m in members])
        demand = np.array([sum(plan.left[x] for x in m) for m in members], float)
        for pattern, count in configurations(sizes, demand, capacity):
            plan.substitute(pattern, count, members)
    for length in sorted(plan.left, reverse=True):
        plan.best_fit(length)
    return plan


def packing_plan(histogram: dict[int, int], capacity: int, groups: int = GROUPS) -> tuple[np.ndarray, int]:
    """Rows (length, first rank, side by side, first sequence, offset) and the number of sequences.

    Document ``r`` of its length is found in the last row whose first rank is
    at most ``r``: ``q, s = divmod(r - first rank, side by side)`` puts it in
    sequence ``first + q`` at ``offset + s * length``.
    """
    histogram = {length: count for length, count in histogram.items() if count}
    least = -(-sum(length * count for length, count in histogram.items()) // capacity)
    best = None
    for small in SMALL:
        plan = _grouped_plan(histogram, capacity, groups, small)
        best = plan if best is None or plan.sequences < best.sequences else best
        if best.sequences <= 1.001 * least + 1:
            break
    rows = np.array(best.rows, np.int64).reshape(-1, 5)
    return rows[np.lexsort((rows[:, 1], rows[:, 0]))], best.sequences


def _pieces(documents: DataFrame, capacity: int, vocabulary: tuple[bytes, dict[str, int]]) -> DataFrame:
    """Token pieces of every document, numbered by length within their task."""
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"]
    end = (0).to_bytes(4, "little")

    def run(batches):
        encoder, task, seen = Encoder(*sent.value), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                rows = []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = (encoder.encode(text) if text else b"") + end
                    total = len(ids) // 4
                    start, piece = 0, 0
                    while start < total:
                        length = (total - start) % capacity or capacity
                        crc = zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])
                        rows.append((doc, piece, start, length, crc, task, seen[length]))
                        seen[length] += 1
                        start, piece = start + length, piece + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int32() if name in ("piece", "task") else pa.int64())
                     for name, column in zip(names, zip(*rows))], names=names)

    return documents.mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, "
                                     "ids_crc32 bigint, task int, number bigint")


def pack_documents(documents: DataFrame, capacity: int = 2048, tokenizer_folder: str | None = None,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where the tokens of every document go: one row per piece.

    A document is its token ids and a closing 0; a null text has only that. One
    longer than ``capacity`` is cut into full pieces after a shorter first one.
    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Pieces fill each sequence without gaps from offset 0. Repeated or null ids
    are packed like any others. ``tokenizer_folder`` is read on the driver only.
    """
    spark = documents.sparkSession
    pieces = stored(_pieces(documents.select(F.col(id_column).cast("bigint").alias("doc_id"),
                                             F.col(text_column).cast("string").alias("text")),
                            capacity, read_vocabulary(tokenizer_folder)), "token-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    histogram = {row["length"]: row["pieces"] for row in  # at most ``capacity`` rows
                 by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).toLocalIterator()}
    plan, _ = packing_plan(histogram, capacity)
    sent = spark.sparkContext.broadcast(plan)
    before = by_task.selectExpr(
        "length", "task", "sum(pieces) OVER (PARTITION BY length ORDER BY task) - pieces AS earlier")

    def place(batches):
        rows = sent.value
        most = int(rows[:, 1].max(initial=0)) + 1
        keys = rows[:, 0].astype(object) * most + rows[:, 1] if most > 1 << 50 else rows[:, 0] * most + rows[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = rows[np.searchsorted(keys, length * most + np.minimum(rank, most - 1), "right") - 1]
            across, beside = np.divmod(rank - row[:, 1], row[:, 2])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(row[:, 3] + across), pa.array(row[:, 4] + beside * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return (pieces.join(before, ["length", "task"])
            .selectExpr("doc_id", "piece", "start", "length", "ids_crc32", "earlier + number AS rank")
            .mapInArrow(place, "doc_id bigint, piece int, start bigint, length bigint, "
                               "ids_crc32 bigint, sequence_id bigint, offset bigint"))
