"""Cutting byte strings that already stand earlier in the corpus.

A byte goes if a string of ``length`` bytes over it also starts earlier: in a
document with a smaller id, or earlier in the same one.

1. Every such string is known by its smallest 32-byte piece (its anchor), so equal
   strings have equal anchors, and neighbouring strings mostly share one. The
   strings around one anchor are one *stretch* of a document.
2. Stretches with equal anchors meet. An exact copy of an earlier stretch goes as a
   whole; that settles nearly all repeats.
3. Different stretches around one anchor may still share strings. Their text goes
   into a Burrows-Wheeler transform. Breadth-first backward extension of its
   intervals gives the common prefixes of neighbouring suffixes by increasing
   length and stops at ``length``: boundaries without a value by then separate
   suffixes that agree for at least as long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightledger.llm.hashing import _BASE, _BYTE_CODES, mix, powers, slices, utf8
from freightledger.llm.keys import possibly_among, surely_outside
from freightledger.session import stored

ANCHOR = 32         # bytes of an anchor
SLICE = 1 << 18
BLOCK = 1 << 17     # bytes of stretches that share a transform, or one anchor's


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, text number, start and end of every stretch."""
    n, none = len(data), np.zeros(0, np.int64)
    if n < length:
        return none, none, none, none, none
    scale = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * scale[:n], out=sums[1:])
    back = np.uint64(pow(int(_BASE), -n, 1 << 64))

    def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * scale[n - starts] * back)

    places = np.arange(n - ANCHOR + 1)
    pieces = hashes(places, places + ANCHOR)
    least, at, width = pieces, places, 1
    span = length - ANCHOR + 1
    while width < span:  # smallest piece, and the first such, of ever wider windows
        step = min(width, span - width)
        right = least[step:] < least[:-step]
        at = np.where(right, at[step:], at[:-step])
        least = np.where(right, least[step:], least[:-step])
        width += step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(at)]
    whole = np.flatnonzero(np.arange(len(at)) + length <= offsets[text + 1])
    if not len(whole):
        return none, none, none, none, none
    new = np.ones(len(whole), bool)
    new[1:] = (at[whole[1:]] != at[whole[:-1]]) | (text[whole[1:]] != text[whole[:-1]])
    first = np.flatnonzero(new)
    start, end = whole[first], whole[np.append(first[1:], len(whole)) - 1] + length
    owner = text[start]
    return (pieces[at[start]].view(np.int64), (hashes(start, end) + (end - start).astype(np.uint64)).view(np.int64),
            owner, start - offsets[owner], end - offsets[owner])


def _suffixes(text: np.ndarray, length: int) -> np.ndarray:
    """Places of the text in the order of what follows, as far as ``length`` bytes matter."""
    n, known = len(text), 7
    rank = np.zeros(n, np.int64)
    for i in range(known):
        rank = (rank << 8) | np.roll(text, -i)
    while True:
        order = np.argsort(rank)
        ordered = rank[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if known >= length or rank[order[-1]] == n - 1:
            return order
        rank = rank * n + np.roll(rank, -known)
        known *= 2


def long_common_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of a cyclic text, and whether each suffix shares ``length`` bytes with the one before."""
    order = _suffixes(text, length)
    last = text[order - 1]  # the transform
    n = len(text)
    letters, counts = np.unique(last, return_counts=True)
    before = np.cumsum(counts) - counts
    where = [np.flatnonzero(last == letter) for letter in letters]
    longer = np.empty(n, np.int64)  # row of each suffix with the letter before it
    longer[np.concatenate(where)] = np.arange(n)
    begins = np.repeat(letters, counts)
    open_ends = np.ones(n + 1, bool)
    open_ends[[0, n]] = False
    low, high = np.array([0]), np.array([n])
    for _ in range(length):  # each round finds the common prefixes one byte longer
        one = high - low == 1  # a single row has a single letter before it
        a = longer[low[one]]
        lows, highs = [a], [a + 1]
        low, high = low[~one], high[~one]
        width = high - low
        if width.sum() < len(letters) * len(low):  # narrow intervals: look at their rows
            number = np.repeat(np.arange(len(low)), width)
            rows = np.arange(len(number)) + np.repeat(low - np.cumsum(width) + width, width)
            found = np.sort(number * n + longer[rows])
            number, found = np.divmod(found, n)
            cut = np.flatnonzero((number[1:] != number[:-1]) | (begins[found[1:]] != begins[found[:-1]])) + 1
            lows.append(found[np.append(0, cut)] if len(found) else found)
            highs.append(found[np.append(cut, len(found)) - 1] + 1 if len(found) else found)
        else:  # wide ones: search for each letter
            for first, places in zip(before, where):
                a, b = first + places.searchsorted(low), first + places.searchsorted(high)
                lows.append(a[a < b])
                highs.append(b[a < b])
        low, high = np.concatenate(lows), np.concatenate(highs)
        fresh = open_ends[high] | ((low == 0) & (high == n))
        low, high = low[fresh], high[fresh]
        open_ends[high] = False
        if not len(low):
            break
    return order, open_ends[:n]


def repeated_starts(texts: list[bytes], length: int, ranks: list[int] | None = None, rows: list[int] | None = None
                    ) -> list[tuple[int, int]]:
    """(text, start) of all strings of ``length`` bytes that stand earlier too.

    Earlier is a text of smaller rank, or one before in the same row. By default
    all texts are one row. Texts must be in the order of rank and row.
    """
    sizes = np.array([len(text) + 1 for text in texts])
    ranks, rows = (np.zeros(len(texts), np.int64) if given is None else np.array(given, np.int64) for given in (ranks, rows))
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    order, same = long_common_prefixes(joined, length)
    owner = np.repeat(np.arange(len(texts)), sizes)
    start = np.arange(len(joined)) - (np.cumsum(sizes) - sizes)[owner]
    group = np.cumsum(~same)
    inside = (start + length < sizes[owner])[order]  # strings that end in their own text
    order, group = order[inside], group[inside]
    by_place = np.lexsort((order, group))
    order, group = order[by_place], group[by_place]
    rank, row = ranks[owner[order]], rows[owner[order]]
    new = np.ones(len(order), bool)
    new[1:] = group[1:] != group[:-1]
    least = rank[np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else rank
    again = np.zeros(len(order), bool)
    again[1:] = ~new[1:] & (row[1:] == row[:-1])
    later = np.flatnonzero((rank > least) | again)
    return list(zip(owner[order[later]].tolist(), start[order[later]].tolist()))


def _covered(starts: list[int], length: int) -> list[tuple[int, int]]:
    spans: list[list[int]] = []
    for start in sorted(starts):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], start + length)
        else:
            spans.append([start, start + length])
    return [(a, b) for a, b in spans]


def _shared_strings(contexts: DataFrame, length: int) -> DataFrame:
    """``key, start, end`` of what earlier stretches of the same anchor hold too."""
    def flush(block: list[tuple]) -> pa.RecordBatch:
        # Rows stored twice bring the same stretches twice.
        block = sorted({row[:4]: row for row in block}.values(), key=lambda row: row[1:4])
        starts: dict[int, list[int]] = {}
        for text, start in repeated_starts([row[4] for row in block], length, [row[1] for row in block], [row[2] for row in block]):
            starts.setdefault(text, []).append(start)
        rows = [(block[i][2], block[i][3] + a, block[i][3] + b) for i, s in starts.items() for a, b in _covered(s, length)]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.int64()) for i in range(3)],
                                          names=["key", "start", "end"])

    def run(batches):
        block, size, anchor = [], 0, None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= BLOCK and row[0] != anchor:
                    yield flush(block)
                    block, size = [], 0
                anchor = row[0]
                block.append(row)
                size += len(row[4])
        if block:
            yield flush(block)

    return (contexts.repartition("anchor").sortWithinPartitions("anchor")
            .select("anchor", "doc", "key", "start", "bytes").mapInArrow(run, "key bigint, start bigint, end bigint"))


def cut_repeated_strings(documents: DataFrame, length: int = 100, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row; ``kept`` is the rest as bytes.

    Texts are UTF-8 bytes and judged as they came in; a null is empty. Repeats
    never cross documents but may overlap. A null id comes last. No row is earlier
    than another with the same id or than another without one, so rows stored twice keep what
    a single one would. An empty table gives no rows. Other columns are ignored.
    """
    text = F.col(text_column).cast("string")
    documents = documents.select(F.col(id_column).alias("doc_id"), text.alias("text"),
                                 F.coalesce(F.col(id_column).cast("bigint"), F.lit((1 << 63) - 1)).alias("doc"),
                                 F.xxhash64(F.col(id_column), text).alias("key"))

    def scan(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                anchor, content, owner, start, end = stretches(*utf8(part.column("text")), length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(content), *(part.column(c).take(pa.array(owner)) for c in ("doc", "key")),
                     pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
                    names=["anchor", "content", "doc", "key", "start", "end"])

    anchor, copies = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content").orderBy("doc", "key", "start")
    earlier = (F.first("doc").over(copies) < F.col("doc")) | ((F.lag("key").over(copies) == F.col("key"))
                                                              & (F.lag("start").over(copies) < F.col("start")))
    met = stored(documents.select("doc", "key", "text").mapInArrow(
        scan, "anchor bigint, content bigint, doc bigint, key bigint, start int, end int")
        .withColumn("mixed", F.min("content").over(anchor) < F.max("content").over(anchor))
        .withColumn("copy", F.coalesce(earlier, F.lit(False))).where("mixed OR copy").drop("content"), "stretches")
    copied = met.where("copy").select("key", F.col("start").cast("bigint").alias("start"), F.col("end").cast("bigint").alias("end"))

    wanted = (met.where("NOT copy").groupBy("key")
              .agg(F.collect_list(F.struct("anchor", "start", "end")).alias("stretches")))
    contexts = (documents.select("doc", "key", F.encode("text", "UTF-8").alias("data")).join(wanted, "key")
                .select("doc", "key", "data", F.explode("stretches").alias("s"))
                .select("s.anchor", "doc", "key", F.col("s.start").cast("bigint").alias("start"), F.expr("substring(data, int(s.start + 1), int(s.end - s.start))")
                        .alias("bytes")))
    removed = stored(copied.unionByName(_shared_strings(contexts, length)).groupBy("key")
                     .agg(F.collect_list(F.struct("start", "end")).alias("spans")), "removed-strings")

    def cut(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, kept, at, runs = (text or "").encode(), [], 0, 0
                for span in sorted(spans or [], key=lambda s: (s["start"], s["end"])):
                    runs += span["start"] > at or not runs
                    if span["start"] > at:
                        kept.append(data[at:span["start"]])
                    at = max(at, span["end"])
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(kept), runs, kept))
            columns = [pa.array([row[i] for row in rows], pa.int64() if i < 3 else pa.binary()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    # Only texts that may lose something are shuffled.
    columns = ["doc_id", "text", "spans"]
    whole = surely_outside(documents, "key", removed).withColumn("spans", F.lit(None).cast(removed.schema["spans"].dataType))
    return (possibly_among(documents, "key", removed).join(removed, "key", "left").select(columns).unionByName(whole.select(columns))
            .mapInArrow(cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
