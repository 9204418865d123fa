"""Removing repeated lines by an exact set-similarity join.

A line is the set of its distinct runs of five words, its tokens; a shorter line
is one token. The tokens of all lines are put in one order, rare ones first. Two lines with a
Jaccard similarity of ``s`` must share a token among the first
``n - ceil(s * n) + 1`` of each (prefix filter), have sizes within a factor of
``s`` (length filter), and have enough tokens left after the shared one
(positional filter). Pairs that pass are verified on the whole sets.

Copies collapse to one entry first. A line that matches the earliest line of one
of its groups is decided at once; only the others meet further members, so a
line with thousands of variants isn't compared pair by pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightledger.llm.hashing import SPACE, mix, run_hashes, slices, utf8, word_hashes
from freightledger.llm.sketch import cells, chunks, crowding, empty_sketch
from freightledger.session import stored

FILTER_BITS = 23    # bits of the filter that picks the lines to read again
SLICE = 1 << 18
RUN = 5             # neighbouring words that make a token
TOKEN_BITS = 42     # bits of a token's hash that groups are formed by; the rest number the lines of a slice


class Lines:
    """The distinct tokens of all lines in a batch of texts, as flat arrays.

    ``tokens[bounds[i]:bounds[i + 1]]`` belong to line ``i``, which is line
    ``number[i]`` of text ``text[i]``. They are cut to ``TOKEN_BITS``, enough to
    find partners by; ``whole()`` gives all bits, by which lines are compared.
    Lines without words are left out.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        breaks = np.flatnonzero(data == 10) + 1
        starts = np.sort(np.concatenate([offsets[:-1], breaks]), kind="stable")
        text = np.searchsorted(offsets[1:], starts, "right")
        text = np.where(starts == offsets[-1], len(offsets) - 2, text)
        words, bounds = word_hashes(data, np.append(starts, len(data)), SPACE)
        count = np.diff(bounds)
        some = np.flatnonzero(count)
        self.text = text[some]
        self.number = (np.searchsorted(breaks, starts[some], "right")
                       - np.searchsorted(breaks, offsets[self.text], "right"))
        count = count[some]
        last = np.cumsum(count)
        place = np.arange(len(words)) - np.repeat(last - count, count)
        length = np.repeat(np.minimum(count, RUN), count)
        keep = np.flatnonzero(place <= np.repeat(count, count) - length)
        tokens, length = np.zeros(len(keep), np.uint64), length[keep]
        for size in np.unique(length):  # a short line is one token
            chosen = length == size
            tokens[chosen] = run_hashes(words, int(size))[keep[chosen]] ^ np.uint64(size)
        line = np.repeat(np.arange(len(some)), count)[keep]
        self._tokens, self._bounds = tokens, np.searchsorted(line, np.arange(len(some) + 1))
        tokens = tokens >> np.uint64(64 - TOKEN_BITS)
        if len(some) <= 1 << (64 - TOKEN_BITS):
            # One number holds line and token, so that a plain sort orders both.
            both = np.sort((line.astype(np.uint64) << np.uint64(TOKEN_BITS)) | tokens)
            line, tokens = (both >> np.uint64(TOKEN_BITS)).astype(np.int64), both & np.uint64((1 << TOKEN_BITS) - 1)
        else:  # one text of millions of lines
            order = np.lexsort((tokens, line))
            line, tokens = line[order], tokens[order]
        new = np.ones(len(line), bool)
        new[1:] = (line[1:] != line[:-1]) | (tokens[1:] != tokens[:-1])
        self.line, self.tokens = line[new], tokens[new] << np.uint64(64 - TOKEN_BITS)
        self.bounds = np.searchsorted(self.line, np.arange(len(some) + 1))

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def whole(self) -> list[bytes]:
        """The whole hashes of each line's tokens, in reading order."""
        ends = self._bounds.tolist()
        return [self._tokens[a:b].tobytes() for a, b in zip(ends, ends[1:])]

    def fingerprints(self) -> np.ndarray:
        if not len(self.tokens):
            return np.zeros(0, np.int64)
        sums = np.add.reduceat(mix(self._tokens), self._bounds[:-1])
        return mix(sums + np.diff(self._bounds).astype(np.uint64)).view(np.int64)

    def signatures(self) -> tuple[np.ndarray, np.ndarray]:
        """128 bits per line, of which each token flips one."""
        if not len(self.tokens):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        place = self.tokens >> np.uint64(64 - TOKEN_BITS)
        bit = np.uint64(1) << (place & np.uint64(63))
        upper = (place & np.uint64(64)) > 0
        return tuple(np.bitwise_xor.reduceat(np.where(half, bit, np.uint64(0)), self.bounds[:-1]).view(np.int64)
                     for half in (~upper, upper))


def _describe(documents: DataFrame) -> DataFrame:
    """``key, doc_id, number, entry, low, high`` of every line, and the token counts of each task in chunks."""
    arrow = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("number", pa.int64()),
                       ("entry", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("chunk", pa.int32()), ("counts", pa.binary())])

    def run(batches):
        counts = empty_sketch()
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                lines = Lines(*utf8(part.column("text")))
                counts += np.bincount(cells(lines.tokens), minlength=len(counts))
                rows = pa.array(lines.text)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(rows), part.column("doc_id").take(rows), pa.array(lines.number),
                     pa.array(lines.fingerprints()), *map(pa.array, lines.signatures()),
                     pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.binary())], schema=arrow)
        yield pa.RecordBatch.from_pylist(chunks(counts), schema=arrow)

    return documents.mapInArrow(
        run, "key bigint, doc_id bigint, number bigint, entry bigint, low bigint, high bigint, "
             "chunk int, counts binary")


def _prefixes(documents: DataFrame, percent: int, sent) -> DataFrame:
    """``token, entry, size, place``: the first tokens of every line, once per task and set."""
    def run(batches):
        levels, seen = sent.value, np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                lines = Lines(*utf8(part.column("text")))
                entries, sizes = lines.fingerprints(), lines.sizes()
                _, fresh = np.unique(entries, return_index=True)
                fresh = fresh[~np.isin(entries[fresh], seen)]
                seen = np.concatenate([seen, entries[fresh]])
                chosen = np.zeros(len(entries), bool)
                chosen[fresh] = True
                keep = chosen[lines.line]
                tokens, line = lines.tokens[keep], lines.line[keep]
                level = levels[cells(tokens)]
                if level.any():  # tokens are in order already, apart from their levels
                    order = np.argsort(line * 64 + level, kind="stable")
                    tokens, line = tokens[order], line[order]
                place = np.arange(len(line)) - np.searchsorted(line, line, "left")
                first = place <= sizes[line] - -(-percent * sizes[line] // 100)
                line = line[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tokens[first].view(np.int64)), pa.array(entries[line]),
                     pa.array(sizes[line].astype(np.int32)), pa.array(place[first].astype(np.int32))],
                    names=["token", "entry", "size", "place"])

    return documents.select("text").mapInArrow(run, "token bigint, entry bigint, size int, place int")


def _passes(percent: int, a: str, b: str) -> Column:
    """Length and positional filter for two entries that share a token.

    A third one compares signatures: they differ in no more bits than the sets in tokens.
    """
    x, y, i, j = (F.col(f"{side}.{name}") for name in ("size", "place") for side in (a, b))
    most = F.least(i, j) + F.least(x - i, y - j)  # shared before the token, and from it on
    apart = sum(F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in ("low", "high"))
    return ((100 * x >= percent * y) & (100 * y >= percent * x)
            & ((100 + percent) * most >= percent * (x + y))
            & ((100 + percent) * apart <= (100 - percent) * (x + y)))


def _matches(pairs: DataFrame, documents: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """The pairs (earlier, later) of entries whose whole token sets are similar enough.

    Reads again only the documents where these lines stand first.
    """
    spark = pairs.sparkSession
    wanted = stored(pairs.select(F.explode(F.array("earlier", "later")).alias("entry")).distinct()
                    .join(entries.select("entry", "at.key"), "entry"), "line-entries")
    packed = (wanted.select(F.col("key").bitwiseAND((1 << FILTER_BITS) - 1).alias("slot"))
              .groupBy(F.shiftright("slot", 3).cast("int").alias("byte"))
              .agg(F.expr("bit_or(shiftleft(1, cast(slot & 7 AS int)))").alias("bits"))).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)  # as many rows at most
    bits[packed.column("byte").to_numpy()] = packed.column("bits").to_numpy().astype(np.uint8)
    sent = spark.sparkContext.broadcast(bits)

    def read(batches):
        chosen = sent.value
        for batch in batches:
            slot = batch.column("key").to_numpy() & ((1 << FILTER_BITS) - 1)
            batch = batch.filter(pa.array((chosen[slot >> 3] >> (slot & 7)) & 1 == 1))
            for part in slices(batch, "text", SLICE):
                lines = Lines(*utf8(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(lines.text)), pa.array(lines.fingerprints()),
                     pa.array(lines.whole(), pa.binary())],
                    names=["key", "entry", "tokens"])

    sets = stored(documents.select("key", "text").mapInArrow(read, "key bigint, entry bigint, tokens binary")
                  .join(wanted, ["key", "entry"]).groupBy("entry").agg(F.first("tokens").alias("tokens")), "line-tokens")

    def compare(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.unique(np.frombuffer(side.as_buffer(), np.uint64)) for side in (left, right))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["earlier", "later"])

    return (pairs.join(sets.select(F.col("entry").alias("earlier"), F.col("tokens").alias("left")), "earlier")
            .join(sets.select(F.col("entry").alias("later"), F.col("tokens").alias("right")), "later")
            .select("earlier", "later", "left", "right")
            .mapInArrow(compare, "earlier bigint, later bigint"))


def remove_repeated_lines(documents: DataFrame, percent: int = 80, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """The given rows with repeated lines taken out of the text, and ``removed_lines``.

    Lines end at a line feed. A line goes if an earlier one, in the order of id
    and place, has a Jaccard similarity of at least ``percent`` / 100 over runs of
    five words (A-Z as a-z; a shorter line is one run). Lines are judged on the
    input, so a removed line still counts as earlier. Lines without words stay.
    Null ids come last. An empty table gives no rows. Rows with equal id and text are one document and keep the
    same lines. A null text stays null. Other columns are untouched.
    """
    removed_name = "removed_lines"
    base = documents.drop(removed_name)
    key = F.xxhash64(F.col(id_column).cast("bigint"), F.col(text_column).cast("string"))
    texts = documents.select(key.alias("key"), F.col(id_column).cast("bigint").alias("doc_id"),
                             F.col(text_column).cast("string").alias("text"))
    described = stored(_describe(texts), "lines")
    lines = described.where("chunk IS NULL").select(
        "entry", "low", "high", F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), "key", "number").alias("at"))
    entries = stored(lines.groupBy("entry").agg(F.min("at").alias("at"), F.first("low").alias("low"),
                                                  F.first("high").alias("high")), "line-firsts")
    levels = documents.sparkSession.sparkContext.broadcast(crowding(described.where("chunk IS NOT NULL")))

    # One shuffle by token tells which tokens several lines share. Copies of a line
    # share many tokens: groups with the same members are one, known by a checksum.
    token = Window.partitionBy("token")
    grouped = (_prefixes(texts, percent, levels)
               .withColumn("least", F.min("entry").over(token)).withColumn("most", F.max("entry").over(token))
               .withColumn("members", F.sum(F.xxhash64("entry").bitwiseAND((1 << 38) - 1)).over(token))
               .where("least < most").groupBy("members", "entry")
               .agg(F.min("place").alias("place"), F.first("size").alias("size")))
    members = stored(grouped.join(entries, "entry"), "line-groups")
    fields = ["entry", "size", "place", "low", "high"]
    earliest = members.groupBy("members").agg(
        F.min(F.struct("at", *fields)).alias("pivot"))
    member = F.struct("at", *fields).alias("member")
    first_pairs = (members.select("members", member).join(earliest, "members")
                   .where((F.col("pivot.entry") != F.col("member.entry")) & _passes(percent, "pivot", "member"))
                   .select(F.col("pivot.entry").alias("earlier"), F.col("member.entry").alias("later")).distinct())
    repeated = stored(_matches(stored(first_pairs, "line-pairs"), texts, entries, percent)
                      .select(F.col("later").alias("entry")).distinct(), "line-matches")

    # Lines that the earliest one of their groups doesn't match meet all earlier members.
    open_lines = (members.join(repeated, "entry", "left_anti")
                  .join(earliest.select("members", F.col("pivot.entry").alias("first")), "members")
                  .where("entry != first").select("members", member))
    others = members.select("members", F.struct("at", *fields).alias("other"))
    more_pairs = (open_lines.join(others, "members")
                  .where((F.col("other.at") < F.col("member.at")) & _passes(percent, "other", "member"))
                  .select(F.col("other.entry").alias("earlier"), F.col("member.entry").alias("later")).distinct())
    more = _matches(stored(more_pairs, "more-line-pairs"), texts, entries, percent).select(F.col("later").alias("entry"))
    repeated = repeated.unionByName(more).distinct().withColumn("repeated", F.lit(True))

    gone = (lines.select("entry", "at").join(entries.select("entry", F.col("at").alias("first")), "entry").join(repeated, "entry", "left")
            .where("repeated OR at > first")
            .groupBy(F.col("at.key").alias("__key"))
            .agg(F.collect_set(F.col("at.number").cast("int")).alias("__gone")))
    kept = F.filter(F.split(F.col(text_column), "\n", -1), lambda _, i: ~F.array_contains("__gone", i))
    return (base.withColumn("__key", key).join(gone, "__key", "left")
            .withColumn(text_column, F.when(F.col("__gone").isNull(), F.col(text_column))
                        .otherwise(F.array_join(kept, "\n")))
            .withColumn(removed_name, F.coalesce(F.size("__gone"), F.lit(0)))
            .select(*base.columns, removed_name))
