"""Exact Jaccard join of documents over word shingles, by pivots and regions.

Jaccard distance is a metric, so documents can be joined region by region: a
pivot document draws its neighbours into a Voronoi region, and the triangle
inequality says how far beyond the border a partner may lie. Unrelated texts
all stand at distance 1 from each other, where no window separates them, so
the first regions come from shared shingles, and distances are used inside.

1. Every text becomes the set of its distinct shingles. Equal sets become one
   entry. Shingles are ordered by how crowded their cell of a counting sketch
   is, then by hash. Two sets with a Jaccard similarity of ``s`` share one of
   the first ``n - ceil(s * n) + 1`` shingles of each: these span the regions.
2. In each region the member that stands in most regions is the pivot. Exact
   distances to it give links; regions whose members are all linked are done.
3. What is left is split by pivots again, recursively, on the *profile* of each
   set: its shingle counts in slices of the hash range. Merging elements
   never increases Jaccard distance, so profile distances keep every true pair
   inside the windows. Surviving pairs are verified on the whole sets.

No link is lost, and no group is expanded into all its pairs: only members that
no pivot has linked yet are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightledger.llm.hashing import SPACE, mix, run_hashes, slices, utf8, word_hashes
from freightledger.llm.sketch import cells, chunks, crowding, empty_sketch, prefix_length
from freightledger.operators.graph import connected_components
from freightledger.session import stored

SLICES = 256            # slices of the hash range in a profile
FULL = 255              # count in a slice from which on it is no longer exact
COARSE = 64             # slices compared first
BLOCK = 2048            # region members compared in one task
LEAF = 64               # region members compared directly, without another pivot
FINE = 2048             # slices of the profile that long sets are compared by first
TASK_ROWS = 20_000      # region members handled together
FILTER_BITS = 23        # bits of the filter that picks the texts to read again


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int, separators: bytes = SPACE
                 ) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer words is one shingle; one without words has none.
    """
    hashes, bounds = word_hashes(data, offsets, separators)
    runs = run_hashes(hashes, words)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= words:
            yield np.unique(runs[start:end - words + 1])
        elif end > start:
            yield run_hashes(hashes[start:end], end - start) ^ np.uint64(end - start)
        else:
            yield np.zeros(0, np.uint64)


def _fingerprint(shingles: np.ndarray) -> int:
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _profile(shingles: np.ndarray) -> bytes:
    slot = (shingles >> np.uint64(30)).astype(np.int64) & (SLICES - 1)
    return np.bincount(slot, minlength=SLICES).clip(max=FULL).astype(np.uint8).tobytes()


def _describe(documents: DataFrame, words: int) -> DataFrame:
    """One row per document with its set's size, fingerprint and profile, and
    per task the sketch counts in chunks (rows with a ``chunk``)."""
    schema = "doc_id bigint, n bigint, entry bigint, profile binary, chunk int, counts binary"
    arrow = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("entry", pa.int64()),
                       ("profile", pa.binary()), ("chunk", pa.int32()), ("counts", pa.binary())])

    def run(batches):
        counts = empty_sketch()
        for batch in batches:
            for part in slices(batch, "text", 1 << 18):
                sets = list(shingle_sets(*utf8(part.column("text")), words))
                np.add.at(counts, cells(np.concatenate(sets)), 1)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_fingerprint(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([_profile(s) if len(s) else None for s in sets], pa.binary()),
                    pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())], schema=arrow)
        yield pa.RecordBatch.from_pylist(chunks(counts), schema=arrow)

    return documents.mapInArrow(run, schema)


def _region_entries(documents: DataFrame, words: int, percent: int, sent) -> DataFrame:
    """(region, entry) for the first shingles of every set, once per task and set."""
    def run(batches):
        levels, seen = sent.value, set()
        for batch in batches:
            regions, entries, sizes = [], [], []
            for part in slices(batch, "text", 1 << 18):
                for shingles in shingle_sets(*utf8(part.column("text")), words):
                    entry = _fingerprint(shingles)
                    if not len(shingles) or entry in seen:
                        continue
                    seen.add(entry)
                    keep = prefix_length(len(shingles), percent)
                    level = levels[cells(shingles)]
                    if level.any():
                        shingles = shingles[np.argsort(level, kind="stable")]
                    regions.append(shingles[:keep])
                    entries.append(entry)
                    sizes.append(min(keep, len(shingles)))
            if regions:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(regions).view(np.int64)),
                     pa.array(np.repeat(np.array(entries, np.int64), sizes))], names=["region", "entry"])

    return documents.select("text").mapInArrow(run, "region bigint, entry bigint")


def _verified(pairs: DataFrame, documents: DataFrame, entries: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of entries whose whole shingle sets are similar enough.

    Reads again only the texts of documents that stand in a pair.
    """
    spark = pairs.sparkSession
    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("entry")).distinct()
              .join(entries.select("entry", "doc_id"), "entry"))
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    slots = wanted.select(F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS)).alias("slot"))
    packed = (slots.groupBy(F.floor(F.col("slot") / 8).cast("int").alias("byte"))
              .agg(F.expr("bit_or(shiftleft(1, cast(slot % 8 AS int)))").alias("bits")))
    table = packed.toPandas()  # at most 2**FILTER_BITS / 8 rows
    bits[table["byte"].to_numpy(np.int64)] = table["bits"].to_numpy(np.int64).astype(np.uint8)
    sent = spark.sparkContext.broadcast(bits)

    def read(batches):
        chosen = sent.value
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            batch = batch.filter(pa.array((chosen[slot >> 3] >> (slot & 7)) & 1 == 1))
            for part in slices(batch, "text", 1 << 18):
                sets = list(shingle_sets(*utf8(part.column("text")), words))
                fine = [np.minimum(np.bincount((s >> np.uint64(30)).astype(np.int64) & (FINE - 1), minlength=FINE), 255)
                        .astype(np.uint8).tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary()),
                     pa.array(fine, pa.binary()), pa.array([len(s) for s in sets], pa.int64())],
                    names=["doc_id", "shingles", "fine", "n"])

    sets = stored(documents.select("doc_id", "text",
                                   F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS)).alias("slot"))
                  .mapInArrow(read, "doc_id bigint, shingles binary, fine binary, n bigint")
                  .join(wanted, "doc_id").select("entry", "shingles", "fine", "n"), "shingle-sets")

    def beside(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            own = [F.col(c).alias(f"{side}_{c}") for c in columns]
            pairs = pairs.join(sets.select(F.col("entry").alias(side), *own), side)
        return pairs.select("a", "b", *(f"{side}_{c}" for c in columns for side in ("a", "b")))

    def roughly(batches):
        for batch in batches:
            keep = []
            for left, right, n, m in zip(*(batch.column(c) for c in ("a_fine", "b_fine", "a_n", "b_n"))):
                x, y = (np.frombuffer(side.as_buffer(), np.uint8).astype(np.int16) for side in (left, right))
                keep.append(int(np.abs(x - y).sum()) * (100 + percent) <= (100 - percent) * (n.as_py() + m.as_py()))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    pairs = stored(beside(pairs, "fine", "n").mapInArrow(roughly, "a bigint, b bigint"), "likely-pairs")

    def compare(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("a_shingles"), batch.column("b_shingles")):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    return beside(pairs, "shingles").mapInArrow(compare, "a bigint, b bigint")


def _may_link(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether profiles (rows of ``left`` against rows of ``right``) allow the similarity."""
    apart = np.abs(left[:, None, :] - right[None, :, :]).sum(2, dtype=np.int64)
    total = left.sum(1, dtype=np.int64)[:, None] + right.sum(1, dtype=np.int64)[None, :]
    # |x ^ y| = (1 - s) |x | y| and |x| + |y| = (1 + s) |x | y|
    return apart * (100 + percent) <= (100 - percent) * total


def _pairs_may_link(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """The same for profiles side by side. Those of very long texts may link with any."""
    full = (left == FULL).any(1) | (right == FULL).any(1)
    apart = np.abs(left - right).sum(1, dtype=np.int64)
    return full | (apart * (100 + percent) <= (100 - percent) * (left.sum(1, dtype=np.int64) + right.sum(1, dtype=np.int64)))


def _profile_distance(profiles: np.ndarray, pivot: np.ndarray) -> np.ndarray:
    shared = np.minimum(profiles, pivot).sum(1, dtype=np.float64)
    return 1 - shared / np.maximum(profiles, pivot).sum(1, dtype=np.float64)


def join_region(profiles: np.ndarray, labels: np.ndarray, percent: int) -> set[tuple[int, int]]:
    """Pairs of positions with different labels that may be similar enough.

    Recursive Voronoi join: members go to the nearest of a few pivots, border
    members also to each region within twice the joining distance of their own.
    """
    reach, found = 1 - percent / 100 + 1e-9, set()
    coarse = profiles.reshape(len(profiles), COARSE, -1).sum(2)
    full = (profiles == FULL).any(1)  # no distances for these
    work = [np.arange(len(labels))]
    while work:
        rows = work.pop()
        if len(rows) < 2 or (labels[rows] == labels[rows[0]]).all():
            continue
        cells = []
        if len(rows) > LEAF and not full[rows].any():
            pivots = rows[np.linspace(0, len(rows) - 1, 4).astype(int)]
            apart = np.stack([_profile_distance(profiles[rows], profiles[p]) for p in pivots], 1)
            nearest = apart.min(1)
            cells = [rows[apart[:, j] <= nearest + 2 * reach] for j in range(len(pivots))
                     if (apart.argmin(1) == j).any()]
        if cells and sum(len(c) ** 2 for c in cells) < 0.8 * len(rows) ** 2:
            work += cells
            continue
        for start in range(0, len(rows), LEAF):  # the windows hold nearly all: compare in blocks
            some = rows[start:start + LEAF]
            rest = rows[start:]
            near = (_may_link(coarse[some], coarse[rest], percent) | full[some][:, None] | full[rest]) & (labels[some][:, None] != labels[rest])
            i, j = np.nonzero(near)
            for at in range(0, len(i), TASK_ROWS):
                left, right = some[i[at:at + TASK_ROWS]], rest[j[at:at + TASK_ROWS]]
                near = _pairs_may_link(profiles[left], profiles[right], percent)
                found.update((min(p, q), max(p, q)) for p, q in zip(left[near].tolist(), right[near].tolist()))
    return found


def _region_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs that may link, from regions whose members have several labels."""
    sizes = (members.groupBy("region")
             .agg(F.count(F.lit(1)).alias("size"), F.min("label").alias("low"), F.max("label").alias("high"))
             .where("low < high").select("region", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    # A region too large for one task is dealt into blocks, and each pair of blocks is joined.
    own = F.pmod(F.xxhash64("entry"), F.col("blocks")).cast("int")
    dealt = (members.join(sizes, "region").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("region", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
                     "entry", "label", "profile"))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["region", "one", "two", "entry"], ignore_index=True)
        profiles = np.frombuffer(b"".join(group["profile"]), np.uint8).reshape(-1, SLICES)
        entries, labels = group["entry"].to_numpy(), group["label"].to_numpy()
        keys = group[["region", "one", "two"]].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        pairs: set[tuple[int, int]] = set()
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(group)]):
            found = join_region(profiles[start:end].astype(np.int32), labels[start:end], percent)
            pairs.update((int(entries[start + i]), int(entries[start + j])) for i, j in found)
        return pd.DataFrame(sorted(pairs), columns=["a", "b"], dtype=np.int64)

    dealt = stored(dealt, "region-blocks")
    tasks = -(-dealt.count() // TASK_ROWS)
    return (dealt.groupBy(F.pmod(F.xxhash64("region", "one", "two"), F.lit(max(1, tasks))))
            .applyInPandas(join, "a bigint, b bigint").distinct())


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Two texts link when their sets of distinct ``words``-word shingles (A-Z as
    a-z, words cut at ASCII white space) have a Jaccard similarity of at least
    ``percent`` / 100. ``component_id`` is the smallest id reachable by links.
    Texts that are null or without words have no shingles and link with nothing;
    their component is their own id. A null id never names a component of
    others. Other columns are ignored.
    """
    documents = documents.select(F.col(id_column).cast("bigint").alias("doc_id"),
                                 F.col(text_column).cast("string").alias("text"))
    spark = documents.sparkSession
    described = stored(_describe(documents, words), "shingle-profiles")
    rows = described.where("chunk IS NULL").select("doc_id", "n", "entry", "profile")
    entries = (rows.where("entry IS NOT NULL").groupBy("entry")
               .agg(F.min("doc_id").alias("doc_id"), F.first("profile").alias("profile")))
    levels = spark.sparkContext.broadcast(crowding(described.where("chunk IS NOT NULL")))

    # One shuffle tells which shingles several sets share. Copies of a text share many:
    # regions with the same members are one, known by a checksum.
    shingle = Window.partitionBy("region")
    members = stored(_region_entries(documents, words, percent, levels)
                     .withColumn("least", F.min("entry").over(shingle)).withColumn("most", F.max("entry").over(shingle))
                     .withColumn("members", F.sum(F.xxhash64("entry").bitwiseAND((1 << 38) - 1)).over(shingle))
                     .where("least < most").select(F.col("members").alias("region"), "entry").distinct(), "regions")

    degree = members.groupBy("entry").agg(F.count(F.lit(1)).alias("degree"))
    members = stored(members.join(degree, "entry").join(entries, "entry"), "region-members")
    pivots = members.groupBy("region").agg(
        F.max_by(F.struct("entry", "profile"), F.struct("degree", "entry")).alias("pivot"))
    near_pivot = (members.join(pivots, "region").where(F.col("entry") != F.col("pivot.entry"))
                  .select(F.col("pivot.entry").alias("a"), F.col("entry").alias("b"),
                          F.col("pivot.profile").alias("left"), F.col("profile").alias("right"))
                  .dropDuplicates(["a", "b"]))

    def possible(batches):
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SLICES)
                           .astype(np.int32) for c in ("left", "right"))
            yield batch.filter(pa.array(_pairs_may_link(left, right, percent))).select(["a", "b"])

    pairs = stored(near_pivot.mapInArrow(possible, "a bigint, b bigint"), "pivot-pairs")
    links = stored(_verified(pairs, documents, entries, words, percent), "pivot-links")
    labels = _components(links)

    labelled = (members.join(labels, "entry", "left")
                .withColumn("label", F.coalesce("label", "entry")))
    crossing = stored(_region_pairs(labelled, percent), "crossing-pairs")
    more = _verified(crossing, documents, entries, words, percent)
    labels = _components(stored(links.unionByName(more), "links"))

    grouped = rows.join(labels, "entry", "left").withColumn("label", F.coalesce("label", "entry"))
    smallest = grouped.where("entry IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return (grouped.join(smallest, "label", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("smallest", "doc_id").alias("component_id")))


def _components(links: DataFrame) -> DataFrame:
    """``entry, label`` of every entry that has a link."""
    both = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    edges = both.unionByName(both.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    nodes = edges.select(F.col("src").alias("node")).distinct()
    return connected_components(nodes, edges).withColumnRenamed("node", "entry")
