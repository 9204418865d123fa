"""Toxicity scores from two class-conditional Kneser-Ney language models.

Toxic expressions are inflected, misspelt and rare, so the models predict the
bytes of a word from the bytes before them rather than whole words. Both
classes have their own counts of the longest byte runs, taken from labelled
documents, and share one backoff distribution: continuation counts over the
distinct runs of the whole corpus. A run that only one class knows well moves
the ratio of the two likelihoods; ordinary text is left near zero.

A text's log-likelihood ratio is normalised by length twice: over the whole text
and over its most toxic passage of a few words, since one insult in a long text
is toxic too. A logistic curve, fitted on labelled documents that the counts
haven't seen, turns both into a score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightledger.llm.hashing import SPACE, mix, slices, utf8
from freightledger.session import stored

ORDER = 6                       # bytes of the longest run: five known, one predicted
BACKOFF_ORDERS = (4, 2)         # lengths of the shared runs below it
LABELLED_DOCUMENTS = 100_000    # labelled documents that class counts and curve are fitted on, at most
PASSAGE = 3                     # words of the passage that is looked at alone
SLICE = 1 << 18


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word byte with the up to five bytes before it in its word, and where it stands.

    The byte itself is the lowest one of a run. A word's first byte follows a 1.
    """
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    space = np.zeros(256, bool)
    space[list(SPACE)] = True
    data = lower[data]
    gap = space[data]
    index = np.arange(len(data))
    first = np.where(np.concatenate([[True], gap[:-1]]), index, 0)[:len(data)]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = begins
    depth = index - np.maximum.accumulate(first)
    runs = data.astype(np.int64)
    wide = runs.copy()
    for back in range(1, ORDER):
        before = np.ones_like(wide)
        before[back:] = wide[:-back]
        before[depth < back] = 0
        before[depth == back - 1] = 1
        runs |= before << (8 * back)
    at = np.flatnonzero(~gap)
    return runs[at], at


def _counts(documents: DataFrame) -> DataFrame:
    """``run, toxic, ordinary`` over documents with a ``toxic`` column of 1, 0 or null."""
    def total(kept):
        keys, where = np.unique(np.concatenate([k for k, _ in kept]), return_inverse=True)
        return keys, np.bincount(where, np.concatenate([c for _, c in kept])).astype(np.int64)

    def run(batches):
        kept, rows = [], 0
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                data, offsets = utf8(part.column("text"))
                runs, at = byte_runs(data, offsets)
                label = part.column("toxic").cast(pa.int64()).fill_null(2).to_numpy(zero_copy_only=False)
                kinds = np.repeat(label, np.diff(offsets))[at]
                keys, counts = np.unique(runs | (kinds << 48), return_counts=True)
                kept.append((keys, counts))
                rows += len(keys)
                if rows > 4_000_000:
                    kept = [total(kept)]
                    rows = 0
        if kept:
            keys, counts = total(kept)
            kinds = keys >> 48
            for start in range(0, len(keys), 100_000):
                end = start + 100_000
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[start:end] & ((1 << 48) - 1)),
                     pa.array(np.where(kinds == 1, counts, 0)[start:end]),
                     pa.array(np.where(kinds == 0, counts, 0)[start:end])], names=["run", "toxic", "ordinary"])

    return (documents.mapInArrow(run, "run bigint, toxic bigint, ordinary bigint")
            .groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def _suffix(run: Column, order: int) -> Column:
    return run.bitwiseAND(F.lit((1 << (8 * order)) - 1))


def _shared_backoff(runs: DataFrame) -> DataFrame:
    """``run, shared``: probability of each run of the longest backoff order.

    A run counts once for each distinct longer run that ends with it.
    """
    discount, lower = 0.75, None
    for order in reversed(BACKOFF_ORDERS):
        longer = min([o for o in (*BACKOFF_ORDERS, ORDER) if o > order])
        counts = (runs.select(_suffix(F.col("run"), longer).alias("longer")).distinct()
                  .groupBy(_suffix(F.col("longer"), order).alias("run")).agg(F.count(F.lit(1)).alias("n")))
        contexts = (counts.groupBy(F.shiftright("run", 8).alias("context"))
                    .agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("kinds")))
        counts = counts.withColumn("context", F.shiftright("run", 8)).join(contexts, "context")
        if lower is None:
            counts = counts.withColumn("below", F.lit(1 / 256))
        else:
            short = BACKOFF_ORDERS[BACKOFF_ORDERS.index(order) + 1]
            counts = (counts.withColumn("short", _suffix(F.col("run"), short))
                      .join(lower.select(F.col("run").alias("short"), F.col("shared").alias("below")), "short"))
        lower = counts.select("run", ((F.col("n") - discount + discount * F.col("kinds") * F.col("below"))
                                      / F.col("all")).alias("shared"))
    return lower


def _ratios(counts: DataFrame) -> DataFrame:
    """``run, ratio``: log of toxic over ordinary probability of each labelled run.

    A run whose lowest byte is 0 stands for all unseen bytes after a known context.
    """
    labelled = counts.where("toxic + ordinary > 0")
    once = labelled.agg(*(F.count_if(F.col(c) == n).alias(f"{c}{n}")
                          for c in ("toxic", "ordinary") for n in (1, 2))).first()
    context = labelled.groupBy(F.shiftright("run", 8).alias("context")).agg(
        *(x for c in ("toxic", "ordinary") for x in
          (F.sum(c).alias(f"{c}_all"), F.count_if(F.col(c) > 0).alias(f"{c}_kinds"))))
    seen = (labelled.withColumn("context", F.shiftright("run", 8)).join(context, "context")
            .withColumn("short", _suffix(F.col("run"), BACKOFF_ORDERS[0]))
            .join(_shared_backoff(counts).select(F.col("run").alias("short"), "shared"), "short"))

    def probability(c: str, count: Column, shared: Column) -> Column:
        discount = (once[f"{c}1"] + 1) / (once[f"{c}1"] + 2 * once[f"{c}2"] + 2)
        known = F.col(f"{c}_all") > 0
        return F.when(known, (F.greatest(count - discount, F.lit(0.0))
                              + discount * F.col(f"{c}_kinds") * shared) / F.col(f"{c}_all")).otherwise(shared)

    def ratio(toxic: Column, ordinary: Column, shared: Column) -> Column:
        return F.ln(probability("toxic", toxic, shared) / probability("ordinary", ordinary, shared))

    zero = F.lit(0)
    return (seen.select("run", ratio(F.col("toxic"), F.col("ordinary"), F.col("shared")).cast("float").alias("ratio"))
            .unionByName(context.select(F.shiftleft("context", 8).alias("run"),
                                        ratio(zero, zero, F.lit(1.0)).cast("float").alias("ratio"))))


class RunTable:
    """Log ratios of byte runs in a hash table that holds all of them.

    It has two to four slots a run, so its size follows from the labelled documents. A run
    whose slot is taken goes to the next free one.
    """

    def __init__(self, runs: np.ndarray, ratios: np.ndarray):
        self.bits = max(4, (2 * len(runs)).bit_length())
        self.keys, self.values = np.zeros(1 << self.bits, np.int64), np.zeros(1 << self.bits, np.float32)
        order = np.lexsort((ratios, runs))  # a run of byte 0 may stand for unseen bytes too
        runs, ratios = runs[order], ratios[order]
        slot = self._slot(runs)
        while len(runs):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = runs[free]
            placed = self.keys[slot] == runs
            self.values[slot[placed]] = ratios[placed]
            runs, ratios, slot = runs[~placed], ratios[~placed], self._next(slot[~placed])

    def _slot(self, runs: np.ndarray) -> np.ndarray:
        return (mix(runs.view(np.uint64)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slot: np.ndarray) -> np.ndarray:
        return (slot + 1) & ((1 << self.bits) - 1)

    def look_up(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ratio of each run, 0 for unknown ones, and the places of those."""
        slot = self._slot(runs)
        keys = self.keys[slot]
        ratio = np.where(keys == runs, self.values[slot], np.float32(0))
        unknown = [np.flatnonzero(keys == 0)]
        left = np.flatnonzero((keys != runs) & (keys != 0))
        slot = slot[left]
        while len(left):
            slot = self._next(slot)
            keys = self.keys[slot]
            found = keys == runs[left]
            ratio[left[found]] = self.values[slot[found]]
            unknown.append(left[keys == 0])
            more = ~found & (keys != 0)
            left, slot = left[more], slot[more]
        return ratio, np.concatenate(unknown)


def _model(ratios: DataFrame) -> RunTable:
    table = ratios.toArrow()  # as many runs as the labelled documents have
    return RunTable(table.column("run").to_numpy(), table.column("ratio").to_numpy())


def _evidence(documents: DataFrame, model) -> DataFrame:
    """``row, doc_id, whole, passage, words``: mean log ratio per word of the whole text and of its worst passage."""
    def run(batches):
        table = model.value
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                data, offsets = utf8(part.column("text"))
                runs, at = byte_runs(data, offsets)
                ratio, unseen = table.look_up(runs)
                ratio[unseen] = table.look_up(runs[unseen] & ~np.int64(255))[0]
                sums = np.concatenate([[0.0], np.cumsum(ratio, dtype=np.float64)])
                starts = np.flatnonzero((runs >> 8) == 1)  # a word's first byte
                words = np.append(sums[starts], sums[-1])
                bounds = np.searchsorted(at[starts], offsets)
                whole, passage = [], []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    whole.append((words[b] - words[a]) / max(1, b - a))
                    span = min(PASSAGE, b - a)
                    passage.append(float((words[a + span:b + 1] - words[a:b + 1 - span]).max()) / PASSAGE if span else 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), pa.array(whole, pa.float64()), pa.array(passage, pa.float64()),
                     pa.array(np.diff(bounds))], names=["row", "doc_id", "whole", "passage", "words"])

    return documents.select("row", "doc_id", "text").mapInArrow(
        run, "row bigint, doc_id bigint, whole double, passage double, words bigint")


def _features(table: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack([np.ones(len(table["whole"])), table["whole"], table["passage"], np.log1p(table["words"])], 1)


def _fit_curve(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a light ridge, by Newton's method."""
    weights, ridge = np.zeros(features.shape[1]), 1e-2 * np.eye(features.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (toxic - chance) - ridge @ weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + ridge
        step = np.linalg.solve(curve, slope)
        weights += step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text", labelled: int = LABELLED_DOCUMENTS,
                   row_column: str | None = None) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``documents``.

    ``labels`` (doc_id, toxic of 1 or 0) says which documents to learn from; rows
    with a null are ignored. Counts of the whole corpus shape the shared backoff.
    At most ``labelled`` labelled documents, chosen by a hash of their id, are
    learnt from. A null or empty text gets the score of a text without
    evidence. Without labels of both classes, every score is 0. If ids may be null
    or repeated, ``row_column`` names a number that the result has as
    ``doc_id`` instead; labels still go by id.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col(row_column or id_column).cast("bigint").alias("row"),
                                 F.col(id_column).cast("bigint").alias("doc_id"),
                                 F.col(text_column).cast("string").alias("text"))
    known = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
             .groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled))
    known = stored(known.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(4)).cast("int")),
                   "toxicity-labels")
    # A quarter of the labelled documents is kept from the counts, to fit the curve on.
    counted = F.broadcast(known.where("fold > 0").select("doc_id", "toxic"))
    counts = stored(_counts(documents.join(counted, "doc_id", "left").select("text", "toxic")), "byte-runs")
    model = spark.sparkContext.broadcast(_model(_ratios(counts)))
    evidence = stored(_evidence(documents, model), "toxic-evidence")

    fitted = evidence.join(F.broadcast(known.where("fold = 0")), "doc_id").drop("row", "doc_id", "fold").limit(labelled).toArrow()
    table = {name: fitted.column(name).to_numpy() for name in fitted.column_names}
    if len(np.unique(table["toxic"])) < 2:
        return evidence.select(F.col("row").alias("doc_id"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    weights = _fit_curve(_features(table), table["toxic"]).tolist()
    logit = (F.lit(weights[0]) + weights[1] * F.col("whole") + weights[2] * F.col("passage")
             + weights[3] * F.log1p("words"))
    score = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), logit))))
    return (evidence.select(F.col("row").alias("doc_id"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
