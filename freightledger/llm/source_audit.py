"""How far the wording of each source stands from the others of its language.

1. Copies of a text count once: a source's copies are a number beside the text, so
   each different text is tokenized a single time.
2. Tokenizing tasks add up, per language, source and term, in how many documents
   the term stands and how often. Only these sums are shuffled.
3. Groups are compared by their smoothed term shares. Nearly all terms are absent
   from nearly all groups, where the share is one constant per group. A pair's sum
   is written down for two groups without terms, and then corrected by the terms
   that either of them has.

All arithmetic is on integers, so results do not depend on the order of addition.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightledger.session import stored

SCALE = 1_000_000_000
HELD_TERMS = 300_000    # sums that a task holds before it passes them on
TERM_BLOCK = 1 << 14    # term rows compared at once
_LETTERS = bytes(b if 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _term_counts(texts: DataFrame) -> DataFrame:
    """``lang, source, term, docs, count`` from ``lang, text, sources``, added up per task as far as they fit."""
    fields = [("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("docs", pa.int64()), ("count", pa.int64())]

    def rows(sums: dict) -> pa.RecordBatch:
        keys, values = list(sums), list(sums.values())
        return pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
             pa.array([k[2] for k in keys], pa.binary()).cast(pa.string()),
             pa.array([v[0] for v in values], pa.int64()), pa.array([v[1] for v in values], pa.int64())],
            schema=pa.schema(fields))

    def run(batches):
        sums: dict[tuple, list[int]] = {}
        for batch in batches:
            for lang, sources, text in zip(batch.column("lang").to_pylist(), batch.column("sources").to_pylist(),
                                           batch.column("text")):
                terms = Counter(text.as_py().encode().lower().translate(_LETTERS).split())
                for source in sources:
                    copies = source["copies"]
                    for term, count in terms.items():
                        sum_ = sums.get(key := (lang, source["source"], term))
                        if sum_ is None:
                            sums[key] = [copies, copies * count]
                        else:
                            sum_[0] += copies
                            sum_[1] += copies * count
                    if len(sums) >= HELD_TERMS:
                        yield rows(sums)
                        sums = {}
        yield rows(sums)

    return texts.mapInArrow(run, "lang string, source string, term string, docs bigint, count bigint")


def _share(count: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed share of a term in billionths, from 1."""
    scaled = (count.cast("decimal(20,0)") + 2) * F.lit(SCALE).cast("decimal(10,0)")
    return F.when(n_terms > 0, F.call_function("div", scaled, (total + 2 * n_terms).cast("decimal(20,0)")) + 1)


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _apart_np(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _pair_corrections(shares: DataFrame) -> DataFrame:
    """``lang, source, item, value``: what the terms of either group add to a pair of groups without terms.

    ``shares`` has a row per term with the groups that hold it: ``lang, bases`` (the
    share of an absent term in every group of the language) and ``places, shares``.
    """
    def run(batches):
        sums: dict[str, tuple[list, np.ndarray]] = {}
        for batch in batches:
            for part in (batch.slice(at, TERM_BLOCK) for at in range(0, batch.num_rows, TERM_BLOCK)):
                langs = part.column("lang").to_pylist()
                for lang in dict.fromkeys(langs):
                    rows = part.filter(pa.array([other == lang for other in langs]))
                    names, base = rows.column("names")[0].as_py(), np.array(rows.column("bases")[0].as_py(), np.int64)
                    total = sums.setdefault(lang, (names, np.zeros((len(names), len(names)), np.int64)))[1]
                    places, shares = rows.column("places"), rows.column("shares")
                    term = np.repeat(np.arange(rows.num_rows), np.diff(places.offsets.to_numpy()))
                    place, share = places.flatten().to_numpy().astype(np.int64), shares.flatten().to_numpy()
                    starts = np.searchsorted(term, np.arange(rows.num_rows + 1))
                    for own in np.unique(place):
                        mine = np.flatnonzero(place == own)
                        # This group's terms against groups without them ...
                        shared_values, often = np.unique(share[mine], return_counts=True)
                        alone = (_apart_np(shared_values[:, None], base[None, :]) * often[:, None]).sum(0)
                        none = _apart_np(base[own], base) * len(mine)
                        total[own] += alone - none
                        total[:, own] += alone - none
                        # ... and the terms that another group has too, which were counted from both sides.
                        sizes = starts[term[mine] + 1] - starts[term[mine]]
                        other = np.repeat(starts[term[mine]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                        p, q, at = np.repeat(share[mine], sizes), share[other], place[other]
                        both = (_apart_np(p, q) - _apart_np(p, base[at]) - _apart_np(np.full_like(q, base[own]), q)
                                + _apart_np(base[own], base[at]))
                        np.add.at(total[own], at, both)
        for lang, (names, total) in sums.items():
            one, two = (index.ravel() for index in np.indices(total.shape))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * total.size, pa.string()), pa.array(names, pa.string()).take(pa.array(one)),
                 pa.array(names, pa.string()).take(pa.array(two)), pa.array(total.ravel())],
                names=["lang", "source", "item", "value"])

    return shares.mapInArrow(run, "lang string, source string, item string, value bigint")


def audit_sources(documents: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every group of documents with equal lang and source.

    Terms are runs of letters and non-ASCII characters, A-Z as a-z; those in at
    least ``least_documents`` documents of a language count. A group's share of a
    term is smoothed and in billionths; two shares p and q stand
    ``(p - q)**2 / (p + q)`` apart, rounded down. Part ``pair`` ranks the other
    sources of the language by the sum over all terms, the farthest first; part
    ``term`` lists the ``top_terms`` terms that the group has more often than its
    language as a whole. Null columns read as empty. Repeated rows count as often as they
    stand there; an empty table gives no rows. Other columns are ignored.
    """
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    key = F.sha2("text", 256).alias("key")
    copies = (texts.groupBy("lang", key, "source").agg(F.count(F.lit(1)).alias("copies"))
              .groupBy("lang", "key").agg(F.collect_list(F.struct("source", "copies")).alias("sources")))
    different = texts.groupBy("lang", key).agg(F.first("text").alias("text")).join(copies, ["lang", "key"])
    counts = stored(_term_counts(different.select("lang", "text", "sources"))
                    .groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count")),
                    "term-counts")

    kept = (counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count"))
            .where(F.col("docs") >= least_documents).select("lang", "term", "lang_count"))
    counts = stored(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "count", "lang_count"), "kept-terms")
    sizes = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = stored(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
                    .na.fill(0).withColumn("base", _share(F.lit(0), F.col("total"), F.col("n_terms"))), "groups")

    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("count"), F.col("total"), F.col("n_terms")).alias("p"),
        _share(F.col("lang_count"), F.col("lang_total"), F.col("n_terms")).alias("q"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                          _apart(F.col("p"), F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms))

    named = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "base"))).alias("groups"))
    held = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p")).alias("held")).join(named, "lang")
            .select("lang", F.col("groups.source").alias("names"), F.col("groups.base").alias("bases"),
                    F.transform("held", lambda h: F.array_position("groups.source", h["source"]) - 1).alias("places"),
                    F.col("held.p").alias("shares")))
    corrections = _pair_corrections(held).groupBy("lang", "source", "item").agg(F.sum("value").alias("more"))
    bare = groups.join(named, "lang").select("lang", "source", "n_terms", "base", F.explode("groups").alias("other")).select(
        "lang", "source", F.col("other.source").alias("item"),
        F.coalesce(F.col("n_terms") * _apart(F.col("base"), F.col("other.base")), F.lit(0)).alias("value"))
    pairs = (bare.where("source != item").join(corrections, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (F.col("value") + F.coalesce("more", F.lit(0))).alias("value"))
             .withColumn("rank", F.row_number().over(by_value)))
    return pairs.unionByName(terms)
