"""Benchmark passages in training documents, by a positional inverted index.

Every stretch of ``window`` benchmark words is looked up through its two rarest
terms, so the index needs the postings (document, position) of those terms only.
A posting minus the term's offset in the window says where the window would
begin; windows whose two lists agree on a beginning are phrase candidates, and
those whose beginnings lie close together are proximity matches. Candidates are
compared word by word before they count. Terms that no document has rule out the
phrase only; for proximity the rarest of the others stand in. All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightledger.llm.keys import possibly_among
from freightledger.session import stored

WINDOW = 10
NEAR = 8                    # words that two terms of a window may have moved apart in a proximity match
BROADCAST_TERMS = 1_000_000  # benchmark terms up to which they are sent to all scans, about 50 MB
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(lowered: Column) -> Column:
    """Words of a text that is in lower case: runs of 0-9, a-z and all non-ASCII characters."""
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def _folded(text: Column) -> Column:
    """Text in lower case, the same for a letter wherever it stands: the final sigma is as any other."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _checked(terms: DataFrame) -> DataFrame:
    """Ask for a broadcast if the terms are few enough; otherwise both sides shuffle."""
    return F.broadcast(terms) if terms.limit(BROADCAST_TERMS + 1).count() <= BROADCAST_TERMS else terms


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``window_id, words, items``: the distinct stretches of the benchmark and the items they are from."""
    words = words_of(F.translate(F.col("text").cast("string"), _UPPER, _LOWER))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all_words") - window + 1, F.lit(1)))
    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"), words.alias("all_words"))
            .where(F.size("all_words") > 0)
            .select("item_id", "all_words", F.explode(starts).alias("start"))
            .groupBy(F.slice("all_words", F.col("start"), F.lit(window)).alias("words"))
            .agg(F.collect_set("item_id").alias("items"))
            .withColumn("window_id", F.xxhash64(F.array_join("words", " "))))


def _close(begins: DataFrame, near: int) -> DataFrame:
    """``key, window_id`` where beginnings by both lists are at most ``near`` apart, or by the only list.

    Beginnings meet in their own stretch of ``near`` and the next one, so any two
    that close share a stretch. Its outermost ones tell, however many there are.
    """
    width = max(near, 1)
    stretch = F.floor(F.col("begin") / width)

    def edge(of, number: int, later: int) -> Column:
        return of(F.when((F.col("list") == number) & (F.col("later") == later), F.col("begin")))

    return (begins.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))
            .groupBy("key", "window_id", (stretch + F.col("later")).alias("stretch"))
            .agg(F.first("lists").alias("lists"),
                 *(edge(F.min, i, 0).alias(f"own{i}") for i in (0, 1)),
                 *(edge(F.max, i, 1).alias(f"before{i}") for i in (0, 1)))
            .where(f"""lists = 1 AND own0 IS NOT NULL OR own0 IS NOT NULL AND own1 IS NOT NULL
                       OR own0 - before1 <= {near} OR own1 - before0 <= {near}""")
            .select("key", "window_id").distinct())


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, near: int | None = NEAR,
                            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's id with ``n_words, n_hit, items, near_items``.

    A document word is hit if it stands inside a whole benchmark window; an item
    shorter than a window is one. ``items`` are the ids, as sorted strings, of
    the items with such windows. ``near_items`` are those of which the two rarest
    terms of a window, of those that any document has, stand as far apart as in
    the window or up to ``near`` words more or less; a window of one term is near
    wherever that stands. Without ``near`` only whole windows are searched and
    ``near_items`` are empty. Only A-Z are compared as a-z. Null
    texts have no words. An item without an id makes hits but isn't listed. Rows
    with equal id and text get equal results. Without documents there are no rows,
    without a benchmark no hits. Other columns are ignored.
    """
    text = F.col(text_column).cast("string")
    documents = documents.select(F.col(id_column).alias("doc_id"), text.alias("text"),
                                 F.xxhash64(F.col(id_column), text).alias("key"))
    windows = stored(benchmark_windows(benchmark, window), "benchmark-windows")
    # Lower case in full may join more words than A-Z alone; the comparison at the end is exact.
    terms = windows.select("window_id", F.posexplode(F.transform("words", _folded)).alias("offset", "term"))
    tokens = documents.select("key", words_of(_folded(F.col("text"))).alias("words"))

    known = _checked(terms.select("term").distinct())
    frequency = (tokens.select(F.explode("words").alias("term")).join(known, "term")
                 .groupBy("term").agg(F.count(F.lit(1)).alias("count")))
    # Each term once: two places of one term would both be met by a single word.
    ranked = (terms.groupBy("window_id", "term").agg(F.min("offset").alias("offset")).join(frequency, "term", "left")
              .groupBy("window_id").agg(F.least(F.count(F.lit(1)), F.lit(2)).cast("int").alias("lists"),
                                        (F.count("count") == F.count(F.lit(1))).alias("whole"),
                                        F.array_sort(F.collect_list(F.when(F.col("count").isNotNull(), F.struct(
                                            "count", "offset", "term")))).alias("ranked"))
              .where(F.size("ranked") >= F.col("lists")))
    if near is None:
        ranked = ranked.where("whole")
    rarest = stored(ranked.select("window_id", "lists", "whole", F.posexplode(F.slice("ranked", 1, 2)).alias("list", "rare"))
                    .select("window_id", "lists", "whole", "list", "rare.offset", F.xxhash64("rare.term").alias("term")),
                    "rarest-terms")

    postings = stored(tokens.select("key", F.posexplode("words").alias("position", "word"))
                      .select("key", "position", F.xxhash64("word").alias("term"))
                      .join(_checked(rarest.select("term").distinct()), "term"), "postings")
    begins = postings.join(rarest, "term").select(
        "key", "window_id", "lists", "whole", "list", (F.col("position") - F.col("offset")).alias("begin"))
    agree = F.bit_or(F.col("list") + 1) == F.first("lists") * 2 - 1  # lists 0 and 1 give bits 1 and 2
    candidates = stored(begins.where("whole AND begin >= 0").groupBy("key", "window_id", "begin").agg(agree.alias("agree"))
                        .where("agree").select("key", "window_id", "begin"), "phrase-candidates")

    # Only texts with candidates are shuffled and compared word by word.
    compared = (possibly_among(documents, "key", candidates).select("key", "text").join(
        candidates.join(windows.select("window_id", "words", "items"), "window_id")
        .groupBy("key").agg(F.collect_list(F.struct("begin", "words", "items")).alias("candidates")), "key")
        .select("key", "candidates", words_of(F.translate("text", _UPPER, _LOWER)).alias("exact")))
    matches = F.filter("candidates", lambda c: F.slice(F.col("exact"), c["begin"] + 1, F.size(c["words"])) == c["words"])
    covered = F.array_distinct(F.flatten(F.transform(
        "matches", lambda m: F.sequence(m["begin"], m["begin"] + F.size(m["words"]) - 1))))
    found = (compared.select("key", matches.alias("matches")).where(F.size("matches") > 0).dropDuplicates(["key"])
             .select("key", F.size(covered).cast("bigint").alias("n_hit"),
                     F.array_sort(F.array_distinct(F.flatten(F.transform("matches", lambda m: m["items"])))).alias("items")))

    none = F.array().cast("array<string>")
    result = (documents.select("doc_id", "key", F.coalesce(F.size(words_of(F.lower("text"))), F.lit(0)).cast("bigint").alias("n_words"))
              .join(found, "key", "left"))
    if near is None:
        result = result.withColumn("near_items", none)
    else:
        close = (_close(begins, near).join(windows.select("window_id", "items"), "window_id")
                 .select("key", F.explode("items").alias("item"))
                 .groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("near_items")))
        result = result.join(close, "key", "left")
    return result.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                         F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
