"""Jobs of (spark, table folder) over the operators of this subpackage."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightledger.llm import (clusters, contamination, line_dedup, packing, pseudonyms, repeated_strings, secrets, shingle_join,
                               source_audit, token_files, toxicity, vector_index)
from freightledger.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return shingle_join.near_duplicate_groups(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def held_out() -> Column:
    """Whether a document is kept for measuring accuracy: a fifth of all ids, by checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones that aren't held out."""
    scores = toxicity.score_toxicity(_table(spark, folder, "documents"),
                                     _table(spark, folder, "labels").where(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in all documents."""
    found = contamination.find_benchmark_passages(_table(spark, folder, "documents"),
                                                  _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").alias("n_near_items"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return vector_index.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents: counts by kind, and where they stand."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    order = F.transform("known", lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, secrets.KINDS)), s["kind"]).alias("place"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    more = F.transform("inferred", lambda s: F.struct(
        s["start"].alias("start"), F.lit(len(secrets.KINDS)).cast("bigint").alias("place"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", *map(number, ("assign", "access", "hex")), F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat(order, more))).alias("spans"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms for personal data.

    The key comes from ``spark.freightledger.pseudonym.key``. Without that setting a new
    one is drawn, so pseudonyms are linked within this run only and nobody can undo them.
    """
    key = spark.conf.get("spark.freightledger.pseudonym.key", "").encode() or os.urandom(32)
    return pseudonyms.pseudonymise(_table(spark, folder, "documents"), key)


def unrepeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without strings of 100 bytes that stand earlier."""
    cut = repeated_strings.cut_repeated_strings(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token files and read back: place, length and checksum of their ids."""
    files = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), files,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the wording of each source stands from the others, over all documents."""
    return source_audit.audit_sources(_table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 40 clusters after five rounds."""
    return clusters.cluster_vectors(_table(spark, folder, "embeddings"))
