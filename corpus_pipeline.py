"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists (name, function) pairs. Each function takes the session, the
documents its predecessor kept and the table folder, and returns a table; all
but the last return documents with unchanged columns. ``run`` writes each
result to the shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightledger.llm.contamination import find_benchmark_passages
from freightledger.llm.line_dedup import remove_repeated_lines
from freightledger.llm.packing import pack_documents
from freightledger.llm.queries import held_out
from freightledger.llm.shingle_join import near_duplicate_groups
from freightledger.llm.toxicity import score_toxicity
from freightledger.session import stored


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key ``__row`` of id and text, as ids may be null or repeated.

    It suits decisions that follow from the text, which are the same for equal rows.
    """
    return docs.withColumn("__row", F.xxhash64("doc_id", "text"))


def _without(keyed: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose ``__row`` isn't a ``doc_id`` of ``rows``."""
    return keyed.join(rows.select(F.col("doc_id").alias("__row")), "__row", "left_anti").drop("__row")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the toxicity model rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    keyed = _keyed(docs)
    return _without(keyed, score_toxicity(keyed, labels, row_column="__row").where("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat earlier ones; a document of which nothing is left goes."""
    cut = remove_repeated_lines(docs)
    emptied = (F.col("removed_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cut.where(~F.coalesce(emptied, F.lit(False))).withColumn(
        "n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    ).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the smallest id, or one without id if none has any."""
    # Equal rows must be told apart here, so each gets a number that is stored.
    numbered = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    groups = stored(near_duplicate_groups(numbered, id_column="__row").select("doc_id", "component_id"), "groups")
    ids = numbered.select(F.col("__row").alias("doc_id"), F.col("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "doc_id"))
    kept = groups.join(ids, "doc_id").groupBy("component_id").agg(first.alias("first")).select("first.doc_id")
    return _without(numbered, groups.join(kept, "doc_id", "left_anti"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    keyed = _keyed(docs)
    return _without(keyed, find_benchmark_passages(keyed, benchmark, near=None, id_column="__row").where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
