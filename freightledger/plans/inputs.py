"""Inputs shared by the jobs: visible raw rows and curated lines of a warehouse.

A warehouse built by ``plans.warehouse`` holds a published curated table
next to a fingerprint of the load ledger it was built from (how many SUCCESS
events, and the latest one). While the ledger still has that fingerprint the
published table is current, and jobs read its 36 narrow columns instead of
re-curating the 244-cell raw arrays, which are most of the raw table's bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightledger.operators.loads import visible_rows
from freightledger.operators.silver import curate
from freightledger.sources import storage
from freightledger.sources.tables import read_table, writable_root

# Where each raw row becomes many: tasks per core that the rows are dealt to, and
# how many neighbouring rows of a load go to the same task.
TASKS_PER_CORE = 4
ROWS_TOGETHER = 10

CURATED_TABLE = "silver/curated_lines.parquet"
LEDGER_MARK = "silver/curated_lines.ledger.parquet"


def visible(spark: SparkSession, root) -> DataFrame:
    """Raw rows of successful loads in the warehouse at ``root``."""
    return visible_rows(read_table(spark, root, "invoice_row"),
                        read_table(spark, root, "load_event"))


def spread(rows: DataFrame) -> DataFrame:
    """Raw rows dealt evenly over a few tasks per core.

    A scan makes tasks by the compressed size of its files, which is small next
    to the cells that the rows become: a few more files than cores would make
    most cores wait for the last ones, and a single file keeps one core busy.
    Neighbouring rows of a load stay together, so that a file written from them
    holds few different ids and packs well.
    """
    tasks = TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(tasks, "load_event_id", F.floor(F.col("row_number") / ROWS_TOGETHER))


def ledger_fingerprint(events: DataFrame) -> DataFrame:
    """One row: the number of SUCCESS events and the latest one's time."""
    success = events.where(F.col("status") == "SUCCESS")
    return success.agg(F.count(F.lit(1)).alias("success_events"),
                       F.max("recorded_at").alias("last_success_at"))


def mark_curated(spark: SparkSession, root, fingerprint: DataFrame) -> None:
    """Record the ledger fingerprint, taken before curation, that the published
    curated table covers at least."""
    fingerprint.write.mode("overwrite").parquet(
        f"{writable_root(root)}/{LEDGER_MARK}")


def published_curated(spark: SparkSession, root) -> DataFrame | None:
    """The published curated table when it matches the current ledger."""
    base = writable_root(root)
    if not (storage.exists(spark, f"{base}/{LEDGER_MARK}")
            and storage.exists(spark, f"{base}/{CURATED_TABLE}")):
        return None
    stored = spark.read.parquet(f"{base}/{LEDGER_MARK}").first()
    current = ledger_fingerprint(read_table(spark, root, "load_event")).first()
    if stored is None or tuple(stored) != tuple(current):
        return None
    return spark.read.parquet(f"{base}/{CURATED_TABLE}")


def curated_lines(spark: SparkSession, root) -> DataFrame:
    """Curated charge lines of the warehouse at ``root``.

    The published table when it is current, otherwise curated lazily from
    the visible raw rows.
    """
    stored = published_curated(spark, root)
    if stored is not None:
        return stored
    return curate(visible(spark, root))
