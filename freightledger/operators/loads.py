"""The load ledger: load attempts, their state, and which raw rows are visible.

The load event log is append-only. An attempt writes a STARTED event when it
begins and a SUCCESS or FAILED event when it ends, both under the attempt's
``load_event_id``. Raw rows written by an attempt become visible only once a
SUCCESS event for that attempt exists, so partial loads never reach the
curated layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAD_STATUSES = ("STARTED", "SUCCESS", "FAILED")

LOAD_STATE_COLUMNS = (
    "load_event_id", "file_id", "started_at", "finished_at", "status",
    "rows_read", "rows_inserted", "error_message", "loader_version",
)

# Longest error text kept in the load ledger.
MAX_ERROR_LENGTH = 5000


def successful_load_ids(events: DataFrame) -> DataFrame:
    """Distinct ``load_event_id`` values that have a SUCCESS event."""
    return events.where(F.col("status") == "SUCCESS").select("load_event_id").distinct()


def visible_rows(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Raw rows whose load attempt succeeded.

    A semi join against the successful load ids. Spark broadcasts the ids while
    they are small, as its size limit says, and shuffles by load id beyond it.
    """
    return rows.join(successful_load_ids(events), "load_event_id", "left_semi")


def latest_load_state(events: DataFrame) -> DataFrame:
    """The current state of each load attempt.

    Exact duplicate event rows count once. Per attempt, the event with the
    greatest ``recorded_at`` wins; on a tie a final event (SUCCESS or FAILED)
    beats STARTED. The error text is cut to 5,000 characters.
    """
    final_rank = F.when(F.col("status").isin("SUCCESS", "FAILED"), 1).otherwise(0)
    order = F.struct(
        F.col("recorded_at"), final_rank.alias("final_rank"),
        F.col("finished_at"), F.col("status"), F.col("rows_inserted"),
    )
    payload = F.struct(*[F.col(c) for c in LOAD_STATE_COLUMNS if c != "load_event_id"])
    latest = (events.dropDuplicates()
              .groupBy("load_event_id")
              .agg(F.max_by(payload, order).alias("s")))
    return latest.select(
        "load_event_id",
        *[F.col(f"s.{c}").alias(c) for c in LOAD_STATE_COLUMNS if c != "load_event_id"],
    ).withColumn("error_message", F.substring("error_message", 1, MAX_ERROR_LENGTH))


def first_success_time(events: DataFrame) -> DataFrame:
    """Per attempt with a SUCCESS event: the earliest such event's ``recorded_at``."""
    return (events.where(F.col("status") == "SUCCESS")
            .groupBy("load_event_id")
            .agg(F.min("recorded_at").alias("first_success_at")))


def rows_of_unfinished_loads(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Raw rows written by attempts that never succeeded, per attempt.

    One row per ``load_event_id`` present in the raw rows without a SUCCESS
    event: its smallest ``file_id``, its latest state (NULL without any event)
    and how many raw rows it left behind.
    """
    counts = (rows.join(successful_load_ids(events), "load_event_id", "left_anti")
              .groupBy("load_event_id")
              .agg(F.min("file_id").alias("file_id"), F.count(F.lit(1)).alias("row_count")))
    state = latest_load_state(events).select("load_event_id", F.col("status").alias("latest_status"))
    return counts.join(state, "load_event_id", "left").select(
        "load_event_id", "file_id", "latest_status", "row_count")


def load_history_per_file(registry: DataFrame, events: DataFrame) -> DataFrame:
    """Per registered file: its attempts, how they ended and its current status."""
    attempts = (latest_load_state(events)
                .groupBy("file_id")
                .agg(F.count(F.lit(1)).alias("attempts"),
                     F.count_if(F.col("status") == "SUCCESS").alias("succeeded"),
                     F.count_if(F.col("status") == "FAILED").alias("failed"),
                     F.count_if(F.col("status") == "STARTED").alias("unfinished"),
                     F.min("started_at").alias("first_started_at"),
                     F.max("started_at").alias("last_started_at")))
    joined = registry.select("file_id", "original_filename").join(attempts, "file_id", "left")
    return joined.select(
        "file_id", "original_filename",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce("succeeded", F.lit(0)).cast("bigint").alias("succeeded"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        F.coalesce("unfinished", F.lit(0)).cast("bigint").alias("unfinished"),
        "first_started_at", "last_started_at",
        F.when(F.col("succeeded") > 0, F.lit("LOADED"))
        .when(F.col("attempts").isNull(), F.lit("NEVER_ATTEMPTED"))
        .otherwise(F.lit("PENDING")).alias("current_status"),
    )


def load_latency(curated: DataFrame, events: DataFrame) -> DataFrame:
    """Per successful load: its invoice dates, when it first succeeded, and
    how many days after its latest invoice date that was."""
    dates = (curated.groupBy("load_event_id", "file_id")
             .agg(F.min("invoice_date").alias("min_invoice_date"),
                  F.max("invoice_date").alias("max_invoice_date"),
                  F.count(F.lit(1)).alias("lines")))
    return (dates.join(first_success_time(events), "load_event_id")
            .select("load_event_id", "file_id", "lines", "min_invoice_date", "max_invoice_date",
                    "first_success_at",
                    F.datediff(utc_date("first_success_at"), F.col("max_invoice_date"))
                    .alias("days_after_invoice")))


def utc_date(ts: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
