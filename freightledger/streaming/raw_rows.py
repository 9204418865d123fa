"""Keeping curated lines, weekly spend and duplicate findings current from
streams of raw rows and load events.

Raw rows and load events arrive as two file streams in arbitrary
micro-batches; a row may arrive before or after its load's SUCCESS event and
counts once both are present. A micro-batch takes all files that have arrived
since the one before, so a backlog costs one pass however many files it has.
Of the raw arrays only the text of the curated fields is carried. Both streams
are unioned into one and each micro-batch is handled by ``foreachBatch``:

1. rows of the batch whose load has not succeeded yet are parked in a
   pending table, and the batch's SUCCESS load ids are recorded;
2. the newly visible rows are the batch's rows of succeeded loads plus the
   parked rows of loads that succeeded in this batch; they are curated and
   appended to the curated table, partitioned by invoice week, and their
   untypable values are appended to a quarantine table;
3. the weekly spend mart is refreshed for the weeks those lines touch, and
   duplicate-charge groups for the keys they touch, reading only the
   curated lines of the touched weeks.

Every write of micro-batch ``N`` goes to a folder named after ``N`` and
replaces it, and the marts are written as a new version per batch, so a
batch replayed after a restart rewrites exactly what it wrote before: no row
counts twice. Nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightledger.functions.calendar import week_start
from freightledger.layout import CURATED_COLUMNS
from freightledger.operators import gold
from freightledger.operators.silver import curate, field_text, quarantine
from freightledger.plans.incremental import refresh_weeks
from freightledger.sources import storage
from freightledger.sources.tables import INVOICE_ROW_SCHEMA, stream_table

OUTPUTS = ("curated", "weekly", "duplicates")

# Week columns of the stored curated lines. The lines are partitioned by invoice
# week, so a weekly refresh reads only the weeks it touches. A duplicate group
# never spans transaction weeks (the transaction date is one of its keys); files
# are sorted by them, so a duplicate refresh skips the row groups of other weeks.
WEEK_KEYS = ("invoice_week", "transaction_week")

SUCCESS_SCHEMA = T.StructType([T.StructField("load_event_id", T.StringType())])


def with_week_keys(lines: DataFrame) -> DataFrame:
    return (lines.withColumn("invoice_week", week_start("invoice_date"))
            .withColumn("transaction_week", week_start("transaction_date")))


def _distinct_values(df: DataFrame, column: str) -> list:
    """Distinct values of a calendar-week column: at most one per week."""
    return [r[0] for r in df.select(column).distinct().collect()]


def _row_schema(spark: SparkSession) -> T.StructType:
    return field_text(spark.createDataFrame([], INVOICE_ROW_SCHEMA)).schema


def _epoch_dirs(spark: SparkSession, path: str, prefix: str) -> list[int]:
    return sorted(int(n[len(prefix):]) for n in storage.child_names(spark, path)
                  if n.startswith(prefix))


def _epochs_before(spark: SparkSession, path: str, epoch: int, schema) -> DataFrame:
    """Rows written by batches before ``epoch`` under ``path``."""
    if not [e for e in _epoch_dirs(spark, path, "epoch=") if e < epoch]:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    with_epoch = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    return (spark.read.schema(with_epoch).parquet(path)
            .where(F.col("epoch") < epoch).drop("epoch"))


def _write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def _latest_version(spark: SparkSession, path: str, before: int):
    """Newest mart version written by a batch before ``before``."""
    versions = [v for v in _epoch_dirs(spark, path, "v=") if v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{path}/v={versions[-1]}")


def envelope_stream(spark: SparkSession, source_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows and load events of ``source_dir`` as one stream.

    Each record has ``kind`` ('row' or 'event'), the lineage and field text of
    a raw row and the event's ``status``.
    """
    rows = field_text(stream_table(spark, source_dir, "invoice_row", max_files_per_trigger))
    events = stream_table(spark, source_dir, "load_event", max_files_per_trigger)
    return rows.withColumn("kind", F.lit("row")).unionByName(
        events.select(F.lit("event").alias("kind"), "load_event_id", "file_id", "status"),
        allowMissingColumns=True)


class RawRowProcessor:
    """The ``foreachBatch`` function; state lives under ``state_dir``."""

    def __init__(self, state_dir: str, outputs=OUTPUTS):
        self.state_dir = state_dir.rstrip("/")
        self.outputs = set(outputs)

    def path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        rows = batch.where(F.col("kind") == "row").drop("kind", "status")
        succeeded_now = (batch.where((F.col("kind") == "event") & (F.col("status") == "SUCCESS"))
                         .select("load_event_id").distinct())
        succeeded_before = _epochs_before(spark, self.path("success"), epoch, SUCCESS_SCHEMA)
        _write_epoch(succeeded_now.join(succeeded_before, "load_event_id", "left_anti"),
                     self.path("success"), epoch)
        # The stored ids have a known size: while they are few, the rows are not
        # shuffled to meet them.
        newly = spark.read.schema(SUCCESS_SCHEMA).parquet(self.path(f"success/epoch={epoch}"))
        succeeded = succeeded_before.unionByName(newly)

        visible_now = rows.join(succeeded, "load_event_id", "left_semi").unionByName(
            _epochs_before(spark, self.path("pending"), epoch, _row_schema(spark))
            .join(newly, "load_event_id", "left_semi"))
        _write_epoch(rows.join(succeeded, "load_event_id", "left_anti"),
                     self.path("pending"), epoch)
        _write_epoch(quarantine(visible_now), self.path("quarantine"), epoch)
        state = with_week_keys(curate(visible_now))
        schema = state.schema
        # Gathered by week, a batch writes few files; a large week is split among tasks.
        (state.hint("rebalance", "invoice_week").sortWithinPartitions(*WEEK_KEYS)
         .write.mode("overwrite").partitionBy("invoice_week")
         .parquet(self.path(f"curated/epoch={epoch}")))
        batch.unpersist()

        # Read with the schema: a batch without visible rows writes no file.
        new_lines = spark.read.schema(schema).parquet(self.path(f"curated/epoch={epoch}"))
        if "weekly" in self.outputs:
            mart = _latest_version(spark, self.path("weekly"), epoch)
            if mart is None:
                mart = gold.weekly_spend_unordered(new_lines)
            else:
                weeks = _distinct_values(new_lines.where(F.col("invoice_week").isNotNull()),
                                         "invoice_week")
                relevant = self._curated_where(spark, epoch, schema, "invoice_week", weeks)
                mart = refresh_weeks(mart, relevant, new_lines.drop(*WEEK_KEYS))
            mart.write.mode("overwrite").parquet(self.path(f"weekly/v={epoch}"))
        if "duplicates" in self.outputs:
            found = _latest_version(spark, self.path("duplicates"), epoch)
            if found is None:
                found = gold.duplicate_charges(new_lines)
            else:
                weeks = _distinct_values(gold.shipment_lines(new_lines), "transaction_week")
                relevant = self._curated_where(spark, epoch, schema, "transaction_week", weeks)
                found = refresh_duplicates(found, relevant, new_lines.drop(*WEEK_KEYS))
            found.write.mode("overwrite").parquet(self.path(f"duplicates/v={epoch}"))

    def _curated_where(self, spark: SparkSession, epoch: int, schema, column: str,
                       values) -> DataFrame:
        """Curated lines of batches up to ``epoch`` whose week ``column`` is in
        ``values`` (None matching NULL)."""
        with_epoch = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
        lines = (spark.read.schema(with_epoch).parquet(self.path("curated"))
                 .where(F.col("epoch") <= epoch))
        known = [v for v in values if v is not None]
        cond = F.col(column).isin(known) if known else F.lit(False)
        if None in values:
            cond = cond | F.col(column).isNull()
        return lines.where(cond).drop("epoch", *WEEK_KEYS)


def refresh_duplicates(found: DataFrame, all_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Duplicate-charge groups with every key touched by ``new_lines``
    recomputed over ``all_lines``; other groups keep their rows.

    Keys compare NULL equal to NULL.
    """
    keys = list(gold.DUPLICATE_KEYS)
    touched = gold.shipment_lines(new_lines).select(
        *[F.col(k).alias(f"touched_{k}") for k in keys]).distinct()
    on = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"touched_{k}"))
        on = c if on is None else on & c
    relevant = gold.shipment_lines(all_lines).join(touched, on, "left_semi")
    recomputed = (relevant.groupBy(*keys)
                  .agg(F.count(F.lit(1)).alias("dup_count"),
                       F.sum("net_amount").alias("dup_total_amount"))
                  .where(F.col("dup_count") > 1))
    kept = found.join(touched, on, "left_anti")
    return kept.unionByName(recomputed)


def run_raw_row_stream(spark: SparkSession, source_dir: str, state_dir: str, outputs=OUTPUTS,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream; with ``available_now`` it drains what is there and stops.

    ``max_files_per_trigger`` limits the files of each table that one
    micro-batch takes; without it a micro-batch takes all that have arrived.
    """
    stream = envelope_stream(spark, source_dir, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(RawRowProcessor(state_dir, outputs))
              .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_curated(spark: SparkSession, state_dir: str) -> DataFrame:
    path = f"{state_dir.rstrip('/')}/curated"
    schema = with_week_keys(curate(spark.createDataFrame([], INVOICE_ROW_SCHEMA))).schema
    with_epoch = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    return spark.read.schema(with_epoch).parquet(path).select(*CURATED_COLUMNS)


def read_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir.rstrip('/')}/quarantine").drop("epoch")


def read_latest(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    found = _latest_version(spark, f"{state_dir.rstrip('/')}/{name}", 1 << 62)
    if found is None:
        raise FileNotFoundError(f"no {name} result under {state_dir}")
    return found
