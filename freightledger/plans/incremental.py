"""Incremental maintenance of the curated table and the weekly spend mart.

Instead of rebuilding from all raw rows, new loads are merged in:

- the curated table is stored by invoice week; an upsert by ``bronze_row_id``
  writes only the weeks again that the new rows fall in and those where rows of
  the same ids are stored;
- the weekly spend mart is refreshed only for the weeks the new lines touch
  (late adjustments can touch old weeks); those weeks are recomputed from
  their curated parts alone and replace their mart rows.

Both steps are idempotent: running them again with the same input changes
nothing. A change becomes visible as a whole or not at all, so a run that stops
midway can simply be repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightledger.functions.calendar import week_start
from freightledger.layout import CURATED_COLUMNS
from freightledger.operators import gold
from freightledger.operators.loads import first_success_time, visible_rows
from freightledger.operators.silver import curate
from freightledger.session import scratch_path, stored
from freightledger.sources.tables import read_table
from freightledger.sources.versions import VersionedTables, parts_of

DEFAULT_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
LINES = "curated_lines"
MART = "weekly_spend"
WEEK = "trunc(invoice_date, 'week')"


class CuratedStore:
    """A stored curated table, upserted by ``bronze_row_id``, and its weekly spend."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tables = VersionedTables(spark, path)

    def create(self, curated: DataFrame) -> None:
        """Write the table from scratch."""
        change = self.tables.change()
        change.write(LINES, curated.select(*CURATED_COLUMNS), WEEK, replacing=None)
        change.commit()

    def read(self) -> DataFrame:
        return self.tables.read(LINES)

    def upsert(self, lines: DataFrame) -> None:
        """Insert or replace ``lines`` by ``bronze_row_id``.

        Only the invoice weeks of ``lines``, and those where their ids are
        stored so far, are written again, in the mart as well if it is stored.
        """
        batch = stored(lines.select(*CURATED_COLUMNS), "curated-batch")
        change = self.tables.change()
        replaced = change.read(LINES).join(batch.select("bronze_row_id"), "bronze_row_id", "left_semi")
        weeks = parts_of(batch.select("invoice_date").unionByName(replaced.select("invoice_date")), WEEK)
        if weeks:
            kept = change.read(LINES, weeks).join(batch.select("bronze_row_id"), "bronze_row_id", "left_anti")
            change.write(LINES, kept.unionByName(batch), WEEK, weeks)
            if MART in change.before:
                change.write(MART, gold.weekly_spend_unordered(change.read(LINES, weeks)), "week_start", weeks)
            change.commit()

    def create_weekly_spend(self) -> None:
        """Store the mart; from now on each upsert keeps it up to date."""
        change = self.tables.change()
        change.write(MART, gold.weekly_spend_unordered(change.read(LINES)), "week_start", replacing=None)
        change.commit()

    def weekly_spend(self) -> DataFrame:
        return self.tables.read(MART)


def merge_new_loads(store: CuratedStore, rows: DataFrame, events: DataFrame) -> DataFrame:
    """Curate the successful loads that ``store`` lacks, upsert their lines and
    return them. Loads already stored are not read again."""
    succeeded = first_success_time(events).select("load_event_id")
    missing = succeeded.join(store.read().select("load_event_id").distinct(), "load_event_id",
                             "left_anti")
    new_lines = stored(_lines_of(rows, events, missing), "curated-new")
    store.upsert(new_lines)
    return new_lines


def loads_before(events: DataFrame, cutoff) -> DataFrame:
    """Ids of the loads whose first SUCCESS was recorded before ``cutoff``."""
    return (first_success_time(events)
            .where(F.col("first_success_at") < F.lit(cutoff).cast("timestamp"))
            .select("load_event_id"))


def _lines_of(rows: DataFrame, events: DataFrame, loads: DataFrame) -> DataFrame:
    return curate(visible_rows(rows, events).join(loads, "load_event_id", "left_semi"))


def merge_new_loads_into_curated(spark: SparkSession, root: str,
                                 cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Build the curated table from loads finished before ``cutoff``, then
    merge the later loads into it."""
    rows = read_table(spark, root, "invoice_row")
    events = read_table(spark, root, "load_event")
    before = loads_before(events, cutoff)
    store = CuratedStore(spark, scratch_path(spark, "curated-store"))
    store.create(_lines_of(rows, events, before))
    merge_new_loads(store, rows, events)
    return store.read()


def touched_weeks(new_lines: DataFrame) -> DataFrame:
    return (new_lines.where(F.col("invoice_date").isNotNull())
            .select(week_start("invoice_date").alias("week_start")).distinct())


def refresh_weeks(mart: DataFrame, all_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """The mart with every week touched by ``new_lines`` recomputed over
    ``all_lines`` (which may already be limited to those weeks); untouched
    weeks keep their rows."""
    touched = touched_weeks(new_lines)
    relevant = (all_lines.where(F.col("invoice_date").isNotNull())
                .withColumn("_week", week_start("invoice_date"))
                .join(F.broadcast(touched.withColumnRenamed("week_start", "_week")), "_week",
                      "left_semi")
                .drop("_week"))
    recomputed = gold.weekly_spend_unordered(relevant)
    kept = mart.join(touched, "week_start", "left_anti")
    return kept.unionByName(recomputed)


def upsert_weekly_spend(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Weekly spend of loads before ``cutoff``, refreshed for the weeks that
    later loads touch."""
    rows = read_table(spark, root, "invoice_row")
    events = read_table(spark, root, "load_event")
    before = loads_before(events, cutoff)
    store = CuratedStore(spark, scratch_path(spark, "curated-store"))
    store.create(_lines_of(rows, events, before))
    store.create_weekly_spend()
    merge_new_loads(store, rows, events)
    return store.weekly_spend().orderBy(F.col("week_start").desc())
