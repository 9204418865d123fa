"""The curated table and its seven marts, kept up to date between runs.

A run adds the charge lines of loads that aren't stored yet, or takes those of a
file back out. These *changed lines* say which keys of each mart they touch: only
touched shipments, weeks, surcharges and so on are computed again, from all their
lines, and only parts of a table that hold them are written again. Everything
becomes visible together, with the list of loads that it covers, so a run that
stops midway loses nothing and is simply done again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from decimal import Decimal
from math import sqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightledger.operators import gold
from freightledger.operators.loads import successful_load_ids
from freightledger.operators.quality import RowCheck
from freightledger.operators.silver import curate
from freightledger.plans.incremental import DEFAULT_CUTOFF, loads_before
from freightledger.session import scratch_path, stored
from freightledger.sources.tables import read_table
from freightledger.sources.versions import Change, VersionedTables, parts_of, read_entry

LINES = "curate_invoice_lines"
OUTLIERS = "shipment_cost_outliers"
WEEK = "trunc(invoice_date, 'week')"
LISTED_LOADS = 1000     # loads up to which raw rows are filtered by a list, which lets the scan skip others

CHANGES = ("name string, rows_before bigint, rows_added bigint, rows_removed bigint, "
           "rows_changed bigint, rows_after bigint")


class Mart(NamedTuple):
    """A table computed from charge lines, group by group.

    ``line_key`` and ``row_key`` give the same key for a line and for the row that
    it belongs to. ``part`` divides the stored table. Both are SQL expressions.
    """

    compute: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]
    line_key: tuple = ()
    part: str | None = None


def _credits_by_load(lines: DataFrame) -> DataFrame:
    """Credit lines with the load they came in, by which they can be taken out again."""
    return lines.where("is_credit").select(
        "invoice_date", "transaction_date", "invoice_number", "account_number", "tracking_number",
        "charge_description", F.col("net_amount").alias("credit_amount"), "load_event_id")


MARTS = {
    "shipment_cost": Mart(gold.shipment_cost, ("tracking_number",), part="trunc(invoice_date, 'month')"),
    "weekly_spend": Mart(gold.weekly_spend_unordered, ("week_start",), (WEEK,), "week_start"),
    "accessorial_summary": Mart(gold.accessorial_summary, ("charge_description_code", "charge_description")),
    "credit_lines": Mart(_credits_by_load, ("load_event_id",)),
    "load_audit_summary": Mart(gold.load_audit_summary, ("load_event_id", "file_id")),
    "duplicate_charges": Mart(gold.duplicate_charges, gold.DUPLICATE_KEYS, part="trunc(transaction_date, 'month')"),
}
TABLES = (LINES, *MARTS, OUTLIERS)


def _key(columns) -> Column:
    """One number for a key, NULL equal to NULL. Different keys that share one are computed again together."""
    return F.xxhash64(*(c for column in columns for c in (F.isnull(F.expr(column)), F.expr(column))))


class StoredMarts:
    """Eight tables in one folder: the curated lines and the marts over them.

    New lines must pass ``checks``. If one doesn't, ``refresh`` raises ``FailedChecks``, all tables
    stay as they were and the loads count as new in the next run.
    """

    def __init__(self, spark: SparkSession, folder: str, checks: Sequence[RowCheck] = ()):
        self.spark, self.tables, self.checks = spark, VersionedTables(spark, folder), checks

    def read(self, name: str) -> DataFrame:
        rows = self.tables.read(name)
        return rows.drop("load_event_id") if name == "credit_lines" else rows

    def refresh(self, rows: DataFrame, loads: DataFrame) -> DataFrame:
        """Add the lines of those ``loads`` (``load_event_id``) that aren't stored; what changed per table."""
        change = self.tables.change()
        if "merged_loads" in change.before:
            loads = loads.join(change.read("merged_loads"), "load_event_id", "left_anti")
            rows = rows.join(change.read("withdrawn_files"), "file_id", "left_anti")
        else:
            change.write("withdrawn_files", self.spark.createDataFrame([], "file_id string"))
        loads = stored(loads.select("load_event_id").distinct(), "new-loads")
        some = [row[0] for row in loads.limit(LISTED_LOADS + 1).collect()]
        if change.before and not some:
            return self._report(change)
        fresh = (rows.where(F.col("load_event_id").isin(some)) if len(some) <= LISTED_LOADS
                 else rows.join(loads, "load_event_id", "left_semi"))
        lines = stored(curate(fresh), "new-lines")
        change.write(LINES, lines, WEEK, checks=self.checks)
        change.write("merged_loads", loads)
        self._update(change, lines)
        return self._report(change)

    def withdraw(self, file_id: str) -> DataFrame:
        """Take the lines of a file out of all tables, now and in later runs; what changed per table."""
        change = self.tables.change()
        if not change.read("withdrawn_files").where(F.col("file_id") == file_id).isEmpty():
            return self._report(change)
        of_file = F.col("file_id") == file_id
        lines = stored(change.read(LINES).where(of_file), "withdrawn-lines")
        weeks = parts_of(lines, WEEK)
        change.write(LINES, change.read(LINES, weeks).where(~of_file), WEEK, weeks)
        change.write("withdrawn_files", self.spark.createDataFrame([(file_id,)], "file_id string"))
        self._update(change, lines)
        return self._report(change)

    def _update(self, change: Change, changed: DataFrame) -> None:
        for name, mart in MARTS.items():
            if name not in change.before:
                change.write(name, mart.compute(change.read(LINES)), mart.part)
                continue
            touched = stored(changed.select(_key(mart.line_key or mart.columns).alias("key")).distinct(), "touched-keys")
            weeks = parts_of(changed, WEEK) if name == "weekly_spend" else None
            lines = (change.read(LINES, weeks).withColumn("key", _key(mart.line_key or mart.columns))
                     .join(touched, "key", "left_semi").drop("key"))
            old = change.read(name).withColumn("key", _key(mart.columns))
            parts = parts_of(old.join(touched, "key", "left_semi"), mart.part)
            kept = change.read(name, parts).withColumn("key", _key(mart.columns)).join(touched, "key", "left_anti").drop("key")
            change.write(name, kept.unionByName(mart.compute(lines)), mart.part, parts)
        self._update_outliers(change)
        change.commit()

    def _update_outliers(self, change: Change) -> None:
        """Outliers by the count, sum and sum of squares of all costs.

        These are exact, so what left the shipment table is subtracted and what
        came is added, without reading the other shipments.
        """
        cost = F.col("total_shipment_cost").cast("decimal(18,6)")

        def sums(shipments: DataFrame) -> list:
            row = shipments.agg(F.count(cost), F.sum(cost), F.sum((cost * cost).cast("decimal(38,12)"))).first()
            return [row[0], row[1] or Decimal(0), row[2] or Decimal(0)]

        gone, come = map(sums, change.differing("shipment_cost"))
        known = change.read("cost_sums").first() if "cost_sums" in change.before else (0, Decimal(0), Decimal(0))
        n, total, squares = (a - b + c for a, b, c in zip(known, gone, come))
        change.write("cost_sums", self.spark.createDataFrame(
            [(n, total, squares)], "n bigint, total decimal(38,6), squares decimal(38,12)"), replacing=None)
        mean = float(total) / n if n else None
        deviation = sqrt(max(0, n * squares - total * total)) / n if n else None
        shipments = change.read("shipment_cost").where(F.col("total_shipment_cost").isNotNull())
        change.write(OUTLIERS, gold.costs_above_mean(shipments, n, mean, deviation), replacing=None)

    def _report(self, change: Change) -> DataFrame:
        """Rows before and after per table, compared by key within the parts that differ."""
        report = []
        for name in TABLES:
            before, after = (side.drop("load_event_id") if name == "credit_lines" else side for side in change.differing(name))
            keys = {LINES: ("bronze_row_id",), OUTLIERS: ("tracking_number",), "credit_lines": before.columns}.get(
                name) or MARTS[name].columns
            exact = [f.name for f in before.schema if f.name not in keys and f.dataType.typeName() != "double"]
            rest = F.struct(F.lit(0), *exact)
            sides = before.withColumn("side", F.lit(0)).unionByName(after.withColumn("side", F.lit(1)))
            groups = sides.groupBy(*keys).agg(
                F.count_if(F.col("side") == 0).alias("old"), F.count_if(F.col("side") == 1).alias("new"),
                (F.min(rest) != F.max(rest)).alias("differs"))
            added, removed, changed = groups.agg(
                F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))), F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))),
                F.count_if((F.col("old") > 0) & (F.col("new") > 0) & F.col("differs"))).first()
            rows_before = _count(change, change.before, name)
            report.append((name, rows_before, added or 0, removed or 0, changed, _count(change, change.after, name)))
        return self.spark.createDataFrame(report, CHANGES)


def _count(change: Change, entries: dict, name: str) -> int:
    return read_entry(change.spark, entries, name).count() if name in entries else 0


def refresh_stored_warehouse(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Store the tables for the loads that succeeded before ``cutoff``, add all
    later ones and return what that changed in each table."""
    rows, events = read_table(spark, root, "invoice_row"), read_table(spark, root, "load_event")
    marts = StoredMarts(spark, scratch_path(spark, "stored-marts"))
    marts.refresh(rows, loads_before(events, cutoff))
    return marts.refresh(rows, successful_load_ids(events))


def withdraw_invoice_file(spark: SparkSession, root: str, file_id: str | None = None) -> DataFrame:
    """Take one file out of the curated table and all marts and return what that
    changed in each; by default the file with the most lines. Its raw rows stay."""
    rows, events = read_table(spark, root, "invoice_row"), read_table(spark, root, "load_event")
    marts = StoredMarts(spark, scratch_path(spark, "stored-marts"))
    marts.refresh(rows, successful_load_ids(events))
    if file_id is None:
        largest = marts.read(LINES).groupBy("file_id").count().orderBy(F.desc("count"), "file_id").first()
        if largest is None:
            raise ValueError("there are no curated lines")
        file_id = largest["file_id"]
    elif rows.where(F.col("file_id") == file_id).isEmpty():
        raise ValueError(f"no raw row has the file_id {file_id!r}")
    return marts.withdraw(file_id)
