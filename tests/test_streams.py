"""Streams in several micro-batches, stopped and restarted from their
checkpoint, end equal to the batch jobs; incremental merges equal full rebuilds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from freightledger.operators import gold, silver
from freightledger.operators.loads import visible_rows
from freightledger.plans import incremental
from freightledger.sources.tables import INVOICE_ROW_SCHEMA, LOAD_EVENT_SCHEMA, read_table, table_path
from freightledger.streaming import raw_rows
from tests.compare import rows_of
from tests.conftest import sf_dir


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _same(a, b):
    assert sorted(rows_of(a.toPandas()), key=_key) == sorted(rows_of(b.toPandas()), key=_key)


def _split(spark, root, name, parts, target, order):
    """Write a table as ``parts`` files named so they arrive in order."""
    df = read_table(spark, root, name).withColumn(
        "_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        (df.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.parquet(f"{target}/{name}_{i:03d}.staging"))
        staging = f"{target}/{name}_{i:03d}.staging"
        part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        os.replace(f"{staging}/{part}", f"{target}/{name}_{i:03d}.parquet")


@pytest.fixture(scope="module")
def odd_root():
    return sf_dir("odd")


def test_raw_row_streams_with_restart(spark, odd_root, tmp_path_factory):
    source = str(tmp_path_factory.mktemp("source"))
    incoming = str(tmp_path_factory.mktemp("incoming"))
    state = str(tmp_path_factory.mktemp("state"))
    _split(spark, odd_root, "invoice_row", 4, incoming, ["bronze_row_id"])
    _split(spark, odd_root, "load_event", 3, incoming, ["recorded_at", "load_event_id", "status"])
    names = sorted(os.listdir(incoming))
    # First run sees half of the files, the restarted run the rest.
    first, rest = names[: len(names) // 2], names[len(names) // 2:]
    for n in first:
        os.replace(f"{incoming}/{n}", f"{source}/{n}")
    raw_rows.run_raw_row_stream(spark, source, state, max_files_per_trigger=1)
    for n in rest:
        os.replace(f"{incoming}/{n}", f"{source}/{n}")
    raw_rows.run_raw_row_stream(spark, source, state, max_files_per_trigger=1)
    raw_rows.run_raw_row_stream(spark, source, state, max_files_per_trigger=1)

    curated = silver.curate(visible_rows(read_table(spark, odd_root, "invoice_row"),
                                         read_table(spark, odd_root, "load_event")))
    _same(raw_rows.read_curated(spark, state), curated)
    _same(raw_rows.read_quarantine(spark, state),
          silver.quarantine(visible_rows(read_table(spark, odd_root, "invoice_row"),
                                         read_table(spark, odd_root, "load_event"))))
    _same(raw_rows.read_latest(spark, state, "weekly"), gold.weekly_spend(curated))
    _same(raw_rows.read_latest(spark, state, "duplicates"), gold.duplicate_charges(curated))


def test_incremental_equals_rebuild(spark, odd_root):
    rows = read_table(spark, odd_root, "invoice_row")
    events = read_table(spark, odd_root, "load_event")
    curated = silver.curate(visible_rows(rows, events))
    _same(incremental.merge_new_loads_into_curated(spark, odd_root), curated)
    _same(incremental.upsert_weekly_spend(spark, odd_root), gold.weekly_spend(curated))


def test_merge_reads_new_loads_only_and_moves_redated_rows(spark, odd_root, scratch):
    rows = read_table(spark, odd_root, "invoice_row")
    events = read_table(spark, odd_root, "load_event")
    store = incremental.CuratedStore(spark, f"{scratch}/curated")
    store.create(silver.curate(visible_rows(rows, events)))
    assert incremental.merge_new_loads(store, rows, events).isEmpty()
    total = store.read().count()
    # Every row of one week moves to another date, so the old week is left empty.
    first = store.read().where("invoice_date is not null").agg(
        F.min(F.trunc("invoice_date", "week"))).first()[0]
    moved = store.read().where(F.trunc("invoice_date", "week") == F.lit(first)).withColumn(
        "invoice_date", F.lit("2031-01-06").cast("date"))
    expected = moved.count()
    store.upsert(moved)
    assert store.read().count() == total
    assert store.read().where("invoice_date = '2031-01-06'").count() == expected > 0
    assert store.read().where(F.trunc("invoice_date", "week") == F.lit(first)).isEmpty()


@pytest.fixture(scope="module")
def backlog(spark, tmp_path_factory):
    """Five loads in files of their own, billing the same two charges in two weeks; made up for the test."""
    root = str(tmp_path_factory.mktemp("backlog"))
    stamp = dt.datetime(2025, 9, 1)
    for i in range(5):
        rows = []
        for n, date in enumerate(("2025-08-18", "2025-08-25")):
            cells = [None] * 244
            cells[4], cells[11], cells[20], cells[52] = date, date, f"T{n}", " 2.50 "
            rows.append((2 * i + n, f"F{i}", f"L{i}", n + 1, cells, stamp))
        event = (f"L{i}", f"F{i}", stamp, stamp, "SUCCESS", 2, 2, None, "v1", stamp)
        for name, values, schema in (("invoice_row", rows, INVOICE_ROW_SCHEMA),
                                     ("load_event", [event], LOAD_EVENT_SCHEMA)):
            spark.createDataFrame(values, schema).coalesce(1).write.mode("append").parquet(
                table_path(root, name))
    return root
