"""Ingestion scenarios on workbooks built by the test: decode, load, rerun,
renamed copy, corrupt file, crash before the final event, resume."""

from __future__ import annotations

import datetime as dt
import tracemalloc
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from freightledger.operators import bronze
from freightledger.operators.loads import visible_rows
from freightledger.sources.tables import (
    DROP_FILE_SCHEMA, FILE_REGISTRY_SCHEMA, LOAD_EVENT_SCHEMA,
    read_table, table_path,
)

LANDING = "/landing/in/"


def _drop(spark, files):
    stamp = dt.datetime(2025, 9, 1)
    rows = [(LANDING + name, name.split("/")[-1], stamp + dt.timedelta(minutes=i), len(b), b)
            for i, (name, b) in enumerate(files)]
    return spark.createDataFrame(rows, DROP_FILE_SCHEMA)


def test_candidates(spark):
    files = [("a.xlsx", b"1"), ("~$a.xlsx", b"2"), ("b.csv", b"3"), ("sub/c.xlsx", b"4"),
             ("D.XLSX", b"5"), ("_hidden.xlsx", b"6")]
    names = [r.file_name for r in bronze.list_invoice_files(_drop(spark, files), LANDING).collect()]
    assert names == ["_hidden.xlsx", "a.xlsx"]


def test_append_rows_once(spark):
    schema = "load_event_id string, row_number int, v string"
    target = spark.createDataFrame([("L1", 1, "a"), ("L1", 2, "b")], schema)
    batch = spark.createDataFrame([("L1", 2, "b"), ("L1", 3, "b"), ("L1", 3, "b"), ("L2", 1, "a")],
                                  schema)
    got = sorted(tuple(r) for r in bronze.append_rows_once(target, batch).collect())
    assert got == [("L1", 3, "b"), ("L2", 1, "a")]


def test_append_of_null_keys_and_repeated_stored_rows(spark):
    schema = "bronze_row_id long, load_event_id string, row_number int, v string"
    target = spark.createDataFrame([(2, "L1", 1, "b"), (1, "L1", 1, "a"), (3, "L1", 2, "c")], schema)
    batch = spark.createDataFrame([(4, None, 1, "d"), (4, None, 1, "d"), (5, "L1", 2, "e")], schema)
    assert [tuple(r) for r in bronze.append_rows_once(target, batch).collect()] == [(4, None, 1, "d")]
    table = target.unionByName(batch)
    assert sorted(tuple(r) for r in bronze.first_stored_rows(table).collect()) == [
        (1, "L1", 1, "a"), (3, "L1", 2, "c"), (4, None, 1, "d")]


def test_replayed_batch_moves_no_raw_rows(spark, scratch):
    from freightledger.plans import landing
    from freightledger.sources.tables import INVOICE_ROW_SCHEMA
    stamp = dt.datetime(2025, 9, 1)
    rows = spark.createDataFrame([(i, "F", f"L{i % 3}", i, ["x", None], stamp) for i in range(30)],
                                 INVOICE_ROW_SCHEMA)
    rows.write.parquet(table_path(scratch, "invoice_row"))
    stored = read_table(spark, scratch, "invoice_row")
    table = landing.append_batch_once(spark, scratch, stored.unionByName(stored))
    assert sorted(r.bronze_row_id for r in table.collect()) == list(range(30))
    executed = table._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "hashpartitioning" not in executed


def test_pending_by_load_history(spark):
    t = dt.datetime(2025, 1, 1)
    reps = spark.createDataFrame([(f"h{i}", f"/in/f{i}.xlsx") for i in range(4)],
                                 "file_hash string, file_path string")
    registry = spark.createDataFrame(
        [(f"F{i}", f"f{i}.xlsx", f"h{i}", 1, None, t, None) for i in range(1, 4)],
        FILE_REGISTRY_SCHEMA)
    ev = [("L1", "F1", t, t, "FAILED", 0, 0, "bad", "v1", t),
          ("L2", "F2", t, None, "STARTED", 0, 0, None, "v1", t),
          ("L3a", "F3", t, t, "FAILED", 0, 0, "bad", "v1", t),
          ("L3b", "F3", t, t, "SUCCESS", 5, 5, None, "v1", t)]
    events = spark.createDataFrame(ev, LOAD_EVENT_SCHEMA)
    got = {r.file_hash: (r.file_id, r.attempts)
           for r in bronze.pending_files(reps, registry, events).collect()}
    # No history, only FAILED, only STARTED: load; FAILED then SUCCESS: skip.
    assert got == {"h0": (None, 0), "h1": ("F1", 1), "h2": ("F2", 1)}


def test_kept_rows_are_numbered_and_fitted(spark):
    rows = [("/in/a.xlsx", 1, ["x", "y", "z"], None), ("/in/a.xlsx", 2, [None, " ", "\t"], None),
            ("/in/a.xlsx", 3, [f"c{i}" for i in range(250)], None),
            ("/in/a.xlsx", 4, [None] * 249 + ["late"], None)]
    sheet = spark.createDataFrame(rows, "file_path string, sheet_row int, cells array<string>, "
                                        "decode_error string")
    numbered = {r.sheet_row: r.row_number for r in bronze.number_kept_rows(sheet).collect()}
    assert numbered == {1: 1, 3: 2, 4: 3}
    fitted = {r.sheet_row: r.cells for r in bronze.fit_row_width(sheet).collect()}
    assert all(len(c) == 244 for c in fitted.values())
    assert fitted[1][:4] == ["x", "y", "z", None]
    assert fitted[3][243] == "c243"
    assert fitted[4] == [None] * 244


def test_cells_keep_nulls_and_skip_empty_arrays(spark):
    from freightledger.operators.silver import invoice_cells
    from freightledger.sources.tables import INVOICE_ROW_SCHEMA
    t = dt.datetime(2025, 1, 1)
    rows = spark.createDataFrame([(1, "F", "L", 1, [" a ", None, ""], t), (2, "F", "L", 2, [], t)],
                                 INVOICE_ROW_SCHEMA)
    got = sorted((r.bronze_row_id, r.col_index, r.cell_value)
                 for r in invoice_cells(rows).collect())
    assert got == [(1, 1, "a"), (1, 2, None), (1, 3, None)]
