"""Round trips for jobs without a DuckDB statement of their own."""

from __future__ import annotations

import datetime as dt
import hashlib

import duckdb
from pyspark.sql import functions as F

from freightledger.plans import landing, marts
from freightledger.sources.tables import INVOICE_ROW_SCHEMA, LOAD_EVENT_SCHEMA, read_table, table_path
from tests.compare import assert_same_rows
from tests.conftest import sf_dir


def test_wide_lines_agree_with_curated_text(spark):
    root = sf_dir("sf0.01")
    wide = marts.invoice_lines(spark, root)
    assert len(wide.columns) == 5 + 244
    curated = marts.curate_invoice_lines(spark, root)
    text = ["account_number", "invoice_number", "tracking_number", "charge_description_code"]
    joined = wide.select("bronze_row_id", *[F.col(c).alias(f"w_{c}") for c in text]).join(
        curated.select("bronze_row_id", *text), "bronze_row_id")
    assert joined.count() == curated.count() == wide.count()
    for c in text:
        assert joined.where(~F.col(f"w_{c}").eqNullSafe(F.col(c))).count() == 0


def test_cells_against_duckdb(spark):
    root = sf_dir("sf0.001")
    con = duckdb.connect()
    expected = con.execute(f"""
        WITH visible AS (
          SELECT * FROM read_parquet('{root}/invoice_row.parquet')
          WHERE load_event_id IN (SELECT load_event_id FROM read_parquet('{root}/load_event.parquet')
                                  WHERE status = 'SUCCESS'))
        SELECT bronze_row_id, file_id, load_event_id, row_number, ingested_at,
          CAST(generate_subscripts(raw_values, 1) AS INTEGER) AS col_index,
          NULLIF(TRIM(unnest(raw_values), ' '), '') AS cell_value
        FROM visible""").df()
    assert_same_rows(marts.invoice_cells(spark, root), expected)


def test_cells_of_one_file_are_made_by_several_tasks(spark, scratch):
    stamp = dt.datetime(2025, 9, 1)
    rows = [(i, "F", "L", i + 1, [" a ", None, ""], stamp) for i in range(4000)]
    event = ("L", "F", stamp, stamp, "SUCCESS", 4000, 4000, None, "v1", stamp)
    for name, values, schema in (("invoice_row", rows, INVOICE_ROW_SCHEMA),
                                 ("load_event", [event], LOAD_EVENT_SCHEMA)):
        spark.createDataFrame(values, schema).coalesce(1).write.parquet(table_path(scratch, name))
    cells = marts.invoice_cells(spark, scratch)
    assert sorted((r.bronze_row_id, r.col_index, r.cell_value) for r in cells.collect()) == [
        (i, n, "a" if n == 1 else None) for i in range(4000) for n in (1, 2, 3)]
    per_task = [r["count"] for r in cells.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) >= spark.sparkContext.defaultParallelism
    assert max(per_task) < 12000 / 4


def test_registration_job_against_the_registry(spark):
    root = sf_dir("sf0.01")
    got = {r.file_hash: r for r in landing.register_new_files(spark, root).collect()}
    registry = {r.file_hash_sha256: r for r in read_table(spark, root, "file_registry").collect()}
    drop = read_table(spark, root, "drop_file").collect()
    candidates = {}
    for f in sorted(drop, key=lambda f: f.file_path.encode()):
        parent, _, name = f.file_path.rpartition("/")
        if parent == "/mnt/landing/carrier_invoices" and name.endswith(".xlsx") \
                and not name.startswith("~$"):
            candidates.setdefault(hashlib.sha256(bytes(f.content)).hexdigest(), name)
    assert set(got) == set(candidates)
    for h, r in got.items():
        assert r.is_new == (h not in registry)
        if h in registry:
            assert (r.file_id, r.original_filename) == (registry[h].file_id,
                                                        registry[h].original_filename)
        else:
            assert r.original_filename == candidates[h]


def test_replayed_rows_add_nothing(spark):
    root = sf_dir("odd")
    source = read_table(spark, root, "invoice_row")
    # The replay: every stored row sent again.
    got = landing.append_batch_once(spark, root, source.unionByName(source))
    assert got.count() == source.select("load_event_id", "row_number").distinct().count()
    first = source.groupBy("load_event_id", "row_number").agg(F.min("bronze_row_id").alias("b"))
    assert got.join(first, (got.bronze_row_id == first.b)
                    & (got.load_event_id == first.load_event_id)
                    & (got.row_number == first.row_number)).count() == got.count()
