"""Stored tables that are brought up to date, and layers that are read back by name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from freightledger.operators import gold, loads, quality, silver
from freightledger.plans import published, stored_marts
from freightledger.sources.versions import VersionedTables
from tests.conftest import sf_dir


def _rows(table):
    """All rows as text; doubles to nine digits, as they depend on the order of addition."""
    def plain(value):
        return f"{value:.9g}" if isinstance(value, float) else str(value)
    return sorted(tuple(plain(row[c]) for c in sorted(table.columns)) for row in table.collect())


def _expected(lines):
    shipments = gold.shipment_cost(lines)
    return {"curate_invoice_lines": lines, "shipment_cost": shipments, "weekly_spend": gold.weekly_spend(lines),
            "accessorial_summary": gold.accessorial_summary(lines), "credit_lines": gold.credit_lines(lines),
            "load_audit_summary": gold.load_audit_summary(lines), "duplicate_charges": gold.duplicate_charges(lines),
            "shipment_cost_outliers": gold.shipment_cost_outliers(shipments)}


@pytest.fixture(scope="module")
def raw(spark):
    folder = sf_dir("sf0.001")
    rows, events = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("invoice_row", "load_event"))
    return rows, events


def test_refresh_and_withdrawal_equal_a_full_run(spark, raw, scratch):
    rows, events = raw
    marts = stored_marts.StoredMarts(spark, scratch)
    every = loads.successful_load_ids(events).orderBy("load_event_id")
    marts.refresh(rows, every.limit(1))

    # A run that stops before its end leaves what was there.
    before = marts.read("weekly_spend").collect()
    change = marts.tables.change()
    change.write("weekly_spend", marts.read("weekly_spend").limit(0), replacing=None)
    assert marts.read("weekly_spend").collect() == before

    report = marts.refresh(rows, every).collect()
    lines = silver.curate(loads.visible_rows(rows, events))
    for name, table in _expected(lines).items():
        assert _rows(marts.read(name)) == _rows(table), name
    assert all(r.rows_after == r.rows_before + r.rows_added - r.rows_removed for r in report)
    assert all(r.rows_added == r.rows_removed == r.rows_changed == 0 for r in marts.refresh(rows, every).collect())

    file_id = lines.select("file_id").first()[0]
    report = marts.withdraw(file_id).collect()
    for name, table in _expected(lines.where(F.col("file_id") != file_id)).items():
        assert _rows(marts.read(name)) == _rows(table), name
    assert all(r.rows_added == 0 for r in report if r.name != "shipment_cost_outliers")
    assert all(r.rows_added == r.rows_removed == r.rows_changed == 0
               for again in (marts.withdraw(file_id), marts.refresh(rows, every)) for r in again.collect())


def test_lines_that_fail_a_check_are_never_published(spark, raw, scratch):
    rows, events = raw
    every = loads.successful_load_ids(events).orderBy("load_event_id")
    first, *_, last = [r.load_event_id for r in every.collect()]
    required = quality.row_checks_not_null(["bronze_row_id", "file_id"])
    marts = stored_marts.StoredMarts(spark, scratch, required)
    marts.refresh(rows, every.limit(1))
    before = {name: _rows(marts.read(name)) for name in stored_marts.TABLES}

    # Deliberately corrupted: the rows of one load lose their number.
    lost = F.when(F.col("load_event_id") != last, F.col("bronze_row_id"))
    with pytest.raises(quality.FailedChecks) as failed:
        marts.refresh(rows.withColumn("bronze_row_id", lost), every)
    assert failed.value.failures == {"not_null(bronze_row_id)": silver.curate(rows.where(F.col("load_event_id") == last)).count()}
    assert {name: _rows(marts.read(name)) for name in stored_marts.TABLES} == before

    # The sound rows of the same loads are still taken.
    marts.refresh(rows, every)
    assert marts.read("curate_invoice_lines").count() == silver.curate(loads.visible_rows(rows, events)).count()


@pytest.mark.parametrize("part", [None, "id % 2"])
def test_checks_of_empty_and_sound_rows_pass(spark, scratch, part):
    change = VersionedTables(spark, scratch).change()
    small = [quality.RowCheck("below_ten", "id", F.col("id") >= 10)]
    change.write("t", spark.range(9), part, checks=small)
    change.write("t", spark.range(9).where("id > 20"), part, checks=small)
    change.write("t", spark.createDataFrame([], "id bigint"), part, checks=small)
    change.write("t", spark.range(30).where("id > 40").repartition(3, "id").distinct(), part, checks=small)
    with pytest.raises(quality.FailedChecks):
        change.write("t", spark.range(12), part, checks=small)
    change.commit()
    assert sorted(r.id for r in VersionedTables(spark, scratch).read("t").collect()) == list(range(9))


def test_two_writers_do_not_overwrite_each_other(spark, scratch):
    tables = VersionedTables(spark, scratch)
    first, second = tables.change(), tables.change()
    first.write("t", spark.range(3), "id % 2")
    second.write("t", spark.range(5))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()
    assert sorted(r.id for r in tables.read("t").collect()) == [0, 1, 2]
    assert [r.id for r in tables.read("t", ["1"]).collect()] == [1]


def test_layers_are_read_by_name_in_another_session(spark, raw, scratch):
    rows, events = raw
    published.PublishedLayers(spark, scratch).publish(sf_dir("sf0.001"))
    layers = published.PublishedLayers(spark.newSession(), scratch)
    kinds = [kind for _, _, kind in layers.names()]
    assert len(kinds) == 16 and kinds.count("view") == 4
    visible = loads.visible_rows(rows, events)
    for name, table in {"latest_load_state": loads.latest_load_state(events), "staged_rows": silver.staged_rows(visible),
                        "invoice_cells": silver.invoice_cells(visible)}.items():
        view = layers.read("silver", name)
        assert view.columns == table.columns
        assert [f.dataType for f in view.schema] == [f.dataType for f in table.schema]
        assert view.exceptAll(spark.createDataFrame(table.collect(), table.schema)).isEmpty() if name == "latest_load_state" else (
            view.count() == table.count() and view.agg(F.sum(F.xxhash64(*view.columns).cast("decimal(20,0)"))).first()
            == table.agg(F.sum(F.xxhash64(*table.columns).cast("decimal(20,0)"))).first())
    for layer, name in (("copper", "weekly_spend"), ("gold", "nothing")):
        with pytest.raises(KeyError):
            layers.read(layer, name)
