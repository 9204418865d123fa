"""A hand-built two-load invoice with known results for every mart.

Load L1 is invoice INV9 on account A1, load L2 is INV10 on A2. Transaction
date equals invoice date and the description equals the charge code. The
rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from freightledger.operators import gold, silver
from freightledger.operators.loads import visible_rows
from freightledger.sources.tables import INVOICE_ROW_SCHEMA, LOAD_EVENT_SCHEMA

LINES = [
    # load, invoice_date, tracking, category, detail, code, net_amount
    ("L1", "2025-08-23", "T1", "SHP", "MAN", "3", "10.00"),
    ("L1", "2025-08-23", "T1", "SHP", "MAN", "FSC", "1.50"),
    ("L1", "2025-08-23", "T1", "SHP", "MAN", "RES", "4.00"),
    ("L1", "2025-08-23", "T1", "SHP", "MAN", "RES", "4.00"),
    ("L1", "2025-08-23", "T2", "SHP", "WWS", "12", "20.00"),
    ("L1", "2025-08-23", "T2", "SHP", "MAN", "003", "5.00"),
    ("L1", "2025-08-23", None, None, None, None, "7.25"),
    ("L1", "2025-08-23", "T3", "RTN", "MAN", "3", "8.00"),
    ("L2", "2025-08-24", "T1", "ADJ", None, "FSC", "-0.50"),
    ("L2", "2025-08-25", "T2", "ADJ", None, "3", "-3.00"),
    ("L2", "2025-08-25", "T4", "ADJ", None, "RES", "2.00"),
    ("L2", "2025-08-25", "T5", "SHP", "MAN", "1", "0.00"),
    ("L2", "2025-08-25", "T6", "SHP", "MAN", "CAR", None),
    ("L2", "2025-08-25", "T6", "SHP", "MAN", "CAR", None),
    ("L2", None, None, "ADJ", None, None, "-1.00"),
]

EXPECTED_TYPES = ["BASE", "FUEL", "ACCESSORIAL", "ACCESSORIAL", "BASE", "OTHER", "OTHER", "RETURN",
                  "FUEL", "ADJUSTMENT", "ACCESSORIAL", "BASE", "ACCESSORIAL", "ACCESSORIAL",
                  "ADJUSTMENT"]
EXPECTED_CREDIT = [False] * 8 + [True, True, False, False, None, None, True]


def _raw(load, date, tracking, category, detail, code, amount):
    cells = [None] * 244
    invoice, account = ("INV9", "A1") if load == "L1" else ("INV10", "A2")
    cells[2], cells[4], cells[5], cells[11] = account, date, invoice, date
    cells[20], cells[34], cells[35], cells[44], cells[45] = tracking, category, detail, code, code
    cells[52] = amount
    return cells


@pytest.fixture(scope="module")
def curated(spark):
    stamp = dt.datetime(2025, 8, 26, 12, 0)
    rows = [(i + 1, f"F{line[0]}", line[0], i + 1, _raw(*line), stamp + dt.timedelta(minutes=i))
            for i, line in enumerate(LINES)]
    events = [(load, f"F{load}", stamp, stamp, "SUCCESS", 0, 0, None, "v1", stamp)
              for load in ("L1", "L2")]
    raw = spark.createDataFrame(rows, INVOICE_ROW_SCHEMA)
    ev = spark.createDataFrame(events, LOAD_EVENT_SCHEMA)
    return silver.curate(visible_rows(raw, ev)).cache()


def test_classification(curated):
    got = curated.orderBy("bronze_row_id").select("charge_type", "is_credit").collect()
    assert [r.charge_type for r in got] == EXPECTED_TYPES
    assert [r.is_credit for r in got] == EXPECTED_CREDIT


def test_shipment_cost(curated):
    got = {r.tracking_number: r for r in gold.shipment_cost(curated).collect()}
    expected = {
        "T1": ("2025-08-23", "INV10", "A1", D("19.00"), D("-0.50"), D("19.50"), 5),
        "T2": ("2025-08-23", "INV10", "A1", D("22.00"), D("-3.00"), D("25.00"), 3),
        "T3": ("2025-08-23", "INV9", "A1", D("8.00"), D("0"), D("8.00"), 1),
        "T4": ("2025-08-25", "INV10", "A2", D("2.00"), D("0"), D("2.00"), 1),
        "T5": ("2025-08-25", "INV10", "A2", D("0.00"), D("0"), D("0.00"), 1),
        "T6": ("2025-08-25", "INV10", "A2", None, D("0"), D("0"), 2),
    }
    assert set(got) == set(expected)
    for key, (date, inv, acct, total, credits, charges, lines) in expected.items():
        r = got[key]
        assert (str(r.invoice_date), r.invoice_number, r.account_number) == (date, inv, acct)
        assert (r.total_shipment_cost, r.total_credits, r.total_charges, r.line_count) == (
            total, credits, charges, lines)


def test_weekly_spend(curated):
    got = gold.weekly_spend(curated).collect()
    assert [str(r.week_start) for r in got] == ["2025-08-25", "2025-08-18"]
    late, early = got
    assert (late.invoice_line_rows, late.shipment_count, late.total_net_amount) == (5, 4, D("-1.00"))
    assert (late.total_credits, late.total_charges) == (D("-3.00"), D("2.00"))
    assert (late.accessorial_amount, late.adjustment_amount, late.base_amount) == (
        D("2.00"), D("-3.00"), D("0"))
    assert (early.invoice_line_rows, early.shipment_count, early.total_net_amount) == (
        9, 3, D("59.25"))
    assert (early.total_credits, early.total_charges) == (D("-0.50"), D("59.75"))
    assert (early.base_amount, early.fuel_amount, early.accessorial_amount) == (
        D("30.00"), D("1.00"), D("8.00"))
    assert (early.return_amount, early.other_amount, early.adjustment_amount) == (
        D("8.00"), D("12.25"), D("0"))


def test_load_audit(curated):
    got = {r.load_event_id: r for r in gold.load_audit_summary(curated).collect()}
    l1, l2 = got["L1"], got["L2"]
    assert (l1.invoice_line_rows, l1.shipment_lines, l1.non_shipment_lines, l1.credit_lines) == (
        8, 7, 1, 0)
    assert (l1.total_net_amount, l1.total_credits, l1.total_charges) == (
        D("59.75"), D("0"), D("59.75"))
    assert (l2.invoice_line_rows, l2.shipment_lines, l2.non_shipment_lines, l2.credit_lines) == (
        7, 6, 1, 3)
    assert (l2.total_net_amount, l2.total_credits, l2.total_charges) == (
        D("-2.50"), D("-4.50"), D("2.00"))


def test_accessorial_summary(curated):
    got = gold.accessorial_summary(curated).collect()
    assert [(r.charge_description_code, r.occurrence_count, r.total_amount) for r in got] == [
        ("CAR", 2, None), ("RES", 3, D("10.00"))]
    assert got[0].avg_amount is None
    assert got[1].avg_amount == pytest.approx(10 / 3)


def test_credit_lines_order(curated):
    got = gold.credit_lines(curated).collect()
    assert [r.credit_amount for r in got] == [D("-1.00"), D("-3.00"), D("-0.50")]


def test_duplicates(curated):
    got = gold.duplicate_charges(curated).collect()
    assert [(r.tracking_number, r.charge_description_code, r.dup_count, r.dup_total_amount)
            for r in got] == [("T6", "CAR", 2, None), ("T1", "RES", 2, D("8.00"))]


def test_no_outliers_with_few_shipments(curated):
    assert gold.shipment_cost_outliers(gold.shipment_cost(curated)).count() == 0
