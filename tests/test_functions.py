"""Edge cases of the column functions: names, cleaning, parsing, outlier boundary."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from freightledger.functions.parsing import parse_date, parse_decimal, parse_int
from freightledger.functions.text import clean_cells, fit_width, strip_spaces
from freightledger.operators import gold
from freightledger.operators.silver import layout_names


def _one(spark, column, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(column).collect()]


def test_layout_names_rejects_short_header():
    with pytest.raises(ValueError):
        layout_names(["a"] * 10, width=244)
    assert len(layout_names([f"c{i}" for i in range(250)])) == 244


def test_clean_cells(spark):
    # Made-up cells with tabs, no-break and ideographic spaces.
    row = ["\ta\xa0", "   ", "0", None, "\x1c b c \u3000", "\u200bx", "A  B"]
    got = spark.createDataFrame([(row,)], "c array<string>").select(
        clean_cells("c").alias("c")).first().c
    assert got == ["a", None, "0", None, "b c", "\u200bx", "A  B"]


def test_fit_width(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), ([],)], "c array<string>")
    got = [r.c for r in df.select(fit_width("c", 4).alias("c")).collect()]
    assert got == [["a", "b", "c", None], [None] * 4]
    wide = spark.createDataFrame([([None] * 249 + ["x"],)], "c array<string>")
    assert wide.select(fit_width("c", 244).alias("c")).first().c == [None] * 244


def test_strip_spaces_only_trims_spaces(spark):
    assert _one(spark, strip_spaces("v"), [" a ", "\ta", "", "  "]) == ["a", "\ta", None, None]


def test_parse_date(spark):
    values = ["2025-08-23", "2025-08-23 00:00:00", "8/23/2025", "20250823", "45892", "2025",
              "2/30/2025", "2025-08-23 junk", "2025-8-23", "12/31/2024", None]
    d = dt.date(2025, 8, 23)
    assert _one(spark, parse_date(F.col("v")), values) == [
        d, d, d, d, None, None, None, None, None, dt.date(2024, 12, 31), None]


def test_parse_numbers(spark):
    assert _one(spark, parse_int(F.col("v")), ["1", "-2", "1.0", "+3", "99999999999", "x"]) == [
        1, -2, None, 3, None, None]
    got = _one(spark, parse_decimal(F.col("v")),
               ["12.50", "12.5", "1e-05", "1,234.50", "N/A", "NaN", "-0.0000005", ".5",
                "1234567890123", "$5"])
    assert got == [Decimal("12.5"), Decimal("12.5"), Decimal("0.00001"), None, None, None,
                   Decimal("-0.000001"), Decimal("0.5"), None, None]


def test_outlier_boundary(spark):
    costs = [Decimal("12.34")] * 9 + [Decimal("57.77")]
    shipments = spark.createDataFrame(
        [(f"T{i}", c) for i, c in enumerate(costs)],
        "tracking_number string, total_shipment_cost decimal(28,6)")
    got = gold.shipment_cost_outliers(shipments).collect()
    assert len(got) == 1 and got[0].tracking_number == "T9"
    assert got[0].z_score == pytest.approx(3.0)


def test_outlier_needs_spread(spark):
    flat = spark.createDataFrame([(f"T{i}", Decimal("5")) for i in range(20)],
                                 "tracking_number string, total_shipment_cost decimal(28,6)")
    assert gold.shipment_cost_outliers(flat).count() == 0
    low = spark.createDataFrame([(f"T{i}", Decimal("5")) for i in range(20)] + [("L", Decimal("0"))],
                                "tracking_number string, total_shipment_cost decimal(28,6)")
    assert gold.shipment_cost_outliers(low).count() == 0


def test_strict_curation_fails_on_bad_values(spark):
    from freightledger.operators.silver import curate
    from freightledger.sources.tables import INVOICE_ROW_SCHEMA
    cells = [None] * 244
    cells[52] = "1,234.50"
    rows = spark.createDataFrame([(1, "F", "L", 1, cells, dt.datetime(2025, 1, 1))],
                                 INVOICE_ROW_SCHEMA)
    assert curate(rows).first().net_amount is None
    with pytest.raises(Exception, match="untypable"):
        curate(rows, strict=True).collect()


def test_staged_rows_accept_json_text(spark):
    from freightledger.operators.silver import staged_rows
    rows = spark.createDataFrame([(1, "F", "L", 1, '["a", null, ""]', dt.datetime(2025, 1, 1))],
                                 "bronze_row_id long, file_id string, load_event_id string, "
                                 "row_number int, raw_values string, ingested_at timestamp")
    got = staged_rows(rows).first()
    assert got.raw_values == ["a", None, ""] and got.raw_values_len == 3


def test_header_from_csv(spark, scratch):
    from freightledger.operators.silver import header_from_csv, layout_names
    path = f"{scratch}/header.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\ufeffAccount Number,BOL # 1,,3rd Party\n1,2,3,4\n")
    labels = header_from_csv(spark, path)
    assert layout_names(labels, width=4) == ["account_number", "bol_1", "col", "col_3rd_party"]


def test_header_record_names_the_curated_positions(spark):
    from freightledger.layout import DATE_FIELDS, DECIMAL_FIELDS, INT_FIELDS, TEXT_FIELDS
    from freightledger.operators.silver import header_labels
    from freightledger.sources.tables import read_table
    from tests.conftest import sf_dir
    names = layout_names(header_labels(read_table(spark, sf_dir("sf0.01"), "layout_header")))
    assert len(names) == 244 and len(set(names)) == 244
    fields = {**TEXT_FIELDS, **DATE_FIELDS, **INT_FIELDS, **DECIMAL_FIELDS}
    renamed = {"delivery_date": "shipment_delivery_date"}
    for name, pos in fields.items():
        assert names[pos] == renamed.get(name, name)
