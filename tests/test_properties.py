"""Laws that hold for any input, checked on generated raw rows (made up by
hypothesis): cost splits, cell counts and independence from partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from freightledger.operators import gold, silver
from freightledger.sources.tables import INVOICE_ROW_SCHEMA

CATEGORIES = st.sampled_from(["SHP", "ADJ", "RTN", "MIS", None])
DETAILS = st.sampled_from(["MAN", "WWS", "FC", None])
CODES = st.sampled_from(["1", "2", "3", "12", "FSC", "RES", "CAR", "003", "fsc", None])
AMOUNTS = st.one_of(st.none(), st.decimals(min_value=-500, max_value=500, places=2,
                                           allow_nan=False, allow_infinity=False).map(str),
                    st.sampled_from(["N/A", "1,234.50", "1e-05"]))
DATES = st.one_of(st.none(), st.dates(dt.date(2024, 1, 1), dt.date(2025, 12, 31)).map(str),
                  st.sampled_from(["8/23/2025", "20250823", "2/30/2025"]))
TRACKING = st.one_of(st.none(), st.sampled_from([f"T{i}" for i in range(6)]))

LINE = st.tuples(TRACKING, CATEGORIES, DETAILS, CODES, AMOUNTS, DATES,
                 st.integers(min_value=0, max_value=250))


def _rows(lines):
    out = []
    for i, (tracking, category, detail, code, amount, date, width) in enumerate(lines):
        cells = [None] * max(width, 1)

        def put(pos, value):
            if pos < len(cells):
                cells[pos] = value

        put(2, "A1")
        put(4, date)
        put(5, "INV1")
        put(20, tracking)
        put(34, category)
        put(35, detail)
        put(44, code)
        put(52, amount)
        out.append((i + 1, "F1", "L1", i + 1, cells, dt.datetime(2025, 1, 1)))
    return out


SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=25))
def test_cost_laws(spark, lines):
    curated = silver.curate(spark.createDataFrame(_rows(lines), INVOICE_ROW_SCHEMA)).cache()
    amounts = [(r.tracking_number, r.invoice_date, r.net_amount) for r in curated.collect()]
    for r in gold.shipment_cost(curated).collect():
        own = [a for t, _, a in amounts if t == r.tracking_number]
        assert r.total_credits <= 0 <= r.total_charges
        if all(a is not None for a in own):
            assert r.total_shipment_cost == r.total_credits + r.total_charges
    for w in gold.weekly_spend(curated).collect():
        parts = (w.base_amount + w.fuel_amount + w.accessorial_amount + w.adjustment_amount
                 + w.return_amount + w.other_amount)
        own = [a for _, d, a in amounts
               if d is not None and d - dt.timedelta(days=d.weekday()) == w.week_start]
        assert len(own) == w.invoice_line_rows
        if all(a is not None for a in own):
            assert parts == w.total_net_amount == w.total_credits + w.total_charges
    curated.unpersist()


@SETTINGS
@given(st.lists(LINE, min_size=0, max_size=25))
def test_cells_match_array_lengths(spark, lines):
    rows = spark.createDataFrame(_rows(lines), INVOICE_ROW_SCHEMA)
    expected = sum(max(width, 1) for *_, width in lines)
    assert silver.invoice_cells(rows).count() == expected


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=25), st.integers(min_value=1, max_value=6))
def test_results_do_not_depend_on_partitioning(spark, lines, parts):
    rows = spark.createDataFrame(_rows(lines), INVOICE_ROW_SCHEMA)

    def marts(df):
        curated = silver.curate(df)
        return (sorted(map(tuple, gold.shipment_cost(curated).collect()), key=str),
                sorted(map(tuple, gold.weekly_spend(curated).collect()), key=str),
                sorted(map(tuple, gold.duplicate_charges(curated).collect()), key=str))

    assert marts(rows.coalesce(1)) == marts(rows.repartition(parts))
