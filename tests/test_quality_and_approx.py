"""Checks find planted violations; approximate and graph results agree with
brute force on the tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from freightledger.operators import quality as q
from freightledger.plans import checks, marts, reports
from tests.conftest import sf_dir


def test_generic_checks(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, "a", None), (None, None, None), (None, None, "y")],
                               "id int, k string, v string")
    assert q.not_null(df, "id").count() == 2
    assert [tuple(r) for r in q.unique(df, "k").collect()] == [("a", 2)]
    assert q.unique(df.where("k is null"), "k").count() == 0
    combos = {tuple(r) for r in q.unique_combination(df.select("id", "k"), ["id", "k"]).collect()}
    assert combos == {(None, None, 2)}
    parent = spark.createDataFrame([("x",)], "v string")
    assert [r.v for r in q.relationships(df, "v", parent, "v").collect()] == ["y"]
    assert [tuple(r) for r in q.accepted_values(df, "v", ["x"]).collect()] == [("y", 1)]
    counts = {(r.check, r.column): r.failures for r in q.count_failures(
        df, q.row_checks_not_null(["id", "k"])).collect()}
    assert counts == {("not_null", "id"): 2, ("not_null", "k"): 2}


def test_check_suite_reports_45_checks(spark):
    report = checks.run_quality_checks(spark, sf_dir("odd")).collect()
    assert len(report) == 45
    failed = {(r.table, r.column): r.failures for r in report if not r.passed}
    nulls = checks.not_null_violations(spark, sf_dir("odd")).groupBy("column").count().collect()
    assert {("curated_lines", r.column): r["count"] for r in nulls} == failed


@pytest.fixture(scope="module")
def root():
    return sf_dir("sf0.1")


def test_approx_weekly_shipments_bounds(spark, root):
    approx = {r.week_start: r for r in reports.approx_weekly_shipments(spark, root).collect()}
    exact = {r.week_start: r for r in marts.weekly_spend(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for week, e in exact.items():
        a = approx[week]
        assert a.invoice_line_rows == e.invoice_line_rows
        if e.shipment_count <= 100:
            assert a.approx_shipment_count == e.shipment_count
        assert abs(a.approx_shipment_count - e.shipment_count) <= 0.05 * e.shipment_count


def test_approx_quantiles_rank_bounds(spark, root):
    costs = sorted(r[0] for r in marts.shipment_cost(spark, root)
                   .where("total_shipment_cost is not null").select("total_shipment_cost").collect())
    n = len(costs)
    for r in reports.approx_shipment_cost_quantiles(spark, root).collect():
        target = math.ceil(r.quantile * n)
        ranks = [i + 1 for i, c in enumerate(costs) if c == r.cost]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_frequent_codes_bounds(spark, root):
    lines = marts.curate_invoice_lines(spark, root)
    n = lines.count()
    exact = {r[0]: r[1] for r in lines.groupBy("charge_description_code").count().collect()}
    got = {r[0]: r[1] for r in reports.frequent_charge_codes_approx(spark, root).collect()}
    for code, count in exact.items():
        if count >= 0.01 * n:
            assert code in got
        if count < 0.005 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.001 * n


def test_linked_groups_match_union_find(spark, root):
    from freightledger.functions.text import raw_field
    from freightledger.plans.inputs import visible
    pairs = visible(spark, root).select(raw_field(20).alias("t"), raw_field(13).alias("l")).collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for t, lead in pairs:
        for v in (t, lead):
            if v is not None:
                parent.setdefault(v, v)
        if t is not None and lead is not None and t != lead:
            a, b = find(t), find(lead)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for v in parent:
        members[find(v)].append(v)
    expected = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.tracking_number: (r.group_id, r.group_size)
           for r in reports.linked_shipment_groups(spark, root).collect()}
    assert got == expected
    assert max(size for _, size in got.values()) > 1


def test_planted_raw_violations_match_statements(spark, scratch):
    import datetime as dt

    from freightledger.plans.sql import statement
    from freightledger.sources.tables import SCHEMAS, table_path
    from tests.compare import assert_same_rows, duck_connection

    t = dt.datetime(2025, 1, 1)
    # Made-up raw tables with one violation of each kind planted.
    registry = [("F1", "a.xlsx", "h1", 10, None, t, None), ("F1", "b.xlsx", "h2", -5, None, t, None),
                ("F3", None, "h2", 7, None, t, None)]
    events = [("L1", "F1", t, t, "SUCCESS", 3, 3, None, "v1", t),
              ("L2", "F9", t, None, "DONE", -1, 0, None, "v1", t),
              ("L3", "F3", None, None, None, 0, 0, None, "v1", t)]
    rows = [(1, "F1", "L1", 1, ["x"], t), (1, "F1", "L1", 2, ["y"], t), (2, "F1", "L1", 2, ["y"], t),
            (3, "F8", "L7", 0, None, t)]
    for name, data in (("file_registry", registry), ("load_event", events), ("invoice_row", rows)):
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(table_path(scratch, name))
    con = duck_connection(scratch)
    for name in ("bronze_constraint_violations", "orphan_references", "unique_violations"):
        job = getattr(checks, name)
        got = job(spark, scratch)
        assert got.count() > 0
        assert_same_rows(got, con.execute(statement(name)).df())
