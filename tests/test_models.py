"""Forecast on an exact linear series, held-out accuracy of the cost model,
and the residential split against a brute-force count."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from freightledger.operators import models
from freightledger.plans import marts, reports
from tests.conftest import sf_dir


def test_forecast_extends_a_linear_trend(spark):
    start = dt.date(2025, 1, 6)
    rows = [("A", start + dt.timedelta(weeks=i), Decimal(100 + 10 * i)) for i in range(20)]
    rows += [("B", start, Decimal("50"))]
    series = spark.createDataFrame(rows, "account_number string, week_start date, "
                                         "net_amount decimal(28,6)")
    got = {(r.account_number, r.weeks_ahead): r
           for r in models.weekly_spend_forecast(series, horizon=3).collect()}
    assert [got[("A", h)].forecast_net_amount for h in (1, 2, 3)] == [300.0, 310.0, 320.0]
    assert got[("A", 1)].week_start == start + dt.timedelta(weeks=20)
    assert got[("B", 2)].forecast_net_amount == 50.0


def test_weekly_series_fills_gaps(spark):
    curated = spark.createDataFrame(
        [("A", dt.date(2025, 1, 6), Decimal("5")), ("A", dt.date(2025, 1, 22), Decimal("7"))],
        "account_number string, invoice_date date, net_amount decimal(18,6)")
    got = [(str(r.week_start), r.net_amount) for r in
           models.weekly_account_series(curated).orderBy("week_start").collect()]
    assert got == [("2025-01-06", Decimal("5")), ("2025-01-13", Decimal("0")),
                   ("2025-01-20", Decimal("7"))]


def test_a_dormant_account_is_forecast_after_the_latest_week_of_all(spark):
    # Made-up spend: account B stopped long before A.
    start = dt.date(2025, 1, 6)
    curated = spark.createDataFrame(
        [("A", start + dt.timedelta(weeks=i), Decimal("5")) for i in range(30)]
        + [("B", start + dt.timedelta(weeks=i), Decimal("9")) for i in range(4)],
        "account_number string, invoice_date date, net_amount decimal(18,6)")
    forecast = models.weekly_spend_forecast(models.weekly_account_series(curated), horizon=1).collect()
    assert {(r.account_number, r.week_start, r.history_weeks) for r in forecast} == {
        (account, start + dt.timedelta(weeks=30), 30) for account in "AB"}


def test_an_expensive_shipment_without_weight_is_an_anomaly(spark):
    # Made-up lines: alike shipments, of which some have no weight and one costs far more.
    rows = [(f"T{i:03}", "A", "Ground", "2", None if i % 4 == 0 else Decimal("3"), "BASE", "X",
             Decimal("900") if i == 8 else Decimal(10 + i % 3)) for i in range(120)]
    rows.append(("FREE", "A", "Ground", "2", Decimal("3"), "BASE", "X", Decimal("0")))
    curated = spark.createDataFrame(rows, "tracking_number string, account_number string, "
                                    "charge_description string, zone string, billed_weight decimal(18,6), "
                                    "charge_type string, charge_description_code string, net_amount decimal(18,6)")
    curated = curated.withColumn("line_type", F.lit("SHIPMENT")).withColumn("is_credit", F.lit(False))
    assert [r.tracking_number for r in models.expected_cost_anomalies(curated).collect()] == ["T008"]


def test_cost_model_beats_the_mean_on_held_out_shipments(spark):
    frame = models.cost_model_frame(
        models.shipment_profiles(marts.curate_invoice_lines(spark, sf_dir("sf0.1"))))
    train, test = frame.randomSplit([0.8, 0.2], seed=7)
    model = models.fit_cost_model(train)
    mean = train.agg(F.avg("log_cost")).first()[0]
    scored = model.transform(test).agg(
        F.avg((F.col("log_cost") - F.col("prediction")) ** 2).alias("model"),
        F.avg((F.col("log_cost") - F.lit(mean)) ** 2).alias("baseline")).first()
    assert scored.model < 0.8 * scored.baseline


def test_residential_split_matches_brute_force(spark):
    root = sf_dir("sf0.01")
    lines = marts.curate_invoice_lines(spark, root).where("tracking_number is not null") \
        .select("tracking_number", "charge_description_code", "net_amount").toPandas()
    residential = set(lines[lines.charge_description_code.isin(models.RESIDENTIAL_CODES)]
                      .tracking_number)
    totals = lines.groupby("tracking_number").net_amount.apply(
        lambda s: None if s.isna().all() else sum(v for v in s if v is not None))
    totals = totals.dropna()
    expected = {"RESIDENTIAL": sum(1 for t in totals.index if t in residential),
                "COMMERCIAL": sum(1 for t in totals.index if t not in residential)}
    got = {r.delivery_type: r.shipments for r in
           reports.residential_vs_commercial_cost(spark, root).where("service = 'ALL'").collect()}
    assert got == expected
