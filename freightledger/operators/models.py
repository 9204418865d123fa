"""Learned views of shipment cost and spend: expected-cost anomalies, spend
forecasts and the residential versus commercial comparison.

All three start from aggregates (one row per shipment, or per account and
week), so the heavy lifting is the same partial aggregation as the marts; the
models then run on those much smaller tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightledger.functions.calendar import week_start
from freightledger.operators.gold import shipment_lines, sum_where

# Accessorial codes that mark a delivery to a residence: residential
# surcharge, its peak-season form, residential delivery-area, peak and
# remote-area surcharges.
RESIDENTIAL_CODES = ("RES", "HRS", "LDR", "PFR", "RDR")


def shipment_profiles(curated: DataFrame) -> DataFrame:
    """Per shipment: account, service, zone, billed weight, delivery type and cost.

    Service, zone and weight come from the shipment's base transportation
    lines (the smallest value when several differ); the delivery type is
    residential when any line carries a residential surcharge code.
    """
    base = F.col("charge_type") == "BASE"
    return (shipment_lines(curated)
            .groupBy("tracking_number")
            .agg(F.min("account_number").alias("account_number"),
                 F.min(F.when(base, F.col("charge_description"))).alias("service"),
                 F.min(F.when(base, F.col("zone"))).alias("zone"),
                 F.max(F.when(base, F.col("billed_weight"))).alias("billed_weight"),
                 F.max(F.col("charge_description_code").isin(*RESIDENTIAL_CODES).cast("int"))
                 .alias("residential"),
                 F.sum("net_amount").alias("total_shipment_cost"),
                 sum_where(base).alias("base_amount"),
                 sum_where(F.col("charge_type") == "ACCESSORIAL").alias("accessorial_amount"))
            .withColumn("delivery_type", F.when(F.col("residential") == 1, F.lit("RESIDENTIAL"))
                        .otherwise(F.lit("COMMERCIAL")))
            .drop("residential"))


def residential_vs_commercial_cost(curated: DataFrame) -> DataFrame:
    """Shipment cost of residential against commercial deliveries, overall and
    per service: shipments, total, mean and median cost, mean base and
    accessorial amounts."""
    profiles = shipment_profiles(curated).where(F.col("total_shipment_cost").isNotNull())
    cost = F.col("total_shipment_cost")
    return (profiles
            .withColumn("service", F.coalesce("service", F.lit("(no base charge)")))
            .rollup("delivery_type", "service")
            .agg(F.grouping_id().alias("gid"),
                 F.count(F.lit(1)).alias("shipments"),
                 F.sum(cost).alias("total_cost"),
                 F.avg(cost).cast("double").alias("avg_cost"),
                 F.percentile_approx(cost, 0.5, 10000).alias("median_cost"),
                 F.avg("base_amount").cast("double").alias("avg_base_amount"),
                 F.avg("accessorial_amount").cast("double").alias("avg_accessorial_amount"))
            .where(F.col("gid") < 3)
            .select("delivery_type",
                    F.when(F.col("gid") == 1, F.lit("ALL")).otherwise(F.col("service"))
                    .alias("service"),
                    "shipments", "total_cost", "avg_cost", "median_cost", "avg_base_amount",
                    "avg_accessorial_amount")
            .orderBy("service", "delivery_type"))


def weekly_account_series(curated: DataFrame) -> DataFrame:
    """Per account and calendar week, from its first invoice week to the latest
    one of all accounts: net spend, with 0 for weeks without lines."""
    weekly = (curated.where(F.col("invoice_date").isNotNull()
                            & F.col("account_number").isNotNull())
              .groupBy("account_number", week_start("invoice_date").alias("week_start"))
              .agg(F.coalesce(F.sum("net_amount"), F.lit(0)).alias("net_amount")))
    latest = weekly.agg(F.max("week_start").alias("latest")).first()["latest"]
    calendar = (weekly.groupBy("account_number").agg(F.min("week_start").alias("first"))
                .select("account_number", F.explode(F.sequence(
                    "first", F.lit(latest).cast("date"), F.expr("INTERVAL 7 DAYS"))).alias("week_start")))
    return (calendar.join(weekly, ["account_number", "week_start"], "left")
            .select("account_number", "week_start",
                    F.coalesce("net_amount", F.lit(0)).cast("decimal(28,6)").alias("net_amount")))


def weekly_spend_forecast(series: DataFrame, horizon: int = 4) -> DataFrame:
    """Net spend per account for the ``horizon`` weeks after its series ends.

    A least-squares line through all weeks of the account (``regr_slope`` and
    ``regr_intercept``, computed as grouped aggregates), extended forward.
    Accounts with a single week forecast that week's amount.
    """
    y = F.col("net_amount").cast("double")
    week = F.unix_date("week_start") / 7
    fit = (series.groupBy("account_number")
           .agg(F.max("week_start").alias("last_week"),
                F.count(F.lit(1)).alias("history_weeks"),
                F.regr_slope(y, week).alias("slope"),
                F.regr_intercept(y, week).alias("intercept"),
                F.avg(y).alias("mean")))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    forecast = fit.select("*", steps)
    value = F.when(F.col("slope").isNull(), F.col("mean")).otherwise(
        F.col("intercept") + F.col("slope") * (F.unix_date("last_week") / 7 + F.col("step")))
    return forecast.select(
        "account_number",
        F.date_add("last_week", F.col("step") * 7).alias("week_start"),
        F.col("step").cast("int").alias("weeks_ahead"),
        F.round(value, 2).alias("forecast_net_amount"),
        F.col("history_weeks").cast("int"),
        F.round(F.coalesce("slope", F.lit(0.0)), 4).alias("weekly_trend"))


COST_FEATURES = ("service", "zone", "account_number")


def cost_model_frame(profiles: DataFrame) -> DataFrame:
    """Shipments with a positive cost; others can't be above what is expected.

    A missing weight has a feature of its own, so its shipments are scored too.
    """
    return (profiles.where(F.col("total_shipment_cost") > 0)
            .fillna({"service": "(none)", "zone": "(none)", "account_number": "(none)"})
            .withColumn("log_cost", F.log(F.col("total_shipment_cost").cast("double")))
            .withColumn("log_weight", F.log1p(F.greatest(F.coalesce(F.col("billed_weight").cast("double"), F.lit(0.0)),
                                                      F.lit(0.0))))
            .withColumn("no_weight", F.col("billed_weight").isNull().cast("double")))


def fit_cost_model(train: DataFrame):
    """Log-linear cost model: log(cost) from service, zone, account (one-hot)
    and log(1 + billed weight), fitted with Spark ML's distributed solver."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in COST_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in COST_FEATURES],
                            outputCols=[f"{c}_vec" for c in COST_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in COST_FEATURES] + ["log_weight", "no_weight"],
                                outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="log_cost", regParam=0.01,
                                  elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, regression]).fit(train)


def expected_cost_anomalies(curated: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Shipments far above the cost the model expects for their service, zone,
    weight and account.

    The residual (log cost minus predicted log cost) is standardized by the
    residual standard deviation over all shipments; shipments with a
    standardized residual of ``threshold`` or more are reported, largest
    first, with their expected cost and the ratio of actual to expected.
    """
    frame = cost_model_frame(shipment_profiles(curated)).persist()
    model = fit_cost_model(frame)
    scored = model.transform(frame).withColumn("residual", F.col("log_cost") - F.col("prediction"))
    spread = scored.agg(F.stddev_pop("residual").alias("sd")).first()["sd"]
    result = (scored
              .withColumn("expected_cost", F.round(F.exp("prediction"), 2))
              .withColumn("cost_ratio", F.round(F.exp("residual"), 4))
              .withColumn("residual_z", F.col("residual") / F.lit(spread or 1.0))
              .where(F.lit(bool(spread)) & (F.round("residual_z", 9) >= threshold))
              .select("tracking_number", "account_number", "service", "zone", "billed_weight",
                      "total_shipment_cost", "expected_cost", "cost_ratio",
                      F.round("residual_z", 4).alias("residual_z"))
              .orderBy(F.col("residual_z").desc(), "tracking_number"))
    return result
