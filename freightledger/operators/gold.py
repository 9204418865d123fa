"""Spend marts and anomaly reports over curated lines.

Every mart is a grouped aggregation. Spark aggregates each partition first
(partial aggregation) and shuffles only one row per group and partition, so a
dominant account or week costs no more shuffle than any other key. Exact
distinct counts run as Spark's two-phase distinct aggregation, which spreads
the (group, value) pairs of a hot group over many tasks.

Two measures recur: ``total_credits`` sums ``net_amount`` of credit lines
(negative or zero) and ``total_charges`` sums it over the other lines with an
amount. Lines that do not qualify add 0, so these are never NULL, while a
plain sum of ``net_amount`` is NULL when every amount of the group is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightledger.functions.calendar import week_start



def sum_where(condition: Column, value: str = "net_amount") -> Column:
    """Sum of ``value`` over rows meeting ``condition``; other rows and NULL
    values add 0, so the result is never NULL."""
    zero = F.lit(0).cast("decimal(18,6)")
    return F.sum(F.when(F.coalesce(condition, F.lit(False)), F.coalesce(F.col(value), zero))
                 .otherwise(zero))


def credit_measures() -> list:
    return [
        F.sum("net_amount").alias("total_net_amount"),
        sum_where(F.col("is_credit")).alias("total_credits"),
        sum_where(~F.col("is_credit")).alias("total_charges"),
    ]


def charge_type_amounts() -> list:
    return [
        sum_where(F.col("charge_type") == F.lit(t)).alias(f"{t.lower()}_amount")
        for t in ("BASE", "FUEL", "ACCESSORIAL", "ADJUSTMENT", "RETURN", "OTHER")
    ]


def shipment_lines(curated: DataFrame) -> DataFrame:
    return curated.where(F.col("tracking_number").isNotNull())


def shipment_cost(curated: DataFrame) -> DataFrame:
    """Per tracking number: first date, invoice and account (three independent
    minimums), total cost, credits, charges and line count."""
    return (shipment_lines(curated)
            .groupBy("tracking_number")
            .agg(F.min("invoice_date").alias("invoice_date"),
                 F.min("invoice_number").alias("invoice_number"),
                 F.min("account_number").alias("account_number"),
                 F.sum("net_amount").alias("total_shipment_cost"),
                 sum_where(F.col("is_credit")).alias("total_credits"),
                 sum_where(~F.col("is_credit")).alias("total_charges"),
                 F.count(F.lit(1)).alias("line_count")))


def weekly_spend_unordered(curated: DataFrame) -> DataFrame:
    return (curated.where(F.col("invoice_date").isNotNull())
            .groupBy(week_start("invoice_date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("invoice_line_rows"),
                 F.count_distinct("tracking_number").alias("shipment_count"),
                 *credit_measures(),
                 *charge_type_amounts()))


def weekly_spend(curated: DataFrame) -> DataFrame:
    """Per Monday week of the invoice date: lines, shipments, net, credits,
    charges and the amount of each charge type; newest week first."""
    return weekly_spend_unordered(curated).orderBy(F.col("week_start").desc())


def accessorial_summary(curated: DataFrame) -> DataFrame:
    """Accessorial surcharges on shipment lines per code and description,
    largest total first."""
    return (shipment_lines(curated)
            .where(F.col("charge_type") == "ACCESSORIAL")
            .groupBy("charge_description_code", "charge_description")
            .agg(F.count(F.lit(1)).alias("occurrence_count"),
                 F.sum("net_amount").alias("total_amount"),
                 F.avg("net_amount").cast("double").alias("avg_amount"))
            .orderBy(F.col("total_amount").desc_nulls_first(),
                     F.col("charge_description_code").asc_nulls_first(),
                     F.col("charge_description").asc_nulls_first()))


def credit_lines(curated: DataFrame) -> DataFrame:
    """Every credit line, newest invoice and transaction date first."""
    return (curated.where(F.col("is_credit"))
            .select("invoice_date", "transaction_date", "invoice_number", "account_number",
                    "tracking_number", "charge_description",
                    F.col("net_amount").alias("credit_amount"))
            .orderBy(F.col("invoice_date").desc_nulls_first(),
                     F.col("transaction_date").desc_nulls_first()))


def load_audit_summary(curated: DataFrame) -> DataFrame:
    """What each load contributed; latest load first."""
    return (curated.groupBy("load_event_id", "file_id")
            .agg(F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"),
                 F.count(F.lit(1)).alias("invoice_line_rows"),
                 F.count_if(F.col("line_type") == "shipment_line").alias("shipment_lines"),
                 F.count_if(F.col("line_type") == "non_shipment_line").alias("non_shipment_lines"),
                 F.count_if(F.coalesce(F.col("is_credit"), F.lit(False))).alias("credit_lines"),
                 F.min("invoice_date").alias("min_invoice_date"),
                 F.max("invoice_date").alias("max_invoice_date"),
                 *credit_measures())
            .orderBy(F.col("last_ingested_at").desc_nulls_first()))


DUPLICATE_KEYS = ("invoice_number", "account_number", "tracking_number", "transaction_date",
                  "charge_description_code", "charge_description", "net_amount")


def duplicate_charges(curated: DataFrame) -> DataFrame:
    """Shipment charges repeated on all seven keys (NULL equal to NULL); counts
    and totals cover all copies."""
    return (shipment_lines(curated)
            .groupBy(*DUPLICATE_KEYS)
            .agg(F.count(F.lit(1)).alias("dup_count"),
                 F.sum("net_amount").alias("dup_total_amount"))
            .where(F.col("dup_count") > 1)
            .orderBy(F.col("dup_total_amount").desc_nulls_first(), F.col("dup_count").desc()))


def _z_score_filter(z: Column, threshold: float) -> Column:
    # The statistics are doubles; an exact z of 3 may compute as 2.9999999999999996.
    return F.round(z, 9) >= F.lit(threshold)


def shipment_cost_outliers(shipments: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Shipments whose total cost is ``threshold`` or more population standard
    deviations above the mean of all shipment costs (outliers included).

    The mean and deviation are one global aggregate: a single row of three
    numbers, read as scalars and used as literals in the filter, so the
    shipments are scanned once more without any join.
    """
    costs = shipments.where(F.col("total_shipment_cost").isNotNull())
    cost = F.col("total_shipment_cost").cast("double")
    stats = costs.agg(F.avg(cost).alias("mean_cost"),
                      F.stddev_pop(cost).alias("sd_cost"),
                      F.count(F.lit(1)).alias("n_costs")).first()
    return costs_above_mean(costs, stats["n_costs"], stats["mean_cost"], stats["sd_cost"], threshold)


def costs_above_mean(costs: DataFrame, n_costs: int, mean: float | None, deviation: float | None,
                     threshold: float = 3.0) -> DataFrame:
    """The shipments whose cost lies ``threshold`` deviations above the given mean, highest first."""
    columns = [*costs.columns, "z_score"]
    if not deviation or n_costs < 10:
        return costs.withColumn("z_score", F.lit(None).cast("double")).select(*columns).limit(0)
    z = (F.col("total_shipment_cost").cast("double") - F.lit(mean)) / F.lit(deviation)
    return (costs.withColumn("z_score", z)
            .where(_z_score_filter(F.col("z_score"), threshold))
            .select(*columns)
            .orderBy(F.col("z_score").desc(), F.col("total_shipment_cost").desc()))
