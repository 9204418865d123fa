"""Jobs for the analytical reports, approximate aggregates and shipment links.

Each job takes a session and a warehouse folder and returns a lazy DataFrame
computed from the raw-layer tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightledger.functions.text import raw_field
from freightledger.layout import LEAD_SHIPMENT_POSITION, TEXT_FIELDS
from freightledger.operators import analytics, approximate, gold, graph, loads, models, silver
from freightledger.plans.inputs import curated_lines, visible
from freightledger.sources.tables import read_table

DEFAULT_REFERENCE = "PO-000123"


def credit_frequency_weekly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.credit_frequency_weekly(curated_lines(spark, root))


def accessorial_impact_weekly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.accessorial_impact_weekly(gold.weekly_spend_unordered(curated_lines(spark, root)))


def shipment_cost_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return analytics.shipment_cost_breakdown(curated_lines(spark, root))


def account_weekly_spend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.account_weekly_spend(curated_lines(spark, root))


def top_accounts_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_accounts_by_spend(curated_lines(spark, root))


def spend_rollup_account_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.spend_rollup_account_month(curated_lines(spark, root))


def week_over_week_change(spark: SparkSession, root: str) -> DataFrame:
    return analytics.week_over_week_change(gold.weekly_spend_unordered(curated_lines(spark, root)))


def cost_by_zone_and_charge_type(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cost_by_zone_and_charge_type(curated_lines(spark, root))


def billed_weight_uplift(spark: SparkSession, root: str) -> DataFrame:
    return analytics.billed_weight_uplift(curated_lines(spark, root))


def late_adjustments(spark: SparkSession, root: str) -> DataFrame:
    return analytics.late_adjustments(curated_lines(spark, root))


def match_credits_to_charges(spark: SparkSession, root: str) -> DataFrame:
    return analytics.match_credits_to_charges(curated_lines(spark, root))


def unclassified_charge_codes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.unclassified_charge_codes(curated_lines(spark, root))


def cost_outliers_by_account(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cost_outliers_by_account(gold.shipment_cost(curated_lines(spark, root)))


def charges_by_reference(spark: SparkSession, root: str, ref: str = DEFAULT_REFERENCE) -> DataFrame:
    return analytics.charges_by_reference(curated_lines(spark, root), ref)


def currency_spend_weekly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.currency_spend_weekly(curated_lines(spark, root))


def invoice_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.invoice_summary(curated_lines(spark, root))


def invoice_amount_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return analytics.invoice_amount_mismatch(curated_lines(spark, root))


def approx_weekly_shipments(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_weekly_shipments(curated_lines(spark, root))


def approx_shipment_cost_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_shipment_cost_quantiles(gold.shipment_cost(curated_lines(spark, root)))


def frequent_charge_codes_approx(spark: SparkSession, root: str) -> DataFrame:
    return approximate.frequent_charge_codes_approx(curated_lines(spark, root))


def linked_shipment_groups(spark: SparkSession, root: str) -> DataFrame:
    lines = visible(spark, root).select(
        raw_field(TEXT_FIELDS["tracking_number"]).alias("tracking_number"),
        raw_field(LEAD_SHIPMENT_POSITION).alias("lead_shipment_number"))
    return graph.linked_shipment_groups(lines)


def layout_fill_profile(spark: SparkSession, root: str) -> DataFrame:
    return silver.layout_fill_profile(silver.invoice_cells(visible(spark, root)))


def residential_vs_commercial_cost(spark: SparkSession, root: str) -> DataFrame:
    return models.residential_vs_commercial_cost(curated_lines(spark, root))


def weekly_spend_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.weekly_spend_forecast(models.weekly_account_series(curated_lines(spark, root)))


def expected_cost_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return models.expected_cost_anomalies(curated_lines(spark, root))


def rate_card_by_zone_weight(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rate_card_by_zone_weight(curated_lines(spark, root))


def account_credit_recovery(spark: SparkSession, root: str) -> DataFrame:
    return analytics.account_credit_recovery(curated_lines(spark, root))


def load_latency(spark: SparkSession, root: str) -> DataFrame:
    return loads.load_latency(curated_lines(spark, root), read_table(spark, root, "load_event"))


def surcharge_trend_by_code(spark: SparkSession, root: str) -> DataFrame:
    return analytics.surcharge_trend_by_code(curated_lines(spark, root))


def shipment_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return analytics.shipment_lifecycle(curated_lines(spark, root))


def zone_mix_by_account(spark: SparkSession, root: str) -> DataFrame:
    return analytics.zone_mix_by_account(curated_lines(spark, root))


def allocate_invoice_charges(spark: SparkSession, root: str) -> DataFrame:
    return analytics.allocate_invoice_charges(curated_lines(spark, root))


def cost_development_by_ship_week(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cost_development_by_ship_week(curated_lines(spark, root))
