"""Analytical reports over curated lines and the spend marts.

All of these are grouped aggregations, joins against aggregated tables, or
windows over rows that were aggregated first (so a window partition is
bounded by a calendar, not by how many lines a key has). None collects a
group into one task: hot accounts, weeks and shipments are absorbed by
partial aggregation, and skewed join keys are split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightledger.functions.calendar import month_start, week_start
from freightledger.layout import REFERENCE_FIELDS
from freightledger.operators.gold import (
    _z_score_filter, charge_type_amounts, credit_measures, shipment_lines, sum_where,
)


def dated_lines(curated: DataFrame) -> DataFrame:
    """Lines with an invoice date and their Monday ``week_start``."""
    return (curated.where(F.col("invoice_date").isNotNull())
            .withColumn("week_start", week_start("invoice_date")))


def credit_frequency_weekly(curated: DataFrame) -> DataFrame:
    """How often and how much the carrier credits back, per invoice week."""
    credit = F.coalesce(F.col("is_credit"), F.lit(False))
    return (dated_lines(curated)
            .groupBy("week_start")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(credit).alias("credit_lines"),
                 F.count_distinct(F.when(credit, F.col("tracking_number"))).alias("credited_shipments"),
                 sum_where(credit).alias("credit_amount"))
            .withColumn("credit_share", F.col("credit_lines").cast("double") / F.col("lines"))
            .orderBy(F.col("week_start").desc()))


def accessorial_impact_weekly(weekly: DataFrame) -> DataFrame:
    """Share of accessorial surcharges in each week's charges."""
    share = F.when(F.col("total_charges") == 0, F.lit(None).cast("double")).otherwise(
        F.col("accessorial_amount").cast("double") / F.col("total_charges").cast("double"))
    return (weekly.select("week_start", "accessorial_amount", "total_charges", "total_net_amount",
                          share.alias("accessorial_share"))
            .orderBy(F.col("week_start").desc()))


def shipment_cost_breakdown(curated: DataFrame) -> DataFrame:
    """Each shipment's cost split by charge type."""
    return (shipment_lines(curated)
            .groupBy("tracking_number")
            .agg(*charge_type_amounts(), F.sum("net_amount").alias("total_shipment_cost")))


def account_weekly_spend(curated: DataFrame) -> DataFrame:
    """Weekly spend per shipper account (NULL account is its own group)."""
    return (dated_lines(curated)
            .groupBy("account_number", "week_start")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("tracking_number").alias("shipments"),
                 *credit_measures()))


def top_accounts_by_spend(curated: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` accounts by total net spend, ties by account number.

    The ranking is a top-k sort: each partition keeps its best ``top`` rows
    and only those are merged, so no task sees all accounts.
    """
    per_account = (curated.where(F.col("account_number").isNotNull())
                   .groupBy("account_number")
                   .agg(F.sum("net_amount").alias("total_net_amount"),
                        F.count_distinct("tracking_number").alias("shipments"))
                   .where(F.col("total_net_amount").isNotNull()))
    best = per_account.orderBy(F.col("total_net_amount").desc(), F.col("account_number").asc()) \
        .limit(top)
    rank = F.row_number().over(
        Window.orderBy(F.col("total_net_amount").desc(), F.col("account_number").asc()))
    return best.select(rank.cast("int").alias("rank"), "account_number", "total_net_amount",
                       "shipments").orderBy("rank")


def spend_rollup_account_month(curated: DataFrame) -> DataFrame:
    """Monthly spend per account with account subtotals and a grand total.

    ``level`` tells the three levels apart: 0 per account and month, 1 per
    account, 2 for the grand total.
    """
    rolled = (curated.where(F.col("invoice_date").isNotNull())
              .withColumn("month", month_start("invoice_date"))
              .rollup("account_number", "month")
              .agg(F.grouping_id().alias("gid"),
                   F.count(F.lit(1)).alias("lines"),
                   F.sum("net_amount").alias("total_net_amount")))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "account_number", "month",
                         "lines", "total_net_amount")


def week_over_week_change(weekly: DataFrame) -> DataFrame:
    """Weekly net spend against the calendar week exactly 7 days earlier."""
    current = weekly.select("week_start", "total_net_amount")
    previous = weekly.select(F.date_add("week_start", 7).alias("week_start"),
                             F.col("total_net_amount").alias("previous_net_amount"))
    joined = current.join(previous, "week_start", "left")
    change = F.col("total_net_amount") - F.col("previous_net_amount")
    share = F.when(F.col("previous_net_amount") == 0, F.lit(None).cast("double")).otherwise(
        F.col("change").cast("double") / F.col("previous_net_amount").cast("double"))
    return (joined.withColumn("change", change)
            .withColumn("change_share", share)
            .select("week_start", "total_net_amount", "previous_net_amount", "change",
                    "change_share")
            .orderBy(F.col("week_start").desc()))


def cost_by_zone_and_charge_type(curated: DataFrame) -> DataFrame:
    """Shipment spend by rating zone and charge type."""
    return (shipment_lines(curated)
            .groupBy("zone", "charge_type")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("tracking_number").alias("shipments"),
                 F.sum("net_amount").alias("total_net_amount"),
                 F.avg("net_amount").cast("double").alias("avg_net_amount")))


def billed_weight_uplift(curated: DataFrame) -> DataFrame:
    """Per account: how often and how much billed weight exceeds entered weight
    on base transportation lines with comparable units."""
    base = curated.where(
        (F.col("charge_type") == "BASE")
        & F.col("entered_weight").isNotNull() & F.col("billed_weight").isNotNull()
        & (F.col("entered_weight_unit_of_measure") == F.col("billed_weight_unit_of_measure")))
    uplifted = F.col("billed_weight") > F.col("entered_weight")
    ratio = F.when(F.col("entered_weight") > 0,
                   F.col("billed_weight").cast("double") / F.col("entered_weight").cast("double"))
    return (base.groupBy("account_number")
            .agg(F.count(F.lit(1)).alias("base_lines"),
                 F.count_if(uplifted).alias("uplifted_lines"),
                 F.sum(F.when(uplifted, F.col("billed_weight") - F.col("entered_weight"))
                       .otherwise(F.lit(0).cast("decimal(19,6)"))).cast("decimal(28,6)")
                 .alias("uplift_weight"),
                 F.max(ratio).alias("max_uplift_ratio")))


def late_adjustments(curated: DataFrame) -> DataFrame:
    """Adjustment lines billed on a later invoice than the shipment's first one.

    The first invoice date per tracking number is a grouped minimum (partial
    aggregation, so a tracking number with a huge number of lines is not
    handled by one task) joined back to the adjustment lines; that join
    is broadcast or split by adaptive execution when a key is skewed.
    """
    dated = curated.where(F.col("tracking_number").isNotNull() & F.col("invoice_date").isNotNull())
    first = dated.groupBy("tracking_number").agg(F.min("invoice_date").alias("first_invoice_date"))
    adjustments = dated.where(F.col("charge_category_code") == "ADJ")
    return (adjustments.join(first, "tracking_number")
            .where(F.col("invoice_date") > F.col("first_invoice_date"))
            .select("bronze_row_id", "tracking_number", "invoice_number", "invoice_date",
                    "first_invoice_date",
                    F.datediff("invoice_date", "first_invoice_date").cast("int").alias("days_late"),
                    "net_amount", "charge_type"))


MATCH_KEYS = ("tracking_number", "charge_description_code")


def match_credits_to_charges(curated: DataFrame) -> DataFrame:
    """Each credit matched to the latest earlier charge it reverses.

    An as-of match on (tracking number, charge code) by invoice date, built so
    that no task sees more than one key's calendar:

    1. charges are reduced to one row per key and invoice date holding the
       day's largest row id and its amount (partial aggregation);
    2. credits are reduced to their distinct (key, invoice date);
    3. within one window partition per key, ordered by date with charge days
       before credit days, each credit day takes the last charge day seen,
       so a partition holds at most two rows per calendar day of the key;
    4. the credit days' matches are joined back to the credit lines.

    No pairs of lines are formed.
    """
    lines = curated.where(F.col("tracking_number").isNotNull() & F.col("invoice_date").isNotNull()
                          & F.col("charge_description_code").isNotNull())
    credits_ = curated.where(F.col("tracking_number").isNotNull()
                             & F.col("invoice_date").isNotNull() & F.col("is_credit"))
    charge_days = (lines.where(~F.col("is_credit"))
                   .groupBy(*MATCH_KEYS, "invoice_date")
                   .agg(F.max_by(F.struct(F.col("bronze_row_id").alias("row_id"),
                                          F.col("net_amount").alias("amount")),
                                 F.col("bronze_row_id")).alias("best"))
                   .withColumn("kind", F.lit(0)))
    credit_days = (lines.where(F.col("is_credit")).select(*MATCH_KEYS, "invoice_date").distinct()
                   .withColumn("best", F.lit(None).cast(charge_days.schema["best"].dataType))
                   .withColumn("kind", F.lit(1)))
    w = (Window.partitionBy(*MATCH_KEYS).orderBy("invoice_date", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched_days = (charge_days.unionByName(credit_days)
                    .withColumn("m", F.last("best", ignorenulls=True).over(w))
                    .where(F.col("kind") == 1)
                    .select(*MATCH_KEYS, "invoice_date",
                            F.col("m.row_id").alias("charge_row_id"),
                            F.col("m.amount").alias("charge_amount")))
    return (credits_.join(matched_days, [*MATCH_KEYS, "invoice_date"], "left")
            .select(F.col("bronze_row_id").alias("credit_row_id"), "tracking_number",
                    "charge_description_code", F.col("net_amount").alias("credit_amount"),
                    "charge_row_id", "charge_amount",
                    (F.col("charge_amount") + F.col("net_amount")).alias("net_after_credit")))


def unclassified_charge_codes(curated: DataFrame) -> DataFrame:
    """Charge codes that fall through to OTHER, most frequent first."""
    return (curated.where(F.col("charge_type") == "OTHER")
            .groupBy("charge_category_code", "charge_category_detail_code",
                     "charge_description_code")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("net_amount").alias("total_net_amount"),
                 F.min("charge_description").alias("example_description"))
            .orderBy(F.col("lines").desc()))


def cost_outliers_by_account(shipments: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Shipments ``threshold`` or more population standard deviations above
    their own account's mean cost.

    Account statistics are one row per account; the join back to shipments
    is broadcast when that table is small and shuffled (with skew splitting)
    otherwise.
    """
    costs = shipments.where(F.col("account_number").isNotNull()
                            & F.col("total_shipment_cost").isNotNull())
    cost = F.col("total_shipment_cost").cast("double")
    stats = costs.groupBy("account_number").agg(F.avg(cost).alias("account_mean"),
                                                 F.stddev_pop(cost).alias("account_sd"))
    z = (cost - F.col("account_mean")) / F.col("account_sd")
    return (costs.join(stats, "account_number")
            .where(F.col("account_sd") > 0)
            .withColumn("z_score", z)
            .where(_z_score_filter(F.col("z_score"), threshold))
            .select("account_number", "tracking_number", "total_shipment_cost", "account_mean",
                    "z_score"))


def charges_by_reference(curated: DataFrame, ref: str) -> DataFrame:
    """Lines carrying ``ref`` (trimmed of spaces) in any reference field."""
    ref = ref.strip(" ")
    refs = F.array(*[F.struct(F.lit(name).alias("matched_field"), F.col(name).alias("value"))
                     for name in REFERENCE_FIELDS])
    hits = F.filter(refs, lambda r: r["value"] == F.lit(ref))
    return (curated.select("bronze_row_id", "tracking_number", "invoice_number", "invoice_date",
                           "charge_description", "net_amount", F.explode(hits).alias("hit"))
            .select("bronze_row_id", F.col("hit.matched_field").alias("matched_field"),
                    "tracking_number", "invoice_number", "invoice_date", "charge_description",
                    "net_amount"))


def currency_spend_weekly(curated: DataFrame) -> DataFrame:
    """Weekly net spend per transaction currency, never converted."""
    return (dated_lines(curated)
            .groupBy("week_start", "transaction_currency_code")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("net_amount").alias("total_net_amount")))


def _invoice_aggregates(curated: DataFrame) -> DataFrame:
    return (curated.groupBy("invoice_number", "account_number")
            .agg(F.min("invoice_date").alias("invoice_date"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("tracking_number").alias("shipments"),
                 *credit_measures(),
                 F.max("invoice_amount").alias("stated_invoice_amount"),
                 F.count_distinct("invoice_amount").alias("distinct_stated")))


def invoice_summary(curated: DataFrame) -> DataFrame:
    """Per invoice and account: date, lines, shipments, amounts and the
    amount the invoice states."""
    return _invoice_aggregates(curated).drop("distinct_stated")


def invoice_amount_mismatch(curated: DataFrame) -> DataFrame:
    """Invoices whose stated amount differs from the sum of their lines."""
    agg = _invoice_aggregates(curated)
    differs = (F.col("stated_invoice_amount").isNull() | F.col("total_net_amount").isNull()
               | (F.col("stated_invoice_amount") != F.col("total_net_amount")))
    return (agg.where(differs)
            .select("invoice_number", "account_number", "stated_invoice_amount",
                    "total_net_amount",
                    (F.col("stated_invoice_amount") - F.col("total_net_amount")).alias("difference"),
                    "distinct_stated"))


def rate_card_by_zone_weight(curated: DataFrame) -> DataFrame:
    """Observed base transportation charge per service, zone and whole-unit
    billed-weight bracket (carriers rate per started pound or kilogram).

    Positive-amount base lines only, so credits and adjustments do not blur
    the observed rate. Per group: lines, minimum, mean and maximum charge.
    """
    base = curated.where((F.col("charge_type") == "BASE") & (F.col("net_amount") > 0)
                         & F.col("billed_weight").isNotNull())
    return (base.groupBy(F.col("charge_description").alias("service"), "zone",
                         F.col("billed_weight_unit_of_measure").alias("weight_unit"),
                         F.ceil("billed_weight").cast("bigint").alias("weight_bracket"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min("net_amount").alias("min_charge"),
                 F.avg("net_amount").cast("double").alias("avg_charge"),
                 F.max("net_amount").alias("max_charge")))


def account_credit_recovery(curated: DataFrame) -> DataFrame:
    """Per account and invoice month: charges billed, credits received and
    the share of charges credited back (NULL when nothing was charged)."""
    monthly = (curated.where(F.col("invoice_date").isNotNull())
               .groupBy("account_number", month_start("invoice_date").alias("month"))
               .agg(sum_where(~F.col("is_credit")).alias("total_charges"),
                    sum_where(F.col("is_credit")).alias("total_credits"),
                    F.count_if(F.coalesce(F.col("is_credit"), F.lit(False))).alias("credit_lines")))
    share = F.when(F.col("total_charges") == 0, F.lit(None).cast("double")).otherwise(
        -F.col("total_credits").cast("double") / F.col("total_charges").cast("double"))
    return monthly.withColumn("recovery_share", share)


def surcharge_trend_by_code(curated: DataFrame) -> DataFrame:
    """Weekly count and amount of each accessorial surcharge code, to see how
    surcharges move after carrier rate changes."""
    return (dated_lines(curated).where(F.col("charge_type") == "ACCESSORIAL")
            .groupBy("week_start", "charge_description_code")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("tracking_number").alias("shipments"),
                 F.sum("net_amount").alias("total_amount")))


def shipment_lifecycle(curated: DataFrame) -> DataFrame:
    """Per shipment: ship and delivery dates, days in transit, and the invoices
    it appeared on (how many, first and last invoice date)."""
    return (shipment_lines(curated)
            .groupBy("tracking_number")
            .agg(F.min("shipment_date").alias("shipment_date"),
                 F.max("delivery_date").alias("delivery_date"),
                 F.count_distinct("invoice_number").alias("invoices"),
                 F.min("invoice_date").alias("first_invoice_date"),
                 F.max("invoice_date").alias("last_invoice_date"),
                 F.count(F.lit(1)).alias("lines"))
            .withColumn("transit_days",
                        F.datediff("delivery_date", "shipment_date").cast("int")))


def zone_mix_by_account(curated: DataFrame) -> DataFrame:
    """Share and cost of each account's shipments per rating zone.

    A shipment counts in the zone of its first base line that states one.
    """
    zoned = (F.col("charge_type") == "BASE") & F.col("zone").isNotNull()
    shipments = (shipment_lines(curated)
                 .groupBy("account_number", "tracking_number")
                 .agg(F.min_by("zone", F.when(zoned, F.col("bronze_row_id"))).alias("zone"),
                      F.sum("net_amount").alias("net_amount")))
    per_zone = (shipments.groupBy("account_number", "zone")
                .agg(F.count(F.lit(1)).alias("shipments"),
                     F.sum("net_amount").cast("decimal(28,6)").alias("total_net_amount")))
    # One row per zone is left, so an account's window stays small.
    of_account = F.sum("shipments").over(Window.partitionBy("account_number"))
    return per_zone.select("account_number", "zone", "shipments",
                           (F.col("shipments").cast("double") / of_account).alias("shipment_share"),
                           "total_net_amount")


def allocate_invoice_charges(curated: DataFrame) -> DataFrame:
    """Charges billed to an invoice as a whole, spread over its shipments in
    proportion to their own charges.

    Where no shipment has charges, the amount stays on a row without tracking
    number, so that an invoice's rows always add up to its net amount.
    """
    invoice = ["invoice_number", "account_number"]
    is_shipment = F.col("tracking_number").isNotNull()
    parts = (curated.where(F.col("net_amount").isNotNull())
             .groupBy(*invoice, "tracking_number")
             .agg(F.sum("net_amount").alias("direct"),
                  sum_where(~F.col("is_credit")).alias("charges")))
    totals = (parts.groupBy(*[F.col(c).alias(f"of_{c}") for c in invoice])
              .agg(F.coalesce(F.sum(F.when(~is_shipment, F.col("direct"))), F.lit(0))
                   .cast("double").alias("overhead"),
                   F.coalesce(F.sum(F.when(is_shipment, F.col("charges"))), F.lit(0))
                   .cast("double").alias("all_charges")))
    same = (F.col("invoice_number").eqNullSafe(F.col("of_invoice_number"))
            & F.col("account_number").eqNullSafe(F.col("of_account_number")))
    spread = F.col("all_charges") != 0
    allocated = (F.when(~is_shipment, F.col("overhead"))
                 .when(spread, F.col("overhead") * F.col("charges").cast("double")
                       / F.col("all_charges")).otherwise(F.lit(0.0)))
    direct = F.when(is_shipment, F.col("direct")).otherwise(F.lit(0)).cast("decimal(28,6)")
    return (parts.join(totals, same).where(is_shipment | ~spread)
            .select(*invoice, "tracking_number", direct.alias("direct_amount"),
                    allocated.alias("allocated_amount"))
            .withColumn("full_cost", F.col("direct_amount").cast("double")
                        + F.col("allocated_amount")))


def cost_development_by_ship_week(curated: DataFrame) -> DataFrame:
    """How the cost of a shipping week grows with the weeks of later invoices."""
    billed = week_start("invoice_date")
    per_week = (curated.where(F.col("shipment_date").isNotNull() & F.col("invoice_date").isNotNull())
                .withColumn("ship_week", week_start("shipment_date"))
                .withColumn("weeks_after", (F.datediff(billed, "ship_week") / 7).cast("int"))
                .groupBy("ship_week", "weeks_after")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.coalesce(F.sum("net_amount"), F.lit(0)).cast("decimal(28,6)")
                     .alias("new_amount")))
    # A shipping week has at most one row per calendar week here.
    of_week = Window.partitionBy("ship_week")
    total = F.sum("new_amount").over(of_week)
    to_date = F.sum("new_amount").over(
        of_week.orderBy("weeks_after").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (per_week.withColumn("cost_to_date", to_date.cast("decimal(38,6)"))
            .withColumn("share_of_total", F.when(
                total != 0, F.col("cost_to_date").cast("double") / total.cast("double"))))
