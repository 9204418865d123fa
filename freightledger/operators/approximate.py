"""Approximate aggregates for very large histories.

Sketches keep per-partition state of fixed size, so their shuffle does not
grow with the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightledger.operators.analytics import dated_lines

# The distinct-count sketch keeps 2^13 values: exact up to that many shipments a
# week, and beyond them a relative standard error of about 1.1%.
SKETCH_LG_K = 13


def approx_weekly_shipments(curated: DataFrame) -> DataFrame:
    """Weekly line counts (exact) and distinct shipment counts (estimated).

    The estimate comes from a theta sketch of bounded size per week and
    partition, in one pass over the lines.
    """
    return (dated_lines(curated).groupBy("week_start")
            .agg(F.count(F.lit(1)).alias("invoice_line_rows"),
                 F.round(F.theta_sketch_estimate(F.theta_sketch_agg("tracking_number", SKETCH_LG_K)))
                 .cast("bigint").alias("approx_shipment_count"))
            .orderBy(F.col("week_start").desc()))


QUANTILES = (0.5, 0.9, 0.99)


def approx_shipment_cost_quantiles(shipments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of shipment cost.

    ``percentile_approx`` with the given accuracy has a rank error of at most
    n / accuracy.
    """
    values = (shipments.where(F.col("total_shipment_cost").isNotNull())
              .agg(F.percentile_approx("total_shipment_cost", list(QUANTILES), accuracy).alias("v")))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return (values.select(F.posexplode(qs).alias("i", "quantile"), "v")
            .select(F.col("quantile").cast("double").alias("quantile"),
                    F.col("v")[F.col("i")].cast("decimal(28,6)").alias("cost")))


def frequent_charge_codes_approx(curated: DataFrame, support: float = 0.01,
                                 max_tracked: int = 10000) -> DataFrame:
    """Charge codes on at least ``support`` of all lines, with estimated counts.

    A frequent-items sketch (``approx_top_k``) tracks up to ``max_tracked``
    items with an error far below 0.1% of the lines; items are reported from
    0.75 * support, so everything at ``support`` appears and nothing under
    half of it does. NULL codes are counted exactly beside the sketch.
    """
    n_keep = max_tracked
    sketch = curated.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("charge_description_code").isNull()).alias("n_null"),
        F.call_function("approx_top_k", F.col("charge_description_code"), F.lit(n_keep),
                        F.lit(max_tracked)).alias("top"))
    items = sketch.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").alias("charge_description_code"),
        F.col("t.count").cast("bigint").alias("approx_lines"))
    items = items.where(F.col("charge_description_code").isNotNull())
    nulls = sketch.select("n", F.lit(None).cast("string").alias("charge_description_code"),
                          F.col("n_null").alias("approx_lines"))
    cut = F.col("approx_lines") >= F.col("n") * F.lit(0.75 * support)
    return (items.unionByName(nulls).where(cut & (F.col("approx_lines") > 0))
            .select("charge_description_code", "approx_lines")
            .orderBy(F.col("approx_lines").desc()))
