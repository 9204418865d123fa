"""Classification of invoice lines: line type, credit flag and charge type.

Comparisons are on exact, case-sensitive text, and the first matching rule
wins, so an adjustment line whose code is FSC is FUEL, and code ``003`` is not
a base charge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category code and detail codes of shipment transport lines, and the
# description codes that mark the base transportation charge.
BASE_CATEGORY = "SHP"
BASE_DETAIL_CODES = ("MAN", "WWS")
BASE_DESCRIPTION_CODES = ("1", "2", "3", "12")

# Description code of the fuel surcharge.
FUEL_CODE = "FSC"

# Description codes of accessorial surcharges.
ACCESSORIAL_CODES = (
    "RES", "HRS", "RDR", "RDC", "LDR", "LDC", "DSR", "SUI", "CSG", "CAR", "PFC", "PFR",
)

# Category codes of adjustment and return lines.
ADJUSTMENT_CATEGORY = "ADJ"
RETURN_CATEGORY = "RTN"

# The six charge types, in rule order.
CHARGE_TYPES = ("BASE", "FUEL", "ACCESSORIAL", "ADJUSTMENT", "RETURN", "OTHER")

# The two accepted line types.
LINE_TYPES = ("shipment_line", "non_shipment_line")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_type(tracking_number="tracking_number") -> Column:
    """``non_shipment_line`` for a line without tracking number, else ``shipment_line``."""
    return F.when(_col(tracking_number).isNull(), F.lit("non_shipment_line")) \
        .otherwise(F.lit("shipment_line"))


def is_credit(net_amount="net_amount") -> Column:
    """NULL for a NULL amount, true below zero, false otherwise (zero is a charge)."""
    return _col(net_amount) < F.lit(0)


def charge_type(category="charge_category_code",
                detail="charge_category_detail_code",
                code="charge_description_code") -> Column:
    """One of the six charge types by first matching rule; never NULL."""
    category, detail, code = _col(category), _col(detail), _col(code)
    is_base = ((category == F.lit(BASE_CATEGORY))
               & detail.isin(*BASE_DETAIL_CODES)
               & code.isin(*BASE_DESCRIPTION_CODES))
    return (
        F.when(F.coalesce(is_base, F.lit(False)), F.lit("BASE"))
        .when(F.coalesce(code == F.lit(FUEL_CODE), F.lit(False)), F.lit("FUEL"))
        .when(F.coalesce(code.isin(*ACCESSORIAL_CODES), F.lit(False)), F.lit("ACCESSORIAL"))
        .when(F.coalesce(category == F.lit(ADJUSTMENT_CATEGORY), F.lit(False)), F.lit("ADJUSTMENT"))
        .when(F.coalesce(category == F.lit(RETURN_CATEGORY), F.lit(False)), F.lit("RETURN"))
        .otherwise(F.lit("OTHER"))
    )
