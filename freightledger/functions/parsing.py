"""Strict typing of invoice text.

Spark's plain casts are too lenient for carrier exports: they accept a bare
year or an Excel serial as a date and trim tabs before casting numbers. Each
parser here first checks the shape of the text with a regular expression and
only then converts it with a ``try_`` function, so a malformed value becomes
NULL instead of a wrong value or a failed job.

Accepted shapes:

- dates: ``yyyy-MM-dd`` (optionally followed by `` HH:mm:ss``), ``M/d/yyyy``
  with one- or two-digit month and day, and ``yyyyMMdd``; the date must exist;
- integers: optional sign and digits, within the 32-bit range;
- decimals: optional sign, digits with an optional fraction, an optional
  exponent; no thousands separators, currency signs, NaN or infinity; at most
  12 integer digits after rounding to 6 decimals (``decimal(18, 6)``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,6)"

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_COMPACT_DATE = r"^[0-9]{8}\z"
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c) -> Column:
    """A DATE from one of the accepted date shapes, else NULL."""
    c = _col(c)
    return (
        F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(_ISO_DATETIME),
              F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(c.rlike(_US_DATE), F.try_to_date(c, "M/d/yyyy"))
        .when(c.rlike(_COMPACT_DATE), F.try_to_date(c, "yyyyMMdd"))
    )


def parse_int(c) -> Column:
    """An INT from signed digits within range, else NULL (so ``1.0`` is NULL)."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("int"))


def parse_decimal(c) -> Column:
    """A ``decimal(18, 6)`` from a plain or exponent number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL), c.try_cast(MONEY_TYPE))
