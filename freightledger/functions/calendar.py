"""Calendar buckets used by the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(d) -> Column:
    """The Monday on or before a date (a Sunday belongs to the earlier week)."""
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d, "week")


def month_start(d) -> Column:
    """The first day of a date's month."""
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d, "month")
