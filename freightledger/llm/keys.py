"""Telling rows whose key is in a set from most others, without shuffling them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18     # values that keys are reduced to, and so the most rows that are sent to all tasks


def _slot(key: str):
    return F.pmod(key, F.lit(SLOTS)).cast("int").alias("__slot")


def _split(frame: DataFrame, key: str, rows: DataFrame, how: str) -> DataFrame:
    slots = F.broadcast(rows.select(_slot(key)).distinct())  # SLOTS rows at most
    return frame.withColumn("__slot", _slot(key)).join(slots, "__slot", how).drop("__slot")


def possibly_among(frame: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    """Every row of ``frame`` whose ``key`` stands in ``rows``, and few others.

    Keys must be spread evenly, as hashes are. With far more than ``SLOTS`` keys
    nearly all rows pass, which costs time but no result.
    """
    return _split(frame, key, rows, "left_semi")


def surely_outside(frame: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    """The other rows of ``frame``."""
    return _split(frame, key, rows, "left_anti")
