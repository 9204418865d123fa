"""Data-quality checks.

Columnar files enforce no constraints, so the warehouse declares them and
these operators evaluate them. Each ``*_violations`` function returns the
violating rows (no rows means the check passes); ``count_failures`` turns a
batch of row-level checks on one table into counts with a single scan.

NULL handling follows SQL: a NULL value never violates ``unique``,
``relationships`` or ``accepted_values``; ``unique_combination`` groups NULLs
together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value that occurs more than once, with its count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no ``field`` in ``parent``."""
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """One row per non-NULL value outside ``values``, with its count."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


def unique_combination(df: DataFrame, columns) -> DataFrame:
    """One row per tuple occurring more than once; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows that do not satisfy ``predicate`` (a NULL result counts as failing)."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def not_null_rows(df: DataFrame, columns, key: str) -> DataFrame:
    """``column, <key>`` for every row and listed column that is NULL (one scan)."""
    flags = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return (df.select(key, flags.alias("nulls")).where(F.size("nulls") > 0)
            .select(F.explode("nulls").alias("column"), key))


def value_counts(df: DataFrame, column: str, target: str) -> DataFrame:
    """``target, value, occurrences`` rows for a check's grouped output."""
    return df.select(F.lit(target).alias("target"), F.col(column).cast("string").alias("value"),
                     F.col("occurrences").cast("bigint"))


def key_text(columns) -> Column:
    """A tuple's values as text joined by '|', NULL written as the empty string."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


@dataclass(frozen=True)
class RowCheck:
    """A check evaluated row by row: ``failing`` is true on a violating row.

    ``weight`` counts a violating row as that many rows (for views that
    expand rows, such as one row per array element); ``table`` names the
    checked table when one scan serves several views of the same rows.
    """
    name: str
    column: str
    failing: Column
    weight: Column | None = None
    table: str | None = None


def row_checks_not_null(columns) -> list[RowCheck]:
    return [RowCheck("not_null", c, F.col(c).isNull()) for c in columns]


def count_failures(df: DataFrame, checks, weight: Column | None = None) -> DataFrame:
    """Violations of many row-level checks with a single scan of ``df``.

    Returns ``table, check, column, failures`` (``table`` from each check).
    ``weight`` is the default weight of checks that set none.
    """
    def weight_of(c):
        return c.weight if c.weight is not None else (weight if weight is not None else F.lit(1))

    aggs = [F.sum(F.when(F.coalesce(c.failing, F.lit(False)), weight_of(c)).otherwise(0))
            .cast("bigint").alias(f"c{i}") for i, c in enumerate(checks)]
    counts = df.agg(*aggs)
    labels = F.array(*[F.struct(F.lit(c.table).cast("string").alias("table"),
                                F.lit(c.name).alias("check"), F.lit(c.column).alias("column"),
                                F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("bigint").alias("failures"))
                       for i, c in enumerate(checks)])
    return counts.select(F.explode(labels).alias("r")).select(
        "r.table", "r.check", "r.column", "r.failures")


class FailedChecks(ValueError):
    """Rows that were to be published violate checks; ``failures`` counts them by check."""

    def __init__(self, table: str, failures: dict[str, int]):
        super().__init__(f"{table} isn't published: " + ", ".join(f"{name} fails {n} times" for name, n in failures.items()))
        self.failures = failures


def observed_failures(df: DataFrame, checks: Sequence[RowCheck]) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """The same rows, and a function that tells which checks failed how often once they are written.

    Spark counts while it writes, so the rows aren't read again. Tasks that had to be
    repeated may count twice; a check that no row violates never fails.
    """
    if not checks:
        return df, dict
    seen = Observation()
    counts = [F.count_if(F.coalesce(c.failing, F.lit(False))).alias(f"c{i}") for i, c in enumerate(checks)]

    def failures() -> dict[str, int]:
        found = seen.get
        return {f"{c.name}({c.column})": found[f"c{i}"] for i, c in enumerate(checks) if found.get(f"c{i}")}

    return df.observe(seen, *counts), failures


def grouped_failures(violations: DataFrame, check_name: str, column: str,
                     count_rows: bool = True) -> DataFrame:
    """``check, column, failures`` from a grouped check's output.

    With ``count_rows`` the failures are the rows sharing a repeated value
    (the sum of occurrences); otherwise the number of violating rows.
    """
    total = F.sum("occurrences") if count_rows else F.count(F.lit(1))
    return violations.agg(F.coalesce(total, F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(check_name).alias("check"), F.lit(column).alias("column"), "failures")
