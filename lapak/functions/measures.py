"""Shared measures and decimal arithmetic.

Money stays decimal end to end. Means are computed as ``sum / count`` in
decimal (15 fractional digits) rather than with ``avg``, whose 6-digit result
would be rounded twice. Rounding is half away from zero, which is what
Spark's ``round`` does for decimals. Every ratio goes through ``try_divide`` so
an empty or all-zero denominator gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapak.model import DEFAULT, Config

def hundred() -> Column:
    """The integer 100 as a decimal, so percentages stay decimal."""
    return F.lit(100).cast(T.DecimalType(3, 0))


def dec(precision: int, scale: int) -> T.DecimalType:
    return T.DecimalType(precision, scale)


def is_completed(cfg: Config = DEFAULT) -> Column:
    """True for rows whose status is exactly the completed label; never NULL."""
    return F.coalesce(F.col("status") == F.lit(cfg.completed_status), F.lit(False))


def is_cancelled(cfg: Config = DEFAULT) -> Column:
    """True for rows whose status is exactly the cancelled label; never NULL."""
    return F.coalesce(F.col("status") == F.lit(cfg.cancelled_status), F.lit(False))


def flag(condition: Column) -> Column:
    """0/1 integer flag; a NULL condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def count_where(condition: Column) -> Column:
    """Number of rows meeting the condition, as bigint (0 when none)."""
    return F.count(F.when(condition, F.lit(1)))


def sum_where(condition: Column, column: str) -> Column:
    """Sum of ``column`` over rows meeting the condition; NULL when none."""
    return F.sum(F.when(condition, F.col(column)))


def count_values_where(condition: Column, column: str) -> Column:
    """Number of non-NULL ``column`` values over rows meeting the condition."""
    return F.count(F.when(condition, F.col(column)))


def mean(total: Column, count: Column) -> Column:
    """Exact decimal mean ``total / count``; NULL when count is 0."""
    return F.try_divide(total.cast(dec(25, 2)), count.cast(dec(20, 0)))


def rounded(value: Column, places: int, precision: int = 25) -> Column:
    """Round half away from zero to ``places`` and type as decimal(precision, places)."""
    return F.round(value, places).cast(dec(precision, places))


def as_count(value: Column) -> Column:
    return value.cast(dec(20, 0))


def count_pct(numerator: Column, denominator: Column) -> Column:
    """Percentage of two counts."""
    return F.round(F.try_divide(as_count(numerator) * hundred(), as_count(denominator)), 2).cast(dec(10, 2))


def money_pct(numerator: Column, denominator: Column) -> Column:
    """Percentage of two money sums."""
    return F.round(F.try_divide(numerator.cast(dec(25, 2)) * hundred(), denominator.cast(dec(25, 2))),
                   2).cast(dec(10, 2))


def growth_pct(current: Column, previous: Column) -> Column:
    """Growth against the previous value in percent; NULL when previous is NULL or 0."""
    change = current.cast(dec(25, 2)) - previous.cast(dec(25, 2))
    return F.round(F.try_divide(change * hundred(), previous.cast(dec(25, 2))), 2).cast(dec(10, 2))


def month_start(ts: str = "order_timestamp") -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(F.col(ts)), "month")


def year_month(month: Column) -> Column:
    """'YYYY-MM' text of a date."""
    return F.date_format(month, "yyyy-MM")


def label_sort(column: str) -> list[Column]:
    """Sort keys for labels: case-insensitive first, then exact bytes."""
    return [F.lower(F.col(column)), F.col(column)]


def unknown_if_null(column: str) -> Column:
    """Show a NULL label as 'Unknown' (applied after grouping)."""
    return F.coalesce(F.col(column), F.lit("Unknown"))


def sum_else_zero(condition: Column, column: str) -> Column:
    """Sum of ``column`` where the condition holds, other rows adding 0.

    A missing value counts as 0, so the sum is NULL only over no rows at all.
    """
    return F.sum(F.when(condition, F.coalesce(F.col(column), F.lit(0))).otherwise(F.lit(0)))


def sort_bounded(df, *columns):
    """Totally order a result whose size is bounded by a dimension (months,
    provinces, couriers, payment methods, categories, checks, files).

    One task sorts it, which avoids the sampling job and range shuffle of a
    global sort; results that grow with the data use ``orderBy``.
    """
    return df.coalesce(1).sortWithinPartitions(*columns)
