"""Rounding, clamping and ratio helpers.

Quantities round half to even to avoid cumulative upward bias. Reported rates round half away
from zero. All functions return null for a null operand.
"""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    rint,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def clip(
    value: ColumnOrName,
    low: Column | float | None = None,
    high: Column | float | None = None,
) -> Column:
    """Clamp a value, applying ``low`` before ``high``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    clipped = value = as_column(value)
    if low is not None:
        clipped = greatest(clipped, lit(low))
    if high is not None:
        clipped = least(clipped, lit(high))
    return when(isnotnull(value), clipped)


def whole(value: ColumnOrName) -> Column:
    """Round to the nearest integer, with ties to even. Adding zero normalises -0.0 to 0.0."""
    return rint(value) + 0.0


def eaches_to_cases(qty_col: str, pack_size_col: str = "case_pack_size") -> Column:
    """Convert eaches to cases, rounded to four decimals. Return null unless the pack size is positive."""
    return expr(
        f"CASE WHEN `{pack_size_col}` > 0 THEN rint(10000 * `{qty_col}` / `{pack_size_col}`) / 10000 + 0 END"
    )


def to_cents(amount_col: str) -> Column:
    """Convert a currency column to integer cents, so that sums are exact and independent of row order."""
    return expr(f"CAST(`{amount_col}` * 100 + signum(`{amount_col}`) / 2 AS BIGINT)")


def grand_total(metric: ColumnOrName) -> Column:
    """Sum a metric over all rows of a small aggregated result, using a window to avoid rescanning the input."""
    return F.sum(metric).over(Window.partitionBy())


def safe_divide(
    dividend: ColumnOrName, divisor: ColumnOrName, decimals: int = 1, factor: int = 1
) -> Column:
    """Return ``factor * dividend / divisor`` rounded half away from zero, or null if the divisor is 0.

    Scaling is applied before dividing, so ties such as 12.25 round correctly for integer operands.
    """
    scale = 10.0**decimals
    return F.round(try_divide(as_column(dividend) * (factor * scale), divisor)) / scale


def percent(part: ColumnOrName, total: ColumnOrName, decimals: int = 1) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half away from zero, or null if the total is 0."""
    return safe_divide(part, total, decimals, factor=100)
