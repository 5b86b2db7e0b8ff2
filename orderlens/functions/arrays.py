"""Array helpers for short time series whose length is bounded by a date range."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, concat, element_at, expr

from orderlens.functions.numeric import ColumnOrName


def inclusive_range(start: int, end: int) -> Column:
    """Return the integers from ``start`` to ``end`` inclusive. Unlike ``sequence``, it is empty if ``end < start``."""
    return expr(
        f"sequence({start}, {end})" if start <= end else "CAST(array() AS ARRAY<INT>)"
    )


def scan_array(
    series: ColumnOrName, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Compute a left scan: element 0 is ``initial``, and element i + 1 is ``step(element i, series[i])``.

    Use this for recurrences that are clamped at every step, which a window sum cannot express.
    """
    return aggregate(
        series,
        array(initial),
        lambda acc, x: concat(acc, array(step(element_at(acc, -1), x))),
    )
