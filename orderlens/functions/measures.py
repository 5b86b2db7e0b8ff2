"""Service-level metric definitions shared by the question, analysis and streaming jobs.

Fill rates are ratios of sums, never averages of per-line rates. They are *realised* over the delivery history and
*forward* over the open order book, by units or by value. "On time" has three definitions, which must not be mixed:
``on_time_rate`` compares the ship date with the requested date, ``is_late_to_plan`` compares it with the planned
date, and ``is_planned_otif`` compares an open line's planned date with the requested date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from orderlens.functions.codes import (
    ALLOCATION_CUT,
    CUT_REASONS,
    ON_ALLOCATION,
    STANDARD_ORDER,
)
from orderlens.functions.numeric import ColumnOrName, as_column, to_cents, percent


def is_standard_order() -> Column:
    """Match history lines that are standard sales, excluding returns, samples, free goods and transfers."""
    return expr(f"ordr_type_desc = '{STANDARD_ORDER}'")


def is_fill_rate_eligible() -> Column:
    """Match history lines that count toward fill rate: standard sales not cancelled by the customer."""
    return is_standard_order() & expr("cancelled_fl = 'NO'")


def is_cut() -> Column:
    """Match short-delivered history lines. Cancelled and rejected lines are cut in full, with no cut reason."""
    return expr("cut_qty > 0")


def is_allocation_cut() -> Column:
    return col("cut_rsn_prim_desc") == CUT_REASONS.descriptions[ALLOCATION_CUT]


def is_on_time() -> Column:
    return expr("fst_actl_ship_dt <= cust_req_delv_dt")


def is_late_to_plan() -> Column:
    return expr("late_fl_mad_ind = 'YES'")


def is_short() -> Column:
    """Match open lines whose confirmed quantity is below the ordered quantity."""
    return expr("confirmed_qty < order_quantity")


def is_planned_otif() -> Column:
    """Match open lines planned to ship by the requested date and confirmed in full."""
    return expr("gi_date <= req_dlv_dt AND confirmed_qty >= order_quantity")


def is_blocked() -> Column:
    """Match order lines with a delivery, billing or credit block."""
    return expr(
        "delivery_block_cd IS NOT NULL OR billing_block_cd IS NOT NULL OR credit_block_cd IS NOT NULL"
    )


def is_on_allocation() -> Column:
    return col("alloc_status") == ON_ALLOCATION


def fill_rate(
    supplied: ColumnOrName, ordered: ColumnOrName, among: Column | None = None
) -> Column:
    """Return total supplied as a percentage of total ordered, optionally filtered by the ``among`` predicate."""
    if among is not None:
        supplied = when(among, as_column(supplied))
        ordered = when(among, as_column(ordered))
    return percent(F.sum(supplied), F.sum(ordered))


def realised_unit_fill(among: Column | None = None) -> Column:
    return fill_rate("delv_qty", "ordr_qty", among)


def realised_dollar_fill(among: Column | None = None) -> Column:
    return fill_rate(to_cents("delv_val"), to_cents("ordr_val"), among)


def forward_unit_fill() -> Column:
    return fill_rate("confirmed_qty", "order_quantity")


def forward_dollar_fill() -> Column:
    return fill_rate(to_cents("gts_confirmed"), to_cents("gts_order"))


def on_time_rate() -> Column:
    """Return the percentage of shipped lines that shipped by the requested date. A null requested date counts as late."""
    return percent(count_if(is_on_time()), count("fst_actl_ship_dt"))


def percent_of_lines(condition: Column) -> Column:
    """Return the percentage of a group's lines that satisfy ``condition``, treating null as false."""
    return percent(count_if(condition), count("*"))
