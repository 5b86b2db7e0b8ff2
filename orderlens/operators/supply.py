"""Match open orders against stock and receipts to project stockouts and the date each line can be fulfilled."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    zeroifnull,
)

from orderlens.defaults import INBOUND_WEEKS
from orderlens.functions.arrays import scan_array, inclusive_range
from orderlens.functions.dates import Period, week_start_date, weeks_after
from orderlens.operators.inventory import STOCK_POINT_KEY
from orderlens.operators.lookups import join_salted, materialize_and_measure
from orderlens.operators.ranking import range_bucket_id, add_running_total


def _weekly_totals(
    df: DataFrame, date_col: str, quantity_col: str, name: str, horizon: Period
) -> DataFrame:
    """Sum positive quantities by week into an array column ``name`` per stock point.

    Dates before the horizon count toward its first week.
    """
    week = expr(f"greatest(datediff({date_col}, DATE '{horizon.start}'), 0) DIV 7")
    bucketed_df = df.filter(
        (col(quantity_col) > 0) & (col(date_col) <= horizon.end)
    ).withColumn("week", week)
    week_indexes = range((horizon.end - horizon.start).days // 7 + 1)
    sum_exprs = ", ".join(
        f"sum({quantity_col}) FILTER (WHERE week = {index})" for index in week_indexes
    )
    return bucketed_df.groupBy(*STOCK_POINT_KEY).agg(
        expr(f"array({sum_exprs}) AS {name}")
    )


def project_stock(
    snapshot: DataFrame,
    inbound: DataFrame,
    order_book: DataFrame,
    products: DataFrame,
    as_of: date,
    weeks: int = INBOUND_WEEKS,
) -> DataFrame:
    """Project each snapshot balance over the current week and the next ``weeks`` weeks, in eaches.

    Overdue lines count toward the first week. Stock is floored at 0: unmet demand is reported as that week's
    shortage and is not carried forward.
    """
    horizon = Period(week_start_date(as_of), weeks_after(as_of, weeks).end)
    horizon_inbound = inbound.filter(horizon.holds("inbound_week"))
    receipts = _weekly_totals(
        horizon_inbound, "inbound_week", "inbound_qty_cases", "receipts", horizon
    )
    demand = _weekly_totals(
        order_book.withColumnRenamed("shpt", "dc"),
        "gi_date",
        "order_quantity",
        "demand",
        horizon,
    )
    stock_points = (
        snapshot.join(
            products.filter("case_pack_size > 0").select("material", "case_pack_size"),
            "material",
        )
        .join(receipts, STOCK_POINT_KEY, "left")
        .join(demand, STOCK_POINT_KEY, "left")
    )

    def get_receipts(week: Column) -> Column:
        return zeroifnull(get("receipts", week) * col("case_pack_size"))

    def get_demand(week: Column) -> Column:
        return zeroifnull(get("demand", week))

    def compute_balance(opening_balance: Column, week: Column) -> Column:
        return opening_balance + get_receipts(week) - get_demand(week)

    zero, week_index = lit(0.0), col("index")
    opening_balances = scan_array(
        inclusive_range(0, weeks - 1),
        greatest("atp_eaches", zero),
        lambda stock, week: greatest(compute_balance(stock, week), zero),
    )
    closing_balance = compute_balance(col("opening"), week_index)
    return stock_points.select(
        "*", posexplode(opening_balances).alias("index", "opening")
    ).select(
        *STOCK_POINT_KEY,
        date_add(lit(horizon.start), week_index * 7).alias("week"),
        get_receipts(week_index).alias("inbound_eaches"),
        get_demand(week_index).alias("demand_eaches"),
        greatest(closing_balance, zero).alias("closing_eaches"),
        greatest(zero - closing_balance, zero).alias("short_eaches"),
    )


def _cumulative_supply(
    snapshot: DataFrame, inbound: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Return each stock point's arrival dates (``days``) and cumulative supply (``totals``, with a leading 0).

    A stock point has at most one arrival per date, so the length of the schedule bounds the array sizes.
    """
    pack_sizes = products.filter("case_pack_size > 0").select(
        "material", "case_pack_size"
    )
    on_hand = snapshot.select(
        *STOCK_POINT_KEY, lit(as_of).alias("day"), col("atp_eaches").alias("eaches")
    )
    receipts = (
        inbound.filter(col("inbound_week") > as_of)
        .join(pack_sizes, "material")
        .selectExpr(
            *STOCK_POINT_KEY,
            "inbound_week AS day",
            "inbound_qty_cases * case_pack_size AS eaches",
        )
    )
    arrivals = on_hand.unionByName(receipts).filter("eaches > 0")
    schedules = arrivals.groupBy(*STOCK_POINT_KEY).agg(
        expr("sort_array(collect_list(struct(day, eaches))) AS arrivals")
    )
    totals = scan_array("arrivals.eaches", lit(0.0), lambda acc, eaches: acc + eaches)
    return schedules.select(
        *STOCK_POINT_KEY, expr("arrivals.day AS days"), totals.alias("totals")
    )


def cover_open_lines(
    order_book: DataFrame,
    snapshot: DataFrame,
    inbound: DataFrame,
    products: DataFrame,
    as_of: date,
) -> DataFrame:
    """Find the date on which supply covers each open line, allocating by goods issue date per material and site.

    Cumulative demand is computed in blocks of one day and one line ID range, so a high-volume material is never
    summed in a single task.
    """
    lines = order_book.filter(
        "material IS NOT NULL AND shpt IS NOT NULL AND order_quantity > 0"
    )
    lines = lines.select("line_id", "material", "shpt", "gi_date", "order_quantity")
    cumulative_demand = add_running_total(
        lines.withColumn("id_range", range_bucket_id(lines, "line_id")),
        "order_quantity",
        "queued_eaches",
        by=["material", "shpt"],
        blocks=["gi_date", "id_range"],
        order=["line_id"],
    )
    supply = _cumulative_supply(snapshot, inbound, products, as_of).withColumnRenamed(
        "dc", "shpt"
    )
    covered_on_expr = (
        "try_element_at(days, size(filter(totals, total -> total < queued_eaches)))"
    )
    joined_df = join_salted(
        cumulative_demand, materialize_and_measure(supply), ["material", "shpt"], lines
    )
    coverage_df = joined_df.withColumn("covered_on", expr(covered_on_expr))
    in_time_expr = "(covered_on <= gi_date) IS TRUE AS covered_in_time"
    return coverage_df.selectExpr(
        "line_id", "material", "shpt", "queued_eaches", "covered_on", in_time_expr
    )
