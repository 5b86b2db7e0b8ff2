"""Compute lead times and delays by lane. A lane is a customer segment served from one site."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide

from orderlens.functions.dates import add_days
from orderlens.operators.lookups import broadcast_if_small, join_salted, look_up
from orderlens.sources.workspace import truncate_lineage

LANE_KEY = ["cust_seg_cd", "plnt_cd"]


def lead_time_percentiles(
    history: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's count of shipped ``lines`` and exact percentiles of days from order to shipment.

    Lead times are whole days, so a group of any size reduces to a small histogram before the shuffle.
    """
    lead_days = expr("datediff(fst_actl_ship_dt, ordr_matl_alloc_dt) AS lead")
    shipped_lines = history.filter(
        "ordr_matl_alloc_dt IS NOT NULL AND fst_actl_ship_dt IS NOT NULL"
    )
    group_window = Window.partitionBy(*group_cols)
    histogram = shipped_lines.groupBy(*group_cols, lead_days).agg(
        expr("count(*) AS lines")
    )
    histogram = histogram.withColumns(
        {
            "up_to_lead": F.sum("lines").over(group_window.orderBy("lead")),
            "in_group": F.sum("lines").over(group_window),
        }
    )
    return histogram.groupBy(*group_cols).agg(
        expr("sum(lines) AS lines"),
        *(
            expr(
                f"min(lead) FILTER (WHERE 100 * up_to_lead >= {p} * in_group) AS p{p}_days"
            )
            for p in percentiles
        ),
    )


def estimate_ship_dates(
    order_book: DataFrame, history: DataFrame, customers: DataFrame
) -> DataFrame:
    """Estimate each open line's ship date as its goods issue date plus the mean delay of its lane.

    Lanes without history fall back to the overall mean delay.
    """
    delay_sql = "datediff(fst_actl_ship_dt, fst_plan_gi_dt)"
    lane_delays = history.groupBy(*LANE_KEY).agg(
        expr(f"count({delay_sql}) AS lane_lines"),
        expr(f"sum({delay_sql}) AS delay_days"),
    )
    lane_delays = truncate_lineage(lane_delays)
    overall_mean = lane_delays.agg(
        expr("try_divide(sum(delay_days), sum(lane_lines))")
    ).scalar()

    segments = customers.groupBy("key_cust_num").agg(
        expr("min(cust_seg_cd) AS cust_seg_cd")
    )
    lines = order_book.selectExpr(
        "line_id", "key_cust_num", "shpt AS plnt_cd", "gi_date", "req_dlv_dt"
    )
    lines = look_up(
        join_salted(lines, segments, ["key_cust_num"]),
        broadcast_if_small(lane_delays),
        LANE_KEY,
    )
    expected_delay = coalesce(
        try_divide("delay_days", "lane_lines"), overall_mean, lit(0.0)
    )
    return (
        lines.withColumn("expected_delay_days", expected_delay)
        .withColumn(
            "estimated_ship_dt", add_days("gi_date", F.round("expected_delay_days"))
        )
        .selectExpr(
            "line_id",
            "coalesce(lane_lines, 0) AS lane_lines",
            "expected_delay_days",
            "estimated_ship_dt",
            "estimated_ship_dt > req_dlv_dt AS misses_request",
        )
    )
