"""Per-material and per-customer summaries across the fact tables.

Fact tables are aggregated before they are joined to each other, so best sellers and large banners cause no skew.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from orderlens.functions.dates import trunc_to_week
from orderlens.functions.measures import (
    is_fill_rate_eligible,
    is_allocation_cut,
    is_cut,
    is_on_allocation,
    is_short,
)
from orderlens.functions.risk_bands import is_red
from orderlens.operators.allocation import deduplicate_allocation
from orderlens.operators.dimensions import with_family
from orderlens.operators.filters import filter_to_latest
from orderlens.operators.inventory import filter_first_weeks
from orderlens.operators.lookups import look_up
from orderlens.operators.risk_trends import filter_assessed_rows
from orderlens.sources.tables import Tables

RECEIPT_WEEKS = 4


def _collect_sorted_structs(*columns: str) -> Column:
    return sort_array(collect_list(struct(*columns)))


def _cuts_by_material(cut_lines: DataFrame) -> DataFrame:
    reason = col("cut_rsn_prim_desc").alias("reason")
    by_reason = cut_lines.groupBy("material", reason).agg(expr("sum(cut_qty) AS cases"))
    main_reason = expr("min(struct(-cases, reason)) FILTER (WHERE reason IS NOT NULL)")[
        "reason"
    ]
    return by_reason.groupBy("material").agg(
        expr("sum(cases) AS cut_cases"), main_reason.alias("main_cut_reason")
    )


def _outlook_by_material(risk_report: DataFrame) -> DataFrame:
    latest_week = (
        filter_assessed_rows(risk_report).agg(F.max("week_start_date")).scalar()
    )
    is_current = expr("horizon_offset = 0") & (col("week_start_date") == latest_week)
    current_or_red = risk_report.filter(
        is_current | (expr("horizon_offset > 0") & is_red())
    )
    return current_or_red.groupBy("material").agg(
        expr("max(status) FILTER (WHERE horizon_offset = 0) AS status"),
        expr(
            "min(week_start_date) FILTER (WHERE horizon_offset > 0) AS first_red_week"
        ),
    )


def material_briefs(
    products: DataFrame, facts: Tables, cut_lines: DataFrame
) -> DataFrame:
    """Summarize stock, receipts, open lines, recent ``cut_lines``, allocation status and risk outlook per product.

    The detail arrays ``stock_by_site`` and ``receipts_by_week`` are bounded by the number of sites and weeks.
    """
    stock = facts["atp_snapshot"].groupBy("material")
    receipts = filter_first_weeks(facts["inbound_schedule"], RECEIPT_WEEKS).groupBy(
        "material"
    )
    orders = facts["shipments"].groupBy("material")
    summaries = [
        stock.agg(
            expr("sum(atp_cases) AS atp_cases"),
            _collect_sorted_structs("dc", "atp_eaches", "atp_cases").alias(
                "stock_by_site"
            ),
        ),
        receipts.agg(
            expr("sum(inbound_qty_cases) AS inbound_cases"),
            _collect_sorted_structs("dc", "inbound_week", "inbound_qty_cases").alias(
                "receipts_by_week"
            ),
        ),
        orders.agg(
            expr("count(*) AS open_lines"), count_if(is_short()).alias("short_lines")
        ),
        _cuts_by_material(cut_lines),
        _outlook_by_material(facts["vulnerability"]),
    ]
    on_allocation = filter_to_latest(facts["allocation"], "calendar_dt").filter(
        is_on_allocation()
    )
    on_allocation = on_allocation.selectExpr(
        "parent_code AS material_parent_cd", "true AS on_allocation"
    ).distinct()
    materials = look_up(
        products.select("material", "material_parent_cd"),
        on_allocation,
        ["material_parent_cd"],
    )
    briefs = reduce(
        lambda acc, summary: acc.join(summary, "material", "left"), summaries, materials
    )
    total_cols = [
        "atp_cases",
        "inbound_cases",
        "open_lines",
        "short_lines",
        "cut_cases",
    ]
    return briefs.fillna(0, total_cols).fillna(False, ["on_allocation"])


def _weekly_allocation_usage(allocation: DataFrame) -> DataFrame:
    runs = deduplicate_allocation(
        allocation, "alloc_status", "ordered_qty", "allocated_qty"
    )
    segment = expr("customer_group AS cust_seg_cd")
    week = trunc_to_week("calendar_dt").alias("week")
    return runs.groupBy("parent_code", segment, week).agg(
        expr("count(*) AS runs"),
        count_if(is_on_allocation()).alias("rationed_runs"),
        expr(
            "try_divide(100 * coalesce(sum(ordered_qty), 0), sum(allocated_qty)) AS group_pct_consumed"
        ),
    )


def shortfalls_by_cause(
    history: DataFrame, products: DataFrame, allocation: DataFrame
) -> DataFrame:
    """Return cut cases by cause and segment allocation usage per banner, segment, family and plan week with a cut."""
    is_rejected = isnotnull("rjctn_rsn_prim_cd")
    cause = (
        when(is_rejected, "rejected")
        .when(is_allocation_cut(), "allocation")
        .otherwise("other")
    )

    def sum_cut_cases(prefix: str, condition: Column) -> Column:
        return zeroifnull(F.sum(when(is_cut() & condition, col("cut_qty")))).alias(
            f"{prefix}_cases"
        )

    eligible_lines = history.filter(is_fill_rate_eligible()).dropna(
        subset=["key_cust_num", "fst_plan_gi_dt"]
    )
    weekly_cuts = (
        with_family(eligible_lines, products)
        .groupBy(
            "key_cust_num",
            "cust_seg_cd",
            "parent_code",
            trunc_to_week("fst_plan_gi_dt").alias("week"),
        )
        .agg(
            expr("coalesce(sum(ordr_qty), 0) AS ordered_cases"),
            sum_cut_cases("cut", lit(True)),
            *(
                sum_cut_cases(name, cause == name)
                for name in ("rejected", "allocation", "other")
            ),
        )
        .filter("cut_cases > 0")
    )
    with_usage = look_up(
        weekly_cuts,
        _weekly_allocation_usage(allocation),
        ["parent_code", "cust_seg_cd", "week"],
    )
    count_cols = ["runs", "rationed_runs"]
    return with_usage.fillna(0, count_cols).select(
        *weekly_cuts.columns, *count_cols, "group_pct_consumed"
    )
