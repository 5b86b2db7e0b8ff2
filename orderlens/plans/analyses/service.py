"""Service level metrics by customer, site, product and lane, and root cause analysis of order cuts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    when,
    xxhash64,
)

from orderlens.functions import measures
from orderlens.functions.dates import trunc_to_month
from orderlens.operators.allocation import flag_allocation_weeks
from orderlens.operators.lead_times import (
    LANE_KEY,
    estimate_ship_dates,
    lead_time_percentiles,
)
from orderlens.operators.risk_trends import filter_assessed_rows
from orderlens.sources.tables import (
    Source,
    pin_source,
    read_history,
    read_open_lines,
    read_table,
    read_tables,
)

HIERARCHY = ("regn_globl_bu_desc", "regn_fran_desc", "regn_cat_desc", "regn_brnd_desc")

# 2 ** 14 registers give a standard error of 0.8%, and count small sets exactly.
SKETCH_BITS = 14


def _planned_month() -> Column:
    return trunc_to_month("fst_plan_gi_dt").alias("month")


def _read_planned_sales(spark: SparkSession, source: Source) -> DataFrame:
    return read_history(spark, source).filter(
        measures.is_fill_rate_eligible() & isnotnull("fst_plan_gi_dt")
    )


def _approx_count_distinct(column: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return hll_sketch_estimate(
        hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)
    )


def forward_dollar_fill_rate(
    spark: SparkSession, source: Source, *, by: Sequence[str] = ("key_cust_nm",)
) -> DataFrame:
    """Return the confirmed percentage of open order value, grouped ``by`` order book columns (default: banner name)."""
    return (
        read_open_lines(spark, source)
        .groupBy(*by)
        .agg(measures.forward_dollar_fill().alias("dollar_fill_rate_pct"))
    )


def standard_service_rates(
    spark: SparkSession, source: Source, *, by: Sequence[str] = ("plnt_cd", "month")
) -> DataFrame:
    """Return fill, cut, rejection and on-time rates, grouped ``by`` history columns and the planned ``month``.

    Only standard sales orders are included, since returns, samples and transfers would distort all four rates.
    The fill rate also excludes cancelled lines.
    """
    sales = (
        read_history(spark, source)
        .filter(measures.is_standard_order())
        .select("*", _planned_month())
    )
    return sales.groupBy(*by).agg(
        expr("count(*) AS lines"),
        measures.realised_unit_fill(among=measures.is_fill_rate_eligible()).alias(
            "unit_fill_rate_pct"
        ),
        measures.percent_of_lines(measures.is_cut()).alias("cut_rate_pct"),
        measures.percent_of_lines(isnotnull("rjctn_rsn_prim_cd")).alias(
            "rejection_rate_pct"
        ),
        measures.on_time_rate().alias("on_time_rate_pct"),
    )


def customer_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each banner's realised and forward fill rates, by units and by value.

    Banners with only returns or cancellations are included, with an eligible line count of zero.
    """
    source = pin_source(spark, source)
    is_eligible = measures.is_fill_rate_eligible()
    history_lines = read_history(spark, source).filter("key_cust_num IS NOT NULL")
    realised = history_lines.groupBy("key_cust_num").agg(
        count_if(is_eligible).alias("history_lines"),
        measures.realised_unit_fill(among=is_eligible).alias("realised_unit_pct"),
        measures.realised_dollar_fill(among=is_eligible).alias("realised_dollar_pct"),
    )
    open_lines = read_open_lines(spark, source).filter("key_cust_num IS NOT NULL")
    forward = open_lines.groupBy("key_cust_num").agg(
        expr("count(*) AS open_lines"),
        measures.forward_unit_fill().alias("forward_unit_pct"),
        measures.forward_dollar_fill().alias("forward_dollar_pct"),
    )
    return realised.join(forward, "key_cust_num", "full").selectExpr(
        "key_cust_num",
        "coalesce(history_lines, 0) AS history_lines",
        "coalesce(open_lines, 0) AS open_lines",
        "realised_unit_pct",
        "realised_dollar_pct",
        "forward_unit_pct",
        "forward_dollar_pct",
    )


def product_hierarchy_service(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly unit fill rate at each ``depth`` of the product hierarchy, from overall (0) to brand (4).

    Lines are pre-aggregated by brand, so the grouping sets expand the brand totals rather than the full history.
    """
    sales = _read_planned_sales(spark, source)
    brand_totals = sales.groupBy(_planned_month(), *HIERARCHY).agg(
        expr("count(*) AS lines"),
        expr("sum(delv_qty) AS delv_qty"),
        expr("sum(ordr_qty) AS ordr_qty"),
    )
    grouping_sets = [
        ["month", *HIERARCHY[:depth]] for depth in range(len(HIERARCHY) + 1)
    ]
    rolled_up = brand_totals.groupingSets(grouping_sets, "month", *HIERARCHY).agg(
        expr(f"{len(HIERARCHY)} - bit_count(grouping_id()) AS depth"),
        expr("sum(lines) AS lines"),
        measures.realised_unit_fill().alias("unit_fill_rate_pct"),
    )
    return rolled_up.select("month", "depth", *HIERARCHY, "lines", "unit_fill_rate_pct")


def link_allocation_weeks(spark: SparkSession, source: Source) -> DataFrame:
    """For every history line, whether its product family was on allocation at any time in the planned week."""
    source = pin_source(spark, source)
    lines = read_history(spark, source).select("line_id", "material", "fst_plan_gi_dt")
    products, allocation = read_tables(
        spark, source, ["dim_product", "allocation"]
    ).values()
    flagged_lines = flag_allocation_weeks(lines, products, allocation)
    return flagged_lines.select(
        "line_id", "parent_code", "plan_week", "parent_on_allocation"
    )


def cut_root_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate cuts by month, site, cut reason, and the allocation and risk status of their planned week.

    Lines are pre-aggregated by material and week before joining the risk report, so high-volume materials do not
    skew the join.
    """
    source = pin_source(spark, source)
    products, allocation, report = read_tables(
        spark, source, ["dim_product", "allocation", "vulnerability"]
    ).values()
    cuts = flag_allocation_weeks(
        _read_planned_sales(spark, source).filter(measures.is_cut()),
        products,
        allocation,
    )
    cause_columns = ("plnt_cd", "cut_rsn_prim_desc", "parent_on_allocation")
    weekly_cuts = cuts.groupBy(
        "material", "plan_week", _planned_month(), *cause_columns
    ).agg(expr("count(*) AS lines"), expr("sum(cut_qty) AS cut_cases"))
    statuses = filter_assessed_rows(report).selectExpr(
        "material", "week_start_date AS plan_week", "status AS risk_status"
    )
    return (
        weekly_cuts.join(statuses.distinct(), ["material", "plan_week"], "left")
        .groupBy("month", *cause_columns, "risk_status")
        .agg(
            expr("sum(lines) AS lines"),
            expr("sum(cut_cases) AS cut_cases"),
            expr("count(DISTINCT material) AS materials"),
        )
    )


def cut_reach_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct ship-tos, materials and deliveries affected by cuts, per month and reason.

    The counts come from HyperLogLog sketches, so no task shuffles more than a few kilobytes per group.
    """
    cuts = read_history(spark, source).filter(measures.is_cut())
    return cuts.groupBy(_planned_month(), "cut_rsn_prim_desc").agg(
        expr("count(*) AS cut_lines"),
        _approx_count_distinct("ship_to_cust_num").alias("ship_tos"),
        _approx_count_distinct("material").alias("materials"),
        _approx_count_distinct("delv_doc_num").alias("deliveries"),
    )


def lane_lead_time_percentiles(
    spark: SparkSession, source: Source, *, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return order-to-shipment lead time percentiles in days, per lane and order month."""
    lines = read_history(spark, source).withColumn(
        "month", trunc_to_month("ordr_matl_alloc_dt")
    )
    return lead_time_percentiles(lines, [*LANE_KEY, "month"], percentiles)


def estimate_open_order_ship_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each open line's ship date from its lane's typical delay and flag lines that miss the requested date."""
    source = pin_source(spark, source)
    customers = read_table(spark, source, "dim_customer")
    return estimate_ship_dates(
        read_open_lines(spark, source), read_history(spark, source), customers
    )
