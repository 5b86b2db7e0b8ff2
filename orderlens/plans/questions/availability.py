"""Questions about allocation, stock and receipts. Duplicate allocation rows are counted once."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last

from orderlens.defaults import AS_OF
from orderlens.functions.dates import this_month
from orderlens.functions.measures import is_on_allocation
from orderlens.functions.numeric import percent
from orderlens.operators.allocation import (
    ALERT_PCT_CONSUMED,
    ROW_KEY,
    deduplicate_allocation,
)
from orderlens.operators.filters import filter_by_values, filter_to_latest
from orderlens.operators.inventory import filter_first_weeks
from orderlens.operators.lookups import broadcast_if_small
from orderlens.operators.ranking import top_n, ordered
from orderlens.sources.tables import Source, pin_source, read_table


def skus_on_allocation_today(
    spark: SparkSession,
    source: Source,
    *,
    by_group: bool = True,
    limit: int | None = None
) -> DataFrame:
    """The product families on allocation on the table's latest day, once per run and, ``by_group``, customer group."""
    on_allocation_df = filter_to_latest(
        read_table(spark, source, "allocation"), "calendar_dt"
    ).filter(is_on_allocation())
    columns = [
        "parent_code",
        "parent_desc",
        "sc_brand",
        "kc_desc",
        "calendar_dt",
        "period",
    ]
    columns += ["customer_group"] if by_group else []
    return top_n(on_allocation_df.select(*columns).distinct(), *columns, limit=limit)


def allocation_consumption_by_group_this_month(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the percentage of this month's allocation each customer group has ordered, across runs of any status."""
    current_month_df = read_table(spark, source, "allocation").filter(
        this_month(as_of).holds("calendar_dt")
    )
    by_customer_group = deduplicate_allocation(
        current_month_df, "ordered_qty", "allocated_qty"
    ).groupBy("customer_group")
    consumption_df = by_customer_group.agg(
        percent(F.sum("ordered_qty"), F.sum("allocated_qty")).alias("pct_consumed")
    )
    return ordered(consumption_df, desc_nulls_last("pct_consumed"), "customer_group")


def customers_over_90pct_allocation(
    spark: SparkSession,
    source: Source,
    *,
    above: float = ALERT_PCT_CONSUMED,
    limit: int | None = None
) -> DataFrame:
    """Return every run in which a customer group consumed more than ``above`` percent of its allocation."""
    over_threshold_df = read_table(spark, source, "allocation").filter(
        col("pct_consumed") > above
    )
    result_df = over_threshold_df.select(
        "parent_code",
        "parent_desc",
        "customer_group",
        "calendar_dt",
        "period",
        "pct_consumed",
    )
    return top_n(result_df.distinct(), desc("pct_consumed"), *ROW_KEY, limit=limit)


def atp_by_dc_for_sku(
    spark: SparkSession,
    source: Source,
    *,
    material: str | None = None,
    limit: int | None = None
) -> DataFrame:
    """The stock available to promise at each distribution centre, for one ``material`` or the whole catalog."""
    source = pin_source(spark, source)
    products_df = filter_by_values(
        read_table(spark, source, "dim_product"), material=material
    ).select("material", "material_desc")
    stock_df = read_table(spark, source, "atp_snapshot").join(
        broadcast_if_small(products_df), "material"
    )
    result_df = filter_by_values(stock_df, material=material).select(
        "material", "material_desc", "dc", "atp_eaches", "atp_cases"
    )
    return top_n(result_df, "material", "dc", limit=limit)


def inbound_qty_next_4_weeks(
    spark: SparkSession,
    source: Source,
    *,
    weeks: int = 4,
    material: str | None = None,
    limit: int | None = None
) -> DataFrame:
    """Return the inbound cases due in the schedule's first ``weeks`` weeks, for one ``material`` or all materials."""
    inbound_df = filter_by_values(
        filter_first_weeks(read_table(spark, source, "inbound_schedule"), weeks),
        material=material,
    )
    result_df = inbound_df.select("material", "dc", "inbound_week", "inbound_qty_cases")
    return top_n(result_df, "material", "dc", "inbound_week", limit=limit)
