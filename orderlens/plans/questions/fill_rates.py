"""Questions about realised fill rates. Only sales lines not cancelled by the customer are included."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from orderlens.defaults import AS_OF
from orderlens.functions.dates import (
    Period,
    last_month,
    trunc_to_month,
    rolling_quarter,
)
from orderlens.functions.measures import (
    is_fill_rate_eligible,
    fill_rate,
    realised_unit_fill,
)
from orderlens.operators.ranking import ordered
from orderlens.operators.tallies import (
    BY_BANNER,
    BY_MATERIAL,
    BY_SITE,
    Grain,
    read_tallies,
)
from orderlens.sources.tables import Source


def _read_sales_tallies(
    spark: SparkSession, source: Source, grain: Grain, period: Period | None = None
) -> DataFrame:
    return read_tallies(spark, source, grain, period).filter(is_fill_rate_eligible())


def _unit_fill_rate() -> Column:
    return realised_unit_fill().alias("unit_fill_rate_pct")


def historical_fill_rate_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unit fill rate by planned goods issue month."""
    by_month = _read_sales_tallies(spark, source, BY_SITE).groupBy(
        trunc_to_month("fst_plan_gi_dt").alias("month")
    )
    return ordered(by_month.agg(_unit_fill_rate()), "month")


def historical_fill_rate_by_dc_last_month(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Last month's unit fill rate of each distribution centre."""
    by_dc = _read_sales_tallies(spark, source, BY_SITE, last_month(as_of)).groupBy(
        "plnt_cd", "plnt_nm"
    )
    return ordered(
        by_dc.agg(_unit_fill_rate()), "unit_fill_rate_pct", "plnt_cd", "plnt_nm"
    )


def historical_dollar_fill_rate_by_banner_last_quarter(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    until: date | None = None
) -> DataFrame:
    """Return the dollar fill rate by banner name for the last three months."""
    by_banner = _read_sales_tallies(
        spark, source, BY_BANNER, rolling_quarter(as_of, until)
    ).groupBy("key_cust_nm")
    rates_df = by_banner.agg(
        fill_rate("delv_cents", "ordr_cents").alias("dollar_fill_rate_pct")
    )
    return ordered(rates_df, "dollar_fill_rate_pct", "key_cust_nm")


def lowest_fill_rate_skus_last_month(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, limit: int | None = 10
) -> DataFrame:
    """Return the materials with the lowest unit fill rate last month, among those with a positive ordered quantity."""
    by_material = _read_sales_tallies(
        spark, source, BY_MATERIAL, last_month(as_of)
    ).groupBy("material", "matl_desc")
    rates_df = (
        by_material.agg(_unit_fill_rate(), expr("sum(ordr_qty) AS ordered"))
        .filter("ordered > 0")
        .drop("ordered")
    )
    return ordered(rates_df, "unit_fill_rate_pct", "material", "matl_desc", limit=limit)


def dc2_fill_rate_drop_investigation(
    spark: SparkSession, source: Source, *, min_lines: int = 5, limit: int | None = 20
) -> DataFrame:
    """Return the lowest unit fill rates by site, month and cut reason across the full history."""
    group_keys = ("plnt_cd", "plnt_nm", "month", "cut_rsn_prim_desc")
    grouped = (
        _read_sales_tallies(spark, source, BY_SITE)
        .withColumn("month", trunc_to_month("fst_plan_gi_dt"))
        .groupBy(*group_keys)
    )
    rates_df = grouped.agg(
        expr("sum(lines) AS lines"),
        expr("sum(cut_qty) AS total_cut_qty"),
        _unit_fill_rate(),
    )
    return ordered(
        rates_df.filter(col("lines") >= min_lines),
        "unit_fill_rate_pct",
        *group_keys,
        limit=limit
    )
