"""Incident target selection. Each selection is a single deterministic aggregation that returns a few rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr

from orderlens.functions.bit_sets import word_and_bit
from orderlens.functions.dates import Period
from orderlens.operators.dimensions import distribution_centres, site_attributes
from orderlens.operators.filters import filter_by_values
from orderlens.operators.risk_trends import filter_assessed_rows


class ShortageScope(NamedTuple):
    """The material in short supply in the past week, if any, and the total number of affected lines."""

    material: str | None
    lines: int


def _get_largest_group(group_counts: DataFrame, *key_cols: str) -> Row | None:
    """Return the group with the highest ``size``, breaking ties by the smallest key."""
    return group_counts.orderBy(desc("size"), *key_cols).first()


def _sizes(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).agg(expr("count(*) AS size"))


def select_distribution_centre(locations: DataFrame, dc: str | None) -> Row | None:
    """The attributes of ``dc``, or else of the second distribution centre, or else of the only one."""
    centres = (
        filter_by_values(site_attributes(distribution_centres(locations)), plnt_cd=dc)
        .orderBy("plnt_cd")
        .take(2)
    )
    return centres[-1] if centres else None


def find_shortage_scope(
    history: DataFrame, in_month: Column, in_week: Column
) -> ShortageScope | None:
    """Find the week's most frequent material and count its lines that week together with all of the month's lines.

    Return None if the month has no lines.
    """
    lines = history.filter(in_month | in_week)
    material_counts = lines.groupBy("material").agg(
        count_if(in_month).alias("in_month"),
        count_if(in_week).alias("in_week"),
        count_if(in_week & ~in_month).alias("in_week_only"),
    )
    month_line_count, top_material = material_counts.selectExpr(
        "sum(in_month)",
        "min(struct(-in_week, material, in_week_only)) FILTER (WHERE in_week > 0 AND material IS NOT NULL)",
    ).first()
    if not month_line_count:
        return None
    if top_material is None:
        return ShortageScope(None, month_line_count)
    return ShortageScope(
        top_material.material, month_line_count + top_material.in_week_only
    )


def find_largest_banner(order_book: DataFrame) -> str | None:
    largest = _get_largest_group(
        _sizes(order_book.filter("key_cust_num IS NOT NULL"), "key_cust_num"),
        "key_cust_num",
    )
    return largest.key_cust_num if largest else None


def find_materials_assessed_in_both_weeks(
    report: DataFrame, weeks: Period, limit: int, candidates: Sequence[str] | None
) -> tuple[str, ...]:
    """Return materials assessed in both ``weeks``: all matching ``candidates`` if given, else the first ``limit``."""
    assessed = filter_assessed_rows(report).filter(col("week_start_date").isin(*weeks))
    if candidates is not None:
        assessed, limit = assessed.filter(col("material").isin(*candidates)), len(
            candidates
        )
    materials = assessed.groupBy("material").agg(
        expr("min(week_start_date) < max(week_start_date) AS in_both")
    )
    return tuple(
        row.material
        for row in materials.filter("in_both").orderBy("material").take(limit)
    )


def find_largest_allocation_pair(
    allocation: DataFrame, parent: str | None, group: str | None
) -> Row | None:
    """Return the (``parent_code``, ``customer_group``) pair with the most rows, and ``family_rows`` over all groups."""
    key_cols = ("parent_code", "customer_group")
    family_rows = F.sum("size").over(Window.partitionBy("parent_code"))
    day_bits = allocation.select(
        *key_cols, "period", *word_and_bit("unix_date(calendar_dt)")
    )
    distinct_days = day_bits.groupBy(*key_cols, "period", "word").agg(
        expr("bit_count(bit_or(bit)) AS days")
    )
    pair_counts = (
        distinct_days.groupBy(*key_cols)
        .agg(expr("sum(days) AS size"))
        .withColumn("family_rows", family_rows)
    )
    return _get_largest_group(
        filter_by_values(pair_counts, parent_code=parent, customer_group=group),
        *key_cols
    )


def find_busiest_centre(
    lines: DataFrame, locations: DataFrame, dc: str | None
) -> Row | None:
    """The ``plnt_cd`` of ``dc``, or else of the distribution centre with the most ``lines``, and its ``size``."""
    centres = filter_by_values(distribution_centres(locations), plnt_cd=dc)
    return _get_largest_group(
        _sizes(lines, "plnt_cd").join(centres, "plnt_cd", "left_semi"), "plnt_cd"
    )
