"""Build the stock tables from warehouse lots: the wide stock columns, the ATP snapshot and the inbound schedule."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    date_add,
    expr,
    lit,
    map_from_arrays,
    try_element_at,
    when,
    zeroifnull,
)

from orderlens.defaults import INBOUND_WEEKS
from orderlens.functions.dates import trunc_to_week, weeks_after
from orderlens.functions.numeric import eaches_to_cases, whole
from orderlens.operators.dimensions import distribution_centres
from orderlens.operators.grids import (
    cross_join_values,
    for_each_week,
    repartition_for_fanout,
)
from orderlens.operators.risk import attach_current_risk, stock_damping
from orderlens.sources.layouts import ATP_SNAPSHOT, INBOUND_SCHEDULE
from orderlens.sources.layouts.stock_columns import (
    METRICS,
    StockColumn,
    extract_sites,
    stock_fields,
)

STOCK_POINT_KEY = ["material", "dc"]


def _deduplicate_lots(lots: DataFrame, *columns: Column | str) -> DataFrame:
    return lots.select("lot_id", "material", "qty_eaches", *columns).distinct()


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Return SQL that sums ``terms`` as a balanced tree, since a chain of hundreds would overflow Spark's stack."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


def add_cases_and_totals(stock: DataFrame, sites: Sequence[str]) -> DataFrame:
    """Add network totals of the per-site eaches, then convert eaches to cases using ``case_pack_size``."""

    def sum_across_sites(metric: str) -> Column:
        return expr(
            _balanced_sum_sql(
                ["0D", *(StockColumn(site, metric, "ea").name for site in sites)]
            )
        )

    with_totals = stock.withColumns(
        {
            "total_atp_ea": sum_across_sites("atp"),
            "network_in_transit_ea": sum_across_sites("in_transit"),
        }
    )
    case_columns = [name for name, _, _ in stock_fields(sites) if name.endswith("_cs")]
    return with_totals.withColumns(
        {
            name: eaches_to_cases(name.removesuffix("_cs") + "_ea")
            for name in case_columns
        }
    )


def with_site_stock(
    products: DataFrame, lots: DataFrame, sites: Sequence[str]
) -> DataFrame:
    """Add each product's stock by site and stock type, in eaches and cases, along with network totals."""
    if not sites:
        return add_cases_and_totals(products, sites)
    stock_types = [metric.stock_type for metric in METRICS.values()]
    site_lots = lots.filter(
        col("dc").isin(*sites) & col("stock_type").isin(stock_types)
    )
    site_lots = _deduplicate_lots(
        site_lots,
        "stock_type",
        array_position(lit(list(sites)), col("dc")).alias("site"),
    )
    conditions = {
        StockColumn(
            site, name, "ea"
        ).name: f"site = {site_index} AND stock_type = '{metric.stock_type}'"
        for site_index, site in enumerate(sites, start=1)
        for name, metric in METRICS.items()
    }
    totals = [
        expr(f"sum(qty_eaches) FILTER (WHERE {condition}) AS `{name}`")
        for name, condition in conditions.items()
    ]
    with_stock = products.join(
        site_lots.groupBy("material").agg(*totals), "material", "left"
    )
    return add_cases_and_totals(
        with_stock.fillna(0.0, [f"`{name}`" for name in conditions]), sites
    )


def build_stock_points(
    products: DataFrame, locations: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Every material at every distribution centre, with its pack size and the ``damping`` of its current risk."""
    materials = attach_current_risk(
        products.select("material", "case_pack_size"), ratings
    )
    materials = repartition_for_fanout(
        materials.select(
            "material", "case_pack_size", stock_damping().alias("damping")
        ),
        "material",
    )
    return cross_join_values(
        materials, distribution_centres(locations).selectExpr("plnt_cd AS dc")
    )


def add_atp_columns(
    points: DataFrame, nominal_eaches: Column, as_of: date
) -> DataFrame:
    """Add the ATP snapshot columns to stock points, scaling ``nominal_eaches`` by ``damping``."""
    risk_adjusted = points.withColumn(
        "atp_eaches", whole(nominal_eaches * col("damping"))
    )
    return risk_adjusted.withColumns(
        {"as_of_date": lit(as_of), "atp_cases": eaches_to_cases("atp_eaches")}
    )


def add_inbound_quantity(weeks: DataFrame, nominal_eaches: Column) -> DataFrame:
    """Add ``inbound_qty_cases`` to weekly stock points, scaling ``nominal_eaches`` by ``damping``."""
    cases = when(
        expr("case_pack_size > 0"), whole(expr("rint(due * damping) / case_pack_size"))
    )
    inbound_cases = when(expr("due = 0"), 0.0).otherwise(cases)
    return (
        weeks.withColumn("due", nominal_eaches)
        .withColumn("inbound_qty_cases", inbound_cases)
        .drop("due")
    )


def atp_snapshot(points: DataFrame, lots: DataFrame, as_of: date) -> DataFrame:
    """Return the risk-adjusted available-to-promise (ATP) quantity for each row from ``build_stock_points``."""
    atp_lots = _deduplicate_lots(lots.filter("stock_type = 'ATP'"), "dc")
    on_hand = atp_lots.groupBy(*STOCK_POINT_KEY).agg(expr("sum(qty_eaches) AS on_hand"))
    with_stock = points.join(on_hand, STOCK_POINT_KEY, "left")
    return add_atp_columns(with_stock, zeroifnull("on_hand"), as_of).to(
        ATP_SNAPSHOT.schema
    )


def inbound_schedule(
    points: DataFrame, lots: DataFrame, as_of: date, weeks: int = INBOUND_WEEKS
) -> DataFrame:
    """Return the risk-adjusted cases due per upcoming week for each row from ``build_stock_points``.

    A stock point's receipts are joined as one map of at most ``weeks`` entries, so the dense grid is never shuffled.
    """
    horizon = weeks_after(as_of, weeks)
    receipts = lots.filter("stock_type = 'RECEIPT'").filter(horizon.holds("due_date"))
    receipts_by_week = (
        _deduplicate_lots(receipts, "dc", trunc_to_week("due_date").alias("week"))
        .groupBy(*STOCK_POINT_KEY, "week")
        .agg(expr("sum(qty_eaches) AS due"))
        .groupBy(*STOCK_POINT_KEY)
        .agg(expr("map_from_entries(collect_list(struct(week, due))) AS by_week"))
    )
    grid = for_each_week(
        repartition_for_fanout(
            points.join(receipts_by_week, STOCK_POINT_KEY, "left"), "material"
        ),
        "inbound_week",
        horizon,
    )
    return add_inbound_quantity(
        grid, zeroifnull(try_element_at("by_week", "inbound_week"))
    ).to(INBOUND_SCHEDULE.schema)


def filter_first_weeks(schedule: DataFrame, weeks: int) -> DataFrame:
    """Filter an inbound schedule to its first ``weeks`` weeks."""
    end_date = schedule.agg(date_add(F.min("inbound_week"), 7 * weeks - 1)).scalar()
    return schedule.filter(col("inbound_week") <= end_date)


def reconcile_stock_readings(order_book: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compare the minimum and maximum ATP reported on open lines with the snapshot, per material and site.

    Lines are aggregated before unpivoting, so the long format has one row per material and site rather than per line.
    """
    sites = extract_sites(order_book.columns)
    if not sites:
        raise ValueError("the order book has no stock columns to reconcile")
    site_aggregates = [
        expr(
            f"struct(count(`{name}`) AS readings, min(`{name}`) AS min_eaches, max(`{name}`) AS max_eaches)"
        )
        for name in (StockColumn(site, "atp", "ea").name for site in sites)
    ]
    stats_by_site = map_from_arrays(lit(sites), array(*site_aggregates)).alias(
        "by_site"
    )
    atp_stats = (
        order_book.filter("material IS NOT NULL").groupBy("material").agg(stats_by_site)
    )
    atp_stats = atp_stats.selectExpr(
        "material", "explode(by_site) AS (dc, seen)"
    ).select(*STOCK_POINT_KEY, "seen.*")
    comparison = atp_stats.join(
        snapshot.selectExpr(*STOCK_POINT_KEY, "atp_eaches AS snapshot_eaches"),
        STOCK_POINT_KEY,
        "left",
    )
    is_consistent_sql = (
        "(min_eaches = snapshot_eaches AND max_eaches = snapshot_eaches) IS TRUE"
    )
    return comparison.withColumn("consistent", expr(is_consistent_sql))
