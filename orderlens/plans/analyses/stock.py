"""Inventory analyses: stock by site, reconciliation across tables, and supply projections."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlens.defaults import AS_OF, INBOUND_WEEKS, STOCK_SITES
from orderlens.operators.dimensions import site_roles
from orderlens.operators.inventory import reconcile_stock_readings, with_site_stock
from orderlens.operators.lookups import broadcast_if_small
from orderlens.operators.supply import cover_open_lines, project_stock
from orderlens.sources.layouts.stock_columns import stock_fields
from orderlens.sources.tables import (
    Source,
    pin_source,
    read_open_lines,
    read_table,
    read_tables,
)

_SUPPLY_TABLES = ("atp_snapshot", "inbound_schedule", "dim_product")


def pivot_dc_inventory(
    spark: SparkSession, source: Source, *, sites: Sequence[str] = STOCK_SITES
) -> DataFrame:
    """Pivot each material's lots to the order book's wide format: eight columns per site, then network totals."""
    source = pin_source(spark, source)
    products = read_table(spark, source, "dim_product").select(
        "material", "case_pack_size"
    )
    product_stock = with_site_stock(
        products, read_table(spark, source, "stock_lots"), sites
    )
    return product_stock.selectExpr(
        "material", *(f"`{name}`" for name, _, _ in stock_fields(sites))
    )


def lots_by_site_role(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per warehouse lot and site role. A site can be used for distribution, manufacturing or both."""
    source = pin_source(spark, source)
    columns = ("material", "dc", "stock_type", "qty_eaches")
    lots = read_table(spark, source, "stock_lots").select("lot_id", *columns).distinct()
    roles = broadcast_if_small(site_roles(read_table(spark, source, "dim_location")))
    return lots.join(roles, "dc").select("lot_id", "site_role", *columns)


def reconcile_line_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the stock reported on open lines against the ATP snapshot, per material and site."""
    source = pin_source(spark, source)
    return reconcile_stock_readings(
        read_table(spark, source, "shipments"),
        read_table(spark, source, "atp_snapshot"),
    )


def projected_stock_by_week(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    weeks: int = INBOUND_WEEKS,
) -> DataFrame:
    """Project stock, stockouts and shortfalls per material, site and week from receipts and open orders."""
    source = pin_source(spark, source)
    snapshot, inbound, products = read_tables(spark, source, _SUPPLY_TABLES).values()
    return project_stock(
        snapshot, inbound, read_open_lines(spark, source), products, as_of, weeks
    )


def open_order_supply_dates(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the date each open line is first covered, allocating stock and receipts to the earliest lines first."""
    source = pin_source(spark, source)
    snapshot, inbound, products = read_tables(spark, source, _SUPPLY_TABLES).values()
    return cover_open_lines(
        read_open_lines(spark, source), snapshot, inbound, products, as_of
    )
