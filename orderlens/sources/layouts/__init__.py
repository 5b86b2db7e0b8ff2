"""The declared layouts of all tables: three dimensions, six facts and three raw feeds."""

from collections.abc import Collection

from orderlens.sources.layouts.dimensions import DIM_CUSTOMER, DIM_LOCATION, DIM_PRODUCT
from orderlens.sources.layouts.layout import Layout
from orderlens.sources.layouts.orders import (
    HISTORICAL,
    ORDER_FEED,
    SETTLED_HISTORY,
    SHIPMENTS,
)
from orderlens.sources.layouts.stock_columns import (
    NETWORK_TOTALS,
    StockColumn,
    extract_sites,
    stock_fields,
)
from orderlens.sources.layouts.supply import (
    ALLOCATION,
    ATP_SNAPSHOT,
    INBOUND_SCHEDULE,
    PLANNED_ALLOCATION,
    RATED_VULNERABILITY,
    RISK_SIGNALS,
    STOCK_LOTS,
    VULNERABILITY,
)

_DIMENSIONS = (DIM_PRODUCT, DIM_CUSTOMER, DIM_LOCATION)
_FACTS = (
    SHIPMENTS,
    HISTORICAL,
    ALLOCATION,
    VULNERABILITY,
    ATP_SNAPSHOT,
    INBOUND_SCHEDULE,
)
_FEEDS = (ORDER_FEED, RISK_SIGNALS, STOCK_LOTS)
_EXTENDED_LAYOUTS = (
    SHIPMENTS.plus(*NETWORK_TOTALS),
    SETTLED_HISTORY,
    PLANNED_ALLOCATION,
    RATED_VULNERABILITY,
)

LAYOUTS = {layout.name: layout for layout in _DIMENSIONS + _FACTS + _FEEDS}
DIMENSION_TABLES = tuple(layout.name for layout in _DIMENSIONS)
FACT_TABLES = tuple(layout.name for layout in _FACTS)
DATASET_TABLES = DIMENSION_TABLES + FACT_TABLES

UNDOCUMENTED = "Not documented yet."
_FULL_LAYOUTS = LAYOUTS | {layout.name: layout for layout in _EXTENDED_LAYOUTS}
_COLUMN_DESCRIPTIONS = {
    name: layout.descriptions for name, layout in _FULL_LAYOUTS.items()
}


def resolve_layout(table: str, columns: Collection[str]) -> Layout:
    """Return a table's declared layout, extended with the optional and per-site stock columns found in ``columns``."""
    layout = LAYOUTS[table]
    if table == SHIPMENTS.name and (sites := extract_sites(columns)):
        return layout.plus(*stock_fields(sites))
    extra_columns = {name.lower() for name in columns}.difference(layout.columns)
    return layout.plus(
        *(field for field in _FULL_LAYOUTS[table].fields if field[0] in extra_columns)
    )


def describe_table(table: str) -> str:
    return LAYOUTS[table].description if table in LAYOUTS else UNDOCUMENTED


def lookup_stock_column(table: str, column: str) -> StockColumn | None:
    """Return the site, metric and unit of an order book stock column, or None for any other column."""
    return StockColumn.parse(column) if table == SHIPMENTS.name else None


def describe_column(table: str, column: str) -> str:
    """Return the declared description, falling back to one derived from a stock column's name, then a placeholder."""
    stock_column = lookup_stock_column(table, column)
    return _COLUMN_DESCRIPTIONS.get(table, {}).get(
        column.lower(), stock_column.description if stock_column else UNDOCUMENTED
    )
