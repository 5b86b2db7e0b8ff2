"""Generation of the six synthetic fact tables from a shared table of risk ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderlens.operators.dimensions import resolve_stock_sites
from orderlens.operators.inventory import build_stock_points
from orderlens.operators.risk import get_latest_ratings
from orderlens.session import run_concurrently
from orderlens.sources.workspace import truncate_lineage
from orderlens.synthesis.history import (
    WEEKLY_SERIES,
    generate_history,
    with_weekly_series,
)
from orderlens.synthesis.lines import split_codegen_stage
from orderlens.synthesis.order_book import (
    as_order_book,
    generate_open_lines,
    with_current_risk,
)
from orderlens.synthesis.populations import Catalog
from orderlens.synthesis.risk import generate_risk_report
from orderlens.synthesis.settings import Settings, Volume
from orderlens.synthesis.supply import (
    generate_allocation,
    generate_inventory_tables,
    generate_allocation_runs,
    with_valid_pack_sizes,
)


def generate_facts(
    products_df: DataFrame,
    customers_df: DataFrame,
    locations_df: DataFrame,
    ratings_df: DataFrame,
    volume: Volume | None,
    settings: Settings,
    sites: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Generate the fact tables with their full schemas. Each is evaluated lazily and supports column pruning.

    Sampling is deterministic, so the history can derive its cut reasons from the allocation runs without waiting for
    the allocation table to be written.
    """
    allocation_runs_df = generate_allocation_runs(products_df, ratings_df, settings)
    # The order book and both inventory tables need only the latest rating per material, so compute it once.
    latest_ratings_df = truncate_lineage(
        get_latest_ratings(ratings_df).withColumnRenamed("risk_week", "week_start_date")
    )
    rated_products_df = with_weekly_series(
        with_current_risk(products_df, latest_ratings_df),
        ratings_df,
        allocation_runs_df,
    )
    catalog = Catalog.of(rated_products_df, customers_df, locations_df)
    num_open_lines, num_history_lines = volume or Volume.for_catalog(
        catalog.products.size
    )

    def build_order_book() -> DataFrame:
        lines_df = generate_open_lines(
            catalog.without(*WEEKLY_SERIES), num_open_lines, settings
        )
        return as_order_book(
            lines_df, num_open_lines, resolve_stock_sites(locations_df, sites), settings
        )

    table_builders = {
        "historical": lambda: generate_history(catalog, num_history_lines, settings),
        "shipments": build_order_book,
        "allocation": lambda: generate_allocation(
            allocation_runs_df, customers_df, settings
        ),
        "vulnerability": lambda: split_codegen_stage(
            generate_risk_report(products_df, ratings_df, settings)
        ),
    }
    stock_points_df = build_stock_points(
        with_valid_pack_sizes(products_df), locations_df, latest_ratings_df
    )
    return run_concurrently(
        ratings_df.sparkSession, table_builders
    ) | generate_inventory_tables(stock_points_df, settings)
