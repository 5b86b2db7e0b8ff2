"""Generate synthetic allocation, stock and receipt data, with tighter supply where supply risk is high."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, rint, when

from orderlens.functions.codes import ALLOCATION_REASONS, ON_ALLOCATION
from orderlens.functions.dates import weeks_after
from orderlens.functions.draws import RandomColumns
from orderlens.operators.allocation import (
    ROW_KEY,
    RUN_KEY,
    to_allocation_schema,
    build_family_weeks,
    expand_to_runs,
    planning_window,
    allocate_demand,
)
from orderlens.operators.dimensions import customer_groups
from orderlens.operators.grids import cross_join_values, for_each_week
from orderlens.operators.inventory import (
    STOCK_POINT_KEY,
    add_inbound_quantity,
    add_atp_columns,
)
from orderlens.sources.layouts import ATP_SNAPSHOT, INBOUND_SCHEDULE
from orderlens.synthesis.risk import clamp_risk
from orderlens.synthesis.settings import Settings


def with_valid_pack_sizes(products: DataFrame) -> DataFrame:
    """Default missing or invalid pack sizes to 1 so that generated quantities are never null."""
    return products.withColumn("case_pack_size", expr("greatest(case_pack_size, 1)"))


def generate_allocation_runs(
    products: DataFrame, ratings: DataFrame, settings: Settings
) -> DataFrame:
    """Generate allocation runs per product family. Higher weekly risk makes a run more likely to be on allocation."""
    run_rng = RandomColumns(settings.seed, "run", *RUN_KEY)
    window = planning_window(settings.as_of, settings.allocation_days)
    family_weeks = clamp_risk(
        build_family_weeks(products, ratings, window), "parent_risk"
    )
    is_rationed = run_rng.chance(
        "rationed",
        expr(f"least({settings.allocation_rate}D + 0.6D * parent_risk, 0.95D)"),
    )
    return expand_to_runs(family_weeks, window).withColumns(
        {
            "alloc_status": when(is_rationed, ON_ALLOCATION),
            "kc": when(is_rationed, run_rng.pick("reason", ALLOCATION_REASONS.weights)),
            "sap_mod": run_rng.number("document", 5_000_000, 5_999_999),
            "allocation_level": lit("ZREDPAR"),
            "pom_4_box": run_rng.pick("quadrant", ["Box 1", "Box 2", "Box 3", "Box 4"]),
        }
    )


def generate_allocation(
    runs: DataFrame, customers: DataFrame, settings: Settings
) -> DataFrame:
    """Generate ordered and allocated quantities per customer group for each run from ``generate_allocation_runs``."""
    row_rng = RandomColumns(settings.seed, "demand", *ROW_KEY)
    grid = cross_join_values(runs, customer_groups(customers))
    demand = grid.withColumn("ordered_qty", rint(row_rng.gamma("ordered", 2.5, 40)))
    return to_allocation_schema(
        allocate_demand(
            demand, row_rng.uniform("factor", 0.85, 1.05), settings.allocation_tightness
        )
    )


def generate_stock(stock_points: DataFrame, settings: Settings) -> DataFrame:
    """Add the ATP snapshot columns to stock points, using random on-hand quantities."""
    on_hand = RandomColumns(settings.seed, "stock", *STOCK_POINT_KEY).gamma(
        "on_hand", 2, 150
    )
    return add_atp_columns(stock_points, on_hand, settings.as_of)


def generate_receipts(stock_points: DataFrame, settings: Settings) -> DataFrame:
    """Expand each stock point to one row per upcoming week and add the inbound schedule columns."""
    rng = RandomColumns(settings.seed, "receipts", *STOCK_POINT_KEY, "inbound_week")
    inbound_qty = when(
        rng.chance("any", settings.receipt_rate), rng.gamma("eaches", 1.5, 300)
    ).otherwise(0.0)
    horizon = weeks_after(settings.as_of, settings.inbound_weeks)
    return add_inbound_quantity(
        for_each_week(stock_points, "inbound_week", horizon), inbound_qty
    )


def generate_inventory_tables(
    stock_points: DataFrame, settings: Settings
) -> dict[str, DataFrame]:
    """Generate the ATP snapshot and inbound schedule tables, keyed by table name."""
    return {
        ATP_SNAPSHOT.name: generate_stock(stock_points, settings).to(
            ATP_SNAPSHOT.schema
        ),
        INBOUND_SCHEDULE.name: generate_receipts(stock_points, settings).to(
            INBOUND_SCHEDULE.schema
        ),
    }
