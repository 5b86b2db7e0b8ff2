"""Plan the twice-daily allocation runs and link order lines to them.

Allocation status is defined per product family and run. It is resolved before runs are expanded by customer
group, so all groups in a run have the same status.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    rint,
    struct,
    when,
)

from orderlens.defaults import ALLOCATION_DAYS, ALLOCATION_TIGHTNESS
from orderlens.functions.codes import ALLOCATION_REASONS, ALLOCATION_RUNS, ON_ALLOCATION
from orderlens.functions.dates import Period, date_label, week_start_date, trunc_to_week
from orderlens.functions.measures import is_on_allocation
from orderlens.functions.numeric import clip, whole
from orderlens.operators.dimensions import customer_groups, product_families
from orderlens.operators.grids import (
    cross_join_values,
    for_each_week,
    repartition_by_date,
)
from orderlens.operators.lookups import (
    broadcast_if_small,
    join_salted,
    look_up,
    shuffled,
    materialize_and_measure,
)
from orderlens.operators.risk import UNRATED_CATALOG_RISK, family_weekly_risk
from orderlens.sources.layouts import PLANNED_ALLOCATION

RUN_KEY = ("parent_code", "calendar_dt", "period")
ROW_KEY = (*RUN_KEY, "customer_group")
_TASK_WEEK_KEY = ["task", "parent_code", "week_start_date"]

# Bounds on a family's allocated quantity, as a multiple of its demand.
MIN_HEADROOM = 0.4
MAX_HEADROOM = 2.2

MAX_PCT_CONSUMED = 250.0
ALERT_PCT_CONSUMED = 90

_FAMILY_COLUMN_MAP = {
    "material_parent_cd": "parent_code",
    "material_parent_desc": "parent_desc",
    "gbu": "sc_gbu",
    "franchise": "sc_franchise",
    "brand": "sc_brand",
}


def deduplicate_allocation(allocation: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate allocation rows, selecting only the row key and ``columns`` to minimize the shuffle."""
    return allocation.select(*ROW_KEY, *columns).distinct()


def planning_window(as_of: date, days: int = ALLOCATION_DAYS) -> Period:
    return Period(as_of - timedelta(days=days - 1), as_of)


def build_family_weeks(
    products: DataFrame, ratings: DataFrame, window: Period
) -> DataFrame:
    """Build one row per product family and week overlapping the window, with its attributes and ``parent_risk``."""
    week_range = Period(week_start_date(window.start), window.end)
    risk = family_weekly_risk(
        ratings.filter(week_range.holds("week_start_date")), products
    )
    grid = for_each_week(product_families(products), "week_start_date", week_range)
    with_risk = grid.join(risk, ["material_parent_cd", "week_start_date"], "left")
    return with_risk.fillna({"parent_risk": UNRATED_CATALOG_RISK}).withColumnsRenamed(
        _FAMILY_COLUMN_MAP
    )


def _repartition_by_week(df: DataFrame, window: Period, with_task: bool) -> DataFrame:
    week_range = Period(week_start_date(window.start), window.end)
    return repartition_by_date(
        df, "week_start_date", week_range, "parent_code", days=7, with_task=with_task
    )


def expand_to_runs(
    family_weeks: DataFrame, window: Period, observed: DataFrame | None = None
) -> DataFrame:
    """Explode the output of ``build_family_weeks`` into one row per run in the window. No later step needs a shuffle.

    If given, ``observed`` must be partitioned the same way as the family weeks, so that the join is co-partitioned.
    """
    family_weeks = _repartition_by_week(
        family_weeks, window, with_task=observed is not None
    )
    if observed is not None:
        family_weeks = family_weeks.join(
            shuffled(observed), _TASK_WEEK_KEY, "left"
        ).drop("task")
    days = expr("explode(sequence(week_start_date, date_add(week_start_date, 6)))")
    return (
        family_weeks.withColumn("calendar_dt", days)
        .filter(window.holds("calendar_dt"))
        .withColumn("monthyear", date_label("calendar_dt", "monthyear"))
        .withColumn("period", explode(lit(list(ALLOCATION_RUNS))))
    )


def allocate_demand(
    demand: DataFrame,
    factor: Column | float = 1.0,
    tightness: float = ALLOCATION_TIGHTNESS,
) -> DataFrame:
    """Derive ``allocated_qty``, ``remaining_qty`` and ``pct_consumed`` from ``ordered_qty``.

    Headroom over demand shrinks as ``parent_risk`` rises, so a high-risk family can be allocated less than was ordered.
    """
    headroom = clip(
        expr(f"{MAX_HEADROOM}D - {tightness}D * parent_risk"),
        MIN_HEADROOM,
        MAX_HEADROOM,
    )
    allocated_qty = greatest(rint(col("ordered_qty") * headroom * factor), lit(1.0))
    return demand.withColumn("allocated_qty", allocated_qty).withColumns(
        {
            "remaining_qty": clip(expr("allocated_qty - ordered_qty"), low=0.0),
            "pct_consumed": clip(
                whole(expr("1000 * ordered_qty / allocated_qty")) / 10,
                0.0,
                MAX_PCT_CONSUMED,
            ),
        }
    )


def to_allocation_schema(df: DataFrame) -> DataFrame:
    """Conform allocated rows to the allocation table schema, filling missing columns with null."""
    return df.withColumn("kc_desc", ALLOCATION_REASONS.describe("kc")).to(
        PLANNED_ALLOCATION.schema
    )


def _aggregate_observed_weeks(
    allocation: DataFrame, groups: DataFrame, window: Period
) -> DataFrame:
    """Aggregate each family and week into ``by_run``, a map from run to its status, reason and demand per group.

    A week has 14 runs and demand is kept only for ``groups``, so a map is never larger than that week's part of the
    grid. Runs are repartitioned to match ``expand_to_runs`` before the maps are built, so the maps are never shuffled.
    """
    on_allocation = is_on_allocation()
    observation = struct(
        when(bool_or(on_allocation), ON_ALLOCATION).alias("alloc_status"),
        F.min(when(on_allocation, col("kc"))).alias("kc"),
        expr(
            "map_from_entries(collect_set(struct(customer_group, ordered_qty)) FILTER (WHERE listed)) AS demand"
        ),
    )
    runs = allocation.filter(col("period").isin(*ALLOCATION_RUNS))
    runs = (
        look_up(
            runs,
            broadcast_if_small(groups).withColumn("listed", lit(True)),
            ["customer_group"],
        )
        .groupBy(*RUN_KEY)
        .agg(observation.alias("observed"))
        .withColumn("week_start_date", trunc_to_week("calendar_dt"))
    )
    return (
        _repartition_by_week(runs, window, with_task=True)
        .groupBy(_TASK_WEEK_KEY)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(struct(calendar_dt, period), observed))) AS by_run"
            )
        )
    )


def replan_allocation(
    allocation: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    ratings: DataFrame,
    window: Period,
) -> DataFrame:
    """Densify a sparse allocation table. Missing demand is 0, and a run is on allocation if any of its groups is.

    The sparse rows are joined at weekly grain, before the grid is exploded, so the dense rows are never shuffled.
    """
    groups = customer_groups(customers)
    observed = _aggregate_observed_weeks(
        allocation.filter(window.holds("calendar_dt")), groups, window
    )
    family_weeks = build_family_weeks(products, ratings, window)
    observation = expr("try_element_at(by_run, struct(calendar_dt, period))")
    runs = (
        expand_to_runs(family_weeks, window, observed)
        .withColumn("observed", observation)
        .select("*", "observed.*")
    )
    ordered_qty = expr("coalesce(try_element_at(demand, customer_group), 0)")
    return to_allocation_schema(
        allocate_demand(
            cross_join_values(runs, groups).withColumn("ordered_qty", ordered_qty)
        )
    )


def attach_rationed_weeks(products: DataFrame, allocation: DataFrame) -> DataFrame:
    """Add ``rationed_weeks`` to each product: the Mondays of the weeks in which its family had a run on allocation.

    The array size is bounded by the number of weeks, and order lines get it through their existing product join.
    """
    by_family = allocation.filter(is_on_allocation()).groupBy(
        expr("parent_code AS material_parent_cd")
    )
    rationed_weeks = by_family.agg(
        collect_set(trunc_to_week("calendar_dt")).alias("rationed_weeks")
    )
    return look_up(products, rationed_weeks, ["material_parent_cd"])


def is_planned_while_rationed() -> Column:
    """Check whether a line's planned goods issue falls in one of its product's ``rationed_weeks``; never null."""
    return array_contains("rationed_weeks", trunc_to_week("fst_plan_gi_dt")).eqNullSafe(
        True
    )


def flag_allocation_weeks(
    lines: DataFrame, products: DataFrame, allocation: DataFrame
) -> DataFrame:
    """Add ``parent_code``, ``plan_week`` and that week's ``parent_on_allocation`` flag to history lines."""
    family_lookup = attach_rationed_weeks(
        products.select("material", "material_parent_cd"), allocation
    )
    family_lookup = materialize_and_measure(
        family_lookup.withColumnRenamed("material_parent_cd", "parent_code")
    )
    joined = join_salted(lines, family_lookup, ["material"])
    flags = {
        "plan_week": trunc_to_week("fst_plan_gi_dt"),
        "parent_on_allocation": is_planned_while_rationed(),
    }
    return joined.withColumns(flags).drop("rationed_weeks")
