"""Supply risk over time.

The operators take *ratings*: a table of ``material``, ``week_start_date`` and a non-null ``risk_index``, which may
contain duplicate rows. Ratings come from the planners (``read_ratings``) or from ``bounded_risk_index``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    try_element_at,
    when,
)

from orderlens.defaults import HORIZON_WEEKS, REPORT_WEEKS
from orderlens.functions.arrays import scan_array
from orderlens.functions.dates import (
    Period,
    date_label,
    week_start_date,
    weeks_after,
    weeks_ending,
)
from orderlens.functions.numeric import ColumnOrName, clip
from orderlens.functions.risk_bands import report_status, risk_tier
from orderlens.operators.grids import DateBuckets
from orderlens.session import parallelism
from orderlens.sources.layouts import RATED_VULNERABILITY

# Default risk when a material has no rating for a week, and when there are no ratings to average at all.
UNRATED_WEEK_RISK = 0.15
UNRATED_CATALOG_RISK = 0.1

# Weights of the previous week's index and of the baseline in the mean-reversion update.
PERSISTENCE = 0.85
REVERSION = 0.15


def bounded_risk_index(signals: DataFrame, key: str = "material") -> DataFrame:
    """Compute a mean-reverting ``risk_index``, clipped to [0, 1], from each key's weekly ``baseline`` and ``shock``.

    A series has one entry per date, so the date range bounds its size. Duplicates are removed before the shuffle.
    """
    signal = expr("struct(week_start_date, baseline, coalesce(shock, 0) AS shock)")
    series = signals.groupBy(key).agg(sort_array(collect_set(signal)).alias("signals"))

    def update_risk(previous_risk: Column, signal: Column) -> Column:
        raw_risk = (
            previous_risk * PERSISTENCE
            + signal["baseline"] * REVERSION
            + signal["shock"]
        )
        return least(greatest(raw_risk, lit(0.0)), lit(1.0))

    risk_series = series.withColumn(
        "levels", scan_array("signals", expr("signals[0].baseline"), update_risk)
    )
    weekly_risk_expr = (
        "arrays_zip(signals.week_start_date, slice(levels, 2, size(signals)))"
    )
    return risk_series.selectExpr(
        f"`{key}`", f"inline({weekly_risk_expr}) AS (week_start_date, risk_index)"
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each material's latest ``risk_index`` and its ``risk_week``, regardless of age."""
    # A join would infer this filter on its own branch only, preventing Spark from reusing the aggregate in a subquery.
    by_material = ratings.filter("material IS NOT NULL").groupBy("material")
    return by_material.agg(
        expr("max(week_start_date) AS risk_week"),
        expr("max_by(risk_index, week_start_date) AS risk_index"),
    )


def attach_current_risk(
    materials: DataFrame, ratings: DataFrame, default: float = UNRATED_CATALOG_RISK
) -> DataFrame:
    """Add the latest ``risk_week`` and ``risk_index`` to a DataFrame with one row per material.

    Unrated materials get the mean of the latest ratings, or ``default`` if there are none.
    """
    latest = get_latest_ratings(ratings)
    mean_risk = latest.agg(avg("risk_index")).scalar()
    return materials.join(latest, "material", "left").withColumn(
        "risk_index", coalesce("risk_index", mean_risk, lit(default))
    )


def attach_weekly_risk(
    materials: DataFrame, ratings: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the ``risk_by_week`` map, read by ``risk_for_week``, to a DataFrame with one row per material.

    The date range bounds the map size, and duplicates are removed before the shuffle. Order lines then get their
    weekly risk through the product join, and a dense weekly grid needs no join at all.
    """
    # Sorting makes the same date sequence repeat across maps, which compresses well in the shuffle.
    risk_map = expr(
        "map_from_entries(sort_array(collect_set(struct(week_start_date, risk_index)))) AS risk_by_week"
    )
    return materials.join(ratings.groupBy("material").agg(risk_map), "material", how)


def risk_for_week(
    week: ColumnOrName, default: Column | float = UNRATED_WEEK_RISK
) -> Column:
    """Look up ``week`` in ``risk_by_week``, falling back to ``default``. Earlier ratings are not forward-filled."""
    return coalesce(try_element_at("risk_by_week", week), lit(default))


def family_weekly_risk(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the number of rated materials and their mean risk (``parent_risk``) per product family and week."""
    families = products.filter("material_parent_cd IS NOT NULL").select(
        "material", "material_parent_cd"
    )
    return (
        ratings.distinct()
        .join(families, "material")
        .groupBy("material_parent_cd", "week_start_date")
        .agg(
            expr("count(*) AS rated_materials"), expr("avg(risk_index) AS parent_risk")
        )
    )


def risk_by_report_week(
    products: DataFrame,
    ratings: DataFrame,
    as_of: date,
    *,
    past_weeks: int = REPORT_WEEKS,
    horizon_weeks: int = HORIZON_WEEKS,
    jitter: Column | float = 0.0,
) -> DataFrame:
    """Build the risk report's product-by-week grid, with ``report_week``, ``horizon_offset`` and ``risk_index``.

    Past weeks use their own rating. Future weeks carry this week's rating forward, plus ``jitter``, clipped to [0, 1].
    """
    lookback = weeks_ending(as_of, past_weeks)
    current_week = lit(week_start_date(as_of))
    current_ratings = ratings.filter(col("week_start_date") == current_week).distinct()
    current_mean = current_ratings.selectExpr(
        f"coalesce(avg(risk_index), {UNRATED_WEEK_RISK}D)"
    ).scalar()
    materials = attach_weekly_risk(
        products, ratings.filter(lookback.holds("week_start_date"))
    )
    materials = materials.withColumn(
        "carried", risk_for_week(current_week, current_mean)
    )

    report_period = Period(lookback.start, weeks_after(as_of, horizon_weeks).end)
    buckets = DateBuckets(report_period, parallelism(products.sparkSession))
    grid = buckets.for_each_week(
        buckets.deal(buckets.for_each(materials), "material"), "week_start_date"
    )
    grid = grid.withColumn("report_week", least("week_start_date", current_week))
    projected_risk = when(
        expr("week_start_date > report_week"), clip(col("carried") + jitter, 0.0, 1.0)
    )
    return grid.withColumns(
        {
            "horizon_offset": expr("datediff(week_start_date, report_week) DIV 7"),
            "risk_index": projected_risk.otherwise(risk_for_week("week_start_date")),
        }
    ).drop("risk_by_week", "carried", "stretch", "task")


def to_risk_report_schema(weekly_risk: DataFrame) -> DataFrame:
    """Conform the output of ``risk_by_report_week`` to the stored risk report schema.

    Adds risk bands and date labels, and fills missing columns with nulls.
    """
    return weekly_risk.withColumns(
        {
            "calyear": date_label("week_start_date", "cal_year"),
            "fiscper": date_label("week_start_date", "fiscper"),
            "calweek": date_label("week_start_date", "calweek"),
            "week_num": date_label("week_start_date", "iso_week"),
            "eanupc": col("each_upc"),
            "as_gbu": col("gbu"),
            "as_sub_gbu": col("gbu"),
            "risk_tier": risk_tier(),
            "status": report_status(),
        }
    ).to(RATED_VULNERABILITY.schema)


def stock_damping() -> Column:
    """Return the risk adjustment factor for nominal stock, from 1.2 at the lowest risk to 0.2 at the highest."""
    return clip(1.2 - col("risk_index"), 0.2, 1.2)
