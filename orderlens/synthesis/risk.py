"""Synthetic supply risk ratings, and a risk report with noisy scores derived from them."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, least, lit, rint

from orderlens.functions.dates import Period, week_start_date
from orderlens.functions.draws import RandomColumns
from orderlens.operators.grids import for_each_week
from orderlens.operators.risk import (
    bounded_risk_index,
    risk_by_report_week,
    to_risk_report_schema,
)
from orderlens.session import parallelism
from orderlens.synthesis.settings import Settings

# Clipped normal distribution per score: (mean at zero risk, slope per unit of risk, standard deviation, min, max).
SCORES = {
    "safety_stock_days": (21, -12, 4, 2, 45),
    "days_of_supply": (30, -20, 6, 0, 90),
    "backorder_risk_score": (0, 100, 8, 0, 100),
    "forecast_error_pct": (15, 25, 5, 2, 100),
    "open_po_coverage_days": (25, -15, 5, 0, 60),
}

# Sampling weights for countries of origin.
ORIGINS = {"United States": 0.8, "Mexico": 0.15, "Canada": 0.05}

RATINGS_PER_TASK = 2_000_000


def generate_ratings(products_df: DataFrame, settings: Settings) -> DataFrame:
    """Generate a mean-reverting weekly risk series per material over the whole history. Most materials stay low-risk.

    Rows are partitioned by material before being expanded into weeks, so grouping by material needs no extra shuffle.
    """
    baseline = RandomColumns(settings.seed, "risk", "material").beta("baseline", 2, 8)
    shock = RandomColumns(settings.seed, "risk", "material", "week_start_date").normal(
        "shock", 0, 0.04
    )
    period = Period(week_start_date(settings.history_start), settings.as_of)
    num_ratings = products_df.count() * ((period.end - period.start).days // 7 + 1)
    num_partitions = max(
        parallelism(products_df.sparkSession), math.ceil(num_ratings / RATINGS_PER_TASK)
    )
    materials_df = (
        products_df.select("material")
        .repartition(num_partitions, "material")
        .withColumn("baseline", baseline)
    )
    weekly_df = for_each_week(materials_df, "week_start_date", period)
    return bounded_risk_index(weekly_df.withColumn("shock", shock))


def draw_scores(rng: RandomColumns, risk_col: str) -> dict[str, Column]:
    """Sample the single-source flag and the stock coverage and risk scores (to one decimal) based on ``risk_col``."""
    scores = {
        "single_source_flag": rng.chance(
            "single_source", expr(f"0.15D + 0.3D * {risk_col}")
        )
    }
    for name, (intercept, slope, stddev, low, high) in SCORES.items():
        score = rng.normal(name, expr(f"{intercept} + {slope} * {risk_col}"), stddev)
        scores[name] = rint(least(greatest(score, lit(low)), lit(high)) * 10) / 10
    return scores


def generate_risk_report(
    products_df: DataFrame, ratings_df: DataFrame, settings: Settings
) -> DataFrame:
    """Generate the risk report for all products, adding a small amount of noise to the projected risk."""
    rng = RandomColumns(settings.seed, "report", "material", "week_start_date")
    weekly_df = risk_by_report_week(
        products_df,
        ratings_df,
        settings.as_of,
        past_weeks=settings.report_weeks,
        horizon_weeks=settings.horizon_weeks,
        jitter=rng.normal("jitter", 0, 0.03),
    )
    label_cols = {
        "as_region": lit("NA"),
        "as_coo": rng.pick("origin", ORIGINS),
        "as_op_co": lit("Load Test Company"),
    }
    return to_risk_report_schema(
        clamp_risk(weekly_df).withColumns(draw_scores(rng, "risk_index") | label_cols)
    )


def clamp_risk(df: DataFrame, risk_col: str = "risk_index") -> DataFrame:
    """Clamp ``risk_col`` to [0, 1], since sampling uses it as a probability and ratings can be out of range."""
    return df.withColumn(risk_col, expr(f"least(greatest({risk_col}, 0), 1)"))
