"""Predict the probability that an order line is cut for supply reasons, from risk reports before its order week.

A single week's backorder score is noisy and often missing, so the model uses the previous three weeks' scores and
learns a weight for each. Missing weeks are imputed from neighbouring weeks, and an indicator feature gives a separate
rate to lines whose material has no score in any of them.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, isnotnull

from orderlens.functions.arrays import inclusive_range
from orderlens.functions.dates import trunc_to_week
from orderlens.functions.measures import is_fill_rate_eligible
from orderlens.models.logistic import fit_logistic, predict_probability, compute_roc_auc
from orderlens.operators.lookups import look_up
from orderlens.operators.risk_trends import filter_assessed_rows
from orderlens.sources.folders import PathLike

LOOKBACK_WEEKS = 3

# The asinh transform dampens outliers far outside 0 to 100 while preserving the order of scores.
FEATURES = {
    "last_week": "asinh(coalesce(score_1, 0) / 100)",
    "in_place_of_last_week": "asinh(if(score_1 IS NULL, coalesce(score_2, score_3, 0), 0) / 100)",
    "two_weeks_ago": "asinh(coalesce(score_2, score_1, score_3, 0) / 100)",
    "three_weeks_ago": "asinh(coalesce(score_3, score_2, score_1, 0) / 100)",
    "unreported": "int(coalesce(score_1, score_2, score_3) IS NULL)",
}


def _lagged_scores_by_week(report_df: DataFrame) -> DataFrame:
    """Return lagged scores per material and ``order_week``, where ``score_N`` is the score from N weeks earlier."""
    scores_df = filter_assessed_rows(report_df).filter(
        "backorder_risk_score IS NOT NULL"
    )
    lags = range(1, LOOKBACK_WEEKS + 1)
    return (
        scores_df.withColumn("age", explode(inclusive_range(1, LOOKBACK_WEEKS)))
        .groupBy("material", expr("date_add(week_start_date, 7 * age) AS order_week"))
        .agg(
            *(
                expr(
                    f"max(backorder_risk_score) FILTER (WHERE age = {lag}) AS score_{lag}"
                )
                for lag in lags
            )
        )
    )


def _with_features(history_df: DataFrame, report_df: DataFrame) -> DataFrame:
    lines_df = history_df.filter(
        is_fill_rate_eligible() & isnotnull("ordr_matl_alloc_dt")
    ).select(
        "line_id",
        "material",
        trunc_to_week("ordr_matl_alloc_dt").alias("order_week"),
        expr("cut_rsn_prim_cd IS NOT NULL AS was_cut"),
    )
    lines_df = look_up(
        lines_df, _lagged_scores_by_week(report_df), ["material", "order_week"]
    )
    return lines_df.withColumns(
        {name: expr(expression) for name, expression in FEATURES.items()}
    )


def fit(
    history_df: DataFrame, report_df: DataFrame, cutoff: date, model_dir: PathLike
) -> None:
    """Train on uncancelled sales lines ordered before ``cutoff``."""
    train_df = history_df.filter(col("ordr_matl_alloc_dt") < cutoff)
    features_df = _with_features(
        train_df, report_df.filter(col("week_start_date") < cutoff)
    )
    fit_logistic(features_df, list(FEATURES), "was_cut", model_dir)


def score(
    history_df: DataFrame, report_df: DataFrame, model_dir: PathLike
) -> DataFrame:
    """Return ``cut_probability``, ``was_cut`` and ``last_score`` (0 if missing) for each uncancelled sales line."""
    probability = predict_probability(history_df.sparkSession, model_dir).alias(
        "cut_probability"
    )
    last_score = expr("coalesce(score_1, 0) AS last_score")
    return _with_features(history_df, report_df).select(
        "line_id", probability, "was_cut", last_score
    )


def accuracy(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and for a baseline that uses only the previous week's backorder score."""
    return compute_roc_auc(
        scored, {"model": "cut_probability", "baseline": "last_score"}, "was_cut"
    )
