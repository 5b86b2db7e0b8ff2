"""Jobs that train each model on orders before a cutoff date and score the orders on or after it.

Each job writes the ``model``, the ``scores`` for the holdout lines, and their ``accuracy`` against a simple baseline.
"""

import logging
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlens.defaults import TRAINING_CUTOFF
from orderlens.functions.dates import week_start_date
from orderlens.models import cut_risk, late_shipment, lead_time
from orderlens.sources.folders import PathLike, join
from orderlens.sources.tables import (
    Source,
    resolve_output_folder,
    pin_source,
    read_history,
    read_table,
    write_table,
)

logger = logging.getLogger(__name__)


def _filter_ordered_since(history_df: DataFrame, cutoff: date) -> DataFrame:
    return history_df.filter(col("ordr_matl_alloc_dt") >= cutoff)


def _write_scores(
    scores_df: DataFrame, accuracy_fn: Callable[[DataFrame], DataFrame], folder: str
) -> DataFrame:
    written_df = write_table(scores_df, folder, "scores")
    for row in write_table(accuracy_fn(written_df), folder, "accuracy").collect():
        logger.info("held-out accuracy: %s", row.asDict())
    return written_df


def etd_model(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train the order-to-shipment lead time model and estimate the ship date of each holdout line."""
    folder = resolve_output_folder(spark, source, output_dir, "etd_model")
    history_df = read_history(spark, source)
    model_dir = join(folder, "model")
    lead_time.fit(history_df, cutoff, model_dir)
    scores_df = _write_scores(
        lead_time.score(_filter_ordered_since(history_df, cutoff), model_dir),
        lead_time.accuracy,
        folder,
    )
    return scores_df.select(
        "line_id", "predicted_lead_days", "estimated_ship_dt", "actual_lead_days"
    )


def late_shipment_model(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on planned lines and predict each holdout line's probability of shipping after the requested date."""
    folder = resolve_output_folder(spark, source, output_dir, "late_shipment_model")
    history_df = read_history(spark, source)
    model_dir = join(folder, "model")
    late_shipment.fit(history_df, cutoff, model_dir)
    scores_df = late_shipment.score(
        _filter_ordered_since(history_df, cutoff), model_dir
    )
    return _write_scores(scores_df, late_shipment.accuracy, folder).select(
        "line_id", "late_probability", "was_late"
    )


def cut_risk_model(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on risk report features and predict each holdout sales line's probability of a supply cut."""
    source = pin_source(spark, source)
    folder = resolve_output_folder(spark, source, output_dir, "cut_risk_model")
    history_df = read_history(spark, source)
    model_dir = join(folder, "model")
    risk_report_df = read_table(spark, source, "vulnerability")
    cut_risk.fit(history_df, risk_report_df, cutoff, model_dir)
    recent_risk_df = risk_report_df.filter(
        col("week_start_date")
        >= week_start_date(cutoff) - timedelta(weeks=cut_risk.LOOKBACK_WEEKS)
    )
    scores_df = cut_risk.score(
        _filter_ordered_since(history_df, cutoff), recent_risk_df, model_dir
    )
    return _write_scores(scores_df, cut_risk.accuracy, folder).select(
        "line_id", "cut_probability", "was_cut"
    )
