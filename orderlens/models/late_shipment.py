"""Predict the probability that a planned order line ships after the customer's requested date.

The features are the days from the requested to the planned date (overshoot), whether the delivery is blocked, and the
material's historical delay against plan (slip) relative to the overall mean.

Day counts are centered on the training median and asinh-scaled, so an outlier date that is years off cannot dominate
the fit. The transform is strictly monotonic, so distinct values stay distinct and in order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, datediff, expr, rint, zeroifnull

from orderlens.models.logistic import fit_logistic, predict_probability, compute_roc_auc
from orderlens.models.store import PRIOR_LINES, ModelTable
from orderlens.operators.lookups import join_salted
from orderlens.sources.folders import PathLike

_SLIPS = ModelTable(
    "material_slips", "material string, slip_tenths bigint, slip_lines bigint"
)
_MEDIANS = ModelTable("medians", "overshoot double, slip double")

# The asinh transform is approximately linear within about this many days of the median.
LINEAR_DAYS = 14

FEATURES = ("overshoot", "blocked", "usual_slip")


def _asinh_scale(days_col: str, median: float) -> Column:
    return LINEAR_DAYS * asinh((col(days_col) - median) / LINEAR_DAYS)


def _prepare_planned_lines(history_df: DataFrame) -> DataFrame:
    planned_df = history_df.dropna(
        subset=["ordr_matl_alloc_dt", "fst_plan_gi_dt", "cust_req_delv_dt"]
    )
    return planned_df.withColumns(
        {
            "plan_after_request": expr("datediff(fst_plan_gi_dt, cust_req_delv_dt)"),
            "was_late": expr("fst_actl_ship_dt > cust_req_delv_dt"),
        }
    )


def _with_features(lines_df: DataFrame, median_overshoot: float) -> DataFrame:
    smoothed_slip = f"coalesce(rint((slip_tenths - slip_lines * mean_slip) / (slip_lines + {PRIOR_LINES})) / 10, 0)"
    return lines_df.withColumns(
        {
            "overshoot": _asinh_scale("plan_after_request", median_overshoot),
            "blocked": expr("int(delv_hdr_blk_cd IS NOT NULL)"),
            "usual_slip": expr(smoothed_slip),
        }
    )


def _with_mean_slip(lines_df: DataFrame, slips_df: DataFrame) -> DataFrame:
    global_mean = slips_df.selectExpr("sum(slip_tenths) / sum(slip_lines)").scalar()
    return join_salted(lines_df, slips_df, ["material"]).withColumn(
        "mean_slip", global_mean
    )


def fit(history_df: DataFrame, cutoff: date, model_dir: PathLike) -> None:
    """Train on lines that were both ordered and shipped before ``cutoff``."""
    train_df = _prepare_planned_lines(history_df).filter(
        (col("ordr_matl_alloc_dt") < cutoff) & (col("fst_actl_ship_dt") < cutoff)
    )
    train_df = train_df.withColumn(
        "slip", datediff("fst_actl_ship_dt", "fst_plan_gi_dt")
    )
    # Spark's exact median keeps a count per distinct value, which is cheap for whole days.
    medians = train_df.agg(
        *(zeroifnull(F.median(days_col)) for days_col in ("plan_after_request", "slip"))
    )
    medians = _MEDIANS.write(medians.toDF("overshoot", "slip"), model_dir).first()

    # Use integer tenths of a day so that sums are exact regardless of aggregation order.
    slip = rint(10 * _asinh_scale("slip", medians.slip)).cast("long")
    slips_df = train_df.groupBy("material").agg(
        F.sum(slip).alias("slip_tenths"), expr("count(*) AS slip_lines")
    )
    train_df = _with_mean_slip(train_df, _SLIPS.write(slips_df, model_dir))
    # Leave-one-out encoding: exclude each training line from its material's totals to avoid target leakage.
    train_df = train_df.withColumns(
        {"slip_tenths": col("slip_tenths") - slip, "slip_lines": expr("slip_lines - 1")}
    )
    fit_logistic(
        _with_features(train_df, medians.overshoot), FEATURES, "was_late", model_dir
    )


def score(history_df: DataFrame, model_dir: PathLike) -> DataFrame:
    """Return ``late_probability``, ``was_late`` and ``plan_after_request`` for lines with all three planning dates."""
    spark = history_df.sparkSession
    lines_df = _with_mean_slip(
        _prepare_planned_lines(history_df), _SLIPS.read(spark, model_dir)
    )
    lines_df = _with_features(
        lines_df, _MEDIANS.read(spark, model_dir).first().overshoot
    )
    probability = predict_probability(spark, model_dir).alias("late_probability")
    return lines_df.select("line_id", probability, "was_late", "plan_after_request")


def accuracy(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC on shipped lines for the model and for a baseline that uses only ``plan_after_request``."""
    return compute_roc_auc(
        scored,
        {"model": "late_probability", "baseline": "plan_after_request"},
        "was_late",
    )
