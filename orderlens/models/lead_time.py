"""Predict days from order to shipment as the lane mean plus a delivery-block effect and a material effect.

Both effects are smoothed means of the residuals from the lane mean, so training takes two aggregations. Lanes not seen
in training fall back to the global mean, and unseen materials have zero effect.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr, try_element_at

from orderlens.functions.dates import add_days
from orderlens.models.store import PRIOR_LINES, ModelTable
from orderlens.operators.lookups import join_salted
from orderlens.sources.folders import PathLike

# Join keys are structs, which makes the joins null-safe.
_LANES = ModelTable(
    "lanes",
    "lane struct<cust_seg_cd: string, plnt_cd: string>, lane_lines bigint, lane_days bigint",
)
_EFFECTS = ModelTable(
    "effects", "trait struct<name: string, value: string>, effect double"
)

_CATEGORICAL_FEATURES = {
    "blocked": "string(delv_hdr_blk_cd IS NOT NULL)",
    "material": "material",
}


def _extract_features(history_df: DataFrame) -> DataFrame:
    return history_df.selectExpr(
        "line_id",
        "ordr_matl_alloc_dt",
        "datediff(fst_actl_ship_dt, ordr_matl_alloc_dt) AS actual_lead_days",
        "struct(cust_seg_cd, plnt_cd) AS lane",
        *(
            f"struct('{name}' AS name, {value} AS value) AS {name}"
            for name, value in _CATEGORICAL_FEATURES.items()
        ),
    )


def _with_lane_lead(lines_df: DataFrame, lanes_df: DataFrame) -> DataFrame:
    global_mean = lanes_df.selectExpr(
        "coalesce(sum(lane_days) / sum(lane_lines), 0)"
    ).scalar()
    lane_mean = coalesce(expr("lane_days / lane_lines"), global_mean)
    return join_salted(lines_df, lanes_df, ["lane"]).withColumn(
        "lane_lead_days", lane_mean
    )


def fit(history_df: DataFrame, cutoff: date, model_dir: PathLike) -> None:
    """Train on lines that were both ordered and shipped before ``cutoff``."""
    train_df = _extract_features(
        history_df.filter(
            (col("ordr_matl_alloc_dt") < cutoff) & (col("fst_actl_ship_dt") < cutoff)
        )
    )
    lanes_df = train_df.groupBy("lane").agg(
        expr("count(*) AS lane_lines"), expr("sum(actual_lead_days) AS lane_days")
    )
    train_df = _with_lane_lead(train_df, _LANES.write(lanes_df, model_dir))
    effect = expr(
        f"sum(actual_lead_days - lane_lead_days) / (count(*) + {PRIOR_LINES}) AS effect"
    )
    _EFFECTS.write(
        train_df.withColumn("trait", explode(array(*_CATEGORICAL_FEATURES)))
        .groupBy("trait")
        .agg(effect),
        model_dir,
    )


def score(history_df: DataFrame, model_dir: PathLike) -> DataFrame:
    """Return ``predicted_lead_days``, ``estimated_ship_dt``, ``actual_lead_days`` and ``lane_lead_days`` per line."""
    spark = history_df.sparkSession
    lines_df = _with_lane_lead(
        _extract_features(history_df), _LANES.read(spark, model_dir)
    )
    effects_df = _EFFECTS.read(spark, model_dir)
    # Use a map lookup: joining on a two-valued key would skew nearly all lines into one task.
    block_effects = (
        effects_df.filter("trait.name = 'blocked'")
        .selectExpr("map_from_entries(collect_list(struct(*)))")
        .scalar()
    )
    material_effects_df = effects_df.selectExpr(
        "trait AS material", "effect AS material_effect"
    )
    lines_df = join_salted(lines_df, material_effects_df, ["material"])
    lines_df = lines_df.withColumn(
        "block_effect", try_element_at(block_effects, "blocked")
    )
    lead_days_sql = (
        "lane_lead_days + coalesce(block_effect, 0) + coalesce(material_effect, 0)"
    )
    # Round off floating-point noise in the sums, which depends on how the history was partitioned.
    return lines_df.withColumn(
        "predicted_lead_days", expr(f"rint(greatest({lead_days_sql}, 0) * 1e4) / 1e4")
    ).select(
        "line_id",
        "predicted_lead_days",
        add_days("ordr_matl_alloc_dt", expr("predicted_lead_days + 0.5D")).alias(
            "estimated_ship_dt"
        ),
        "actual_lead_days",
        "lane_lead_days",
    )


def accuracy(scored: DataFrame) -> DataFrame:
    """Compute the mean absolute error in days on shipped lines for the model and the lane-mean baseline."""
    errors_df = scored.selectExpr(
        "count(actual_lead_days) AS lines",
        "avg(abs(predicted_lead_days - actual_lead_days)) AS model",
        "avg(abs(lane_lead_days - actual_lead_days)) AS baseline",
    )
    return errors_df.unpivot(
        "lines", ["model", "baseline"], "predictor", "mean_abs_error"
    )
