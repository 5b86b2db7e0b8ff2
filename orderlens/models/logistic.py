"""Logistic regression on order lines aggregated by feature values, and exact ROC AUC evaluation."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, asinh, col, expr, floor

from orderlens.models.store import ModelTable
from orderlens.operators.ranking import add_running_total
from orderlens.sources.folders import PathLike
from orderlens.sources.tables import create_small_df, write_table

_COEFFICIENTS = ModelTable("coefficients", "term string, coefficient double")
_INTERCEPT = "intercept"

# Just enough to keep the coefficients finite when a feature separates the classes perfectly.
REGULARISATION = 1e-4

# Task completion order affects the last digits of the optimiser's sums, so coefficients are rounded before saving.
COEFFICIENT_DECIMALS = 6

# Scores are ranked in buckets, with this many per unit of score. This affects parallelism, not the result.
BLOCKS_PER_UNIT = 10_000


def fit_logistic(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    model_dir: PathLike,
) -> None:
    """Fit and save a model of the boolean ``label_col``. Unless both classes are present, it always predicts 0.5.

    Lines with the same features and label are aggregated into one weighted row before distributed training.
    """
    weighted_df = train_df.groupBy(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).agg(expr("count(*) AS lines"))
    weighted_df = write_table(weighted_df, model_dir, "training_cells")
    coefs = dict.fromkeys([_INTERCEPT, *feature_cols], 0.0)
    if weighted_df.selectExpr("min(label) < max(label)").first()[0]:
        estimator = LogisticRegression(weightCol="lines", regParam=REGULARISATION)
        model = estimator.fit(
            weighted_df.withColumn("features", array_to_vector(array(*feature_cols)))
        )
        fitted_coefs = [model.intercept, *model.coefficients.toArray().tolist()]
        coefs = {
            term: round(value, COEFFICIENT_DECIMALS)
            for term, value in zip(coefs, fitted_coefs, strict=True)
        }
    _COEFFICIENTS.write(
        create_small_df(train_df.sparkSession, coefs.items(), _COEFFICIENTS.schema),
        model_dir,
    )


def predict_probability(spark: SparkSession, model_dir: PathLike) -> Column:
    """Load a saved model and return its predicted probability as an expression over the feature columns."""
    coefs = dict(_COEFFICIENTS.read(spark, model_dir).collect())
    log_odds = [
        f"{coefs.pop(_INTERCEPT)}D",
        *(f"{coefs[feature]}D * {feature}" for feature in sorted(coefs)),
    ]
    return expr(f"1 / (1 + exp(-({' + '.join(log_odds)})))")


def compute_roc_auc(
    scored_df: DataFrame, score_cols: Mapping[str, str], label_col: str
) -> DataFrame:
    """Compute the area under the ROC curve for each ``predictor``'s score column, counting ties as half.

    Lines with a null label are excluded. The AUC is null unless both classes are present.
    """
    map_entries = ", ".join(
        f"'{name}', double({score_col})" for name, score_col in score_cols.items()
    )
    histogram_df = (
        scored_df.filter(f"{label_col} IS NOT NULL")
        .selectExpr(label_col, f"explode(map({map_entries})) AS (predictor, score)")
        .groupBy("predictor", "score")
        .agg(
            expr(f"count_if({label_col}) AS hits"),
            expr(f"count_if(NOT {label_col}) AS misses"),
        )
        .withColumn("band", floor(asinh("score") * BLOCKS_PER_UNIT))
    )
    cumulative_df = add_running_total(
        histogram_df,
        "misses",
        "misses_so_far",
        by=["predictor"],
        blocks=["band"],
        order=["score"],
    )
    return cumulative_df.groupBy("predictor").agg(
        expr("sum(hits + misses) AS lines"),
        expr(
            "try_divide(sum(hits * (misses_so_far - misses / 2)), double(sum(hits)) * sum(misses)) AS roc_area"
        ),
    )
