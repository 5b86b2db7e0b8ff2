"""Exact-size random sampling without a full sort.

Every row has a random key, and a sample of size k is the rows with the k smallest keys. The k-th key is very close
to the cutoff predicted by the sampling fraction, so keys are counted in bands that double in width with their
distance from that estimate. The counts identify the band containing the k-th key, and only that band is ranked:
about sqrt(n) rows. The result is exact for any key distribution, and the full-width rows are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, struct

from orderlens.functions.draws import RANDOM_KEY_BITS
from orderlens.operators.lookups import materialize_for_join
from orderlens.sources.workspace import truncate_lineage


@dataclass(frozen=True)
class Quota:
    """Sample size as a fraction of the population, rounded down or up, with a minimum of one row."""

    share: Fraction
    round_up: bool = False

    def of(self, population_col: str) -> Column:
        numerator, denominator = self.share.as_integer_ratio()
        rounding_offset = denominator - 1 if self.round_up else 0
        return expr(
            f"greatest(1, (`{population_col}` * {numerator} + {rounding_offset}) DIV {denominator})"
        )

    def __post_init__(self) -> None:
        if not 0 < self.share <= 1:
            raise ValueError(
                f"a sampling share must be above 0 and at most 1, not {self.share}"
            )


def _sample_sort_key(random_key: Column, unique_key: Column) -> Column:
    """Build a sort key that orders rows by ``random_key``, breaking ties with ``unique_key``."""
    return struct(random_key.alias("ticket"), unique_key.alias("key"))


def _stratum_cutoffs(
    df: DataFrame, stratum: Column, sort_key: Column, quota: Quota
) -> DataFrame:
    """Compute the ``population``, ``sample_size`` and inclusive cutoff sort key (``last_pick``) per ``stratum``."""
    distance = f"(place.ticket - {int(quota.share * 2**RANDOM_KEY_BITS)})"
    band = expr(f"CAST(signum({distance}) * log2(abs({distance}) + 1) AS INT)")
    banded_keys = df.select(
        stratum.alias("stratum"), sort_key.alias("place")
    ).withColumn("band", band)

    window = Window.partitionBy("stratum")
    cutoff_bands = (
        banded_keys.groupBy("stratum", "band")
        .agg(expr("count(*) AS in_band"))
        .withColumns(
            {
                "population": F.sum("in_band").over(window),
                "so_far": F.sum("in_band").over(window.orderBy("band")),
            }
        )
        .withColumn("sample_size", quota.of("population"))
        .withColumn("wanted", expr("sample_size - (so_far - in_band)"))
        .filter("wanted BETWEEN 1 AND in_band")
    )
    return (
        banded_keys.join(materialize_for_join(cutoff_bands), ["stratum", "band"])
        .withColumn("rank", row_number().over(window.orderBy("place")))
        .filter("rank = wanted")
        .selectExpr("stratum", "population", "sample_size", "place AS last_pick")
    )


def stratified_sample(
    df: DataFrame, by: Sequence[str], quota: Quota, random_key: Column, key_col: str
) -> DataFrame:
    """Sample exactly the quota from every stratum, including null strata.

    The added ``weight`` column is the number of population rows that each sampled row represents.
    """
    stratum = struct(*by)
    sort_key = _sample_sort_key(random_key, col(key_col))
    cutoffs = materialize_for_join(_stratum_cutoffs(df, stratum, sort_key, quota))
    sampled_df = (
        df.withColumn("stratum", stratum)
        .join(cutoffs, "stratum")
        .filter(sort_key <= col("last_pick"))
    )
    weighted_df = sampled_df.withColumn("weight", expr("population / sample_size"))
    return weighted_df.drop("stratum", "population", "sample_size", "last_pick")


def exact_sample_condition(
    df: DataFrame, is_eligible: Column, quota: Quota, random_key: Column, key_col: str
) -> tuple[Column, int]:
    """Return a predicate that selects exactly the quota of rows matching ``is_eligible``, and the sample size.

    The input is scanned once. Only the candidates' sort keys are materialized for counting and ranking.
    """
    sort_key = _sample_sort_key(random_key, col(key_col))
    candidates = truncate_lineage(
        df.filter(is_eligible).select(sort_key.alias("place"))
    )
    cutoffs = _stratum_cutoffs(candidates, lit(0), col("place"), quota).collect()
    if not cutoffs:
        return lit(False), 0
    cutoff = cutoffs[0].last_pick
    return (
        is_eligible
        & (sort_key <= _sample_sort_key(lit(cutoff.ticket), lit(cutoff.key))),
        cutoffs[0].sample_size,
    )
