"""Calibration of synthetic data generation rates against real tables."""

from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from orderlens.functions.codes import ALLOCATION_CUT
from orderlens.functions.dates import trunc_to_week
from orderlens.operators.allocation import flag_allocation_weeks
from orderlens.operators.lookups import look_up
from orderlens.operators.risk import UNRATED_WEEK_RISK, attach_current_risk
from orderlens.sources.tables import Tables, union_all
from orderlens.synthesis.settings import DEFAULT_SETTINGS, Settings


class _Rate(NamedTuple):
    """The fraction of rows matching ``trial`` that also match ``hit``, and the ``Settings`` field it calibrates."""

    field: str
    hit: str
    trial: str = "true"
    follows_risk: bool = False


_UNCANCELLED = "NOT cancelled_fl <=> 'YES'"
_TO_SUPPLY = f"{_UNCANCELLED} AND rjctn_rsn_prim_cd IS NULL"

_RATES = {
    "dim_product": {"npi_rate": _Rate("new_product_rate", "npi_ind")},
    "inbound_schedule": {
        "inbound_receipt_probability": _Rate("receipt_rate", "inbound_qty_cases > 0")
    },
    "shipments": {
        "delivery_block_rate": _Rate(
            "delivery_block_rate", "delivery_block_cd IS NOT NULL"
        ),
        "billing_block_rate": _Rate(
            "billing_block_rate", "billing_block_cd IS NOT NULL"
        ),
        "credit_block_rate": _Rate("credit_block_rate", "credit_block_cd IS NOT NULL"),
        "future_dated_po_rate": _Rate("future_dated_rate", "future_dated_po_flag"),
        "cut_probability": _Rate(
            "open_cut_rate", "confirmed_qty < order_quantity", follows_risk=True
        ),
    },
    "historical": {
        "historical_open_rate": _Rate("unshipped_rate", "fst_actl_ship_dt IS NULL"),
        "historical_cancellation_rate": _Rate(
            "cancellation_rate", "cancelled_fl = 'YES'"
        ),
        "historical_rejection_rate": _Rate(
            "rejection_rate", "rjctn_rsn_prim_cd IS NOT NULL", _UNCANCELLED
        ),
        "historical_cut_probability": _Rate(
            "history_cut_rate", "cut_qty > 0", _TO_SUPPLY, follows_risk=True
        ),
        "allocation_cut_bias": _Rate(
            "allocation_cut_share",
            f"cut_rsn_prim_cd = '{ALLOCATION_CUT}'",
            f"{_TO_SUPPLY} AND cut_qty > 0 AND parent_on_allocation",
        ),
    },
}


def _count(
    df: DataFrame, rates: Mapping[str, _Rate], *group_cols: Column | str
) -> DataFrame:
    """Count ``trials`` and ``hits`` per group, returning one struct column per rate."""
    count_exprs = (
        expr(
            f"struct(count_if({rate.trial}) AS trials, count_if({rate.trial} AND {rate.hit}) AS hits) AS {name}"
        )
        for name, rate in rates.items()
    )
    return df.groupBy(*group_cols).agg(*count_exprs)


def _aggregate_rates(counts_df: DataFrame, rates: Mapping[str, _Rate]) -> DataFrame:
    """Aggregate the counts into one row per rate.

    Cut rates are defined at a risk of 0.5, so their trials are weighted by the relative probability of a cut.
    """

    def build_rate_expr(name: str, rate: _Rate) -> str:
        exposure = (
            "(0.5D + least(greatest(risk_index, 0), 1))" if rate.follows_risk else "1"
        )
        trials, hits = (
            f"coalesce(sum({name}.{field}), 0)" for field in ("trials", "hits")
        )
        measured_rate = f"try_divide({hits}, sum({name}.trials * {exposure}))"
        return f"struct('{name}' AS setting, {trials} AS trials, {hits} AS hits, {measured_rate} AS rate)"

    totals_df = counts_df.selectExpr(
        f"array({', '.join(build_rate_expr(name, rate) for name, rate in rates.items())}) AS rates"
    )
    return totals_df.selectExpr("inline(rates)")


def measure_rates(tables: Tables, ratings_df: DataFrame) -> DataFrame:
    """Return a row of ``setting``, ``trials``, ``hits`` and ``rate`` for each of the twelve rates.

    Order lines are pre-aggregated before the join to the ratings.
    """
    history_df = flag_allocation_weeks(
        tables["historical"], tables["dim_product"], tables["allocation"]
    )
    weekly_df = _count(
        history_df,
        _RATES["historical"],
        "material",
        trunc_to_week("ordr_matl_alloc_dt").alias("week_start_date"),
    )
    weekly_df = look_up(
        weekly_df, ratings_df.distinct(), ["material", "week_start_date"]
    )
    counts_by_table = {
        "dim_product": _count(tables["dim_product"], _RATES["dim_product"]),
        "inbound_schedule": _count(
            tables["inbound_schedule"], _RATES["inbound_schedule"]
        ),
        "shipments": attach_current_risk(
            _count(tables["shipments"], _RATES["shipments"], "material"), ratings_df
        ),
        "historical": weekly_df.fillna({"risk_index": UNRATED_WEEK_RISK}),
    }
    return union_all(
        _aggregate_rates(counts_df, _RATES[name])
        for name, counts_df in counts_by_table.items()
    )


def calibrate_settings(
    rates_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> Settings:
    """Return a copy of ``settings`` updated with the rates from ``measure_rates``. Null rates are ignored."""
    fields = {
        name: rate.field for rates in _RATES.values() for name, rate in rates.items()
    }
    return replace(
        settings,
        **{
            fields[row.setting]: row.rate
            for row in rates_df.filter("rate IS NOT NULL").collect()
        },
    )
