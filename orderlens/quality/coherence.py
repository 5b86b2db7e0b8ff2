"""Cross-table consistency checks between reported supply risk and observed outcomes.

Higher reported risk should mean longer lead times, more delays, cuts and allocation, and lower stock and receipts.
Each such relationship (a *link*) is tested by regressing the outcome on the reported risk. Outcomes are pre-aggregated
by material or family, and week, before the join to risk. This avoids shuffling order lines and prevents skew from
high-volume materials.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, when

from orderlens.functions.dates import trunc_to_week
from orderlens.functions.measures import is_cut, is_on_allocation, is_short
from orderlens.operators.allocation import deduplicate_allocation
from orderlens.operators.lookups import broadcast_if_small
from orderlens.operators.risk import family_weekly_risk, get_latest_ratings
from orderlens.sources.tables import Tables, create_small_df, union_all
from orderlens.sources.workspace import truncate_lineage

POSITIVE_LINKS = (
    "history_lead",
    "history_slip",
    "history_cut",
    "open_lead",
    "open_cut",
    "rationing",
    "consumption",
)
NEGATIVE_LINKS = ("stock", "inbound")

# Means of equal ratings can differ by floating-point error, which must not count as variation.
_MIN_RISK_SPREAD = 1e-12


def reported_ratings(report: DataFrame) -> DataFrame:
    """Return distinct ratings for the risk report's assessed weeks, with the backorder score scaled to [0, 1]."""
    assessed = report.filter("horizon_offset = 0 AND backorder_risk_score IS NOT NULL")
    return assessed.selectExpr(
        "material", "week_start_date", "backorder_risk_score / 100 AS risk_index"
    ).distinct()


def _join_outcomes_to_risk(
    df: DataFrame, keys: Mapping[str, Column], risk: DataFrame, **outcomes: Column
) -> DataFrame:
    """Return the ``risk_index`` and outcome moments per link and join key. ``risk`` must be unique on ``keys``."""
    columns = keys | {
        link: outcome.cast("double") for link, outcome in outcomes.items()
    }
    moment_exprs = (
        f"struct('{link}' AS link, count({link}) AS pairs, sum({link}) AS total, sum({link} * {link}) AS squares,"
        f" min({link}) AS low, max({link}) AS high)"
        for link in outcomes
    )
    projected = df.select(*(column.alias(name) for name, column in columns.items()))
    aggregated = projected.groupBy(*keys).agg(
        expr(f"array({', '.join(moment_exprs)}) AS links")
    )
    return aggregated.join(risk, list(keys)).selectExpr("risk_index", "inline(links)")


def _moments_by_risk(tables: Tables) -> DataFrame:
    """Return the outcome count, sum, sum of squares, minimum and maximum for each link and risk level."""
    weekly_risk = reported_ratings(tables["vulnerability"])
    latest_risk = get_latest_ratings(weekly_risk)
    material_key = {"material": col("material")}
    is_supplied = expr("cancelled_fl = 'NO' AND rjctn_rsn_prim_cd IS NULL")
    moment_dfs = [
        _join_outcomes_to_risk(
            tables["historical"],
            material_key | {"week_start_date": trunc_to_week("ordr_matl_alloc_dt")},
            weekly_risk,
            history_lead=datediff("fst_plan_gi_dt", "ordr_matl_alloc_dt"),
            history_slip=datediff("fst_actl_ship_dt", "fst_plan_gi_dt"),
            history_cut=when(is_supplied, is_cut().eqNullSafe(True)),
        ),
        _join_outcomes_to_risk(
            tables["shipments"],
            material_key,
            latest_risk,
            open_lead=datediff("mad_date", "created_on"),
            open_cut=is_short().eqNullSafe(True),
        ),
        _join_outcomes_to_risk(
            deduplicate_allocation(
                tables["allocation"], "alloc_status", "pct_consumed"
            ),
            {
                "material_parent_cd": col("parent_code"),
                "week_start_date": trunc_to_week("calendar_dt"),
            },
            family_weekly_risk(weekly_risk, tables["dim_product"]).withColumnRenamed(
                "parent_risk", "risk_index"
            ),
            rationing=is_on_allocation().eqNullSafe(True),
            consumption=col("pct_consumed"),
        ),
    ]
    if "atp_snapshot" in tables:
        moment_dfs.append(
            _join_outcomes_to_risk(
                tables["atp_snapshot"],
                material_key,
                latest_risk,
                stock=col("atp_eaches"),
            )
        )
    if "inbound_schedule" in tables:
        moment_dfs.append(
            _join_outcomes_to_risk(
                tables["inbound_schedule"],
                material_key,
                latest_risk,
                inbound=col("inbound_qty_cases"),
            )
        )
    by_risk_level = (
        union_all(moment_dfs).filter("pairs > 0").groupBy("link", "risk_index")
    )
    sums = (F.sum(name).alias(name) for name in ("pairs", "total", "squares"))
    return by_risk_level.agg(*sums, expr("min(low) AS low"), expr("max(high) AS high"))


def compute_risk_correlations(tables: Tables) -> DataFrame:
    """Return the number of risk/outcome ``pairs``, least-squares ``slope`` and ``correlation`` for each ``link``.

    Slope and correlation are null unless both risk and outcome vary. ``passed`` is true if the slope has the expected
    sign, so a link fails if it has no pairs or its inventory table is missing. Sums are mean-centred to limit loss of
    floating-point precision.
    """
    moments = truncate_lineage(_moments_by_risk(tables))
    means = moments.groupBy("link").agg(
        expr("sum(pairs * risk_index) / sum(pairs) AS mean_risk"),
        expr("sum(total) / sum(pairs) AS mean"),
    )
    with_means = moments.join(broadcast_if_small(means), "link")
    centred_sums = with_means.groupBy("link").agg(
        expr("sum(pairs) AS pairs"),
        expr("sum(pairs * pow(risk_index - mean_risk, 2)) AS of_risk"),
        expr("sum(squares - mean * (2 * total - pairs * mean)) AS of_outcome"),
        expr("sum((risk_index - mean_risk) * (total - pairs * mean)) AS of_both"),
        expr(
            f"max(risk_index) - min(risk_index) > {_MIN_RISK_SPREAD}D AND min(low) < max(high) AS varies"
        ),
    )
    expected_signs = [(link, 1) for link in POSITIVE_LINKS] + [
        (link, -1) for link in NEGATIVE_LINKS
    ]
    links = create_small_df(
        moments.sparkSession, expected_signs, "link string, direction int"
    )
    return links.join(centred_sums, "link", "left").selectExpr(
        "link",
        "coalesce(pairs, 0) AS pairs",
        "if(varies, of_both / of_risk, NULL) AS slope",
        "if(varies, try_divide(of_both, sqrt(of_risk * of_outcome)), NULL) AS correlation",
        "(varies AND direction * of_both > 0) IS TRUE AS passed",
    )
