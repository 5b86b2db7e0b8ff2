"""Derive baseline lane lead times from the planned dates in the delivery history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, expr, lit

from orderlens.functions.dates import trunc_to_week
from orderlens.operators.dimensions import (
    customer_groups,
    distribution_centres,
    lane_leads,
)
from orderlens.operators.grids import cross_join_values
from orderlens.operators.history import RISK_LEAD_DAYS
from orderlens.operators.lead_times import LANE_KEY
from orderlens.operators.lookups import look_up
from orderlens.operators.risk import UNRATED_WEEK_RISK
from orderlens.sources.layouts import DIM_LOCATION
from orderlens.sources.workspace import truncate_lineage

# Planning truncates lead times to whole days, which loses half a day on average.
TRUNCATED_DAYS = 0.5


def _aggregate_planned_leads(history: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count each lane's ``lines`` with a valid plan date and sum their ``base_days`` (lead time excluding risk).

    Lines are pre-aggregated by material and week, so high-volume materials do not skew the join to the ratings.
    """
    weekly_totals = (
        history.filter("fst_plan_gi_dt >= ordr_matl_alloc_dt")
        .groupBy(
            *LANE_KEY,
            "material",
            trunc_to_week("ordr_matl_alloc_dt").alias("week_start_date"),
        )
        .agg(
            expr("count(*) AS lines"),
            expr("sum(datediff(fst_plan_gi_dt, ordr_matl_alloc_dt)) AS days"),
        )
    )
    with_risk = look_up(
        weekly_totals, ratings.distinct(), ["material", "week_start_date"]
    )
    base_days_sql = f"days + lines * ({TRUNCATED_DAYS}D - {RISK_LEAD_DAYS} * coalesce(risk_index, {UNRATED_WEEK_RISK}D))"
    return with_risk.groupBy(*LANE_KEY).agg(
        expr("sum(lines) AS lines"), expr(f"sum({base_days_sql}) AS base_days")
    )


def lane_baselines(
    history: DataFrame, ratings: DataFrame, locations: DataFrame, customers: DataFrame
) -> DataFrame:
    """Every distribution centre and segment, with the lead that its history implies and the one to plan with.

    ``source`` tells whether that is the site's "stored" lead, the "lane"'s own mean, or the "overall" mean.
    """
    lane_totals = truncate_lineage(_aggregate_planned_leads(history, ratings))
    overall_mean = lane_totals.selectExpr("sum(base_days) / sum(lines)").scalar()
    segments = customer_groups(customers).toDF("cust_seg_cd")
    lanes = cross_join_values(
        distribution_centres(locations).select("plnt_cd"), segments
    )
    with_leads = lanes.join(lane_totals, LANE_KEY, "left").join(
        lane_leads(locations), LANE_KEY, "left"
    )
    return with_leads.withColumn(
        "derived_lead", coalesce(expr("base_days / lines"), overall_mean)
    ).selectExpr(
        "plnt_cd",
        "cust_seg_cd",
        "coalesce(lines, 0) AS lines",
        "derived_lead",
        "coalesce(lane_base_lead, derived_lead) AS lane_base_lead",
        "CASE WHEN lane_base_lead IS NOT NULL THEN 'stored' WHEN lines > 0 THEN 'lane' ELSE 'overall' END AS source",
    )


def ensure_lane_leads_column(locations: DataFrame) -> DataFrame:
    """Add a null ``lane_leads`` column to the site table if it is missing."""
    typed_null = lit(None).cast(DIM_LOCATION.schema["lane_leads"].dataType)
    return (
        locations
        if "lane_leads" in locations.columns
        else locations.withColumn("lane_leads", typed_null)
    )


def fill_missing_lane_leads(locations: DataFrame, baselines: DataFrame) -> DataFrame:
    """Append the derived lead times to each site's ``lane_leads``, leaving existing entries unchanged."""
    derived_by_site = baselines.filter(
        "source != 'stored' AND lane_base_lead IS NOT NULL"
    ).groupBy("plnt_cd")
    new_lanes = derived_by_site.agg(
        expr(
            "sort_array(collect_list(struct(cust_seg_cd, lane_base_lead))) AS new_lanes"
        )
    )
    merged_leads = coalesce(
        concat("lane_leads", "new_lanes"), "lane_leads", "new_lanes"
    )
    return (
        locations.join(new_lanes, "plnt_cd", "left")
        .withColumn("lane_leads", merged_leads)
        .select(*locations.columns)
    )
