"""Test that allocation replanning joins the observed runs in the output stage, without a further shuffle."""

from orderlens.defaults import AS_OF
from orderlens.functions.codes import ON_ALLOCATION
from orderlens.operators.allocation import planning_window, replan_allocation
from orderlens.sources.tables import read_ratings
from tests.support import actions, day, shuffled_columns, table, values


def test_replan_does_not_shuffle_weekly_maps_and_tolerates_null_duplicate_and_unmatched_keys(
    spark,
):
    run = {
        "parent_code": "p",
        "calendar_dt": "2026-09-27",
        "period": "AM",
        "customer_group": "s",
        "ordered_qty": 5.0,
    }
    nulls = [{"parent_code": None}, {"calendar_dt": None}, {"period": None}]
    unmatched = [
        {"parent_code": "x"},
        {"customer_group": None, "alloc_status": ON_ALLOCATION},
    ]
    sparse = table(
        spark,
        "allocation",
        [{}, {}, {"calendar_dt": AS_OF, "ordered_qty": 7.0}, *nulls, *unmatched],
        **run
    )
    products = table(
        spark,
        "dim_product",
        [{"material": "m", "material_parent_cd": "p"}, {"material": "n"}],
    )
    customers = table(spark, "dim_customer", [{"cust_seg_cd": "s"}, {}])
    ratings = read_ratings(spark, {"risk_signals": table(spark, "risk_signals")})
    window = planning_window(AS_OF, 2)
    columns = ("calendar_dt", "period", "ordered_qty", "alloc_status")
    with actions(spark) as plans:
        dense = values(
            replan_allocation(sparse, products, customers, ratings, window), *columns
        )
    assert dense == [
        (day("2026-09-27"), "AM", 5.0, ON_ALLOCATION),
        (day("2026-09-27"), "PM", 0.0, None),
        (AS_OF, "AM", 7.0, None),
        (AS_OF, "PM", 0.0, None),
    ]
    shuffle_inputs = shuffled_columns(plans[0])
    assert shuffle_inputs and not any("by_run" in names for names in shuffle_inputs)
    assert values(
        replan_allocation(sparse.limit(0), products, customers, ratings, window),
        "ordered_qty",
    ) == 4 * [0.0]
