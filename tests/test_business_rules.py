"""Tests for the order, risk, allocation and stock rules, using inputs small enough to verify by hand."""

from datetime import timedelta

import pytest

from orderlens.defaults import AS_OF
from orderlens.operators import (
    allocation,
    calendars,
    dimensions,
    inventory,
    risk,
    risk_trends,
    supply,
)
from orderlens.operators.history import order_history
from orderlens.operators.order_book import open_order_book
from orderlens.plans.analyses.service import cut_reach_estimate
from orderlens.sources.layouts import SETTLED_HISTORY, SHIPMENTS
from orderlens.sources.tables import create_small_df
from tests.support import day, connect_duckdb, table, values


def make_ratings(spark, *rows):
    parsed_rows = [(material, day(week), value) for material, week, value in rows]
    return create_small_df(
        spark, parsed_rows, "material string, week_start_date date, risk_index double"
    )


@pytest.fixture(scope="module")
def products(spark):
    rows = [
        {"material": "m", "case_pack_size": 12, "npi_ind": True},
        {"material": "loose", "case_pack_size": 0},
    ]
    family = {
        "material_parent_cd": "p",
        "brand": "Glim",
        "category": "Soap",
        "mfg_plnt_cd": "F",
    }
    status = {"dstn_chn_sts_cd": "31", "dstn_chn_sts_desc": "On sale"}
    return table(spark, "dim_product", rows, list_price=2.0, **family, **status)


@pytest.fixture(scope="module")
def customers(spark):
    rows = [
        {"ship_to_num": "s", "cust_seg_cd": "Online"},
        {"ship_to_num": "t", "cust_seg_cd": "Big Box"},
    ]
    return table(spark, "dim_customer", rows, key_cust_num="k", key_cust_nm="Kiosk")


@pytest.fixture(scope="module")
def locations(spark):
    leads = [{"cust_seg_cd": "Online", "lane_base_lead": lead} for lead in (9.0, 4.0)]
    depot = {
        "plnt_cd": "D",
        "plnt_nm": "Depot",
        "is_distribution_center": True,
        "lane_leads": leads,
    }
    factory = {"plnt_cd": "F", "plnt_nm": "Works", "is_manufacturing_site": True}
    return table(
        spark,
        "dim_location",
        [depot, factory],
        is_distribution_center=False,
        is_manufacturing_site=False,
    )


def make_order_feed(spark, *rows):
    defaults = {
        "material": "m",
        "ship_to_num": "s",
        "plnt_cd": "D",
        "order_date": "2026-09-09",
        "order_qty": 60,
    }
    timing = {"lead_days": 3.9, "handling_days": 1, "request_offset_days": -2}
    timing |= {"lead_adjust_days": 0.5, "advance_days": 2}
    return table(spark, "order_feed", rows, revision=1, **defaults, **timing)


def test_open_lines_are_confirmed_in_whole_cases(spark, products, customers):
    lines = make_order_feed(
        spark,
        {"kept_fraction": 0.5},
        {"kept_fraction": 1.5},
        {"kept_fraction": 0.5, "material": "loose"},
        {"material": "loose"},
        {"order_qty": 0},
    )
    order_book = open_order_book(lines, products, customers, AS_OF)
    assert values(order_book, "line_id", "confirmed_qty", "gts_unconfirmed", "ufr") == [
        (1, 24.0, 72.0, 40.0),
        (2, 60.0, 0.0, 100.0),
        (3, None, None, None),
        (4, 60.0, 0.0, 100.0),
        (5, 0.0, 0.0, 0.0),
    ]


def test_order_book_has_full_schema_and_uses_latest_revision(
    spark, products, customers
):
    lines = make_order_feed(
        spark,
        {"line_id": 1, "revision": 3, "delivery_block_cd": "02"},
        {"line_id": 1, "revision": 2, "slip_days": 0.0},
        {"line_id": 2, "revision": 2, "cancel_cd": ""},
        {"line_id": 2, "revision": 1},
    )
    order_book = open_order_book(lines, products, customers, AS_OF)
    (line,) = order_book.collect()
    assert order_book.columns == SHIPMENTS.columns
    assert (line.mad_date, line.ship_dt, line.req_dlv_dt) == (
        day("2026-09-12"),
        day("2026-09-13"),
        day("2026-09-11"),
    )
    assert (line.name_1, line.sales_franchise, line.need_state_ds) == (
        "Kiosk",
        "Soap - Glim",
        "Glim NS",
    )
    assert (line.npi_ind, line.npi_line_flag, line.dstn_chn_sts_cd) == ("X", True, "31")
    assert line.delivery_block_desc == "Delivery Block - Customer Request"


def test_history_keeps_only_highest_precedence_outcome_reason(
    spark, products, customers, locations
):
    cut = {"lost_fraction": 0.125, "cut_cd": "TRAN"}
    rejected = cut | {"reject_cd": "ZA"}
    lines = make_order_feed(
        spark, rejected | {"cancel_cd": "CNCB"}, rejected, cut, {"cut_cd": "TRAN"}
    )
    history = order_history(lines, products, customers, locations, make_ratings(spark))
    reasons = ("cancelled_rsn_desc", "rjctn_rsn_prim_cd", "cut_rsn_prim_desc")
    assert values(
        history, "line_id", "cancelled_fl", "delv_qty", "delv_val", *reasons
    ) == [
        (1, "YES", 0.0, 0.0, "Duplicate Order", None, None),
        (2, "NO", 0.0, 0.0, None, "ZA", None),
        (3, "NO", 52.0, 104.0, None, None, "Transportation Delay"),
        (4, "NO", 60.0, 120.0, None, None, None),
    ]


def test_history_planned_dates_use_minimum_lane_lead_time_and_weekly_risk(
    spark, products, customers, locations
):
    ratings = make_ratings(
        spark,
        ("m", "2026-09-07", 0.5),
        ("m", "2026-09-07", 0.5),
        ("m", "2026-09-14", 1.0),
    )
    lines = make_order_feed(
        spark,
        {"slip_days": 0.9},
        {"slip_days": 1.0, "order_date": "2026-09-06"},
        {"ship_to_num": "t"},
    )
    history = order_history(lines, products, customers, locations, ratings)
    assert history.columns == SETTLED_HISTORY.columns
    assert values(
        history,
        "line_id",
        "fst_plan_gi_dt",
        "fst_delv_crt_dt",
        "late_fl_mad_ind",
        "pgi_fisc_yr_wk_num",
    ) == [
        (1, day("2026-09-16"), day("2026-09-14"), "NO", "2026_wk38"),
        (2, day("2026-09-11"), day("2026-09-09"), "YES", "2026_wk37"),
        (3, None, None, "NO", None),
    ]
    assert set(values(history, "plnt_nm", "mfg_site_nm", "dstn_chn_sts_cd")) == {
        ("Depot", "Works", "31-On sale")
    }


def test_risk_index_is_clamped_at_every_step(spark):
    shocks = [0.5, 0.6, -0.1, -2.0, 0.04]
    rows = [
        {"week_start_date": AS_OF + timedelta(weeks=week), "shock": shock}
        for week, shock in enumerate(shocks)
    ]
    signals = table(
        spark, "risk_signals", rows[::-1] + rows[:2], material="m", baseline=0.2
    )
    index = [
        level
        for _, level in values(
            risk.bounded_risk_index(signals), "week_start_date", "risk_index"
        )
    ]
    assert index == pytest.approx([0.7, 1.0, 0.78, 0.0, 0.07])


def test_unrated_material_defaults_to_mean_of_latest_ratings(spark, products):
    ratings = make_ratings(
        spark,
        ("m", "2026-01-05", 0.9),
        ("m", "2026-02-02", 0.25),
        ("unlisted", "2025-01-06", 0.75),
    )
    assert values(
        risk.attach_current_risk(products, ratings), "material", "risk_index"
    ) == [("loose", 0.5), ("m", 0.25)]
    assert values(
        risk.attach_current_risk(products, make_ratings(spark)), "risk_index"
    ) == [0.1, 0.1]


@pytest.mark.parametrize("horizon", [0, 1])
def test_only_projected_risk_is_clamped_and_midweek_date_truncates_to_monday(
    spark, products, horizon
):
    ratings = make_ratings(spark, ("m", "2026-09-28", 1.5))
    weekly_risk = risk.risk_by_report_week(
        products, ratings, day("2026-10-01"), past_weeks=2, horizon_weeks=horizon
    )
    expected = [
        (day("2026-09-21"), 0, 0.15),
        (day("2026-09-28"), 0, 1.5),
        (day("2026-10-05"), 1, 1.0),
    ]
    actual = values(
        weekly_risk.filter("material = 'm'"),
        "week_start_date",
        "horizon_offset",
        "risk_index",
    )
    assert actual == expected[: 2 + horizon]


def test_status_without_outgoing_transitions_is_absorbing(spark):
    rows = [
        ("a", "2026-09-21", "Green"),
        ("a", AS_OF, "Green"),
        ("b", "2026-09-21", "Green"),
        ("b", AS_OF, "Red"),
    ]
    rows = [
        {"material": material, "week_start_date": week, "status": status}
        for material, week, status in rows
    ]
    forecast = risk_trends.project_statuses(
        table(spark, "vulnerability", rows, horizon_offset=0), weeks=2
    )
    skus_by_status = dict(
        values(forecast.filter("weeks_ahead = 2"), "status", "expected_skus")
    )
    assert skus_by_status == {
        "Green": 0.25,
        "Yellow": 0.0,
        "Red": 1.75,
        "Red-Black": 0.0,
    }


def test_allocation_status_propagates_to_all_customer_groups_in_run(
    spark, products, customers
):
    row = {
        "parent_code": "p",
        "calendar_dt": "2026-09-28",
        "period": "AM",
        "customer_group": "Online",
    }
    sparse = table(
        spark,
        "allocation",
        [row, row],
        ordered_qty=100,
        alloc_status="On Allocation",
        kc="SS",
    )
    ratings = make_ratings(
        spark, ("m", "2026-09-28", 1.0), ("loose", "2026-09-28", 0.5)
    )
    dense = allocation.replan_allocation(
        sparse, products, customers, ratings, allocation.planning_window(AS_OF, 1)
    )
    assert values(
        dense,
        "period",
        "customer_group",
        "kc_desc",
        "allocated_qty",
        "pct_consumed",
        "sc_brand",
    ) == [
        ("AM", "Big Box", "Short Supply", 1.0, 0.0, "Glim"),
        ("AM", "Online", "Short Supply", 85.0, 117.6, "Glim"),
        ("PM", "Big Box", None, 1.0, 0.0, "Glim"),
        ("PM", "Online", None, 1.0, 0.0, "Glim"),
    ]


def test_all_sites_get_manufacturing_role_when_none_is_flagged(locations):
    assert values(dimensions.site_roles(locations)) == [
        ("D", "distribution"),
        ("F", "manufacturing"),
    ]
    depot_only = locations.filter("plnt_cd = 'D'")
    assert values(dimensions.site_roles(depot_only), "site_role") == [
        "distribution",
        "manufacturing",
    ]


def test_stock_columns_include_only_requested_sites(spark, products):
    sites = [{"dc": "9X"}, {"dc": "9X"}, {"dc": "9x"}]
    lots = table(
        spark, "stock_lots", sites, material="m", stock_type="ATP", qty_eaches=5
    )
    product_stock = inventory.with_site_stock(products, lots, ["9X"])
    assert values(product_stock, "material", "9x_atp_ea", "total_atp_cs") == [
        ("loose", 0.0, None),
        ("m", 10.0, 0.8333),
    ]
    assert values(inventory.with_site_stock(products, lots, []), "total_atp_ea") == [
        0.0,
        0.0,
    ]


@pytest.fixture(scope="module")
def short_supply(spark, products):
    demand = [("2026-09-01", 8), ("2026-09-30", 8), (None, 100), ("2026-10-06", 5)]
    lines = [
        {"gi_date": due_date, "order_quantity": eaches} for due_date, eaches in demand
    ]
    receipt = {"inbound_week": "2026-10-05", "inbound_qty_cases": 1}
    return {
        "snapshot": table(
            spark, "atp_snapshot", [{"atp_eaches": 10}], material="m", dc="D"
        ),
        "inbound": table(spark, "inbound_schedule", [receipt], material="m", dc="D"),
        "order_book": table(spark, "shipments", lines, material="m", shpt="D"),
        "products": products,
    }


def test_shortage_is_not_carried_forward(short_supply):
    projection = supply.project_stock(**short_supply, as_of=AS_OF, weeks=2)
    assert [
        row[1:] for row in values(projection, "week", "closing_eaches", "short_eaches")
    ] == [(0, 6), (7, 0), (7, 0)]


def test_supply_is_allocated_by_due_date_with_nulls_last(short_supply):
    coverage = supply.cover_open_lines(**short_supply, as_of=AS_OF)
    assert values(
        coverage, "line_id", "queued_eaches", "covered_on", "covered_in_time"
    ) == [
        (1, 8.0, day("2026-09-28"), False),
        (2, 16.0, day("2026-10-05"), False),
        (3, 121.0, None, False),
        (4, 21.0, day("2026-10-05"), True),
    ]


def test_first_calendar_week_starts_on_span_start_date(spark):
    span = calendars.create_date_span(spark, day("2023-01-01"), day("2023-01-09"))
    assert calendars.build_daily_calendar(span).count() == 9
    assert values(
        calendars.build_weekly_calendar(span, report_weeks=2),
        "week_start_date",
        "calweek",
        "in_report",
    ) == [
        (day("2023-01-01"), "202252", False),
        (day("2023-01-02"), "202301", True),
        (day("2023-01-09"), "202302", True),
    ]


def test_cut_reach_estimate_approximates_exact_distinct_counts(spark, odd):
    exact_sql = """SELECT date_trunc('month', fst_plan_gi_dt)::DATE, cut_rsn_prim_desc, count(*),
                      count(DISTINCT ship_to_cust_num), count(DISTINCT material), count(DISTINCT delv_doc_num)
               FROM historical WHERE cut_qty > 0 GROUP BY ALL"""
    assert set(values(cut_reach_estimate(spark, odd))) == set(
        connect_duckdb(odd).sql(exact_sql).fetchall()
    )

    columns = [
        "'s' || id % 3000 AS ship_to_cust_num",
        "string(NULL) AS material",
        "string(id) AS delv_doc_num",
    ]
    columns += [
        "1 AS cut_qty",
        "date(NULL) AS fst_plan_gi_dt",
        "'' AS cut_rsn_prim_desc",
    ]
    cuts = spark.range(200_000).selectExpr(*columns)
    (estimate,) = cut_reach_estimate(spark, {"historical": cuts}).collect()
    assert estimate[2:] == (
        200_000,
        pytest.approx(3000, rel=0.03),
        0,
        pytest.approx(200_000, rel=0.03),
    )
