"""Tests for the briefing and calibration jobs: output tables, options and downstream use of their results."""

from dataclasses import replace

import pytest

from orderlens import cli
from orderlens.plans.jobs.briefings import (
    build_material_briefs,
    customer_shortfall_trace,
)
from orderlens.plans.jobs.builds import build_order_history
from orderlens.plans.jobs.calibration import (
    calibrate_synthesis_rates,
    derive_lane_baselines,
    load_calibrated_settings,
)
from orderlens.sources.layouts import LAYOUTS
from orderlens.sources.tables import discover_tables, read_table, read_tables
from orderlens.sql_definitions import sql_definition
from orderlens.synthesis.settings import DEFAULT_SETTINGS
from tests.support import assert_matches_sql, day, table, values


def test_briefs_for_selected_materials_are_written_with_details_matching_totals(
    spark, small, tmp_path
):
    recent_cuts = read_table(spark, small, "historical").filter(
        "cut_qty > 0 AND fst_plan_gi_dt >= '2026-09-21'"
    )
    materials = values(recent_cuts.select("material").dropna().distinct())[:3]
    briefs = build_material_briefs(
        spark, small, tmp_path, materials=[*materials, "unknown"]
    )
    sql = f"FROM ({sql_definition(build_material_briefs)}) WHERE material IN {tuple(materials)}"
    assert assert_matches_sql(briefs, sql, small) == 3

    output_tables = discover_tables(spark, tmp_path)
    cut_qty_by_material = dict(
        values(output_tables["material_cut_lines"].groupBy("material").sum("cut_qty"))
    )
    for brief in output_tables["material_briefs"].collect():
        assert brief.atp_cases == pytest.approx(
            sum(site.atp_cases or 0 for site in brief.stock_by_site or ())
        )
        assert brief.inbound_cases == sum(
            week.inbound_qty_cases or 0 for week in brief.receipts_by_week or ()
        )
        assert brief.cut_cases == cut_qty_by_material.pop(brief.material)
    assert not cut_qty_by_material


def test_shortfall_trace_filters_by_banner_and_whole_weeks(spark, small):
    banners = values(
        read_table(spark, small, "dim_customer").select("key_cust_num").distinct()
    )[:20]
    trace = customer_shortfall_trace(
        spark, small, banners=banners, since=day("2026-07-08"), until=day("2026-09-02")
    )
    predicate = f"key_cust_num IN {tuple(banners)} AND week BETWEEN '2026-07-06' AND '2026-08-31'"
    assert (
        assert_matches_sql(
            trace,
            f"FROM ({sql_definition(customer_shortfall_trace)}) WHERE {predicate}",
            small,
        )
        > 0
    )


def test_derived_baselines_allow_order_planning_when_lane_leads_are_missing(
    spark, tiny, tmp_path
):
    tables = read_tables(spark, tiny, LAYOUTS)
    without_lanes = tables | {"dim_location": tables["dim_location"].drop("lane_leads")}
    assert "stored" not in values(
        derive_lane_baselines(spark, without_lanes, tmp_path), "source"
    )
    enriched_locations = read_table(spark, tmp_path, "dim_location")
    assert values(enriched_locations.drop("lane_leads")) == values(
        tables["dim_location"].drop("lane_leads")
    )
    planned_dates = values(
        build_order_history(spark, tables | {"dim_location": enriched_locations}),
        "fst_plan_gi_dt",
    )
    assert planned_dates.count(None) < len(planned_dates) / 5


def test_lane_baselines_preserve_existing_lead_times_and_non_distribution_sites(
    spark, tmp_path
):
    sites = [
        {
            "plnt_cd": "D",
            "is_distribution_center": True,
            "lane_leads": [("a", 9.0), ("a", 4.0), ("b", None)],
        },
        {"plnt_cd": "F", "is_distribution_center": False, "lane_leads": []},
    ]
    line = {
        "plnt_cd": "D",
        "cust_seg_cd": "a",
        "ordr_matl_alloc_dt": "2026-01-05",
        "fst_plan_gi_dt": "2026-01-08",
    }
    signal = {"week_start_date": "2026-01-05", "assessed_risk": 0.25}
    tables = {
        "dim_location": table(spark, "dim_location", sites),
        "dim_customer": table(
            spark, "dim_customer", [{"cust_seg_cd": "a"}, {"cust_seg_cd": "b"}]
        ),
        "historical": table(spark, "historical", [line], material="m"),
        "risk_signals": table(spark, "risk_signals", [signal], material="m"),
    }
    baselines = derive_lane_baselines(spark, tables, tmp_path)
    assert values(baselines) == [
        ("D", "a", 1, 2.0, 4.0, "stored"),
        ("D", "b", 0, 2.0, 2.0, "overall"),
    ]
    lanes = values(read_table(spark, tmp_path, "dim_location"), "plnt_cd", "lane_leads")
    assert lanes == [("D", [*sites[0]["lane_leads"], ("b", 2.0)]), ("F", [])]


def test_synthesis_uses_calibrated_rates_and_defaults_for_unmeasured_rates(
    spark, tiny, empty, tmp_path
):
    order_book = table(spark, "shipments", [{"delivery_block_cd": "01"}] * 2)
    calibrate_synthesis_rates(
        spark,
        read_tables(spark, empty, LAYOUTS) | {"shipments": order_book},
        tmp_path / "rates",
    )
    zero_rates = dict.fromkeys(
        [
            "billing_block_rate",
            "credit_block_rate",
            "future_dated_rate",
            "open_cut_rate",
        ],
        0,
    )
    assert load_calibrated_settings(spark, tmp_path / "rates") == replace(
        DEFAULT_SETTINGS, delivery_block_rate=1, **zero_rates
    )

    options = [
        "--rates",
        str(tmp_path / "rates"),
        "--output-dir",
        str(tmp_path / "drawn"),
    ]
    assert cli.main(["synthesize_open_orders", tiny, *options]) == 0
    synthetic_orders = read_table(spark, tmp_path / "drawn", "shipments")
    matches_rates = "delivery_block_cd IS NOT NULL AND credit_block_cd IS NULL AND confirmed_qty = order_quantity"
    assert (
        synthetic_orders.filter(matches_rates).count() == synthetic_orders.count() > 0
    )
