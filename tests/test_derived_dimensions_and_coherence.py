"""Tests for dimension tables derived from order lines and for the cross-table risk coherence check."""

import pytest

from orderlens.plans.jobs.calibration import derive_dimensions
from orderlens.plans.jobs.synthesis import synthesize_open_orders
from orderlens.plans.jobs.validation import check_risk_coherence
from orderlens.quality.report import ChecksFailed
from orderlens.sources.layouts import DIMENSION_TABLES, LAYOUTS
from orderlens.sources.tables import discover_tables, read_table
from tests.support import table, values


def test_derived_dimensions_use_latest_attribute_values_and_support_synthesis(
    spark, tmp_path
):
    history_lines = [
        {
            "ordr_matl_alloc_dt": None,
            "matl_desc": "undated",
            "regn_cat_desc": "only undated",
            "plnt_nm": "Old",
        },
        {
            "ordr_matl_alloc_dt": "1960-01-01",
            "matl_desc": "a",
            "regn_brnd_desc": "b",
            "plnt_nm": "New",
        },
        {
            "ordr_matl_alloc_dt": "2026-02-01",
            "matl_desc": "a",
            "regn_brnd_desc": "",
            "dstn_chn_sts_cd": "31-On-sale",
        },
        {"ordr_matl_alloc_dt": "2026-03-01", "cust_seg_cd": "Club"},
        {
            "material": None,
            "ship_to_cust_num": None,
            "plnt_cd": None,
            "matl_desc": "nobody's",
        },
    ]
    open_lines = [
        {
            "created_on": "2026-02-01",
            "matl_shrt_desc": "Z",
            "list_price": 0.1 + 0.2,
            "dstn_chn_sts_cd": "31",
        },
        {
            "created_on": "2026-01-01",
            "matl_parnt_cd": "p",
            "list_price": 9.0,
            "npi_line_flag": True,
        },
    ]
    stock_exprs = (
        "if(line_id = 1, 0, 100D) AS total_atp_ea",
        "if(line_id = 1, 0, 8.3333D) AS total_atp_cs",
    )
    source = {
        "historical": table(
            spark,
            "historical",
            history_lines,
            material="m",
            ship_to_cust_num="007",
            plnt_cd="D",
        ),
        "shipments": table(spark, "shipments", open_lines, material="m").selectExpr(
            "*", *stock_exprs
        ),
    }
    report = derive_dimensions(spark, source, tmp_path)
    by_attribute = {
        attribute: (value, count) for _, _, attribute, value, count in report.collect()
    }
    assert len(by_attribute) == report.count() == 14
    assert [
        by_attribute[name]
        for name in ("material_desc", "brand", "category", "gbu", "plnt_nm")
    ] == [
        ("Z", 3),
        ("", 2),
        ("only undated", 1),
        (None, 0),
        ("New", 2),
    ]

    output_tables = discover_tables(spark, tmp_path)
    assert all(
        output_tables[name].schema == LAYOUTS[name].schema for name in DIMENSION_TABLES
    )
    product_columns = (
        "material_parent_cd",
        "list_price",
        "case_pack_size",
        "npi_ind",
        "dstn_chn_sts_desc",
        "each_upc",
    )
    assert values(output_tables["dim_product"], *product_columns) == [
        ("p", 0.1 + 0.2, 12, True, "On-sale", None)
    ]
    assert values(output_tables["dim_location"]) == [
        ("D", "New", True, None, None, None)
    ]
    synthetic_orders = synthesize_open_orders(
        spark, output_tables | {"risk_signals": table(spark, "risk_signals")}
    )
    assert (
        values(synthetic_orders, "material", "ship_to_num", "shpt")
        == [("m", "007", "D")] * 10
    )


def test_derived_prices_and_pack_sizes_match_sample_catalog(spark, tiny, tmp_path):
    derive_dimensions(spark, tiny, tmp_path)
    for column in ("list_price", "case_pack_size"):
        derived, expected = (
            dict(
                values(
                    read_table(spark, source, "dim_product").filter(f"{column} > 0"),
                    "material",
                    column,
                )
            )
            for source in (tmp_path, tiny)
        )
        assert (
            len(derived.items() & expected.items())
            == len(derived.keys() & expected.keys())
            > 0.8 * len(expected)
        )


def test_risk_coherence_checks_correlation_sign_and_reports_all_links_on_failure(
    spark, tmp_path
):
    scores = [
        ("a", "2026-09-14", 0, 90),
        ("a", "2026-09-21", 0, 20),
        ("a", "2026-09-28", 0, None),
    ]
    scores += [
        ("b", "2026-09-21", 0, 60),
        ("b", "2026-09-21", 0, 60),
        ("b", "2026-10-05", 1, 0),
    ]
    columns = ("material", "week_start_date", "horizon_offset", "backorder_risk_score")
    history_lines = [
        {
            "ordr_matl_alloc_dt": "2026-09-20",
            "fst_plan_gi_dt": "2026-09-29",
            "cut_qty": 1,
        },
        {"ordr_matl_alloc_dt": "2026-09-21", "fst_plan_gi_dt": "2026-09-23"},
        {"ordr_matl_alloc_dt": "2026-09-21", "cut_qty": 5, "rjctn_rsn_prim_cd": ""},
    ]
    open_lines = [
        {"material": "a", "mad_date": "2026-09-09"},
        {"material": "b", "mad_date": "2026-09-05"},
    ]
    stock = [{"material": "a", "atp_eaches": 8}, {"material": "b", "atp_eaches": 0}]
    runs = [{"period": "AM", "pct_consumed": 10}] * 2 + [
        {"period": "PM", "pct_consumed": 90}
    ]
    source = {
        "vulnerability": table(
            spark,
            "vulnerability",
            [dict(zip(columns, row, strict=True)) for row in scores],
        ),
        "historical": table(
            spark, "historical", history_lines, material="a", cancelled_fl="NO"
        ),
        "shipments": table(spark, "shipments", open_lines, created_on="2026-09-01"),
        "allocation": table(
            spark,
            "allocation",
            runs,
            parent_code="p",
            calendar_dt="2026-09-22",
            customer_group="g",
        ),
        "atp_snapshot": table(spark, "atp_snapshot", stock),
        "dim_product": table(
            spark,
            "dim_product",
            [{"material": "a"}, {"material": "b"}],
            material_parent_cd="p",
        ),
    }
    with pytest.raises(ChecksFailed, match="6 failed"):
        check_risk_coherence(spark, source, tmp_path, strict=True)
    assert {
        link: tuple(metrics)
        for link, *metrics in discover_tables(spark, tmp_path)[
            "risk_coherence"
        ].collect()
    } == {
        "history_lead": pytest.approx((2, 10, 1, True)),
        "history_slip": (0, None, None, False),
        "history_cut": pytest.approx((2, 1 / 0.7, 1, True)),
        "open_lead": pytest.approx((2, -10, -1, False)),
        "open_cut": (2, None, None, False),
        "stock": pytest.approx((2, -20, -1, True)),
        "inbound": (0, None, None, False),
        "rationing": (2, None, None, False),
        "consumption": (2, None, None, False),
    }
