"""Each structural check passes on a valid dataset and is the only check to fail when its rule is violated."""

from functools import partial

import pytest

from orderlens.plans.jobs.validation import (
    quarantine_invalid_history,
    validate_dataset,
    validate_historical,
)
from orderlens.quality.keys import count_unknown_keys
from orderlens.quality.report import ChecksFailed
from orderlens.quality.rules import count_violations, one_of
from orderlens.quality.suites import SUITES, check_table
from orderlens.session import run_concurrently
from orderlens.sources.layouts import HISTORICAL
from orderlens.sources.tables import discover_tables, read_table, create_small_df
from tests.support import assert_same_rows, table, values

VALID_ROWS = {
    "dim_product": {
        "material": "m",
        "material_desc": "Soap",
        "material_parent_cd": "p",
        "case_pack_size": 3,
    },
    "dim_customer": {"ship_to_num": "s", "cust_seg_cd": "Online"},
    "dim_location": {"plnt_cd": "D"},
    "shipments": {"material": "m", "confirmed_qty": 5.0000005, "order_quantity": 5}
    | dict.fromkeys(["created_on", "mad_date", "gi_date"], "2026-09-10"),
    "historical": {"material": "m", "matl_desc": "Soap", "ordr_type_desc": "Sample"}
    | {"ordr_qty": 5, "delv_qty": 3, "cut_qty": 2, "ordr_val": 10, "delv_val": 6}
    | {"cancelled_fl": "NO", "late_fl_mad_ind": "NO"}
    | dict.fromkeys(
        ["ordr_matl_alloc_dt", "fst_plan_gi_dt", "fst_actl_ship_dt"], "2026-09-10"
    ),
    "allocation": {
        "parent_code": "p",
        "calendar_dt": "2026-09-10",
        "period": "AM",
        "customer_group": "Online",
    }
    | {"remaining_qty": 0, "pct_consumed": 250},
    "vulnerability": {
        "material": "m",
        "risk_tier": "Low",
        "status": "Red-Black",
        "horizon_offset": 0,
    }
    | dict.fromkeys(["week_start_date", "report_week"], "2026-09-07"),
    "atp_snapshot": {"material": "m", "dc": "D", "atp_eaches": 10, "atp_cases": 3.33},
    "inbound_schedule": {"material": "m", "dc": "D", "inbound_qty_cases": 0},
}

VIOLATIONS = {
    ("shipments", "material_known"): {"material": "M"},
    ("shipments", "confirmed_within_ordered"): {"confirmed_qty": 5.00001},
    ("shipments", "dates_in_order"): {"gi_date": None},
    ("historical", "material_known"): {"material": None},
    ("historical", "description_known"): {"matl_desc": "Soap "},
    ("historical", "plan_after_order"): {"ordr_matl_alloc_dt": "2026-09-11"},
    ("historical", "quantity_within_ordered"): {"delv_qty": 6, "cut_qty": -1},
    ("historical", "value_within_ordered"): {"delv_val": 10.01},
    ("historical", "cut_adds_up"): {"cut_qty": 1},
    ("historical", "cancel_flag_known"): {"cancelled_fl": "no"},
    ("historical", "order_type_known"): {"ordr_type_desc": None},
    ("historical", "late_flag_agrees"): {"fst_actl_ship_dt": "2026-09-11"},
    ("historical", "cancel_reason_agrees"): {"cancelled_rsn_cd": ""},
    ("allocation", "parent_known"): {"parent_code": "m"},
    ("allocation", "group_known"): {"customer_group": "online"},
    ("allocation", "period_known"): {"period": "am"},
    ("allocation", "remaining_not_negative"): {"remaining_qty": -1},
    ("allocation", "consumed_in_range"): {"pct_consumed": 250.1},
    ("allocation", "status_uniform"): {"alloc_status": "On Allocation"},
    ("vulnerability", "material_known"): {"material": "gone"},
    ("vulnerability", "tier_known"): {"risk_tier": "nan"},
    ("vulnerability", "status_known"): {"status": "Amber"},
    ("vulnerability", "horizon_not_negative"): {
        "horizon_offset": -1,
        "report_week": None,
    },
    ("vulnerability", "report_week_agrees"): {"report_week": None},
    ("atp_snapshot", "keys_known"): {"dc": "d"},
    ("atp_snapshot", "cases_match_eaches"): {"atp_cases": 3.35},
    ("inbound_schedule", "keys_known"): {"material": "gone", "dc": "d"},
    ("inbound_schedule", "quantity_not_negative"): {"inbound_qty_cases": None},
}


@pytest.fixture(scope="module")
def clean(spark):
    return {name: table(spark, name, [row]) for name, row in VALID_ROWS.items()}


@pytest.fixture(scope="module")
def failures(spark, clean):
    """Map each violation to the checks that fail on a table with one valid and one invalid row."""

    def get_failures(name, overrides):
        tables = clean | {name: table(spark, name, [{}, overrides], **VALID_ROWS[name])}
        return values(
            check_table(tables, name).filter("NOT passed"), "check_name", "violations"
        )

    return run_concurrently(
        spark,
        {key: partial(get_failures, key[0], row) for key, row in VIOLATIONS.items()},
    )


@pytest.mark.parametrize(("name", "check"), VIOLATIONS)
def test_invalid_row_fails_only_expected_check(failures, name, check):
    assert failures[name, check] == [(check, 2 if check == "status_uniform" else 1)]


def test_every_check_has_violation_case(clean):
    assert {
        (name, check.name) for name, suite in SUITES.items() for check in suite(clean)
    } == set(VIOLATIONS)


def test_valid_dataset_passes_all_34_checks(spark, clean):
    results = validate_dataset(spark, clean, strict=True).collect()
    assert sum(row.checks for row in results) == 34
    assert all(row.dataset_ok and row.failed_names == "" for row in results)


def test_strict_mode_writes_results_for_all_supplied_tables_before_raising(
    spark, clean, tmp_path
):
    source = {name: df for name, df in clean.items() if name != "atp_snapshot"}
    with pytest.raises(ChecksFailed, match="shipments.*has_rows"):
        validate_dataset(
            spark,
            source | {"shipments": table(spark, "shipments")},
            tmp_path,
            strict=True,
        )
    assert discover_tables(spark, tmp_path)["check_results"].count() == 31


def test_allowed_values_support_quotes_and_backslashes(spark):
    df = create_small_df(spark, [("it's",), ("a\\b",), ("other",)], "label string")
    results = count_violations(df, [one_of("label_known", "label", ["it's", "a\\b"])])
    assert values(results) == [("has_rows", 0, True), ("label_known", 1, False)]


def test_unknown_keys_are_counted_once_per_row_and_nulls_are_ignored(spark, clean):
    lines = [
        {"material": "m"},
        {"material": "gone", "plnt_cd": "gone"},
        {"ship_to_cust_num": "gone"},
        {},
    ]
    counts = count_unknown_keys(
        clean | {"historical": table(spark, "historical", lines)}
    )
    assert values(counts.filter("unknown_keys > 0")) == [("historical", 4, 2)]


def test_quarantine_splits_history_without_data_loss_and_is_idempotent(
    spark, tiny, tmp_path
):
    for _ in range(2):
        quarantine_invalid_history(spark, tiny, tmp_path)
    outputs = discover_tables(spark, tmp_path)
    assert outputs["quarantine"].columns == [
        *HISTORICAL.columns,
        "broken_count",
        "broken_checks",
    ]
    combined_df = outputs["historical"].union(
        outputs["quarantine"].select(*HISTORICAL.columns)
    )
    assert_same_rows(
        combined_df.collect(), read_table(spark, tiny, "historical").collect()
    )
    results = validate_historical(
        spark, outputs | {"dim_product": read_table(spark, tiny, "dim_product")}
    )
    assert all(values(results, "passed"))
