"""Each overlay modifies only its target rows and injects an incident that the checks can detect."""

import pandas as pd
import pytest

from orderlens.defaults import AS_OF
from orderlens.functions.dates import Period
from orderlens.incidents import overlays, record
from orderlens.incidents.checks import check_incidents
from orderlens.incidents.record import Incident
from orderlens.operators.allocation import ROW_KEY
from orderlens.operators.filters import filter_by_values
from orderlens.plans.jobs import incidents as jobs
from orderlens.plans.jobs.validation import validate_dataset
from orderlens.plans.questions import (
    availability,
    fill_rates,
    open_orders,
    punctuality,
    risk_report,
)
from orderlens.quality.report import ChecksFailed
from orderlens.sources.layouts import DIMENSION_TABLES
from orderlens.sources.tables import (
    discover_tables,
    read_table,
    read_tables,
    write_tables,
)
from tests.support import (
    assert_mean,
    assert_same_rows,
    day,
    frame,
    table,
    thorough,
    values,
)


@pytest.fixture(params=["odd", *thorough("small")])
def source(request):
    return request.getfixturevalue(request.param)


def most_common_key(keys: pd.Series):
    return min(keys.value_counts().items(), key=lambda item: (-item[1], item[0]))[0]


def load_before_and_after(spark, source, folder, name, key_columns, mutable_columns):
    """Return deduplicated, key-sorted input and output, asserting only ``mutable_columns`` of changed rows differ."""
    tables = (
        read_table(spark, source, name),
        discover_tables(spark, folder, [name])[name],
    )
    assert tables[0].count() == tables[1].count()
    before, after = (
        frame(df).drop_duplicates().sort_values(list(key_columns), ignore_index=True)
        for df in tables
    )
    pd.testing.assert_frame_equal(
        after.loc[~after.changed, before.columns], before[~after.changed]
    )
    immutable_columns = before.columns.difference(mutable_columns.split())
    pd.testing.assert_frame_equal(after[immutable_columns], before[immutable_columns])
    return before, after


CUT_COLUMNS = "cut_qty delv_qty delv_val cancelled_fl cancelled_rsn_cd cancelled_rsn_desc cut_rsn_prim_cd cut_rsn_prim_desc"


def assert_cut_by(lines: pd.DataFrame, low: float, high: float) -> None:
    midpoint = (low + high) / 2 * lines.ordr_qty
    tolerance = (high - low) / 2 * lines.ordr_qty.abs() + 0.5
    assert (
        ((lines.cut_qty - midpoint).abs() <= tolerance + 1e-9)
        .eq(lines.ordr_qty.notna())
        .all()
    )
    assert (lines.cut_qty.dropna() % 1 == 0).all() and lines.delv_qty.equals(
        lines.ordr_qty - lines.cut_qty
    )
    expected_value = (lines.delv_qty * lines.ordr_val / lines.ordr_qty).where(
        lines.ordr_qty != 0
    )
    pd.testing.assert_series_equal(lines.delv_val, expected_value, check_names=False)
    states = set(
        zip(
            lines.cancelled_fl,
            lines.cancelled_rsn_desc,
            lines.cut_rsn_prim_cd,
            lines.cut_rsn_prim_desc,
        )
    )
    assert states == {("NO", None, "ALOC", "Allocation")}


def test_fill_drop(spark, source, tmp_path):
    jobs.overlay_fill_drop(spark, source, tmp_path)
    mutable_columns = f"plnt_cd plnt_nm geo_ctry_nm {CUT_COLUMNS}"
    before, after = load_before_and_after(
        spark, source, tmp_path, "historical", ["line_id"], mutable_columns
    )
    in_august = before.fst_plan_gi_dt.between("2026-08-01", "2026-08-31")
    in_week = before.fst_plan_gi_dt.between("2026-09-21", "2026-09-28")
    material = most_common_key(before.material[in_week])
    assert after.changed.eq(in_august | (in_week & (before.material == material))).all()
    assert (
        set(after.plnt_cd[after.changed]) == {"VA27"}
        and after.plnt_nm[after.changed].nunique(dropna=False) == 1
    )
    assert_cut_by(after[in_august], 0.5, 0.85)
    assert_cut_by(after[after.changed & in_week], 0.5, 0.8)
    (log,) = discover_tables(spark, tmp_path)["incidents"].collect()
    assert (log.target, log.rows_changed, log.details["material"]) == (
        "VA27",
        after.changed.sum(),
        material,
    )


def test_customer_block(spark, source, tmp_path):
    jobs.overlay_customer_block(spark, source, tmp_path)
    mutable_columns = "delivery_block_cd delivery_block_desc"
    before, after = load_before_and_after(
        spark, source, tmp_path, "shipments", ["line_id"], mutable_columns
    )
    banner = most_common_key(before.key_cust_num)
    blocked = after[after.changed]
    assert len(blocked) == 3 * (before.key_cust_num == banner).sum() // 5
    states = set(
        zip(
            blocked.key_cust_num, blocked.delivery_block_cd, blocked.delivery_block_desc
        )
    )
    assert states == {(banner, "01", "Delivery Block - Credit Hold")}


def test_status_escalation(spark, source, tmp_path):
    jobs.overlay_status_escalation(spark, source, tmp_path)
    scores = "safety_stock_days days_of_supply backorder_risk_score forecast_error_pct open_po_coverage_days"
    key_columns = ["material", "week_start_date"]
    mutable_columns = f"status risk_tier single_source_flag {scores}"
    before, after = load_before_and_after(
        spark, source, tmp_path, "vulnerability", key_columns, mutable_columns
    )
    assessed_week = before.week_start_date.where(before.horizon_offset == 0)
    is_prior = assessed_week == "2026-09-21"
    is_latest = assessed_week == "2026-09-28"
    targets = sorted(set(before.material[is_prior]) & set(before.material[is_latest]))[
        :5
    ]
    assert after.changed.eq(
        before.material.isin(targets)
        & (is_prior | is_latest | (before.horizon_offset >= 1))
    ).all()
    red_rows = after[after.changed & ~is_prior]
    assert (set(after.status[after.changed & is_prior]), set(red_rows.status)) == (
        {"Yellow"},
        {"Red"},
    )
    assert set(after.risk_tier[after.changed]) == {"High"} and red_rows[
        scores.split()
    ].notna().all(axis=None)
    assert_mean(red_rows.backorder_risk_score, 75)
    assert_mean(red_rows.days_of_supply, 15)
    (log,) = discover_tables(spark, tmp_path)["incidents"].collect()
    assert (log.target, log.rows_changed) == (",".join(targets), after.changed.sum())


def test_over_allocation(spark, source, tmp_path):
    jobs.overlay_over_allocation(spark, source, tmp_path)
    usage_columns = ["ordered_qty", "remaining_qty", "pct_consumed"]
    mutable_columns = " ".join(["alloc_status", "kc", "kc_desc", *usage_columns])
    before, after = load_before_and_after(
        spark, source, tmp_path, "allocation", ROW_KEY, mutable_columns
    )
    parent, group = most_common_key(
        pd.Series(zip(before.parent_code, before.customer_group))
    )
    assert after.changed.eq(before.parent_code == parent).all()
    assert set(zip(after.alloc_status[after.changed], after.kc[after.changed])) == {
        ("On Allocation", "SS")
    }
    in_group = after.changed & (after.customer_group == group)
    pd.testing.assert_frame_equal(
        after.loc[~in_group, usage_columns], before.loc[~in_group, usage_columns]
    )
    group_rows = after[in_group]
    assert group_rows.pct_consumed.between(92, 98).all()
    abs_error = (
        group_rows.ordered_qty
        - group_rows.allocated_qty * group_rows.pct_consumed / 100
    ).abs()
    assert (
        (abs_error <= 0.5 + group_rows.allocated_qty.abs() / 2000)
        .eq(group_rows.allocated_qty.notna())
        .all()
    )
    assert group_rows.remaining_qty.equals(
        (group_rows.allocated_qty - group_rows.ordered_qty).clip(lower=0)
    )
    assert values(discover_tables(spark, tmp_path)["incidents"], "rows_changed") == [
        after.changed.sum()
    ]

    before, after = load_before_and_after(
        spark, source, tmp_path, "historical", ["line_id"], CUT_COLUMNS
    )
    products = frame(read_table(spark, source, "dim_product"))
    child_materials = products.material[products.material_parent_cd == parent]
    eligible = before.material.isin(child_materials) & (before.cust_seg_cd == group)
    assert (
        after.changed.sum()
        == (after.changed & eligible).sum()
        == max(eligible.any(), eligible.sum() // 3)
    )
    assert_cut_by(after[after.changed], 0.4, 0.7)


def test_late_week(spark, source, tmp_path):
    jobs.overlay_late_week(spark, source, tmp_path)
    mutable_columns = "fst_actl_ship_dt late_fl_mad_ind"
    before, after = load_before_and_after(
        spark, source, tmp_path, "historical", ["line_id"], mutable_columns
    )
    dc_codes = values(
        read_table(spark, source, "dim_location").where("is_distribution_center"),
        "plnt_cd",
    )
    in_week = before.fst_plan_gi_dt.between("2026-09-07", "2026-09-13")
    busiest_dc = most_common_key(
        before.plnt_cd[in_week & before.plnt_cd.isin(dc_codes)]
    )
    assert after.changed.eq(in_week & (before.plnt_cd == busiest_dc)).all()
    late = after[after.changed]
    assert (
        (late.fst_actl_ship_dt - late.cust_req_delv_dt)
        .dt.days.between(5, 9)
        .eq(late.cust_req_delv_dt.notna())
        .all()
    )
    assert set(late.late_fl_mad_ind) == {"YES"}


def test_explicit_targets_override_defaults(spark, odd):
    tables = read_tables(spark, odd)
    history = tables["historical"]
    locations = tables["dim_location"]
    fill_drop = overlays.fill_drop(
        history, locations, AS_OF, 1, dc="VE35", reassign=False
    )
    assert values(fill_drop.tables["historical"], "line_id", "plnt_cd") == values(
        history, "line_id", "plnt_cd"
    )
    changed_df = fill_drop.tables["historical"].where("changed")
    assert values(changed_df, "plnt_cd") == ["VE35"] * fill_drop.incident.rows_changed
    assert overlays.customer_block(
        tables["shipments"], 1, banner="k1", code="02"
    ).incident.target == ("k1",)
    escalation = overlays.status_escalation(
        tables["vulnerability"], 1, materials=["0011", "absent"]
    )
    assert escalation.incident.target == ("0011",)
    over_allocation = overlays.over_allocation(
        tables["allocation"], history, tables["dim_product"], 1, parent="p2", group=""
    )
    assert over_allocation.incident.target == ("p2", "")
    assert not overlays.late_week(
        history, locations, AS_OF, 1, dc="VA61"
    ).incident.applied


def test_injected_incidents_are_detected_and_appear_in_question_results(
    spark, small, tmp_path
):
    result_df = jobs.apply_incident_overlays(spark, small, tmp_path, strict=True)
    assert values(result_df, "applied", "detected") == [(True, True)] * 5
    assert discover_tables(spark, tmp_path)["incident_checks"].count() == 7
    targets = {
        row.incident.removeprefix("overlay_"): row.target.split(",")
        for row in result_df.collect()
    }

    (last_month,) = fill_rates.historical_fill_rate_by_dc_last_month(
        spark, tmp_path
    ).collect()
    assert [last_month.plnt_cd] == targets[
        "fill_drop"
    ] and last_month.unit_fill_rate_pct < 40
    banner_names = dict(
        values(read_table(spark, small, "shipments"), "key_cust_num", "key_cust_nm")
    )
    most_blocked = open_orders.customers_most_blocked(spark, tmp_path).first()
    assert most_blocked.key_cust_nm == banner_names[targets["customer_block"][0]]
    escalated_materials = values(
        risk_report.yellow_to_red_movers(spark, tmp_path), "material"
    )
    assert set(targets["status_escalation"]) <= set(escalated_materials)
    over_90pct = values(
        availability.customers_over_90pct_allocation(spark, tmp_path),
        "parent_code",
        "customer_group",
    )
    assert tuple(targets["over_allocation"]) in over_90pct
    worst_weeks = values(
        punctuality.late_gi_investigation(spark, tmp_path),
        "plnt_cd",
        "week",
        "on_time_rate_pct",
    )
    assert (*targets["late_week"], day("2026-09-07"), 0.0) in worst_weeks


def test_stored_dataset_is_validated_against_its_incident_log_with_per_check_metrics(
    spark, small, tmp_path
):
    folder = tmp_path / "planted"
    report = {
        row.check_name: row
        for row in jobs.incident_check_report(
            spark, small, folder, strict=True
        ).collect()
    }
    targets = {name: row.target.split(",") for name, row in report.items()}
    fill = filter_by_values(
        jobs.check_fill_drops(spark, folder),
        plnt_cd=targets["fill_drop"][0],
        month="2026-08-01",
    ).first()
    late = filter_by_values(
        jobs.check_late_weeks(spark, folder),
        plnt_cd=targets["late_week"][0],
        week="2026-09-07",
    ).first()
    block = filter_by_values(
        jobs.check_block_spikes(spark, folder),
        key_cust_num=targets["spike"][0],
        delivery_block_cd="01",
    )
    block = block.first()
    allocation_count = report["over_allocated"].slice_rows
    assert {name: row[3:] for name, row in report.items()} == {
        "fill_drop": pytest.approx(
            (fill.lines, fill.slice_fill, fill.overall_fill - 0.1, True)
        ),
        "allocation_driven": (fill.lines, fill.allocation_share, 0.5, True),
        "spike": pytest.approx(
            (block.banner_lines, block.blocked_lines, 0.9 * block.incident_lines, True)
        ),
        "was_yellow": (5, 5, 5, True),
        "is_red": (5, 5, 5, True),
        "over_allocated": (allocation_count, allocation_count, allocation_count, True),
        "late_week": pytest.approx(
            (late.lines, late.slice_on_time, late.overall_on_time - 0.3, True)
        ),
    }

    originals = read_tables(
        spark,
        small,
        ["shipments", "atp_snapshot", "inbound_schedule", *DIMENSION_TABLES],
    )
    unblocked_df = originals["shipments"].where("delivery_block_cd IS NULL")
    write_tables(spark, originals | {"shipments": unblocked_df}, folder)
    recheck_df = jobs.incident_check_report(
        spark, folder, tmp_path / "report", plant=False
    )
    assert (
        values(recheck_df.where("NOT passed"), "check_name") == ["spike"]
        and recheck_df.count() == 7
    )
    with pytest.raises(ChecksFailed, match="check_name=spike"):
        validate_dataset(spark, folder, strict=True)


def test_overlays_are_independent_of_partitioning(spark, tiny):
    tables = read_tables(spark, tiny)
    expected, expected_incidents = overlays.apply_all_overlays(tables, AS_OF, 5)
    actual, actual_incidents = overlays.apply_all_overlays(
        {name: df.repartition(7) for name, df in tables.items()}, AS_OF, 5
    )
    assert expected_incidents == actual_incidents
    for name, df in expected.items():
        assert df.columns == tables[name].columns
        assert_same_rows(df.collect(), actual[name].collect())


@pytest.mark.parametrize("target", ["calm", "absent"])
def test_all_seven_checks_fail_for_target_without_incident(spark, target):
    weeks = Period(day("2026-09-21"), AS_OF)
    line = {
        "plnt_cd": "calm",
        "fst_plan_gi_dt": AS_OF,
        "ordr_qty": 5,
        "delv_qty": 5,
        "late_fl_mad_ind": "NO",
    }
    ratings = [
        {"week_start_date": week, "horizon_offset": 0, "status": "Green"}
        for week in (weeks.start, weeks.end)
    ]
    tables = {
        "historical": table(spark, "historical", [line]),
        "shipments": table(
            spark,
            "shipments",
            [{"key_cust_num": "calm", "delivery_block_cd": "01"}] * 4,
        ),
        "vulnerability": table(spark, "vulnerability", ratings, material="calm"),
        "allocation": table(
            spark,
            "allocation",
            [{"parent_code": "calm", "customer_group": "g", "pct_consumed": 90}],
        ),
    }
    logged_incidents = [
        Incident(record.FILL_DROP, 1, (target,), weeks),
        Incident(
            record.CUSTOMER_BLOCK, 1, (target,), details={"delivery_block_cd": "01"}
        ),
        Incident(record.STATUS_ESCALATION, 1, (target,), weeks),
        Incident(record.OVER_ALLOCATION, 1, (target, "g")),
        Incident(record.LATE_WEEK, 1, (target,), weeks),
    ]
    assert (
        values(check_incidents(spark, tables, logged_incidents), "passed")
        == [False] * 7
    )


def test_incidents_matching_no_rows_are_reported_as_not_applied(
    spark, empty, caplog, tmp_path
):
    result_df = jobs.apply_incident_overlays(spark, empty, tmp_path, strict=True)
    assert (
        values(result_df, "applied", "target", "rows_changed", "detected")
        == [(False, None, 0, None)] * 5
    )
    assert caplog.text.count("matched no rows") == 5
    checks_df = discover_tables(spark, tmp_path)["incident_checks"].drop(
        "incident", "check_name"
    )
    assert values(checks_df) == [(None, 0, None, None, None)] * 7
