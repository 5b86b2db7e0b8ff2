"""Jobs that write a full dataset reuse results from earlier passes instead of rescanning tables."""

import re
from functools import partial

from orderlens.functions.dates import Period
from orderlens.incidents.checks import check_incidents
from orderlens.incidents.record import FILL_DROP, LATE_WEEK, Incident
from orderlens.plans.jobs.synthesis import synthesize_dataset
from orderlens.quality.keys import count_unknown_keys
from orderlens.quality.suites import write_and_check
from orderlens.sources.layouts import FACT_TABLES
from orderlens.sources.tables import write_table
from tests.support import actions, day, physical_plan, settings, table, values

FULL_PATH_SETTINGS = {"spark.sql.maxMetadataStringLength": 1000}


def count_scanning_actions(plans: list[str], path_suffix: str) -> int:
    """Count the actions whose plan scans a path ending in ``path_suffix``."""
    return sum(
        bool(re.search(rf"Location: .*{re.escape(path_suffix)}]", plan))
        for plan in plans
    )


def test_synthesis_reuses_row_counts_and_key_checks_and_searches_each_target_once(
    spark, tmp_path
):
    products = [
        {"material": f"m{i}", "material_parent_cd": f"p{i % 3}"} for i in range(20)
    ]
    dimensions = {
        "dim_product": table(
            spark, "dim_product", products, material_desc="Soap", list_price=2.0
        ),
        "dim_customer": table(
            spark,
            "dim_customer",
            [{"ship_to_num": "c", "cust_seg_cd": "s", "key_cust_num": "k"}],
        ),
        "dim_location": table(
            spark,
            "dim_location",
            [{"plnt_cd": "A"}, {"plnt_cd": "B"}],
            is_distribution_center=True,
        ),
    }
    with settings(spark, FULL_PATH_SETTINGS), actions(spark) as plans:
        summary = synthesize_dataset(spark, dimensions, tmp_path, sites=[])
    counts = {name: tuple(metrics) for name, *metrics in values(summary)}
    assert [counts[name] for name in FACT_TABLES] == [
        (row_count, 0) for row_count in (200, 2000, 540, 2340, 40, 560)
    ]
    assert [
        count_scanning_actions(plans, f"/{name}.parquet") for name in FACT_TABLES
    ] == [3, 3, 2, 2, 1, 1]
    assert count_scanning_actions(plans, "/outline.parquet") == 3
    assert not any(
        "InMemoryTableScan" in plan
        for plan in plans
        if "atp_eaches" in plan or "inbound_qty_cases" in plan
    )


def test_reusing_check_results_gives_same_key_counts_for_null_unknown_duplicate_and_empty_inputs(
    spark, tmp_path
):
    rows_by_table = {
        "dim_product": 2 * [{"material": "m", "material_parent_cd": "p"}]
        + [{"material": None}],
        "dim_customer": 2 * [{"ship_to_num": "c", "cust_seg_cd": "s"}],
        "dim_location": 2 * [{"plnt_cd": "A"}],
        # A key that only matches a different dimension column still counts as unknown.
        "shipments": [
            {"material": "m", "shpt": "p"},
            {"material": "m", "shpt": "A", "matl_parnt_cd": "p"},
        ],
        "historical": [
            {"material": "x", "plnt_cd": "x"},
            {"ship_to_cust_num": ""},
            {"material": "m"},
            {},
        ],
        "allocation": 3 * [{"parent_code": "p", "customer_group": "S"}],
        "vulnerability": [{"material": None}, {"material": "m"}],
        "atp_snapshot": [],
        "inbound_schedule": 3 * [{"material": "m", "dc": "A"}],
    }
    unknown_counts = {"shipments": 1, "historical": 2, "allocation": 3}
    tables = {name: table(spark, name, rows) for name, rows in rows_by_table.items()}
    outputs, _, results = write_and_check(
        tables, partial(write_table, folder=tmp_path), with_rows_read=True
    )
    expected = sorted(
        (name, len(rows), unknown_counts.get(name, 0))
        for name, rows in rows_by_table.items()
    )
    assert (
        values(count_unknown_keys(outputs, results.collect()))
        == values(count_unknown_keys(outputs))
        == expected
    )


def test_batched_incident_checks_share_one_history_scan_and_match_individual_results(
    spark, tmp_path
):
    lines = [
        {
            "plnt_cd": site,
            "fst_plan_gi_dt": planned_date,
            "late_fl_mad_ind": late_flag,
            "delv_qty": delivered_qty,
        }
        for site in ("A", "B", None)
        for copies, planned_date in enumerate(
            ("2026-07-31", "2026-08-01", "2026-08-31", "2026-09-01", None), start=1
        )
        for late_flag, delivered_qty in [
            ("NO", 10.0),
            (None, None),
            *copies * [("YES", 2.0)],
        ]
    ]
    tables = {
        "historical": write_table(
            table(spark, "historical", lines, ordr_qty=10.0), tmp_path, "historical"
        )
    }
    incidents = [
        Incident(FILL_DROP, 1, ("A",), Period(day("2026-08-01"), day("2026-08-31"))),
        Incident(LATE_WEEK, 1, ("B",), Period(day("2026-08-31"), day("2026-09-06"))),
    ]
    with settings(spark, FULL_PATH_SETTINGS), actions(spark) as plans:
        batched_df = check_incidents(spark, tables, incidents)
    assert count_scanning_actions(
        plans, "/historical.parquet"
    ) == 1 and "FileScan" not in physical_plan(batched_df)
    assert values(batched_df) == [
        row
        for inc in incidents
        for row in values(check_incidents(spark, tables, [inc]))
    ]
