"""Tests that each entry point with a SQL definition returns the same columns, types and rows as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from orderlens.entry_points import discover_entry_points
from orderlens.sql_definitions import sql_definition
from tests.support import assert_matches_sql, thorough

ENTRY_POINTS = discover_entry_points()
ENTRY_POINTS_WITH_SQL = [
    name for name, entry_point in ENTRY_POINTS.items() if sql_definition(entry_point)
]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, small, odd, sparse, empty
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single comparison leaves most cores idle."""
    folders = {"small": small, "odd": odd, "sparse": sparse, "empty": empty}

    def compare_with_sql(name: str, tables: str) -> int:
        entry_point = ENTRY_POINTS[name]
        return assert_matches_sql(
            entry_point(spark, folders[tables]),
            sql_definition(entry_point),
            folders[tables],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "odd", *thorough("sparse", "empty")])
@pytest.mark.parametrize("name", ENTRY_POINTS_WITH_SQL)
def test_result_matches_sql_definition(comparisons, name, tables):
    row_count = comparisons[name, tables].result()
    assert row_count > 0 or tables in ("sparse", "empty")


def test_only_randomized_approximate_ml_and_catalog_entry_points_lack_sql():
    no_sql = {
        name
        for name in ENTRY_POINTS.keys() - ENTRY_POINTS_WITH_SQL
        if not name.startswith(("synthesize_", "overlay_"))
    }
    assert no_sql == {
        "apply_incident_overlays",
        "incident_check_report",
        "expand_hierarchies",
        "lane_stratified_sample",
        "cut_reach_estimate",
        "etd_model",
        "late_shipment_model",
        "cut_risk_model",
        "publish_catalog_tables",
        "export_dataset_files",
        "build_data_dictionary",
    }
