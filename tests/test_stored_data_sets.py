"""Tests that built and synthetic datasets retain all columns in downstream jobs and are clustered by date on disk."""

from pathlib import Path

import pyarrow.dataset
import pytest
from pyspark.sql.functions import lit

from orderlens.defaults import AS_OF
from orderlens.functions.dates import Period, last_month
from orderlens.operators.dimensions import resolve_stock_sites
from orderlens.operators.inventory import with_site_stock
from orderlens.plans.analyses.stock import reconcile_line_inventory
from orderlens.plans.jobs import (
    builds,
    history_copies,
    incidents,
    publishing,
    synthesis,
    validation,
)
from orderlens.sources.catalog import read_release_tables
from orderlens.sources.layouts import DATASET_TABLES, LAYOUTS
from orderlens.sources.layouts.stock_columns import StockColumn, extract_sites
from orderlens.sources.months import list_month_partitions
from orderlens.sources.tables import (
    read_table,
    read_tables,
    row_counts,
    resolve_table_path,
    table_names,
)
from orderlens.synthesis.settings import Volume
from tests.support import frame, run_concurrently, table, thorough, values

# Site codes that differ only in case or contain non-alphanumeric characters.
RENAMED_SITES = {"VA27": "VA-27", "VE35": "va14", "XO52": "TOTAL"}
SITES = ["TOTAL", "VA-27", "VA14", "va14"]

FLAT_COPIES = [history_copies.lane_stratified_sample]
COPYING_JOBS = [
    *FLAT_COPIES,
    publishing.export_dataset_files,
    incidents.apply_incident_overlays,
    incidents.overlay_late_week,
    validation.quarantine_invalid_history,
]


def stored_columns(spark, folder, name) -> list[str]:
    return pyarrow.dataset.dataset(resolve_table_path(spark, folder, name)).schema.names


@pytest.fixture(scope="module")
def feeds(spark, tiny):
    tables = {
        name: df.replace(RENAMED_SITES)
        for name, df in read_tables(spark, tiny, LAYOUTS).items()
    }
    return tables | {
        "dim_customer": tables["dim_customer"].withColumn("own_note", lit("kept"))
    }


@pytest.fixture(scope="module")
def built(spark, feeds, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("built")
    builds.refresh_dataset(spark, feeds, folder)
    return folder


@pytest.fixture(scope="module")
def synthetic(spark, feeds, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("synthetic")
    synthesis.synthesize_dataset(spark, feeds, folder, volume=Volume(300, 3000))
    return folder


@pytest.mark.parametrize("kind", ["built", "synthetic"])
def test_stock_columns_exist_per_site_and_sum_to_total(spark, request, kind):
    folder = request.getfixturevalue(kind)
    orders_pdf = frame(
        read_table(spark, folder, "shipments").dropna(subset="total_atp_ea")
    )
    assert (
        list(orders_pdf.columns) == stored_columns(spark, folder, "shipments")
        and extract_sites(orders_pdf.columns) == SITES
    )
    assert (
        len(orders_pdf.columns)
        == len(LAYOUTS["shipments"].columns) + 8 * len(SITES) + 3
    )
    site_atp_pdf = orders_pdf[[StockColumn(site, "atp", "ea").name for site in SITES]]
    assert (site_atp_pdf.sum() > 0).all() and site_atp_pdf.sum(axis=1).equals(
        orders_pdf.total_atp_ea
    )
    assert sorted(set(values(reconcile_line_inventory(spark, folder), "dc"))) == SITES


def test_resolve_stock_sites_has_no_limit_and_accepts_explicit_sites(spark):
    sites = [{"plnt_cd": f"S{i}"} for i in range(501)]
    locations_df = table(spark, "dim_location", sites, is_distribution_center=True)
    assert len(resolve_stock_sites(locations_df)) == 501 and resolve_stock_sites(
        locations_df, ["S7", "S7"]
    ) == ["S7"]


@pytest.mark.thorough
def test_stock_columns_can_be_planned_for_hundreds_of_sites(spark):
    sites = [f"S{i}" for i in range(501)]
    assert (
        extract_sites(
            with_site_stock(
                table(spark, "dim_product"), table(spark, "stock_lots"), sites
            ).columns
        )
        == sites
    )


@pytest.mark.parametrize("kind", ["built", "synthetic"])
def test_date_clustering_allows_proportional_data_skipping(spark, request, kind):
    periods = {
        "historical": ("fst_plan_gi_dt", last_month(AS_OF)),
        "allocation": ("calendar_dt", Period(AS_OF, AS_OF)),
        "vulnerability": ("week_start_date", Period(AS_OF, AS_OF)),
    }
    for name, (date_column, period) in periods.items():
        files = list(
            pyarrow.dataset.dataset(
                resolve_table_path(spark, request.getfixturevalue(kind), name)
            ).get_fragments()
        )
        in_period = (pyarrow.dataset.field(date_column) >= period.start) & (
            pyarrow.dataset.field(date_column) <= period.end
        )
        row_group_stats = [
            row_group.statistics.get(date_column)
            for file in files
            for row_group in file.row_groups
        ]
        matching = [
            stats
            for stats in row_group_stats
            if stats and stats["min"] <= period.end and stats["max"] >= period.start
        ]
        selectivity = sum(file.count_rows(in_period) for file in files) / sum(
            file.count_rows() for file in files
        )
        assert 0 < len(matching) <= selectivity * len(files) + 2 < len(files), name


def test_failed_refresh_preserves_existing_tables(spark, feeds, built, monkeypatch):
    def simulate_failure(*_):
        raise RuntimeError("a stop that is made up for the test")

    def get_table_files() -> dict[str, set[str]]:
        return {
            name: set(df.inputFiles()) for name, df in read_tables(spark, built).items()
        }

    files_before = get_table_files()
    monkeypatch.setattr(builds, "store_outcomes", simulate_failure)
    with pytest.raises(RuntimeError, match="made up"):
        builds.refresh_dataset(
            spark, {name: df.limit(0) for name, df in feeds.items()}, built
        )
    assert get_table_files() == files_before and all(
        values(row_counts(read_tables(spark, built)), "row_count")
    )


@pytest.mark.parametrize("kind", ["built", *thorough("synthetic")])
def test_copy_jobs_preserve_stored_columns(spark, request, tmp_path, kind):
    folder = request.getfixturevalue(kind)
    for job, future in run_concurrently(
        lambda job: job(spark, folder, tmp_path / job.__name__), COPYING_JOBS
    ).items():
        future.result()
        output_dir = tmp_path / job.__name__
        assert "outcome" in stored_columns(
            spark, output_dir, "historical"
        ), job.__name__
        is_partitioned_by_month = bool(
            list_month_partitions(
                spark, resolve_table_path(spark, output_dir, "historical")
            )
        )
        assert is_partitioned_by_month == (job not in FLAT_COPIES), job.__name__
        for name in set(table_names(spark, output_dir)) & set(DATASET_TABLES):
            columns = stored_columns(spark, folder, name)
            assert (
                stored_columns(spark, output_dir, name)[: len(columns)] == columns
            ), job.__name__


@pytest.mark.parametrize("kind", ["built", *thorough("synthetic")])
def test_release_preserves_columns_and_is_stored_in_warehouse_dir(spark, request, kind):
    folder = request.getfixturevalue(kind)
    publishing.publish_catalog_tables(spark, folder, namespace=kind)
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    assert "own_note" in stored_columns(spark, folder, "dim_customer")
    for name, df in read_release_tables(spark, kind).items():
        assert df.columns == stored_columns(spark, folder, name)
        assert all(warehouse_dir in file for file in df.inputFiles())
