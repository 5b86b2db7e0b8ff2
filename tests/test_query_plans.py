"""Physical plan properties that queries need in order to scale to large tables."""

import io
import re
import threading
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from orderlens.entry_points import discover_entry_points, parameters
from orderlens.plans.analyses import master_data, service
from orderlens.plans.questions import fill_rates, open_orders
from orderlens.quality.suites import check_table
from orderlens.sources import tables
from orderlens.sources.layouts import DIMENSION_TABLES
from orderlens.sources.tables import read_ratings, read_tables
from orderlens.synthesis.dataset import generate_facts
from orderlens.synthesis.settings import DEFAULT_SETTINGS
from tests.support import physical_plan, settings, shuffled_columns, run_concurrently

# Entry points that materialize no intermediate output, so their result exposes the full query plan.
LAZY_QUERIES = {
    name: query
    for name, query in discover_entry_points().items()
    if "output_dir" not in parameters(query)
    or re.match("synthesize_(?!dataset)|expand_", name)
}
WRITE_JOBS = {
    name: job
    for name, job in discover_entry_points().items()
    if re.fullmatch(
        r"build_(?!data_dictionary).*|(overlay|derive|calibrate)_.*|.*_(model|trace|coherence)",
        name,
    )
}


@pytest.fixture(scope="module")
def plan_of(spark, tiny):
    """Return a lookup for the physical plans of a query or of a job's writes, with auto-broadcast disabled."""
    thread_state = threading.local()
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        thread_state.plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def capture_plans(query) -> str:
        thread_state.plans = []
        df = query(spark, tiny)
        return "\n".join(
            thread_state.plans
            if query in WRITE_JOBS.values()
            else [*thread_state.plans, physical_plan(df)]
        )

    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with settings(spark, overrides), pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        # Run each job's writes on the job's own thread so their plans are attributed to it.
        patch.setattr(
            tables,
            "run_concurrently",
            lambda _, actions: {key: run() for key, run in actions.items()},
        )
        futures = run_concurrently(capture_plans, (WRITE_JOBS | LAZY_QUERIES).values())
    return lambda query: futures[query].result()


def assert_plan_scales(plan: str) -> None:
    assert "Scan" in plan
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow|BroadcastExchange",
        plan,
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def exchanged_columns(df: DataFrame) -> list[set[str]]:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return shuffled_columns(stdout.getvalue())


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_query_plans_avoid_cross_joins_python_udfs_single_partition_sorts_and_forced_broadcasts(
    plan_of, name
):
    assert_plan_scales(plan_of(LAZY_QUERIES[name]))


@pytest.mark.parametrize("name", WRITE_JOBS)
def test_write_plans_avoid_cross_joins_python_udfs_single_partition_sorts_and_forced_broadcasts(
    plan_of, name
):
    assert_plan_scales(plan_of(WRITE_JOBS[name]))


@pytest.mark.parametrize(
    "name",
    [
        "check_fill_drops",
        "check_late_weeks",
        "cancellation_rate_by_reason_this_year",
        "block_rate_by_code",
    ],
)
def test_share_of_total_uses_single_scan(plan_of, name):
    assert plan_of(LAZY_QUERIES[name]).count("FileScan") == 1


def test_atp_snapshot_checks_do_not_shuffle_snapshot_rows(spark, tiny):
    results = check_table(
        read_tables(spark, tiny, ["atp_snapshot", *DIMENSION_TABLES]), "atp_snapshot"
    )
    shuffles = exchanged_columns(results)
    assert shuffles and not any(
        columns & {"material", "atp_cases"} for columns in shuffles
    )


def test_synthetic_line_shuffles_exclude_weekly_series(spark, tiny):
    dimensions = read_tables(spark, tiny, DIMENSION_TABLES).values()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        history = generate_facts(
            *dimensions, read_ratings(spark, tiny), None, DEFAULT_SETTINGS
        )["historical"]
        line_shuffles = [
            cols for cols in exchanged_columns(history) if "line_id" in cols
        ]
    assert len(line_shuffles) == 3 and not any(
        cols & {"risk_by_week", "rationed_weeks"} for cols in line_shuffles
    )


def test_synthetic_history_shuffles_only_ids_and_dates_when_dimensions_are_small(
    spark, tiny
):
    dimensions = read_tables(spark, tiny, DIMENSION_TABLES).values()
    history = generate_facts(
        *dimensions, read_ratings(spark, tiny), None, DEFAULT_SETTINGS
    )["historical"]
    assert exchanged_columns(history) == [{"line_id", "order_date"}]


def test_date_and_eligibility_filters_are_pushed_down_and_columns_are_pruned(plan_of):
    plan = plan_of(fill_rates.historical_fill_rate_by_dc_last_month)
    for pushed_filter in (
        "GreaterThanOrEqual(fst_plan_gi_dt,2026-08-01)",
        "EqualTo(cancelled_fl,NO)",
    ):
        assert pushed_filter in plan
    assert re.search("ReadSchema: struct<(.*)>", plan)[1].count(":") == 7


@pytest.mark.parametrize(
    "query", [open_orders.open_orders_for_customer, master_data.enrich_order_lines]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_of(query))


def test_product_hierarchy_preaggregates_before_rollup(plan_of):
    plan = plan_of(service.product_hierarchy_service)
    assert "Exchange" in plan[plan.index("Expand") :]


def test_full_width_synthesis_codegen_stays_under_jit_method_size_limit(
    spark, tiny, capsys
):
    dimensions = read_tables(spark, tiny, DIMENSION_TABLES).values()
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        for name, df in generate_facts(
            *dimensions, read_ratings(spark, tiny), None, DEFAULT_SETTINGS
        ).items():
            df.explain("codegen")
            assert (
                max(
                    map(
                        int,
                        re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out),
                    )
                )
                < 8000
            ), name
