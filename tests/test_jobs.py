"""End-to-end tests for job outputs, rerun behaviour and error reporting."""

import math

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import concat, lit

from orderlens import cli
from orderlens.defaults import STOCK_SITES
from orderlens.plans.analyses.stock import pivot_dc_inventory
from orderlens.plans.jobs.builds import refresh_dataset
from orderlens.plans.jobs.history_copies import (
    lane_stratified_sample,
    merge_order_updates,
    merged_history,
)
from orderlens.plans.jobs.loading import import_extracts
from orderlens.plans.jobs.question_set import QUESTIONS, run_question_set
from orderlens.quality.report import ChecksFailed
from orderlens.sources.layouts import DATASET_TABLES, HISTORICAL
from orderlens.sources.layouts.stock_columns import extract_sites
from orderlens.sources.tables import (
    discover_tables,
    read_table,
    read_tables,
    table_names,
    table_path,
    write_table,
)
from orderlens.sql_definitions import sql_definition
from tests.support import (
    actions,
    assert_matches_sql,
    assert_mean,
    assert_same_rows,
    day,
    frame,
    settings,
    shuffled_columns,
    table,
    values,
)


def test_refresh_overwrites_stale_output_and_supports_all_questions(
    spark, tiny, tmp_path
):
    write_table(spark.range(5), tmp_path, "historical")
    with pytest.raises(ChecksFailed, match="historical.*plan_after_order"):
        refresh_dataset(spark, tiny, tmp_path, strict=True)
    assert set(table_names(spark, tmp_path)) == {*DATASET_TABLES, "check_results"}
    first_run = {
        name: df.collect() for name, df in read_tables(spark, tmp_path).items()
    }

    assert_matches_sql(
        refresh_dataset(spark, tiny, tmp_path), sql_definition(refresh_dataset), tiny
    )
    second_run = read_tables(spark, tmp_path)
    for name, rows in first_run.items():
        assert_same_rows(second_run[name].collect(), rows)

    stock_df = pivot_dc_inventory(spark, tiny)
    assert extract_sites(second_run["shipments"].columns) == list(STOCK_SITES)
    assert set(
        values(second_run["shipments"].dropna(subset="total_atp_ea"), *stock_df.columns)
    ) <= set(values(stock_df))
    assert (
        values(run_question_set(spark, tmp_path, strict=True), "error_message")
        == [None] * 33
    )


def test_question_failures_are_isolated_and_empty_results_are_not_errors(
    spark, tiny, tmp_path
):
    source = read_tables(spark, tiny, ["historical"])
    questions = [
        "why_orders_short",
        "cuts_by_reason_last_month",
        "on_time_rate_last_month",
    ]
    options = {"questions": questions, "as_of": day("2020-01-01")}
    run_question_set(spark, tiny, tmp_path, **options)
    status_df = run_question_set(spark, source, tmp_path, **options)
    assert values(status_df, "status", "row_count") == [
        ("empty", 0),
        ("error", None),
        ("ok", 1),
    ]
    assert "shipments" in status_df.where("status = 'error'").first().error_message
    answers = discover_tables(spark, tmp_path / "answers")
    assert sorted(answers) == sorted(questions) and answers[
        "why_orders_short"
    ].columns == ["error_message"]
    with pytest.raises(ChecksFailed, match="1 failed: why_orders_short"):
        run_question_set(spark, source, tmp_path, **options, strict=True)
    with pytest.raises(ValueError, match="unknown questions: nonsense"):
        run_question_set(spark, source, questions=["nonsense", *QUESTIONS])


def test_cli_filters_question_set_by_material_and_banner(spark, tiny, tmp_path):
    material = values(read_table(spark, tiny, "dim_product"), "material")[0]
    banner = values(read_table(spark, tiny, "shipments"), "key_cust_num")[-1]
    options = [
        "--material",
        material,
        "--banner",
        banner,
        "--horizon",
        "1",
        "--until",
        "2026-09-28",
    ]
    questions = [
        "--questions",
        "atp_by_dc_for_sku",
        "open_orders_for_customer",
        "on_time_month_over_month",
    ]
    assert (
        cli.main(
            [
                "run_question_set",
                tiny,
                "--output-dir",
                str(tmp_path),
                *options,
                *questions,
            ]
        )
        == 0
    )
    answers = discover_tables(spark, tmp_path / "answers")
    assert set(values(answers["atp_by_dc_for_sku"], "material")) == {material}
    assert set(values(answers["open_orders_for_customer"], "key_cust_num")) == {banner}
    assert values(answers["on_time_month_over_month"], "month")[-1] == day("2026-09-01")


def test_incremental_merge_matches_full_run_after_history_grows(spark, odd, tmp_path):
    tables = read_tables(spark, odd, ["historical", "order_feed"])
    merge_order_updates(
        spark,
        tables | {"historical": tables["historical"].where("line_id % 2 = 0")},
        tmp_path,
    )
    assert_matches_sql(
        merge_order_updates(spark, tables, tmp_path),
        sql_definition(merge_order_updates),
        odd,
    )
    merged_df = merged_history(spark, tmp_path).read()
    orders = set(values(tables["order_feed"], "line_id", "revision", "sales_doc"))
    assert (
        set(
            values(
                merged_df.where("origin = 'inserted'"),
                "line_id",
                "revision",
                "cust_po_num",
            )
        )
        <= orders
    )
    doc_columns = ("line_id", "cust_po_num", "delv_doc_num")
    assert values(merged_df.where("origin != 'inserted'"), *doc_columns) == values(
        tables["historical"], *doc_columns
    )


def test_merge_is_order_independent_and_idempotent(spark, odd, tmp_path):
    tables = read_tables(spark, odd, ["historical", "order_feed"])
    for predicate in ("revision = 2", "revision = 5", "revision = 1", "true"):
        merged_df = merge_order_updates(
            spark,
            tables | {"order_feed": tables["order_feed"].where(predicate)},
            tmp_path,
        )
    assert_matches_sql(merged_df, sql_definition(merge_order_updates), odd)
    unchanged_df = (
        merged_history(spark, tmp_path)
        .read()
        .where("origin = 'kept'")
        .select(*HISTORICAL.columns)
    )
    assert_same_rows(
        unchanged_df.collect(),
        tables["historical"]
        .join(tables["order_feed"], "line_id", "left_anti")
        .collect(),
    )


def test_updated_line_retains_valid_attributes_and_clears_stale_ones(spark, tmp_path):
    product = {"material": "m", "matl_desc": "Soap", "ordr_qty": 10, "ordr_val": 30}
    history = table(
        spark,
        "historical",
        [{}, {}],
        plnt_cd="D",
        plnt_nm="Depot",
        delv_doc_num="77",
        **product,
    )
    updates = [{"material": "m", "plnt_cd": "E"}, {"material": "other", "plnt_cd": "D"}]
    for revision, quantity in ((2, 7), (3, 4), (1, 99)):
        feed = table(
            spark, "order_feed", updates, revision=revision, order_qty=quantity
        )
        merge_order_updates(
            spark, {"historical": history, "order_feed": feed}, tmp_path
        )
    columns = (
        "line_id",
        "origin",
        "revision",
        "matl_desc",
        "ordr_val",
        "plnt_nm",
        "delv_doc_num",
    )
    assert values(merged_history(spark, tmp_path).read(), *columns) == [
        (1, "updated", 3, "Soap", 12.0, None, "77"),
        (2, "updated", 3, None, None, "Depot", "77"),
    ]


def test_merge_preserves_extra_columns_and_rerun_shuffles_no_payload_columns(
    spark, tmp_path
):
    extra_columns = {
        name: concat(lit(name), "line_id")
        for name in ("sales rep", "remark", "list_price", "batch")
    }
    history = table(spark, "historical", [{}, {}, {}, {}]).withColumns(extra_columns)
    feed = table(
        spark, "order_feed", [{"line_id": line_id} for line_id in (2, 3, 9)], revision=1
    )
    source = {"historical": history, "order_feed": feed}
    merge_order_updates(
        spark, source | {"historical": history.where("line_id < 3")}, tmp_path
    )
    merge_order_updates(spark, source, tmp_path)
    merged_df = merged_history(spark, tmp_path).read()
    origins = {1: "kept", 2: "updated", 3: "updated", 4: "kept"}
    assert values(
        merged_df,
        "line_id",
        "origin",
        "sales rep",
        "remark",
        "list_price",
        "source_batch",
    ) == [
        *(
            (line_id, origin, *(f"{name}{line_id}" for name in extra_columns))
            for line_id, origin in origins.items()
        ),
        (9, "inserted", None, None, None, None),
    ]

    last_batch = merged_history(spark, tmp_path).last_batch()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), actions(
        spark
    ) as plans:
        merge_order_updates(spark, source, tmp_path)
    shuffles = [columns for plan in plans for columns in shuffled_columns(plan)]
    assert set().union(*shuffles) & {*merged_df.columns, *feed.columns} == {
        "line_id",
        "origin",
        "revision",
    }
    assert merged_history(spark, tmp_path).last_batch() == last_batch


def test_stratified_sample_covers_lanes_proportionally_with_unmodified_rows(
    spark, small, tmp_path
):
    history = read_table(spark, small, "historical")
    sample_df = lane_stratified_sample(spark, small, tmp_path)
    lane_counts = values(history.groupBy("cust_seg_cd", "plnt_cd").count())
    expected = [
        (*lane, size / math.ceil(size / 15), math.ceil(size / 15))
        for *lane, size in lane_counts
    ]
    assert (
        values(sample_df.groupBy("cust_seg_cd", "plnt_cd", "weight").count())
        == expected
    )

    stored_df = discover_tables(spark, tmp_path)["historical"].drop("weight")
    assert stored_df.exceptAll(history).isEmpty()
    assert_mean(
        frame(stored_df).pgi_fisc_yr_nbr == 2026,
        (frame(history).pgi_fisc_yr_nbr == 2026).mean(),
    )


def test_imports_extracts_written_by_pandas(spark, tiny, tmp_path):
    originals = read_tables(spark, tiny, ["shipments", "allocation", "dim_location"])
    extracts = {
        name: frame(df.drop("line_id", "lane_leads")) for name, df in originals.items()
    }
    (tmp_path / "extracts").mkdir()
    for name, df in extracts.items():
        nanosecond_df = df.astype(
            dict.fromkeys(df.select_dtypes("datetime"), "datetime64[ns]")
        )
        nanosecond_df.assign(note="x").rename(columns=str.title).to_parquet(
            table_path(tmp_path / "extracts", name)
        )

    report = import_extracts(spark, tmp_path / "extracts", tmp_path / "dataset")
    assert values(report, "added_columns") == ["", "lane_leads", "line_id"]
    assert values(report, "dropped_columns") == ["note"] * 3
    imported = read_tables(spark, tmp_path / "dataset", originals)
    for name, df in originals.items():
        assert imported[name].dtypes == df.dtypes
        assert values(imported[name], *extracts[name]) == values(df, *extracts[name])
    assert len(set(values(imported["shipments"], "line_id"))) == len(
        extracts["shipments"]
    )
    assert (
        SparkSession.getActiveSession().conf.get("spark.sql.session.timeZone") != "UTC"
    )


def test_cli_forwards_options_and_exit_code_reflects_job_result(
    spark, tiny, tmp_path, capsys
):
    assert cli.main(["on_time_month_over_month", tiny, "--as-of", "2026-03-15"]) == 0
    assert "2026-02-01" in capsys.readouterr().out
    assert cli.main(["validate_dataset", tiny, "--output-dir", str(tmp_path)]) == 1
    assert table_names(spark, tmp_path) == ["check_results"]
    with pytest.raises(SystemExit):
        cli.main(["validate_dataset", tiny, "--seed", "1"])
    assert "does not take seed" in capsys.readouterr().err


def test_cli_writes_read_only_job_result_and_accepts_synthesis_settings(
    spark, tiny, tmp_path
):
    options = [
        "--output-dir",
        str(tmp_path),
        "--seed",
        "1",
        "--set",
        "secondary_reason_rate=1",
        "as_of=2026-01-05",
    ]
    assert cli.main(["synthesize_cut_reasons", tiny, *options]) == 0
    reasons = values(
        discover_tables(spark, tmp_path)["synthesize_cut_reasons"], "cut_rsn_seco_cd"
    )
    assert reasons and all(reasons)
