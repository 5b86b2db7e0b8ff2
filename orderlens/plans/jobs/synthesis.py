"""Jobs that generate synthetic load-test tables from the caller's dimensions, individually or as a full dataset.

Individual tables are driven by the planners' ratings and evaluated lazily. If ``output_dir`` is given, the table is
also written with all of its columns. The same ``settings`` produce the same rows, regardless of input partitioning.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.measures import is_cut
from orderlens.incidents.checks import check_incidents
from orderlens.incidents.overlays import HISTORY_PROJECTION_COLUMNS, apply_all_overlays
from orderlens.incidents.record import write_with_incidents
from orderlens.operators.allocation import ROW_KEY, flag_allocation_weeks
from orderlens.operators.dimensions import resolve_stock_sites
from orderlens.operators.inventory import build_stock_points
from orderlens.quality.keys import count_unknown_keys
from orderlens.quality.report import report_failures, store_outcomes
from orderlens.quality.suites import write_and_check
from orderlens.session import run_concurrently
from orderlens.sources.csv_files import write_csv
from orderlens.sources.folders import PathLike
from orderlens.sources.layouts import (
    DATASET_TABLES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIMENSION_TABLES,
)
from orderlens.sources.manifests import new_version
from orderlens.sources.months import with_month_partitioning
from orderlens.sources.tables import (
    Source,
    resolve_output_folder,
    pin_source,
    read_history,
    read_ratings,
    read_table,
    read_tables,
    read_whole_tables,
    create_small_df,
    write_table,
    write_tables,
)
from orderlens.sources.workspace import cached, scratch_folder
from orderlens.synthesis.dataset import generate_facts
from orderlens.synthesis.hierarchies import (
    derive_accounts,
    expand_accounts,
    expand_families,
    derive_families,
)
from orderlens.synthesis.history import (
    draw_cut_reasons,
    generate_history,
    generate_history_lines,
    with_weekly_series,
)
from orderlens.synthesis.order_book import (
    as_order_book,
    generate_open_lines,
    with_current_risk,
)
from orderlens.synthesis.populations import Catalog
from orderlens.synthesis.risk import SCORES, generate_ratings, generate_risk_report
from orderlens.synthesis.settings import DEFAULT_SETTINGS, Settings, Volume
from orderlens.synthesis.supply import (
    generate_allocation,
    generate_inventory_tables,
    generate_receipts,
    generate_allocation_runs,
    generate_stock,
    with_valid_pack_sizes,
)

# Generated lines reference customers and products in random order, which Snappy compresses poorly.
_CODEC = "zstd"


def _write_outputs(
    spark: SparkSession, source: Source, output_dir: PathLike, **tables: DataFrame
) -> None:
    write_tables(
        spark, tables, resolve_output_folder(spark, source, output_dir, "synthesis")
    )


def synthesize_open_orders(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    lines: int | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Generate ``lines`` open order lines (default: 10 per product) with delays and cuts driven by supply risk."""
    source = pin_source(spark, source)
    products_df, customers_df, locations_df = read_tables(
        spark, source, DIMENSION_TABLES
    ).values()
    catalog = Catalog.of(
        with_current_risk(products_df, read_ratings(spark, source)),
        customers_df,
        locations_df,
    )
    line_count = (
        Volume.for_catalog(catalog.products.size).open_lines if lines is None else lines
    )
    open_lines_df = generate_open_lines(catalog, line_count, settings)
    if output_dir is not None:
        _write_outputs(
            spark,
            source,
            output_dir,
            shipments=as_order_book(
                open_lines_df, line_count, resolve_stock_sites(locations_df), settings
            ),
        )
    return open_lines_df.selectExpr(
        "line_id",
        "material",
        "ship_to_num",
        "plnt_cd AS shpt",
        "order_date AS created_on",
        "mad_date",
        "gi_date",
        "req_dlv_dt",
        "order_qty AS order_quantity",
        "confirmed_qty",
        "delivery_block_cd",
        "billing_block_cd",
        "credit_block_cd",
    )


def synthesize_order_history(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    lines: int | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Generate ``lines`` history lines (default: 100 per product) with per-lane lead times and risk-driven cuts."""
    source = pin_source(spark, source)
    products_df, customers_df, locations_df = read_tables(
        spark, source, DIMENSION_TABLES
    ).values()
    catalog = Catalog.of(
        with_weekly_series(products_df, read_ratings(spark, source)),
        customers_df,
        locations_df,
    )
    line_count = (
        Volume.for_catalog(catalog.products.size).history_lines
        if lines is None
        else lines
    )
    if output_dir is not None:
        _write_outputs(
            spark,
            source,
            output_dir,
            historical=with_month_partitioning(
                generate_history(catalog, line_count, settings)
            ),
        )
    return generate_history_lines(catalog, line_count, settings).selectExpr(
        "line_id",
        "material",
        "ship_to_num",
        "plnt_cd",
        "order_date",
        "fst_plan_gi_dt",
        "fst_actl_ship_dt",
        "order_type_cd AS ordr_type_cd",
        "outcome",
        "order_qty AS ordr_qty",
        "delv_qty",
    )


def synthesize_allocation(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Generate a dense allocation table in which rationing and consumption increase with product family risk."""
    source = pin_source(spark, source)
    products_df, customers_df = read_tables(
        spark, source, ["dim_product", "dim_customer"]
    ).values()
    allocation_df = generate_allocation(
        generate_allocation_runs(products_df, read_ratings(spark, source), settings),
        customers_df,
        settings,
    )
    if output_dir is not None:
        _write_outputs(spark, source, output_dir, allocation=allocation_df)
    return allocation_df.select(
        *ROW_KEY,
        "alloc_status",
        "kc",
        "ordered_qty",
        "allocated_qty",
        "remaining_qty",
        "pct_consumed",
    )


def synthesize_vulnerability(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Generate a risk report with stock cover and scores sampled around each material's weekly rating."""
    source = pin_source(spark, source)
    risk_report_df = generate_risk_report(
        read_table(spark, source, "dim_product"), read_ratings(spark, source), settings
    )
    if output_dir is not None:
        _write_outputs(spark, source, output_dir, vulnerability=risk_report_df)
    return risk_report_df.select(
        "material",
        "week_start_date",
        "horizon_offset",
        "risk_index",
        "single_source_flag",
        *SCORES,
    )


def synthesize_inventory(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stock and weekly receipts for every material and distribution centre, thinner where supply risk is high."""
    source = pin_source(spark, source)
    products_df, locations_df = read_tables(
        spark, source, ["dim_product", "dim_location"]
    ).values()
    stock_points_df = build_stock_points(
        with_valid_pack_sizes(products_df), locations_df, read_ratings(spark, source)
    )
    if output_dir is not None:
        _write_outputs(
            spark,
            source,
            output_dir,
            **generate_inventory_tables(stock_points_df, settings),
        )
    inventory_df = generate_receipts(
        generate_stock(stock_points_df, settings), settings
    )
    return inventory_df.select(
        "material", "dc", "inbound_week", "atp_eaches", "atp_cases", "inbound_qty_cases"
    )


def synthesize_cut_reasons(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Generate reasons for historical supply cuts, biased towards allocation in weeks the family was on allocation."""
    source = pin_source(spark, source)
    cuts_df = (
        read_history(spark, source)
        .filter(is_cut())
        .filter("cancelled_fl = 'NO' AND rjctn_rsn_prim_cd IS NULL")
    )
    allocation_df, products_df = read_tables(
        spark, source, ["allocation", "dim_product"]
    ).values()
    flagged_df = flag_allocation_weeks(cuts_df, products_df, allocation_df)
    primary_reason, secondary_reason = draw_cut_reasons(settings)
    reason_columns = primary_reason.alias("cut_rsn_prim_cd"), secondary_reason.alias(
        "cut_rsn_seco_cd"
    )
    return flagged_df.select("line_id", "parent_on_allocation", *reason_columns)


def expand_hierarchies(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Generate synthetic variants per product family and ship-tos per sold-to account, and return their union.

    If ``output_dir`` is given, writes the three dimension tables for use as the source of ``synthesize_dataset``.
    """
    source = pin_source(spark, source)
    variants_df = expand_families(
        derive_families(read_table(spark, source, "dim_product")), settings
    )
    ship_tos_df = expand_accounts(
        derive_accounts(read_table(spark, source, "dim_customer")), settings
    )
    if output_dir is not None:
        products_df = variants_df.to(DIM_PRODUCT.schema)
        customers_df = ship_tos_df.to(DIM_CUSTOMER.schema)
        (locations_df,) = read_whole_tables(spark, source, ["dim_location"]).values()
        _write_outputs(
            spark,
            source,
            output_dir,
            dim_product=products_df,
            dim_customer=customers_df,
            dim_location=locations_df,
        )
    variants_df = variants_df.selectExpr(
        "'product' AS hierarchy",
        "material_parent_cd AS parent_key",
        "child_number",
        "material AS child_code",
        "material_desc AS child_name",
        "list_price",
        "npi_ind",
        "each_upc",
        "case_upc",
    )
    ship_tos_df = ship_tos_df.selectExpr(
        "'customer' AS hierarchy",
        "sold_to_pt AS parent_key",
        "child_number",
        "ship_to_num AS child_code",
        "ship_to_nm AS child_name",
    )
    return variants_df.unionByName(ship_tos_df, allowMissingColumns=True)


def synthesize_dataset(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    volume: Volume | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    sites: Sequence[str] | None = None,
    with_incidents: bool = True,
    with_csv: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Write a full synthetic dataset from the source's dimensions, using the same risk ratings for all six fact tables.

    The five incidents are injected unless disabled, and the structural and incident checks run on the written data.
    Returns each table's ``row_count`` and its number of rows with keys missing from the dimensions. The order book has
    stock columns for ``sites``, which defaults to all distribution centres. The Parquet tables atomically replace the
    previous version in the output folder.
    """
    folder = resolve_output_folder(spark, source, output_dir, "dataset")
    dimensions = read_whole_tables(spark, source, DIMENSION_TABLES)
    with (
        new_version(spark, folder) as draft_dir,
        scratch_folder(spark, "synthesis") as scratch_dir,
        cached(generate_ratings(dimensions["dim_product"], settings)) as ratings_df,
    ):
        generated_tables = (
            generate_facts(*dimensions.values(), ratings_df, volume, settings, sites)
            | dimensions
        )
        modified_tables, incidents = {}, []
        if with_incidents:
            # Three incidents filter the history on a few columns that are expensive to generate, so materialise those.
            # The other tables are filtered on their keys, which are cheaper to recompute.
            history_projection_df = write_table(
                generated_tables["historical"].select(*HISTORY_PROJECTION_COLUMNS),
                scratch_dir,
                "outline",
                _CODEC,
            )
            modified_tables, incidents = apply_all_overlays(
                generated_tables, settings.as_of, settings.seed, history_projection_df
            )
        generated_tables |= modified_tables
        generated_tables["historical"] = with_month_partitioning(
            generated_tables["historical"]
        )
        table_writer = partial(write_table, folder=draft_dir, compression=_CODEC)
        tables, _, checks_df = write_and_check(
            generated_tables, table_writer, with_rows_read=True
        )
        check_rows = checks_df.collect()
        results_df = (
            create_small_df(spark, check_rows, checks_df.schema)
            .drop("rows_read")
            .coalesce(1)
        )
        audit_tasks = {
            "structure": lambda: store_outcomes(results_df, draft_dir),
            "incidents": lambda: store_outcomes(
                check_incidents(spark, tables, incidents), draft_dir, "incident_checks"
            ),
            "keys": lambda: write_table(
                count_unknown_keys(tables, check_rows).coalesce(1),
                draft_dir,
                "table_summary",
            ),
            "log": lambda: write_with_incidents(spark, {}, incidents, draft_dir),
        }
        structural_results, incident_results, summary_df, _ = run_concurrently(
            spark, audit_tasks
        ).values()
    if with_csv:
        run_concurrently(
            spark,
            {
                name: partial(write_csv, tables[name], folder, name)
                for name in DATASET_TABLES
            },
        )
    report_failures(structural_results.failures + incident_results.failures, strict)
    return summary_df
