"""Jobs that validate a dataset's structure and risk correlations, and quarantine invalid history lines."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.incidents.checks import check_recorded_incidents
from orderlens.incidents.record import LOG_TABLE
from orderlens.quality.coherence import compute_risk_correlations
from orderlens.quality.report import (
    report_failures,
    store_outcomes,
    summarise_checks_by_table,
)
from orderlens.quality.rules import flag_violations
from orderlens.quality.suites import (
    OPTIONAL_TABLES,
    check_table,
    check_tables,
    historical_checks,
)
from orderlens.sources.folders import PathLike
from orderlens.sources.layouts import DATASET_TABLES, FACT_TABLES
from orderlens.sources.tables import (
    Source,
    match_source_partitioning,
    resolve_output_folder,
    pin_source,
    read_tables,
    read_whole_tables,
    row_counts,
    table_names,
    write_tables,
)


def validate_shipments(spark: SparkSession, source: Source) -> DataFrame:
    """Check the order book for unknown materials, over-confirmed lines and out-of-order dates."""
    return check_table(
        read_tables(spark, source, ["shipments", "dim_product"]), "shipments"
    )


def validate_historical(spark: SparkSession, source: Source) -> DataFrame:
    """Check the history's products, dates, quantities, values, flags and order types."""
    return check_table(
        read_tables(spark, source, ["historical", "dim_product"]), "historical"
    )


def validate_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Check allocation keys and value ranges, and that all customer groups in a run have the same status."""
    return check_table(
        read_tables(spark, source, ["allocation", "dim_product", "dim_customer"]),
        "allocation",
    )


def validate_vulnerability(spark: SparkSession, source: Source) -> DataFrame:
    """Check the risk report's materials, labels, horizon offsets and report weeks."""
    return check_table(
        read_tables(spark, source, ["vulnerability", "dim_product"]), "vulnerability"
    )


def validate_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Check the ATP snapshot and the inbound schedule for unknown keys, wrong case counts and negative receipts."""
    return check_tables(
        read_tables(spark, source, [*OPTIONAL_TABLES, "dim_product", "dim_location"])
    )


def validate_dataset(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Run all structural checks, write ``check_results``, and return a pass/fail summary per table and overall.

    A failed check does not stop the others. Inventory tables missing from the source are skipped. If the source has a
    log of injected incidents, they are also verified and the results are written to ``incident_checks``; an undetected
    incident counts as a failure.
    """
    source = pin_source(spark, source)
    folder = resolve_output_folder(spark, source, output_dir, "validation")
    available_tables = table_names(spark, source)
    missing_tables = set(OPTIONAL_TABLES).difference(available_tables)
    tables = read_tables(
        spark, source, [name for name in DATASET_TABLES if name not in missing_tables]
    )
    results_df, failures = store_outcomes(check_tables(tables), folder)
    if LOG_TABLE in available_tables:
        failures += store_outcomes(
            check_recorded_incidents(spark, source), folder, "incident_checks"
        ).failures
    report_failures(failures, strict)
    return summarise_checks_by_table(results_df)


def check_risk_coherence(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Check that delays, cuts and rationing rise and stock falls with reported risk, and write ``risk_coherence``.

    A dataset can pass every structural check and still be unusable if its tables were generated or loaded separately.
    History lines are compared with the risk in their order week, allocation with the family's mean risk that week, and
    open lines, stock and receipts with the latest risk. All nine correlations are computed even if some checks fail.
    """
    source = pin_source(spark, source)
    folder = resolve_output_folder(spark, source, output_dir, "risk_coherence")
    missing_tables = set(OPTIONAL_TABLES).difference(table_names(spark, source))
    tables = read_tables(
        spark,
        source,
        [name for name in ("dim_product", *FACT_TABLES) if name not in missing_tables],
    )
    correlations_df, failures = store_outcomes(
        compute_risk_correlations(tables), folder, "risk_coherence"
    )
    report_failures(failures, strict)
    return correlations_df


def quarantine_invalid_history(
    spark: SparkSession, source: Source, output_dir: PathLike | None = None
) -> DataFrame:
    """Write valid lines to ``historical`` and the rest to ``quarantine``; return each invalid line's failed checks."""
    source = pin_source(spark, source)
    folder = resolve_output_folder(spark, source, output_dir, "quarantine")
    tables = read_whole_tables(spark, source, ["historical", "dim_product"])
    flagged_df = flag_violations(tables["historical"], historical_checks(tables))
    output_tables = {
        "historical": flagged_df.filter("broken_count = 0").drop(
            "broken_count", "broken_checks"
        ),
        "quarantine": flagged_df.filter("broken_count > 0"),
    }
    written_tables = write_tables(
        spark, match_source_partitioning(spark, source, output_tables), folder
    )
    counts = dict(
        row_counts({"input": tables["historical"], **written_tables}).collect()
    )
    if counts["historical"] + counts["quarantine"] != counts["input"]:
        report_failures(
            [
                f"the clean and the quarantined lines do not add up to the input: {counts}"
            ],
            strict=True,
        )
    return written_tables["quarantine"].select(
        "line_id", "broken_count", "broken_checks"
    )
