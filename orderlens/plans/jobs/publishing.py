"""Jobs that publish a dataset as catalog tables or files, and build its data dictionary and code reference."""

import uuid
from collections.abc import Collection
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession

from orderlens.defaults import AS_OF
from orderlens.functions.digests import fingerprint
from orderlens.operators.changes import count_dataset_changes
from orderlens.operators.code_usage import CODED_COLUMNS, code_reference
from orderlens.operators.profiles import (
    profile_columns,
    data_dictionary,
    write_and_profile,
)
from orderlens.plans.jobs.builds import build_all_tables
from orderlens.quality.report import describe_failures, report_failures
from orderlens.quality.rules import HAS_ROWS
from orderlens.quality.suites import check_tables, write_and_check
from orderlens.session import run_concurrently
from orderlens.sources import catalog
from orderlens.sources.csv_files import CSV_COMPRESSION, flat_columns, write_csv
from orderlens.sources.folders import PathLike, join
from orderlens.sources.layouts import DATASET_TABLES, DIMENSION_TABLES, FACT_TABLES
from orderlens.sources.tables import (
    Source,
    discover_tables,
    match_source_partitioning,
    resolve_output_folder,
    pin_source,
    read_tables,
    read_whole_tables,
    row_counts,
    create_small_df,
    write_table,
)

_DOCUMENTATION_SCHEMA = (
    "column_count int, described_columns int, has_table_description boolean"
)
_CHANGES_SCHEMA = "old_rows bigint, new_rows bigint, added_keys bigint, removed_keys bigint, kept_keys bigint"
_MANIFEST_SCHEMA = (
    "table_name string, file_format string, column_name string, row_count bigint, filled_count bigint,"
    " text_length bigint, fingerprint string"
)


def _releases_folder(
    spark: SparkSession, namespace: str, source: Source, output_dir: PathLike | None
) -> str:
    if output_dir is None:
        return join(spark.conf.get("spark.sql.warehouse.dir"), f"{namespace}.releases")
    return resolve_output_folder(spark, source, output_dir, "release")


def _read_source_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Read all nine tables in full from one source version, preserving any month partitioning of the history."""
    source = pin_source(spark, source)
    return match_source_partitioning(spark, source, read_whole_tables(spark, source))


def _is_release_blocked(
    checks_df: DataFrame, blocking: Collection[str] | None, strict: bool
) -> bool:
    """Run all checks, log the failures, and return whether a blocking check failed."""
    results = checks_df.collect()
    if unknown_checks := sorted(
        set(blocking or ()) - {row.check_name for row in results}
    ):
        raise ValueError(f"unknown checks: {', '.join(unknown_checks)}")
    failed_checks = [row for row in results if not row.passed]
    is_blocked = any(
        blocking is None or row.check_name in blocking for row in failed_checks
    )
    report_failures(describe_failures(failed_checks), strict and is_blocked)
    return is_blocked


def publish_catalog_tables(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    namespace: str = "orderlens",
    blocking: Collection[str] | None = (HAS_ROWS,),
    file_format: str = "parquet",
    strict: bool = False,
) -> DataFrame:
    """Validate the nine tables, then publish them with their descriptions to the catalog schema ``namespace``.

    ``blocking`` lists the checks that must pass; None means all checks. If one fails, nothing is written and the
    result is empty. Otherwise the result has one row per table, as reported by the catalog.

    Each release is written to a new folder under ``output_dir``, or under the warehouse directory by default. Earlier
    releases remain readable by release number, and readers never see a missing or partially written table; see
    ``orderlens.sources.catalog``.
    """
    releases_dir = _releases_folder(spark, namespace, source, output_dir)
    tables = _read_source_tables(spark, source)
    if _is_release_blocked(check_tables(tables), blocking, strict):
        return create_small_df(
            spark, [], f"table_name string, row_count bigint, {_DOCUMENTATION_SCHEMA}"
        )

    catalog.publish_tables(
        spark, tables, namespace, releases_dir, file_format=file_format
    )
    published_names = [
        name for name in catalog.list_tables(spark, namespace) if name in tables
    ]
    coverage_rows = [
        (name, *catalog.get_documentation_coverage(spark, namespace, name))
        for name in published_names
    ]
    coverage_df = create_small_df(
        spark, coverage_rows, f"table_name string, {_DOCUMENTATION_SCHEMA}"
    )
    return row_counts(
        catalog.read_current_tables(spark, namespace, published_names)
    ).join(coverage_df, "table_name")


def replace_live_release(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    namespace: str | None = None,
    next_release: Source | None = None,
    as_of: date = AS_OF,
    blocking: Collection[str] | None = (),
    strict: bool = False,
) -> DataFrame:
    """Validate a dataset, promote it to a catalog schema's live release, and diff it against the previous release.

    The dataset is ``next_release``, which defaults to the one ``refresh_dataset`` builds from the source's feeds. A
    schema with no release, such as the new schema created by default, is first initialised with the source's nine
    tables as release 1. If a ``blocking`` check fails (None means all checks), nothing changes and the result is empty.

    Otherwise the result has one row per table: the ``live_release`` it serves, its old and new row counts, and the
    number of keys added, removed and retained. If the job is interrupted, all tables stay readable and the old release
    stays live; rerunning completes the same replacement.
    """
    source = pin_source(spark, source)
    namespace = namespace or f"orderlens_{uuid.uuid4().hex[:12]}"
    releases_dir = _releases_folder(spark, namespace, source, output_dir)
    with catalog.ReleaseDraft(spark, releases_dir) as draft:
        if next_release is None:
            # These tables are not materialised yet, so validate them in the same pass that writes them to the draft.
            tables = build_all_tables(spark, as_of, source)
            checks_df, pending_tables = (
                write_and_check(tables, draft.write).outcomes,
                {},
            )
        else:
            tables = pending_tables = _read_source_tables(spark, next_release)
            checks_df = check_tables(tables)
        if _is_release_blocked(checks_df, blocking, strict):
            return create_small_df(
                spark, [], f"table_name string, live_release int, {_CHANGES_SCHEMA}"
            )
        draft.write_all(pending_tables)
        if not catalog.current_release(spark, namespace):
            catalog.publish_tables(
                spark, _read_source_tables(spark, source), namespace, releases_dir
            )
        live_release = draft.publish(namespace)

    previous_tables = catalog.read_release_tables(
        spark,
        namespace,
        tables,
        catalog.replaced_release(spark, namespace, live_release) or live_release,
    )
    changes_df = count_dataset_changes(
        previous_tables, catalog.read_current_tables(spark, namespace, tables)
    )
    served_releases = [
        (name, catalog.get_served_release(spark, namespace, name)) for name in tables
    ]
    return create_small_df(
        spark, served_releases, "table_name string, live_release int"
    ).join(changes_df, "table_name")


class _ExportedCopy(NamedTuple):
    table_name: str
    file_format: str
    measures: list[Row]
    input_fingerprint: str


def _export_table(
    table: DataFrame, laid_out: DataFrame, folder: str, name: str, csv_compression: str
) -> list[_ExportedCopy]:
    """Write and profile the Parquet and CSV copies of a table, scanning the input and each copy once.

    The input is fingerprinted during the Parquet write, and the scan that reads the Parquet back also writes the CSV.
    """
    fingerprint_exprs = [fingerprint(table.columns).alias("whole")]
    if flat_columns(table) != table.columns:
        fingerprint_exprs.append(fingerprint(flat_columns(table)).alias("flat"))
    input_observation = Observation()
    parquet_df = write_table(
        laid_out.observe(input_observation, *fingerprint_exprs), folder, name
    )
    csv_writer = partial(
        write_csv, folder=folder, name=name, compression=csv_compression
    )
    csv_df, parquet_profile = write_and_profile(parquet_df, csv_writer)
    input_fingerprints = input_observation.get
    return [
        _ExportedCopy(
            name,
            "csv",
            profile_columns(csv_df).collect(),
            input_fingerprints.get("flat", input_fingerprints["whole"]),
        ),
        _ExportedCopy(name, "parquet", parquet_profile, input_fingerprints["whole"]),
    ]


def export_dataset_files(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    csv_compression: str = CSV_COMPRESSION,
) -> DataFrame:
    """Export the nine tables as Parquet and CSV, and verify that both copies round-trip unchanged.

    Each copy is read back and profiled, and the column statistics are written to ``manifest``. Raises ``ChecksFailed``
    if a copy's fingerprint differs from the input's. CSV does not support array columns, so it omits them.
    CSV files each have a header and are gzipped by default; set ``csv_compression`` to ``"none"`` for plain text.
    """
    folder = resolve_output_folder(spark, source, output_dir, "export")
    source = pin_source(spark, source)
    tables = read_whole_tables(spark, source)
    partitioned_tables = match_source_partitioning(spark, source, tables)
    export_tasks = {
        name: partial(
            _export_table,
            tables[name],
            partitioned_tables[name],
            folder,
            name,
            csv_compression,
        )
        for name in FACT_TABLES + DIMENSION_TABLES
    }
    copies = [
        copy
        for table_copies in run_concurrently(spark, export_tasks).values()
        for copy in table_copies
    ]

    manifest_rows = [
        (copy.table_name, copy.file_format, *stats)
        for copy in copies
        for stats in copy.measures
    ]
    manifest_df = write_table(
        create_small_df(spark, manifest_rows, _MANIFEST_SCHEMA), folder, "manifest"
    )
    mismatches = [
        f"the {copy.file_format} copy of {copy.table_name} differs from the input"
        for copy in copies
        if copy.measures[0].fingerprint != copy.input_fingerprint
    ]
    report_failures(mismatches, strict=True)
    return manifest_df.select(
        "table_name",
        "column_name",
        "file_format",
        "row_count",
        "filled_count",
        "text_length",
    )


def build_data_dictionary(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    tables: Collection[str] | None = DATASET_TABLES,
) -> DataFrame:
    """Write ``data_dictionary`` with the type, an example value and a description of every stored column.

    Covers the ``tables`` that exist in the source, or all source tables if None. Fails if no tables are found.
    """
    dictionary_df = data_dictionary(spark, discover_tables(spark, source, tables))
    return write_table(
        dictionary_df,
        resolve_output_folder(spark, source, output_dir, "data_dictionary"),
        "data_dictionary",
    )


def build_code_reference(
    spark: SparkSession, source: Source, output_dir: PathLike | None = None
) -> DataFrame:
    """Write ``code_reference``, a lookup table of the eight code lists with each code's usage and labels in the data.

    Codes that appear in the data but not in a list are included, so the table also shows mismatches between the two.
    """
    reference_df = code_reference(spark, read_tables(spark, source, CODED_COLUMNS))
    return write_table(
        reference_df,
        resolve_output_folder(spark, source, output_dir, "code_reference"),
        "code_reference",
    )
