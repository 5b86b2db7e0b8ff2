"""Ingestion of datasets written by external tools."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.extracts import conform, diff_schemas, extract_session
from orderlens.sources.folders import PathLike
from orderlens.sources.layouts import DATASET_TABLES
from orderlens.sources.months import repartition_by_month, with_month_partitioning
from orderlens.sources.tables import (
    discover_tables,
    resolve_output_folder,
    read_tables,
    row_counts,
    create_small_df,
    write_tables,
)

_CHANGES_SCHEMA = "table_name string, added_columns string, retyped_columns string, dropped_columns string"


def import_extracts(
    spark: SparkSession, data_dir: PathLike, output_dir: PathLike | None = None
) -> DataFrame:
    """Conform any of the nine tables found in ``data_dir`` to their declared schemas and write them for other jobs.

    The history is partitioned by month. Returns each table's ``row_count`` and the columns that were added, cast
    or dropped.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "import")
    extracts = discover_tables(extract_session(spark), data_dir, DATASET_TABLES)
    conformed = {name: conform(extract, name) for name, extract in extracts.items()}
    schema_changes = [
        (name, *diff_schemas(extracts[name], conformed[name])) for name in extracts
    ]
    if "historical" in conformed:
        conformed["historical"] = with_month_partitioning(
            repartition_by_month(conformed["historical"])
        )
    write_tables(spark, conformed, folder)
    return row_counts(read_tables(spark, folder, extracts)).join(
        create_small_df(spark, schema_changes, _CHANGES_SCHEMA), "table_name"
    )
