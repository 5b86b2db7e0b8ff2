"""Parquet readers and writers for datasets.

A *source* is a folder with one ``{table}.parquet`` file or folder per table, a folder whose tables are tracked by
manifests, a ``Snapshot`` of either, or a mapping from table names to DataFrames. The output of one job can therefore
be used as the source of the next.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import partial, reduce

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens.functions.dates import Period
from orderlens.session import run_concurrently
from orderlens.sources.folders import Folder, PathLike, join
from orderlens.sources.layouts import (
    DATASET_TABLES,
    HISTORICAL,
    SHIPMENTS,
    resolve_layout,
)
from orderlens.sources.manifests import (
    SUFFIX,
    Snapshot,
    new_version,
    snapshot,
    list_versions,
)
from orderlens.sources.months import (
    MONTH,
    PLAN_DATE,
    MonthPartitionedTables,
    with_month_partitioning,
    list_month_partitions,
    get_period_paths,
)
from orderlens.sources.workspace import new_folder

Tables = Mapping[str, DataFrame]
Source = PathLike | Snapshot | Tables

ROWS_PER_FILE = 5_000_000


def table_path(folder: PathLike, name: str) -> str:
    """Return the path of a table in a folder without manifests."""
    return join(folder, name + SUFFIX)


def pin_source(spark: SparkSession, source: Source) -> Snapshot | Tables:
    """Pin a source to its current snapshot, so tables read one at a time all come from the same version."""
    return source if isinstance(source, Snapshot | Mapping) else snapshot(spark, source)


def resolve_table_path(
    spark: SparkSession, source: PathLike | Snapshot, name: str
) -> str:
    """Return the path of a table in the source's current snapshot."""
    return pin_source(spark, source).path(name)


def table_names(spark: SparkSession, source: Source) -> list[str]:
    """List the names of the tables in a source."""
    return (
        list(source)
        if isinstance(source, Mapping)
        else pin_source(spark, source).names(spark)
    )


def _scan(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    planned: Period | None = None,
) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(
        *([path] if planned is None else get_period_paths(spark, path, planned))
    )
    return df.drop(MONTH)


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table with its declared schema. The order book includes stock columns for the sites found in its files.

    Jobs that copy a table downstream should use ``read_whole_tables``, which also preserves undeclared columns.
    """
    if isinstance(source, Mapping):
        return source[name]
    path = resolve_table_path(spark, source, name)
    stored_columns = _scan(spark, path).columns if name == SHIPMENTS.name else ()
    return _scan(spark, path, resolve_layout(name, stored_columns).schema)


def read_open_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read the order book when stock columns are not needed, skipping the schema inference that finds its sites."""
    if isinstance(source, Mapping):
        return source[SHIPMENTS.name]
    return _scan(
        spark, resolve_table_path(spark, source, SHIPMENTS.name), SHIPMENTS.schema
    )


def read_history(
    spark: SparkSession, source: Source, planned: Period | None = None
) -> DataFrame:
    """Read the delivery history. ``planned`` filters on the planned goods issue date and prunes month partitions."""
    if isinstance(source, MonthPartitionedTables) and planned is not None:
        history_df = source.months_of(HISTORICAL.name, planned)
    elif isinstance(source, Mapping):
        history_df = source[HISTORICAL.name]
    else:
        history_df = _scan(
            spark,
            resolve_table_path(spark, source, HISTORICAL.name),
            HISTORICAL.schema,
            planned,
        )
    return history_df if planned is None else history_df.where(planned.holds(PLAN_DATE))


def read_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Read non-null planner ratings from the risk signals as ``material``, ``week_start_date`` and ``risk_index``."""
    ratings_df = read_table(spark, source, "risk_signals").where(
        "assessed_risk IS NOT NULL"
    )
    return ratings_df.selectExpr(
        "material", "week_start_date", "assessed_risk AS risk_index"
    )


def read_tables(
    spark: SparkSession, source: Source, names: Iterable[str] = DATASET_TABLES
) -> dict[str, DataFrame]:
    source = pin_source(spark, source)
    return {name: read_table(spark, source, name) for name in names}


def read_whole_tables(
    spark: SparkSession, source: Source, names: Iterable[str] = DATASET_TABLES
) -> dict[str, DataFrame]:
    """Read tables with their declared schemas, followed by any undeclared columns with their stored types."""
    if isinstance(source, Mapping):
        return read_tables(spark, source, names)
    source = pin_source(spark, source)

    def read_all_columns(name: str) -> DataFrame:
        stored_schema = _scan(spark, source.path(name)).schema
        declared_schema = resolve_layout(name, stored_schema.names).schema
        extra_fields = [
            field
            for field in stored_schema
            if field.name.lower() not in declared_schema.names
        ]
        return _scan(
            spark, source.path(name), StructType([*declared_schema, *extra_fields])
        )

    return run_concurrently(
        spark, {name: partial(read_all_columns, name) for name in names}
    )


def discover_tables(
    spark: SparkSession, source: Source, among: Collection[str] | None = None
) -> dict[str, DataFrame]:
    """Read every table in a source, or only those named in ``among``, using their stored schemas."""
    pinned_source = pin_source(spark, source)
    names = [
        name
        for name in table_names(spark, pinned_source)
        if among is None or name in among
    ]
    if not names:
        raise FileNotFoundError(f"found no table in {source}")
    if isinstance(source, Mapping):
        return {name: source[name] for name in names}
    return run_concurrently(
        spark, {name: partial(_scan, spark, pinned_source.path(name)) for name in names}
    )


def register_views(tables: Tables) -> None:
    """Register each table as a temporary view of the same name, for use in ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def resolve_output_folder(
    spark: SparkSession, source: Source, output_dir: PathLike | None, job: str
) -> str:
    """Return ``output_dir``, or a new shared folder if it is None. Raise if it overlaps the job's input tables."""
    if output_dir is None:
        return new_folder(spark, job)
    if isinstance(source, Mapping):
        input_files = (file for df in source.values() for file in df.inputFiles())
        input_paths = {
            file.rpartition("/")[0].partition(f"/{MONTH}=")[0] for file in input_files
        }
    else:
        source = pin_source(spark, source)
        input_paths = {source.folder, *map(source.path, source.names(spark))}
    output_uri, *input_uris = (
        join(Folder(spark, folder).address(), "")
        for folder in (output_dir, *input_paths)
    )
    if any(uri.startswith(output_uri) for uri in input_uris):
        raise ValueError(
            f"the output folder {output_dir} holds the input of {job}; choose another"
        )
    if any(
        output_uri.startswith(uri)
        for uri in input_uris
        if uri.endswith(join(SUFFIX, ""))
    ):
        raise ValueError(
            f"the output folder {output_dir} lies inside an input table of {job}; choose another"
        )
    return join(output_dir)


def _write(table: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    spark = table.sparkSession
    data_df = table.drop(MONTH)
    is_partitioned = MONTH in table.columns
    writer = table.write.options(
        maxRecordsPerFile=ROWS_PER_FILE, partitionOverwriteMode="static"
    )
    writer.parquet(path, "overwrite", MONTH if is_partitioned else None, compression)
    if is_partitioned and not list_month_partitions(spark, path):
        # An empty partitioned write produces no data files, so write an empty one to preserve the schema.
        data_df.limit(0).write.parquet(path, "append")
    return _scan(spark, path, data_df.schema)


def write_table(
    table: DataFrame, folder: PathLike, name: str, compression: str | None = None
) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads it back. Compression defaults to the session's codec.

    In a folder with manifests, this commits a new version and leaves the other tables unchanged.
    """
    with _overwrite_context(table.sparkSession, folder) as target_folder:
        return _write(table, table_path(target_folder, name), compression)


def write_tables(
    spark: SparkSession, tables: Tables, folder: PathLike
) -> dict[str, DataFrame]:
    """Write tables concurrently, like ``write_table``. In a folder with manifests, commit them as one version."""
    with _overwrite_context(spark, folder) as target_folder:
        writes = {
            name: partial(_write, df, table_path(target_folder, name))
            for name, df in tables.items()
        }
        return run_concurrently(spark, writes)


def _overwrite_context(
    spark: SparkSession, folder: PathLike
) -> AbstractContextManager[PathLike]:
    return (
        new_version(spark, folder, keep_others=True)
        if list_versions(spark, folder)
        else nullcontext(folder)
    )


def match_source_partitioning(
    spark: SparkSession, source: Source, tables: Tables
) -> dict[str, DataFrame]:
    """Return ``tables``, adding the month partition column to the history if the source partitions it by month."""
    name = HISTORICAL.name
    if (
        name in tables
        and not isinstance(source, Mapping)
        and list_month_partitions(spark, resolve_table_path(spark, source, name))
    ):
        return {**tables, name: with_month_partitioning(tables[name])}
    return dict(tables)


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def row_counts(tables: Tables) -> DataFrame:
    """Return one row per table with its ``table_name`` and ``row_count``."""
    return union_all(
        df.agg(lit(name).alias("table_name"), expr("count(*) AS row_count"))
        for name, df in tables.items()
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few rows of job metadata. Using Arrow avoids Python workers on the executors."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
