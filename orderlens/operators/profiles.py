"""Column-level table profiling."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr, lit, map_from_arrays
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderlens.functions.digests import fingerprint, quoted
from orderlens.operators.filters import filter_to_latest
from orderlens.session import run_concurrently
from orderlens.sources.layouts import describe_column, lookup_stock_column
from orderlens.sources.layouts.stock_columns import UNITS
from orderlens.sources.tables import Tables, create_small_df

_ENTRY_SCHEMA = (
    "table_name string, column_name string, column_position int, data_type string, has_values boolean,"
    " example_value string, dc string, stock_unit string, description string"
)


def _aggregate_by_column(
    table: DataFrame, build_expr: Callable[[StructField], str]
) -> Column:
    """Aggregate every column and return the results as a map keyed by column name."""
    agg_exprs = ", ".join(build_expr(field) for field in table.schema)
    return map_from_arrays(lit(table.columns), expr(f"array({agg_exprs})")).alias(
        "by_column"
    )


def _profile_aggregates(table: DataFrame) -> list[Column]:
    """Build the aggregate expressions for ``profile_columns``."""

    def build_metrics_expr(field: StructField) -> str:
        column = quoted(field.name)
        length = (
            f"coalesce(sum(length({column})), 0)"
            if isinstance(field.dataType, StringType)
            else "bigint(NULL)"
        )
        return f"struct(count({column}) AS filled_count, {length} AS text_length)"

    digest = fingerprint(table.columns).alias("fingerprint")
    return [
        expr("count(*) AS row_count"),
        _aggregate_by_column(table, build_metrics_expr),
        digest,
    ]


def profile_columns(table: DataFrame) -> DataFrame:
    """Return one row of profile metrics per column.

    The metrics are ``row_count``, ``filled_count``, ``text_length`` in code points, and the table's ``fingerprint``.
    """
    summary = table.agg(*_profile_aggregates(table))
    per_column = summary.selectExpr(
        "explode(by_column) AS (column_name, measures)", "row_count", "fingerprint"
    )
    return per_column.select("column_name", "row_count", "measures.*", "fingerprint")


def write_and_profile(
    table: DataFrame, write: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, list[Row]]:
    """Write and profile ``table`` in one scan, returning the written table and its ``profile_columns`` metrics.

    Metrics are observed in the write stage, where Spark counts each partition once even if its task is retried.
    """
    observation = Observation()
    written_df = write(table.observe(observation, *_profile_aggregates(table)))
    metrics = observation.get
    row_count = metrics["row_count"]
    by_column = metrics["by_column"]
    digest = metrics["fingerprint"]
    return written_df, [
        Row(
            column_name=name,
            row_count=row_count,
            **by_column[name].asDict(),
            fingerprint=digest,
        )
        for name in table.columns
    ]


def _max_values(df: DataFrame) -> dict[str, str | None]:
    def build_max_expr(field: StructField) -> str:
        column = quoted(field.name)
        is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        return f"max(to_json({column}))" if is_nested else f"string(max({column}))"

    return df.agg(_aggregate_by_column(df, build_max_expr)).first().by_column


def column_examples(table: DataFrame) -> dict[str, str | None]:
    """Return an example value per column as a string, independent of row order, or None for an all-null column.

    Examples come from the latest rows by the first column, so that the values are related. Only columns that are
    null in those rows fall back to a full table scan; they tend to be sparse and cheap to read.
    """
    examples = _max_values(filter_to_latest(table, quoted(table.columns[0])))
    null_columns = [
        quoted(column) for column, example in examples.items() if example is None
    ]
    if null_columns:
        examples |= _max_values(table.select(*null_columns))
    return examples


def type_name(data_type: DataType) -> str:
    """Return the type name used in the data dictionary, without time zone or element type details."""
    if isinstance(data_type, TimestampNTZType):
        return "timestamp"
    return data_type.simpleString().partition("<")[0]


def data_dictionary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build one row per column from the actual table schemas, so the dictionary cannot drift from the data."""
    examples = run_concurrently(
        spark, {name: partial(column_examples, table) for name, table in tables.items()}
    )
    entries = []
    for name, table in tables.items():
        for position, field in enumerate(table.schema, start=1):
            example = examples[name][field.name]
            stock = lookup_stock_column(name, field.name)
            site, unit = (
                (stock.site, UNITS[stock.unit])
                if stock and stock.is_plainly_named
                else (None, None)
            )
            metadata = (name, field.name, position, type_name(field.dataType))
            entries.append(
                (
                    *metadata,
                    example is not None,
                    example,
                    site,
                    unit,
                    describe_column(name, field.name),
                )
            )
    return create_small_df(spark, entries, _ENTRY_SCHEMA)
