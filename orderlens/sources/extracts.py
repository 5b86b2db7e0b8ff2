"""Conform Parquet extracts from other tools to the declared layouts.

Extracts written by pandas differ from the layouts in known ways: column names have mixed case, dates are nanosecond
timestamps, all-null columns have no usable type, and order lines have no ``line_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StructField, TimestampNTZType

from orderlens.sources.layouts import resolve_layout

_TIME_TYPES = (DateType, TimestampNTZType)


def extract_session(spark: SparkSession) -> SparkSession:
    """Create a session on the same cluster that reads nanosecond timestamps as longs; Spark otherwise rejects them."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.parquet.nanosAsLong", True)
    session.conf.set("spark.sql.session.timeZone", "UTC")
    return session


def conform(extract_df: DataFrame, name: str) -> DataFrame:
    """Cast an extract read through an ``extract_session`` to the layout of table ``name``.

    Missing columns are filled with null and undeclared ones are dropped. A missing ``line_id`` is generated in scan
    order, which avoids a shuffle and yields the same IDs when a task is retried.
    """
    source_types = {field.name.lower(): field.dataType for field in extract_df.schema}

    def build_source_expr(field: StructField) -> str:
        if field.name not in source_types:
            return (
                "monotonically_increasing_id() + 1"
                if field.name == "line_id"
                else "NULL"
            )
        if isinstance(field.dataType, _TIME_TYPES) and isinstance(
            source_types[field.name], LongType
        ):
            return f"timestamp_micros(`{field.name}` DIV 1000)"
        return f"`{field.name}`"

    schema = resolve_layout(name, extract_df.columns).schema
    return extract_df.selectExpr(
        *(
            f"CAST({build_source_expr(f)} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def diff_schemas(
    extract_df: DataFrame, conformed_df: DataFrame
) -> tuple[str, str, str]:
    """Return the columns that ``conform`` added, retyped and dropped, each as a sorted, comma-separated string."""
    source_types, target_types = (
        {name.lower(): dtype for name, dtype in df.dtypes}
        for df in (extract_df, conformed_df)
    )
    retyped = {
        name
        for name in source_types.keys() & target_types.keys()
        if source_types[name] != target_types[name]
    }
    return tuple(
        ",".join(sorted(names))
        for names in (
            target_types.keys() - source_types,
            retyped,
            source_types.keys() - target_types,
        )
    )
