"""Row filters shared by several reports."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def filter_by_values(df: DataFrame, **filters: object) -> DataFrame:
    """Keep rows where each column equals the given value. Filters set to None are ignored."""
    for column, value in filters.items():
        if value is not None:
            df = df.filter(col(column) == value)
    return df


def among(df: DataFrame, **filters: Collection | None) -> DataFrame:
    """Keep rows where each column matches one of the given values. Filters set to None are ignored."""
    for column, allowed_values in filters.items():
        if allowed_values is not None:
            df = df.filter(col(column).isin(list(allowed_values)))
    return df


def filter_to_latest(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` equals its maximum over the whole table, such as the latest date."""
    return df.filter(col(column) == df.agg(F.max(column)).scalar())
