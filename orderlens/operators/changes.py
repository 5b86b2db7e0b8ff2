"""Compare two versions of a dataset by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DateType, IntegralType

from orderlens.functions.bit_sets import word_and_bit
from orderlens.operators.allocation import ROW_KEY
from orderlens.sources.tables import Tables, union_all

TABLE_KEYS = {
    "dim_product": ("material",),
    "dim_customer": ("ship_to_num",),
    "dim_location": ("plnt_cd",),
    "shipments": ("line_id",),
    "historical": ("line_id",),
    "allocation": ROW_KEY,
    "vulnerability": ("material", "week_start_date"),
    "atp_snapshot": ("material", "dc"),
    "inbound_schedule": ("material", "dc", "inbound_week"),
}


def count_key_changes(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return a single row with each version's row count and the number of distinct keys added, removed and kept.

    Reads only the key columns and pre-aggregates before one shuffle, so duplicates cause no skew. Nulls compare equal.
    Keys that differ only in a nearby date or integer are packed into one bitmap, which keeps dense grids compact.
    """
    combined = old_df.selectExpr(*key_cols, "false AS is_new").unionByName(
        new_df.selectExpr(*key_cols, "true AS is_new")
    )
    numeric_expr, other_cols = _split_numeric_key(combined, key_cols)
    encoded = combined.select(*other_cols, "is_new", *word_and_bit(numeric_expr))
    bitmaps = encoded.groupBy(*other_cols, "word").agg(
        expr("count_if(NOT is_new) AS old_rows"),
        expr("count_if(is_new) AS new_rows"),
        expr("bit_or(if(is_new, 0L, bit)) AS before"),
        expr("bit_or(if(is_new, bit, 0L)) AS after"),
    )
    return bitmaps.selectExpr(
        "coalesce(sum(old_rows), 0) AS old_rows",
        "coalesce(sum(new_rows), 0) AS new_rows",
        "coalesce(sum(bit_count(after & ~before)), 0) AS added_keys",
        "coalesce(sum(bit_count(before & ~after)), 0) AS removed_keys",
        "coalesce(sum(bit_count(before & after)), 0) AS kept_keys",
    )


def _split_numeric_key(df: DataFrame, key_cols: Sequence[str]) -> tuple[str, list[str]]:
    """Return the first date or integer key column as a numeric SQL expression (0 if none), and the other key columns."""
    for name, field in zip(key_cols, df.select(*key_cols).schema, strict=True):
        if isinstance(field.dataType, DateType | IntegralType):
            numeric_expr = (
                f"unix_date({name})" if isinstance(field.dataType, DateType) else name
            )
            return numeric_expr, [column for column in key_cols if column != name]
    return "0", list(key_cols)


def count_dataset_changes(old_tables: Tables, new_tables: Tables) -> DataFrame:
    """Run ``count_key_changes`` on each table in ``TABLE_KEYS``, returning one row per ``table_name``."""
    return union_all(
        count_key_changes(old_tables[name], new_tables[name], key_cols).select(
            lit(name).alias("table_name"), "*"
        )
        for name, key_cols in TABLE_KEYS.items()
    )
