"""Referential integrity checks for the material, family, ship-to, segment and site foreign keys of fact tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit

from orderlens.operators.lookups import broadcast_if_small, materialize_and_measure
from orderlens.quality.rules import HAS_ROWS
from orderlens.session import run_concurrently
from orderlens.sources.layouts import DATASET_TABLES
from orderlens.sources.tables import Tables, create_small_df, union_all

_MATERIAL = ("dim_product", "material")
_FAMILY = ("dim_product", "material_parent_cd")
_SHIP_TO = ("dim_customer", "ship_to_num")
_SEGMENT = ("dim_customer", "cust_seg_cd")
_SITE = ("dim_location", "plnt_cd")

FOREIGN_KEYS = {
    "shipments": {"material": _MATERIAL, "matl_parnt_cd": _FAMILY, "shpt": _SITE},
    "historical": {
        "material": _MATERIAL,
        "ship_to_cust_num": _SHIP_TO,
        "cust_seg_cd": _SEGMENT,
        "plnt_cd": _SITE,
    },
    "allocation": {"parent_code": _FAMILY, "customer_group": _SEGMENT},
    "vulnerability": {"material": _MATERIAL},
    "atp_snapshot": {"material": _MATERIAL, "dc": _SITE},
    "inbound_schedule": {"material": _MATERIAL, "dc": _SITE},
}

# Maps each structural check to the foreign key columns that are guaranteed valid when it passes.
_KEYS_COVERED_BY_CHECK = {
    "material_known": ("material",),
    "parent_known": ("parent_code",),
    "group_known": ("customer_group",),
    "keys_known": ("material", "dc"),
}


def count_unknown_keys(tables: Tables, outcomes: Sequence[Row] = ()) -> DataFrame:
    """Return each table's ``row_count`` and ``unknown_keys``, the number of rows with an unmatched foreign key.

    Null keys are ignored. ``outcomes`` holds the structural check results for the same tables, including ``rows_read``.
    They are reused to avoid recounting a table or rescanning a column that has already been validated.
    """
    actions = {
        name: partial(
            _count,
            tables,
            name,
            {row.check_name: row for row in outcomes if row.table_name == name},
        )
        for name in DATASET_TABLES
    }
    return union_all(
        run_concurrently(tables["dim_product"].sparkSession, actions).values()
    )


def _count(tables: Tables, name: str, outcomes: dict[str, Row]) -> DataFrame:
    """Count one table's total and unmatched rows. Only unknown keys (normally none) are joined back to the table."""
    validated = {
        column
        for check, row in outcomes.items()
        if row.passed
        for column in _KEYS_COVERED_BY_CHECK.get(check, ())
    }
    columns = [
        column for column in FOREIGN_KEYS.get(name, ()) if column not in validated
    ]
    df, flags = tables[name], ["false"]
    if (
        columns
        and (
            unknown_keys := materialize_and_measure(
                _find_unknown_keys(tables, name, columns)
            )
        ).size
    ):
        for column in columns:
            unknown_values = unknown_keys.rows.filter(col("key_column") == column)
            flagged_keys = unknown_values.selectExpr(
                f"key_value AS {column}", f"true AS {column}_unknown"
            )
            df = df.join(broadcast_if_small(flagged_keys), column, "left")
            flags.append(f"{column}_unknown")
    elif outcomes:
        counts = [(name, outcomes[HAS_ROWS].rows_read, 0)]
        return create_small_df(
            df.sparkSession,
            counts,
            "table_name string, row_count bigint, unknown_keys bigint",
        )
    return df.agg(
        lit(name).alias("table_name"),
        expr("count(*) AS row_count"),
        expr(f"count_if({' OR '.join(flags)}) AS unknown_keys"),
    )


def _find_unknown_keys(tables: Tables, name: str, columns: Sequence[str]) -> DataFrame:
    """Return the distinct (``key_column``, ``key_value``) pairs with no dimension match, in one fact table scan."""
    fact_keys = (
        tables[name]
        .unpivot([], list(columns), "key_column", "key_value")
        .dropna()
        .distinct()
    )
    dimension_keys = union_all(
        tables[dimension].selectExpr(f"'{column}' AS key_column", f"{key} AS key_value")
        for column, (dimension, key) in FOREIGN_KEYS[name].items()
        if column in columns
    )
    # Avoid an anti join: Spark would push it below the deduplication, shuffling and sorting every fact row.
    joined = fact_keys.join(
        dimension_keys.distinct().withColumn("listed", lit(True)),
        fact_keys.columns,
        "left",
    )
    return joined.filter("listed IS NULL").drop("listed")
