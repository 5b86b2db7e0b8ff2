"""Table-level checksums for testing whether two tables contain the same rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def fingerprint(columns: Sequence[str], cast_cols: Collection[str] = ()) -> Column:
    """Return an order-independent checksum (row count and hash sum) that detects missing, added or changed rows.

    Spark cannot hash maps, so columns containing them must also be listed in ``cast_cols`` to be cast to strings.
    """
    exprs = (
        f"CAST({quoted(column)} AS STRING)" if column in cast_cols else quoted(column)
        for column in columns
    )
    # Spark's hash skips nulls, so without the null flags (x, NULL) and (NULL, x) would collide.
    hash_inputs = ", ".join(f"{expr} IS NULL, {expr}" for expr in exprs)
    row_hash = f"CAST(xxhash64({hash_inputs}) AS DECIMAL(28))"
    return F.expr(f"count(*) || '/' || coalesce(sum({row_hash}), 0)")
