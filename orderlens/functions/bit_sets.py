"""Exact integer bitsets stored as 64-bit words, so that adjacent ids or days aggregate into a single row."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def word_and_bit(value_sql: str) -> tuple[Column, Column]:
    """Return the ``word`` index and ``bit`` mask for an integer SQL expression. Null maps to a separate word."""
    bigint_sql = f"bigint({value_sql})"
    return expr(f"shiftright({bigint_sql}, 6) AS word"), expr(
        f"shiftleft(1L, int(coalesce({bigint_sql} & 63, 0))) AS bit"
    )
