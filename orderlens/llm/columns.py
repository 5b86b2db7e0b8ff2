"""Column expressions and DataFrame helpers shared by the operators."""

import string
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, translate, xxhash64

from orderlens.llm.kernels.text_blocks import BLOCK_BYTES, TextBlock, iter_text_blocks
from orderlens.operators.lookups import broadcast_if_small, join_salted

# Shuffling one row per document is expensive, so broadcast the other side of a join up to this measured size.
BROADCAST_BYTES = 64 << 20

# Composite key that distinguishes rows even when doc_id is null or duplicated.
ROW_KEY = ("doc_id", "text_hash")


def row_key() -> list[Column]:
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def map_text_blocks(
    block_fn: Callable[[TextBlock], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
    pinned: bool = False,
) -> Column:
    """Apply ``block_fn`` to blocks of the ``text`` column in an Arrow UDF. It must return one value per text.

    Spark pushes a filter on the result, along with the UDF, ahead of any repartitioning. Set ``pinned`` to mark the
    UDF nondeterministic and prevent this predicate pushdown.
    """

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(block_fn, iter_text_blocks(texts, block_bytes))

    return (process_batches.asNondeterministic() if pinned else process_batches)(
        utf8_bytes()
    )


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add struct fields as columns. Spark evaluates the underlying UDF once for all fields."""
    return df.withColumns({name: struct[name] for name in field_names})


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_skewed(
    df: DataFrame, lookup: DataFrame, *join_keys: str, spread_by: str
) -> DataFrame:
    """Left join a lookup with one row per key, broadcasting it if its measured size is small and salting otherwise."""
    return join_salted(
        df, lookup, join_keys, spread_by=spread_by, max_bytes=BROADCAST_BYTES
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left join the ``finding`` column onto ``docs`` under a temporary name. Return the result and that name.

    ``findings`` must have one row per ``ROW_KEY`` and should be materialized, as it is read twice. The texts are
    shuffled only if it is too large to broadcast.
    """
    id_col = temp_column_name()
    hash_col = temp_column_name()
    finding_col = temp_column_name()
    renamed = findings.select(*ROW_KEY, "finding").toDF(id_col, hash_col, finding_col)
    doc_id, text_hash = row_key()
    join_condition = doc_id.eqNullSafe(col(id_col)) & (text_hash == col(hash_col))
    return (
        docs.join(
            broadcast_if_small(renamed, BROADCAST_BYTES), join_condition, "left"
        ).drop(id_col, hash_col),
        finding_col,
    )
