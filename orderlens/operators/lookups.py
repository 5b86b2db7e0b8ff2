"""Left joins from a large fact table to a smaller lookup table.

Lookup tables grow with the business, so they are broadcast only after their decoded size is measured. Shuffle joins
handle skew by splitting hot keys across tasks, either through salting or through adaptive query execution (AQE).
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from orderlens.functions.digests import quoted
from orderlens.operators.heavy_hitters import heavy_hitters
from orderlens.session import run_concurrently, slice_count
from orderlens.sources.workspace import truncate_lineage

# Maximum size of Spark's fixed-width slot for a row field or array element. Strings and nested values take extra space.
SLOT_BYTES = 8

# A Bloom filter with this many keys per 64-bit word has a false positive rate of about 1 in 200.
KEYS_PER_WORD = 4
BITS_PER_KEY = 5
FILTER_BYTES = 64 << 20


def _fields_size_sql(prefix: str, schema: StructType) -> str:
    """Return SQL for the in-memory size, in bytes, of the fields of a row or struct."""
    variable_sizes = (
        _variable_size_sql(prefix + quoted(field.name), field.dataType)
        for field in schema
    )
    return " + ".join(
        [f"{SLOT_BYTES * (1 + len(schema))}L", *filter(None, variable_sizes)]
    )


def _variable_size_sql(value_sql: str, data_type: DataType) -> str | None:
    """Return SQL for the bytes a value uses beyond its fixed-width slot, or None if its type fits the slot."""
    match data_type:
        case StringType() | BinaryType():
            return f"coalesce(octet_length({value_sql}), 0)"
        case StructType():
            return _fields_size_sql(f"{value_sql}.", data_type)
        case MapType():
            item_types = {
                f"map_keys({value_sql})": data_type.keyType,
                f"map_values({value_sql})": data_type.valueType,
            }
            return " + ".join(
                _variable_size_sql(array_sql, ArrayType(item_type))
                for array_sql, item_type in item_types.items()
            )
        case ArrayType():
            fixed_size = f"{SLOT_BYTES}L * array_size({value_sql})"
            item_size = _variable_size_sql("item", data_type.elementType)
            total_size = (
                f"aggregate({value_sql}, {fixed_size}, (total, item) -> total + {item_size})"
                if item_size
                else fixed_size
            )
            return f"coalesce({total_size}, 0)"
    return None


def decoded_bytes(df: DataFrame) -> int:
    """Compute a table's in-memory size with a single aggregation. Its size on disk can be a thousand times smaller."""
    ((total_bytes,),) = df.selectExpr(
        f"sum({_fields_size_sql('', df.schema)})"
    ).collect()
    return total_bytes or 0


def broadcast_limit(spark: SparkSession, max_bytes: int | None = None) -> int:
    """Return ``max_bytes``, defaulting to the session threshold, or a negative value if broadcasts are disabled."""
    threshold = spark._jconf.autoBroadcastJoinThreshold()
    return threshold if max_bytes is None or threshold < 0 else max_bytes


class Measured(NamedTuple):
    """A materialized table with its row count and decoded bytes per column, so joins need not measure it again."""

    rows: DataFrame
    size: int
    column_bytes: Mapping[str, int]

    @property
    def decoded_bytes(self) -> int:
        return SLOT_BYTES * self.size + sum(self.column_bytes.values())

    def without(self, *columns: str) -> "Measured":
        remaining_bytes = {
            name: size
            for name, size in self.column_bytes.items()
            if name not in columns
        }
        return Measured(self.rows.drop(*columns), self.size, remaining_bytes)

    def with_number(self, name: str, number: Column) -> "Measured":
        """Return a copy with an added column, whose type must fit a fixed-width slot."""
        column_bytes = {**self.column_bytes, name: SLOT_BYTES * self.size}
        return Measured(self.rows.withColumn(name, number), self.size, column_bytes)


Lookup = DataFrame | Measured


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[Measured, dict[str, object]]:
    """Like ``materialize_and_measure``, but also return the values of ``aggregates``, computed in the same pass."""
    variable_sizes = (
        _variable_size_sql(quoted(field.name), field.dataType) or 0
        for field in df.schema
    )
    column_sizes_sql = ", ".join(
        f"coalesce(sum({SLOT_BYTES}L + {size_sql}), 0)" for size_sql in variable_sizes
    )
    size_metrics = F.expr(f"array(count(*), {column_sizes_sql}) AS own_sizes")
    observation = Observation()
    materialized = truncate_lineage(
        df.observe(
            observation,
            size_metrics,
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )
    metrics = observation.get
    row_count, *column_bytes = metrics.pop("own_sizes")
    return (
        Measured(
            materialized, row_count, dict(zip(df.columns, column_bytes, strict=True))
        ),
        metrics,
    )


def materialize_and_measure(df: DataFrame) -> Measured:
    """Materialize a table to the shared directory and measure its size in the same pass.

    Metrics are collected in the write stage itself, where Spark counts each partition once even if tasks are retried.
    """
    return materialize_with_metrics(df)[0]


def _rows(lookup: Lookup) -> DataFrame:
    return lookup.rows if isinstance(lookup, Measured) else lookup


def fits_broadcast(lookup: Lookup, max_bytes: int | None = None) -> bool:
    """Return whether a table is within the broadcast limit. This scans it once unless it is already ``Measured``."""
    limit = broadcast_limit(_rows(lookup).sparkSession, max_bytes)
    return (
        limit >= 0
        and (
            lookup.decoded_bytes
            if isinstance(lookup, Measured)
            else decoded_bytes(lookup)
        )
        <= limit
    )


def shuffled(lookup: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that Spark does not broadcast a table based on its compressed file size."""
    return lookup.hint("merge")


def broadcast_if_small(lookup: Lookup, max_bytes: int | None = None) -> DataFrame:
    """Apply a broadcast hint if the table's measured size is within the limit, and a sort-merge hint otherwise."""
    return (broadcast if fits_broadcast(lookup, max_bytes) else shuffled)(_rows(lookup))


def materialize_for_join(summary: DataFrame) -> DataFrame:
    """Materialize an expensive aggregate to avoid recomputing it after measuring, then apply ``broadcast_if_small``.

    Spark estimates an aggregate of a large table to be large too, and would shuffle the other side of the join before
    learning its actual size.
    """
    return broadcast_if_small(materialize_and_measure(summary))


def filter_by_keys(df: DataFrame, keys: Measured, on: str) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on the integer column ``on``. Intended for selecting few rows from a large table.

    If the keys are too large to broadcast, a Bloom filter drops most non-matching rows before the exact join's shuffle.
    The filter is capped at ``FILTER_BYTES``; reaching the cap adds false positives but never drops a matching row.
    """
    limit = broadcast_limit(df.sparkSession, FILTER_BYTES)
    if limit >= 0 and not fits_broadcast(keys):
        num_words = min(keys.size // KEYS_PER_WORD, limit // (3 * SLOT_BYTES)) + 1
        key_sql = f"bigint({quoted(on)})"
        word_index = F.expr(f"pmod(xxhash64({key_sql}), {num_words})")
        bitmask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(xxhash64({key_sql}, {salt}) & 63))"
                for salt in range(BITS_PER_KEY)
            )
        )
        bloom = keys.rows.groupBy(word_index.alias("bloom_word")).agg(
            bit_or(bitmask).alias("bloom_bits")
        )
        might_contain = (word_index == bloom["bloom_word"]) & (
            bitmask.bitwiseAND(bitwise_not(bloom["bloom_bits"])) == 0
        )
        df = df.join(broadcast(bloom), might_contain, "left_semi")
    return df.join(broadcast_if_small(keys), on, "left_semi")


def join_salted(
    lines: DataFrame,
    dimension: Lookup,
    on: Sequence[str],
    skewed_like: DataFrame | None = None,
    spread_by: str = "line_id",
    max_bytes: int | None = None,
) -> DataFrame:
    """Left-join lines to a dimension with one row per join key, handling skew on any key, including null.

    If the dimension is too large to broadcast, hot keys are detected first, in ``skewed_like`` if it is given as a
    cheaper proxy for the lines. Lines with a hot key are then salted by ``spread_by``, and the matching dimension row
    is replicated to each salt bucket. Pass an expensive dimension through ``materialize_and_measure`` first.
    """
    return _join_sequentially(
        lines, {tuple(on): dimension}, skewed_like, spread_by, max_bytes
    )


def join_all_salted(
    lines: DataFrame,
    dimensions: Mapping[str, Lookup],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``join_salted`` to each entry of ``dimensions``, a mapping from join column to table.

    The tables are measured concurrently, and one pass finds the hot keys for all that are too large to broadcast.
    """
    return _join_sequentially(
        lines,
        {(key,): table for key, table in dimensions.items()},
        skewed_like,
        "line_id",
        None,
    )


def _join_sequentially(
    lines: DataFrame,
    dimensions: Mapping[tuple[str, ...], Lookup],
    skewed_like: DataFrame | None,
    spread_by: str,
    max_bytes: int | None,
) -> DataFrame:
    spark = lines.sparkSession
    can_broadcast = run_concurrently(
        spark,
        {
            on: partial(fits_broadcast, table, max_bytes)
            for on, table in dimensions.items()
        },
    )
    shuffle_keys = [on for on in dimensions if not can_broadcast[on]]
    bucket_counts = (
        heavy_hitters(
            lines if skewed_like is None else skewed_like,
            shuffle_keys,
            slice_count(spark),
        )
        if shuffle_keys
        else []
    )
    hot_keys = dict(zip(shuffle_keys, bucket_counts, strict=True))
    for on, dimension in dimensions.items():
        if can_broadcast[on]:
            lines = lines.join(broadcast(_rows(dimension)), list(on), "left")
        else:
            lines = _join_with_salt_buckets(
                lines, _rows(dimension), on, hot_keys[on], spread_by
            )
    return lines


def _join_with_salt_buckets(
    lines: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    bucket_counts: Mapping[int, int],
    spread_by: str,
) -> DataFrame:
    """Run a salted shuffle left join. ``bucket_counts`` maps each hot key's hash to its minimum number of salt buckets.

    Counts are rounded up to powers of two, so the plan looks them up with a few IN predicates instead of another join.
    """
    hashes_by_count = defaultdict(list)
    for key_hash, num_buckets in bucket_counts.items():
        hashes_by_count[1 << (num_buckets - 1).bit_length()].append(f"{key_hash}L")
    key_hash = f"xxhash64({', '.join(map(quoted, on))})"
    when_clauses = "".join(
        f" WHEN {key_hash} IN ({', '.join(hashes)}) THEN {rounded_count}L"
        for rounded_count, hashes in hashes_by_count.items()
    )
    num_buckets = f"CASE{when_clauses} ELSE 1L END" if when_clauses else "1L"
    left = lines.withColumn(
        "salt", F.expr(f"pmod(xxhash64({spread_by}), {num_buckets})")
    )
    right = dimension.withColumn(
        "salt", F.expr(f"explode(sequence(0L, {num_buckets} - 1))")
    )
    return left.join(shuffled(right), [*on, "salt"], "left").drop("salt")


def look_up(facts: DataFrame, summary: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join facts to a table that was just aggregated by the join key, relying on AQE to handle skew.

    This needs no hot key detection pass, and suits keys that are already distributed by date. Spark splits a skewed
    join only if both sides come directly from a shuffle, and it skips the shuffle of a side that is already partitioned
    by the key. Adding the key's hash to the join keys forces that small shuffle.
    """
    key_hash = xxhash64(*on)
    left = facts.withColumn("key_hash", key_hash)
    right = summary.withColumn("key_hash", key_hash)
    return left.join(right, ["key_hash", *on], "left").drop("key_hash")
