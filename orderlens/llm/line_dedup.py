r"""Remove lines shared by many documents, using an index that supports incremental inserts and deletes.

Texts are split on ``\n``. A line's key is its 128-bit BLAKE2 digest after trimming whitespace (``[\x20\x09-\x0D]``)
and lowercasing A-Z. Blank lines are never counted. The index has three tables:

- ``references``: the keys of each document, so that a document can be deleted by its id alone;
- ``counts``: the exact document frequency of each key;
- ``filters``: one cuckoo filter per shard, holding the common keys (those whose count has reached the threshold).

An update inserts a key into its filter or deletes it when its count crosses the threshold. Cleaning probes the filter
and verifies every hit against the exact counts, so a false positive never drops a line. The index neither stores nor
modifies text: after a deletion, cleaning the original documents again restores the lines that are no longer common.

If an update's measured size is small, it shuffles only the references of the affected documents, the counts of the
affected keys, and the common keys of the shards whose filters change. The rest is scanned without a shuffle.

Each task holds at most roughly ``keys_per_task`` keys. The shard count grows when the common keys exceed that limit,
and the keys that probe a shard are split into slices, each with its own replica of the filter.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from hashlib import blake2b
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    conv,
    explode,
    expr,
    lit,
    substring,
    when,
)

from orderlens.llm.columns import (
    BROADCAST_BYTES,
    ROW_KEY,
    map_text_blocks,
    row_key,
    utf8_bytes,
    with_struct_fields,
    join_findings,
)
from orderlens.llm.kernels.arrays import (
    binary_contents,
    expand_ranges,
    list_array,
    lengths_to_offsets,
    struct_array,
)
from orderlens.llm.kernels.cuckoo import CuckooFilter, ShardedFilter
from orderlens.llm.kernels.text_blocks import TextBlock, iter_text_blocks
from orderlens.operators.lookups import (
    broadcast_if_small,
    fits_broadcast,
    join_salted,
    materialize_and_measure,
)
from orderlens.session import parallelism
from orderlens.sources.folders import PathLike
from orderlens.sources.tables import create_small_df, table_path
from orderlens.sources.workspace import truncate_lineage, staging

MIN_DOCUMENTS = 10
KEY_BYTES = 16
KEYS_PER_TASK = 1_000_000

TABLE_SCHEMAS = {
    "references": "doc_id long, key binary",
    "counts": "key binary, documents long",
    "filters": "shard long, buckets binary",
}
SETTING_NAMES = ("min_documents", "n_shards", "keys_per_task")
CLEANED_FIELD_TYPES = {
    "n_lines": "long",
    "dropped_lines": "array<long>",
    "kept": "binary",
}


def _key(line: bytes) -> bytes | None:
    stripped = line.strip()
    return (
        blake2b(stripped.lower(), digest_size=KEY_BYTES).digest() if stripped else None
    )


def _split(block: TextBlock) -> list[list[bytes]]:
    data = block.data.tobytes()
    return [
        data[start:end].split(b"\n") for start, end in pairwise(block.offsets.tolist())
    ]


def _explode_distinct_keys() -> Column:
    """Explode ``text`` into one row per distinct line key."""

    def extract_keys(block: TextBlock) -> pa.ListArray:
        return pa.array(
            [sorted(set(map(_key, lines)) - {None}) for lines in _split(block)],
            pa.list_(pa.binary()),
        )

    return explode(map_text_blocks(extract_keys, "array<binary>")).alias("key")


def _shard_column(n_shards: int) -> Column:
    """Compute the shard id from the first four bytes of ``key``."""
    return (conv(F.hex(substring("key", 1, 4)), 16, 10).cast("long") % n_shards).alias(
        "shard"
    )


def _shard_ids(keys: pa.Array, n_shards: int) -> np.ndarray:
    return binary_contents(keys, ">u4")[0][:: KEY_BYTES // 4] % n_shards


def _filter_hashes(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the last eight bytes of each key, used as its cuckoo filter hash."""
    return binary_contents(keys, "<i8")[0][1::2]


def _drop_lines(
    block: TextBlock, find_common_keys: Callable[[pa.Array], set[bytes]]
) -> pa.StructArray:
    texts = _split(block)
    keys = [_key(line) for lines in texts for line in lines]
    common_keys = find_common_keys(pa.array(keys, pa.binary()).drop_null())
    keep_mask = [key not in common_keys for key in keys]
    n_lines = np.array([len(lines) for lines in texts])
    offsets = lengths_to_offsets(n_lines)
    dropped = np.flatnonzero(np.logical_not(keep_mask))
    cleaned = [
        b"\n".join(compress(lines, keep_mask[a:b]))
        for lines, (a, b) in zip(texts, pairwise(offsets), strict=True)
    ]
    return struct_array(
        n_lines=n_lines,
        dropped_lines=list_array(
            expand_ranges(0, n_lines)[dropped], np.searchsorted(dropped, offsets)
        ),
        kept=pa.array(cleaned, pa.binary()),
    )


def _update_filter(
    shard: tuple[pa.Scalar], stored: pa.Table, keys: pa.Table
) -> pa.Table:
    """Update a shard's stored filter, given the keys that are common before or after the update."""
    hashes = _filter_hashes(keys["key"])
    order = np.argsort(hashes)
    hashes = hashes[order]
    was_common = keys["was"].to_numpy()[order]
    is_common = keys["now"].to_numpy()[order]
    cuckoo = CuckooFilter(*stored["buckets"].to_pylist())
    cuckoo.delete(hashes[was_common & ~is_common])
    if not cuckoo.insert(hashes[is_common & ~was_common]):
        cuckoo = CuckooFilter.holding(hashes[is_common])
    return pa.table({"shard": [shard[0].as_py()], "buckets": [cuckoo.to_bytes()]})


def _probe_shard(stored: pa.Table, keys: pa.Table) -> pa.Table:
    cuckoo = ShardedFilter([CuckooFilter(*stored["buckets"].to_pylist()).to_bytes()])
    return keys.select(["key"]).filter(cuckoo.may_hold(0, _filter_hashes(keys["key"])))


def _split_by_match(
    df: DataFrame, lookup_df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows with a null-safe join to ``lookup_df`` on ``join_key``."""
    values = materialize_and_measure(
        lookup_df.select(col(join_key).alias("touched")).distinct()
    )
    values = broadcast_if_small(values, BROADCAST_BYTES // 4)
    condition = expr(f"{join_key} <=> touched")
    return df.join(values, condition, "semi"), df.join(values, condition, "anti")


@dataclass(frozen=True)
class LineIndex:
    """An immutable snapshot of the index. Updates return a new snapshot and leave this one usable.

    Rows with the same ``doc_id``, including null, count as one document, so inserts are idempotent.
    Ids may be of any type; an empty index adopts the id type of the first documents inserted.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_documents: int
    n_shards: int
    keys_per_task: int = KEYS_PER_TASK

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_documents: int = MIN_DOCUMENTS,
        n_shards: int | None = None,
        keys_per_task: int = KEYS_PER_TASK,
    ) -> "LineIndex":
        """Create an empty index with common-key threshold ``min_documents`` and, by default, one shard per task."""
        if min_documents < 1:
            raise ValueError("a key must need at least one document to be common")
        if keys_per_task < 1:
            raise ValueError("a task must hold at least one key")
        tables = (
            create_small_df(spark, [], schema) for schema in TABLE_SCHEMAS.values()
        )
        return cls(
            *tables, min_documents, n_shards or parallelism(spark), keys_per_task
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: PathLike) -> "LineIndex":
        settings = spark.read.parquet(table_path(folder, "settings")).first()
        return cls(
            *(spark.read.parquet(table_path(folder, name)) for name in TABLE_SCHEMAS),
            *settings,
        )

    def save(self, folder: PathLike) -> None:
        """Write this snapshot to a new folder. Settings are written last, so a partial write cannot be loaded."""
        values = [getattr(self, name) for name in SETTING_NAMES]
        schema = ", ".join(f"{name} long" for name in SETTING_NAMES)
        settings = create_small_df(self.counts.sparkSession, [values], schema)
        for name, table in {
            **{name: getattr(self, name) for name in TABLE_SCHEMAS},
            "settings": settings,
        }.items():
            table.write.parquet(table_path(folder, name))

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add the lines of ``docs`` (doc_id, text) to the index. To update a document, delete it first."""
        incoming = docs.select("doc_id", _explode_distinct_keys())
        if self.references.isEmpty():
            added = truncate_lineage(incoming.distinct())
            return self._updated(added, added, +1)
        existing, _ = _split_by_match(self.references, docs, "doc_id")
        added = truncate_lineage(incoming.subtract(existing))
        return self._updated(self.references.union(added), added, +1)

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove ``docs`` from the index by ``doc_id``. Unknown ids are ignored."""
        deleted, remaining = _split_by_match(self.references, docs, "doc_id")
        return self._updated(truncate_lineage(remaining), truncate_lineage(deleted), -1)

    def _recounted(self, changed_refs: DataFrame, delta: int) -> DataFrame:
        """Return each key's old (``before``) and new (``documents``) count, adding ``delta`` per changed reference."""
        affected = unaffected = self.counts.selectExpr(
            "key", "documents AS before", "documents"
        )
        if not self.counts.isEmpty():
            affected, unaffected = _split_by_match(affected, changed_refs, "key")
            unaffected = truncate_lineage(unaffected)
        by_key = affected.union(
            changed_refs.selectExpr("key", "0L AS before", f"{delta}L AS documents")
        ).groupBy("key")
        totals = by_key.agg(
            expr("sum(before) AS before"), expr("sum(documents) AS documents")
        )
        return truncate_lineage(totals).union(unaffected)

    def _updated(
        self, references: DataFrame, changed_refs: DataFrame, delta: int
    ) -> "LineIndex":
        totals = self._recounted(changed_refs, delta)
        was_common, is_common = (
            col(name) >= self.min_documents for name in ("before", "documents")
        )
        stored = self.filters
        n_shards = self.n_shards
        n_common = totals.filter(is_common).count()
        if n_common > n_shards * self.keys_per_task:
            # Reshard and rebuild all filters, with headroom for the key count to double before the next reshard.
            stored = stored.limit(0)
            was_common = lit(False)
            n_shards = 2 * n_common // self.keys_per_task
        common = totals.filter(was_common | is_common).select(
            _shard_column(n_shards),
            "key",
            was_common.alias("was"),
            is_common.alias("now"),
        )
        changed_shards = common.filter("was != now").select("shard").distinct()
        needs_update = col("shard").isin(
            [row.shard for row in changed_shards.collect()]
        )
        by_shard = (
            stored.filter(needs_update)
            .groupBy("shard")
            .cogroup(common.filter(needs_update).groupBy("shard"))
        )
        filters = truncate_lineage(
            by_shard.applyInArrow(_update_filter, TABLE_SCHEMAS["filters"]).union(
                stored.filter(~needs_update)
            )
        )
        counts = totals.filter("documents > 0").drop("before")
        return replace(
            self,
            references=references,
            counts=counts,
            filters=filters,
            n_shards=n_shards,
        )

    def common_keys(self) -> DataFrame:
        return self.counts.filter(col("documents") >= self.min_documents).select("key")

    def mark(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES // 4
    ) -> DataFrame:
        """Add ``n_lines``, ``dropped_lines`` (zero-based line numbers) and ``kept`` (the remaining text).

        A null or empty text counts as one empty line, which is retained. If the filters and the common keys each fit
        in ``broadcast_bytes``, this is a single pass with no shuffle; otherwise the keys are shuffled by shard.
        """
        df, cleaned, temp_columns = self._cleaned(docs, broadcast_bytes)
        cleaned = cleaned.withField("kept", cleaned["kept"].cast("string"))
        return with_struct_fields(df, cleaned, CLEANED_FIELD_TYPES).drop(*temp_columns)

    def clean(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES // 4
    ) -> DataFrame:
        """Remove the common lines that ``mark`` identifies from ``text``, preserving all rows and null texts."""
        df, cleaned, temp_columns = self._cleaned(docs, broadcast_bytes)
        text = when(col("text").isNotNull(), cleaned["kept"].cast("string"))
        return df.withColumn("text", text).drop(*temp_columns)

    def _cleaned(
        self, docs: DataFrame, broadcast_bytes: int
    ) -> tuple[DataFrame, Column, list[str]]:
        result_type = ", ".join(
            f"{name} {data_type}" for name, data_type in CLEANED_FIELD_TYPES.items()
        )
        if all(
            fits_broadcast(table, broadcast_bytes)
            for table in (self.filters, self.common_keys())
        ):
            probe = self._local_probe()
            return (
                docs,
                map_text_blocks(lambda block: _drop_lines(block, probe), result_type),
                [],
            )

        @arrow_udf(result_type)
        def drop_common_lines(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, key_lists in batches:
                common = set(key_lists.flatten().to_pylist())
                yield from (
                    _drop_lines(block, lambda _, common=common: common)
                    for block in iter_text_blocks(texts)
                )

        df, keys_column = join_findings(docs, self._common_keys_by_row(docs))
        return df, drop_common_lines(utf8_bytes(), keys_column), [keys_column]

    def _local_probe(self) -> Callable[[pa.Array], set[bytes]]:
        """Build a common-key lookup function backed by in-memory copies of the filters and the common keys."""
        stored = dict(self.filters.collect())
        n_shards = self.n_shards
        cuckoo = ShardedFilter(
            [
                stored.get(shard) or CuckooFilter().to_bytes()
                for shard in range(n_shards)
            ]
        )
        sorted_keys = np.sort(
            binary_contents(self.common_keys().toArrow()["key"], f"S{KEY_BYTES}")[0]
        )

        def find_common_keys(keys: pa.Array) -> set[bytes]:
            hits = pc.unique(
                keys.filter(
                    cuckoo.may_hold(_shard_ids(keys, n_shards), _filter_hashes(keys))
                )
            )
            hit_keys = binary_contents(hits, sorted_keys.dtype)[0]
            is_confirmed = np.searchsorted(
                sorted_keys, hit_keys, side="right"
            ) > np.searchsorted(sorted_keys, hit_keys)
            return set(hits.filter(is_confirmed).to_pylist())

        return find_common_keys

    def _filter_hits(self, keys: DataFrame) -> DataFrame:
        """Return the distinct keys of a materialized table that hit their shard's filter, false positives included."""
        n_slices = keys.count() // (self.n_shards * self.keys_per_task) + 1
        slice_id = expr(f"pmod(hash(key), {n_slices}) AS slice")
        distinct_keys = (
            keys.select("key")
            .distinct()
            .select(_shard_column(self.n_shards), slice_id, "key")
        )
        replicas = self.filters.selectExpr(
            "shard", f"explode(sequence(0, {n_slices - 1})) AS slice", "buckets"
        )
        by_slice = replicas.groupBy("shard", "slice").cogroup(
            distinct_keys.groupBy("shard", "slice")
        )
        return by_slice.applyInArrow(_probe_shard, "key binary")

    def _common_keys_by_row(self, docs: DataFrame) -> DataFrame:
        """Find each row's common keys: probe each distinct key once and join confirmed hits back, salting hot keys."""
        with staging(docs.sparkSession, "line-dedup") as stage:
            keys = stage(docs.select(*row_key(), _explode_distinct_keys()))
            confirmed = self._filter_hits(keys).join(self.common_keys(), "key", "semi")
            flagged = join_salted(
                keys,
                stage(confirmed.withColumn("common", lit(True))),
                ["key"],
                spread_by="doc_id",
            )
            return truncate_lineage(
                flagged.filter("common")
                .groupBy(*ROW_KEY)
                .agg(collect_set("key").alias("finding"))
            )
