"""Corpus-wide exact substring deduplication: remove every long byte string that occurs in an earlier document.

Matches are found by streaming later text through run-length Burrows-Wheeler indexes of earlier text
(``kernels.run_length_index``). The corpus is too large for a single index, so each round first co-locates candidate
matches in shards of bounded size:

1. Passages are hash-partitioned into *home* partitions. Each emits one record per distinct anchor
   (``kernels.anchors``) of its windows, with the earliest document. With this pre-aggregation, even an anchor that
   occurs in a third of all documents costs only one record per home partition.
2. Each anchor bucket selects the earliest document as the anchor's *owner*, and returns the owners of shared anchors.
3. Home partitions extract the text covered by shared anchors and route it to the owner's shard: the owner's text as a
   source, all other text as a pattern. The patterns of a heavily duplicated source are salted across several shards,
   and the source is replicated to each.
4. Each shard indexes its sources and marks the pattern windows whose matching statistic equals the window length.
   Equal windows have equal anchors, so such a match lies in the owner, which is an earlier document.

A window missing from the owner may still occur in two later documents. It is then unmatched in all of them, so the
next round processes only the unmatched windows, each as its own anchor. Every round resolves the owners' windows, and
only hash collisions remain after the second. Hashes therefore determine routing, but never what is removed.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, length, lit, pmod, xxhash64
from pyspark.sql.types import IntegralType

from orderlens.llm.columns import (
    ROW_KEY,
    row_key,
    utf8_bytes,
    with_struct_fields,
    join_findings,
)
from orderlens.llm.kernels.anchors import AnchorRuns, anchor_runs
from orderlens.llm.kernels.arrays import (
    binary_array,
    binary_contents,
    expand_ranges,
    lengths_to_offsets,
    segment_indices,
    run_offsets,
    splitmix64,
    true_runs,
)
from orderlens.llm.kernels.run_length_index import RunLengthIndex
from orderlens.llm.kernels.text_blocks import iter_text_blocks
from orderlens.llm.spans import remove_spans, merge_spans_by_group
from orderlens.session import parallelism, slice_count
from orderlens.sources.tables import create_small_df, union_all
from orderlens.sources.workspace import truncate_lineage, staging

WINDOW_BYTES = 50
PASSAGE_BYTES = 32 << 10

# Target text size of a group (home partition, bucket or shard), assuming one anchor per BYTES_PER_ANCHOR bytes.
GROUP_BYTES = 6 << 20
BYTES_PER_ANCHOR = 10
MIN_GROUP_BYTES = 256 << 10
PATTERNS_PER_SOURCE = 128

PASSAGE_SCHEMA = "doc_id long, text_hash long, start long, bytes binary"
REGION_SCHEMA = f"{PASSAGE_SCHEMA}, is_source boolean, first_shard long, n_shards long"
ROUND_OUTPUT_SCHEMA = f"{PASSAGE_SCHEMA}, end long"

# Anchor records are shuffled as one row per (home, bucket), with each field packed into one binary value.
RECORD_FIELDS = {"anchor": "<u4", "doc_id": "<i8", "piece": "<i4", "copies": "<i4"}
PACKED_RECORDS_SCHEMA = "home long, bucket long, " + ", ".join(
    f"packed_{name} binary" for name in RECORD_FIELDS
)

Records = dict[str, np.ndarray]


def _pack_records(records: Records) -> pa.Table:
    """Pack records into one row per (home, bucket). The input must already be grouped by those keys."""
    offsets = run_offsets(records["home"], records["bucket"])
    keys = {name: records[name][offsets[:-1]] for name in ("home", "bucket")}
    fields = {
        name: records[name].astype(dtype) for name, dtype in RECORD_FIELDS.items()
    }
    return pa.table(
        keys
        | {
            f"packed_{name}": binary_array(values, offsets)
            for name, values in fields.items()
        }
    )


def _unpack_records(packed: pa.Table) -> Records:
    records = {
        name: binary_contents(packed[f"packed_{name}"], dtype)[0]
        for name, dtype in RECORD_FIELDS.items()
    }
    sizes = (
        pc.binary_length(packed["packed_anchor"]).to_numpy()
        // records["anchor"].itemsize
    )
    return records | {
        name: np.repeat(packed[name].to_numpy(), sizes) for name in ("home", "bucket")
    }


def _slice_passages(
    passages: pa.Table, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Slice the given byte ranges from the given rows and return them as passage columns."""
    data, offsets = binary_contents(passages["bytes"])
    sliced_bytes = data.take(expand_ranges(offsets[rows] + starts, ends - starts))
    return {
        **{name: passages[name].take(rows) for name in ROW_KEY},
        "start": passages["start"].to_numpy()[rows] + starts,
        "bytes": binary_array(sliced_bytes, lengths_to_offsets(ends - starts)),
    }


@dataclass(frozen=True)
class _DedupRound:
    """The four steps of a deduplication round, each applied by Spark to one group at a time."""

    number: int
    window_bytes: int
    anchor_bytes: int
    n_groups: int
    index_bytes: int

    def _runs(self, passages: pa.Table) -> AnchorRuns:
        """Compute the passages' anchor runs, encoding each anchor as its bucket id followed by 32 hash bits."""
        runs = anchor_runs(
            passages["bytes"], self.window_bytes, self.anchor_bytes, self.number
        )
        buckets = (runs.anchor >> 32) * self.n_groups >> 32
        return runs._replace(
            anchor=(buckets << 32 | runs.anchor & 0xFFFFFFFF).view(np.int64)
        )

    def announce(self, passages: pa.Table) -> pa.Table:
        passages = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        runs = self._runs(passages)
        doc_ids = passages["doc_id"].to_numpy()
        order = np.argsort(runs.anchor)
        group_offsets = run_offsets(runs.anchor.take(order))
        first, last = (
            ufunc.reduceat(order, group_offsets[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        counts = np.zeros(len(order), np.int32)
        counts[first] = np.where(
            doc_ids[runs.passage[first]] == doc_ids[runs.passage[last]],
            1,
            np.diff(group_offsets),
        )

        # Keep records in document order within each packed row, which compresses best.
        buckets, first = np.divmod(
            np.sort(runs.anchor.take(first) >> 32 << 32 | first), 1 << 32
        )
        rows = runs.passage.take(first)
        return _pack_records(
            {
                "home": np.full(len(first), passages["home"][0].as_py()),
                "bucket": buckets,
                "anchor": runs.anchor.take(first),
                "doc_id": doc_ids[rows],
                "piece": (passages["start"].to_numpy() // PASSAGE_BYTES)[rows],
                "copies": counts.take(first),
            }
        )

    def elect(self, packed_anchors: pa.Table) -> pa.Table:
        records = _unpack_records(packed_anchors)
        order = np.argsort(records["anchor"])
        group_offsets = run_offsets(records["anchor"].take(order))
        counts = np.add.reduceat(
            records["copies"].take(order), group_offsets[:-1], dtype=np.int64
        )
        sizes = np.diff(group_offsets)[counts > 1]
        shared_idx = order[expand_ranges(group_offsets[:-1][counts > 1], sizes)]

        def min_over_anchor(values: np.ndarray) -> np.ndarray:
            return np.repeat(
                np.minimum.reduceat(values, lengths_to_offsets(sizes)[:-1]), sizes
            )

        owners = {name: values[shared_idx] for name, values in records.items()}
        owner_ids = min_over_anchor(owners["doc_id"])
        int32_max = np.iinfo(np.int32).max
        owners["piece"] = min_over_anchor(
            np.where(owners["doc_id"] == owner_ids, owners["piece"], int32_max)
        )
        owners["doc_id"], owners["copies"] = owner_ids, np.repeat(
            counts[counts > 1].clip(max=int32_max), sizes
        )
        input_order = np.argsort(shared_idx)
        return _pack_records(
            {name: values[input_order] for name, values in owners.items()}
        )

    def cut_regions(self, passages: pa.Table, packed_owners: pa.Table) -> pa.Table:
        runs = self._runs(passages)
        owners = _unpack_records(packed_owners)
        lookup = pc.index_in(
            runs.anchor, pa.array(owners["bucket"] << 32 | owners["anchor"])
        )
        shared_idx = np.flatnonzero(lookup.is_valid().to_numpy(zero_copy_only=False))
        owner_idx = lookup.drop_null().to_numpy()
        owner_ids = owners["doc_id"][owner_idx]
        owner_pieces = owners["piece"][owner_idx]
        # Round the shard count up to a power of two so that it rarely changes within a duplicated passage.
        target_shards = np.maximum(owners["copies"][owner_idx] / PATTERNS_PER_SOURCE, 1)
        n_shards = np.minimum(
            2 ** np.ceil(np.log2(target_shards)).astype(np.int64), self.n_groups
        )

        region_offsets = run_offsets(
            shared_idx - np.arange(len(shared_idx)),
            runs.passage[shared_idx],
            owner_ids,
            owner_pieces,
            n_shards,
        )
        region_starts = region_offsets[:-1]
        first = shared_idx[region_offsets[:-1]]
        last = shared_idx[region_offsets[1:] - 1]
        columns = _slice_passages(
            passages,
            runs.passage[first],
            runs.first[first],
            runs.end[last] + self.window_bytes - 1,
        )
        first_shard = (
            splitmix64(
                splitmix64(owner_ids[region_starts])
                + owner_pieces[region_starts].astype(np.uint64)
            )
            % self.n_groups
        )
        columns["is_source"] = columns["doc_id"].to_numpy() == owner_ids[region_starts]
        return pa.table(
            columns
            | {
                "first_shard": first_shard.view(np.int64),
                "n_shards": n_shards[region_starts],
            }
        )

    def match(self, regions: pa.Table) -> pa.Table:
        """Match a shard's patterns against its sources.

        Returns the matched byte ranges with empty ``bytes``, and the unmatched windows as passages.
        """
        sources = regions["bytes"].filter(regions["is_source"]).unique()
        patterns = regions.filter(pc.invert(regions["is_source"]))
        encoded_patterns = patterns["bytes"].combine_chunks().dictionary_encode()
        data, offsets = binary_contents(encoded_patterns.dictionary)

        is_matched = np.zeros(len(data), bool)
        for source_block in iter_text_blocks(sources, self.index_bytes):
            index = RunLengthIndex(
                source_block.data, source_block.offsets, self.window_bytes
            )
            for block in iter_text_blocks(
                encoded_patterns.dictionary, 2 * self.index_bytes
            ):
                is_full_match = (
                    index.matching_statistics(block.data, block.offsets)
                    == self.window_bytes
                )
                is_matched[
                    offsets[block.rows.start] : offsets[block.rows.stop]
                ] |= is_full_match
        is_unmatched = ~is_matched
        is_unmatched[offsets[1:, None] - np.arange(1, self.window_bytes)] = False

        def to_byte_ranges(
            window_mask: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Return (rows, starts, ends) for each run of windows, repeated for every row with that pattern."""
            run_starts, run_ends = true_runs(window_mask)
            base_offsets = offsets[segment_indices(offsets, run_starts)]
            pattern_run_offsets = np.searchsorted(run_starts, offsets)
            pattern_idx = encoded_patterns.indices.to_numpy()
            n_runs = np.diff(pattern_run_offsets)[pattern_idx]
            run_idx = expand_ranges(pattern_run_offsets[pattern_idx], n_runs)
            rows = np.repeat(np.arange(len(pattern_idx)), n_runs)
            return (
                rows,
                (run_starts - base_offsets)[run_idx],
                (run_ends - base_offsets)[run_idx] + self.window_bytes - 1,
            )

        rows, starts, ends = to_byte_ranges(is_matched)
        matched = _slice_passages(patterns, rows, starts, starts)
        matched["end"] = matched["start"] + ends - starts
        unmatched = _slice_passages(patterns, *to_byte_ranges(is_unmatched))
        unmatched["end"] = pa.nulls(len(unmatched["start"]), pa.int64())
        return pa.concat_tables([pa.table(matched), pa.table(unmatched)])


def _run_round(steps: _DedupRound, passages: DataFrame) -> DataFrame:
    """Run one round. Output rows with a non-null ``end`` are spans to remove; the rest are the next round's passages."""
    n_partitions = min(steps.n_groups, slice_count(passages.sparkSession))
    partition_key = pmod(xxhash64(*ROW_KEY, "start"), lit(steps.n_groups))
    # Both passes over the home partitions reuse this shuffle.
    partitioned = passages.withColumn("home", partition_key).repartition(
        n_partitions, "home"
    )

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartition(n_partitions, key).groupBy(key)

    anchors = partitioned.groupBy("home").applyInArrow(
        lambda table: steps.announce(table), PACKED_RECORDS_SCHEMA
    )
    owners = repartition_and_group(anchors, "bucket").applyInArrow(
        lambda table: steps.elect(table), PACKED_RECORDS_SCHEMA
    )
    cogrouped = partitioned.groupBy("home").cogroup(
        repartition_and_group(owners, "home")
    )
    regions = cogrouped.applyInArrow(
        lambda table, packed_owners: steps.cut_regions(table, packed_owners),
        REGION_SCHEMA,
    )
    salts_sql = "if(is_source, sequence(0, n_shards - 1), array(pmod(xxhash64(doc_id, start), n_shards)))"
    salted = regions.selectExpr("*", f"explode({salts_sql}) AS salt")
    sharded = salted.selectExpr(
        *passages.columns,
        "is_source",
        f"(first_shard + salt) % {steps.n_groups} AS shard",
    )
    return repartition_and_group(sharded, "shard").applyInArrow(
        lambda table: steps.match(table), ROUND_OUTPUT_SCHEMA
    )


def _build_initial_passages(docs: DataFrame, window_bytes: int) -> DataFrame:
    """Split texts into passages that overlap by ``window_bytes - 1``, so each window is in exactly one passage."""
    texts = docs.select(*row_key(), utf8_bytes().alias("bytes"))
    if not isinstance(texts.schema[0].dataType, IntegralType):
        raise TypeError(
            "doc_id decides which document is the earlier one, and must be an integer; number them first"
        )
    texts = texts.withColumn("doc_id", col("doc_id").cast("long"))
    texts = texts.filter(f"doc_id IS NOT NULL AND length(bytes) >= {window_bytes}")
    exploded = texts.selectExpr(
        "*",
        f"explode(sequence(0L, length(bytes) - {window_bytes}, {PASSAGE_BYTES})) AS start",
    )
    passage_sql = (
        f"substring(bytes, start + 1, {PASSAGE_BYTES + window_bytes - 1}) AS bytes"
    )
    return exploded.selectExpr(*ROW_KEY, "start", passage_sql)


def _prepare_passages(
    passages: DataFrame, group_bytes: int
) -> tuple[DataFrame, int, int]:
    """Return the passages to partition, their count and their total size in bytes.

    Duplicate rows hash to the same home partition. If a row's extra copies alone would exceed ``group_bytes``, the
    passages are first deduplicated map-side.
    """
    passage_counts = passages.groupBy(
        *ROW_KEY, "start", length("bytes").alias("size")
    ).count()
    agg_exprs = (
        "max((count - 1) * size)",
        "count(*)",
        "sum(size)",
        "sum(count)",
        "sum(count * size)",
    )
    max_duplicate_bytes, *totals = passage_counts.selectExpr(
        *(f"coalesce({expr}, 0)" for expr in agg_exprs)
    ).first()
    return (
        (passages.distinct(), *totals[:2])
        if max_duplicate_bytes > group_bytes
        else (passages, *totals[2:])
    )


def find_duplicate_spans(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Find the byte spans covered by windows that also occur in an earlier document.

    Returns one row per affected row key, with the spans in the ``finding`` column.
    """
    if window_bytes < 2:
        raise ValueError("a window needs at least two bytes")
    spark = docs.sparkSession
    passages = _build_initial_passages(docs, window_bytes)
    spans = [create_small_df(spark, [], ROUND_OUTPUT_SCHEMA).drop("bytes")]
    with staging(spark, "substring-dedup") as stage:
        for round_number in count():
            passages, n_passages, n_bytes = _prepare_passages(passages, group_bytes)
            if not n_passages:
                break
            anchor_bytes = (
                window_bytes if round_number else math.ceil(window_bytes * 0.6)
            )
            n_anchors = (
                (n_bytes - n_passages * (window_bytes - 1))
                * 2
                / (window_bytes - anchor_bytes + 2)
            )
            load_bytes = max(n_bytes, n_anchors * BYTES_PER_ANCHOR)
            n_groups = math.ceil(
                max(
                    load_bytes / group_bytes,
                    min(load_bytes / MIN_GROUP_BYTES, parallelism(spark)),
                )
            )
            steps = _DedupRound(
                round_number,
                window_bytes,
                anchor_bytes,
                n_groups,
                index_bytes=group_bytes // 4,
            )
            round_output = stage(_run_round(steps, passages))
            spans.append(round_output.filter("end IS NOT NULL").drop("bytes"))
            passages = round_output.filter("end IS NULL").drop("end")
        return truncate_lineage(
            merge_spans_by_group(union_all(spans), ROW_KEY, "finding")
        )


def remove_duplicate_substrings(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove every byte of ``text`` covered by a window that also occurs in a document with a smaller ``doc_id``.

    Adds the ``kept`` bytes, which may end mid-character, and the merged ``removed`` byte spans. Windows are matched
    against the original input and never cross document boundaries. Duplicates within a document, or between rows with
    the same id, are preserved. Null text is treated as empty, and rows with a null id are excluded from matching.
    Raises ``TypeError`` if ``doc_id`` is not an integer column.
    """
    joined, spans_col = join_findings(
        docs, find_duplicate_spans(docs, window_bytes, group_bytes)
    )
    return with_struct_fields(
        joined, remove_spans(col(spans_col)), ["kept", "removed"]
    ).drop(spans_col)
