r"""Near-duplicate detection using SimHash (Charikar, 2002) and an exact Hamming distance search.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some segment differs by at
most one bit. For a distance of three, that means two 32-bit segments. Each distinct segment value is expanded into
variants with one wildcard bit, and an equi-join on the variants pairs values that are one bit apart. A variant
matches at most two values, so the join has no hot keys and no fan-out.

Fingerprints that share a value or a joined variant form a candidate bucket (the ``cell`` column), within which full
distances are verified. A bucket too large for one task is split on the bits that vary among its members, without
losing any matching pair. Tasks emit only enough edges to preserve connectivity, never all pairs.
"""

from collections.abc import Iterator
from itertools import count, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    isnull,
    struct,
)
from xxhash import xxh64_intdigest

from orderlens.llm.columns import (
    ROW_KEY,
    join_skewed,
    map_text_blocks,
    row_key,
    temp_column_name,
    join_findings,
)
from orderlens.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_TASK,
    connected_components,
    contract_edges,
)
from orderlens.llm.kernels.arrays import expand_ranges, lengths_to_offsets
from orderlens.llm.kernels.text_blocks import TextBlock
from orderlens.operators.lookups import shuffled
from orderlens.sources.tables import union_all
from orderlens.sources.workspace import Stage, truncate_lineage, staging

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_SIZE = 4096

SHINGLE_BATCH_SIZE = 1 << 15


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[start:] for start in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    r"""Compute the SimHash of the full ``text``: a bit is set if it is set in the XXH64 of over half the shingles.

    Words are runs of ``[^\x20\x09-\x0D]`` with A-Z lowercased. A shingle is ``shingle_words`` consecutive words joined
    by spaces, and repeated shingles count each time. A text with fewer words forms a single shingle. A text that is
    null or has no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_block(block: TextBlock) -> pa.Array:
        data = block.data.tobytes()
        packed = b"".join(
            _compute_fingerprint(data[a:b], shingle_words)
            for a, b in pairwise(block.offsets.tolist())
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_text_blocks(fingerprint_block, "long")


def _explode_segments(fingerprints: DataFrame, n_segments: int) -> DataFrame:
    """Return one row per fingerprint and segment, with its ``first`` and ``last`` bit index and masked ``value``."""
    offsets = [BITS * i // n_segments for i in range(n_segments + 1)]
    bounds_sql = ", ".join(
        f"named_struct('first', {start}, 'last', {end - 1})"
        for start, end in pairwise(offsets)
    )
    value_sql = f"fingerprint & shiftleft(-1L, first) & shiftrightunsigned(-1L, {BITS - 1} - last)"
    return fingerprints.selectExpr(
        "fingerprint", f"inline(array({bounds_sql}))"
    ).withColumn("value", expr(value_sql))


def _assign_initial_buckets(
    fingerprints: DataFrame, max_distance: int, stage: Stage
) -> DataFrame:
    """Return (cell, fingerprint) rows such that every pair within ``max_distance`` shares a bucket.

    Buckets whose hashed ids collide are merged.
    """
    segments = _explode_segments(fingerprints, max_distance // 2 + 1)
    value_counts = stage(segments.groupBy("first", "last", "value").count())
    variants = value_counts.selectExpr(
        "first", "value", "explode(sequence(first, last)) AS wildcard"
    )
    variants = variants.selectExpr(
        "first", "wildcard", "value & ~shiftleft(1L, wildcard) AS variant", "value"
    )
    bit_unset, bit_set = (
        variants.filter(f"variant {op} value").drop("value") for op in ("=", "!=")
    )
    joined = bit_unset.join(shuffled(bit_set), ["variant", "wildcard", "first"])

    pair_values_sql = (
        "explode(array(variant, variant | shiftleft(1L, wildcard))) AS value"
    )
    one_bit_matches = joined.selectExpr(
        "xxhash64(wildcard, variant) AS cell", "first", pair_values_sql
    )
    exact_matches = value_counts.filter("count > 1").selectExpr(
        f"xxhash64({BITS} + first, value) AS cell", "first", "value"
    )
    # The collected list is bounded: a value has at most one bucket per bit, plus its exact-match bucket.
    buckets = (
        one_bit_matches.union(exact_matches)
        .groupBy("first", "value")
        .agg(collect_list("cell").alias("cells"))
    )
    members = join_skewed(
        segments, stage(buckets), "first", "value", spread_by="fingerprint"
    )
    return members.selectExpr("explode(cells) AS cell", "fingerprint")


def _compute_split_masks(
    members: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Distribute each oversized bucket's varying bits round-robin across ``max_distance + 1`` ``masks``.

    A pair within ``max_distance`` agrees on all bits of at least one mask. If a bucket has fewer varying bits than
    masks, all its members match each other. Its ``masks`` is then null, and its smallest member (``least``) can
    represent the bucket.
    """
    bucket_stats = members.groupBy("cell").agg(
        expr("count(*) AS size"),
        expr("min(fingerprint) AS least"),
        expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
    )
    bits_sql = f"filter(transform(sequence(0, {BITS - 1}), bit -> shiftleft(1L, bit)), bit -> (varying & bit) != 0) AS bits"
    mask_bits_sql = f"filter(bits, (bit, number) -> number % {max_distance + 1} = mask)"
    masks_sql = f"transform(sequence(0, {max_distance}), mask -> aggregate({mask_bits_sql}, 0L, (joined, bit) -> joined | bit))"
    oversized = bucket_stats.filter(col("size") > cell_size).selectExpr(
        "cell", "least", bits_sql
    )
    return oversized.selectExpr(
        "cell", "least", f"if(size(bits) > {max_distance}, {masks_sql}, NULL) AS masks"
    )


def _find_close_edges(
    buckets: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that connect the members of each bucket that are within ``max_distance`` of each other.

    Comparisons are vectorised across all buckets, which are sorted by descending size.
    """
    sizes = buckets.value_lengths().to_numpy()
    order = np.argsort(-sizes)
    members = buckets.take(order).flatten().to_numpy()
    sizes = sizes[order]
    offsets = lengths_to_offsets(sizes)
    remaining_in_bucket = np.repeat(sizes, sizes) - expand_ranges(1, sizes)
    edges = [(members[:0], members[:0])]
    n_new_edges = 0
    for lag in range(1, sizes.max(initial=0)):
        end = offsets[np.count_nonzero(sizes > lag)] - lag
        distances = np.bitwise_count(
            (members[:end] ^ members[lag : end + lag]).view(np.uint64)
        )
        matches = np.flatnonzero(
            (distances <= max_distance) & (remaining_in_bucket[:end] >= lag)
        )
        edges.append((members[matches], members[matches + lag]))
        if (n_new_edges := n_new_edges + len(matches)) > EDGES_PER_TASK:
            edges = [contract_edges(*np.hstack(edges))]
            n_new_edges = 0
    return contract_edges(*np.hstack(edges))


def _build_verified_edges(
    members: DataFrame, max_distance: int, cell_size: int, stage: Stage
) -> DataFrame:
    bounded_members, known_edges = [], []
    for level in count():
        members = stage(members)
        masks = stage(_compute_split_masks(members, max_distance, cell_size))
        if masks.isEmpty():
            bounded_members.append(members)
            break
        with_masks = stage(join_skewed(members, masks, "cell", spread_by="fingerprint"))
        bounded_members.append(
            with_masks.filter("least IS NULL").select("cell", "fingerprint")
        )
        clique_members = with_masks.filter("least IS NOT NULL AND masks IS NULL")
        known_edges.append(
            clique_members.selectExpr("fingerprint AS node", "least AS root")
        )
        exploded = with_masks.selectExpr(
            "cell", "fingerprint", "explode(masks) AS mask"
        )
        members = exploded.selectExpr(
            "xxhash64(cell, mask, fingerprint & mask) AS cell", "fingerprint"
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_find_close_edges(batch["members"], max_distance)),
                ["node", "root"],
            )

    buckets = (
        union_all(bounded_members)
        .groupBy("cell")
        .agg(collect_list("fingerprint").alias("members"))
    )
    return union_all(
        [
            buckets.select("members").mapInArrow(verify_candidates, EDGE_SCHEMA),
            *known_edges,
        ]
    )


def link_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, cell_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Add a ``component`` column holding the smallest ``fingerprint`` in each row's connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``df`` (doc_id, fingerprint) is
    scanned several times, so it should be materialised. Fingerprints are deduplicated before the search, and pairwise
    comparisons are limited to buckets of at most ``cell_size`` fingerprints.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be between 0 and {BITS - 1} bits")
    with staging(df.sparkSession, "simhash") as stage:
        fingerprints = stage(df.select("fingerprint").distinct())
        edges = _build_verified_edges(
            _assign_initial_buckets(fingerprints, max_distance, stage),
            max_distance,
            cell_size,
            stage,
        )
        roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = join_skewed(df, roots, "fingerprint", spread_by="doc_id")
    return with_roots.withColumn("component", coalesce("root", "fingerprint")).drop(
        "root"
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with the key of its component's representative as ``leader``.

    The representative has the smallest row key, with null ids sorted last. Single-row components have a null ``leader``.
    """
    fingerprints = truncate_lineage(
        docs.select(*row_key(), fingerprint(shingle_words).alias("fingerprint"))
    )
    with_components = truncate_lineage(link_fingerprints(fingerprints, max_distance))
    min_key = F.min(struct(isnull("doc_id").alias("unnamed"), *ROW_KEY)).alias("leader")
    representatives = (
        with_components.groupBy("component")
        .agg(min_key, expr("count(*) AS size"))
        .filter("size > 1")
        .drop("size")
    )
    return join_skewed(
        with_components,
        truncate_lineage(representatives),
        "component",
        spread_by="doc_id",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest non-null id in the row's connected component, including its own.
    Texts without words have fingerprint zero and are linked like any other.
    """
    with_representatives = _with_representatives(docs, shingle_words, max_distance)
    return with_representatives.selectExpr(
        "doc_id", "fingerprint", "coalesce(leader.doc_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, unchanged.

    If that row has duplicates, only one copy is kept.
    """
    near_duplicates = _with_representatives(docs, shingle_words, max_distance).filter(
        "leader IS NOT NULL"
    )
    representative_count = count_if(
        expr("doc_id <=> leader.doc_id AND text_hash = leader.text_hash")
    ).alias("finding")
    duplicate_keys = truncate_lineage(
        near_duplicates.groupBy(*ROW_KEY)
        .agg(representative_count)
        .filter("finding != 1")
    )
    joined, count_col = join_findings(docs, duplicate_keys)
    deduplicated = joined.filter(isnull(count_col))
    if not duplicate_keys.filter("finding > 1").isEmpty():
        key_col = temp_column_name()
        representative_copies = joined.filter(col(count_col) > 1).withColumn(
            key_col, struct(*row_key())
        )
        deduplicated = deduplicated.union(
            representative_copies.dropDuplicates([key_col]).drop(key_col)
        )
    return deduplicated.drop(count_col)
