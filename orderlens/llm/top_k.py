"""Exact top-k search by integer inner product, with coarse-to-fine pruning on segment statistics.

Split two vectors into segments of ``n`` components, with means ``m`` and standard deviations ``s``. Then

    |q - x|^2  >=  sum over segments of  n * ((m_q - m_x)^2 + (s_q - s_x)^2)

(Hwang, Han and Ahn, 2012), and shorter segments give a tighter bound. A candidate can beat a query's k-th best score
``t`` only if ``|q - x|^2 < |q|^2 + |x|^2 - 2t``. The squared norms cancel on both sides, which leaves one inner product
of the statistics to compare with ``t``. Only the pairs that pass at every resolution are scored exactly.

The coarsest bound reduces the shuffle volume. Candidates are clustered into regions of similar vectors, and the min and
max of each statistic in a region bound all its scores (``kernels.envelopes``). A first pass searches one block of each
query's most promising region to get a score threshold. The query is then routed only to regions that could reach it.

Within a region, queries and candidates are partitioned into size-bounded blocks of similar-length vectors. A task
searches one pair of blocks (a tile) and returns at most ``k`` rows per query. Only a few rows per region are collected
or broadcast.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    row_number,
    transform,
    when,
    xxhash64,
)

from orderlens.llm.kernels.arrays import expand_ranges, list_array, lengths_to_offsets
from orderlens.llm.kernels.envelopes import (
    ROUNDING_TOLERANCE,
    Envelopes,
    leading_components,
    nearest_pivots,
    summarize_vectors,
    segment_statistics,
)
from orderlens.session import slice_count
from orderlens.sources.tables import create_small_df
from orderlens.sources.workspace import truncate_lineage

SCALE = 1024
NEIGHBOURS = 10
SEGMENT_LENGTHS = (16, 4, 2)
BLOCK_COMPONENTS = 1 << 21

# These limits cap the envelopes sent to every task at about 8 MB. They affect pruning, never the result.
MAX_REGIONS, OUTLINED_COMPONENTS = 1024, 512
REGIONS_PER_BLOCK = 4

QUERIES_AT_ONCE = 256
CANDIDATES_AT_ONCE = 1024
COMPONENTS_AT_ONCE = 1 << 16
_TILE_KEY = ("region", "query_block", "candidate_block")
INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = SCALE) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or contains a null, NaN or infinity."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


class _VectorBlock(NamedTuple):
    """Vectors sorted by id, with their norms and their segment statistics at each resolution."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    statistics: list[np.ndarray]


def _read_block(rows: pa.Table, width: int) -> _VectorBlock:
    rows = rows.sort_by("vec_id")
    vectors = leading_components(rows["vector"].combine_chunks(), width)
    doubles = vectors.astype(np.float64)
    norms = np.linalg.norm(doubles, axis=1)
    statistics = [
        np.column_stack([*segment_statistics(doubles, n), ROUNDING_TOLERANCE * norms])
        for n in SEGMENT_LENGTHS
    ]
    return _VectorBlock(rows["vec_id"].to_numpy(), vectors, norms, statistics)


def _prune_pairs(
    queries: _VectorBlock,
    rows: np.ndarray,
    thresholds: np.ndarray,
    candidates: _VectorBlock,
    columns: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs that pass every bound. Fully pruned queries and candidates skip the finer resolutions."""
    pair_mask = queries.ids[rows, None] != candidates.ids[columns]
    for query_stats, candidate_stats in zip(
        queries.statistics, candidates.statistics, strict=True
    ):
        pair_mask &= (
            query_stats[rows] @ candidate_stats[columns].T >= thresholds[rows, None]
        )
        row_mask = pair_mask.any(axis=1)
        column_mask = pair_mask.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        pair_mask = pair_mask[row_mask].compress(column_mask, axis=1)
    row, column = np.nonzero(pair_mask)
    return rows[row], columns[column]


def _exact_scores(
    queries: _VectorBlock,
    rows: np.ndarray,
    candidates: _VectorBlock,
    columns: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    batch_size = max(COMPONENTS_AT_ONCE // queries.vectors.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i", queries.vectors[rows[batch]], candidates.vectors[columns[batch]]
        )
    for pair in np.flatnonzero(
        queries.norms[rows] * candidates.norms[columns] > INT64_INFO.max / 2
    ):
        exact_score = queries.vectors[rows[pair]].astype(object) @ candidates.vectors[
            columns[pair]
        ].astype(object)
        if exact_score != int(scores[pair]):
            raise OverflowError(
                f"the inner product {exact_score} does not fit 64 bits; scale the vectors down"
            )
    return scores


def _search(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    k: int,
    at_least: np.ndarray | float = -math.inf,
) -> pa.Table:
    thresholds = np.full(len(queries.ids), at_least)
    results = [np.empty((3, 0), np.int64)]
    for query_start in range(0, len(queries.ids), QUERIES_AT_ONCE):
        rows = np.arange(
            query_start, min(query_start + QUERIES_AT_ONCE, len(queries.ids))
        )
        top_k, offset = results[0], 0
        while offset < len(candidates.ids):
            # Start with small batches, because nothing can be pruned until a query has k scores.
            columns = np.arange(
                offset,
                min(
                    offset + min(offset + k + 1, CANDIDATES_AT_ONCE),
                    len(candidates.ids),
                ),
            )
            offset += len(columns)
            row, column = _prune_pairs(queries, rows, thresholds, candidates, columns)
            scored_pairs = np.stack(
                [row, column, _exact_scores(queries, row, candidates, column)]
            )
            top_k = np.hstack(
                [top_k, scored_pairs[:, scored_pairs[2] >= thresholds[row]]]
            )
            top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
            ranks = expand_ranges(1, np.bincount(top_k[0] - query_start))
            kth_row, _, kth_score = top_k[:, ranks == k]
            thresholds[kth_row], top_k = kth_score, top_k[:, ranks <= k]
        results.append(top_k)
    row, column, score = np.hstack(results)
    return pa.table(
        {"query_id": queries.ids[row], "vec_id": candidates.ids[column], "score": score}
    )


def _tile_width(*tables: pa.Table) -> int:
    """Return the smallest per-table maximum vector length, rounded up to a whole segment.

    Components beyond this width would only be multiplied by zeros.
    """
    length = min(
        table["vector"].combine_chunks().value_lengths().to_numpy().max(initial=1)
        for table in tables
    )
    return math.ceil(length / SEGMENT_LENGTHS[0]) * SEGMENT_LENGTHS[0]


def _prepare_vectors(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid vectors, deduplicated by id, and their estimated total component count.

    Duplicate ids would all hash to one block, so they are removed first, using map-side partial aggregation.
    """
    vectors_df = rows.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    vectors_df = vectors_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    stats_df = vectors_df.selectExpr(
        "count(*)", "count(DISTINCT vec_id)", "coalesce(avg(size(vector)), 0)"
    )
    n_rows, n_ids, mean_length = stats_df.first()
    if n_ids < n_rows:
        vectors_df = vectors_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return vectors_df, math.ceil(n_ids * mean_length)


def _apply_to_outlines(
    func: Callable[[np.ndarray], pa.Array], result_type: str, width: int
) -> Column:
    @arrow_udf(result_type)
    def apply_to_summaries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), CANDIDATES_AT_ONCE):
                yield func(
                    summarize_vectors(vectors.slice(start, CANDIDATES_AT_ONCE), width)
                )

    return apply_to_summaries("vector")


def _assign_regions(
    candidates: DataFrame, n_regions: int
) -> tuple[DataFrame, Envelopes]:
    """Assign each candidate to the ``region`` of its nearest sampled pivot.

    Return the materialized candidates and the regions' envelopes.
    """
    hashed_df = candidates.select(
        xxhash64("vec_id").alias("draw"), F.slice("vector", 1, OUTLINED_COMPONENTS)
    )
    sampled_prefixes = (
        hashed_df.orderBy("draw").limit(n_regions).toArrow().column(1).combine_chunks()
    )
    width = 2 * math.ceil(max(np.median(sampled_prefixes.value_lengths()), 1) / 2)
    pivots = summarize_vectors(sampled_prefixes, width)
    region = _apply_to_outlines(
        lambda stats: pa.array(nearest_pivots(stats, pivots), pa.int32()), "int", width
    )
    assigned_df = truncate_lineage(candidates.withColumn("region", region))

    def compute_partition_envelopes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial = Envelopes(len(pivots), width)
        for batch in batches:
            partial.enclose(
                batch["region"].to_numpy(), summarize_vectors(batch["vector"], width)
            )
        cells = np.flatnonzero(partial.low <= partial.high)
        yield pa.record_batch(
            {
                "cell": cells,
                "low": partial.low.flat[cells],
                "high": partial.high.flat[cells],
            }
        )

    partials_df = assigned_df.mapInArrow(
        compute_partition_envelopes, "cell long, low double, high double"
    )
    cells, low, high = map(
        np.asarray,
        partials_df.groupBy("cell").agg(F.min("low"), F.max("high")).toArrow().columns,
    )
    envelopes = Envelopes(len(pivots), width)
    envelopes.low.flat[cells], envelopes.high.flat[cells] = low, high
    return assigned_df, envelopes


def _route_to_best_region(queries: DataFrame, envelopes: Envelopes) -> DataFrame:
    region = _apply_to_outlines(
        lambda stats: pa.array(envelopes.likeliest(stats), pa.int32()),
        "int",
        envelopes.width,
    )
    return truncate_lineage(queries.withColumn("region", region))


def _route_to_candidate_regions(queries: DataFrame, envelopes: Envelopes) -> DataFrame:
    """Replicate each query to every ``region`` whose upper bound reaches its ``to_beat`` threshold."""

    @arrow_udf("array<int>")
    def find_candidate_regions(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for vectors, thresholds in batches:
            for start in range(0, len(vectors), QUERIES_AT_ONCE):
                bounds = envelopes.bounds(
                    summarize_vectors(
                        vectors.slice(start, QUERIES_AT_ONCE), envelopes.width
                    )
                )
                mask = (
                    bounds
                    >= thresholds.slice(start, QUERIES_AT_ONCE).to_numpy()[:, None]
                )
                yield list_array(
                    np.nonzero(mask)[1].astype(np.int32),
                    lengths_to_offsets(mask.sum(axis=1)),
                )

    routed_df = truncate_lineage(
        queries.withColumn("region", find_candidate_regions("vector", "to_beat"))
    )
    return routed_df.withColumn("region", explode("region"))


class _BlockAssignment(NamedTuple):
    """Rows with their ``block`` index within their region, and the block count per region."""

    rows: DataFrame
    n_blocks: dict[int, int]


def _assign_blocks(rows: DataFrame, block_components: int) -> _BlockAssignment:
    """Hash-partition each region into blocks by id. Vector lengths in a block are within a factor of two."""
    bucketed_df = rows.withColumn(
        "width_bits", expr(f"ceil(log2(greatest(size(vector), {SEGMENT_LENGTHS[0]})))")
    )
    n_blocks, block_ranges = Counter(), []
    for region, width_bits, n_rows in sorted(
        bucketed_df.groupBy("region", "width_bits").count().collect()
    ):
        count = min(math.ceil((n_rows << width_bits) / block_components), n_rows)
        block_ranges.append((region, width_bits, n_blocks[region], count))
        n_blocks[region] += count
    ranges_df = create_small_df(
        rows.sparkSession,
        block_ranges,
        "region int, width_bits long, first_block long, n_blocks long",
    )
    joined_df = bucketed_df.join(broadcast(ranges_df), ["region", "width_bits"])
    return _BlockAssignment(
        joined_df.selectExpr(
            *rows.columns, "first_block + pmod(hash(vec_id), n_blocks) AS block"
        ),
        n_blocks,
    )


def _top_k_across_tiles(
    queries: _BlockAssignment, candidates: _BlockAssignment, k: int
) -> DataFrame:
    """Search all tiles and return the top ``k`` per query. Candidates in regions without queries are not shuffled."""
    spark = queries.rows.sparkSession
    n_tiles = sum(
        count * candidates.n_blocks.get(region, 0)
        for region, count in queries.n_blocks.items()
    )

    def group_by_tile(
        side: _BlockAssignment, other: _BlockAssignment, side_col: str, other_col: str
    ) -> GroupedData:
        counts_df = broadcast(
            create_small_df(
                spark, other.n_blocks.items(), f"region int, {other_col} long"
            )
        )
        tiled_df = side.rows.withColumnRenamed("block", side_col).join(
            counts_df, "region"
        )
        tiled_df = tiled_df.withColumn(
            other_col, expr(f"explode(sequence(0L, {other_col} - 1))")
        )
        return tiled_df.repartition(
            min(max(n_tiles, 1), slice_count(spark)), *_TILE_KEY
        ).groupBy(*_TILE_KEY)

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        width = _tile_width(query_rows, candidate_rows)
        thresholds = query_rows.sort_by("vec_id")["to_beat"].to_numpy()
        return _search(
            _read_block(query_rows, width),
            _read_block(candidate_rows, width),
            k,
            thresholds,
        )

    tiles = group_by_tile(queries, candidates, "query_block", "candidate_block")
    tiles = tiles.cogroup(
        group_by_tile(candidates, queries, "candidate_block", "query_block")
    )
    matches_df = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = NEIGHBOURS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. A candidate with the query's own id is excluded, and ties go
    to the smaller id. Rows with a null id, vector or component are dropped, and rows are deduplicated by id, keeping
    the lexicographically smallest vector. Shorter vectors are zero-padded, and int64 score overflow fails the search.

    If all candidates fit in one block of ``block_components``, region pruning and the first pass are skipped.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (queries, _), (candidates, n_components) = _prepare_vectors(
        queries
    ), _prepare_vectors(candidates)
    unseeded_df = queries.withColumn("to_beat", lit(-math.inf))
    if n_components <= block_components:
        sides = (
            _assign_blocks(df.withColumn("region", lit(0)), block_components)
            for df in (unseeded_df, candidates)
        )
        return _top_k_across_tiles(*sides, k)

    assigned_df, envelopes = _assign_regions(
        candidates,
        min(REGIONS_PER_BLOCK * n_components // block_components, MAX_REGIONS),
    )
    blocks = _assign_blocks(assigned_df, block_components)
    first_blocks = _BlockAssignment(
        blocks.rows.filter("block = 0"), dict.fromkeys(blocks.n_blocks, 1)
    )
    first_pass_df = _top_k_across_tiles(
        _assign_blocks(_route_to_best_region(unseeded_df, envelopes), block_components),
        first_blocks,
        k,
    )
    thresholds_df = first_pass_df.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "CAST(score AS double) AS to_beat"
    )
    seeded_df = queries.join(thresholds_df, "vec_id", "left").fillna(
        -math.inf, "to_beat"
    )
    return _top_k_across_tiles(
        _assign_blocks(
            _route_to_candidate_regions(seeded_df, envelopes), block_components
        ),
        blocks,
        k,
    )
