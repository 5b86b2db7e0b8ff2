"""Product quantization to one byte per subvector, with codebooks trained by Lloyd's algorithm over cover trees.

Each task reads its rows in blocks and builds a cover tree per block and subvector (``kernels.cover_tree``). An
iteration assigns whole subtrees to their nearest centroids and reads their totals from the tree's cumulative sums. Only
these partial sums are shuffled, one codebook's worth per task, never the vectors. The trees are rebuilt in each pass,
so no state is lost if an executor fails.

All arithmetic is in integers, so the codebooks and codes do not depend on how the rows are partitioned.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    floor,
    forall,
    isnotnull,
    lit,
    transform,
    when,
)

from orderlens.llm.columns import with_struct_fields
from orderlens.llm.kernels.arrays import (
    binary_array,
    binary_contents,
    list_array,
    struct_array,
)
from orderlens.llm.kernels.cover_tree import CoverTree, squared_norms
from orderlens.sources.folders import PathLike, join
from orderlens.sources.tables import create_small_df

SCALE = 256
NUM_SUBVECTORS = 16
CODEBOOK_SIZE = 64
NUM_ITERATIONS = 2

MAX_CODEBOOK_SIZE = 256
BLOCK_COMPONENTS = 1 << 21


def quantize_embedding(embedding: Column, scale: int = SCALE) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or contains a null, NaN or infinity."""
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def _iter_blocks(
    batches: Iterable[pa.Array], parts: int, width: int
) -> Iterator[np.ndarray]:
    """Yield a task's vectors as arrays of shape (parts, rows, width), each smaller than ``2 * BLOCK_COMPONENTS``."""
    rows_per_block = max(BLOCK_COMPONENTS // (parts * width), 1)
    buffer = []

    def split_into_subvectors(vectors: pa.Array) -> np.ndarray:
        padded = np.zeros((len(vectors), parts * width), np.int64)
        padded[
            np.arange(parts * width) < vectors.value_lengths().to_numpy()[:, None]
        ] = vectors.flatten().to_numpy()
        return np.ascontiguousarray(padded.reshape(-1, parts, width).swapaxes(0, 1))

    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            buffer.append(batch.slice(start, rows_per_block))
            if sum(map(len, buffer)) >= rows_per_block:
                yield split_into_subvectors(pa.concat_arrays(buffer))
                buffer = []
    if buffer:
        yield split_into_subvectors(pa.concat_arrays(buffer))


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    return vectors_df.filter(forall("vector", isnotnull))


@dataclass(frozen=True)
class Codebooks:
    """One codebook per subvector: ``entries[part, index]`` is the centroid for byte ``index`` in subvector ``part``."""

    entries: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: PathLike) -> "Codebooks":
        shape, components = (
            spark.read.parquet(join(folder)).select("shape", "components").first()
        )
        return cls(np.array(components, np.int64).reshape(shape))

    def save(self, spark: SparkSession, folder: PathLike) -> None:
        """Write the codebooks to a new directory. Fail if it exists, since stored codes may depend on its contents."""
        row = self.entries.shape, self.entries.ravel().tolist()
        create_small_df(
            spark, [row], "shape array<long>, components array<long>"
        ).write.parquet(join(folder))

    def improved(self, vectors_df: DataFrame) -> "Codebooks":
        """Return the codebooks after one Lloyd iteration.

        Each centroid becomes the floored mean of its assigned subvectors. Centroids of empty clusters are unchanged.
        """
        entries = self.entries
        parts, n_entries, width = entries.shape

        def compute_partition_totals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((parts, n_entries, width + 1), np.int64)
            for block in _iter_blocks(
                (batch["vector"] for batch in batches), parts, width
            ):
                totals += [
                    CoverTree(points).totals(centroids)
                    for points, centroids in zip(block, entries, strict=True)
                ]
            cells = np.flatnonzero(totals)
            yield pa.record_batch({"cell": cells, "total": totals.flat[cells]})

        partials_df = (
            _filter_valid_vectors(vectors_df)
            .select("vector")
            .mapInArrow(compute_partition_totals, "cell long, total long")
        )
        cell_totals = (
            partials_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        )
        totals = np.zeros((parts, n_entries, width + 1), np.int64)
        totals.flat[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
        sums, counts = totals[..., :-1], totals[..., -1:]
        return Codebooks(np.where(counts > 0, sums // np.maximum(counts, 1), entries))

    def encode(self, vectors_df: DataFrame) -> DataFrame:
        """Add ``code`` (one byte per subvector) and ``error`` (the squared reconstruction error) to each row.

        Ties go to the lower index. Rows whose ``vector`` is null or contains a null are dropped, and the rest are
        encoded independently. Vectors must not be longer than those the codebooks were trained for.
        """
        entries = self.entries
        parts, _, width = entries.shape

        @arrow_udf("code binary, error long")
        def encode_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for block in _iter_blocks(batches, parts, width):
                codes = np.empty(block.shape[1::-1], np.uint8)
                errors = 0
                for part, (points, centroids) in enumerate(
                    zip(block, entries, strict=True)
                ):
                    codes[:, part] = CoverTree(points).nearest(centroids)
                    errors += squared_norms(
                        points - centroids.take(codes[:, part], axis=0)
                    )
                yield struct_array(
                    code=binary_array(codes.ravel(), np.arange(len(codes) + 1) * parts),
                    error=errors,
                )

        return with_struct_fields(
            _filter_valid_vectors(vectors_df),
            encode_blocks("vector"),
            ["code", "error"],
        )

    def decode(self, codes_df: DataFrame) -> DataFrame:
        """Add ``decoded``, the vector reconstructed from ``code``, including padding. Null codes give empty arrays."""
        entries = self.entries
        parts, _, width = entries.shape

        @arrow_udf("array<long>")
        def decode_codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for indexes, offsets in map(binary_contents, batches):
                yield list_array(
                    entries[np.arange(parts), indexes.reshape(-1, parts)].ravel(),
                    offsets * width,
                )

        return codes_df.withColumn("decoded", decode_codes(coalesce("code", lit(b""))))


def train_codebooks(
    vectors_df: DataFrame,
    parts: int = NUM_SUBVECTORS,
    entries: int = CODEBOOK_SIZE,
    rounds: int = NUM_ITERATIONS,
) -> Codebooks:
    """Train a codebook for each of ``parts`` equal-length subvectors of ``vectors_df`` (vec_id, integer vector).

    Centroids are initialized from the ``entries`` rows with the smallest ids, or all rows if there are fewer; null ids
    sort last and ties are broken by vector. Duplicate rows each count, and vectors that are null or contain a null are
    ignored. Vectors are zero-padded to the smallest multiple of ``parts`` that fits the longest one.
    Raises ``ValueError`` if components are large enough for a squared error to overflow int64.
    """
    if parts < 1 or not 1 <= entries <= MAX_CODEBOOK_SIZE:
        raise ValueError(
            f"a code needs at least one part, and a codebook 1 to {MAX_CODEBOOK_SIZE} entries"
        )
    valid_df = _filter_valid_vectors(vectors_df)
    stats_df = valid_df.selectExpr(
        "max(size(vector))", "min(array_min(vector))", "max(array_max(vector))"
    )
    max_length, low, high = stats_df.first()
    width = max(math.ceil((max_length or 0) / parts), 1)
    if parts * width * (max(high or 0, 0) - min(low or 0, 0)) ** 2 >= 2**63:
        raise ValueError(
            f"components from {low} to {high} are too large for exact distances; lower their scale"
        )

    seed_rows = (
        valid_df.orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(entries)
        .select("vector")
        .collect()
    )
    initial_centroids = np.zeros((len(seed_rows), parts * width), np.int64)
    for centroid, (vector,) in zip(initial_centroids, seed_rows, strict=True):
        centroid[: len(vector)] = vector
    codebooks = Codebooks(
        initial_centroids.reshape(-1, parts, width).swapaxes(0, 1).copy()
    )
    for _ in range(rounds if seed_rows else 0):
        codebooks = codebooks.improved(vectors_df)
    return codebooks
