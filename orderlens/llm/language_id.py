"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled document, pre-aggregating per partition so only partial sums are shuffled.
The matrix of log-probabilities is kept sparse and broadcast, and each block of texts is scored as one sparse matrix
product. A text longer than a block is counted in chunks, using a few tens of megabytes regardless of its length.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderlens.llm.columns import map_text_blocks, utf8_bytes, with_struct_fields
from orderlens.llm.kernels.arrays import lengths_to_offsets, run_offsets, struct_array
from orderlens.llm.kernels.text_blocks import (
    TextBlock,
    decode_utf8,
    single_text_block,
    iter_text_blocks,
)
from orderlens.llm.kernels.unicode_tables import letter_mask, lowercase_mapping
from orderlens.operators.lookups import materialize_and_measure

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 17
SMOOTHING = 0.01

MAX_MODEL_BYTES, BYTES_PER_CELL = 256 << 20, 12
LANGUAGE_BATCH_SIZE = 64

BLOCK_BYTES = 256 << 10
SPACE_CODE_POINT = ord(" ")
# Fibonacci hashing: an odd number near 2^32 / golden ratio spreads n-grams over the high bits of their hash.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class _SparseCounts(NamedTuple):
    """A text-by-bucket count matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


class NgramHasher:
    """Count hashed character n-grams.

    Texts are lowercased and each run of non-letters is collapsed to one space. A text with no letters has no n-grams.
    """

    def __init__(self, bucket_bits: int):
        self.bucket_bits = bucket_bits
        self._folded = np.where(
            letter_mask(), lowercase_mapping(), SPACE_CODE_POINT
        ).astype(np.uint32)

    def count(self, block: TextBlock) -> _SparseCounts:
        if len(block.data) > BLOCK_BYTES and len(block.offsets) == 2:
            return self._count_in_stretches(block.data)
        text = decode_utf8(block)
        n_texts = len(text.offsets) - 1
        # Pad each text with a space on both sides to mark the boundaries of its first and last word.
        points = np.insert(
            self._folded.take(text.points),
            np.repeat(text.offsets, 2)[1:-1],
            SPACE_CODE_POINT,
        )
        offsets = text.offsets + 2 * np.arange(n_texts + 1)
        keep_mask = (points != SPACE_CODE_POINT) | (
            np.roll(points, 1) != SPACE_CODE_POINT
        )
        keep_mask[offsets[:-1]] = True
        keep_indices = np.flatnonzero(keep_mask)
        points = points.take(keep_indices)
        offsets = np.searchsorted(keep_indices, offsets)

        row_starts = np.arange(n_texts + 1) << self.bucket_bits
        row_starts = row_starts.astype(
            np.promote_types(np.min_scalar_type(row_starts[-1]), np.uint32)
        )
        rows = np.repeat(row_starts[:-1], np.diff(offsets))
        hashes = points * HASH_MULTIPLIER
        cells = [
            (rows | hashes >> (32 - self.bucket_bits)).compress(
                points != SPACE_CODE_POINT
            )
        ]
        for shift in range(1, MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + points[shift:]) * HASH_MULTIPLIER
            cells.append(
                (rows[shift:] | hashes >> (32 - self.bucket_bits))[
                    rows[shift:] == rows[:-shift]
                ]
            )
        cells = np.sort(np.concatenate(cells))
        runs = run_offsets(cells)
        unique_cells = cells.take(runs[:-1])
        buckets = (unique_cells & ((1 << self.bucket_bits) - 1)).astype(np.intp)
        return _SparseCounts(
            np.searchsorted(unique_cells, row_starts), buckets, np.diff(runs)
        )

    def _count_in_stretches(self, data: np.ndarray) -> _SparseCounts:
        """Count the n-grams of one long text in chunks, which overlap so that no n-gram is lost at a boundary."""
        totals = np.zeros(1 << self.bucket_bits, np.int64)
        overlap = np.array([SPACE_CODE_POINT], np.uint32)
        start = 0
        while start < len(data):
            end = start + BLOCK_BYTES
            while end < len(data) and data[end] & 0xC0 == 0x80:
                end += 1
            chunk = self._folded.take(
                decode_utf8(single_text_block(data[start:end])).points
            )
            points = np.concatenate(
                [
                    overlap,
                    chunk,
                    np.full(int(end >= len(data)), SPACE_CODE_POINT, np.uint32),
                ]
            )
            points = points[
                np.append(
                    True,
                    (points[1:] != SPACE_CODE_POINT)
                    | (points[:-1] != SPACE_CODE_POINT),
                )
            ]
            hashes = points * HASH_MULTIPLIER
            chunk_hashes = [
                hashes[len(overlap) :][points[len(overlap) :] != SPACE_CODE_POINT]
            ]
            for shift in range(1, MAX_NGRAM_LENGTH):
                hashes = (hashes[:-1] + points[shift:]) * HASH_MULTIPLIER
                chunk_hashes.append(hashes[max(len(overlap) - shift, 0) :])
            totals += np.bincount(
                np.concatenate(chunk_hashes) >> (32 - self.bucket_bits),
                minlength=len(totals),
            )
            overlap = points[1 - MAX_NGRAM_LENGTH :]
            start = end
        buckets = np.flatnonzero(totals)
        return _SparseCounts(np.array([0, len(buckets)]), buckets, totals[buckets])


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with a language-by-bucket log-probability matrix in CSR format.

    Unseen buckets have the same small baseline probability in every language. The matrix stores only the observed
    ``buckets``, starting at ``offsets[i]`` for ``languages[i]``; ``log_gains`` holds their log-ratios to the baseline.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    bucket_bits: int
    offsets: np.ndarray
    buckets: np.ndarray
    log_gains: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of each full ``text``, and ``score``, its posterior probability.

        Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties go to the language that sorts first. Rows are scored independently.
        """
        if not self.languages:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
        hasher = NgramHasher(self.bucket_bits)
        broadcast_matrix = docs.sparkSession.sparkContext.broadcast(
            (self.offsets, self.buckets, self.log_gains)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        log_priors = self.log_priors

        def iter_dense_rows() -> Iterator[np.ndarray]:
            row, (offsets, buckets, log_gains) = (
                np.zeros(1 << hasher.bucket_bits),
                broadcast_matrix.value,
            )
            for start, end in pairwise(offsets):
                row[buckets[start:end]] = log_gains[start:end]
                yield row
                row[buckets[start:end]] = 0

        def predict_block(block: TextBlock) -> pa.StructArray:
            offsets, buckets, counts = hasher.count(block)
            has_letter = np.diff(offsets) > 0
            starts = offsets[:-1][has_letter]
            weights = counts.astype(np.float64)
            log_likelihoods = [
                np.add.reduceat(row.take(buckets) * weights, starts)
                for row in iter_dense_rows()
            ]
            log_joint = np.column_stack(log_likelihoods) + log_priors
            label_indices = np.full(len(has_letter), len(log_priors))
            score = np.zeros(len(has_letter))
            label_indices[has_letter] = log_joint.argmax(axis=1)
            score[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            return struct_array(lang_pred=labels.take(label_indices), score=score)

        predictions = map_text_blocks(
            predict_block, "lang_pred string, score double", BLOCK_BYTES
        )
        return with_struct_fields(docs, predictions, ["lang_pred", "score"])


def _count_ngrams(labelled_docs: DataFrame, hasher: NgramHasher) -> DataFrame:
    """Return the n-gram ``total`` per ``lang`` and ``bucket``. One extra bucket at the end holds the document count."""
    n_buckets = 1 << hasher.bucket_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(n_buckets + 1, np.int64))

        def flush_totals(max_buffered: int) -> Iterator[pa.RecordBatch]:
            while len(totals) > max_buffered:
                language, lang_totals = totals.popitem()
                nonzero = np.flatnonzero(lang_totals)
                columns = {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "total": lang_totals[nonzero],
                }
                yield pa.record_batch(columns)

        for batch in batches:
            languages = batch["lang"].to_pylist()
            for block in iter_text_blocks(batch["text"], BLOCK_BYTES):
                offsets, buckets, counts = hasher.count(block)
                for language, (start, end) in zip(
                    languages[block.rows], pairwise(offsets), strict=True
                ):
                    totals[language][buckets[start:end]] += counts[start:end]
                    totals[language][n_buckets] += 1
                    yield from flush_totals(max_buffered=LANGUAGE_BATCH_SIZE)
        yield from flush_totals(max_buffered=0)

    partial_counts = labelled_docs.mapInArrow(
        count_partition, "lang string, bucket long, total long"
    )
    return partial_counts.groupBy("lang", "bucket").agg(F.sum("total").alias("total"))


def train_language_model(
    docs: DataFrame,
    bucket_bits: int = BUCKET_BITS,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    There are ``2 ** bucket_bits`` buckets regardless of the number of languages, and a spurious label costs only the
    buckets its texts hash to. Raises ``ValueError`` before collecting the matrix to the driver if its estimated size
    exceeds ``max_model_bytes``. Each language is smoothed with the same small uniform component, so unseen n-grams
    favour none of them.
    """
    labelled_docs = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), utf8_bytes().alias("text")
    )
    ngram_counts = materialize_and_measure(
        _count_ngrams(labelled_docs, NgramHasher(bucket_bits))
    )
    if BYTES_PER_CELL * ngram_counts.size > max_model_bytes:
        raise ValueError(
            f"the model has {ngram_counts.size} cells; lower bucket_bits or raise max_model_bytes"
        )
    cells = ngram_counts.rows.toArrow().sort_by(
        [("lang", "ascending"), ("bucket", "ascending")]
    )
    buckets = cells["bucket"].to_numpy()
    totals = cells["total"].to_numpy()
    is_ngram = buckets < 1 << bucket_bits
    row_ends = np.flatnonzero(~is_ngram)
    offsets = np.append(0, row_ends - np.arange(len(row_ends)))
    frequencies = totals[is_ngram] / np.diff(
        lengths_to_offsets(totals[is_ngram])[offsets]
    ).repeat(np.diff(offsets))
    return LanguageModel(
        languages=tuple(cells["lang"].take(row_ends).to_pylist()),
        log_priors=np.log(totals[row_ends] / totals[row_ends].sum()),
        bucket_bits=bucket_bits,
        offsets=offsets,
        buckets=buckets[is_ngram].astype(np.int32),
        log_gains=np.log1p(
            (1 - SMOOTHING) * frequencies * (1 << bucket_bits) / SMOOTHING
        ),
    )
