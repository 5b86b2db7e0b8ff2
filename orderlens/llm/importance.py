r"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

A regex ``Split`` pre-tokenizer from the tokenizers library extracts words and their offsets without any training. A
word is a match of ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` after A-Z are lowercased. Each word n-gram is a feature, hashed
to a bucket by the CRC-32 of its space-joined words. A bucket's gain is the log ratio of its relative frequencies in the
target and the corpus, and a document's weight is the mean gain of its features. Adding Gumbel noise and taking the top
scores (Gumbel top-k) samples documents without replacement, in proportion to their exponentiated weights.

Tokenization is by far the most expensive step, so it runs once and the bucket IDs are stored, at two bytes each, for
both the histogram and the weights. Only one histogram per task and one narrow row per document are shuffled. Gains,
weights and scores are integers in thousandths of a nat, so the sample does not depend on partitioning.
"""

import math
import re
from collections.abc import Iterator
from itertools import accumulate, pairwise, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    conv,
    desc,
    expr,
    floor,
    get,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    shiftright,
    substring,
    when,
)
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from orderlens.llm.columns import BROADCAST_BYTES, map_text_blocks, temp_column_name
from orderlens.llm.kernels.arrays import (
    binary_array,
    binary_contents,
    lengths_to_offsets,
    batch_slices,
    struct_array,
)
from orderlens.llm.kernels.text_blocks import TextBlock
from orderlens.operators.lookups import broadcast_if_small
from orderlens.sources.workspace import truncate_lineage, staging

BUCKETS = 10_000
MAX_NGRAM_LENGTH = 2
MIN_WORDS = 20
SAMPLE_PERCENT = 25
SEED = 7

UNITS_PER_NAT = 1000
WORD_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
STRETCH_BYTES = 32 << 10
FEATURE_BATCH_SIZE = 1 << 20

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33
# Texts are chunked before lowercasing, so exclude A-Z, which falls inside the separator ranges.
_WORD_SEPARATOR_RE = re.compile(f"(?![A-Z])[{WORD_SEPARATOR_CHARS}]".encode())


def _iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Chunk a text at word boundaries to limit memory: the tokenizer needs on the order of 100 bytes per word."""
    start = 0
    while separator := _WORD_SEPARATOR_RE.search(text, start + STRETCH_BYTES):
        yield text[start : separator.start()]
        start = separator.start()
    yield text[start:]


class FeatureHasher:
    """Hashes every n-gram of 1 to ``longest_window`` words to a bucket, keeping duplicates."""

    def __init__(
        self, n_buckets: int = BUCKETS, longest_window: int = MAX_NGRAM_LENGTH
    ):
        if n_buckets < 1 or longest_window < 1:
            raise ValueError("features need at least one bucket and one word")
        self.n_buckets = n_buckets
        self.longest_window = longest_window
        self.bucket_type = np.min_scalar_type(n_buckets - 1).newbyteorder("<")
        self._split = Split(
            Regex(f"[^{WORD_SEPARATOR_CHARS}]+"), "removed", invert=True
        )

    def features(self) -> Column:
        """Return a struct column with ``n_words`` and the packed feature ``buckets`` for the full ``text``."""

        def hash_block(block: TextBlock) -> pa.StructArray:
            texts = (
                block.data[start:end].tobytes()
                for start, end in pairwise(block.offsets.tolist())
            )
            n_words, buckets = zip(*map(self.hash_text, texts), strict=True)
            packed = binary_array(
                np.concatenate(buckets), lengths_to_offsets(list(map(len, buckets)))
            )
            return struct_array(n_words=np.array(n_words), buckets=packed)

        return map_text_blocks(hash_block, "n_words long, buckets binary")

    def hash_text(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the text's word count and the bucket ID of each feature."""
        n_words, overlap, buckets = 0, [], []
        for chunk in map(bytes.lower, _iter_text_chunks(text)):
            # Latin-1 decodes each byte to one character, so the offsets are byte offsets. All bytes of a multi-byte
            # UTF-8 sequence count as word characters, so word boundaries are unaffected.
            tokens = self._split.pre_tokenize_str(chunk.decode("latin-1"))
            words = overlap + [chunk[start:end] for _, (start, end) in tokens]
            # Compute each n-gram's CRC incrementally from the CRC of its (n-1)-gram prefix plus a space.
            prefix_crcs = repeat(0)
            for prefix_length in range(self.longest_window):
                crcs = list(map(crc32, words[prefix_length:], prefix_crcs))
                new_crcs = np.array(
                    crcs[max(len(overlap) - prefix_length, 0) :], np.int64
                )
                buckets.append((new_crcs % self.n_buckets).astype(self.bucket_type))
                prefix_crcs = map(crc32, repeat(b" "), crcs)
            n_words = n_words + len(tokens)
            overlap = words[max(len(words) - self.longest_window + 1, 0) :]
        return n_words, np.concatenate(buckets)

    def histogram(self, hashed: DataFrame) -> np.ndarray:
        """Count features per bucket across all rows of the ``buckets`` column."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.n_buckets, np.int64)
            for batch in batches:
                buckets, _ = binary_contents(batch["buckets"], self.bucket_type)
                for start in range(0, len(buckets), FEATURE_BATCH_SIZE):
                    counts += np.bincount(
                        buckets[start : start + FEATURE_BATCH_SIZE],
                        minlength=self.n_buckets,
                    )
            nonempty_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {"bucket": nonempty_buckets, "features": counts[nonempty_buckets]}
            )

        partial_counts = hashed.select("buckets").mapInArrow(
            count_partition, "bucket long, features long"
        )
        totals = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("features").alias("features"))
            .toArrow()
        )
        counts = np.zeros(self.n_buckets, np.int64)
        counts[totals["bucket"].to_numpy()] = totals["features"].to_numpy()
        return counts

    def mean_gain(self, gains: np.ndarray) -> Column:
        """Return a struct of ``n_features`` and ``weight``: the floored mean gain of ``buckets``, or 0 if empty."""

        @arrow_udf("n_features long, weight long")
        def compute_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for buckets, offsets in map(
                binary_contents, batches, repeat(self.bucket_type)
            ):
                for rows in batch_slices(offsets, FEATURE_BATCH_SIZE):
                    bounds = offsets[rows.start : rows.stop + 1]
                    gain_cumsum = lengths_to_offsets(
                        gains[buckets[bounds[0] : bounds[-1]]]
                    )
                    n_features = np.diff(bounds)
                    weight = np.diff(gain_cumsum[bounds - bounds[0]]) // np.maximum(
                        n_features, 1
                    )
                    yield struct_array(n_features=n_features, weight=weight)

        return compute_weights("buckets")


def bucket_log_ratios(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Return each bucket's target-to-corpus log probability ratio with add-one smoothing, scaled and floored."""
    n_target, n_corpus = (
        float(counts.sum() + len(counts)) for counts in (target, corpus)
    )
    ratios = (target + 1.0) * n_corpus / ((corpus + 1.0) * n_target)
    return np.array(
        [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios], np.int32
    )


def _gumbel_noise(seed: int) -> Column:
    """Return deterministic Gumbel noise derived from the first 32 bits of the SHA-256 of the seed and ``doc_id``."""
    hash_key = concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit("")))
    uniform = (
        conv(substring(sha2(hash_key, 256), 1, 8), 16, 10).cast("double") + 0.5
    ) / 2.0**32
    return floor(log(-log(uniform)) * -float(UNITS_PER_NAT))


def _rank_sampled_rows(
    scored: DataFrame, is_eligible: Column, percent: int
) -> DataFrame:
    """Add a global ``rank`` using a range-partitioned sort and per-partition offsets. Ties can span partitions."""
    tiebreakers = asc_nulls_last("doc_id"), "n_words", "row_id"
    ordered = scored.orderBy(desc(is_eligible), desc("score"), *tiebreakers)
    indexed = truncate_lineage(
        ordered.withColumn("row_id", monotonically_increasing_id())
    )
    partition_id = shiftright("row_id", _POSITION_BITS).cast("int")
    sizes = dict(indexed.filter(is_eligible).groupBy(partition_id).count().collect())
    *starts, n_eligible = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
    )
    partition_offset = get(
        expr(f"array({', '.join(f'{start}L' for start in starts)})"), partition_id
    )
    rank = partition_offset + col("row_id") % (1 << _POSITION_BITS) + 1
    return indexed.withColumn(
        "rank", when(is_eligible & (rank <= percent * n_eligible // 100), rank)
    ).drop("row_id")


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
    n_buckets: int = BUCKETS,
    longest_window: int = MAX_NGRAM_LENGTH,
) -> DataFrame:
    """Score ``docs`` (doc_id, text) against all texts in ``target``, returning one row per input row.

    The output has only the columns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``. Of the
    rows with at least ``min_words`` words, the top ``percent`` percent (rounded down) are sampled and ranked from 1 by
    descending score, with ties broken by ascending ID. All other rows have a null rank.

    A text that is null or has no words gets no features and weight 0. Duplicate rows are counted and ranked separately.
    IDs may be of any type; a null ID gets the same noise as an empty string and sorts last in a tie. An empty target is
    treated as a uniform distribution. Very long texts are chunked and use less than ten times their size in memory.
    """
    if not 0 <= percent <= 100:
        raise ValueError("the share to draw must be between 0 and 100 percent")
    hasher = FeatureHasher(n_buckets, longest_window)
    features = hasher.features().alias("features")
    with staging(docs.sparkSession, "importance") as stage:
        hashed = docs.select("doc_id", features).select("doc_id", "features.*")
        hashed = stage(hashed.withColumn("row_id", monotonically_increasing_id()))
        gains = bucket_log_ratios(
            hasher.histogram(target.select(features).select("features.*")),
            hasher.histogram(hashed),
        )
        weighted = hashed.withColumn("mean", hasher.mean_gain(gains)).select(
            "row_id", "doc_id", "n_words", "mean.*"
        )
        scored = stage(
            weighted.withColumn("score", col("weight") + _gumbel_noise(seed))
        )
        return _rank_sampled_rows(scored, col("n_words") >= min_words, percent)


def keep_sampled_documents(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Filter ``docs`` to rows whose ``doc_id`` has a rank in ``sample``. All rows sharing a sampled ID are kept."""
    join_key = temp_column_name()
    sampled_ids = sample.filter("rank IS NOT NULL").select(
        col("doc_id").alias(join_key)
    )
    return docs.join(
        broadcast_if_small(sampled_ids, BROADCAST_BYTES),
        col("doc_id").eqNullSafe(col(join_key)),
        "semi",
    )
