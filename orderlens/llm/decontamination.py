r"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards and builds a word-level FM-index for each shard. Benchmark phrases (word
n-grams) are matched by backward search and located through the index's sampled suffix array. Overlapping matches are
merged into removal spans. The phrases are prepared in blocks on the executors, and each shard's index is reused for
every block, so documents are read once and never shuffled or persisted.

A word is a match of ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` after A-Z are lowercased.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    col,
    lit,
    sort_array,
    struct,
    when,
)

from orderlens.llm.columns import (
    BROADCAST_BYTES,
    map_text_blocks,
    temp_column_name,
    utf8_bytes,
    with_struct_fields,
)
from orderlens.llm.kernels.arrays import (
    binary_array,
    expand_ranges,
    list_array,
    merge_spans,
    lengths_to_offsets,
    segment_indices,
    struct_array,
    true_runs,
)
from orderlens.llm.kernels.fm_index import NO_SYMBOL, FMIndex
from orderlens.llm.kernels.text_blocks import (
    TextBlock,
    single_text_block,
    iter_text_blocks,
)
from orderlens.llm.side_tables import RowReader, file_backed_reader, in_memory_reader
from orderlens.llm.spans import remove_spans

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
# A word takes at least 2 bytes in a benchmark item and 16 bytes in the phrase blocks sent to every task.
BENCHMARK_BLOCK_BYTES = BROADCAST_BYTES // 8
PHRASES_AT_ONCE = 1 << 16

HIT_SPANS_TYPE = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_PHRASE_BLOCK_SCHEMA = (
    "vocabulary array<binary>, item_ids array<string>, words array<int>, window_starts array<int>, items array<int>,"
    " item_offsets array<int>"
)

# In a shard's index, symbol 0 terminates the shard, 1 terminates a document, and word IDs start at 2.
END_OF_DOCUMENT, FIRST_WORD = 1, 2
MISSING_WORD_ID = -2

# Maps word bytes to lowercase and separator bytes to zero.
WORD_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_WORD_SEPARATOR_RE = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")


class _TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts, their byte spans within each text, and per-text word offsets."""

    spellings: pa.DictionaryArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class _PhraseBlock(NamedTuple):
    """Distinct benchmark windows, stored as start positions in ``words``, and the items that contain each window.

    ``words`` holds the concatenated ``vocabulary`` indices of all items. Short items are left-padded to one window.
    """

    vocabulary: pa.Array
    item_ids: pa.Array
    words: np.ndarray
    window_starts: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray


class _Benchmark(NamedTuple):
    """A benchmark prepared for searching: a phrase block reader and the window length."""

    read_blocks: RowReader
    window_words: int


def _split_words(data: np.ndarray, offsets: np.ndarray) -> _TokenizedTexts:
    normalized = np.insert(
        np.frombuffer(data.tobytes().translate(WORD_TRANSLATION_TABLE), np.uint8),
        offsets[1:],
        0,
    )
    text_offsets = offsets + np.arange(len(offsets))
    in_word = normalized != 0
    starts, ends = true_runs(in_word)
    tokens = binary_array(
        normalized.compress(in_word), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(word_offsets))
    return _TokenizedTexts(
        tokens, starts - text_starts, ends - text_starts, word_offsets
    )


def _build_phrase_block(
    items: TextBlock, item_ids: pa.Array, window_words: int
) -> _PhraseBlock:
    words = _split_words(items.data, items.offsets)
    n_words = np.diff(words.offsets)
    lengths = np.where(n_words > 0, np.maximum(n_words, window_words), 0)
    padded = np.insert(
        words.spellings.indices.to_numpy(),
        np.repeat(words.offsets[:-1], lengths - n_words),
        NO_SYMBOL,
    )
    n_windows = np.maximum(lengths - window_words + 1, 0)
    starts = expand_ranges(lengths_to_offsets(lengths)[:-1], n_windows).astype(np.int32)
    windows = padded[starts[:, None] + np.arange(window_words, dtype=np.int32)]
    _, first_idx, inverse, counts = np.unique(
        windows, axis=0, return_index=True, return_inverse=True, return_counts=True
    )
    return _PhraseBlock(
        vocabulary=words.spellings.dictionary.cast(pa.binary()),
        item_ids=item_ids.cast(pa.string()),
        words=padded,
        window_starts=starts[first_idx],
        items=np.repeat(np.arange(len(item_ids), dtype=np.int32), n_windows)[
            np.argsort(inverse)
        ],
        item_offsets=lengths_to_offsets(counts).astype(np.int32),
    )


def _to_record_batch(phrases: _PhraseBlock) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.ListArray.from_arrays([0, len(field)], field) for field in phrases],
        phrases._fields,
    )


def _from_row(row: pa.StructScalar) -> _PhraseBlock:
    vocabulary, item_ids, *numeric_fields = (
        row[name].values for name in _PhraseBlock._fields
    )
    return _PhraseBlock(
        vocabulary, item_ids, *(field.to_numpy() for field in numeric_fields)
    )


def _prepare_benchmark(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> _Benchmark:
    """Build phrase blocks on the executors, each from at most ``block_bytes`` of text or from a single item."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"], block_bytes):
                yield _to_record_batch(
                    _build_phrase_block(
                        block, batch["item_id"][block.rows], window_words
                    )
                )

    items = benchmark.select(col("item_id").cast("string"), utf8_bytes().alias("text"))
    (size,) = items.selectExpr(
        "coalesce(sum(octet_length(text) + coalesce(octet_length(item_id), 0) + 1), 0)"
    ).first()
    blocks = items.repartition(size // block_bytes + 1).mapInArrow(
        build_blocks, _PHRASE_BLOCK_SCHEMA
    )
    return _Benchmark(
        in_memory_reader(blocks) if size < block_bytes else file_backed_reader(blocks),
        window_words,
    )


def _find_occurrences(
    index: FMIndex, vocabulary: pa.Array, phrases: _PhraseBlock, window_words: int
) -> np.ndarray:
    """Return matches as a 3 x N array (window ID, start, end), skipping windows with words absent from the shard."""
    shard_word_ids = pc.add(
        pc.index_in(phrases.vocabulary, vocabulary), FIRST_WORD
    ).fill_null(MISSING_WORD_ID)
    words = np.append(shard_word_ids.to_numpy(), NO_SYMBOL).astype(np.int32)[
        phrases.words
    ]
    missing_cumsum = lengths_to_offsets(words == MISSING_WORD_ID)
    window_starts = phrases.window_starts
    candidates = np.flatnonzero(
        missing_cumsum[window_starts + window_words] == missing_cumsum[window_starts]
    )
    occurrences = [np.empty((3, 0), np.int64)]
    for batch_start in range(0, len(candidates), PHRASES_AT_ONCE):
        window_ids = candidates[batch_start : batch_start + PHRASES_AT_ONCE]
        windows = words[window_starts[window_ids, None] + np.arange(window_words)]
        hits, starts = index.find(windows)
        occurrences.append(
            np.stack(
                [
                    window_ids[hits],
                    starts,
                    starts + (windows != NO_SYMBOL).sum(axis=1)[hits],
                ]
            )
        )
    return np.hstack(occurrences)


def _search_shard(words: _TokenizedTexts, benchmark: _Benchmark) -> pa.StructArray:
    """Build an FM-index over a shard's words and query it with every benchmark block."""
    symbols = np.insert(
        words.spellings.indices.to_numpy() + FIRST_WORD,
        words.offsets[1:],
        END_OF_DOCUMENT,
    )
    index = FMIndex(np.append(symbols, np.int32(0)))
    doc_offsets = words.offsets + np.arange(len(words.offsets))

    span_starts = span_ends = np.empty(0, np.int64)
    item_doc_parts = [np.empty(0, np.int64)]
    item_ids = [pa.array([], pa.string())]
    for phrases in map(_from_row, benchmark.read_blocks()):
        window_ids, starts, ends = _find_occurrences(
            index, words.spellings.dictionary, phrases, benchmark.window_words
        )
        span_starts, span_ends = merge_spans(
            np.append(span_starts, starts), np.append(span_ends, ends)
        )
        item_docs, item_idx = _items_by_document(
            phrases, window_ids, segment_indices(doc_offsets, starts)
        )
        item_doc_parts.append(item_docs)
        item_ids.append(phrases.item_ids.take(item_idx))

    span_docs = segment_indices(doc_offsets, span_starts)
    item_docs = np.concatenate(item_doc_parts)
    spans = struct_array(
        first_word=span_starts - doc_offsets[span_docs],
        end_word=span_ends - doc_offsets[span_docs],
        start=words.starts[span_starts - span_docs],
        end=words.ends[span_ends - span_docs - 1],
    )
    item_offsets = lengths_to_offsets(
        np.bincount(item_docs, minlength=len(doc_offsets) - 1)
    )
    return struct_array(
        n_words=np.diff(words.offsets),
        hit_spans=list_array(spans, np.searchsorted(span_starts, doc_offsets)),
        item_ids=list_array(
            pa.concat_arrays(item_ids).take(np.argsort(item_docs)), item_offsets
        ),
    )


def _items_by_document(
    phrases: _PhraseBlock, window_ids: np.ndarray, doc_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document, benchmark item) index pairs that share a matched window."""

    def deduplicate_pairs(
        documents: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(np.unique(documents << 32 | values), 1 << 32)

    doc_idx, window_ids = deduplicate_pairs(doc_idx, window_ids)
    n_items = np.diff(phrases.item_offsets)[window_ids]
    return deduplicate_pairs(
        np.repeat(doc_idx, n_items),
        phrases.items[expand_ranges(phrases.item_offsets[window_ids], n_items)],
    )


def _iter_text_chunks(
    text: np.ndarray, stride_bytes: int, overlap_words: int
) -> Iterator[tuple[int, int, _TokenizedTexts]]:
    """Split a text at word boundaries and yield (word offset, byte offset, words) for each chunk.

    Each chunk repeats the last ``overlap_words`` words of the previous one and adds about ``stride_bytes`` of new text.
    """
    first_word = start = end = 0
    while end < len(text):
        separator = _WORD_SEPARATOR_RE.search(text.data, end + stride_bytes)
        end = separator.start() if separator else len(text)
        chunk = single_text_block(text[start:end])
        words = _split_words(chunk.data, chunk.offsets)
        yield first_word, start, words
        n_consumed = max(len(words.starts) - overlap_words, 0)
        first_word = first_word + n_consumed
        start = start + int(np.append(words.starts, end - start)[n_consumed])


def _search_long_text(
    text: np.ndarray, benchmark: _Benchmark, shard_bytes: int
) -> pa.StructArray:
    """Search a long text in overlapping shards, so that every window is fully contained in one shard."""
    spans, item_ids = [], []
    for first_word, start, words in _iter_text_chunks(
        text, shard_bytes, benchmark.window_words - 1
    ):
        result = _search_shard(words, benchmark)
        bounds = np.stack(
            [
                field.to_numpy()
                for field in result.field("hit_spans").flatten().flatten()
            ]
        )
        spans.append(bounds + [[first_word], [first_word], [start], [start]])
        item_ids.append(result.field("item_ids").flatten())
        n_words = first_word + len(words.starts)

    spans = np.hstack(spans)
    span_starts, span_ends = merge_spans(spans[0], spans[1])
    # Byte offsets increase with word offsets, so the two stay aligned when each row is sorted independently.
    first_words, end_words, byte_starts, byte_ends = np.sort(spans)
    merged = struct_array(
        first_word=span_starts,
        end_word=span_ends,
        start=byte_starts[np.searchsorted(first_words, span_starts)],
        end=byte_ends[np.searchsorted(end_words, span_ends)],
    )
    unique_item_ids = pa.concat_arrays(item_ids).unique()
    return struct_array(
        n_words=np.array([n_words]),
        hit_spans=list_array(merged, np.array([0, len(merged)])),
        item_ids=list_array(unique_item_ids, np.array([0, len(unique_item_ids)])),
    )


def _search(
    texts: TextBlock, benchmark: _Benchmark, shard_bytes: int
) -> pa.StructArray:
    if len(texts.offsets) == 2 and len(texts.data) > shard_bytes:
        return _search_long_text(texts.data, benchmark, shard_bytes)
    return _search_shard(_split_words(texts.data, texts.offsets), benchmark)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    benchmark_block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with the spans of its full ``text`` that match a window of ``benchmark`` (item_id, text).

    A window is ``window_words`` consecutive words of an item. A shorter item forms one window, and an item with no
    words has none. Adds ``n_words``, ``n_hit``, ``contaminated``, the merged ``hit_spans`` (word and byte offsets), and
    the distinct ``item_ids`` as sorted strings. Items with a null ID still match but are omitted from ``item_ids``.
    Rows are processed independently, so document IDs may be null or duplicated. A null text has no words.

    Texts longer than ``shard_bytes`` are indexed in overlapping chunks. A task loads phrases for at most
    ``benchmark_block_bytes`` of items at a time. A benchmark whose measured size is below that limit is shipped with
    the tasks; otherwise its blocks are read from the shared directory. Neither size setting affects the result.
    """
    if min(window_words, shard_bytes, benchmark_block_bytes) < 1:
        raise ValueError(
            "a window needs at least one word, and a shard or block at least one byte"
        )
    prepared = _prepare_benchmark(benchmark, window_words, benchmark_block_bytes)
    result_type = f"n_words long, hit_spans {HIT_SPANS_TYPE}, item_ids array<string>"
    result_col = map_text_blocks(
        lambda texts: _search(texts, prepared, shard_bytes), result_type, shard_bytes
    )
    annotated = with_struct_fields(
        docs, result_col, ["n_words", "hit_spans", "item_ids"]
    )
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    item_ids = sort_array(array_distinct(array_compact("item_ids")))
    return annotated.withColumns(
        {"item_ids": item_ids, "n_hit": n_hit, "contaminated": F.size("hit_spans") > 0}
    )


def _with_hit_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, str]:
    """Add hit spans in a temporary column, preserving existing columns. Return the DataFrame and the column name."""
    spans_col = temp_column_name()
    annotated = find_contamination(
        docs.select(struct("*").alias("row"), "doc_id", "text"), benchmark, window_words
    )
    return annotated.select("row.*", col("hit_spans").alias(spans_col)), spans_col


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows whose text contains a benchmark window, leaving the remaining rows unchanged."""
    annotated, spans_col = _with_hit_spans(docs, benchmark, window_words)
    return annotated.filter(F.size(spans_col) == 0).drop(spans_col)


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove spans that match the benchmark from ``text``, keeping all rows. A null text stays null."""
    annotated, spans_col = _with_hit_spans(docs, benchmark, window_words)
    cleaned_text = remove_spans(col(spans_col))["kept"].cast("string")
    return annotated.withColumn(
        "text", when(col("text").isNotNull(), cleaned_text)
    ).drop(spans_col)
