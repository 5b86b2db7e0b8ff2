"""Utilities for merging byte spans and removing them from text."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    collect_set,
    expr,
    sort_array,
    struct,
)

from orderlens.llm.columns import utf8_bytes
from orderlens.llm.kernels.arrays import (
    binary_array,
    list_array,
    merge_spans,
    lengths_to_offsets,
    segment_indices,
    struct_array,
)
from orderlens.llm.kernels.text_blocks import TextBlock, iter_text_blocks

SPANS_TYPE = "array<struct<start: long, end: long>>"


def merge_spans_by_group(
    df: DataFrame, group_cols: Sequence[str], name: str
) -> DataFrame:
    """Merge each group's overlapping or adjacent (start, end) spans into a sorted array column called ``name``."""
    spans = collect_set(struct("start", "end"))
    bounds = df.groupBy(*group_cols).agg(
        *(sort_array(spans[field]).alias(f"{field}s") for field in ("start", "end"))
    )
    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    starts = expr(
        "filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1))"
    ).alias("start")
    ends = expr(
        "filter(ends, (last, i) -> i = size(ends) - 1 OR get(starts, i + 1) > last)"
    ).alias("end")
    return bounds.select(*group_cols, arrays_zip(starts, ends).alias(name))


def flatten_spans(
    spans: pa.ListArray, row_offsets: np.ndarray, fields: tuple[str, str]
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-row spans into start and end arrays, shifting each span by its row's offset."""
    shift = np.repeat(row_offsets, spans.value_lengths().fill_null(0).to_numpy())
    start, end = (spans.flatten().field(name).to_numpy() for name in fields)
    return start + shift, end + shift


def _remove_block_spans(block: TextBlock, spans: pa.ListArray) -> pa.StructArray:
    # Pad each text by one position so that spans from adjacent texts are not merged.
    padded_offsets = block.offsets + np.arange(len(block.offsets))
    starts, ends = merge_spans(
        *flatten_spans(spans, padded_offsets[:-1], ("start", "end"))
    )
    rows = segment_indices(padded_offsets, starts)
    span_offsets = np.searchsorted(starts, padded_offsets)

    bounds = np.concatenate(
        [[0], np.column_stack([starts - rows, ends - rows]).ravel(), [len(block.data)]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    return struct_array(
        kept=binary_array(
            block.data[keep_mask],
            block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
        ),
        removed=list_array(
            struct_array(
                start=starts - padded_offsets[rows], end=ends - padded_offsets[rows]
            ),
            span_offsets,
        ),
    )


def remove_spans(spans: Column) -> Column:
    """Remove half-open byte spans from ``text``. The spans may overlap or be null.

    Returns a struct of the ``kept`` bytes and the ``removed`` spans, with overlapping or adjacent spans merged.
    """

    @arrow_udf(f"kept binary, removed {SPANS_TYPE}")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for block in iter_text_blocks(texts):
                yield _remove_block_spans(block, span_lists[block.rows])

    return remove_spans_udf(utf8_bytes(), spans)
