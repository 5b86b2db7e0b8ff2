"""Pack document pieces into training sequences using best-fit decreasing (Ding et al., 2024).

The packing plan is computed from the length histogram alone (Krell et al., 2021). Sequences with the same layout so
far form a run and are filled together, so the plan's size and cost depend on the capacity rather than the corpus size.
It uses the same number of sequences as running best-fit decreasing piece by piece. Each piece is then ranked among
the pieces of the same length and assigned to the planned slot for that length and rank.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from orderlens.session import slice_count
from orderlens.sources.tables import create_small_df
from orderlens.sources.workspace import truncate_lineage

CAPACITY = 1024


class Slots(NamedTuple):
    """Slot assignments for pieces of one ``length`` with ranks in ``[first_rank, end_rank)``.

    Each consecutive sequence from ``first_sequence`` holds ``per_sequence`` slots, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """``count`` consecutive sequences starting at ``first``, each with the same remaining capacity (``room``)."""

    room: int
    first: int
    count: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Plan slots from a length histogram, placing the longest pieces first, each in the fullest sequence it fits.

    Each length adds at most two runs, and a sequence holds at most ``sqrt(2 * capacity)`` distinct lengths, so the
    plan has fewer than ``3 * capacity ** 1.5`` entries regardless of the counts.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    runs = [_SequenceRun(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < n_pieces:
            free_space, first, count = runs.pop(bisect_left(runs, (length,)))
            # Once a sequence receives a piece, it remains the best fit until no more pieces of this length fit.
            per_sequence = min(free_space // length, n_pieces - n_placed)
            n_used = min(count, (n_pieces - n_placed) // per_sequence)
            plan.append(
                Slots(
                    length,
                    n_placed,
                    n_placed + n_used * per_sequence,
                    first,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_placed += n_used * per_sequence
            insort(
                runs, _SequenceRun(free_space - per_sequence * length, first, n_used)
            )
            if n_used < count:
                insort(runs, _SequenceRun(free_space, first + n_used, count - n_used))
    return plan


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` per length, ordered by the ``ticket`` hash. Slice frequent lengths by hash prefix."""
    spark = pieces.sparkSession
    rows_per_slice = sum(histogram.values()) // slice_count(spark) + 1
    unused_bits = [
        (length, 63 - (count // rows_per_slice).bit_length())
        for length, count in histogram.items()
    ]
    sliced = pieces.join(
        broadcast(create_small_df(spark, unused_bits, "length long, unused_bits int")),
        "length",
    )
    sliced = sliced.withColumn("slice", expr("shiftrightunsigned(ticket, unused_bits)"))

    running_counts, offsets = Counter(), []
    for length, slice_id, count in sorted(
        sliced.groupBy("length", "slice").count().collect()
    ):
        offsets.append((length, slice_id, running_counts[length]))
        running_counts[length] += count
    offsets = broadcast(
        create_small_df(spark, offsets, "length long, slice long, before_slice long")
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "slice").orderBy(
            "ticket", "row.doc_id", "row.piece"
        )
    )
    return sliced.join(offsets, ["length", "slice"]).withColumn(
        "rank", col("before_slice") + local_rank - 1
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign ``pieces`` (doc_id, piece, length) a ``sequence_id`` and an ``offset``, both zero-based and contiguous.

    No sequence exceeds ``capacity`` tokens. Every row gets its own slot, including duplicates, and ids may be null
    or of any type. Assignments for distinct rows are deterministic, regardless of partitioning and cluster size.

    The pieces are materialized once and shuffled once, with all their columns. Frequent lengths are ranked in slices,
    each offset by the row count of the preceding slices, to avoid skew from the many full-length pieces. Only the
    plan and those counts, which are bounded by the capacity and the number of tasks, are collected and broadcast.
    """
    spark = pieces.sparkSession
    sort_hash = shiftrightunsigned(xxhash64("doc_id", "piece"), 1).alias("ticket")
    materialized = truncate_lineage(
        pieces.select(col("length").cast("long"), sort_hash, struct("*").alias("row"))
    )
    histogram = dict(materialized.groupBy("length").count().take(capacity + 1))
    plan = create_small_df(
        spark,
        plan_slots(histogram, capacity),
        ", ".join(f"{name} long" for name in Slots._fields),
    )
    candidates = _rank_within_length(materialized, histogram).join(
        broadcast(plan), "length"
    )
    assigned = candidates.filter("rank >= first_rank AND rank < end_rank")
    sequence_id = expr("first_sequence + (rank - first_rank) DIV per_sequence")
    offset = expr("first_offset + (rank - first_rank) % per_sequence * length")
    row = col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with ``n_tokens`` and ``ids`` for a data loader.

    The input must include ``ids``. ``segments`` lists the pieces in order, for masking attention between them.
    Group size is bounded by the sequence capacity.
    """
    contents = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), contents.alias("contents")
    )
    ids = aggregate(
        "contents.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    segments = transform("contents", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id", "n_tokens", ids.alias("ids"), segments.alias("segments")
    )
