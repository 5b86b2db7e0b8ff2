"""Helpers for building small document tables with edge-case rows. All texts are synthetic."""

import random
import tracemalloc
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlens.llm.kernels.text_blocks import TextBlock, iter_text_blocks
from orderlens.sources.tables import create_small_df

# Output and intermediate column names used by the operators, plus one that needs quoting.
CLASHING_COLUMNS = (
    "bytes",
    "cell",
    "count",
    "decoded",
    "finding",
    "fingerprint",
    "fits",
    "hit_spans",
    "home",
    "host",
    "item_ids",
    "kept",
    "key",
    "key_hash",
    "leader",
    "n_hit",
    "n_lines",
    "n_tokens",
    "path",
    "quality",
    "rank",
    "row",
    "rule",
    "salt",
    "score",
    "secrets",
    "shard",
    "start",
    "text_hash",
    "tile",
    "verdict",
    "with.dot",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\x00\x0b\x0c\x1c\x85  ",
    "1234 56",
    "It's  I'LL 'tis\t\t're \n x ",
    "ÉÉ éé İı ßẞ Ǆ K 中文 😀👩‍👩‍👧",
    "<|endoftext|>",
    "tie",
    "TIE",
]


def make_prose(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = ("an", "el", "ing", "or", "re", "st", "th", "un"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows with edge-case texts, a very long text, a duplicate row, and duplicate, null, min and max ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, make_prose(801, 30_000)], first_id))
    duplicate = (first_id - 1, make_prose(802, 30))
    edge_case_ids = [first_id - 1, None, None, -(2**63), 2**63 - 1]
    return [
        *rows,
        duplicate,
        duplicate,
        *((doc_id, make_prose(900 + i, 30)) for i, doc_id in enumerate(edge_case_ids)),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("theirs")))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a two-partition DataFrame with doc_id, text, any ``extra_schema`` columns and ``CLASHING_COLUMNS``."""
    return with_clashing_columns(
        create_small_df(
            spark, rows, f"doc_id long, text string{extra_schema}"
        ).coalesce(2)
    )


def make_text_block(*texts: str | bytes) -> TextBlock:
    (block,) = iter_text_blocks(pa.array(texts, pa.binary()), 2**31)
    return block


def measure_peak_memory(func: Callable[[], object]) -> tuple[object, int]:
    """Call ``func`` and return its result and the peak bytes allocated for Python objects and NumPy arrays."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
