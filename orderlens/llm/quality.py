"""Score document quality with a byte-level convolutional network (``kernels.byte_cnn``).

The network is trained on a bounded sample of labelled documents. It has under 4,000 weights, which are serialized in
the task closure, so scoring is a single pass with no shuffle. Scores depend only on the bytes of the text.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlens.llm.columns import map_text_blocks, temp_column_name, utf8_bytes
from orderlens.llm.corpus import bounded_sample
from orderlens.llm.kernels.arrays import binary_contents
from orderlens.llm.kernels.byte_cnn import (
    CHUNK_STRIDE,
    Weights,
    initialize_weights,
    loss_gradients,
    read_chunks,
    score_texts,
)
from orderlens.llm.kernels.text_blocks import TextBlock

THRESHOLD = 0.3
SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 32 << 20

STEPS = 400
DOCUMENTS_PER_STEP = 48
CHUNKS_PER_DOCUMENT = 2
LEARNING_RATE = 0.01
# Standard deviation of the noise added to the embedding at each step, to keep the filters from overfitting.
EMBEDDING_NOISE = 0.15
# Adam's decay rates for the first and second moment estimates (beta1, beta2).
MOMENTUM, SQUARE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    def score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """Add the probability that the full ``text`` is high quality, independently per row, even if null or empty."""

        def score_block(block: TextBlock) -> pa.Array:
            return pa.array(score_texts(self.weights, block.data, block.offsets))

        return docs.withColumn(
            name, map_text_blocks(score_block, "double", pinned=True)
        )

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        score_column = temp_column_name()
        return (
            self.score(docs, score_column)
            .filter(col(score_column) >= threshold)
            .drop(score_column)
        )


def _fit_weights(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> Weights:
    """Minimize log loss with Adam. Each step estimates a document's average from chunks sampled across its text."""
    rng = np.random.default_rng(seed)
    weights = initialize_weights(
        rng, math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    )
    if len(np.unique(labels)) < 2:
        return weights
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in weights] for _ in range(2)
    )
    lengths = np.maximum(np.diff(offsets), 1)
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=DOCUMENTS_PER_STEP)
        doc_indices = np.repeat(batch, CHUNKS_PER_DOCUMENT)
        starts = (
            offsets[doc_indices]
            + rng.integers(lengths[doc_indices]) // CHUNK_STRIDE * CHUNK_STRIDE
        )
        noise = EMBEDDING_NOISE * rng.standard_normal(
            weights.embedding.shape, np.float32
        )
        noisy_weights = weights._replace(embedding=weights.embedding + noise)
        gradients = loss_gradients(
            noisy_weights,
            read_chunks(data, starts, offsets[doc_indices + 1]),
            labels[batch],
        )
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        learning_rate *= math.sqrt(1 - SQUARE_MOMENTUM**step) / (1 - MOMENTUM**step)
        for layer, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            m += (1 - MOMENTUM) * (gradient - m)
            v += (1 - SQUARE_MOMENTUM) * (gradient**2 - v)
            layer -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return weights


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    steps: int = STEPS,
    seed: int = 0,
) -> QualityModel:
    """Train the network on ``docs`` (doc_id, text) and their ``labels`` (doc_id, quality 0 or 1).

    The training sample is capped at ``sample_rows`` labelled documents and ``sample_bytes`` of text, and does not
    depend on partitioning. Labels other than 0 and 1, and labels with no matching document, are ignored. If either
    class is missing, every text scores the smoothed positive rate, which is 0.5 for an empty sample.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .select("doc_id", "quality")
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sample = bounded_sample(docs, valid_labels, sample_rows, sample_bytes)
    table = sample.select(
        utf8_bytes().alias("text"), col("quality").cast("float")
    ).toArrow()
    return QualityModel(
        _fit_weights(
            *binary_contents(table["text"]), table["quality"].to_numpy(), steps, seed
        )
    )
