"""Forward and backward passes of a small byte-level CNN document classifier.

Each document is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D convolution, global
max-pooling and a dense hidden layer. The chunk outputs are then averaged, weighted by the number of bytes each chunk
contributes, and a sigmoid converts the average to a probability.

Narrow filters cannot detect repetition and would have to memorize repetitive text word by word. One input channel
therefore holds a running count of repeated byte n-grams within the chunk; all other channels are learned.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderlens.llm.kernels.arrays import expand_ranges, lengths_to_offsets

CHANNELS = 8
FILTER_WIDTH = 4
FILTERS = 32
HIDDEN_UNITS = 16
REPEAT_CHANNEL, REPEATS_PER_UNIT = 0, 32

# Chunks overlap just enough for every FILTER_WIDTH-byte window to be fully contained in one chunk.
CHUNK_STRIDE = 128
CHUNK_BYTES = CHUNK_STRIDE + FILTER_WIDTH - 1
PAD_SYMBOL = 256
CHUNK_BATCH_SIZE = 32


class Weights(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def initialize_weights(rng: np.random.Generator, prior_log_odds: float) -> Weights:
    """Initialize random weights with a zeroed output layer, so that the untrained network predicts the prior."""

    def sample_normal(rows: int, columns: int, fan_in: int) -> np.ndarray:
        return (rng.standard_normal((rows, columns)) / np.sqrt(fan_in)).astype(
            np.float32
        )

    hidden = sample_normal(FILTERS, HIDDEN_UNITS, FILTERS)
    return Weights(
        embedding=sample_normal(PAD_SYMBOL + 1, CHANNELS, CHANNELS),
        filters=sample_normal(FILTERS, FILTER_WIDTH * CHANNELS, FILTER_WIDTH),
        hidden=hidden - hidden.mean(axis=0),
        hidden_bias=np.zeros(HIDDEN_UNITS, np.float32),
        output=np.zeros(HIDDEN_UNITS, np.float32),
        output_bias=np.array([prior_log_odds], np.float32),
    )


def read_chunks(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Return the chunks beginning at ``starts``, one per row, padded with ``PAD_SYMBOL`` past the end of the text."""
    positions = starts[:, None] + np.arange(CHUNK_BYTES)
    if not len(data):
        return np.full(positions.shape, PAD_SYMBOL)
    return np.where(
        positions < text_ends[:, None],
        data.take(positions, mode="clip"),
        np.intp(PAD_SYMBOL),
    )


def _repeat_mask(chunks: np.ndarray) -> np.ndarray:
    """Flag positions that start a ``FILTER_WIDTH``-byte n-gram already seen earlier in the same chunk."""
    keys = np.arange(CHUNK_STRIDE)
    for offset in range(FILTER_WIDTH):
        keys = keys | chunks[:, offset : offset + CHUNK_STRIDE] << 9 * (offset + 1)
    keys.sort(axis=1)
    chunk_idx, prev_idx = np.nonzero(keys[:, 1:] ^ keys[:, :-1] < 1 << 9)
    is_repeat = np.zeros(chunks.shape, bool)
    is_repeat[chunk_idx, keys[chunk_idx, prev_idx + 1] % (1 << 9)] = True
    return is_repeat & (chunks != PAD_SYMBOL)


def _convolve(weights: Weights, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedded input patch at each position, and the activations with shape (position, chunk, filter)."""
    embedded = weights.embedding.take(chunks, axis=0)
    # Unlike a binary flag, a running count preserves the amount of repetition through max-pooling.
    embedded[:, :, REPEAT_CHANNEL] = _repeat_mask(chunks).cumsum(
        axis=1, dtype=np.uint8
    ) * np.float32(1 / REPEATS_PER_UNIT)
    width = FILTER_WIDTH * CHANNELS
    patches = sliding_window_view(embedded.reshape(len(chunks), -1), width, axis=1)[
        :, ::CHANNELS
    ]
    patches = patches.swapaxes(0, 1).reshape(-1, width)
    return patches, (patches @ weights.filters.T).reshape(
        CHUNK_STRIDE, len(chunks), FILTERS
    )


def _hidden_layer(weights: Weights, pooled: np.ndarray) -> np.ndarray:
    return np.tanh(pooled @ weights.hidden + weights.hidden_bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def score_texts(weights: Weights, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Predict a probability for each text from all its chunks. An empty text is scored as one chunk of padding."""
    n_chunks = np.maximum(-(-np.diff(offsets) // CHUNK_STRIDE), 1)
    starts = (
        np.repeat(offsets[:-1], n_chunks) + expand_ranges(0, n_chunks) * CHUNK_STRIDE
    )
    text_ends = np.repeat(offsets[1:], n_chunks)
    logits = np.empty(len(starts))
    for batch_start in range(0, len(starts), CHUNK_BATCH_SIZE):
        batch = slice(batch_start, batch_start + CHUNK_BATCH_SIZE)
        _, activations = _convolve(
            weights, read_chunks(data, starts[batch], text_ends[batch])
        )
        logits[batch] = _hidden_layer(weights, activations.max(axis=0)) @ weights.output

    n_bytes = np.clip(text_ends - starts, 1, CHUNK_STRIDE)
    first_chunks = lengths_to_offsets(n_chunks)[:-1]
    return _sigmoid(
        np.add.reduceat(logits * n_bytes, first_chunks)
        / np.add.reduceat(n_bytes, first_chunks)
        + weights.output_bias
    )


def loss_gradients(weights: Weights, chunks: np.ndarray, labels: np.ndarray) -> Weights:
    """Compute gradients of the mean log loss. Every document must have the same number of consecutive ``chunks``."""
    patches, activations = _convolve(weights, chunks)
    pooled = activations.max(axis=0)
    max_positions = (activations == pooled).argmax(axis=0).T
    hidden = _hidden_layer(weights, pooled)
    logits = (hidden @ weights.output).reshape(len(labels), -1).mean(
        axis=1
    ) + weights.output_bias

    grad_chunk_logits = np.repeat(
        _sigmoid(logits) - labels, len(chunks) // len(labels)
    ) / len(chunks)
    grad_hidden = grad_chunk_logits[:, None] * weights.output * (1 - hidden**2)
    grad_pooled = weights.hidden @ grad_hidden.T
    # Max-pooling propagates the gradient only to the argmax position of each filter and chunk.
    chunk_idx = np.arange(len(chunks))
    grad_filters = np.einsum(
        "fc,fcw->fw", grad_pooled, patches[max_positions * len(chunks) + chunk_idx]
    )
    grad_embedding = np.zeros_like(weights.embedding)
    for offset, taps in enumerate(np.split(weights.filters, FILTER_WIDTH, axis=1)):
        flat_idx = (
            chunks[chunk_idx, max_positions + offset] * FILTERS
            + np.arange(FILTERS)[:, None]
        )
        grad_sums = np.bincount(
            flat_idx.ravel(), grad_pooled.ravel(), len(grad_embedding) * FILTERS
        )
        grad_embedding += grad_sums.reshape(-1, FILTERS).astype(taps.dtype) @ taps
    grad_embedding[:, REPEAT_CHANNEL] = 0
    return Weights(
        embedding=grad_embedding,
        filters=grad_filters,
        hidden=pooled.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=grad_chunk_logits @ hidden,
        output_bias=grad_chunk_logits.sum(keepdims=True),
    )
