"""Text quality classifier using a byte-level convolutional network, implemented in NumPy.

1. Bytes are embedded and convolved with learned filters at every position in the document.
2. Each filter's output is max-pooled over 128-byte chunks with 50% overlap.
3. A hidden layer is applied to each chunk. It also sees which filters did *not* activate, which is
   how it detects repetitive text.
4. The hidden activations are max- and mean-pooled across chunks and combined into one probability.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from feedlake.llm.texts import (
    as_bytes,
    lengths_to_offsets,
    flatten,
    offsets_to_parent_indices,
)
from feedlake.llm.training import (
    SampleLimit,
    fit_on_sample,
    sample_labelled_docs,
    score_text,
    sigmoid,
)

EMBEDDING_SIZE = 8
FILTER_WIDTH = 4
FILTERS = 32
HIDDEN_UNITS = 24
# A chunk is two adjacent strides, so each stride is convolved once and pooled into two chunks.
STRIDE_BYTES = 64

_PADDING_ID = 256
_STRIDES_PER_BATCH = 64


@dataclass(frozen=True)
class AdamConfig:
    """Adam training hyperparameters. The learning rate decays linearly to zero."""

    steps: int = 400
    batch_documents: int = 16
    rate: float = 0.02


class Weights(NamedTuple):
    """Network parameters or their gradients: a few thousand values, regardless of data size."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality.

        Null and empty texts are scored as one chunk of padding. The result is a column expression,
        so it works on any rows, including duplicates, and needs no shuffle.
        """
        return score_text(self.probabilities, as_bytes(text))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return ForwardPass(self.weights, texts).probabilities


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimit = SampleLimit(),
    adam: AdamConfig = AdamConfig(),
) -> QualityModel:
    """Fit the model on a sample from ``sample_labelled_docs``, where label 1 means high quality.

    With no training examples, every text scores 0.5.
    """
    sample_df = sample_labelled_docs(docs, as_bytes(col("text")), labels, bound)
    return QualityModel(
        Weights(*fit_on_sample(sample_df, partial(fit_texts, adam=adam)))
    )


def fit_texts(texts: pa.Array, labels: np.ndarray, adam: AdamConfig) -> Weights:
    """Minimize cross-entropy with Adam on class-balanced mini-batches."""
    rng = np.random.default_rng(0)
    weights = init_weights(rng)
    idx_by_label = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, adam.steps + 1) if idx_by_label else ():
        batch_idx = np.concatenate(
            [rng.choice(idx, adam.batch_documents // 2) for idx in idx_by_label]
        )
        grads = ForwardPass(weights, texts.take(batch_idx), trace=True).gradients(
            labels[batch_idx]
        )
        learning_rate = adam.rate * (1 - (step - 1) / adam.steps)
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return weights


def init_weights(rng: np.random.Generator) -> Weights:
    def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

    params = (
        rng.normal(0, 0.3, (_PADDING_ID + 1, EMBEDDING_SIZE)),
        init_layer(FILTER_WIDTH * EMBEDDING_SIZE, FILTERS),
        init_layer(FILTERS, HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(2 * HIDDEN_UNITS),
        np.zeros(1),
    )
    return Weights(*(param.astype(np.float32) for param in params))


class ForwardPass:
    """A forward pass over a batch of texts. Set ``trace`` to enable backpropagation."""

    def __init__(self, weights: Weights, texts: pa.Array, trace: bool = False):
        self._weights = weights
        self._windows, stride_offsets = _windows(texts)
        self._strides, self._peaks = _max_pool_strides(weights, self._windows, trace)
        self._chunk_bounds = lengths_to_offsets(np.diff(stride_offsets) - 1)
        self._texts = offsets_to_parent_indices(self._chunk_bounds)
        self._left = np.arange(len(self._texts)) + self._texts
        self._chunks = np.maximum(
            self._strides[self._left], self._strides[self._left + 1]
        )
        self._judged = np.tanh(self._chunks @ weights.hidden + weights.hidden_bias)
        chunk_starts = self._chunk_bounds[:-1]
        chunk_counts = np.diff(self._chunk_bounds)[:, None]
        max_pooled = np.maximum.reduceat(self._judged, chunk_starts)
        self._pooled = np.hstack(
            [max_pooled, np.add.reduceat(self._judged, chunk_starts) / chunk_counts]
        )
        self.probabilities = sigmoid(
            self._pooled @ weights.output + weights.output_bias
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradients of the mean cross-entropy. Max pooling routes them to the argmax."""
        weights, text_idx = self._weights, self._texts
        grad_logits = (self.probabilities - labels) / len(labels)
        grad_max, grad_mean = np.hsplit(np.outer(grad_logits, weights.output), 2)
        is_max = self._judged == self._pooled[text_idx, :HIDDEN_UNITS]
        grad_max /= np.add.reduceat(is_max, self._chunk_bounds[:-1], dtype=int)
        grad_mean /= np.diff(self._chunk_bounds)[:, None]
        grad_hidden = (is_max * grad_max[text_idx] + grad_mean[text_idx]) * (
            1 - self._judged**2
        )

        grad_chunks = grad_hidden @ weights.hidden.T
        is_left_max = self._chunks == self._strides[self._left]
        grad_strides = np.zeros_like(self._strides)
        grad_strides[self._left] += grad_chunks * is_left_max
        grad_strides[self._left + 1] += grad_chunks * ~is_left_max

        # Accumulate gradients into one bin per (filter position, byte id, filter).
        byte_ids = self._windows[self._peaks].astype(np.intp)
        shape = (FILTER_WIDTH, len(weights.embedding), FILTERS)
        bin_idx = (np.arange(FILTER_WIDTH) * shape[1] + byte_ids) * FILTERS
        bin_idx += np.arange(FILTERS)[:, None]
        grad_repeated = np.repeat(grad_strides, FILTER_WIDTH)
        grad_bins = np.bincount(bin_idx.ravel(), grad_repeated, np.prod(shape)).reshape(
            shape
        )
        filters = weights.filters.reshape(FILTER_WIDTH, EMBEDDING_SIZE, FILTERS)
        return Weights(
            embedding=(grad_bins @ filters.transpose(0, 2, 1)).sum(axis=0),
            filters=(weights.embedding.T @ grad_bins).reshape(weights.filters.shape),
            hidden=self._chunks.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ self._pooled,
            output_bias=grad_logits.sum(keepdims=True),
        )


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sliding window of byte ids at each position, and each text's stride offsets.

    Each text is padded to a whole number of strides, at least two, so no window spans two texts.
    """
    data, offsets = flatten(texts)
    n_strides = np.maximum(2, -(-(np.diff(offsets) + FILTER_WIDTH - 1) // STRIDE_BYTES))
    stride_offsets = lengths_to_offsets(n_strides)
    byte_ids = np.full(
        stride_offsets[-1] * STRIDE_BYTES + FILTER_WIDTH - 1, _PADDING_ID, np.uint16
    )
    padded_starts = stride_offsets * STRIDE_BYTES + FILTER_WIDTH - 1
    for padded_start, start, end in zip(
        padded_starts.tolist(), offsets.tolist(), offsets[1:].tolist()
    ):
        byte_ids[padded_start : padded_start + end - start] = data[start:end]
    return sliding_window_view(byte_ids, FILTER_WIDTH), stride_offsets


def _max_pool_strides(
    weights: Weights, windows: np.ndarray, trace: bool
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each filter's maximum activation per stride and, with ``trace``, its position."""
    stride_windows = windows.reshape(-1, STRIDE_BYTES, FILTER_WIDTH)
    max_values, max_positions = [], []
    for start in range(0, len(stride_windows), _STRIDES_PER_BATCH):
        # Put the position axis first so pooling runs over long contiguous rows.
        byte_ids = stride_windows[start : start + _STRIDES_PER_BATCH].transpose(1, 0, 2)
        embedded = weights.embedding.take(byte_ids, axis=0).reshape(
            -1, len(weights.filters)
        )
        activations = (embedded @ weights.filters).reshape(STRIDE_BYTES, -1, FILTERS)
        max_values.append(activations.max(axis=0))
        if trace:
            positions = np.arange(STRIDE_BYTES, dtype=np.uint8)[:, None, None]
            max_positions.append(
                ((activations == max_values[-1]) * positions).max(axis=0)
            )
    stride_starts = STRIDE_BYTES * np.arange(len(stride_windows))[:, None]
    return np.concatenate(max_values), (
        np.concatenate(max_positions) + stride_starts if trace else None
    )
