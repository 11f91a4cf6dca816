"""Toxicity classification with FTRL-proximal logistic regression (McMahan et al., KDD 2013).

Features are hashes of lowercased unigrams, bigrams and skip-grams, plus word stems so that
inflected forms share a weight. A single word can match an insult's stem by accident, so an
additional feature fires when the same stem appears in a different word nearby.

Each feature counts once per text, so an insult has the same weight regardless of text length.
Hashes are not reduced to a small number of buckets, where features of a long clean text would
occasionally collide with an insult. Instead, L1 regularisation keeps the model sparse, and only
features with nonzero weights are stored.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from feedlake.llm.texts import (
    ALPHANUMERIC,
    lookup_sorted,
    flatten,
    folded,
    hash_ngrams,
    hash_words,
    offsets_to_parent_indices,
    iter_row_slices,
    split_words,
)
from feedlake.llm.training import (
    SampleLimit,
    fit_on_sample,
    sample_labelled_docs,
    score_text,
    sigmoid,
)

# Scale factor for each feature type. N-grams are keyed by their word offsets.
NGRAM_SCALES = {(0,): 1.0, (0, 1): 0.5, (0, 2): 0.25, (0, 3): 0.25}
STEM_SCALES = {4: 1.0, 5: 1.0}
# Maximum distance, in words, between occurrences of a repeated stem.
STEM_REPEAT_WINDOW = 100

# Each stem length contributes two feature types: stem and repeated stem.
_SCALES = np.append(
    list(NGRAM_SCALES.values()), np.repeat(list(STEM_SCALES.values()), 2)
)
# The low bits of a feature hash encode the feature type.
_KIND_MASK = np.uint64(7)
_POSITION_MASK = np.uint64(2**32 - 1)
_INTERCEPT_SCALE = 0.2
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(n))``.

    Here ``n`` is the sum of squared gradients. A feature must occur in at least ``min_documents``
    sampled documents. Its value grows with their toxic rate, smoothed towards the average with a
    pseudocount of ``smoothing``. The intercept starts at ``prior_logit``, so texts default to
    non-toxic.
    """

    alpha: float = 10.0
    beta: float = 0.1
    l1: float = 0.5
    l2: float = 0.0
    epochs: int = 8
    min_documents: int = 2
    smoothing: float = 5.0
    prior_logit: float = -3.0


class ToxicityModel(NamedTuple):
    """Sparse model of sorted feature hashes and weights. The sample limit bounds its size."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic (intercept only if null or empty).

        This is a column expression, so it works on any rows, even duplicates, without a shuffle.
        """
        return score_text(self.probabilities, folded(text))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        rows, features = _extract_features(texts)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        shift = np.uint64(64 - _PREFILTER_BITS)
        prefilter[self.features >> shift] = True
        candidates = np.flatnonzero(prefilter[(features >> shift).view(np.int64)])
        has_weight, indices = lookup_sorted(self.features, features[candidates])
        stride = max(len(self.features), 1)
        rows, indices = np.divmod(
            _distinct(rows[candidates[has_weight]] * stride + indices), stride
        )
        return sigmoid(
            self.intercept + np.bincount(rows, self.weights[indices], len(texts))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimit = SampleLimit(),
    ftrl: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Fit on ``sample_labelled_docs`` output (1 = toxic). With no examples, predict non-toxic."""
    sample = sample_labelled_docs(docs, folded(col("text")), labels, bound)
    return ToxicityModel(*fit_on_sample(sample, partial(fit_texts, ftrl=ftrl)))


def fit_texts(texts: pa.Array, labels: np.ndarray, ftrl: FtrlConfig) -> ToxicityModel:
    """Train online, one example at a time. Coordinate 0 is the intercept and has no L1 penalty."""
    features, doc_features = _build_feature_vocabulary(texts, ftrl.min_documents)
    toxicity_scores = _feature_toxicity_scores(
        doc_features, labels, len(features), ftrl.smoothing
    )
    values = np.append(
        _INTERCEPT_SCALE, _SCALES[features & _KIND_MASK] * toxicity_scores**2
    )
    examples = [
        np.append(0, indices[toxicity_scores[indices] > 0] + 1)
        for indices in doc_features
    ]
    penalties = np.append(0.0, np.full(len(features), ftrl.l1))
    linear = np.zeros(len(values))
    squared_grads = np.zeros(len(values))

    def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
        thresholded = (
            np.clip(linear[indices], -penalties[indices], penalties[indices])
            - linear[indices]
        )
        return thresholded / (
            (ftrl.beta + np.sqrt(squared_grads[indices])) / ftrl.alpha + ftrl.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(ftrl.epochs):
        for example_idx in rng.permutation(len(examples)):
            indices = examples[example_idx]
            weights = compute_weights(indices)
            inputs = values[indices]
            old_sum = squared_grads[indices]
            gradient = (
                sigmoid(ftrl.prior_logit + weights @ inputs) - labels[example_idx]
            ) * inputs
            squared_grads[indices] = new_sum = old_sum + gradient**2
            linear[indices] += (
                gradient - (np.sqrt(new_sum) - np.sqrt(old_sum)) / ftrl.alpha * weights
            )

    intercept, weights = np.split(compute_weights(slice(None)) * values, [1])
    is_nonzero = weights != 0
    return ToxicityModel(
        features[is_nonzero], weights[is_nonzero], ftrl.prior_logit + intercept.item()
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every feature occurrence."""
    data, offsets = flatten(texts)
    words, starts = split_words(data, offsets, ALPHANUMERIC)
    word_hashes = hash_words(words)
    word_rows = offsets_to_parent_indices(np.searchsorted(starts, offsets))
    rows, hashes = [], []
    for pattern in NGRAM_SCALES:
        ngrams = hash_ngrams(word_hashes, pattern)
        in_same_row = word_rows[: len(ngrams)] == word_rows[pattern[-1] :]
        rows.append(word_rows[: len(ngrams)][in_same_row])
        hashes.append(ngrams[in_same_row])
    for stem_bytes in STEM_SCALES:
        stems = hash_words(words, stem_bytes)
        repeat_positions = _find_repeated_stems(stems, word_hashes, word_rows)
        rows += [word_rows, word_rows[repeat_positions]]
        hashes += [stems, stems[repeat_positions]]
    features = [
        kind_hashes & ~_KIND_MASK | np.uint64(kind)
        for kind, kind_hashes in enumerate(hashes)
    ]
    return np.concatenate(rows), np.concatenate(features)


def _find_repeated_stems(
    stems: np.ndarray, words: np.ndarray, word_rows: np.ndarray
) -> np.ndarray:
    """Return positions whose stem last occurred in a different, nearby word of the same text."""
    by_stem = np.sort(stems & ~_POSITION_MASK | np.arange(len(stems), dtype=np.uint64))
    positions = (by_stem & _POSITION_MASK).view(np.int64)
    matches = np.flatnonzero(
        (np.diff(by_stem) <= STEM_REPEAT_WINDOW) & (np.diff(words[positions]) != 0)
    )
    previous = positions[matches]
    current = positions[matches + 1]
    return current[word_rows[previous] == word_rows[current]]


def _build_feature_vocabulary(
    texts: pa.Array, min_documents: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the features in at least ``min_documents`` texts, and each text's feature indices."""
    # Count one feature type at a time and make two passes over the texts to limit peak memory.
    by_kind = [[np.zeros(0, np.uint64)] for _ in _SCALES]
    for rows in iter_row_slices(texts):
        features = np.concatenate(_extract_feature_sets(texts[rows]))
        for kind, chunks in enumerate(by_kind):
            chunks.append(features[features & _KIND_MASK == kind])
    vocabulary = np.sort(
        np.concatenate(
            [_filter_by_min_count(by_kind.pop(), min_documents) for _ in _SCALES]
        )
    )
    feature_sets = (
        hashes
        for rows in iter_row_slices(texts)
        for hashes in _extract_feature_sets(texts[rows])
    )
    return vocabulary, [
        lookup_sorted(vocabulary, hashes)[1].astype(np.int32) for hashes in feature_sets
    ]


def _extract_feature_sets(texts: pa.Array) -> list[np.ndarray]:
    rows, features = _extract_features(texts)
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(len(texts) + 1))
    return [_distinct(features[order[start:end]]) for start, end in pairwise(offsets)]


def _filter_by_min_count(chunks: list[np.ndarray], min_count: int) -> np.ndarray:
    values = np.concatenate(chunks)
    values.sort()
    shifted = values[min_count - 1 :]
    return _distinct(shifted[shifted == values[: len(shifted)]])


def _feature_toxicity_scores(
    doc_features: list[np.ndarray],
    labels: np.ndarray,
    num_features: int,
    smoothing: float,
) -> np.ndarray:
    """Score each feature from 0 (at or below the average toxic rate) to 1 (exclusively toxic).

    Benign words therefore contribute nothing, and no number of them can outweigh an insult.
    """
    counts = np.zeros((2, num_features))
    for indices, label in zip(doc_features, labels):
        counts[label, indices] += 1
    base_rate = (counts[1].sum() + 1) / (counts.sum() + 2)
    toxic_rates = (counts[1] + smoothing * base_rate) / (counts.sum(axis=0) + smoothing)
    return np.maximum(0, (toxic_rates - base_rate) / (1 - base_rate))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))
