"""Parity sketches for bounding the Jaccard similarity of shingle sets.

A sketch is a bit vector in which each shingle flips the bit indexed by its hash. Shared shingles
cancel, so the Hamming distance of two sketches is at most the size of the sets' symmetric
difference. Two sketches that differ in at most d bits also differ in at most d of their segments.
By the pigeonhole principle, they then share one of their first d + 1 segments, in any order that
is the same for all documents.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from feedlake.llm.texts import (
    NON_SPACE,
    lengths_to_offsets,
    lookup_sorted,
    flatten,
    hash_ngrams,
    hash_words,
    mix64,
    split_words,
)

_BITS_PER_SHINGLE = 4
_HALF_WORD_BITS = np.uint64(32)
# The bits above a segment key's hash store how many shingles the segment is short of being full.
_KEY_BITS = np.uint64(61)
_FULL_SEGMENT = 7


@dataclass(frozen=True)
class Similarity:
    """Match texts whose ``shingle_words``-word shingle sets meet the Jaccard ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    has one shingle, and a text without words has none. Shingles are represented by 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be in (0, 1]"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order."""
        data, offsets = flatten(texts)
        words, word_starts = split_words(data, offsets, NON_SPACE)
        word_hashes = hash_words(words)
        shingles = hash_ngrams(word_hashes, range(self.shingle_words))
        for start, end in pairwise(np.searchsorted(word_starts, offsets).tolist()):
            if end - start < self.shingle_words:
                yield hash_ngrams(word_hashes[start:end], range(max(end - start, 1)))
            else:
                doc_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
                yield doc_shingles[
                    np.append(True, doc_shingles[1:] != doc_shingles[:-1])
                ]

    def max_difference(self, size, other_size):
        """Return the largest symmetric difference that similar sets of these sizes can have."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def segments(
        self, shingles: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield (sorted segment keys, empty-segment mask, max differing segments) per size band.

        A band covers all set sizes with the same bit length. Two sets are compared in the smaller
        set's band, so a set is also emitted for each lower band that could contain a match.
        """
        if not (size := len(shingles)):
            return
        numerator, denominator = self.threshold.as_integer_ratio()
        min_match_size = -(-size * numerator // denominator)
        max_match_size = size * denominator // numerator
        for band in range(min_match_size.bit_length(), size.bit_length() + 1):
            band_max = 2**band - 1
            # Use twice the required number of segments so frequent and empty ones can be skipped.
            n_segments = 2 * (
                self.max_difference(band_max, band_max * denominator // numerator) + 1
            )
            other_size = max_match_size if size <= band_max else band_max
            yield *_segment_keys(shingles, band, n_segments), self.max_difference(
                size, other_size
            )

    def links(
        self,
        sets: Sequence[np.ndarray],
        cluster_ids: Sequence[int],
        n_probes: int,
        merge: bool,
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (probe index, match index, Jaccard similarity) for each similar pair.

        Each of the first ``n_probes`` sets is compared with later sets in other clusters. Pairs are
        pruned by sketch distance before computing the exact intersection. With ``merge``, each
        match merges its two clusters, so there are fewer pairs than sets.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        cluster_ids = np.array(cluster_ids)
        n_words = math.ceil(sizes.mean() * _BITS_PER_SHINGLE / 64)
        sketches = np.stack([parity_sketch(shingles, n_words) for shingles in sets])
        for probe in range(min(n_probes, len(sets) - 1)):
            candidates = (
                probe
                + 1
                + np.flatnonzero(cluster_ids[probe + 1 :] != cluster_ids[probe])
            )
            distances = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
                axis=1
            )
            candidates = candidates[
                distances <= self.max_difference(sizes[probe], sizes[candidates])
            ]
            if not len(candidates):
                continue
            is_shared, _ = lookup_sorted(
                sets[probe],
                np.concatenate([sets[candidate] for candidate in candidates]),
            )
            overlaps = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union_sizes = sizes[probe] + sizes[candidates] - overlaps
            is_similar = union_sizes - overlaps <= self.max_difference(
                sizes[probe], sizes[candidates]
            )
            for candidate, jaccard in zip(
                candidates[is_similar], (overlaps / union_sizes)[is_similar]
            ):
                if cluster_ids[candidate] != cluster_ids[probe]:
                    yield probe, candidate, jaccard
                    if merge:
                        cluster_ids[cluster_ids == cluster_ids[candidate]] = (
                            cluster_ids[probe]
                        )


def parity_sketch(shingles: np.ndarray, n_words: int) -> np.ndarray:
    """Return the parity sketch of a shingle set, folded to ``n_words`` 64-bit words."""
    n_bits = 64 * n_words
    flip_counts = np.bincount(
        (shingles % np.uint64(n_bits)).astype(np.intp), minlength=n_bits
    )
    return np.packbits(flip_counts & 1).view(np.uint64)


def _segment_keys(
    shingles: np.ndarray, band: int, n_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the unfolded 2**64-bit sketch into segments and XOR the set bit positions in each.

    The keys of the fullest segments sort first. Unrelated texts often share one shingle, and thus a
    single-shingle segment, but rarely share a segment that contains several.
    """
    segment_ids = (
        ((shingles >> _HALF_WORD_BITS) * np.uint64(n_segments)) >> _HALF_WORD_BITS
    ).view(np.int64)
    keys = mix64(np.arange(n_segments, dtype=np.uint64) + np.uint64(band << 48))
    np.bitwise_xor.at(keys, segment_ids, shingles)
    fill_deficit = np.maximum(
        _FULL_SEGMENT - np.bincount(segment_ids, minlength=n_segments), 0
    )
    keys = np.sort(
        fill_deficit.view(np.uint64) << _KEY_BITS | keys >> (np.uint64(64) - _KEY_BITS)
    )
    return keys, keys >> _KEY_BITS == _FULL_SEGMENT
