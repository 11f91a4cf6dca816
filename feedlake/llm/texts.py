"""Executor-side text utilities: flatten Arrow batches to NumPy bytes and hash words to 64 bits."""

import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_replace

SLICE_BYTES = 1 << 20

# Lookup tables marking the bytes that form words. Bytes >= 128 belong to non-ASCII characters.
NON_SPACE = np.array([chr(byte) not in string.whitespace for byte in range(256)])
ALPHANUMERIC = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])

_ROW_BYTES = 64


def as_bytes(text: Column) -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def folded(text: Column) -> Column:
    """Lowercase the text, replace non-ASCII word separators with spaces, and encode as UTF-8."""
    return as_bytes(regexp_replace(lower(text), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "))


def iter_row_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of roughly ``SLICE_BYTES`` each, to bound intermediate array sizes."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``iter_row_slices`` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_row_slices(batch["text"])
    )


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets; value i spans ``offsets[i]:offsets[i + 1]``."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``items`` at the given element offsets."""
    byte_offsets = np.asarray(offsets, np.int64) * items.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def split_words(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the ASCII-lowercased words of the flattened texts and their starting byte offsets."""
    in_word = is_word_byte.take(data)
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = in_word[text_starts]
    word_data = np.frombuffer(data[in_word].tobytes().lower(), np.uint8)
    words = unflatten(
        word_data, np.append(np.flatnonzero(is_word_start[in_word]), len(word_data))
    )
    return words.dictionary_encode(), np.flatnonzero(is_word_start)


def hash_words(words: pa.DictionaryArray, stem_bytes: int | None = None) -> np.ndarray:
    """Hash each word, or its first ``stem_bytes`` bytes. Each distinct word is hashed once."""
    terms = (
        pc.binary_slice(words.dictionary, 0, stem_bytes)
        if stem_bytes
        else words.dictionary
    )
    hashes = map(xxhash.xxh3_64_intdigest, terms.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(terms))[words.indices.to_numpy()]


def hash_ngrams(word_hashes: np.ndarray, pattern: Sequence[int]) -> np.ndarray:
    """Hash every complete n-gram defined by ``pattern``, a sequence of ascending word offsets.

    ``(0, 1, 2)`` gives trigrams, and ``(0, 2)`` gives bigrams that skip one word.
    """
    num_ngrams = max(len(word_hashes) - pattern[-1], 0)
    hashes = word_hashes[:num_ngrams]
    for offset in pattern[1:]:
        hashes = (
            mix64(hashes + np.uint64(offset))
            ^ word_hashes[offset : offset + num_ngrams]
        )
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values found in ascending ``sorted_keys``, and their indices in it."""
    if not len(sorted_keys):
        return np.zeros(len(values), bool), np.zeros(0, np.intp)
    indices = np.searchsorted(sorted_keys, values)
    found = sorted_keys.take(indices, mode="clip") == values
    return found, indices[found]
