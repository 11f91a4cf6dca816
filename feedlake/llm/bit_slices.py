"""Bit-sliced index arithmetic (Rinfret, O'Neil and O'Neil, SIGMOD 2001).

A column of unsigned integers is stored as one row bitmap per bit position, so a single machine
instruction processes one bit of 64 rows. In an array of slices, the first axis is the bit position,
least significant first, and the last is the bitmap word. Any axes in between are batch dimensions.
"""

import numpy as np


def to_bitmap(mask: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (mask.ndim - 1) + [(0, -mask.shape[-1] % 64)]
    packed = np.packbits(np.pad(mask, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def from_bitmap(bitmap: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmap.view(np.uint8), axis=-1, bitorder="little").view(bool)


def to_slices(values: np.ndarray) -> np.ndarray:
    """Convert non-negative integers to bit slices. The input's last axis is the row."""
    num_bits = max(int(values.max(initial=0)).bit_length(), 1)
    return np.stack([to_bitmap((values >> bit) & 1 == 1) for bit in range(num_bits)])


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced arrays using a ripple-carry adder over whole bitmaps."""
    shorter, longer = sorted((left, right), key=len)
    total = np.empty((len(longer) + 1, *longer.shape[1:]), longer.dtype)
    carry = np.zeros_like(longer[0])
    for bit, bit_slice in enumerate(longer):
        if bit < len(shorter):
            half_sum = bit_slice ^ shorter[bit]
            np.bitwise_xor(half_sum, carry, out=total[bit])
            carry &= half_sum
            carry |= bit_slice & shorter[bit]
        else:
            np.bitwise_xor(bit_slice, carry, out=total[bit])
            carry &= bit_slice
    total[-1] = carry
    return total if carry.any() else total[:-1]


def weighted_sums(
    attributes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit-sliced weighted sum and its additive bias for each row of signed weights.

    ``attributes`` has axes (bit, attribute, word). A negative weight uses the complement of its
    attribute, which keeps all values unsigned and adds the same bias to every row.
    """
    num_bits, num_attrs, num_words = attributes.shape
    zero_operand = np.zeros((num_bits, 1, num_words), attributes.dtype)
    operands = np.concatenate([attributes, ~attributes, zero_operand], axis=1)
    operand_idx = np.arange(num_attrs) + num_attrs * (weights < 0)
    magnitudes = np.abs(weights)
    total = zero_slice = np.zeros((1, len(weights), num_words), attributes.dtype)
    for bit in reversed(range(int(magnitudes.max(initial=0)).bit_length())):
        total = np.concatenate([zero_slice, total])
        has_bit = (magnitudes >> bit) & 1 == 1
        if max_terms := has_bit.sum(axis=1).max():
            term_idx = np.sort(np.where(has_bit, operand_idx, 2 * num_attrs), axis=1)[
                :, :max_terms
            ]
            total = add(total, _pairwise_sum(operands.take(term_idx.T, axis=1)))
    return total, (2**num_bits - 1) * np.where(weights < 0, magnitudes, 0).sum(axis=1)


def top_k_rows(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` candidate rows for each sum, as (sum indices, row indices).

    Slices are scanned from the most significant bit, selecting or eliminating rows at each step.
    Rows still undecided at the end are exact ties and fill the remaining slots in row order.
    """
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in sums[::-1]:
        tentative = selected | (tied & bit_slice)
        within_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, tentative, selected)
        tied = tied & np.where(within_k, ~bit_slice, bit_slice)
    in_top_k = from_bitmap(selected)
    is_tied = from_bitmap(tied)
    remaining = k - in_top_k.sum(axis=1, keepdims=True)
    return np.nonzero(
        in_top_k | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining))
    )


def values_at(sums: np.ndarray, sum_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
    """Decode the integer value at each (sum index, row index) pair."""
    bits = (
        sums[:, sum_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64)
    ) & np.uint64(1)
    return (bits.astype(np.int64) << np.arange(len(sums))[:, None]).sum(axis=0)


def _pairwise_sum(terms: np.ndarray) -> np.ndarray:
    """Sum along the second axis using pairwise reduction."""
    while terms.shape[1] > 1:
        if terms.shape[1] % 2:
            terms = np.concatenate([terms, np.zeros_like(terms[:, :1])], axis=1)
        terms = add(*np.split(terms, 2, axis=1))
    return terms[:, 0]
