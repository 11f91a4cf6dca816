"""Brute-force reference implementations of the operators, over dictionaries keyed by ID."""

import base64
import hashlib
import math
import os
import re
import string
import struct
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization regex for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def pack_ids(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def expected_exact_duplicates(texts: dict) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (doc_id, ids[0], len(ids), doc_id == ids[0], sha256(normalized_text))
        for normalized_text, ids in groups.items()
        for doc_id in ids
    )


def expected_line_dedup(texts: dict) -> list[tuple]:
    first_seen, rows = {}, []
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            key = line.strip(string.whitespace).translate(_ASCII_LOWERCASE_TABLE)
            if len(key) < 10 or first_seen.setdefault(key, doc_id) == doc_id:
                retained_lines.append(line)
        rows.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return rows


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    return {tuple(words[start : start + shingle_size]) for start in starts}


def expected_jaccard_clusters(
    texts: dict, shingle_size: int, threshold: Fraction
) -> list[tuple]:
    shingles = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(
        [doc_id for doc_id in shingles if shingles[doc_id]], 2
    ):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and overlap >= threshold * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id])) for doc_id in shingles
    )


def expected_top_k_inner_products(
    vectors: dict, query_ids, k: int, scale: int = 1024
) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(scale * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    rows = []
    for query_id in sorted(query_ids):
        candidates = sorted(
            (-sum(a * b for a, b in zip(quantized[query_id], vector)), vec_id)
            for vec_id, vector in quantized.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
        ]
    return rows


@cache
def rank_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def tokenizer() -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def expected_token_chunks(texts: dict, capacity: int, end_id: int) -> list[tuple]:
    rows = []
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer().encode(text or "", add_special_tokens=False).ids, end_id]
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            rows.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(pack_ids(ids[start:end])),
                )
            )
    return rows


def count_best_fit_decreasing_bins(lengths, capacity: int) -> int:
    """Return the number of bins (sequences) used by sequential best-fit-decreasing packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)
