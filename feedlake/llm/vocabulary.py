"""Load byte-level BPE vocabularies as JSON definitions for the ``tokenizers`` library.

The library operates on characters, so a byte-level vocabulary maps each byte to a printable
character. Files are read on the driver, which sends the definition to the executors.
"""

import base64
import json
import math
import os
from itertools import count, pairwise
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

MAX_VOCABULARY_BYTES = 64 << 20

# Bytes that map to their own code point. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


def load_vocabulary(filename: str, directory: str | None = None) -> str:
    """Load a tokenizer definition from a ``.json`` file, or convert one from a ``.tiktoken`` file.

    ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable. The tokenizer must use the
    standard byte-level split pattern and leave the text unmodified, so that decoding is lossless.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".tiktoken":
        lines = map(str.split, filter(None, text.splitlines()))
        return _build_tokenizer_from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )
    definition = json.loads(text)
    pre_tokenizer = {"use_regex": True, **(definition.get("pre_tokenizer") or {})}
    required_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        definition.get("normalizer")
        or not required_config.items() <= pre_tokenizer.items()
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return text


def byte_characters() -> list[str]:
    """Return the byte-to-character mapping for all 256 byte values."""
    code_points = count(0x100)
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(code_points))
        for byte in range(256)
    ]


def token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the raw bytes for each token id by inverting the ``byte_characters`` mapping."""
    byte_decoder = {
        ord(character): byte for byte, character in enumerate(byte_characters())
    }
    tokens = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        tokens[token_id] = added_token.content.encode()
    return pa.array(
        [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)], pa.binary()
    )


def _build_tokenizer_from_ranks(ranks: dict[bytes, int]) -> str:
    byte_encoder = byte_characters()
    encoded = {
        token: token.decode("latin-1").translate(byte_encoder) for token in ranks
    }
    merge_parts = (
        _parts_before_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
    )
    merges = [
        (encoded[parts[0]], encoded[parts[1]])
        for parts in merge_parts
        if len(parts) == 2
    ]
    token_to_id = {encoded[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer.to_str()


def _parts_before_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Recover a token's final merge by replaying BPE on its bytes.

    Rank files omit merges, but a token is built by the same merges in isolation as in any text.
    """
    parts = [token[index : index + 1] for index in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        index = pair_ranks.index(min(pair_ranks))
        if pair_ranks[index] == math.inf:
            break
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts
