"""Byte-level BPE encoding and decoding over Arrow batches, without a shuffle.

Each text's token ids are stored as one binary value of little-endian unsigned 32-bit integers, the
format that training code memory-maps. ``vocabulary`` arguments take the value returned by
``load_vocabulary``.
"""

import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from feedlake.llm.tasks import batch_by_size, map_batches, release_memory
from feedlake.llm.texts import (
    as_bytes,
    lengths_to_offsets,
    flatten,
    offsets_to_parent_indices,
    iter_row_slices,
    split_batches,
    unflatten,
)
from feedlake.llm.vocabulary import byte_characters, token_bytes

TOKEN = np.dtype("<u4")

EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]

# Each distinct word is encoded once per window of this many bytes.
_WINDOW_BYTES = 16 << 20
_WORDS_PER_CALL = 1024
# An optional space followed by Latin letters, which every Unicode version classifies as letters.
_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏ]+\z"

_OTHER, _SPACE, _LETTER, _PUNCTUATION, _IN_WIDE_SPACE = range(5)
_CHAR_CLASS_BY_BYTE = {
    **dict.fromkeys(string.whitespace.encode(), _SPACE),
    **dict.fromkeys(string.ascii_letters.encode(), _LETTER),
    **dict.fromkeys(string.punctuation.encode(), _PUNCTUATION),
    # The second-to-last byte of every non-ASCII whitespace character in UTF-8.
    **dict.fromkeys([0x80, 0x81, 0x9A, 0xC2], _IN_WIDE_SPACE),
}
_CHAR_CLASS_TABLE = bytes(_CHAR_CLASS_BY_BYTE.get(byte, _OTHER) for byte in range(256))


def encode(docs: DataFrame, vocabulary: str, offsets: bool = False) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and ``ids``.

    With ``offsets``, also return ``starts`` and ``ends``: token i spans the code points from
    ``starts[i]`` up to ``ends[i]``. If a character is split across tokens, each of them spans it.

    Null or empty text yields no tokens, and long text is never truncated. Invalid UTF-8 is replaced
    with U+FFFD, and special token strings are treated as ordinary text. Rows are encoded
    independently, even if their ids are null or duplicated. Empty input gives empty output.
    """
    schema = "doc_id BIGINT, n_tokens BIGINT, ids BINARY"
    if offsets:
        schema += ", starts ARRAY<INT>, ends ARRAY<INT>"
    encode_fn = partial(_encode_batches, vocabulary=vocabulary, offsets=offsets)
    return map_batches(prepare_for_encoding(docs), encode_fn, schema)


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """Decode ``ids`` into exact ``bytes`` and UTF-8 ``text``, adding or replacing both columns.

    Token bytes are concatenated before UTF-8 decoding, which restores characters split across
    tokens. If the ids begin or end mid-character, ``text`` has U+FFFD there, but ``bytes`` can
    still be concatenated with the adjacent chunk. Null ids are treated as empty.
    An out-of-vocabulary id raises an error.
    """

    @arrow_udf("binary")
    def decode_ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_by_id = token_bytes(Tokenizer.from_str(vocabulary))
        for column in columns:
            for row_slice in iter_row_slices(column):
                data, row_offsets = flatten(column[row_slice])
                decoded_bytes, token_offsets = flatten(
                    bytes_by_id.take(data.view(TOKEN))
                )
                yield unflatten(
                    decoded_bytes, token_offsets[row_offsets // TOKEN.itemsize]
                )
        release_memory()

    with_bytes = tokens.withColumn("bytes", decode_ids(coalesce("ids", lit(b""))))
    return with_bytes.withColumn("text", make_valid_utf8(col("bytes").cast("string")))


def prepare_for_encoding(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, converting the text to valid UTF-8 bytes for ``Encoder``."""
    text = as_bytes(make_valid_utf8("text"))
    return docs.select(col("doc_id").cast("long"), text.alias("text"))


class Encoder:
    """Per-task tokenizer. Deduplicates words first, since ``tokenizers`` works word by word."""

    def __init__(self, vocabulary: str):
        tokenizer = Tokenizer.from_str(vocabulary)
        self._token_sizes = pc.binary_length(token_bytes(tokenizer)).to_numpy()
        self._characters = byte_characters()
        self._merging = Tokenizer(tokenizer.model)
        self._splitting = Tokenizer(tokenizer.model)
        self._splitting.pre_tokenizer = tokenizer.pre_tokenizer

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Yield batch slices, each with its flattened token ids and per-text offsets."""
        for slices in batch_by_size(
            split_batches(batches), lambda b: b.nbytes, _WINDOW_BYTES
        ):
            yield from self._encode_window(slices)

    def character_spans(
        self, texts: pa.Array, ids: np.ndarray, id_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets in code points, relative to its own text."""
        data, text_offsets = flatten(texts)
        char_offsets = lengths_to_offsets((data & 0xC0) != 0x80)
        token_offsets = lengths_to_offsets(self._token_sizes[ids])
        text_starts = char_offsets[text_offsets][offsets_to_parent_indices(id_offsets)]
        starts = char_offsets[token_offsets[:-1] + 1] - 1
        return starts - text_starts, char_offsets[token_offsets[1:]] - text_starts

    def _encode_window(self, slices: list[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        flat_texts = [flatten(batch["text"]) for batch in slices]
        word_chunks = [
            unflatten(data, _find_word_boundaries(data, offsets))
            for data, offsets in flat_texts
        ]
        words = (
            pa.chunked_array(word_chunks, pa.binary())
            .dictionary_encode()
            .combine_chunks()
        )
        word_ids = self._ids_of(words.dictionary)
        indices = words.indices
        for batch, (_, text_offsets), chunk in zip(slices, flat_texts, word_chunks):
            ids, id_offsets = flatten(word_ids.take(indices[: len(chunk)]))
            first_word_idx = np.searchsorted(flatten(chunk)[1], text_offsets)
            yield batch, ids.view(TOKEN), id_offsets[first_word_idx] // TOKEN.itemsize
            indices = indices[len(chunk) :]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Encode words. Most are a single split-pattern match and skip costly pre-tokenization."""
        is_plain = pc.match_substring_regex(
            words.cast(pa.string()), _PLAIN_WORD_PATTERN
        )
        encoded = [pa.array([], pa.binary())]
        for plain in (False, True):
            subset = words.filter(pc.equal(is_plain, plain))
            starts = range(0, len(subset), _WORDS_PER_CALL)
            encoded += [
                self._call(subset.slice(start, _WORDS_PER_CALL), plain)
                for start in starts
            ]
        return pa.concat_arrays(encoded).take(
            pc.sort_indices(pc.sort_indices(is_plain))
        )

    def _call(self, words: pa.Array, skip_pre_tokenizer: bool) -> pa.Array:
        data, offsets = flatten(words)
        if skip_pre_tokenizer:
            byte_level_text = (
                data.tobytes().decode("latin-1").translate(self._characters)
            )
            inputs = [
                byte_level_text[start:end] for start, end in pairwise(offsets.tolist())
            ]
        else:
            inputs = words.cast(pa.string()).to_pylist()
        tokenizer = self._merging if skip_pre_tokenizer else self._splitting
        ids = np.array(
            tokenizer.encode_batch_fast([inputs], is_pretokenized=True)[0].ids, TOKEN
        )
        return unflatten(
            ids, np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), offsets)
        )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets of text boundaries, whitespace run starts and punctuation after a letter.

    The split pattern never matches or looks across these positions, so the segments between them
    can be encoded independently.
    """
    char_classes = np.frombuffer(data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8)
    prev, curr = char_classes[1:-1], char_classes[2:]
    after_space = (prev == _SPACE) | (char_classes[:-2] == _IN_WIDE_SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (curr == _SPACE) & ~after_space | (curr == _PUNCTUATION) & (
        prev == _LETTER
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: str, offsets: bool
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    for batch, ids, id_offsets in encoder.encode(batches):
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(id_offsets),
            "ids": unflatten(ids, id_offsets),
        }
        if offsets:
            spans = encoder.character_spans(batch["text"], ids, id_offsets)
            for name, char_offsets in zip(("starts", "ends"), spans):
                columns[name] = pa.ListArray.from_arrays(
                    id_offsets.astype(np.int32), char_offsets.astype(np.int32)
                )
        yield pa.record_batch(columns)
