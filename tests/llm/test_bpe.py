import random
import sys

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from feedlake.llm import bpe, texts
from feedlake.llm.vocabulary import load_vocabulary
from feedlake.sources.datasets import create_inline_table
from tests.builders import assert_rows, get_physical_plan, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import documents

WHITESPACE = [chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()]
FRAGMENTS = [
    *WHITESPACE,
    *"    \n\n''",
    *"asdtmé×ßñ7٣.,!_😀日本\u0301\u200d\0",
    "ll",
    "re",
    "the",
]
SAMPLES = [
    "",
    "We'll  see\n\n it's 日本語 😀!",
    "<|endoftext|>",
    "naïve " * 50_000,
    "a" * 5000,
]


def encode_samples(encoder, samples):
    batch = pa.record_batch({"text": pa.array(samples).cast(pa.binary())})
    return [
        ids[start:end].tolist()
        for _, ids, offsets in encoder.encode([batch])
        for start, end in zip(offsets, offsets[1:])
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_encoding_matches_tiktoken(name, monkeypatch):
    monkeypatch.setattr(texts, "SLICE_BYTES", 5000)
    monkeypatch.setattr(bpe, "_WINDOW_BYTES", 100_000)
    rng = random.Random(1)
    samples = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    expected = list(
        map(brute_force.rank_encoding(name).encode_ordinary, samples + SAMPLES)
    )
    assert (
        encode_samples(bpe.Encoder(load_vocabulary(name)), samples + SAMPLES)
        == expected
    )


def test_unicode_character_classes_match_tiktoken():
    codepoints = [*range(0xD800), *range(0xE000, 0x32400), sys.maxunicode]
    samples = [
        "".join(f"{chr(codepoint)}'s " for codepoint in codepoints[start::64])
        for start in range(64)
    ]
    encoder = bpe.Encoder(load_vocabulary("byte_bpe_50k.tiktoken"))
    expected = list(map(brute_force.rank_encoding().encode_ordinary, samples))
    assert encode_samples(encoder, samples) == expected


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")


def test_ids_and_offsets_match_reference_tokenizer_and_round_trip(spark, vocabulary):
    rows = [*enumerate(SAMPLES), (None, None), (7, "twice"), (7, "twice")]
    tokens_df = bpe.encode(documents(spark, rows), vocabulary, offsets=True)
    actual = collect_rows(bpe.decode(tokens_df, vocabulary).drop("bytes"))
    expected = []
    for doc_id, text in rows:
        encoding = brute_force.tokenizer().encode(text or "", add_special_tokens=False)
        starts, ends = ([span[i] for span in encoding.offsets] for i in (0, 1))
        expected.append(
            (
                doc_id,
                len(encoding),
                brute_force.pack_ids(encoding.ids),
                starts,
                ends,
                text or "",
            )
        )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_decode_preserves_bytes_of_split_multibyte_character(spark, vocabulary):
    ids = brute_force.tokenizer().encode("😀").ids
    chunks = [brute_force.pack_ids(ids[:1]), brute_force.pack_ids(ids[1:]), None]
    tokens_df = create_inline_table(
        spark, enumerate(chunks), {"text": "INT", "ids": "BINARY"}
    )
    (first_bytes, first_text), (second_bytes, _), null_row = collect_rows(
        bpe.decode(tokens_df, vocabulary), "bytes", "text"
    )
    assert (first_bytes + second_bytes, first_text, null_row) == (
        "😀".encode(),
        "\ufffd",
        (b"", ""),
    )


def test_round_trip_replaces_invalid_utf8_without_shuffle(spark, vocabulary):
    # Synthetic input that is deliberately invalid UTF-8.
    docs = (
        spark.range(1).toDF("doc_id").withColumn("text", lit(b"a\xffb").cast("string"))
    )
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert_rows(decoded_df.select("text"), [("a\ufffdb",)])
    assert "Exchange" not in get_physical_plan(decoded_df)
