import random
from itertools import groupby

import pytest
from pyspark.errors import PySparkException

from feedlake.llm.packing import assemble_sequences, pack_best_fit, tokenize_and_chunk
from feedlake.sources.datasets import create_inline_table
from tests.builders import assert_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, with_conflicting_columns

CAPACITY = 128


def create_chunks_df(spark, rows):
    columns = {"doc_id": "BIGINT", "piece": "INT", "length": "BIGINT"}
    return with_conflicting_columns(create_inline_table(spark, rows, columns))


def validate_and_collect_sequences(packed_df):
    """Return each sequence's document IDs, asserting its chunks are contiguous and within capacity."""
    rows = collect_rows(
        packed_df.fillna(0, "length"), "sequence_id", "offset", "length", "doc_id"
    )
    sequences = []
    for _, chunks in groupby(
        sorted(rows, key=lambda row: row[:3]), key=lambda row: row[0]
    ):
        total_length, doc_ids = 0, []
        for _, offset, length, doc_id in chunks:
            assert offset == total_length
            total_length += length
            doc_ids.append(doc_id)
        assert total_length <= CAPACITY
        sequences.append(doc_ids)
    return sequences


def test_parallel_packing_is_within_tolerance_of_sequential_best_fit(
    spark, as_on_a_cluster
):
    rng = random.Random(1)
    lengths = [min(CAPACITY, 1 + int(rng.expovariate(1 / 40))) for _ in range(2000)] + [
        21
    ] * 1000
    chunks_df = create_chunks_df(
        spark, [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    )
    sequences = validate_and_collect_sequences(
        pack_best_fit(chunks_df, CAPACITY, rows_per_sweep=300)
    )
    assert sorted(doc_id for doc_ids in sequences for doc_id in doc_ids) == list(
        range(3000)
    )
    assert (
        len(sequences)
        <= brute_force.count_best_fit_decreasing_bins(lengths, CAPACITY) * 1.005
    )


def test_single_sweep_matches_sequential_best_fit_regardless_of_partitioning(spark):
    rng = random.Random(2)
    lengths = [rng.randint(1, 90) for _ in range(300)]
    chunks_df = create_chunks_df(
        spark, [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    )
    sequences = validate_and_collect_sequences(pack_best_fit(chunks_df, CAPACITY))
    assert len(sequences) == brute_force.count_best_fit_decreasing_bins(
        lengths, CAPACITY
    )
    assert sequences == validate_and_collect_sequences(
        pack_best_fit(chunks_df.repartition(5), CAPACITY)
    )


def test_packing_preserves_duplicate_rows_and_nulls(spark):
    rows = [(1, 0, 64)] * 3 + [(None, None, 64), (2, 0, None), (3, 0, 128), (3, 0, 128)]
    packed_df = pack_best_fit(create_chunks_df(spark, rows), CAPACITY)
    assert len(validate_and_collect_sequences(packed_df)) == 4
    passthrough_df = packed_df.select("doc_id", "piece", "length", "rank")
    assert_rows(passthrough_df, [(*row, "clash") for row in rows])


def test_raises_when_chunk_exceeds_capacity(spark):
    with pytest.raises(PySparkException, match="not between 0 and 128"):
        pack_best_fit(create_chunks_df(spark, [(1, 0, 129)]), CAPACITY)


def test_only_long_documents_are_split_and_sequences_preserve_tokens(spark, vocabulary):
    texts = dict(
        enumerate([None, "", "short", " a" * 127, " a" * 128, "déjà vu " * 3000])
    )
    packed_df = pack_best_fit(
        tokenize_and_chunk(documents(spark, texts), vocabulary, CAPACITY, 2), CAPACITY
    )
    assert_rows(
        packed_df.selectExpr("doc_id", "piece", "start", "length", "crc32(ids)"),
        brute_force.expected_token_chunks(texts, CAPACITY, 2),
    )
    sequences = {
        sequence_id: rest
        for sequence_id, *rest in collect_rows(assemble_sequences(packed_df))
    }
    for sequence_id, offset, doc_id, ids in collect_rows(
        packed_df, "sequence_id", "offset", "doc_id", "ids"
    ):
        token_bytes, doc_ids, offsets = sequences[sequence_id]
        assert (
            token_bytes[4 * offset :].startswith(ids)
            and doc_ids[offsets.index(offset)] == doc_id
        )
