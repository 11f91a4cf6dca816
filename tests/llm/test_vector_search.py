import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from feedlake.llm import bit_slices
from feedlake.llm.vector_search import build_index, search
from feedlake.sources.datasets import create_inline_table
from tests.builders import assert_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns


def create_vectors_df(spark, rows):
    columns = {"vec_id": "BIGINT", "embedding": "ARRAY<DOUBLE>"}
    return with_conflicting_columns(create_inline_table(spark, rows, columns))


@pytest.mark.parametrize(
    ("attributes", "rows", "highest"), [(1, 1, 1), (5, 64, 3), (33, 200, 999)]
)
def test_bit_sliced_arithmetic_matches_integer_arithmetic(attributes, rows, highest):
    rng = np.random.default_rng(1)
    values = rng.integers(highest, size=(attributes, rows))
    weights = (
        rng.integers(-highest, highest, size=(6, attributes)) * np.arange(6)[:, None]
    )
    sums, offsets = bit_slices.weighted_sums(bit_slices.to_slices(values), weights)
    query_indices, row_indices = np.indices((6, rows)).reshape(2, -1)
    scores = (
        bit_slices.values_at(sums, query_indices, row_indices) - offsets[query_indices]
    )
    assert (scores == (weights @ values).ravel()).all()

    _, top_rows = bit_slices.top_k_rows(
        sums, bit_slices.to_bitmap(np.ones((6, rows), bool)), 7
    )
    expected = np.argsort(-weights @ values, kind="stable")[:, :7]
    assert (top_rows == np.sort(expected).ravel()).all()


def test_multi_block_search_matches_brute_force_with_duplicate_vectors(
    spark, as_on_a_cluster
):
    rng = random.Random(1)
    embeddings = [
        [rng.uniform(-2, 2) for _ in range(rng.choice([3, 6, 6]))] for _ in range(100)
    ]
    embeddings += [[1.5, -1.5, 0.001, -0.001]] * 50 + [[], [0.0]]
    vectors = dict(zip(rng.sample(range(-500, 500), len(embeddings)), embeddings))
    vectors_df = create_vectors_df(spark, vectors.items())
    result_df = search(build_index(vectors_df), vectors_df, k=5, block_queries=60)
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)
    assert_rows(
        result_df, brute_force.expected_top_k_inner_products(vectors, vectors, 5)
    )


def test_search_ignores_invalid_vectors_and_keeps_duplicate_matches(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0]),
        (7, [1.0]),
        (7, [1.0]),
        (8, [-0.0001]),
    ]
    vectors_df = create_vectors_df(spark, rows)
    assert_rows(
        search(build_index(vectors_df), vectors_df, k=10),
        [(7, 1, 8, -1024), (8, 1, 7, -1024), (8, 2, 7, -1024)],
    )


def test_raises_on_score_overflow(spark):
    vectors_df = create_vectors_df(spark, [(1, [1e9]), (2, [1e9])])
    with pytest.raises(PySparkException, match="62 bits"):
        search(build_index(vectors_df), vectors_df, k=1).collect()
