import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from feedlake.llm import jaccard_cells
from feedlake.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_classes,
    similar_pairs,
)
from feedlake.llm.parity_sketch import Similarity, parity_sketch
from tests.builders import assert_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, apply_random_edits, words


def generate_near_duplicate_corpus(seed):
    """Generate near-duplicates around the threshold, an edit chain, a dense cluster and boilerplate."""
    rng = random.Random(seed)
    texts = []
    for length in (1, 3, 4, 9, 20, 35, 66, 130, 260):
        original = words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(2 + length // 30))
            for _ in range(10)
        ]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    cluster_base = words(rng, 70)
    boilerplate = words(rng, 30)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(1, 2)) for _ in range(90)
    ] + [boilerplate[:20]] * 20
    texts += [boilerplate + words(rng, rng.randint(1, 12)) for _ in range(40)]
    rng.shuffle(texts)
    return {doc_id: " ".join(text) for doc_id, text in enumerate(texts, start=-9)}


@pytest.mark.parametrize(
    "threshold", [Fraction(17, 20), Fraction(4, 5), Fraction(2, 5), 1]
)
def test_sets_at_threshold_always_share_blocking_key(threshold):
    similarity = Similarity(4, threshold)
    rng = np.random.default_rng(1)
    for _ in range(1500):
        overlap = int(2 ** rng.uniform(0, 9))
        num_differing = int(overlap / Fraction(threshold)) - overlap
        shingles = rng.integers(2**64, size=overlap + num_differing, dtype=np.uint64)
        split_index = rng.choice([0, num_differing, rng.integers(num_differing + 1)])
        pair = np.sort(shingles[: split_index + overlap]), np.sort(
            shingles[split_index:]
        )
        keys = np.unique(
            np.concatenate([keys for keys, _, _ in similarity.segments(pair[0])])
        )
        common_segments = keys[::2], rng.integers(1, 9, len(keys[::2]), dtype=np.int8)
        left_keys, right_keys = (
            jaccard_cells.select_blocking_keys(
                shingle_set, similarity, *common_segments
            )[0]
            for shingle_set in pair
        )
        assert set(left_keys) & set(right_keys)
        differing_bits = parity_sketch(pair[0], 3) ^ parity_sketch(pair[1], 3)
        assert np.bitwise_count(differing_bits).sum() <= num_differing


def test_clusters_match_brute_force(spark):
    texts = generate_near_duplicate_corpus(1)
    clusters_df = near_duplicate_classes(documents(spark, texts))
    assert_rows(
        clusters_df, brute_force.expected_jaccard_clusters(texts, 5, Fraction(4, 5))
    )


def test_splitting_cells_into_blocks_preserves_clusters(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(jaccard_cells, "MAX_COMMON_SEGMENTS", 20)
    texts = generate_near_duplicate_corpus(2)
    similarity = Similarity(4, Fraction(17, 20))
    clusters_df = near_duplicate_classes(
        documents(spark, texts), similarity, block_documents=3
    )
    assert_rows(
        clusters_df, brute_force.expected_jaccard_clusters(texts, 4, Fraction(17, 20))
    )


def test_similar_pairs_returns_all_near_and_exact_duplicates(spark):
    texts = generate_near_duplicate_corpus(3)
    canonical_ids = {}
    expected = []
    for doc_id, text in texts.items():
        shingles = frozenset(brute_force.get_shingles(text, 5))
        if (
            shingles
            and (canonical_id := canonical_ids.setdefault(shingles, doc_id)) != doc_id
        ):
            expected.append((canonical_id, doc_id, 1.0))
    for left, right in combinations(canonical_ids, 2):
        if 5 * len(left & right) >= 4 * len(left | right):
            expected.append(
                (
                    canonical_ids[left],
                    canonical_ids[right],
                    len(left & right) / len(left | right),
                )
            )
    assert_rows(similar_pairs(documents(spark, texts), block_documents=8), expected)


def test_handles_edge_case_texts_and_ids(spark):
    numbers = [str(number) for number in range(200_000)]
    texts = [
        None,
        "",
        " \n",
        "Two\tWORDS",
        "two words",
        "words two",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += [
        " ".join(numbers[:count])
        for count in (17 + 3, 20 + 3, 24 + 3, 180_000, 200_000)
    ]
    texts = dict(enumerate(texts))
    expected = brute_force.expected_jaccard_clusters(texts, 4, Fraction(17, 20))
    assert [component for *_, component in expected[10:]] == [10, 10, 12, 13, 13]
    extra_rows = [
        (None, "a b"),
        (4, "two words"),
        (20, "é"),
        (20, "other"),
        (21, "other"),
    ]
    assert_rows(
        near_duplicate_classes(
            documents(spark, [*texts.items(), *extra_rows]), Similarity(4, 0.85)
        ),
        [*expected, (4, 1, 3), (20, 1, 7), (20, 1, 7), (21, 1, 7)],
    )


def test_drop_near_duplicates_keeps_one_unmodified_row_per_cluster(spark):
    text = " ".join(words(random.Random(3), 40))
    rows = [
        (2, text),
        (2, text),
        (5, f"{text} more"),
        (3, None),
        (4, ""),
        (None, "no id"),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(collect_rows(deduped_df, "doc_id", "text")) == [
        (2, text),
        (3, None),
        (4, ""),
    ]
