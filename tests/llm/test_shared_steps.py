import random

import pyarrow as pa
from pyspark.sql.functions import col, lit

from feedlake.llm import lookups, tasks
from feedlake.llm.components import min_id_components
from feedlake.llm.occurrences import find_duplicate_occurrences
from feedlake.llm.texts import as_bytes
from feedlake.llm.training import SampleLimit, sample_labelled_docs
from feedlake.sources.datasets import create_inline_table
from tests.builders import assert_rows, get_physical_plan, collect_rows
from tests.llm.corpora import documents


def test_first_document_per_key_is_consistent_across_partitions_and_batches(
    spark, as_on_a_cluster
):
    rng = random.Random(1)
    keys = [-(2**63), 2**63 - 1, *range(150), *[70] * 150]
    rows = [(rng.choice(keys), rng.randrange(3), rng.randrange(90)) for _ in range(600)]
    first_doc_by_key = {key: doc_id for key, _, doc_id in sorted(rows, reverse=True)}
    df = create_inline_table(
        spark, rows, {"key": "BIGINT", "turn": "INT", "doc_id": "BIGINT"}
    )
    assert_rows(
        find_duplicate_occurrences(df, ["key"], ["turn", "doc_id"]),
        [
            (*row, first_doc_by_key[row[0]])
            for row in rows
            if row[2] != first_doc_by_key[row[0]]
        ],
    )


def test_components_are_merged_across_many_partitions(spark, as_on_a_cluster):
    rng = random.Random(2)
    chain = rng.sample(range(1000), 200)
    star = [(2050, leaf) for leaf in range(2000, 2150)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (3001, 3000),
        (3000, 3001),
        (4000, 4000),
        (4001, None),
    ]
    rng.shuffle(edges)
    labels_df = min_id_components(
        create_inline_table(spark, edges, {"from": "BIGINT", "to": "BIGINT"})
    )
    components = [chain, range(2000, 2150), [3000, 3001]]
    assert_rows(
        labels_df,
        [(node, min(component)) for component in components for node in component],
    )


def test_components_split_across_two_partitions_resolve_to_min_node_id(
    spark, as_on_a_cluster
):
    edges = [
        (3 * path + step, 3 * path + step + 1) for step in (0, 1) for path in range(63)
    ]
    edges_df = create_inline_table(
        spark, edges, {"from": "BIGINT", "to": "BIGINT"}
    ).coalesce(1)
    assert_rows(
        min_id_components(edges_df), [(node, node - node % 3) for node in range(3 * 63)]
    )


def test_batches_of_large_rows_respect_byte_limit(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    df = spark.range(100, numPartitions=1).selectExpr("repeat('x', 100000) AS text")
    (max_batch_bytes,) = max(
        collect_rows(tasks.map_batches(df, get_batch_sizes, "size BIGINT"))
    )
    assert max_batch_bytes < 1.1 * tasks.BATCH_BYTES


def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 1000)
    for variable_bytes, strategy in ((0, "BroadcastHashJoin"), (100, "SortMergeJoin")):
        lookup_df = lookups.broadcast_if_small(spark.range(10), lit(variable_bytes))
        assert strategy in get_physical_plan(spark.range(99).join(lookup_df, "id"))


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    texts = [(doc_id, f"text {doc_id:05}") for doc_id in range(200)]
    docs_df = documents(
        spark, [*texts, *texts, (None, "no id"), (200, "too long" * 100)]
    )
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    labels_df = create_inline_table(
        spark,
        [*label_rows, *label_rows, (None, 1), (1, None)],
        {"doc_id": "BIGINT", "label": "INT"},
    )

    def collect_sample(df, limit):
        return sorted(
            collect_rows(
                sample_labelled_docs(df, as_bytes(col("text")), labels_df, limit)
            )
        )

    byte_limited_sample = collect_sample(
        docs_df, SampleLimit(documents=1000, text_bytes=100)
    )
    assert [label for label, *_ in byte_limited_sample] == [0] * 5 + [1] * 5
    assert byte_limited_sample == collect_sample(
        docs_df.repartition(5), SampleLimit(documents=1000, text_bytes=100)
    )
    assert (
        len(collect_sample(docs_df, SampleLimit(documents=6, text_bytes=10_000))) == 6
    )
