import random
import re

from feedlake.llm import exact_dedup, lookups
from feedlake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from feedlake.sources.scratch import materialize
from tests.builders import assert_rows, get_physical_plan, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import documents

LONG_TEXT = "many words " * 100_000


def make_whitespace_variants():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab \t\n\v\f\r\xa0", k=rng.randrange(5)))
        for _ in range(400)
    ]
    return dict(
        enumerate(
            [
                None,
                "A",
                *texts,
                *["hot"] * 200,
                LONG_TEXT + "a",
                LONG_TEXT + "b",
                LONG_TEXT + " a",
            ]
        )
    )


def test_collapses_ascii_whitespace_before_comparing(spark):
    texts = make_whitespace_variants()
    result_df = exact_duplicates(documents(spark, texts))
    assert_rows(result_df, brute_force.expected_exact_duplicates(texts))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_hash_collisions_do_not_merge_distinct_texts(spark, as_on_a_cluster):
    texts = make_whitespace_variants()
    docs = documents(spark, texts)
    expected = brute_force.expected_exact_duplicates(texts)
    assert_rows(exact_duplicates(docs, hash_bits=4), expected)
    deduped_df = drop_exact_duplicates(docs, hash_bits=4).select("doc_id", "text")
    assert_rows(
        deduped_df,
        [(doc_id, texts[doc_id]) for doc_id, _, _, keep, _ in expected if keep],
    )


def test_non_broadcast_join_reuses_text_shuffle(spark, as_on_a_cluster):
    deduped_df = drop_exact_duplicates(
        materialize(documents(spark, {1: "a", 2: "a", 3: "b"}))
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3]
    reused_exchanges = re.findall(
        r"\) ReusedExchange .*\n(.*)", get_physical_plan(deduped_df)
    )
    assert any(" text#" in columns for columns in reused_exchanges)


def test_materialized_plans_have_no_python_operators(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    for module in (exact_dedup, lookups):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    for operator in (exact_duplicates, drop_exact_duplicates):
        materialize_spy(operator(documents(spark, {1: "a", 2: "a"})))
    assert len(plans) > 2 and not re.search("Python|Pandas|Arrow|RDD", " ".join(plans))


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "a"), (3, None)]
    )
    assert_rows(
        exact_duplicates(docs).drop("text_sha256"),
        [
            (1, 1, 3, True),
            (1, 1, 3, True),
            (2, 1, 3, False),
            (2, 2, 1, True),
            (3, 3, 1, True),
        ],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(collect_rows(deduped_df, "doc_id", "text", "row")) == [
        (1, "a", "clash"),
        (2, "b", "clash"),
        (3, None, "clash"),
    ]
