"""Tests for the named queries and the corpus pipeline on sample data and empty tables."""

import zlib
from fractions import Fraction

import duckdb
import pytest

import corpus_pipeline
from feedlake.llm import duckdb_sql, queries
from feedlake.llm.licenses import scan_licenses
from feedlake.llm.tables import REQUIRED_COLUMNS, read_table
from feedlake.sources.datasets import dataset_path
from feedlake.sources.scratch import materialize
from tests.builders import assert_rows, collect_rows
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import documents


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(spark, sample):
    return dict(collect_rows(read_table(spark, sample, "documents"), "doc_id", "text"))


@pytest.fixture(scope="module")
def empty(spark, sample, tmp_path_factory):
    empty_dir = str(tmp_path_factory.mktemp("empty_corpus"))
    for name in REQUIRED_COLUMNS:
        read_table(spark, sample, name).limit(0).write.parquet(
            dataset_path(empty_dir, name)
        )
    return empty_dir


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_embeddings, duckdb_sql.NEAREST_EMBEDDINGS_SQL),
        (queries.page_verdicts, duckdb_sql.PAGE_RULES_SQL),
        (queries.deduplicated_lines, duckdb_sql.DEDUPLICATED_LINES_SQL),
        (queries.exact_copies, duckdb_sql.EXACT_DUPLICATES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    database = duckdb.connect()
    for name in REQUIRED_COLUMNS:
        database.execute(f"CREATE VIEW {name} AS FROM '{dataset_path(sample, name)}'")
    assert_matches_sql(query(spark, sample), database, statement)


def test_token_round_trips_match_tiktoken(spark, sample, texts):
    expected = []
    for doc_id, text in texts.items():
        ids = brute_force.rank_encoding().encode_ordinary(text)
        digests = map(brute_force.sha256, (brute_force.pack_ids(ids), text))
        expected.append((doc_id, len(ids), *digests, len(text)))
    assert_rows(queries.token_round_trips(spark, sample), expected)


def test_near_duplicates_match_brute_force(spark, data_root):
    docs_df = read_table(spark, f"{data_root}/sf0.001", "documents")
    texts = dict(collect_rows(docs_df, "doc_id", "text"))
    expected = brute_force.expected_jaccard_clusters(texts, 4, Fraction(17, 20))
    assert_rows(queries.near_copies(spark, f"{data_root}/sf0.001"), expected)


@pytest.mark.parametrize(
    ("query", "label", "folds", "remainder", "threshold"),
    [
        (queries.quality_scores, "quality", 3, 1, 0.5),
        (queries.toxicity_scores, "toxic", 4, 2, 0.3),
    ],
)
def test_classifiers_meet_recall_targets_on_held_out_documents(
    spark, data_root, tmp_path, query, label, folds, remainder, threshold
):
    """Invert the held-out labels first so that any leakage into training lowers recall."""
    source_dir = f"{data_root}/sf0.1"
    labels_df = read_table(spark, source_dir, "labels")
    held_out_expr = f"crc32(string(doc_id)) % {folds} = {remainder}"
    inverted_exprs = (
        f"if({held_out_expr}, 1 - {name}, {name}) AS {name}"
        for name in ("quality", "toxic")
    )
    labels_df.selectExpr("doc_id", *inverted_exprs).write.parquet(
        dataset_path(tmp_path, "labels")
    )
    (tmp_path / "documents.parquet").symlink_to(dataset_path(source_dir, "documents"))

    true_labels = dict(collect_rows(labels_df, "doc_id", label))
    rows = collect_rows(query(spark, str(tmp_path)))
    assert len(rows) == read_table(spark, source_dir, "documents").count()
    hits_by_class = {0: [], 1: []}
    for doc_id, is_held_out, score, predicted in rows:
        assert is_held_out == (zlib.crc32(str(doc_id).encode()) % folds == remainder)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
        if is_held_out and doc_id in true_labels:
            hits_by_class[true_labels[doc_id]].append(predicted == true_labels[doc_id])
    minority_recall, majority_recall = (
        sum(hits) / len(hits) for hits in sorted(hits_by_class.values(), key=len)
    )
    assert minority_recall >= 0.92 and majority_recall >= 0.99


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.page_verdicts,
        queries.deduplicated_lines,
        queries.token_round_trips,
        queries.exact_copies,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.near_copies,
        queries.packed_pieces,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_license_scan_of_empty_input_returns_no_rows(spark, empty):
    files_df = read_table(spark, empty, "documents").selectExpr("*", "source AS path")
    assert scan_licenses(files_df).collect() == []


def test_each_pipeline_stage_processes_previous_stage_output(spark, sample, texts):
    clean_labels_df = read_table(spark, sample, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    clean_ids = sorted(doc_id for (doc_id,) in collect_rows(clean_labels_df, "doc_id"))
    clean_text = texts[clean_ids[0]]
    edge_case_rows = [
        (clean_ids[0], clean_text),
        (None, clean_text),
        (-1, None),
        (-2, ""),
        (-3, clean_text * 400),
    ]
    docs_df = documents(spark, [*texts.items(), *edge_case_rows])
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, sample))
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.exceptAll(docs_df).isEmpty()
        )
        docs_df, stage_outputs[name] = result_df, dict(
            collect_rows(result_df.dropna(subset="doc_id"), "doc_id", "text")
        )

    labels = collect_rows(read_table(spark, sample, "labels"))
    for stage, reject_condition in (("quality", (1, 0)), ("toxicity", (2, 1))):
        reject_ids = {
            row[0] for row in labels if row[reject_condition[0]] == reject_condition[1]
        }
        assert len(reject_ids & stage_outputs[stage].keys()) <= 0.2 * len(reject_ids)
    assert len(stage_outputs["toxicity"].keys() & clean_ids) >= 0.97 * len(clean_ids)
    groups = brute_force.expected_exact_duplicates(stage_outputs["toxicity"])
    assert stage_outputs["exact_dedup"].keys() == {keep_id for _, keep_id, *_ in groups}
    clusters = brute_force.expected_jaccard_clusters(
        stage_outputs["exact_dedup"], 5, Fraction(4, 5)
    )
    assert stage_outputs["near_dedup"].keys() == {
        component for *_, component in clusters
    }
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample).drop(
        "sequence_id", "offset"
    )
    assert_rows(
        packed_df,
        brute_force.expected_token_chunks(stage_outputs["near_dedup"], 1024, 2),
    )
