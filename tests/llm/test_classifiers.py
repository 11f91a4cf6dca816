"""Classifier tests. The toxic terms and the deliberately low-quality text are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from feedlake.llm import quality, toxicity
from feedlake.sources.datasets import create_inline_table
from tests.builders import collect_rows
from tests.llm.corpora import documents, words


def generate_text(rng, num_words=80):
    return " ".join(words(rng, num_words))


def fit_model(spark, fit_fn, examples):
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    return fit_fn(
        docs, create_inline_table(spark, labels, {"doc_id": "BIGINT", "label": "INT"})
    )


def score_texts(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score(col("text"))
    )
    return [score for _, score in sorted(collect_rows(scored_df))]


def test_toxicity_model_learns_words_and_phrases_with_sparse_weights(spark):
    rng = random.Random(1)

    def add_context(phrase):
        return f"{generate_text(rng, 30)} {phrase} {generate_text(rng, 30)}"

    examples = [(None, 0), ("unlabelled", None)]
    for _ in range(120):
        filler = generate_text(rng, 1)
        toxic = [f"zorgh{filler}", "wet sock", f"go {filler} away"]
        non_toxic = ["", "sock wet", f"away {filler} go"]
        examples += [
            (add_context(phrase), int(phrase in toxic)) for phrase in toxic + non_toxic
        ]
    model = fit_model(spark, toxicity.fit_toxicity, examples)
    assert len(model.weights) < 50

    long_text = generate_text(rng, 100_000)
    toxic = [
        "“ZORGHY”!",
        add_context("Wet, sock"),
        "go far away",
        f"{long_text} zorghing",
    ]
    non_toxic = [None, "", "wet", "sock", add_context("away we go"), long_text]
    assert (
        min(score_texts(spark, model, toxic))
        >= 0.3
        > max(score_texts(spark, model, non_toxic))
    )


def test_stem_is_flagged_only_when_repeated_in_different_nearby_word():
    rng = random.Random(5)

    def make_text(*suffixes, gap=10):
        return " ".join(
            f"{generate_text(rng, gap)} zorgh{suffix}" for suffix in suffixes
        ).encode()

    toxic = [make_text(f"a{i}", f"b{i}") for i in range(100)]
    non_toxic = [make_text(f"c{i}", gap=20) for i in range(300)]
    labels = np.repeat([1, 0], [len(toxic), len(non_toxic)])
    model = toxicity.fit_texts(
        pa.array(toxic + non_toxic), labels, toxicity.FtrlConfig()
    )

    window_size = toxicity.STEM_REPEAT_WINDOW
    positives = [
        make_text("x", "y"),
        make_text("x", "x", "y"),
        make_text("x", "y", gap=window_size - 1),
    ]
    negatives = [
        make_text("x"),
        make_text("y"),
        b"",
        make_text("x", "x"),
        make_text("x", "y", gap=window_size),
    ]
    probabilities = model.probabilities(pa.array(positives + negatives))
    assert list(probabilities >= 0.3) == [True] * len(positives) + [False] * len(
        negatives
    )


def test_quality_model_generalizes_and_scores_entire_text(spark):
    rng = random.Random(2)

    def make_bad_text(variant):
        tokens = words(rng, 60)
        return [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            " ".join(tokens[:1] * 60),
        ][variant % 3]

    good = [(generate_text(rng, rng.randint(1, 200)), 1) for _ in range(150)]
    bad = [
        (f"{generate_text(rng, rng.choice([0, 200]))} {make_bad_text(variant)}", 0)
        for variant in range(150)
    ]
    model = fit_model(
        spark, quality.fit_quality, [*good, *bad, (None, 1), ("unlabelled", None)]
    )
    unseen_good = [generate_text(rng, num_words) for num_words in (5, 50, 500)]
    unseen_bad = [
        *map(make_bad_text, range(3)),
        f"{generate_text(rng, 300)} {make_bad_text(0)}",
    ]
    assert (
        min(score_texts(spark, model, unseen_good))
        >= 0.5
        > max(score_texts(spark, model, unseen_bad))
    )

    long_text = generate_text(rng, 300_000)
    null_score, empty_score, clean_score, bad_suffix_score = score_texts(
        spark, model, [None, "", long_text, long_text + make_bad_text(1)]
    )
    assert null_score == pytest.approx(empty_score) and clean_score > bad_suffix_score


def test_empty_training_set_rejects_no_documents(spark):
    texts = [None, "any text"]
    assert score_texts(spark, fit_model(spark, quality.fit_quality, []), texts) == [
        0.5,
        0.5,
    ]
    assert (
        max(score_texts(spark, fit_model(spark, toxicity.fit_toxicity, []), texts))
        < 0.3
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    shapes = [param.shape for param in quality.init_weights(rng)]
    weights = quality.Weights(*(rng.normal(0, 0.2, shape) for shape in shapes))
    texts = pa.array([rng.bytes(size) for size in (0, 70, 400)])
    labels = np.array([1, 0, 1])

    def compute_loss():
        probabilities = quality.ForwardPass(weights, texts).probabilities
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    gradients = quality.ForwardPass(weights, texts, trace=True).gradients(labels)
    for param, gradient in zip(weights, gradients):
        delta = rng.normal(0, 1e-8, param.shape)
        base_loss = compute_loss()
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=0
        )


def test_batch_scores_match_individual_scores():
    rng = np.random.default_rng(4)
    weights = quality.init_weights(rng)._replace(output=rng.normal(0, 0.2, 48))
    texts = pa.array([rng.bytes(size) for size in (0, 1, 61, 62, 125, 126, 5000)])
    model = quality.QualityModel(weights)
    individual_scores = [
        model.probabilities(texts[i : i + 1])[0] for i in range(len(texts))
    ]
    assert model.probabilities(texts) == pytest.approx(individual_scores, abs=1e-5)
