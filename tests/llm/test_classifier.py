import itertools
import random

import numpy as np
import pytest

from ingestlens.llm.classifier import classify, fit_classifier, predict
from tests.llm.corpus import make_documents, generate_prose, with_edge_case_rows


def labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


def holdout_accuracy(spark, rows, true_labels, **options):
    """Train on 75% of the rows and return the accuracy on the held-out 25%."""
    docs = make_documents(spark, rows)
    train_labels = labels(
        spark, ((n, label) for n, label in enumerate(true_labels) if n % 4)
    )
    scored = classify(docs, fit_classifier(docs, train_labels, **options)).filter(
        "doc_id % 4 = 0"
    )
    return np.mean(
        [(row.score >= 0.5) == true_labels[row.doc_id] for row in scored.collect()]
    )


def test_predict_matches_explicit_pairwise_interactions():
    terms = np.random.default_rng(1).normal(0, 0.3, (13, 5))
    probs, _ = predict(terms, np.array([0, 1, 6]))
    for prob, doc_terms in zip(probs, np.split(terms, [1, 6])):
        margin = doc_terms[:, 0].sum() + sum(
            a[1:] @ b[1:] for a, b in itertools.combinations(doc_terms, 2)
        )
        assert prob == pytest.approx(1 / (1 + np.exp(-margin)))


def test_structural_and_word_features_detect_low_quality_holdout_rows(spark):
    # Low-quality examples are deliberately corrupted for this test.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$$ "),
        lambda text: text[:40] * 12,
        lambda text: text.replace(" the ", " casino ").replace(" of ", " bonus "),
    ]
    rng = random.Random(2)
    true_labels = [int(rng.random() < 0.6) for _ in range(600)]
    texts = [generate_prose(rng, rng.randint(60, 150)) for _ in true_labels]
    texts = [
        text if is_clean else rng.choice(corruptions)(text)
        for text, is_clean in zip(texts, true_labels)
    ]
    assert holdout_accuracy(spark, texts, true_labels) > 0.95


def test_learning_feature_interactions_requires_latent_factors(spark):
    rng = random.Random(3)
    rows = [(n, rng.choice(["apple", "melon"]), rng.choice("ab")) for n in range(400)]
    true_labels = [
        int((text == "apple") == (source == "a")) for _, text, source in rows
    ]
    assert holdout_accuracy(spark, rows, true_labels, metadata=["source"]) == 1
    assert (
        holdout_accuracy(spark, rows, true_labels, metadata=["source"], factors=0)
        < 0.85
    )


def test_edge_case_scores_are_independent_of_partitioning_and_row_order(spark, joins):
    rng = random.Random(4)
    rows = with_edge_case_rows(
        [generate_prose(rng, 30) for _ in range(20)] + [generate_prose(rng, 400_000)]
    )
    train_labels = labels(
        spark, [*((n, n % 2) for n in range(30)), (None, 1), (3, None), (4, 1), (99, 0)]
    )
    results = []
    for docs in (
        make_documents(spark, rows).coalesce(1),
        make_documents(spark, rows[::-1]).repartition(5),
    ):
        scored = classify(docs, fit_classifier(docs, train_labels, passes=1)).collect()
        assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
        results.append({(row.text or "", row.score) for row in scored})
    assert results[0] == results[1]
    assert len(results[0]) == len({text or "" for _, text in rows})


def test_max_examples_limits_training_set(spark):
    docs = make_documents(spark, [f"word{n}" for n in range(500)])
    train_labels = labels(spark, ((n, n % 2) for n in range(500)))
    untrained, trained = (
        fit_classifier(docs, train_labels, max_examples=10, passes=n) for n in (0, 1)
    )
    assert (untrained.parameters != trained.parameters)[: 2**16].any(axis=1).sum() == 10


def test_empty_training_set_gives_neutral_scores(spark):
    docs = make_documents(spark, ["a", None])
    model = fit_classifier(docs, labels(spark, []))
    assert [row.score for row in classify(docs, model).collect()] == [0.5, 0.5]
