import random

import pytest

from ingestlens.llm import sieve, suffix_tree
from ingestlens.llm.suffix_tree import fit_suffix_tree, score_texts
from tests.llm import plainly
from tests.llm.corpus import make_documents, generate_prose, with_edge_case_rows


def generate_patterned_text(rng, num_phrases):
    """Generate text in which the word after "x" depends on the word before it."""
    choices = ["a x b", "c x d", "A x b e", "f", "f g"]
    return " ".join(
        rng.choice([*choices, generate_prose(rng, 1)]) for _ in range(num_phrases)
    )


def scores(spark, rows, tree, *options):
    scored_rows = score_texts(make_documents(spark, rows), tree, *options).collect()
    return sorted(map(tuple, scored_rows), key=lambda row: repr(row[:3]))


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return with_edge_case_rows(
        [generate_patterned_text(rng, rng.randint(0, 25)) for _ in range(200)]
    )


@pytest.fixture(scope="module")
def tree(spark, training):
    return fit_suffix_tree(make_documents(spark, training))


@pytest.mark.parametrize("held", [0, 20, 10**6])
def test_scores_match_brute_force_for_any_broadcast_limit(spark, training, held):
    rng = random.Random(2)
    tree = fit_suffix_tree(make_documents(spark, training), held=held)
    rows = [
        *training,
        (900, generate_patterned_text(rng, 40)),
        (901, generate_patterned_text(rng, 60_000)),
    ]
    model = plainly.SuffixTree([text for _, text in training], depth=3)
    assert {len(context) for context in model.listed} >= {1, 2}
    assert tree.n_tokens == model.size
    expected_rows = sorted(
        [(n, *model.scores(text)) for n, text in rows], key=lambda row: repr(row[:3])
    )
    for actual, expected in zip(
        scores(spark, rows, tree, held), expected_rows, strict=True
    ):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=1e-9
        )


def test_probabilities_sum_to_one_for_each_context(training):
    model = plainly.SuffixTree([text for _, text in training], depth=3)
    vocabulary = [ngram[0] for ngram in model.counts if len(ngram) == 1]
    for context in model.listed:
        assert sum(
            model.chance(context, t) for t in [*vocabulary, "unseen"]
        ) == pytest.approx(1)


def test_scoring_uses_longest_matching_context(spark, tree):
    likely, unlikely = scores(spark, [(0, "a x b c x d"), (1, "a x d c x b")], tree)
    assert likely[3] == pytest.approx(unlikely[3])
    assert likely[4] > likely[3] + 1 and unlikely[4] < likely[4] - 2


def test_uninformative_contexts_are_pruned(spark):
    rng = random.Random(3)
    docs = make_documents(spark, [" ".join(rng.choices("abcd", k=20_000))])
    tree = fit_suffix_tree(docs)
    assert tree.depth == 3 and tree.weights.filter("NOT is_token").isEmpty()
    result = score_texts(docs, tree).first()
    assert result.score == result.base_score


def test_saturated_prefilter_does_not_change_scores(spark, training, tree, monkeypatch):
    expected_rows = scores(spark, training, tree)
    monkeypatch.setattr(sieve, "_MOST_CELLS", 1)
    saturated_tree = fit_suffix_tree(make_documents(spark, training), held=5)
    for actual, expected in zip(
        scores(spark, training, saturated_tree, 5), expected_rows, strict=True
    ):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=1e-9
        )


def test_many_small_partitions_do_not_change_scores(spark, training, tree, monkeypatch):
    expected_rows = scores(spark, training, tree)
    monkeypatch.setattr(suffix_tree, "_LANE_TOKENS", 8)
    partitioned_tree = fit_suffix_tree(make_documents(spark, training), held=5)
    for actual, expected in zip(
        scores(spark, training, partitioned_tree), expected_rows, strict=True
    ):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=1e-9
        )


def test_tree_fitted_on_empty_corpus_returns_zero_scores(spark):
    tree = fit_suffix_tree(make_documents(spark, []))
    assert scores(spark, [(0, "a b"), (1, None)], tree) == [
        (0, 3, 0, 0, 0),
        (1, 1, 0, 0, 0),
    ]
