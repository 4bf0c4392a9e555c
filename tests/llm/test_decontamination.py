import random

import numpy as np
import pytest

from ingestlens.llm import decontamination
from ingestlens.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import plainly
from tests.llm.corpus import (
    make_documents,
    generate_prose,
    same_rows,
    with_edge_case_rows,
)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def assert_equals_brute_force(spark, rows, items, window=10, ngram_size=5):
    actual = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), window, ngram_size
    )
    actual = actual.collect()
    expected = plainly.find_overlaps([text for _, text in rows], items, window)
    positions = [
        [n for span in row.spans for n in range(span.start, span.end)] for row in actual
    ]
    assert same_rows(
        [
            (row.doc_id, row.n_words, matched, row.item_ids)
            for row, matched in zip(actual, positions)
        ],
        [(doc_id, *overlap) for (doc_id, _), overlap in zip(rows, expected)],
    )
    assert [(row.n_hit, row.contaminated) for row in actual] == [
        (len(p), bool(p)) for p in positions
    ]
    return actual


def generate_two_word_vocab_texts(rng, count, max_words):
    sizes = (rng.randint(0, max_words) for _ in range(count))
    return [" ".join(rng.choices(["a", "B,"], k=size)) for size in sizes]


@pytest.mark.parametrize("window, gram", [(10, 5), (7, 1), (6, 6)])
def test_matches_reference_with_many_partial_overlaps(spark, joins, window, gram):
    rng = random.Random(window)
    items = [
        text
        for text in generate_two_word_vocab_texts(rng, 30, 18)
        if text.count(" ") > 4
    ]
    items = [*enumerate(items), (0, "one"), (None, "two words")]
    items += [(50, None), (51, "?!"), (52, "ÉCOLE")]
    rows = with_edge_case_rows(generate_two_word_vocab_texts(rng, 150, 60))
    assert_equals_brute_force(spark, rows, items + items[:2], window, gram)


def test_flags_ten_word_overlap_at_any_offset_but_not_nine(spark):
    rng = random.Random(1)
    item = [f"word{n}" for n in range(40)]
    quotes = [item[start : start + size] for size in (10, 9) for start in range(31)]
    rows = [
        (n, f"{generate_prose(rng, n % 7)} {'-'.join(q).upper()}")
        for n, q in enumerate(quotes)
    ]
    actual = assert_equals_brute_force(spark, rows, [(1, " ".join(item))])
    assert sorted(row.doc_id for row in actual if row.contaminated) == list(range(31))


def test_window_does_not_cross_document_boundaries(spark):
    docs = make_documents(spark, ["a b c d e", "f g h i j"]).coalesce(1)
    assert (
        drop_contaminated(
            docs, make_benchmark(spark, [(1, "a b c d e f g h i j")])
        ).count()
        == 2
    )


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    original_hash_fn = decontamination._least_hashes
    colliding_hash_fn = lambda *args: np.mod(original_hash_fn(*args), 3)
    monkeypatch.setattr(decontamination, "_least_hashes", colliding_hash_fn)
    rng = random.Random(2)
    item = generate_prose(rng, 30)
    rows = [(0, generate_prose(rng, 50)), (1, f"{generate_prose(rng, 20)} {item}")]
    assert_equals_brute_force(spark, rows, [(1, item)])


def test_detects_overlap_at_end_of_long_text(spark):
    rng = random.Random(3)
    item = generate_prose(rng, 5000)
    rows = [(0, f"{generate_prose(rng, 500_000)} {item}"), (1, "clean")]
    assert_equals_brute_force(spark, rows, [(1, item)])


def test_empty_benchmark_flags_no_documents(spark):
    assert_equals_brute_force(spark, with_edge_case_rows(["x y", "z"]), [])


def test_drop_contaminated_filters_by_text_not_id(spark, joins):
    rows = [(1, "a quoted item"), (1, "clean"), (None, "Quoted item.")]
    rows += [(None, None), (2, ""), (2, "")]
    clean_docs = drop_contaminated(
        make_documents(spark, rows), make_benchmark(spark, [(1, "quoted item")])
    )
    assert same_rows(clean_docs.drop("source").collect(), [rows[1], *rows[3:]])
