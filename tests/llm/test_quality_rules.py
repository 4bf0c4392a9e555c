import random

import pytest

from ingestlens.llm.quality_rules import QualityRule, drop_low_quality, evaluate_quality
from tests.llm import plainly
from tests.llm.corpus import (
    make_documents,
    generate_prose,
    same_rows,
    with_edge_case_rows,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_TEXT = generate_prose(random.Random(1), 120)

# Each text is deliberately corrupted to violate the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": "only a few words",
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT[:200]}",
    "word_length": " ".join(
        word * 3 if len(word) > 3 else word for word in CLEAN_TEXT.split()
    ),
    "symbols": CLEAN_TEXT.replace("a ", "a### "),
    "capitals": " ".join(
        word.upper() if len(word) > 3 else word for word in CLEAN_TEXT.split()
    ),
    "few_stop_words": " ".join(f"{word}x" for word in CLEAN_TEXT.split()),
    "stutter": " ".join(
        f"{word} {word} {word}" for word in dict.fromkeys(CLEAN_TEXT.split())
    ),
    "repeated_lines": "".join(
        f"{generate_prose(random.Random(n), 30)}\nHome\nBack\n" for n in range(6)
    ),
    "short_lines": CLEAN_TEXT.replace(" ", "\n"),
}


def test_metrics_match_reference(spark):
    rng = random.Random(2)
    fragments = ["a", "b", "A", "é#", "<>", " ", " ", " ", "\n", "\t", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(100)]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(30)]
    rows = with_edge_case_rows(texts)
    actual = (
        evaluate_quality(make_documents(spark, rows))
        .select("doc_id", *METRIC_COLUMNS)
        .collect()
    )
    assert same_rows(
        actual, [(doc_id, *plainly.compute_text_metrics(text)) for doc_id, text in rows]
    )


def test_metrics_cover_long_text_without_truncation(spark):
    text = f"{CLEAN_TEXT} {generate_prose(random.Random(3), 200_000)} {CLEAN_TEXT}"
    actual = (
        evaluate_quality(make_documents(spark, [text])).select(*METRIC_COLUMNS).first()
    )
    assert tuple(actual) == plainly.compute_text_metrics(text)
    assert actual.n_repeat_words >= 240


def test_each_rule_flags_only_its_target_defect(spark):
    docs = make_documents(spark, [CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()])
    actual = evaluate_quality(docs).orderBy("doc_id").collect()
    assert [row.broken_rules for row in actual] == [
        [],
        *([name] for name in LOW_QUALITY_TEXTS),
    ]
    assert [row.text for row in drop_low_quality(docs).collect()] == [CLEAN_TEXT]


def test_null_and_empty_texts_are_too_short(spark):
    for row in evaluate_quality(make_documents(spark, [None, "", " \n"])).collect():
        assert (row.n_words, row.n_lines, row.broken_rules) == (0, 0, ["too_short"])
        assert not row.kept


@pytest.mark.parametrize(
    "rules, kept",
    [([QualityRule("few", "n_symbols", "n_words", most=0.2)], 2), ([], 3)],
)
def test_threshold_is_inclusive(spark, rules, kept):
    docs = make_documents(spark, ["a# b c d e", "a# b c d", ""])
    assert drop_low_quality(docs, rules).count() == kept
