"""The notices and their holders are made up for the tests."""

import random
import re

import pytest

from ingestlens.llm.license_templates import TEMPLATES, Template
from ingestlens.llm.licenses import Automaton, scan_licenses
from tests.llm.corpus import (
    make_documents,
    plain_words,
    generate_prose,
    same_rows,
    with_edge_case_rows,
)

ISC_LICENSE = """Copyright (c) 2031 Ada Example and friends
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""


def scan(spark, texts, *templates):
    return (
        scan_licenses(make_documents(spark, texts), *templates)
        .orderBy("doc_id")
        .collect()
    )


def brute_force_matches(markup, text):
    """Test every word span against a regex and return matches not contained in another match."""
    pattern = markup.replace("[", "(").replace("]", ")?")
    pattern = re.sub(r"<\w+:(\d+)>", r"(?:[^_]+_){1,\1}", pattern)
    pattern = re.sub("([a-z]+)", r"\1_", pattern).replace(" ", "")
    words = [f"{word}_" for word in plain_words(text)]
    spans = [(start, end) for end in range(len(words) + 1) for start in range(end)]
    matches = [
        (start, end)
        for start, end in spans
        if re.fullmatch(pattern, "".join(words[start:end]))
    ]
    return [
        m
        for m in matches
        if not any(o != m and o[0] <= m[0] and m[1] <= o[1] for o in matches)
    ]


def test_automata_match_reference(spark):
    markups = ["a b", "a a", "[a] b [c]", "a <x:3> b"]
    markups += ["[[a] b] c [] a", "<x:2> c [<y:2> b] [a [a]]"]
    templates = [Template(str(n), "label", markup) for n, markup in enumerate(markups)]
    rng = random.Random(1)
    rows = with_edge_case_rows(
        [" ".join(rng.choices("aAbcd", k=n % 20)) for n in range(120)]
    )
    actual = scan_licenses(make_documents(spark, rows), templates).collect()

    def get_expected_matches(text):
        return sorted(
            (*span, t.name)
            for t in templates
            for span in brute_force_matches(t.markup, text)
        )

    assert same_rows(
        [
            (row.doc_id, row.n_words, [match[:3] for match in row.matches])
            for row in actual
        ],
        [
            (doc_id, len(plain_words(text)), get_expected_matches(text))
            for doc_id, text in rows
        ],
    )


def test_templates_match_with_and_without_optional_regions(spark):
    filled_markups = [
        re.sub("<[^>]*>", " 4 ", template.markup) for template in TEMPLATES
    ]
    full_texts = [re.sub(r"[\[\]]", " ", text) for text in filled_markups]
    minimal_texts = [
        re.sub(r"\[(\[[^]]*\])?[^]]*\]", " ", text) for text in filled_markups
    ]
    for row, template in zip(
        scan(spark, full_texts + minimal_texts), TEMPLATES * 2, strict=True
    ):
        assert template.name in [match.template for match in row.matches]
        assert row.licenses == [template.label]


def test_mandatory_wording_must_match_exactly(spark):
    equivalent = [
        ISC_LICENSE,
        ISC_LICENSE.replace("and/or", "and").upper(),
        ISC_LICENSE.replace("\n", "\n * "),
    ]
    modified = [
        ISC_LICENSE.replace("any purpose", "any good purpose"),
        ISC_LICENSE.replace("or without ", ""),
    ]
    actual = scan(spark, equivalent + modified)
    assert [row.licenses for row in actual] == [["isc"]] * 3 + [[], []]
    assert [(match.start, match.end) for match in actual[0].matches] == [
        (0, actual[0].n_words)
    ]


def test_longer_matches_score_higher(spark):
    scores = [
        row.score
        for row in scan(spark, [None, "CC BY-NC", "under the MIT License", ISC_LICENSE])
    ]
    assert scores[:2] == [0, 0.5] and scores == sorted(set(scores)) and scores[-1] < 1


def test_detects_license_at_end_of_long_text(spark):
    text = f"{generate_prose(random.Random(2), 500_000)} Apache License, Version 2.0"
    (row,) = scan(spark, [text])
    assert [(match.start, match.label) for match in row.matches] == [
        (500_000, "apache-2")
    ]


@pytest.mark.parametrize(
    "markup", ["", "[a]", "a [b", "a b]", "a <x>", "a <x:0>", "<x:2>"]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton.compile(markup)
