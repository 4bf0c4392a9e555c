import random

import pytest
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    parse_url,
)

from ingestlens.llm.boilerplate import (
    extract_line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm import plainly
from tests.llm.corpus import (
    make_documents,
    generate_prose,
    same_rows,
    with_edge_case_rows,
)


def collect_cleaned(docs, **options):
    return (
        remove_boilerplate(docs, **options)
        .select("doc_id", "text", "removed_lines")
        .collect()
    )


@pytest.mark.parametrize("min_sites", [2, 5])
def test_matches_reference(spark, joins, min_sites):
    rng = random.Random(1)
    lines = (
        [generate_prose(rng, 4) for _ in range(150)]
        + ["", " "] * 10
        + ["Menu", " Menu\r"] * 10
    )
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(120)]
    sites = [None, "", *"abcdefghij"]
    rows = [(*row, rng.choice(sites)) for row in with_edge_case_rows(texts)]
    rows += rows[:5]
    expected = plainly.strip_boilerplate(rows, min_sites)
    assert same_rows(
        collect_cleaned(make_documents(spark, rows), min_sites=min_sites), expected
    )


def test_repeated_lines_count_once_per_site(spark):
    rows = [(n, "Our footer\nOur footer", "one") for n in range(50)] + [
        (50, "Our footer", "two")
    ]
    assert not any(
        row.removed_lines
        for row in collect_cleaned(make_documents(spark, rows), min_sites=3)
    )


def test_exact_counts_correct_hll_estimation_errors(spark):
    rows = [
        (0, f"line {n}", f"{n}-{site}") for n in range(60) for site in range(170 + n)
    ]
    lines = extract_line_occurrences(make_documents(spark, rows))
    threshold_flags = lines.groupBy("line").agg(
        (count("*") >= 200).alias("truly"),
        (hll_sketch_estimate(hll_sketch_agg("site", 6)) >= 200).alias("seemingly"),
    )
    assert threshold_flags.filter("truly != seemingly").count() > 0
    actual = find_boilerplate_lines(lines, min_sites=200, sketch_bits=6).select("line")
    assert same_rows(
        actual.collect(), threshold_flags.filter("truly").select("line").collect()
    )


def test_keep_first_preserves_first_occurrence(spark):
    rows = [(None, "x\ny", "a"), (7, "x\ny", "b"), (3, "x\ny", "c"), (3, "own\ny", "d")]
    actual = collect_cleaned(make_documents(spark, rows), min_sites=3, keep_first=True)
    emptied_rows = [(None, "", [0, 1]), (7, "", [0, 1])]
    assert same_rows(actual, [*emptied_rows, (3, "x\ny", []), (3, "own\ny", [])])


def test_cleans_long_text_without_truncation(spark):
    unique_lines = [f"own {n}" for n in range(40_000)]
    rows = [(0, "\nShare this\n".join(unique_lines), "a"), (1, "Share this", "b")]
    actual = {
        row.doc_id: row.text
        for row in collect_cleaned(make_documents(spark, rows), min_sites=2)
    }
    assert actual == {0: "\n".join(unique_lines), 1: ""}


def test_site_accepts_column_expression(spark):
    urls = ["http://a.test/1", "http://a.test/2", "http://b.test/1"]
    docs = make_documents(spark, [(n, "Imprint", url) for n, url in enumerate(urls)])
    host = parse_url("source", lit("HOST"))
    assert [row.text for row in collect_cleaned(docs, site=host, min_sites=3)] == [
        "Imprint"
    ] * 3
