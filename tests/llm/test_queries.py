"""Compare each query with a brute-force reference on the sample corpus."""

import collections
import zlib

import pyarrow.parquet as pq
import pytest

from ingestlens.llm import queries
from tests.llm import plainly
from tests.llm.corpus import plain_words, same_rows


def read_table_rows(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet").select(columns)
    return list(zip(*table.to_pydict().values()))


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def docs(sample_capture):
    return read_table_rows(sample_capture, "documents", "doc_id", "text")


def test_boilerplate_free_texts(spark, sample_capture):
    rows = read_table_rows(sample_capture, "documents", "doc_id", "text", "source")
    expected = [
        (doc_id, text, len(removed))
        for doc_id, text, removed in plainly.strip_boilerplate(rows, 5)
    ]
    actual = queries.boilerplate_free_texts(spark, sample_capture)
    assert same_rows(actual.select("doc_id", "text", "n_removed").collect(), expected)


def test_quality_scores(spark, sample_capture, docs):
    true_labels = dict(read_table_rows(sample_capture, "labels", "doc_id", "quality"))
    actual = queries.quality_scores(spark, sample_capture).collect()
    assert same_rows(
        [row[:2] for row in actual],
        [(doc_id, assign_fold(doc_id) == 0) for doc_id, _ in docs],
    )
    assert all(row.predicted == (row.score >= 0.3) for row in actual)
    for label in (0, 1):
        predictions = [
            r.predicted
            for r in actual
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_license_findings(spark, sample_capture, docs):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2"}
    phrases["cc by nc"] = "cc-by-nc"
    expected = []
    for doc_id, text in docs:
        words = plain_words(text)
        ngrams = [
            *enumerate(plainly.word_ngrams(words, 3)),
            *enumerate(plainly.word_ngrams(words, 4)),
        ]
        matches = {
            start: label
            for start, ngram in ngrams
            if (label := phrases.get(" ".join(ngram)))
        }
        start_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted({*matches.values()}))
        expected.append((doc_id, len(words), len(matches), *start_bounds, labels))
    actual = queries.license_findings(spark, sample_capture).collect()
    assert same_rows([row[:6] for row in actual], expected)
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in actual
    )


def test_shard_manifest(spark, sample_capture, docs):
    actual = queries.shard_manifest(spark, sample_capture).collect()
    payloads = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [
        (doc_id, len(payload) + 8, zlib.crc32(payload), "key")
        for doc_id, payload in payloads
    ]
    assert same_rows([row[:4] for row in actual], expected)
    shard_sizes = collections.Counter(row.shard for row in actual)
    slots = [(shard, slot) for shard in range(24) for slot in range(shard_sizes[shard])]
    assert same_rows([row[4:6] for row in actual], slots)
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {24}


def test_benchmark_overlap(spark, sample_capture, docs):
    items = read_table_rows(sample_capture, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(matched),
            len(ids),
            plainly.sha256(",".join(sorted(map(str, ids)))),
            bool(matched),
        )
        for (doc_id, _), (n_words, matched, ids) in zip(
            docs, plainly.find_overlaps([t for _, t in docs], items)
        )
    ]
    assert same_rows(
        queries.benchmark_overlap(spark, sample_capture).collect(), expected
    )


def test_language_model_scores(spark, sample_capture, docs):
    unigram_model = plainly.SuffixTree(
        [text for doc_id, text in docs if assign_fold(doc_id) != 1]
    )
    actual = queries.language_model_scores(spark, sample_capture).collect()
    actual = {row.doc_id: row for row in actual}
    for doc_id, text in docs:
        n_tokens, n_known, base_score, _ = unigram_model.scores(text)
        expected = (
            doc_id,
            assign_fold(doc_id) == 1,
            n_tokens,
            n_known,
            unigram_model.size,
            base_score,
        )
        assert actual[doc_id][:6] == pytest.approx(expected, rel=1e-9)
    assert (
        sum(row.score - row.base_score for row in actual.values() if row.held_out) > 0
    )


def test_token_sequences(spark, sample_capture, docs):
    actual = queries.token_sequences(spark, sample_capture).select(
        "doc_id", "round_trip"
    )
    assert same_rows(actual.collect(), [(doc_id, True) for doc_id, _ in docs])


def test_near_duplicate_groups(spark, sample_capture, docs):
    expected = [
        (doc_id, f"{fp:016x}", min_id)
        for doc_id, fp, min_id in plainly.near_duplicates(docs)
    ]
    assert same_rows(
        queries.near_duplicate_groups(spark, sample_capture).collect(), expected
    )


def test_personal_data_spans(spark, sample_capture, docs):
    expected = []
    for doc_id, text in docs:
        spans = plainly.personal_data(text)
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in plainly.PII_PATTERNS
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc_id, *counts, plainly.sha256(serialized_spans)))
    actual = queries.personal_data_spans(spark, sample_capture).collect()
    assert same_rows([row[:6] for row in actual], expected)
    assert all((row.top_score > 0) == bool(row.spans) for row in actual)


def test_quality_verdicts(spark, sample_capture, docs):
    metrics = [(doc_id, *plainly.compute_text_metrics(text)) for doc_id, text in docs]
    expected = [(*m, m[1] < 10 or 100 * m[5] > 20 * m[1]) for m in metrics]
    actual = queries.quality_verdicts(spark, sample_capture).collect()
    assert same_rows([row[:7] for row in actual], expected)
    assert not any(row.kept for row in actual if row.base_failed)
    true_labels = dict(read_table_rows(sample_capture, "labels", "doc_id", "quality"))
    labeled_rows = [row for row in actual if true_labels.get(row.doc_id) is not None]
    is_correct = [
        row.kept == true_labels[row.doc_id]
        for row in labeled_rows
        if not row.base_failed
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.personal_data_spans]
)
def test_row_wise_queries_prune_columns_and_avoid_shuffles_and_udfs(
    spark, sample_capture, query
):
    plan = get_physical_plan(query(spark, sample_capture))
    assert "struct<doc_id:bigint,text:string>" in plan
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "Generate"))


@pytest.mark.parametrize(
    "query, wanted",
    [
        (queries.license_findings, "n_words > 9"),
        (queries.token_sequences, "n_tokens > 9"),
    ],
)
def test_filtered_query_evaluates_udf_once_without_shuffle(
    spark, sample_capture, query, wanted
):
    plan = get_physical_plan(query(spark, sample_capture).filter(wanted))
    assert plan.count("EvalPython") == 1 and "Exchange" not in plan
