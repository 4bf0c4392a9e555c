"""Test every operator and pipeline stage with empty input and conflicting column names."""

import random

import pytest

from corpus_pipeline import STAGES
from ingestlens.llm.boilerplate import remove_boilerplate
from ingestlens.llm.classifier import classify, fit_classifier
from ingestlens.llm.decontamination import find_contamination
from ingestlens.llm.licenses import scan_licenses
from ingestlens.llm.pii import detect_pii, redact
from ingestlens.llm.quality_rules import evaluate_quality
from ingestlens.llm.sentence_pieces import decode_tokens, encode_texts, load_model
from ingestlens.llm.sharding import assign_shards, assign_slots
from ingestlens.llm.simhash import find_near_duplicates
from ingestlens.llm.suffix_tree import fit_suffix_tree, score_texts
from tests.llm.corpus import (
    make_documents,
    generate_prose,
    same_rows,
    with_clashing_columns,
    with_edge_case_rows,
)


def fit_and_classify(docs):
    labels = docs.selectExpr("doc_id", "pmod(doc_id, 2) AS label")
    return classify(docs, fit_classifier(docs, labels, metadata=["source"], passes=1))


def round_trip_tokens(docs):
    model = load_model()
    return decode_tokens(encode_texts(docs, model), model)


def wrap_stage(stage):
    return lambda docs, data_dir: stage(docs.sparkSession, docs, data_dir)


STEPS = {
    "boilerplate": lambda docs, _: remove_boilerplate(docs),
    "classifier": lambda docs, _: fit_and_classify(docs),
    "licenses": lambda docs, _: scan_licenses(docs),
    "sharding": lambda docs, _: assign_slots(assign_shards(docs, 3)).drop(
        "text", "source"
    ),
    "contamination": lambda docs, _: find_contamination(
        docs, docs.filter("doc_id = 2").withColumn("item_id", docs.doc_id)
    ),
    "suffix_tree": lambda docs, _: score_texts(
        docs, fit_suffix_tree(docs, depth=1)
    ).selectExpr("doc_id", "n_known", "round(score, 6)"),
    "pieces": lambda docs, _: round_trip_tokens(docs),
    "simhash": lambda docs, _: find_near_duplicates(docs),
    "personal_data": lambda docs, _: redact(detect_pii(docs)),
    "rules": lambda docs, _: evaluate_quality(docs),
    **{f"stage_{name}": wrap_stage(stage) for name, stage in STAGES},
}


@pytest.mark.parametrize("name", STEPS)
def test_handles_empty_input_and_column_name_conflicts(spark, sample_capture, name):
    rng = random.Random(1)
    texts = [
        f"{generate_prose(rng, 40)} a@b.test\nReleased under the MIT License"
        for _ in range(8)
    ]
    sources = [None, *"abcdef"]
    docs = make_documents(
        spark,
        [(*row, sources[n % 7]) for n, row in enumerate(with_edge_case_rows(texts))],
    )
    baseline_df = STEPS[name](docs, sample_capture)

    empty_df = STEPS[name](make_documents(spark, []), sample_capture)
    assert empty_df.collect() == [] and empty_df.dtypes == baseline_df.dtypes

    conflict_df = STEPS[name](with_clashing_columns(docs), sample_capture)
    assert len({column.lower() for column in conflict_df.columns}) == len(
        conflict_df.columns
    )
    rows = [row.asDict() for row in conflict_df.collect()]
    assert rows and same_rows(
        [map(row.pop, baseline_df.columns) for row in rows], baseline_df.collect()
    )
    assert all(value == "mine" for row in rows for value in row.values())
