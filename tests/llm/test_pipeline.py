import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from ingestlens.llm.sentence_pieces import decode_tokens, load_model
from tests.llm.corpus import make_documents, generate_prose, same_rows

FOOTER = "Subscribe to our newsletter"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus with one defect type per stage; return its path and the expected rows."""
    rng = random.Random(1)
    clean_rows = [(n, generate_prose(rng, 200)) for n in range(8)]
    clean_rows += [
        (8, generate_prose(rng, 100_000)),
        (None, generate_prose(rng, 50)),
        (7, generate_prose(rng, 50)),
    ]
    item = generate_prose(rng, 20)
    duplicate_text = generate_prose(rng, 100)
    rows = [
        (doc_id, f"{text}\n{FOOTER}", f"site{i}")
        for i, (doc_id, text) in enumerate(clean_rows)
    ]
    rows += [
        (20, None, None),
        (21, "", "a"),
        (22, generate_prose(rng, 50).replace(" ", "## "), "a"),
    ]
    rows += [(30 + n, duplicate_text, f"site{n}") for n in range(6)]
    rows += [rows[1], (40, clean_rows[0][1].title().replace("É", "é"), None)]
    rows += [(41, f"{clean_rows[8][1]} x", "a")]
    rows += [(50, f"{generate_prose(rng, 80)} {item} {generate_prose(rng, 80)}", "a")]
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = make_documents(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir), [rows[0][:2], *clean_rows[1:], (30, duplicate_text)]


def test_outputs_only_clean_deduplicated_documents(spark, corpus):
    data_dir, expected = corpus
    result = decode_tokens(corpus_pipeline.run(spark, data_dir), load_model())
    actual = result.select("doc_id", "text", "n_chars", "round_trip").collect()
    assert same_rows(
        actual, [(doc_id, text, len(text), True) for doc_id, text in expected]
    )


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus, tmp_path):
    data_dir, _ = corpus
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        input_docs = docs
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids = input_docs.select("doc_id").exceptAll(docs.select("doc_id"))
        dropped_by_stage[name] = sorted(row.doc_id for row in dropped_ids.collect())
    assert dropped_by_stage == {
        "quality_rules": [20, 21, 22],
        "line_dedup": [31, 32, 33, 34, 35],
        "simhash_near_dedup": [1, 40, 41],
        "benchmark_decontamination": [50],
    }


def test_cli_writes_tokens_and_rejects_non_empty_output_dir(
    spark, corpus, tmp_path, monkeypatch
):
    data_dir, expected = corpus
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main([data_dir, str(tmp_path)])
    with pytest.raises(FileExistsError):
        corpus_pipeline.main([data_dir, str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).count() == len(expected)
