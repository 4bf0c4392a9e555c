"""Check that Spark queries return the same rows as their reference SQL in DuckDB."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from ingestlens.llm import queries, statements
from tests.llm.corpus import (
    make_documents,
    generate_prose,
    same_rows,
    with_edge_case_rows,
)

SQL_BY_QUERY = {
    queries.boilerplate_free_texts: statements.BOILERPLATE_FREE_TEXTS,
    queries.benchmark_overlap: statements.BENCHMARK_OVERLAP,
    queries.quality_verdicts: statements.QUALITY_VERDICTS,
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def corpus(request, spark, tmp_path_factory):
    if request.param == "sample":
        return Path(request.getfixturevalue("sample_capture"))
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    # These low-quality lines are synthetic test data.
    noise_lines = ["", " Menu\r", "Menu", "BUY ## NOW " * 30, "x\n" * 90]
    lines = [generate_prose(rng, 12) for _ in range(40)] + noise_lines * 3
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 6))) for _ in range(60)]
    rows = [(*row, rng.choice([None, *"abcdef"])) for row in with_edge_case_rows(texts)]
    items = [
        (10, lines[0]),
        (9, lines[0]),
        (9, lines[1]),
        (None, lines[2]),
        (3, "two words"),
    ]
    tables = {
        "documents": make_documents(spark, rows if request.param == "odd" else []),
        "benchmark": spark.createDataFrame(
            [*items, (4, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return data_dir


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, corpus, query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(str(corpus / f"{name}.parquet")).create_view(name)
        expected = conn.sql(SQL_BY_QUERY[query])
        actual = query(spark, str(corpus))
        assert actual.columns == expected.columns
        assert same_rows(actual.collect(), expected.fetchall())
