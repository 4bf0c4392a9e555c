"""Convert raw documents to token IDs in five sequential stages.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory. All stages except
the last preserve their input columns, whatever their names. Every stage returns an empty DataFrame
for empty input, processes texts without truncation, and accepts nulls in any column.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from ingestlens.llm.boilerplate import remove_boilerplate
from ingestlens.llm.columns import WORD_PATTERN
from ingestlens.llm.decontamination import drop_contaminated
from ingestlens.llm.frames import store
from ingestlens.llm.quality_rules import drop_low_quality
from ingestlens.llm.sentence_pieces import encode_texts, load_model
from ingestlens.llm.simhash import drop_near_duplicates
from ingestlens.llm.tables import (
    prepare_text_session,
    read_corpus_table,
    read_documents,
)
from ingestlens.session import build_session, size_shuffles
from ingestlens.sources.files import Folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null or empty texts. Keeps duplicates."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many sources and recompute `n_chars`.

    Each such line is kept only in its first document, so one copy of a widely mirrored text
    remains. Documents that lose all their words are dropped. Documents with no lines removed,
    including null and empty texts, pass through unchanged.
    """
    packed = docs.select("doc_id", "text", "source", struct("*").alias("document"))
    is_changed = size("removed_lines") > 0
    text = col("text")
    cleaned = remove_boilerplate(packed, keep_first=True)
    cleaned = cleaned.filter(~is_changed | text.rlike(WORD_PATTERN))
    document = col("document")
    updated = document.withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = length(text).cast(docs.schema["n_chars"].dataType)
        updated = updated.withField("n_chars", n_chars)
    return cleaned.select(inline(array(when(is_changed, updated).otherwise(document))))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID in each group (nulls last)."""
    prepare_text_session(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the corpus's benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trip`. Null text yields no tokens."""
    prepare_text_session(spark)
    return encode_texts(docs, load_model()).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus's documents. Each stage reads its input from Parquet."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = store(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="empty folder for the table of token ids")
    args = parser.parse_args(argv)
    spark = build_session()
    Folder(spark, args.output).require_empty("the pipeline")
    size_shuffles(spark, Folder(spark, args.corpus).size_of("documents.parquet"))
    run(spark, args.corpus).write.parquet(args.output, mode="append")


if __name__ == "__main__":
    main()
