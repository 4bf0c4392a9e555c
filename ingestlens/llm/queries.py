"""Queries that apply each operator to a whole corpus, with the signature `(spark, data_dir)`.

Every query returns one row per document. See the operators' docstrings for edge cases.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    log2,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from ingestlens.llm.boilerplate import remove_boilerplate
from ingestlens.llm.classifier import classify, fit_classifier
from ingestlens.llm.columns import text_or_empty
from ingestlens.llm.decontamination import find_contamination
from ingestlens.llm.license_templates import MENTIONS
from ingestlens.llm.licenses import scan_licenses
from ingestlens.llm.pii import detect_pii
from ingestlens.llm.quality_rules import evaluate_quality
from ingestlens.llm.sentence_pieces import encode_texts, load_model
from ingestlens.llm.sharding import assign_shards, assign_slots, shard_of
from ingestlens.llm.simhash import find_near_duplicates
from ingestlens.llm.suffix_tree import fit_suffix_tree, score_texts
from ingestlens.llm.tables import read_corpus_table, read_documents

NUM_FOLDS = 5
QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")
BASIC_RULES = ["too_short", "repeated_passages"]


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources, and report which lines were removed."""
    return remove_boilerplate(read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed"),
        _join_with_commas(col("removed_lines").cast("array<string>")).alias(
            "removed_lines"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each text is high quality, training on four of five folds.

    The only metadata feature is the text's size bucket, so language and source cannot bias a score.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(0)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    size_bucket = floor(log2(octet_length(text_or_empty()) + 1))
    train_labels = train_labels.select("doc_id", col("quality").alias("label"))
    scored_df = classify(
        docs, fit_classifier(docs, train_labels, metadata=[size_bucket])
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each text. The base columns cover only the three shortest mentions."""
    mention_names = [template.name for template in MENTIONS]
    mentions = F.filter("matches", lambda match: match["template"].isin(mention_names))
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        _join_with_commas(sort_array(array_distinct(mentions["label"]))).alias(
            "base_labels"
        ),
        _join_with_commas(col("licenses")).alias("labels"),
        "score",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot for 24 shards, and shard for 25."""
    content = text_or_empty().cast("binary")
    entries_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = shard_of(col("doc_id"), NUM_SHARDS + 1).alias("grown_shard")
    manifest_df = assign_slots(assign_shards(entries_df, NUM_SHARDS))
    return manifest_df.select(*entries_df.columns, "shard", "slot", shard_after_resize)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's words that overlap benchmark passages, and hash the matched item ids."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(read_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_join_with_commas(sorted_item_ids), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a suffix tree trained on four of five folds."""
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(1)
    tree = fit_suffix_tree(docs.filter(~is_held_out))
    return score_texts(docs, tree).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids and check that they decode to the original."""
    encoded_df = encode_texts(read_documents(spark, data_dir), load_model())
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "round_trip")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's hex SimHash and the smallest document id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of two.
    """
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    components_df = find_near_duplicates(read_documents(spark, data_dir))
    return components_df.select("doc_id", fingerprint, "component_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's PII spans, with counts and a digest for the four most common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return _join_with_commas(span_strings)

    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        sha2(serialize_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("top_score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's quality metrics and rule results.

    `base_failed` flags texts that are too short or too repetitive.
    """
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", lit(BASIC_RULES)).alias("base_failed"),
        "kept",
        _join_with_commas(col("broken_rules")).alias("broken_rules"),
    )


def _in_fold(fold: int) -> Column:
    """Check fold membership with a hash that is stable across engines. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(
        fold
    )


def _join_with_commas(values: Column) -> Column:
    return array_join(values, ",")
