"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of words is its minimum k-gram hash. A window shared by a document and
a benchmark item has the same fingerprint in both, so joining on fingerprints has no false
negatives. Each candidate is expanded to the windows that selected it, which are then compared by
their words, so hash collisions cause no false positives. The benchmark can be any size: scan tasks
only receive a bounded-size membership filter, which prunes most fingerprints before the join.
"""

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from ingestlens.functions.columns import let
from ingestlens.llm.columns import text_digest, merge_spans, text_or_empty, total
from ingestlens.llm.frames import materialize_lookup, unused_column_name
from ingestlens.llm.sieve import Sieve
from ingestlens.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    map_texts,
    group_into_lists,
    records,
)
from ingestlens.operators.reuse import join_lookup, materialize, materialize_and_observe

WINDOW_SIZE = 10
NGRAM_SIZE = 5

_WINNOWING_SCHEMA = """
    struct<n_words long,
           marks array<struct<fingerprint long, width long, start long, passage binary>>>
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    gram: int = NGRAM_SIZE,
) -> DataFrame:
    """Find every sequence of `window` words that a document shares with a `benchmark` item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item
    (`item_id`, `text`) shorter than a window must match in full; one with no words never matches.

    Returns one row per row of `docs`, including duplicates: `doc_id`, `n_words`, the matching word
    `spans` (zero-based, end-exclusive, merged if overlapping or adjacent), `n_hit` (the number of
    words in those spans), the sorted `item_ids`, and `contaminated`.

    Null and empty texts are never contaminated. Item IDs are deduplicated, and an item with a null
    ID counts as a match but is omitted from `item_ids`. Long texts are not truncated. An empty
    benchmark flags no documents, and empty `docs` yields no rows. Other columns are not read.
    """
    word_counts, matches = _find_benchmark_matches(docs, benchmark, window, gram)
    matches = materialize_lookup(matches, size("spans") + size("item_ids"))
    spans, item_ids = (
        coalesce(name, array().cast(matches.schema[name].dataType)).alias(name)
        for name in ("spans", "item_ids")
    )
    joined = word_counts.join(matches, "text_key", "left").select(
        "doc_id", "n_words", spans, item_ids
    )
    n_hit = total(transform("spans", lambda span: span["end"] - span["start"]))
    return joined.withColumns({"n_hit": n_hit, "contaminated": size("spans") > 0})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    gram: int = NGRAM_SIZE,
) -> DataFrame:
    """Return the rows of `docs` that `find_contamination` does not flag, unchanged."""
    _, matches = _find_benchmark_matches(docs, benchmark, window, gram)
    join_key = unused_column_name(docs, "key")
    matches = materialize_lookup(
        matches.select(col("text_key").alias(join_key)), lit(1)
    )
    return docs.join(matches, text_digest(text_or_empty()) == col(join_key), "anti")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return word counts per document and matches per distinct text. Scans `docs` once."""
    if not 1 <= gram <= window:
        raise ValueError("a k-gram must have from one word to a whole window")
    metrics = struct(F.count("*"), collect_set("width"))
    items, (count, widths) = materialize_and_observe(
        _fingerprint_benchmark(benchmark, window, gram), metrics
    )
    prefilter = Sieve.of(items.select("fingerprint"), count)
    winnowed = _winnow_fingerprints(widths or [window], gram, prefilter).alias(
        "winnowed"
    )
    scanned = docs.select(
        "doc_id", text_digest(text_or_empty()).alias("text_key"), winnowed
    )
    scanned = materialize(scanned.select("doc_id", "text_key", "winnowed.*"))

    fingerprints = scanned.select("text_key", inline("marks"))
    candidates = join_lookup(
        fingerprints, items.select("fingerprint").distinct(), ["fingerprint"], "semi"
    )
    item_windows = (
        _expand_to_windows(items, "item_id").select("item_id", "words").distinct()
    )
    matched_windows = _expand_to_windows(candidates, "text_key").join(
        materialize_lookup(item_windows, octet_length("words") / 16), "words"
    )
    matches = matched_windows.groupBy("text_key").agg(
        collect_set(struct("start", "end")).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return scanned.drop("marks"), matches.withColumn("spans", merge_spans(col("spans")))


def _fingerprint_benchmark(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Fingerprint each benchmark item, capping the window size at the item's word count."""
    winnowed = _winnow_fingerprints(range(1, window + 1), gram).alias("winnowed")
    return benchmark.select("item_id", winnowed).select(
        "item_id", inline("winnowed.marks")
    )


def _expand_to_windows(marks: DataFrame, id_col: str) -> DataFrame:
    """Return `words`, `start` and `end` for each window that selected a fingerprint in `marks`."""
    start, width = col("start"), col("width")

    def build_windows(words: Column) -> Column:
        return transform(
            sequence(lit(0), size(words) - width),
            lambda i: struct(
                array_join(F.slice(words, i + 1, width), " ").alias("words"),
                (start + i).alias("start"),
                (start + i + width).alias("end"),
            ),
        )

    passage_words = split(col("passage").cast("string"), " ")
    return marks.select(id_col, inline(let(passage_words, build_windows)))


def _winnow_fingerprints(
    widths: Sequence[int], gram: int, prefilter: Sieve | None = None
) -> Column:
    """Compute a text's fingerprints, each with the passage of consecutive windows that selected it.

    With a `prefilter`, search at every width and keep only the fingerprints that pass the filter.
    Otherwise, return all fingerprints at the largest width that the text's word count allows.
    """

    def winnow(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
        hashes = words.hashes()
        word_to_text = words.owners()
        fingerprint_chunks, text_idx_chunks = [], []
        for width in widths:
            min_hashes = _least_hashes(hashes, width, min(gram, width))
            text_idx = word_to_text[: len(min_hashes)]
            if prefilter is None:
                mask = np.minimum(words.counts(), max(widths))[text_idx] == width
            else:
                mask = prefilter.passes(min_hashes)
            offsets = np.flatnonzero(mask & (text_idx == word_to_text[width - 1 :]))
            is_run_start = np.ones(len(offsets), bool)
            is_run_start[1:] = (
                (np.diff(offsets) != 1)
                | (np.diff(min_hashes[offsets]) != 0)
                | (np.diff(text_idx[offsets]) != 0)
            )
            first = offsets[is_run_start]
            last = offsets[np.roll(is_run_start, -1)]
            text_idx_chunks.append(text_idx[first])
            fingerprint_chunks.append(
                records(
                    fingerprint=min_hashes[first],
                    width=np.full(len(first), width),
                    start=first - words.bounds[text_idx[first]],
                    passage=pa.array(words.passages(first, last + width), pa.binary()),
                )
            )
        fingerprints_by_text = group_into_lists(
            pa.concat_arrays(fingerprint_chunks),
            np.concatenate(text_idx_chunks),
            len(texts),
        )
        return records(n_words=words.counts(), marks=fingerprints_by_text)

    return map_texts(winnow, _WINNOWING_SCHEMA, col("text"))


def _least_hashes(word_hashes: np.ndarray, width: int, gram: int) -> np.ndarray:
    """Return the minimum k-gram hash in each sliding window of `width` words."""
    n_windows = len(word_hashes) - width + 1
    if n_windows < 1:
        return np.zeros(0, np.int64)
    gram_hashes = np.full(n_windows + width - gram, width, np.uint64)
    for offset in range(gram):
        gram_hashes ^= word_hashes[offset : offset + len(gram_hashes)]
        gram_hashes *= np.uint64(0x9E3779B97F4A7C15)
    shifted = (
        gram_hashes[offset : offset + n_windows] for offset in range(width - gram + 1)
    )
    return functools.reduce(np.minimum, shifted).view(np.int64)
