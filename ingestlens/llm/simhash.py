"""Near-duplicate detection: cluster texts by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated before the search, so a group of identical texts costs no more than
one text. The search is exhaustive: every matching pair of distinct fingerprints is found.
"""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from ingestlens.llm.columns import row_key
from ingestlens.llm.components import find_connected_components
from ingestlens.llm.frames import unused_column_name
from ingestlens.llm.hamming import FINGERPRINT_BITS, find_hamming_pairs
from ingestlens.llm.words import Words, map_texts
from ingestlens.operators.reuse import join_lookup, materialize

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 2
_SEED = 42


def simhash(text: Column, shingle: int = SHINGLE_SIZE) -> Column:
    """Compute a 64-bit SimHash by per-bit majority vote over the XXH64 hashes of the shingles.

    Shingles are n-grams of `shingle` words, including duplicates, with A-Z lowercased. A shorter
    text is a single shingle. Ties resolve to 0, so a text without words has fingerprint zero.
    """
    if shingle < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        n_shingles = np.maximum(words.counts() - shingle + 1, words.counts() > 0)
        offsets = np.cumsum(n_shingles) - n_shingles
        starts = np.arange(n_shingles.sum()) + np.repeat(
            words.bounds[:-1] - offsets, n_shingles
        )
        stops = np.minimum(starts + shingle, np.repeat(words.bounds[1:], n_shingles))
        hashes = map(
            xxhash.xxh64_intdigest,
            words.passages(starts, stops),
            itertools.repeat(_SEED),
        )
        hashes = np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)
        result = np.zeros(len(texts), np.int64)
        non_empty = np.flatnonzero(n_shingles)
        for bit in range(FINGERPRINT_BITS):
            votes = np.add.reduceat((hashes >> bit) & 1, offsets[non_empty])
            result[non_empty] |= (2 * votes > n_shingles[non_empty]).astype(
                np.int64
            ) << bit
        return pa.array(result)

    return map_texts(compute_fingerprints, "long", text, size=256 * 1024)


def find_near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_SIZE, distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's minimum id).

    Clusters are connected components, with an edge between fingerprints at most `distance` bits
    apart. Null and empty texts have fingerprint zero and are matched normally. Duplicate rows are
    preserved. Null ids are ignored, so a cluster with only null ids has a null `component_id`.
    Long texts are not truncated. Empty input returns no rows, and other columns are not read.
    """
    hashed_df = docs.select(
        "doc_id", simhash(col("text"), shingle).alias("fingerprint")
    )
    hashed_df = materialize(hashed_df)
    members_df = materialize(_cluster_fingerprints(hashed_df, col("doc_id"), distance))
    clusters_df = members_df.groupBy("root").agg(
        F.min("least").alias("component_id"), F.sum("rows").alias("size")
    )
    # Most documents are singletons and need no entry in the lookup table.
    lookup_df = join_lookup(members_df, clusters_df.filter(col("size") > 1), ["root"])
    lookup_df = lookup_df.select("fingerprint", "component_id")
    joined_df = join_lookup(hashed_df, lookup_df, ["fingerprint"], "left")
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    return joined_df.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_SIZE, distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Keep exactly one unmodified row per `find_near_duplicates` cluster.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text,
    then arbitrarily. The texts are shuffled once.
    """
    fingerprint = simhash(col("text"), shingle).alias("fingerprint")
    hashed_df = materialize(docs.select("doc_id", row_key().alias("row"), fingerprint))
    sort_key = struct(col("doc_id").isNull(), "doc_id", "row")
    key_col = unused_column_name(docs, "key")
    keys_df = (
        _cluster_fingerprints(hashed_df, sort_key, distance)
        .groupBy("root")
        .agg(F.min("least")["row"].alias(key_col))
    )
    matched_df = docs.withColumn(key_col, row_key()).join(
        materialize(keys_df.select(key_col)), key_col, "semi"
    )
    return matched_df.dropDuplicates([key_col]).drop(key_col)


def _cluster_fingerprints(
    hashed_df: DataFrame, sort_key: Column, distance: int
) -> DataFrame:
    """Per `fingerprint`, return the count (`rows`), min `sort_key` (`least`) and cluster `root`."""
    grouped = hashed_df.groupBy("fingerprint")
    distinct_df = materialize(
        grouped.agg(count("*").alias("rows"), F.min(sort_key).alias("least"))
    )
    roots_df = find_connected_components(
        find_hamming_pairs(distinct_df.select("fingerprint"), distance)
    )
    members_df = join_lookup(
        distinct_df, roots_df.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    return members_df.withColumn("root", coalesce("root", "fingerprint"))
