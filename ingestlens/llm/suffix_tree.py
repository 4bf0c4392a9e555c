"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. The
root assigns a token with count c the probability (c + 0.5) / (N + 0.5 (V + 1)), for N tokens and
vocabulary size V. A deeper node is a context of one or more tokens, retained only if its next-token
distribution diverges from its suffix's. Each token is predicted from its longest retained context.

The tree's size is unbounded, so it is stored as a table. Each node holds log probabilities relative
to those of its suffix. These add up along the path to the longest context, so a text's score is a
sum over its sequences and can be computed with a join. Sequences are keyed by 64-bit hashes.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    ln,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    zeroifnull,
)

from ingestlens.llm.frames import store, materialize_and_aggregate
from ingestlens.llm.sieve import Sieve
from ingestlens.llm.tallies import (
    PACKED_COUNTS_SCHEMA,
    PairCounts,
    merge_counts,
    pack_counts,
    unpack_counts,
)
from ingestlens.llm.words import (
    Words,
    iter_block_slices,
    map_texts,
    group_into_lists,
    records,
)
from ingestlens.session import default_settings

MAX_DEPTH = 3
MIN_COUNT = 8
SMOOTHING = 20.0
# Minimum evidence to retain a context, in nats per frequent next token.
DIVERGENCE_THRESHOLD = 5.0
# Maximum number of sequences that tasks hold in memory, about 100 MB including the index.
MAX_IN_MEMORY_SEQUENCES = 2_000_000

# The end-of-text token is the empty string. It is also the context of a text's first token.
_END_TOKEN_HASH = xxhash.xxh64_intdigest(b"")
_BLOCKS_PER_GROUP = 10
_FETCH_BATCH_SIZE = 500_000
# Tokens per lane (hash bucket), which also roughly bounds the number of sequences in a lane.
_LANE_TOKENS = 2**19
# Each level is materialized, so Spark can delete its shuffle files before writing the next.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model, with one row in `weights` per token and per retained sequence.

    Each row has a `key`, a training `count`, an `is_token` flag and its log10 probability weights
    per occurrence: `base` at the root, relative to an unknown token, and `gain` at deeper nodes.
    """

    weights: DataFrame
    depth: int
    n_tokens: int
    n_distinct: int

    @property
    def unknown_chance(self) -> float:
        return 0.5 / (self.n_tokens + 0.5 * (self.n_distinct + 1))


def fit_suffix_tree(
    docs: DataFrame,
    depth: int = MAX_DEPTH,
    min_count: int = MIN_COUNT,
    smoothing: float = SMOOTHING,
    divergence: float = DIVERGENCE_THRESHOLD,
    held: int = MAX_IN_MEMORY_SEQUENCES,
) -> SuffixTree:
    """Fit contexts of up to `depth` tokens from exact counts over all texts.

    A context models the tokens that follow it at least `min_count` times and backs off to its
    suffix for the rest. Each depth takes one pass, which prunes sequences with an infrequent
    subsequence. Tasks pre-aggregate counts before the shuffle, so frequent words cause no hot keys.
    `held` limits the number of sequences in memory and does not affect the result.

    Duplicate rows are all counted, and a null or empty text contributes only the end-of-text token.
    With empty input, every token is unknown and has probability 1.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    texts_df = docs.select(col("text").cast("string"))
    count = col("count")
    with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        tokens_df = texts_df.mapInArrow(_count_tokens, "key long, count long")
        tokens_df = tokens_df.groupBy("key").agg(F.sum(count).alias("count"))
        totals = F.array(
            zeroifnull(F.sum(count)), F.count("*"), count_if(count >= min_count)
        )
        tokens_df, (n_tokens, n_distinct, n_frequent) = materialize_and_aggregate(
            tokens_df, "tokens", totals
        )
        root = SuffixTree(tokens_df, 0, n_tokens, n_distinct)

        weight_dfs = [
            tokens_df.withColumns({"base": log10(2 * count + 1), "gain": lit(0.0)})
        ]
        level_df = tokens_df.where(count >= min_count)
        level_df = level_df.withColumn("chance", (2 * count + 1) * root.unknown_chance)
        lanes = n_tokens // _LANE_TOKENS + 1
        while n_frequent and len(weight_dfs) <= depth:
            frequent_df, n_frequent = _materialize_frequent_sequences(
                texts_df, len(weight_dfs), level_df, min_count, held, lanes
            )
            level_df, gains_df = _fit_level(
                frequent_df, level_df, smoothing, divergence
            )
            weight_dfs.append(gains_df)
        return SuffixTree(
            _merge_weights(weight_dfs), len(weight_dfs) - 1, n_tokens, n_distinct
        )


def score_texts(
    docs: DataFrame, tree: SuffixTree, held: int = MAX_IN_MEMORY_SEQUENCES
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two scores.

    `score` is the text's log10 probability under the full tree; `base_score` uses only the root.
    A null or empty text is scored as the end-of-text token. Null or duplicate ids do not affect
    scoring. Empty input returns no rows, and other columns are not read.

    Up to `held` of the most frequent sequences are broadcast. The rest are joined, so the limit
    does not affect the result.
    """
    (common_keys, *common_weights), rare_df, n_rare = _collect_most_frequent(
        tree.weights, held, "base", "gain"
    )
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(common_keys), common_weights)
    )
    rare_ngrams_df = rare_df.where(~col("is_token")).select("key")
    rare_filter = Sieve.of(rare_ngrams_df, n_rare and rare_ngrams_df.count())
    max_length = tree.depth + 1

    def score_common_sequences(texts: pa.Array) -> pa.Array:
        (index, weights), words = broadcast_weights.value, Words.of(texts)
        sums, unmatched = np.zeros((3, len(texts))), []
        text_indices = np.arange(len(texts)).repeat(words.counts() + 1)
        for depth, (keys, is_complete) in zip(
            range(max_length), _iter_sequence_keys(words)
        ):
            weight_indices = index.get_indexer(keys)
            idx = np.flatnonzero(is_complete & (weight_indices >= 0))
            base, gain = (weight[weight_indices[idx]] for weight in weights)
            sums += [
                np.bincount(text_indices[idx], values, len(texts))
                for values in (base > 0, base, gain)
            ]
            idx = np.flatnonzero(is_complete & (weight_indices < 0))
            idx = idx[rare_filter.passes(keys[idx])] if depth else idx
            unmatched.append((keys[idx], text_indices[idx]))
        keys, text_indices = map(np.concatenate, zip(*unmatched))
        partial_scores = dict(zip(("known", "base", "gain"), sums))
        rare_keys = group_into_lists(pa.array(keys), text_indices, len(texts))
        return records(n_tokens=words.counts() + 1, **partial_scores, rare=rare_keys)

    schema = "struct<n_tokens long, known double, base double, gain double, rare array<long>>"
    scores_df = docs.select(
        "doc_id", map_texts(score_common_sequences, schema, col("text")).alias("sums")
    )
    scores_df = scores_df.select("doc_id", "sums.*")
    if n_rare:
        scores_df = store(
            scores_df.withColumn("row", monotonically_increasing_id()), "partial-scores"
        )
        broadcast_weights.destroy()
        rare_filter.release()
        scores_df = _add_rare_sequence_weights(scores_df, rare_df)
    base_score = col("n_tokens") * math.log10(tree.unknown_chance) + col("base")
    return scores_df.select(
        "doc_id",
        "n_tokens",
        col("known").cast("long").alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("gain")).alias("score"),
    )


def _merge_weights(weight_dfs: list[DataFrame]) -> DataFrame:
    """Sum each key's weights across its roles as a token, a frequent sequence and a context."""
    union_df = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), weight_dfs
    )
    merged_df = union_df.groupBy("key").agg(
        F.max("count").alias("count"),
        (F.count("base") > 0).alias("is_token"),
        zeroifnull(F.sum("base")).alias("base"),
        F.sum("gain").alias("gain"),
    )
    return store(merged_df, "suffix-tree")


def _add_rare_sequence_weights(
    scores_df: DataFrame, weights_df: DataFrame
) -> DataFrame:
    totals = {
        "known": count_if("is_token"),
        "base": F.sum("base"),
        "gain": F.sum("gain"),
    }
    # Putting the key first keeps the bytes that vary between rows adjacent, improving compression.
    lookups_df = scores_df.select(explode("rare"), "row").toDF("key", "row")
    rare_scores_df = (
        lookups_df.join(weights_df, "key")
        .groupBy("row")
        .agg(*(total.alias(f"rare_{name}") for name, total in totals.items()))
    )
    updated_cols = {name: col(name) + zeroifnull(f"rare_{name}") for name in totals}
    return scores_df.join(rare_scores_df, "row", "left").withColumns(updated_cols)


def _collect_most_frequent(
    counts_df: DataFrame, most: int, *value_cols: str
) -> tuple[list[np.ndarray], DataFrame, int]:
    """Collect `key` and `value_cols` for up to `most` rows with the highest `count`.

    Also returns the remaining rows and their row count.
    """
    count_bin = floor(16 * log2("count"))
    histogram = sorted(
        counts_df.groupBy(count_bin).agg(F.count("*")).collect(), reverse=True
    )
    running_totals = itertools.accumulate(size for _, size in histogram)
    rare_bins = {
        bin_id: size
        for (bin_id, size), total in zip(histogram, running_totals)
        if total > most
    }
    is_common = count_bin > max(rare_bins) if rare_bins else lit(True)

    n_common = sum(size for bin_id, size in histogram if bin_id not in rare_bins)
    arrays = [np.empty(n_common, np.int64), *(np.empty(n_common) for _ in value_cols)]
    n_batches = math.ceil(n_common / _FETCH_BATCH_SIZE)
    offset = 0
    for batch_index in range(n_batches):
        batch_df = counts_df.where(
            is_common & (pmod("key", lit(n_batches)) == batch_index)
        )
        table = batch_df.select("key", *value_cols).toArrow()
        for array, column in zip(arrays, table.columns):
            array[offset : offset + len(table)] = column.to_numpy()
        offset += len(table)
    return arrays, counts_df.where(~is_common), sum(rare_bins.values())


def _iter_sequence_keys(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1, 2, ..., yield the n-gram keys ending at each token and a mask of complete n-grams.

    A key combines those of the context (all but the last token) and the suffix (all but the first).
    """
    keys = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN_HASH).view(np.int64)
    text_starts = words.bounds[:-1] + np.arange(len(words.counts()))
    positions = np.arange(len(keys)) - text_starts.repeat(words.counts() + 1)
    for depth in itertools.count():
        yield keys, positions >= depth - 1
        keys = _combine_hashes(np.roll(keys, 1), keys)


def _combine_hashes(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    mixed = context * 0x5851F42D4C957F2D + suffix
    return (mixed ^ (mixed >> 32 & 0xFFFFFFFF)) * 0x2545F4914F6CDD1D


def _iter_block_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[Words]]:
    """Yield a task's tokenized blocks in groups small enough to count in memory."""
    blocks = enumerate(
        batch[0][rows] for batch in batches for rows in iter_block_slices(batch[0])
    )
    for _, group in itertools.groupby(
        blocks, lambda item: item[0] // _BLOCKS_PER_GROUP
    ):
        yield (Words.of(block) for _, block in group)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _iter_block_groups(batches):
        keys = np.concatenate([next(_iter_sequence_keys(words))[0] for words in group])
        yield pa.record_batch(
            list(np.unique(keys, return_counts=True)), ["key", "count"]
        )


def _materialize_frequent_sequences(
    texts_df: DataFrame,
    depth: int,
    prev_level_df: DataFrame,
    min_count: int,
    held: int,
    lanes: int,
) -> tuple[DataFrame, int]:
    """Materialize the frequent sequences extending `prev_level_df`; return them and the row count.

    Each row has `context`, `key`, `count` and `inherited`, the probability of its suffix.

    Hashes do not compress, so common subsequences are encoded as frequency ranks for the shuffle. A
    hash small enough to be mistaken for a rank is as unlikely as a collision with a common key.
    """
    (common_keys, common_counts), rare_df, n_rare = _collect_most_frequent(
        prev_level_df, held, "count"
    )
    rare_filter = Sieve.of(rare_df.select("key"), n_rare)
    max_pending = 2 * _LANE_TOKENS
    broadcast_index = texts_df.sparkSession.sparkContext.broadcast(
        pd.Index(common_keys[np.argsort(-common_counts)])
    )

    def generate_candidates(words: Words) -> PairCounts:
        *_, (prev_keys, _), (keys, is_complete) = itertools.islice(
            _iter_sequence_keys(words), depth + 1
        )
        ranks = broadcast_index.value.get_indexer(prev_keys)
        maybe_frequent = (ranks >= 0) | rare_filter.passes(prev_keys)
        idx = np.flatnonzero(is_complete & maybe_frequent & np.roll(maybe_frequent, 1))
        codes = np.where(ranks >= 0, ranks, prev_keys)
        return PairCounts(
            codes[idx - 1], codes[idx], keys[idx], np.broadcast_to(1, len(idx))
        )

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _iter_block_groups(batches):
            yield from pack_counts(map(generate_candidates, group), lanes)

    def decode_counts(packed_batch: pa.RecordBatch) -> PairCounts:
        *pair_arrays, counts = unpack_counts(packed_batch)
        for codes in pair_arrays:
            is_rank = (codes >= 0) & (codes < len(broadcast_index.value))
            codes[is_rank] = broadcast_index.value.take(codes[is_rank])
        return PairCounts(*pair_arrays, _combine_hashes(*pair_arrays), counts)

    def merge_and_filter_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for packed_batch in batches:
            pending.append(decode_counts(packed_batch))
            # Every task emits the frequent sequences, so merge early to limit memory use.
            if sum(len(partial.key) for partial in pending) > max_pending:
                pending = [merge_counts(pending)]
        merged = merge_counts(pending)
        yield pa.record_batch(merged._asdict()).filter(merged.count >= min_count)

    by_lane = texts_df.mapInArrow(count_candidates, PACKED_COUNTS_SCHEMA).groupBy(
        "lane"
    )
    frequent_df = by_lane.applyInArrow(
        merge_and_filter_counts, "context long, suffix long, key long, count long"
    )
    frequent_df = frequent_df.join(
        prev_level_df.select("key", "chance").toDF("suffix", "inherited"), "suffix"
    )
    frequent_df, n_frequent = materialize_and_aggregate(
        frequent_df.drop("suffix"), "sequences", F.count("*")
    )
    broadcast_index.destroy()
    rare_filter.release()
    return frequent_df, n_frequent


def _fit_level(
    frequent_df: DataFrame,
    prev_level_df: DataFrame,
    smoothing: float,
    divergence: float,
) -> tuple[DataFrame, DataFrame]:
    """Prune and smooth the contexts of the sequences in `frequent_df`, given the previous level.

    A context's evidence is its count times the Kullback-Leibler divergence of its next-token
    distribution from the one `inherited` from its suffix, with infrequent tokens pooled into one
    outcome. `smoothing` is the number of pseudocounts added, following the inherited distribution.

    Returns the new level (`key`, `count` and `chance` per sequence) and the gains. A context's gain
    is its log backoff weight; a frequent sequence's gain replaces that with its own log lift.
    """
    count = col("count")
    inherited = col("inherited")
    total = col("total")
    context_stats_df = frequent_df.groupBy("context").agg(
        F.count("*").alias("tokens"),
        F.sum(count).alias("seen"),
        (1 - F.sum(inherited)).alias("rest_chance"),
        F.sum(count * ln(count / inherited)).alias("fit"),
    )
    residual_count = total - col("seen")
    residual_prob = col("rest_chance")
    residual_fit = zeroifnull(residual_count * ln(residual_count / residual_prob))
    evidence = col("fit") + residual_fit - total * ln(total)
    backoff = (residual_count / residual_prob + smoothing) / (total + smoothing)
    retained_contexts_df = store(
        context_stats_df.join(
            prev_level_df.select("key", "count").toDF("context", "total"), "context"
        )
        .where(evidence >= divergence * col("tokens"))
        .select("context", "total", log10(backoff).alias("backoff")),
        "contexts",
    )

    lift = (count / inherited + smoothing) / (total + smoothing)
    smoothed_df = frequent_df.join(retained_contexts_df, "context", "left").select(
        "key",
        "count",
        (log10(lift) - col("backoff")).alias("gain"),
        coalesce(inherited * lift, inherited).alias("chance"),
    )
    level_df = store(smoothed_df, "level")
    return level_df, level_df.drop("chance").dropna().union(retained_contexts_df)
