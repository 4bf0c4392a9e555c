"""Quality classifier: a factorisation machine (Rendle, 2010) over words, structure and metadata.

Each feature has a weight and a latent vector, and the interaction of two features is the dot
product of their vectors. The sum over all pairs equals 0.5 * (square of the sum - sum of squares),
so scoring a text is linear in its number of features.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, pmod, struct, xxhash64

from ingestlens.llm.frames import with_struct_fields
from ingestlens.llm.words import (
    Words,
    flatten_to_bytes,
    map_texts,
    group_into_lists,
    records,
)
from ingestlens.operators.reuse import join_lookup, materialize_and_observe

MAX_EXAMPLES = 32_768
NUM_FACTORS = 8
NUM_PASSES = 3

_WORD_SLOTS = 2**16
_METADATA_SLOTS = 2**10
_STRUCTURE_SLOTS = 2**8
_NUM_BINS = 8
_GROUP_EXAMPLES = 2048
_STEPS = 192
_STEP_EXAMPLES = 24
_RATE, _DECAY = 0.3, 1e-4

# Byte classes whose relative frequencies are used as structural features.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)


@dataclass(frozen=True)
class FactorisationMachine:
    """A fitted model. `parameters` has one row per feature: its weight, then its latent vector."""

    parameters: np.ndarray
    metadata: Sequence[Column | str] = ()


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_examples: int = MAX_EXAMPLES,
    factors: int = NUM_FACTORS,
    passes: int = NUM_PASSES,
) -> FactorisationMachine:
    """Fit a model to `labels` (`doc_id`, `label` of 0 or 1) using text and categorical `metadata`.

    At most `max_examples` labelled ids are sampled by hash and partitioned into groups of about
    2,048. In each pass, every group runs gradient descent in its own task, and Spark averages the
    parameter updates. The result does not depend on input partitioning or row order.

    Null ids and labels are skipped, and conflicting labels are averaged. Rows are deduplicated by
    id and features. With no training examples, every text scores 0.5.
    """
    spark = docs.sparkSession
    inputs = docs.select("doc_id", *_input_columns(metadata))
    sampled = join_lookup(inputs, _sample_labels(labels, max_examples), ["doc_id"])
    feature_schema = "array<struct<slot int, value float>>"
    features = map_texts(
        _extract_features, feature_schema, col("text"), col("categories")
    )
    examples = sampled.select("doc_id", "label", features.alias("features")).select(
        xxhash64("doc_id", "features").alias("order"),
        "label",
        "features.slot",
        "features.value",
    )
    examples, n_examples = materialize_and_observe(
        examples.dropDuplicates(["order"]), count("*")
    )
    shape = (_WORD_SLOTS + _METADATA_SLOTS + _STRUCTURE_SLOTS, 1 + factors)
    if not n_examples:
        return FactorisationMachine(np.zeros(shape, np.float32), metadata)
    parameters = np.random.default_rng(0).normal(0, 0.02, shape).astype(np.float32)
    n_groups = math.ceil(n_examples / _GROUP_EXAMPLES)
    grouped = examples.withColumn("group", pmod("order", lit(n_groups))).groupBy(
        "group"
    )
    delta_cols = [f"change_{n}" for n in range(1 + factors)]
    schema = ", ".join(["slot long", *(f"{name} float" for name in delta_cols)])
    for _ in range(passes):
        broadcast_params = spark.sparkContext.broadcast(parameters)

        def train_group(group: pa.Table) -> pa.Table:
            delta = (
                _run_gradient_descent(broadcast_params.value, group.sort_by("order"))
                - broadcast_params.value
            )
            slots = np.flatnonzero(delta.any(axis=1))
            return pa.table([slots, *delta[slots].T], ["slot", *delta_cols])

        deltas = (
            grouped.applyInArrow(train_group, schema)
            .groupBy("slot")
            .sum(*delta_cols)
            .toArrow()
        )
        slots, *sums = (column.to_numpy() for column in deltas.columns)
        parameters[slots] += np.column_stack(sums) / n_groups
    return FactorisationMachine(parameters, metadata)


def classify(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add `score`, the predicted probability that a row's label is 1. Does not shuffle.

    A null text is scored as an empty string, and null is treated as its own category. Rows with the
    same text and metadata get the same score, and long texts are not truncated. Empty input gives
    empty output. An existing `score` column is replaced.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(model.parameters)

    def score_batch(texts: pa.Array, categories: pa.Array) -> pa.Array:
        features = _extract_features(texts, categories)
        slots, values = (field.to_numpy() for field in features.flatten().flatten())
        terms = broadcast_params.value[slots] * values[:, None]
        probabilities, _ = predict(terms, features.offsets.to_numpy()[:-1])
        return pa.array(probabilities)

    score = map_texts(score_batch, "double", *_input_columns(model.metadata))
    return with_struct_fields(docs, struct(score.alias("score")), once=True)


def predict(
    terms: np.ndarray, start_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's probability and sum of `terms` (parameters times feature values)."""
    sums = np.add.reduceat(terms, start_offsets)
    squares = np.add.reduceat(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), start_offsets
    )
    logits = sums[:, 0] + 0.5 * (np.square(sums[:, 1:]).sum(axis=1) - squares)
    return np.exp(-np.logaddexp(0, -logits.astype(np.float64))), sums


def _sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    valid_labels = labels.select("doc_id", col("label").cast("double")).dropna()
    valid_labels, n_labels = materialize_and_observe(
        valid_labels.groupBy("doc_id").agg(avg("label").alias("label")), count("*")
    )
    # Downsample first, because the final top-N selection runs in a single task.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    downsampled = valid_labels.filter(sample_key * n_labels <= 2 * max_examples + 100)
    return downsampled.orderBy(sample_key, "doc_id").limit(max_examples)


def _run_gradient_descent(initial_params: np.ndarray, examples: pa.Table) -> np.ndarray:
    """Run `_STEPS` mini-batch gradient steps on the logistic loss, cycling through the examples."""
    parameters = initial_params.copy()
    n_cols = parameters.shape[1]
    for batch_indices in (
        np.arange(_STEPS * _STEP_EXAMPLES).reshape(_STEPS, -1) % examples.num_rows
    ):
        batch = examples.take(batch_indices)
        slots, values = (batch[name].combine_chunks() for name in ("slot", "value"))
        offsets = slots.offsets.to_numpy()
        slots = slots.flatten().to_numpy()
        values = values.flatten().to_numpy()[:, None]
        terms = parameters[slots] * values
        probabilities, sums = predict(terms, offsets[:-1])
        logit_grads = np.repeat(sums, np.diff(offsets), axis=0) - terms
        logit_grads[:, 0] = 1
        errors = (probabilities - batch["label"].to_numpy()).astype(np.float32)
        gradient = (
            np.repeat(errors, np.diff(offsets))[:, None] * logit_grads + _DECAY * terms
        ) * values
        flat_indices = slots[:, None] * n_cols + np.arange(n_cols)
        np.subtract.at(
            parameters.ravel(),
            flat_indices.ravel(),
            gradient.ravel() * (_RATE / len(batch_indices)),
        )
    return parameters


def _input_columns(metadata: Sequence[Column | str]) -> tuple[Column, Column]:
    # Prepend a constant category to act as the bias term.
    hashes = [xxhash64(lit(n), value) for n, value in enumerate([lit(0), *metadata])]
    return col("text"), array(*hashes).alias("categories")


def _extract_features(texts: pa.Array, categories: pa.Array) -> pa.Array:
    """Return each text's sparse features as a list of (`slot`, `value`) structs."""
    n_texts, words = len(texts), Words.of(texts)
    hashes = words.hashes().view(np.int64)
    text_indices = words.owners()
    flat_indices, counts = np.unique(
        text_indices * _WORD_SLOTS + (hashes & _WORD_SLOTS - 1), return_counts=True
    )
    word_text_indices, word_slots = np.divmod(flat_indices, _WORD_SLOTS)
    word_values = np.sqrt(counts / words.counts()[word_text_indices])

    # Encode each statistic as both a numeric feature and a one-hot bin.
    statistics = _compute_text_statistics(texts, words, hashes, text_indices)
    numeric_slots = (
        _WORD_SLOTS + _METADATA_SLOTS + (_NUM_BINS + 2) * np.arange(statistics.shape[1])
    )
    bin_slots = numeric_slots + 1 + (statistics * _NUM_BINS).astype(int)
    metadata_slots = (
        _WORD_SLOTS
        + categories.flatten().to_numpy().reshape(n_texts, -1) % _METADATA_SLOTS
    )
    slots = np.hstack(
        [np.broadcast_to(numeric_slots, bin_slots.shape), bin_slots, metadata_slots]
    )
    values = np.hstack(
        [
            2 * statistics,
            np.full(bin_slots.shape, 0.5),
            np.full(metadata_slots.shape, 0.5),
        ]
    )

    features = records(
        slot=np.append(word_slots, slots).astype(np.int32),
        value=np.append(word_values, values).astype(np.float32),
    )
    return group_into_lists(
        features,
        np.append(word_text_indices, np.arange(n_texts).repeat(slots.shape[1])),
        n_texts,
    )


def _compute_text_statistics(
    texts: pa.Array, words: Words, hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Compute byte-class and repetition ratios, text length and word length, scaled to [0, 1]."""
    data, offsets = flatten_to_bytes(texts)
    n_texts = len(texts)
    n_bytes = np.diff(offsets).clip(1)
    n_words = words.counts().clip(1)
    class_table = bytes(
        sum(n for n, byte_class in enumerate(_BYTE_CLASSES, 1) if b in byte_class)
        for b in range(256)
    )
    class_ids = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    ratios = [
        np.diff(np.flatnonzero(class_ids == class_index + 1).searchsorted(offsets))
        / n_bytes
        for class_index in range(len(_BYTE_CLASSES))
    ]
    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    first = hashes[bigram_starts]
    second = hashes[bigram_starts + 1]
    bigram_text_indices = text_indices[bigram_starts]
    bigram_keys = np.sort(bigram_text_indices << 40 | (first * 31 + second) & 2**40 - 1)
    ratios.append(
        np.bincount(bigram_text_indices[first == second], minlength=n_texts) / n_words
    )
    ratios.append(
        np.bincount(bigram_keys[1:][np.diff(bigram_keys) == 0] >> 40, minlength=n_texts)
        / n_words
    )
    lengths = [np.log2(n_words) / 20, n_bytes / n_words / 20]
    return np.column_stack([*np.sqrt(ratios), *lengths]).clip(0, 1)
