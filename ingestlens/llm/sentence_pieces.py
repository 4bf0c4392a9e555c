"""SentencePiece encoding (using shared-prefix Viterbi) and decoding.

Each task splits a block of texts into words, keeping their leading spaces, then deduplicates and
sorts them. Sorted order is a depth-first traversal of their trie, so each word reuses the forward
scores of the prefix it shares with the previous word, and only the remaining suffix is searched.

For a unigram model, the path with the highest total score is selected. For a BPE model, a
transition is valid only if merging the characters of two adjacent pieces reproduces exactly those
pieces. This leaves a single path, which matches the result of applying the BPE merges.
"""

import functools
import math
import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, is_valid_utf8, make_valid_utf8, struct

from ingestlens.llm.columns import text_or_empty
from ingestlens.llm.frames import with_struct_fields
from ingestlens.llm.words import (
    SPACE,
    to_binary_array,
    iter_block_slices,
    flatten_to_bytes,
    records,
)

MODEL_FILE = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
# Larger blocks allow more reuse of repeated words and shared prefixes.
_BLOCK_BYTES = 10 * 1024 * 1024
_PAIR_CACHE_SIZE = 2**17


@dataclass(frozen=True)
class SentencePieceModel:
    """A model vocabulary with space markers replaced by spaces. `surfaces` maps ids to bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]
    surfaces: pa.Array
    is_bpe: bool


def load_model(path: str | None = None, is_bpe: bool = True) -> SentencePieceModel:
    """Load a model file, defaulting to `MODEL_FILE` in the $TOKENIZER_DIR directory.

    The model must be lossless: it must use byte fallback and must not normalize text.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids = tuple(processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    ids = {
        processor.id_to_piece(token_id).replace(_SPACE_MARKER, " "): token_id
        for token_id in range(len(processor))
        if not any(is_special(token_id) for is_special in special_checks)
    }
    probe_text = " A ﬁ  x\n"
    if (
        processor.normalize(probe_text) != f" {probe_text}".replace(" ", _SPACE_MARKER)
        or not all(map(processor.is_byte, byte_ids))
        or any(" " in piece.lstrip(" ") for piece in ids)
    ):
        raise ValueError(
            f"{path} rewrites text, lacks byte pieces or has pieces across words"
        )
    surfaces = {token_id: piece.encode() for piece, token_id in ids.items()}
    surfaces |= {token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)}
    surfaces = pa.array(
        [surfaces.get(i, b"") for i in range(len(processor))], pa.large_binary()
    )
    scores = {piece: processor.get_score(token_id) for piece, token_id in ids.items()}
    return SentencePieceModel(ids, scores, byte_ids, surfaces, is_bpe)


def encode_texts(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the original text).

    The ids match the SentencePiece library, except that a literal U+2581 is encoded as bytes
    instead of becoming a space. Invalid UTF-8 bytes become U+FFFD and fail the round trip. Null or
    empty texts have no tokens. A row's ids do not depend on other rows, so duplicate rows get the
    same result; ties between paths go to the one with the longest last piece. Long texts and words
    are encoded without truncation, and there is no shuffle. Empty input returns no rows, and
    existing columns with the output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("struct<token_ids array<int>, n_tokens long, round_trip boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = SentencePieceModel(**broadcast_model.value)
        segment_words = _build_segmenter(local_model)
        for texts in (
            batch[block]
            for batch in batches
            for block in iter_block_slices(batch, _BLOCK_BYTES)
        ):
            ids = _encode(texts, segment_words)
            for chunk in iter_block_slices(texts):
                round_trip_ok = pc.equal(
                    _decode(ids[chunk], local_model), texts[chunk].cast(pa.binary())
                )
                n_tokens = ids[chunk].value_lengths().cast(pa.int64())
                yield records(
                    token_ids=ids[chunk], n_tokens=n_tokens, round_trip=round_trip_ok
                )

    encoded_df = with_struct_fields(
        docs, encode(make_valid_utf8(text_or_empty())), once=True
    )
    return encoded_df.withColumn(
        "round_trip", col("round_trip") & is_valid_utf8(text_or_empty())
    )


def decode_tokens(df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode `token_ids` into a `text` column.

    A null or empty array decodes to an empty string. Control, null and unknown ids are skipped, and
    invalid UTF-8 bytes become U+FFFD.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode(ids, SentencePieceModel(**broadcast_model.value))

    text = make_valid_utf8(decode("token_ids").cast("string"))
    return with_struct_fields(df, struct(text.alias("text")))


def _encode(texts: pa.Array, segment_words: Callable[[pa.Array], pa.Array]) -> pa.Array:
    data, offsets = flatten_to_bytes(texts)
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], SPACE)
    offsets = offsets + np.append(0, np.cumsum(is_nonempty))
    is_word_start = np.append(data == SPACE, True)
    is_word_start[1:] &= data != SPACE
    is_word_start[offsets] = True
    word_starts = np.flatnonzero(is_word_start)
    words = (
        to_binary_array(data, word_starts).view(pa.large_string()).dictionary_encode()
    )
    sort_order = pc.sort_indices(words.dictionary)
    tokens = (
        segment_words(words.dictionary.take(sort_order))
        .take(pc.sort_indices(sort_order))
        .take(words.indices)
    )
    first_word_indices = word_starts.searchsorted(offsets)
    return pa.ListArray.from_arrays(
        tokens.offsets.take(first_word_indices), tokens.values
    )


def _build_segmenter(model: SentencePieceModel) -> Callable[[pa.Array], pa.Array]:
    """Build a function that takes sorted words and returns the token ids for each."""
    ids = model.ids
    scores = model.scores
    is_bpe = model.is_bpe
    suffixes = {piece[start:] for piece in ids for start in range(len(piece))}
    unknown_score = min(scores.values()) - 10
    is_valid_pair = functools.lru_cache(_PAIR_CACHE_SIZE)(
        functools.partial(_is_valid_bpe_pair, scores)
    )

    def extend_path(path: list[tuple[float, str]], word: str) -> None:
        """Extend `path` so `path[n]` holds the best score and last piece for `word[:n]`."""
        for end in range(len(path), len(word) + 1):
            best_score = -math.inf
            best_piece = ""
            start = end - 1
            while start >= 0 and (
                (piece := word[start:end]) in suffixes or start == end - 1
            ):
                if piece in scores or start == end - 1:
                    prefix_score, prev_piece = path[start]
                    score = prefix_score + scores.get(piece, unknown_score)
                    if score >= best_score and (
                        not is_bpe or is_valid_pair(prev_piece, piece)
                    ):
                        best_score, best_piece = score, piece
                        if is_bpe:
                            break
                start -= 1
            path.append((best_score, best_piece))

    def backtrack(path: list[tuple[float, str]]) -> list[int]:
        end, token_ids = len(path) - 1, []
        while end:
            piece = path[end][1]
            if piece in ids:
                token_ids.append(ids[piece])
            else:
                token_ids.extend(
                    model.byte_ids[byte] for byte in reversed(piece.encode())
                )
            end -= len(piece)
        return token_ids[::-1]

    def segment_words(words: pa.Array) -> pa.Array:
        flat_ids = array("i")
        offsets = array("i", [0])
        path = [(0.0, "")]
        prev_word = ""
        for chunk in iter_block_slices(words, 64 * 1024):
            for word in words[chunk].to_numpy(False):
                prefix_length = 0
                for char, prev_char in zip(word, prev_word):
                    if char != prev_char:
                        break
                    prefix_length += 1
                del path[prefix_length + 1 :]
                extend_path(path, word)
                flat_ids.extend(backtrack(path))
                offsets.append(len(flat_ids))
                prev_word = word
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(flat_ids))

    return segment_words


def _is_valid_bpe_pair(scores: dict[str, float], left: str, right: str) -> bool:
    """Check whether BPE over the characters of two pieces reproduces exactly those pieces.

    The highest-scoring merge is applied first, with ties going to the leftmost.
    """
    symbols = list(left + right)
    while len(symbols) > 1:
        merge_scores = [
            scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
        ]
        best_index = merge_scores.index(max(merge_scores))
        if merge_scores[best_index] == -math.inf:
            break
        symbols[best_index : best_index + 2] = [
            symbols[best_index] + symbols[best_index + 1]
        ]
    return symbols == ([left, right] if left else [right])


def _decode(ids: pa.Array, model: SentencePieceModel) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(
        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(model.surfaces))
    )
    data, offsets = flatten_to_bytes(model.surfaces.take(valid_ids))
    offsets = offsets[
        np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
    ]
    texts = to_binary_array(data, offsets).cast(pa.binary())
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )
