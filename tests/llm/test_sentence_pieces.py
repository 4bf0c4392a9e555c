import dataclasses
import functools
import os
import random

import pytest
import sentencepiece
from pyspark.sql.functions import lit, unhex

from ingestlens.llm.sentence_pieces import (
    MODEL_FILE,
    decode_tokens,
    encode_texts,
    load_model,
)
from tests.llm.corpus import (
    make_documents,
    generate_prose,
    same_rows,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def texts(model):
    rng = random.Random(1)
    pieces = [*model.ids, *" " * 3000, *"\n\t\x00\U0001f9ec͸" * 300]
    random_texts = [
        "".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(500)
    ]
    repetitive_texts = [
        f"x{unit * n}y {unit * n}"
        for unit in (" ", "a", "=", "ab", "-")
        for n in range(1, 40)
    ]
    return [
        *random_texts,
        *repetitive_texts,
        "inter internal international internationalization interna",
    ]


def test_token_ids_match_sentencepiece(spark, model, library, texts):
    rows = with_edge_case_rows(texts)
    actual = encode_texts(make_documents(spark, rows), model)
    actual = actual.select("doc_id", "token_ids", "n_tokens", "round_trip").collect()
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert same_rows(
        actual, [(doc_id, ids, len(ids), True) for doc_id, ids in expected]
    )


def test_encodes_long_texts_and_words(spark, model, library):
    text = generate_prose(random.Random(2), 150_000)
    texts = [text, text[:100_000].replace(" ", ""), " " * 50_000]
    actual = (
        encode_texts(make_documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert [row.token_ids for row in actual] == library.encode(texts)


@pytest.mark.parametrize("is_bpe", [True, False])
def test_encode_decode_round_trip(spark, model, texts, is_bpe):
    model = dataclasses.replace(model, is_bpe=is_bpe)
    rows = with_edge_case_rows([*texts[::10], "▁a ▁ b▁"])
    encoded = encode_texts(make_documents(spark, rows), model).select(
        "doc_id", "token_ids"
    )
    decoded = decode_tokens(encoded, model).select("doc_id", "text").collect()
    assert same_rows(decoded, [(doc_id, text or "") for doc_id, text in rows])


def test_unigram_segmentation_maximizes_total_score(spark, model, library):
    @functools.cache
    def get_best_score(word):
        prefixes = (
            word[:n] for n in range(1, len(word) + 1) if word[:n] in model.scores
        )
        return max(
            (model.scores[p] + get_best_score(word[len(p) :]) for p in prefixes),
            default=0,
        )

    docs = make_documents(spark, generate_prose(random.Random(3), 200).split())
    for row in encode_texts(docs, dataclasses.replace(model, is_bpe=False)).collect():
        assert sum(map(library.get_score, row.token_ids)) == get_best_score(
            f" {row.text}"
        )


def test_decode_handles_null_special_and_invalid_token_ids(spark, model):
    hello_id = model.ids[" Hello"]
    invalid_byte_id = model.byte_ids[0xFF]
    rows = [
        (0, None),
        (1, []),
        (2, [1, hello_id, None, -1, 10**6, 2]),
        (3, [invalid_byte_id]),
    ]
    actual = decode_tokens(
        spark.createDataFrame(rows, "n int, token_ids array<int>"), model
    )
    assert [row.text for row in actual.orderBy("n").collect()] == ["", "", "Hello", "�"]


def test_invalid_utf8_fails_round_trip(spark, model, library):
    # The text deliberately contains 0xFF, which is invalid in UTF-8.
    docs = spark.range(1).select(unhex(lit("61FF")).cast("string").alias("text"))
    actual = encode_texts(docs, model).select("token_ids", "round_trip").first()
    assert tuple(actual) == (library.encode("a�"), False)
