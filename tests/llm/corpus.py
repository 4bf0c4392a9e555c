"""Small corpora for the tests. All their texts are made up for the tests."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "ÉCOLE École école İ ß \U0001f600 x y x y x\x1cy x\x85y nul\x00byte",
    "  padded  text, with\r\nline breaks\n\n\nand  gaps  ",
    "a a a a a a a a a a a a a a a a a a a a a a a a a",
]

# Output and intermediate column names used by the operators, plus names that need quoting.
CLASHING_NAMES = """
    n_words Score kept spans matches licenses shard slot line row place site key_0 result_0 places_0
    tie_0 number_0 task_0 shift_0 fingerprint component_id root label features categories token_ids
    n_tokens round_trip word count text_key marks start width words item_id removed_lines n_lines
    document rows first a.b
""".split()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate random text of mostly unique words mixed with stop words."""
    syllables = ["ka", "lo", "mi", "ten", "ur", "é", "sho", "bra", "vin", "pe"]

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 3)))

    return " ".join(generate_word() for _ in range(num_words))


def make_documents(spark, rows) -> DataFrame:
    """Create a DataFrame from texts, `(doc_id, text)` tuples or `(doc_id, text, source)` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame([(*row, "site")[:3] for row in rows], DOCUMENT_SCHEMA)


def with_edge_case_rows(texts: list) -> list[tuple]:
    """Assign IDs to `texts` and add edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, texts[-1]),
        (None, texts[0]),
        (None, None),
        (-5, texts[1]),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))


def same_rows(actual, expected) -> bool:
    """Return whether two collections have the same rows, ignoring order but counting duplicates."""
    return sorted(map(repr, map(tuple, actual))) == sorted(
        map(repr, map(tuple, expected))
    )
