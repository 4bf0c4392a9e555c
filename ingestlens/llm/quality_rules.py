"""Threshold-based text quality rules, compiled into a single projection of built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    btrim,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from ingestlens.functions.columns import let
from ingestlens.llm.columns import WORD_PATTERN, WHITE_SPACE, text_or_empty, total
from ingestlens.llm.frames import with_struct_fields

REPEAT_WINDOW = 5

# Common stop words in English, German, French and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()


@dataclass(frozen=True)
class QualityRule:
    """Require the metric `measure`, divided by `per` if set, to be between `least` and `most`.

    Ratios are unreliable on short texts, so texts with fewer than `from_words` words always pass.
    Texts with a zero denominator also pass.
    """

    name: str
    measure: str
    per: str | None = None
    least: float = 0
    most: float = float("inf")
    from_words: int = 0

    def is_broken(self, metrics: Column) -> Column:
        value = metrics[self.measure]
        if self.per:
            value = try_divide(value, metrics[self.per])
        return (metrics["n_words"] >= self.from_words) & ~value.between(
            self.least, self.most
        )


RULES = (
    QualityRule("too_short", "n_words", least=10),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", most=0.2),
    QualityRule(
        "word_length", "word_chars", per="n_words", least=3, most=12, from_words=30
    ),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("capitals", "n_capitals", per="word_chars", most=0.5),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", least=0.03, from_words=80
    ),
    QualityRule("stutter", "n_stutters", per="n_words", most=0.5),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("short_lines", "n_words", per="n_lines", least=2, from_words=30),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add text metrics, `broken_rules` (failed rule names) and `kept` (true if no rule failed).

    Words are split on ASCII whitespace and lines on line feeds. The metrics are:

    - `n_words`: word count; `word_chars`: total code points in those words
    - `n_symbols`: characters in `#*$%&|<>`; `n_capitals`: uppercase letters
    - `n_stop_words`: lowercase or capitalized stop words; pass `stop_words` for other languages
    - `n_stutters`: words identical to the previous word
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once
    - `n_lines`: non-blank lines; `n_dup_lines`: non-blank lines that duplicate an earlier line

    Rows are evaluated independently, so duplicate rows get the same result and there is no shuffle.
    All metrics are zero for null or empty text. Thresholds are inclusive. Long texts are processed
    in full, in O(n log n) time. Empty input returns no rows, and existing columns with the output
    names are overwritten.
    """
    return with_struct_fields(docs, _evaluate_rules(rules, stop_words))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with their columns unchanged."""
    return docs.filter(_evaluate_rules(rules, stop_words)["kept"])


def _evaluate_rules(rules: Sequence[QualityRule], stop_words: Sequence[str]) -> Column:
    def apply_rules(metrics: Column) -> Column:
        rule_results = [when(rule.is_broken(metrics), rule.name) for rule in rules]
        failed_rules = array_compact(array(*rule_results).cast("array<string>"))
        return metrics.withField("broken_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    text = text_or_empty()
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(WHITE_SPACE)) != ""
    )
    return let(
        let(
            words,
            lambda words_col: let(
                lines,
                lambda lines_col: _compute_text_metrics(
                    text, words_col, lines_col, stop_words
                ),
            ),
        ),
        apply_rules,
    )


def _compute_text_metrics(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_chars(char_class: str) -> Column:
        return length(concat_ws("", regexp_extract_all(text, lit(f"{char_class}+"), 0)))

    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_word_forms))),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting makes duplicates adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # `F.least` ignores the null after the last start, so the last n-gram counts in full.
        ngram_size = lit(REPEAT_WINDOW)
        return total(
            transform(
                starts, lambda start, i: F.least(get(starts, i + 1) - start, ngram_size)
            )
        )

    def count_duplicate_ngram_words(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        starts = let(sort_array(indexed_ngrams), find_duplicate_starts)
        return when(has_duplicates, let(starts, count_covered_words)).otherwise(0)

    def build_ngram(first_word: Column, i: Column) -> Column:
        return concat_ws(
            " ", first_word, *(words[i + offset] for offset in range(1, REPEAT_WINDOW))
        )

    first_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    return let(transform(first_words, build_ngram), count_duplicate_ngram_words)
