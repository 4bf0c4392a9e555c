"""PII detection using regex matching, checksum validation and context keyword scoring.

Detection runs as a single projection of built-in functions, so it needs no shuffle.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    col,
    concat_ws,
    conv,
    flatten,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from ingestlens.functions.columns import let
from ingestlens.llm.columns import merge_spans, exclusive_scan, text_or_empty, total
from ingestlens.llm.frames import with_struct_fields

MIN_SCORE = 0.4
CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.3, 0.25


@dataclass(frozen=True)
class Detector:
    """Detection rule for one `kind` of PII.

    `pattern` runs only on texts that match the cheaper `needs` prefilter. A match that passes
    `is_valid` gets the base `score`, which is raised by context keywords matching `supported_by`
    and lowered by those matching `doubted_by`.
    """

    kind: str
    pattern: str
    score: float
    supported_by: str
    doubted_by: str = "example|sample|dummy"
    is_valid: Callable[[Column], Column] = lambda match: lit(True)
    needs: str = "[0-9]"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _is_ipv4_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _passes_luhn(match: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    checksum = total(
        transform(split(reverse(_extract_digits(match)), ""), weight_digit)
    )
    return when(length(_extract_digits(match)).between(12, 19), checksum % 10 == 0)


def _passes_mod_97(match: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return length(rotated).between(15, 34) & (remainder == 1)


def _passes_mod_23(match: Column) -> Column:
    # Check letters for Spanish national IDs (DNI), indexed by remainder.
    check_letters = lit("TRWAGMYFPDXBNJZSQVHLCKE")
    return match.endswith(
        substring(check_letters, _extract_digits(match).cast("int") % 23 + 1, 1)
    )


_PHONE_KEYWORDS = "phone|tel|call|mobile|fax|telefon|téléphone|teléfono"
_SERIAL_KEYWORDS = "order|invoice|serial|tracking|isbn"

# Quantifiers are possessive, and matching begins only at the start of a character run. The results
# equal those of the plain patterns, without quadratic time or regex stack overflows on long runs.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        supported_by="e-?mail|contact|write|kontakt|courriel|correo",
        needs="@",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.7,
        supported_by="ip|host|server|address|login|client",
        doubted_by="version|release|build|section",
        is_valid=_is_ipv4_address,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        score=0.7,
        supported_by="card|visa|mastercard|amex|credit|debit|kreditkarte|carte|tarjeta",
        doubted_by=_SERIAL_KEYWORDS,
        is_valid=_passes_luhn,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=0.7,
        supported_by=_PHONE_KEYWORDS,
        is_valid=_is_phone,
    ),
    Detector(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        score=0.9,
        supported_by="iban|bank|account|konto|compte|cuenta",
        is_valid=_passes_mod_97,
    ),
    Detector(
        "dni",
        r"[0-9](?<!\w.)[0-9]{7}-?[A-Z]\b",
        score=0.5,
        supported_by="dni|nif|identidad",
        doubted_by=_SERIAL_KEYWORDS,
        is_valid=_passes_mod_23,
    ),
    # The last two detectors have no checksum and need a supporting keyword to reach MIN_SCORE.
    Detector(
        "ssn",
        r"[0-8](?<![\w-].)[0-9]{2}(?<!000|666)-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        score=0.3,
        supported_by="ssn|social security",
        doubted_by=_SERIAL_KEYWORDS,
    ),
    Detector(
        "local_phone",
        r"[(0-9](?<![\w+(.-].)(?<![0-9]\x20.)[0-9]{2,3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}\b",
        score=0.2,
        supported_by=_PHONE_KEYWORDS,
        doubted_by=_SERIAL_KEYWORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `spans`: the `kind`, `start`, `end` and `score` of matches scoring at least `min_score`.

    Offsets are zero-based and measured in code points, with exclusive ends. Each detector takes
    its leftmost non-overlapping matches; a match that fails validation is dropped, and its
    substrings are not retried. Spans of different kinds may overlap. They are sorted by start, with
    ties broken by the order of `detectors`. At the default threshold, context keywords cannot
    suppress a valid email, IP address, card, international phone number or IBAN.

    Rows are processed independently, so duplicate rows get the same result. Null or empty texts
    have no spans, and long texts are searched in full. Empty input returns no rows, and an existing
    `spans` column is overwritten.
    """
    return with_struct_fields(
        docs, struct(_find_pii_spans(detectors, min_score).alias("spans"))
    )


def redact(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each merged `detect_pii` span in `text` with `mask`. Null text stays null."""

    def mask_spans(spans: Column, characters: Column) -> Column:
        unmasked_segments = zip_with(
            array_prepend(spans["end"], lit(0).cast("long")),
            array_append(spans["start"], size(characters).cast("long")),
            lambda start, end: concat_ws(
                "", F.slice(characters, start + 1, end - start)
            ),
        )
        return array_join(unmasked_segments, mask)

    def redact_text(spans: Column) -> Column:
        redacted = let(
            split("text", ""), lambda characters: mask_spans(spans, characters)
        )
        return when(size(spans) > 0, redacted).otherwise(col("text"))

    return docs.withColumn(
        "text", let(merge_spans(_find_pii_spans(detectors, min_score)), redact_text)
    )


def _find_pii_spans(detectors: Sequence[Detector], min_score: float) -> Column:
    text = text_or_empty()
    prefilters = sorted({detector.needs for detector in detectors})

    def run_detectors(prefilter_hits: Column) -> Column:
        spans_by_detector = [
            when(
                prefilter_hits[prefilters.index(detector.needs)],
                _find_candidate_spans(text, detector, rank),
            )
            for rank, detector in enumerate(detectors)
        ]
        return flatten(array_compact(array(*spans_by_detector)))

    candidates = let(
        array(*(text.rlike(prefilter) for prefilter in prefilters)), run_detectors
    )
    sorted_spans = sort_array(
        F.filter(candidates, lambda span: span["score"] >= min_score)
    )
    fields = ("kind", "start", "end", "score")
    return transform(
        sorted_spans, lambda span: struct(*(span[name].alias(name) for name in fields))
    )


def _find_candidate_spans(text: Column, detector: Detector, rank: int) -> Column:
    """Return a detector's match spans, or null if there are none. Invalid matches get a null score.

    Spark does not return match offsets, so they are computed from the cumulative lengths of the
    matches and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(match: Column, i: Column, gap_offsets: Column) -> Column:
            start = gap_offsets[i] + length(gaps[i])
            score = when(
                detector.is_valid(match),
                _score_with_context(detector, gaps[i], gaps[i + 1]),
            )
            return struct(
                start.alias("start"),
                lit(rank).alias("rank"),
                lit(detector.kind).alias("kind"),
                (start + length(match)).alias("end"),
                score.alias("score"),
            )

        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return let(
            exclusive_scan(segment_lengths, operator.add),
            lambda gap_offsets: transform(
                matches, lambda match, i: build_span(match, i, gap_offsets)
            ),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            split(text, detector.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans)

    return let(
        regexp_extract_all(text, lit(detector.pattern), 0), build_spans_if_matched
    )


def _score_with_context(
    detector: Detector, text_before: Column, text_after: Column
) -> Column:
    context_chars = lit(CONTEXT_CHARS)
    context = concat_ws(
        " ", right(text_before, context_chars), left(text_after, context_chars)
    )

    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{keywords})\b").cast("int")

    adjustment = _SUPPORT * has_keyword(detector.supported_by) - _DOUBT * has_keyword(
        detector.doubted_by
    )
    return F.round(greatest(lit(0.0), least(lit(1.0), detector.score + adjustment)), 2)
