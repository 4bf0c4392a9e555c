"""Column expressions shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    ceil,
    coalesce,
    col,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    unhex,
    zip_with,
)

from ingestlens.functions.columns import let

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_digest(text: Column) -> Column:
    """Return a 128-bit hash to use as a join key, which avoids shuffling the full text."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def row_key() -> Column:
    """Return a join key that distinguishes documents even if their ids are null or duplicated."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return text_digest(concat_ws("\x00", doc_id, "text"))


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of a numeric array using `combine`, starting from zero.

    Appending to an array copies it, so the scan runs in blocks of about sqrt(n) elements.
    """
    zero = lit(0).cast("long")

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )

    def split_into_blocks(items: Column) -> Column:
        block_size = ceil(sqrt(size(items) + 1)).cast("int")
        starts = sequence(lit(1), size(items) + 1, block_size)
        return transform(starts, lambda start: F.slice(items, start, block_size))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda b: aggregate(b, zero, lambda acc, x: combine(acc, x))
        )
        scanned = zip_with(
            blocks,
            F.slice(scan(totals, zero), 1, size(blocks)),
            lambda block, prefix: F.slice(scan(block, prefix), 1, size(block)),
        )
        return flatten(scanned)

    return let(let(values, split_into_blocks), scan_blocks)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent `(start, end)` spans in an array. Ends are exclusive."""

    def merge(sorted_spans: Column) -> Column:
        prev_max_ends = exclusive_scan(sorted_spans["end"], greatest)
        annotated = zip_with(
            sorted_spans,
            prev_max_ends,
            lambda span, end: struct(span["start"].alias("start"), end.alias("reach")),
        )
        group_starts = F.filter(
            annotated, lambda span, i: (i == 0) | (span["start"] > span["reach"])
        )

        def build_span(starts: Column, group_start: Column, i: Column) -> Column:
            end = coalesce(get(starts, i + 1)["reach"], array_max(sorted_spans["end"]))
            return struct(group_start["start"].alias("start"), end.alias("end"))

        return let(
            group_starts,
            lambda starts: transform(starts, lambda s, i: build_span(starts, s, i)),
        )

    bounds = transform(
        spans, lambda s: struct(s["start"].alias("start"), s["end"].alias("end"))
    )
    return let(sort_array(bounds), merge)


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
