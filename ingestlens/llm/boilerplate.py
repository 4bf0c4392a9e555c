"""Line deduplication: a line that many different sites carry is boilerplate.

A line's spread is estimated with a HyperLogLog sketch of its sites. Sketches merge in the map
tasks, so a line on every page costs one small sketch per task. Only lines whose estimate is near
the threshold have their sites counted exactly. All of it is built-in functions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ingestlens.functions.columns import let
from ingestlens.llm.columns import WHITE_SPACE, text_digest, row_key
from ingestlens.llm.frames import (
    materialize_lookup,
    with_struct_fields,
    unused_column_name,
    store,
)
from ingestlens.operators.reuse import join_lookup, materialize

MIN_SITES = 5
SKETCH_BITS = 12
# An estimate is trusted if it is this many standard errors, and one site, off the threshold.
_ERROR_MARGIN_SIGMAS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Take the lines found on `min_sites` or more sites out of `text`.

    Adds `n_lines`, counted before, and `removed_lines`, their places from 0. Lines end at line
    feeds and are compared without the white space around them; blank ones always stay. A text that
    is mirrored on many sites loses every line. To save one copy, `keep_first` leaves each line in
    the document with the smallest id that has it (in all rows that tie for it; a null id is last).

    Null sites count together as one site. Repeats within a site, and so repeated rows, add no
    spread. A null text stays null and has no lines. Every row is returned, with its whole text
    cleaned however long it is; an empty table gives no rows. Columns named like the added ones are
    replaced. Texts are shuffled only if the removals are too many to broadcast, and then once.
    """
    lines = store(extract_line_occurrences(docs, site), "lines")
    doomed = join_lookup(
        lines, find_boilerplate_lines(lines, min_sites, sketch_bits), ["line"]
    )
    if keep_first:
        doomed = doomed.filter(~col("doc_id").eqNullSafe(col("first_doc_id")))
    key = unused_column_name(docs, "key")
    places = unused_column_name(docs, "places")
    removals = doomed.groupBy(col("row").alias(key)).agg(
        collect_set("place").alias(places)
    )
    joined = docs.join(
        materialize_lookup(removals, size(places)), row_key() == col(key), "left"
    )
    removed = coalesce(sort_array(places), array().cast("array<int>"))
    cleaned = let(F.split("text", "\n"), lambda split: _remove_lines(split, removed))
    return with_struct_fields(joined, cleaned).drop(key, places)


def extract_line_occurrences(
    docs: DataFrame, site: Column | str = "source"
) -> DataFrame:
    """One row per line that is not blank: `row`, `doc_id`, `site`, `place` and the hash `line`."""
    site = col(site) if isinstance(site, str) else site
    named = coalesce(concat(lit("="), site.cast("string")), lit("unknown"))
    return (
        docs.select(row_key().alias("row"), "doc_id", named.alias("site"), "text")
        .select(
            "row",
            "doc_id",
            "site",
            posexplode(F.split("text", "\n")).alias("place", "line"),
        )
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter(col("line") != "")
        .withColumn("line", text_digest(col("line")))
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Each `line` on at least `min_sites` sites, with the `first_doc_id` that has it."""
    if min_sites < 2:
        raise ValueError("boilerplate needs at least two sites")
    doubt = 1 + min_sites * _ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**sketch_bits)
    estimates = occurrences.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites"),
        F.min("doc_id").alias("first_doc_id"),
    )
    likely = materialize(estimates.filter(col("sites") >= min_sites - doubt))
    is_certain = col("sites") > min_sites + doubt
    counted = (
        join_lookup(occurrences, likely.filter(~is_certain), ["line"])
        .groupBy("line", "first_doc_id")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return likely.filter(is_certain).unionByName(counted).drop("sites")


def _remove_lines(lines: Column, removed: Column) -> Column:
    kept = array_except(sequence(lit(0), size(lines) - 1), removed)
    rest = array_join(transform(kept, lambda place: lines[place]), "\n")
    return struct(
        when(size(removed) > 0, rest).otherwise(col("text")).alias("text"),
        coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
        removed.alias("removed_lines"),
    )
