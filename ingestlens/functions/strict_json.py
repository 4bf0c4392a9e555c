"""Strict JSON parsing on top of Spark's lenient `from_json`.

`from_json` stops after the first value, so it would accept `{"a":1} junk` and two objects on one
line. These parsers append a sentinel to the text: the text is exactly one JSON value if and only
if the sentinel is parsed at the expected position.

Fields whose JSON type matters are parsed as `variant` and read with the `*_value` functions, so
that a type mismatch nulls only that field and `"41"` is not coerced to `41`.
"""

import json
import re
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    is_variant_null,
    lit,
    map_entries,
    map_values,
    regexp_replace,
    replace,
    schema_of_variant,
    substring,
    timestamp_seconds,
    to_json,
    transform,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    zip_with,
)

from ingestlens.functions.columns import ColumnOrName, as_column, let, without_last_byte
from ingestlens.functions.times import iso_time

_WHITE_SPACE = " \t\r\n"

# Randomized so that input cannot contain the sentinel, deliberately or by accident.
_SENTINEL = f"_{secrets.token_hex(6)}"
_CORRUPT_RECORD_COLUMN = f"{_SENTINEL}_fault"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Skips strings, integers and punctuation, then captures the next number Spark would reformat.
_NEXT_FRACTION_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?:-?[1-9]\d*+|0)(?![.eE\d]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)

# The supported timestamp range (years 1 to 9999), in epoch seconds.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def decode_text(value: ColumnOrName) -> Column:
    """Decode message bytes as UTF-8; return null if they are invalid."""
    return try_validate_utf8(as_column(value).cast("string"))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is empty or contains only JSON whitespace."""
    return as_column(text).rlike(rf"\A[{_WHITE_SPACE}]*\z")


def parse_object(text: ColumnOrName, *fields: str) -> Column:
    """Parse `text` into a struct; return null unless it is exactly one JSON object.

    `fields` are DDL definitions such as `"age variant"`. Use `string` or `variant`, which can hold
    any JSON value. A `string` field holds non-string values as their JSON text.
    """
    schema = ", ".join(
        [*fields, f"{_SENTINEL} boolean", f"{_CORRUPT_RECORD_COLUMN} string"]
    )
    with_sentinel = _append_member_to_padded(
        as_column(text), lit(f'"{_SENTINEL}":true')
    )
    return let(
        from_json(with_sentinel, schema, _STRICT_JSON_OPTIONS),
        lambda parsed: when(
            parsed[_SENTINEL] & parsed[_CORRUPT_RECORD_COLUMN].isNull(), parsed
        ),
    )


def parse_value(text: ColumnOrName) -> Column:
    """Parse `text` into a variant; return null unless it is exactly one JSON value."""
    return let(
        try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL}"]'))),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "string") == _SENTINEL,
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def array_length(text: ColumnOrName) -> Column:
    """Count the top-level elements; return null unless `text` is exactly one JSON array."""
    return array_size(_parse_array(text)).cast("bigint")


def array_elements(text: ColumnOrName) -> Column:
    """Extract top-level elements as JSON text; return null unless `text` is exactly one array."""

    def split_array(array: Column) -> Column:
        # Only string elements need a second parse, and a string can only be mistaken for an object
        # if it starts with a literal or escaped brace.
        may_have_ambiguous_string = array.contains('"{') | array.contains("\\u007")

        def restore_elements(loose: Column) -> Column:
            all_objects = forall(
                loose, lambda item: item.isNotNull() & item.startswith("{")
            )
            restored = zip_with(
                loose, from_json(array, "array<variant>"), _restore_json_text
            )
            return when(all_objects & ~may_have_ambiguous_string, loose).otherwise(
                restored
            )

        return let(_parse_array(array), restore_elements)

    return transform(
        let(_mask_lossy_literals(as_column(text)), split_array), _unmask_lossy_literals
    )


def with_member(text: ColumnOrName, name: str, value: Column) -> Column:
    """Set the top-level member `name` of a serialized JSON object to the JSON text `value`."""
    text, key = as_column(text), json.dumps(name)
    member = concat(lit(f"{key}:"), value)

    def may_contain_member(text: Column) -> Column:
        return text.contains(name) | text.contains("\\")

    def replace_member(text: Column) -> Column:
        without_member = let(
            let(
                _mask_lossy_literals(text), lambda masked: _remove_member(masked, name)
            ),
            _unmask_lossy_literals,
        )
        return _append_member_to_padded(
            when(may_contain_member(text), without_member).otherwise(text), member
        )

    # A member previously set by this function comes last, so it can be stripped without parsing.
    stripped = regexp_replace(text, rf',{re.escape(key)}:"[^"\\]*"\}}\z', "}")
    can_append = text.endswith("}") & ~may_contain_member(text)
    return when(can_append, _append_member(text, member)).otherwise(
        let(stripped, replace_member)
    )


def json_type_of(value: Column) -> Column:
    """Return a variant's JSON type: `object`, `array`, `string`, `number`, `boolean` or `null`."""
    spark_type = schema_of_variant(value)
    return (
        when(spark_type == "STRING", "string")
        .when(_is_number(spark_type), "number")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.startswith("ARRAY"), "array")
        .otherwise("null")
    )


def json_type_of_text(text: ColumnOrName) -> Column:
    """Like `json_type_of`, for trimmed text that is known to be valid JSON."""
    first_char = substring(text, 1, 1)
    return (
        when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .otherwise("number")
    )


def has_value(value: Column) -> Column:
    """Return whether a variant field is present and not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def string_value(value: Column) -> Column:
    """Extract a JSON string from a variant; return null for other types."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def integer_value(value: Column, data_type: str = "bigint") -> Column:
    """Extract a JSON integer that fits `data_type` from a variant, or null. `41.0` is rejected."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def number_value(value: Column) -> Column:
    """Extract a JSON number from a variant as a double; return null for other types."""
    return when(_is_number(schema_of_variant(value)), value.try_cast("double"))


def time_value(value: Column) -> Column:
    """Parse a variant as an ISO timestamp (UTC by default) or epoch seconds; null if invalid."""
    from_epoch = let(
        integer_value(value),
        lambda seconds: when(
            seconds.between(*_EPOCH_RANGE), timestamp_seconds(seconds)
        ),
    )
    return coalesce(let(value.try_cast("string"), iso_time), from_epoch)


def _is_number(spark_type: Column) -> Column:
    return spark_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")


def _append_member(text: Column, member: Column) -> Column:
    """Insert `member` before the closing brace at the end of `text`."""
    separator = when(text.contains('"'), ",").otherwise("")
    return concat(without_last_byte(text), separator, member, lit("}"))


def _append_member_to_padded(text: Column, member: Column) -> Column:
    """Trim whitespace and apply `_append_member`; return null without a trailing closing brace."""
    return let(
        btrim(text, lit(_WHITE_SPACE)),
        lambda trimmed: when(trimmed.endswith("}"), _append_member(trimmed, member)),
    )


def _mask_lossy_literals(text: Column) -> Column:
    """Mask literals that a parse and serialize round trip would alter.

    These are floating-point numbers, which would be converted to doubles, and surrogate escapes
    like `\\ud83e`, which UTF-8 cannot encode when unpaired.
    """
    escaped = regexp_replace(
        text, r"\\u(?=[dD][89a-fA-F]\p{XDigit}{2})", rf"\\n{_SENTINEL}"
    )
    text = when(text.contains("\\u"), escaped).otherwise(text)
    return regexp_replace(text, _NEXT_FRACTION_PATTERN, f'$1"{_SENTINEL}$2"')


def _unmask_lossy_literals(text: Column) -> Column:
    numbers_unmasked = regexp_replace(text, f'"{_SENTINEL}([^"]*)"', "$1")
    unmasked = replace(numbers_unmasked, lit(f"n{_SENTINEL}"), lit("u"))
    return when(text.contains(_SENTINEL), unmasked).otherwise(text)


def _remove_member(text: Column, name: str) -> Column:
    members = zip_with(
        map_entries(from_json(text, "map<string, string>")),
        map_values(from_json(text, "map<string, variant>")),
        lambda entry, typed: when(
            entry["key"] != name,
            concat(
                to_json(entry["key"].cast("variant")),
                lit(":"),
                _restore_json_text(entry["value"], typed),
            ),
        ),
    )
    return concat(lit("{"), array_join(members, ","), lit("}"))


def _parse_array(text: ColumnOrName) -> Column:
    """Parse a JSON array as `array<string>`; strings are unquoted and null becomes SQL null."""
    with_sentinel = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',["{_SENTINEL}"]]}}'))
    return let(
        from_json(
            with_sentinel,
            f"{_SENTINEL} array<array<string>>, {_CORRUPT_RECORD_COLUMN} string",
            _STRICT_JSON_OPTIONS,
        ),
        lambda parsed: when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & (get(parsed[_SENTINEL], 1) == F.array(lit(_SENTINEL))),
            get(parsed[_SENTINEL], 0),
        ),
    )


def _restore_json_text(loose: Column, typed: Column) -> Column:
    """Restore quotes and nulls. Serializing the variant would sort keys and turn 41.0 into 41."""
    is_string = schema_of_variant(typed) == "STRING"
    return when(loose.isNull(), "null").when(is_string, to_json(typed)).otherwise(loose)
