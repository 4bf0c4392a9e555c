"""Typed field extraction from JSON objects, with a fast path for the canonical layout.

Producers write nearly every record in a canonical layout: the same fields in the same order,
without extra whitespace or escapes. A single regex validates that layout, and the values are then
extracted by splitting on commas, which is about twice as fast as parsing. All other input falls
back to the strict parser. Both paths give the same result.
"""

import re
import string
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    map_entries,
    map_from_arrays,
    octet_length,
    regexp_extract,
    split,
    struct,
    substring,
    transform_values,
    try_variant_get,
    when,
)

from ingestlens.functions import strict_json
from ingestlens.functions.columns import let
from ingestlens.functions.times import utc_time


@dataclass(frozen=True)
class FieldType:
    """Rules for converting a JSON value to a typed column.

    The strict path parses the value as the Spark type `parsed_as` and passes it to `read`. The
    fast path requires a value of JSON type `kind` whose unquoted text matches the regex `usual`,
    and passes that text to `read_usual`.
    """

    parsed_as: str
    read: Callable[[Column], Column]
    kind: str
    usual: str
    read_usual: Callable[[Column], Column]

    @property
    def quote(self) -> str:
        return '"' if self.kind == "string" else ""


def _cast_to(data_type: str) -> Callable[[Column], Column]:
    return lambda text: text.cast(data_type)


def _integer(data_type: str, safe_digits: int) -> FieldType:
    return FieldType(
        "variant",
        lambda value: strict_json.integer_value(value, data_type),
        "number",
        rf"(?:[1-9]\d{{0,{safe_digits - 1}}}|0)",
        _cast_to(data_type),
    )


# Listed explicitly: Java regex uses a lookup table for characters but tests ranges one by one.
_PLAIN_CHARS = set(
    string.ascii_letters + string.digits + string.punctuation + " "
) - set('",\\')
_PLAIN_TEXT_PATTERN = f"[{re.escape(''.join(sorted(_PLAIN_CHARS)))}]*"
_DECIMAL_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?"
_WIRE_TIMESTAMP_PATTERN = r"[1-9]\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\.\d+"

# On a JSON type mismatch, TEXT returns the value's JSON text and the other types return null.
TEXT = FieldType(
    "string", _cast_to("string"), "string", _PLAIN_TEXT_PATTERN, _cast_to("string")
)
STRING = FieldType(
    "variant",
    strict_json.string_value,
    "string",
    _PLAIN_TEXT_PATTERN,
    _cast_to("string"),
)
INT = _integer("int", safe_digits=9)
BIGINT = _integer("bigint", safe_digits=18)
NUMBER = FieldType(
    "variant", strict_json.number_value, "number", _DECIMAL_PATTERN, _cast_to("double")
)
TIME = FieldType(
    "variant", strict_json.time_value, "string", _WIRE_TIMESTAMP_PATTERN, utc_time
)


@dataclass(frozen=True, eq=False)
class RecordSchema:
    """Schema of a JSON record, with `fields` in canonical order.

    A canonical record may omit trailing fields. In every method, `value` is a serialized record,
    either a string or UTF-8 bytes.
    """

    fields: Mapping[str, FieldType]

    def is_usual(self, value: Column) -> Column:
        """Check whether the record is canonical, which guarantees it is a single JSON object."""
        return value.cast("string").rlike(self._pattern(0, 0))

    def members(self, value: Column, field_names: Sequence[str]) -> Column:
        """Extract raw members like `"age":41`, from the first to the last of `field_names`.

        Members are in schema order. If the record is not canonical or lacks any of those fields,
        the result is an array containing one empty string.
        """
        matched_text = regexp_extract(
            value.cast("string"), self._pattern(*self._span(field_names)), 1
        )
        return split(matched_text, ",")

    def record(
        self, value: Column, members: Column, field_names: Sequence[str]
    ) -> Column:
        """Parse the named fields into a struct, using the record's `members` for the fast path.

        Returns null if the record is not a JSON object. A missing, null or invalid field becomes
        null without affecting the other fields.
        """

        def to_typed_struct(parsed: Column) -> Column:
            fields = (
                self.fields[name].read(parsed[name]).alias(name) for name in field_names
            )
            return when(parsed.isNotNull(), struct(*fields))

        ddl_fields = (f"`{name}` {self.fields[name].parsed_as}" for name in field_names)
        parsed = strict_json.parse_object(strict_json.decode_text(value), *ddl_fields)
        first_index, _ = self._span(field_names)
        fast_path = struct(
            *(
                self._cut_out(members, first_index, name).alias(name)
                for name in field_names
            )
        )
        return when(members[0] != "", fast_path).otherwise(let(parsed, to_typed_struct))

    def field_kinds(self, value: Column) -> Column:
        """List each top-level field's name (`key`) and JSON type (`value`), even if undeclared."""
        declared_types = map_from_arrays(
            lit(list(self.fields)), lit([field.kind for field in self.fields.values()])
        )
        parsed = strict_json.parse_value(strict_json.decode_text(value))
        inferred_types = transform_values(
            try_variant_get(parsed, "$", "map<string, variant>"),
            lambda _, field_value: strict_json.json_type_of(field_value),
        )
        is_complete = value.cast("string").rlike(
            self._pattern(*self._span(self.fields))
        )
        return when(is_complete, map_entries(declared_types)).otherwise(
            map_entries(inferred_types)
        )

    def _span(self, field_names: Iterable[str]) -> tuple[int, int]:
        indices = [list(self.fields).index(name) for name in field_names]
        return min(indices), max(indices)

    def _pattern(self, first_index: int, last_index: int) -> str:
        """Build a canonical-record regex that requires and captures this inclusive field range."""
        member_patterns = [
            f'"{re.escape(name)}":{field.quote}{field.usual}{field.quote}'
            for name, field in self.fields.items()
        ]
        prefix = "".join(f"{pattern}," for pattern in member_patterns[:first_index])
        capture_group = ",".join(member_patterns[first_index : last_index + 1])
        suffix = ""
        for pattern in reversed(member_patterns[last_index + 1 :]):
            suffix = f"(?:,{pattern}{suffix})?"
        return rf"\A\{{{prefix}({capture_group}){suffix}\}}\z"

    def _cut_out(self, members: Column, first_index: int, name: str) -> Column:
        field = self.fields[name]
        member = get(members, list(self.fields).index(name) - first_index).cast(
            "binary"
        )
        prefix_length = len(f'"{name}":{field.quote}')
        value_length = octet_length(member) - (prefix_length + len(field.quote))
        return field.read_usual(
            substring(member, prefix_length + 1, value_length).cast("string")
        )
