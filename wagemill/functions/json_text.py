"""Strict parsing and serialization of JSON objects in string columns.

Spark's JSON parser is permissive by default: it accepts single quotes and unquoted ``NaN``, and
ignores anything after the first value. A message is valid here only if it is exactly one
standard JSON object.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    json_object_keys,
    lit,
    map_keys,
    octet_length,
    regexp_replace,
    struct,
    substring,
    to_json,
    when,
)

from wagemill.schemas import TEXT, schema

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def encode_object(columns: Sequence[str]) -> Column:
    """Serialize the given columns as a JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def decode_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given top-level fields into a struct of strings. Check it with ``is_valid_object``.

    ``2024`` and ``"2024"`` parse to the same string. For duplicate keys, the last value is used.
    """
    json_schema = schema(**dict.fromkeys([*field_names, _CORRUPT_RECORD_COLUMN], TEXT))
    return from_json(_reject_trailing_content(text), json_schema, _STRICT_JSON_OPTIONS)


def is_valid_object(decoded: Column) -> Column:
    """Return whether a ``decode_object`` result came from a valid JSON object."""
    return decoded.isNotNull() & decoded[_CORRUPT_RECORD_COLUMN].isNull()


def get_object_keys(text: Column) -> Column:
    """Return the top-level keys in order, including duplicates, or null for an invalid object."""
    return map_keys(
        from_json(
            _reject_trailing_content(text), "map<string,string>", _STRICT_JSON_OPTIONS
        )
    )


def quote_numeric_values(text: Column, field_names: Sequence[str]) -> Column:
    """Quote the numeric values of the given fields so that Spark does not reformat them.

    Other numbers are truncated if they are too long for Spark's parser. Neither step makes
    invalid JSON valid, and input with only quoted numbers or short integers skips both.
    """
    key_pattern = rf'[{{,]\s*+"(?:{"|".join(map(re.escape, field_names))})"\s*+:\s*+'
    quoted = regexp_replace(text, f"({key_pattern})({_NUMBER_PATTERN})", '$1"$2"')
    long_number_pattern = (
        rf'\G((?:{_STRING_PATTERN}|[^"\d]++|\d{{1,300}}+(?!\d))*+\d\d)\d++'
    )
    return (
        when(
            octet_length(text) > 1000, regexp_replace(quoted, long_number_pattern, "$1")
        )
        .when(text.rlike(r":\s*+(?:-0|-?\d++[.eE])"), quoted)
        .otherwise(text)
    )


def _reject_trailing_content(text: Column) -> Column:
    """Return ``text``, or null if anything but whitespace follows its first JSON value.

    A fast path covers nearly all rows: if the only closing brace is the last byte, nothing can
    follow the object. Other input is wrapped in an array and in an object, because trailing
    content can parse as part of one wrapper but not both.
    """
    all_but_last_byte = substring(text.cast("binary"), 1, octet_length(text) - 1)
    ends_at_first_closing_brace = text.endswith("}") & ~all_but_last_byte.cast(
        TEXT
    ).contains("}")
    is_valid_in_array = json_array_length(concat(lit("["), text, lit("]"))) == 1
    is_valid_in_object = json_object_keys(
        concat(lit('{"":'), text, lit("}"))
    ).isNotNull()
    return when(
        ends_at_first_closing_brace | (is_valid_in_array & is_valid_in_object), text
    )
