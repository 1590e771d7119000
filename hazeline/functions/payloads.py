"""Strict parsing of payloads that must contain exactly one JSON object."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.schemas import Schema, to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "error",
}
# Randomized, like a multipart boundary, so that payloads can't spoof this field name.
_BOUNDARY = f"b{secrets.token_hex(8)}"


def parse_json_object(payload: Column, schema: Schema) -> Column:
    """Parse ``payload`` with ``schema``. Inspect the result with ``get_parsed_fields`` and ``is_valid_object``.

    ``from_json`` ignores trailing content after the first value. To detect it, the payload is wrapped in an array
    and followed by a sentinel, which is the second element only if the payload is exactly one value.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_BOUNDARY}":['), payload, F.lit(f',{{"{_BOUNDARY}":true}}]}}')
    )
    element_ddl = to_ddl({**schema, _BOUNDARY: "boolean"})
    return F.from_json(
        wrapped,
        f"{_BOUNDARY} array<struct<{element_ddl}>>, error string",
        _STRICT_JSON_OPTIONS,
    )


def get_parsed_fields(parsed: Column) -> Column:
    """Return the struct of fields that ``parse_json_object`` was able to parse."""
    return F.get(parsed[_BOUNDARY], 0)


def is_valid_object(parsed: Column) -> Column:
    """Return whether ``parse_json_object`` found exactly one complete object with no field type mismatches."""
    sentinel = F.get(parsed[_BOUNDARY], 1)[_BOUNDARY]
    return (
        get_parsed_fields(parsed).isNotNull()
        & sentinel.isNotNull()
        & parsed["error"].isNull()
    )


def mark_json_strings(payload: Column) -> Column:
    """Prepend a marker space to each JSON string that is a field value or the first element of an array.

    A field parsed as a string loses its quotes, so only this marker distinguishes ``"3"`` from ``3``. If the pattern
    matches a closing quote instead, the space is inserted between two tokens and has no effect.
    """
    return F.regexp_replace(payload, r'([:\[]\s*+")', "$1 ")


def unmark_json_string(value: Column) -> Column:
    """Strip the marker added by ``mark_json_strings``, returning null if the value was not a JSON string."""
    return F.when(value.startswith(" "), F.substr(value, F.lit(2)))
