"""Decode and validate raw messages. Everything except ``summarize_schema_compatibility`` also supports streaming."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numbers import finite
from hazeline.functions.once import evaluate_once
from hazeline.functions.payloads import (
    get_parsed_fields,
    is_valid_object,
    unmark_json_string,
    parse_json_object,
    mark_json_strings,
)
from hazeline.functions.times import parse_instant
from hazeline.schemas import (
    LIVE_FEATURES,
    MESSAGE_V2_SCHEMA,
    MESSAGE_V3_SCHEMA,
    READINGS,
    Schema,
)

MESSAGE_CLASSES = ("malformed", "incomplete", "mistyped", "usable")

_FREE_TEXT_FIELDS = ("city", "weather")
# Matches the start of a non-string JSON value read as a string. Numbers that overflow a double are quoted.
_NON_STRING_JSON_PATTERN = r'^(?:[-\d\[{"]|true|false|NaN|Infinity)'


def decode(messages: DataFrame, schema: Schema) -> DataFrame:
    """Parse each ``payload`` and add the schema's fields as columns, without failing on invalid payloads.

    Missing, null or mistyped fields become null without affecting the others. Also adds ``is_object``
    (whether the payload is a single UTF-8 JSON object), ``given`` (whether each field had a non-null value
    of any type) and, if the schema has a ``timestamp``, its parsed value as ``event_time``.

    Most messages are parsed once. Only those that don't match the schema are parsed again, with all
    fields as strings, to distinguish a malformed payload from a mistyped field.
    """
    json_text = F.try_validate_utf8(F.col("payload").cast("string"))
    typed, untyped = F.col("_typed"), F.col("_loose")
    fallback_parse = parse_json_object(
        F.when(~is_valid_object(typed), mark_json_strings(json_text)),
        dict.fromkeys(schema, "string"),
    )
    presence_flags = (
        (typed[name].isNotNull() | untyped[name].isNotNull()).alias(name)
        for name in schema
    )
    parsed = (
        messages.drop(*schema)
        .select("*", evaluate_once(_typed=parse_json_object(json_text, schema)))
        .select("*", evaluate_once(_fits=is_valid_object(typed), _loose=fallback_parse))
        .withColumn("is_object", F.col("_fits") | is_valid_object(untyped))
        .withColumns(
            {
                "_typed": F.when(F.col("is_object"), get_parsed_fields(typed)),
                "_loose": get_parsed_fields(untyped),
            }
        )
        .withColumn("given", F.struct(*presence_flags))
    )

    values = {}
    for name, sql_type in schema.items():
        values[name] = finite(typed[name]) if sql_type == "double" else typed[name]
        if sql_type in ("double", "int"):
            # For duplicate JSON keys the last value must win, but the typed parse keeps the last correctly typed one.
            matches_last_value = ~untyped[name].startswith(" ") & (
                untyped[name].try_cast(sql_type) == typed[name]
            )
            values[name] = F.when(F.col("_fits") | matches_last_value, values[name])
    if "timestamp" in schema:
        values["event_time"] = parse_instant(typed["timestamp"])
    return parsed.select("*", evaluate_once(**values)).drop("_typed", "_fits", "_loose")


def decode_fields(messages: DataFrame, *field_names: str) -> DataFrame:
    """Decode only the named fields, using the lenient types of the v3 schema."""
    return decode(messages, {name: MESSAGE_V3_SCHEMA[name] for name in field_names})


def parse_typed_messages(messages: DataFrame, schema: Schema) -> DataFrame:
    """Return one row per message with its ID and the schema's fields, parsing ``timestamp`` as ``event_time``."""
    return decode(messages, schema).select("message_id", *event_columns(schema))


def event_columns(schema: Schema) -> list[str]:
    """Return the schema's output column names, with ``timestamp`` replaced by ``event_time``."""
    return ["event_time" if name == "timestamp" else name for name in schema]


def get_model_ready_events(messages: DataFrame, schema: Schema) -> DataFrame:
    """Return the messages that have every model feature in the schema, with readings cast to double."""
    features = [name for name in LIVE_FEATURES if name in schema]
    return (
        decode(
            messages, {name: schema[name] for name in ("city", "timestamp", *features)}
        )
        .select("message_id", "city", "event_time", *features)
        .dropna(subset=features)
        .withColumns({name: F.col(name).cast("double") for name in READINGS})
    )


def validate_messages(
    messages: DataFrame,
    schema: Schema = MESSAGE_V3_SCHEMA,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Decode messages and add a rejection ``reason``, which is null for valid messages.

    The reason is ``malformed``, ``missing`` or ``invalid``. For the last two, ``bad_field`` names the first
    field that failed validation. The ``optional`` fields are decoded but not validated.
    """
    first_error = F.coalesce(
        *(
            F.when(
                F.col(column).isNull(),
                F.struct(
                    F.lit(name).alias("field"), F.col("given")[name].alias("given")
                ),
            )
            for name, column in zip(schema, event_columns(schema))
            if name not in optional
        )
    )
    error = F.col("_fault")
    reason = (
        F.when(~F.col("is_object"), "malformed")
        .when(error["given"], "invalid")
        .when(~error["given"], "missing")
    )
    return (
        _nullify_non_string_values(decode(messages, schema))
        .select("*", evaluate_once(_fault=F.when(F.col("is_object"), first_error)))
        .withColumns({"reason": reason, "bad_field": error["field"]})
        .drop("_fault")
    )


def _nullify_non_string_values(decoded: DataFrame) -> DataFrame:
    """Set a free-text field to null if its JSON value was a number, boolean, array or object."""
    needs_reparse = reduce(
        or_, (F.col(name).rlike(_NON_STRING_JSON_PATTERN) for name in _FREE_TEXT_FIELDS)
    )
    marked_json = F.when(
        needs_reparse, mark_json_strings(F.col("payload").cast("string"))
    )
    reparse_expr = get_parsed_fields(
        parse_json_object(marked_json, dict.fromkeys(_FREE_TEXT_FIELDS, "string"))
    )
    reparsed = F.col("_sent")
    text_columns = {
        name: F.when(reparsed.isNull(), F.col(name)).otherwise(
            unmark_json_string(reparsed[name])
        )
        for name in _FREE_TEXT_FIELDS
    }
    return (
        decoded.select("*", evaluate_once(_sent=reparse_expr))
        .withColumns(text_columns)
        .drop("_sent")
    )


def _classify_message(required_fields: Sequence[str]) -> Column:
    return (
        F.when(~F.col("is_object"), "malformed")
        .when(
            reduce(or_, (~F.col("given")[name] for name in required_fields)),
            "incomplete",
        )
        .when(
            reduce(or_, (F.col(name).isNull() for name in required_fields)), "mistyped"
        )
        .otherwise("usable")
    )


def summarize_schema_compatibility(messages: DataFrame) -> DataFrame:
    """Count malformed, incomplete, mistyped and usable messages, with one row per schema version (1 to 3)."""
    strict_classified = decode(
        messages, {name: MESSAGE_V2_SCHEMA[name] for name in LIVE_FEATURES}
    ).select(
        "payload",
        _classify_message(READINGS).alias("v1"),
        _classify_message(LIVE_FEATURES).alias("v2"),
    )
    # Version 3 only relaxes types, so reparse just the messages that are mistyped under version 2.
    needs_reparse = F.col("v2") == "mistyped"
    classified = decode_fields(
        strict_classified.withColumn(
            "payload", F.when(needs_reparse, F.col("payload"))
        ),
        *LIVE_FEATURES,
    ).select(
        "v1",
        "v2",
        F.when(needs_reparse, _classify_message(LIVE_FEATURES))
        .otherwise(F.col("v2"))
        .alias("v3"),
    )
    version_counts = (
        F.struct(
            F.lit(version).alias("schema_version"),
            F.count("*").alias("messages"),
            *(
                F.count_if(F.col(f"v{version}") == name).alias(name)
                for name in MESSAGE_CLASSES
            ),
        )
        for version in (1, 2, 3)
    )
    return classified.agg(F.array(*version_counts).alias("versions")).select(
        F.inline("versions")
    )
