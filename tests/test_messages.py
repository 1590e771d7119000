"""Tests for publishing, parsing and validating messages. The malformed payloads are synthetic."""

import json
import math

import pytest
from hazeline.operators.messages import (
    get_model_ready_events,
    summarize_schema_compatibility,
    parse_typed_messages,
    validate_messages,
)
from hazeline.schemas import MESSAGE_V1_SCHEMA, MESSAGE_V2_SCHEMA, MESSAGE_V3_SCHEMA
from hazeline.streaming.upgrade import upgrade_messages
from tests.builders import (
    VALID_FIELDS,
    RESPONSES_SCHEMA,
    START_TIME,
    time_at,
    make_response_body,
    make_messages,
    make_payload,
    table,
)
from tests.support import collect_by_key, collect_records


def responses(spark, rows):
    defaults = {
        "city": "Arden",
        "fetched_at": START_TIME,
        "http_status": 200,
        "body": make_response_body(),
    }
    return table(spark, RESPONSES_SCHEMA, [{**defaults, **row} for row in rows])


def test_malformed_or_non_object_payload_parses_to_all_nulls(spark):
    valid = make_payload()
    malformed = [
        None,
        b"",
        b"null",
        b"7",
        valid[:-1],
        valid + b"}",
        valid + valid,
        b"[%s]" % valid,
        valid.replace(b'"', b"'"),
    ]
    malformed.append(valid.replace(b"Arden", b"\xff\xfe"))
    parsed_rows = collect_records(
        parse_typed_messages(make_messages(spark, malformed), MESSAGE_V3_SCHEMA).drop(
            "message_id"
        )
    )
    assert [set(row.values()) for row in parsed_rows] == [{None}] * len(malformed)


def test_invalid_field_becomes_null_without_affecting_other_fields(spark):
    invalid_values = [
        "21.5",
        "NaN",
        True,
        [21.5],
        {"value": 21.5},
        None,
        math.nan,
        math.inf,
    ]
    parsed_df = parse_typed_messages(
        make_messages(
            spark, [make_payload(temperature=value) for value in invalid_values]
        ),
        MESSAGE_V3_SCHEMA,
    )
    assert set(
        collect_by_key(parsed_df, "message_id", "city", "temperature", "hour").values()
    ) == {("Arden", None, 22)}


def test_duplicate_json_key_uses_last_value(spark):
    payloads = [
        b'{"cloud": 1, "cloud": 2}',
        b'{"cloud": 1, "cloud": "x"}',
        b'{"cloud": "x", "cloud": 3}',
        b'{"Cloud": 4}',
    ]
    payloads += [
        b'{"cloud": 3, "cloud": "3"}',
        b'{"note": "a:", "cloud": "3", "cloud": 3}',
    ]
    parsed_df = parse_typed_messages(make_messages(spark, payloads), MESSAGE_V3_SCHEMA)
    assert collect_by_key(parsed_df, "message_id", "cloud") == {
        0: 2.0,
        1: None,
        2: 3.0,
        3: None,
        4: None,
        5: 3.0,
    }


def test_strings_are_unescaped_and_other_values_are_returned_as_json(spark):
    payloads = [
        make_payload(city='Zürich "A"'),
        b'\n {"extra": [{}],\n"city": "Z\xc3\xbcrich"} ',
        make_payload(city=[1, "a"]),
    ]
    parsed_df = parse_typed_messages(make_messages(spark, payloads), MESSAGE_V3_SCHEMA)
    assert collect_by_key(parsed_df, "message_id", "city") == {
        0: 'Zürich "A"',
        1: "Zürich",
        2: '[1,"a"]',
    }


def test_each_schema_version_keeps_messages_with_required_model_inputs(spark):
    messages_df = make_messages(
        spark,
        [
            make_payload("city", "timestamp"),
            make_payload("latitude"),
            make_payload(pressure=1013.0),
            b"{",
        ],
    )
    for schema, expected_ids in (
        (MESSAGE_V1_SCHEMA, {0, 1}),
        (MESSAGE_V2_SCHEMA, {0}),
        (MESSAGE_V3_SCHEMA, {0, 2}),
    ):
        assert (
            set(
                collect_by_key(
                    get_model_ready_events(messages_df, schema), "message_id"
                )
            )
            == expected_ids
        )

    counts = collect_by_key(
        summarize_schema_compatibility(messages_df),
        "schema_version",
        "malformed",
        "incomplete",
        "mistyped",
        "usable",
    )
    assert counts == {1: (1, 0, 1, 2), 2: (1, 1, 1, 1), 3: (1, 1, 0, 2)}


def test_validation_reports_first_failing_field(spark):
    expected = {
        make_payload(extra="x", humidity=140): (None, None),
        make_payload(city="12", weather="true"): (None, None),
        b"[]": ("malformed", None),
        make_payload(city=12): ("invalid", "city"),
        make_payload().replace(b'"Arden"', b"1e999"): ("invalid", "city"),
        make_payload(city='"Infinity"', extra={"nested": math.nan}, more=1): (
            None,
            None,
        ),
        make_payload(city="7 Hills", weather={"main": "Rain"}): ("invalid", "weather"),
        make_payload(city=None, cloud="x"): ("missing", "city"),
        make_payload("hour", cloud="40"): ("invalid", "cloud"),
        make_payload(latitude=math.nan): ("invalid", "latitude"),
        make_payload(timestamp="2026-02-30T10:00:00"): ("invalid", "timestamp"),
        make_payload(month=3.0): ("invalid", "month"),
        make_payload("hour"): ("missing", "hour"),
    }
    assert (
        collect_by_key(
            validate_messages(make_messages(spark, list(expected))),
            "payload",
            "reason",
            "bad_field",
        )
        == expected
    )


def test_basic_messages_are_upgraded_or_kept_with_rejection_reason(spark):
    def make_basic_payload(**overrides) -> bytes:
        return make_payload(
            *({"latitude", "longitude", "month", "hour"} - set(overrides)), **overrides
        )

    enriched_fields = VALID_FIELDS | {"latitude": 1.0, "longitude": 2.0}
    raw_fields = {
        "timestamp": "2026-03-31T22:00:00-03:00",
        "pressure": 1013.9,
        "cloud": -0.5,
    }
    cases = {
        make_basic_payload(latitude=5.0, longitude="6"): enriched_fields,
        make_payload(city="7: ", month="x"): VALID_FIELDS | {"city": "7: "},
        make_basic_payload(**raw_fields): enriched_fields
        | raw_fields
        | {"pressure": 1013, "cloud": 0, "month": 4, "hour": 1},
        make_basic_payload(city="arden"): ("unplaced", "city"),
        make_basic_payload(cloud=2**31): ("invalid", "cloud"),
        make_basic_payload(weather=3): ("invalid", "weather"),
        make_basic_payload()[:-1]: ("malformed", None),
    }
    schema = {"city": "string", "lat": "double", "lon": "double"}
    coordinates_df = table(
        spark, schema, [{"city": "Arden", "lat": 1.0, "lon": 2.0}] * 2
    )
    rows = collect_by_key(
        upgrade_messages(make_messages(spark, list(cases)), coordinates_df),
        "message_id",
    )
    for (payload, expected), (_, row) in zip(
        cases.items(), sorted(rows.items()), strict=True
    ):
        if isinstance(expected, dict):
            assert (row["reason"], repr(json.loads(row["payload"]))) == (
                None,
                repr(expected),
            )
        else:
            assert (row["reason"], row["bad_field"], row["payload"]) == (
                *expected,
                payload,
            )
