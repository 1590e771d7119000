"""Builders for small synthetic test inputs. Datetimes are naive and interpreted as UTC."""

import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazeline.schemas import (
    ENVELOPE_SCHEMA,
    HISTORY_CSV_SCHEMA,
    HISTORY_LABEL,
    LAKE_SCHEMA,
    Schema,
)
from hazeline.sources.tables import create_local_table

START_TIME = datetime(2026, 3, 31, 22)

RESPONSES_SCHEMA = {
    "response_id": "bigint",
    "city": "string",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}
HISTORY_SCHEMA = {
    "row_id": "bigint",
    **dict(list(HISTORY_CSV_SCHEMA.items())[:-2]),
    "humidity": "int",
    "cloud": "int",
    HISTORY_LABEL: "double",
}

VALID_FIELDS = {
    "city": "Arden",
    "latitude": 10.5,
    "longitude": -20.25,
    "temperature": 21.5,
    "humidity": 60.0,
    "pressure": 1013,
    "wind_speed": 3.5,
    "cloud": 40,
    "weather": "Rain",
    "timestamp": "2026-03-31T22:00:00+00:00",
    "month": 3,
    "hour": 22,
}
VALID_BODY = {
    "coord": {"lat": 10.5, "lon": -20.25},
    "main": {"temp": 21.5, "humidity": 60, "pressure": 1013},
    "wind": {"speed": 3.5},
    "clouds": {"all": 40},
    "weather": [{"main": "Rain"}],
}


def time_at(**offset: float) -> datetime:
    """Return ``START_TIME`` plus the given offset."""
    return START_TIME + timedelta(**offset)


def make_payload(*omitted_fields: str, **changes) -> bytes:
    """Build a geo payload from valid defaults, omitting or overriding fields. ``timestamp`` may be a datetime."""
    fields = {
        name: value
        for name, value in {**VALID_FIELDS, **changes}.items()
        if name not in omitted_fields
    }
    return json.dumps(fields, default=datetime.isoformat).encode()


def make_response_body(*omitted_fields: str, **changes) -> str:
    """Build a response body from valid defaults, omitting or overriding top-level fields."""
    return json.dumps(
        {
            name: value
            for name, value in {**VALID_BODY, **changes}.items()
            if name not in omitted_fields
        }
    )


def table(spark: SparkSession, schema: Schema, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the given schema. The first column defaults to the row index and all others to null."""
    indexed_rows = (
        {next(iter(schema)): index, **row} for index, row in enumerate(rows)
    )
    return create_local_table(
        spark, [[row.get(name) for name in schema] for row in indexed_rows], schema
    )


def make_messages(
    spark: SparkSession,
    payloads: list[bytes | None],
    first_id: int = 0,
    arrived_at=START_TIME,
) -> DataFrame:
    """Wrap payloads in messages with sequential IDs and the same arrival time."""
    return create_local_table(
        spark,
        [
            (first_id + index, arrived_at, payload)
            for index, payload in enumerate(payloads)
        ],
        ENVELOPE_SCHEMA,
    )


def events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build lake events, by default for a single city and one second apart."""
    return table(
        spark,
        LAKE_SCHEMA,
        [
            {"city": "Arden", "event_time": time_at(seconds=index), **row}
            for index, row in enumerate(rows)
        ],
    )


def history(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a DataFrame of history records."""
    return table(spark, HISTORY_SCHEMA, rows)
