"""Schemas for messages, lakes and history records, as ordered mappings from column name to SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

COORDINATES = ("latitude", "longitude")
TIME_FEATURES = ("month", "hour")
READINGS = ("temperature", "humidity", "pressure", "wind_speed", "cloud")
HISTORY_READINGS = (
    "temperature_celsius",
    "humidity",
    "pressure_mb",
    "wind_kph",
    "cloud",
)
HISTORY_LABEL = "air_quality_pm2_5"

# Live and history column names for the nine features, in the order the model expects.
LIVE_FEATURES = (*COORDINATES, *TIME_FEATURES, *READINGS)
HISTORY_FEATURES = (*COORDINATES, *TIME_FEATURES, *HISTORY_READINGS)

# Raw message envelope shared by all topics, whether backed by a broker or a directory.
ENVELOPE_SCHEMA: Schema = {
    "message_id": "bigint",
    "arrived_at": "timestamp",
    "payload": "binary",
}

# The JSON fields that each job version reads.
MESSAGE_V1_SCHEMA: Schema = {
    "city": "string",
    "temperature": "double",
    "humidity": "double",
    "pressure": "int",
    "wind_speed": "double",
    "cloud": "int",
    "weather": "string",
    "timestamp": "string",
}
MESSAGE_V2_SCHEMA: Schema = {
    "city": "string",
    "latitude": "double",
    "longitude": "double",
    **MESSAGE_V1_SCHEMA,
    "month": "int",
    "hour": "int",
}
MESSAGE_V3_SCHEMA: Schema = {
    **MESSAGE_V2_SCHEMA,
    "pressure": "double",
    "cloud": "double",
}

# Union of the columns across all lake versions. Version 1 has no coordinates, and only version 3
# has a buffer status.
LAKE_NUMERIC_COLUMNS = (*COORDINATES, *READINGS, "predicted_pm2_5")
LAKE_SCHEMA: Schema = {
    "event_id": "bigint",
    "city": "string",
    "event_time": "timestamp",
    **dict.fromkeys(LAKE_NUMERIC_COLUMNS, "double"),
    "buffer_status": "string",
}

# Columns of the history CSV files, in header order.
HISTORY_CSV_SCHEMA: Schema = {
    "country": "string",
    "location_name": "string",
    "latitude": "double",
    "longitude": "double",
    "last_updated": "string",
    "temperature_celsius": "double",
    "feels_like_celsius": "double",
    "humidity": "double",
    "pressure_mb": "double",
    "wind_kph": "double",
    "cloud": "double",
    "visibility_km": "double",
    "uv_index": "double",
    "condition_text": "string",
    "air_quality_PM2.5": "double",
    "sensor-kind": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers and parsers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
