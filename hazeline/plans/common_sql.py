"""SQL fragments shared by the DuckDB reference queries. Timestamps are timezone-naive and represent UTC."""

FEATURES = "latitude, longitude, month, hour, temperature_celsius, humidity, pressure_mb, wind_kph, cloud"


def format_each(names: str, template: str, separator: str = ", ") -> str:
    """Substitute each comma-separated name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names.split(", "))


def finite_or_null(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_decimal(expr: str) -> str:
    """Build SQL that parses a decimal string as a finite double, or null if invalid."""
    pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'TRY_CAST({expr} AS DOUBLE)')} END"


def parse_iso_timestamp(expr: str) -> str:
    """Build SQL that parses an ISO-8601 string as a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return rf"""CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '{pattern}(Z|[+-]\d\d:\d\d)') THEN {to_utc(f"TRY_CAST({expr} AS TIMESTAMPTZ)")}
    END"""


def to_utc(expr: str) -> str:
    """Build SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({expr}))"


def parse_local_timestamp(expr: str) -> str:
    """Build SQL that parses a ``yyyy-MM-dd HH:mm`` string as a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime({expr}, '%Y-%m-%d %H:%M') END"


def buffer_status(event_count: str) -> str:
    """Build SQL for the status label of a buffer holding ``event_count`` events."""
    return f"if({event_count} < 10, 'Buffering Sequence (' || {event_count} || '/10)', 'Active LSTM Drift Inference')"


def parsed_messages(table: str) -> str:
    """Build a subquery that parses messages into typed columns. ``doc`` is null unless the payload is a JSON object."""
    double_template = f"""CASE WHEN json_type(doc, '$.@') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN {finite_or_null("TRY_CAST(doc ->> '$.@' AS DOUBLE)")} END"""
    integer_template = "CASE WHEN json_type(doc, '$.@') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> '$.@' AS INTEGER) END"
    return f"""(
        SELECT message_id, {to_utc("arrived_at")} AS arrived_at, doc, doc ->> '$.city' AS city,
            {format_each("latitude, longitude, temperature, humidity, pressure, wind_speed, cloud", f"{double_template} AS @")},
            {format_each("pressure, cloud", f"{integer_template} AS whole_@")}, {format_each("month, hour", f"{integer_template} AS @")},
            doc ->> '$.weather' AS weather, {parse_iso_timestamp("(doc ->> '$.timestamp')")} AS event_time
        FROM (
            SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text END AS doc
            FROM (SELECT *, try(decode(payload)) AS text FROM {table})
        )
    )"""


def events(version: int) -> str:
    """Build a subquery over a lake with ``event_time`` as a timestamp and numeric values unchanged."""
    event_time_expr = (
        parse_iso_timestamp("event_time") if version == 3 else to_utc("event_time")
    )
    return f"(SELECT * REPLACE ({event_time_expr} AS event_time) FROM lake_v{version})"


CSV_FIELDS = """(
    SELECT line_id, line_no, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM history_csv WHERE line_text <> ''
)"""

CSV_RECORDS = f"""(
    SELECT line_id, fields[1] AS country, fields[2] AS location_name, numbers[3] AS latitude, numbers[4] AS longitude,
        fields[5] AS last_updated, numbers[6] AS temperature_celsius, numbers[7] AS feels_like_celsius,
        numbers[8] AS humidity, numbers[9] AS pressure_mb, numbers[10] AS wind_kph, numbers[11] AS cloud,
        numbers[12] AS visibility_km, numbers[13] AS uv_index, fields[14] AS condition_text,
        numbers[15] AS air_quality_PM2_5, fields[16] AS sensor_kind
    FROM (SELECT *, list_transform(fields, lambda field: {parse_decimal("field")}) AS numbers FROM {CSV_FIELDS})
    WHERE line_no > 1
)"""

_RESPONSE_PATHS = {
    "latitude": "coord.lat",
    "longitude": "coord.lon",
    "temperature": "main.temp",
    "humidity": "main.humidity",
    "pressure": "main.pressure",
    "wind_speed": "wind.speed",
    "cloud": "clouds.all",
}

# API responses that produce a valid basic message. Those with coordinates also produce a geo message.
USABLE_RESPONSES = f"""(
    SELECT * REPLACE (trunc(pressure)::INTEGER AS pressure, trunc(cloud)::INTEGER AS cloud),
        replace(strftime(fetched, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_time,
        month(fetched)::INTEGER AS month, hour(fetched)::INTEGER AS hour
    FROM (
        SELECT response_id, city, {to_utc("fetched_at")} AS fetched, doc ->> '$.weather[0].main' AS weather,
            {", ".join(parse_decimal(f"(doc ->> '$.{path}')") + f" AS {name}" for name, path in _RESPONSE_PATHS.items())}
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_responses WHERE http_status < 400)
        WHERE json_type(doc, '$.weather[0].main') = 'VARCHAR'
    )
    WHERE {format_each("temperature, humidity, pressure, wind_speed, cloud", "@ IS NOT NULL", " AND ")}
)"""

_MEASUREMENT_COLUMNS = "latitude, longitude, temperature_celsius, humidity, pressure_mb, wind_kph, cloud, air_quality_pm2_5"

COMPLETE_RECORDS = f"""(
    SELECT * REPLACE (humidity::DOUBLE AS humidity, cloud::DOUBLE AS cloud),
        month(local_time)::INTEGER AS month, hour(local_time)::INTEGER AS hour, air_quality_pm2_5 AS label
    FROM (SELECT *, {parse_local_timestamp("last_updated")} AS local_time FROM weather_history)
    WHERE local_time IS NOT NULL AND {format_each(_MEASUREMENT_COLUMNS, "isfinite(@::DOUBLE)", " AND ")}
)"""
