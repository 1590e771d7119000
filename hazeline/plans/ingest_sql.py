"""DuckDB reference SQL for the queries in ``ingest``."""

from hazeline.plans.common_sql import (
    CSV_FIELDS,
    CSV_RECORDS,
    USABLE_RESPONSES,
    format_each,
    parse_local_timestamp,
    parsed_messages,
    to_utc,
)

# The published fields. The serialized JSON is excluded because its whitespace and escaping may vary.
BASIC_OBSERVATIONS = f"""
SELECT response_id, city, temperature, humidity, pressure, wind_speed, cloud, weather, event_time
FROM {USABLE_RESPONSES}
"""

GEO_OBSERVATIONS = f"""
SELECT response_id, city, latitude, longitude, temperature, humidity, pressure, wind_speed, cloud, weather,
    event_time, month, hour
FROM {USABLE_RESPONSES} WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

COLLECTOR_HEALTH = f"""
SELECT city, count(*) AS calls, count(*) - count(http_status) AS timed_out,
    count(*) FILTER (http_status >= 400) AS refused, count(*) FILTER (http_status < 400) - count(weather) AS incomplete,
    count(weather) AS usable, max({to_utc("fetched_at")}) FILTER (weather IS NOT NULL) AS last_usable_at
FROM api_responses LEFT JOIN (SELECT response_id, weather FROM ({GEO_OBSERVATIONS})) USING (response_id)
GROUP BY city
"""

PARSE_BASIC_MESSAGES = f"""
SELECT message_id, city, temperature, humidity, whole_pressure AS pressure, wind_speed, whole_cloud AS cloud, weather,
    event_time
FROM {parsed_messages("basic_messages")}
"""

PARSE_GEO_MESSAGES = f"""
SELECT message_id, city, latitude, longitude, temperature, humidity, pressure, wind_speed, cloud, weather, event_time,
    month, hour
FROM {parsed_messages("geo_messages")}
"""


def _message_class_sql(required_fields: str) -> str:
    has_missing_field = format_each(
        required_fields.replace("whole_", ""), "(doc ->> '$.@') IS NULL", " OR "
    )
    return f"""CASE WHEN doc IS NULL THEN 'malformed' WHEN {has_missing_field} THEN 'incomplete'
        WHEN {format_each(required_fields, "@ IS NULL", " OR ")} THEN 'mistyped' ELSE 'usable' END"""


_REQUIRED_FIELDS = {
    1: "temperature, humidity, wind_speed, whole_pressure, whole_cloud",
    2: "temperature, humidity, wind_speed, whole_pressure, whole_cloud, latitude, longitude, month, hour",
    3: "temperature, humidity, wind_speed, pressure, cloud, latitude, longitude, month, hour",
}

MESSAGE_SCHEMA_LOSSES = " UNION ALL ".join(
    f"""
    SELECT '{topic}' AS topic, {version} AS schema_version, count(*) AS messages,
        {format_each("malformed, incomplete, mistyped, usable", "count(*) FILTER (kind = '@') AS @")}
    FROM (SELECT {_message_class_sql(required_fields)} AS kind FROM {parsed_messages(f"{topic}_messages")})
    """
    for topic in ("basic", "geo")
    for version, required_fields in _REQUIRED_FIELDS.items()
)

LATE_MESSAGE_AUDIT = f"""
WITH events AS (
    SELECT *, time_bucket(INTERVAL 15 SECONDS, arrived_at) AS slot
    FROM {parsed_messages("geo_messages")} WHERE event_time IS NOT NULL
), slots AS (
    SELECT slot, max(max(event_time)) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - INTERVAL 10 MINUTES AS watermark
    FROM events GROUP BY slot
)
SELECT city, count(*) AS events, count(*) FILTER (event_time < watermark) AS late_events,
    count(*) FILTER (time_bucket(INTERVAL 5 MINUTES, event_time) + INTERVAL 5 MINUTES <= watermark) AS dropped_events,
    max(epoch_us(arrived_at) - epoch_us(event_time)) AS max_delay_us
FROM events JOIN slots USING (slot) GROUP BY city
"""

LOAD_HISTORY_CSV = f"SELECT * FROM {CSV_RECORDS}"

INFER_HISTORY_SCHEMA = rf"""
WITH names AS (
    SELECT generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS raw_name
    FROM (SELECT fields FROM {CSV_FIELDS} WHERE line_no = 1 ORDER BY line_id LIMIT 1)
), cells AS (
    SELECT column_no, fields[column_no] AS text
    FROM (SELECT fields, unnest((SELECT list(column_no) FROM names)) AS column_no FROM {CSV_FIELDS} WHERE line_no > 1)
)
SELECT names.column_no, raw_name, translate(raw_name, '.-', '__') AS clean_name,
    CASE WHEN count(text) = 0 THEN 'string'
        WHEN bool_and(text SIMILAR TO '[+-]?\d+') AND count(TRY_CAST(text AS INTEGER)) = count(text) THEN 'int'
        WHEN bool_and(text SIMILAR TO '[+-]?\d+') AND count(TRY_CAST(text AS BIGINT)) = count(text) THEN 'bigint'
        WHEN count(TRY_CAST(text AS DOUBLE)) = count(text) THEN 'double'
        WHEN count({parse_local_timestamp("text")}) = count(text) THEN 'timestamp'
        ELSE 'string' END AS inferred_type,
    count(cells.column_no) - count(text) AS empty_values
FROM names LEFT JOIN cells ON names.column_no = cells.column_no GROUP BY names.column_no, raw_name
"""
