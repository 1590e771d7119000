"""DuckDB reference SQL for the ``streams`` queries that do not use a model, evaluated over the full log."""

from hazeline.plans.common_sql import (
    buffer_status,
    format_each,
    events,
    finite_or_null,
    parsed_messages,
)
from hazeline.plans.lakes_sql import LIVE_BOARD_V3

_GEO_MESSAGES = parsed_messages("geo_messages")
_NUMERIC_COLUMNS = (
    "latitude, longitude, temperature, humidity, pressure, wind_speed, cloud"
)
_WINDOW_START = "time_bucket(INTERVAL 5 MINUTES, event_time)"
_VOLATILITY = "coalesce(stddev_samp(temperature), 0)"


def _events_within_watermark_sql(table: str) -> str:
    """Build a subquery that drops late events, simulating the watermark of a log replayed in hourly batches."""
    return f"""(
        WITH events AS (
            SELECT *, date_trunc('hour', arrived_at) AS delivery_hour, {_WINDOW_START} AS window_start,
                {_WINDOW_START} + INTERVAL 5 MINUTES AS window_end
            FROM {parsed_messages(table)} WHERE event_time IS NOT NULL AND temperature IS NOT NULL
        ), deliveries AS (
            SELECT delivery_hour, max(max(event_time)) OVER earlier - INTERVAL 10 MINUTES AS watermark
            FROM events GROUP BY delivery_hour
            WINDOW earlier AS (ORDER BY delivery_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        )
        SELECT * FROM events JOIN deliveries USING (delivery_hour) WHERE watermark IS NULL OR window_end > watermark
    )"""


def _windowed_lake_sql(version: int, numeric_columns: str) -> str:
    return f"""(
        SELECT * REPLACE ({format_each(numeric_columns, finite_or_null("@") + " AS @")}), {_WINDOW_START} AS window_start,
            {_WINDOW_START} + INTERVAL 5 MINUTES AS window_end
        FROM {events(version)} WHERE event_time IS NOT NULL
    )"""


QUARANTINE_BAD_MESSAGES = f"""
SELECT message_id,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN (doc ->> ('$.' || bad_field)) IS NULL THEN 'missing' ELSE 'invalid' END
        AS reason,
    bad_field
FROM (
    SELECT *, CASE WHEN doc IS NULL THEN NULL
        WHEN json_type(doc, '$.city') IS DISTINCT FROM 'VARCHAR' THEN 'city'
        {format_each(_NUMERIC_COLUMNS, "WHEN @ IS NULL THEN '@'", " ")}
        WHEN json_type(doc, '$.weather') IS DISTINCT FROM 'VARCHAR' THEN 'weather'
        WHEN event_time IS NULL THEN 'timestamp' WHEN month IS NULL THEN 'month' WHEN hour IS NULL THEN 'hour'
    END AS bad_field
    FROM {_GEO_MESSAGES}
)
WHERE doc IS NULL OR bad_field IS NOT NULL
"""

# Expected output of ``stream_upgrade_basic_topic``. The payload is excluded because its whitespace is unspecified.
UPGRADED_MESSAGES = f"""
SELECT message_id, city, if(is_placed, latitude, lat) AS latitude, if(is_placed, longitude, lon) AS longitude,
    temperature, humidity, cut_pressure AS pressure, wind_speed, cut_cloud AS cloud, weather,
    doc ->> '$.timestamp' AS event_time, {format_each("month, hour", "@(sent.event_time)::INTEGER AS @")}
FROM (
    SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AS is_placed,
        {format_each("pressure, cloud", "TRY_CAST(trunc(@) AS INTEGER) AS cut_@")}
    FROM {parsed_messages("basic_messages")}
) sent LEFT JOIN city_coords USING (city)
WHERE {format_each("city, weather", "json_type(doc, '$.@') = 'VARCHAR'", " AND ")} AND (is_placed OR lat IS NOT NULL)
    AND {format_each("sent.event_time, temperature, humidity, cut_pressure, wind_speed, cut_cloud", "@ IS NOT NULL", " AND ")}
"""

STREAM_LAKE_RESTART = f"""
SELECT message_id, city, event_time, latitude, longitude, month, hour, temperature AS temperature_celsius, humidity,
    pressure, wind_speed, cloud
FROM {_GEO_MESSAGES} WHERE {format_each(f"{_NUMERIC_COLUMNS}, whole_pressure, whole_cloud, month, hour", "@ IS NOT NULL", " AND ")}
"""

STREAM_BUFFER_RESTART = f"""
SELECT city, count(*) AS events, least(count(*), 10)::INTEGER AS buffered,
    list(message_id ORDER BY age DESC) FILTER (age <= 10) AS message_ids,
    list(temperature ORDER BY age DESC) FILTER (age <= 10) AS temperatures, {buffer_status("count(*)")} AS buffer_status
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY city
        ORDER BY time_bucket(INTERVAL 15 SECONDS, arrived_at) DESC, event_time DESC NULLS FIRST, message_id DESC
    ) AS age
    FROM {_GEO_MESSAGES}
)
GROUP BY city
"""

STREAM_BUFFER_EXPIRY = f"""
WITH arrivals AS (
    SELECT *, arrived_at > lag(arrived_at) OVER (PARTITION BY city ORDER BY arrived_at, message_id)
        + INTERVAL 30 MINUTES AS after_pause
    FROM {_GEO_MESSAGES} WHERE city IS NOT NULL
), spells AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY city ORDER BY arrived_at, message_id) AS spell
    FROM arrivals
)
SELECT message_id, city, (count(*) OVER buffer)::INTEGER AS buffered,
    first_value(message_id) OVER buffer AS first_message_id
FROM spells WINDOW buffer AS (PARTITION BY city, spell ORDER BY arrived_at, message_id ROWS 9 PRECEDING)
"""

STREAM_LATEST_UPSERT = f"""
SELECT city, count(*) AS events, max(event_time) AS event_time,
    {format_each(_NUMERIC_COLUMNS, "last(@ ORDER BY event_time, message_id) FILTER (@ IS NOT NULL) AS @")}
FROM {_GEO_MESSAGES} WHERE city IS NOT NULL AND event_time IS NOT NULL GROUP BY city
"""

STREAM_VOLATILITY_ALERTS = f"""
SELECT message_id, city, arrived_at, temperature,
    list_aggregate(list(temperature) OVER last_five, 'stddev_samp') AS temp_volatility
FROM {_GEO_MESSAGES} WHERE city IS NOT NULL
WINDOW last_five AS (PARTITION BY city ORDER BY arrived_at, message_id ROWS 4 PRECEDING)
QUALIFY temp_volatility > 1
"""

STREAM_LIVE_BOARD = LIVE_BOARD_V3

STREAM_WINDOW_UPSERT = f"""
SELECT window_start, city, count(*) AS events_processed, avg(temperature) AS avg_temp,
    {_VOLATILITY} AS temp_volatility, {_VOLATILITY} > 1 AS is_anomaly
FROM {_events_within_watermark_sql("geo_messages")} GROUP BY window_start, city
"""

STREAM_WINDOW_CHANGES = f"""
SELECT delivery_hour, window_start, city, (sum(count(*)) OVER so_far)::BIGINT AS events_processed,
    sum(sum(temperature)) OVER so_far / sum(count(*)) OVER so_far AS avg_temp
FROM {_events_within_watermark_sql("basic_messages")} GROUP BY delivery_hour, window_start, city
WINDOW so_far AS (PARTITION BY window_start, city ORDER BY delivery_hour)
"""

STREAM_CLOSED_WINDOWS = f"""
SELECT window_start, window_end, city, count(*) AS events_processed, avg(temperature) AS avg_temp
FROM {_events_within_watermark_sql("basic_messages")} GROUP BY window_start, window_end, city
QUALIFY window_end <= max(max(event_time)) OVER () - INTERVAL 10 MINUTES
"""

STREAM_WINDOW_AVERAGES = f"""
SELECT window_start, window_end, city, avg(temperature) AS avg_temp, avg(predicted_pm2_5) AS avg_pm2_5,
    count(*) AS events_processed
FROM {_windowed_lake_sql(1, "temperature, predicted_pm2_5")} GROUP BY window_start, window_end, city
"""

STREAM_WINDOW_VOLATILITY = f"""
SELECT window_start, window_end, city,
    first(latitude ORDER BY event_time, event_id) FILTER (latitude IS NOT NULL) AS lat,
    first(longitude ORDER BY event_time, event_id) FILTER (longitude IS NOT NULL) AS lon,
    avg(temperature) AS avg_temp, {_VOLATILITY} AS temp_volatility, avg(predicted_pm2_5) AS avg_pm2_5,
    count(*) AS events_processed, {_VOLATILITY} > 1 AS is_anomaly
FROM {_windowed_lake_sql(2, "latitude, longitude, temperature, predicted_pm2_5")} GROUP BY window_start, window_end, city
"""
