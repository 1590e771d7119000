"""DuckDB reference SQL for the ``lakes`` queries, using plain window functions partitioned by city."""

from hazeline.plans.common_sql import format_each, events, finite_or_null

_READING_COLUMNS = "temperature, humidity, pressure, wind_speed, cloud, predicted_pm2_5"
_NUMERIC_COLUMNS = f"latitude, longitude, {_READING_COLUMNS}"
_GAUGE_AGGREGATES = """avg(temperature) AS avg_temp, avg(predicted_pm2_5) AS avg_pm2_5, avg(humidity) AS avg_humidity,
    avg(temp_volatility) AS avg_volatility"""
_PM25_BAND = "CASE WHEN avg_pm2_5 < 15 THEN 'green' WHEN avg_pm2_5 < 35 THEN 'amber' ELSE 'red' END AS pm2_5_band"
_MEMORY_STATE = "if(count(*) = 1, max(buffer_status), 'Mixed')"


def _events_with_volatility_sql(version: int) -> str:
    """Build a subquery that nulls non-finite values and adds a per-city row number (``place``) and volatility."""
    finite_columns = format_each(
        _READING_COLUMNS if version == 1 else _NUMERIC_COLUMNS,
        f"{finite_or_null('@')} AS @",
    )
    return f"""(
        SELECT *, if(city IS NULL, 0, coalesce(list_aggregate(frame, 'stddev_samp'), 0)) AS temp_volatility
        FROM (
            SELECT *, list(temperature) OVER (PARTITION BY city ORDER BY place ROWS 4 PRECEDING) AS frame
            FROM (
                SELECT * REPLACE ({finite_columns}),
                    row_number() OVER (PARTITION BY city ORDER BY event_time NULLS LAST, event_id) AS place
                FROM {events(version)}
            )
        )
    )"""


def _latest_per_city_sql(version: int) -> str:
    """Build a subquery that returns the latest non-null value of each column per city."""
    stored_columns = {
        1: _READING_COLUMNS,
        2: _NUMERIC_COLUMNS,
        3: f"{_NUMERIC_COLUMNS}, buffer_status",
    }[version]
    aggregates = format_each(
        f"event_time, {stored_columns}, temp_volatility",
        "arg_max(@, place) FILTER (@ IS NOT NULL) AS @",
    )
    return f"(SELECT city, {aggregates} FROM {_events_with_volatility_sql(version)} WHERE city IS NOT NULL GROUP BY city)"


def _lake_metrics_sql(version: int) -> str:
    return f"""(
        SELECT count(*) AS total_events, format('{{:,}}', count(*)) AS total_text, max(event_time) AS latest_time,
            coalesce(strftime(max(event_time), '%H:%M:%S'), 'N/A') AS latest_clock,
            count(*) FILTER (event_time >= newest - INTERVAL 60 SECONDS) AS events_last_minute
        FROM (SELECT event_time, max(event_time) OVER () AS newest FROM {events(version)})
    )"""


def _recent_anomalies_sql(version: int) -> str:
    return f"""(
        SELECT * FROM {_events_with_volatility_sql(version)}
        QUALIFY temp_volatility > 1 AND event_time >= max(event_time) OVER () - INTERVAL 2 MINUTES
    )"""


def _headline_sql(version: int, columns: str) -> str:
    memory_state = _MEMORY_STATE if version == 3 else "NULL"
    return f"""
    SELECT {columns}
    FROM {_lake_metrics_sql(version)}
    POSITIONAL JOIN (SELECT count(*) AS cities, {_GAUGE_AGGREGATES}, {memory_state} AS memory_state FROM {_latest_per_city_sql(version)})
    POSITIONAL JOIN (SELECT if(count(*) > 0, 'ANOMALY DETECTED', 'GOOD') AS status FROM {_recent_anomalies_sql(version)})
    WHERE total_events > 0
    """


def _per_selection_sql(aggregates: str) -> str:
    return f"""(
        SELECT city AS selection, false AS is_all, {aggregates} FROM {_latest_per_city_sql(3)} GROUP BY city
        UNION ALL SELECT 'All', true, {aggregates} FROM {_latest_per_city_sql(3)}
    )"""


SCAN_LAKE_FOLDER = f"SELECT event_id, city, event_time, {_NUMERIC_COLUMNS}, buffer_status FROM {_events_with_volatility_sql(3)}"

MERGE_LAKE_VERSIONS = f"""
SELECT DISTINCT lake_version, event_id, city, event_time, event_time::DATE AS event_date, {_NUMERIC_COLUMNS}, buffer_status
FROM ({" UNION ALL BY NAME ".join(f"SELECT {version} AS lake_version, * FROM {events(version)}" for version in (1, 2, 3))})
"""

COMPACT_REPLAYED_LAKE = f"""
SELECT event_date, sum(copies)::BIGINT AS stored_rows, count(*) AS kept_rows,
    count(*) FILTER (copies > 1) AS replayed_events, max(copies) AS most_copies
FROM (SELECT event_id, event_time::DATE AS event_date, count(*) AS copies FROM {events(3)} GROUP BY ALL)
GROUP BY event_date
"""

_THROUGHPUT_COLUMNS = "total_events, events_last_minute, latest_clock"
_MEAN_COLUMNS = "avg_temp, avg_pm2_5, avg_humidity"
ARCHIVE_OLD_LAKE_DAYS = f"""
SELECT event_time::DATE AS event_date, city, coalesce(event_time::DATE < DATE '2026-04-01', false) AS archived,
    count(*) AS events, {format_each("min, avg, max", f"@({finite_or_null('temperature')}) AS @_temp")},
    avg({finite_or_null("predicted_pm2_5")}) FILTER (NOT contains(buffer_status, 'Buffering')) AS avg_pm2_5
FROM {events(3)} GROUP BY ALL
"""

LIVE_BOARD_V1 = _headline_sql(1, f"{_THROUGHPUT_COLUMNS}, cities, {_MEAN_COLUMNS}")
LIVE_BOARD_V2 = _headline_sql(
    2, f"status, {_THROUGHPUT_COLUMNS}, {_MEAN_COLUMNS}, avg_volatility, {_PM25_BAND}"
)
LIVE_BOARD_V3 = _headline_sql(
    3, f"status, {_THROUGHPUT_COLUMNS}, {_MEAN_COLUMNS}, avg_volatility, memory_state"
)

ROLLING_VOLATILITY = f"""
SELECT event_id, city, event_time, temperature, temp_volatility, temp_volatility > 1 AS is_anomaly FROM {_events_with_volatility_sql(3)}
"""

RECENT_ANOMALY_STATUS = f"""
SELECT if(count(*) > 0, 'ANOMALY DETECTED', 'GOOD') AS status, coalesce(sum(anomalies), 0)::BIGINT AS anomalous_events,
    count(*) AS affected_count, coalesce(string_agg(city, ', ' ORDER BY earliest), '') AS affected_cities
FROM (
    SELECT city, count(*) AS anomalies, min((event_time, event_id)) AS earliest
    FROM {_recent_anomalies_sql(3)} GROUP BY city
)
"""

ANOMALY_EPISODES = f"""
WITH anomalies AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY city ORDER BY place) + INTERVAL 2 MINUTES AS is_new
    FROM {_events_with_volatility_sql(3)} WHERE temp_volatility > 1 AND event_time IS NOT NULL
)
SELECT city, min(event_time) AS alarm_start, max(event_time) + INTERVAL 2 MINUTES AS alarm_end,
    count(*) AS anomalous_events, max(temp_volatility) AS peak_volatility
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY city ORDER BY place) AS episode FROM anomalies)
GROUP BY city, episode
"""

WINDOW_VS_ROLLING_ANOMALIES = f"""
SELECT city, count(*) AS windows, count(*) FILTER (windowed AND rolling) AS both_flags,
    count(*) FILTER (windowed AND NOT rolling) AS window_only,
    count(*) FILTER (rolling AND NOT windowed) AS rolling_only
FROM (
    SELECT city, coalesce(stddev_samp(temperature) > 1, false) AS windowed, max(temp_volatility) > 1 AS rolling
    FROM {_events_with_volatility_sql(2)} WHERE city IS NOT NULL AND event_time IS NOT NULL
    GROUP BY city, time_bucket(INTERVAL 5 MINUTES, event_time)
)
GROUP BY city
"""

THROUGHPUT_TIMELINE = f"""
SELECT DISTINCT event_time, count(*) OVER (PARTITION BY event_time) AS events,
    count(*) OVER (ORDER BY event_time RANGE INTERVAL 60 SECONDS PRECEDING) AS events_last_minute,
    count(*) OVER (ORDER BY event_time) AS total_events
FROM {events(3)} WHERE event_time IS NOT NULL
"""

LAKE_TELEMETRY = " UNION ALL ".join(
    f"SELECT {version} AS lake_version, * FROM {_lake_metrics_sql(version)}"
    for version in (1, 2, 3)
)

LATEST_PER_CITY = f"SELECT * EXCLUDE (temp_volatility) FROM {_latest_per_city_sql(3)}"

CITY_GAUGES = f"SELECT *, avg_volatility - 0.5 AS volatility_delta, {_PM25_BAND} FROM {_per_selection_sql(_GAUGE_AGGREGATES)}"

_BUFFER_STATE_AGGREGATES = f"""count(*) AS cities, count(*) FILTER (contains(buffer_status, 'Buffering')) AS buffering_cities,
    {_MEMORY_STATE} AS memory_state"""

BUFFER_STATUS_SUMMARY = f"""
SELECT *, contains(memory_state, 'Buffering') AS is_buffering FROM {_per_selection_sql(_BUFFER_STATE_AGGREGATES)}
"""

LATEST_MAP_POINTS = f"""
SELECT city, latitude, longitude, temperature, predicted_pm2_5, temp_volatility, temp_volatility > 1 AS is_anomaly,
    buffer_status, if(temp_volatility > 1, 25, predicted_pm2_5 + 5) AS marker_size
FROM {_latest_per_city_sql(3)}
"""

LOOKUP_MAP_POINTS = f"""
SELECT city, coalesce(lat, 0) AS lat, coalesce(lon, 0) AS lon, temperature, predicted_pm2_5
FROM {_latest_per_city_sql(1)} LEFT JOIN city_coords USING (city)
"""

CITY_CHOICES = """
SELECT row_number() OVER (ORDER BY city) AS choice_no, city AS selection
FROM (SELECT DISTINCT city FROM lake_v3 WHERE city IS NOT NULL)
UNION ALL SELECT 0, 'All'
"""

SELECTED_CITY_EVENTS = f"""
SELECT event_id, city, event_time, temperature, humidity, predicted_pm2_5 FROM {events(2)}
WHERE city = (SELECT city FROM lake_v2 WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1)
"""

MOST_RECENT_EVENTS = f"""
SELECT row_number() OVER (ORDER BY event_time DESC NULLS LAST, event_id DESC)::INTEGER AS rank_no,
    event_id, event_time, city, temperature, humidity, predicted_pm2_5
FROM {events(1)} QUALIFY rank_no <= 5
"""

TREND_TAIL = f"""
SELECT row_number() OVER (ORDER BY event_time, event_id)::INTEGER AS point_no,
    event_id, city, event_time, predicted_pm2_5, temp_volatility
FROM (SELECT * FROM {_events_with_volatility_sql(2)} WHERE event_time IS NOT NULL ORDER BY event_time DESC, event_id DESC LIMIT 300)
"""

CITY_TREND_TAILS = f"""
SELECT city, row_number() OVER (PARTITION BY city ORDER BY event_time, event_id)::INTEGER AS point_no,
    event_id, event_time, predicted_pm2_5
FROM (
    SELECT * FROM {events(3)} WHERE city IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY event_time DESC, event_id DESC) <= 300
)
"""

PM25_BAND_COUNTS = f"""
SELECT city, event_time::DATE AS event_date, count(*) AS events,
    count(*) FILTER (predicted_pm2_5 < 15) AS green_events,
    count(*) FILTER (predicted_pm2_5 >= 15 AND predicted_pm2_5 < 35) AS amber_events,
    count(*) FILTER (predicted_pm2_5 >= 35) AS red_events
FROM {events(2)} WHERE city IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""
