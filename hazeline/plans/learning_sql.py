"""DuckDB reference SQL for the ``learning`` queries that do not use a model."""

from hazeline.plans.common_sql import COMPLETE_RECORDS, FEATURES, format_each, events

TRAINING_FRAME = f"""
SELECT row_id, latitude, longitude, month, hour, temperature_celsius, humidity, pressure_mb AS pressure,
    wind_kph AS wind_speed, cloud, label
FROM {COMPLETE_RECORDS}
"""

FIT_FEATURE_SCALER = f"""
SELECT unnest(range(1, 10))::INTEGER AS feature_no, unnest([{format_each(FEATURES, "'@'")}]) AS feature, readings,
    unnest(means) AS mean_value, unnest(scales) AS scale
FROM (
    SELECT count(*) AS readings, [{format_each(FEATURES, "avg(@)")}] AS means,
        [{format_each(FEATURES, "if(min(@) = max(@), 1, stddev_pop(@))")}] AS scales
    FROM {COMPLETE_RECORDS}
)
"""

_STANDARDIZE_TEMPLATE = "if(min(@) OVER () = max(@) OVER (), 0, (@ - avg(@) OVER ()) / stddev_pop(@) OVER ()) AS @"

SCALED_FEATURES = f"SELECT row_id, {format_each(FEATURES, _STANDARDIZE_TEMPLATE)}, label FROM {COMPLETE_RECORDS}"

TRAINING_SEQUENCES = f"""
SELECT row_id, location_name, list([{FEATURES}]) OVER earlier AS features, label AS target
FROM {COMPLETE_RECORDS} WHERE location_name IS NOT NULL
WINDOW earlier AS (PARTITION BY location_name ORDER BY local_time, row_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY len(features) = 10
"""

SEQUENCE_COUNTS = f"""
SELECT *, (sum(sequences) OVER ())::BIGINT AS total_sequences
FROM (
    SELECT location_name, count(*) AS records, count(label) AS complete_records,
        greatest(count(label) - 10, 0) AS sequences
    FROM weather_history LEFT JOIN (SELECT row_id, label FROM {COMPLETE_RECORDS}) USING (row_id)
    WHERE location_name IS NOT NULL GROUP BY location_name
)
"""

ROLLING_BUFFERS = f"""
SELECT event_id, city, (count(*) OVER buffer)::INTEGER AS buffered,
    list([
        latitude, longitude, month(event_time), hour(event_time), temperature, humidity, pressure, wind_speed, cloud
    ]) OVER buffer AS features
FROM {events(2)} WHERE city IS NOT NULL AND event_time IS NOT NULL
WINDOW buffer AS (PARTITION BY city ORDER BY event_time, event_id ROWS 9 PRECEDING)
"""

LIVE_FEATURE_SHIFT = f"""
WITH names (feature, live_name) AS (
    VALUES ('latitude', 'latitude'), ('longitude', 'longitude'), ('temperature_celsius', 'temperature'),
        ('humidity', 'humidity'), ('pressure_mb', 'pressure'), ('wind_kph', 'wind_speed'), ('cloud', 'cloud')
), live AS (
    SELECT live_name, reading FROM lake_v3
    UNPIVOT (reading FOR live_name IN (latitude, longitude, temperature, humidity, pressure, wind_speed, cloud))
    WHERE isfinite(reading)
)
SELECT live_name AS feature, mean_value AS train_mean, scale AS train_scale, count(reading) AS live_values,
    avg((reading - mean_value) / scale) AS scaled_mean,
    count(*) FILTER (abs((reading - mean_value) / scale) > 3) AS beyond_three
FROM ({FIT_FEATURE_SCALER}) JOIN names USING (feature) LEFT JOIN live USING (live_name)
GROUP BY live_name, mean_value, scale
"""
