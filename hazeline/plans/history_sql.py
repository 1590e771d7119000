"""DuckDB reference SQL for the queries in ``history``."""

from hazeline.plans.common_sql import CSV_RECORDS, finite_or_null

_HUMIDITY_ZONES = """(VALUES (1, 'Dry (<30%)', 0, 30), (2, 'Moderate (30-60%)', 30, 60), (3, 'Humid (60-85%)', 60, 85),
    (4, 'Very Humid (>85%)', 85, 100)) AS zones (zone_no, humidity_zone, above, up_to)"""


def _ranking_sql(
    group_key: str, metric_expr: str, alias: str, direction: str, limit: int
) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY {metric_expr} {direction}, {group_key})::INTEGER AS rank_no, {group_key}, {metric_expr} AS {alias}
    FROM weather_history WHERE {group_key} IS NOT NULL GROUP BY {group_key} HAVING {metric_expr} IS NOT NULL
    QUALIFY rank_no <= {limit}
    """


_MEAN_TEMPERATURE = f"avg({finite_or_null('temperature_celsius')})"
_MEAN_PM2_5 = f"avg({finite_or_null('air_quality_pm2_5')})"

HISTORY_KPIS = f"""
SELECT count(*) AS total_records, count(DISTINCT country) AS countries,
    round_even({_MEAN_TEMPERATURE}, 1) AS avg_temp, round_even({_MEAN_PM2_5}, 1) AS avg_pm2_5
FROM weather_history
"""

HOTTEST_COUNTRIES = _ranking_sql("country", _MEAN_TEMPERATURE, "avg_temp", "DESC", 10)
COLDEST_COUNTRIES = _ranking_sql("country", _MEAN_TEMPERATURE, "avg_temp", "ASC", 10)
PM25_HOTSPOTS = _ranking_sql("location_name", _MEAN_PM2_5, "avg_pm2_5", "DESC", 15)

TOP_CONDITIONS = f"""
SELECT *, readings / sum(readings) OVER () AS share
FROM ({_ranking_sql("condition_text", "count(*)", "readings", "DESC", 8)})
"""

HUMIDITY_ZONE_VISIBILITY = f"""
SELECT zone_no, humidity_zone, count(visibility_km) AS readings, avg(visibility_km) AS avg_visibility_km
FROM {_HUMIDITY_ZONES} LEFT JOIN weather_history ON humidity > above AND humidity <= up_to AND isfinite(visibility_km)
GROUP BY zone_no, humidity_zone
"""

HISTORY_BOARD = f"""
WITH weather_history AS {CSV_RECORDS}
SELECT 'kpi' AS panel, unnest(['records', 'countries', 'avg_temp', 'avg_pm2_5']) AS label,
    unnest([total_records, countries, avg_temp, avg_pm2_5]) AS figure
FROM ({HISTORY_KPIS})
UNION ALL SELECT 'hottest', country, avg_temp FROM ({HOTTEST_COUNTRIES})
UNION ALL SELECT 'coldest', country, avg_temp FROM ({COLDEST_COUNTRIES})
UNION ALL SELECT 'pm2_5', location_name, avg_pm2_5 FROM ({PM25_HOTSPOTS})
UNION ALL SELECT 'conditions', condition_text, readings FROM ({TOP_CONDITIONS})
UNION ALL SELECT 'visibility', humidity_zone, avg_visibility_km FROM ({HUMIDITY_ZONE_VISIBILITY})
"""

FEELS_LIKE_PROFILE = f"""
SELECT floor(temperature_celsius)::BIGINT AS degree, zone_no, count(*) AS readings,
    avg(feels_like_celsius) AS avg_feels_like,
    count(*) FILTER (feels_like_celsius > temperature_celsius) AS feels_warmer,
    count(*) FILTER (feels_like_celsius < temperature_celsius) AS feels_colder
FROM {_HUMIDITY_ZONES} JOIN weather_history ON humidity > above AND humidity <= up_to
WHERE isfinite(temperature_celsius) AND isfinite(feels_like_celsius) GROUP BY degree, zone_no
"""

WIND_HISTOGRAM = """
WITH speeds AS (
    SELECT wind_kph, min(wind_kph) OVER () AS low, (max(wind_kph) OVER () - min(wind_kph) OVER ()) / 40 AS width
    FROM weather_history WHERE isfinite(wind_kph)
), bins AS (
    SELECT unnest(range(if(width = 0, 1, 40)))::INTEGER AS bin_no, low, width FROM (SELECT * FROM speeds LIMIT 1)
), counts AS (
    SELECT if(width = 0, 0, least(floor((wind_kph - low) / width), 39))::INTEGER AS bin_no, count(*) AS readings
    FROM speeds GROUP BY bin_no
)
SELECT bin_no, low + bin_no * width AS bin_start, low + (bin_no + 1) * width AS bin_end,
    coalesce(readings, 0) AS readings
FROM bins LEFT JOIN counts USING (bin_no)
"""

UV_BOX_BY_COUNTRY = f"""
WITH readings AS (
    SELECT country, {finite_or_null("uv_index")} AS uv FROM weather_history
    WHERE country IN (SELECT country FROM ({_ranking_sql("country", "count(*)", "records", "DESC", 10)}))
), boxes AS (
    SELECT country, quantile_cont(uv, 0.25) AS q1, quantile_cont(uv, 0.5) AS median_uv, quantile_cont(uv, 0.75) AS q3
    FROM readings GROUP BY country
)
SELECT country, count(uv) AS readings, min(uv) AS min_uv, q1, median_uv, q3, max(uv) AS max_uv,
    min(uv) FILTER (beyond <= 1e-9) AS whisker_low, max(uv) FILTER (beyond <= 1e-9) AS whisker_high,
    count(*) FILTER (beyond > 1e-9) AS outliers
FROM (SELECT *, greatest(q1 - uv, uv - q3) - 1.5 * (q3 - q1) AS beyond FROM readings JOIN boxes USING (country))
GROUP BY country, q1, median_uv, q3
"""

TEMPERATURE_DENSITY_GRID = """
SELECT floor(latitude / 10)::BIGINT AS lat_cell, floor(longitude / 10)::BIGINT AS lon_cell, count(*) AS readings,
    sum(temperature_celsius) AS sum_temp, avg(temperature_celsius) AS avg_temp
FROM weather_history WHERE isfinite(latitude) AND isfinite(longitude) AND isfinite(temperature_celsius)
GROUP BY lat_cell, lon_cell
"""
