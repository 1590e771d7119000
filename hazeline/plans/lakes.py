"""Queries on the lakes of scored events: maintenance, the live dashboards and their individual panels."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.labels import is_buffering
from hazeline.jobs.archive import archive_old_days, compute_daily_stats
from hazeline.jobs.lakes import compact_lake, merge_lakes
from hazeline.jobs.live_board import refresh_basic_board, refresh_volatility_board
from hazeline.operators import snapshots, telemetry, trends, volatility
from hazeline.operators.rankings import collect_most_frequent_keys
from hazeline.operators.sketches import approximate_quantiles
from hazeline.schemas import LAKE_SCHEMA
from hazeline.sources.lake import (
    read_lake,
    read_raw_lake,
    normalize_lake_schema,
    with_event_date,
    write_partitioned_by_date,
)
from hazeline.sources.tables import read_table, table_path
from hazeline.storage import new_folder_path

_LAKE_VERSIONS = (1, 2, 3)
_THROUGHPUT_COLUMNS = ("total_events", "events_last_minute", "latest_clock")


def _lake_path(data_dir: str, version: int) -> str:
    return table_path(data_dir, f"lake_v{version}")


def _read_events(spark: SparkSession, data_dir: str, version: int) -> DataFrame:
    return read_lake(spark, _lake_path(data_dir, version))


def _read_unsanitized_events(
    spark: SparkSession, data_dir: str, version: int
) -> DataFrame:
    """Read typed events, preserving NaN and infinities for queries that display or classify raw values."""
    return normalize_lake_schema(read_raw_lake(spark, _lake_path(data_dir, version)))


def scan_lake_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the version 3 lake, replacing unparseable timestamps and non-finite numbers with null."""
    return _read_events(spark, data_dir, 3).select(*LAKE_SCHEMA)


def merge_lake_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the three lakes into one deduplicated, date-partitioned table and return it."""
    return merge_lakes(
        spark,
        {version: _lake_path(data_dir, version) for version in _LAKE_VERSIONS},
        new_folder_path(spark, "merged"),
    )


def compact_replayed_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the version 3 lake without replayed duplicates and report the number removed per day."""
    return compact_lake(
        spark, _lake_path(data_dir, 3), new_folder_path(spark, "compacted")
    )


def archive_old_lake_days(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 4, 1)
) -> DataFrame:
    """Archive old partitions in a copy of the version 3 lake; return daily city stats for archived and active data."""
    work_dir = new_folder_path(spark, "archive")
    lake_path = f"{work_dir}/lake"
    summaries_path = f"{work_dir}/summaries"
    write_partitioned_by_date(
        with_event_date(read_table(spark, data_dir, "lake_v3")), lake_path, "error"
    )
    archive_old_days(spark, lake_path, summaries_path, cutoff)
    return compute_daily_stats(spark, lake_path, summaries_path)


def live_board_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the version 1 dashboard for all cities and return its headline metrics."""
    coordinates = read_table(spark, data_dir, "city_coords")
    panels = refresh_basic_board(
        _read_events(spark, data_dir, 1), coordinates, new_folder_path(spark, "board")
    )
    return panels["headline"].select(
        *_THROUGHPUT_COLUMNS, "cities", "avg_temp", "avg_pm2_5", "avg_humidity"
    )


def live_board_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the version 2 dashboard for all cities and return its headline metrics."""
    panels = refresh_volatility_board(
        _read_events(spark, data_dir, 2), new_folder_path(spark, "board")
    )
    return panels["headline"].select(
        "status", *_THROUGHPUT_COLUMNS, *snapshots.GAUGES, "pm2_5_band"
    )


def live_board_v3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the version 3 dashboard for all cities and return its headline metrics."""
    panels = refresh_volatility_board(
        _read_events(spark, data_dir, 3), new_folder_path(spark, "board")
    )
    return panels["headline"].select(
        "status", *_THROUGHPUT_COLUMNS, *snapshots.GAUGES, "memory_state"
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return version 3 events with an anomaly flag and temperature volatility over a five-row window per city."""
    flagged_events = volatility.with_volatility(_read_events(spark, data_dir, 3))
    return flagged_events.select(
        "event_id", "city", "event_time", "temperature", "temp_volatility", "is_anomaly"
    )


def recent_anomaly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alarm status and affected cities for the last two minutes of the version 3 lake."""
    return volatility.alarm_summary(
        volatility.recent_anomalous_cities(_read_events(spark, data_dir, 3))
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alarm episodes for each city in the version 3 lake."""
    return volatility.alarm_episodes(_read_events(spark, data_dir, 3))


def window_vs_rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the windowed (streaming) and rolling (dashboard) anomaly flags per city in the version 2 lake."""
    return volatility.compare_anomaly_flags(_read_events(spark, data_dir, 2))


def throughput_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's throughput metrics as of each event time in the version 3 lake."""
    return telemetry.throughput_by_event_time(_read_events(spark, data_dir, 3))


def lake_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size, freshness and throughput metrics for each lake."""
    lake_metrics = (
        telemetry.compute_lake_metrics(_read_events(spark, data_dir, version)).select(
            F.lit(version).alias("lake_version"), "*"
        )
        for version in _LAKE_VERSIONS
    )
    return reduce(DataFrame.unionByName, lake_metrics)


def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of each column per city in the version 3 lake."""
    return snapshots.latest_values(
        snapshots.deciding_events(_read_events(spark, data_dir, 3), 1),
        snapshots.CITY_VALUES,
    )


def city_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version 3 dashboard's gauge values for each city selector option."""
    return snapshots.gauges_by_selection(_read_events(spark, data_dir, 3))


def buffer_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version 3 dashboard's buffer state for each city selector option."""
    return snapshots.buffer_states_by_selection(_read_events(spark, data_dir, 3))


def latest_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one map marker per city in the version 3 lake, using the coordinates from its events."""
    tooltip_columns = (
        "temperature",
        "predicted_pm2_5",
        "temp_volatility",
        "is_anomaly",
        "buffer_status",
    )
    city_states = snapshots.city_states(_read_events(spark, data_dir, 3))
    return city_states.select(
        "city", "latitude", "longitude", *tooltip_columns, "marker_size"
    )


def lookup_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one map marker per city in the version 1 lake, using the city coordinates lookup table."""
    value_columns = ("temperature", "predicted_pm2_5")
    latest_by_city = snapshots.latest_values(
        _read_events(spark, data_dir, 1), value_columns
    )
    map_points = snapshots.with_listed_coordinates(
        latest_by_city, read_table(spark, data_dir, "city_coords")
    )
    return map_points.select("city", "lat", "lon", *value_columns)


def city_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered options for the version 3 dashboard's city selector."""
    return snapshots.selector_choices(_read_events(spark, data_dir, 3))


def selected_city_events(
    spark: SparkSession, data_dir: str, selection: str | None = None
) -> DataFrame:
    """Return version 2 events for one city or ``All``. Defaults to the city with the most events."""
    events = _read_unsanitized_events(spark, data_dir, 2)
    if selection is None:
        city_filter = F.col("city").isin(collect_most_frequent_keys(events, "city", 1))
    else:
        city_filter = snapshots.is_selected(selection)
    output_columns = (
        "event_id",
        "city",
        "event_time",
        "temperature",
        "humidity",
        "predicted_pm2_5",
    )
    return events.filter(city_filter).select(*output_columns)


def most_recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest events in the version 1 lake."""
    return trends.newest_events(_read_unsanitized_events(spark, data_dir, 1))


def trend_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 300 events in the version 2 lake, with PM2.5 and volatility."""
    return trends.volatility_trend(_read_events(spark, data_dir, 2))


def city_trend_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 300 events per city in the version 3 lake."""
    return trends.trend_per_city(_read_unsanitized_events(spark, data_dir, 3))


def pm25_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count version 2 events in the green, amber and red air quality bands, per city and day."""
    return trends.daily_band_counts(_read_unsanitized_events(spark, data_dir, 2))


def approx_city_pm25_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50 and p95 of predicted PM2.5 per city, excluding placeholder zeros from buffering."""
    scored_events = _read_unsanitized_events(spark, data_dir, 3).filter(
        ~is_buffering("buffer_status")
    )
    quantiles = approximate_quantiles(
        scored_events, "city", "predicted_pm2_5", {"p50": 0.5, "p95": 0.95}
    )
    return quantiles.drop("min").withColumnsRenamed(
        {"count": "events", "max": "max_pm2_5"}
    )
