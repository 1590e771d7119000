"""Queries on the global weather history: the full dashboard and its individual panels."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.jobs.history_board import (
    summarize_dashboard,
    build_history_dashboard,
    sample_with_outlier_flags,
)
from hazeline.models.isolation import OUTLIER_FEATURES, flag_outliers, outlier_grid
from hazeline.operators import climate, sketches, spatial
from hazeline.operators.distributions import QUARTILES
from hazeline.sources.history import read_history
from hazeline.sources.tables import read_table, stage_table, table_path
from hazeline.storage import new_folder_path


def _read_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_history")


def history_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full dashboard, parsing the raw CSV only once, and return its KPIs and rankings."""
    history = stage_table(read_history(spark, table_path(data_dir, "history_csv")))
    return summarize_dashboard(
        build_history_dashboard(history, new_folder_path(spark, "board"))
    )


def history_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, distinct country count, mean temperature and mean PM2.5."""
    return climate.compute_history_kpis(_read_history_table(spark, data_dir))


def hottest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the highest mean temperature."""
    return climate.rank_countries_by_temperature(
        _read_history_table(spark, data_dir), hottest=True
    )


def coldest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the lowest mean temperature."""
    return climate.rank_countries_by_temperature(
        _read_history_table(spark, data_dir), hottest=False
    )


def pm25_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen locations with the highest mean measured PM2.5."""
    return climate.most_polluted_locations(_read_history_table(spark, data_dir))


def top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most frequent weather conditions with their shares."""
    return climate.condition_shares(_read_history_table(spark, data_dir))


def humidity_zone_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean visibility for each of the four humidity zones."""
    return climate.visibility_by_humidity(_read_history_table(spark, data_dir))


def feels_like_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feels-like and actual temperature per one-degree bin and humidity zone."""
    return climate.feels_like_by_temperature(_read_history_table(spark, data_dir))


def wind_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a wind speed histogram with 40 equal-width bins."""
    return climate.wind_distribution(_read_history_table(spark, data_dir))


def uv_box_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact UV index box plot statistics for the ten countries with the most records."""
    return climate.uv_box_plots(_read_history_table(spark, data_dir))


def temperature_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reading counts and temperatures on a ten-degree latitude/longitude grid."""
    return spatial.density_grid(_read_history_table(spark, data_dir))


def temperature_heat_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the world map's smoothed, temperature-weighted density surface at one-degree resolution."""
    return spatial.heat_surface(_read_history_table(spark, data_dir))


def history_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 3,000 records for the scatter plots."""
    location_columns = ("country", "location_name", "latitude", "longitude")
    sample = climate.sample_scatter_records(_read_history_table(spark, data_dir))
    return sample.select(
        "row_id",
        *location_columns,
        "temperature_celsius",
        "feels_like_celsius",
        "humidity"
    )


def isolation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score records with an isolation forest on temperature, humidity and wind, flagging the most anomalous 2%."""
    return flag_outliers(_read_history_table(spark, data_dir)).select(
        "row_id", "is_complete", "score", "anomaly"
    )


def anomaly_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of outliers on a temperature/humidity grid."""
    return outlier_grid(_read_history_table(spark, data_dir))


def anomaly_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scatter sample with outlier flags from an isolation forest fitted on the full history."""
    flagged_sample = sample_with_outlier_flags(_read_history_table(spark, data_dir))
    return flagged_sample.select(
        "row_id", "location_name", *OUTLIER_FEATURES, "score", "anomaly"
    )


def approx_history_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of countries and locations, per month and overall."""
    return sketches.approximate_coverage(_read_history_table(spark, data_dir))


def approx_uv_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate UV index quartiles per country."""
    quartiles = sketches.approximate_quantiles(
        _read_history_table(spark, data_dir), "country", "uv_index", QUARTILES
    )
    return quartiles.withColumnsRenamed(
        {"count": "readings", **climate.UV_COLUMN_NAMES}
    )
