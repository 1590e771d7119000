"""Reports for the global history dashboard, each computed over the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.labels import HUMIDITY_ZONES, humidity_zone_no
from hazeline.functions.numbers import all_finite, finite, is_finite
from hazeline.operators.distributions import box_plots, histogram
from hazeline.operators.rankings import (
    collect_most_frequent_keys,
    top_keys_by_count,
    top_keys_by_mean,
)
from hazeline.operators.sampling import sample_rows
from hazeline.schemas import HISTORY_LABEL
from hazeline.sources.tables import create_local_table

UV_COLUMN_NAMES = {"min": "min_uv", "median": "median_uv", "max": "max_uv"}


def compute_history_kpis(history: DataFrame) -> DataFrame:
    """Return one row with record and country counts, and mean temperature and PM2.5 rounded to one decimal."""
    return history.agg(
        F.count("*").alias("total_records"),
        F.count_distinct("country").alias("countries"),
        F.bround(F.avg(finite("temperature_celsius")), 1).alias("avg_temp"),
        F.bround(F.avg(finite(HISTORY_LABEL)), 1).alias("avg_pm2_5"),
    )


def rank_countries_by_temperature(
    history: DataFrame, *, hottest: bool, limit: int = 10
) -> DataFrame:
    """Return the countries with the highest or lowest mean temperature."""
    ranking = top_keys_by_mean(
        history, "country", "temperature_celsius", limit, highest=hottest
    )
    return ranking.withColumnRenamed("mean", "avg_temp")


def most_polluted_locations(history: DataFrame, limit: int = 15) -> DataFrame:
    """Return the locations with the highest mean measured PM2.5."""
    return top_keys_by_mean(
        history, "location_name", HISTORY_LABEL, limit
    ).withColumnRenamed("mean", "avg_pm2_5")


def condition_shares(history: DataFrame, limit: int = 8) -> DataFrame:
    """Return the most frequent weather conditions, each with its share of their combined readings."""
    top_conditions = top_keys_by_count(history, "condition_text", limit)
    summary = top_conditions.agg(
        F.collect_list(F.struct(*top_conditions.columns)).alias("slices"),
        F.sum("readings").alias("total"),
    )
    share = (F.col("readings") / F.col("total")).alias("share")
    return summary.select(F.inline("slices"), "total").select(
        *top_conditions.columns, share
    )


def visibility_by_humidity(history: DataFrame) -> DataFrame:
    """Compute mean visibility per humidity zone, including zones with no readings."""
    zone_rows = [
        (zone_no, name) for zone_no, (_, _, name) in enumerate(HUMIDITY_ZONES, start=1)
    ]
    all_zones = create_local_table(
        history.sparkSession, zone_rows, {"zone_no": "int", "humidity_zone": "string"}
    )
    means = (
        history.filter(is_finite("visibility_km"))
        .groupBy(humidity_zone_no("humidity").alias("zone_no"))
        .agg(
            F.count("*").alias("readings"),
            F.avg("visibility_km").alias("avg_visibility_km"),
        )
    )
    return all_zones.join(F.broadcast(means), "zone_no", "left").fillna(0, ["readings"])


def feels_like_by_temperature(history: DataFrame) -> DataFrame:
    """Compare feels-like and actual temperature per one-degree bin and humidity zone."""
    actual = F.col("temperature_celsius")
    feels_like = F.col("feels_like_celsius")
    zone_no = humidity_zone_no("humidity")
    return (
        history.filter(all_finite([actual, feels_like]) & zone_no.isNotNull())
        .groupBy(F.floor(actual).alias("degree"), zone_no.alias("zone_no"))
        .agg(
            F.count("*").alias("readings"),
            F.avg(feels_like).alias("avg_feels_like"),
            F.count_if(feels_like > actual).alias("feels_warmer"),
            F.count_if(feels_like < actual).alias("feels_colder"),
        )
    )


def wind_distribution(history: DataFrame, num_bins: int = 40) -> DataFrame:
    """Compute a histogram of wind speeds."""
    return histogram(history, "wind_kph", num_bins)


def uv_box_plots(history: DataFrame, num_countries: int = 10) -> DataFrame:
    """Compute UV index box plot statistics for the countries with the most records."""
    top_countries = collect_most_frequent_keys(history, "country", num_countries)
    return box_plots(history, "country", "uv_index", top_countries).withColumnsRenamed(
        UV_COLUMN_NAMES
    )


def sample_scatter_records(history: DataFrame, sample_size: int = 3000) -> DataFrame:
    """Sample records for the scatter plots."""
    return sample_rows(history, "row_id", sample_size)
