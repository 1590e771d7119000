"""Five-minute tumbling window aggregations per city, for both batch and streaming DataFrames."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.labels import ANOMALY_VOLATILITY, is_anomalous
from hazeline.functions.times import to_interval_string, shift_timestamp
from hazeline.operators.ordering import event_order, first_value

WINDOW_LENGTH = timedelta(minutes=5)
ALLOWED_LATENESS = timedelta(minutes=10)

# A new stream's watermark starts at the Unix epoch and would drop earlier events, such as those from a reset clock.
# Event times are shifted forward by about this offset before windowing. It exceeds the span from year 1 to 1970.
_EVENT_TIME_OFFSET = timedelta(days=730_485)


def aggregate_windows(
    events: DataFrame,
    *aggregates: Column,
    keys: tuple[str, ...] = ("city",),
    window_length: timedelta = WINDOW_LENGTH,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Aggregate by key and UTC-aligned tumbling window of ``event_time``. Events with a null time are dropped.

    When streaming, a window accepts events until the latest event time is ``allowed_lateness`` past its end,
    after which its state is evicted.
    """
    aligned_offset = _EVENT_TIME_OFFSET // window_length * window_length
    events = events.withColumn("_clock", shift_timestamp("event_time", aligned_offset))
    if events.isStreaming:
        events = events.withWatermark("_clock", to_interval_string(allowed_lateness))
    summary = events.groupBy(
        F.window("_clock", to_interval_string(window_length)), *keys
    ).agg(*aggregates)
    bounds = (
        shift_timestamp(f"window.{bound}", -aligned_offset).alias(f"window_{bound}")
        for bound in ("start", "end")
    )
    return summary.select(*bounds, *summary.columns[1:])


def temperature_volatility() -> Column:
    """Return an aggregate for the sample standard deviation of temperature, or 0 with fewer than two values."""
    return F.coalesce(F.stddev_samp("temperature"), F.lit(0.0))


def window_averages(scored_events: DataFrame) -> DataFrame:
    """Compute mean temperature, mean predicted PM2.5 and event count per city and window."""
    return aggregate_windows(
        scored_events,
        F.avg("temperature").alias("avg_temp"),
        F.avg("predicted_pm2_5").alias("avg_pm2_5"),
        F.count("*").alias("events_processed"),
    )


def window_volatility(
    scored_events: DataFrame, threshold: float = ANOMALY_VOLATILITY
) -> DataFrame:
    """Compute window averages with the earliest coordinates, temperature volatility and an anomaly flag."""
    return aggregate_windows(
        scored_events,
        first_value("latitude", event_order()).alias("lat"),
        first_value("longitude", event_order()).alias("lon"),
        F.avg("temperature").alias("avg_temp"),
        temperature_volatility().alias("temp_volatility"),
        F.avg("predicted_pm2_5").alias("avg_pm2_5"),
        F.count("*").alias("events_processed"),
    ).withColumn("is_anomaly", is_anomalous("temp_volatility", threshold))


def window_temperatures(
    events: DataFrame, threshold: float = ANOMALY_VOLATILITY
) -> DataFrame:
    """Compute temperature statistics and the latest arrival time per city and window of unscored events."""
    return aggregate_windows(
        events.filter(F.col("temperature").isNotNull()),
        F.count("*").alias("events_processed"),
        F.avg("temperature").alias("avg_temp"),
        temperature_volatility().alias("temp_volatility"),
        F.max("arrived_at").alias("last_arrival"),
    ).withColumn("is_anomaly", is_anomalous("temp_volatility", threshold))
