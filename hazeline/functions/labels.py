"""Thresholds and labels for classifying readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.numbers import as_column

# Anomaly threshold and baseline for temperature volatility (standard deviation in degrees Celsius).
ANOMALY_VOLATILITY = 1.0
BASELINE_VOLATILITY = 0.5

# Inclusive PM2.5 lower bounds (micrograms per cubic meter) of the amber and red air-quality bands.
AMBER_PM2_5 = 15
RED_PM2_5 = 35

# Map marker sizes: fixed for anomalous cities, base size plus PM2.5 for all others.
ANOMALY_MARKER_SIZE = 25.0
BASE_MARKER_SIZE = 5.0

# Humidity zones as (exclusive lower bound, inclusive upper bound, name).
HUMIDITY_ZONES = (
    (0, 30, "Dry (<30%)"),
    (30, 60, "Moderate (30-60%)"),
    (60, 85, "Humid (60-85%)"),
    (85, 100, "Very Humid (>85%)"),
)


def is_anomalous(volatility: Column | str, limit: float = ANOMALY_VOLATILITY) -> Column:
    """Return whether the volatility exceeds ``limit``, or false for null input."""
    return F.coalesce(as_column(volatility) > limit, F.lit(False))


def alarm_status(anomaly_count: Column | str) -> Column:
    """Return the dashboard status label for a count of recent anomalies."""
    return F.when(as_column(anomaly_count) > 0, "ANOMALY DETECTED").otherwise("GOOD")


def pm25_band(pm2_5: Column | str) -> Column:
    """Classify PM2.5 as ``green``, ``amber`` or ``red``. Missing values map to ``red``."""
    pm2_5 = as_column(pm2_5)
    return (
        F.when(pm2_5 < AMBER_PM2_5, "green")
        .when(pm2_5 < RED_PM2_5, "amber")
        .otherwise("red")
    )


def marker_size(is_anomaly: Column | str, pm2_5: Column | str) -> Column:
    """Return the size of a city's marker on the live map."""
    return F.when(as_column(is_anomaly), ANOMALY_MARKER_SIZE).otherwise(
        as_column(pm2_5) + BASE_MARKER_SIZE
    )


def humidity_zone_no(humidity: Column | str) -> Column:
    """Return the 1-based humidity zone number, or null if the value is outside all zones."""
    humidity = as_column(humidity)
    return F.coalesce(
        *(
            F.when((humidity > lower) & (humidity <= upper), zone_no)
            for zone_no, (lower, upper, _) in enumerate(HUMIDITY_ZONES, start=1)
        )
    )


def buffer_status(event_count: Column | str, capacity: int) -> Column:
    """Return the status label for a sequence buffer containing ``event_count`` out of ``capacity`` events."""
    event_count = as_column(event_count)
    buffering_label = F.concat(
        F.lit("Buffering Sequence ("),
        event_count.cast("string"),
        F.lit(f"/{capacity})"),
    )
    return F.when(event_count < capacity, buffering_label).otherwise(
        "Active LSTM Drift Inference"
    )


def is_buffering(status: Column | str) -> Column:
    """Return whether the status indicates that the buffer is not yet full."""
    return as_column(status).contains("Buffering")
