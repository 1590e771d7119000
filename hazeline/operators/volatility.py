"""Rolling temperature volatility of lake events, and the alarms derived from it."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.labels import alarm_status, is_anomalous
from hazeline.functions.times import shift_timestamp, window_start_micros
from hazeline.operators.ordering import (
    SortOrder,
    event_order,
    last_rows_per_key,
    composite_sort_key,
)
from hazeline.operators.trailing import with_rolling_aggregates
from hazeline.operators.windows import aggregate_windows, temperature_volatility
from hazeline.sources.lake import FILE_ROW
from hazeline.storage import materialize

VOLATILITY_WINDOW_ROWS = 5
ALARM_DURATION = timedelta(minutes=2)

_CHART_COLUMNS = (
    "event_id",
    "city",
    "event_time",
    "temperature",
    "predicted_pm2_5",
    FILE_ROW,
)


def stored_event_order(events: DataFrame) -> list[Column]:
    """Return the event sort order, using ``FILE_ROW``, if present, to break ties between replayed duplicates."""
    return (
        [*event_order(), F.col(FILE_ROW)]
        if FILE_ROW in events.columns
        else event_order()
    )


def with_volatility(events: DataFrame, order: SortOrder | None = None) -> DataFrame:
    """Add ``temp_volatility`` and ``is_anomaly`` to every event.

    Volatility is the sample standard deviation of temperature over the current and four preceding events
    of the same city. It is 0 if the window has fewer than two temperatures or the city is null.
    """
    aggregates = {"temp_volatility": F.stddev_samp("temperature")}
    rolling_stats = with_rolling_aggregates(
        events,
        "city",
        order or stored_event_order(events),
        VOLATILITY_WINDOW_ROWS,
        aggregates,
    )
    volatility = F.coalesce(
        F.when(F.col("city").isNotNull(), F.col("temp_volatility")), F.lit(0.0)
    )
    return rolling_stats.withColumns(
        {"temp_volatility": volatility, "is_anomaly": is_anomalous(volatility)}
    )


def volatility_since(events: DataFrame, start_time: Column) -> DataFrame:
    """Return events at or after ``start_time`` with their volatility, keeping only the alarm and chart columns.

    Only four earlier events per city are shuffled, as lookback for the rolling window.
    """
    events = events.select(*(name for name in _CHART_COLUMNS if name in events.columns))
    lookback_events = last_rows_per_key(
        events.filter(F.col("event_time") < start_time),
        ["city"],
        event_order(),
        VOLATILITY_WINDOW_ROWS - 1,
    )
    recent_events = events.filter(F.col("event_time") >= start_time)
    combined_events = recent_events.withColumn("_wanted", F.lit(True)).unionByName(
        lookback_events.withColumn("_wanted", F.lit(False))
    )
    return (
        with_volatility(materialize(combined_events)).filter("_wanted").drop("_wanted")
    )


def anomalous_cities(flagged_events: DataFrame) -> DataFrame:
    """Return the anomaly count and the first anomaly's time and event ID for each city with anomalies."""
    return (
        flagged_events.filter("is_anomaly")
        .groupBy("city")
        .agg(
            F.count("*").alias("anomalous_events"),
            F.min("event_time").alias("first_time"),
            F.min_by("event_id", composite_sort_key(event_order())).alias(
                "first_event_id"
            ),
        )
    )


def alarm_start(events: DataFrame) -> Column:
    """Return the alarm window's start as a scalar subquery, based on the latest event time, not wall-clock time."""
    return events.agg(shift_timestamp(F.max("event_time"), -ALARM_DURATION)).scalar()


def recent_anomalous_cities(events: DataFrame) -> DataFrame:
    """Return the cities with anomalies in the lake's last two minutes of event time."""
    return anomalous_cities(volatility_since(events, alarm_start(events)))


def alarm_summary(city_anomalies: DataFrame) -> DataFrame:
    """Summarize ``anomalous_cities`` output in one row: alarm status, counts and cities ordered by first anomaly."""
    sorted_cities = F.sort_array(
        F.collect_list(F.struct("first_time", "first_event_id", "city"))
    )
    return city_anomalies.agg(
        alarm_status(F.count("*")).alias("status"),
        F.coalesce(F.sum("anomalous_events"), F.lit(0)).alias("anomalous_events"),
        F.count("*").alias("affected_count"),
        F.array_join(sorted_cities["city"], ", ").alias("affected_cities"),
    )


def alarm_episodes(events: DataFrame) -> DataFrame:
    """Sessionize anomalies into alarm episodes per city. Each anomaly keeps the alarm active for two minutes."""
    anomalies = with_volatility(events).filter(
        F.col("is_anomaly") & F.col("event_time").isNotNull()
    )
    # Anomalies in the same ALARM_DURATION bucket always belong to one episode. Pre-aggregating them limits the
    # per-city windows below to at most one row per two minutes, regardless of event volume.
    time_buckets = anomalies.groupBy(
        "city", window_start_micros("event_time", ALARM_DURATION).alias("slot")
    ).agg(
        F.min("event_time").alias("alarm_start"),
        shift_timestamp(F.max("event_time"), ALARM_DURATION).alias("alarm_end"),
        F.count("*").alias("anomalous_events"),
        F.max("temp_volatility").alias("peak_volatility"),
    )
    city_window = Window.partitionBy("city").orderBy("slot")
    return (
        time_buckets.withColumn(
            "after_pause", F.col("alarm_start") > F.lag("alarm_end").over(city_window)
        )
        .withColumn("episode", F.count_if("after_pause").over(city_window))
        .groupBy("city", "episode")
        .agg(
            F.min("alarm_start").alias("alarm_start"),
            F.max("alarm_end").alias("alarm_end"),
            F.sum("anomalous_events").alias("anomalous_events"),
            F.max("peak_volatility").alias("peak_volatility"),
        )
        .drop("episode")
    )


def compare_anomaly_flags(events: DataFrame) -> DataFrame:
    """Count each city's five-minute windows flagged by the windowed check only, the rolling check only, or both."""
    window_flags = aggregate_windows(
        with_volatility(events.filter(F.col("city").isNotNull())),
        is_anomalous(temperature_volatility()).alias("windowed"),
        F.bool_or("is_anomaly").alias("rolling"),
    )
    windowed = F.col("windowed")
    rolling = F.col("rolling")
    return window_flags.groupBy("city").agg(
        F.count("*").alias("windows"),
        F.count_if(windowed & rolling).alias("both_flags"),
        F.count_if(windowed & ~rolling).alias("window_only"),
        F.count_if(~windowed & rolling).alias("rolling_only"),
    )
