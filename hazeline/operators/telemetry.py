"""Operational metrics for the event stream: volume, freshness, throughput and lateness."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.times import (
    clock_text,
    to_micros,
    shift_timestamp,
    window_start_micros,
)
from hazeline.operators.running import with_running_maxima, with_running_sums
from hazeline.operators.windows import ALLOWED_LATENESS, WINDOW_LENGTH
from hazeline.storage import materialize

THROUGHPUT_WINDOW = timedelta(seconds=60)

# Messages that arrive in the same clock-aligned time slot are assumed to be in the same micro-batch.
ARRIVAL_INTERVAL = timedelta(seconds=15)

_MIN_TIME_SENTINEL = -(2**62)


def compute_lake_metrics(
    events: DataFrame, total_events: Column | None = None
) -> DataFrame:
    """Return one row with the total event count, the latest event time, and the count for the minute up to it.

    If ``total_events`` is provided, ``events`` only needs to cover that minute.
    """
    total_events = F.count("*") if total_events is None else total_events
    window_start = events.agg(
        shift_timestamp(F.max("event_time"), -THROUGHPUT_WINDOW)
    ).scalar()
    return events.select(
        "event_time", (F.col("event_time") >= window_start).alias("is_recent")
    ).agg(
        total_events.alias("total_events"),
        F.format_number(total_events, 0).alias("total_text"),
        F.max("event_time").alias("latest_time"),
        clock_text(F.max("event_time")).alias("latest_clock"),
        F.count_if("is_recent").alias("events_last_minute"),
    )


def throughput_by_event_time(events: DataFrame) -> DataFrame:
    """Compute the event count, trailing one-minute count (inclusive bounds) and cumulative count per event time.

    Events enter the window at their event time and expire just over a minute later, which reduces the
    sliding window to the difference of two running sums.
    """
    event_micros = F.col("at")
    count = F.col("count")
    zero = F.lit(0).cast("bigint")
    counts_by_time = events.groupBy(F.unix_micros("event_time").alias("at")).count()
    entry_delta = F.struct(event_micros, count.alias("events"), zero.alias("leaving"))
    expiry_delta = F.struct(
        (event_micros + to_micros(THROUGHPUT_WINDOW) + 1).alias("at"),
        zero.alias("events"),
        count.alias("leaving"),
    )
    deltas = counts_by_time.select(
        F.inline(F.when(event_micros.isNotNull(), F.array(entry_delta, expiry_delta)))
    )
    sums = {"total_events": F.col("events"), "total_left": F.col("leaving")}
    return (
        with_running_sums(deltas, ["at", "events"], sums)
        .filter(F.col("events") > 0)
        .select(
            F.timestamp_micros(event_micros).alias("event_time"),
            "events",
            (F.col("total_events") - F.col("total_left")).alias("events_last_minute"),
            "total_events",
        )
    )


def lateness_by_city(
    events: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Compute each city's maximum arrival delay and its counts of late and dropped events, from decoded messages.

    An arrival slot's watermark is the maximum event time of all earlier slots minus ``allowed_lateness``. An
    event is late if it precedes the watermark, and dropped if its window ends at or before the watermark.
    """
    arrivals = materialize(
        events.filter(F.col("event_time").isNotNull())
        .groupBy(
            window_start_micros("arrived_at", ARRIVAL_INTERVAL).alias("slot"),
            "city",
            "event_time",
        )
        .agg(
            F.count("*").alias("events"),
            F.max(F.unix_micros("arrived_at")).alias("last_arrival"),
        )
    )
    event_micros = F.unix_micros("event_time")
    watermark = F.col("newest_before") - to_micros(allowed_lateness)
    window_end = window_start_micros("event_time", WINDOW_LENGTH) + to_micros(
        WINDOW_LENGTH
    )
    return (
        arrivals.join(_max_event_time_before_slots(arrivals), "slot")
        .groupBy("city")
        .agg(
            F.sum("events").alias("events"),
            F.sum(F.when(event_micros < watermark, F.col("events")).otherwise(0)).alias(
                "late_events"
            ),
            F.sum(F.when(window_end <= watermark, F.col("events")).otherwise(0)).alias(
                "dropped_events"
            ),
            F.max(F.col("last_arrival") - event_micros).alias("max_delay_us"),
        )
    )


def _max_event_time_before_slots(arrivals: DataFrame) -> DataFrame:
    """For each arrival slot, return the maximum event time (in microseconds) across all earlier slots."""
    slot_maxima = arrivals.groupBy("slot").agg(
        F.max(F.unix_micros("event_time")).alias("newest")
    )
    # Emit a sentinel row before each slot's maximum, so the running maximum at that row excludes the slot itself.
    with_sentinels = slot_maxima.select(
        "slot", F.explode(F.array(F.lit(_MIN_TIME_SENTINEL), "newest")).alias("newest")
    )
    running_maxima = with_running_maxima(
        with_sentinels, ["slot", "newest"], {"newest_before": F.col("newest")}
    )
    return running_maxima.filter(F.col("newest") == _MIN_TIME_SENTINEL).select(
        "slot", "newest_before"
    )
