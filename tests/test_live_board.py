"""Tests for the live dashboards and their operators, using inputs small enough to verify by hand."""

import pytest
from hazeline.operators import telemetry, volatility
from hazeline.sources.tables import read_table
from tests.builders import time_at, events, table
from tests.support import collect_by_key


@pytest.mark.parametrize(
    ("temperatures", "expected"),
    [
        (
            [1, 2, 4, 8, 16, 32, 64],
            [0, 0.70711, 1.52753, 3.09570, 6.09918, 12.19836, 24.39672],
        ),
        (
            [1, None, 3, None, None, None, None, 9],
            [0, 0, 1.41421, 1.41421, 1.41421, 0, 0, 0],
        ),
    ],
)
def test_volatility_uses_five_event_rolling_window(spark, temperatures, expected):
    volatility_df = volatility.with_volatility(
        events(spark, [{"temperature": value} for value in temperatures])
    )
    assert collect_by_key(
        volatility_df, "event_id", "temp_volatility"
    ) == pytest.approx(dict(enumerate(expected)), abs=1e-5)


def test_events_with_null_city_are_never_anomalous(spark):
    volatility_df = volatility.with_volatility(
        events(spark, [{"city": None, "temperature": value} for value in (0, 50)])
    )
    assert set(
        collect_by_key(
            volatility_df, "event_id", "temp_volatility", "is_anomaly"
        ).values()
    ) == {(0.0, False)}


def test_alarm_episodes_merge_anomalies_up_to_two_minutes_apart(spark):
    timestamps = [
        time_at(),
        time_at(minutes=1),
        time_at(minutes=3),
        time_at(minutes=5, microseconds=1),
    ]
    events_df = events(
        spark,
        [{"event_time": ts, "temperature": 10 * i} for i, ts in enumerate(timestamps)],
    )
    assert collect_by_key(
        volatility.alarm_episodes(events_df),
        "alarm_start",
        "alarm_end",
        "anomalous_events",
    ) == {
        timestamps[1]: (time_at(minutes=5), 2),
        timestamps[3]: (time_at(minutes=7, microseconds=1), 1),
    }


def test_alarm_summary_orders_cities_by_anomaly_time(spark):
    spike_times = {
        "Brook": time_at(minutes=58),
        "Arden": time_at(minutes=60),
        "Cole": time_at(minutes=58, microseconds=-1),
    }
    baseline_rows = [
        {"city": city, "event_time": time_at(), "temperature": 0}
        for city in spike_times
    ]
    events_df = events(
        spark,
        baseline_rows
        + [
            {"city": city, "event_time": ts, "temperature": 9}
            for city, ts in spike_times.items()
        ],
    )
    summary_df = volatility.alarm_summary(volatility.recent_anomalous_cities(events_df))
    assert collect_by_key(summary_df, "status", "affected_cities") == {
        "ANOMALY DETECTED": "Brook, Arden"
    }


def test_throughput_window_bounds_are_inclusive(spark):
    timestamps = [
        time_at(),
        time_at(),
        time_at(seconds=60),
        time_at(seconds=60, microseconds=1),
        None,
    ]
    throughput_df = telemetry.throughput_by_event_time(
        events(spark, [{"event_time": ts} for ts in timestamps])
    )
    actual = collect_by_key(
        throughput_df, "event_time", "events", "events_last_minute", "total_events"
    )
    assert actual == {
        timestamps[0]: (2, 2, 2),
        timestamps[2]: (1, 3, 3),
        timestamps[3]: (1, 2, 4),
    }


def test_late_event_is_dropped_only_after_watermark_closes_its_window(spark):
    schema = {
        "message_id": "bigint",
        "city": "string",
        "arrived_at": "timestamp",
        "event_time": "timestamp",
    }
    minute_offsets = {
        "same slot": (22, 0),
        "newest": (22, 22),
        "on the mark": (23, 12),
        "late": (23, 11),
        "dropped": (23, 9),
    }
    rows = [
        {
            "city": city,
            "arrived_at": time_at(minutes=arrival_minute),
            "event_time": time_at(minutes=event_minute),
        }
        for city, (arrival_minute, event_minute) in minute_offsets.items()
    ]
    actual = collect_by_key(
        telemetry.lateness_by_city(table(spark, schema, rows)),
        "city",
        "late_events",
        "dropped_events",
    )
    assert actual == {
        "same slot": (0, 0),
        "newest": (0, 0),
        "on the mark": (0, 0),
        "late": (1, 0),
        "dropped": (1, 1),
    }
