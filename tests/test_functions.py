"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from hazeline.functions import labels, numbers, times
from tests.builders import table
from tests.support import collect_by_key


def assert_maps(spark, column_fn, sql_type: str, expected: dict) -> None:
    input_df = table(
        spark,
        {"no": "int", "value": sql_type},
        [{"value": value} for value in expected],
    )
    actual = collect_by_key(
        input_df.select("no", column_fn(F.col("value")).alias("result")), "no", "result"
    )
    assert {value: actual[i] for i, value in enumerate(expected)} == expected


def test_non_finite_values_become_null(spark):
    expected = {
        1.5: 1.5,
        -1e308: -1e308,
        math.nan: None,
        math.inf: None,
        -math.inf: None,
        None: None,
    }
    assert_maps(spark, numbers.finite, "double", expected)


def test_parses_decimal_strings(spark):
    valid = {
        "12": 12.0,
        " -1.5 ": -1.5,
        ".5": 0.5,
        "5.": 5.0,
        "+1E3": 1000.0,
        "1e308": 1e308,
    }
    invalid = dict.fromkeys(
        ("", "12d", "0x1p3", "1,5", "NaN", "Infinity", "1e999", "١٢", None)
    )
    assert_maps(spark, numbers.parse_decimal, "string", valid | invalid)


def test_bin_index_rounds_down(spark):
    assert_maps(
        spark,
        lambda value: numbers.bin_index(value, 10),
        "double",
        {-0.1: -1, 0.0: 0, 9.9: 0, 10.0: 1},
    )


def test_parses_iso_8601_timestamps(spark):
    valid = {
        "2026-04-01T10:00:00.123456+00:00": datetime(2026, 4, 1, 10, 0, 0, 123456),
        "2026-04-01T10:00:00.1234567Z": datetime(2026, 4, 1, 10, 0, 0, 123456),
        "2026-04-01T01:00:00+05:30": datetime(2026, 3, 31, 19, 30),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
    }
    malformed = (
        "",
        "2026",
        "2026-04-01",
        "2026-04-01 10:00:00",
        "2026-4-1T10:00:00",
        "2026-04-01T10:00:00Z\n",
    )
    out_of_range = (
        "2026-02-29T10:00:00",
        "2026-04-01T24:00:00",
        "2026-04-01T10:00:60",
        "2026-04-01T10:00:00+25:00",
    )
    assert_maps(
        spark,
        times.parse_instant,
        "string",
        valid | dict.fromkeys((*malformed, *out_of_range, None)),
    )


def test_parse_local_minute_is_unaffected_by_dst(spark):
    invalid = dict.fromkeys(
        (
            "2025-02-30 10:00",
            "2025-3-9 02:30",
            "2025-03-09 02:30:00",
            "2025-03-09T02:30",
        )
    )
    expected = {"2025-03-09 02:30": datetime(2025, 3, 9, 2, 30), **invalid}
    assert_maps(spark, times.parse_local_minute, "string", expected)


def test_formats_timestamps_in_utc(spark):
    whole_ts = datetime(2026, 4, 1, 0, 5)
    fractional_ts = datetime(1969, 12, 31, 23, 59, 59, 900)
    expected_iso = {
        whole_ts: "2026-04-01T00:05:00+00:00",
        fractional_ts: "1969-12-31T23:59:59.000900+00:00",
    }
    assert_maps(spark, times.iso_text, "timestamp", expected_iso)
    assert_maps(
        spark,
        times.clock_text,
        "timestamp",
        {whole_ts: "00:05:00", fractional_ts: "23:59:59", None: "N/A"},
    )
    assert_maps(
        spark,
        times.utc_date,
        "timestamp",
        {whole_ts: date(2026, 4, 1), fractional_ts: date(1969, 12, 31)},
    )


def test_shift_timestamp_adds_elapsed_time(spark):
    expected = {datetime(2026, 3, 8): datetime(2026, 3, 9)}
    assert_maps(
        spark,
        lambda timestamp: times.shift_timestamp(timestamp, timedelta(days=1)),
        "timestamp",
        expected,
    )


def test_air_quality_bands(spark):
    expected = {
        14.9: "green",
        15.0: "amber",
        34.9: "amber",
        35.0: "red",
        math.nan: "red",
        None: "red",
    }
    assert_maps(spark, labels.pm25_band, "double", expected)


def test_humidity_zone_upper_bounds_are_inclusive(spark):
    expected = {
        0.0: None,
        30.0: 1,
        30.1: 2,
        60.0: 2,
        85.0: 3,
        100.0: 4,
        101.0: None,
        math.nan: None,
    }
    assert_maps(spark, labels.humidity_zone_no, "double", expected)


def test_anomaly_threshold_is_exclusive(spark):
    assert_maps(
        spark, labels.is_anomalous, "double", {1.0: False, 1.01: True, None: False}
    )


def test_buffer_status(spark):
    expected = {
        1: "Buffering Sequence (1/10)",
        9: "Buffering Sequence (9/10)",
        10: "Active LSTM Drift Inference",
    }
    assert_maps(
        spark,
        lambda buffered_count: labels.buffer_status(buffered_count, 10),
        "int",
        expected,
    )
