"""Operators that avoid sorting all rows of a key in a single task must match the results of a plain sort."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from hazeline.operators.ordering import last_rows_per_key, tail_rows, top_rows
from hazeline.operators.running import with_running_maxima, with_running_sums
from hazeline.operators.trailing import with_rolling_aggregates
from tests.builders import table
from tests.support import collect_by_key, collect_records, setting

SCHEMA = {"id": "bigint", "key": "string", "time": "bigint", "value": "bigint"}
ORDER_COLUMNS = ["time", "id"]


def make_skewed_rows(num_rows: int, num_timestamps: int) -> list[dict]:
    """Generate rows with about a third on one hot key and a sixth on null, over ``num_timestamps`` possible times."""
    rng = Random(num_timestamps)
    keys = ["busy"] * 20 + [None] * 10 + [f"quiet {i}" for i in range(30)]
    return [
        {
            "id": row_id,
            "key": rng.choice(keys),
            "time": rng.randrange(num_timestamps),
            "value": rng.randrange(-9, 99),
        }
        for row_id in rng.sample(range(num_rows), num_rows)
    ]


def sort_rows(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: (row["time"], row["id"]))


def group_ids_by_key(rows: list[dict]) -> list[list[int]]:
    groups = defaultdict(list)
    for row in sort_rows(rows):
        groups[row["key"]].append(row["id"])
    return list(groups.values())


@pytest.mark.parametrize(("length", "times"), [(2, 10**6), (5, 40), (11, 1)])
def test_window_frames_are_correct_across_block_boundaries(
    spark, small_blocks, length, times
):
    rows = make_skewed_rows(20_000, times)
    rolling_df = with_rolling_aggregates(
        table(spark, SCHEMA, rows),
        "key",
        ORDER_COLUMNS,
        length,
        {"frame": F.collect_list("id")},
    )
    expected_frames = (
        ids[max(0, end - length) : end]
        for ids in group_ids_by_key(rows)
        for end in range(1, len(ids) + 1)
    )
    assert collect_by_key(rolling_df, "id", "frame") == {
        frame[-1]: frame for frame in expected_frames
    }


def test_hot_key_with_identical_timestamps_is_spread_across_partitions(
    spark, small_blocks
):
    rolling_df = with_rolling_aggregates(
        table(spark, SCHEMA, make_skewed_rows(20_000, 1)),
        "key",
        ORDER_COLUMNS,
        5,
        {"sum": F.sum("value")},
    )
    rows = collect_records(rolling_df.withColumn("task", F.spark_partition_id()))
    partition_counts = Counter(row["task"] for row in rows if row["key"] == "busy")
    assert max(partition_counts.values()) < 0.3 * partition_counts.total()


def test_rolling_aggregates_count_tied_rows_separately(spark, small_blocks):
    duplicate_rows = [
        {"id": i // 500, "key": "busy", "time": 0, "value": i // 500}
        for i in range(2000)
    ]
    rolling_df = with_rolling_aggregates(
        table(spark, SCHEMA, duplicate_rows),
        "key",
        ORDER_COLUMNS,
        3,
        {"sum": F.sum("value")},
    )
    expected = [
        sum(row["value"] for row in duplicate_rows[max(0, end - 2) : end + 1])
        for end in range(len(duplicate_rows))
    ]
    assert sorted(row["sum"] for row in collect_records(rolling_df)) == expected


@pytest.mark.parametrize("count", [1, 5, 40])
def test_last_rows_per_key(spark, count):
    rows = make_skewed_rows(2000, 30)
    latest_df = last_rows_per_key(
        table(spark, SCHEMA, rows).repartition(6), ["key"], ORDER_COLUMNS, count
    )
    assert set(collect_by_key(latest_df, "id")) == {
        row_id for ids in group_ids_by_key(rows) for row_id in ids[-count:]
    }


@pytest.fixture
def unmerged_ranges(spark):
    """Disable AQE partition coalescing so that a small table keeps multiple range partitions."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.mark.parametrize(
    ("with_running", "combine"),
    [(with_running_sums, int.__add__), (with_running_maxima, max)],
)
def test_running_aggregates_accumulate_across_range_partitions(
    spark, unmerged_ranges, with_running, combine
):
    rows = make_skewed_rows(300, 20)
    running_df = with_running(
        table(spark, SCHEMA, rows), ORDER_COLUMNS, {"so_far": F.col("value")}
    )
    expected = zip(
        (row["id"] for row in sort_rows(rows)),
        accumulate((row["value"] for row in sort_rows(rows)), combine),
    )
    assert collect_by_key(running_df, "id", "so_far") == dict(expected)


def test_top_and_tail_rows_assign_row_numbers(spark):
    df = table(spark, SCHEMA, [{"time": time} for time in (5, None, 7, 5)])
    assert collect_by_key(
        top_rows(df, ORDER_COLUMNS, 9, descending=True), "rank_no", "id"
    ) == {1: 2, 2: 3, 3: 0, 4: 1}
    assert collect_by_key(tail_rows(df, ORDER_COLUMNS, 2), "point_no", "id") == {
        1: 3,
        2: 2,
    }
