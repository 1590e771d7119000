"""Tests for data lake merging and compaction."""

from datetime import date
from pathlib import Path

import pytest

from hazeline.jobs.lakes import compact_lake, merge_lakes
from hazeline.plans.lakes_sql import MERGE_LAKE_VERSIONS
from hazeline.sources.tables import create_local_table
from tests.support import collect_by_key, setting

DATE_PARTITION_DIRS = {"event_date=2026-03-31", "event_date=__HIVE_DEFAULT_PARTITION__"}


def list_subdirectories(path: Path) -> set[str]:
    return {entry.name for entry in path.iterdir() if entry.is_dir()}


@pytest.mark.parametrize("copies", [2, 150])
def test_compaction_splits_large_partition_into_multiple_files_regardless_of_duplicates(
    spark, tmp_path, copies
):
    lake_path = str(tmp_path / "lake")
    target_path = tmp_path / "compacted"
    rows = [
        (event_id, "2026-03-31T12:00:00Z")
        for event_id in [*range(1, 600), *[0] * copies]
    ] + [(600, None), (601, "junk")]
    create_local_table(
        spark, rows, {"event_id": "bigint", "event_time": "string"}
    ).write.parquet(lake_path)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        report_df = compact_lake(
            spark, lake_path, str(target_path), events_per_file=100
        )
    metrics = collect_by_key(
        report_df,
        "event_date",
        "stored_rows",
        "kept_rows",
        "replayed_events",
        "most_copies",
    )
    assert metrics == {
        date(2026, 3, 31): (599 + copies, 600, 1, copies),
        None: (2, 2, 0, 1),
    }
    dated_file_count, undated_file_count = (
        len(list((target_path / partition).glob("*.parquet")))
        for partition in sorted(DATE_PARTITION_DIRS)
    )
    assert (dated_file_count > 2, undated_file_count) == (True, 1)
