"""Tests for reading history files and data lakes, and for output path validation. Corrupt files are synthetic."""

import math
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from hazeline.schemas import LAKE_SCHEMA
from hazeline.sources.lake import EVENT_INSTANT, read_lake, normalize_lake_schema
from hazeline.sources.tables import read_table, overwrite_table
from hazeline.storage import (
    materialize,
    new_folder_path,
    require_disjoint_paths,
    get_shared_folder,
)
from tests.builders import START_TIME, events, table
from tests.support import collect_by_key


def write_csv_file(folder, *lines: str) -> str:
    path = folder / "history.csv"
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def test_missing_or_unwritten_lake_reads_as_empty(spark, tmp_path):
    for path in (tmp_path / "missing", tmp_path):
        lake_df = read_lake(spark, str(path))
        assert lake_df.isEmpty()
        assert dict(lake_df.dtypes).items() >= LAKE_SCHEMA.items()


def test_read_lake_raises_on_corrupt_parquet(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_text("This is no Parquet file.")
    with pytest.raises(Py4JJavaError, match="not a Parquet file"):
        read_lake(spark, str(tmp_path))


def test_read_lake_generates_missing_ids_and_casts_string_columns(spark, tmp_path):
    schema = {
        "cloud": "int",
        "timestamp": "string",
        "temperature": "string",
        "humidity": "double",
    }
    rows = [
        {"timestamp": "2026-03-31T22:00:00Z", "temperature": "20.5", "humidity": 50.0},
        {"timestamp": "later", "temperature": "warm", "humidity": math.inf},
    ]
    table(spark, schema, rows).write.parquet(str(tmp_path / "lake"))
    lake_df = read_lake(spark, str(tmp_path / "lake"))
    assert len(collect_by_key(lake_df, "event_id")) == 2
    actual = collect_by_key(
        lake_df, "cloud", "event_time", "temperature", "humidity", "latitude"
    )
    assert actual == {
        0.0: (START_TIME, 20.5, 50.0, None),
        1.0: (None, None, None, None),
    }


def test_event_time_string_is_parsed_only_when_stored_timestamp_is_null(spark):
    schema = {"event_id": "bigint", "event_time": "string", EVENT_INSTANT: "timestamp"}
    rows = [
        {"event_time": "not read", EVENT_INSTANT: START_TIME},
        {"event_time": "2026-03-31T22:00:00Z"},
    ]
    assert collect_by_key(
        normalize_lake_schema(table(spark, schema, rows)), "event_id", "event_time"
    ) == {0: START_TIME, 1: START_TIME}


def test_overwrite_table_only_replaces_previous_output(spark, tmp_path):
    overwrite_table(events(spark, [{}, {}]), str(tmp_path))
    assert overwrite_table(events(spark, [{}]), str(tmp_path)).count() == 1

    (tmp_path / "notes.txt").write_text("Keep me.")
    with pytest.raises(ValueError, match="can't be replaced"):
        overwrite_table(events(spark, []), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize(
    "target", ["/data/lake", "file:/data/lake/", "/data/lake/new", "/data"]
)
def test_rejects_overlapping_input_and_output_paths(spark, target):
    require_disjoint_paths(spark, "/data/lake", "/data/lake2")
    with pytest.raises(ValueError, match="overlaps"):
        require_disjoint_paths(spark, "/data/lake", target)


def test_intermediate_results_are_stored_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialize(spark.range(3))
    assert new_folder_path(spark, "test").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
