"""Lake maintenance jobs: merge, compaction and rescoring. No job modifies its source lake."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.models.network import SequenceNetwork, score_buffers
from hazeline.models.trees import load_model, score_events
from hazeline.operators.features import with_time_features
from hazeline.operators.sequences import lake_buffers
from hazeline.schemas import LAKE_SCHEMA
from hazeline.session import ensure_parallelism
from hazeline.sources.lake import (
    FILE_ROW,
    read_raw_lake,
    normalize_lake_schema,
    with_event_date,
    write_partitioned_by_date,
    write_partitioned_without_shuffle,
)
from hazeline.sources.tables import read_output, overwrite_table, stage_table
from hazeline.storage import exists, require_disjoint_paths, require_safe_to_overwrite

MERGED_LAKE_SCHEMA = {
    "lake_version": "int",
    "event_id": "bigint",
    "city": "string",
    "event_time": "timestamp",
    "event_date": "date",
    **LAKE_SCHEMA,
}
_MERGE_KEY = ["lake_version", "event_id"]
# Targets a Parquet file size of about 100 MB.
EVENTS_PER_FILE = 2_000_000


def find_unmerged_events(
    spark: SparkSession, lake_paths: Mapping[int, str], table_path: str
) -> DataFrame:
    """Return the deduplicated events missing from the merged table. ``lake_paths`` is keyed by lake version.

    Duplicates share an event date, so only the date partitions present in the source lakes are read from the table.
    """
    version_dfs = (
        with_event_date(normalize_lake_schema(read_raw_lake(spark, path)))
        .withColumn("lake_version", F.lit(version))
        .select(*MERGED_LAKE_SCHEMA)
        for version, path in lake_paths.items()
    )
    source_df = reduce(DataFrame.unionByName, version_dfs)
    if not exists(spark, table_path):
        return source_df.dropDuplicates(_MERGE_KEY)
    days = [
        day
        for (day,) in source_df.select(F.unix_date("event_date")).distinct().collect()
    ]
    date_filter = F.unix_date("event_date").isin(days) | (
        F.col("event_date").isNull() & F.lit(None in days)
    )
    existing_df = read_output(spark, table_path, MERGED_LAKE_SCHEMA).filter(
        date_filter & F.col("lake_version").isin(list(lake_paths))
    )
    return source_df.dropDuplicates(_MERGE_KEY).join(
        existing_df, _MERGE_KEY, "left_anti"
    )


def merge_lakes(
    spark: SparkSession, lake_paths: Mapping[int, str], table_path: str
) -> DataFrame:
    """Append new events from the lakes, keyed by version, to a date-partitioned table and return the updated table."""
    write_partitioned_by_date(
        find_unmerged_events(spark, lake_paths, table_path), table_path, "append"
    )
    return read_output(spark, table_path, MERGED_LAKE_SCHEMA)


def _count_daily_duplicates(events_df: DataFrame) -> DataFrame:
    """Compute ``stored_rows``, ``replayed_events`` and ``most_copies`` per day, reading only dates and ids."""
    copy_count = F.col("count")
    return (
        events_df.groupBy("event_date", "event_id")
        .count()
        .groupBy("event_date")
        .agg(
            F.sum(copy_count).alias("stored_rows"),
            F.count_if(copy_count > 1).alias("replayed_events"),
            F.max(copy_count).alias("most_copies"),
        )
    )


def _repartition_and_deduplicate(
    events_df: DataFrame, daily_stats_df: DataFrame, events_per_file: int
) -> DataFrame:
    """Repartition events by output file and deduplicate them.

    Duplicates share a date and id and therefore a file, so one shuffle covers both steps. An extra deduplication
    shuffle runs first only if a single event has more than ``events_per_file`` copies.
    """
    if not daily_stats_df.filter(F.col("most_copies") > events_per_file).isEmpty():
        events_df = events_df.dropDuplicates(["event_id"])
    file_counts_df = daily_stats_df.select(
        F.col("event_date").alias("_day"),
        F.ceil(daily_stats_df.stored_rows / events_per_file).alias("_files"),
    )
    bucketed_df = events_df.join(
        file_counts_df, F.col("event_date").eqNullSafe(F.col("_day"))
    )
    bucketed_df = bucketed_df.withColumn(
        "_file", F.pmod(F.xxhash64("event_id"), "_files")
    ).drop("_day", "_files")
    return (
        bucketed_df.repartition("event_date", "_file")
        .dropDuplicates(["event_date", "_file", "event_id"])
        .drop("_file")
    )


def compact_lake(
    spark: SparkSession,
    lake: str,
    target_path: str,
    events_per_file: int = EVENTS_PER_FILE,
) -> DataFrame:
    """Write a deduplicated copy of the lake to ``target_path`` and report daily row counts before and after."""
    require_disjoint_paths(spark, lake, target_path)
    require_safe_to_overwrite(spark, target_path)
    source_df = with_event_date(read_raw_lake(spark, lake).drop(FILE_ROW))
    daily_stats_df = stage_table(_count_daily_duplicates(source_df))
    write_partitioned_without_shuffle(
        _repartition_and_deduplicate(source_df, daily_stats_df, events_per_file),
        target_path,
        "overwrite",
    )

    output_counts_df = (
        read_output(spark, target_path, dict(source_df.dtypes))
        .groupBy(F.col("event_date").alias("kept_date"))
        .count()
    )
    kept_rows = F.coalesce("count", F.lit(0)).alias("kept_rows")
    report_df = daily_stats_df.join(
        output_counts_df, F.col("event_date").eqNullSafe(F.col("kept_date")), "left"
    )
    return report_df.select(
        "event_date", "stored_rows", kept_rows, "replayed_events", "most_copies"
    )


def rescore_lake(
    spark: SparkSession,
    lake: str,
    model: str,
    target_path: str,
    *,
    wind_factor: float = 1.0,
) -> DataFrame:
    """Rescore all events with a saved tree model, write them to a new lake and return the written table.

    The original score is kept as ``stored_pm2_5``. ``rescored_pm2_5`` is non-negative, or null for incomplete events.
    """
    require_disjoint_paths(spark, lake, target_path)
    events_df = normalize_lake_schema(
        ensure_parallelism(read_raw_lake(spark, lake), "event_id")
    ).select(*LAKE_SCHEMA)
    events_df = events_df.withColumnRenamed("predicted_pm2_5", "stored_pm2_5")
    scored_df = score_events(
        with_time_features(events_df),
        load_model(model),
        clamp=True,
        wind_factor=wind_factor,
    )
    rescored_df = scored_df.select(
        *events_df.columns,
        "is_complete",
        F.col("predicted_pm2_5").alias("rescored_pm2_5"),
    )
    return overwrite_table(rescored_df, target_path)


def backfill_lake(
    spark: SparkSession, lake: str, model: str, target_path: str
) -> DataFrame:
    """Score events in time order with the saved network, write them to a new lake and return the written table."""
    require_disjoint_paths(spark, lake, target_path)
    network = SequenceNetwork.load(spark, model)
    scored_df = score_buffers(
        lake_buffers(normalize_lake_schema(read_raw_lake(spark, lake))), network
    )
    score = F.col("predicted_pm2_5").alias("sequence_pm2_5")
    return overwrite_table(
        scored_df.select("event_id", "city", "event_time", score, "buffer_status"),
        target_path,
    )
