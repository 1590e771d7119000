"""Lake retention: roll up expired date partitions into daily summaries per city.

Each run aggregates the files present in the expired partitions when it starts and stores a manifest of them with the
summaries. A single rename commits both before any source file is moved. A later run can therefore finish an interrupted
one and treat any file still in an expired partition as new data. Source files move to the lake's ``_archived``
directory, which readers skip. The job deletes nothing; retention of archived files is up to the lake's owner.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.labels import is_buffering
from hazeline.sources.lake import (
    PARTITION_FILES_GLOB,
    nullify_non_finite,
    read_lake,
    normalize_lake_schema,
    with_event_date,
)
from hazeline.sources.tables import read_output, create_local_table
from hazeline.storage import find, move, move_files, require_disjoint_paths

_DAILY_GROUP_KEYS = ("event_date", "city")
# Partial aggregates written by each run. Unlike averages, these can be merged across runs.
_TOTALS_SCHEMA = {
    "event_date": "date",
    "city": "string",
    "events": "bigint",
    "min_temp": "double",
    "max_temp": "double",
    "sum_temp": "double",
    "temperatures": "bigint",
    "sum_pm2_5": "double",
    "scores": "bigint",
}
_SOURCE_FILES_SCHEMA = {"file": "string"}


def _aggregate_daily_totals(events: DataFrame) -> DataFrame:
    prediction = F.when(~is_buffering("buffer_status"), F.col("predicted_pm2_5"))
    temperature_aggs = (
        agg_fn("temperature") for agg_fn in (F.min, F.max, F.sum, F.count)
    )
    totals = (
        with_event_date(events)
        .groupBy(*_DAILY_GROUP_KEYS)
        .agg(F.count("*"), *temperature_aggs, F.sum(prediction), F.count(prediction))
    )
    return totals.toDF(*_TOTALS_SCHEMA)


def _list_expired_files(spark: SparkSession, lake: str, cutoff: date) -> list[str]:
    if find(spark, lake, "{_spark_metadata,part-*,batch=*}") or find(
        spark, lake, "*.parquet"
    ):
        raise ValueError(
            f"{lake} isn't a lake of day folders alone. compact-lake writes it as one."
        )
    # The null-date partition sorts after all dates, so it never expires.
    return [
        file
        for file in find(spark, lake, PARTITION_FILES_GLOB)
        if file < f"event_date={cutoff.isoformat()}"
    ]


def _retire_summarised_files(
    spark: SparkSession, lake: str, summaries_path: str
) -> None:
    """Move the source files of every committed run that is still marked pending to ``_archived``."""
    for pending_dir in find(spark, summaries_path, "run=*/_pending"):
        manifest = read_output(
            spark, f"{summaries_path}/{pending_dir}/sources", _SOURCE_FILES_SCHEMA
        )
        remaining_files = set(find(spark, lake, PARTITION_FILES_GLOB)).intersection(
            row.file for row in manifest.collect()
        )
        move_files(spark, lake, f"{lake}/_archived", sorted(remaining_files))
        move(
            spark,
            f"{summaries_path}/{pending_dir}",
            f"{summaries_path}/{pending_dir.removesuffix('_pending')}_retired",
        )


def archive_old_days(
    spark: SparkSession, lake: str, summaries_path: str, cutoff: date
) -> None:
    """Replace events dated before ``cutoff`` with daily summaries. Do not run concurrently on the same lake."""
    require_disjoint_paths(spark, lake, summaries_path)
    _retire_summarised_files(spark, lake, summaries_path)
    if expired_files := _list_expired_files(spark, lake, cutoff):
        run_id = uuid.uuid4().hex
        staging_path = f"{summaries_path}/_unfinished-{run_id}"
        events = nullify_non_finite(
            normalize_lake_schema(
                spark.read.parquet(*(f"{lake}/{file}" for file in expired_files))
            )
        )
        _aggregate_daily_totals(events).write.parquet(staging_path)
        manifest = create_local_table(
            spark, [(file,) for file in expired_files], _SOURCE_FILES_SCHEMA
        )
        manifest.coalesce(1).write.parquet(f"{staging_path}/_pending/sources")
        move(spark, staging_path, f"{summaries_path}/run={run_id}")
        _retire_summarised_files(spark, lake, summaries_path)


def compute_daily_stats(
    spark: SparkSession, lake: str, summaries_path: str
) -> DataFrame:
    """Return event counts, temperature statistics and mean PM2.5 per day and city for ``archived`` and live data.

    Placeholder zeros emitted while buffering are not predictions and are excluded from the PM2.5 mean.
    """
    archived_totals = read_output(spark, summaries_path, _TOTALS_SCHEMA).withColumn(
        "archived", F.lit(True)
    )
    live_totals = _aggregate_daily_totals(read_lake(spark, lake)).withColumn(
        "archived", F.lit(False)
    )
    return (
        archived_totals.union(live_totals)
        .groupBy(*_DAILY_GROUP_KEYS, "archived")
        .agg(
            F.sum("events").alias("events"),
            F.min("min_temp").alias("min_temp"),
            F.try_divide(F.sum("sum_temp"), F.sum("temperatures")).alias("avg_temp"),
            F.max("max_temp").alias("max_temp"),
            F.try_divide(F.sum("sum_pm2_5"), F.sum("scores")).alias("avg_pm2_5"),
        )
    )
