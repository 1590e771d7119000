"""Read and write data lakes of scored events."""

from threading import Event

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.numbers import finite, parse_decimal
from hazeline.functions.times import parse_instant, utc_date
from hazeline.schemas import LAKE_SCHEMA, LAKE_NUMERIC_COLUMNS, to_ddl
from hazeline.sources.tables import create_local_table

# Row index within the source file. It breaks ties between replayed duplicates, so a long run of them can be split.
FILE_ROW = "file_row"
# The parsed timestamp in lakes that store ``event_time`` as a string.
EVENT_INSTANT = "event_instant"
# Matches the data files of a lake partitioned by UTC date.
PARTITION_FILES_GLOB = "event_date=*/[^_.]*"

# Error conditions for a lake that doesn't exist or has no committed files yet.
_NO_DATA_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _read_committed_rows(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in _NO_DATA_ERRORS:
            raise
        return None


def read_raw_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read a lake without converting its values, and add ``file_row``.

    A missing lake yields an empty DataFrame; any other read error is raised. Files that a streaming writer
    hasn't committed are ignored. ``timestamp`` and ``message_id`` are accepted as aliases for ``event_time``
    and ``event_id``. If there is no ID column, IDs are derived from the file name and row index.
    """
    lake = _read_committed_rows(spark, path)
    return (
        create_local_table(spark, [], {**LAKE_SCHEMA, FILE_ROW: "bigint"})
        if lake is None
        else _normalize_key_columns(lake)
    )


def _normalize_key_columns(lake: DataFrame) -> DataFrame:
    new_columns = {FILE_ROW: F.col("_metadata.row_index")}
    if not {"event_id", "message_id"} & set(lake.columns):
        new_columns["event_id"] = (
            F.shiftright(F.xxhash64("_metadata.file_name"), 1) + new_columns[FILE_ROW]
        )
    aliases = {"message_id": "event_id", "timestamp": "event_time"}
    renames = {
        alias: name for alias, name in aliases.items() if name not in lake.columns
    }
    return lake.withColumns(new_columns).withColumnsRenamed(renames)


def normalize_lake_schema(lake: DataFrame) -> DataFrame:
    """Conform any lake version to ``LAKE_SCHEMA``, adding missing columns and parsing string timestamps and numbers."""
    source_types = dict(lake.dtypes)
    parsers = {"timestamp": parse_instant, "double": parse_decimal}
    conversions = {}
    for name, sql_type in LAKE_SCHEMA.items():
        if name not in source_types:
            conversions[name] = F.lit(None).cast(sql_type)
        elif source_types[name] == "string" and sql_type in parsers:
            conversions[name] = parsers[sql_type](name)
        elif source_types[name] != sql_type:
            conversions[name] = F.col(name).try_cast(sql_type)
    if EVENT_INSTANT in source_types:
        # Older files in the same lake may have only the string column.
        conversions["event_time"] = F.coalesce(
            EVENT_INSTANT, conversions.get("event_time", "event_time")
        )
    return lake.withColumns(conversions).drop(EVENT_INSTANT)


def nullify_non_finite(events: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in the numeric lake columns that are present."""
    return events.withColumns(
        {name: finite(name) for name in LAKE_NUMERIC_COLUMNS if name in events.columns}
    )


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read a lake of any version with a normalized schema. Invalid timestamps and numbers become null."""
    return nullify_non_finite(normalize_lake_schema(read_raw_lake(spark, path)))


def wait_for_lake(spark: SparkSession, path: str, stop_event: Event) -> bool:
    """Block until the lake has a committed file or ``stop_event`` is set. Return whether a file was found."""
    while _read_committed_rows(spark, path) is None:
        if stop_event.wait(1):
            return False
    return True


def stream_lake(spark: SparkSession, path: str) -> DataFrame:
    """Stream a lake's existing and new files, normalized as in ``read_lake``. See ``wait_for_lake``."""
    schema = dict(spark.read.parquet(path).dtypes)
    if "event_date" in schema:
        # The partition column's type can't be inferred while every event date is null.
        schema["event_date"] = "date"
    stream = spark.readStream.schema(to_ddl(schema)).parquet(path)
    return nullify_non_finite(normalize_lake_schema(_normalize_key_columns(stream)))


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the UTC date of ``event_time``, which may be a timestamp or an ISO-8601 string."""
    is_string = dict(events.dtypes)["event_time"] == "string"
    return events.withColumn(
        "event_date",
        utc_date(parse_instant("event_time") if is_string else "event_time"),
    )


def write_partitioned_by_date(events: DataFrame, path: str, mode: str) -> None:
    """Write events partitioned by ``event_date``, rebalancing to split skewed dates across tasks."""
    write_partitioned_without_shuffle(
        events.hint("rebalance", "event_date"), path, mode
    )


def write_partitioned_without_shuffle(events: DataFrame, path: str, mode: str) -> None:
    """Like ``write_partitioned_by_date``, but without a shuffle: each task writes one file per date it holds."""
    events.write.partitionBy("event_date").mode(mode).option(
        "partitionOverwriteMode", "static"
    ).parquet(path)
