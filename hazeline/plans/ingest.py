"""Queries on raw input: API responses, messages and the history CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.jobs.publishing import publish_observations
from hazeline.operators.messages import (
    decode_fields,
    summarize_schema_compatibility,
    parse_typed_messages,
)
from hazeline.operators.responses import outcomes_by_city
from hazeline.operators.telemetry import lateness_by_city
from hazeline.schemas import MESSAGE_V1_SCHEMA, MESSAGE_V3_SCHEMA
from hazeline.session import ensure_parallelism
from hazeline.sources.history import (
    infer_column_types,
    records_from_lines,
    typed_records,
)
from hazeline.sources.tables import read_table, overwrite_table
from hazeline.sources.topics import FolderTopic
from hazeline.storage import new_folder_path


def _messages(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, table), "message_id")


def _publish_observations(
    spark: SparkSession, data_dir: str, message_format: str
) -> DataFrame:
    topic = FolderTopic(new_folder_path(spark, f"{message_format}-topic"))
    published = publish_observations(
        read_table(spark, data_dir, "api_responses"), message_format, topic
    )
    return published.drop("fetched_at").withColumnRenamed("timestamp", "event_time")


def publish_basic_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid API response as a basic message and return the published records."""
    return _publish_observations(spark, data_dir, "basic")


def publish_geo_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid API response with coordinates, month and hour, and return the published records."""
    return _publish_observations(spark, data_dir, "geo")


def collector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's weather API calls that produced a geo message, and the failed calls by reason."""
    return outcomes_by_city(
        ensure_parallelism(read_table(spark, data_dir, "api_responses"), "response_id")
    )


def parse_basic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse basic messages with the version 1 schema. Values that don't match the schema become null."""
    return parse_typed_messages(
        _messages(spark, data_dir, "basic_messages"), MESSAGE_V1_SCHEMA
    )


def parse_geo_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse geo messages with the version 3 schema. Values that don't match the schema become null."""
    return parse_typed_messages(
        _messages(spark, data_dir, "geo_messages"), MESSAGE_V3_SCHEMA
    )


def message_schema_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages that fail schema validation, by topic, schema version and reason."""
    basic_summary, geo_summary = (
        summarize_schema_compatibility(
            _messages(spark, data_dir, f"{topic}_messages")
        ).select(F.lit(topic).alias("topic"), "*")
        for topic in ("basic", "geo")
    )
    return basic_summary.unionByName(geo_summary)


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report geo message lateness and the number of messages dropped by the watermark, per city."""
    return lateness_by_city(
        decode_fields(_messages(spark, data_dir, "geo_messages"), "city", "timestamp")
    )


def load_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw history CSV into a typed table and return the table."""
    records = records_from_lines(read_table(spark, data_dir, "history_csv"))
    return overwrite_table(
        typed_records(records), new_folder_path(spark, "typed-history")
    )


def infer_history_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each history CSV column, taking dirty values into account."""
    return infer_column_types(
        records_from_lines(read_table(spark, data_dir, "history_csv"))
    )
