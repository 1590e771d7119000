"""Streaming jobs that don't need a model. Each consumes raw messages and maintains one or two tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.labels import buffer_status
from hazeline.functions.numbers import finite
from hazeline.functions.times import window_start_micros
from hazeline.operators.messages import (
    decode_fields,
    event_columns,
    get_model_ready_events,
    validate_messages,
)
from hazeline.operators.ordering import SortOrder
from hazeline.operators.sequences import SEQUENCE_LENGTH
from hazeline.operators.snapshots import latest_values
from hazeline.operators.trailing import with_rolling_aggregates
from hazeline.operators.trends import dated
from hazeline.operators.volatility import VOLATILITY_WINDOW_ROWS, with_volatility
from hazeline.operators.windows import window_temperatures
from hazeline.schemas import COORDINATES, MESSAGE_V2_SCHEMA, MESSAGE_V3_SCHEMA, READINGS
from hazeline.streaming.buffers import CityBuffers
from hazeline.streaming.scoring import SEQUENCE_BUFFERS, sequence_events
from hazeline.streaming.sinks import (
    LAKE_TRIGGER_INTERVAL,
    REPORT_TRIGGER_INTERVAL,
    TriggerInterval,
    append_to_folder,
    append_to_lake,
    start_noop_sink,
    for_each_nonempty_batch,
    report_changes,
    upsert_changes,
    write_batch,
)

# Output table schemas.
CLEAN_EVENTS_SCHEMA = {
    "message_id": "bigint",
    "city": "string",
    "event_time": "timestamp",
    **dict.fromkeys(COORDINATES, "double"),
    "month": "int",
    "hour": "int",
    **dict.fromkeys(("temperature_celsius", *READINGS[1:]), "double"),
}
QUARANTINE_SCHEMA = {
    "message_id": "bigint",
    "arrived_at": "timestamp",
    "payload": "binary",
    "reason": "string",
    "bad_field": "string",
}
CURRENT_READINGS_SCHEMA = {
    "city": "string",
    "events": "bigint",
    "event_time": "timestamp",
    **dict.fromkeys((*COORDINATES, *READINGS), "double"),
}
ALERTS_SCHEMA = {
    "message_id": "bigint",
    "city": "string",
    "arrived_at": "timestamp",
    "temperature": "double",
    "temp_volatility": "double",
}
BUFFER_LOG_SCHEMA = {
    "message_id": "bigint",
    "city": "string",
    "buffered": "int",
    "first_message_id": "bigint",
}

_ARRIVAL_ORDER = ("arrival", "message_id")


def start_cleaning(
    messages: DataFrame,
    lake: str,
    checkpoint: str,
    *,
    every: TriggerInterval = LAKE_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Append geo messages that have all model inputs to a lake, using the tree models' column names."""
    events = get_model_ready_events(messages, MESSAGE_V2_SCHEMA).withColumnRenamed(
        "temperature", "temperature_celsius"
    )
    return append_to_lake(events.select(*CLEAN_EVENTS_SCHEMA), lake, checkpoint, every)


def start_validation(
    messages: DataFrame,
    accepted: str,
    checkpoint: str,
    *,
    quarantine: str,
    every: TriggerInterval = LAKE_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Write valid geo messages as typed events, and quarantine the rest unchanged with a rejection reason."""

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("reason").isNull()
        write_batch(
            batch_df.filter(is_valid).select(
                "message_id", *event_columns(MESSAGE_V3_SCHEMA)
            ),
            accepted,
            batch_id,
        )
        write_batch(
            batch_df.filter(~is_valid).select(*QUARANTINE_SCHEMA), quarantine, batch_id
        )

    # Only rejected payloads are written, so null out the others to keep the cached batch small.
    validated_df = validate_messages(messages).withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )
    return for_each_nonempty_batch(
        validated_df.select(*QUARANTINE_SCHEMA, *event_columns(MESSAGE_V3_SCHEMA)),
        route_batch,
        checkpoint,
        every,
    )


def start_current_readings(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    *,
    sections: int = 1,
    every: TriggerInterval = REPORT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Upsert each city's latest readings. A late event may fill a missing value but never overwrites a newer one.

    ``sections`` is the number of hash partitions. If batches touch only a small fraction of the cities,
    increase it to rewrite fewer unchanged rows.
    """
    events = decode_fields(messages, "city", "timestamp", *COORDINATES, *READINGS)
    events = dated(events).withColumnRenamed("message_id", "event_id")
    latest_df = latest_values(
        events, ("event_time", *COORDINATES, *READINGS), F.count("*").alias("events")
    )
    return upsert_changes(
        latest_df,
        table,
        ["city"],
        F.pmod(F.xxhash64("city"), F.lit(sections)),
        checkpoint,
        every,
    )


def start_window_table(
    windows: DataFrame,
    table: str,
    checkpoint: str,
    *,
    every: TriggerInterval = REPORT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Upsert a windowed aggregation, including open windows, into a table partitioned by hour."""
    key_columns = [name for name in ("window_start", "city") if name in windows.columns]
    return upsert_changes(
        windows,
        table,
        key_columns,
        window_start_micros("window_start", timedelta(hours=1)),
        checkpoint,
        every,
    )


WINDOW_SINKS = {
    "current": start_window_table,
    "changes": report_changes,
    "closed": append_to_folder,
}


def aggregate_temperature_windows(messages: DataFrame) -> DataFrame:
    """Aggregate temperatures per city in five-minute windows, directly from raw messages of either format."""
    return window_temperatures(
        decode_fields(messages, "city", "timestamp", "temperature")
    )


def start_temperature_windows(
    messages: DataFrame,
    table: str | None,
    checkpoint: str,
    *,
    keep: str = "current",
    every: TriggerInterval = REPORT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Write windowed temperature aggregates, accepting messages up to ten minutes late.

    ``keep`` is ``current`` for the latest version of each window, ``changes`` for every update, or
    ``closed`` for final results only. Changes go to the console if ``table`` is None.
    """
    return WINDOW_SINKS[keep](
        aggregate_temperature_windows(messages), table, checkpoint, every=every
    )


def _parse_arrivals(messages: DataFrame, *fields: str) -> DataFrame:
    """Return messages that have a non-null city, with the given fields and the ``_ARRIVAL_ORDER`` columns."""
    decoded_df = decode_fields(messages, "city", *fields).filter(
        F.col("city").isNotNull()
    )
    return decoded_df.select(
        "message_id",
        "arrived_at",
        F.unix_micros("arrived_at").alias("arrival"),
        "city",
        *fields
    )


def start_volatility_alerts(
    messages: DataFrame,
    alerts: str,
    checkpoint: str,
    *,
    every: TriggerInterval = REPORT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """For each arriving message, append an alert if its city's last five temperatures are too volatile."""
    buffers = CityBuffers(VOLATILITY_WINDOW_ROWS - 1, _ARRIVAL_ORDER, ("temperature",))

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            buffers.over_batch(batch_df, with_volatility)
            .filter("is_anomaly")
            .select(*ALERTS_SCHEMA),
            alerts,
            batch_id,
        )

    stream = buffers.with_held_rows(_parse_arrivals(messages, "temperature"))
    return for_each_nonempty_batch(stream, write_alerts, checkpoint, every)


def start_buffer_log(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    *,
    idle_limit: timedelta | None = None,
    every: TriggerInterval = REPORT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """For each message, append the size and first message ID of its city's buffer.

    A city's buffer resets after being idle for longer than ``idle_limit``. Without a limit, buffers never expire.
    """
    buffers = CityBuffers(SEQUENCE_LENGTH, _ARRIVAL_ORDER, idle_limit=idle_limit)

    def with_window_frames(df: DataFrame, order: SortOrder) -> DataFrame:
        aggregates = {"frame": F.collect_list(F.struct(*_ARRIVAL_ORDER))}
        return with_rolling_aggregates(df, "city", order, SEQUENCE_LENGTH, aggregates)

    def write_buffer_log(batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = buffers.over_batch(batch_df, with_window_frames)
        buffer_log_df = windowed_df.withColumn(
            "held", buffers.since_last_pause(F.col("frame"), "arrival")
        ).withColumns(
            {
                "buffered": F.size("held"),
                "first_message_id": F.col("held")[0]["message_id"],
            }
        )
        write_batch(buffer_log_df.select(*BUFFER_LOG_SCHEMA), table, batch_id)

    return for_each_nonempty_batch(
        buffers.with_held_rows(_parse_arrivals(messages)),
        write_buffer_log,
        checkpoint,
        every,
    )


def start_buffer_warmup(
    messages: DataFrame,
    checkpoint: str,
    *,
    every: TriggerInterval = REPORT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Populate the sequence buffers without scoring. Sequence scoring can resume from the same checkpoint."""
    buffered_df = SEQUENCE_BUFFERS.held_rows(sequence_events(messages))
    # Resuming from a checkpoint requires the same number of source scans, and scoring scans the source twice.
    return start_noop_sink(
        messages.select("message_id").union(buffered_df.select("message_id")),
        checkpoint,
        every,
    )


def read_sequence_buffers(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the per-city buffer state from the checkpoint of a sequence scoring or warm-up job."""
    buffer_size = F.size("held")
    return SEQUENCE_BUFFERS.read_state(spark, checkpoint).select(
        "city",
        "events",
        buffer_size.alias("buffered"),
        F.col("held.message_id").alias("message_ids"),
        F.transform("held.temperature", finite).alias("temperatures"),
        buffer_status(buffer_size, SEQUENCE_LENGTH).alias("buffer_status"),
    )
