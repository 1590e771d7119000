"""Queries that run a streaming job over a stored table and return its output.

Message logs are replayed in batches (deliveries). The job stops and restarts from its checkpoint between them.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.times import window_start_micros
from hazeline.jobs.flow import FlowLocations, run_flow
from hazeline.jobs.training import train_boosted, train_forest
from hazeline.models.trees import fit_forest, numbered, save_model
from hazeline.operators.features import build_forest_training_table
from hazeline.operators.messages import decode, decode_fields, event_columns
from hazeline.operators.sketches import active_cities_per_window
from hazeline.operators.snapshots import GAUGES
from hazeline.operators.windows import window_averages, window_volatility
from hazeline.schemas import ENVELOPE_SCHEMA, MESSAGE_V2_SCHEMA, Schema
from hazeline.session import run_concurrently
from hazeline.sources.history import read_history
from hazeline.sources.lake import nullify_non_finite, read_lake
from hazeline.sources.tables import (
    read_output,
    read_table,
    stage_table,
    stream_table,
    table_path,
)
from hazeline.storage import new_folder_path
from hazeline.streaming import monitors, scoring
from hazeline.streaming.board import start_live_board
from hazeline.streaming.replay import (
    Replay,
    by_clock_hour,
    by_elapsed_time,
    by_equal_intervals,
)
from hazeline.streaming.sinks import AVAILABLE_NOW, await_all
from hazeline.streaming.upgrade import start_upgrade


def _replay_log(log_df: DataFrame, delivery_col: Column, start_job: Callable) -> str:
    """Replay a log through ``start_job(messages, output, checkpoint, every=...)`` and return the output path."""
    work_dir = new_folder_path(log_df.sparkSession, "replay")
    output_path = f"{work_dir}/output"
    checkpoint_path = f"{work_dir}/checkpoint"
    Replay(log_df, delivery_col, work_dir).run(
        lambda df: start_job(df, output_path, checkpoint_path, every=AVAILABLE_NOW)
    )
    return output_path


def _replay_with_restart(
    log_df: DataFrame, start_job: Callable, layout: Schema, deliveries: int = 2
) -> DataFrame:
    return read_output(
        log_df.sparkSession,
        _replay_log(log_df, by_equal_intervals(log_df, deliveries), start_job),
        layout,
    )


def _with_report_sink(start_scoring: Callable, work_dir: str) -> Callable:
    """Configure a version 1 or 2 job with its model and an available-now report sink under ``work_dir``."""
    return partial(
        start_scoring,
        model=f"{work_dir}/model",
        report=f"{work_dir}/report",
        report_every=AVAILABLE_NOW,
    )


def stream_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest, run the version 1 job over the basic messages, and return its lake."""
    work_dir = new_folder_path(spark, "forest-scoring")
    train_forest(read_table(spark, data_dir, "weather_history"), f"{work_dir}/model")
    start_job = _with_report_sink(scoring.start_forest_scoring, work_dir)
    return _replay_with_restart(
        read_table(spark, data_dir, "basic_messages"), start_job, scoring.FOREST_LAKE
    )


def stream_boosted_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted trees, run the version 2 job over the geo messages, and return its lake."""
    work_dir = new_folder_path(spark, "boosted-scoring")
    train_boosted(read_table(spark, data_dir, "weather_history"), f"{work_dir}/model")
    start_job = _with_report_sink(scoring.start_boosted_scoring, work_dir)
    return _replay_with_restart(
        read_table(spark, data_dir, "geo_messages"), start_job, scoring.BOOSTED_LAKE
    )


def stream_sequence_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the version 3 job over the geo messages with the saved network, and return its lake."""
    start_job = partial(
        scoring.start_sequence_scoring, model=table_path(data_dir, "saved_network")
    )
    return _replay_with_restart(
        read_table(spark, data_dir, "geo_messages"), start_job, scoring.SEQUENCE_LAKE
    )


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the first hour of basic messages with last year's random forest and the rest with this year's."""
    work_dir = new_folder_path(spark, "model-refresh")
    log_df = read_table(spark, data_dir, "basic_messages")
    history_dfs = (
        read_history(spark, table_path(data_dir, name))
        for name in ("history_csv", "weather_history")
    )
    training_dfs = [stage_table(build_forest_training_table(df)) for df in history_dfs]
    models = run_concurrently(spark, [partial(fit_forest, df) for df in training_dfs])

    start_job = _with_report_sink(scoring.start_forest_scoring, work_dir)
    start_job = partial(
        start_job,
        lake=f"{work_dir}/lake",
        checkpoint=f"{work_dir}/checkpoint",
        every=AVAILABLE_NOW,
    )
    replay = Replay(log_df, by_elapsed_time(log_df, timedelta(hours=1)), work_dir)
    for delivery_index, model in enumerate(models):
        save_model(numbered(model, delivery_index + 1), f"{work_dir}/model")
        replay.run(start_job, through=delivery_index)
    schema = {
        "message_id": "bigint",
        "city": "string",
        "model_no": "int",
        "predicted_pm2_5": "double",
    }
    return read_output(spark, f"{work_dir}/lake", schema)


def responses_to_live_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training, publishing, scoring and the dashboard refresh end to end, and return each city's dashboard row."""
    work_dir = new_folder_path(spark, "flow")
    locations = FlowLocations(
        history=table_path(data_dir, "history_csv"),
        responses=table_path(data_dir, "api_responses"),
        **{
            name: f"{work_dir}/{name}"
            for name in ("artifacts", "topic", "lake", "checkpoint", "board")
        },
    )
    display_columns = (
        "temperature",
        "buffer_status",
        "predicted_pm2_5",
        "temp_volatility",
        "is_anomaly",
    )
    return run_flow(spark, locations)["map"].select(
        "city", "events", "event_time", *display_columns
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the geo messages and return the quarantined ones with their rejection reason."""
    quarantine_path = new_folder_path(spark, "quarantine")
    log_df = read_table(spark, data_dir, "geo_messages")
    _replay_log(
        log_df,
        by_equal_intervals(log_df, 2),
        partial(monitors.start_validation, quarantine=quarantine_path),
    )
    return read_output(spark, quarantine_path, monitors.QUARANTINE_SCHEMA).select(
        "message_id", "reason", "bad_field"
    )


def stream_upgrade_basic_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the basic messages with coordinates, month and hour, and return them decoded as version 2."""
    coordinates_df = read_table(spark, data_dir, "city_coords")
    rejected_path = new_folder_path(spark, "not-upgraded")
    start_job = partial(
        start_upgrade, coordinates=coordinates_df, rejected=rejected_path
    )
    topic_df = _replay_with_restart(
        read_table(spark, data_dir, "basic_messages"), start_job, ENVELOPE_SCHEMA
    )
    string_columns = {
        "event_time": F.col("timestamp"),
        "payload": F.col("payload").cast("string"),
    }
    return (
        decode(topic_df, MESSAGE_V2_SCHEMA)
        .withColumns(string_columns)
        .select("message_id", *event_columns(MESSAGE_V2_SCHEMA), "payload")
    )


def stream_lake_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream model-ready geo events into a lake, restarting the job halfway through, and return the lake."""
    log_df = read_table(spark, data_dir, "geo_messages")
    return _replay_with_restart(
        log_df, monitors.start_cleaning, monitors.CLEAN_EVENTS_SCHEMA
    )


def stream_buffer_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the geo messages, restarting the job halfway through, and return the checkpointed sequence buffers."""
    work_dir = new_folder_path(spark, "replay")
    log_df = read_table(spark, data_dir, "geo_messages")
    start_job = partial(
        monitors.start_buffer_warmup,
        checkpoint=f"{work_dir}/checkpoint",
        every=AVAILABLE_NOW,
    )
    Replay(log_df, by_equal_intervals(log_df, 2), work_dir).run(start_job)
    return monitors.read_sequence_buffers(spark, f"{work_dir}/checkpoint")


def stream_buffer_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buffer size and oldest buffered message ID for each geo message, with a 30-minute idle timeout."""
    start_job = partial(monitors.start_buffer_log, idle_limit=timedelta(minutes=30))
    return _replay_with_restart(
        read_table(spark, data_dir, "geo_messages"),
        start_job,
        monitors.BUFFER_LOG_SCHEMA,
    )


def stream_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest readings for each city after upserting all geo messages."""
    log_df = read_table(spark, data_dir, "geo_messages")
    return _replay_with_restart(
        log_df,
        monitors.start_current_readings,
        monitors.CURRENT_READINGS_SCHEMA,
        deliveries=3,
    )


def stream_volatility_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volatility alerts raised by processing the geo messages in arrival order."""
    log_df = read_table(spark, data_dir, "geo_messages")
    return _replay_with_restart(
        log_df, monitors.start_volatility_alerts, monitors.ALERTS_SCHEMA
    )


def stream_live_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the version 3 dashboard from its lake and return the headline metrics."""
    events_df = read_lake(spark, table_path(data_dir, "lake_v3"))
    dashboard_path = _replay_log(
        events_df, by_equal_intervals(events_df, 2, "event_time"), start_live_board
    )
    metrics_schema = {
        "status": "string",
        "total_events": "bigint",
        "events_last_minute": "bigint",
        "latest_clock": "string",
    }
    schema = {
        **metrics_schema,
        **dict.fromkeys(GAUGES, "double"),
        "memory_state": "string",
    }
    return read_output(spark, f"{dashboard_path}/headline", schema)


def _replay_hourly_windows(log_df: DataFrame, keep: str) -> DataFrame:
    """Replay a log in hourly batches and return the temperature window versions selected by ``keep``."""
    output_path = _replay_log(
        log_df, by_clock_hour(), partial(monitors.start_temperature_windows, keep=keep)
    )
    return read_output(
        log_df.sparkSession,
        output_path,
        dict(monitors.aggregate_temperature_windows(log_df).dtypes),
    )


def stream_window_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the geo messages in hourly batches and return the upserted volatility windows."""
    windows_df = _replay_hourly_windows(
        read_table(spark, data_dir, "geo_messages"), "current"
    )
    return windows_df.select(
        "window_start",
        "city",
        "events_processed",
        "avg_temp",
        "temp_volatility",
        "is_anomaly",
    )


def stream_window_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the basic messages in hourly batches and return the window change feed."""
    changes_df = _replay_hourly_windows(
        read_table(spark, data_dir, "basic_messages"), "changes"
    )
    delivery_hour = F.timestamp_micros(
        window_start_micros("last_arrival", timedelta(hours=1))
    ).alias("delivery_hour")
    return changes_df.select(
        delivery_hour, "window_start", "city", "events_processed", "avg_temp"
    )


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the basic messages in hourly batches and return the windows finalized by the watermark."""
    closed_windows_df = _replay_hourly_windows(
        read_table(spark, data_dir, "basic_messages"), "closed"
    )
    return closed_windows_df.select(
        "window_start", "window_end", "city", "events_processed", "avg_temp"
    )


def _materialize_windows(windows_df: DataFrame) -> DataFrame:
    """Write all available data from a windowed stream to a table and read it back."""
    work_dir = new_folder_path(windows_df.sparkSession, "windows")
    await_all(
        monitors.start_window_table(
            windows_df,
            f"{work_dir}/table",
            f"{work_dir}/checkpoint",
            every=AVAILABLE_NOW,
        )
    )
    return read_output(
        windows_df.sparkSession, f"{work_dir}/table", dict(windows_df.dtypes)
    )


def stream_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the version 1 lake and return five-minute averages per city."""
    return _materialize_windows(
        window_averages(nullify_non_finite(stream_table(spark, data_dir, "lake_v1")))
    )


def stream_window_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the version 2 lake and return five-minute volatility and anomaly flags per city."""
    return _materialize_windows(
        window_volatility(nullify_non_finite(stream_table(spark, data_dir, "lake_v2")))
    )


def approx_active_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct city count for each five-minute window of the geo messages."""
    events_df = decode_fields(
        stream_table(spark, data_dir, "geo_messages"), "city", "timestamp"
    )
    return _materialize_windows(active_cities_per_window(events_df)).drop("window_end")
