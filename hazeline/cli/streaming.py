"""CLI commands that stream from a topic or a lake. Each resumes from its checkpoint."""

from argparse import Namespace
from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession

from hazeline.cli.commands import (
    WIND_FACTOR_OPTION,
    Command,
    Option,
    command,
    optional_option,
    required_option,
    seconds,
    stop_request,
)
from hazeline.operators.snapshots import ALL_CITIES
from hazeline.sources.lake import stream_lake, wait_for_lake
from hazeline.sources.topics import topic_at
from hazeline.streaming import monitors, scoring
from hazeline.streaming.board import BOARD_REFRESH_INTERVAL, start_live_board
from hazeline.streaming.sinks import (
    AVAILABLE_NOW,
    LAKE_TRIGGER_INTERVAL,
    REPORT_TRIGGER_INTERVAL,
    await_all,
    await_any,
)
from hazeline.streaming.upgrade import start_upgrade

COMMANDS: list[Command] = []


def _trigger_options(default_interval: timedelta) -> tuple[Option, ...]:
    return (
        required_option("--checkpoint", "folder for the job's position and state"),
        optional_option(
            "--every", "seconds between batches", type=seconds, default=default_interval
        ),
        optional_option(
            "--drain", "process what is waiting, then stop", action="store_true"
        ),
    )


def _stream_options(
    output_help: str, default_interval: timedelta, *, needs_output: bool = True
) -> tuple[Option, ...]:
    return (
        required_option("--topic", "kafka://host:port/name, or a folder"),
        (
            required_option("--output", output_help)
            if needs_output
            else optional_option("--output", output_help)
        ),
        *_trigger_options(default_interval),
        optional_option(
            "--from-start",
            "with a new checkpoint, read a Kafka topic's old messages too",
            action="store_true",
        ),
        optional_option(
            "--batch-limit",
            "most messages (Kafka) or files (folder) in a batch",
            type=int,
        ),
    )


_TREE_OPTIONS = (
    *_stream_options("the lake", LAKE_TRIGGER_INTERVAL),
    required_option("--model", "saved tree model"),
    optional_option(
        "--report", "folder for the changed windows; they go to the console without it"
    ),
    optional_option(
        "--report-every",
        "seconds between reports",
        type=seconds,
        default=REPORT_TRIGGER_INTERVAL,
    ),
    WIND_FACTOR_OPTION,
)


def _run_streaming_job(args: Namespace, start_job: Callable) -> None:
    """Run a job until its source is drained or, without ``--drain``, until it is stopped or any query terminates."""
    if args.drain:
        await_all(start_job(args.checkpoint, every=AVAILABLE_NOW))
    else:
        with stop_request() as stop_event:
            await_any(start_job(args.checkpoint, every=args.every), stop_event)


def _consume_topic(
    spark: SparkSession, args: Namespace, start_job: Callable, **job_kwargs
) -> None:
    messages = topic_at(
        args.topic, from_start=args.from_start, batch_limit=args.batch_limit
    ).stream(spark)
    _run_streaming_job(args, partial(start_job, messages, args.output, **job_kwargs))


def _consume_with_tree_model(
    spark: SparkSession, args: Namespace, start_job: Callable
) -> None:
    report_kwargs = {
        "report": args.report,
        "report_every": AVAILABLE_NOW if args.drain else args.report_every,
    }
    _consume_topic(
        spark,
        args,
        start_job,
        model=args.model,
        wind_factor=args.wind_factor,
        **report_kwargs,
    )


@command(COMMANDS, *_TREE_OPTIONS)
def score_forest(spark: SparkSession, args: Namespace) -> None:
    """Version 1: score basic messages into a lake and report five-minute averages."""
    _consume_with_tree_model(spark, args, scoring.start_forest_scoring)


@command(COMMANDS, *_TREE_OPTIONS)
def score_boosted(spark: SparkSession, args: Namespace) -> None:
    """Version 2: score geo messages into a lake and report volatile windows."""
    _consume_with_tree_model(spark, args, scoring.start_boosted_scoring)


@command(
    COMMANDS,
    *_stream_options("the lake", REPORT_TRIGGER_INTERVAL),
    required_option("--model", "saved network"),
)
def score_sequences(spark: SparkSession, args: Namespace) -> None:
    """Version 3: score each geo message from its city's last ten into a lake."""
    _consume_topic(spark, args, scoring.start_sequence_scoring, model=args.model)


@command(COMMANDS, *_stream_options("the lake", LAKE_TRIGGER_INTERVAL))
def clean_events(spark: SparkSession, args: Namespace) -> None:
    """Append model-ready geo events to a lake, unscored."""
    _consume_topic(spark, args, monitors.start_cleaning)


@command(
    COMMANDS,
    *_stream_options("accepted events", LAKE_TRIGGER_INTERVAL),
    required_option("--quarantine", "rejected messages"),
)
def validate_messages(spark: SparkSession, args: Namespace) -> None:
    """Pass valid geo messages on and keep the others with a reason."""
    _consume_topic(spark, args, monitors.start_validation, quarantine=args.quarantine)


@command(
    COMMANDS,
    *_stream_options(
        "the geo topic: kafka://host:port/name, or a folder", LAKE_TRIGGER_INTERVAL
    ),
    required_option("--coordinates", "Parquet table of city, lat, lon"),
    required_option("--rejected", "folder for the messages that can't be upgraded"),
)
def upgrade_topic(spark: SparkSession, args: Namespace) -> None:
    """Republish basic messages in the geo format, which versions 2 and 3 can score."""
    _consume_topic(
        spark,
        args,
        start_upgrade,
        coordinates=spark.read.parquet(args.coordinates),
        rejected=args.rejected,
    )


@command(
    COMMANDS,
    *_stream_options("table with one row per city", REPORT_TRIGGER_INTERVAL),
    optional_option(
        "--sections",
        "folders of the table, each rewritten only if changed; set it once",
        type=int,
        default=1,
    ),
)
def track_readings(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of each city's current readings."""
    _consume_topic(spark, args, monitors.start_current_readings, sections=args.sections)


@command(
    COMMANDS,
    *_stream_options(
        "table of windows; without it, their changes go to the console",
        REPORT_TRIGGER_INTERVAL,
        needs_output=False,
    ),
    optional_option(
        "--keep",
        "which versions of a window to store",
        choices=list(monitors.WINDOW_SINKS),
        default="current",
    ),
)
def track_windows(spark: SparkSession, args: Namespace) -> None:
    """Store five-minute temperature figures per city."""
    _consume_topic(
        spark,
        args,
        monitors.start_temperature_windows,
        keep=args.keep if args.output else "changes",
    )


@command(
    COMMANDS,
    *_stream_options("table with one row per message", REPORT_TRIGGER_INTERVAL),
    optional_option(
        "--idle-limit",
        "seconds of silence after which a city's buffer is forgotten",
        type=seconds,
    ),
)
def track_buffers(spark: SparkSession, args: Namespace) -> None:
    """Log how full each city's sequence buffer is at every message."""
    _consume_topic(spark, args, monitors.start_buffer_log, idle_limit=args.idle_limit)


@command(COMMANDS, *_stream_options("table of alerts", REPORT_TRIGGER_INTERVAL))
def raise_alerts(spark: SparkSession, args: Namespace) -> None:
    """Store an alert whenever a city's last five temperatures swing too much."""
    _consume_topic(spark, args, monitors.start_volatility_alerts)


@command(
    COMMANDS,
    required_option("--lake", "folder of scored events"),
    required_option("--board", "folder for the panels; earlier ones are replaced"),
    *_trigger_options(BOARD_REFRESH_INTERVAL),
    optional_option("--city", "the selected city", default=ALL_CITIES),
)
def follow_lake(spark: SparkSession, args: Namespace) -> None:
    """Keep a live board current, reading only the lake's new files. The lake needn't exist yet."""
    with stop_request() as stop_event:
        if args.drain:
            stop_event.set()
        if not wait_for_lake(spark, args.lake, stop_event):
            return
    _run_streaming_job(
        args,
        partial(
            start_live_board,
            stream_lake(spark, args.lake),
            args.board,
            selection=args.city,
        ),
    )
