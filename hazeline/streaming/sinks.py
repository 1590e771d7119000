"""Streaming sinks. File outputs contain each row exactly once, regardless of when a job stops or fails.

A sink's ``every`` is its trigger interval. With ``AVAILABLE_NOW`` it processes all available data and stops.
"""

import logging
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from threading import Event

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hazeline.functions.times import to_interval_string
from hazeline.schemas import ENVELOPE_SCHEMA
from hazeline.sources.lake import PARTITION_FILES_GLOB, with_event_date
from hazeline.sources.topics import FolderTopic, Topic
from hazeline.storage import exists, find, move, move_files

log = logging.getLogger(__name__)

Job = StreamingQuery | Sequence[StreamingQuery]
BatchHandler = Callable[[DataFrame, int], object]

TriggerInterval = timedelta | None
AVAILABLE_NOW: TriggerInterval = None
LAKE_TRIGGER_INTERVAL = timedelta(seconds=10)
REPORT_TRIGGER_INTERVAL = timedelta(seconds=15)

_MAX_LOGGED_ROWS = 20
_ROWS_PER_FILE = 2_000_000
_PARTITION_COLUMN = "section"


def _start(
    writer: DataStreamWriter, checkpoint: str, every: TriggerInterval
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if every is AVAILABLE_NOW
        else {"processingTime": to_interval_string(every)}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def append_to_folder(
    stream: DataFrame, path: str, checkpoint: str, every: TriggerInterval
) -> StreamingQuery:
    """Append the stream's finalized rows to a Parquet directory."""
    return _start(
        stream.writeStream.format("parquet").option("path", path), checkpoint, every
    )


def append_to_lake(
    events: DataFrame,
    path: str,
    checkpoint: str,
    every: TriggerInterval = LAKE_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append events to a Parquet lake partitioned by ``event_date``."""
    writer = (
        with_event_date(events)
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", path)
    )
    return _start(writer, checkpoint, every)


def start_noop_sink(
    stream: DataFrame, checkpoint: str, every: TriggerInterval
) -> StreamingQuery:
    """Run a stream only to populate its checkpointed state, discarding the output."""
    return _start(stream.writeStream.format("noop"), checkpoint, every)


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: TriggerInterval,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` on every micro-batch, including empty ones. Each action on a batch re-reads the source."""
    return _start(
        stream.writeStream.outputMode(mode).foreachBatch(handler), checkpoint, every
    )


def for_each_nonempty_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: TriggerInterval,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` on each non-empty micro-batch, caching it so that actions don't re-read the source."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # count() evaluates every partition, which stateful operators need in order to commit their state.
            if batch_df.count():
                handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return for_each_batch(stream, process_batch, checkpoint, every, mode)


def write_batch(
    batch_df: DataFrame, path: str, batch_id: int, *partition_columns: str
) -> str:
    """Idempotently write a batch to its own directory under ``path``, optionally partitioned, and return the directory.

    Rows are written to a hidden staging directory and committed with a rename. A retry skips a batch that is
    already committed, so downstream readers of ``path`` don't see duplicates. The directory name includes the
    query ID, so batches from a new checkpoint aren't mistaken for retries.
    """
    spark = batch_df.sparkSession
    batch_dir = f"{path}/batch={spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
    if not exists(spark, batch_dir):
        staging_dir = f"{path}/_unfinished-{uuid.uuid4().hex}"
        batch_df.write.parquet(staging_dir, partitionBy=list(partition_columns) or None)
        move(spark, staging_dir, batch_dir)
    return batch_dir


def publish_batch(messages: DataFrame, topic: Topic, batch_id: int) -> None:
    """Publish a batch: exactly once to a ``FolderTopic``, or at least once to Kafka."""
    if isinstance(topic, FolderTopic):
        write_batch(messages.select(*ENVELOPE_SCHEMA), topic.path, batch_id)
    else:
        topic.publish(messages)


def add_batch_to_lake(
    events: DataFrame, lake: str, batch_id: int, estimated_rows: int
) -> None:
    """Append a batch to the lake's date partitions, and log the batch ID and the first rows written.

    The batch is committed to a hidden directory and its files are then moved into the lake. A retry moves any
    remaining files.
    """
    spark = events.sparkSession
    dated_df = with_event_date(events)
    repartitioned_df = dated_df.repartition(
        math.ceil(estimated_rows / _ROWS_PER_FILE), events.columns[0]
    )
    batch_dir = write_batch(
        repartitioned_df, f"{lake}/_batches", batch_id, "event_date"
    )
    files = find(spark, batch_dir, PARTITION_FILES_GLOB)
    move_files(spark, batch_dir, lake, files)
    if files and log.isEnabledFor(logging.INFO):
        written_df = spark.read.schema(events.schema).parquet(
            *(f"{lake}/{file}" for file in files)
        )
        log.info(
            "Batch %d:\n%s",
            batch_id,
            "\n".join(str(row.asDict()) for row in written_df.head(_MAX_LOGGED_ROWS)),
        )


def report_changes(
    summary: DataFrame,
    path: str | None,
    checkpoint: str,
    every: TriggerInterval = REPORT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Write a streaming aggregation's updated rows to ``path``, or untruncated to the console if ``path`` is None."""
    if path is None:
        console_writer = (
            summary.writeStream.outputMode("update")
            .format("console")
            .option("truncate", "false")
        )
        return _start(console_writer, checkpoint, every)

    def write_updates(updates_df: DataFrame, batch_id: int) -> None:
        write_batch(updates_df, path, batch_id)

    return for_each_nonempty_batch(
        summary, write_updates, checkpoint, every, mode="update"
    )


def upsert_changes(
    summary: DataFrame,
    path: str,
    key_columns: Sequence[str],
    partition_expr: Column,
    checkpoint: str,
    every: TriggerInterval = REPORT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a Parquet table, keeping the latest row per key.

    ``partition_expr`` must be a non-null integer derived from the key columns. The table is partitioned by it,
    and each batch rewrites only the affected partitions. These are first staged in full in the checkpoint
    directory. If the job fails during the overwrite, the retry uses the staged copy, so no unchanged rows are
    lost from a partially overwritten partition.
    """
    staging_dir = f"{checkpoint}/pending"

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        spark = updates_df.sparkSession
        staged_batch_dir = f"{staging_dir}/batch={batch_id}"
        if not exists(spark, path):
            _overwrite(
                updates_df.repartitionByRange(_PARTITION_COLUMN, *key_columns),
                path,
                "dynamic",
                _PARTITION_COLUMN,
            )
            return
        if not (
            exists(spark, f"{staging_dir}/_SUCCESS") and exists(spark, staged_batch_dir)
        ):
            merged_df = _merge_partitions(
                updates_df, path, key_columns
            ).repartitionByRange(_PARTITION_COLUMN, *key_columns)
            _overwrite(
                merged_df.withColumn("batch", F.lit(batch_id)),
                staging_dir,
                "static",
                "batch",
                _PARTITION_COLUMN,
            )
        _overwrite(
            spark.read.schema(updates_df.schema).parquet(staged_batch_dir),
            path,
            "dynamic",
            _PARTITION_COLUMN,
        )

    return for_each_nonempty_batch(
        summary.withColumn(_PARTITION_COLUMN, partition_expr),
        upsert_batch,
        checkpoint,
        every,
        mode="update",
    )


def _merge_partitions(
    updates_df: DataFrame, path: str, key_columns: Sequence[str]
) -> DataFrame:
    """Union the updated rows with the unchanged existing rows of the affected partitions."""
    affected_partitions = [
        row[_PARTITION_COLUMN]
        for row in updates_df.select(_PARTITION_COLUMN).distinct().collect()
    ]
    existing_df = (
        updates_df.sparkSession.read.schema(updates_df.schema)
        .parquet(path)
        .filter(F.col(_PARTITION_COLUMN).isin(affected_partitions))
    )
    return updates_df.unionByName(
        existing_df.join(
            updates_df,
            [existing_df[key].eqNullSafe(updates_df[key]) for key in key_columns],
            "anti",
        )
    )


def _overwrite(
    df: DataFrame, path: str, overwrite_mode: str, *partition_columns: str
) -> None:
    df.write.partitionBy(*partition_columns).mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    ).parquet(path)


@contextmanager
def _stop_on_exit(job: Job) -> Iterator[Sequence[StreamingQuery]]:
    """Yield a job's queries and stop them all on exit, even if the block raises."""
    queries = job if isinstance(job, Sequence) else [job]
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def await_all(job: Job) -> None:
    """Wait for all of a job's queries to terminate. If one fails, stop them all and raise its error."""
    with _stop_on_exit(job) as queries:
        for query in queries:
            query.awaitTermination()


def await_any(job: Job, stop_event: Event | None = None) -> None:
    """Wait until any of a job's queries terminates or ``stop_event`` is set, then stop them all."""
    stop_event = stop_event or Event()
    with _stop_on_exit(job) as queries:
        while not stop_event.is_set() and not any(
            query.awaitTermination(1) for query in queries
        ):
            pass
