"""Replay a log of messages or events through a streaming job in arrival order.

A replay reprocesses recorded traffic with the same code that runs in production. The log is partitioned into
batches called deliveries. For each one, the job resumes from its checkpoint, processes the delivery and stops.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hazeline.functions.times import shift_timestamp, window_start_micros
from hazeline.operators.telemetry import ARRIVAL_INTERVAL
from hazeline.session import ensure_parallelism
from hazeline.storage import make_folder, move
from hazeline.streaming.sinks import Job, await_all


def by_clock_hour() -> Column:
    """Assign rows to one delivery per UTC hour of arrival."""
    return window_start_micros("arrived_at", timedelta(hours=1))


def by_equal_intervals(
    log_df: DataFrame, num_deliveries: int, time_column: str = "arrived_at"
) -> Column:
    """Bucket rows into equal-duration deliveries of whole arrival intervals. Null timestamps go to the first."""
    arrival_micros = window_start_micros(time_column, ARRIVAL_INTERVAL)
    min_micros, max_micros = (
        log_df.agg(F.min(arrival_micros), F.max(arrival_micros)).fillna(0).first()
    )
    return F.coalesce(
        F.floor(
            (arrival_micros - min_micros)
            / (max_micros - min_micros + 1)
            * num_deliveries
        ),
        F.lit(0),
    )


def by_elapsed_time(log_df: DataFrame, duration: timedelta) -> Column:
    """Assign delivery 0 to rows arriving less than ``duration`` after the first message, and 1 to the rest."""
    return (
        F.col("arrived_at")
        >= log_df.agg(shift_timestamp(F.min("arrived_at"), duration)).scalar()
    ).cast("int")


class Replay:
    """Partition a log into numbered deliveries and replay them in order. The log's first column must be an ID."""

    def __init__(self, log_df: DataFrame, delivery_expr: Column, work_dir: str):
        self._spark = log_df.sparkSession
        self._schema = log_df.schema
        self._waiting = f"{work_dir}/waiting"
        self._released = f"{work_dir}/released"

        observation = Observation()
        # Logs are stored roughly in time order, so each delivery spans only a subset of the input splits.
        deliveries_df = ensure_parallelism(
            log_df, log_df.columns[0], splits_per_core=4
        ).withColumn("delivery", delivery_expr)
        deliveries_df = deliveries_df.observe(
            observation, F.collect_set("delivery").alias("numbers")
        )
        deliveries_df.write.partitionBy("delivery").parquet(self._waiting)
        self._pending = sorted(observation.get["numbers"])
        make_folder(self._spark, self._released)

    def run(
        self, start_job: Callable[[DataFrame], Job], *, through: int | None = None
    ) -> None:
        """Replay pending deliveries, up to and including ``through`` if given. The job must stop once caught up."""
        while self._pending and (through is None or self._pending[0] <= through):
            delivery_id = self._pending.pop(0)
            move(
                self._spark,
                f"{self._waiting}/delivery={delivery_id}",
                f"{self._released}/{delivery_id}",
            )
            stream = self._spark.readStream.schema(self._schema).parquet(
                self._released, recursiveFileLookup=True
            )
            await_all(start_job(stream))
