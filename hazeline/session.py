"""SparkSession configuration and helpers for partition sizing and parallelism."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These settings do not affect query results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Reuse generated code across micro-batches and dashboard refreshes, which repeat the same plans.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of each column expression takes several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ROWS_PER_TASK = 50_000


def build_session(
    app_name: str = "hazeline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Master and resources are left to ``spark-submit``.

    Unless configured explicitly, local sessions use one shuffle partition per core instead of Spark's default 200.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None
    ):
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Estimate partitions for expensive work by row count: at least one per core, capped at the shuffle setting.

    By default, Spark coalesces partitions by input size in bytes, which is a poor proxy for a model's compute cost.
    """
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK),
    )


def ensure_parallelism(
    df: DataFrame, id_column: str, splits_per_core: int = 1
) -> DataFrame:
    """Repartition a file scan across all cores before expensive per-row work if it has too few input splits.

    A table that already has enough splits is returned unchanged, avoiding a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= splits_per_core * num_cores
        else df.repartition(num_cores, id_column)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
