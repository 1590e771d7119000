"""Top-k reports. Null keys are excluded, and ties are broken by key in ascending code point order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numbers import is_finite
from hazeline.operators.ordering import top_rows


def top_keys_by_mean(
    df: DataFrame, key: str, column: str, limit: int, *, highest: bool = True
) -> DataFrame:
    """Return the keys with the highest or lowest ``mean`` of their finite values, numbered by ``rank_no``."""
    means = (
        df.filter(F.col(key).isNotNull() & is_finite(column))
        .groupBy(key)
        .agg(F.avg(column).alias("mean"))
    )
    return top_rows(means, [-F.col("mean") if highest else F.col("mean"), key], limit)


def top_keys_by_count(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the most frequent keys with their row counts as ``readings``, numbered by ``rank_no``."""
    counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("readings"))
    )
    return top_rows(counts, [-F.col("readings"), key], limit)


def collect_most_frequent_keys(df: DataFrame, key: str, limit: int) -> list:
    """Collect the ``limit`` most frequent keys to the driver, for use as a filter on a later scan."""
    return [row[key] for row in top_keys_by_count(df, key, limit).collect()]
