"""Candidate split thresholds for tree features, matching those Spark ML computes for the same data and seed."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

_MAX_BINS = 32
_SAMPLE_ROWS = 10_000


def compute_bin_edges(
    df: DataFrame, features: Sequence[str], seed: int, num_rows: int | None = None
) -> list[np.ndarray]:
    """Return each feature's ascending thresholds. As in Spark ML, these are quantiles of about 10,000 sampled rows.

    Pass ``num_rows`` to avoid an extra scan to count the rows.
    """
    num_rows = num_rows or df.count()
    fraction = min(_SAMPLE_ROWS / num_rows, 1.0)
    sample = _sample_rows(df.select(*features), fraction, seed).toArrow()
    return [
        _compute_thresholds(
            values.to_numpy(), fraction * num_rows, min(_MAX_BINS, num_rows)
        )
        for values in sample.columns
    ]


def _sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the JVM RDD to match Spark ML. DataFrame and Python RDD sampling use different random generators."""
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _compute_thresholds(
    sample: np.ndarray, expected_rows: float, num_bins: int
) -> np.ndarray:
    """Return midpoints that form roughly equal-frequency bins. Any shortfall from ``expected_rows`` counts as zeros."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    zero_count = expected_rows - counts.sum()
    if zero_count > np.finfo(float).eps * counts.sum() * 100:
        zero_index = values.searchsorted(0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    thresholds = []
    cumulative_counts = counts.cumsum()
    target_count = expected_rows / num_bins
    for midpoint, previous_count, current_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(previous_count - target_count) < abs(current_count - target_count):
            thresholds.append(midpoint)
            target_count += expected_rows / num_bins
    return np.array(thresholds)
