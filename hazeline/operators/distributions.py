"""Histograms, exact quantiles and box plots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numbers import is_finite
from hazeline.operators.running import with_running_sums
from hazeline.sources.tables import create_local_table

# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
_IQR_MULTIPLIER = 1.5
# Prevents floating-point error from classifying a value on a fence as an outlier.
_FENCE_TOLERANCE = 1e-9
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Count finite values in equal-width bins from the minimum to the maximum, including empty bins.

    Returns a single bin if all values are equal, and no bins if there are no finite values.
    """
    values = df.filter(is_finite(column)).select(
        F.col(column).cast("double").alias("value")
    )
    min_value, max_value = values.agg(F.min("value"), F.max("value")).first()
    width = 0.0 if min_value is None else (max_value - min_value) / num_bins
    if not width:
        num_bins = 0 if min_value is None else 1
    bin_no = (
        F.least(F.floor((F.col("value") - min_value) / width), F.lit(num_bins - 1))
        if width
        else F.lit(0)
    )
    counts = values.groupBy(bin_no.cast("int").alias("bin_no")).count()

    edges = [
        (index, min_value + index * width, min_value + (index + 1) * width)
        for index in range(num_bins)
    ]
    all_bins = create_local_table(
        df.sparkSession,
        edges,
        {"bin_no": "int", "bin_start": "double", "bin_end": "double"},
    )
    joined = all_bins.join(F.broadcast(counts), "bin_no", "left")
    return joined.select(
        *all_bins.columns, F.coalesce("count", F.lit(0)).alias("readings")
    )


def with_cumulative_counts(value_counts: DataFrame, *keys: str) -> DataFrame:
    """Add ``through``, the cumulative sum of ``count`` over the whole table, ordered by the keys and ``value``."""
    return with_running_sums(
        value_counts, [*keys, "value"], {"through": F.col("count")}
    )


def value_at_index(index: Column) -> Column:
    """Return an aggregate over cumulative counts that selects the value at a zero-based index in sort order."""
    return F.min(F.when(F.col("through") > index, F.col("value")))


def _exact_quantiles(
    cumulative_counts: DataFrame, key: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per key. Unlike ``percentile``, no task buffers a key's values."""
    key_ranges = cumulative_counts.groupBy(key).agg(
        F.min(F.col("through") - F.col("count")).alias("start"),
        F.sum("count").alias("size"),
    )
    quantiles = []
    for name, probability in probabilities.items():
        position = probability * (F.col("size") - 1)
        lower, upper = (
            value_at_index(F.col("start") + index)
            for index in (F.floor(position), F.ceil(position))
        )
        quantiles.append(
            (lower + (upper - lower) * (position - F.floor(position))).alias(name)
        )
    return (
        cumulative_counts.join(F.broadcast(key_ranges), key)
        .groupBy(key, "size")
        .agg(*quantiles)
        .drop("size")
    )


def box_plots(
    df: DataFrame, key: str, column: str, selected_keys: Sequence[str]
) -> DataFrame:
    """Compute box plot statistics over finite values for each selected key, including keys with no values."""
    value_counts = (
        df.filter(F.col(key).isin(list(selected_keys)) & is_finite(column))
        .groupBy(key, F.col(column).alias("value"))
        .count()
    )
    cumulative_counts = with_cumulative_counts(value_counts, key)

    value = F.col("value")
    fence_offset = _IQR_MULTIPLIER * (F.col("q3") - F.col("q1")) + _FENCE_TOLERANCE
    is_inlier = value.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
    box_stats = (
        cumulative_counts.join(
            F.broadcast(_exact_quantiles(cumulative_counts, key, QUARTILES)), key
        )
        .groupBy(key)
        .agg(
            F.sum("count").alias("readings"),
            F.min(value).alias("min"),
            *(F.min(name).alias(name) for name in QUARTILES),
            F.max(value).alias("max"),
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(~is_inlier, F.col("count"))).alias("outliers"),
        )
    )
    keys_df = create_local_table(
        df.sparkSession, [(name,) for name in selected_keys], {key: "string"}
    )
    return keys_df.join(F.broadcast(box_stats), key, "left").fillna(
        0, ["readings", "outliers"]
    )
