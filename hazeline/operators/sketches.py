"""Approximate aggregates from mergeable, bounded-size sketches, for when exact results are too expensive."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numbers import is_finite
from hazeline.functions.times import parse_local_minute
from hazeline.operators.windows import aggregate_windows

# The theta sketch keeps the 2^14 smallest hashes. It is exact up to that many distinct values and has a standard
# error of 0.8% beyond that. Its estimate depends only on the set of values, not on their order or duplicates.
_DISTINCT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def _distinct_sketch(column: str) -> Column:
    # Hash first because the sketch would skip empty strings, which are valid values here.
    return F.theta_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _DISTINCT_SKETCH_BITS
    )


def approximate_quantiles(
    df: DataFrame, key: str, column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute approximate quantiles and the exact ``count``, ``min`` and ``max`` of finite values per non-null key."""
    estimates = F.percentile_approx(
        column, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        df.filter(F.col(key).isNotNull() & is_finite(column))
        .groupBy(key)
        .agg(
            F.count("*").alias("count"),
            F.min(column).alias("min"),
            *(estimates[index].alias(name) for index, name in enumerate(probabilities)),
            F.max(column).alias("max"),
        )
    )


def approximate_coverage(history: DataFrame) -> DataFrame:
    """Count records and estimate distinct countries and locations per month.

    Records without a parseable timestamp fall under the ``unknown`` period, and ``all`` holds the overall totals.
    """
    sketch_columns = {"countries": "country", "locations": "location_name"}
    month = F.substring(
        parse_local_minute("last_updated").cast("date").cast("string"), 1, 7
    )
    monthly = history.groupBy(F.coalesce(month, F.lit("unknown")).alias("period")).agg(
        F.count("*").alias("total_records"),
        *(
            _distinct_sketch(column).alias(name)
            for name, column in sketch_columns.items()
        ),
    )
    overall = monthly.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("total_records"), F.lit(0)).alias("total_records"),
        *(
            F.theta_union_agg(name, _DISTINCT_SKETCH_BITS).alias(name)
            for name in sketch_columns
        ),
    )
    return monthly.unionByName(overall).withColumns(
        {name: F.theta_sketch_estimate(name) for name in sketch_columns}
    )


def active_cities_per_window(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct cities per five-minute window. Streaming state is one sketch per window."""
    return aggregate_windows(
        events,
        F.count("*").alias("events"),
        F.theta_sketch_estimate(_distinct_sketch("city")).alias("active_cities"),
        keys=(),
    )
