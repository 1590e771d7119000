"""Running totals and maxima over a whole table.

An unpartitioned window would sort the table in one task. Instead, the table is range-partitioned and the window
runs per partition. Results are then combined with a prefix aggregate of all preceding partitions, read from a
lookup table with one row per partition.
"""

import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.operators.ordering import SortOrder
from hazeline.sources.tables import create_local_table
from hazeline.storage import materialize


def with_running_sums(
    df: DataFrame, order: SortOrder, sums: Mapping[str, Column]
) -> DataFrame:
    """Add a running sum, including the current row, for each named non-null integer expression."""
    return _with_running_aggregate(df, order, sums, F.sum, operator.add, operator.add)


def with_running_maxima(
    df: DataFrame, order: SortOrder, maxima: Mapping[str, Column]
) -> DataFrame:
    """Add a running maximum, including the current row, for each named non-null integer expression."""
    return _with_running_aggregate(df, order, maxima, F.max, max, F.greatest)


def _with_running_aggregate(
    df: DataFrame,
    order: SortOrder,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine_scalars: Callable[[int, int], int],
    combine_columns: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries come from a sample, so materialize to ensure both passes see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    partition_totals = (
        partitioned.groupBy("_range").agg(*map(aggregate, values.values())).collect()
    )

    prefix_rows, acc = [], None
    for partition_id, *totals in sorted(partition_totals):
        if acc is not None:
            prefix_rows.append((partition_id, acc))
        acc = totals if acc is None else list(map(combine_scalars, acc, totals))
    prefix_aggregates = create_local_table(
        df.sparkSession, prefix_rows, {"_range": "int", "_earlier": "array<bigint>"}
    )

    window_spec = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    windowed = partitioned.withColumns(
        {name: aggregate(value).over(window_spec) for name, value in values.items()}
    )
    global_aggregates = {
        name: F.coalesce(
            combine_columns(F.col("_earlier")[index], F.col(name)), F.col(name)
        )
        for index, name in enumerate(values)
    }
    return (
        windowed.join(F.broadcast(prefix_aggregates), "_range", "left")
        .withColumns(global_aggregates)
        .drop("_range", "_earlier")
    )
