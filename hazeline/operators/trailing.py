"""Rolling window aggregates that handle skewed keys.

``Window.partitionBy(key)`` sorts all of a key's rows in one task, and one city can account for a third of a
data lake. A key that is too large for one task is therefore split, in sort order, into blocks of roughly equal
size. The end of each block is copied into the next as context, and the window runs per block::

    rows of one key   . . . . . . . a . . b . . . . . . c . . d . . . .
    block 0           -------------------|
    block 1                         context--------------------|
    block 2                                             context--------

The boundaries a, b, c, d are sampled rows, chosen so that enough sampled rows lie between a and b, and
between c and d, to fill a window frame. Sampling therefore only affects how balanced the blocks are. The
result is exact, and the data is shuffled once.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.operators.ordering import SortOrder, composite_sort_key
from hazeline.session import get_shuffle_partitions, estimate_num_partitions
from hazeline.sources.tables import create_local_table

MIN_BLOCK_ROWS_SETTING = "spark.hazeline.minBlockRows"
_MIN_BLOCK_ROWS = 1000
# Blocks are hash-partitioned, so the load is balanced only if each task gets many of them.
_BLOCKS_PER_TASK = 16
# Splitting costs an extra scan, so it is only worthwhile for keys larger than this many minimum-size blocks.
_MIN_BLOCKS_PER_KEY = 10

# One row in this many is copied into the next block as context.
_ROWS_PER_CONTEXT_ROW = 16


@dataclass(frozen=True)
class _SkewSplitPlan:
    """Row counts of the skewed keys to split, the target block size, and the number of tasks for the whole input."""

    key_rows: dict[object, int]
    block_rows: int
    tasks: int


def with_rolling_aggregates(
    df: DataFrame,
    key: str,
    order: SortOrder,
    window_size: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add each aggregate over the current row and the ``window_size - 1`` preceding rows with the same key.

    Null is treated as a regular key. Rows that tie in the sort order stay in the same block. ``df`` is scanned
    up to three times (key counts, sampling, aggregation), so materialize an expensive input first.
    """
    if window_size < 2:
        raise ValueError("A trailing frame needs at least two rows.")
    split_plan = _plan_skew_split(df, key)
    result, partition_columns = df, [key]
    if split_plan.key_rows:
        result = _split_into_blocks(df, key, order, window_size - 1, split_plan)
        partition_columns = [key, "_block"]

    window_spec = (
        Window.partitionBy(*partition_columns)
        .orderBy(*order)
        .rowsBetween(1 - window_size, Window.currentRow)
    )
    result = result.repartition(split_plan.tasks, *partition_columns)
    result = result.withColumns(
        {name: aggregate.over(window_spec) for name, aggregate in aggregates.items()}
    )
    return (
        result.filter(F.col("_is_context") == 0).drop("_block", "_is_context")
        if split_plan.key_rows
        else result
    )


def _plan_skew_split(df: DataFrame, key: str) -> _SkewSplitPlan:
    """Find the skewed keys, which fill more than two blocks. There are always fewer such keys than blocks."""
    spark = df.sparkSession
    min_block_rows = int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(_MIN_BLOCK_ROWS)))
    num_blocks = _BLOCKS_PER_TASK * get_shuffle_partitions(spark)
    top_counts = (
        df.rollup(key)
        .agg(F.count("*").alias("_rows"), F.grouping(key).alias("_is_total"))
        .filter(F.col("_rows") > _MIN_BLOCKS_PER_KEY * min_block_rows)
        .orderBy(F.desc("_rows"))
        .limit(num_blocks)
        .collect()
    )
    total_rows = max((row["_rows"] for row in top_counts), default=0)
    block_rows = max(min_block_rows, total_rows // num_blocks)
    skewed_key_counts = (
        row
        for row in top_counts
        if not row["_is_total"] and row["_rows"] > 2 * block_rows
    )
    return _SkewSplitPlan(
        {row[key]: row["_rows"] for row in skewed_key_counts},
        block_rows,
        estimate_num_partitions(spark, total_rows),
    )


def _compute_block_boundaries(
    df: DataFrame,
    key: str,
    order: SortOrder,
    context_rows: int,
    split_plan: _SkewSplitPlan,
) -> DataFrame:
    """Return each skewed key's sorted boundaries, which alternate between context start and block start.

    There are about two per block, so their number scales with cluster size rather than data volume.
    """
    samples_per_block = _ROWS_PER_CONTEXT_ROW * context_rows
    skewed_keys = create_local_table(
        df.sparkSession,
        [(value,) for value in split_plan.key_rows],
        {"_key": dict(df.dtypes)[key]},
    )
    sample = (
        df.sample(min(1.0, samples_per_block / split_plan.block_rows), seed=0)
        .join(F.broadcast(skewed_keys), F.col(key).eqNullSafe(F.col("_key")))
        .select("_key", composite_sort_key(order).alias("_position"))
    )
    rank_in_block = (
        F.dense_rank().over(Window.partitionBy("_key").orderBy("_position"))
        % samples_per_block
    )
    return (
        sample.withColumn("_place", rank_in_block)
        .filter(F.col("_place").isin(samples_per_block - context_rows, 0))
        .groupBy("_key")
        .agg(F.sort_array(F.collect_set("_position")).alias("_edges"))
    )


def _split_into_blocks(
    df: DataFrame,
    key: str,
    order: SortOrder,
    context_rows: int,
    split_plan: _SkewSplitPlan,
) -> DataFrame:
    """Assign each row a ``_block`` and copy context rows into the next block, with ``_is_context`` set to 1."""
    boundaries = _compute_block_boundaries(df, key, order, context_rows, split_plan)
    joined = df.join(
        F.broadcast(boundaries), F.col(key).eqNullSafe(F.col("_key")), "left"
    )
    joined = joined.withColumns(
        {"_position": composite_sort_key(order), "_passed": F.lit(0)}
    )

    # Binary search for the number of boundaries at or before the row, allowing for twice the expected count.
    max_boundaries = 4 * math.ceil(
        max(split_plan.key_rows.values()) / split_plan.block_rows
    )
    boundary_count = F.col("_passed")
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        is_boundary_reached = F.get("_edges", boundary_count + step - 1) <= F.col(
            "_position"
        )
        joined = joined.withColumn(
            "_passed",
            F.when(is_boundary_reached, boundary_count + step).otherwise(
                boundary_count
            ),
        )

    with_context = joined.select(
        *df.columns,
        boundary_count,
        F.explode(F.sequence(F.lit(0), boundary_count % 2)).alias("_is_context")
    )
    return with_context.withColumn(
        "_block", F.shiftright(boundary_count, 1) + F.col("_is_context")
    ).drop("_passed")
