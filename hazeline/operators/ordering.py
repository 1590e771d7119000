"""Select rows and values by sort order, without sorting all of a key's rows in one task.

Timestamp ties are common because one poll produces many events. A sort order is therefore always a list of
ascending columns that ends with an ID as the tiebreaker.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.numbers import as_column

SortOrder = Sequence[Column | str]

_MAX_TIME_SENTINEL = 2**63 - 1

# Rows per key that a ``last_rows_per_key`` task may receive for each input task.
_ROWS_PER_INPUT_TASK = 10


def time_sort_key(timestamp: Column | str) -> Column:
    """Convert a timestamp to a non-null sort key in epoch microseconds, with null timestamps sorting last."""
    return F.coalesce(F.unix_micros(timestamp), F.lit(_MAX_TIME_SENTINEL))


def event_order() -> list[Column]:
    """Return the sort order for lake events: event time (nulls last), then event ID."""
    return [time_sort_key("event_time"), F.col("event_id")]


def composite_sort_key(order: SortOrder) -> Column:
    """Combine the sort columns into a single comparable struct."""
    return F.struct(
        *(as_column(column).alias(f"_{index}") for index, column in enumerate(order))
    )


def last_value(column: str, order: SortOrder) -> Column:
    """Return an aggregate for the column's last non-null value, aliased to the column name."""
    return F.max_by(
        column, F.when(F.col(column).isNotNull(), composite_sort_key(order))
    ).alias(column)


def first_value(column: str, order: SortOrder) -> Column:
    """Return an aggregate for the column's first non-null value."""
    return F.min_by(
        column, F.when(F.col(column).isNotNull(), composite_sort_key(order))
    )


def last_rows_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the last ``limit`` rows for each key.

    Spark applies the limit in every input task before the shuffle. A large limit still leaves many
    candidate rows for a hot key, so a salted pass reduces them first.
    """
    descending_order = [as_column(column).desc() for column in order]

    def keep_last_rows(candidates: DataFrame, *partition_columns: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*descending_order)
        )
        return (
            candidates.withColumn("_age", row_number)
            .filter(F.col("_age") <= limit)
            .drop("_age")
        )

    num_salt_buckets = limit // _ROWS_PER_INPUT_TASK
    if num_salt_buckets > 1:
        df = keep_last_rows(
            df.withColumn("_lane", F.spark_partition_id() % num_salt_buckets),
            *keys,
            "_lane",
        ).drop("_lane")
    return keep_last_rows(df, *keys)


def top_rows(
    df: DataFrame, order: SortOrder, limit: int, *, descending: bool = False
) -> DataFrame:
    """Return the first ``limit`` rows in sort order, with a one-based ``rank_no``. Null sorts as the smallest value."""
    sort_columns = [
        as_column(column).desc() if descending else as_column(column)
        for column in order
    ]
    return _with_row_number(
        df.orderBy(*sort_columns).limit(limit), order, "rank_no", descending
    )


def tail_rows(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the last ``limit`` rows in sort order, with ``point_no`` starting at 1 for the earliest."""
    last_rows = df.orderBy(*(as_column(column).desc() for column in order)).limit(limit)
    return _with_row_number(last_rows, order, "point_no", descending=False)


def _with_row_number(
    limited_df: DataFrame, order: SortOrder, output_column: str, descending: bool
) -> DataFrame:
    entry = F.struct(
        composite_sort_key(order).alias("position"),
        F.struct(*limited_df.columns).alias("row"),
    )
    entries = limited_df.agg(
        F.sort_array(F.collect_list(entry), asc=not descending).alias("entries")
    )
    return entries.select(F.posexplode("entries")).select(
        (F.col("pos") + 1).alias(output_column), "col.row.*"
    )
