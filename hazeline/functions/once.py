"""Prevent expensive expressions from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(**columns: Column) -> Column:
    """Wrap the named columns in a single ``select`` expression that evaluates each only once per row.

    Catalyst inlines a column's expression into every filter that references it. For parsers this duplicates work
    and quickly generates a method too large for the JVM to compile. Filters aren't pushed below a generator, so the
    columns are emitted by a single-row generator. The trade-off is that Spark can't prune them.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
