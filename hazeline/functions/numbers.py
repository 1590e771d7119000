"""Numeric sanitization helpers. Spark sorts NaN above all other values, so NaN and infinities become null."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which would also accept "12d" and "0x1p3".
DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_finite(number: Column | str) -> Column:
    """Return whether the number is finite (null for null). Uses two comparisons for Parquet predicate pushdown."""
    number = as_column(number)
    return (number > -math.inf) & (number < math.inf)


def all_finite(columns: Iterable[Column | str]) -> Column:
    """Return true if all columns are finite, otherwise false or null."""
    return reduce(and_, map(is_finite, columns))


def finite(number: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(number), as_column(number))


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    text = as_column(text)
    # "1e999" overflows to infinity. The modulo maps only infinities to NaN and, unlike ``finite``, casts just once.
    return F.when(
        text.rlike(DECIMAL_PATTERN),
        F.nanvl(text.try_cast("double") % math.inf, F.lit(None)),
    )


def clip_to_non_negative(number: Column | str) -> Column:
    """Clip negative values to zero, preserving nulls."""
    number = as_column(number)
    return F.when(number < 0, 0.0).otherwise(number)


def bin_index(number: Column | str, bin_width: float) -> Column:
    """Return the index of the fixed-width bin containing the number. Bin 0 starts at zero."""
    return F.floor(as_column(number) / bin_width)
