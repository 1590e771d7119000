"""Shared Spark and Arrow helpers that corpus operators use to compute typed columns from text."""

import pickle
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Array kernels use tens of bytes of memory per character, so batches are split into chunks of roughly this size.
CHUNK_BYTES = 1 << 19

# The JVM and the Python worker hold several off-heap copies of each batch and its result. At Spark's default batch size
# of 64 MB, that adds hundreds of megabytes per core.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


class _PickleByValue:
    """Serialize a value with cloudpickle to include class definitions, which a broadcast would pickle by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker loads it once, without needing this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def column(name: str) -> Column:
    """Return a top-level column by name, escaping any dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def iter_chunks(array: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of about ``chunk_size`` bytes or list elements, without splitting rows."""
    lengths = (
        array.value_lengths()
        if isinstance(array, pa.ListArray)
        else pc.binary_length(array)
    )
    chunk_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy() + 1, dtype=np.int64) // chunk_size
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(array)]
    ):
        yield array[start:end]


def segments(
    texts: pa.Array, segment_size: int = CHUNK_BYTES
) -> tuple[pa.Array, np.ndarray]:
    """Split long texts and return the flattened segments along with each text's offset into them.

    A segment ends at the first whitespace that follows a word after ``segment_size`` characters, so words and
    pre-tokens are never split. No characters are dropped.
    """
    if (pc.max(pc.binary_length(texts)).as_py() or 0) <= segment_size:
        return texts, np.arange(len(texts) + 1)
    segment_pattern = re.compile(
        rf"(?s).{{1,{segment_size}}}.*?(?:(?<=\S)(?=[ \t-\r])|\Z)"
    )
    segments_per_text = [segment_pattern.findall(text.as_py()) for text in texts]
    return pa.array(chain.from_iterable(segments_per_text), texts.type), offsets(
        list(map(len, segments_per_text))
    )


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: pa.DataType,
    text_column: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to chunks of a text column in an Arrow UDF, producing one value per complete text.

    Sets a small Arrow batch size on the session unless one is already configured. This does not affect results.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    @F.arrow_udf(from_arrow_type(result_type))
    def kernel_udf(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [
                kernel(chunk).cast(result_type)
                for chunk in iter_chunks(texts, chunk_bytes)
            ]
        )
        pa.default_memory_pool().release_unused()
        return values

    return kernel_udf(sanitize_text(text_column))


def expand_struct(
    df: DataFrame, struct_column: Column, field_names: Iterable[str]
) -> DataFrame:
    """Append a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is expanded with a generator, so it is evaluated once per row regardless of downstream filters.
    """
    replaced_names = {name.lower() for name in field_names}
    retained_columns = [
        column(name) for name in df.columns if name.lower() not in replaced_names
    ]
    return df.select(*retained_columns, F.inline(F.array(struct_column)))


def exclude_ids(df: DataFrame, excluded_df: DataFrame, id_column: str) -> DataFrame:
    """Anti-join ``df`` with ``excluded_df`` on the ID, preserving column order. Rows with a null ID are kept."""
    return df.join(
        excluded_df.select(column(id_column)), [id_column], "left_anti"
    ).select(*map(column, df.columns))


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(offsets(sizes).astype(np.int32), values)


def offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive slices of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    range_offsets = offsets(sizes)
    return np.arange(range_offsets[-1]) + np.repeat(starts - range_offsets[:-1], sizes)
