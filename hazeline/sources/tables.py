"""Read and write plain Parquet tables."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.schemas import Schema, to_ddl
from hazeline.storage import exists, new_folder_path, require_safe_to_overwrite


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``. It may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table as a stream, with all rows available from the start."""
    # The file source accepts a directory or a glob pattern, but not a single file.
    glob_pattern = re.sub(r"\.parquet$", ".{parquet}", table_path(data_dir, name))
    return spark.readStream.schema(read_table(spark, data_dir, name).schema).parquet(
        glob_pattern
    )


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it doesn't start a Python worker."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def read_output(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the columns in ``schema`` from a job's output, or return an empty DataFrame if there is no output yet."""
    if not exists(spark, path):
        return create_local_table(spark, [], schema)
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads the written files."""
    require_safe_to_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_table(df: DataFrame) -> DataFrame:
    """Stage an expensive result in the shared directory, so later passes read only the columns they need."""
    return overwrite_table(df, new_folder_path(df.sparkSession, "staged"))
