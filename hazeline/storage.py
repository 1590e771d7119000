"""Shared storage for intermediate results that must survive executor loss, and output path validation."""

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Matches the entries Spark writes to a table or model directory, including those of incomplete writes.
_OUTPUT_FILES_GLOB = "{_*,.spark-staging-*,part-*,*=*,metadata,stages}"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="hazeline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, preserving its partitions and truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and the fully qualified Hadoop path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within its file system."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def find(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """List the paths under ``base_dir`` that match a glob pattern, relative to that directory."""
    file_system, glob_path = _resolve_hadoop_path(spark, f"{base_dir}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or ()
    )
    return ["/".join(path.split("/")[-depth:]) for path in matches]


def move_files(
    spark: SparkSession, source: str, target: str, relative_paths: Iterable[str]
) -> None:
    """Move files from the ``source`` directory to ``target``, preserving their relative paths."""
    for path in relative_paths:
        make_folder(spark, f"{target}/{path}".rpartition("/")[0])
        move(spark, f"{source}/{path}", f"{target}/{path}")


def read_first_bytes(spark: SparkSession, uri: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` bytes from the start of the file at ``uri``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).open(
        hadoop_path
    )
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the target equals, contains or is inside the source, since overwriting it would damage the source."""
    source_prefix, target_prefix = (
        _resolve_hadoop_path(spark, path)[1].toString().rstrip("/") + "/"
        for path in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"The output {target} overlaps the input {source}.")


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than a previously written table or model."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    output_entries = file_system.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(_OUTPUT_FILES_GLOB)
    )
    if len(output_entries) < len(file_system.listStatus(hadoop_path)):
        raise ValueError(
            f"{path} holds files that aren't an earlier output, so it can't be replaced."
        )
