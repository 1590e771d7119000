"""Label preparation and holdout folds for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.frames import column


def in_fold(fold: int, num_folds: int, id_column: str = "doc_id") -> Column:
    """Return whether a row is in ``fold``. Uses the CRC-32 of the string ID so other tools can reproduce the split."""
    return F.crc32(column(id_column).cast("string").cast("binary")) % num_folds == fold


def resolve_binary_labels(
    labels: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    """Deduplicate to one ``id`` and ``label`` per document. Non-binary labels are dropped; conflicts resolve to 1."""
    df = labels.select(
        column(id_column).alias("id"),
        column(label_column).try_cast("int").alias("label"),
    )
    return (
        df.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
