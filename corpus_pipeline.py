"""From raw documents to token ids: drop toxic ones, near copies and benchmark leaks, redact secrets, and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``labels`` and ``benchmark``.
Every stage except the last preserves the columns of ``docs``.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import bpe
from hazeline.llm.decontamination import drop_contaminated
from hazeline.llm.labels import in_fold
from hazeline.llm.queries import RANK_FILE, TOXICITY_FOLD
from hazeline.llm.secret_scan import redact_secrets
from hazeline.llm.simhash import drop_near_duplicates
from hazeline.llm.toxicity import drop_toxic
from hazeline.session import build_session, ensure_parallelism
from hazeline.sources.tables import read_table, stage_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below their language's toxicity threshold."""
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(*TOXICITY_FOLD))
    return drop_toxic(ensure_parallelism(docs, "doc_id"), labels)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each SimHash group."""
    return drop_near_duplicates(
        ensure_parallelism(docs, "doc_id"), shingle_words=4, max_distance=4
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        ensure_parallelism(docs, "doc_id"), read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the affected documents. No rows are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return ``doc_id``, ``lang``, ``source``, ``token_ids`` and ``n_tokens``."""
    encoded = bpe.encode(
        ensure_parallelism(docs, "doc_id"), bpe.BytePairCodec(bpe.read_ranks(RANK_FILE))
    )
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
