"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import bpe
from hazeline.llm.chat import format_chats
from hazeline.llm.decontamination import find_contamination
from hazeline.llm.html_extraction import extract_main_text
from hazeline.llm.labels import in_fold
from hazeline.llm.quality import score_quality
from hazeline.llm.secret_scan import (
    BASE_KINDS,
    find_secrets,
    format_spans,
    to_full_match_spans,
)
from hazeline.llm.simhash import cluster_near_duplicates
from hazeline.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from hazeline.llm.url_filter import classify_urls
from hazeline.llm.urls import UrlRule
from hazeline.llm.vector_search import build_index, top_inner_products
from hazeline.session import ensure_parallelism
from hazeline.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# (held-out fold, number of folds) for each classifier.
TOXICITY_FOLD = (1, 3)
QUALITY_FOLD = (0, 5)
QUALITY_THRESHOLD = 0.3


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def _prediction_columns(fold: tuple[int, int], threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        F.col("doc_id"),
        in_fold(*fold).alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its base spans, and all spans as text.

    A base span covers the full regex match, so an assignment's span includes the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(
            format_spans(to_full_match_spans(filter_by_kind(*BASE_KINDS))), 256
        ).alias("base_sha256"),
        format_spans(to_full_match_spans(F.col("secrets"))).alias("spans"),
        F.size(filter_by_kind("credential")).cast("long").alias("n_credential"),
        F.array_max("secrets.guess_bits").alias("max_guess_bits"),
    )


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each document with the benchmark items it contains, allowing edits to at most 20% of the words."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its cluster, linking pairs within four bits."""
    clusters = cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each id divisible by 20, quantising to steps of 1/64."""

    def quantise(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(64 * component.cast("double"))
        )

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantise)
    )
    neighbours = top_inner_products(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )
    return neighbours.withColumn("score", F.col("score").try_cast("long"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    codec = bpe.BytePairCodec(bpe.read_ranks(RANK_FILE))
    return bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), codec), codec
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and apply the default (``predicted``) and per-language (``rejected``) thresholds."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_FOLD))
    scored = classify_toxicity(_read_documents(spark, data_dir), labels)
    return scored.select(
        *_prediction_columns(TOXICITY_FOLD, DEFAULT_THRESHOLD), "threshold", "rejected"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the maximal conversations as training text."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = ensure_parallelism(read_table(spark, data_dir, "pages"), "page_id")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the rules, falling back to the host link graph."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_FOLD))
    scored = score_quality(_read_documents(spark, data_dir), labels)
    return scored.select(
        *_prediction_columns(QUALITY_FOLD, QUALITY_THRESHOLD), "log_odds"
    )
