"""Toxicity filtering with a convolutional classifier and per-language thresholds.

The network (:mod:`hazeline.llm.text_cnn`) is trained on a bounded sample, with text as its only input. It scores
every document in one pass, and the thresholds are calibrated on the scores of all labelled documents.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.frames import (
    column,
    apply_text_kernel,
    broadcast_model,
    sanitize_text,
    expand_struct,
)
from hazeline.llm.labels import resolve_binary_labels
from hazeline.llm.text_cnn import NetworkSettings, TextCnn
from hazeline.sources.tables import stage_table

DEFAULT_THRESHOLD = 0.7

# Maximum number of ids (about 16 MB) to broadcast when selecting labelled documents during the scan.
_BROADCAST_IDS = 1_000_000
_THRESHOLD_STEPS = 100
# Maximum shift from the default threshold per error avoided, which prevents overfitting to a few labels.
_SHIFT_PER_ERROR = 0.25


@dataclass(frozen=True)
class SampleLimits:
    """Per-label training sample limits. Rows are sampled uniformly, then the longest dropped to fit the byte limit."""

    rows_per_label: int = 4000
    bytes_per_label: int = 16 << 20


def collect_training_sample(
    texts: DataFrame, labels: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Collect a deduplicated sample of ``text`` and ``label`` to the driver, in deterministic order."""
    matched_labels = labels.join(texts.select("id"), "id", "left_semi")
    negative, positive = (
        matched_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("id"), "id")
        .limit(limits.rows_per_label)
        for label in (0, 1)
    )
    sample = (
        texts.join(F.broadcast(negative.union(positive)), "id")
        .select("text", "label")
        .distinct()
    )
    sample = stage_table(
        sample.withColumns(
            {"size": F.octet_length("text"), "key": F.xxhash64("text", "label")}
        )
    )
    running_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy("size", "key")
    )
    within_limit = sample.select("key", running_bytes.alias("filled")).filter(
        F.col("filled") <= limits.bytes_per_label
    )
    return sample.join(within_limit, "key", "left_semi").toArrow().sort_by("key")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: NetworkSettings = NetworkSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> TextCnn:
    """Train a network on a sample of the documents labelled 0 or 1.

    If a class is missing, the network predicts the smoothed positive rate for every text, or 0.5 without any labels.
    """
    texts = docs.select(
        column(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    sample = collect_training_sample(
        texts, resolve_binary_labels(labels, id_column, label_column), limits
    )
    return TextCnn.fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), settings
    )


def _score_column(docs: DataFrame, network: TextCnn, text_column: str) -> Column:
    network_bc = broadcast_model(docs.sparkSession, network)
    return apply_text_kernel(
        lambda texts: pa.array(network_bc.value.scores(texts)),
        pa.float64(),
        text_column,
    )


def score_toxicity(
    docs: DataFrame, network: TextCnn, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each text, without truncation. Null text is scored as an empty string.

    Rows are scored independently, so duplicates are preserved and empty input gives empty output. Other columns pass
    through, except that an existing ``score`` is replaced. The broadcast network's size is bounded by ``max_rows``.
    """
    return expand_struct(
        docs,
        F.struct(_score_column(docs, network, text_column).alias("score")),
        ["score"],
    )


def tune_language_thresholds(
    scored: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the ``threshold`` per ``language`` that minimises classification errors on ``(language, score, label)``.

    Thresholds are searched in steps of 0.01, with near ties going to the one closest to the default. Null is treated
    as a separate language. Only a histogram per language is shuffled.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    counts = scored.groupBy("language", score_bin).agg(
        F.sum("label").alias("toxic"), F.count("*").alias("all")
    )
    histograms = counts.groupBy("language").agg(
        F.collect_list(F.struct("step", "toxic", "all")).alias("bins")
    )

    def evaluate_cutoff(cutoff: Column) -> Column:
        def add_errors(acc: Column, bucket: Column) -> Column:
            return acc + F.when(bucket.step < cutoff, bucket.toxic).otherwise(
                bucket["all"] - bucket.toxic
            )

        penalty = F.abs(cutoff / _THRESHOLD_STEPS - default) / _SHIFT_PER_ERROR
        return F.struct(
            F.aggregate("bins", penalty, add_errors).alias("cost"), cutoff.alias("cut")
        )

    best = F.array_min(
        F.transform(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)), evaluate_cutoff)
    )
    return histograms.select(
        "language", (best.cut / _THRESHOLD_STEPS).alias("threshold")
    )


def _fit_and_calibrate(
    docs: DataFrame, labels: DataFrame, network: TextCnn | None
) -> tuple[TextCnn, DataFrame, DataFrame]:
    """Return the network (trained if not given), staged scores and staged thresholds for ``(id, language, text)``."""
    if network is None:
        network = fit_toxicity(docs, labels, id_column="id", label_column="label")
    scored = stage_table(
        docs.select(
            "id", "language", _score_column(docs, network, "text").alias("score")
        )
    )
    return (
        network,
        scored,
        stage_table(tune_language_thresholds(scored.join(labels, "id"))),
    )


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    network: TextCnn | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    label_column: str = "toxic",
) -> DataFrame:
    """Return each row's id, ``score``, language-specific ``threshold`` and ``rejected`` flag (score >= threshold).

    If no network is given, one is trained on ``labels``. Languages without labels use the default threshold. Edge
    cases are handled as in :func:`fit_toxicity` and :func:`score_toxicity`, and other columns are ignored.
    """
    texts = docs.select(*map(column, (id_column, language_column, text_column))).toDF(
        "id", "language", "text"
    )
    _, scored, thresholds = _fit_and_calibrate(
        texts, resolve_binary_labels(labels, id_column, label_column), network
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    rejected = F.col("score") >= threshold
    joined = scored.join(
        thresholds, scored.language.eqNullSafe(thresholds.language), "left"
    )
    return joined.select(
        scored.id.alias(id_column),
        "score",
        threshold.alias("threshold"),
        rejected.alias("rejected"),
    )


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    network: TextCnn | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    label_column: str = "toxic",
) -> DataFrame:
    """Filter out the rows that :func:`classify_toxicity` rejects and return the rest unchanged.

    The network and thresholds are computed first, so documents are filtered during the scan and no text is shuffled.
    If there are too many labelled ids to broadcast, the calibration pass also scores all documents.
    """
    texts = docs.select(*map(column, (id_column, language_column, text_column))).toDF(
        "id", "language", "text"
    )
    resolved_labels = stage_table(
        resolve_binary_labels(labels, id_column, label_column)
    )
    if resolved_labels.count() <= _BROADCAST_IDS:
        texts = stage_table(
            texts.join(F.broadcast(resolved_labels.select("id")), "id", "left_semi")
        )
    network, _, thresholds = _fit_and_calibrate(texts, resolved_labels, network)
    wrapped = docs.select(
        F.struct("*"), column(language_column), column(text_column)
    ).toDF("row", "own", "text")
    joined = wrapped.join(
        thresholds, F.col("own").eqNullSafe(F.col("language")), "left"
    )
    is_below_threshold = _score_column(docs, network, "text") < F.coalesce(
        "threshold", F.lit(DEFAULT_THRESHOLD)
    )
    return joined.filter(is_below_threshold).select("row.*")
