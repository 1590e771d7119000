"""Quality classifier using regularised quadratic discriminant analysis (Friedman, 1989) on document statistics.

High-quality text clusters tightly in the :mod:`hazeline.llm.text_statistics` feature space while low-quality text is
scattered around it, so each class has its own covariance. Spark aggregates the moments of all labelled documents;
only two small matrices are collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.frames import column, to_list_array, apply_text_kernel
from hazeline.llm.labels import resolve_binary_labels
from hazeline.llm.text_statistics import STATISTICS, text_statistics
from hazeline.sources.tables import stage_table

_MIN_SHRINKAGE = 1e-3
_MIN_VARIANCE = 1e-2
_MIN_SCALE = 1e-3


@dataclass(frozen=True)
class Gaussian:
    """A class distribution: its mean and the precomputed lower Cholesky factor of its covariance."""

    mean: np.ndarray
    factor: np.ndarray

    @classmethod
    def shrunk(
        cls, n_samples: int, mean: np.ndarray, covariance: np.ndarray, scale: np.ndarray
    ) -> "Gaussian":
        """Shrink the covariance towards a spherical target in units of ``scale``, more strongly for small samples."""
        shrinkage = max(len(mean) / (n_samples + len(mean)), _MIN_SHRINKAGE)
        target = max(
            np.mean(covariance.diagonal() / scale**2), _MIN_VARIANCE
        ) * np.diag(scale**2)
        return cls(
            mean, np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * target)
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant: -0.5 * (squared Mahalanobis distance + log determinant)."""
        whitened = (features - self.mean).T.copy()
        for row, weights in enumerate(self.factor):
            whitened[row] = (whitened[row] - weights[:row] @ whitened[:row]) / weights[
                row
            ]
        return -0.5 * (whitened**2).sum(axis=0) - np.log(self.factor.diagonal()).sum()


@dataclass(frozen=True)
class Discriminant:
    """A fitted model: the prior log odds of label 1, and the class distributions if both labels were observed."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        if self.classes is None:
            return np.full(len(features), self.prior_log_odds)
        negative, positive = self.classes
        return (
            self.prior_log_odds
            + positive.log_density(features)
            - negative.log_density(features)
        )


def compute_text_statistics(text_column: str = "text") -> Column:
    """Return an array column of ``STATISTICS`` over each full text. Nulls are treated as empty and yield all zeros."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(
            text_statistics(texts).ravel(), np.full(len(texts), len(STATISTICS))
        )

    return apply_text_kernel(compute_batch, pa.list_(pa.float64()), text_column)


def fit_discriminant(examples: DataFrame, width: int = len(STATISTICS)) -> Discriminant:
    """Fit the model to all ``(statistics, label)`` rows in a single aggregation. Labels must be 0 or 1."""
    upper = np.triu_indices(width)
    sums = ", ".join(f"sum(statistics[{i}])" for i in range(width))
    products = ", ".join(
        f"sum(statistics[{i}] * statistics[{j}])" for i, j in zip(*upper, strict=True)
    )
    class_totals = examples.groupBy("label").agg(
        F.count("*"), F.expr(f"array({sums})"), F.expr(f"array({products})")
    )
    counts = np.zeros(2)
    means = np.zeros((2, width))
    second_moments = np.zeros((2, width, width))
    for label, count, feature_sums, product_sums in class_totals.collect():
        counts[label], means[label] = count, np.divide(feature_sums, count)
        second_moments[label][upper] = second_moments[label].T[upper] = np.divide(
            product_sums, count
        )
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return Discriminant(prior_log_odds, None)
    variances = (
        np.average(second_moments, 0, counts).diagonal()
        - np.average(means, 0, counts) ** 2
    )
    scale = np.sqrt(np.maximum(variances, _MIN_SCALE**2))
    covariances = second_moments - means[:, :, None] * means[:, None, :]
    negative, positive = (
        Gaussian.shrunk(*moments, scale)
        for moments in zip(counts, means, covariances, strict=True)
    )
    return Discriminant(prior_log_odds, (negative, positive))


def with_quality_score(
    df: DataFrame, model: Discriminant, statistics: Column
) -> DataFrame:
    """Add or replace the ``log_odds`` of label 1 and ``score``, the corresponding probability."""

    @F.arrow_udf("double")
    def log_odds(features: pa.Array) -> pa.Array:
        return pa.array(
            model.log_odds(features.flatten().to_numpy().reshape(len(features), -1))
        )

    return df.withColumn("log_odds", log_odds(statistics)).withColumn(
        "score", 1 / (1 + F.exp(-F.col("log_odds")))
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Train on all documents labelled 0 or 1, and return the id, ``log_odds`` and ``score`` of every row.

    Texts are read once, without truncation. Null and empty texts get the same score, as do duplicate rows. If either
    class is missing, every score is the smoothed positive rate, which is 0.5 when there are no labels. Empty input
    returns no rows, and other columns are ignored.
    """
    features = stage_table(
        docs.select(
            column(id_column).alias("id"),
            compute_text_statistics(text_column).alias("statistics"),
        )
    )
    model = fit_discriminant(
        features.join(resolve_binary_labels(labels, id_column, label_column), "id")
    )
    return with_quality_score(features, model, F.col("statistics")).select(
        F.col("id").alias(id_column), "log_odds", "score"
    )
