"""Outlier detection with an isolation forest (Liu, Ting and Zhou, 2008).

Outliers take fewer random splits to isolate than inliers. Each tree is built in a task from its own small
subsample. The forest's size is independent of the data size, and records are scored during the scan.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numbers import all_finite, bin_index
from hazeline.operators.distributions import value_at_index, with_cumulative_counts
from hazeline.operators.sampling import SEED, lottery_ticket, ticket_limit
from hazeline.session import ensure_parallelism, estimate_num_partitions
from hazeline.sources.tables import stage_table
from hazeline.storage import materialize

OUTLIER_FEATURES = ("temperature_celsius", "humidity", "wind_kph")
OUTLIER_FRACTION = 0.02

_TREE_SCHEMA = "tree_no bigint, feature array<bigint>, cut array<double>, path_length array<double>"


@dataclass(frozen=True)
class IsolationForest:
    """A fitted isolation forest.

    The arrays have one row per tree and one column per node of a complete binary tree, where node ``n``
    has children ``2n + 1`` and ``2n + 2``. Split thresholds (``cut``) are infinite from a leaf downward, so
    all of its records reach the same bottom-level node, which stores their path length.
    """

    features: tuple[str, ...]
    fitted_rows: int
    tree_rows: int
    feature: np.ndarray
    cut: np.ndarray
    path_length: np.ndarray
    outlier_score: float = math.inf

    @classmethod
    def grow(
        cls,
        history: DataFrame,
        features: Sequence[str] = OUTLIER_FEATURES,
        *,
        trees: int = 100,
        sample_size: int = 256,
        seed: int = SEED,
    ) -> "IsolationForest":
        """Build each tree on its own subsample of the complete records, without setting an outlier threshold."""
        feature_cols = (F.col(name).cast("double").alias(name) for name in features)
        complete_df = history.filter(all_finite(features)).select(
            "row_id", *feature_cols
        )
        num_rows = complete_df.count()
        if not num_rows:
            return cls(tuple(features), 0, 0, *(np.empty((0, 1)),) * 3)
        sample_size = min(sample_size, num_rows)
        candidates_df = sample_candidates(
            complete_df, num_rows, trees, sample_size, seed
        )
        tree_table = (
            _build_trees(candidates_df, features, sample_size, seed)
            .toArrow()
            .sort_by("tree_no")
        )
        return cls(
            tuple(features),
            num_rows,
            sample_size,
            *(np.array(column.to_pylist()) for column in tree_table.columns[1:]),
        )

    @classmethod
    def fit(
        cls, history: DataFrame, outlier_fraction: float = OUTLIER_FRACTION, **params
    ) -> "IsolationForest":
        """Build the trees and set the threshold to the score that ``outlier_fraction`` of complete records exceed."""
        forest = cls.grow(history, **params)
        return forest.cut_at(forest.scored_mixes(history), outlier_fraction)

    def cut_at(
        self, scores_df: DataFrame, outlier_fraction: float = OUTLIER_FRACTION
    ) -> "IsolationForest":
        """Return a forest that flags ``outlier_fraction`` of its records, given each ``score`` and its ``count``."""
        if not self.fitted_rows:
            return self
        # The quantile lies between this score and the next, so using this score flags the same records.
        index = math.floor((1 - outlier_fraction) * (self.fitted_rows - 1))
        ranked_df = with_cumulative_counts(
            scores_df.select(F.col("score").alias("value"), "count")
        )
        return replace(
            self, outlier_score=ranked_df.agg(value_at_index(F.lit(index))).first()[0]
        )

    def scored_mixes(self, history: DataFrame) -> DataFrame:
        """Materialize each distinct combination of finite feature values with its ``count`` and ``score``."""
        counts_df = (
            history.filter(all_finite(self.features)).groupBy(*self.features).count()
        )
        counts_df = counts_df.repartition(
            estimate_num_partitions(history.sparkSession, self.fitted_rows),
            F.xxhash64(*self.features),
        )
        return materialize(counts_df.withColumn("score", self.score()))

    def score(self) -> Column:
        """Return the anomaly score, from 0 to 1 and higher for outliers, or null for incomplete records."""
        feature = self.feature
        threshold = self.cut
        path_length = self.path_length
        max_depth = threshold.shape[1].bit_length() - 1

        @F.arrow_udf("double")
        def total_path_length(*columns: pa.Array) -> pa.Array:
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            ).ravel()
            offsets = np.arange(0, len(values), len(columns))
            total = np.zeros(len(offsets))
            for tree_id in range(len(threshold)):
                node_ids = np.zeros(len(offsets), np.intp)
                for _ in range(max_depth):
                    node_ids = (
                        2 * node_ids
                        + 1
                        + (
                            values.take(offsets + feature[tree_id].take(node_ids))
                            > threshold[tree_id].take(node_ids)
                        )
                    )
                total += path_length[tree_id].take(node_ids)
            return pa.array(total)

        expected_total = len(threshold) * expected_path_length(self.tree_rows)
        total = total_path_length(
            *(F.col(name).cast("double") for name in self.features)
        )
        return F.when(
            all_finite(self.features),
            F.pow(2.0, -total / expected_total) if expected_total else F.lit(0.5),
        )

    def mark(self, history: DataFrame) -> DataFrame:
        """Add ``is_complete``, ``score`` and ``anomaly``: -1 for an outlier, 1 for any other complete record."""
        return self.mark_scored(history.withColumn("score", self.score()))

    def mark_scored(self, scored_df: DataFrame) -> DataFrame:
        """Like ``mark``, but for rows that already have a ``score`` column."""
        score = F.col("score")
        anomaly = F.when(score > self.outlier_score, -1).when(score.isNotNull(), 1)
        return scored_df.withColumns(
            {"is_complete": score.isNotNull(), "anomaly": anomaly}
        )


def flag_outliers(history: DataFrame) -> DataFrame:
    """Return each ``row_id`` with its score and flags. Scores are staged once and reused for threshold and flags."""
    forest = IsolationForest.grow(history)
    scored_df = stage_table(
        ensure_parallelism(history, "row_id").select(
            "row_id", forest.score().alias("score")
        )
    )
    return forest.cut_at(scored_df.dropna().groupBy("score").count()).mark_scored(
        scored_df
    )


def outlier_grid(history: DataFrame) -> DataFrame:
    """Count records and outliers per grid cell of five degrees Celsius by ten percentage points of humidity."""
    forest = IsolationForest.grow(history)
    scores_df = forest.scored_mixes(history)
    return (
        forest.cut_at(scores_df)
        .mark_scored(scores_df)
        .groupBy(
            bin_index("temperature_celsius", 5).alias("temp_cell"),
            bin_index("humidity", 10).alias("humidity_cell"),
        )
        .agg(
            F.sum("count").alias("readings"),
            F.sum(F.when(F.col("anomaly") == -1, F.col("count")).otherwise(0)).alias(
                "outliers"
            ),
        )
    )


def expected_path_length(num_rows: int) -> float:
    """Return the average number of random splits needed to isolate one of ``num_rows`` rows."""
    if num_rows <= 2:
        return max(num_rows - 1.0, 0.0)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def sample_candidates(
    complete_df: DataFrame, num_rows: int, trees: int, sample_size: int, seed: int
) -> DataFrame:
    """Assign each record a random sort key (``ticket``) per ``tree_no`` and prefilter to low keys during the scan."""
    return (
        complete_df.withColumn("tree_no", F.explode(F.sequence(F.lit(1), F.lit(trees))))
        .withColumn("ticket", lottery_ticket("row_id", F.lit(seed), "tree_no"))
        .filter(F.col("ticket") < ticket_limit(sample_size) / num_rows)
    )


def _build_trees(
    candidates_df: DataFrame, features: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Return one row per tree, built on its ``sample_size`` candidates with the lowest random sort keys."""

    def fit_tree(key: tuple[pa.Scalar, ...], candidates: pa.Table) -> pa.Table:
        tree_no = key[0].as_py()
        sample = candidates.sort_by("ticket").slice(0, sample_size)
        values = np.column_stack([sample[name].to_numpy() for name in features])
        tree = _build_tree(
            values,
            math.ceil(math.log2(sample_size)),
            np.random.default_rng([seed, tree_no]),
        )
        return pa.table(
            {
                "tree_no": [tree_no],
                **{name: [node_values] for name, node_values in tree.items()},
            }
        )

    return candidates_df.groupBy("tree_no").applyInArrow(fit_tree, _TREE_SCHEMA)


def _build_tree(
    values: np.ndarray, max_depth: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    num_nodes = 2 ** (max_depth + 1) - 1
    feature = np.zeros(num_nodes, np.int64)
    threshold = np.full(num_nodes, np.inf)
    path_length = np.zeros(num_nodes)
    stack = [(0, 0, values)]
    while stack:
        node_id, depth, rows = stack.pop()
        splittable_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if depth == max_depth or not len(splittable_features):
            path_length[(node_id + 1) * 2 ** (max_depth - depth) - 1] = (
                depth + expected_path_length(len(rows))
            )
            continue
        feature[node_id] = splittable_features[rng.integers(len(splittable_features))]
        column = rows[:, feature[node_id]]
        fraction = rng.random()
        threshold[node_id] = column.min() * (1 - fraction) + column.max() * fraction
        goes_right = column > threshold[node_id]
        stack += [
            (2 * node_id + 1, depth + 1, rows[~goes_right]),
            (2 * node_id + 2, depth + 1, rows[goes_right]),
        ]
    return {"feature": feature, "cut": threshold, "path_length": path_length}
