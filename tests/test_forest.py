"""Tests for array-based random forest training against Spark ML. All training data is synthetic."""

import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazeline.models import forest


def make_training_table(spark, num_rows: int, label_expr: str):
    """Build training data with constant, low-cardinality and large-offset features, outliers, and duplicate or null IDs."""
    df = spark.range(num_rows, numPartitions=2).select(
        F.nullif("id", F.lit(7)).alias("row_id"),
        F.randn(10).alias("temperature_celsius"),
        (F.col("id") % 24).alias("humidity"),
        (1e6 + F.rand(20) / 1000).alias("pressure"),
        F.when(F.col("id") % 997 == 0, -1e300)
        .otherwise(F.rand(30))
        .alias("wind_speed"),
        F.lit(5).alias("cloud"),
    )
    df = df.withColumn("label", F.expr(label_expr))
    return df.union(df.filter("row_id % 50 = 1"))


def make_random_tree_level(num_rows: int, depth: int):
    """Build three random trees of the given depth, plus bins, labels and bootstrap counts for `num_rows` rows."""
    rng = np.random.default_rng(depth)

    def make_level(num_nodes: int):
        return forest._Level(
            rng.integers(5, size=num_nodes),
            rng.integers(32, size=num_nodes),
            None,
            None,
        )

    active_trees = {
        tree_id: (
            [make_level(2**i) for i in range(depth)],
            rng.integers(5, size=(2**depth, 2)),
        )
        for tree_id in range(3)
    }
    bins = rng.integers(33, size=(num_rows, 5))
    packed_bins = (bins << forest._BIN_BITS * np.arange(5)).sum(axis=1)
    return (
        active_trees,
        bins,
        (
            packed_bins,
            rng.normal(size=num_rows),
            rng.poisson(size=(3, num_rows)).astype(np.uint8),
        ),
    )


@pytest.mark.parametrize("rows", [0, 100])
def test_task_emits_sparse_histograms(rows):
    active_trees, _, block = make_random_tree_level(rows, depth=9)
    assert (
        len(
            pickle.dumps(list(forest._compute_histograms(active_trees, 33, 0, [block])))
        )
        < 1000 + 150 * rows
    )


@pytest.mark.parametrize("depth", [0, 1, 6, 7, 9])
def test_histograms_match_row_by_row_reference(monkeypatch, depth):
    monkeypatch.setattr(forest, "_CHUNK_ROWS", 101)
    active_trees, bins, block = make_random_tree_level(500, depth)
    partial_histograms = dict(forest._compute_histograms(active_trees, 33, 0, [block]))
    for tree_id, (levels, feature_subsets) in active_trees.items():
        expected = np.zeros((3, 2, 2**depth, 33))
        for row, label, count in zip(bins, block[1], block[2][tree_id]):
            node = 0
            for level in levels:
                node = 2 * node + (row[level.feature[node]] > level.last_bin[node])
            for position, feature in enumerate(feature_subsets[node]):
                expected[:, position, node, row[feature]] += (
                    count,
                    count * label,
                    count * label * label,
                )
        assert np.array_equal(
            forest._merge_histograms(
                [partial_histograms[tree_id, 0]], expected.shape[1:]
            ),
            expected,
        )
