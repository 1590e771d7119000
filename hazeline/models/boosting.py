"""Histogram-based gradient boosting with squared error loss for large tables.

Spark ML keeps several objects per row and visits them for every level of every tree. Here a row is stored as one byte
per feature plus its residual. For each level, tasks sum the residuals by node, feature and bin, and Spark merges these
fixed-size histograms. Only the smaller of two siblings is aggregated; the other is derived by histogram subtraction.

The bins match Spark ML's, so the trees are the same as Spark ML's, except where two splits tie on gain.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hazeline.models.tree_bins import compute_bin_edges
from hazeline.models.tree_store import LEAF_SPLIT_FIELDS, build_ensemble_model

_SUPPORTED_PARAMS = {"maxIter", "maxDepth", "stepSize", "seed", "checkpointInterval"}
# Up to this depth, node IDs fit in one byte.
_MAX_DEPTH = 7
_BATCHES_PER_BLOCK = 8
# Recompute residuals from the labels at this interval to truncate their lineage without writing checkpoint files.
_TREES_PER_CHECKPOINT = 20
# With more tasks than this, histograms are merged on executors before they reach the driver.
_TASKS_PER_MERGE = 64
# Splits whose gains are within this relative tolerance are tied, and the first one is chosen.
_TIE_TOLERANCE = 1e-10

# Bin indices of shape (features, rows), and one residual per row.
_Block = tuple[np.ndarray, np.ndarray]
# (node ID, feature index, last bin that goes left, left child ID). The right child ID is the left child ID + 1.
_Split = tuple[int, int, int, int]


@dataclass
class _Node:
    rows: float
    mean: float
    gain: float = -1.0
    split: _Split | None = None


def supports_gbt_params(regressor: GBTRegressor) -> bool:
    """Return whether ``fit_gbt`` supports all params explicitly set on the regressor."""
    explicit_params = {
        param.name for param in regressor.params if regressor.isSet(param)
    }
    return (
        explicit_params <= _SUPPORTED_PARAMS
        and 1 <= regressor.getMaxDepth() <= _MAX_DEPTH
    )


def fit_gbt(
    df: DataFrame, features: Sequence[str], regressor: GBTRegressor
) -> GBTRegressionModel:
    """Fit the model that ``regressor`` would fit on all rows of ``df``. ``features`` and ``label`` must be finite."""
    df = df.select(*(F.col(name).cast("double") for name in (*features, "label")))
    edges = compute_bin_edges(df, features, regressor.getSeed())
    binned_df = df.mapInArrow(
        partial(_bin_features, edges), "bins binary, labels binary"
    )
    binned_rdd = binned_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    ).rdd
    label_blocks = binned_rdd.mapPartitions(_iter_blocks).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        # Spark ML produces more than ``maxBins`` bins if its sample is larger than expected.
        trees = _grow_trees(label_blocks, max(map(len, edges)) + 1, regressor)
    finally:
        label_blocks.unpersist()
    return _to_gbt_model(df.sparkSession, trees, edges, regressor)


def _bin_features(
    edges: list[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        *columns, labels = (column.to_numpy() for column in batch.columns)
        bins = np.array(list(map(np.searchsorted, edges, columns)), np.uint8)
        yield pa.record_batch({"bins": [bins.tobytes()], "labels": [labels.tobytes()]})


def _iter_blocks(batches: Iterable[Row]) -> Iterator[_Block]:
    for group in batched(batches, _BATCHES_PER_BLOCK):
        labels = [np.frombuffer(batch.labels) for batch in group]
        bins = [
            np.frombuffer(batch.bins, np.uint8).reshape(-1, len(y))
            for batch, y in zip(group, labels)
        ]
        yield np.hstack(bins), np.concatenate(labels)


def _grow_trees(
    label_blocks: RDD, width: int, regressor: GBTRegressor
) -> list[list[_Node]]:
    """Fit each tree to the residuals of the preceding trees and return its nodes, which hold mean residuals."""
    trees = []
    corrections = []
    cached_rdds = []
    residuals = label_blocks
    try:
        for iteration in range(1, regressor.getMaxIter() + 1):
            nodes = _grow_tree(residuals, width, regressor.getMaxDepth())
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            # The first tree fits the labels. Later trees follow the negative gradient, which is twice the residual.
            scale = 2 * regressor.getStepSize() if trees else 1
            trees.append(nodes)
            corrections.append(
                (_get_splits(nodes), scale * np.array([node.mean for node in nodes]))
            )
            source, pending = (
                (residuals, corrections[-1:])
                if iteration % _TREES_PER_CHECKPOINT
                else (label_blocks, corrections[:])
            )
            residuals = source.map(partial(_update_residuals, pending)).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            cached_rdds.append(residuals)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _get_splits(nodes: list[_Node]) -> list[_Split]:
    return [node.split for node in nodes if node.split]


def _assign_leaves(splits: list[_Split], bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf node ID. Vectorized byte comparisons are faster than per-row split lookups."""
    node_ids = np.zeros(bins.shape[1], np.uint8)
    for node_id, feature, last_bin, left_id in splits:
        node_ids += (node_ids == node_id).view(np.uint8) * (
            (bins[feature] > last_bin).view(np.uint8) + (left_id - node_id)
        )
    return node_ids


def _update_residuals(
    corrections: list[tuple[list[_Split], np.ndarray]], block: _Block
) -> _Block:
    bins, residuals = block
    for splits, node_values in corrections:
        residuals = residuals - node_values.take(_assign_leaves(splits, bins))
    return bins, residuals


def _compute_histograms(
    splits: list[_Split], counted: list[int], width: int, block: _Block
) -> np.ndarray:
    """Compute row counts and residual sums for each node in ``counted``, with ``width`` bins per feature."""
    bins, residuals = block
    offsets = 0
    if splits:
        node_offsets = np.full(2 ** (_MAX_DEPTH + 1), -1)
        node_offsets[counted] = width * np.arange(len(counted))
        offsets = node_offsets.take(_assign_leaves(splits, bins))
        row_indices = np.flatnonzero(offsets >= 0)
        offsets = offsets.take(row_indices)
        bins = bins.take(row_indices, axis=1)
        residuals = residuals.take(row_indices)
    histograms = np.empty((len(counted), 2, len(bins), width))
    for feature, column in enumerate(bins):
        cells = np.add(column, offsets, dtype=np.intp)
        for stat_idx, weights in enumerate((None, residuals)):
            histograms[:, stat_idx, feature] = np.bincount(
                cells, weights, width * len(counted)
            ).reshape(-1, width)
    return histograms


def _grow_tree(residuals: RDD, width: int, max_depth: int) -> list[_Node]:
    """Grow one regression tree, making one pass over the data per level."""
    reduce_depth = 1 if residuals.getNumPartitions() <= _TASKS_PER_MERGE else 2
    nodes = []

    def aggregate_histograms(counted: list[int]) -> np.ndarray:
        return residuals.map(
            partial(_compute_histograms, _get_splits(nodes), counted, width)
        ).treeReduce(np.add, reduce_depth)

    (root_hist,) = aggregate_histograms([0])
    num_rows, residual_sum = root_hist[:, 0].sum(axis=1)
    nodes.append(_Node(num_rows, residual_sum / num_rows))
    frontier = {0: root_hist}
    for remaining_levels in reversed(range(max_depth)):
        expanded = [
            (children, hist)
            for node_id, hist in frontier.items()
            if (children := _split_node(nodes, node_id, hist))
        ]
        if not expanded or not remaining_levels:
            break
        frontier = {}
        for ((smaller, larger), parent_hist), smaller_hist in zip(
            expanded, aggregate_histograms([children[0] for children, _ in expanded])
        ):
            larger_hist = parent_hist - smaller_hist
            frontier |= {
                smaller: smaller_hist,
                larger: np.where(larger_hist[0] > 0, larger_hist, 0),
            }
    return nodes


def _split_node(nodes: list[_Node], node_id: int, histogram: np.ndarray) -> list[int]:
    """Apply the split that most reduces squared error, if any, and return the child IDs in order of row count."""
    cumulative = histogram.cumsum(axis=2)
    counts, sums = np.stack([cumulative, cumulative[:, :, -1:] - cumulative], axis=1)
    means = sums / np.maximum(counts, 1)
    gains = (
        counts[0] * counts[1] * np.square((means[0] - means[1]) / nodes[node_id].rows)
    )
    if not gains.max() > 0:
        return []
    feature, last_bin = np.argwhere(gains >= gains.max() * (1 - _TIE_TOLERANCE))[
        0
    ].tolist()
    left_id = len(nodes)
    nodes[node_id].gain, nodes[node_id].split = gains[feature, last_bin], (
        node_id,
        feature,
        last_bin,
        left_id,
    )
    nodes += map(_Node, counts[:, feature, last_bin], means[:, feature, last_bin])
    return sorted([left_id, left_id + 1], key=lambda child_id: nodes[child_id].rows)


def _serialize_node(
    node_id: int, node: _Node, scale: int, edges: list[np.ndarray]
) -> tuple:
    """Convert a node to Spark ML's saved model format. Impurity is left as NaN because prediction doesn't need it."""
    mean = scale * node.mean
    split_fields = LEAF_SPLIT_FIELDS
    if node.split:
        _, feature, last_bin, left_id = node.split
        split_fields = (left_id, left_id + 1, (feature, [edges[feature][last_bin]], -1))
    return (
        node_id,
        mean,
        np.nan,
        [node.rows, node.rows * mean, np.nan],
        int(node.rows),
        scale**2 * node.gain,
        *split_fields,
    )


def _to_gbt_model(
    spark: SparkSession,
    trees: list[list[_Node]],
    edges: list[np.ndarray],
    regressor: GBTRegressor,
) -> GBTRegressionModel:
    serialized_trees = (
        [
            _serialize_node(node_id, node, 2 if tree_id else 1, edges)
            for node_id, node in enumerate(tree)
        ]
        for tree_id, tree in enumerate(trees)
    )
    weights = [
        regressor.getStepSize() if tree_id else 1.0 for tree_id in range(len(trees))
    ]
    return build_ensemble_model(
        spark, GBTRegressionModel, regressor, serialized_trees, weights, len(edges)
    )
