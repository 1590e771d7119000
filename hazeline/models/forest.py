"""Histogram-based random forest regression for large tables.

Spark ML caches several objects per row and updates every tree's histogram for each row, causing frequent CPU cache
misses. Here a row is stored as its bins, its label and one byte per tree, and tasks aggregate rows in chunks.
For each level, Spark shuffles the non-empty histogram cells by tree, tasks choose the splits, and only the splits are
collected to the driver.

Bins, random sampling and summation order match Spark ML in local mode, so the trees are identical.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hazeline.models.forest_draws import (
    bootstrap_counts,
    sample_feature_subsets,
    get_tree_order,
)
from hazeline.models.tree_arrays import take
from hazeline.models.tree_bins import compute_bin_edges
from hazeline.models.tree_store import LEAF_SPLIT_FIELDS, build_ensemble_model

_SUPPORTED_PARAMS = {"numTrees", "maxDepth", "seed", "cacheNodeIds"}
# Within these limits, Spark ML also grows a full level of all trees in one pass.
_MAX_TREES, _MAX_DEPTH = 100, 10
# A row's bin indices are bit-packed into one integer, which holds up to ten features.
_BIN_BITS = 6
_BIN_MASK = 2**_BIN_BITS - 1
# Aggregate rows in chunks small enough to stay in the CPU cache.
_CHUNK_ROWS = 16_384
# How many node histograms fit in the cache alongside a chunk, and how many rows of bootstrap counts for all trees.
_CACHED_NODES, _TRANSPOSED_ROWS = 128, 2048
# Up to this depth, splitting each node's row bitset is cheaper than per-row split lookups.
_BITSET_LEVELS = 7

# A partition's packed bins, labels, and bootstrap counts by tree and row.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# A sparse histogram: cell indices, sample counts, and sums of labels and squared labels.
_Cells = tuple[np.ndarray, np.ndarray, np.ndarray]


class _Level(NamedTuple):
    """The splits at one depth of a tree. Node n has children 2n and 2n + 1, or is a leaf if its gain is -1.

    Moments are each node's sample count, sum of labels and sum of squared labels.
    """

    feature: np.ndarray
    last_bin: np.ndarray
    gain: np.ndarray
    child_moments: np.ndarray


# Maps each tree ID to its existing levels and the feature subset of each node in the next level.
_ActiveTrees = dict[int, tuple[list[_Level], np.ndarray]]


def supports_forest_params(regressor: RandomForestRegressor) -> bool:
    """Return whether ``fit_random_forest`` supports all params explicitly set on the regressor."""
    explicit_params = {
        param.name for param in regressor.params if regressor.isSet(param)
    }
    within_limits = (
        2 <= regressor.getNumTrees() <= _MAX_TREES
        and 1 <= regressor.getMaxDepth() <= _MAX_DEPTH
    )
    return explicit_params <= _SUPPORTED_PARAMS and within_limits


def fit_random_forest(
    table: DataFrame,
    num_rows: int,
    features: Sequence[str],
    regressor: RandomForestRegressor,
) -> RandomForestRegressionModel:
    """Fit the model that ``regressor`` would fit on a materialized table with finite ``features`` and ``label``."""
    spark = table.sparkSession
    num_trees = regressor.getNumTrees()
    seed = regressor.getSeed()
    table = table.select(*(F.col(name).cast("double") for name in (*features, "label")))
    edges = compute_bin_edges(table, features, seed, num_rows)
    binned_rdd = table.mapInArrow(
        partial(_pack_feature_bins, edges), "bins binary, labels binary"
    ).rdd.glom()
    blocks = binned_rdd.zip(bootstrap_counts(table, num_trees, seed)).map(
        partial(_block, num_trees)
    )
    # With a serialized storage level, Spark would compress the blocks and decompress them again at every depth.
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        forest = _grow_trees(spark, blocks, edges, regressor)
    finally:
        blocks.unpersist()
    serialized_trees = (_serialize_tree(levels, edges) for levels in forest)
    return build_ensemble_model(
        spark,
        RandomForestRegressionModel,
        regressor,
        serialized_trees,
        [1.0] * num_trees,
        len(features),
    )


def _pack_feature_bins(
    edges: list[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *columns, labels = (column.to_numpy() for column in batch.columns)
        packed = sum(
            bins << _BIN_BITS * i
            for i, bins in enumerate(map(np.searchsorted, edges, columns))
        )
        yield pa.record_batch(
            {"bins": [packed.tobytes()], "labels": [labels.tobytes()]}
        )


def _block(trees: int, partition: tuple[list[Row], np.ndarray]) -> _Block:
    batches, counts = partition
    bins = np.frombuffer(b"".join(batch.bins for batch in batches), np.int64)
    labels = np.frombuffer(b"".join(batch.labels for batch in batches))
    num_slots = len(labels) * trees
    counts_by_row = np.pad(
        counts[:num_slots], (0, max(0, num_slots - len(counts)))
    ).reshape(-1, trees)
    counts_by_tree = np.empty((trees, len(labels)), counts.dtype)
    for rows in _iter_slices(len(labels), _TRANSPOSED_ROWS):
        counts_by_tree[:, rows] = counts_by_row[rows].T
    return bins, labels, counts_by_tree


def _iter_slices(num_rows: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, num_rows, size))


def _grow_trees(
    spark: SparkSession,
    blocks: RDD,
    edges: list[np.ndarray],
    regressor: RandomForestRegressor,
) -> list[list[_Level]]:
    """Grow all trees with one pass over the data per level, and return each tree's levels."""
    num_trees = regressor.getNumTrees()
    max_depth = regressor.getMaxDepth()
    all_subsets = sample_feature_subsets(
        spark, num_trees * 2**max_depth, len(edges), regressor.getSeed()
    )
    subset_iter = iter(all_subsets)
    width = max(map(len, edges)) + 1
    forest, frontier = [[] for _ in range(num_trees)], {
        tree_id: [0] for tree_id in range(num_trees)
    }
    for depth in range(max_depth):
        # Nodes are assigned feature subsets in LIFO order.
        frontier = {
            tree_id: node_ids[::-1]
            for tree_id, node_ids in reversed(frontier.items())
            if node_ids
        }
        if not frontier:
            break
        subsets = {
            tree_id: np.zeros((2**depth, all_subsets.shape[1]), np.int64)
            for tree_id in frontier
        }
        for tree_id, node_ids in frontier.items():
            subsets[tree_id][node_ids] = [next(subset_iter) for _ in node_ids]
        for tree_id, level in _grow_next_levels(
            blocks,
            {tree_id: (forest[tree_id], subsets[tree_id]) for tree_id in frontier},
            width,
        ):
            level.gain[np.setdiff1d(range(len(level.gain)), frontier[tree_id])] = -1
            forest[tree_id].append(level)
        frontier = {
            tree_id: _impure_children(forest[tree_id][-1], frontier[tree_id])
            for tree_id in get_tree_order(spark, frontier)
        }
    return forest


def _grow_next_levels(
    blocks: RDD, trees: _ActiveTrees, width: int
) -> list[tuple[int, _Level]]:
    histograms = blocks.mapPartitionsWithIndex(
        partial(_compute_histograms, trees, width)
    )
    by_tree = histograms.repartitionAndSortWithinPartitions(
        min(len(trees), blocks.getNumPartitions()), itemgetter(0)
    )
    levels = by_tree.mapPartitions(partial(_split_trees, trees, width))
    return [(tree_id, _Level(*level)) for tree_id, *level in levels.collect()]


def _compute_histograms(
    trees: _ActiveTrees, width: int, partition: int, blocks: Iterable[_Block]
) -> Iterator[tuple]:
    """Yield each tree's sparse histogram. Small histograms are batched to reuse a chunk while it is in CPU cache."""
    num_nodes = max(len(subsets) for _, subsets in trees.values())
    num_features = 1 + max(
        (level.feature.max() for levels, _ in trees.values() for level in levels),
        default=0,
    )
    for bins, labels, counts in blocks:
        chunks = [
            (rows, _build_split_bitsets(bins[rows], num_features, width))
            for rows in _iter_slices(len(bins), _CHUNK_ROWS)
        ]
        for group in batched(trees, max(1, _CACHED_NODES // num_nodes)):
            histograms = {
                tree_id: _Histogram(*trees[tree_id], width) for tree_id in group
            }
            for rows, split_bitsets in chunks:
                for tree_id, histogram in histograms.items():
                    histogram.add(
                        bins[rows], labels[rows], counts[tree_id, rows], split_bitsets
                    )
            yield from (
                ((tree_id, partition), histogram.filled())
                for tree_id, histogram in histograms.items()
            )


def _build_split_bitsets(bins: np.ndarray, num_features: int, width: int) -> np.ndarray:
    """Build a bitset of the rows that go right for each candidate split, ordered by feature and last left bin."""
    last_bins = np.arange(width, dtype=np.uint8)[:, None]
    columns = (
        (bins >> _BIN_BITS * i & _BIN_MASK).astype(np.uint8)
        for i in range(num_features)
    )
    return np.vstack([np.packbits(column > last_bins, axis=1) for column in columns])


class _Histogram:
    """Accumulates label moments for a tree's next level, with one cell per feature subset position, node and bin."""

    def __init__(self, levels: list[_Level], subsets: np.ndarray, width: int):
        self._width = width
        self._shifts = (_BIN_BITS * subsets.T).copy()
        self._upper, node_ids = [], np.zeros(1, np.intp)
        for level in levels[:_BITSET_LEVELS]:
            self._upper.append((level.feature * width + level.last_bin)[node_ids])
            node_ids = np.concatenate([2 * node_ids, 2 * node_ids + 1])
        self._lower = [
            (
                _BIN_MASK << _BIN_BITS * level.feature,
                level.last_bin << _BIN_BITS * level.feature,
            )
            for level in levels[_BITSET_LEVELS:]
        ]
        self._draws = np.zeros((subsets.shape[1], len(subsets) * width), np.uint32)
        # Store labels in the real part and their squares in the imaginary part to sum both in one pass.
        self._sums = np.zeros(self._draws.shape, complex)

    def add(
        self,
        bins: np.ndarray,
        labels: np.ndarray,
        counts: np.ndarray,
        split_bitsets: np.ndarray,
    ) -> None:
        """Accumulate a chunk of rows, given their bootstrap counts and the bitsets from ``_build_split_bitsets``."""
        in_bag = np.flatnonzero(counts > 0)
        node_ids = take(self._upper_nodes(split_bitsets, len(bins)), in_bag).astype(
            np.intp
        )
        bins = take(bins, in_bag)
        labels = take(labels, in_bag)
        counts = take(counts, in_bag).astype(np.uint32)
        for mask, threshold in self._lower:
            goes_right = (bins & take(mask, node_ids)) > take(threshold, node_ids)
            node_ids += node_ids
            node_ids += goes_right
        terms = np.empty(len(in_bag), complex)
        np.multiply(np.multiply(counts, labels, out=terms.real), labels, out=terms.imag)
        offsets = node_ids * self._width
        for shift, cell_counts, cell_sums in zip(self._shifts, self._draws, self._sums):
            cells = offsets + (bins >> take(shift, node_ids) & _BIN_MASK)
            np.add.at(cell_counts, cells, counts)
            np.add.at(cell_sums, cells, terms)

    def _upper_nodes(self, split_bitsets: np.ndarray, num_rows: int) -> np.ndarray:
        """Return each row's node ID after the upper levels, using one row bitset per node with left children first."""
        node_bitsets = np.empty(
            (2 ** len(self._upper), split_bitsets.shape[1]), np.uint8
        )
        node_ids = np.zeros(num_rows, np.uint8)
        node_bitsets[0] = 0xFF
        for splits in self._upper:
            left = node_bitsets[: len(splits)]
            right = node_bitsets[len(splits) : 2 * len(splits)]
            take(split_bitsets, splits, axis=0, out=right)
            right &= left
            left ^= right
            node_ids += node_ids
            node_ids += np.unpackbits(np.bitwise_or.reduce(right), count=num_rows)
        return node_ids

    def filled(self) -> _Cells:
        """Return the non-empty cells. At deeper levels, most cells are empty."""
        cells = np.flatnonzero(self._draws > 0)
        return cells.astype(np.int32), take(self._draws, cells), take(self._sums, cells)


def _split_trees(
    trees: _ActiveTrees, width: int, histograms: Iterable[tuple]
) -> Iterator[tuple]:
    for tree_id, partials in groupby(histograms, lambda item: item[0][0]):
        levels, subsets = trees[tree_id]
        yield tree_id, *_find_best_splits(
            levels,
            subsets,
            _merge_histograms(
                (cells for _, cells in partials), (*subsets.T.shape, width)
            ),
        )


def _merge_histograms(partials: Iterable[_Cells], shape: tuple[int, ...]) -> np.ndarray:
    """Sum sparse partial histograms, in input order, into a dense array of moments."""
    counts = np.zeros(shape)
    sums = np.zeros(shape, complex)
    for cells, partial_counts, partial_sums in partials:
        counts.ravel()[cells] += partial_counts
        sums.ravel()[cells] += partial_sums
    return np.stack([counts, sums.real, sums.imag])


def _find_best_splits(
    levels: list[_Level], subsets: np.ndarray, histogram: np.ndarray
) -> _Level:
    """Find the split with the largest variance reduction for each node, choosing the first on ties."""
    left = histogram.cumsum(axis=3).swapaxes(1, 2)
    left, right = (
        side.reshape(3, len(subsets), -1) for side in (left, left[..., -1:] - left)
    )
    parent_moments = (
        levels[-1].child_moments if levels else left[..., 0] + right[..., 0]
    )
    counts = np.maximum(left[0] + right[0], 1)
    gains = (
        _variance(parent_moments)[:, None]
        - left[0] / counts * _variance(left)
        - right[0] / counts * _variance(right)
    )
    gains = np.where((left[0] > 0) & (right[0] > 0) & (gains > 0), gains, -1)
    node_ids = np.arange(len(subsets))
    best = gains.argmax(axis=1)
    subset_pos, last_bin = np.divmod(best, histogram.shape[3])
    child_moments = np.stack(
        [left[:, node_ids, best], right[:, node_ids, best]], axis=2
    ).reshape(3, -1)
    return _Level(
        subsets[node_ids, subset_pos], last_bin, gains[node_ids, best], child_moments
    )


def _variance(moments: np.ndarray) -> np.ndarray:
    counts, sums, sum_squares = moments
    counts = np.maximum(counts, 1)
    return (sum_squares - sums * sums / counts) / counts


def _impure_children(level: _Level, node_ids: list[int]) -> list[int]:
    """Return the children of ``node_ids`` that have non-zero label variance."""
    is_impure = (np.abs(_variance(level.child_moments)) >= np.finfo(float).eps) & (
        level.gain > 0
    ).repeat(2)
    return [
        child_id
        for node_id in node_ids
        for child_id in (2 * node_id, 2 * node_id + 1)
        if is_impure[child_id]
    ]


def _serialize_tree(levels: list[_Level], edges: list[np.ndarray]) -> Iterator[tuple]:
    """Yield a tree's nodes in Spark ML's saved model format."""
    moments = [
        levels[0].child_moments.sum(axis=1, keepdims=True),
        *(level.child_moments for level in levels),
    ]
    node_stats = [np.vstack([level, _variance(level)]).T.tolist() for level in moments]
    queue = [(0, 0)]
    for serialized_id, (depth, node_id) in enumerate(queue):
        count, label_sum, sum_squares, variance = node_stats[depth][node_id]
        gain = levels[depth].gain[node_id] if depth < len(levels) else -1.0
        split_fields = LEAF_SPLIT_FIELDS
        if gain > 0:
            feature = levels[depth].feature[node_id]
            last_bin = levels[depth].last_bin[node_id]
            split_fields = (
                len(queue),
                len(queue) + 1,
                (int(feature), [edges[feature][last_bin]], -1),
            )
            queue += [(depth + 1, 2 * node_id), (depth + 1, 2 * node_id + 1)]
        yield serialized_id, label_sum / count, variance, [
            count,
            label_sum,
            sum_squares,
        ], int(count), gain, *split_fields
