"""Vectorized batch inference for fitted regression trees.

Spark ML traverses the node objects of every tree for each row, causing frequent CPU cache misses.
Here a task evaluates one tree at a time on a batch of rows, level by level. Predictions match Spark ML's.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

# Only for indices known to be in range. Bounds checking takes longer than the lookup itself.
take = partial(np.ndarray.take, mode="wrap")


class Tree(NamedTuple):
    """A tree as per-node arrays, root first. A right child follows its sibling, and a leaf is its own left child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def from_description(cls, debug_string: str) -> "Tree":
        """Parse a tree over continuous features from ``toDebugString`` output, which preserves full precision."""
        nodes = _NODE_PATTERN.findall(debug_string)
        if " in {" in debug_string:
            raise ValueError("Trees over categorical features aren't supported.")
        feature = np.zeros(len(nodes), np.intp)
        left = np.arange(len(nodes))
        threshold = np.full(len(nodes), np.inf)
        value = np.zeros(len(nodes))
        stack, next_id, max_depth = [(0, 0)], 1, 0
        for feature_str, threshold_str, prediction_str in nodes:
            node_id, depth = stack.pop()
            if prediction_str:
                value[node_id], max_depth = float(prediction_str), max(max_depth, depth)
            else:
                feature[node_id], threshold[node_id], left[node_id] = (
                    int(feature_str),
                    float(threshold_str),
                    next_id,
                )
                stack += [(next_id + 1, depth + 1), (next_id, depth + 1)]
                next_id += 2
        return cls(feature, threshold, left, value, max_depth)

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf values for finite inputs of shape (features, rows)."""
        row_indices = np.arange(columns.shape[1])
        offsets = self.feature * len(row_indices)
        node_ids = np.zeros_like(row_indices)
        for _ in range(self.depth):
            goes_right = take(columns, take(offsets, node_ids) + row_indices) > take(
                self.threshold, node_ids
            )
            node_ids = take(self.left, node_ids) + goes_right
        return take(self.value, node_ids)


@dataclass(frozen=True)
class Ensemble:
    """Predicts the weighted sum of its trees divided by ``divisor``. Model size is independent of the data size."""

    trees: list[Tree]
    weights: list[float]
    divisor: int

    @classmethod
    def of(cls, model: GBTRegressionModel | RandomForestRegressionModel) -> "Ensemble":
        """Build an ensemble from a fitted random forest or GBT model."""
        trees = [Tree.from_description(tree.toDebugString) for tree in model.trees]
        return cls(
            trees,
            list(model.treeWeights),
            len(trees) if isinstance(model, RandomForestRegressionModel) else 1,
        )

    def running_sums(self, inputs: Iterable[pa.Array]) -> Iterator[np.ndarray]:
        """Yield the per-row cumulative weighted sum of predictions after each tree."""
        columns = np.array([values.to_numpy() for values in inputs], np.float64)
        total = 0.0
        for tree, weight in zip(self.trees, self.weights):
            total = total + weight * tree.predict(columns)
            yield total

    def score(self, features: Sequence[str]) -> Column:
        """Return the prediction column. ``features`` must hold finite values and follow the model's feature order."""

        @F.arrow_udf("double")
        def predict_batch(*inputs: pa.Array) -> pa.Array:
            (total,) = deque(self.running_sums(inputs), maxlen=1)
            return pa.array(total / self.divisor)

        return predict_batch(*features)
