"""Turning trees that were grown in arrays into a Spark ML model, which can only be made by loading it."""

import json
from collections.abc import Iterable
from typing import TypeVar

from pyspark.ml import Estimator
from pyspark.sql import SparkSession

from hazeline.sources.tables import create_local_table
from hazeline.storage import new_folder_path

M = TypeVar("M")

_NODE_SCHEMA = (
    "struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, "
    "gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
# The children and the split of a stored leaf.
LEAF_SPLIT_FIELDS = (-1, -1, (-1, [], -1))


def build_ensemble_model(
    spark: SparkSession,
    kind: type[M],
    regressor: Estimator,
    nodes: Iterable[Iterable[tuple]],
    weights: list[float],
    features: int,
) -> M:
    """A model with the regressor's settings, from each tree's weight and stored nodes, which are numbered from 0."""

    def metadata(name: str, settings: dict, **sizes: int) -> str:
        identity = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "uid": regressor.uid,
        }
        version = {"timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(
            identity | version | {"paramMap": settings, "defaultParamMap": {}} | sizes
        )

    rows = [(tree_no, node) for tree_no, tree in enumerate(nodes) for node in tree]
    listing = [
        (no, metadata("DecisionTreeRegressionModel", {}), weight)
        for no, weight in enumerate(weights)
    ]
    given = (setting.name for setting in regressor.params if regressor.isSet(setting))
    settings = {
        name: regressor.getOrDefault(name) for name in (*given, "seed", "impurity")
    }
    head = metadata(
        kind.__name__, settings, numFeatures=features, numTrees=len(weights)
    )

    folder = new_folder_path(spark, "trees")
    listed = {"treeID": "int", "metadata": "string", "weights": "double"}
    create_local_table(spark, [(head,)], {"value": "string"}).coalesce(1).write.text(
        f"{folder}/metadata"
    )
    create_local_table(spark, listing, listed).coalesce(1).write.parquet(
        f"{folder}/treesMetadata"
    )
    create_local_table(
        spark, rows, {"treeID": "int", "nodeData": _NODE_SCHEMA}
    ).write.parquet(f"{folder}/data")
    return kind.load(folder)
