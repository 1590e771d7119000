"""Tests for array-based gradient boosting against Spark ML. All training data is synthetic."""

import pytest
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import functions as F

from hazeline.models import boosting
from hazeline.models.evaluation import compute_loss_curve
from hazeline.operators.features import BOOSTED_FEATURES


def make_training_table(spark, num_rows: int):
    """Build training data with constant, low-cardinality and large-offset features, outliers and duplicate IDs."""
    features = {name: F.randn(10 * i) for i, name in enumerate(BOOSTED_FEATURES)} | {
        "month": F.lit(5),
        "hour": F.col("id") % 24,
        "pressure": 1e6 + F.rand(100) / 1000,
        "wind_speed": F.when(F.col("id") % 997 == 0, -1e300).otherwise(F.rand(110)),
    }
    label = F.expr(
        "latitude * longitude + hour / 9 + (pressure - 1e6) * 2000 + greatest(wind_speed, 0) + randn(120)"
    )
    df = (
        spark.range(num_rows, numPartitions=2)
        .withColumns(features)
        .withColumn("label", label)
    )
    df = df.withColumnRenamed("id", "row_id")
    return df.union(df.filter("row_id % 50 = 0"))


def test_computes_bins_without_fitting_a_tree_per_feature(spark, monkeypatch):
    monkeypatch.setattr(
        DecisionTreeRegressor,
        "fit",
        lambda *_: pytest.fail("A tree was fitted to find bins."),
    )
    train_df = spark.range(20, numPartitions=2).withColumn(
        "label", (F.col("id") > 6).cast("double")
    )
    (tree,) = boosting.fit_gbt(train_df, ["id"], GBTRegressor(maxIter=1, seed=1)).trees
    assert tree.numNodes == 3
    assert "feature 0 <= 6.5" in tree.toDebugString


def test_constant_labels_produce_single_node_trees(spark):
    train_df = spark.range(5, numPartitions=1).withColumn("label", F.lit(3.0))
    model = boosting.fit_gbt(train_df, ["id"], GBTRegressor(maxIter=2, seed=1))
    assert [tree.numNodes for tree in model.trees] == [1, 1]
