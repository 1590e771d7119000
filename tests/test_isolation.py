"""Tests for isolation forest outlier detection."""

import math

import numpy as np
import pytest

from hazeline.models.isolation import (
    OUTLIER_FEATURES,
    IsolationForest,
    sample_candidates,
    expected_path_length,
)
from hazeline.plans import history as queries
from tests.builders import history
from tests.support import collect_by_key


def make_readings(spark, feature_rows):
    return history(spark, [dict(zip(OUTLIER_FEATURES, row)) for row in feature_rows])


def test_flags_injected_outliers_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    outliers = [(80 + 9 * i, 200 + 20 * i, 150 + 11 * i) for i in range(10)]
    inliers = [
        (rng.normal(20, 2), int(rng.normal(60, 4)), rng.normal(10, 1))
        for _ in range(490)
    ]
    df = make_readings(spark, outliers + inliers)
    predictions = collect_by_key(
        IsolationForest.fit(df).mark(df), "row_id", "anomaly", "score"
    )
    assert {
        row_id for row_id, (anomaly, _) in predictions.items() if anomaly == -1
    } == set(range(10))
    assert predictions == collect_by_key(
        IsolationForest.fit(df.repartition(3)).mark(df), "row_id", "anomaly", "score"
    )


def test_each_tree_samples_from_entire_large_table(spark):
    candidates = sample_candidates(
        spark.range(400_000).toDF("row_id"), 400_000, 100, 256, seed=42
    ).toPandas()
    samples = candidates.sort_values("ticket").groupby("tree_no").head(256)
    assert len(samples) == 100 * 256
    # Independent samples are expected to cover 400,000 * (1 - (1 - 256 / 400,000) ** 100) distinct rows.
    assert samples.row_id.nunique() == pytest.approx(24_806, abs=120)
    assert (samples.row_id // 40_000).groupby(samples.tree_no).nunique().min() == 10


def test_score_is_derived_from_mean_path_length(spark):
    # The first split always isolates the outlier; the three identical rows cannot be split further.
    df = make_readings(spark, [(40, 50, 5), *[(20, 50, 5)] * 3, (math.nan, 50, 5)])
    scores = collect_by_key(IsolationForest.fit(df).mark(df), "row_id", "score")
    outlier_score, inlier_score = (
        2 ** (-length / expected_path_length(4))
        for length in (1, 1 + expected_path_length(3))
    )
    assert scores == pytest.approx(
        {0: outlier_score, 1: inlier_score, 2: inlier_score, 3: inlier_score, 4: None}
    )


@pytest.mark.parametrize(
    ("mixes", "marks"),
    [([(1, 2, 3)], {1}), ([(1, 2, 3)] * 60, {1}), ([(1, None, 3)], {None})],
)
def test_constant_features_produce_no_outliers(spark, mixes, marks):
    df = make_readings(spark, mixes)
    assert (
        set(
            collect_by_key(
                IsolationForest.fit(df).mark(df), "row_id", "anomaly"
            ).values()
        )
        == marks
    )
