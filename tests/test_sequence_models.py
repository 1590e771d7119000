"""Tests for recurrent network scoring and training, and for the alternative sequence regressor."""

import math
import tracemalloc
from datetime import datetime, timedelta

import numpy as np
import pytest
from hazeline.models.evaluation import backtest_network
from hazeline.models.sequence_regressor import SequenceRegressor
from hazeline.operators.features import get_complete_records
from hazeline.plans import common_sql, learning
from hazeline.sources.tables import read_table, table_path
from tests.builders import history
from tests.plain_network import forecast, load_tensors, score_in_order
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_records,
    run_duckdb_query,
)

# Standard deviation of the labels in ``make_lagged_history``, and therefore the RMSE of always predicting the mean.
LABEL_SPREAD = 10


def make_lagged_history(spark, num_locations: int, num_days: int, seed: int = 0):
    """Build a synthetic history where each day's PM2.5 is a linear function of the previous day's temperature."""
    rng, rows = np.random.default_rng(seed), []
    constant_features = {
        "latitude": 5,
        "longitude": 5,
        "humidity": 50,
        "pressure_mb": 1000,
        "wind_kph": 0.1,
        "cloud": 0,
    }
    for location in range(num_locations):
        temperatures = rng.normal(size=num_days + 1)
        for day in range(num_days):
            timestamp = f"{datetime(2025, 1, 1) + timedelta(days=day):%Y-%m-%d %H:%M}"
            measurements = {
                "temperature_celsius": temperatures[day + 1],
                "air_quality_pm2_5": 50 + LABEL_SPREAD * temperatures[day],
            }
            rows.append(
                {
                    "location_name": f"Place {location}",
                    "last_updated": timestamp,
                    **constant_features,
                    **measurements,
                }
            )
    return history(spark, rows)


def test_backfilled_scores_match_sequential_scoring(spark, small_dir):
    ordered_events_sql = f"""
        SELECT *, month(event_time) AS month, hour(event_time) AS hour FROM {common_sql.events(2)}
        WHERE city IS NOT NULL AND event_time IS NOT NULL ORDER BY event_time, event_id"""
    tensors = load_tensors(table_path(small_dir, "saved_network"))
    backfilled_df = learning.backfill_sequence_scores(spark, small_dir)
    expected_events = (
        {**event, "sequence_pm2_5": score, "buffer_status": status}
        for event, score, status in score_in_order(
            tensors, collect_records(run_duckdb_query(ordered_events_sql, small_dir))
        )
    )
    assert_same_rows(
        backfilled_df,
        [
            {name: event[name] for name in backfilled_df.columns}
            for event in expected_events
        ],
    )


def test_training_on_raw_history_reduces_loss(spark, small_dir):
    losses = collect_by_key(
        learning.train_sequence_network(spark, small_dir), "epoch", "loss"
    )
    assert sorted(losses) == list(range(1, 16))
    assert 0 < losses[15] < losses[1] < math.inf


def test_regressor_predicts_unseen_sequences(spark):
    regressor = SequenceRegressor.fit(
        get_complete_records(make_lagged_history(spark, 5, 110))
    )
    predictions = collect_records(
        regressor.predict(
            get_complete_records(make_lagged_history(spark, 1, 110, seed=1))
        )
    )
    assert [row["prediction"] for row in predictions] == pytest.approx(
        [row["target"] for row in predictions], abs=1
    )
    assert len(predictions) == 100
