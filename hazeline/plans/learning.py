"""Queries for feature preparation, model training, batch scoring and evaluation."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazeline.jobs import training
from hazeline.jobs.lakes import backfill_lake, rescore_lake
from hazeline.models import evaluation
from hazeline.models.network import SequenceNetwork
from hazeline.models.scaler import Scaler, feature_shift
from hazeline.models.sequence_regressor import SequenceRegressor
from hazeline.models.trees import NoTrainingData, fit_boosted, load_model
from hazeline.operators.features import (
    build_boosted_training_table,
    get_complete_records,
)
from hazeline.operators.sequences import (
    labelled_sequences,
    lake_buffers,
    sequences_per_location,
)
from hazeline.schemas import HISTORY_FEATURES
from hazeline.sources.history import read_history
from hazeline.sources.lake import read_raw_lake, normalize_lake_schema
from hazeline.sources.tables import read_table, create_local_table, table_path
from hazeline.storage import new_folder_path

_FITTED_VALUES_SCHEMA = {"line_id": "bigint", "label": "double", "prediction": "double"}
_SEQUENCE_PREDICTIONS_SCHEMA = {
    "row_id": "bigint",
    "location_name": "string",
    "target": "double",
    "prediction": "double",
}


def _read_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_history")


def _read_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history(spark, table_path(data_dir, "history_csv"))


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tree models' training table: complete records with time features, using the stream's column names."""
    return build_boosted_training_table(_read_history_table(spark, data_dir))


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler on the complete records, save and reload it, and return its per-feature statistics."""
    scaler_path = new_folder_path(spark, "scaler")
    Scaler.fit(get_complete_records(_read_history_table(spark, data_dir))).save(
        spark, scaler_path
    )
    return Scaler.load(spark, scaler_path).table(spark)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine standardized features and the label for each complete record."""
    complete_df = get_complete_records(_read_history_table(spark, data_dir))
    return (
        Scaler.fit(complete_df)
        .transform(complete_df)
        .select("row_id", *HISTORY_FEATURES, "label")
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sliding windows of ten complete records per location, with the next record's PM2.5 as the target."""
    return labelled_sequences(
        get_complete_records(_read_history_table(spark, data_dir))
    )


def sequence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, complete records and training sequences per location."""
    return sequences_per_location(_read_history_table(spark, data_dir))


def rolling_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence model's input buffer for each event in the version 2 lake."""
    events_df = normalize_lake_schema(
        read_raw_lake(spark, table_path(data_dir, "lake_v2"))
    )
    return lake_buffers(events_df).select("event_id", "city", "buffered", "features")


def live_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the version 3 lake's readings with the training data to detect drift and unit mismatches."""
    scaler = Scaler.fit(get_complete_records(_read_history_table(spark, data_dir)))
    return feature_shift(
        normalize_lake_schema(read_raw_lake(spark, table_path(data_dir, "lake_v3"))),
        scaler,
    )


def _train_and_predict(
    history: DataFrame, train_fn: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Train, save and reload a tree model, then score its training data."""
    model_path = new_folder_path(history.sparkSession, "model")
    try:
        training_df = train_fn(history, model_path)
    except NoTrainingData:
        return create_local_table(history.sparkSession, [], _FITTED_VALUES_SCHEMA)
    predictions_df = load_model(model_path).transform(training_df)
    return predictions_df.withColumnRenamed("row_id", "line_id").select(
        *_FITTED_VALUES_SCHEMA
    )


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest on the raw CSV, save it, and return its prediction for every training record."""
    return _train_and_predict(_read_raw_history(spark, data_dir), training.train_forest)


def train_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted trees on the raw CSV, save them, and return their prediction for every training record."""
    return _train_and_predict(
        _read_raw_history(spark, data_dir), training.train_boosted
    )


def train_sequence_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the recurrent network on the raw CSV, save it with its scaler, and return each epoch's loss."""
    try:
        return training.train_network(
            _read_raw_history(spark, data_dir), new_folder_path(spark, "artifacts")
        )
    except NoTrainingData:
        return create_local_table(spark, [], training.EPOCH_LOSSES)


def sequence_regressor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a sequence regressor, then predict the next PM2.5 value for each sequence."""
    history = _read_history_table(spark, data_dir)
    artifacts_dir = new_folder_path(spark, "artifacts")
    try:
        training.train_sequence_regressor(history, artifacts_dir)
    except NoTrainingData:
        return create_local_table(spark, [], _SEQUENCE_PREDICTIONS_SCHEMA)
    return SequenceRegressor.load(spark, artifacts_dir).predict(
        get_complete_records(history)
    )


def backfill_sequence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the version 2 lake with the saved network, write the results to a new lake, and return them."""
    lake_path = table_path(data_dir, "lake_v2")
    network_path = table_path(data_dir, "saved_network")
    return backfill_lake(
        spark, lake_path, network_path, new_folder_path(spark, "backfill")
    )


def rescore_lake_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted trees, rescore the entire version 3 lake, and return the old and new scores."""
    work_dir = new_folder_path(spark, "rescoring")
    training.train_boosted(_read_history_table(spark, data_dir), f"{work_dir}/model")
    rescored_df = rescore_lake(
        spark, table_path(data_dir, "lake_v3"), f"{work_dir}/model", f"{work_dir}/lake"
    )
    return rescored_df.select(
        "event_id", "city", "is_complete", "stored_pm2_5", "rescored_pm2_5"
    )


def backtest_saved_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved network's forecast error against the measured PM2.5 for each location."""
    network = SequenceNetwork.load(spark, table_path(data_dir, "saved_network"))
    return evaluation.backtest_network(
        get_complete_records(_read_history_table(spark, data_dir)), network
    )


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted trees and return the training error after each of the 120 iterations."""
    training_df = build_boosted_training_table(_read_history_table(spark, data_dir))
    try:
        return evaluation.compute_loss_curve(training_df, fit_boosted(training_df))
    except NoTrainingData:
        return create_local_table(spark, [], evaluation.LOSS_CURVE_SCHEMA)


def compare_models_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest and boosted tree errors on a holdout set of the last 60 days of history."""
    return evaluation.compare_tree_models(_read_history_table(spark, data_dir))
