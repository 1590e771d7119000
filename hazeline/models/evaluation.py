"""Evaluate model predictions against measured PM2.5."""

from collections.abc import Iterable, Iterator, Mapping
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numbers import clip_to_non_negative
from hazeline.functions.times import parse_local_minute
from hazeline.models.network import SequenceNetwork
from hazeline.models.tree_arrays import Ensemble
from hazeline.models.trees import fit_boosted, fit_forest
from hazeline.operators.features import build_boosted_training_table, is_complete_record
from hazeline.operators.sequences import labelled_sequences
from hazeline.session import run_concurrently
from hazeline.sources.tables import create_local_table

HOLDOUT = timedelta(days=60)

LOSS_CURVE_SCHEMA = {
    "round_no": "int",
    "training_rows": "bigint",
    "baseline_mse": "double",
    "train_mse": "double",
}
_COMPARISON_SCHEMA = {
    "model": "string",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "baseline_rmse": "double",
    "rmse": "double",
    "mae": "double",
}


def _rmse(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def _mae(error: Column) -> Column:
    return F.avg(F.abs(error))


def backtest_network(records: DataFrame, network: SequenceNetwork) -> DataFrame:
    """Forecast each complete record from the previous ten and return error metrics per location."""
    forecasts_df = labelled_sequences(records).withColumn(
        "error", network.forecast(F.col("features")) - F.col("target")
    )
    error = F.col("error")
    return forecasts_df.groupBy("location_name").agg(
        F.count("*").alias("forecasts"),
        F.avg(error).alias("bias"),
        _mae(error).alias("mae"),
        _rmse(error).alias("rmse"),
    )


def compute_loss_curve(train_df: DataFrame, boosted: PipelineModel) -> DataFrame:
    """Compute the training MSE after each boosting round in a single pass, with the label variance as a baseline."""
    num_rows, variance = train_df.agg(F.count("*"), F.var_pop("label")).first()
    assembler, gbt_model = boosted.stages[:2]
    examples_df = train_df.select(*assembler.getInputCols(), "label")
    errors_df = examples_df.mapInArrow(
        partial(_sum_squared_errors, Ensemble.of(gbt_model)),
        "tree_no bigint, error double",
    )
    sse_by_round = sorted(errors_df.groupBy("tree_no").sum("error").collect())
    curve = [
        (round_no, num_rows, variance, sse / num_rows) for round_no, sse in sse_by_round
    ]
    return create_local_table(train_df.sparkSession, curve, LOSS_CURVE_SCHEMA)


def _sum_squared_errors(
    boosted: Ensemble, examples: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's sum of squared errors after every boosting round."""
    for batch in examples:
        *inputs, labels = batch.columns
        errors = [
            np.square(predictions - labels.to_numpy()).sum()
            for predictions in boosted.running_sums(inputs)
        ]
        yield pa.record_batch(
            {"tree_no": np.arange(1, len(errors) + 1), "error": errors}
        )


def is_held_out(history: DataFrame, holdout: timedelta = HOLDOUT) -> Column:
    """Return a predicate for records later than the latest complete record's timestamp minus ``holdout``."""
    timestamp = parse_local_minute("last_updated")
    (cutoff,) = (
        history.filter(is_complete_record())
        .agg((F.max(timestamp) - F.lit(holdout)).cast("string"))
        .first()
    )
    return timestamp > F.lit(cutoff).cast("timestamp_ntz")


def compare_tree_models(
    history: DataFrame,
    holdout: timedelta = HOLDOUT,
    forest_params: Mapping[str, object] | None = None,
    gbt_params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Train and evaluate both tree models on a time-based train/test split of the complete records.

    The baseline always predicts the mean training label. Metrics are null if either set is empty.
    """
    spark = history.sparkSession
    is_test = is_held_out(history, holdout)
    train_df = build_boosted_training_table(history.filter(~is_test))
    test_df = build_boosted_training_table(history.filter(is_test))
    train_rows, mean_label = train_df.agg(F.count("*"), F.avg("label")).first()
    test_rows, baseline_rmse = test_df.agg(
        F.count("*"), _rmse(F.col("label") - F.lit(mean_label))
    ).first()

    def fit_and_evaluate(
        fit_fn, params, prediction: Column
    ) -> tuple[float | None, float | None]:
        if not train_rows or not test_rows:
            return None, None
        error = prediction - F.col("label")
        return tuple(
            fit_fn(train_df, **(params or {}))
            .transform(test_df)
            .agg(_rmse(error), _mae(error))
            .first()
        )

    jobs = {
        "forest": lambda: fit_and_evaluate(
            fit_forest, forest_params, F.col("prediction")
        ),
        "boosted": lambda: fit_and_evaluate(
            fit_boosted, gbt_params, clip_to_non_negative("prediction")
        ),
    }
    results = zip(jobs, run_concurrently(spark, jobs.values()))
    return create_local_table(
        spark,
        [
            (name, train_rows, test_rows, baseline_rmse, *metrics)
            for name, metrics in results
        ],
        _COMPARISON_SCHEMA,
    )
