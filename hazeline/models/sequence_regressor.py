"""A Spark ML regressor on the 90 scaled features of a sequence: a lightweight alternative to the recurrent network."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.numbers import clip_to_non_negative
from hazeline.models.scaler import Scaler
from hazeline.models.trees import NoTrainingData, load_model, save_model
from hazeline.operators.sequences import labelled_sequences
from hazeline.storage import materialize

# A location's coordinates repeat in all ten time steps; a small L2 penalty keeps the normal equations solvable.
_RIDGE_PENALTY = 0.1


def _build_sequence_vectors(records: DataFrame, scaler: Scaler) -> DataFrame:
    sequences_df = labelled_sequences(scaler.transform(records))
    return sequences_df.withColumn("features", array_to_vector(F.flatten("features")))


@dataclass(frozen=True)
class SequenceRegressor:
    """A fitted regressor and the scaler applied to its inputs."""

    scaler: Scaler
    model: PipelineModel

    @classmethod
    def fit(
        cls, records: DataFrame, regressor: Estimator | None = None
    ) -> "SequenceRegressor":
        """Fit on all sequences of complete records. Defaults to ridge regression with a closed-form solver."""
        scaler = Scaler.fit(records)
        train_df = materialize(
            _build_sequence_vectors(records, scaler).select(
                "features", F.col("target").alias("label")
            )
        )
        if train_df.isEmpty():
            raise NoTrainingData("No location has more than ten complete records.")
        regressor = regressor or LinearRegression(
            regParam=_RIDGE_PENALTY, solver="normal"
        )
        return cls(scaler, Pipeline(stages=[regressor]).fit(train_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SequenceRegressor":
        """Load the scaler and model saved under ``path``."""
        return cls(Scaler.load(spark, f"{path}/scaler"), load_model(f"{path}/model"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaler and model under ``path``, overwriting any existing ones."""
        self.scaler.save(spark, f"{path}/scaler")
        save_model(self.model, f"{path}/model")

    def predict(self, records: DataFrame) -> DataFrame:
        """Return measured PM2.5 and the prediction, clipped at 0, for each complete record with ten predecessors."""
        predictions_df = self.model.transform(
            _build_sequence_vectors(records, self.scaler)
        )
        return predictions_df.select(
            "row_id",
            "location_name",
            "target",
            clip_to_non_negative("prediction").alias("prediction"),
        )
