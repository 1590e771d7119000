"""Feature engineering for history records and live events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numbers import all_finite
from hazeline.functions.times import calendar_features, parse_local_minute, to_utc_ntz
from hazeline.schemas import TIME_FEATURES, COORDINATES, HISTORY_LABEL, HISTORY_READINGS

# Tree model features, in order. History and live columns are both renamed to these.
FOREST_FEATURES = ("temperature_celsius", "humidity", "pressure", "wind_speed", "cloud")
BOOSTED_FEATURES = (*COORDINATES, *TIME_FEATURES, *FOREST_FEATURES)


def is_complete_record() -> Column:
    """Check that a history record has a parseable timestamp and finite coordinates, readings and label."""
    return (
        all_finite([*COORDINATES, *HISTORY_READINGS, HISTORY_LABEL])
        & parse_local_minute("last_updated").isNotNull()
    )


def _with_label(history: DataFrame) -> DataFrame:
    double_columns = {name: F.col(name).cast("double") for name in HISTORY_READINGS}
    return history.withColumns(double_columns).withColumnRenamed(HISTORY_LABEL, "label")


def get_complete_records(history: DataFrame) -> DataFrame:
    """Return complete records with their local ``month`` and ``hour``, and PM2.5 as ``label``."""
    time_features = calendar_features(F.col("last_updated").try_cast("timestamp_ntz"))
    return _with_label(history.filter(is_complete_record())).withColumns(time_features)


def _select_training_columns(records: DataFrame, features: Sequence[str]) -> DataFrame:
    return records.withColumnsRenamed(
        dict(zip(HISTORY_READINGS, FOREST_FEATURES))
    ).select("row_id", *features, "label")


def build_forest_training_table(history: DataFrame) -> DataFrame:
    """Select ``row_id``, the five readings and ``label`` from records whose readings and label are all finite."""
    records = _with_label(
        history.filter(all_finite([*HISTORY_READINGS, HISTORY_LABEL]))
    )
    return _select_training_columns(records, FOREST_FEATURES)


def build_boosted_training_table(history: DataFrame) -> DataFrame:
    """Select ``row_id``, coordinates, time features, the five readings and ``label`` from complete records."""
    return _select_training_columns(get_complete_records(history), BOOSTED_FEATURES)


def with_time_features(events: DataFrame) -> DataFrame:
    """Add the UTC ``month`` and ``hour`` of ``event_time``, which are not stored in the data lake."""
    return events.withColumns(calendar_features(to_utc_ntz("event_time")))
