"""Upgrade messages from the basic topic to the geo topic, so newer scoring jobs can read version 1 messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.numbers import all_finite
from hazeline.functions.times import calendar_features, to_utc_ntz
from hazeline.operators.messages import validate_messages
from hazeline.schemas import (
    TIME_FEATURES,
    COORDINATES,
    MESSAGE_V2_SCHEMA,
    MESSAGE_V3_SCHEMA,
)
from hazeline.sources.topics import topic_at
from hazeline.streaming.monitors import QUARANTINE_SCHEMA
from hazeline.streaming.sinks import (
    LAKE_TRIGGER_INTERVAL,
    TriggerInterval,
    for_each_nonempty_batch,
    publish_batch,
    write_batch,
)

_PAYLOAD_SCHEMA = {
    name: sql_type
    for name, sql_type in MESSAGE_V3_SCHEMA.items()
    if name not in TIME_FEATURES
}
_INTEGER_FIELDS = ("pressure", "cloud")


def upgrade_messages(messages: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Convert each ``payload`` to the geo format, or leave it unchanged and set ``reason`` and ``bad_field``.

    A message's own coordinates take precedence over the lookup table of ``city``, ``lat`` and ``lon``. Pressure and
    cloud are truncated toward zero, and month and hour are derived from the timestamp. Rejection reasons are those
    of ``validate_messages``, plus ``invalid`` for integer overflow and ``unplaced`` for missing coordinates.
    """
    coordinates_by_city = coordinates.filter(all_finite(["lat", "lon"])).groupBy("city")
    lookup_df = coordinates_by_city.agg(
        F.min(
            F.struct(F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
        ).alias("place")
    )
    # Spark broadcasts the lookup table if its measured size allows, and otherwise uses a shuffle join.
    validated_df = validate_messages(
        messages, _PAYLOAD_SCHEMA, optional=COORDINATES
    ).join(lookup_df, "city", "left")

    location = F.when(all_finite(COORDINATES), F.struct(*COORDINATES)).otherwise(
        F.col("place")
    )
    fields = {name: F.col(name) for name in MESSAGE_V2_SCHEMA} | calendar_features(
        to_utc_ntz("event_time")
    )
    fields |= {name: location[name] for name in COORDINATES} | {
        name: F.col(name).try_cast("int") for name in _INTEGER_FIELDS
    }
    error = F.coalesce(
        F.when(F.col("reason").isNotNull(), F.array("reason", "bad_field")),
        *(
            F.when(fields[name].isNull(), F.lit(["invalid", name]))
            for name in _INTEGER_FIELDS
        ),
        F.when(location.isNull(), F.lit(["unplaced", "city"])),
    )
    upgraded_payload = F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items()))
    ).cast("binary")
    payload = F.when(error.isNull(), upgraded_payload).otherwise(F.col("payload"))
    return validated_df.withColumns(
        {"payload": payload, "reason": error[0], "bad_field": error[1]}
    ).select(*QUARANTINE_SCHEMA)


def start_upgrade(
    messages: DataFrame,
    topic: str,
    checkpoint: str,
    *,
    coordinates: DataFrame,
    rejected: str,
    every: TriggerInterval = LAKE_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Republish basic messages in the geo format, and quarantine failures unchanged with a rejection reason."""

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_upgraded = F.col("reason").isNull()
        publish_batch(batch_df.filter(is_upgraded), topic_at(topic), batch_id)
        write_batch(batch_df.filter(~is_upgraded), rejected, batch_id)

    return for_each_nonempty_batch(
        upgrade_messages(messages, coordinates), route_batch, checkpoint, every
    )
