"""Incrementally refresh the live board from a lake, reading only the events added since the last refresh."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazeline.jobs.live_board import write_volatility_board
from hazeline.operators.digest import LakeDigest, digest_lake
from hazeline.operators.snapshots import ALL_CITIES
from hazeline.sources.tables import overwrite_table
from hazeline.streaming.sinks import TriggerInterval, for_each_batch

BOARD_REFRESH_INTERVAL = timedelta(seconds=5)


def start_live_board(
    events: DataFrame,
    board: str,
    checkpoint: str,
    *,
    selection: str = ALL_CITIES,
    every: TriggerInterval = BOARD_REFRESH_INTERVAL,
) -> StreamingQuery:
    """Refresh the volatility board from a stream of lake events. Each selection needs its own checkpoint."""

    def get_digest_dir(batch_id: int) -> str:
        # Alternate between two directories, so a retried batch can still read the previous batch's digest.
        return f"{checkpoint}/digest-{batch_id % 2}"

    def refresh_board(batch_df: DataFrame, batch_id: int) -> None:
        read_parquet = batch_df.sparkSession.read.parquet
        previous_dir = get_digest_dir(batch_id - 1)
        current_dir = get_digest_dir(batch_id)
        previous_digest = (
            LakeDigest(
                read_parquet(f"{previous_dir}/traffic"),
                read_parquet(f"{previous_dir}/events"),
            )
            if batch_id
            else None
        )
        digest = digest_lake(batch_df, selection, previous_digest)
        overwrite_table(digest.traffic, f"{current_dir}/traffic")
        overwrite_table(digest.events, f"{current_dir}/events")
        write_volatility_board(digest, board, selection)

    return for_each_batch(events, refresh_board, checkpoint, every)
