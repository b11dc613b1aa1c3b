"""Run streaming queries that write each micro-batch to tables with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from barflow.session import estimated_bytes

# Default number of buckets per date for tables created by a stream.
STREAM_BUCKETS = 16

_MIN_BUCKETS, _MAX_BUCKETS = 2, 1024
# Approximate input size per bucket, assuming the feed covers a few weeks.
_FEED_BYTES_PER_BUCKET = 1 << 30


def estimate_feed_buckets(feed_df: DataFrame) -> int:
    """Estimate the number of buckets per date for downstream tables from a stored feed's size."""
    return min(
        max(estimated_bytes(feed_df) // _FEED_BYTES_PER_BUCKET, _MIN_BUCKETS),
        _MAX_BUCKETS,
    )


def run_foreach_batch(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from ``checkpoint``.

    By default this returns once all available data is processed, which suits a scheduled job.
    With a trigger interval such as ``every="1 minute"`` it runs until stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
