"""State eviction by arrival time, guarding against untrusted timestamps and silent data loss.

Spark's watermark follows the latest timestamp seen and never moves back, and rows behind it are silently
dropped. Arrival times are often set by the producer, so future timestamps must not advance the watermark.
Rows that depend on evicted state are stored with a cause instead of being evaluated incorrectly.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, timestamp_millis, when

from cardsieve.functions.clock import to_interval_string
from cardsieve.sources.batch_log import BatchLog
from cardsieve.sources.storage import Folder
from cardsieve.streaming.runner import Run, parse_batch_id

EXPIRY_COLUMN = "_expires"

# Values of `cause` in the late-rows log.
STATE_EXPIRED = "state_expired"
FUTURE_TIME = "future_time"


def has_passed(timestamp_col: str) -> Column:
    """Return whether the timestamp is at or before the time the row's micro-batch was first read."""
    return col(timestamp_col) <= current_timestamp()


def with_expiry(
    stream_df: DataFrame, expires_at: Column, run: Run, timestamp_col: str = "ingest_ts"
) -> DataFrame:
    """Add `_expires`. State grouped by it is evicted once `timestamp_col` exceeds it by the `run.disorder` delay."""
    trusted_df = stream_df.withColumn(
        "_trusted", when(has_passed(timestamp_col), col(timestamp_col))
    )
    watermarked_df = trusted_df.withWatermark(
        "_trusted", to_interval_string(run.disorder)
    )
    # State is evicted by the grouping column that carries the watermarked column's metadata.
    return watermarked_df.select(
        *stream_df.columns,
        expires_at.alias(
            EXPIRY_COLUMN, metadata=watermarked_df.schema["_trusted"].metadata
        ),
    )


def get_eviction_watermark(spark: SparkSession, run: Run, label: str) -> Column:
    """Return the previous micro-batch's watermark, up to which state has already been evicted."""
    if parse_batch_id(label) == 0:
        return timestamp_millis(lit(0))
    # Query progress also reports the watermark but is empty after a restart, so read line 2 of the offset log entry.
    offset_log_entry = Folder(
        spark, f"{run.checkpoint}/offsets/{parse_batch_id(label) - 1}"
    ).text()
    return timestamp_millis(
        lit(json.loads(offset_log_entry.splitlines()[1])["batchWatermarkMs"])
    )


def late_rows(spark: SparkSession, run: Run) -> BatchLog:
    """Return the log of rows that a job could not evaluate, each with its `cause`."""
    return BatchLog(spark, run.late_rows or f"{run.checkpoint}/late")
