"""Provide each micro-batch with the arrival history from a lookback window.

Some jobs need more than a total per key, such as when the key was last seen or how many of its rows are
about to leave a window. Keeping a list per key would send all rows of a hot key to one task. Instead, a
streaming aggregation counts rows per key and timestamp, which avoids that skew, and each batch reads the
state as a table. Spark handles state storage, eviction and cleanup of old versions. Every batch scans the
full state, so the batch interval should not be far shorter than the lookback window.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, timestamp_millis, unix_millis
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.clock import to_millis
from cardsieve.sources.batch_log import BatchLog
from cardsieve.sources.storage import cached
from cardsieve.streaming import expiry, runner


def start_with_lookback(
    stream_df: DataFrame,
    key: str,
    lookback: timedelta,
    transform: Callable[[DataFrame, DataFrame], DataFrame],
    output: BatchLog,
    run: runner.Run,
) -> StreamingQuery:
    """Append `transform(batch_df, history_df)` to `output` for every micro-batch.

    `history_df` holds row counts (`txns`) per `key` and `ingest_ts` from earlier batches, covering the `lookback`
    window before each row of `batch_df`. Rows whose history has been evicted go to the run's late-rows log.
    """

    def write_batch(combined_df: DataFrame, label: str) -> None:
        spark = combined_df.sparkSession
        batch_id = runner.parse_batch_id(label)
        if batch_id:
            history_df = runner.read_state_at_batch(spark, run, batch_id - 1).select(
                f"key.{key}", "key.ingest_ts", "value.*"
            )
        else:
            history_df = combined_df.select(key, "ingest_ts", "txns").limit(0)
        with cached(combined_df), cached(
            history_df.toDF(key, "ingest_ts", "txns")
        ) as history_df:
            batch_df = combined_df.filter(col("txns").isNull()).select(
                *stream_df.columns
            )
            is_late = col("ingest_ts") <= expiry.get_eviction_watermark(
                spark, run, label
            )
            if batch_df.filter(is_late).count():
                late_df = batch_df.filter(is_late).withColumn(
                    "cause", lit(expiry.STATE_EXPIRED)
                )
                expiry.late_rows(spark, run).append(late_df, label)
            output.append(transform(batch_df.filter(~is_late), history_df), label)

    expires_at = timestamp_millis(unix_millis("ingest_ts") + to_millis(lookback))
    grouped_arrivals = expiry.with_expiry(stream_df, expires_at, run).groupBy(
        key, "ingest_ts", expiry.EXPIRY_COLUMN
    )
    arrival_counts = grouped_arrivals.agg(count("*").alias("txns")).select("txns")
    return runner.start(
        stream_df.unionByName(arrival_counts, allowMissingColumns=True),
        write_batch,
        run,
        output_mode="update",
    )
