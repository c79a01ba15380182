"""Start streaming queries with exactly-once micro-batch writes."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.clock import to_interval_string
from cardsieve.sources.storage import is_local_mode

BatchWriter = Callable[[DataFrame, str], None]

_QUERY_START_LOCK = Lock()

_DEFAULT_STREAMING_SETTINGS = {
    # Keep state on disk in RocksDB and upload only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge rows into sessions before the shuffle to reduce skew from hot cards.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Stateful batches run without AQE, so the broadcast timeout would also cover all upstream work.
    "spark.sql.broadcastTimeout": "-1",
    # Expired state is evicted by the next batch with data, so no-data batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class Run:
    """Runtime configuration for a streaming query.

    Attributes:
        checkpoint: shared checkpoint directory for query progress and state. Reuse it to resume.
        every: trigger interval. If None, the query processes all available data and stops.
        disorder: maximum lag of one input partition behind the others. State retention is extended
            by this duration to allow for out-of-order input.
        late_rows: directory for rows that exceed this lag and cannot be evaluated. Defaults to
            `late` under the checkpoint directory.
    """

    checkpoint: str
    every: timedelta | None = None
    disorder: timedelta = timedelta(minutes=15)
    late_rows: str | None = None


def start(
    stream_df: DataFrame, write: BatchWriter, run: Run, output_mode: str = "append"
) -> StreamingQuery:
    """Start a query that calls `write(batch_df, label)` for every micro-batch.

    Labels are unique across queries, sort in batch order within a query, and stay the same when a
    batch is replayed after a failure.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write(batch_df, f"{query_id.replace('-', '')}-{batch_id:012d}")

    trigger = (
        {"availableNow": True}
        if run.every is None
        else {"processingTime": to_interval_string(run.every)}
    )
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK, _temporary_conf_defaults(
        stream_df.sparkSession, _get_default_streaming_settings(stream_df.sparkSession)
    ):
        return writer.option("checkpointLocation", run.checkpoint).start()


def parse_batch_id(label: str) -> int:
    """Extract the Spark batch ID from a batch label."""
    return int(label.rpartition("-")[2])


def read_state_at_batch(spark: SparkSession, run: Run, batch_id: int) -> DataFrame:
    """Read the `key` and `value` of every aggregation state row as of a completed batch."""
    return (
        spark.read.format("statestore").option("batchId", batch_id).load(run.checkpoint)
    )


def _get_default_streaming_settings(spark: SparkSession) -> dict[str, str]:
    if not is_local_mode(spark):
        return _DEFAULT_STREAMING_SETTINGS
    return _DEFAULT_STREAMING_SETTINGS | {
        # Limit partitions, since each has its own state store to open and commit in every batch.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # On a local file system, the default manager spawns several processes per file rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so that a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
