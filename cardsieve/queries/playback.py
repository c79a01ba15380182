"""Helpers for running streaming jobs to completion over stored tables."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardsieve.sources.batch_log import BatchLog
from cardsieve.sources.replay import Replay, replayed
from cardsieve.sources.storage import scratch_path
from cardsieve.streaming.runner import Run

QueryStarter = Callable[[], StreamingQuery]

# Spark lists all delivered files for every micro-batch, and they can only be deleted while the query is stopped.
_DELIVERIES_PER_START = 100


def create_available_now_run(spark: SparkSession) -> Run:
    """Create a run config with a new checkpoint for a query that processes the available data and stops."""
    return Run(scratch_path(spark, "checkpoint"))


def create_long_running_run(spark: SparkSession) -> Run:
    """Create a run config with a new checkpoint for a query that polls for data until it is stopped."""
    return Run(scratch_path(spark, "checkpoint"), every=timedelta(milliseconds=50))


def create_batch_log(spark: SparkSession, name: str = "output") -> BatchLog:
    """Create an empty batch log in the shared scratch directory."""
    return BatchLog(spark, scratch_path(spark, name))


def feed(
    replays: Sequence[Replay], query_starters: Sequence[QueryStarter], deliveries: range
) -> None:
    """Start queries configured with `create_long_running_run`, process deliveries one at a time, then stop."""
    for chunk in batched(deliveries, _DELIVERIES_PER_START):
        with ExitStack() as stack:
            queries = []
            for start_query in query_starters:
                queries.append(start_query())
                stack.callback(queries[-1].stop)
            for delivery_index in chunk:
                for replay in replays:
                    replay.deliver(delivery_index)
                for query in queries:
                    query.processAllAvailable()
        for replay in replays:
            # Keep the last delivery, because a restarted query re-reads its last micro-batch.
            replay.discard(chunk[:-1])


def feed_all_with_restart(
    replays: Sequence[Replay], query_starters: Sequence[QueryStarter]
) -> None:
    """Run `feed` on all deliveries, restarting the queries halfway. The replays must share the same boundaries."""
    deliveries = replays[0].deliveries
    feed(replays, query_starters, deliveries[: len(deliveries) // 2])
    feed(replays, query_starters, deliveries[len(deliveries) // 2 :])


def replay_table(
    df: DataFrame,
    start_query: Callable[[DataFrame, Run], StreamingQuery],
    timestamp_col: str = "ingest_ts",
) -> Run:
    """Replay `df` through one streaming query in `timestamp_col` order, and return its run config."""
    run_config = create_long_running_run(df.sparkSession)
    with replayed(df, timestamp_col) as replay:
        feed_all_with_restart(
            [replay], [lambda: start_query(replay.stream, run_config)]
        )
    return run_config


def replay_and_read_output(
    df: DataFrame, start_query: Callable[[DataFrame, BatchLog, Run], StreamingQuery]
) -> DataFrame:
    """Replay `df` through a streaming query and return all rows appended to its output log."""
    output_log = create_batch_log(df.sparkSession)
    replay_table(
        df, lambda stream, run_config: start_query(stream, output_log, run_config)
    )
    return output_log.read()
