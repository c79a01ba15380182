"""Streaming deduplication of producer retries."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.clock import to_millis, millis_between
from cardsieve.functions.content import content_digest
from cardsieve.operators.running import previous, running
from cardsieve.schemas import ARRIVAL_ORDER
from cardsieve.sources.batch_log import BatchLog
from cardsieve.streaming.lookback import start_with_lookback
from cardsieve.streaming.runner import Run


def start_dropping_resends(
    txns: DataFrame,
    output: BatchLog,
    run: Run,
    memory: timedelta = timedelta(minutes=15),
) -> StreamingQuery:
    """Deduplicate transactions by content within the `memory` lookback window and append them to `output`.

    Every occurrence, including dropped duplicates, extends the window, and only the first occurrence is kept.
    Spark's `dropDuplicatesWithinWatermark` guarantees neither.
    """

    def deduplicate(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
        arrivals = batch_df.unionByName(
            history_df.drop("txns"), allowMissingColumns=True
        )
        last_seen_df = running(
            arrivals, ["content"], ARRIVAL_ORDER, last_seen=previous(col("ingest_ts"))
        )
        gap_ms = millis_between("last_seen", "ingest_ts")
        is_new = gap_ms.isNull() | (gap_ms > to_millis(memory))
        return last_seen_df.filter(col("seq").isNotNull() & is_new).select(
            *txns.columns
        )

    return start_with_lookback(
        txns.withColumn("content", content_digest()),
        "content",
        memory,
        deduplicate,
        output,
        run,
    )
