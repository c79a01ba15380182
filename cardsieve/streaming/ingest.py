"""Streaming ingestion of raw records into a typed table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsieve.operators import codec
from cardsieve.sources.batch_log import BatchLog
from cardsieve.sources.storage import cached
from cardsieve.streaming import runner


def start_ingest(
    decoded_df: DataFrame, output: BatchLog, quarantine: BatchLog, run: runner.Run
) -> StreamingQuery:
    """Write valid rows from a stream decoded by `codec` to `output`, and invalid rows to `quarantine`."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            output.append(codec.usable(batch_df), label)
            quarantine.append(codec.get_invalid_records(batch_df), label)

    return runner.start(codec.drop_valid_payloads(decoded_df), write_batch, run)
