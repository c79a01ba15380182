"""Audit log of all raw records, independent of screening. It is opt-in because the lines contain card IDs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, make_valid_utf8
from pyspark.sql.streaming import StreamingQuery

from cardsieve.schemas import RECORD_POSITION
from cardsieve.sources.batch_log import BatchLog
from cardsieve.streaming import runner


def format_audit_lines(records: DataFrame) -> DataFrame:
    """Return each record's position and audit `line`, e.g. `cc-trans-2[70] "{}"`, without escaping or truncation."""
    payload_text = coalesce(make_valid_utf8(col("payload").cast("string")), lit("null"))
    line = format_string('%s-%d[%d] "%s"', "topic", *RECORD_POSITION, payload_text)
    return records.select(*RECORD_POSITION, line.alias("line"))


def start_audit(
    records: DataFrame,
    text_sink: BatchLog,
    run: runner.Run,
    table_sink: BatchLog | None = None,
) -> StreamingQuery:
    """Append audit lines to text files.

    Payloads may contain line breaks, so the text output cannot be split back into records. Pass
    `table_sink` to also store the lines with their positions.
    """

    def write_batch(lines: DataFrame, label: str) -> None:
        text_sink.append(lines.select("line"), label, file_format="text")
        if table_sink is not None:
            table_sink.append(lines, label)

    return runner.start(format_audit_lines(records), write_batch, run)
