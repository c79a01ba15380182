"""Batch and streaming queries for per-card totals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.summaries import (
    build_initial_summaries,
    compute_running_summaries,
)
from cardsieve.queries import common_sql as sql
from cardsieve.queries.playback import (
    replay_and_read_output,
    create_batch_log,
    create_available_now_run,
)
from cardsieve.rules import DEFAULT_RULES, QUARANTINE_TOPIC
from cardsieve.schemas import ARRIVAL_ORDER
from cardsieve.sources.storage import scratch_path
from cardsieve.sources.tables import read_table, read_transactions, stream_table
from cardsieve.streaming.summaries import (
    LifetimeTotalsTable,
    start_counts,
    start_repeat_markers,
    start_running_summaries,
)


def _read_card_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, data_dir).select(
        "card_id", "amount", *ARRIVAL_ORDER
    )


def _cast_count_to_int(df: DataFrame, count_column: str = "total_txns") -> DataFrame:
    """Cast a count column to a 32-bit integer to match the wire format."""
    return df.withColumn(count_column, df[count_column].cast("int"))


def _running_totals_sql(time_column: str) -> str:
    return f"""
WITH {sql.TXNS_CTE}
SELECT seq, card_id, {sql.as_double("sum(money) OVER card")} AS purchase_total, (count(*) OVER card)::INT AS total_txns
FROM txns WHERE card_id IS NOT NULL AND {time_column} IS NOT NULL
WINDOW card AS (PARTITION BY card_id ORDER BY {time_column}, seq)"""


def project_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each transaction to an initial summary used to seed its card's totals."""
    return _cast_count_to_int(
        build_initial_summaries(read_transactions(spark, data_dir))
    )


PROJECT_SUMMARY_SQL = (
    "SELECT seq, card_id, amount AS purchase_total, 0 AS total_txns FROM card_txns"
)


def running_card_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card's cumulative spend and count for each transaction, ordered by purchase time."""
    return _cast_count_to_int(
        compute_running_summaries(read_transactions(spark, data_dir))
    )


RUNNING_CARD_TOTALS_SQL = _running_totals_sql("purchase_ms")


def running_card_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the card's cumulative spend and count for each incoming transaction."""
    return _cast_count_to_int(
        replay_and_read_output(
            _read_card_amounts(spark, data_dir), start_running_summaries
        )
    )


RUNNING_CARD_TOTALS_STREAM_SQL = _running_totals_sql("ingest_ms")


def running_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a running transaction count per card in arrival order, without resets."""
    return replay_and_read_output(_read_card_amounts(spark, data_dir), start_counts)


def period_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a running transaction count per card in arrival order, resetting every period."""
    counts = replay_and_read_output(
        _read_card_amounts(spark, data_dir),
        partial(start_counts, reset=DEFAULT_RULES.period),
    )
    return _cast_count_to_int(counts, "txn_count")


def repeat_card_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each incoming transaction as its card's first occurrence (0) or a repeat (1)."""
    return _cast_count_to_int(
        replay_and_read_output(
            _read_card_amounts(spark, data_dir), start_repeat_markers
        )
    )


REPEAT_CARD_MARKER_SQL = """
SELECT seq, card_id, amount AS purchase_total,
    (row_number() OVER (PARTITION BY card_id ORDER BY ingest_ts, seq) > 1)::INT AS total_txns
FROM card_txns WHERE card_id IS NOT NULL"""


def card_summary_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a lifetime totals table from the published summaries, then upsert from the transaction stream."""
    totals = LifetimeTotalsTable(spark, scratch_path(spark, "totals"))
    missing_card_log = create_batch_log(spark, QUARANTINE_TOPIC)
    totals.open(
        read_table(spark, data_dir, "summary_records"),
        create_batch_log(spark, QUARANTINE_TOPIC),
    )
    totals.start(
        stream_table(spark, data_dir, "card_txns"),
        missing_card_log,
        create_available_now_run(spark),
    ).awaitTermination()
    return totals.read()


CARD_SUMMARY_UPSERT_STREAM_SQL = f"""
WITH {sql.SUMMARIES_CTE}, {sql.TXNS_CTE},
opening AS (
    SELECT card_id, spend::VARCHAR::DECIMAL(38, 12) AS spend, uses FROM summaries WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY ingest_ms DESC, partition_id DESC, msg_offset DESC) = 1),
added AS (
    SELECT card_id, sum(money) AS money, count(*) AS n, max(ingest_ts) AS last_ingest_ts
    FROM txns WHERE card_id IS NOT NULL GROUP BY card_id)
SELECT card_id, {sql.as_double("coalesce(spend, 0) + coalesce(money, 0)")} AS purchase_total,
    coalesce(uses, 0) + coalesce(n, 0) AS total_txns, coalesce(n, 0) AS new_txns, last_ingest_ts
FROM opening FULL JOIN added USING (card_id)"""
