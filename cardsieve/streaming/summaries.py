"""Per-card counts and summaries from a transaction stream, with no screening applied."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampType

from cardsieve.functions import money
from cardsieve.functions.clock import period_start
from cardsieve.operators import codec
from cardsieve.operators.summaries import to_summaries, get_latest_summaries
from cardsieve.operators.velocity import CARD_PERIOD_KEYS, with_period
from cardsieve.schemas import ARRIVAL_ORDER, schema_of
from cardsieve.sources.batch_log import BatchLog
from cardsieve.sources.keyed_table import KeyedTable
from cardsieve.sources.storage import cached
from cardsieve.streaming import runner
from cardsieve.streaming.runner import Run
from cardsieve.streaming.totals import RunningTotals

_LIFETIME_TOTALS_SCHEMA = schema_of(
    card_id=StringType(),
    **money.part_types("purchase_total"),
    total_txns=LongType(),
    new_txns=LongType(),
    last_ingest_ts=TimestampType(),
)
_INITIAL_LOAD_LABEL = "opening"


def start_counts(
    txns: DataFrame, output: BatchLog, run: Run, reset: timedelta | None = None
) -> StreamingQuery:
    """Append a running `txn_count` per card in arrival order, restarting at each `reset` interval if given."""

    def write_batch(counted_df: DataFrame, label: str) -> None:
        output.append(counted_df.select("seq", "card_id", "txn_count"), label)

    return _start_card_totals(txns, {"txn_count": lit(1)}, write_batch, run, reset)


def start_repeat_markers(txns: DataFrame, output: BatchLog, run: Run) -> StreamingQuery:
    """Append a summary per transaction with its amount and a repeat flag: 0 for a card's first transaction, else 1."""

    def write_batch(counted_df: DataFrame, label: str) -> None:
        output.append(to_summaries(counted_df, col("amount"), col("txns") > 1), label)

    return _start_card_totals(txns, {"txns": lit(1)}, write_batch, run)


def start_running_summaries(
    txns: DataFrame, output: BatchLog, run: Run
) -> StreamingQuery:
    """Append a summary per transaction with the card's cumulative spend and count, including that transaction."""

    def write_batch(totals_df: DataFrame, label: str) -> None:
        output.append(
            to_summaries(totals_df, money.combine_parts("spend"), col("txns")), label
        )

    return _start_card_totals(
        txns, {"txns": lit(1), **money.parts("spend")}, write_batch, run
    )


def _start_card_totals(
    txns: DataFrame,
    sum_exprs: dict[str, Column],
    write: runner.BatchWriter,
    run: Run,
    reset: timedelta | None = None,
) -> StreamingQuery:
    valid_df = txns.filter(col("card_id").isNotNull()).select(
        "card_id", "amount", *ARRIVAL_ORDER
    )
    if reset is None:
        return RunningTotals(["card_id"], ARRIVAL_ORDER, sum_exprs).start(
            valid_df, write, run
        )
    period_totals = RunningTotals(
        CARD_PERIOD_KEYS,
        ARRIVAL_ORDER,
        sum_exprs,
        expires=period_start(col("period") + 1, reset),
    )
    return period_totals.start(with_period(valid_df, reset, "ingest_ts"), write, run)


class LifetimeTotalsTable:
    """A persistent table of per-card totals: the latest published summary plus subsequent transactions."""

    def __init__(self, spark: SparkSession, path: str):
        sum_cols = [*money.part_types("purchase_total"), "total_txns", "new_txns"]
        aggregations = dict.fromkeys(sum_cols, F.sum) | {"last_ingest_ts": F.max}
        self._table = KeyedTable(
            spark, path, _LIFETIME_TOTALS_SCHEMA, ["card_id"], combine=aggregations
        )

    def open(self, summary_records_df: DataFrame, quarantine: BatchLog) -> None:
        """Load the initial totals from published summaries. Subsequent calls are no-ops."""
        if self._table.has_loaded(_INITIAL_LOAD_LABEL):
            return
        with cached(
            codec.decode_with_card(summary_records_df, codec.SUMMARY_FIELDS)
        ) as decoded_df:
            quarantine.append(
                codec.get_invalid_records(decoded_df), _INITIAL_LOAD_LABEL
            )
            initial_totals_df = get_latest_summaries(
                codec.usable(decoded_df)
            ).withColumns(
                {
                    **money.parts("purchase_total", "purchase_total"),
                    "total_txns": col("total_txns").cast("long"),
                    "new_txns": lit(0).cast("long"),
                    "last_ingest_ts": lit(None).cast("timestamp"),
                }
            )
            self._table.upsert(initial_totals_df, _INITIAL_LOAD_LABEL)

    def start(self, txns: DataFrame, quarantine: BatchLog, run: Run) -> StreamingQuery:
        """Upsert each batch of transactions into the table. Rows with a null card ID go to `quarantine`."""

        def write_batch(batch_df: DataFrame, label: str) -> None:
            is_missing_card = col("card_id").isNull()
            quarantine.append(
                batch_df.filter(is_missing_card).withColumn(
                    "cause", lit("missing_card")
                ),
                label,
            )
            increment = lit(1).cast("long")
            updates_df = batch_df.filter(~is_missing_card).withColumns(
                {
                    **money.parts("purchase_total"),
                    "total_txns": increment,
                    "new_txns": increment,
                    "last_ingest_ts": batch_df.ingest_ts,
                }
            )
            self._table.upsert(updates_df, label)

        return runner.start(txns, write_batch, run)

    def read(self) -> DataFrame:
        """Return the current totals for each card."""
        purchase_total = money.combine_parts("purchase_total").alias("purchase_total")
        return self._table.read().select(
            "card_id", purchase_total, "total_txns", "new_txns", "last_ingest_ts"
        )
