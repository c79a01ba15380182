"""Per-card summaries of spend (`purchase_total`) and transaction count (`total_txns`)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, max_by, struct

from cardsieve.functions import money
from cardsieve.operators.running import row_count, running, sum_of
from cardsieve.schemas import PURCHASE_ORDER, RECORD_ARRIVAL_ORDER


def to_summaries(
    txns: DataFrame, purchase_total: Column, total_txns: Column
) -> DataFrame:
    """Return one summary per transaction, keyed by `seq`. The count is 64-bit, as it might never be reset."""
    return txns.select(
        "seq",
        "card_id",
        purchase_total.cast("double").alias("purchase_total"),
        total_txns.cast("long").alias("total_txns"),
    )


def build_initial_summaries(txns: DataFrame) -> DataFrame:
    """Initialize a summary for each transaction with its own amount and a count of 0."""
    return to_summaries(txns, col("amount"), lit(0))


def compute_running_summaries(
    txns: DataFrame, order: Sequence[str] = PURCHASE_ORDER
) -> DataFrame:
    """Compute running totals per card, including the current row. Rows with a null card or timestamp are dropped."""
    valid_txns = txns.dropna(subset=["card_id", order[0]])
    spend_aggs = {name: sum_of(part) for name, part in money.parts("spend").items()}
    totals = running(valid_txns, ["card_id"], order, txns=row_count(), **spend_aggs)
    return to_summaries(totals, money.combine_parts("spend"), col("txns"))


def compute_final_summaries(txns: DataFrame) -> DataFrame:
    """Aggregate all transactions into one summary per card. The count is 32-bit to match the wire format."""
    return (
        txns.filter(col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(
            money.total().alias("purchase_total"),
            count("*").cast("int").alias("total_txns"),
        )
    )


def get_latest_summaries(summaries: DataFrame) -> DataFrame:
    """Return the latest published summary for each card, by arrival order."""
    latest = max_by(
        struct("purchase_total", "total_txns"), struct(*RECORD_ARRIVAL_ORDER)
    )
    return (
        summaries.groupBy("card_id")
        .agg(latest.alias("latest"))
        .select("card_id", "latest.*")
    )
