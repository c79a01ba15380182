"""Streaming card velocity checks: one alert per burst, and trailing-window counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions import money
from cardsieve.functions.clock import millis_between, period_start
from cardsieve.functions.predicates import is_velocity_eligible, first_match, over_limit
from cardsieve.operators.velocity import (
    CARD_PERIOD_KEYS,
    count_trailing_window,
    with_period,
)
from cardsieve.rules import ACCEPTED_TOPIC, DEFAULT_RULES, FLAGGED_TOPIC, Rules
from cardsieve.schemas import ARRIVAL_ORDER
from cardsieve.sources.batch_log import BatchLog
from cardsieve.streaming.lookback import start_with_lookback
from cardsieve.streaming.runner import Run
from cardsieve.streaming.screening import period_expiry
from cardsieve.streaming.totals import RunningTotals


def start_velocity_alerts(
    txns: DataFrame, output: BatchLog, run: Run, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Append one alert per card and arrival period, in the micro-batch where the card first exceeds the threshold."""

    def write_batch(totals: DataFrame, label: str) -> None:
        breaches = totals.filter(col("txns") == rules.threshold + 1).withColumns(
            money.parts("own")
        )
        column_pairs = zip(money.part_types("spend"), money.part_types("own"))
        prior_spend = {
            total_col: money.to_arithmetic_operand(breaches, total_col)
            - money.to_arithmetic_operand(breaches, txn_col)
            for total_col, txn_col in column_pairs
        }
        alerts = breaches.withColumns(prior_spend).select(
            "card_id",
            period_start(col("period"), rules.period).alias("period_start"),
            "seq",
            col("ingest_ts").alias("alert_ts"),
            "store_id",
            money.combine_parts("spend").alias("spend_before"),
            millis_between("first_ts", "ingest_ts").alias("elapsed_ms"),
        )
        output.append(alerts, label)

    eligible_txns = txns.filter(is_velocity_eligible(rules)).select(
        "card_id", "amount", "store_id", *ARRIVAL_ORDER
    )
    return RunningTotals(
        CARD_PERIOD_KEYS,
        ARRIVAL_ORDER,
        sums={"txns": lit(1), **money.parts("spend")},
        expires=period_expiry(rules),
        minima={"first_ts": col("ingest_ts")},
    ).start(with_period(eligible_txns, rules.period, "ingest_ts"), write_batch, run)


def start_trailing_counts(
    txns: DataFrame, output: BatchLog, run: Run, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Append each eligible transaction's per-card `trailing_count`, by arrival time, and the resulting route."""

    def route_batch(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
        counts = count_trailing_window(
            batch_df, rules.period, "ingest_ts", history=history_df
        )
        route = first_match(
            {FLAGGED_TOPIC: over_limit(rules, "trailing_count")},
            otherwise=ACCEPTED_TOPIC,
        )
        return counts.select("seq", "card_id", "trailing_count", route.alias("route"))

    eligible_txns = txns.filter(is_velocity_eligible(rules)).select(
        "card_id", *ARRIVAL_ORDER
    )
    return start_with_lookback(
        eligible_txns, "card_id", rules.period, route_batch, output, run
    )
