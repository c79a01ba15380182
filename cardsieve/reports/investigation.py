"""Fraud investigation reports: activity around flagged transactions and patterns no single rule detects."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    row_number,
    struct,
    when,
)

from cardsieve.functions import money
from cardsieve.functions.clock import DAY, to_millis, millis_between, period_start
from cardsieve.functions.content import content_digest
from cardsieve.functions.predicates import (
    banned_country,
    is_velocity_eligible,
    first_match,
    is_flagged,
    over_limit,
)
from cardsieve.operators.running import (
    WindowFrame,
    SkewAwareWindow,
    previous,
    row_count,
    running,
    sum_of,
)
from cardsieve.operators.screening import screen
from cardsieve.operators.skew import skew_aware_join
from cardsieve.operators.velocity import CARD_PERIOD_KEYS, with_period
from cardsieve.rules import DEFAULT_RULES, OK, Rules
from cardsieve.schemas import ARRIVAL_ORDER, PURCHASE_ORDER
from cardsieve.sources.storage import materialize


def spend_in_period(txns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return velocity-eligible transactions with cumulative total and accepted spend per card and period."""
    eligible_txns = with_period(
        txns.filter(is_velocity_eligible(rules)), rules.period
    ).select(*CARD_PERIOD_KEYS, *PURCHASE_ORDER, "amount")
    period_window = SkewAwareWindow(eligible_txns, CARD_PERIOD_KEYS, PURCHASE_ORDER)
    numbered = period_window.settled(
        period_window.running(eligible_txns, txn_count=row_count())
    )
    amount_parts = money.parts("spend") | money.parts(
        "accepted", when(over_limit(rules), 0.0).otherwise(col("amount"))
    )
    return period_window.running(
        numbered, **{name: sum_of(part) for name, part in amount_parts.items()}
    ).select(
        "seq",
        "card_id",
        period_start(col("period"), rules.period).alias("period_start"),
        col("txn_count").cast("int"),
        money.combine_parts("spend").alias("period_spend"),
        money.combine_parts("accepted").alias("accepted_spend"),
    )


def find_velocity_episodes(txns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per run of consecutive periods in which a card exceeds the velocity threshold."""
    burst_txns = materialize(
        _get_burst_transactions(txns, rules).select(
            *CARD_PERIOD_KEYS, *PURCHASE_ORDER, "txn_count", "amount", "store_id"
        )
    )
    # Gaps and islands: period minus row number is constant within a run. A card has at most one row per period here.
    run_id = col("period") - row_number().over(
        Window.partitionBy("card_id").orderBy("period")
    )
    runs = burst_txns.filter(col("txn_count") == 1).select(
        *CARD_PERIOD_KEYS, run_id.alias("run")
    )
    is_over_limit = over_limit(rules)
    return (
        skew_aware_join(burst_txns, runs, CARD_PERIOD_KEYS, spread="seq")
        .groupBy("card_id", "run")
        .agg(
            period_start(F.min("period"), rules.period).alias("episode_start"),
            (F.max("period") - F.min("period") + 1).cast("int").alias("periods"),
            count("*").alias("txns"),
            count_distinct("store_id").alias("stores"),
            count_if(is_over_limit).alias("flagged_txns"),
            money.total(where=is_over_limit).alias("flagged_amount"),
            F.min(when(is_over_limit, col("purchase_ts"))).alias("first_flag_ts"),
        )
        .drop("run")
    )


def attribute_flags_to_resends(
    txns: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each velocity flag as a resend, inflated (over the threshold only due to resends) or genuine.

    Duplicates share a card and purchase time, so only periods over the threshold need to be searched.
    """
    required_columns = [
        *CARD_PERIOD_KEYS,
        *PURCHASE_ORDER,
        "ingest_ts",
        "txn_count",
        "content",
    ]
    burst_txns = materialize(
        _get_burst_transactions(
            txns.withColumn("content", content_digest()), rules
        ).select(*required_columns)
    )
    numbered_copies = running(burst_txns, ["content"], ARRIVAL_ORDER, copy=row_count())
    is_original = col("copy") == 1
    period_window = SkewAwareWindow(burst_txns, CARD_PERIOD_KEYS, PURCHASE_ORDER)
    recounted = period_window.running(
        numbered_copies, clean=sum_of(is_original.cast("int"))
    )
    finding = first_match(
        {"resend": ~is_original, "genuine": over_limit(rules, "clean")},
        otherwise="inflated",
    )
    return recounted.filter(over_limit(rules)).select(
        "seq",
        "card_id",
        col("txn_count").cast("int"),
        when(is_original, col("clean")).cast("int").alias("clean_count"),
        finding.alias("finding"),
    )


def _get_burst_transactions(txns: DataFrame, rules: Rules) -> DataFrame:
    """Return all velocity-eligible transactions, with `txn_count`, in card periods that exceed the threshold."""
    eligible_txns = with_period(txns.filter(is_velocity_eligible(rules)), rules.period)
    numbered = running(
        eligible_txns,
        CARD_PERIOD_KEYS,
        PURCHASE_ORDER,
        txn_count=row_count(),
        size=row_count(WindowFrame.WHOLE),
    )
    return numbered.filter(over_limit(rules, "size"))


def accepted_soon_after_flag(
    txns: DataFrame, rules: Rules = DEFAULT_RULES, within: timedelta = DAY
) -> DataFrame:
    """Return accepted purchases made at most `within` after the card's most recent flag, along with that flag."""
    card_window = SkewAwareWindow(
        txns.dropna(subset=["card_id", "purchase_ts"]), ["card_id"], PURCHASE_ORDER
    )
    verdicts = screen(txns.dropna(subset=["card_id", "purchase_ts"]), rules)
    verdicts = card_window.settled(
        verdicts.select("card_id", *PURCHASE_ORDER, "amount", "reason")
    )
    flag = when(is_flagged(), struct("seq", "reason", "purchase_ts"))
    return (
        card_window.running(verdicts, flag=previous(flag))
        .filter(col("reason") == OK)
        .select(
            "seq",
            "card_id",
            "amount",
            col("flag.seq").alias("flag_seq"),
            col("flag.reason").alias("flag_reason"),
            millis_between("flag.purchase_ts", "purchase_ts").alias("gap_ms"),
        )
        .filter(col("gap_ms") <= to_millis(within))
    )


def find_country_hops(txns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find purchases made less than one period after the card's previous purchase and in a different country."""
    valid_txns = txns.dropna(subset=["card_id", "purchase_ts", "country"])
    return (
        running(
            valid_txns,
            ["card_id"],
            PURCHASE_ORDER,
            last=previous(struct("seq", "country", "purchase_ts")),
        )
        .select(
            "seq",
            "card_id",
            "country",
            col("last.seq").alias("previous_seq"),
            col("last.country").alias("previous_country"),
            millis_between("last.purchase_ts", "purchase_ts").alias("gap_ms"),
        )
        .filter(
            (col("country") != col("previous_country"))
            & (col("gap_ms") < to_millis(rules.period))
        )
        .withColumn(
            "touches_banned",
            banned_country(rules) | banned_country(rules, "previous_country"),
        )
    )
