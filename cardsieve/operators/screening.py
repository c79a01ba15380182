"""Screen transactions against the country, time-of-day and velocity rules, in that order.

Screening has three steps. `prescreen` applies the row-level rules, the remaining rows get a running
count per card and period, and `assign_verdicts` turns the counts into verdicts. Batch and streaming
jobs share the first and last steps and differ only in how they count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from cardsieve.functions import predicates
from cardsieve.functions.predicates import first_match
from cardsieve.functions.sharding import shard_for_card
from cardsieve.operators.velocity import count_per_period
from cardsieve.rules import (
    ACCEPTED_TOPIC,
    BANNED_COUNTRY,
    DEFAULT_RULES,
    FLAGGED_TOPIC,
    INVALID,
    OK,
    QUARANTINE_TOPIC,
    STAGED,
    STAGING_TOPIC,
    TIME_OF_DAY,
    VELOCITY,
    Mode,
    Rules,
)
from cardsieve.schemas import PURCHASE_ORDER

DEFAULT_SHARDS = 12


def screen(
    txns: DataFrame,
    rules: Rules = DEFAULT_RULES,
    order: Sequence[str] = PURCHASE_ORDER,
    *,
    banned: Column | None = None,
    curfew: Column | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Screen a batch of transactions in one shuffle.

    Args:
        txns: transactions with at least `card_id`, `country`, `purchase_ts` and `txn_count`.
        rules: the rule settings.
        order: the timestamp column that determines the period, followed by tie-breaker columns.
        banned: a predicate that overrides the banned country list in `rules`.
        curfew: a predicate that overrides the curfew in `rules`.
        distinct: whether to deduplicate each card's rows on the `order` columns.

    Returns:
        The input with `reason`, `route`, `period` and `period_count`, the running count per card and
        period. Rows rejected before the velocity rule have a null `period_count` and keep their
        original `txn_count`; for the rest, `period_count` overwrites `txn_count`.
    """
    if txns.isStreaming:
        raise ValueError(
            "counting a stream needs state; use cardsieve.streaming.screening"
        )
    prescreened = prescreen(txns, rules, banned=banned, curfew=curfew)
    return assign_verdicts(
        count_per_period(
            prescreened, rules.period, order, needs_velocity_check(), distinct
        ),
        rules,
    )


def prescreen(
    txns: DataFrame,
    rules: Rules,
    *,
    banned: Column | None = None,
    curfew: Column | None = None,
) -> DataFrame:
    """Apply the row-level rules and add `reason`, which is null for rows that need the velocity check.

    In AS_CODED mode the time rule rejects no rows; its flag is recorded for `assign_verdicts` or `stage` to emit.
    """
    banned = predicates.banned_country(rules) if banned is None else banned
    curfew = predicates.is_in_curfew(rules) if curfew is None else curfew
    conditions = {BANNED_COUNTRY: banned, INVALID: predicates.is_incomplete()}
    if rules.mode is Mode.INTENDED:
        return txns.withColumn(
            "reason", first_match({**conditions, TIME_OF_DAY: curfew})
        )
    return txns.withColumn("reason", first_match(conditions)).withColumn(
        "also_time_flagged", needs_velocity_check() & ~curfew
    )


def needs_velocity_check() -> Column:
    """Return a predicate matching the rows that passed prescreening."""
    return col("reason").isNull()


def assign_verdicts(counted_txns: DataFrame, rules: Rules) -> DataFrame:
    """Assign final verdicts to prescreened rows using their `period_count`."""
    velocity_reason = first_match(
        {VELOCITY: predicates.over_limit(rules, "period_count")}, otherwise=OK
    )
    period_count = when(needs_velocity_check(), col("period_count"))
    verdict_columns = {
        "period_count": period_count,
        "txn_count": coalesce(period_count, "txn_count"),
        "reason": coalesce("reason", velocity_reason),
    }
    return with_route(_emit_time_flags(counted_txns).withColumns(verdict_columns))


def stage(
    txns: DataFrame, rules: Rules = DEFAULT_RULES, num_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Apply only the country and time rules, and assign a `shard` to rows that need the velocity check.

    This is stateless, needs no shuffle, and accepts a batch or streaming DataFrame.
    """
    verdicts = prescreen(txns, rules).withColumn(
        "reason", coalesce("reason", lit(STAGED))
    )
    shard = when(col("reason") == STAGED, shard_for_card("card_id", num_shards))
    return with_route(_emit_time_flags(verdicts)).withColumn("shard", shard)


def with_route(verdicts: DataFrame) -> DataFrame:
    """Add `route`, the output topic for each row's `reason`."""
    reason = col("reason")
    routes = {
        ACCEPTED_TOPIC: reason == OK,
        STAGING_TOPIC: reason == STAGED,
        QUARANTINE_TOPIC: reason == INVALID,
    }
    return verdicts.withColumn("route", first_match(routes, otherwise=FLAGGED_TOPIC))


def _emit_time_flags(verdicts: DataFrame) -> DataFrame:
    """Emit an extra row for each non-blocking time flag. Uses explode, as a union would scan the input twice."""
    if "also_time_flagged" not in verdicts.columns:
        return verdicts
    reasons = when(
        col("also_time_flagged"), array(lit(TIME_OF_DAY), "reason")
    ).otherwise(array("reason"))
    return verdicts.withColumn("reason", explode(reasons)).drop("also_time_flagged")
