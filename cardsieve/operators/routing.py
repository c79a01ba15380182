"""Standalone steps for each rule, for pipelines that apply only some rules or run other steps between them.

Every step adds `reason` and `route`. Rows with a null in a required column are routed to quarantine,
since they would match neither a condition nor its negation and could be silently dropped.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsieve.functions.predicates import (
    banned_country,
    first_match,
    is_flagged_by_time,
    over_limit,
)
from cardsieve.operators.screening import with_route
from cardsieve.rules import (
    BANNED_COUNTRY,
    DEFAULT_RULES,
    FLAGGED_TOPIC,
    INVALID,
    OK,
    STAGED,
    TIME_OF_DAY,
    VELOCITY,
    Rules,
)


def split_by_country(txns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Flag transactions from banned countries and route the rest to staging."""
    conditions = {
        INVALID: col("country").isNull(),
        BANNED_COUNTRY: banned_country(rules),
    }
    return with_route(
        txns.withColumn("reason", first_match(conditions, otherwise=STAGED))
    )


def split_by_time(txns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Flag transactions by time of day, according to `rules.mode`, and route the rest to staging."""
    conditions = {
        INVALID: col("purchase_ts").isNull(),
        TIME_OF_DAY: is_flagged_by_time(rules),
    }
    return with_route(
        txns.withColumn("reason", first_match(conditions, otherwise=STAGED))
    )


def split_by_count(txns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Flag transactions whose `txn_count` is over the limit and accept the rest."""
    conditions = {INVALID: col("txn_count").isNull(), VELOCITY: over_limit(rules)}
    return with_route(txns.withColumn("reason", first_match(conditions, otherwise=OK)))


def merge_flagged(*routed_dfs: DataFrame) -> DataFrame:
    """Union the flagged rows from several steps, without deduplicating rows flagged more than once."""
    return reduce(
        DataFrame.unionByName,
        (df.filter(col("route") == FLAGGED_TOPIC) for df in routed_dfs),
    )
