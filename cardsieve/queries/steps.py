"""Individual screening steps run on stored transactions: filtering, routing and counting."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.predicates import (
    is_allowed_country,
    banned_country,
    is_in_curfew,
    over_limit,
    is_stageable,
)
from cardsieve.operators.routing import (
    merge_flagged,
    split_by_count,
    split_by_country,
    split_by_time,
)
from cardsieve.operators.summaries import compute_running_summaries
from cardsieve.operators.velocity import count_per_period
from cardsieve.plans.screening import shard_table
from cardsieve.queries import common_sql as sql
from cardsieve.rules import AS_CODED_RULES, DEFAULT_RULES
from cardsieve.schemas import ARRIVAL_ORDER
from cardsieve.sources.storage import scratch_path
from cardsieve.sources.tables import ensure_parallelism, read_transactions

_OUTPUT_COLUMNS = ("seq", "card_id", "amount", "purchase_ts", "country")
_ROUTED_COLUMNS = (*_OUTPUT_COLUMNS, "txn_count", "route", "reason")


def _filter_sql(condition: str) -> str:
    return f"WITH {sql.TXNS_CTE} SELECT {', '.join(_OUTPUT_COLUMNS)} FROM txns WHERE {condition}"


def _routed_sql(*steps: str, where: str = "true") -> str:
    return f"""
WITH {sql.TXNS_CTE}
SELECT {", ".join(_OUTPUT_COLUMNS)}, txn_count, {sql.ROUTE_EXPR} AS route, reason FROM ({" UNION ALL ".join(steps)}) WHERE {where}"""


def _time_step_sql(flag_condition: str) -> str:
    return f"""
SELECT *, CASE WHEN purchase_ts IS NULL THEN 'invalid' WHEN {flag_condition} THEN 'time_of_day' ELSE 'staged' END AS reason
FROM txns WHERE NOT banned"""


_COUNTRY_STEP_SQL = """
SELECT *, CASE WHEN country IS NULL THEN 'invalid' WHEN banned THEN 'banned_country' ELSE 'staged' END AS reason
FROM txns"""

_VELOCITY_STEP_SQL = """
SELECT *, CASE WHEN txn_count > 15 THEN 'velocity' ELSE 'ok' END AS reason
FROM (
    SELECT * REPLACE (
        row_number() OVER (PARTITION BY card_id, arrival_quarter ORDER BY ingest_ms, seq)::INT AS txn_count)
    FROM txns WHERE NOT banned AND NOT incomplete)"""


def filter_banned_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions from banned countries."""
    return (
        read_transactions(spark, data_dir)
        .filter(banned_country())
        .select(*_OUTPUT_COLUMNS)
    )


FILTER_BANNED_COUNTRY_SQL = _filter_sql("banned")


def filter_allowed_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose country is neither null nor banned."""
    return (
        read_transactions(spark, data_dir)
        .filter(is_allowed_country())
        .select(*_OUTPUT_COLUMNS)
    )


FILTER_ALLOWED_COUNTRY_SQL = _filter_sql("NOT banned")


def filter_in_curfew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with a purchase time within the curfew."""
    return (
        read_transactions(spark, data_dir)
        .filter(is_in_curfew())
        .select(*_OUTPUT_COLUMNS)
    )


FILTER_IN_CURFEW_SQL = _filter_sql("curfew")


def filter_outside_curfew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with a non-null purchase time outside the curfew."""
    return (
        read_transactions(spark, data_dir)
        .filter(~is_in_curfew())
        .select(*_OUTPUT_COLUMNS)
    )


FILTER_OUTSIDE_CURFEW_SQL = _filter_sql("NOT curfew")


def filter_over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose producer-supplied `txn_count` exceeds the velocity threshold."""
    txns = read_transactions(spark, data_dir)
    return txns.filter(over_limit()).select(
        "seq", "card_id", "amount", "purchase_ts", "txn_count"
    )


FILTER_OVER_LIMIT_SQL = f"""
WITH {sql.TXNS_CTE} SELECT seq, card_id, amount, purchase_ts, txn_count FROM txns WHERE txn_count > 15"""


def route_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every transaction using only the country rule."""
    return split_by_country(read_transactions(spark, data_dir)).select(*_ROUTED_COLUMNS)


ROUTE_BY_COUNTRY_SQL = _routed_sql(_COUNTRY_STEP_SQL)


def route_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route transactions from allowed countries using the curfew rule."""
    return split_by_time(
        read_transactions(spark, data_dir).filter(is_allowed_country())
    ).select(*_ROUTED_COLUMNS)


ROUTE_BY_TIME_SQL = _routed_sql(_time_step_sql("curfew"))


def route_by_time_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route transactions from allowed countries using the inverted curfew rule of AS_CODED mode."""
    return split_by_time(
        read_transactions(spark, data_dir).filter(is_allowed_country()), AS_CODED_RULES
    ).select(*_ROUTED_COLUMNS)


ROUTE_BY_TIME_AS_CODED_SQL = _routed_sql(_time_step_sql("NOT curfew"))


def route_by_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete transactions from allowed countries by arrival time and route by the velocity threshold."""
    staged = read_transactions(spark, data_dir).filter(is_stageable()).drop("txn_count")
    counted = count_per_period(staged, DEFAULT_RULES.period, ARRIVAL_ORDER)
    return split_by_count(
        counted.withColumnRenamed("period_count", "txn_count")
    ).select(*_ROUTED_COLUMNS)


ROUTE_BY_VELOCITY_SQL = _routed_sql(_VELOCITY_STEP_SQL)


def union_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the flagged rows from the three AS_CODED steps. A transaction may appear twice."""
    steps = (route_by_country, route_by_time_as_coded, route_by_velocity)
    return merge_flagged(*(step(spark, data_dir) for step in steps))


UNION_FLAGGED_SQL = _routed_sql(
    _COUNTRY_STEP_SQL,
    _time_step_sql("NOT curfew"),
    _VELOCITY_STEP_SQL,
    where="route = 'illegal-trans'",
)


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running transaction count per card in arrival order, without resets."""
    summaries = compute_running_summaries(
        read_transactions(spark, data_dir), ARRIVAL_ORDER
    )
    return summaries.select(
        "seq", "card_id", summaries["total_txns"].alias("txn_count")
    )


RUNNING_COUNT_SQL = """
SELECT seq, card_id, row_number() OVER (PARTITION BY card_id ORDER BY ingest_ts, seq) AS txn_count
FROM card_txns WHERE card_id IS NOT NULL"""


def period_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running transaction count per card in arrival order, resetting every period."""
    txns_with_card = read_transactions(spark, data_dir).dropna(subset=["card_id"])
    counted = count_per_period(txns_with_card, DEFAULT_RULES.period, ARRIVAL_ORDER)
    return counted.select("seq", "card_id", "period_count").withColumnRenamed(
        "period_count", "txn_count"
    )


PERIOD_COUNT_SQL = f"""
WITH {sql.TXNS_CTE}
SELECT seq, card_id, row_number() OVER (PARTITION BY card_id, arrival_quarter ORDER BY ingest_ms, seq)::INT AS txn_count
FROM txns WHERE card_id IS NOT NULL"""


def shard_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard transactions by card, matching the partitioning used by the staging topic's JVM producers."""
    shards = shard_table(
        ensure_parallelism(read_transactions(spark, data_dir)),
        scratch_path(spark, "shards"),
    )
    return shards.select("seq", "card_id", "card_hash", "shard")


SHARD_BY_CARD_SQL = f"""
WITH {sql.card_hashes_cte("card_txns")}
SELECT seq, card_id, card_hash::INT AS card_hash, (abs(card_hash) % 12)::INT AS shard
FROM card_txns JOIN hashes USING (card_id)"""
