"""Recurring reports on screened transactions."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.screening import screen
from cardsieve.queries import common_sql as sql
from cardsieve.reports import activity, verdicts
from cardsieve.sources.storage import scratch_path, write_table
from cardsieve.sources.tables import read_transactions

_FLAGGED_PREDICATE = "reason NOT IN ('ok', 'invalid')"


def verdict_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up transaction counts, distinct cards and amounts by day, verdict and country."""
    return verdicts.build_daily_rollup(screen(read_transactions(spark, data_dir)))


VERDICT_ROLLUP_SQL = f"""
WITH {sql.VERDICTS_CTE}
SELECT (3 - grouping(ingest_day) - grouping(reason) - grouping(country))::INT AS level, ingest_day, reason, country,
    count(*) AS txns, count(DISTINCT card_id) AS cards, {sql.as_double("sum(money)")} AS total_amount
FROM verdicts GROUP BY ROLLUP (ingest_day, reason, country) HAVING count(*) > 0"""


def card_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate screening results into one risk profile per card."""
    return verdicts.build_card_profiles(screen(read_transactions(spark, data_dir)))


CARD_RISK_PROFILE_SQL = f"""
WITH {sql.VERDICTS_CTE}
SELECT card_id, count(*) AS txns, count(*) FILTER (reason = 'banned_country') AS banned_txns,
    count(*) FILTER (reason = 'time_of_day') AS curfew_txns, count(*) FILTER (reason = 'velocity') AS velocity_txns,
    {sql.as_double("sum(money) FILTER (reason = 'ok')")} AS accepted_amount, coalesce(max(n), 0) AS peak_count,
    min(purchase_ts) FILTER ({_FLAGGED_PREDICATE}) AS first_flag_ts, last(reason ORDER BY ingest_ms, seq) AS last_reason
FROM verdicts WHERE card_id IS NOT NULL GROUP BY card_id"""


def store_flag_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stores in each country by flagged transaction count."""
    return verdicts.get_top_flagged_stores(screen(read_transactions(spark, data_dir)))


STORE_FLAG_RANKING_SQL = f"""
WITH {sql.VERDICTS_CTE},
stores AS (
    SELECT country, store_id, count(*) AS txns, count(*) FILTER ({_FLAGGED_PREDICATE}) AS flagged_txns,
        count(DISTINCT card_id) FILTER ({_FLAGGED_PREDICATE}) AS flagged_cards
    FROM verdicts WHERE country IS NOT NULL AND store_id IS NOT NULL GROUP BY 1, 2)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY flagged_txns DESC, store_id)::INT AS place,
    store_id, txns, flagged_txns, flagged_cards
FROM stores WHERE flagged_txns > 0 QUALIFY place <= 10"""


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active cards per country from stored daily sketches."""
    sketches = activity.build_daily_sketches(read_transactions(spark, data_dir))
    return activity.estimate_daily_and_weekly_cards(
        write_table(sketches, scratch_path(spark, "sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount quantiles for each verdict."""
    return verdicts.estimate_amount_quantiles(
        screen(read_transactions(spark, data_dir))
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample for manual review, stratified by day and verdict, with sampling weights."""
    return verdicts.stratified_sample(screen(read_transactions(spark, data_dir)))
