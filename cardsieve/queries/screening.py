"""Batch screening queries and rule variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsieve.functions.predicates import (
    is_velocity_eligible,
    is_curfew_minute,
    over_limit,
)
from cardsieve.operators.anchored import count_in_anchored_windows
from cardsieve.operators.lookups import with_ban, with_local_time
from cardsieve.operators.screening import screen
from cardsieve.operators.velocity import count_trailing_window
from cardsieve.plans.backfill import Backfill
from cardsieve.plans.incremental import VerdictTable
from cardsieve.plans.screening import screen_table
from cardsieve.queries import common_sql as sql
from cardsieve.rules import DEFAULT_RULES
from cardsieve.schemas import RECORD_POSITION
from cardsieve.sources.storage import scratch_path
from cardsieve.sources.tables import read_table, read_transactions, table_path


def screen_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one route and reason to every stored transaction."""
    txns = spark.read.parquet(table_path(data_dir, "card_txns"))
    return screen_table(txns, scratch_path(spark, "verdicts")).drop(
        "ingest_ts", "cause"
    )


SCREEN_FULL_SQL = f"""
WITH {sql.VERDICTS_CTE}
SELECT seq, msg_key, card_id, item, amount, purchase_ts, zip_code, country, store_id,
    coalesce(n, txn_count) AS txn_count, {sql.ROUTE_EXPR} AS route, reason
FROM verdicts"""


def _run_backfill(spark: SparkSession, data_dir: str) -> Backfill:
    backfill = Backfill(spark, scratch_path(spark, "backfill"))
    backfill.rebuild(read_table(spark, data_dir, "txn_records"))
    return backfill


def screen_archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild verdicts from archived raw records, deduplicating redelivered records."""
    verdicts = _run_backfill(spark, data_dir).verdicts()
    return verdicts.select(
        *RECORD_POSITION,
        "ingest_day",
        "card_id",
        "amount",
        "purchase_ts",
        "txn_count",
        "route",
        "reason",
    )


SCREEN_ARCHIVE_REPLAY_SQL = f"""
WITH {sql.decoded()},
{sql.verdicts("(SELECT DISTINCT * FROM usable)", order="purchase_ms, partition_id, msg_offset")}
SELECT partition_id, msg_offset, ingest_day, card_id, amount, purchase_ts, coalesce(n, txn_count) AS txn_count,
    {sql.ROUTE_EXPR} AS route, reason
FROM verdicts"""


def quarantine_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and redrive a backfill's quarantined records, returning each with its verdict or new failure cause."""
    backfill = _run_backfill(spark, data_dir)
    backfill.redrive()
    verdicts = backfill.verdicts().select(
        *RECORD_POSITION, "card_id", "item", "amount", "txn_count", "reason"
    )
    causes = backfill.quarantine().select(*RECORD_POSITION, "cause", "new_cause")
    return causes.join(verdicts, list(RECORD_POSITION), "left")


def screen_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a verdict table in weekly increments, restating counts affected by late-arriving transactions."""
    table = VerdictTable(spark, scratch_path(spark, "verdicts"))
    table.load_weeks(read_transactions(spark, data_dir))
    return table.read()


SCREEN_INCREMENTAL_SQL = f"""
WITH {sql.VERDICTS_CTE},
weekly AS (SELECT *, date_trunc('week', ingest_ts) AS week FROM verdicts),
first_counts AS (
    SELECT own.seq, count(*)::INT AS first_count
    FROM weekly own JOIN weekly other USING (card_id, quarter)
    WHERE other.n <= own.n AND other.week <= own.week GROUP BY ALL)
SELECT seq, card_id, n AS txn_count, reason, first_count,
    coalesce(stop, CASE WHEN first_count > 15 THEN 'velocity' ELSE 'ok' END) AS first_reason
FROM verdicts LEFT JOIN first_counts USING (seq)"""


def screen_local_curfew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen transactions, evaluating the curfew in the local time zone of the purchase country."""
    txns = with_local_time(
        read_transactions(spark, data_dir), read_table(spark, data_dir, "country_zones")
    )
    verdicts = screen(txns, curfew=is_curfew_minute(col("local_minute")))
    return verdicts.select(
        "seq",
        "zone_id",
        "local_minute",
        col("period_count").alias("txn_count"),
        "reason",
    )


SCREEN_LOCAL_CURFEW_SQL = f"""
WITH {sql.LOCAL_TXNS_CTE}, {sql.verdicts("local_txns", curfew="local_minute >= 1410")}
SELECT seq, zone_id, local_minute, n AS txn_count, reason FROM verdicts"""


def screen_dated_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen transactions against the country bans in effect at purchase time."""
    txns = with_ban(
        read_transactions(spark, data_dir), read_table(spark, data_dir, "country_bans")
    )
    verdicts = screen(txns, banned=col("ban_id").isNotNull())
    return verdicts.select(
        "seq", "ban_id", col("period_count").alias("txn_count"), "reason"
    )


SCREEN_DATED_BANS_SQL = f"""
WITH {sql.TXNS_CTE},
checked AS (
    SELECT *, (
        SELECT min(b.ban_id) FROM country_bans b
        WHERE b.country = txns.country AND coalesce(purchase_ms, ingest_ms) >= epoch_ms(banned_from)
            AND (banned_until IS NULL OR coalesce(purchase_ms, ingest_ms) < epoch_ms(banned_until))) AS ban_id
    FROM txns),
{sql.verdicts("checked", banned="ban_id IS NOT NULL")}
SELECT seq, ban_id, n AS txn_count, reason FROM verdicts"""


def sliding_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count over a sliding window and flag bursts that are missed because they span a tumbling window boundary."""
    counts = count_trailing_window(
        read_transactions(spark, data_dir).filter(is_velocity_eligible()),
        DEFAULT_RULES.period,
    )
    return counts.withColumn(
        "escaped",
        over_limit(column="trailing_count") & ~over_limit(column="period_count"),
    )


SLIDING_VELOCITY_SQL = f"""
WITH {sql.COUNTED_CTE}
SELECT own.seq, own.card_id, count(*)::INT AS trailing_count, own.n AS period_count,
    count(*) > 15 AND own.n <= 15 AS escaped
FROM counted own JOIN counted other USING (card_id)
WHERE other.purchase_ms > own.purchase_ms - 900000 AND (other.purchase_ms, other.seq) <= (own.purchase_ms, own.seq)
GROUP BY own.seq, own.card_id, own.n"""


def card_anchored_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions in windows anchored to each card's purchases instead of globally aligned windows."""
    counts = count_in_anchored_windows(
        read_transactions(spark, data_dir).filter(is_velocity_eligible()),
        DEFAULT_RULES.period,
    )
    return counts.withColumn("over_limit", over_limit())


CARD_ANCHORED_VELOCITY_SQL = f"""
WITH {sql.COUNTED_CTE},
starts AS (
    SELECT card_id, unnest(list_reduce(
        list([purchase_ms] ORDER BY purchase_ms),
        lambda found, one: CASE WHEN one[1] >= found[-1] + 900000 THEN found || one ELSE found END)) AS start_ms
    FROM counted GROUP BY card_id)
SELECT seq, card_id, period_start, place AS txn_count, place > 15 AS over_limit
FROM (
    SELECT seq, c.card_id, epoch_ms(start_ms) AS period_start,
        row_number() OVER (PARTITION BY c.card_id, start_ms ORDER BY purchase_ms, seq)::INT AS place
    FROM counted c ASOF JOIN starts s ON c.card_id = s.card_id AND purchase_ms >= start_ms)"""
