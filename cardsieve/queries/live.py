"""Streaming jobs over typed transactions."""

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsieve.operators.skew import find_hot_keys
from cardsieve.queries import common_sql as sql
from cardsieve.queries.playback import (
    replay_and_read_output,
    feed,
    feed_all_with_restart,
    create_batch_log,
    create_available_now_run,
    replay_table,
    create_long_running_run,
)
from cardsieve.rules import DEFAULT_RULES
from cardsieve.sources.replay import compute_delivery_boundaries, replayed
from cardsieve.sources.storage import scratch_path
from cardsieve.sources.tables import read_table, read_transactions, stream_table
from cardsieve.streaming.alerts import start_trailing_counts, start_velocity_alerts
from cardsieve.streaming.monitor import HotCardMonitor, VerdictMonitor
from cardsieve.streaming.resends import start_dropping_resends
from cardsieve.streaming.reviews import FlagOutcomeTracker
from cardsieve.streaming.screening import start_stamping, start_verdicts
from cardsieve.streaming.sessions import CardSessionizer

_REDEPLOYED_AT = datetime(2024, 3, 18, 2, 10, tzinfo=UTC)
_STRICTER_RULES = replace(DEFAULT_RULES, threshold=10)


def _read_pruned_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transactions and drop the columns that no rule uses, to avoid copying them during replay."""
    return read_transactions(spark, data_dir).drop("msg_key", "item", "zip_code")


def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a processing-time timestamp to each streamed transaction."""
    output_log = create_batch_log(spark)
    start_stamping(
        stream_table(spark, data_dir, "card_txns"),
        output_log,
        create_available_now_run(spark),
    ).awaitTermination()
    return output_log.read().select("seq", "purchase_ts", "stamped_ts")


def screen_rule_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart screening mid-period with a threshold of 10, preserving counts and earlier verdicts."""
    txns = _read_pruned_transactions(spark, data_dir)
    verdict_log = create_batch_log(spark)
    run_config = create_long_running_run(spark)
    redeploy_ms = int(_REDEPLOYED_AT.timestamp() * 1000)
    with replayed(
        txns, boundaries=sorted({redeploy_ms, *compute_delivery_boundaries(txns)})
    ) as replay:
        restart_index = replay.boundaries.index(redeploy_ms) + 1
        start_query = partial(
            start_verdicts, replay.stream, verdict_log.append, run_config
        )
        feed(
            [replay],
            [partial(start_query, DEFAULT_RULES)],
            replay.deliveries[:restart_index],
        )
        feed(
            [replay],
            [partial(start_query, _STRICTER_RULES)],
            replay.deliveries[restart_index:],
        )
    return verdict_log.read().select(
        "seq", "card_id", "threshold", col("period_count").alias("txn_count"), "reason"
    )


SCREEN_RULE_CHANGE_STREAM_SQL = f"""
WITH {sql.ARRIVAL_VERDICTS_CTE}
SELECT seq, card_id, CASE WHEN ingest_ts < TIMESTAMP '2024-03-18 02:10:00' THEN 15 ELSE 10 END AS threshold,
    n AS txn_count, coalesce(stop, CASE WHEN n > threshold THEN 'velocity' ELSE 'ok' END) AS reason
FROM numbered"""


def velocity_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert when a card first exceeds the velocity threshold in a period."""
    return replay_and_read_output(
        _read_pruned_transactions(spark, data_dir), start_velocity_alerts
    )


VELOCITY_ALERTS_STREAM_SQL = f"""
WITH {sql.COUNTED_CTE},
allowed AS (
    SELECT card_id, arrival_quarter, sum(money) AS spend, min(ingest_ms) AS first_ms
    FROM counted WHERE arrival_n <= 15 GROUP BY ALL)
SELECT card_id, epoch_ms(arrival_quarter * 900000) AS period_start, seq, ingest_ts AS alert_ts, store_id,
    {sql.as_double("spend")} AS spend_before, ingest_ms - first_ms AS elapsed_ms
FROM counted JOIN allowed USING (card_id, arrival_quarter) WHERE arrival_n = 16"""


def sliding_velocity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check velocity over a sliding ingestion-time window, to catch bursts that span a period boundary."""
    return replay_and_read_output(
        _read_pruned_transactions(spark, data_dir), start_trailing_counts
    )


SLIDING_VELOCITY_STREAM_SQL = f"""
WITH {sql.COUNTED_CTE}
SELECT own.seq, own.card_id, count(*)::INT AS trailing_count,
    CASE WHEN count(*) > 15 THEN 'illegal-trans' ELSE 'processed' END AS route
FROM counted own JOIN counted other USING (card_id)
WHERE other.ingest_ms > own.ingest_ms - 900000 AND (other.ingest_ms, other.seq) <= (own.ingest_ms, own.seq)
GROUP BY own.seq, own.card_id"""


def verdict_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count and amount per verdict over a one-hour window that slides every 15 minutes."""
    monitor = VerdictMonitor(spark, scratch_path(spark, "monitor"))
    replay_table(_read_pruned_transactions(spark, data_dir), monitor.start)
    return monitor.read()


VERDICT_MONITOR_STREAM_SQL = f"""
WITH {sql.ARRIVAL_VERDICTS_CTE}
SELECT epoch_ms((arrival_quarter - back) * 900000) AS window_start, reason, count(*) AS txns,
    {sql.as_double("sum(money)")} AS total_amount
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM verdicts) GROUP BY 1, 2"""


def drop_resends_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by content to remove producer retries, retaining state for only 15 minutes."""
    deduplicated = replay_and_read_output(
        read_transactions(spark, data_dir), start_dropping_resends
    )
    return deduplicated.select("seq", "card_id", "amount", "purchase_ts", "ingest_ts")


DROP_RESENDS_STREAM_SQL = f"""
WITH {sql.TXNS_CTE}
SELECT seq, card_id, amount, purchase_ts, ingest_ts FROM txns
QUALIFY coalesce(ingest_ms - lag(ingest_ms) OVER (
    PARTITION BY card_id, item, amount, purchase_ms, zip_code, country, store_id
    ORDER BY ingest_ms, seq) > 900000, true)"""


def card_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each card's streamed purchases into sessions separated by inactivity gaps."""
    sessionizer = CardSessionizer(spark, scratch_path(spark, "sessions"))
    sessionizer.store_open_sessions(
        replay_table(read_transactions(spark, data_dir), sessionizer.start)
    )
    return sessionizer.read()


CARD_SESSIONS_STREAM_SQL = f"""
WITH {sql.TXNS_CTE},
gaps AS (
    SELECT *, purchase_ms - lag(purchase_ms) OVER (PARTITION BY card_id ORDER BY purchase_ms, seq) AS gap
    FROM txns WHERE card_id IS NOT NULL AND abs(ingest_ms - purchase_ms) <= 86400000),
visits AS (
    SELECT *, count(*) FILTER (gap > 900000) OVER (PARTITION BY card_id ORDER BY purchase_ms, seq) AS visit FROM gaps)
SELECT card_id, min(purchase_ts) AS first_ts, max(purchase_ts) AS last_ts, count(*) AS txns,
    {sql.as_double("sum(money)")} AS total_amount, count(*) > 15 AS over_limit
FROM visits GROUP BY card_id, visit"""


def flag_review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the flag and review streams to identify which flags were resolved within seven days."""
    reviews = read_table(spark, data_dir, "txn_reviews")
    hot_keys = find_hot_keys(reviews, ["seq"])
    splits_by_seq = (
        {}
        if hot_keys is None
        else {key.seq: num_splits for key, num_splits in hot_keys.collect()}
    )
    tracker = FlagOutcomeTracker(
        spark, scratch_path(spark, "flags"), lanes=1, busy=splits_by_seq
    )
    with (
        replayed(_read_pruned_transactions(spark, data_dir)) as txn_replay,
        replayed(reviews, "reviewed_ts", txn_replay.boundaries) as review_replay,
    ):
        start_flagging = partial(
            tracker.start_flagging, txn_replay.stream, create_long_running_run(spark)
        )
        start_matching = partial(
            tracker.start_matching, review_replay.stream, create_long_running_run(spark)
        )
        feed_all_with_restart(
            [txn_replay, review_replay], [start_flagging, start_matching]
        )
    return tracker.read().drop("status")


FLAG_REVIEW_STREAM_SQL = f"""
WITH {sql.ARRIVAL_VERDICTS_CTE}
SELECT v.seq, reason, review_id, is_fraud, epoch_ms(reviewed_ts) - ingest_ms AS wait_ms
FROM verdicts v LEFT JOIN txn_reviews r
    ON v.seq = r.seq AND is_fraud IS NOT NULL AND epoch_ms(reviewed_ts) - ingest_ms BETWEEN 0 AND 604800000
WHERE reason NOT IN ('ok', 'invalid')
QUALIFY row_number() OVER (PARTITION BY v.seq ORDER BY reviewed_ts, review_id) = 1"""


def approx_hot_cards_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heavy hitters (cards with at least 1% of a day's transactions) without keeping a count for every card."""
    monitor = HotCardMonitor(spark, scratch_path(spark, "hot-cards"))
    monitor.start(
        stream_table(spark, data_dir, "card_txns"), create_available_now_run(spark)
    ).awaitTermination()
    return monitor.read()
