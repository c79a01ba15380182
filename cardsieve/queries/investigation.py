"""Fraud investigation queries."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.queries import common_sql as sql
from cardsieve.reports import investigation, networks
from cardsieve.sources.tables import read_table, read_transactions


def period_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each velocity-checked transaction with its card's running count and spend for the period."""
    return investigation.spend_in_period(read_transactions(spark, data_dir))


PERIOD_RUNNING_TOTALS_SQL = f"""
WITH {sql.COUNTED_CTE}
SELECT seq, card_id, epoch_ms(quarter * 900000) AS period_start, n AS txn_count,
    {sql.as_double("sum(money) OVER so_far")} AS period_spend,
    {sql.as_double("sum(money) FILTER (n <= 15) OVER so_far")} AS accepted_spend
FROM counted WINDOW so_far AS (PARTITION BY card_id, quarter ORDER BY n)"""


def velocity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each card's consecutive over-limit periods into a single episode."""
    return investigation.find_velocity_episodes(read_transactions(spark, data_dir))


VELOCITY_EPISODES_SQL = f"""
WITH {sql.COUNTED_CTE},
bursts AS (FROM counted QUALIFY max(n) OVER (PARTITION BY card_id, quarter) > 15),
runs AS (SELECT *, quarter - dense_rank() OVER (PARTITION BY card_id ORDER BY quarter) AS run FROM bursts)
SELECT card_id, epoch_ms(min(quarter) * 900000) AS episode_start, count(DISTINCT quarter)::INT AS periods,
    count(*) AS txns, count(DISTINCT store_id) AS stores, count(*) FILTER (n > 15) AS flagged_txns,
    {sql.as_double("sum(money) FILTER (n > 15)")} AS flagged_amount, min(purchase_ts) FILTER (n > 15) AS first_flag_ts
FROM runs GROUP BY card_id, run"""


def accepted_after_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases accepted within 24 hours after the same card was flagged."""
    return investigation.accepted_soon_after_flag(read_transactions(spark, data_dir))


ACCEPTED_AFTER_FLAG_SQL = f"""
WITH {sql.VERDICTS_CTE},
places AS (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY purchase_ms, seq) AS place
    FROM verdicts WHERE card_id IS NOT NULL AND purchase_ms IS NOT NULL)
SELECT a.seq, a.card_id, a.amount, f.seq AS flag_seq, f.reason AS flag_reason, a.purchase_ms - f.purchase_ms AS gap_ms
FROM (FROM places WHERE reason = 'ok') a ASOF JOIN (FROM places WHERE reason NOT IN ('ok', 'invalid')) f
    ON a.card_id = f.card_id AND a.place > f.place
WHERE a.purchase_ms - f.purchase_ms <= 86400000"""


def country_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards used in two countries within 15 minutes."""
    return investigation.find_country_hops(read_transactions(spark, data_dir))


COUNTRY_HOPS_SQL = f"""
WITH {sql.TXNS_CTE}
SELECT *, country IN {sql.BANNED_COUNTRIES} OR previous_country IN {sql.BANNED_COUNTRIES} AS touches_banned
FROM (
    SELECT seq, card_id, country, lag(seq) OVER card AS previous_seq, lag(country) OVER card AS previous_country,
        purchase_ms - lag(purchase_ms) OVER card AS gap_ms
    FROM txns WHERE NOT incomplete WINDOW card AS (PARTITION BY card_id ORDER BY purchase_ms, seq))
WHERE country <> previous_country AND gap_ms < 900000"""


def resend_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish genuine velocity flags from false positives caused by producer retries."""
    return investigation.attribute_flags_to_resends(read_transactions(spark, data_dir))


RESEND_FALSE_ALARMS_SQL = f"""
WITH {sql.COUNTED_CTE},
originals AS (
    FROM counted QUALIFY row_number() OVER (
        PARTITION BY card_id, item, amount, purchase_ms, zip_code, country, store_id ORDER BY ingest_ms, seq) = 1),
clean AS (
    SELECT seq, row_number() OVER (PARTITION BY card_id, quarter ORDER BY n)::INT AS clean_count FROM originals)
SELECT seq, card_id, n AS txn_count, clean_count,
    CASE WHEN clean_count IS NULL THEN 'resend' WHEN clean_count <= 15 THEN 'inflated' ELSE 'genuine' END AS finding
FROM counted LEFT JOIN clean USING (seq) WHERE n > 15"""


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible points of compromise: stores where cards were used shortly before their first confirmed fraud."""
    return networks.find_points_of_compromise(
        read_transactions(spark, data_dir), read_table(spark, data_dir, "txn_reviews")
    )


COMMON_PURCHASE_POINTS_SQL = f"""
WITH {sql.TXNS_CTE}, {sql.LABELS_CTE},
visits AS (
    SELECT *, min(purchase_ms) FILTER (is_fraud) OVER (PARTITION BY card_id) - purchase_ms
        BETWEEN 1 AND 14 * 86400000 AS exposing
    FROM txns LEFT JOIN findings USING (seq) WHERE card_id IS NOT NULL AND purchase_ms IS NOT NULL)
SELECT store_id, count(DISTINCT card_id) FILTER (exposing) AS exposed_cards, count(DISTINCT card_id) AS cards,
    exposed_cards / cards AS exposed_share, min(purchase_ts) FILTER (exposing) AS first_exposure_ts
FROM visits WHERE store_id IS NOT NULL GROUP BY store_id HAVING exposed_cards > 0"""


def burst_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group over-limit cards into rings, linked by bursts at the same store on the same day."""
    return networks.find_card_rings(read_transactions(spark, data_dir))


BURST_RINGS_SQL = f"""
WITH RECURSIVE {sql.COUNTED_CTE},
visits AS (
    SELECT card_id, store_id, purchase_ts::DATE AS bought, count(*) AS flags FROM counted WHERE n > 15 GROUP BY ALL),
links AS MATERIALIZED (
    SELECT DISTINCT a.card_id, b.card_id AS other FROM visits a JOIN visits b USING (store_id, bought)),
reach (card_id, other) AS (
    SELECT card_id, card_id FROM visits
    UNION SELECT reach.card_id, links.other FROM reach JOIN links ON reach.other = links.card_id),
members AS (SELECT card_id, min(other) AS ring_id FROM reach GROUP BY card_id),
sizes AS (
    SELECT ring_id, count(DISTINCT card_id) AS ring_cards, sum(flags)::BIGINT AS ring_flagged_txns
    FROM members JOIN visits USING (card_id) GROUP BY ring_id)
SELECT card_id, ring_id, ring_cards, ring_flagged_txns FROM members JOIN sizes USING (ring_id)"""


def card_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from cards with confirmed fraud through the card-store graph."""
    return networks.propagate_risk(
        read_transactions(spark, data_dir), read_table(spark, data_dir, "txn_reviews")
    )


def _risk_step_sql(step: int) -> str:
    return f"""
step_{step} AS MATERIALIZED (
    SELECT e.node_type, e.node_id, count(*) AS degree, 0.15 * any_value(e.seed) + 0.85 * sum(p.risk / p.degree) AS risk
    FROM edges e JOIN step_{step - 1} p ON p.node_id = e.neighbour AND p.node_type <> e.node_type GROUP BY 1, 2)"""


CARD_RISK_SPREAD_SQL = f"""
WITH {sql.LABELS_CTE},
pairs AS (SELECT DISTINCT card_id, store_id FROM card_txns WHERE card_id IS NOT NULL AND store_id IS NOT NULL),
sources AS (
    SELECT card_id, 1 / count(*) OVER () AS seed
    FROM (SELECT card_id FROM pairs INTERSECT SELECT card_id FROM card_txns JOIN findings USING (seq) WHERE is_fraud)),
edges AS MATERIALIZED (
    SELECT 'card' AS node_type, card_id AS node_id, store_id AS neighbour, coalesce(seed, 0) AS seed
    FROM pairs LEFT JOIN sources USING (card_id)
    UNION ALL SELECT 'store', store_id, card_id, 0 FROM pairs),
step_0 AS (SELECT node_type, node_id, count(*) AS degree, any_value(seed) AS risk FROM edges GROUP BY 1, 2),
{",".join(_risk_step_sql(step) for step in range(1, 11))}
SELECT * FROM step_10"""
