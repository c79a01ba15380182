"""Queries for tuning rule parameters."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.queries import common_sql as sql
from cardsieve.reports import tuning
from cardsieve.sources.tables import read_table, read_transactions


def migration_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outcomes between AS_CODED mode on arrival time and INTENDED mode on purchase time."""
    return tuning.compare_modes(read_transactions(spark, data_dir))


MIGRATION_DIFF_SQL = f"""
WITH {sql.VERDICTS_CTE},
compared AS (
    SELECT *, reason IN ('banned_country', 'invalid') AS same,
        row_number() OVER (PARTITION BY same, card_id, arrival_quarter ORDER BY ingest_ms, seq) AS old_n
    FROM verdicts)
SELECT ingest_day,
    CASE WHEN same THEN reason
        ELSE if(curfew, '', 'time_of_day+') || if(old_n > 15, 'velocity', 'ok') END AS old_outcome,
    reason AS new_reason, count(*) AS txns, count(DISTINCT card_id) AS cards
FROM compared GROUP BY ALL"""


def clock_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose velocity verdict differs between purchase time and arrival time."""
    return tuning.compare_clocks(read_transactions(spark, data_dir))


CLOCK_DISAGREEMENT_SQL = f"""
WITH {sql.COUNTED_CTE}
SELECT seq, card_id, n AS purchase_count, arrival_n AS arrival_count, if(n > 15, 'purchase', 'arrival') AS flagged_by,
    ingest_ms - purchase_ms AS delay_ms
FROM counted WHERE (n > 15) <> (arrival_n > 15)"""


def threshold_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the velocity rule over a grid of thresholds and period lengths."""
    return tuning.sweep_velocity(read_transactions(spark, data_dir))


THRESHOLD_PERIOD_SWEEP_SQL = f"""
WITH {sql.COUNTED_CTE},
settings AS (
    SELECT period_minutes, unnest([3, 5, 10, 15, 20, 30]) AS threshold
    FROM (SELECT unnest([1, 5, 15, 60, 1440]) AS period_minutes)),
places AS (
    SELECT *, row_number() OVER (
        PARTITION BY span, card_id, floor(purchase_ms / (span * 60000)) ORDER BY purchase_ms, seq) AS place
    FROM (SELECT *, unnest([1, 5, 15, 60, 1440]) AS span FROM counted))
SELECT period_minutes, threshold, count(seq) AS flagged_txns, count(DISTINCT card_id) AS flagged_cards,
    {sql.as_double("sum(money)")} AS flagged_amount
FROM settings LEFT JOIN places ON span = period_minutes AND place > threshold GROUP BY 1, 2"""


def curfew_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each half-hour of the day as a candidate curfew, in both UTC and local time."""
    reviews, zones = (
        read_table(spark, data_dir, name) for name in ("txn_reviews", "country_zones")
    )
    return tuning.sweep_curfew(read_transactions(spark, data_dir), reviews, zones)


CURFEW_SWEEP_SQL = f"""
WITH {sql.LOCAL_TXNS_CTE}, {sql.LABELS_CTE},
slots AS (
    SELECT clock, unnest(range(0, 1440, 30))::INT AS start_minute FROM (SELECT unnest(['utc', 'local']) AS clock)),
placed AS (
    SELECT seq, is_fraud, unnest(['utc', 'local']) AS clock,
        unnest([hour(purchase_ts) * 60 + minute(purchase_ts), local_minute]) // 30 * 30 AS start_minute
    FROM local_txns LEFT JOIN findings USING (seq) WHERE NOT incomplete AND NOT banned)
SELECT slots.clock, slots.start_minute, count(seq) AS txns,
    count(is_fraud) AS labelled, count(*) FILTER (is_fraud) AS frauds
FROM slots LEFT JOIN placed USING (clock, start_minute) GROUP BY 1, 2"""


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three rules independently to measure their unique and overlapping matches."""
    return tuning.compute_rule_overlap(read_transactions(spark, data_dir))


RULE_OVERLAP_SQL = f"""
WITH {sql.TXNS_CTE},
places AS (SELECT *, row_number() OVER (PARTITION BY card_id, quarter ORDER BY purchase_ms, seq) AS place FROM txns)
SELECT coalesce(banned, false) AS by_country, coalesce(curfew, false) AS by_time,
    place > 15 AND card_id IS NOT NULL AND quarter IS NOT NULL AS by_velocity,
    count(*) AS txns, count(DISTINCT card_id) AS cards, {sql.as_double("sum(money)")} AS total_amount
FROM places GROUP BY 1, 2, 3"""


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each rule's precision against the review labels."""
    return tuning.compute_rule_precision(
        read_transactions(spark, data_dir), read_table(spark, data_dir, "txn_reviews")
    )


RULE_PRECISION_SQL = f"""
WITH {sql.VERDICTS_CTE}, {sql.LABELS_CTE}
SELECT *, frauds / nullif(labelled, 0) AS fraud_rate, frauds / nullif(sum(frauds) OVER (), 0) AS share_of_frauds
FROM (
    SELECT reason, count(*) AS txns, count(is_fraud) AS labelled, count(*) FILTER (is_fraud) AS frauds,
        {sql.as_double("sum(money) FILTER (is_fraud)")} AS fraud_amount
    FROM verdicts LEFT JOIN findings USING (seq) GROUP BY reason)"""


def country_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match banned country names to find spellings that exact matching misses."""
    return tuning.fuzzy_match_banned_countries(read_transactions(spark, data_dir))


COUNTRY_NEAR_MISSES_SQL = f"""
WITH spellings AS (
    SELECT country, count(*) AS txns, count(DISTINCT card_id) AS cards,
        trim(regexp_replace(lower(strip_accents(country)), '[^a-z]+', ' ', 'g')) AS spelling
    FROM card_txns WHERE country NOT IN {sql.BANNED_COUNTRIES} GROUP BY country),
pairs AS (
    SELECT *, unnest(['Afghanistan', 'Iran (Islamic Republic of)']) AS banned_name,
        unnest(['afghanistan', 'iran islamic republic of']) AS plain_name
    FROM spellings)
SELECT country, banned_name,
    CASE WHEN list_sort(list_distinct(split(spelling, ' '))) = list_sort(split(plain_name, ' ')) THEN 'same_words'
        WHEN spelling = split_part(plain_name, ' ', 1) THEN 'short_name'
        WHEN levenshtein(spelling, plain_name) <= 2 THEN 'typo' END AS match_kind,
    txns, cards
FROM pairs WHERE match_kind IS NOT NULL"""


def approx_threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the velocity threshold that keeps alerts within a budget, for several period lengths."""
    return tuning.calibrate_thresholds(read_transactions(spark, data_dir))


THRESHOLD_CALIBRATION_SQL = f"""
WITH {sql.COUNTED_CTE},
sizes AS (
    SELECT period_minutes, count(*) AS size FROM (SELECT *, unnest([5, 15, 60]) AS period_minutes FROM counted)
    GROUP BY period_minutes, card_id, floor(purchase_ms / (period_minutes * 60000))),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY period_minutes) AS card_periods,
        row_number() OVER (PARTITION BY period_minutes ORDER BY size DESC) AS place
    FROM sizes)
SELECT period_minutes, budget, card_periods, size AS threshold
FROM (SELECT *, unnest([10, 50, 100]) AS budget FROM ranked) WHERE place = card_periods * budget // 10000 + 1"""
