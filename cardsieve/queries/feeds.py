"""Data quality and health checks for topics and their producers."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.queries import common_sql as sql
from cardsieve.reports import feeds
from cardsieve.sources.tables import read_records, read_table, read_transactions

_STAGED_PARTITIONS = 16


def screen_strict_halt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the record that would halt strict screening in each partition, and count the blocked records."""
    return feeds.find_first_invalid_records(read_records(spark, data_dir))


SCREEN_STRICT_HALT_SQL = f"""
WITH {sql.decoded()},
halts AS (
    SELECT partition_id, min(msg_offset) AS halt_offset, arg_min(cause, msg_offset) AS cause
    FROM decoded WHERE cause IS NOT NULL GROUP BY partition_id)
SELECT partition_id, halt_offset, cause,
    count(*) FILTER (halt_offset IS NULL OR msg_offset < halt_offset) AS records_passed,
    count(*) FILTER (msg_offset >= halt_offset) AS records_blocked
FROM (SELECT DISTINCT partition_id, msg_offset FROM txn_records) LEFT JOIN halts USING (partition_id)
GROUP BY 1, 2, 3"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and redelivered offsets in each input partition."""
    return feeds.find_offset_gaps(read_table(spark, data_dir, "txn_records"))


TOPIC_OFFSET_AUDIT_SQL = """
SELECT partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(DISTINCT msg_offset) AS records, count(*) - count(DISTINCT msg_offset) AS redelivered,
    count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap
FROM (
    SELECT *, greatest(msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1, 0) AS gap
    FROM txn_records)
GROUP BY partition_id"""


def partition_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag (backlog size and longest wait) per input partition at 15-minute intervals."""
    return feeds.compute_partition_backlogs(
        read_table(spark, data_dir, "lagged_records")
    )


PARTITION_BACKLOG_SQL = """
WITH records AS (
    SELECT partition_id, epoch_ms(read_ts) AS read_ms,
        if(read_ms - epoch_ms(ingest_ts) BETWEEN 0 AND 604800000, epoch_ms(ingest_ts), read_ms) AS came
    FROM lagged_records
    QUALIFY row_number() OVER (PARTITION BY partition_id, msg_offset ORDER BY read_ts, read_id) = 1),
ends AS (SELECT *, (unnest(range(came // 900000, read_ms // 900000 + 1)) + 1) * 900000 AS end_ms FROM records)
SELECT partition_id, epoch_ms(end_ms - 900000) AS period_start, count(*) FILTER (came >= end_ms - 900000) AS arrived,
    count(*) FILTER (read_ms < end_ms) AS consumed, count(*) FILTER (read_ms >= end_ms) AS backlog,
    end_ms - min(came) FILTER (read_ms >= end_ms) AS oldest_wait_ms
FROM ends GROUP BY partition_id, end_ms"""


def staged_placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards with staged records in the wrong partition, and count the flags that could be missed as a result."""
    return feeds.find_mispartitioned_cards(
        read_records(spark, data_dir, "staged_records"), _STAGED_PARTITIONS
    )


STAGED_PLACEMENT_AUDIT_SQL = f"""
WITH {sql.decoded("staged_records")}, {sql.card_hashes_cte("decoded")},
places AS (
    SELECT card_id, partition_id, (abs(card_hash) % 16)::INT AS expected_partition,
        row_number() OVER (PARTITION BY card_id, arrival_quarter) AS together,
        row_number() OVER (PARTITION BY card_id, arrival_quarter, partition_id) AS apart
    FROM decoded JOIN hashes USING (card_id) WHERE flaw IS NULL)
SELECT card_id, expected_partition, count(*) AS records,
    count(*) FILTER (partition_id <> expected_partition) AS misplaced,
    count(DISTINCT partition_id)::INT AS partitions,
    count(*) FILTER (together > 15) - count(*) FILTER (apart > 15) AS missed_flags
FROM places GROUP BY 1, 2 HAVING misplaced > 0"""


def shard_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load on each shard of the staging topic for several shard counts."""
    return feeds.compute_shard_loads(read_transactions(spark, data_dir))


SHARD_BALANCE_SQL = f"""
WITH {sql.TXNS_CTE}, {sql.card_hashes_cte("txns")},
loads AS (
    SELECT card_hash, count(*) AS n, unnest([3, 12, 64, 256]) AS size
    FROM txns JOIN hashes USING (card_id) WHERE NOT incomplete AND NOT banned GROUP BY card_id, card_hash),
shards AS (
    SELECT shard_count, unnest(range(shard_count))::INT AS shard FROM (SELECT unnest([3, 12, 64, 256]) AS shard_count))
SELECT shard_count, shard, coalesce(sum(n), 0)::BIGINT AS txns, count(n) AS cards, coalesce(max(n), 0) AS top_card_txns
FROM shards LEFT JOIN loads ON size = shard_count AND abs(card_hash) % size = shard GROUP BY 1, 2"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order arrivals per day, to help choose time semantics and state retention."""
    return feeds.compute_daily_delays(read_transactions(spark, data_dir))


ARRIVAL_DELAY_PROFILE_SQL = f"""
WITH {sql.TXNS_CTE},
delays AS (
    SELECT *, ingest_ms - purchase_ms AS delay,
        max(purchase_ms) OVER (PARTITION BY card_id ORDER BY ingest_ms, seq) AS newest
    FROM txns)
SELECT ingest_day, count(*) AS txns, count(*) - count(delay) AS undated, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 900000) AS over_15_minutes, count(*) FILTER (delay > 86400000) AS over_24_hours,
    count(*) FILTER (quarter <> arrival_quarter) AS other_period,
    count(card_id) FILTER (purchase_ms < newest) AS out_of_order,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay_ms
FROM delays GROUP BY ingest_day"""


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types in the raw feed to detect schema drift."""
    return feeds.profile_payload_fields(read_records(spark, data_dir))


PAYLOAD_FIELD_PROFILE_SQL = f"""
WITH {sql.objects("txn_records")}
SELECT member.key AS field_name,
    CASE WHEN member.type = 'VARCHAR' THEN 'string' WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type) END AS json_type,
    member.key IN ('creditCardId', 'itemPurchased', 'amount', 'purchaseDate', 'zipCode', 'countryOfTransaction',
        'storeId', 'noOfTransactions') AS known,
    count(*) AS records, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
FROM objects, LATERAL json_each(doc) AS member GROUP BY 1, 2, 3"""
