"""Queries that convert between raw JSON records and typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, unix_millis

from cardsieve.operators import codec
from cardsieve.plans import interchange
from cardsieve.queries import common_sql as sql
from cardsieve.schemas import RECORD_POSITION
from cardsieve.sources.storage import scratch_path
from cardsieve.sources.tables import ensure_parallelism, read_records, read_transactions

TYPED_COLUMNS = (
    *RECORD_POSITION,
    "ingest_ts",
    "msg_key",
    *(field.column for field in codec.TRANSACTION_FIELDS),
)
_SUMMARY_COLUMNS = tuple(field.column for field in codec.SUMMARY_FIELDS)


def _run_ingest(spark: SparkSession, data_dir: str) -> interchange.IngestResult:
    return interchange.ingest_transactions(
        read_records(spark, data_dir), scratch_path(spark, "ingest")
    )


def ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw records and return the screenable ones as typed transactions."""
    return _run_ingest(spark, data_dir).typed.select(*TYPED_COLUMNS)


INGEST_JSON_SQL = f"WITH {sql.decoded()} SELECT {', '.join(TYPED_COLUMNS)} FROM usable"


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that cannot be screened, with their quarantine cause."""
    quarantine = _run_ingest(spark, data_dir).quarantine
    return quarantine.select(
        *RECORD_POSITION, "ingest_ts", length("payload").alias("payload_bytes"), "cause"
    )


INGEST_QUARANTINE_SQL = f"""
WITH {sql.decoded()}
SELECT partition_id, msg_offset, ingest_ts, octet_length(payload)::INT AS payload_bytes, cause
FROM decoded WHERE cause IS NOT NULL"""


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export transactions as JSON records, and return each payload with its decoded fields."""
    txns = ensure_parallelism(read_transactions(spark, data_dir))
    records = interchange.export_transactions(txns, scratch_path(spark, "export"))
    string_casts = {name: col(name).cast("string") for name in ("msg_key", "payload")}
    return (
        codec.decode(records, codec.TRANSACTION_FIELDS)
        .withColumns({**string_casts, "purchase_ts": unix_millis("purchase_ts")})
        .withColumnRenamed("purchase_ts", "purchase_ms")
        .drop("cause")
    )


def summary_ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every raw card summary, with typed values for the valid ones."""
    records = read_records(spark, data_dir, "summary_records")
    result = interchange.ingest_summaries(records, scratch_path(spark, "ingest"))
    valid = result.typed.select(
        *RECORD_POSITION, lit("ok").alias("status"), *_SUMMARY_COLUMNS
    )
    invalid = result.quarantine.select(*RECORD_POSITION, col("cause").alias("status"))
    return valid.unionByName(invalid, allowMissingColumns=True)


SUMMARY_INGEST_JSON_SQL = f"""
WITH {sql.SUMMARIES_CTE}
SELECT partition_id, msg_offset, status, CASE WHEN status = 'ok' THEN card_id END AS card_id,
    CASE WHEN status = 'ok' THEN coalesce(spend, 0) END AS purchase_total,
    CASE WHEN status = 'ok' THEN coalesce(uses, 0) END AS total_txns
FROM summaries"""


def summary_export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each card's totals as a JSON record, and return the payload with its decoded fields."""
    records = interchange.export_summaries(
        read_transactions(spark, data_dir), scratch_path(spark, "export")
    )
    return codec.decode(records, codec.SUMMARY_FIELDS).select(
        *_SUMMARY_COLUMNS, col("payload").cast("string")
    )


def summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's totals after a JSON round trip, as a downstream consumer would read them."""
    return summary_export_json(spark, data_dir).drop("payload")


SUMMARY_JSON_SQL = f"""
WITH {sql.TXNS_CTE}
SELECT card_id, {sql.as_double("sum(money)")} AS purchase_total, count(*)::INT AS total_txns
FROM txns WHERE card_id IS NOT NULL GROUP BY card_id"""
