"""Jobs that ingest raw JSON records into typed tables and export typed tables as JSON records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsieve.functions.predicates import first_match
from cardsieve.operators import codec
from cardsieve.operators.summaries import compute_final_summaries
from cardsieve.rules import DEFAULT_RULES, QUARANTINE_TOPIC, Rules
from cardsieve.schemas import RECORD_SCHEMA, enforce_schema
from cardsieve.sources.storage import write_table

TYPED_ROUTE = "typed"


@dataclass(frozen=True)
class IngestResult:
    """The typed and quarantined outputs of an ingest. Every input row is in exactly one of them."""

    typed: DataFrame
    quarantine: DataFrame


def ingest_transactions(
    records: DataFrame, output_path: str, rules: Rules = DEFAULT_RULES
) -> IngestResult:
    """Write the new table `output`: what can be screened under `route=typed`, the rest under `route=quarantine`."""
    return _write_by_route(
        codec.decode_transactions(enforce_schema(records, RECORD_SCHEMA), rules),
        output_path,
    )


def ingest_summaries(records: DataFrame, output_path: str) -> IngestResult:
    """Write the new table `output`: summaries with a card under `route=typed`, the rest under `route=quarantine`."""
    return _write_by_route(
        codec.decode_with_card(
            enforce_schema(records, RECORD_SCHEMA), codec.SUMMARY_FIELDS
        ),
        output_path,
    )


def _write_by_route(decoded: DataFrame, output_path: str) -> IngestResult:
    """Write typed and quarantined rows in a single pass to avoid caching, shuffling or decoding twice."""
    route = first_match(
        {TYPED_ROUTE: col("cause").isNull()}, otherwise=QUARANTINE_TOPIC
    )
    written = write_table(
        codec.drop_valid_payloads(decoded).withColumn("route", route),
        output_path,
        ["route"],
    )
    return IngestResult(
        codec.usable(written.filter(col("route") == TYPED_ROUTE)).drop("route"),
        codec.get_invalid_records(written.filter(col("route") == QUARANTINE_TOPIC)),
    )


def export_transactions(txns: DataFrame, output_path: str) -> DataFrame:
    """Write each transaction's `seq`, with its key and JSON payload in UTF-8, and return the records."""
    payload = codec.encode(codec.TRANSACTION_FIELDS).alias("payload")
    return write_table(
        txns.select("seq", col("msg_key").cast("binary"), payload), output_path
    )


def export_summaries(txns: DataFrame, output_path: str) -> DataFrame:
    """Write one JSON summary per card, keyed by card ID, and return the records."""
    payload = codec.encode(codec.SUMMARY_FIELDS).alias("payload")
    return write_table(
        compute_final_summaries(txns).select(
            col("card_id").cast("binary").alias("msg_key"), payload
        ),
        output_path,
    )
