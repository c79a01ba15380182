"""Backfill verdicts from an archive of raw records, and repair and redrive quarantined records."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.types import BooleanType, DateType, StringType, StructType

from cardsieve.functions.clock import utc_day
from cardsieve.operators import codec
from cardsieve.operators.repair import repaired_payload
from cardsieve.operators.screening import screen
from cardsieve.operators.skew import find_hot_keys, skew_aware_join
from cardsieve.operators.velocity import CARD_PERIOD_KEYS, with_period
from cardsieve.rules import DEFAULT_RULES, QUARANTINE_TOPIC, TIME_OF_DAY, Mode, Rules
from cardsieve.schemas import (
    RECORD_SCHEMA,
    RECORD_POSITION,
    TRANSACTION_SCHEMA,
    enforce_schema,
    schema_of,
)
from cardsieve.sources.storage import Folder, write_table
from cardsieve.sources.tables import ensure_parallelism

VERDICTS_TABLE = "verdicts"

_REPLACED = "_replaced"
_PARTITION_COLUMNS = ["route", "ingest_day"]
_TYPED_FIELDS = [
    *(RECORD_SCHEMA[name] for name in RECORD_POSITION),
    *(field for field in TRANSACTION_SCHEMA if field.name != "seq"),
]
_SCHEMAS = {
    VERDICTS_TABLE: StructType(
        _TYPED_FIELDS
        + schema_of(
            reason=StringType(), route=StringType(), ingest_day=DateType()
        ).fields
    ),
    QUARANTINE_TOPIC: StructType(
        RECORD_SCHEMA.fields
        + schema_of(
            cause=StringType(), recovered=BooleanType(), new_cause=StringType()
        ).fields
    ),
}


class Backfill:
    """Manages a directory with the tables `verdicts`, partitioned by route and ingestion day, and `quarantine`.

    Redelivered records are deduplicated and periods use purchase time, so the verdicts don't depend on how
    or when the records were delivered. New tables replace the existing ones only after both are written, and
    previous versions are archived under `_replaced`.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        self._folder = Folder(spark, path)
        self._rules = rules

    def rebuild(self, records: DataFrame, strict: bool = False) -> None:
        """Screen an archive of raw records. If `strict`, an invalid record raises `UnusableRecord`."""
        records = enforce_schema(records, RECORD_SCHEMA)
        # The counting step already deduplicates, so a separate shuffle only pays off for heavily duplicated records.
        records = (
            ensure_parallelism(records)
            if find_hot_keys(records, RECORD_POSITION) is None
            else records.distinct()
        )
        with self._folder.draft() as staging_dir:
            decoded = codec.drop_valid_payloads(
                codec.decode_transactions(records, self._rules)
            )
            decoded = write_table(decoded, (staging_dir / "decoded").path)
            if strict:
                codec.require_valid_records(decoded)
            self._publish(
                staging_dir,
                self._screened(codec.usable(decoded)),
                codec.get_invalid_records(decoded).distinct(),
            )

    def redrive(self) -> None:
        """Repair quarantined records where possible (see `operators.repair`) and screen them.

        Recovered records are merged into the verdicts, and the affected card periods are recounted. Every
        original record stays in quarantine unchanged, marked as `recovered` or with the `new_cause` of its
        repaired payload. This is idempotent: rerunning it, even after a failure, adds no duplicates.
        """
        quarantine = self.quarantine().select(*RECORD_SCHEMA.names, "cause")
        records = quarantine.select(struct("*").alias("original"), *RECORD_SCHEMA.names)
        repaired = records.withColumn("payload", repaired_payload())
        with self._folder.draft() as staging_dir:
            decoded = write_table(
                codec.decode_transactions(repaired, self._rules),
                (staging_dir / "decoded").path,
            )
            cause = col("cause")
            new_quarantine = decoded.select(
                "original.*",
                cause.isNull().alias("recovered"),
                cause.alias("new_cause"),
            )
            self._publish(
                staging_dir,
                self._with_recovered(codec.usable(decoded).drop("original")),
                new_quarantine,
            )

    def verdicts(self) -> DataFrame:
        """Read the verdicts table."""
        return self._read(VERDICTS_TABLE)

    def quarantine(self) -> DataFrame:
        """Read the records that were invalid as received. `recovered` is null until they have been redriven."""
        return self._read(QUARANTINE_TOPIC)

    def _screened(self, txns: DataFrame) -> DataFrame:
        verdicts = screen(
            txns, self._rules, ("purchase_ts", *RECORD_POSITION), distinct=True
        )
        return verdicts.withColumn("ingest_day", utc_day("ingest_ts")).select(
            *_SCHEMAS[VERDICTS_TABLE].names
        )

    def _with_recovered(self, recovered: DataFrame) -> DataFrame:
        """Return all verdicts with the recovered records merged in, rescreening the affected card periods."""

        def with_join_key(txns: DataFrame) -> DataFrame:
            # Key records with a null card or period by position, so that each matches only its own earlier verdict.
            fallback_key = when(
                col("card_id").isNull() | col("period").isNull(),
                struct(*RECORD_POSITION),
            )
            return with_period(txns, self._rules.period).withColumn(
                "group", struct(*CARD_PERIOD_KEYS, fallback_key.alias("at"))
            )

        affected_keys = (
            with_join_key(recovered)
            .select("group", lit(True).alias("is_touched"))
            .distinct()
        )
        existing = with_join_key(self.verdicts())
        unchanged = skew_aware_join(
            existing, affected_keys, ["group"], "msg_offset", "left_anti"
        )
        affected = skew_aware_join(
            existing, affected_keys, ["group"], "msg_offset", "left_semi"
        )
        if self._rules.mode is Mode.AS_CODED:
            # If a record has two verdicts, keep the time-flagged one, which retains the original `txn_count`.
            original_row = max_by(struct("*"), col("reason") == TIME_OF_DAY)
            affected = (
                affected.groupBy(*RECORD_POSITION)
                .agg(original_row.alias("row"))
                .select("row.*")
            )
        rescreened = self._screened(
            affected.select(*recovered.columns).unionByName(recovered)
        )
        return unchanged.select(*rescreened.columns).unionByName(rescreened)

    def _publish(
        self, staging_dir: Folder, verdicts: DataFrame, quarantine: DataFrame
    ) -> None:
        # Without rebalancing, every task would write a small file for every day.
        verdicts.hint("rebalance", *map(col, _PARTITION_COLUMNS)).write.parquet(
            (staging_dir / VERDICTS_TABLE).path, partitionBy=_PARTITION_COLUMNS
        )
        quarantine.write.parquet((staging_dir / QUARANTINE_TOPIC).path)
        archive_dir = (
            self._folder / _REPLACED / datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%f")
        )
        for table in (VERDICTS_TABLE, QUARANTINE_TOPIC):
            (staging_dir / table).supersede(
                self._folder / table, archive=archive_dir / table
            )

    def _read(self, table: str) -> DataFrame:
        """Read a table, or its latest archived version if a run failed between archiving and publishing."""
        table_dir = self._folder / table
        if not table_dir.exists():
            archives = (
                self._folder / _REPLACED / run / table
                for run in reversed((self._folder / _REPLACED).names("*"))
            )
            table_dir = next(
                (archive for archive in archives if archive.exists()), table_dir
            )
        return table_dir.spark.read.schema(_SCHEMAS[table]).parquet(table_dir.path)
