"""Sessionize card transactions. Late purchases may extend or merge sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    session_window,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from cardsieve.functions import money
from cardsieve.functions.clock import DAY, to_interval_string, to_millis, millis_between
from cardsieve.functions.predicates import first_match
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import schema_of
from cardsieve.sources.batch_log import BatchLog
from cardsieve.sources.storage import cached
from cardsieve.streaming import expiry, runner
from cardsieve.streaming.runner import Run


class CardSessionizer:
    """Group each card's purchases into sessions, with a gap of at most one period between purchases.

    Open sessions are kept in Spark's state store and appended to `closed` once no valid purchase can
    change them. Rows are rejected to `set_aside` with a `cause` if the card or purchase time is missing,
    the purchase and ingestion times differ by more than `tolerance`, the ingestion time is in the
    future, or they lag so far beyond the run's `disorder` that their window has expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules = DEFAULT_RULES,
        tolerance: timedelta = DAY,
    ):
        self._spark = spark
        self._rules = rules
        self._tolerance = tolerance
        self._open = BatchLog(spark, f"{path}/open")
        self.closed = BatchLog(spark, f"{path}/closed")
        self.set_aside = BatchLog(spark, f"{path}/set-aside")

    def start(self, txns: DataFrame, run: Run) -> StreamingQuery:
        """Start building sessions from transactions in arrival order."""
        delay_ms = millis_between("purchase_ts", "ingest_ts")
        tolerance_ms = to_millis(self._tolerance)
        rejection_conditions = {
            "missing_card": col("card_id").isNull(),
            "missing_date": col("purchase_ts").isNull(),
            "too_late": delay_ms > tolerance_ms,
            "too_early": delay_ms < -tolerance_ms,
            expiry.FUTURE_TIME: ~expiry.has_passed("ingest_ts"),
        }
        checked_df = txns.withColumn("cause", first_match(rejection_conditions))
        is_valid = col("cause").isNull()
        # Double the tolerance: a purchase dated a full tolerance ahead may be followed by one equally far behind.
        sessions_df = (
            checked_df.filter(is_valid)
            .withWatermark(
                "purchase_ts",
                to_interval_string(
                    2 * self._tolerance + run.disorder + self._rules.period
                ),
            )
            .groupBy(
                "card_id",
                session_window("purchase_ts", to_interval_string(self._rules.period)),
            )
            .agg(
                count("*").alias("txns"),
                *(
                    F.sum(part).alias(name)
                    for name, part in money.parts("spend").items()
                ),
            )
        )

        def write_batch(batch_df: DataFrame, label: str) -> None:
            window_end = timestamp_millis(
                unix_millis("purchase_ts") + to_millis(self._rules.period)
            )
            expired_cause = when(
                window_end <= expiry.get_eviction_watermark(self._spark, run, label),
                expiry.STATE_EXPIRED,
            )
            with cached(batch_df):
                with_cause_df = batch_df.select(
                    *txns.columns, coalesce("cause", expired_cause).alias("cause")
                )
                self.set_aside.append(with_cause_df.filter(~is_valid), label)
                self.closed.append(
                    self._described(batch_df.filter(col("txns").isNotNull())), label
                )

        return runner.start(
            checked_df.unionByName(sessions_df, allowMissingColumns=True),
            write_batch,
            run,
        )

    def store_open_sessions(self, run: Run) -> None:
        """Snapshot the open sessions from the state store of a query that has completed its last batch."""
        for latest_label in self.closed.labels(last=1):
            state_df = runner.read_state_at_batch(
                self._spark, run, runner.parse_batch_id(latest_label)
            )
            # Spark stores aggregates under internal names, so identify each one by its unique data type.
            names_by_type = {
                data_type: name
                for name, data_type in {
                    "txns": LongType(),
                    **money.part_types("spend"),
                }.items()
            }
            fields = {
                names_by_type.get(field.dataType, field.name): field.dataType
                for field in state_df.schema["value"].dataType
            }
            sessions_df = state_df.select(
                col("value").cast(schema_of(**fields)).alias("session")
            ).select("session.*")
            self._open.append(self._described(sessions_df), latest_label)

    def read(self) -> DataFrame:
        """Return the closed sessions, plus the open sessions if a snapshot exists for the latest batch."""
        closed_df = self.closed.read()
        latest_label = self.closed.labels(last=1)[0]
        if self._open.batch(latest_label).exists():
            return closed_df.unionByName(
                self._open.read_batch(latest_label, closed_df.schema)
            )
        return closed_df

    def _described(self, sessions_df: DataFrame) -> DataFrame:
        last_purchase_ts = timestamp_millis(
            unix_millis("session_window.end") - to_millis(self._rules.period)
        )
        return sessions_df.select(
            "card_id",
            col("session_window.start").alias("first_ts"),
            last_purchase_ts.alias("last_ts"),
            "txns",
            money.combine_parts("spend").alias("total_amount"),
            (col("txns") > self._rules.threshold).alias("over_limit"),
        )
