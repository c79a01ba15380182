"""An incrementally loaded verdict table that matches a full screening of all data loaded so far."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, unix_date
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, TimestampType

from cardsieve.functions.clock import WEEK, period_start, utc_week
from cardsieve.operators.screening import (
    needs_velocity_check,
    assign_verdicts,
    prescreen,
)
from cardsieve.operators.skew import skew_aware_join
from cardsieve.operators.velocity import CARD_PERIOD_KEYS, count_per_period, with_period
from cardsieve.rules import DEFAULT_RULES, Mode, Rules
from cardsieve.schemas import schema_of
from cardsieve.sources.keyed_table import KeyedTable
from cardsieve.sources.storage import materialize

_VERDICT_TABLE_SCHEMA = schema_of(
    seq=LongType(),
    card_id=StringType(),
    purchase_ts=TimestampType(),
    period=LongType(),
    txn_count=IntegerType(),
    reason=StringType(),
    first_count=IntegerType(),
    first_reason=StringType(),
    purchase_week=DateType(),
)


class VerdictTable:
    """Verdicts keyed by `seq`. Each row also retains its original count and reason.

    A late-arriving transaction increments the running count of later transactions with the same card
    and period. Each load therefore recomputes counts for the affected card periods, and upserts only
    new rows and existing rows whose count changed.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        if rules.mode is not Mode.INTENDED:
            raise ValueError(
                "a verdict table holds one verdict per transaction, which needs Mode.INTENDED"
            )
        self._table = KeyedTable(
            spark, path, _VERDICT_TABLE_SCHEMA, ["seq"], partition_by=["purchase_week"]
        )
        self._rules = rules

    def loads(self) -> list[str]:
        """Return the names of completed loads, oldest first."""
        return self._table.loads()

    def load_weeks(self, txns: DataFrame) -> None:
        """Load transactions one UTC ingestion week at a time, oldest first.

        Each load name combines the week's Monday and its row count, so a previously loaded week is
        skipped unless it has gained rows.
        """
        weekly_counts = txns.groupBy(utc_week("ingest_ts")).count().collect()
        for monday, row_count in sorted(weekly_counts):
            week_start = datetime.combine(monday, time(0), UTC)
            in_week = (col("ingest_ts") >= week_start) & (
                col("ingest_ts") < week_start + WEEK
            )
            self.load(txns.filter(in_week), f"{monday}.{row_count}")

    def load(self, txns: DataFrame, load_name: str) -> None:
        """Load one batch atomically and idempotently: no load name or transaction is counted twice."""
        if self._table.has_loaded(load_name):
            return
        incoming = with_period(prescreen(txns, self._rules), self._rules.period).select(
            "seq",
            "card_id",
            "purchase_ts",
            "period",
            "reason",
            utc_week(period_start(col("period"), self._rules.period)).alias(
                "purchase_week"
            ),
        )
        existing = materialize(
            self._table.read(
                lambda versions: _get_affected_rows(
                    versions, incoming.filter(needs_velocity_check())
                )
            )
        )
        new_rows = incoming.join(existing, "seq", "left_anti")
        # Drop the reason so that existing rows go through the velocity check again.
        combined = new_rows.unionByName(
            existing.drop("reason"), allowMissingColumns=True
        )
        self._table.upsert(self._changed_verdicts(combined), load_name)

    def read(self) -> DataFrame:
        """Return the current verdicts."""
        return self._table.read().select(
            "seq", "card_id", "txn_count", "reason", "first_count", "first_reason"
        )

    def _changed_verdicts(self, txns: DataFrame) -> DataFrame:
        with_counts = count_per_period(
            txns, self._rules.period, where=needs_velocity_check()
        )
        changed = with_counts.filter(
            col("first_reason").isNull() | (col("period_count") != col("txn_count"))
        )
        return (
            assign_verdicts(changed, self._rules)
            .withColumn("first_count", coalesce("first_count", "txn_count"))
            .withColumn("first_reason", coalesce("first_reason", "reason"))
        )


def _get_affected_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return existing rows that have a count and share a card period with `incoming`. Other weeks are pruned."""
    weeks = [
        week
        for (week,) in incoming.select(unix_date("purchase_week")).distinct().collect()
    ]
    candidates = existing.filter(
        unix_date("purchase_week").isin(weeks) & col("txn_count").isNotNull()
    )
    return skew_aware_join(
        candidates,
        incoming.select(*CARD_PERIOD_KEYS).distinct(),
        CARD_PERIOD_KEYS,
        "seq",
        "left_semi",
    )
