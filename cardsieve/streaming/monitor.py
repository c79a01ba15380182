"""Aggregate tables for live dashboards: transaction volume per verdict, and hot cards."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, inline, lit, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, TimestampType

from cardsieve.functions import money
from cardsieve.functions.clock import HOUR, to_interval_string, utc_day
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import ARRIVAL_ORDER, schema_of
from cardsieve.sources.keyed_table import KeyedTable
from cardsieve.streaming import runner
from cardsieve.streaming.runner import Run
from cardsieve.streaming.screening import start_verdicts

_WINDOW_TOTALS_SCHEMA = schema_of(
    window_start=TimestampType(),
    reason=StringType(),
    txns=LongType(),
    **money.part_types("amount")
)
_DAILY_CANDIDATES_SCHEMA = schema_of(
    ingest_day=DateType(),
    candidates=ArrayType(schema_of(item=StringType(), count=LongType())),
    day_txns=LongType(),
)


class VerdictMonitor:
    """Tracks transaction count and total amount per verdict over sliding arrival-time windows, including open ones."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: timedelta = HOUR,
        slide: timedelta = timedelta(minutes=15),
    ):
        aggregations = dict.fromkeys(["txns", *money.part_types("amount")], F.sum)
        self._table = KeyedTable(
            spark,
            path,
            _WINDOW_TOTALS_SCHEMA,
            ["window_start", "reason"],
            combine=aggregations,
        )
        self._window = window(
            "ingest_ts", to_interval_string(length), to_interval_string(slide)
        )

    def start(
        self, txns: DataFrame, run: Run, rules: Rules = DEFAULT_RULES
    ) -> StreamingQuery:
        """Screen the stream and merge each micro-batch into the window totals."""

        def write_batch(verdicts: DataFrame, label: str) -> None:
            batch_totals = verdicts.groupBy(self._window, "reason").agg(
                count("*").alias("txns"),
                *(
                    F.sum(part).alias(name)
                    for name, part in money.parts("amount").items()
                )
            )
            self._table.upsert(
                batch_totals.withColumn("window_start", col("window.start")), label
            )

        projected_txns = txns.select(
            "card_id", "amount", "purchase_ts", "country", "txn_count", *ARRIVAL_ORDER
        )
        return start_verdicts(projected_txns, write_batch, run, rules)

    def read(self) -> DataFrame:
        """Return the current totals per window and verdict."""
        return self._table.read().select(
            "window_start",
            "reason",
            "txns",
            money.combine_parts("amount").alias("total_amount"),
        )


class HotCardMonitor:
    """Tracks heavy-hitter cards using one frequent-items sketch per arrival day.

    Cards with at least `min_share` of a day's rows are always reported, and cards with less than half that never are.
    """

    # Using this many counters per 1 / min_share keeps the estimation error below a quarter of min_share.
    _COUNTERS = 30

    def __init__(self, spark: SparkSession, path: str, min_share: float = 0.01):
        self._table = KeyedTable(spark, path, _DAILY_CANDIDATES_SCHEMA, ["ingest_day"])
        self._share = min_share

    def start(self, txns: DataFrame, run: Run) -> StreamingQuery:
        """Upsert each day's top-k candidates. Sketches are small and never evicted, so rows may arrive in any order."""
        num_candidates = int(2 / self._share)
        num_counters = int(self._COUNTERS / self._share)
        top_k = call_function(
            "approx_top_k", col("card_id"), lit(num_candidates), lit(num_counters)
        )
        daily_candidates = (
            txns.filter(col("card_id").isNotNull())
            .groupBy(utc_day("ingest_ts").alias("ingest_day"))
            .agg(top_k.alias("candidates"), count("*").alias("day_txns"))
        )
        return runner.start(
            daily_candidates, self._table.upsert, run, output_mode="update"
        )

    def read(self) -> DataFrame:
        """Return one row per day and hot card, with the card's estimated row count and the day's exact total."""
        return (
            self._table.read()
            .select(
                "ingest_day",
                inline("candidates").alias("card_id", "est_txns"),
                "day_txns",
            )
            .filter(col("est_txns") >= col("day_txns") * (0.75 * self._share))
        )
