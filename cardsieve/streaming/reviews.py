"""Stream-stream join of flagged transactions with their reviews."""

from collections.abc import Mapping
from datetime import timedelta
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType

from cardsieve.functions.clock import WEEK, to_interval_string, millis_between
from cardsieve.functions.predicates import first_match, is_flagged
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import ARRIVAL_ORDER, schema_of
from cardsieve.sources.batch_log import BatchLog
from cardsieve.sources.storage import cached
from cardsieve.streaming import expiry, runner
from cardsieve.streaming.runner import Run
from cardsieve.streaming.screening import start_verdicts

DECIDED = "decided"
OVERDUE = "overdue"
OPEN = "open"

_FLAG_SCHEMA = schema_of(seq=LongType(), reason=StringType(), ingest_ts=TimestampType())
_OUTCOME_SCHEMA = schema_of(
    seq=LongType(),
    reason=StringType(),
    status=StringType(),
    review_id=LongType(),
    is_fraud=BooleanType(),
    wait_ms=LongType(),
)


class FlagOutcomeTracker:
    """Tracks each flag and its first review decision within the `deadline`.

    One job screens transactions and appends the flags to `flags` under `path`. Another joins that log with
    the reviews and appends to `outcomes`: a flag is decided as soon as a review arrives, and overdue once
    both streams have passed its deadline. Both jobs are append-only.

    The join key is salted into `lanes` buckets, so that a transaction with many reviews does not skew
    one task. `busy` maps the `seq` of known hot transactions to a higher number of salt buckets.
    Neither setting may change while a checkpoint is in use.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        deadline: timedelta = WEEK,
        lanes: int = 4,
        busy: Mapping[int, int] | None = None,
    ):
        self._flags = BatchLog(spark, f"{path}/flags")
        self._outcomes = BatchLog(spark, f"{path}/outcomes")
        self._deadline = deadline
        self._lanes = lanes
        self._busy = busy or {}

    def start_flagging(
        self, txns: DataFrame, run: Run, rules: Rules = DEFAULT_RULES
    ) -> StreamingQuery:
        """Screen transactions and log the flagged ones."""

        def write_batch(verdicts: DataFrame, label: str) -> None:
            self._flags.append(
                verdicts.filter(is_flagged()).select(*_FLAG_SCHEMA.names), label
            )

        projected_txns = txns.select(
            "card_id", "purchase_ts", "country", "txn_count", *ARRIVAL_ORDER
        )
        return start_verdicts(projected_txns, write_batch, run, rules)

    def start_matching(self, reviews: DataFrame, run: Run) -> StreamingQuery:
        """Join flags with reviews. State on each side is evicted once the slower stream passes its join window.

        Flags and reviews that have a future timestamp, or whose matches may already have been evicted, go to
        the run's late-rows log.
        """
        flags = self._flags.stream(_FLAG_SCHEMA)
        decisions = reviews.filter(col("is_fraud").isNotNull())
        inputs = flags.unionByName(decisions, allowMissingColumns=True)
        timestamped_df = inputs.withColumn("time", coalesce("ingest_ts", "reviewed_ts"))
        timestamped_df = timestamped_df.withColumn(
            "has_passed", expiry.has_passed("time")
        )

        def write_batch(combined_df: DataFrame, label: str) -> None:
            is_late = col("time") <= expiry.get_eviction_watermark(
                combined_df.sparkSession, run, label
            )
            cause = first_match(
                {expiry.FUTURE_TIME: ~col("has_passed"), expiry.STATE_EXPIRED: is_late}
            )
            with cached(combined_df):
                self._outcomes.append(
                    self._settled(combined_df.filter(col("time").isNull())), label
                )
                unmatched_df = combined_df.select(
                    *inputs.columns, cause.alias("cause")
                ).filter(col("cause").isNotNull())
                if unmatched_df.count():
                    expiry.late_rows(combined_df.sparkSession, run).append(
                        unmatched_df, label
                    )

        matches = self._matches(flags, decisions, run)
        return runner.start(
            matches.unionByName(timestamped_df, allowMissingColumns=True),
            write_batch,
            run,
        )

    def read(self) -> DataFrame:
        """Return one row per flag with its `status`. The decision columns are null unless the flag is decided."""
        open_flags = self._flags.read(_FLAG_SCHEMA).select(
            "seq", "reason", lit(OPEN).alias("status")
        )
        candidates = self._outcomes.read(_OUTCOME_SCHEMA).unionByName(
            open_flags, allowMissingColumns=True
        )
        status = col("status")
        preferred_outcome = F.min(
            struct(
                status != DECIDED,
                status == OPEN,
                "wait_ms",
                "review_id",
                "is_fraud",
                "status",
            )
        )
        outcomes = candidates.groupBy("seq", "reason").agg(
            preferred_outcome.alias("first")
        )
        return outcomes.select("seq", "reason", "first.*").select(
            *_OUTCOME_SCHEMA.names
        )

    def _lanes_of(self, seq_col: str) -> Column:
        bucket_overrides = create_map(
            *map(lit, chain.from_iterable(self._busy.items()))
        ).cast("map<long, int>")
        return coalesce(
            try_element_at(bucket_overrides, col(seq_col)), lit(self._lanes)
        )

    def _matches(self, flags: DataFrame, decisions: DataFrame, run: Run) -> DataFrame:
        """Left join flags to decisions, giving one row per match and one per flag salt bucket that expires unmatched."""
        salted_flags = (
            flags.filter(expiry.has_passed("ingest_ts"))
            .withColumn("lane", explode(sequence(lit(0), self._lanes_of("seq") - 1)))
            .withWatermark("ingest_ts", to_interval_string(run.disorder))
        )
        salted_decisions = (
            decisions.filter(expiry.has_passed("reviewed_ts"))
            .withColumn("review_lane", pmod(F.hash("review_id"), self._lanes_of("seq")))
            .withColumnRenamed("seq", "reviewed_seq")
            .withWatermark("reviewed_ts", to_interval_string(run.disorder))
        )
        deadline_ts = col("ingest_ts") + expr(
            f"INTERVAL {to_interval_string(self._deadline)}"
        )
        join_condition = (
            (col("seq") == col("reviewed_seq"))
            & (col("lane") == col("review_lane"))
            & (col("reviewed_ts") >= col("ingest_ts"))
            & (col("reviewed_ts") <= deadline_ts)
        )
        wait_ms = millis_between("ingest_ts", "reviewed_ts").alias("wait_ms")
        return salted_flags.join(salted_decisions, join_condition, "left").select(
            "seq", "reason", "review_id", "is_fraud", wait_ms
        )

    def _settled(self, matches: DataFrame) -> DataFrame:
        """Return the decided and overdue flags in one micro-batch.

        A flag's salt buckets expire together, so a single batch shows whether all of them were unmatched.
        """
        decision = when(
            col("wait_ms").isNotNull(), struct("wait_ms", "review_id", "is_fraud")
        )
        is_decided = col("first").isNotNull()
        return (
            matches.groupBy("seq", "reason")
            .agg(F.min(decision).alias("first"), count("*").alias("lanes"))
            .filter(is_decided | (col("lanes") == self._lanes_of("seq")))
            .select(
                "seq",
                "reason",
                first_match({DECIDED: is_decided}, otherwise=OVERDUE).alias("status"),
                "first.*",
            )
        )
