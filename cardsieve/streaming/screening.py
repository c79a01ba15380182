"""Streaming transaction screening, run as a single job or as two stages linked by the staging topic."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    current_timestamp,
    inline,
    lit,
    struct,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.barrier import with_reusable_shuffle
from cardsieve.functions.clock import (
    DAY,
    validated_ingest_ts,
    invalid_ingest_ts_reason,
    to_millis,
    millis_between,
)
from cardsieve.operators import codec
from cardsieve.operators.screening import (
    needs_velocity_check,
    assign_verdicts,
    prescreen,
    stage,
)
from cardsieve.operators.velocity import CARD_PERIOD_KEYS, with_period
from cardsieve.rules import DEFAULT_RULES, INVALID, RESTAMPED, Rules
from cardsieve.schemas import ARRIVAL_ORDER, RECORD_ARRIVAL_ORDER
from cardsieve.sources.batch_log import BatchLog
from cardsieve.sources.topics import TopicStore
from cardsieve.streaming import runner
from cardsieve.streaming.expiry import STATE_EXPIRED
from cardsieve.streaming.runner import BatchWriter, Run
from cardsieve.streaming.totals import IS_LATE_COLUMN, RunningTotals


class Clock(Enum):
    """The timestamp used to assign a record to a period.

    PURCHASE uses event time, ARRIVAL uses ingestion time, and WALL uses processing time. CHECKED uses
    ingestion time if it is plausible relative to processing time, and processing time otherwise. WALL and
    CHECKED expire counts by processing time alone, so producers and lagging partitions cannot affect expiry.
    """

    PURCHASE = "purchase"
    ARRIVAL = "arrival"
    CHECKED = "checked"
    WALL = "wall"


class UnknownPartitionCount(ValueError):
    """Raised when staging is started without the staging topic's partition count."""


@dataclass(frozen=True)
class Screening:
    """Configuration for a streaming job that screens raw records.

    Processing time comes from the `read_ts` column if present, and from the batch timestamp otherwise.
    Extra input columns are passed through to the outputs. A record whose count has already been evicted
    from state is quarantined as `state_expired` rather than accepted unchecked.

    Attributes:
        rules: screening rule settings.
        clock: see `Clock`.
        lateness: allowed lateness. With PURCHASE, a record ingested more than this long after its purchase
            is still screened, but with a count of 1. With CHECKED, a record read more than this long after
            ingestion is counted by processing time and logged to the `restamped` topic.
        strict: fail on an invalid record, before any of its batch is written, instead of
            quarantining it.
        shards: partition count of the staging topic. Required for stage one.
        order: columns that order the records within a batch for counting.
        counted_per: additional grouping keys for a card's count, such as the record's source partition.
    """

    rules: Rules = DEFAULT_RULES
    clock: Clock = Clock.PURCHASE
    lateness: timedelta = DAY
    strict: bool = False
    shards: int | None = None
    order: tuple[str, ...] = RECORD_ARRIVAL_ORDER
    counted_per: tuple[str, ...] = ()

    def start(
        self, records_df: DataFrame, outputs: TopicStore, run: Run
    ) -> StreamingQuery:
        """Apply all three rules, appending to the flagged, accepted and quarantine topics."""
        prescreened_df = prescreen(
            codec.decode_transactions(records_df, self.rules), self.rules
        )
        return self._start_counting(prescreened_df, records_df.columns, outputs, run)

    def start_stage_one(
        self, records_df: DataFrame, outputs: TopicStore, run: Run
    ) -> StreamingQuery:
        """Apply the country and time rules, and append records that still need counting to the staging topic."""
        if self.shards is None:
            raise UnknownPartitionCount(
                "give the number of partitions of the staging topic, or cards are misplaced"
            )
        # Encode before routing, since a record that is both flagged and staged has the same payload in both topics.
        staged_df = stage(
            _reencode_payloads(codec.decode_transactions(records_df, self.rules)),
            self.rules,
            self.shards,
        )
        routed_df = staged_df.select(
            *records_df.columns, "cause", "reason", "route", "shard"
        )
        return runner.start(
            routed_df,
            lambda batch_df, label: self._append(batch_df, outputs, label),
            run,
        )

    def start_stage_two(
        self, staged_df: DataFrame, outputs: TopicStore, run: Run
    ) -> StreamingQuery:
        """Apply the velocity rule to staged records. With PURCHASE, a record with no purchase time gets a count of 1."""
        decoded_df = codec.decode_with_card(staged_df, codec.TRANSACTION_FIELDS)
        prescreened_df = decoded_df.withColumn(
            "reason", when(col("cause").isNotNull(), INVALID)
        )
        return self._start_counting(prescreened_df, staged_df.columns, outputs, run)

    def _start_counting(
        self,
        prescreened_df: DataFrame,
        passthrough_cols: Sequence[str],
        outputs: TopicStore,
        run: Run,
    ) -> StreamingQuery:
        # Decoding is the expensive step, so share its output between the row and aggregate branches.
        decoded_df = with_reusable_shuffle(codec.drop_valid_payloads(prescreened_df))
        if (
            self.clock in (Clock.CHECKED, Clock.WALL)
            and "read_ts" not in passthrough_cols
        ):
            decoded_df, passthrough_cols = stamp_read_time(decoded_df, "read_ts"), [
                *passthrough_cols,
                "read_ts",
            ]

        def write_batch(counted_df: DataFrame, label: str) -> None:
            is_late = col(IS_LATE_COLUMN)
            column_updates = {
                "period_count": coalesce("period_count", lit(1)).cast("int"),
                "reason": when(is_late, INVALID).otherwise(col("reason")),
            }
            verdicts_df = _reencode_payloads(
                assign_verdicts(counted_df.withColumns(column_updates), self.rules)
            )
            cause = when(is_late & (col("reason") == INVALID), STATE_EXPIRED).otherwise(
                col("cause")
            )
            routed_df = verdicts_df.select(
                *passthrough_cols, cause.alias("cause"), "reason", "route"
            )
            self._append(
                (
                    self._noting_restamps(routed_df)
                    if self.clock is Clock.CHECKED
                    else routed_df
                ),
                outputs,
                label,
            )

        time_col, counter = self._counter()
        return counter.start(
            with_period(decoded_df, self.rules.period, time_col), write_batch, run
        )

    def _counter(self) -> tuple[Column | str, RunningTotals]:
        """Return the timestamp column used to assign periods, and the per-period counter."""
        time_col = "ingest_ts"
        should_count = needs_velocity_check()
        allowed_lateness = timedelta(0)
        watermark_col = "ingest_ts"
        match self.clock:
            case Clock.PURCHASE:
                time_col = "purchase_ts"
                allowed_lateness = self.lateness
                should_count &= millis_between("purchase_ts", "ingest_ts") <= to_millis(
                    self.lateness
                )
            case Clock.CHECKED:
                time_col = validated_ingest_ts(self.lateness)
                allowed_lateness = self.lateness
                watermark_col = "read_ts"
            case Clock.WALL:
                time_col = watermark_col = "read_ts"
        counter = build_period_counter(
            self.rules, self.order, should_count, allowed_lateness
        )
        return time_col, replace(
            counter,
            keys=(*CARD_PERIOD_KEYS, *self.counted_per),
            clock=watermark_col,
            passes_late_rows=True,
        )

    def _noting_restamps(self, routed_df: DataFrame) -> DataFrame:
        """Copy each output row with an invalid ingestion time to `restamped`, with the failed check as its reason."""
        restamp_reason = invalid_ingest_ts_reason(self.lateness)
        verdict_cols = ("cause", "reason", "route")
        restamp_entry = struct(
            lit(None).alias("cause"),
            restamp_reason.alias("reason"),
            lit(RESTAMPED).alias("route"),
        )
        route_entries = array_compact(
            array(
                struct(*verdict_cols), when(restamp_reason.isNotNull(), restamp_entry)
            )
        )
        return routed_df.select(
            *routed_df.drop(*verdict_cols).columns, inline(route_entries)
        )

    def _append(self, routed_df: DataFrame, outputs: TopicStore, label: str) -> None:
        if self.strict:
            codec.require_valid_records(routed_df)
        outputs.append(
            routed_df.withColumn("reason", coalesce("cause", "reason")).drop("cause"),
            label,
        )


def _reencode_payloads(decoded_df: DataFrame) -> DataFrame:
    """Re-encode each payload from the typed columns. Invalid records keep their original bytes."""
    payload = when(
        col("cause").isNull(), codec.encode(codec.TRANSACTION_FIELDS)
    ).otherwise(col("payload"))
    return decoded_df.withColumn("payload", payload)


def period_expiry(rules: Rules, lateness: timedelta = timedelta(0)) -> Column:
    """Return the time at which a `period` stops accepting rows: its end plus the allowed lateness."""
    return timestamp_millis(
        (col("period") + 1) * to_millis(rules.period) + to_millis(lateness)
    )


def build_period_counter(
    rules: Rules,
    order_cols: tuple[str, ...],
    condition: Column,
    lateness: timedelta = timedelta(0),
) -> RunningTotals:
    """Build a running `period_count` per card and period. State expires once the period stops accepting rows."""
    return RunningTotals(
        CARD_PERIOD_KEYS,
        order_cols,
        {"period_count": lit(1)},
        condition,
        period_expiry(rules, lateness),
    )


def start_verdicts(
    txns: DataFrame, write: BatchWriter, run: Run, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Screen typed transactions by ingestion time and pass each batch of verdicts to `write`.

    Only counts are kept in state, so the query can be resumed with a different threshold, country
    list or curfew. Each verdict records the `threshold` that was applied.
    """

    def write_verdicts(counted_df: DataFrame, label: str) -> None:
        verdicts_df = assign_verdicts(
            counted_df.withColumn("period_count", col("period_count").cast("int")),
            rules,
        )
        write(verdicts_df.withColumn("threshold", lit(rules.threshold)), label)

    prescreened_df = with_period(prescreen(txns, rules), rules.period, "ingest_ts")
    return build_period_counter(rules, ARRIVAL_ORDER, needs_velocity_check()).start(
        prescreened_df, write_verdicts, run
    )


def stamp_read_time(stream_df: DataFrame, output_col: str) -> DataFrame:
    """Set `output_col` to the time the row's batch was first read. The value is preserved on replay."""
    return stream_df.withColumn(output_col, current_timestamp())


def start_stamping(txns: DataFrame, output: BatchLog, run: Run) -> StreamingQuery:
    """Append every transaction with its processing time in `stamped_ts`."""
    return runner.start(stamp_read_time(txns, "stamped_ts"), output.append, run)
