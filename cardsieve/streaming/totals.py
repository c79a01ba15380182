"""Per-row running totals for a stream, without Python state or a single-task bottleneck on hot keys.

Spark does not support window functions on streams, and a per-key stateful function would send all of
a hot card's rows to one Python worker. Instead, a standard streaming aggregation maintains each key's
totals, with partial aggregation before the shuffle and watermark-based eviction from the state store.
Its updates are unioned with the input rows in the same micro-batch. A key's previous total is its
updated total minus the batch's contribution, and a running sum over the static batch is added to that.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.money import to_arithmetic_operand
from cardsieve.operators.running import (
    WindowFrame,
    SkewAwareWindow,
    max_of,
    min_of,
    sum_of,
)
from cardsieve.operators.skew import may_be_hot
from cardsieve.sources.storage import cached
from cardsieve.streaming import expiry, runner

IS_LATE_COLUMN = "_is_late"


@dataclass(frozen=True)
class RunningTotals:
    """Per-key running totals, added as columns to each row of a stream.

    A row is *late* if its key's state has been evicted. It gets no totals and goes to the run's late-row output.

    Attributes:
        keys: grouping columns.
        order: columns that order rows within a batch. Batches accumulate in the order they are read.
        sums: maps each output column to an expression to sum up to and including the current row.
        where: predicate selecting the rows to aggregate. Other rows pass through with null totals.
        expires: expiry timestamp, derived from the key columns. A key's state is evicted once `clock`
            passes it by the run's `disorder`. If None, totals are retained indefinitely.
        minima: maps each output column to an expression whose minimum is taken through the end of the current batch.
        clock: timestamp column that drives state expiry.
        passes_late_rows: also pass late rows to the writer, flagged in `_is_late`. The writer must store them.
        due: predicate selecting the rows to emit. Other rows only update the totals and must come first in `order`.
    """

    keys: Sequence[str]
    order: Sequence[str]
    sums: Mapping[str, Column]
    where: Column = field(default_factory=lambda: lit(True))
    expires: Column | None = None
    minima: Mapping[str, Column] = field(default_factory=dict)
    clock: str = "ingest_ts"
    passes_late_rows: bool = False
    due: Column = field(default_factory=lambda: lit(True))

    def start(
        self, stream_df: DataFrame, write: runner.BatchWriter, run: runner.Run
    ) -> StreamingQuery:
        """Start a query that adds running totals to each batch of `stream_df` and passes it to `write`."""
        output_cols = [*stream_df.columns, *self.sums, *self.minima]

        def write_with_totals(batch_df: DataFrame, label: str) -> None:
            # Exact duplicates tie on `order`, so use the input partition ID to split large groups of them.
            with cached(
                batch_df.withColumn("_reader", spark_partition_id())
            ) as combined_df:
                is_skewed, has_late_rows = self._inspect(combined_df)
                result_df = self._resolve(combined_df, is_skewed)
                if self.passes_late_rows:
                    write(result_df.select(*output_cols, IS_LATE_COLUMN), label)
                    return
                if has_late_rows:
                    late_df = result_df.filter(IS_LATE_COLUMN).select(
                        *stream_df.columns, lit(expiry.STATE_EXPIRED).alias("cause")
                    )
                    expiry.late_rows(batch_df.sparkSession, run).append(late_df, label)
                write(
                    result_df.filter(~col(IS_LATE_COLUMN)).select(*output_cols), label
                )

        detail_df = stream_df.filter(self.due).withColumns(
            {"_takes_part": self.where, "_is_total": lit(False)}
        )
        combined_stream_df = detail_df.unionByName(
            self._totals(stream_df, run), allowMissingColumns=True
        )
        return runner.start(
            combined_stream_df, write_with_totals, run, output_mode="update"
        )

    def _totals(self, stream_df: DataFrame, run: runner.Run) -> DataFrame:
        group_cols = list(self.keys)
        if self.expires is not None:
            stream_df = expiry.with_expiry(stream_df, self.expires, run, self.clock)
            group_cols.append(expiry.EXPIRY_COLUMN)
        return (
            stream_df.filter(self.where)
            .groupBy(*group_cols)
            .agg(
                count("*").alias("_size"),
                *(
                    F.sum(expr).alias(f"_state_{name}")
                    for name, expr in self.sums.items()
                ),
                *(
                    F.min(expr).alias(f"_state_{name}")
                    for name, expr in self.minima.items()
                ),
            )
            .withColumns({"_takes_part": lit(True), "_is_total": lit(True)})
            .drop(expiry.EXPIRY_COLUMN)
        )

    def _inspect(self, combined_df: DataFrame) -> tuple[bool, bool]:
        """Return whether the batch may contain a hot key, and whether it has late rows (keys with no total)."""
        expiry_ms = (
            lit(None).cast("long")
            if self.expires is None
            else unix_millis(self.expires)
        )
        agg_exprs = (
            count("*"),
            F.max("_size"),
            F.min(expiry_ms),
            F.min(when(col("_is_total"), expiry_ms)),
        )
        row_count, max_group_size, min_expiry, min_state_expiry = (
            combined_df.filter("_takes_part").agg(*agg_exprs).first()
        )
        has_late_rows = min_expiry != min_state_expiry
        return (
            has_late_rows
            or may_be_hot(combined_df.sparkSession, max_group_size or 0, row_count),
            has_late_rows,
        )

    def _resolve(self, combined_df: DataFrame, is_skewed: bool) -> DataFrame:
        is_detail_row = ~col("_is_total")
        measures = {
            name: min_of(col(f"_state_{name}"), WindowFrame.WHOLE)
            for name in self.minima
        }
        measures["_has_total"] = max_of(col("_is_total"), WindowFrame.WHOLE)
        for name, expr in self.sums.items():
            measures[f"_so_far_{name}"] = sum_of(when(is_detail_row, expr))
            measures[f"_in_batch_{name}"] = sum_of(
                when(is_detail_row, expr), WindowFrame.WHOLE
            )
            measures[f"_after_{name}"] = max_of(
                col(f"_state_{name}"), WindowFrame.WHOLE
            )
        window = SkewAwareWindow(
            combined_df if is_skewed else None,
            self.keys,
            [*self.order, "_reader"],
            col("_takes_part"),
        )
        detail_df = window.running(combined_df, **measures).filter(is_detail_row)
        detail_df = detail_df.withColumns(
            {
                f"_before_{n}": to_arithmetic_operand(detail_df, f"_after_{n}")
                - to_arithmetic_operand(detail_df, f"_in_batch_{n}")
                for n in self.sums
            }
        )
        total_exprs = {
            n: to_arithmetic_operand(detail_df, f"_before_{n}")
            + to_arithmetic_operand(detail_df, f"_so_far_{n}")
            for n in self.sums
        }
        return detail_df.withColumns(
            {**total_exprs, IS_LATE_COLUMN: col("_has_total").eqNullSafe(False)}
        )
