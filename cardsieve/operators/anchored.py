"""Time windows (periods) anchored at each card's own purchases instead of at shared fixed boundaries.

A period's start depends on the end of the previous one, which no window function can express. Each purchase
points to the first purchase outside the period it would open, and the periods are the chain of pointers from
a card's first purchase. Chains are traversed in NumPy by pointer doubling, one batch at a time.

A hot card is too large for one task. Its distinct purchase times are partitioned into time blocks, and each
block computes the end of its last period for every possible start of its first. These block-level jumps are
the same problem on fewer rows, so adjacent blocks are merged recursively until the result fits in one task.
The actual entry points are then propagated back down, and each row is joined to its period.
"""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    row_number,
    timestamp_millis,
    unix_millis,
    when,
)

from cardsieve.functions.chains import find_chain_ends, find_reachable
from cardsieve.functions.clock import to_millis
from cardsieve.operators.running import row_count, running
from cardsieve.operators.skew import (
    find_hot_keys,
    skew_aware_join,
    min_piece_rows,
    join_group_metadata,
)
from cardsieve.sources.storage import materialize

# A block holds at most one value per millisecond of this many periods, regardless of recursion level or row count.
_FAN_IN = 4
_PIECES_PER_TASK = 25
# Added to epoch milliseconds to keep all block ids positive, so that the blocks eventually merge into one.
_EPOCH_OFFSET_MILLIS = 1 << 46


def count_in_anchored_windows(txns: DataFrame, length: timedelta) -> DataFrame:
    """Compute a running count of each card's purchases within its anchored periods.

    A card's first purchase opens a period of the given length. The first purchase at or after its
    end opens the next. Returns `seq`, `card_id`, `period_start` and `txn_count`.
    """
    period_ms = to_millis(length)
    purchases = txns.select("seq", "card_id", unix_millis("purchase_ts").alias("at"))
    hot_keys = find_hot_keys(purchases, ["card_id"])
    if hot_keys is None:
        numbered = _number_regular_card_rows(purchases, period_ms)
    else:
        tagged = join_group_metadata(purchases, ["card_id"], hot_keys)
        is_hot = col("_pieces").isNotNull()
        numbered = _number_regular_card_rows(
            tagged.filter(~is_hot).select(*purchases.columns), period_ms
        ).unionByName(
            _number_hot_card_rows(
                tagged.filter(is_hot).select(*purchases.columns), period_ms
            )
        )
    return numbered.select(
        "seq",
        "card_id",
        timestamp_millis("start").alias("period_start"),
        col("number").cast("int").alias("txn_count"),
    )


def _number_regular_card_rows(purchases: DataFrame, period_ms: int) -> DataFrame:
    def number_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Carry over the previous batch's open period as a synthetic first row.
        start = count = 0
        for batch in batches:
            times = np.append(start, batch["at"].to_numpy())
            is_first = batch["is_first"].to_numpy(zero_copy_only=False)
            # Treat long gaps and card boundaries as exactly one period, so all cards share one ascending timeline.
            gaps = np.append(
                period_ms,
                np.where(is_first, period_ms, np.minimum(np.diff(times), period_ms)),
            )
            timeline = np.cumsum(gaps)
            positions = np.arange(len(times))
            is_anchor = find_reachable(
                np.searchsorted(timeline, timeline + period_ms), gaps == period_ms
            )
            anchors = np.maximum.accumulate(np.where(is_anchor, positions, 0))
            starts = times[anchors]
            counts = positions - anchors + np.where(anchors == 0, count, 1)
            start, count = starts[-1], counts[-1]
            yield pa.record_batch(
                [batch["seq"], batch["card_id"], starts[1:], counts[1:]],
                names=list(column_types),
            )

    column_types = {
        "seq": "long",
        "card_id": "string",
        "start": "long",
        "number": "long",
    }
    is_first = (
        row_number().over(Window.partitionBy("card_id").orderBy("at", "seq")) == 1
    )
    sorted_purchases = purchases.withColumn("is_first", is_first).sortWithinPartitions(
        "card_id", "at", "seq"
    )
    return sorted_purchases.mapInArrow(
        number_partition, ", ".join(map(" ".join, column_types.items()))
    )


def _number_hot_card_rows(purchases: DataFrame, period_ms: int) -> DataFrame:
    jumps = materialize(
        purchases.select(
            "card_id", "at", (col("at") + period_ms).alias("until")
        ).distinct()
    )
    # A fixed time slot of the same length overlaps at most two periods: one that starts in it and the previous one.
    slot = floor(col("at") / period_ms)
    slot_periods = (
        _select_reachable_jumps(jumps, period_ms, period_ms * _FAN_IN)
        .withColumn("slot", explode(array(slot, slot + 1)))
        .groupBy("card_id", "slot")
        .agg(F.min("at").alias("earlier"), F.max("at").alias("later"))
    )
    start = when(col("later") <= col("at"), col("later")).otherwise(col("earlier"))
    joined = skew_aware_join(
        purchases.withColumn("slot", slot),
        materialize(slot_periods),
        ["card_id", "slot"],
        spread="seq",
    )
    numbered = running(
        joined.withColumn("start", start),
        ["card_id", "start"],
        ["at", "seq"],
        number=row_count(),
    )
    return numbered.select("seq", "card_id", "start", "number")


def _select_reachable_jumps(
    jumps: DataFrame, period_ms: int, block_ms: int
) -> DataFrame:
    """Filter materialized jumps from `at` to `until` to those reachable from each card's first jump.

    Each jump leads to the earliest one that starts at or after its `until`.
    """

    def sort_and_link(block: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        block = block.select(["card_id", "at", "until"]).sort_by("at")
        times = block["at"].to_numpy()
        return block, times, np.searchsorted(times, block["until"].to_numpy())

    def filter_reachable(block: pa.Table) -> pa.Table:
        block, times, successors = sort_and_link(block)
        return block.filter(find_reachable(successors, times == times[0]))

    def compose_jumps(block: pa.Table) -> pa.Table:
        block, times, successors = sort_and_link(block)
        # A period that began before the block ends less than `period_ms` after the block's first purchase.
        entry_points = block.slice(0, np.searchsorted(times, times[0] + period_ms) + 1)
        return entry_points.set_column(
            2,
            "until",
            block["until"].take(find_chain_ends(successors)[: len(entry_points)]),
        )

    block_id = expr(f"(at + {_EPOCH_OFFSET_MILLIS}) DIV {block_ms}")
    card_stats = jumps.groupBy("card_id").agg(
        F.count("*").alias("size"), (F.max(block_id) - F.min(block_id)).alias("reach")
    )
    fits_task = col("size") <= _PIECES_PER_TASK * min_piece_rows(jumps.sparkSession)
    if card_stats.filter(~fits_task & (col("reach") > 1)).isEmpty():
        return jumps.groupBy("card_id").applyInArrow(filter_reachable, jumps.schema)
    blocks = jumps.withColumn("block", block_id)
    block_jumps = materialize(
        blocks.groupBy("card_id", "block").applyInArrow(compose_jumps, jumps.schema)
    )
    reachable_block_jumps = _select_reachable_jumps(
        block_jumps, period_ms, block_ms * _FAN_IN
    )
    entry_points = reachable_block_jumps.select(
        "card_id", block_id.alias("block"), col("at").alias("entry")
    )
    candidate_jumps = blocks.join(entry_points, ["card_id", "block"]).filter(
        col("at") >= col("entry")
    )
    return candidate_jumps.groupBy("card_id", "block").applyInArrow(
        filter_reachable, jumps.schema
    )
