"""Replay historical data to a streaming job in arrival order, for backtesting and bootstrapping state."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil, inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx, pmod, unix_millis

from cardsieve.sources.batch_log import BatchLog
from cardsieve.sources.storage import Folder, scratch_path

DELIVERY_ROWS_SETTING = "spark.cardsieve.deliveryRows"

_ROWS_PER_PARTITION = 1_000_000
_DELIVERIES_PER_TASK = 64


def compute_delivery_boundaries(
    table: DataFrame, clock: str = "ingest_ts"
) -> list[int]:
    """Return boundaries, in epoch milliseconds, that split a table into at least two similarly sized deliveries.

    The number of deliveries is chosen to limit each batch, and therefore the state it adds, to a million
    rows per shuffle partition, or to `spark.cardsieve.deliveryRows` if set.
    """
    conf = table.sparkSession.conf
    default_max_rows = _ROWS_PER_PARTITION * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    num_deliveries = max(
        2,
        ceil(
            table.count() / int(conf.get(DELIVERY_ROWS_SETTING, str(default_max_rows)))
        ),
    )
    quantiles = expr(
        f"array({', '.join(f'{i / num_deliveries}d' for i in range(1, num_deliveries))})"
    )
    boundaries = table.agg(
        percentile_approx(unix_millis(clock), quantiles, 50 * num_deliveries)
    ).first()[0]
    return sorted(set(boundaries or []))


class Replay:
    """Replays a table to `stream` as a sequence of time-ordered deliveries. See `replayed`."""

    def __init__(
        self,
        table: DataFrame,
        clock: str,
        boundaries: Sequence[int],
        folder: Folder,
        into: BatchLog | None,
    ):
        self.boundaries = boundaries
        self.deliveries = range(len(boundaries) + 1)
        self._table = table
        self._waiting = folder / "waiting"
        self._owns_inbox = into is None
        self._inbox = into or BatchLog(table.sparkSession, (folder / "inbox").path)
        self.stream = self._inbox.stream(table.schema)
        _partition_by_delivery(table, clock, boundaries).write.partitionBy(
            "delivery"
        ).parquet(self._waiting.path)

    def deliver(self, delivery_id: int) -> None:
        """Publish the next delivery to the stream."""
        staged_dir = self._waiting / f"delivery={delivery_id}"
        if staged_dir.exists():
            staged_dir.publish_as(self._inbox.batch(str(delivery_id)))
        else:
            self._inbox.append(self._table.limit(0), str(delivery_id))

    def discard(self, delivery_ids: Sequence[int]) -> None:
        """Delete processed deliveries, unless they were written to an `into` log. Do not call while a job is running."""
        for delivery_id in delivery_ids if self._owns_inbox else ():
            self._inbox.batch(str(delivery_id)).remove()


def _partition_by_delivery(
    table: DataFrame, clock: str, boundaries: Sequence[int]
) -> DataFrame:
    """Add a `delivery` column and repartition so that each delivery is written as about one file per core."""
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    if not boundaries:
        return table.withColumn("delivery", lit(0)).repartition(parallelism)
    bucketizer = Bucketizer(
        splits=[-inf, *boundaries, inf], inputCol="_time", outputCol="delivery"
    )
    bucketed_df = bucketizer.transform(
        table.withColumn("_time", unix_millis(clock).cast("double"))
    )
    df = bucketed_df.select(
        *table.columns, col("delivery").cast("int").alias("delivery", metadata={})
    )
    # Assign deliveries round-robin to groups of write tasks, with one task per core in each group.
    num_task_groups = ceil(len(boundaries) / _DELIVERIES_PER_TASK)
    partition_id = col("delivery") % num_task_groups * parallelism + pmod(
        F.hash(*table.columns), lit(parallelism)
    )
    return df.repartitionById(num_task_groups * parallelism, partition_id)


@contextmanager
def replayed(
    table: DataFrame,
    clock: str = "ingest_ts",
    boundaries: Sequence[int] | None = None,
    into: BatchLog | None = None,
) -> Iterator[Replay]:
    """Stage a table for replay in a scratch directory that is deleted on exit.

    Args:
        table: the rows to replay, in any order.
        clock: the arrival timestamp column.
        boundaries: the start times of all deliveries after the first, in ascending epoch milliseconds.
            Defaults to the result of `compute_delivery_boundaries`.
        into: an optional target log, which retains the rows after the replay.
    """
    folder = Folder(
        table.sparkSession, scratch_path(table.sparkSession, "replay")
    ).create()
    try:
        yield Replay(
            table,
            clock,
            (
                compute_delivery_boundaries(table, clock)
                if boundaries is None
                else boundaries
            ),
            folder,
            into,
        )
    finally:
        folder.remove()
