"""Per-card transaction counts over tumbling windows (periods) and trailing windows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, pmod, unix_millis, when

from cardsieve.functions.clock import to_millis, period_index
from cardsieve.operators.running import (
    WindowFrame,
    SkewAwareWindow,
    row_count,
    running,
    sum_of,
)
from cardsieve.schemas import ARRIVAL_ORDER, PURCHASE_ORDER

CARD_PERIOD_KEYS = ("card_id", "period")


def with_period(
    txns: DataFrame, duration: timedelta, time_col: Column | str = "purchase_ts"
) -> DataFrame:
    """Add `period`, the index of the epoch-aligned tumbling window that contains `time_col`."""
    return txns.withColumn("period", period_index(time_col, duration))


def count_per_period(
    txns: DataFrame,
    duration: timedelta,
    order: Sequence[str] = PURCHASE_ORDER,
    where: Column | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add `period` and `period_count`, the 1-based row number within each card and period.

    The first column of `order` is the timestamp. Rows that fail `where` are not counted and get a null count.
    If `distinct`, each card's rows are deduplicated on the `order` columns.
    """
    df = with_period(txns, duration, order[0])
    counted = SkewAwareWindow(df, CARD_PERIOD_KEYS, order, where, distinct).running(
        df, period_count=row_count()
    )
    return counted.withColumn("period_count", col("period_count").cast("int"))


def count_by_both_clocks(
    txns: DataFrame,
    duration: timedelta,
    purchase_filter: Column | None = None,
    arrival_filter: Column | None = None,
) -> DataFrame:
    """Add running counts by event time (`purchase_count`) and ingestion time (`arrival_count`).

    Each count covers only the rows that match its filter. The data may be materialized between the
    two counts, so pass only the required columns.
    """
    df = txns.withColumns(
        {
            "purchase_period": period_index("purchase_ts", duration),
            "arrival_period": period_index("ingest_ts", duration),
        }
    )
    purchase_window = SkewAwareWindow(
        df, ["card_id", "purchase_period"], PURCHASE_ORDER, purchase_filter
    )
    arrival_window = SkewAwareWindow(
        df, ["card_id", "arrival_period"], ARRIVAL_ORDER, arrival_filter
    )
    purchase_counts = arrival_window.settled(
        purchase_window.running(df, purchase_count=row_count())
    )
    counted = arrival_window.running(purchase_counts, arrival_count=row_count())
    return counted.select(
        *txns.columns,
        col("purchase_count").cast("int"),
        col("arrival_count").cast("int")
    )


def count_trailing_window(
    txns: DataFrame,
    duration: timedelta,
    time_col: str = "purchase_ts",
    history: DataFrame | None = None,
) -> DataFrame:
    """Count each card's transactions in a trailing window of `duration` that ends at each row.

    The window spans the current period up to the row, plus the end of the previous period. Each row
    is therefore copied to the same offset in the next period (marked `is_echo`), and a row's trailing
    count is its running count in the period plus the shifted copies after it. This takes one sort of
    twice the rows, whereas a range frame or self-join would be quadratic in the size of a burst.

    Args:
        txns: transactions with `seq`, `card_id` and `time_col`.
        duration: the window length. Rows exactly this much earlier are excluded.
        time_col: the timestamp column.
        history: earlier activity that is counted but not returned, with `card_id`, `time_col` and `txns`.

    Returns:
        `seq`, `card_id`, `trailing_count` and `period_count` for each row of `txns`.
    """
    activity = txns.select(
        "card_id", time_col, "seq", lit(1).cast("long").alias("txns")
    )
    if history is not None:
        activity = activity.unionByName(history, allowMissingColumns=True)
    is_shifted = col("is_echo")
    events = activity.withColumn(
        "is_echo", explode(array(lit(False), lit(True)))
    ).select(
        "card_id",
        (period_index(time_col, duration) + is_shifted.cast("int")).alias("period"),
        pmod(unix_millis(time_col), lit(to_millis(duration))).alias("offset"),
        "seq",
        "txns",
        (~is_shifted).alias("is_use"),
    )
    is_original = col("is_use")
    shifted_count = when(is_original, 0).otherwise(col("txns"))
    counted = running(
        events,
        CARD_PERIOD_KEYS,
        ("offset", "is_use", "seq"),
        uses=sum_of(when(is_original, col("txns"))),
        echoes=sum_of(shifted_count, WindowFrame.WHOLE),
        echoes_passed=sum_of(shifted_count),
    )
    return counted.filter(is_original & col("seq").isNotNull()).select(
        "seq",
        "card_id",
        (col("uses") + col("echoes") - col("echoes_passed"))
        .cast("int")
        .alias("trailing_count"),
        col("uses").cast("int").alias("period_count"),
    )
