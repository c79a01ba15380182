"""Skew-aware running aggregates over ordered groups.

A standard window sorts each group in one task, which becomes a straggler when one shared card has a
third of the rows. Here a hot group is range-partitioned into buckets (see `skew`). Each bucket gets its
own window, and the result is merged with the aggregate of the other buckets, broadcast as one row per
bucket. When no group is hot, the plan is a single standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lag,
    last,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from cardsieve.functions.money import to_arithmetic_operand
from cardsieve.operators.skew import (
    GROUP,
    PIECE,
    find_split_points,
    join_group_metadata,
)
from cardsieve.sources.storage import materialize


class WindowFrame(Enum):
    """Window frame bounds, relative to the current row."""

    SO_FAR = (Window.unboundedPreceding, Window.currentRow)
    BEFORE = (Window.unboundedPreceding, -1)
    WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate that can be computed per bucket and then merged. Nulls are ignored.

    Attributes:
        value: the expression to aggregate.
        frame: the window frame.
        fold: the aggregate function for sorted values.
        fold_unsorted: the equivalent function for unsorted values, given their sort keys.
        merge: combines the partial aggregate of the other buckets with that of the current bucket.
    """

    value: Column
    frame: WindowFrame
    fold: Callable[[Column], Column]
    fold_unsorted: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_of(value: Column, frame: WindowFrame = WindowFrame.SO_FAR) -> WindowAggregate:
    """Build an aggregate for the sum of `value`, which is null if the frame has no non-null values."""
    return WindowAggregate(
        value,
        frame,
        F.sum,
        lambda v, _: F.sum(v),
        lambda other, current: coalesce(other + current, current, other),
    )


def row_count(frame: WindowFrame = WindowFrame.SO_FAR) -> WindowAggregate:
    """Build an aggregate for the row count. With the default frame, this is the 1-based row number."""
    return sum_of(lit(1), frame)


def max_of(value: Column, frame: WindowFrame = WindowFrame.SO_FAR) -> WindowAggregate:
    """Build an aggregate for the maximum of `value`."""
    return WindowAggregate(value, frame, F.max, lambda v, _: F.max(v), greatest)


def min_of(value: Column, frame: WindowFrame = WindowFrame.SO_FAR) -> WindowAggregate:
    """Build an aggregate for the minimum of `value`."""
    return WindowAggregate(value, frame, F.min, lambda v, _: F.min(v), least)


def previous(value: Column) -> WindowAggregate:
    """Build an aggregate for the last non-null `value` before the current row."""
    return WindowAggregate(
        value,
        WindowFrame.BEFORE,
        lambda v: last(v, ignorenulls=True),
        lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        lambda other, current: coalesce(current, other),
    )


class SkewAwareWindow:
    """A window that detects hot groups once and splits them into buckets when computing aggregates.

    Args:
        df: the DataFrame to sample for skew. `running` accepts any input with the same columns, so pass
            the cheapest DataFrame with the same distribution, or None if no group can be hot.
        keys: the columns to partition by.
        order: the columns to sort by, ascending with nulls first. Rows that tie on all of
            them stay in one bucket and are processed in arbitrary order.
        where: if given, only matching rows are aggregated. Other rows are kept, with null aggregates.
        distinct: whether to deduplicate rows on the `keys` and `order` columns.
    """

    def __init__(
        self,
        df: DataFrame | None,
        keys: Sequence[str],
        order: Sequence[str],
        where: Column | None = None,
        distinct: bool = False,
    ):
        self._keys = list(keys)
        self._order = list(order)
        self._member = lit(True) if where is None else where
        self._distinct = distinct
        self._cuts = (
            None
            if df is None
            else find_split_points(df.filter(self._member), keys, order)
        )

    def settled(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive input to `running` if hot groups would cause it to be computed twice."""
        return df if self._cuts is None else materialize(df)

    def running(self, df: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column per aggregate. `df` must be deterministic, as hot groups are read twice."""
        bucketed = (
            df.withColumn(PIECE, lit(0)) if self._cuts is None else self._cuts.place(df)
        )
        # Excluded rows often share a key, such as a null card, so salt them to avoid skew.
        salt = -1 - pmod(F.hash(*self._order), lit(1 << 30))
        bucket_window = Window.partitionBy(*self._keys, PIECE).orderBy(*self._order)
        bucket_aggs = {
            f"_own_{name}": agg.fold(agg.value).over(
                bucket_window.rowsBetween(*agg.frame.value)
            )
            for name, agg in aggregates.items()
        }
        bucketed = bucketed.withColumn(
            PIECE, when(self._member, col(PIECE)).otherwise(salt)
        )
        if self._distinct:
            sort_key = struct(*self._order)
            is_duplicate = sort_key.eqNullSafe(lag(sort_key).over(bucket_window))
            bucketed = bucketed.withColumn("_is_copy", is_duplicate).filter(
                "NOT _is_copy"
            )
        result = bucketed.withColumns(bucket_aggs)
        values = {name: col(f"_own_{name}") for name in aggregates}
        if self._cuts is not None:
            result = join_group_metadata(
                result, [*self._keys, PIECE], self._other_pieces(df, aggregates)
            )
            values = {
                name: _merged(agg, result, f"_other_{name}", f"_own_{name}")
                for name, agg in aggregates.items()
            }
        new_columns = [name for name in aggregates if name not in df.columns]
        return result.withColumns(
            {name: when(self._member, value) for name, value in values.items()}
        ).select(*df.columns, *new_columns)

    def _other_pieces(
        self, df: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        """For each bucket of a hot group, compute each aggregate over the other buckets in its frame."""
        sort_key = struct(*self._order)
        hot_rows = self._cuts.place_hot_rows(df.filter(self._member))
        if self._distinct:
            hot_rows = hot_rows.dropDuplicates([*self._keys, PIECE, *self._order])
        bucket_totals = hot_rows.groupBy(*self._keys, PIECE).agg(
            *(
                agg.fold_unsorted(agg.value, sort_key).alias(f"_total_{name}")
                for name, agg in aggregates.items()
            )
        )
        group_window = Window.partitionBy(*self._keys).rowsBetween(
            *WindowFrame.BEFORE.value
        )
        preceding = group_window.orderBy(PIECE)
        following = group_window.orderBy(desc(PIECE))
        window_exprs = {}
        for name, agg in aggregates.items():
            agg_expr = agg.fold(col(f"_total_{name}"))
            window_exprs[f"_other_{name}"] = agg_expr.over(preceding)
            if agg.frame is WindowFrame.WHOLE:
                window_exprs[f"_later_{name}"] = agg_expr.over(following)
        result = bucket_totals.withColumns(window_exprs)
        for name, agg in aggregates.items():
            if agg.frame is WindowFrame.WHOLE:
                combined = _merged(agg, result, f"_other_{name}", f"_later_{name}")
                result = result.withColumn(f"_other_{name}", combined)
        return result.select(
            struct(*self._keys, PIECE).alias(GROUP),
            *(f"_other_{name}" for name in aggregates),
        )


def _merged(
    agg: WindowAggregate, df: DataFrame, left_col: str, right_col: str
) -> Column:
    return agg.merge(
        to_arithmetic_operand(df, left_col), to_arithmetic_operand(df, right_col)
    )


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    where: Column | None = None,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per aggregate, partitioned by `keys` and sorted by `order`. See `SkewAwareWindow`."""
    return SkewAwareWindow(df, keys, order, where).running(df, **aggregates)
