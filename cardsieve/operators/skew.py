"""Detect skewed groups that are too large for one task and split them into buckets.

A *bucket* (`piece` in column and config names) is a quarter of an average shuffle partition, and a
group is *hot* when it would fill more than two. Regardless of input size, there are only a few
buckets per shuffle partition, so their metadata is small enough to broadcast. Sizes are estimated
from a sample. The estimates affect only how work is distributed, never which rows are processed or
the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardsieve.functions.barrier import optimization_barrier

MIN_PIECE_ROWS_SETTING = "spark.cardsieve.minPieceRows"
DEFAULT_MIN_PIECE_ROWS = 20_000

GROUP = "_group"
PIECE = "_piece"

_PIECES_PER_PARTITION = 4
_SAMPLES_PER_PIECE = 32
_HOT_SAMPLES = 2 * _SAMPLES_PER_PIECE
_SEED = 1


@dataclass(frozen=True)
class SplitPoints:
    """Range boundaries that split each hot group into contiguous buckets of roughly equal size.

    Attributes:
        keys: the grouping columns.
        order: the columns that order rows within a group.
        table: one row per hot group, with its sorted split points in `_cuts`.
        most_cuts: the maximum number of split points in any group.
        hashes: the `xxhash64` of each hot group's keys.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    table: DataFrame
    most_cuts: int
    hashes: tuple[int, ...]

    def place(self, df: DataFrame) -> DataFrame:
        """Add the bucket index `_piece`: the number of split points at or before the row, null outside hot groups."""
        return self._search(join_group_metadata(df, self.keys, self.table))

    def place_hot_rows(self, df: DataFrame) -> DataFrame:
        """Assign buckets as in `place`, returning only the rows in hot groups."""
        # Unlike the join, a filter on the keys is pushed down below earlier windows, so they shuffle less data.
        candidates_df = df.filter(xxhash64(struct(*self.keys)).isin(*self.hashes))
        return self._search(
            join_group_metadata(candidates_df, self.keys, self.table, "inner")
        )

    def _search(self, joined_df: DataFrame) -> DataFrame:
        split_points = col("_cuts")
        bucket = col(PIECE)
        bucketed_df = joined_df.withColumn(PIECE, when(split_points.isNotNull(), 0))
        # Unroll the binary search into one projection per bit to keep it within Spark codegen.
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate_bucket = bucket + (1 << bit)
            at_or_after_split = get(split_points, candidate_bucket - 1) <= struct(
                *self.order
            )
            bucketed_df = bucketed_df.withColumn(
                PIECE, when(at_or_after_split, candidate_bucket).otherwise(bucket)
            )
        return bucketed_df.drop("_cuts").withColumn(PIECE, optimization_barrier(bucket))


def find_split_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SplitPoints | None:
    """Return split points on the `order` columns for each hot group in `df`, or None if no group is hot."""
    sample_df = _sample_if_skewed(df.select(*keys, *order), keys)
    if sample_df is None:
        return None
    window = Window.partitionBy(GROUP)
    rank, size = col("rank"), col("size")
    splits_df = (
        sample_df.select(struct(*keys).alias(GROUP), struct(*order).alias("position"))
        .withColumns(
            {
                "rank": row_number().over(window.orderBy("position")),
                "size": count("*").over(window),
            }
        )
        .filter((size > _HOT_SAMPLES) & (rank % _SAMPLES_PER_PIECE == 0))
        .groupBy(GROUP)
        .agg(sort_array(collect_list("position")).alias("_cuts"))
    )
    # Collect once so that every task and retry sees the same split points.
    splits = splits_df.withColumn("hash", xxhash64(GROUP)).toArrow()
    stride = _get_bucket_merge_factor(
        df.sparkSession, sum(pc.list_value_length(splits["_cuts"]).to_pylist())
    )
    if stride > 1:
        splits = splits.set_column(
            1, "_cuts", pc.list_slice(splits["_cuts"], stride - 1, step=stride)
        )
        splits = splits.filter(pc.greater(pc.list_value_length(splits["_cuts"]), 0))
    if not splits.num_rows:
        return None
    return SplitPoints(
        tuple(keys),
        tuple(order),
        table=df.sparkSession.createDataFrame(
            splits.drop_columns("hash"), splits_df.schema
        ),
        most_cuts=pc.max(pc.list_value_length(splits["_cuts"])).as_py(),
        hashes=tuple(splits["hash"].to_pylist()),
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return one row per hot key with its bucket count in `_pieces`, or None if no key is hot."""
    sample_df = _sample_if_skewed(df.select(*keys), keys)
    if sample_df is None:
        return None
    hot_keys_df = (
        sample_df.groupBy(struct(*keys).alias(GROUP))
        .count()
        .filter(col("count") > _HOT_SAMPLES)
        .select(
            GROUP,
            F.ceil(col("count") / _SAMPLES_PER_PIECE).cast("int").alias("_pieces"),
        )
    )
    # Collect once so that both sides of a join and every retry see the same hot keys.
    hot_keys = hot_keys_df.toArrow()
    stride = _get_bucket_merge_factor(
        df.sparkSession, sum(hot_keys["_pieces"].to_pylist())
    )
    hot_keys = hot_keys.set_column(
        1, "_pieces", pc.divide(hot_keys["_pieces"], stride)
    ).filter(pc.field("_pieces") > 0)
    return (
        df.sparkSession.createDataFrame(hot_keys, hot_keys_df.schema)
        if hot_keys.num_rows
        else None
    )


def may_be_hot(spark: SparkSession, group_rows: int, all_rows: int) -> bool:
    """Return whether a group of at most `group_rows` rows could exceed the skew threshold."""
    return group_rows > 2 * max(
        min_piece_rows(spark), all_rows / _get_max_buckets(spark)
    )


def min_piece_rows(spark: SparkSession) -> int:
    """Return the minimum rows per bucket, below which splitting is not worth the overhead."""
    return int(spark.conf.get(MIN_PIECE_ROWS_SETTING, str(DEFAULT_MIN_PIECE_ROWS)))


def join_group_metadata(
    df: DataFrame, keys: Sequence[str], metadata_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Broadcast-join metadata about hot groups or their buckets onto `df`. The join is null-safe."""
    return df.join(broadcast(metadata_df), struct(*keys) == col(GROUP), how).drop(GROUP)


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a lookup table of any size with one row per key, salting hot keys.

    `spread` is the column of `df` hashed to compute the salt, and should distinguish rows that
    share a join key. `how` is "inner", "left", "left_semi" or "left_anti".
    """
    return salted_join(df, lookup_df, keys, find_hot_keys(df, keys), spread, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame | None,
    spread: str,
    how: str = "inner",
) -> DataFrame:
    """Join as in `skew_aware_join` using precomputed hot keys, for callers that join `df` repeatedly."""
    if hot_keys_df is None:
        return df.join(lookup_df, list(keys), how)
    num_buckets = coalesce("_pieces", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_group_metadata(input_df, keys, hot_keys_df)
            .withColumn("_salt", salt)
            .drop("_pieces")
        )

    salted_df = add_salt(df, pmod(xxhash64(spread), num_buckets).cast("int"))
    replicated_lookup_df = add_salt(
        lookup_df, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_lookup_df, [*keys, "_salt"], how).drop("_salt")


def _get_max_buckets(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return _PIECES_PER_PARTITION * int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )


def _get_bucket_merge_factor(spark: SparkSession, pieces: int) -> int:
    """Return how many buckets to merge into one to keep the broadcast metadata within its size limit.

    The factor is 1 unless the input grew between the two sampling passes.
    """
    return max(1, ceil(pieces / (3 * _get_max_buckets(spark))))


def _sample_if_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return a sample with a fixed number of rows per bucket, or None if an initial sample finds no hot keys."""
    spark = df.sparkSession
    fraction = min(1.0, _SAMPLES_PER_PIECE / min_piece_rows(spark))
    key_counts_df = df.sample(fraction, _SEED).groupBy(*keys).count()
    sample_size, max_key_count = key_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    if sample_size is None:
        return None
    downsample_ratio = min(
        1.0, _SAMPLES_PER_PIECE * _get_max_buckets(spark) / sample_size
    )
    return (
        df.sample(fraction * downsample_ratio, _SEED)
        if max_key_count * downsample_ratio > _HOT_SAMPLES
        else None
    )
