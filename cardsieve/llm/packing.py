"""Pack document pieces into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing.
Nearly full bins are final. Underfull bins from several groups are repacked at the next tree level, each as
a single item, until one group remains. Only lengths are shuffled, never tokens.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cardsieve.llm.scratch import Scratch, materialize

_PLACEMENT_SCHEMA = "bin long, offset long, fill long, is_open boolean"


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    fill_threshold: float = 0.98,
    group_size: int = 100_000,
    fan_in: int = 16,
) -> DataFrame:
    """Assign each piece to a sequence of at most `capacity` tokens, aiming to minimise the sequence count.

    Ties in length are broken by id, so the result is deterministic for a given set of rows.

    Args:
        pieces: one row per `doc_id` and `piece`, as returned by `tokenize_into_pieces`. The job fails unless
            every `length` is between 1 and `capacity`. Other columns are shuffled too, so drop large ones first.
        capacity: maximum sequence length in tokens.
        fill_threshold: fraction of the capacity at which a bin is considered final.
        group_size: approximate number of items packed per task.
        fan_in: number of groups whose underfull bins are repacked together.

    Returns:
        The pieces with `sequence_id` and `offset` (within the sequence), overwriting any columns of those names.
    """
    if fan_in < 2 or group_size < fan_in:
        raise ValueError(
            "at least two groups must be merged at a time, and a group must have room for them"
        )
    pack_fn = partial(
        _pack_group,
        capacity,
        math.ceil(capacity * fill_threshold),
        group_size // fan_in,
    )
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    with Scratch(pieces.sparkSession) as scratch:
        rows = scratch.table(rows)
        n_groups = max(1, math.ceil(rows.count() / group_size))
        items = rows.select(
            pmod(xxhash64("row.doc_id", "row.piece"), lit(n_groups)).alias("group"),
            col("row.length").cast("long").alias("size"),
            "row.doc_id",
            "row.piece",
            "row",
        )
        placements = _assign_bins(
            items, ["doc_id", "piece"], range(n_groups), fan_in, pack_fn, scratch
        )
        return materialize(
            placements.select("row.*", col("bin").alias("sequence_id"), "offset")
        )


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Build sequences by joining the `ids` from `tokenize_into_pieces` to the placements from `pack_pieces`.

    Returns one row per sequence: `sequence_id`, its `ids`, and the `doc_ids` and `offsets` of its pieces.
    """
    positions = placements.select("doc_id", "piece", "sequence_id", "offset")
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.select("doc_id", "piece", "ids")
        .join(positions, ["doc_id", "piece"])
        .groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_fit(sizes: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place each item, in order, in the fullest bin it fits. Return each item's bin id and offset."""
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    bins, offsets, n_bins = [], [], 0
    for size in sizes:
        idx = bisect_left(free_sizes, size)
        if idx == len(free_sizes):
            free_size = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            free_size = free_sizes[idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[idx]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - size]:
            insort(free_sizes, free_size - size)
        bins_by_free_size[free_size - size].append(bin_id)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _assign_bins(
    items: DataFrame,
    id_cols: list[str],
    groups: range,
    fan_in: int,
    pack_fn: Callable[..., pa.Table],
    scratch: Scratch,
) -> DataFrame:
    """Recursively assign a final `bin` and `offset` to one level's items, each with a `size` and one of `groups`."""

    def sort_and_pack(group: pa.Table) -> pa.Table:
        return pack_fn(
            group.sort_by(
                [("size", "descending"), *((column, "ascending") for column in id_cols)]
            )
        )

    packed = items.groupBy("group").applyInArrow(
        sort_and_pack, f"{items.schema.toDDL()}, {_PLACEMENT_SCHEMA}"
    )
    if len(groups) == 1:
        return packed
    packed = scratch.table(packed)
    parent_groups = range(groups.stop, groups.stop + math.ceil(len(groups) / fan_in))
    underfull_bins = packed.filter("is_open AND offset = 0").selectExpr(
        f"{parent_groups.start} + (group - {groups.start}) DIV {fan_in} AS group",
        "fill AS size",
        "bin AS item",
    )
    parent_placements = _assign_bins(
        underfull_bins, ["item"], parent_groups, fan_in, pack_fn, scratch
    )
    bin_mapping = parent_placements.selectExpr(
        "item AS bin", "bin AS outer_bin", "offset AS outer_offset"
    )
    return packed.join(bin_mapping, "bin", "left").select(
        *items.columns,
        coalesce("outer_bin", "bin").alias("bin"),
        (col("offset") + coalesce("outer_offset", lit(0))).alias("offset"),
    )


def _pack_group(
    capacity: int, full_from: int, most_open: int, items: pa.Table
) -> pa.Table:
    """Pack one group's items, presorted by descending size, and mark bins to repack at the next level as open.

    At most one bin per group is half empty, and every merge needs such a bin. Opening only the `most_open`
    emptiest bins therefore barely affects packing efficiency and keeps every group small enough for one task.
    """
    sizes = items["size"].fill_null(0).to_pylist()
    if sizes[0] > capacity or sizes[-1] < 1:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    bins, offsets = best_fit(sizes, capacity)
    fills = np.bincount(bins, sizes).astype(np.int64)
    is_open = fills < full_from
    is_open[np.argsort(fills, kind="stable")[most_open:]] = False
    global_ids = (items["group"][0].as_py() << 32) + bins
    for name, values in {
        "bin": global_ids,
        "offset": offsets,
        "fill": fills[bins],
        "is_open": is_open[bins],
    }.items():
        items = items.append_column(name, pa.array(values))
    return items
