"""Store documents in compressed blocks, and compute corpus-wide counts for each block's keys.

Joining every n-gram of a corpus to its count would shuffle one row per word twice. Instead, each block
pre-aggregates its keys and sends the partial counts to the shards that own them. Each shard sums them and
returns only the totals, in request order. This limits skew, since even a hot key reaches its shard
only once per block.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from cardsieve.llm.arrays import sizes_to_offsets, run_offsets
from cardsieve.llm.exchange import (
    Batches,
    Columns,
    map_columns,
    pack_arrays,
    assign_shards,
    unpack_arrays,
)

BLOCK_BYTES = 4 << 20

# Each total is encoded as one byte. This sentinel marks an overflow, whose full value is stored in a second array.
_LARGE_COUNT = 255

Totals = list[dict] | None


def slice_batches(batches: Batches, max_bytes: int, column: str = "text") -> Batches:
    """Split batches so that each slice's `column` values, excluding the last, total less than `max_bytes`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        offsets = run_offsets((np.cumsum(sizes) - sizes) // max_bytes)
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield batch.slice(start, end - start)


def chunk_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Yield chunks of consecutive items, ending each once its total size reaches `target_size`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def serialize_block(rows: pa.RecordBatch) -> bytes:
    """Serialize rows into a block payload, a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_block(payload: pa.Buffer) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def to_blocks(df: DataFrame) -> DataFrame:
    """Pack rows with a binary `text` into blocks without a shuffle. Returns a unique `block` id and its `payload`.

    Materialize the result before using it, so that the blocks are stable across passes.
    """

    def serialize_batches(batches: Batches) -> Iterator[Columns]:
        return (
            {"payload": [serialize_block(batch)]}
            for batch in slice_batches(batches, BLOCK_BYTES)
        )

    return map_columns(df, serialize_batches, "payload binary").select(
        monotonically_increasing_id().alias("block"), "payload"
    )


def map_blocks(
    blocks: DataFrame, func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Apply `func` to each block's rows, passing any extra columns of the block as keyword arguments.

    Returns `block` and the columns of `schema`.
    """
    extra_cols = [name for name in blocks.columns if name not in ("block", "payload")]

    def map_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = _deserialize_block(batch["payload"][i].as_buffer())
                columns = func(
                    rows, **{name: batch[name][i].as_py() for name in extra_cols}
                )
                n_rows = len(next(iter(columns.values())))
                yield {"block": np.full(n_rows, batch["block"][i].as_py()), **columns}

    return map_columns(blocks, map_partition, f"block long, {schema}")


def aggregate_corpus_counts(
    blocks: DataFrame,
    count_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    n_shards: int,
    key_type: type = np.uint64,
) -> DataFrame:
    """Sum counts across all blocks, and return the corpus-wide totals for each block's keys.

    Args:
        blocks: materialized blocks.
        count_fn: returns the sorted distinct 64-bit hashes of a block's rows, and a count for each.
        n_shards: the number of aggregation tasks.
        key_type: the dtype of the keys within a shard. `np.uint32` halves the shuffle size, but merges
            the counts of the few keys that collide on both shard and lower 32 bits.

    Returns:
        `block` and `totals`, which `read_totals` decodes. Blocks without keys are omitted.
    """

    def shard_partial_counts(rows: pa.RecordBatch) -> Columns:
        keys, counts = count_fn(rows)
        shard_ids = assign_shards(keys, n_shards)
        offsets = run_offsets(shard_ids)
        return {
            "shard": shard_ids[offsets[:-1]],
            "keys": pack_arrays(keys.astype(key_type), offsets),
            "counts": pack_arrays(counts.astype(np.uint32), offsets),
        }

    def sum_partial_counts(batches: Batches) -> Iterator[Columns]:
        if buffered := list(batches):
            combined = pa.concat_batches(buffered)
            buffered.clear()
            keys, offsets = unpack_arrays(combined["keys"], key_type)
            key_ids = np.unique_inverse(keys).inverse_indices
            totals = np.bincount(
                key_ids, unpack_arrays(combined["counts"], np.uint32)[0]
            ).astype(np.int64)[key_ids]
            yield {
                "block": combined["block"],
                "shard": combined["shard"],
                "small": pack_arrays(
                    np.minimum(totals, _LARGE_COUNT).astype(np.uint8), offsets
                ),
                "large": pack_arrays(
                    totals[totals >= _LARGE_COUNT],
                    sizes_to_offsets(totals >= _LARGE_COUNT)[offsets],
                ),
            }

    partials = map_blocks(
        blocks, shard_partial_counts, "shard int, keys binary, counts binary"
    ).repartitionById(n_shards, "shard")
    shard_totals = map_columns(
        partials,
        sum_partial_counts,
        "block long, shard int, small binary, large binary",
    )
    by_shard = sort_array(collect_list(struct("shard", "small", "large")))
    return shard_totals.groupBy("block").agg(by_shard.alias("totals"))


def read_totals(shard_totals: Totals) -> np.ndarray:
    """Decode a block's totals from `aggregate_corpus_counts`, in key order."""
    small, large = (
        b"".join(shard[field] for shard in shard_totals or ())
        for field in ("small", "large")
    )
    totals = np.frombuffer(small, np.uint8).astype(np.int64)
    totals[totals == _LARGE_COUNT] = np.frombuffer(large, np.int64)
    return totals
