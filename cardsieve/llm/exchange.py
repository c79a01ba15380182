"""Shuffle per-word or per-byte corpus entries without the overhead of one Spark row per entry.

Each task sorts its entries by destination shard and emits one row per shard, with each field packed into
a binary value. Spark shuffles the rows, and the receiving task reads the binary values as array views.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.llm.arrays import run_offsets

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]


def map_columns(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a function that yields name-to-column mappings, converting them to `schema`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def release_memory() -> None:
    """Release unused memory to the OS. A reused worker would otherwise retain the peak memory of each task type."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of `values`, delimited by `offsets`, into one binary value."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.tobytes())],
    )


def unpack_arrays(
    packed: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into its values and offsets. The inverse of `pack_arrays`."""
    _, offsets_buffer, data_buffer = packed.cast(pa.binary()).buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int32, len(packed) + 1, 4 * packed.offset
    ).astype(np.int64)
    offsets = (byte_offsets - byte_offsets[0]) // np.dtype(dtype).itemsize
    return np.frombuffer(data_buffer, dtype, offsets[-1], byte_offsets[0]), offsets


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into shards, so sorted hashes get sorted shard ids."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int32
    )


def shard_row_schema(dtype: np.dtype) -> str:
    """Return the DDL schema of the rows that `partition_entries` produces for a structured dtype."""
    return ", ".join(["shard int", *(f"{field} binary" for field in dtype.names)])


def partition_entries(entries: np.ndarray, shard_ids: np.ndarray) -> Columns:
    """Pack entries into one row per non-empty shard, preserving their order within each shard."""
    order = np.argsort(shard_ids, kind="stable")
    offsets = run_offsets(shard_ids[order])
    packed_fields = {
        field: pack_arrays(entries[field][order], offsets)
        for field in entries.dtype.names
    }
    return {"shard": shard_ids[order[offsets[:-1]]], **packed_fields}


def unpack_entries(batch: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Unpack a batch of rows produced by `partition_entries` into a structured array."""
    fields = {
        field: unpack_arrays(batch[field], dtype[field])[0] for field in dtype.names
    }
    entries = np.empty(len(fields[dtype.names[0]]), dtype)
    for field, values in fields.items():
        entries[field] = values
    return entries
