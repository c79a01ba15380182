"""Deterministic, size-bounded sampling for fitting a model on a single machine."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, length, xxhash64


def bounded_sample(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Sample up to `max_rows` rows with distinct binary `text` values totalling at most `max_bytes`.

    Texts are selected in hash order, and any that exceed the remaining budget are skipped, not truncated.
    The sample depends only on the texts, and selecting it shuffles only their hashes and lengths.
    """
    hashed = df.withColumn("hash", xxhash64("text"))
    sizes = (
        hashed.groupBy("hash")
        .agg(F.max(length("text")))
        .orderBy("hash")
        .limit(max_rows)
        .collect()
    )
    selected_hashes, remaining_bytes = [], max_bytes
    for text_hash, size in sizes:
        if size <= remaining_bytes:
            selected_hashes.append(text_hash)
            remaining_bytes -= size
    sample_keys = df.sparkSession.createDataFrame(
        pa.table({"hash": pa.array(selected_hashes, pa.int64())})
    )
    sample = hashed.join(broadcast(sample_keys), "hash", "left_semi").dropDuplicates(
        ["hash"]
    )
    return sample.toArrow().sort_by("hash").drop_columns("hash")
