"""Read corpus documents and deduplicate them by id."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit

from cardsieve.sources.tables import ensure_parallelism, table_path

SHARD_BYTES_SETTING = "spark.cardsieve.llm.shardBytes"
DEFAULT_SHARD_BYTES = 16 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, partitioned and batched for expensive per-document processing."""
    return with_small_arrow_batches(read_corpus_table(spark, data_dir, "documents"))


def with_small_arrow_batches(docs: DataFrame, batch_bytes: int = 8 << 20) -> DataFrame:
    """Partition `docs` across all cores, and set the session's Arrow batch limit to `batch_bytes` if it is unset.

    Several copies of a batch are held off-heap, so Spark's default would use hundreds of MB per core.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_SETTING, batch_bytes)
    return ensure_parallelism(docs)


def to_utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


@dataclass(frozen=True)
class Corpus:
    """Documents keyed by a unique id.

    Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the
    greatest text in byte order.

    Attributes:
        texts: the unique `doc_id`, and `text` as UTF-8 bytes, never null.
        n_bytes: the total size of the texts, which operators use to size their shuffles.
    """

    texts: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Build a corpus from `docs` and compute its size. Texts are shuffled only if there are duplicate ids."""
        texts = docs.filter(col("doc_id").isNotNull()).select(
            col("doc_id").cast("long"), to_utf8().alias("text")
        )
        id_stats = texts.groupBy("doc_id").agg(
            count("*").alias("rows"), F.max(length("text")).alias("size")
        )
        max_rows_per_id, n_bytes = id_stats.agg(F.max("rows"), F.sum("size")).first()
        if (max_rows_per_id or 0) > 1:
            texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
        return cls(texts, n_bytes or 0)

    @property
    def shards(self) -> int:
        """The number of shards for data derived from the texts, chosen so that each fits in a task's memory."""
        spark = self.texts.sparkSession
        shard_bytes = int(spark.conf.get(SHARD_BYTES_SETTING, str(DEFAULT_SHARD_BYTES)))
        return max(
            spark.sparkContext.defaultParallelism, math.ceil(self.n_bytes / shard_bytes)
        )
