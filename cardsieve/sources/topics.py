"""Kafka-backed and file-backed stores for topics of raw records.

Both stores are read with `schemas.RECORD_SCHEMA`. Output records have three additional columns:
`route`, the target topic; `reason`, the verdict or quarantine reason; and optionally `shard`, the
target partition. Their `topic`, `partition_id` and `msg_offset` still identify the input record,
so every output can be traced to its source. The file-backed store also preserves any extra columns.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    lit,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.types import DataType, IntegerType, StringType, StructType

from cardsieve.schemas import RECORD_SCHEMA, schema_of
from cardsieve.sources.batch_log import BatchLog
from cardsieve.sources.storage import Folder

KAFKA_SCHEME = "kafka://"

_NULL_SHARD_PARTITION = "shard=__HIVE_DEFAULT_PARTITION__"

ROUTED_RECORD_SCHEMA = StructType(
    RECORD_SCHEMA.fields + schema_of(reason=StringType(), shard=IntegerType()).fields
)


class TopicStore(Protocol):
    """Interface for reading and writing topics."""

    def read(self, topic: str) -> DataFrame:
        """Read the topic's current records as a batch."""

    def stream(self, topic: str) -> DataFrame:
        """Stream the topic from its earliest record."""

    def append(self, records: DataFrame, label: str) -> None:
        """Write one batch of records, each to the topic named by its `route`."""

    def partition_count(self, topic: str) -> int | None:
        """Return the topic's partition count, or None if it is unknown."""


@dataclass(frozen=True)
class FileTopicStore:
    """Stores each topic as a `BatchLog` in a subdirectory of `root`. Every batch is written exactly once.

    If set, `batch_bytes` limits the total size of the files read per micro-batch.
    """

    spark: SparkSession
    root: str
    batch_bytes: int | None = None

    def read(self, topic: str, **extra_columns: DataType) -> DataFrame:
        return self.log(topic).read(
            StructType(ROUTED_RECORD_SCHEMA.fields + schema_of(**extra_columns).fields)
        )

    def stream(self, topic: str) -> DataFrame:
        return self.log(topic).stream(RECORD_SCHEMA, self.batch_bytes)

    def stream_shared(self, topic: str) -> DataFrame:
        """Stream a topic that other producers also write to.

        Adds `held_in`, the record's partition in this topic, and `source`: "new" if this store appended
        the record with a shard, or "existing" if another producer wrote it.
        """
        shard = regexp_extract(
            "_metadata.file_path", r"/shard=(\d+)/[^/]+$", 1
        ).try_cast("int")
        source = when(shard.isNull(), "existing").otherwise("new")
        return self.stream(topic).withColumns(
            {"held_in": coalesce(shard, "partition_id"), "source": source}
        )

    def partition_count(self, topic: str) -> int | None:
        """Infer the partition count from other producers' records, as those appended here keep their source partition."""
        folder = Folder(self.spark, f"{self.root}/{topic}")
        if not folder.exists():
            return None
        records = (
            self.spark.read.schema(ROUTED_RECORD_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(folder.path)
        )
        return infer_partition_count(records.filter(col("reason").isNull()))

    def append(self, records: DataFrame, label: str) -> None:
        partition_cols = [
            column for column in ("route", "shard") if column in records.columns
        ]
        with Folder(self.spark, self.root).draft() as staging_dir:
            records.write.partitionBy(*partition_cols).parquet(staging_dir.path)
            for name in staging_dir.names("route=*"):
                # Keep a flat layout for unsharded topics, regardless of which job writes to them.
                batch_dir = staging_dir / name
                if batch_dir.names("shard=*") == [_NULL_SHARD_PARTITION]:
                    batch_dir /= _NULL_SHARD_PARTITION
                batch_dir.publish_as(self.log(name.removeprefix("route=")).batch(label))

    def log(self, topic: str) -> BatchLog:
        """Return the topic's batch log."""
        return BatchLog(self.spark, f"{self.root}/{topic}")


@dataclass(frozen=True)
class KafkaTopicStore:
    """Stores topics in Kafka. Requires Spark's Kafka connector on the classpath.

    Writes are at-least-once. The `source` and `reason` headers identify duplicates caused by a
    retry after a failure. `options` are passed to the `connector` unchanged.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def read(self, topic: str) -> DataFrame:
        return from_kafka(
            self.spark.read.format(self.connector)
            .options(**self.reader_options(topic))
            .load()
        )

    def stream(self, topic: str) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format(self.connector)
            .options(**self.reader_options(topic))
            .load()
        )

    def append(self, records: DataFrame, label: str) -> None:
        to_kafka(records).write.format(self.connector).options(
            **self.client_options()
        ).mode("append").save()

    def partition_count(self, topic: str) -> int | None:
        """Return None, because Spark's connector does not expose the partition count."""
        return None

    def client_options(self) -> dict[str, str]:
        """Return the connector options shared by readers and writers."""
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def reader_options(self, topic: str) -> dict[str, str]:
        """Return the connector options for reading a topic."""
        return {
            "subscribe": topic,
            "startingOffsets": "earliest",
            **self.client_options(),
        }


def open_topic_store(
    spark: SparkSession,
    address: str,
    kafka_options: Mapping[str, str] | None = None,
    batch_bytes: int | None = None,
) -> TopicStore:
    """Return a Kafka store for `kafka://host:port[,host:port...]`, or a file store for any other address."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaTopicStore(
            spark, address.removeprefix(KAFKA_SCHEME), kafka_options or {}
        )
    return FileTopicStore(spark, address, batch_bytes)


def infer_partition_count(records: DataFrame) -> int | None:
    """Infer a topic's partition count as the highest partition ID plus one. Return None if there are no records."""
    return records.agg(F.max("partition_id") + 1).first()[0]


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the record schema, using the message timestamp as the arrival time."""
    return messages.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("partition_id"),
        "topic",
        col("timestamp").alias("ingest_ts"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert routed records to the Kafka sink schema. Without a shard, Kafka assigns the partition."""
    headers = {
        "source": format_string("%s-%d[%d]", "topic", "partition_id", "msg_offset"),
        "reason": col("reason"),
    }
    shard = col("shard") if "shard" in records.columns else lit(None).cast("int")
    return records.select(
        col("route").alias("topic"),
        shard.alias("partition"),
        col("msg_key").alias("key"),
        col("payload").alias("value"),
        array(
            *(
                struct(lit(key).alias("key"), value.cast("binary").alias("value"))
                for key, value in headers.items()
            )
        ).alias("headers"),
    )
