"""Test Kafka topic I/O using a fake connector that writes messages to files."""

import json
import pickle
import uuid
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from cardsieve.schemas import RECORD_SCHEMA
from cardsieve.sources.topics import (
    FileTopicStore,
    KafkaTopicStore,
    from_kafka,
    open_topic_store,
)
from cardsieve.streaming.runner import Run
from cardsieve.streaming.screening import Screening
from tests.support import as_record, at, collect_dicts, make_record, make_txn

SOURCE_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def make_fake_connector(messages: list[tuple], output_dir: Path) -> type[DataSource]:
    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(messages[start["next"] :]), {"next": len(messages)}

        def readBetweenOffsets(self, start, end):
            return iter(messages[start["next"] : end["next"]])

    class Writer(DataSourceWriter):
        def write(self, rows):
            (output_dir / uuid.uuid4().hex).write_bytes(
                pickle.dumps([row.asDict(recursive=True) for row in rows])
            )
            return WriterCommitMessage()

    class Connector(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return SOURCE_SCHEMA

        def simpleStreamReader(self, schema):
            return Reader()

        def writer(self, schema, overwrite):
            return Writer()

    return Connector


def test_uri_scheme_selects_kafka_or_file_topic_store(spark):
    assert open_topic_store(spark, "hdfs:///topics") == FileTopicStore(
        spark, "hdfs:///topics"
    )
    kafka_store = open_topic_store(
        spark, "kafka://one:9092,two:9092", {"maxOffsetsPerTrigger": "5"}
    )
    assert kafka_store.reader_options("cc-trans") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "cc-trans",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }


def test_from_kafka_converts_messages_to_record_schema(spark):
    records_df = from_kafka(
        spark.createDataFrame(
            [(b"k", b"{}", "cc-trans", 2, 70, at("10:00"))], SOURCE_SCHEMA
        )
    )
    assert records_df.schema == RECORD_SCHEMA
    assert collect_dicts(records_df) == [
        make_record(70, "{}", partition_id=2, msg_key=b"k")
    ]


def test_stage_one_routes_each_record_to_its_topic_and_partition(spark, tmp_path):
    payloads = [
        as_record(make_txn(0, "a"))["payload"],
        as_record(make_txn(1, country="Afghanistan"))["payload"],
        b"[]",
    ]
    messages = [
        (b"key", payload, "cc-trans", 2, offset, at("10:00"))
        for offset, payload in enumerate(payloads)
    ]
    output_dir = tmp_path / "sent"
    output_dir.mkdir()
    spark.dataSource.register(make_fake_connector(messages, output_dir))
    topic_store = KafkaTopicStore(spark, "unused:9092", connector="stand_in")
    run_config = Run(f"{tmp_path}/checkpoint")
    Screening(shards=12).start_stage_one(
        topic_store.stream("cc-trans"), topic_store, run_config
    ).awaitTermination()

    written_rows = sorted(
        (
            row
            for path in output_dir.iterdir()
            for row in pickle.loads(path.read_bytes())
        ),
        key=str,
    )
    assert [(row["topic"], row["partition"], row["key"]) for row in written_rows] == [
        ("by-cc-trans", 1, b"key"),
        ("illegal-trans", None, b"key"),
        ("quarantine", None, b"key"),
    ]
    assert [json.loads(row["value"]) for row in written_rows] == [
        json.loads(payload) for payload in payloads
    ]
    headers = {header["key"]: header["value"] for header in written_rows[2]["headers"]}
    assert headers == {"source": b"cc-trans-2[2]", "reason": b"malformed"}
