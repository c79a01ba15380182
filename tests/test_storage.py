import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import LongType, StringType

from cardsieve.schemas import TRANSACTION_SCHEMA, SchemaMismatch, schema_of
from cardsieve.sources.batch_log import BatchLog
from cardsieve.sources.keyed_table import KeyedTable
from cardsieve.sources.replay import replayed
from cardsieve.sources.storage import CHECKPOINT_SETTING, scratch_path
from cardsieve.sources.tables import stream_files
from cardsieve.streaming import runner
from tests.support import (
    MILLISECOND,
    at,
    epoch_millis,
    frame,
    collect_sorted_tuples,
    make_txn,
    write_rows,
)

COUNTS_SCHEMA = schema_of(key=StringType(), n=LongType())


def list_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    log.append(spark.range(3), "one")
    original_files = list_files(tmp_path)
    log.append(spark.range(3), "one")
    assert list_files(tmp_path) == original_files
    assert collect_sorted_tuples(log.read()) == [(0,), (1,), (2,)]


def test_failed_batch_commits_no_rows(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    df = spark.range(100)
    with pytest.raises(PySparkException):
        log.append(df.filter(assert_true(col("id") < 99).isNull()), "one")
    assert log.labels() == []
    assert log.read(df.schema).count() == 0


def test_keyed_table_preserves_upserts_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], compact_every=3)
    expected = {}
    assert collect_sorted_tuples(table.read()) == []
    for load_id, updates in enumerate(
        [{"a": 1, "b": 2}, {"b": 3, "c": 4}, {}, {"a": 5}, {"d": 6, "a": 7}]
    ):
        table.upsert(
            spark.createDataFrame(updates.items(), COUNTS_SCHEMA), f"load-{load_id}"
        )
        expected |= updates
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
    assert len(table.superseded()) == 3
    assert not any(
        superseded in path
        for path in table.read().inputFiles()
        for superseded in table.superseded()
    )


def test_keyed_table_aggregates_each_load_exactly_once(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        ["key"],
        combine={"n": F.sum},
        compact_every=2,
    )
    loads = {
        "x": [("a", 1), ("a", 2), ("b", 4)],
        "y": [("a", 8)],
        "z": [("c", 16)],
        "full-x": [("a", 32)],
    }
    for load_id in ("x", "y", "x", "z", "y", "full-x"):
        table.upsert(spark.createDataFrame(loads[load_id], COUNTS_SCHEMA), load_id)
    assert collect_sorted_tuples(table.read()) == [("a", 43), ("b", 4), ("c", 16)]
    assert table.loads() == list(loads)


def test_keyed_table_rejects_invalid_schema_or_load_id(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    with pytest.raises(SchemaMismatch):
        table.upsert(spark.range(1), "x")
    with pytest.raises(ValueError, match="folder"):
        table.upsert(table.read(), "../x")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert scratch_path(spark, "x").startswith(spark.conf.get(CHECKPOINT_SETTING))
    assert scratch_path(spark, "x") != scratch_path(spark, "x")


def test_scratch_path_falls_back_to_local_dir_only_in_local_mode():
    def make_unconfigured_session(master: str) -> SimpleNamespace:
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(
        scratch_path(make_unconfigured_session("local[2]"), "x")
    ).parent.is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(make_unconfigured_session("yarn"), "x")


def test_replay_delivers_every_row_once_in_arrival_order(spark, tmp_path):
    txns_df = frame(
        spark,
        [
            make_txn(seq, time=time)
            for seq, time in enumerate(["12:00", "10:00", "11:00", "11:00"])
        ],
    )
    run_config = runner.Run(str(tmp_path))
    batches = []
    with replayed(
        txns_df,
        boundaries=[epoch_millis(at(time)) for time in ("11:00", "11:30", "11:45")],
    ) as replay:
        for batch_id in replay.deliveries:
            replay.deliver(batch_id)
            runner.start(
                replay.stream,
                lambda batch_df, _: batches.append(
                    collect_sorted_tuples(batch_df, "seq")
                ),
                run_config,
            ).awaitTermination()
    assert batches == [[(1,)], [(2,), (3,)], [], [(0,)]]


def test_replay_supports_twenty_thousand_boundaries(spark, tmp_path):
    start = at("10:00")
    input_log = BatchLog(spark, str(tmp_path))
    txns_df = frame(
        spark,
        [
            make_txn(seq, time=start + seq * MILLISECOND)
            for seq in (-1, 0, 12_344, 30_000)
        ],
    )
    with replayed(
        txns_df,
        boundaries=range(epoch_millis(start), epoch_millis(start) + 20_000),
        into=input_log,
    ) as replay:
        for batch_id, seq in {0: -1, 1: 0, 12_345: 12_344, 20_000: 30_000}.items():
            replay.deliver(batch_id)
            assert collect_sorted_tuples(
                input_log.read_batch(str(batch_id), txns_df.schema), "seq"
            ) == [(seq,)]


def test_stream_files_reads_oldest_first_in_size_limited_batches(spark, tmp_path):
    for age, name in enumerate("badce"):
        path = write_rows(tmp_path / "in" / f"{name}.parquet", [make_txn(age)])
        os.utime(path, (1_700_000_000 - age,) * 2)
    stream_df = stream_files(
        spark, f"{tmp_path}/in", TRANSACTION_SCHEMA, 2 * os.path.getsize(path) + 10
    )
    batches = []
    run_config = runner.Run(f"{tmp_path}/checkpoint")
    runner.start(
        stream_df,
        lambda batch_df, _: batches.append(collect_sorted_tuples(batch_df, "seq")),
        run_config,
    ).awaitTermination()
    assert batches == [[(3,), (4,)], [(1,), (2,)], [(0,)]]
