import pytest

from cardsieve.plans.incremental import VerdictTable
from cardsieve.plans.interchange import ingest_transactions
from cardsieve.plans.screening import screen_table, shard_table
from cardsieve.schemas import RECORD_SCHEMA, SchemaMismatch
from cardsieve.sources.storage import Folder
from tests.support import (
    as_record,
    at,
    make_txn_burst,
    collect_dicts,
    frame,
    make_record,
    collect_sorted_tuples,
    make_txn,
)


def test_screen_output_is_partitioned_by_route(spark, tmp_path):
    rows = [
        make_txn(1),
        make_txn(2, country="Afghanistan"),
        make_txn(3, card=None),
        make_txn(4, time=None),
        make_txn(5, country=None),
    ]
    screen_table(frame(spark, rows), f"{tmp_path}/out")

    def read_route(name: str) -> list[tuple]:
        return collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/out/route={name}"), "seq", "cause"
        )

    assert read_route("processed") == [(1, None)]
    assert read_route("illegal-trans") == [(2, None)]
    assert read_route("quarantine") == [
        (3, "missing_card"),
        (4, "missing_date"),
        (5, "missing_country"),
    ]


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    txns_df = (
        frame(spark, [make_txn(1)])
        .drop("country", "amount")
        .withColumnRenamed("item", "amount")
    )
    with pytest.raises(
        SchemaMismatch,
        match="amount should be double but is string; country .* missing",
    ):
        screen_table(txns_df, f"{tmp_path}/out")


def test_quarantine_preserves_original_bytes(spark, tmp_path):
    # The corrupted bytes are synthetic test data.
    malformed = make_record(2, b"\xff{", msg_key=b"\xfe")
    tables = ingest_transactions(
        frame(spark, [as_record(make_txn(1)), malformed, malformed], RECORD_SCHEMA),
        f"{tmp_path}/out",
    )
    assert collect_sorted_tuples(tables.typed, "msg_offset") == [(1,)]
    assert collect_dicts(tables.quarantine) == [malformed | {"cause": "malformed"}] * 2


def test_sharding_preserves_all_transaction_columns(spark, tmp_path):
    rows = [
        make_txn(1, "a", msg_key="key"),
        make_txn(2, "polygenelubricants"),
        make_txn(3, None),
    ]
    shard_table(frame(spark, rows), str(tmp_path))
    assert collect_dicts(spark.read.parquet(f"{tmp_path}/shards/shard=1")) == [
        rows[0] | {"card_hash": 97}
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/shards/shard=8"), "seq"
    ) == [(2,)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine"), "seq", "cause"
    ) == [(3, "missing_card")]


ON_TIME_TXNS = make_txn_burst(1, "A", "10:00:01", 15)
LATE_TXN = make_txn(99, "A", "10:00:13.5", ingest_ts=at("2024-01-09 08:00"))
RESTATED_VERDICTS = [
    (14, 15, "ok", 14, "ok"),
    (15, 16, "velocity", 15, "ok"),
    (99, 14, "ok", 14, "ok"),
]


def read_last_verdicts(table: VerdictTable) -> list[tuple]:
    return collect_sorted_tuples(table.read().drop("card_id"))[13:]


def test_late_arrival_restates_only_subsequent_rows(spark, tmp_path):
    table = VerdictTable(spark, str(tmp_path))
    table.load(frame(spark, ON_TIME_TXNS), "first")
    table.load(frame(spark, [LATE_TXN]), "second")
    assert read_last_verdicts(table) == RESTATED_VERDICTS
    assert spark.read.parquet(str(next(tmp_path.glob("*second")))).count() == 3

    table.load(frame(spark, [make_txn(100)]), "second")
    table.load(frame(spark, [*ON_TIME_TXNS, LATE_TXN]), "same-rows-again")
    assert read_last_verdicts(table) == RESTATED_VERDICTS


def test_reloads_week_with_new_rows(spark, tmp_path):
    table = VerdictTable(spark, str(tmp_path))
    for rows in (ON_TIME_TXNS[:9], ON_TIME_TXNS[:9], ON_TIME_TXNS):
        table.load_weeks(frame(spark, rows))
    assert table.loads() == ["2024-01-01.9", "2024-01-01.15"]
    assert collect_sorted_tuples(table.read(), "seq", "txn_count") == [
        (n, n) for n in range(1, 16)
    ]


def test_incremental_load_resumes_after_failure(spark, tmp_path, monkeypatch):
    txns_df = frame(spark, [*ON_TIME_TXNS, LATE_TXN])
    original_publish = Folder.publish_as

    def fail_on_second_week_publish(staging: Folder, target: Folder) -> None:
        if target.path.endswith("2024-01-08.1"):
            raise OSError("made-up failure")
        original_publish(staging, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "publish_as", fail_on_second_week_publish)
        VerdictTable(spark, str(tmp_path)).load_weeks(txns_df)
    table = VerdictTable(spark, str(tmp_path))
    assert (table.loads(), table.read().count()) == (["2024-01-01.15"], 15)
    table.load_weeks(txns_df)
    assert (table.loads(), read_last_verdicts(table)) == (
        ["2024-01-01.15", "2024-01-08.1"],
        RESTATED_VERDICTS,
    )
