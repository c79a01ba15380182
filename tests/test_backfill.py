"""Tests for backfilling verdicts from an archive and redriving quarantined records. Malformed payloads are synthetic."""

import json

import pytest

from cardsieve import Rules, screen
from cardsieve.operators.codec import TRANSACTION_FIELDS, UnusableRecord
from cardsieve.operators.repair import repair
from cardsieve.plans.backfill import Backfill
from cardsieve.queries.records import INGEST_QUARANTINE_SQL
from cardsieve.queries.screening import SCREEN_ARCHIVE_REPLAY_SQL, quarantine_redrive
from cardsieve.rules import AS_CODED_RULES, DEFAULT_RULES
from cardsieve.schemas import RECORD_SCHEMA
from cardsieve.sources.storage import Folder
from tests.support import (
    as_record,
    make_txn_burst,
    collect_dicts,
    connect_duckdb,
    frame,
    get_physical_plan,
    make_record,
    read_table_rows,
    collect_sorted_tuples,
    make_txn,
    write_data_folder,
)

FIELD_NAMES = [field.name for field in TRANSACTION_FIELDS]


def make_single_quoted_record(row: dict) -> dict:
    record = as_record(row)
    return record | {"payload": record["payload"].replace(b'"', b"'")}


def test_backfill_rerun_overwrites_previous_output(spark, tmp_path):
    malformed = make_record(3, "{")
    backfill = Backfill(spark, str(tmp_path))
    archive_df = frame(
        spark,
        [
            as_record(make_txn(1)),
            as_record(make_txn(1)),
            as_record(make_txn(2)),
            malformed,
            malformed,
        ],
        RECORD_SCHEMA,
    )
    Backfill(spark, str(tmp_path), Rules(threshold=0)).rebuild(archive_df)
    assert collect_sorted_tuples(backfill.verdicts(), "reason") == [("velocity",)] * 2
    backfill.rebuild(archive_df)
    with pytest.raises(UnusableRecord, match=r"cc-trans-0\[3\] is unusable: malformed"):
        backfill.rebuild(archive_df, strict=True)
    assert collect_sorted_tuples(backfill.verdicts(), "txn_count", "reason") == [
        (1, "ok"),
        (2, "ok"),
    ]
    assert collect_sorted_tuples(
        backfill.quarantine(), "msg_offset", "cause", "recovered"
    ) == [(3, "malformed", None)]


def test_deduplication_and_counting_share_one_shuffle(spark, capsys):
    plan = get_physical_plan(
        screen(frame(spark, [make_txn(1), make_txn(1)]), distinct=True), capsys
    )
    assert plan.count("Exchange") == plan.count("Sort [") == 1


@pytest.mark.parametrize(
    ("broken", "mended"),
    [
        (b'{"itemPurchased":"caf\xe9 \xc3\xa9"}', {"itemPurchased": "café é"}),
        (b"{'storeId':'S'}", {"storeId": "S"}),
        (b' [ {"storeId":"it\'s"} ] ', {"storeId": "it's"}),
        (
            b'{"STOREID":"a","StoreID":"b"}',
            {"STOREID": "a", "StoreID": "b", "storeId": "b"},
        ),
        (b'{"storeId":null,"STOREID":"a"}', {"storeId": None, "STOREID": "a"}),
        (b"[{'Amount':'-12,50'}]", {"Amount": "-12,50", "amount": "-12.50"}),
        (b'{"amount":"1,234"}', {"amount": "1,234"}),
        (b"[{},{}]", [{}, {}]),
        (b"[[{}]]", [[{}]]),
        (b"[{}]", {}),
    ],
)
def test_repair_fixes_only_known_unambiguous_errors(broken, mended):
    assert json.loads(repair(broken, FIELD_NAMES)) == mended


def test_repair_preserves_literals_and_unrecoverable_payloads():
    assert (
        repair(b'{"ZIPCODE":1.50}', FIELD_NAMES) == b'{"ZIPCODE":1.50,"zipCode":1.50}'
    )
    for unrecoverable in (b'{"a":', b"{\"a\":'b'}", b"[{}] more", b"[" * 100_000):
        assert repair(unrecoverable, FIELD_NAMES) == unrecoverable


@pytest.mark.parametrize(
    "rules", [DEFAULT_RULES, AS_CODED_RULES], ids=["intended", "as_coded"]
)
def test_redrive_is_idempotent_across_publish_failure(
    spark, tmp_path, monkeypatch, rules
):
    rows = make_txn_burst(1, "V", "10:00", 16, txn_count=77)
    banned_txn = make_txn(20, None, None, country="Afghanistan")
    malformed = [
        make_single_quoted_record(rows[0]),
        make_single_quoted_record(banned_txn),
        make_single_quoted_record(make_txn(21, card=None)),
    ]
    backfill = Backfill(spark, str(tmp_path), rules)
    original_publish = Folder.publish_as
    backfill.rebuild(
        frame(
            spark,
            [
                *malformed,
                malformed[0],
                *map(as_record, [*rows[1:], make_txn(30, "other")]),
            ],
            RECORD_SCHEMA,
        )
    )

    def fail_on_verdicts_publish(staging: Folder, target: Folder) -> None:
        if target.path == f"{tmp_path}/verdicts":
            raise OSError("made-up failure")
        original_publish(staging, target)

    backfill.redrive()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "publish_as", fail_on_verdicts_publish)
        backfill.redrive()
    backfill.redrive()
    expected = [(n, "velocity" if n > 15 else "ok", n) for n in range(1, 17)]
    expected += [(20, "banned_country", None), (30, "ok", 1)]
    if rules is AS_CODED_RULES:
        expected += [(n, "time_of_day", 77) for n in range(1, 17)] + [
            (30, "time_of_day", None)
        ]
    assert collect_sorted_tuples(
        backfill.verdicts(), "msg_offset", "reason", "txn_count"
    ) == sorted(expected)
    recovery_statuses = [(True, None), (True, None), (False, "missing_card")]
    assert collect_sorted_tuples(
        backfill.quarantine(),
        "msg_offset",
        "payload",
        "cause",
        "recovered",
        "new_cause",
    ) == [
        (row["msg_offset"], row["payload"], "malformed", *status)
        for row, status in zip(malformed, recovery_statuses)
    ]


def test_redrive_matches_screening_of_repaired_archive(spark, tmp_path, medium_data):
    def query_by_partition_offset(data_dir: str, sql: str) -> dict:
        rows = connect_duckdb(data_dir).sql(sql).to_arrow_table().to_pylist()
        return {(row["partition_id"], row["msg_offset"]): row for row in rows}

    quarantine_before = query_by_partition_offset(medium_data, INGEST_QUARANTINE_SQL)
    archive = read_table_rows(medium_data, "txn_records")
    for row in archive:
        if (
            row["payload"]
            and (row["partition_id"], row["msg_offset"]) in quarantine_before
        ):
            row["payload"] = repair(row["payload"], FIELD_NAMES)
    repaired_dir = write_data_folder(tmp_path, txn_records=archive)
    quarantine_after = query_by_partition_offset(repaired_dir, INGEST_QUARANTINE_SQL)
    verdicts = query_by_partition_offset(repaired_dir, SCREEN_ARCHIVE_REPLAY_SQL)
    actual = collect_dicts(quarantine_redrive(spark, medium_data))
    assert 0 < len(quarantine_after) < len(quarantine_before) == len(actual)
    for row in actual:
        key = (row["partition_id"], row["msg_offset"])
        assert (row["cause"], row["new_cause"]) == (
            quarantine_before[key]["cause"],
            quarantine_after.get(key, {}).get("cause"),
        )
        for column in ("card_id", "amount", "txn_count", "reason"):
            assert row[column] == verdicts.get(key, {}).get(column)
