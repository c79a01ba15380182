import pytest

from cardsieve.cli import main
from cardsieve.plans.incremental import VerdictTable
from cardsieve.queries.live import CARD_SESSIONS_STREAM_SQL
from cardsieve.schemas import RECORD_SCHEMA
from cardsieve.streaming.sessions import CardSessionizer
from tests.support import (
    as_record,
    make_txn_burst,
    connect_duckdb,
    make_record,
    collect_sorted_tuples,
    make_txn,
    write_rows,
)

ROWS = [
    *make_txn_burst(1, "V", "10:00", 3),
    make_txn(4, country="Nepal"),
    make_txn(5, time="21:10"),
]
RULE_ARGS = [
    "--threshold",
    "2",
    "--banned-countries",
    "Nepal",
    "--curfew",
    "22:00",
    "23:00",
    "--time-zone",
    "Europe/Paris",
]
EXPECTED_FLAGS = [(3, "velocity"), (4, "banned_country"), (5, "time_of_day")]


@pytest.fixture
def txns(spark, tmp_path) -> str:
    return write_rows(tmp_path / "txns.parquet", ROWS)


@pytest.fixture
def records(spark, tmp_path) -> str:
    return write_rows(
        tmp_path / "cc-trans" / "0.parquet",
        [*map(as_record, ROWS), make_record(6, "{")],
        RECORD_SCHEMA,
    )


def test_screen(spark, tmp_path, txns):
    assert main(["screen", txns, f"{tmp_path}/out", *RULE_ARGS]) == 0
    assert (
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/out/route=illegal-trans"), "seq", "reason"
        )
        == EXPECTED_FLAGS
    )


def test_load(spark, tmp_path, txns):
    assert main(["load", txns, f"{tmp_path}/out", *RULE_ARGS]) == 0
    assert (
        collect_sorted_tuples(
            VerdictTable(spark, f"{tmp_path}/out").read(), "seq", "reason"
        )[2:]
        == EXPECTED_FLAGS
    )


@pytest.mark.parametrize("stages", [["both"], ["one", "two"]])
def test_stream(spark, tmp_path, records, stages):
    for stage in stages:
        options = [
            "--stage",
            stage,
            "--shards",
            "16",
            "--checkpoint",
            f"{tmp_path}/{stage}",
            *RULE_ARGS,
        ]
        assert main(["stream", str(tmp_path), str(tmp_path), *options]) == 0
    assert (
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/illegal-trans"), "msg_offset", "reason"
        )
        == EXPECTED_FLAGS
    )


def test_stage_two_counts_records_without_purchase_ts(spark, tmp_path):
    write_rows(
        tmp_path / "by-cc-trans" / "0.parquet",
        [as_record(make_txn(seq, time=None)) for seq in (1, 2, 3)],
        RECORD_SCHEMA,
    )
    options = [
        "--stage",
        "two",
        "--checkpoint",
        f"{tmp_path}/progress",
        "--batch-bytes",
        "1",
        *RULE_ARGS,
    ]
    assert main(["stream", str(tmp_path), str(tmp_path), *options]) == 0
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/illegal-trans"), "msg_offset", "reason"
    ) == [(3, "velocity")]


@pytest.mark.parametrize("output", ["kafka://made-up-broker:9092", "{folder}"])
def test_stage_one_requires_shards_when_partition_count_is_unknown(
    tmp_path, records, capsys, output
):
    options = ["--stage", "one", "--checkpoint", f"{tmp_path}/progress"]
    assert (
        main(["stream", str(tmp_path), output.format(folder=tmp_path), *options]) == 1
    )
    assert "needs --shards" in capsys.readouterr().err


def test_stage_one_infers_shard_count_from_existing_staging_data(tmp_path, records):
    write_rows(
        tmp_path / "by-cc-trans" / "theirs.parquet",
        [as_record(make_txn(1), partition_id=9)],
        RECORD_SCHEMA,
    )
    assert (
        main(
            [
                "stream",
                str(tmp_path),
                str(tmp_path),
                "--stage",
                "one",
                "--checkpoint",
                f"{tmp_path}/progress",
            ]
        )
        == 0
    )
    assert sorted(path.name for path in tmp_path.glob("by-cc-trans/*/shard=*")) == [
        "shard=5",
        "shard=6",
    ]


def test_watch_persists_all_sessions(spark, tmp_path, small_data):
    options = ["--view", "sessions", "--checkpoint", f"{tmp_path}/progress"]
    assert (
        main(["watch", f"{small_data}/card_txns.parquet", f"{tmp_path}/out", *options])
        == 0
    )
    expected = len(connect_duckdb(small_data).sql(CARD_SESSIONS_STREAM_SQL).fetchall())
    assert CardSessionizer(spark, f"{tmp_path}/out").read().count() == expected > 1000


@pytest.mark.parametrize(
    ("view", "table", "rows"),
    [
        ("verdicts", "", 5),
        ("alerts", "", 1),
        ("trailing-counts", "", 3),
        ("totals", "", 5),
        ("originals", "", 5),
        ("sessions", "open", 3),
        ("monitor", "", 16),
        ("hot-cards", "", 1),
    ],
)
def test_watch(spark, tmp_path, txns, view, table, rows):
    assert (
        main(
            [
                "watch",
                txns,
                f"{tmp_path}/out",
                "--view",
                view,
                "--checkpoint",
                f"{tmp_path}/progress",
                *RULE_ARGS,
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out/{table}").count() == rows


def test_audit(spark, tmp_path, records):
    assert (
        main(
            [
                "audit",
                str(tmp_path),
                f"{tmp_path}/log",
                "--checkpoint",
                f"{tmp_path}/progress",
            ]
        )
        == 0
    )
    assert spark.read.text(f"{tmp_path}/log").count() == 6


@pytest.mark.parametrize(
    ("command", "source", "table", "rows"),
    [
        ("backfill", "records", "verdicts", 5),
        ("ingest", "records", "route=typed", 5),
        ("ingest-summaries", "records", "route=quarantine", 1),
        ("export", "txns", "", 5),
        ("export-summaries", "txns", "", 2),
        ("shard", "txns", "shards", 5),
    ],
)
def test_table_commands(spark, request, tmp_path, command, source, table, rows):
    assert main([command, request.getfixturevalue(source), f"{tmp_path}/out"]) == 0
    assert spark.read.parquet(f"{tmp_path}/out/{table}").count() == rows


def test_query(spark, small_data, capsys):
    assert main(["query", "rule_precision", small_data]) == 0
    assert "banned_country" in capsys.readouterr().out


def test_invalid_input_prints_error_and_exits_nonzero(tmp_path, records, capsys):
    assert main(["screen", records, f"{tmp_path}/out"]) == 1
    assert "seq should be bigint but is missing" in capsys.readouterr().err
    assert main(["backfill", records, f"{tmp_path}/out", "--strict"]) == 1
    assert "cc-trans-0[6] is unusable: malformed" in capsys.readouterr().err


def test_rejects_invalid_config_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["screen", "in", "out", "--time-zone", "Nowhere/City"])
    assert "unknown time zone" in capsys.readouterr().err
