import json
from datetime import UTC, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from cardsieve import Rules
from cardsieve.queries.live import stamp_ingest_time
from cardsieve.queries.playback import feed_all_with_restart, create_long_running_run
from cardsieve.queries.topics import audit_tap, screen_wall_clock
from cardsieve.rules import (
    ACCEPTED_TOPIC,
    AS_CODED_RULES,
    FLAGGED_TOPIC,
    QUARANTINE_TOPIC,
    RESTAMPED,
    STAGING_TOPIC,
)
from cardsieve.schemas import CONSUMED_RECORD_SCHEMA, READ_ORDER, RECORD_SCHEMA
from cardsieve.sources.batch_log import BatchLog
from cardsieve.sources.replay import replayed
from cardsieve.sources.topics import FileTopicStore
from cardsieve.streaming.audit import start_audit
from cardsieve.streaming.runner import Run
from cardsieve.streaming.screening import Clock, Screening, start_stamping
from tests.streams import RestartingJob, count_state_rows
from tests.support import (
    MILLISECOND,
    SECOND,
    FileStreamSource,
    as_record,
    at,
    make_txn_burst,
    collect_dicts,
    epoch_millis,
    frame,
    make_record,
    read_table_rows,
    collect_sorted_tuples,
    make_txn,
    to_wire_fields,
)

DAY = timedelta(days=1)


@pytest.fixture
def topics(spark, tmp_path) -> FileTopicStore:
    return FileTopicStore(spark, f"{tmp_path}/topics")


def make_screening_job(spark, tmp_path, topics, screening: Screening) -> RestartingJob:
    return RestartingJob(
        spark,
        tmp_path,
        lambda records_df, config: screening.start(records_df, topics, config),
        RECORD_SCHEMA,
    )


def read_outputs(topics: FileTopicStore) -> list[tuple]:
    rows = collect_dicts(topics.read(FLAGGED_TOPIC)) + collect_dicts(
        topics.read(ACCEPTED_TOPIC)
    )
    return sorted(
        (
            row["msg_offset"],
            row["reason"],
            json.loads(row["payload"])["noOfTransactions"],
        )
        for row in rows
    )


def test_counts_persist_across_restarts_and_batch_replay(spark, tmp_path, topics):
    job = make_screening_job(spark, tmp_path, topics, Screening())
    rows = make_txn_burst(1, "V", "10:00", 17)
    job.process(map(as_record, reversed(rows[:7])))
    job.process([*map(as_record, rows[7:16]), make_record(99, "{")], replayed=True)
    job.process(map(as_record, [rows[16], make_txn(18, "V", "10:15")]))
    assert read_outputs(topics) == [
        (n, "velocity" if n > 15 else "ok", n) for n in range(1, 18)
    ] + [(18, "ok", 1)]
    assert collect_sorted_tuples(
        topics.read(QUARANTINE_TOPIC), "payload", "reason"
    ) == [(b"{", "malformed")]


def test_counts_late_and_future_dated_purchases_and_evicts_expired_periods(
    spark, tmp_path, topics
):
    job = make_screening_job(spark, tmp_path, topics, Screening())
    purchase_ts = at("10:05")
    future_ts = at("2034-01-01 10:00")
    job.process(
        map(
            as_record,
            [
                make_txn(1, time=purchase_ts),
                make_txn(2, time=future_ts, ingest_ts=purchase_ts),
            ],
        )
    )
    job.process(
        map(as_record, [make_txn(3, time=purchase_ts, ingest_ts=purchase_ts + DAY)])
    )
    boundary_txn = make_txn(4, time=purchase_ts, ingest_ts=purchase_ts + DAY)
    job.process(
        map(
            as_record,
            [
                boundary_txn,
                make_txn(
                    5, time=purchase_ts, ingest_ts=purchase_ts + DAY + MILLISECOND
                ),
            ],
        )
    )
    job.process(
        map(as_record, [make_txn(6, time=future_ts, ingest_ts=purchase_ts + 2 * DAY)])
    )
    last_query = job.process(
        map(as_record, [make_txn(7, time=future_ts, ingest_ts=purchase_ts + 3 * DAY)])
    )
    assert [count for _, _, count in read_outputs(topics)] == [1, 1, 2, 3, 1, 2, 3]
    assert count_state_rows(last_query) == 1


@pytest.mark.parametrize("clock", [Clock.PURCHASE, Clock.ARRIVAL])
def test_future_ingest_timestamp_does_not_expire_state(spark, tmp_path, topics, clock):
    job = make_screening_job(spark, tmp_path, topics, Screening(clock=clock))
    rows = make_txn_burst(1, "V", "10:00", 20)
    job.process(
        [as_record(make_txn(0, "liar", ingest_ts=datetime.now(UTC) + 3000 * DAY))]
    )
    for batch in (rows[:5], rows[5:10], rows[10:]):
        job.process(map(as_record, batch))
    assert read_outputs(topics)[1:] == [
        (n, "velocity" if n > 15 else "ok", n) for n in range(1, 21)
    ]


def test_quarantines_record_with_expired_state(spark, tmp_path, topics):
    job = make_screening_job(spark, tmp_path, topics, Screening(clock=Clock.ARRIVAL))
    late_txn = make_txn(3, time="10:01")
    job.process(map(as_record, [make_txn(0), make_txn(1, time="15:00")]))
    job.process([as_record(make_txn(2, time="15:00"))])
    job.process(
        map(
            as_record,
            [late_txn, make_txn(4, country="Afghanistan"), make_txn(5, time="15:01")],
        ),
        replayed=True,
    )
    assert read_outputs(topics) == [
        (0, "ok", 1),
        (1, "ok", 1),
        (2, "ok", 2),
        (4, "banned_country", None),
        (5, "ok", 3),
    ]
    ((payload, reason),) = collect_sorted_tuples(
        topics.read(QUARANTINE_TOPIC), "payload", "reason"
    )
    assert (json.loads(payload), reason) == (to_wire_fields(late_txn), "state_expired")


def test_checked_clock_continues_count_for_lagging_partition(spark, tmp_path, topics):
    screening = Screening(clock=Clock.CHECKED, order=READ_ORDER)
    sent_ts = at("10:00")
    job = RestartingJob(
        spark,
        tmp_path,
        lambda records_df, config: screening.start(records_df, topics, config),
        CONSUMED_RECORD_SCHEMA,
    )

    def make_consumed_record(seq: int, ingest_ts: datetime, read_ts: datetime) -> dict:
        return as_record(
            make_txn(seq, ingest_ts=ingest_ts), read_id=seq, read_ts=read_ts
        )

    job.process(
        [
            make_consumed_record(1, sent_ts, sent_ts),
            make_consumed_record(2, sent_ts + 300 * DAY, sent_ts + MILLISECOND),
        ]
    )
    job.process([make_consumed_record(3, sent_ts + DAY, sent_ts + DAY)])
    job.process(
        [
            make_consumed_record(4, sent_ts, sent_ts + DAY),
            make_consumed_record(5, sent_ts, sent_ts + DAY + MILLISECOND),
            make_consumed_record(6, sent_ts + 9 * DAY, sent_ts + 9 * DAY),
        ]
    )
    assert [count for _, _, count in read_outputs(topics)] == [1, 2, 1, 3, 2, 1]
    assert collect_sorted_tuples(topics.read(RESTAMPED), "msg_offset", "reason") == [
        (2, "ahead"),
        (5, "too_old"),
    ]
    assert count_state_rows(job.process([])) == 1


def test_batch_count_does_not_change_output_or_add_restarts(spark, tmp_path):
    rows = [
        make_txn(seq, "AB"[seq % 5 == 0], at("10:10") + seq // 2 * 20 * SECOND)
        for seq in range(60)
    ]
    records_df = frame(spark, map(as_record, reversed(rows)), RECORD_SCHEMA)
    results = []
    for num_batches in (1, 2, 10):
        topics, start_calls = FileTopicStore(spark, f"{tmp_path}/{num_batches}"), []
        boundaries = [
            epoch_millis(row["ingest_ts"]) for row in rows[:: 60 // num_batches][1:]
        ]
        with replayed(records_df, boundaries=boundaries) as replay:
            start_query = partial(
                Screening().start, replay.stream, topics, create_long_running_run(spark)
            )
            feed_all_with_restart(
                [replay], [lambda: start_calls.append(1) or start_query()]
            )
        assert (
            len({path.name for path in tmp_path.glob(f"{num_batches}/*/batch=*")})
            == num_batches
        )
        assert len(start_calls) <= 2
        results.append(read_outputs(topics))
    assert results[0] == results[1] == results[2]
    assert len(results[0]) == 60


def test_payload_is_decoded_once_and_encoded_once(spark, tmp_path, topics, capsys):
    def get_physical_plan(start_query, subdir: str) -> str:
        job = RestartingJob(
            spark,
            tmp_path / subdir,
            lambda raw_df, config: start_query(raw_df, topics, config),
            RECORD_SCHEMA,
        )
        job.process([as_record(make_txn(1))]).explain()
        return capsys.readouterr().out

    screening = Screening(AS_CODED_RULES, shards=12)
    full_plan = get_physical_plan(screening.start, "both")
    stage_one_plan = get_physical_plan(screening.start_stage_one, "one")
    assert (
        full_plan.count("FileScan")
        == stage_one_plan.count("FileScan")
        == full_plan.count("ReusedExchange")
        == 1
    )
    assert "Exchange" not in stage_one_plan
    # Plans are printed from output to source, so this checks that JSON encoding runs before the explode.
    assert stage_one_plan.index("Generate explode(CASE") < stage_one_plan.index(
        "StructsToJson"
    )


def test_independently_run_stages_match_single_job_output(spark, tmp_path, topics):
    screening = Screening(AS_CODED_RULES, Clock.ARRIVAL, shards=12)
    rows = [
        as_record(row)
        for row in [
            make_txn(0, country="Afghanistan"),
            *make_txn_burst(1, "V", "10:00", 17, msg_key="key"),
        ]
    ]
    stage_one = RestartingJob(
        spark,
        tmp_path / "one",
        lambda raw_df, config: screening.start_stage_one(raw_df, topics, config),
        RECORD_SCHEMA,
    )

    def run_stage_two() -> None:
        screening.start_stage_two(
            topics.stream(STAGING_TOPIC), topics, Run(f"{tmp_path}/two")
        ).awaitTermination()

    run_stage_two()
    stage_one.process(rows[:9])
    run_stage_two()
    stage_one.replay_last_batch()
    stage_one.process(rows[9:])
    run_stage_two()

    single_job_topics = FileTopicStore(spark, f"{tmp_path}/together")
    make_screening_job(spark, tmp_path, single_job_topics, screening).process(rows)
    for topic, expected_count in [(FLAGGED_TOPIC, 1 + 17 + 2), (ACCEPTED_TOPIC, 15)]:
        assert collect_sorted_tuples(topics.read(topic)) == collect_sorted_tuples(
            single_job_topics.read(topic)
        )
        assert topics.read(topic).count() == expected_count


def test_running_query_processes_new_records(spark, tmp_path, topics):
    source = FileStreamSource(spark, tmp_path / "feed", RECORD_SCHEMA)
    query = Screening().start(
        source.stream, topics, Run(f"{tmp_path}/checkpoint", every=100 * MILLISECOND)
    )
    try:
        for seq in (1, 2):
            source.deliver([as_record(make_txn(seq))])
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_outputs(topics) == [(1, "ok", 1), (2, "ok", 2)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_strict_mode_reports_first_invalid_record_and_writes_nothing(
    spark, tmp_path, topics
):
    job = make_screening_job(spark, tmp_path, topics, Screening(strict=True))
    with pytest.raises(
        StreamingQueryException, match=r"cc-trans-0\[2\] is unusable: missing_card"
    ):
        job.process(
            [
                make_record(3, "{"),
                as_record(make_txn(2, card=None)),
                as_record(make_txn(1)),
            ]
        )
    assert read_outputs(topics) == []


def test_wall_clock_counts_reset_and_expire_by_processing_time(spark, tmp_path, topics):
    job = make_screening_job(
        spark, tmp_path, topics, Screening(Rules(period=MILLISECOND), Clock.WALL)
    )
    job.run = Run(job.run.checkpoint, disorder=timedelta(0))
    for first_seq in (0, 2, 4):
        last_query = job.process(
            [
                as_record(make_txn(first_seq)),
                as_record(make_txn(first_seq + 1, time="2030-05-05 05:05")),
            ]
        )
    assert [count for _, _, count in read_outputs(topics)] == [1, 2] * 3
    assert count_state_rows(last_query) == 2


def test_wall_clock_query_counts_per_card_and_processing_time_window(spark, small_data):
    started_at = datetime.now(UTC)
    counted_rows = [
        row
        for row in collect_dicts(screen_wall_clock(spark, small_data))
        if row["reason"] in ("ok", "velocity")
    ]
    ingest_ts_by_position = {
        (r["partition_id"], r["msg_offset"]): r["ingest_ts"]
        for r in read_table_rows(small_data, "txn_records")
    }

    def get_arrival_sort_key(row: dict) -> tuple:
        position = (row["partition_id"], row["msg_offset"])
        return ingest_ts_by_position[position], position, row["txn_count"]

    counts_by_card_period = {}
    for row in sorted(counted_rows, key=get_arrival_sort_key):
        assert started_at <= row["read_ts"] <= datetime.now(UTC)
        assert (row["reason"] == "velocity") == (row["txn_count"] > 15)
        counts_by_card_period.setdefault(
            (row["card_id"], row["read_ts"].timestamp() // 900), []
        ).append(row["txn_count"])
    assert max(map(len, counts_by_card_period.values())) > 15
    assert all(
        counts == list(range(1, len(counts) + 1))
        for counts in counts_by_card_period.values()
    )


def test_restart_does_not_change_timestamps_or_duplicate_rows(spark, tmp_path):
    log = BatchLog(spark, f"{tmp_path}/out")
    job = RestartingJob(
        spark, tmp_path, lambda txns_df, config: start_stamping(txns_df, log, config)
    )
    job.process([make_txn(1)])
    (first_row,) = collect_sorted_tuples(log.read(), "seq", "stamped_ts")
    job.replay_last_batch()
    job.process([make_txn(2)])
    replayed_row, second_row = collect_sorted_tuples(log.read(), "seq", "stamped_ts")
    assert replayed_row == first_row
    assert second_row[1] > first_row[1]


def test_every_row_is_stamped_with_processing_time(spark, awkward_data):
    started_at = datetime.now(UTC)
    stamped_rows = collect_sorted_tuples(stamp_ingest_time(spark, awkward_data))
    input_rows = read_table_rows(awkward_data, "card_txns")
    assert [row[:2] for row in stamped_rows] == sorted(
        (row["seq"], row["purchase_ts"]) for row in input_rows
    )
    assert all(started_at <= row[2] <= datetime.now(UTC) for row in stamped_rows)


def test_audit_lines_contain_raw_payload_of_every_record(spark, awkward_data):
    def format_audit_line(row: dict) -> str:
        payload_text = (
            "null"
            if row["payload"] is None
            else row["payload"].decode(errors="replace")
        )
        return f'{row["topic"]}-{row["partition_id"]}[{row["msg_offset"]}] "{payload_text}"'

    records = read_table_rows(awkward_data, "txn_records")
    expected = sorted(
        (row["partition_id"], row["msg_offset"], format_audit_line(row))
        for row in records
    )
    assert collect_sorted_tuples(audit_tap(spark, awkward_data)) == expected


def test_audit_log_is_idempotent_on_replay(spark, tmp_path):
    log = BatchLog(spark, f"{tmp_path}/log")
    job = RestartingJob(
        spark,
        tmp_path,
        lambda records_df, config: start_audit(records_df, log, config),
        RECORD_SCHEMA,
    )
    job.process([make_record(5, "{bad", partition_id=1)], replayed=True)
    assert (
        "".join(path.read_text() for path in tmp_path.glob("log/*/*.txt"))
        == 'cc-trans-1[5] "{bad"\n'
    )
