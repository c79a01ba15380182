from datetime import timedelta
from functools import partial

import pytest

from cardsieve.schemas import RECORD_SCHEMA, REVIEW_SCHEMA
from cardsieve.sources.batch_log import BatchLog
from cardsieve.streaming.alerts import start_trailing_counts, start_velocity_alerts
from cardsieve.streaming.expiry import late_rows
from cardsieve.streaming.monitor import HotCardMonitor, VerdictMonitor
from cardsieve.streaming.resends import start_dropping_resends
from cardsieve.streaming.reviews import FlagOutcomeTracker
from cardsieve.streaming.sessions import CardSessionizer
from cardsieve.streaming.summaries import (
    LifetimeTotalsTable,
    start_counts,
    start_running_summaries,
)
from tests.streams import RestartingJob, count_state_rows
from tests.support import (
    MILLISECOND,
    at,
    make_txn_burst,
    frame,
    make_record,
    collect_sorted_tuples,
    make_txn,
)

DAY = timedelta(days=1)
FUTURE_TS = at("2134-01-01 10:00")


@pytest.fixture
def log(spark, tmp_path) -> BatchLog:
    return BatchLog(spark, f"{tmp_path}/log")


def make_append_job(spark, tmp_path, start_query, log) -> RestartingJob:
    return RestartingJob(
        spark, tmp_path, lambda txns_df, config: start_query(txns_df, log, config)
    )


def test_running_totals_persist_across_inactivity_and_batch_replay(
    spark, tmp_path, log
):
    job = make_append_job(spark, tmp_path, start_running_summaries, log)
    job.process([make_txn(1, amount=0.1), make_txn(2, card=None)], replayed=True)
    job.process([make_txn(3, "B", "2025-01-01 10:00")])
    job.process(
        [
            make_txn(4, "A", "2026-01-01 10:00", amount=0.2),
            make_txn(5, "A", "2026-01-01 10:00", amount=-1.0),
        ]
    )
    assert collect_sorted_tuples(log.read()) == [
        (1, "A", 0.1, 1),
        (3, "B", 1.0, 1),
        (4, "A", 0.3, 2),
        (5, "A", -0.7, 3),
    ]


def test_cache_eviction_does_not_change_running_totals(
    spark, tmp_path, log, tiny_pieces, monkeypatch
):
    original_append = log.append

    def evict_cache_and_append(df, label):
        java_context = spark.sparkContext._jsc
        assert java_context.getPersistentRDDs()
        for rdd_id in java_context.getPersistentRDDs():
            java_context.env().blockManager().master().removeRdd(rdd_id, True)
        original_append(df, label)

    monkeypatch.setattr(log, "append", evict_cache_and_append)
    job = make_append_job(spark, tmp_path, start_running_summaries, log)
    rows = make_txn_burst(1, "V", "10:00", 600)
    job.process(rows[:300])
    job.process(rows[300:])
    assert collect_sorted_tuples(log.read()) == [(n, "V", n, n) for n in range(1, 601)]


def test_lifetime_totals_are_idempotent(spark, tmp_path, log):
    totals = LifetimeTotalsTable(spark, f"{tmp_path}/totals")
    reject_log = BatchLog(spark, f"{tmp_path}/rejects")
    seed_payloads = [
        '{"creditCardId":"A","purchaseTotal":9}',
        '{"creditCardId":"A","purchaseTotal":0.1}',
        "{}",
    ]
    job = RestartingJob(
        spark, tmp_path, lambda txns_df, config: totals.start(txns_df, log, config)
    )
    for rows in (
        [make_txn(1, amount=0.2), make_txn(2, card=None)],
        [make_txn(3, "B", "11:00")],
    ):
        totals.open(
            frame(
                spark,
                [
                    make_record(offset, payload)
                    for offset, payload in enumerate(seed_payloads)
                ],
                RECORD_SCHEMA,
            ),
            reject_log,
        )
        job.process(rows, replayed=True)
    assert collect_sorted_tuples(totals.read()) == [
        ("A", 0.3, 1, 1, at("10:00")),
        ("B", 1.0, 1, 1, at("11:00")),
    ]
    assert (
        collect_sorted_tuples(log.read(), "seq", "cause")
        == collect_sorted_tuples(reject_log.read(), "msg_offset", "cause")
        == [(2, "missing_card")]
    )


def test_velocity_alert_is_emitted_immediately_and_exactly_once(spark, tmp_path, log):
    job = make_append_job(spark, tmp_path, start_velocity_alerts, log)
    rows = make_txn_burst(1, "V", "10:01", 20)
    expected_alert = ("V", at("10:00"), 16, at("10:01:15"), "S", 15.0, 15_000)
    job.process(rows[:15])
    assert collect_sorted_tuples(log.read()) == []
    job.process(rows[15:16], replayed=True)
    assert collect_sorted_tuples(log.read()) == [expected_alert]
    job.process([*rows[16:], make_txn(30, "W", "12:00")])
    assert count_state_rows(job.process([make_txn(31, "W", "12:00")])) == 1
    assert collect_sorted_tuples(log.read()) == [expected_alert]


def test_trailing_counts_span_multiple_batches(spark, tmp_path, log):
    job = make_append_job(spark, tmp_path, start_trailing_counts, log)
    job.process([make_txn(1, time="10:10"), make_txn(2, time="10:10")])
    job.process([make_txn(3, time="10:10")], replayed=True)
    job.process([make_txn(4, time="10:20", country="Afghanistan")])
    job.process(
        [
            make_txn(5, time="10:24:59.999"),
            make_txn(6, time="10:25"),
            make_txn(7, time="12:00"),
        ]
    )
    assert collect_sorted_tuples(log.read(), "seq", "trailing_count") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (5, 4),
        (6, 2),
        (7, 1),
    ]
    assert count_state_rows(job.process([])) == 1


def test_dropped_duplicates_extend_deduplication_window(spark, tmp_path, log):
    job = make_append_job(spark, tmp_path, start_dropping_resends, log)
    job.process([make_txn(2), make_txn(1)])
    job.process([make_txn(3, ingest_ts=at("10:15"))], replayed=True)
    job.process(
        [make_txn(4, ingest_ts=at("10:30")), make_txn(5, ingest_ts=at("10:45:00.001"))]
    )
    assert collect_sorted_tuples(log.read(), "seq") == [(1,), (5,)]


def test_deduplication_state_tolerates_future_timestamp_and_stays_bounded_across_restarts(
    spark, tmp_path, log
):
    job = make_append_job(spark, tmp_path, start_dropping_resends, log)
    job.process([make_txn(0), make_txn(1, "liar", ingest_ts=FUTURE_TS)])
    job.process([make_txn(2, "B")])
    job.process([make_txn(3), make_txn(4, ingest_ts=at("10:00") + DAY)])
    job.process([make_txn(5, ingest_ts=at("10:00") + 2 * DAY)])
    assert count_state_rows(job.process([make_txn(6)], replayed=True)) == 2
    assert collect_sorted_tuples(log.read(), "seq") == [(0,), (1,), (2,), (4,), (5,)]
    assert collect_sorted_tuples(late_rows(spark, job.run).read(), "seq", "cause") == [
        (6, "state_expired")
    ]


def test_row_with_expired_state_is_logged_as_late_with_cause(spark, tmp_path, log):
    job = make_append_job(
        spark, tmp_path, partial(start_counts, reset=timedelta(minutes=15)), log
    )
    job.process([make_txn(1), make_txn(2, time="10:30")])
    job.process([make_txn(3, time="10:14")])
    job.process([make_txn(4, time="10:14"), make_txn(5, time="10:15")], replayed=True)
    assert collect_sorted_tuples(log.read(), "seq", "txn_count") == [
        (1, 1),
        (2, 1),
        (3, 2),
        (5, 1),
    ]
    assert collect_sorted_tuples(late_rows(spark, job.run).read(), "seq", "cause") == [
        (4, "state_expired")
    ]


def test_late_purchase_merges_two_sessions(spark, tmp_path):
    sessionizer = CardSessionizer(spark, f"{tmp_path}/sessions")
    job = RestartingJob(spark, tmp_path, sessionizer.start)

    def store_and_read_sessions() -> list[tuple]:
        sessionizer.store_open_sessions(job.run)
        return collect_sorted_tuples(
            sessionizer.read().filter("card_id = 'A'"), "first_ts", "last_ts", "txns"
        )

    job.process(
        [
            make_txn(1, time="10:00"),
            make_txn(2, time="10:30"),
            make_txn(0, "liar", FUTURE_TS),
        ]
    )
    assert store_and_read_sessions() == [
        (at("10:00"), at("10:00"), 1),
        (at("10:30"), at("10:30"), 1),
    ]
    arrival_ts = at("10:15") + DAY
    job.process([make_txn(3, "B", arrival_ts + DAY, ingest_ts=arrival_ts)])
    late_txns = [
        make_txn(4, time="10:15", ingest_ts=arrival_ts),
        make_txn(5, time="10:15", ingest_ts=arrival_ts + MILLISECOND),
    ]
    job.process(late_txns, replayed=True)
    assert store_and_read_sessions() == [(at("10:00"), at("10:30"), 3)]
    job.process([make_txn(6, "C", "2024-02-01 10:00")])
    assert count_state_rows(job.process([make_txn(7, "C", "2024-02-01 10:00")])) == 1
    job.process([make_txn(8, time="10:20")])
    assert store_and_read_sessions() == [(at("10:00"), at("10:30"), 3)]
    rejected_rows = collect_sorted_tuples(sessionizer.set_aside.read(), "seq", "cause")
    assert rejected_rows == [(0, "future_time"), (5, "too_late"), (8, "state_expired")]


def test_verdict_monitor_updates_after_every_batch(spark, tmp_path):
    monitor = VerdictMonitor(spark, f"{tmp_path}/monitor")
    job = RestartingJob(spark, tmp_path, monitor.start)
    rows = make_txn_burst(1, "V", "10:00", 17)
    window_starts = [at(time) for time in ("09:15", "09:30", "09:45", "10:00")]
    job.process(rows[:9], replayed=True)
    assert collect_sorted_tuples(monitor.read()) == [
        (start, "ok", 9, 9.0) for start in window_starts
    ]
    job.process(rows[9:])
    expected_metrics = [("ok", 15, 15.0), ("velocity", 2, 2.0)]
    assert collect_sorted_tuples(monitor.read()) == [
        (start, *row) for start in window_starts for row in expected_metrics
    ]


def test_flags_join_reviews_regardless_of_which_stream_lags(spark, tmp_path):
    tracker = FlagOutcomeTracker(
        spark, f"{tmp_path}/outcomes", lanes=1, busy={1: 3, 2: 3}
    )
    flagged_at = at("10:00")
    flagging_job = RestartingJob(spark, tmp_path / "flagging", tracker.start_flagging)
    matching_job = RestartingJob(
        spark, tmp_path / "matching", tracker.start_matching, REVIEW_SCHEMA
    )

    def make_review(review_id: int, seq: int, delay: timedelta) -> dict:
        return {
            "review_id": review_id,
            "seq": seq,
            "is_fraud": True,
            "reviewed_ts": flagged_at + delay,
        }

    flagging_job.process([make_txn(seq, country="Afghanistan") for seq in (1, 2)])
    matching_job.process(
        [
            make_review(10, 1, -MILLISECOND),
            make_review(11, 3, MILLISECOND),
            make_review(12, 0, 6 * DAY),
        ]
    )
    assert collect_sorted_tuples(tracker.read(), "seq", "review_id") == [
        (1, None),
        (2, None),
    ]
    flagging_job.process(
        [
            make_txn(3, country="Afghanistan"),
            make_txn(4, time=flagged_at + 30 * DAY, country="Afghanistan"),
        ]
    )
    later_reviews = [
        make_review(13, 1, 7 * DAY),
        make_review(9, 3, 7 * DAY),
        make_review(14, 2, 7 * DAY + MILLISECOND),
        make_review(15, 0, 30 * DAY),
    ]
    matching_job.process(later_reviews, replayed=True)
    assert count_state_rows(matching_job.process([])) == 2
    final_outcomes = [(1, "decided", 13), (2, "overdue", None), (3, "decided", 11)]
    assert collect_sorted_tuples(tracker.read(), "seq", "status", "review_id") == [
        *final_outcomes,
        (4, "open", None),
    ]
    sink_df = spark.read.parquet(f"{tmp_path}/outcomes/outcomes")
    assert set(collect_sorted_tuples(sink_df, "seq", "status", "review_id")) >= set(
        final_outcomes
    )
    matching_job.process(
        [make_review(16, 2, DAY), make_review(17, 4, FUTURE_TS - flagged_at)]
    )
    unmatched_reviews = collect_sorted_tuples(
        late_rows(spark, matching_job.run).read(), "review_id", "cause"
    )
    assert unmatched_reviews == [(16, "state_expired"), (17, "future_time")]


def test_detects_hot_cards_out_of_order_when_cardinality_exceeds_counters(
    spark, tmp_path
):
    monitor = HotCardMonitor(spark, f"{tmp_path}/hot")
    job = RestartingJob(spark, tmp_path, monitor.start)
    for iteration in range(2):
        job.process([make_txn(iteration, "later", "2024-01-03 10:00")])
        card_ids = (
            ["third"] * 5000
            + [""] * 150
            + ["too-small"] * 74
            + [f"{iteration}-{i}" for i in range(9776)]
            + [None]
        )
        last_query = job.process(
            [make_txn(seq, card_id) for seq, card_id in enumerate(card_ids)],
            replayed=iteration == 0,
        )
    assert count_state_rows(last_query) == 2
    assert collect_sorted_tuples(monitor.read(), "card_id", "est_txns", "day_txns") == [
        ("", pytest.approx(300, abs=75), 30_000),
        ("later", 2, 2),
        ("third", pytest.approx(10_000, abs=75), 30_000),
    ]
