"""Test that totals match across all code paths and that extreme finite amounts do not fail a job."""

import random
from decimal import Decimal
from itertools import accumulate

import pytest

from cardsieve import Rules, screen
from cardsieve.operators.skew import MIN_PIECE_ROWS_SETTING
from cardsieve.operators.summaries import (
    compute_final_summaries,
    compute_running_summaries,
)
from cardsieve.reports.investigation import spend_in_period
from cardsieve.reports.verdicts import build_daily_rollup
from cardsieve.schemas import RECORD_SCHEMA
from cardsieve.sources.batch_log import BatchLog
from cardsieve.streaming.alerts import start_velocity_alerts
from cardsieve.streaming.summaries import LifetimeTotalsTable, start_running_summaries
from tests.streams import RestartingJob
from tests.support import (
    make_txn_burst,
    frame,
    make_record,
    session_setting,
    collect_sorted_tuples,
    make_txn,
)

AMOUNTS = [
    Decimal(digits).scaleb(-12)
    for digits in random.Random(0).sample(range(-(10**11), 10**12), 400)
]
ROWS = [
    row | {"amount": float(amount)}
    for row, amount in zip(make_txn_burst(1, "V", "10:00", 400), AMOUNTS)
]
EXPECTED_TOTALS = [
    (seq, float(total)) for seq, total in enumerate(accumulate(AMOUNTS), 1)
]

EXTREME_AMOUNT_TXNS = [
    make_txn(1, amount=0.1),
    make_txn(2, amount=1e30),
    make_txn(3, amount=0.2),
    make_txn(4, amount=-1e30),
]
EXTREME_AMOUNT_TOTALS = [(1, 0.1), (2, 1e30), (3, 1e30), (4, 0.3)]


def run_stream(spark, base_dir, start_query, *batches):
    log = BatchLog(spark, f"{base_dir}/log")
    job = RestartingJob(
        spark,
        base_dir,
        lambda txns_df, run_config: start_query(txns_df, log, run_config),
    )
    for rows in batches:
        job.process(rows)
    return log.read()


@pytest.mark.parametrize("min_piece_rows", ["1", "20000"], ids=["split", "unsplit"])
def test_batch_totals_preserve_twelve_decimal_places(spark, min_piece_rows):
    with session_setting(spark, MIN_PIECE_ROWS_SETTING, min_piece_rows):
        assert (
            collect_sorted_tuples(
                compute_running_summaries(frame(spark, ROWS)), "seq", "purchase_total"
            )
            == EXPECTED_TOTALS
        )
        spend = collect_sorted_tuples(
            spend_in_period(frame(spark, ROWS)), "seq", "period_spend", "accepted_spend"
        )
    assert spend == [
        (seq, total, EXPECTED_TOTALS[min(seq, 15) - 1][1])
        for seq, total in EXPECTED_TOTALS
    ]


def test_streaming_totals_preserve_twelve_decimal_places(spark, tmp_path, tiny_pieces):
    totals_df = run_stream(
        spark, tmp_path, start_running_summaries, ROWS[:200], ROWS[200:]
    )
    assert collect_sorted_tuples(totals_df, "seq", "purchase_total") == EXPECTED_TOTALS


def test_velocity_alerts_preserve_twelve_decimal_places(spark, tmp_path):
    assert collect_sorted_tuples(
        run_stream(spark, tmp_path, start_velocity_alerts, ROWS[:20]), "spend_before"
    ) == [EXPECTED_TOTALS[14][1:]]


def test_extreme_amount_is_summed_and_refunded_without_precision_loss(spark, tmp_path):
    txns_df = frame(spark, EXTREME_AMOUNT_TXNS)
    assert (
        collect_sorted_tuples(
            compute_running_summaries(txns_df), "seq", "purchase_total"
        )
        == EXTREME_AMOUNT_TOTALS
    )
    assert collect_sorted_tuples(
        compute_final_summaries(txns_df), "purchase_total"
    ) == [(0.3,)]
    verdict_totals_df = build_daily_rollup(screen(txns_df, Rules(threshold=3))).filter(
        "level = 2"
    )
    assert collect_sorted_tuples(verdict_totals_df, "total_amount") == [
        (-1e30,),
        (1e30,),
    ]
    totals_df = run_stream(
        spark,
        tmp_path,
        start_running_summaries,
        EXTREME_AMOUNT_TXNS[:2],
        EXTREME_AMOUNT_TXNS[2:],
    )
    assert (
        collect_sorted_tuples(totals_df, "seq", "purchase_total")
        == EXTREME_AMOUNT_TOTALS
    )


def test_extreme_opening_total_is_preserved(spark, tmp_path):
    totals_table = LifetimeTotalsTable(spark, f"{tmp_path}/totals")
    published_df = frame(
        spark,
        [make_record(1, '{"creditCardId":"A","purchaseTotal":1e30}')],
        RECORD_SCHEMA,
    )
    totals_table.open(published_df, BatchLog(spark, f"{tmp_path}/rejects"))
    assert collect_sorted_tuples(totals_table.read(), "card_id", "purchase_total") == [
        ("A", 1e30)
    ]
