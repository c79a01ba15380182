from datetime import time, timedelta

import pytest

from cardsieve import Mode, Rules, screen
from cardsieve.operators.screening import stage
from cardsieve.rules import AS_CODED_RULES
from cardsieve.schemas import ARRIVAL_ORDER
from cardsieve.sources.tables import read_transactions
from tests.awkward import generate_edge_case_transactions
from tests.support import (
    at,
    make_txn_burst,
    frame,
    get_physical_plan,
    collect_sorted_tuples,
    make_txn,
)

BOUNDARY_TXNS = [
    make_txn(1, "A", "10:00", country="Afghanistan"),
    make_txn(2, "A", "23:45", country="Iran (Islamic Republic of)"),
    make_txn(3, "B", "10:00", country="Iran"),
    make_txn(4, "B", "10:01", country="afghanistan"),
    make_txn(5, "C", "22:45"),
    make_txn(6, "C", "23:29:59.999"),
    make_txn(7, "C", "23:30"),
    make_txn(8, "C", "23:59:59.999"),
    make_txn(9, "C", "2024-01-02 00:00"),
    make_txn(10, "A", "10:02"),
]


def verdicts(spark, rows, *screen_args):
    return collect_sorted_tuples(
        screen(frame(spark, rows), *screen_args), "seq", "reason", "txn_count"
    )


def test_country_and_time_boundaries(spark):
    assert verdicts(spark, BOUNDARY_TXNS) == [
        (1, "banned_country", None),
        (2, "banned_country", None),
        (3, "ok", 1),
        (4, "ok", 2),
        (5, "ok", 1),
        (6, "ok", 1),
        (7, "time_of_day", None),
        (8, "time_of_day", None),
        (9, "ok", 1),
        (10, "ok", 1),
    ]


def test_as_coded_mode_flags_and_counts_txns_outside_curfew(spark):
    actual = verdicts(spark, BOUNDARY_TXNS, AS_CODED_RULES)
    assert [seq for seq, reason, _ in actual if reason == "time_of_day"] == [
        3,
        4,
        5,
        6,
        9,
        10,
    ]
    assert [seq for seq, reason, _ in actual if reason == "ok"] == list(range(3, 11))
    assert [seq for seq, reason, _ in actual if reason == "banned_country"] == [1, 2]


def test_txns_over_velocity_threshold_are_flagged_until_period_ends(spark):
    rows = [
        *make_txn_burst(1, "V", "10:00", 17),
        make_txn(18, "V", "10:14:59.999"),
        make_txn(19, "V", "10:15"),
    ]
    expected = [(n, "velocity" if n > 15 else "ok", n) for n in range(1, 19)] + [
        (19, "ok", 1)
    ]
    assert verdicts(spark, rows) == expected
    assert (
        verdicts(
            spark, [row | {"msg_key": str(row["seq"]), "txn_count": 99} for row in rows]
        )
        == expected
    )


def test_burst_across_period_boundary_is_accepted(spark):
    assert verdicts(spark, make_txn_burst(0, "W", "10:14:50", 20)) == [
        (n, "ok", n % 10 + 1) for n in range(20)
    ]


def test_periods_before_unix_epoch_are_aligned(spark):
    times = [
        "1969-12-31 22:44:59.999",
        "1969-12-31 22:45",
        "1969-12-31 22:59:59.999",
        "1969-12-31 23:00",
    ]
    assert [
        count
        for _, _, count in verdicts(
            spark, [make_txn(i, time=t) for i, t in enumerate(times)]
        )
    ] == [1, 1, 2, 1]


def test_stateless_flags_preserve_input_txn_count(spark):
    rows = [make_txn(1, country="Afghanistan", txn_count=7), make_txn(2, txn_count=8)]
    assert verdicts(spark, rows, AS_CODED_RULES) == [
        (1, "banned_country", 7),
        (2, "ok", 1),
        (2, "time_of_day", 8),
    ]


@pytest.mark.parametrize("mode", Mode)
def test_missing_values_are_invalid_unless_country_is_banned(spark, mode):
    rows = [
        make_txn(1, country=None),
        make_txn(2, card=None),
        make_txn(3, time=None),
        make_txn(4, None, None, country="Afghanistan"),
    ]
    assert [reason for _, reason, _ in verdicts(spark, rows, Rules(mode=mode))] == [
        "invalid"
    ] * 3 + ["banned_country"]


@pytest.mark.parametrize(
    ("zone", "instant", "reason"),
    [
        ("Asia/Kolkata", "2024-01-01 18:00", "time_of_day"),
        ("America/New_York", "2024-07-02 03:30", "time_of_day"),
        ("America/New_York", "2024-01-02 03:30", "ok"),
    ],
)
def test_curfew_respects_time_zone_and_dst(spark, zone, instant, reason):
    assert (
        verdicts(spark, [make_txn(1, time=instant)], Rules(time_zone=zone))[0][1]
        == reason
    )


def test_custom_rule_settings_are_applied(spark):
    rules = Rules(("Nepal",), time(22), time(2), threshold=1, period=timedelta(hours=6))
    times = ["01:59:59.999", "02:00", "05:59", "06:00", "22:00"]
    rows = [make_txn(i, time=t, country="Afghanistan") for i, t in enumerate(times)] + [
        make_txn(9, country="Nepal")
    ]
    reasons = [reason for _, reason, _ in verdicts(spark, rows, rules)]
    assert reasons == [
        "time_of_day",
        "ok",
        "velocity",
        "ok",
        "time_of_day",
        "banned_country",
    ]


def test_rules_can_be_disabled(spark):
    rules = Rules(banned_countries=(), curfew_start=time(0), curfew_end=time(0))
    assert {reason for _, reason, _ in verdicts(spark, BOUNDARY_TXNS, rules)} == {"ok"}


def test_backlog_triggers_velocity_rule_only_by_ingestion_time(spark):
    rows = [
        make_txn(hour, time=f"{hour:02d}:00", ingest_ts=at("20:00"))
        for hour in range(16)
    ]
    assert verdicts(spark, rows)[-1] == (15, "ok", 1)
    assert verdicts(spark, rows, Rules(), ARRIVAL_ORDER)[-1] == (15, "velocity", 16)


def test_verdicts_do_not_depend_on_partitioning(spark):
    txns_df = frame(spark, generate_edge_case_transactions())
    assert collect_sorted_tuples(screen(txns_df.coalesce(1))) == collect_sorted_tuples(
        screen(txns_df.repartition(7, "store_id"))
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"threshold": -1},
        {"period": timedelta(0)},
        {"period": timedelta(microseconds=1500)},
        {"time_zone": "Nowhere/City"},
        {"curfew_start": time(23, 30, 5)},
        {"banned_countries": "Nepal"},
        {"mode": "as_coded"},
    ],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        Rules(**settings)


@pytest.mark.parametrize("mode", Mode)
def test_screening_plan_has_one_scan_one_shuffle_and_no_python_udfs(
    spark, small_data, capsys, mode
):
    plan = get_physical_plan(
        screen(read_transactions(spark, small_data), Rules(mode=mode)).select(
            "seq", "reason"
        ),
        capsys,
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "Python" not in plan
    assert "item" not in plan


def test_staging_plan_has_no_shuffle(spark, small_data, capsys):
    plan = get_physical_plan(
        stage(read_transactions(spark, small_data), AS_CODED_RULES), capsys
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 0)
