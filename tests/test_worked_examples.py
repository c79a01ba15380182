"""Test queries on small synthetic edge-case datasets against hand-computed results."""

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from cardsieve.cli import get_named_queries
from tests.support import (
    MILLISECOND,
    as_record,
    at,
    make_txn_burst,
    sort_rows,
    collect_sorted_tuples,
    make_txn,
    write_data_folder,
)

DAY = timedelta(days=1)
QUARTER = timedelta(minutes=15)
JAN_1 = date(2024, 1, 1)
BANNED = "Afghanistan"
IRAN = "Iran (Islamic Republic of)"

# Card V exceeds the velocity limit on its 16th purchase, the last in its 15-minute window. The count resets on the next one.
EDGE_CASE_TXNS = [
    *make_txn_burst(1, "V", "10:00", 15),
    make_txn(16, "V", "10:14:59.999", amount=0.1),
    make_txn(17, "V", "10:15", amount=0.2),
    make_txn(20, "N", "23:29:59.999", txn_count=15),
    make_txn(21, "N", "23:30", txn_count=16),
    make_txn(22, "N", "23:59:59.999", country=BANNED),
    make_txn(23, "N", "2024-01-02 00:00", country="afghanistan"),
    make_txn(30, None, None, country=IRAN),
    make_txn(31, "X", country=None),
    make_txn(32, "X", None),
]


def make_txn_variant_tables(arg_name: str, values: list) -> dict:
    """Build input tables with one transaction for each value of the given `make_txn` argument."""
    return {
        "card_txns": [
            make_txn(seq, **{arg_name: value}) for seq, value in enumerate(values)
        ]
    }


def make_review(
    review_id: int,
    seq: int,
    is_fraud: bool | None,
    reviewed_at: str = "2024-02-01 00:00",
) -> dict:
    return {
        "review_id": review_id,
        "seq": seq,
        "is_fraud": is_fraud,
        "reviewed_ts": at(reviewed_at),
    }


def make_ban(ban_id: int, start: str, end: str | None) -> dict:
    return {
        "ban_id": ban_id,
        "country": "France",
        "banned_from": at(start),
        "banned_until": end and at(end),
    }


# Timestamp ties are broken by the higher review_id. A later review with a null is_fraud is ignored.
REVIEWS = [
    make_review(2, 16, True),
    make_review(1, 16, False),
    make_review(3, 16, None, "2024-03-01 00:00"),
    make_review(4, 21, False),
    make_review(5, 1, True),
    make_review(6, 2, False),
]
PARIS_ZONE_ROWS = [{"country": "France", "zone_id": "Europe/Paris"}]
# Purchases made two minutes apart but ingested together, and a burst whose last purchase arrives late.
BACKLOG_TXNS = [
    make_txn(i, "B", at("09:00") + i * timedelta(minutes=2), ingest_ts=at("10:00"))
    for i in range(1, 17)
]
DELAYED_TXNS = [
    *make_txn_burst(21, "D", "10:00", 15),
    make_txn(36, "D", "10:01", ingest_ts=at("10:15")),
]
FRAUD_TS = at("2024-01-20 10:00")

# Query name -> (input table overrides, selected columns, row filter, expected rows).
EXAMPLES = {
    "filter_banned_country": ({}, "seq", "true", [(22,), (30,)]),
    "filter_allowed_country": ({}, "seq", "seq > 20", [(21,), (23,), (32,)]),
    "filter_in_curfew": ({}, "seq", "true", [(21,), (22,)]),
    "filter_outside_curfew": ({}, "seq", "seq >= 20", [(20,), (23,), (31,)]),
    "filter_over_limit": ({}, "seq txn_count", "true", [(21, 16)]),
    "route_by_country": (
        {},
        "seq route",
        "seq BETWEEN 22 AND 31",
        [
            (22, "illegal-trans"),
            (23, "by-cc-trans"),
            (30, "illegal-trans"),
            (31, "quarantine"),
        ],
    ),
    "route_by_time": (
        {},
        "seq reason",
        "seq >= 20",
        [(20, "staged"), (21, "time_of_day"), (23, "staged"), (32, "invalid")],
    ),
    "route_by_time_as_coded": (
        {},
        "seq reason",
        "seq >= 20",
        [(20, "time_of_day"), (21, "staged"), (23, "time_of_day"), (32, "invalid")],
    ),
    "route_by_velocity": (
        {},
        "seq txn_count route",
        "seq BETWEEN 15 AND 17",
        [(15, 15, "processed"), (16, 16, "illegal-trans"), (17, 1, "processed")],
    ),
    "union_flagged": (
        {},
        "seq reason",
        "seq IN (16, 21, 22)",
        [(16, "time_of_day"), (16, "velocity"), (22, "banned_country")],
    ),
    "project_summary": (
        {},
        "seq purchase_total total_txns",
        "seq IN (16, 30)",
        [(16, 0.1, 0), (30, 1.0, 0)],
    ),
    "repeat_card_marker": (
        {},
        "seq purchase_total total_txns",
        "seq IN (1, 17)",
        [(1, 1.0, 0), (17, 0.2, 1)],
    ),
    "running_count": (
        {},
        "seq txn_count",
        "seq IN (16, 17, 30, 32)",
        [(16, 16), (17, 17), (32, 2)],
    ),
    "running_count_stream": (
        {},
        "seq txn_count",
        "seq IN (16, 17, 30, 32)",
        [(16, 16), (17, 17), (32, 2)],
    ),
    "period_count": (
        {},
        "seq txn_count",
        "seq IN (16, 17, 21, 30)",
        [(16, 16), (17, 1), (21, 1)],
    ),
    "period_count_stream": (
        {},
        "seq txn_count",
        "seq IN (16, 17, 21, 30)",
        [(16, 16), (17, 1), (21, 1)],
    ),
    "running_card_totals": (
        {},
        "seq purchase_total total_txns",
        "seq IN (17, 30, 32)",
        [(17, 15.3, 17)],
    ),
    "migration_diff": (
        {},
        "old_outcome new_reason txns cards",
        "ingest_day = '2024-01-01'",
        [
            ("banned_country", "banned_country", 2, 1),
            ("invalid", "invalid", 2, 1),
            ("ok", "time_of_day", 1, 1),
            ("time_of_day+ok", "ok", 17, 2),
            ("time_of_day+velocity", "velocity", 1, 1),
        ],
    ),
    "clock_disagreement": (
        {"card_txns": BACKLOG_TXNS + DELAYED_TXNS},
        "seq purchase_count arrival_count flagged_by delay_ms",
        "true",
        [(16, 2, 16, "arrival", 28 * 60_000), (36, 16, 1, "purchase", 14 * 60_000)],
    ),
    "threshold_period_sweep": (
        {},
        "period_minutes flagged_txns flagged_cards flagged_amount",
        "threshold = 15",
        [
            (1, 0, 0, 0.0),
            (5, 0, 0, 0.0),
            (15, 1, 1, 0.1),
            (60, 2, 1, 0.3),
            (1440, 2, 1, 0.3),
        ],
    ),
    "curfew_sweep": (
        {"txn_reviews": REVIEWS, "country_zones": PARIS_ZONE_ROWS},
        "start_minute txns labelled frauds",
        "clock = 'local' AND txns > 0",
        [(0, 2, 0, 0), (30, 1, 1, 0), (660, 17, 3, 2)],
    ),
    "rule_overlap": (
        {},
        "by_country by_time by_velocity txns cards",
        "by_country OR by_time OR by_velocity",
        [
            (False, False, True, 1, 1),
            (False, True, False, 1, 1),
            (True, False, False, 1, 0),
            (True, True, False, 1, 1),
        ],
    ),
    "rule_precision": (
        {"txn_reviews": REVIEWS},
        "reason txns labelled frauds fraud_amount fraud_rate share_of_frauds",
        "reason <> 'invalid'",
        [
            ("banned_country", 2, 0, 0, 0.0, None, 0.0),
            ("ok", 18, 2, 1, 1.0, 0.5, 0.5),
            ("time_of_day", 1, 1, 0, 0.0, 0.0, 0.0),
            ("velocity", 1, 1, 1, 0.1, 1.0, 0.5),
        ],
    ),
    "country_near_misses": (
        make_txn_variant_tables(
            "country",
            [IRAN, "islamic republic of iran", "ÍRAN", "Iraq", "Afganistn", "Afgnstan"],
        ),
        "country banned_name match_kind",
        "true",
        [
            ("Afganistn", BANNED, "typo"),
            ("islamic republic of iran", IRAN, "same_words"),
            ("ÍRAN", IRAN, "short_name"),
        ],
    ),
    "approx_threshold_calibration": (
        make_txn_variant_tables("card", [*map(str, range(198)), *"V" * 9, *"W" * 4]),
        "budget card_periods threshold",
        "period_minutes = 15",
        [(10, 200, 9), (50, 200, 4), (100, 200, 1)],
    ),
    "period_running_totals": (
        {},
        "seq txn_count period_spend accepted_spend",
        "seq BETWEEN 15 AND 17",
        [(15, 15, 15.0, 15.0), (16, 16, 15.1, 15.0), (17, 1, 0.2, 0.2)],
    ),
    "velocity_episodes": (
        {
            "card_txns": [
                row
                for i, size in enumerate([16, 17, 15, 16])
                for row in make_txn_burst(
                    100 * i, "V", f"10:{15 * i:02}", size, store_id=str(i)
                )
            ]
        },
        "episode_start periods txns stores flagged_txns first_flag_ts",
        "true",
        [
            (at("10:00"), 2, 33, 2, 3, at("10:00:15")),
            (at("10:45"), 1, 16, 1, 1, at("10:45:15")),
        ],
    ),
    "accepted_after_flag": (
        {
            "card_txns": [
                make_txn(1),
                make_txn(2, country=BANNED),
                make_txn(3),
                make_txn(4, time=at("10:00") + DAY),
                make_txn(5, time=at("10:00") + DAY + MILLISECOND),
            ]
        },
        "seq flag_seq gap_ms",
        "true",
        [(3, 2, 0), (4, 2, 86_400_000)],
    ),
    "country_hops": (
        {
            "card_txns": [
                make_txn(1),
                make_txn(2, time="10:15", country=BANNED),
                make_txn(3, time="10:20", country=None),
                make_txn(4, time="10:29:59.999"),
            ]
        },
        "seq previous_seq gap_ms touches_banned",
        "true",
        [(4, 2, 899_999, True)],
    ),
    "resend_false_alarms": (
        {
            "card_txns": [
                make_txn(0, "V"),
                *make_txn_burst(1, "V", "10:00", 16),
                make_txn(17, "V", "10:00:15"),
            ]
        },
        "seq txn_count clean_count finding",
        "true",
        [(15, 16, 15, "inflated"), (16, 17, 16, "genuine"), (17, 18, None, "resend")],
    ),
    "verdict_rollup": (
        {},
        "level ingest_day reason txns cards total_amount",
        "level < 2 OR level = 3 AND country IS NULL",
        [
            (0, None, None, 24, 3, 22.3),
            (1, JAN_1, None, 23, 3, 21.3),
            (1, JAN_1 + DAY, None, 1, 1, 1.0),
            (3, JAN_1, "invalid", 1, 1, 1.0),
        ],
    ),
    "card_risk_profile": (
        {},
        "card_id txns banned_txns curfew_txns velocity_txns accepted_amount peak_count first_flag_ts last_reason",
        "true",
        [
            ("N", 4, 1, 1, 0, 2.0, 1, at("23:30"), "ok"),
            ("V", 17, 0, 0, 1, 15.2, 16, at("10:14:59.999"), "ok"),
            ("X", 2, 0, 0, 0, 0.0, 0, None, "invalid"),
        ],
    ),
    "store_flag_ranking": (
        {
            "card_txns": [
                make_txn(seq, country=BANNED, store_id=store)
                for seq, store in enumerate("zzjihgfedcbaZ")
            ]
        },
        "place store_id flagged_txns flagged_cards",
        "place IN (1, 2, 3, 10, 11)",
        [(1, "z", 2, 1), (2, "Z", 1, 1), (3, "a", 1, 1), (10, "h", 1, 1)],
    ),
    "common_purchase_points": (
        {
            "card_txns": [
                make_txn(1, time=FRAUD_TS, store_id="scene"),
                make_txn(2, time=FRAUD_TS - 14 * DAY),
                make_txn(3, time=FRAUD_TS - MILLISECOND),
                make_txn(
                    4, time=FRAUD_TS - 14 * DAY - MILLISECOND, store_id="too early"
                ),
                make_txn(5, "B"),
            ],
            "txn_reviews": [make_review(1, 1, True)],
        },
        "store_id exposed_cards cards exposed_share first_exposure_ts",
        "true",
        [("S", 1, 2, 0.5, FRAUD_TS - 14 * DAY)],
    ),
    # "A" hashes to 65 and "B" to 66.
    "staged_placement_audit": (
        {
            "staged_records": [
                as_record(make_txn(seq, "AB"[seq > 17]), partition_id=1 + (seq > 15))
                for seq in range(20)
            ]
        },
        "card_id expected_partition records misplaced partitions missed_flags",
        "true",
        [("A", 1, 18, 2, 2, 2)],
    ),
    "shard_balance": (
        {
            "card_txns": [
                *(make_txn(seq, card) for seq, card in enumerate("AAABD")),
                make_txn(9, "B", country=BANNED),
            ]
        },
        "shard txns cards top_card_txns",
        "shard_count = 3",
        [(0, 1, 1, 1), (1, 0, 0, 0), (2, 4, 2, 3)],
    ),
    "arrival_delay_profile": (
        {
            "card_txns": [
                make_txn(seq, time=delay and at("10:00") - delay, ingest_ts=at("10:00"))
                for seq, delay in enumerate(
                    [
                        DAY + MILLISECOND,
                        DAY,
                        -MILLISECOND,
                        QUARTER,
                        QUARTER + MILLISECOND,
                        MILLISECOND,
                        None,
                    ]
                )
            ]
        },
        "txns undated early over_15_minutes over_24_hours other_period out_of_order median_delay_ms",
        "true",
        [(7, 1, 1, 3, 1, 5, 3, 900_000)],
    ),
    "partition_backlog": (
        {
            "lagged_records": [
                as_record(make_txn(1, time="10:05"), read_id=1, read_ts=at("10:30")),
                as_record(make_txn(1, time="10:05"), read_id=2, read_ts=at("12:00")),
                as_record(
                    make_txn(2, time="11:00"), read_id=3, read_ts=at("10:29:59.999")
                ),
            ]
        },
        "period_start arrived consumed backlog oldest_wait_ms",
        "true",
        [
            (at("10:00"), 1, 0, 1, 600_000),
            (at("10:15"), 1, 1, 1, 1_500_000),
            (at("10:30"), 0, 1, 0, None),
        ],
    ),
    # Daylight saving time starts in Paris between the two evenings.
    "screen_local_curfew": (
        make_txn_variant_tables(
            "time",
            [
                "2024-03-30 21:30",
                "2024-03-30 22:30",
                "2024-03-31 21:30",
                "2024-03-31 22:30",
            ],
        )
        | {"country_zones": PARIS_ZONE_ROWS},
        "seq local_minute reason",
        "true",
        [
            (0, 1350, "ok"),
            (1, 1410, "time_of_day"),
            (2, 1410, "time_of_day"),
            (3, 30, "ok"),
        ],
    ),
    "screen_dated_bans": (
        make_txn_variant_tables(
            "time", ["09:59:59.999", None, "11:00", "11:30", "12:00"]
        )
        | {
            "country_bans": [
                make_ban(1, "10:00", "11:00"),
                make_ban(3, "11:00", "12:00"),
                make_ban(2, "11:30", "11:31"),
            ]
        },
        "seq ban_id reason",
        "true",
        [
            (0, None, "ok"),
            (1, 1, "banned_country"),
            (2, 3, "banned_country"),
            (3, 2, "banned_country"),
            (4, None, "ok"),
        ],
    ),
    "screen_rule_change_stream": (
        {"card_txns": make_txn_burst(1, "V", "2024-03-18 02:09:49", 12)},
        "threshold txn_count reason",
        "seq > 10",
        [(10, 12, "velocity"), (15, 11, "ok")],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Run the selected examples concurrently, since Spark overhead dominates the runtime on small inputs."""
    queries = get_named_queries()
    root_dir = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[tuple]:
        tables, columns, row_filter, _ = EXAMPLES[name]
        data_dir = write_data_folder(
            root_dir / name, **{"card_txns": EDGE_CASE_TXNS, **tables}
        )
        return collect_sorted_tuples(
            queries[name](spark, data_dir).filter(row_filter), *columns.split()
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_example, name) for name in selected_names}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == sort_rows(EXAMPLES[name][-1])
