"""Generate a small synthetic test dataset with a high density of edge cases.

One hot card has 40% of the rows, mostly in one 15-minute period. Timestamps fall on and around period,
curfew, day and week boundaries, with many ties. Values include nulls, empty strings, case variants and
non-BMP characters. One payload is resent, one record redelivered and one transaction reviewed hundreds of times.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.support import (
    MILLISECOND,
    as_record,
    at,
    make_record,
    make_txn,
    write_data_folder,
)

CARD_IDS = ["A", "a", "A ", "", "Aa", "BB", "é💳", "\uffff", "polygenelubricants", None]
COUNTRIES = ["France"] * 20 + [
    "Nepal",
    "Nowhere",
    "",
    "Afghanistan",
    "Iran (Islamic Republic of)",
    "Írán",
    None,
]
COUNTRY_TIME_ZONES = {
    "France": "Europe/Paris",
    "Nepal": "Asia/Kathmandu",
    "": None,
    "Írán": "+03:30",
}
BASE_TIMESTAMPS = [
    "1969-12-31 23:15",
    "2024-03-10 04:30",
    "2024-03-10 23:30",
    "2024-03-11 00:00",
    "2024-03-18 02:10",
    "2024-03-25 00:00",
    "2024-03-31 21:30",
]
QUARTER_HOUR = timedelta(minutes=15)
DAY = timedelta(days=1)
ZERO_DURATION = timedelta(0)
DELAYS = [ZERO_DURATION] * 12 + [
    MILLISECOND,
    QUARTER_HOUR,
    QUARTER_HOUR + MILLISECOND,
    DAY,
    DAY + MILLISECOND,
    9 * DAY,
    -MILLISECOND,
    -DAY,
    -DAY - MILLISECOND,
]

# Synthetic payloads, deliberately corrupted for the tests.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{bad",
    b"[1]",
    b"null",
    b"{}",
    b'{"amount":"1,5"}',
    b'{"itemPurchased":"caf\xe9"}',
]


def generate_edge_case_transactions(seed: int = 1) -> list[dict]:
    rng = random.Random(seed)
    rows = []
    for _ in range(1500):
        card_id = (
            "HOT" if rng.random() < 0.3 else rng.choice(CARD_IDS[:3] * 3 + CARD_IDS)
        )
        if card_id == "HOT" and rng.random() < 0.5:
            purchase_ts = (
                at("2024-03-18 02:00") + rng.randrange(90) * 10_000 * MILLISECOND
            )
        else:
            offset = rng.choice(
                [
                    ZERO_DURATION,
                    ZERO_DURATION,
                    MILLISECOND,
                    -MILLISECOND,
                    QUARTER_HOUR,
                    rng.randrange(-(10**6), 10**7) * MILLISECOND,
                ]
            )
            purchase_ts = at(rng.choice(BASE_TIMESTAMPS)) + offset
        rows.append(
            make_txn(
                0,
                card_id,
                None if rng.random() < 0.02 else purchase_ts,
                ingest_ts=max(purchase_ts + rng.choice(DELAYS), at("2024-03-04 00:00")),
                msg_key=rng.choice([None, "gateway", "HOT"]),
                item=rng.choice(["book", 'a "b"\nc\\', "", None]),
                amount=rng.choice([0.1, 0.2, 0.0, -7.35, 99_999_999.99, 0.001]),
                zip_code=rng.choice(["00412", None]),
                country=rng.choice(COUNTRIES),
                store_id=rng.choice(
                    ["BIG"] * 10 + [None, "", *(f"S{i}" for i in range(14))]
                ),
                txn_count=rng.choice([None] * 5 + [15, 16, -1]),
            )
        )
    retried_purchase_ts = at("2024-03-18 02:05")
    rows += [
        make_txn(
            0,
            "HOT",
            retried_purchase_ts,
            ingest_ts=retried_purchase_ts + rng.choice(DELAYS),
        )
        for _ in range(300)
    ]
    return [
        row | {"seq": seq}
        for row, seq in zip(rows, rng.sample(range(10**6), len(rows)))
    ]


def write_edge_case_folder(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    txns = generate_edge_case_transactions(seed)
    records = [as_record(row, partition_id=rng.choice([0, 0, 0, 1, 2])) for row in txns]
    records += [
        make_record(
            500_000 + i, payload, partition_id=3, ingest_ts=at(BASE_TIMESTAMPS[2])
        )
        for i, payload in enumerate(MALFORMED_PAYLOADS)
    ]
    records += [
        as_record(txns[0], partition_id=3, msg_offset=offset) for offset in (7, 600_000)
    ]
    records += rng.choices(records, k=50) + [records[len(txns) - 1]] * 500
    rng.shuffle(records)
    return write_data_folder(
        output_dir,
        card_txns=txns,
        txn_records=records,
        staged_records=records,
        lagged_records=_add_read_metadata(rng, records),
        summary_records=_generate_summary_records(rng),
        txn_reviews=_generate_reviews(rng, txns),
        country_zones=[
            {"country": country, "zone_id": zone}
            for country, zone in COUNTRY_TIME_ZONES.items()
        ],
        country_bans=[
            {
                "ban_id": ban_id,
                "country": country,
                "banned_from": at(start),
                "banned_until": end and at(end),
            }
            for ban_id, country, start, end in [
                (5, "Nepal", BASE_TIMESTAMPS[1], BASE_TIMESTAMPS[4]),
                (3, "Nepal", BASE_TIMESTAMPS[2], BASE_TIMESTAMPS[3]),
                (4, "Nepal", BASE_TIMESTAMPS[2], BASE_TIMESTAMPS[3]),
                (9, "Nepal", BASE_TIMESTAMPS[5], None),
                (1, "France", BASE_TIMESTAMPS[3], BASE_TIMESTAMPS[3]),
                (2, "France", BASE_TIMESTAMPS[5], BASE_TIMESTAMPS[1]),
                (7, "", BASE_TIMESTAMPS[0], None),
            ]
        ],
    )


def _add_read_metadata(rng: random.Random, records: list[dict]) -> list[dict]:
    read_lags = [*DELAYS, 7 * DAY, 7 * DAY + MILLISECOND]
    ingest_ts_overrides = [{}] * 40 + [
        {"ingest_ts": at("2034-01-01 00:00")},
        {"ingest_ts": at("1970-01-01 00:00")},
    ]
    return [
        row
        | {"read_id": read_id, "read_ts": row["ingest_ts"] + rng.choice(read_lags)}
        | rng.choice(ingest_ts_overrides)
        for read_id, row in enumerate(records)
    ]


def _generate_reviews(rng: random.Random, txns: list[dict]) -> list[dict]:
    review_delays = [
        -MILLISECOND,
        ZERO_DURATION,
        DAY,
        DAY,
        7 * DAY,
        7 * DAY + MILLISECOND,
    ]
    hot_txn = next(row for row in txns if row["country"] == "Afghanistan")
    reviewed_txns = (
        rng.choices(txns[:400], k=500)
        + [hot_txn] * 250
        + [make_txn(-1, time=BASE_TIMESTAMPS[1])]
    )
    return [
        {
            "review_id": review_id,
            "seq": row["seq"],
            "is_fraud": rng.choice(
                [row["ingest_ts"] > at(BASE_TIMESTAMPS[3]), False, None]
            ),
            "reviewed_ts": row["ingest_ts"] + rng.choice(review_delays),
        }
        for review_id, row in enumerate(reviewed_txns)
    ]


def _generate_summary_records(rng: random.Random) -> list[dict]:
    payloads = MALFORMED_PAYLOADS + [
        json.dumps(
            {
                "creditCardId": rng.choice([*CARD_IDS[2:], "IDLE"]),
                "purchaseTotal": rng.choice([0.1, "12.5", None, "n/a"]),
                "totalNumberOfTransactions": rng.choice([3, "4", None, 2**31 - 1]),
            }
        )
        for _ in range(60)
    ]
    records = [
        make_record(
            offset,
            payload,
            partition_id=offset % 2,
            ingest_ts=at(rng.choice(BASE_TIMESTAMPS[1:3])),
        )
        for offset, payload in enumerate(payloads)
    ]
    return records + records[-5:]
