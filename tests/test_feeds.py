import random
from itertools import pairwise

from cardsieve.reports.feeds import find_offset_gaps, find_first_invalid_records
from cardsieve.schemas import RECORD_SCHEMA
from tests.support import as_record, frame, make_record, collect_sorted_tuples, make_txn

OFFSETS = {
    0: [7],
    1: list(range(200)),
    2: [0, 63, 64, 127, 129, 500, 500],
    3: random.Random(1).choices(range(-300, 40_000), k=3000),
    4: [0, 2**63 - 3, 2**63 - 1],
}


def test_finds_offset_gaps_within_and_across_bitmap_words(spark, tiny_pieces):
    expected = []
    for partition, offsets in OFFSETS.items():
        unique_offsets = sorted(set(offsets))
        gaps = [
            curr - prev - 1
            for prev, curr in pairwise(unique_offsets)
            if curr - prev > 1
        ]
        counts = (
            len(unique_offsets),
            len(offsets) - len(unique_offsets),
            len(gaps),
            sum(gaps),
            max(gaps, default=0),
        )
        expected.append((partition, unique_offsets[0], unique_offsets[-1], *counts))
    rows = [
        make_record(offset, None, partition_id=partition_id)
        for partition_id, offsets in OFFSETS.items()
        for offset in offsets
    ]
    assert (
        collect_sorted_tuples(find_offset_gaps(frame(spark, rows, RECORD_SCHEMA)))
        == expected
    )


def test_finds_first_invalid_record_per_partition(spark):
    valid_rows = [as_record(make_txn(offset)) for offset in range(200)]
    invalid_rows = [as_record(make_txn(70, card=None)), make_record(199, "{")]
    mixed_rows = [
        row for row in valid_rows if row["msg_offset"] not in (70, 199)
    ] + invalid_rows
    rows = mixed_rows * 2 + [row | {"partition_id": 1} for row in valid_rows]
    first_invalid_df = find_first_invalid_records(frame(spark, rows, RECORD_SCHEMA))
    assert collect_sorted_tuples(first_invalid_df) == [
        (0, 70, "missing_card", 70, 130),
        (1, None, None, 200, 0),
    ]
