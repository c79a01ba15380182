import random
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardsieve.functions.chains import find_chain_ends, find_reachable
from cardsieve.operators.anchored import count_in_anchored_windows
from cardsieve.operators.velocity import count_trailing_window
from tests.support import (
    MILLISECOND,
    at,
    frame,
    sort_rows,
    session_setting,
    collect_sorted_tuples,
    make_txn,
)

PERIOD = timedelta(minutes=15)


def generate_purchases(seed: int) -> list[dict]:
    """Generate two days of purchases around the epoch, with a hot card, timestamp ties, exact one-period gaps and long idle gaps."""
    rng = random.Random(seed)
    gaps = (
        [0 * MILLISECOND] * 5
        + [MILLISECOND, PERIOD / 15, PERIOD / 5, PERIOD / 3] * 8
        + [PERIOD - MILLISECOND, PERIOD]
    )
    rows, purchase_ts = [], at("1969-12-31 03:07")
    for seq in rng.sample(range(1000), 1000):
        purchase_ts += 40 * PERIOD if rng.random() < 0.002 else rng.choice(gaps)
        rows.append(
            make_txn(seq, rng.choice(["busy"] * 17 + ["", "a", "b"]), purchase_ts)
        )
    return sorted(rows, key=lambda row: (row["purchase_ts"], row["seq"]))


def compute_brute_force_anchored_windows(rows: list[dict]) -> list[tuple]:
    expected, open_windows = [], {}
    for row in rows:
        window_start, count = open_windows.get(row["card_id"], (None, 0))
        if window_start is None or row["purchase_ts"] >= window_start + PERIOD:
            window_start, count = row["purchase_ts"], 0
        open_windows[row["card_id"]] = (window_start, count + 1)
        expected.append((row["seq"], row["card_id"], window_start, count + 1))
    return sort_rows(expected)


def test_anchored_windows_span_arrow_batches(spark):
    rows = generate_purchases(0)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert collect_sorted_tuples(
            count_in_anchored_windows(frame(spark, rows), PERIOD)
        ) == compute_brute_force_anchored_windows(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_anchored_windows_span_blocks_for_hot_card(spark, tiny_pieces, seed):
    rows = generate_purchases(seed)
    assert collect_sorted_tuples(
        count_in_anchored_windows(frame(spark, rows), PERIOD)
    ) == compute_brute_force_anchored_windows(rows)


def test_finds_reachable_nodes_and_chain_ends():
    successors = np.array([2, 4, 3, 6, 5, 8, 7, 8])
    assert np.flatnonzero(find_reachable(successors, np.arange(8) == 0)).tolist() == [
        0,
        2,
        3,
        6,
        7,
    ]
    assert find_chain_ends(successors).tolist() == [7, 5, 7, 7, 5, 5, 7, 7]


@given(st.lists(st.tuples(st.integers(1, 3), st.booleans()), min_size=1, max_size=40))
def test_pointer_doubling_matches_sequential_traversal(nodes):
    successors = np.minimum(
        np.arange(len(nodes)) + [step for step, _ in nodes], len(nodes)
    )
    expected = [is_source for _, is_source in nodes] + [False]
    actual = find_reachable(successors, np.array(expected[:-1]))
    for index, successor in enumerate(successors):
        expected[successor] |= expected[index]
    assert actual.tolist() == expected[:-1]


def test_trailing_counts_match_brute_force(spark):
    rows = generate_purchases(3)
    expected = [
        (
            row["seq"],
            sum(
                r["card_id"] == row["card_id"]
                and row["purchase_ts"] - r["purchase_ts"] < PERIOD
                for r in rows[:end]
            ),
        )
        for end, row in enumerate(rows, 1)
    ]
    assert collect_sorted_tuples(
        count_trailing_window(frame(spark, rows), PERIOD), "seq", "trailing_count"
    ) == sorted(expected)
