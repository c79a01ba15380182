"""Tests that validate approximate aggregations and sampling against exact results."""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, timestamp_seconds

from cardsieve import screen
from cardsieve.queries import common_sql
from cardsieve.queries.live import approx_hot_cards_stream
from cardsieve.queries.reporting import (
    approx_active_cards,
    approx_amount_quantiles,
    review_sample,
)
from cardsieve.reports.activity import estimate_active_cards, build_daily_sketches
from cardsieve.reports.verdicts import stratified_sample
from cardsieve.sources.tables import read_transactions
from tests.support import (
    connect_duckdb,
    get_physical_plan,
    read_table_rows,
    collect_sorted_tuples,
)


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_verdicts(data_dir: str, columns: str) -> list[tuple]:
    return (
        connect_duckdb(data_dir)
        .sql(
            f"WITH {common_sql.VERDICTS_CTE} SELECT {columns} FROM verdicts GROUP BY ALL"
        )
        .fetchall()
    )


def test_active_card_estimates_are_close_to_exact_counts(spark, data_dir):
    cards_by_day_country = defaultdict(list)
    for row in read_table_rows(data_dir, "card_txns"):
        if row["card_id"] is not None and row["country"] is not None:
            cards_by_day_country[row["ingest_ts"].date(), row["country"]].append(
                row["card_id"]
            )
    estimates = collect_sorted_tuples(approx_active_cards(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(cards)) for key, cards in cards_by_day_country.items()
    )
    for day, country, _, daily_estimate, weekly_estimate in estimates:
        weekly_cards = {
            card
            for days_ago in range(7)
            for card in cards_by_day_country.get(
                (day - timedelta(days_ago), country), []
            )
        }
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(set(cards_by_day_country[day, country])), len(weekly_cards)), rel=0.04
        )


def test_sketches_have_bounded_size_and_ignore_duplicates_and_order(spark):
    txns_df = spark.range(400_000).select(
        (col("id") % 300_000).cast("string").alias("card_id"),
        lit("France").alias("country"),
        timestamp_seconds(col("id")).alias("ingest_ts"),
    )
    assert (
        build_daily_sketches(txns_df).agg(F.max(length("sketch"))).first()[0] < 140_000
    )
    estimate = collect_sorted_tuples(
        estimate_active_cards(build_daily_sketches(txns_df))
    )
    assert estimate == [("France", pytest.approx(300_000, rel=0.04))]
    assert (
        collect_sorted_tuples(
            estimate_active_cards(
                build_daily_sketches(txns_df.union(txns_df).repartition(3))
            )
        )
        == estimate
    )


def test_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    amounts = dict(query_exact_verdicts(data_dir, "reason, list(amount)"))
    estimates = collect_sorted_tuples(approx_amount_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (reason, p) for reason in sorted(amounts) for p in (1, 10, 50, 90, 99)
    ]
    for reason, percentile, txn_count, amount in estimates:
        assert txn_count == len(amounts[reason])
        assert amount in amounts[reason]
        assert (
            sum(other < amount for other in amounts[reason])
            <= (percentile / 100 + 0.001) * txn_count + 1
        )
        assert (
            sum(other <= amount for other in amounts[reason])
            >= (percentile / 100 - 0.001) * txn_count - 1
        )


def test_hot_cards_satisfy_heavy_hitter_bounds(spark, data_dir):
    rows = [
        row
        for row in read_table_rows(data_dir, "card_txns")
        if row["card_id"] is not None
    ]
    daily_counts = Counter(row["ingest_ts"].date() for row in rows)
    daily_card_counts = Counter(
        (row["ingest_ts"].date(), row["card_id"]) for row in rows
    )
    hot_cards = collect_sorted_tuples(approx_hot_cards_stream(spark, data_dir))
    assert {row[:2] for row in hot_cards} >= {
        key for key, n in daily_card_counts.items() if n >= 0.01 * daily_counts[key[0]]
    }
    for day, card, estimate, day_txns in hot_cards:
        assert day_txns == daily_counts[day]
        assert (
            daily_card_counts[day, card]
            >= 0.005 * day_txns
            >= abs(estimate - daily_card_counts[day, card])
        )


def test_sample_fills_every_stratum_without_bias(spark, data_dir):
    strata = {
        row[:2]: row[2]
        for row in query_exact_verdicts(
            data_dir, "ingest_day, reason, list(seq ORDER BY seq)"
        )
    }
    samples = defaultdict(list)
    for day, reason, draw, seq, stratum_size, weight in collect_sorted_tuples(
        review_sample(spark, data_dir)
    ):
        samples[day, reason].append(seq)
        assert (draw, stratum_size, weight) == (
            len(samples[day, reason]),
            len(strata[day, reason]),
            stratum_size / min(stratum_size, 25),
        )
    assert {key: len(set(seqs)) for key, seqs in samples.items()} == {
        key: min(len(s), 25) for key, s in strata.items()
    }
    assert all(seqs == sorted(seqs) for seqs in samples.values())
    ranks = [
        (strata[key].index(seq) + 0.5) / len(strata[key])
        for key, seqs in samples.items()
        for seq in seqs
    ]
    assert mean(ranks) == pytest.approx(0.5, abs=1.5 / len(ranks) ** 0.5)


def test_sample_ignores_row_order_and_applies_limit_before_shuffle(
    spark, awkward_data, capsys
):
    verdicts_df = screen(read_transactions(spark, awkward_data))
    sample_df = stratified_sample(verdicts_df)
    assert "25, Partial" in get_physical_plan(sample_df, capsys)
    assert collect_sorted_tuples(sample_df) == collect_sorted_tuples(
        stratified_sample(verdicts_df.repartition(5))
    )
    assert collect_sorted_tuples(sample_df) != collect_sorted_tuples(
        stratified_sample(verdicts_df, seed=1)
    )
