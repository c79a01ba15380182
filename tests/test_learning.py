import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_if, expr

from cardsieve import screen
from cardsieve.learning import fraud_model
from cardsieve.learning.features import FEATURES, compute_features
from cardsieve.learning.segments import (
    assign_segments,
    compute_card_features,
    segment_cards,
)
from cardsieve.operators.lookups import labels, with_label
from cardsieve.queries.learning import (
    TRAINING_CUTOFF,
    card_segments,
    fraud_model_scores,
    fraud_scores_stream,
    rule_discovery,
)
from cardsieve.sources.tables import read_table, read_transactions
from tests.support import (
    at,
    collect_dicts,
    frame,
    read_table_rows,
    collect_sorted_tuples,
    make_txn,
    write_data_folder,
)


def test_features_reflect_cumulative_card_history(spark):
    rows = [
        make_txn(1, time="10:00", amount=np.e - 0.9999),
        make_txn(2, time="10:14", amount=np.e**3 - 0.9999, country="Afghanistan"),
        make_txn(3, time=None, ingest_ts=at("10:15"), amount=0.0, country=None),
        make_txn(4, card=None, amount=0.0),
    ]
    assert collect_sorted_tuples(
        compute_features(frame(spark, rows)), "seq", *FEATURES
    ) == [
        (1, 1, 0, 600, 0, 1, 1, 1, 1),
        (2, 3, 2, 614, 1, 2, 1 / 2, 2, 2),
        (3, 0, -2, 615, 0, 3, 1 / 3, 1, 3),
        (4, 0, 0, 600, 0, 1, 1, 1, 1),
    ]


def test_features_do_not_leak_future_transactions(spark, awkward_data, tiny_pieces):
    txns_df = read_transactions(spark, awkward_data)
    is_before_cutoff = col("ingest_ts") < at("2024-03-18 02:07")
    assert collect_sorted_tuples(
        compute_features(txns_df).filter(is_before_cutoff)
    ) == collect_sorted_tuples(compute_features(txns_df.filter(is_before_cutoff)))


def test_feature_plan_has_one_shuffle_and_no_explode(spark, capsys):
    compute_features(frame(spark, [make_txn(1), make_txn(2)])).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange hashpartitioning"),
        plan.count("Sort ["),
        plan.count("Generate"),
    ) == (1, 2, 0)


def test_card_history_carries_across_hot_key_splits(spark, tiny_pieces):
    rows, totals, expected = [], Counter(), []
    for seq in range(600):
        day = 4 + seq // 200
        minute = seq % 200 // 4
        country = [None, "Peru", "Mali"][seq % 7 % 3]
        log_amount = seq % 5
        ingest_ts = at(f"2024-03-{day:02d} 10:{minute:02d}")
        num_copies = 1 + (seq % 50 == 9)
        rows += [
            make_txn(
                seq,
                ingest_ts=ingest_ts,
                country=country,
                amount=np.e**log_amount - 0.9999,
            )
        ] * num_copies
        totals.update(
            ["card", country, day, (day, minute // 15), *["log_amounts"] * log_amount]
            * num_copies
        )
        deviation = log_amount - (totals["log_amounts"] - log_amount) / max(
            totals["card"] - 1, 1
        )
        counts = (
            totals["card"],
            totals[country] / totals["card"],
            totals[day, minute // 15],
            totals[day],
        )
        expected.append((seq, pytest.approx(deviation), *counts))
    assert (
        collect_sorted_tuples(
            compute_features(frame(spark, rows)),
            "seq",
            "log_amount_vs_usual",
            *FEATURES[4:],
        )
        == expected
    )


@pytest.fixture(scope="module")
def backtested(spark, medium_data, tmp_path_factory) -> tuple[list[tuple], dict]:
    output_dir = str(tmp_path_factory.mktemp("backtest"))
    txns_df = read_transactions(spark, medium_data)
    reviews_df = read_table(spark, medium_data, "txn_reviews")
    scores = collect_sorted_tuples(
        fraud_model.backtest(txns_df, reviews_df, TRAINING_CUTOFF, output_dir)
    )
    return scores, {
        row["scorer"]: row
        for row in collect_dicts(spark.read.parquet(f"{output_dir}/quality"))
    }


def test_model_outperforms_fixed_rules_on_holdout(spark, medium_data, backtested):
    scores, metrics = backtested
    holdout_seqs = [
        row["seq"]
        for row in read_table_rows(medium_data, "card_txns")
        if row["ingest_ts"] >= TRAINING_CUTOFF
    ]
    assert [seq for seq, _, _ in scores] == sorted(holdout_seqs)
    assert all(0 <= score <= 1 for _, _, score in scores)
    label_by_seq = dict(
        collect_sorted_tuples(labels(read_table(spark, medium_data, "txn_reviews")))
    )
    fraud_scores, legit_scores = (
        np.array([s for seq, _, s in scores if label_by_seq.get(seq) is label])
        for label in (True, False)
    )
    auc = (np.sign(fraud_scores[:, None] - legit_scores).mean() + 1) / 2
    assert auc > 0.85
    assert metrics["model"]["auc"] == pytest.approx(auc, abs=0.002)
    assert metrics["model"]["auc"] > metrics["fixed_rules"]["auc"] + 0.1


def test_scores_do_not_depend_on_post_cutoff_reviews_or_row_order(
    spark, medium_data, backtested, tmp_path
):
    reviews = [
        row
        for row in read_table_rows(medium_data, "txn_reviews")
        if row["reviewed_ts"] < TRAINING_CUTOFF
    ]
    data_dir = write_data_folder(
        tmp_path,
        card_txns=read_table_rows(medium_data, "card_txns")[::-1],
        txn_reviews=reviews,
    )
    assert collect_sorted_tuples(fraud_model_scores(spark, data_dir)) == backtested[0]


def test_streaming_scores_match_batch_scores(spark, medium_data, backtested):
    assert (
        collect_sorted_tuples(fraud_scores_stream(spark, medium_data)) == backtested[0]
    )


def test_streaming_scores_match_batch_scores_on_edge_cases(
    spark, awkward_data, tiny_pieces
):
    assert collect_sorted_tuples(
        fraud_scores_stream(spark, awkward_data)
    ) == collect_sorted_tuples(fraud_model_scores(spark, awkward_data))


@pytest.mark.parametrize(("finding", "score"), [(None, 0.0), (False, 0.0), (True, 1.0)])
def test_scoring_handles_single_class_or_missing_labels(
    spark, tmp_path, finding, score
):
    txns = [
        *(make_txn(seq) for seq in range(30)),
        make_txn(99, None, None, ingest_ts=TRAINING_CUTOFF, item=None),
    ]
    reviews = [
        {"review_id": seq, "seq": seq, "is_fraud": finding, "reviewed_ts": at("12:00")}
        for seq in range(30)
    ]
    data_dir = write_data_folder(tmp_path, card_txns=txns, txn_reviews=reviews)
    assert collect_sorted_tuples(fraud_model_scores(spark, data_dir)) == [
        (99, None, score)
    ]


def compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def find_min_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(40):
        centroids = rng.choice(points, 6, replace=False)
        for _ in range(40):
            assignments = compute_squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == segment].mean(axis=0)
                    for segment in np.unique(assignments)
                ]
            )
        costs.append(compute_squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("folder", ["small_data", "medium_data", "awkward_data"])
def test_segments_have_near_optimal_kmeans_cost(spark, request, folder):
    rows = collect_sorted_tuples(card_segments(spark, request.getfixturevalue(folder)))
    features = np.array([row[1:4] for row in rows])
    segments = np.array([row[4] for row in rows])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(6))
    squared_distances = compute_squared_distances(
        points,
        np.array([points[segments == segment].mean(axis=0) for segment in range(6)]),
    )
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.97
    assert squared_distances[
        np.arange(len(points)), segments
    ].sum() <= 1.25 * find_min_cost(points)


def test_saved_model_assigns_segments_to_new_cards(spark, tmp_path):
    amounts = [0.0] * 200 + [10.0**power for power in range(1, 6)]
    txns_df = frame(
        spark,
        [make_txn(i, f"{i:03d}", amount=amount) for i, amount in enumerate(amounts)],
    )
    segment_by_card = dict(
        collect_sorted_tuples(
            segment_cards(txns_df, f"{tmp_path}/model"), "card_id", "segment"
        )
    )
    assert set(segment_by_card.values()) == set(range(6))
    assigned_df = assign_segments(
        compute_card_features(frame(spark, [make_txn(1, "new", amount=990.0)])),
        f"{tmp_path}/model",
    )
    assert collect_sorted_tuples(assigned_df, "segment") == [(segment_by_card["202"],)]


def test_single_card_yields_single_segment(spark, tmp_path):
    assert collect_sorted_tuples(
        segment_cards(frame(spark, [make_txn(1)]), f"{tmp_path}/model"), "segment"
    ) == [(0,)]


def test_discovered_rules_match_reported_holdout_metrics(spark, medium_data):
    rules = collect_dicts(rule_discovery(spark, medium_data).orderBy("place"))
    txns_df = read_transactions(spark, medium_data)
    reviews_df = read_table(spark, medium_data, "txn_reviews")
    accepted_df = compute_features(txns_df).join(
        screen(txns_df).filter("reason = 'ok'").select("seq", "store_id").fillna(""),
        "seq",
    )
    remaining_df = with_label(
        accepted_df.filter(col("ingest_ts") >= TRAINING_CUTOFF), reviews_df
    )
    for rule in rules:
        comparisons = re.findall(r"(?:^| AND )(\w+ [<>]?=) ", rule["rule"])
        assert len(set(comparisons)) == len(comparisons) <= 3
        counts = (
            remaining_df.filter(rule["rule"])
            .agg(count("*"), count("is_fraud"), count_if("is_fraud"))
            .first()
        )
        assert tuple(counts) == (
            rule["holdout_txns"],
            rule["holdout_labelled"],
            rule["holdout_frauds"],
        )
        remaining_df = remaining_df.filter(~expr(rule["rule"]))
    assert sum(rule["holdout_frauds"] for rule in rules) > 0.6 * sum(
        rule["holdout_labelled"] for rule in rules
    )
    assert sum(rule["holdout_coverage"] for rule in rules) > 0.3
