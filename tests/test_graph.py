import random
from collections import defaultdict
from itertools import pairwise

import pytest

from cardsieve.operators.graph import find_connected_components, personalized_pagerank
from cardsieve.reports.networks import find_card_rings
from cardsieve.sources.storage import materialize
from tests.support import make_txn_burst, frame, collect_sorted_tuples


def test_connected_components_of_path_star_and_cycle(spark, tiny_pieces):
    nodes = random.Random(1).sample(range(10_000), 500)
    path = nodes[:70]
    star = nodes[70:490]
    cycle = nodes[490:]
    edges = [
        *pairwise(path),
        *((star[0], node) for node in star),
        *pairwise([*cycle, *cycle]),
        (-1, -1),
    ]
    expected = sorted(
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted_tuples(
            find_connected_components(spark.createDataFrame(edges, "a int, b int"))
        )
        == expected
    )


def test_card_rings_require_same_store_and_day(spark):
    visits = [("D", "01", "X"), ("C", "01", "X"), ("C", "02", "Y"), ("B", "02", "Y")]
    visits += [("A", "03", "Y"), ("E", "01", None), ("F", "01", None)]
    rows = [
        row
        for i, (card, day, store) in enumerate(visits)
        for row in make_txn_burst(
            100 * i, card, f"2024-01-{day} 10:00", 16, store_id=store
        )
    ]
    singletons = [(card, card, 1, 1) for card in "AEF"]
    assert collect_sorted_tuples(find_card_rings(frame(spark, rows))) == sorted(
        singletons + [(card, "B", 3, 4) for card in "BCD"]
    )


@pytest.mark.parametrize("steps", [1, 2, 5])
def test_personalized_pagerank_matches_power_iteration(spark, tiny_pieces, steps):
    rng = random.Random(2)
    pairs = {
        (rng.choice([0, rng.randrange(300)]), rng.choice([0, rng.randrange(300)]))
        for _ in range(900)
    }
    adjacency = defaultdict(list)
    for left, right in pairs:
        adjacency["left", left].append(("right", right))
        adjacency["right", right].append(("left", left))
    seed_weights = {
        (side, node): float(side == "left" and node % 7 == 0)
        for side, node in adjacency
    }
    weights = seed_weights
    for _ in range(steps):
        weights = {
            node: 0.2 * seed_weights[node]
            + 0.8
            * sum(
                weights[neighbor] / len(adjacency[neighbor]) for neighbor in neighbors
            )
            for node, neighbors in adjacency.items()
        }
    rows = [(left, right, seed_weights["left", left]) for left, right in pairs]
    edges_df = spark.createDataFrame(rows, "left int, right int, start double")
    actual = collect_sorted_tuples(
        personalized_pagerank(materialize(edges_df), steps, 0.8)
    )
    assert {(side, node): weight for side, node, _, weight in actual} == pytest.approx(
        weights
    )
    assert all(degree == len(adjacency[side, node]) for side, node, degree, _ in actual)
