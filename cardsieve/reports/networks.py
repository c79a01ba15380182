"""Network analysis of cards linked by shared stores."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from cardsieve.functions.clock import DAY, to_millis, millis_between, period_index
from cardsieve.functions.predicates import is_velocity_eligible, first_match, over_limit
from cardsieve.operators.graph import find_connected_components, personalized_pagerank
from cardsieve.operators.lookups import filter_confirmed_frauds
from cardsieve.operators.running import min_of, running
from cardsieve.operators.skew import find_hot_keys, skew_aware_join, salted_join
from cardsieve.operators.velocity import count_per_period
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.sources.storage import materialize


def find_points_of_compromise(
    txns: DataFrame, reviews: DataFrame, lookback: timedelta = 14 * DAY
) -> DataFrame:
    """Find stores that cards used within `lookback` before their first confirmed fraud, and the share of such cards."""
    valid_txns = txns.dropna(subset=["card_id", "purchase_ts"])
    first_frauds = (
        filter_confirmed_frauds(valid_txns, reviews)
        .groupBy("card_id")
        .agg(F.min("purchase_ts").alias("fraud_ts"))
    )
    time_to_fraud_ms = millis_between("purchase_ts", "fraud_ts")
    is_in_lookback = (time_to_fraud_ms > 0) & (time_to_fraud_ms <= to_millis(lookback))
    return (
        skew_aware_join(
            valid_txns.dropna(subset=["store_id"]),
            first_frauds,
            ["card_id"],
            "seq",
            "left",
        )
        .groupBy("store_id", "card_id")
        .agg(F.min(when(is_in_lookback, col("purchase_ts"))).alias("exposure_ts"))
        .groupBy("store_id")
        .agg(
            count("exposure_ts").alias("exposed_cards"),
            count("*").alias("cards"),
            (count("exposure_ts") / count("*")).alias("exposed_share"),
            F.min("exposure_ts").alias("first_exposure_ts"),
        )
        .filter(col("exposed_cards") > 0)
    )


def find_card_rings(txns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Group velocity-flagged cards into connected components, linking cards flagged at the same store and day.

    Each card is linked to the minimum card ID for that store and day, which avoids pairwise edges.
    """
    flagged_txns = count_per_period(
        txns.filter(is_velocity_eligible(rules)), rules.period
    ).filter(over_limit(rules, "period_count"))
    visits = materialize(
        flagged_txns.groupBy(
            "card_id", "store_id", period_index("purchase_ts", DAY).alias("day")
        ).count()
    )
    edges = running(
        visits.dropna(subset=["store_id"]),
        ["store_id", "day"],
        ["card_id"],
        b=min_of(col("card_id")),
    )
    components = find_connected_components(
        edges.select(col("card_id").alias("a"), "b")
    ).withColumnRenamed("node", "card_id")
    ring_members = materialize(
        visits.groupBy("card_id")
        .agg(F.sum("count").alias("flagged_txns"))
        .join(components, "card_id", "left")
        .select("card_id", coalesce("root", "card_id").alias("ring_id"), "flagged_txns")
    )
    ring_sizes = ring_members.groupBy("ring_id").agg(
        count("*").alias("ring_cards"), F.sum("flagged_txns").alias("ring_flagged_txns")
    )
    return skew_aware_join(
        ring_members, ring_sizes, ["ring_id"], spread="card_id"
    ).select("card_id", *ring_sizes.columns)


def propagate_risk(
    txns: DataFrame, reviews: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score cards and stores by personalized PageRank, seeded from cards with confirmed fraud. Scores sum to 1."""
    visits = txns.dropna(subset=["card_id", "store_id"]).select("card_id", "store_id")
    fraud_cards = filter_confirmed_frauds(txns, reviews).select("card_id").distinct()
    seed_cards = materialize(
        fraud_cards.join(visits.select("card_id").distinct(), "card_id", "left_semi")
    )
    seed_weights = seed_cards.withColumn("start", lit(1 / max(seed_cards.count(), 1)))
    hot_cards = find_hot_keys(visits, ["card_id"])
    edges = salted_join(
        visits.distinct(), seed_weights, ["card_id"], hot_cards, "store_id", "left"
    )
    graph = materialize(
        edges.fillna({"start": 0.0}).withColumnsRenamed(
            {"card_id": "left", "store_id": "right"}
        )
    )
    return personalized_pagerank(graph, iterations, damping).select(
        first_match({"card": col("side") == "left"}, otherwise="store").alias(
            "node_type"
        ),
        col("node").alias("node_id"),
        "degree",
        col("weight").alias("risk"),
    )
