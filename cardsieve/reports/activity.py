"""Approximate distinct counts of active cards over any date range, using one sketch per day and country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from cardsieve.functions.clock import utc_day

# A theta sketch keeps the 2^14 lowest hashes: at most 128 KB, with a standard error of 0.8%.
# Unlike Spark's HyperLogLog, its estimate doesn't depend on row order.
_SKETCH_LG_NOM_ENTRIES = 14


def build_daily_sketches(txns: DataFrame) -> DataFrame:
    """Compute the transaction count and a theta `sketch` of card IDs per ingest day and country."""
    # Hash first because the sketch ignores empty strings, which are valid card IDs.
    card_sketch = theta_sketch_agg(xxhash64("card_id"), _SKETCH_LG_NOM_ENTRIES)
    return (
        txns.dropna(subset=["card_id", "country"])
        .groupBy(utc_day("ingest_ts").alias("ingest_day"), "country")
        .agg(count("*").alias("txns"), card_sketch.alias("sketch"))
    )


def estimate_active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct `cards` per country across all the given days."""
    estimated_cards = theta_sketch_estimate(
        theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES)
    )
    return sketches.groupBy("country").agg(estimated_cards.alias("cards"))


def estimate_daily_and_weekly_cards(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct cards for each day and country with activity."""
    is_same_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("ingest_day", "age").alias("ingest_day"), "country")
        .agg(
            F.max(when(is_same_day, col("txns"))).alias("txns"),
            F.max(when(is_same_day, theta_sketch_estimate("sketch"))).alias(
                "day_cards"
            ),
            theta_sketch_estimate(
                theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES)
            ).alias("week_cards"),
        )
        .filter(col("txns").isNotNull())
    )
