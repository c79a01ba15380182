"""Summaries of screened transactions. Every function takes the result of `screen`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    inline,
    least,
    lit,
    max_by,
    percentile_approx,
    row_number,
    struct,
    when,
    xxhash64,
)

from cardsieve.functions import money
from cardsieve.functions.clock import utc_day
from cardsieve.functions.predicates import is_flagged
from cardsieve.rules import BANNED_COUNTRY, OK, TIME_OF_DAY, VELOCITY
from cardsieve.schemas import ARRIVAL_ORDER
from cardsieve.sources.storage import materialize


def build_daily_rollup(verdicts: DataFrame) -> DataFrame:
    """Roll up volume by ingest day, verdict and country, with subtotals. `level` is the number of grouping columns."""
    dimensions = ["ingest_day", "reason", "country"]
    # Rollup replicates each input row per level, so pre-aggregate the transactions by card first.
    card_totals = (
        verdicts.withColumn("ingest_day", utc_day("ingest_ts"))
        .groupBy(*dimensions, "card_id")
        .agg(
            count("*").alias("txns"),
            *(F.sum(part).alias(name) for name, part in money.parts("spend").items()),
        )
    )
    return (
        card_totals.rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("level"),
            F.sum("txns").alias("txns"),
            count_distinct("card_id").alias("cards"),
            *(F.sum(name).alias(name) for name in money.part_types("spend")),
        )
        .select(
            "level",
            *dimensions,
            "txns",
            "cards",
            money.combine_parts("spend").alias("total_amount"),
        )
    )


def build_card_profiles(verdicts: DataFrame) -> DataFrame:
    """Summarize each card's flags by rule, accepted spend, peak period count, first flag time and latest verdict."""
    reason = col("reason")
    return (
        verdicts.filter(col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(
            count("*").alias("txns"),
            count_if(reason == BANNED_COUNTRY).alias("banned_txns"),
            count_if(reason == TIME_OF_DAY).alias("curfew_txns"),
            count_if(reason == VELOCITY).alias("velocity_txns"),
            money.total(where=reason == OK).alias("accepted_amount"),
            coalesce(F.max("period_count"), lit(0)).alias("peak_count"),
            F.min(when(is_flagged(), col("purchase_ts"))).alias("first_flag_ts"),
            max_by(reason, struct(*ARRIVAL_ORDER)).alias("last_reason"),
        )
    )


def get_top_flagged_stores(verdicts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each country's `top_n` stores by flag count. Spark applies the limit per task before the shuffle."""
    store_stats = (
        verdicts.dropna(subset=["country", "store_id"])
        .groupBy("country", "store_id")
        .agg(
            count("*").alias("txns"),
            count_if(is_flagged()).alias("flagged_txns"),
            count_distinct(when(is_flagged(), col("card_id"))).alias("flagged_cards"),
        )
        .filter(col("flagged_txns") > 0)
    )
    rank = row_number().over(
        Window.partitionBy("country").orderBy(desc("flagged_txns"), "store_id")
    )
    return store_stats.select(
        "country", rank.alias("place"), *store_stats.columns[1:]
    ).filter(col("place") <= top_n)


def estimate_amount_quantiles(
    verdicts: DataFrame, percentiles: Sequence[int] = (1, 10, 50, 90, 99)
) -> DataFrame:
    """Compute approximate amount percentiles per verdict, with a relative rank error of at most 0.01%."""
    quantiles = percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        verdicts.groupBy("reason")
        .agg(
            count("*").alias("txns"),
            lit(list(percentiles)).alias("percent"),
            quantiles.alias("amount"),
        )
        .select("reason", "txns", inline(arrays_zip("percent", "amount")))
        .select("reason", "percent", "txns", "amount")
    )


def stratified_sample(
    verdicts: DataFrame, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` transactions per ingest day and verdict, each with its sampling weight.

    Rows with the lowest hash of `seq` are selected, so the sample is independent of row order. Spark
    keeps at most `sample_size` rows per stratum in each task before the shuffle.
    """
    strata_columns = ["ingest_day", "reason"]
    population = materialize(
        verdicts.select(utc_day("ingest_ts").alias("ingest_day"), "reason", "seq")
    )
    stratum_window = Window.partitionBy(*strata_columns)
    hash_rank = row_number().over(
        stratum_window.orderBy(xxhash64(lit(seed), "seq"), "seq")
    )
    sampled = population.withColumn("lot", hash_rank).filter(col("lot") <= sample_size)
    return sampled.join(
        population.groupBy(*strata_columns).agg(count("seq").alias("stratum_txns")),
        strata_columns,
    ).select(
        *strata_columns,
        row_number().over(stratum_window.orderBy("seq")).alias("draw"),
        "seq",
        "stratum_txns",
        (col("stratum_txns") / least("stratum_txns", lit(sample_size))).alias("weight"),
    )
