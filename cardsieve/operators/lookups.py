"""Lookup joins that enrich transactions with time zones, country bans and fraud labels.

None of these joins uses a broadcast hint. Spark broadcasts a side whose measured size is under its
threshold, as the zone and ban tables are, and shuffles otherwise.
"""

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    find_in_set,
    lead,
    lit,
    max_by,
    struct,
    try_make_timestamp,
    when,
)

from cardsieve.functions.clock import minute_of_day
from cardsieve.sources.storage import materialize


def with_local_time(txns: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the country's `zone_id` and `local_minute`, the local minute of day of the purchase.

    Defaults to UTC if the country has no zone, or its zone is not an IANA name that Spark supports.
    """
    zone = col("zone_id")
    is_iana_name = find_in_set(zone, lit(_get_iana_zone_names())) > 0
    is_supported = try_make_timestamp(
        *map(lit, (2000, 1, 1, 0, 0, 0)), zone
    ).isNotNull()
    valid_zones = zones.filter(when(is_iana_name, is_supported)).select(
        "country", "zone_id"
    )
    return (
        txns.join(valid_zones, "country", "left")
        .withColumn("zone_id", coalesce(zone, lit("UTC")))
        .withColumn("local_minute", minute_of_day("purchase_ts", zone))
    )


@cache
def _get_iana_zone_names() -> str:
    return ",".join(sorted(available_timezones()))


def with_ban(txns: DataFrame, bans: DataFrame) -> DataFrame:
    """Add the lowest `ban_id` active for the country at purchase time, or at ingestion time if that is null."""
    txn_ts = coalesce("purchase_ts", "ingest_ts")
    join_condition = (
        (col("country") == col("span_country"))
        & (txn_ts >= col("span_start"))
        & (col("span_end").isNull() | (txn_ts < col("span_end")))
    )
    # Spark vastly overestimates the size of a derived table. Materializing the intervals gives it their actual size.
    return txns.join(
        materialize(_build_disjoint_ban_intervals(bans)), join_condition, "left"
    ).select(*txns.columns, "ban_id")


def _build_disjoint_ban_intervals(bans: DataFrame) -> DataFrame:
    """Split bans into non-overlapping intervals so that the range join cannot duplicate transactions."""
    interval_start = col("span_start")
    ban_end = col("banned_until")
    intervals = (
        bans.select(
            "country", explode(array("banned_from", "banned_until")).alias("span_start")
        )
        .dropna()
        .distinct()
        .withColumn(
            "span_end",
            lead(interval_start).over(
                Window.partitionBy("country").orderBy(interval_start)
            ),
        )
    )
    return (
        intervals.join(bans, "country")
        .filter(
            (col("banned_from") <= interval_start)
            & (ban_end.isNull() | (interval_start < ban_end))
        )
        .groupBy(col("country").alias("span_country"), "span_start", "span_end")
        .agg(F.min("ban_id").alias("ban_id"))
    )


def labels(reviews: DataFrame) -> DataFrame:
    """Return `seq` and the latest non-null `is_fraud` for each transaction with a decided review."""
    return (
        reviews.filter(col("is_fraud").isNotNull())
        .groupBy("seq")
        .agg(max_by("is_fraud", struct("reviewed_ts", "review_id")).alias("is_fraud"))
    )


def with_label(txns: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add `is_fraud`, which is null for transactions without a decided review."""
    return txns.join(labels(reviews), "seq", "left")


def filter_confirmed_frauds(txns: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the transactions whose latest review decision is fraud."""
    return txns.join(labels(reviews).filter("is_fraud"), "seq", "left_semi")
