"""Point-in-time model features, derived from each transaction and the card's previously ingested transactions.

All history aggregates are integer running totals, so batch and streaming produce identical features.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    floor,
    inline,
    lit,
    log1p,
    rank,
    row_number,
    struct,
    timestamp_millis,
    try_divide,
    when,
    xxhash64,
)

from cardsieve.functions.clock import DAY, to_millis, minute_of_day, period_index
from cardsieve.functions.predicates import banned_country, null_as_false
from cardsieve.operators.running import WindowFrame
from cardsieve.operators.skew import PIECE, find_split_points
from cardsieve.schemas import ARRIVAL_ORDER

FEATURES = (
    "log_amount",
    "log_amount_vs_usual",
    "minute_of_day",
    "is_banned_country",
    "card_txns",
    "country_share",
    "txns_in_quarter_hour",
    "txns_in_day",
)

HISTORY_KEYS = ("card_id", "scope", "part")

_QUARTER_HOUR = timedelta(minutes=15)
_RESETTING_SCOPES = {"quarter_hour": _QUARTER_HOUR, "day": DAY}
_LOG_SCALE = 1000

# Partition keys for each scope, in addition to `card_id`.
_SCOPE_KEYS = {
    "card": (),
    "day": ("_day",),
    "quarter_hour": ("_day", "_quarter_hour"),
    "country": ("_country",),
}
_SCOPE_KEY_COLUMNS = ("_day", "_quarter_hour", "_country")


def explode_scopes(txns: DataFrame) -> DataFrame:
    """Explode each transaction into one row per history scope: card, country, quarter-hour and day."""
    scope_keys = {"card": lit(0).cast("long"), **_scope_key_columns()}
    scopes = array(
        *(
            struct(lit(scope).alias("scope"), key.alias("part"))
            for scope, key in scope_keys.items()
        )
    )
    txn_struct = when(col("scope") == "card", _transaction_struct())
    return txns.select("*", inline(scopes)).select(
        *HISTORY_KEYS, *ARRIVAL_ORDER, txn_struct.alias("own")
    )


def history_sum_columns() -> dict[str, Column]:
    """Return the expressions to sum over the rows from `explode_scopes`."""
    return {"txns": lit(1), "log_amounts": _scaled_log_amount(col("own.amount"))}


def has_history() -> Column:
    """Check whether the row has a card ID. Rows without one are unrelated, so they have no history."""
    return col("card_id").isNotNull()


def history_expiry() -> Column:
    """Return the expiry timestamp of a history key, or null for scopes that never expire."""
    scope, scope_key = col("scope"), col("part")
    period_ends = (
        when(scope == name, (scope_key + 1) * to_millis(duration))
        for name, duration in _RESETTING_SCOPES.items()
    )
    return timestamp_millis(coalesce(*period_ends))


def assemble_features(running_totals: DataFrame) -> DataFrame:
    """Pivot `explode_scopes` rows with running totals into `seq`, `card_id`, `ingest_ts`, `amount`, `item` and the features."""

    def get_scope_total(scope: str, column: str = "txns") -> Column:
        return F.max(when(col("scope") == scope, col(column)))

    return _features_from_sums(
        running_totals.groupBy("seq", "card_id", "ingest_ts").agg(
            first("own", ignorenulls=True).alias("own"),
            get_scope_total("card", "log_amounts").alias("log_amounts"),
            *(get_scope_total(scope).alias(scope) for scope in _SCOPE_KEYS),
        )
    )


def _features_from_sums(running_totals: DataFrame) -> DataFrame:
    """Derive features from `own`, `log_amounts` and the per-scope counts. Totals are null for rows without history."""
    counts = {scope: coalesce(scope, lit(1)) for scope in _SCOPE_KEYS}
    df = running_totals.withColumns(
        {**counts, "log_units": _scaled_log_amount(col("own.amount"))}
    )
    log_units = col("log_units")
    historical_mean = try_divide(col("log_amounts") - log_units, col("card") - 1)
    features = {
        "log_amount": log_units / _LOG_SCALE,
        "log_amount_vs_usual": coalesce(
            (log_units - historical_mean) / _LOG_SCALE, lit(0)
        ),
        "minute_of_day": minute_of_day(coalesce("own.purchase_ts", "ingest_ts")),
        "is_banned_country": null_as_false(banned_country(column="own.country")),
        "card_txns": col("card"),
        "country_share": col("country") / col("card"),
        "txns_in_quarter_hour": col("quarter_hour"),
        "txns_in_day": col("day"),
    }
    return df.select(
        "seq",
        "card_id",
        "ingest_ts",
        "own.amount",
        coalesce("own.item", lit("")).alias("item"),
        *(features[name].cast("double").alias(name) for name in FEATURES),
    )


def compute_features(txns: DataFrame) -> DataFrame:
    """Compute features for a batch of transactions. Duplicates all count towards history, but only one is returned.

    Rows are shuffled once by card, and all scopes are aggregated on that partitioning. Hot cards are split into
    consecutive chunks (see `skew`), each seeded with the totals of the preceding chunks.
    """
    scope_keys = (key.alias(f"_{scope}") for scope, key in _scope_key_columns().items())
    df = txns.select(
        "card_id", *ARRIVAL_ORDER, _transaction_struct().alias("own"), *scope_keys
    ).withColumns(history_sum_columns())
    chunked = _split_hot_cards(df.withColumn("scope", lit(None).cast("string")))
    for scope, keys in _SCOPE_KEYS.items():
        # Days and quarter-hours follow arrival order. Adding them as sort keys lets three scopes share one sort.
        period_keys = (
            period for period in _SCOPE_KEYS["quarter_hour"] if period not in keys
        )
        running_window = Window.partitionBy("card_id", PIECE, *keys).orderBy(
            *period_keys, *ARRIVAL_ORDER
        )
        in_scope = has_history() & (col("scope").isNull() | (col("scope") == scope))
        window_columns = {
            scope: F.sum(when(in_scope, col("txns"))).over(running_window)
        }
        if scope == "card":
            window_columns["log_amounts"] = F.sum(
                when(in_scope, col("log_amounts"))
            ).over(running_window)
            window_columns["is_copy"] = row_number().over(running_window) > rank().over(
                running_window
            )
        chunked = chunked.withColumns(window_columns)
    return _features_from_sums(chunked.filter(col("scope").isNull() & ~col("is_copy")))


def _split_hot_cards(df: DataFrame) -> DataFrame:
    """Add the `_piece` chunk ID and seed rows for hot cards. Only seed rows have a non-null `scope`, and they sort first."""
    split_points = find_split_points(
        df.filter(has_history()), ["card_id"], ARRIVAL_ORDER
    )
    chunked = (
        df.withColumn(PIECE, lit(0)) if split_points is None else split_points.place(df)
    )
    # Salt rows with a null card ID so that they are not all shuffled to one task.
    chunked = chunked.withColumn(
        PIECE, when(has_history(), col(PIECE)).otherwise(F.hash(*ARRIVAL_ORDER))
    )
    if split_points is None:
        return chunked
    hot_rows = split_points.place_hot_rows(df).withColumn(
        "scope", explode(lit(list(_SCOPE_KEYS)))
    )
    for key in _SCOPE_KEY_COLUMNS:
        scopes_with_key = [scope for scope, keys in _SCOPE_KEYS.items() if key in keys]
        hot_rows = hot_rows.withColumn(
            key, when(col("scope").isin(scopes_with_key), col(key))
        )
    chunk_totals = hot_rows.groupBy("card_id", "scope", *_SCOPE_KEY_COLUMNS, PIECE).agg(
        *(F.sum(name).alias(name) for name in history_sum_columns())
    )
    preceding_window = (
        Window.partitionBy("card_id", "scope", *_SCOPE_KEY_COLUMNS)
        .orderBy(PIECE)
        .rowsBetween(*WindowFrame.BEFORE.value)
    )
    seed_rows = chunk_totals.withColumns(
        {name: F.sum(name).over(preceding_window) for name in history_sum_columns()}
    )
    return chunked.unionByName(
        seed_rows.filter(col("txns").isNotNull()), allowMissingColumns=True
    )


def _scope_key_columns() -> dict[str, Column]:
    periods = {
        scope: period_index("ingest_ts", duration)
        for scope, duration in _RESETTING_SCOPES.items()
    }
    return {"country": xxhash64("country"), **periods}


def _transaction_struct() -> Column:
    return struct("amount", "purchase_ts", "country", "item")


def _scaled_log_amount(amount: Column) -> Column:
    return floor(log1p(F.abs(coalesce(amount, lit(0.0)))) * _LOG_SCALE)
