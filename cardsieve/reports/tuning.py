"""What-if reports for tuning the rules: mode, clock, curfew, threshold and period."""

from collections.abc import Sequence
from dataclasses import replace
from math import lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    levenshtein,
    lit,
    row_number,
    sort_array,
    split,
    struct,
    substring_index,
    try_divide,
    when,
)

from cardsieve.functions import money
from cardsieve.functions.barrier import optimization_barrier
from cardsieve.functions.clock import (
    MINUTE,
    millis_between,
    minute_of_day,
    period_index,
    utc_day,
)
from cardsieve.functions.content import normalize_text
from cardsieve.functions.predicates import (
    is_allowed_country,
    banned_country,
    is_velocity_eligible,
    first_match,
    null_as_false,
    is_in_curfew,
    over_limit,
    is_stageable,
)
from cardsieve.operators.lookups import with_label, with_local_time
from cardsieve.operators.running import SkewAwareWindow, max_of, previous, row_count
from cardsieve.operators.screening import (
    needs_velocity_check,
    assign_verdicts,
    prescreen,
    screen,
)
from cardsieve.operators.velocity import count_by_both_clocks, count_per_period
from cardsieve.rules import DEFAULT_RULES, OK, TIME_OF_DAY, VELOCITY, Mode, Rules
from cardsieve.schemas import PURCHASE_ORDER

_CARD_TIME_COLUMNS = ("card_id", *PURCHASE_ORDER, "ingest_ts")


def compare_modes(txns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare daily outcomes between AS_CODED on arrival time and INTENDED on purchase time."""
    intended_rules = replace(rules, mode=Mode.INTENDED)
    prescreened = prescreen(
        txns.select(*_CARD_TIME_COLUMNS, "country", "txn_count"), intended_rules
    )
    numbered = count_by_both_clocks(
        prescreened, rules.period, needs_velocity_check(), is_stageable(rules)
    )
    old_outcome = concat_ws(
        "+",
        when(~is_in_curfew(rules), TIME_OF_DAY),
        first_match({VELOCITY: over_limit(rules, "arrival_count")}, otherwise=OK),
    )
    return (
        assign_verdicts(
            numbered.withColumnRenamed("purchase_count", "period_count"), intended_rules
        )
        .groupBy(
            utc_day("ingest_ts").alias("ingest_day"),
            when(col("arrival_count").isNull(), col("reason"))
            .otherwise(old_outcome)
            .alias("old_outcome"),
            col("reason").alias("new_reason"),
        )
        .agg(count("*").alias("txns"), count_distinct("card_id").alias("cards"))
    )


def compare_clocks(txns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return transactions that exceed the velocity threshold by purchase time or arrival time, but not both."""
    flagged_by_purchase = over_limit(rules, "purchase_count")
    flagged_by_arrival = over_limit(rules, "arrival_count")
    return (
        count_by_both_clocks(
            txns.filter(is_velocity_eligible(rules)).select(*_CARD_TIME_COLUMNS),
            rules.period,
        )
        .filter(flagged_by_purchase != flagged_by_arrival)
        .select(
            "seq",
            "card_id",
            "purchase_count",
            "arrival_count",
            first_match({"purchase": flagged_by_purchase}, otherwise="arrival").alias(
                "flagged_by"
            ),
            millis_between("purchase_ts", "ingest_ts").alias("delay_ms"),
        )
    )


def sweep_velocity(
    txns: DataFrame,
    period_minutes: Sequence[int] = (1, 5, 15, 60, 1440),
    thresholds: Sequence[int] = (3, 5, 10, 15, 20, 30),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the flagged transaction count, card count and amount for each period and threshold combination."""
    grid_keys = ["period_minutes", "threshold"]
    flagged_totals = (
        _rank_within_periods(txns.filter(is_velocity_eligible(rules)), period_minutes)
        .filter(col("number") > min(thresholds))
        .withColumn("threshold", explode(lit(list(thresholds))))
        .filter(col("number") > col("threshold"))
        .groupBy(*grid_keys)
        .agg(
            count("*").alias("flagged_txns"),
            count_distinct("card_id").alias("flagged_cards"),
            money.total().alias("flagged_amount"),
        )
    )
    return (
        _build_parameter_grid(txns, period_minutes=period_minutes, threshold=thresholds)
        .join(flagged_totals, grid_keys, "left")
        .fillna(0)
    )


def _rank_within_periods(
    eligible_txns: DataFrame, period_minutes: Sequence[int]
) -> DataFrame:
    """Compute the row `number` within each card and period for every period length, using a single shuffle.

    Rows are ranked within a span equal to the least common multiple of the lengths. A row's number in a
    shorter period is derived from its offset from that period's first row.
    """
    txns_with_span = eligible_txns.select(
        "card_id",
        "amount",
        *PURCHASE_ORDER,
        period_index("purchase_ts", lcm(*period_minutes) * MINUTE).alias("span"),
    )
    span_window = SkewAwareWindow(txns_with_span, ["card_id", "span"], PURCHASE_ORDER)

    def rank_if_first_in_period(minutes: int) -> Column:
        current_period, previous_period = (
            period_index(ts_column, minutes * MINUTE)
            for ts_column in ("purchase_ts", "previous_ts")
        )
        return when(~current_period.eqNullSafe(previous_period), col("rank"))

    ranked = span_window.settled(
        span_window.running(
            txns_with_span, rank=row_count(), previous_ts=previous(col("purchase_ts"))
        )
    )
    with_start_ranks = span_window.running(
        ranked,
        **{f"opener_{m}": max_of(rank_if_first_in_period(m)) for m in period_minutes},
    )
    row_numbers = (
        struct(
            lit(m).alias("period_minutes"),
            (col("rank") - col(f"opener_{m}") + 1).alias("number"),
        )
        for m in period_minutes
    )
    return with_start_ranks.select("card_id", "amount", inline(array(*row_numbers)))


def sweep_curfew(
    txns: DataFrame, reviews: DataFrame, zones: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count transactions and confirmed frauds per half-hour of the day, in both UTC and local time."""
    half_hour_buckets = (
        struct(lit(clock).alias("clock"), (minute - minute % 30).alias("start_minute"))
        for clock, minute in {
            "utc": minute_of_day("purchase_ts"),
            "local": col("local_minute"),
        }.items()
    )
    counts = (
        with_label(with_local_time(txns.filter(is_stageable(rules)), zones), reviews)
        .select("is_fraud", inline(array(*half_hour_buckets)))
        .groupBy("clock", "start_minute")
        .agg(*_label_count_exprs())
    )
    grid = _build_parameter_grid(
        txns, clock=["utc", "local"], start_minute=range(0, 24 * 60, 30)
    )
    return grid.join(counts, grid.columns, "left").fillna(0)


def compute_rule_overlap(txns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize the transactions matching each combination of rules, evaluating every rule independently."""
    has_card_and_purchase_ts = (
        col("card_id").isNotNull() & col("purchase_ts").isNotNull()
    )
    return (
        count_per_period(txns, rules.period, where=has_card_and_purchase_ts)
        .groupBy(
            null_as_false(banned_country(rules)).alias("by_country"),
            null_as_false(is_in_curfew(rules)).alias("by_time"),
            null_as_false(over_limit(rules, "period_count")).alias("by_velocity"),
        )
        .agg(
            count("*").alias("txns"),
            count_distinct("card_id").alias("cards"),
            money.total().alias("total_amount"),
        )
    )


def compute_rule_precision(
    txns: DataFrame, reviews: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each verdict's fraud rate among reviewed transactions and its share of all confirmed fraud."""
    verdict_stats = (
        with_label(screen(txns, rules), reviews)
        .groupBy("reason")
        .agg(
            *_label_count_exprs(),
            money.total(where=col("is_fraud")).alias("fraud_amount"),
        )
    )
    # There are at most five verdicts, so it is safe to collect them into one row with the grand total.
    return (
        verdict_stats.agg(
            collect_list(struct("*")).alias("verdicts"),
            F.sum("frauds").alias("all_frauds"),
        )
        .select(inline("verdicts"), "all_frauds")
        .select(
            *verdict_stats.columns,
            try_divide("frauds", "labelled").alias("fraud_rate"),
            try_divide("frauds", "all_frauds").alias("share_of_frauds"),
        )
    )


def calibrate_thresholds(
    txns: DataFrame,
    period_minutes: Sequence[int] = (5, 15, 60),
    alert_budgets: Sequence[int] = (10, 50, 100),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find the lowest threshold that meets each alert budget, given in alerts per 10,000 card periods.

    The result is exact. It uses a histogram of transaction counts per card period, which stays small
    because n rows can produce at most sqrt(2n) distinct group sizes.
    """
    periods = (
        struct(
            lit(m).alias("period_minutes"),
            period_index("purchase_ts", m * MINUTE).alias("period"),
        )
        for m in period_minutes
    )
    histogram = (
        txns.filter(is_velocity_eligible(rules))
        .select("card_id", inline(array(*periods)))
        .groupBy("period_minutes", "card_id", "period")
        .agg(count("*").alias("size"))
        .groupBy("period_minutes", "size")
        .count()
    )
    period_length_window = Window.partitionBy("period_minutes")
    alert_count = F.sum("count").over(period_length_window.orderBy(desc("size"))) - col(
        "count"
    )
    return (
        histogram.withColumns(
            {
                "card_periods": F.sum("count").over(period_length_window),
                "alerts": alert_count,
            }
        )
        .withColumn("budget", explode(lit(list(alert_budgets))))
        .filter(col("alerts") * 10_000 <= col("card_periods") * col("budget"))
        .groupBy("period_minutes", "budget", "card_periods")
        .agg(F.min("size").alias("threshold"))
    )


def fuzzy_match_banned_countries(
    txns: DataFrame, rules: Rules = DEFAULT_RULES, max_edits: int = 2
) -> DataFrame:
    """Find variants of banned country names that exact matching misses, with their transaction and card counts."""
    normalized_country = col("spelling")
    normalized_banned_name = col("name")

    def to_token_set(text: Column) -> Column:
        return sort_array(array_distinct(split(text, " ")))

    match_conditions = {
        "same_words": to_token_set(normalized_country)
        == to_token_set(normalized_banned_name),
        "short_name": normalized_country
        == substring_index(normalized_banned_name, " ", 1),
        "typo": levenshtein(normalized_country, normalized_banned_name, max_edits) >= 0,
    }
    match_priority = array_position(lit(list(match_conditions)), col("match_kind"))
    return (
        txns.filter(is_allowed_country(rules))
        .groupBy("country")
        .agg(count("*").alias("txns"), count_distinct("card_id").alias("cards"))
        .withColumn(
            "banned_name",
            explode(lit(list(rules.banned_countries)).cast("array<string>")),
        )
        .withColumns(
            {
                "spelling": normalize_text("country"),
                "name": normalize_text("banned_name"),
            }
        )
        .withColumn("match_kind", optimization_barrier(first_match(match_conditions)))
        .filter(col("match_kind").isNotNull())
        .withColumn(
            "choice",
            row_number().over(
                Window.partitionBy("country").orderBy(match_priority, "banned_name")
            ),
        )
        .filter(col("choice") == 1)
        .select("country", "banned_name", "match_kind", "txns", "cards")
    )


def _label_count_exprs() -> list[Column]:
    return [
        count("*").alias("txns"),
        count("is_fraud").alias("labelled"),
        count_if("is_fraud").alias("frauds"),
    ]


def _build_parameter_grid(df: DataFrame, **param_values: Sequence) -> DataFrame:
    """Build the Cartesian product of the parameter values, so combinations that flag nothing are still reported."""
    grid = df.sparkSession.range(1, numPartitions=1)
    for name, values in param_values.items():
        grid = grid.withColumn(name, explode(lit(list(values))))
    return grid.select(*param_values)
