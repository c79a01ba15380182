"""Screening rules as column predicates. A predicate evaluates to null when a required input is null."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, pmod, when

from cardsieve.functions.clock import minute_of_day
from cardsieve.rules import DEFAULT_RULES, FLAG_REASONS, Mode, Rules


def first_match(branches: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first branch whose condition is true. Later branches are not evaluated."""
    (label, condition), *remaining = branches.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def banned_country(rules: Rules = DEFAULT_RULES, column: str = "country") -> Column:
    """Check whether the country exactly matches a banned country."""
    return col(column).isin(*rules.banned_countries)


def is_allowed_country(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the country is non-null and not banned."""
    return col("country").isNotNull() & ~banned_country(rules)


def is_curfew_minute(minute: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the given minute of the day falls within the curfew."""
    start, end = (
        boundary.hour * 60 + boundary.minute
        for boundary in (rules.curfew_start, rules.curfew_end)
    )
    minutes_per_day = 24 * 60
    return pmod(minute - start, lit(minutes_per_day)) < (end - start) % minutes_per_day


def is_in_curfew(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the purchase was made during the curfew, in the configured time zone."""
    return is_curfew_minute(minute_of_day("purchase_ts", rules.time_zone), rules)


def is_flagged_by_time(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the time rule flags the purchase in the configured mode."""
    return is_in_curfew(rules) if rules.mode is Mode.INTENDED else ~is_in_curfew(rules)


def over_limit(rules: Rules = DEFAULT_RULES, column: str = "txn_count") -> Column:
    """Check whether the count is strictly greater than the threshold."""
    return col(column) > rules.threshold


def is_incomplete() -> Column:
    """Check whether the country, purchase timestamp or card ID is null."""
    return (
        col("country").isNull() | col("purchase_ts").isNull() | col("card_id").isNull()
    )


def is_stageable(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the transaction has all required fields and passes the country rule."""
    return ~is_incomplete() & ~banned_country(rules)


def is_velocity_eligible(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the velocity rule applies to the transaction."""
    return (
        is_stageable(rules) & ~is_in_curfew(rules)
        if rules.mode is Mode.INTENDED
        else is_stageable(rules)
    )


def missing_value_reason(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the reason a transaction cannot be screened, or null. Date and card are optional for banned countries."""
    is_allowed = is_allowed_country(rules)
    return first_match(
        {
            "missing_country": col("country").isNull(),
            "missing_date": is_allowed & col("purchase_ts").isNull(),
            "missing_card": is_allowed & col("card_id").isNull(),
        }
    )


def is_flagged() -> Column:
    """Check whether one of the three screening rules flagged the transaction."""
    return col("reason").isin(*FLAG_REASONS)
