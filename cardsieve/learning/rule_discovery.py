"""Learn interpretable rules for fraud that the fixed rules miss, using sequential covering.

A rule is a conjunction of a few conditions: a quantile threshold on a numeric feature, or a high-fraud
item or store. It is grown one condition at a time by information gain (Quinlan, "Learning Logical
Definitions from Relations", 1990). The examples it covers are then removed, and the next rule is
grown on the rest. Every step is one Spark aggregation that returns counts per candidate; the examples
themselves are never collected to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from cardsieve.learning.features import compute_features
from cardsieve.learning.fraud_model import get_labelled_as_of
from cardsieve.operators.lookups import with_label
from cardsieve.operators.screening import screen
from cardsieve.rules import DEFAULT_RULES, OK, Rules
from cardsieve.sources.storage import materialize

_NUMERIC_FEATURES = (
    "amount",
    "log_amount_vs_usual",
    "country_share",
    "txns_in_quarter_hour",
    "txns_in_day",
    "card_txns",
    "minute_of_day",
)
_CATEGORICAL_FEATURES = ("item", "store_id")

# Each condition uses one bit of a long, which fits seven quantiles per numeric feature and seven values per categorical one.
_QUANTILES = {"<=": (0.15, 0.3, 0.5), ">=": (0.3, 0.5, 0.7, 0.85)}
_VALUES_PER_CATEGORY = 7


class Condition(NamedTuple):
    """A Spark SQL predicate, e.g. ("amount >=", "50"). A rule has at most one condition per `family`."""

    family: str
    value: str

    def __str__(self) -> str:
        return f"{self.family} {self.value}"


@dataclass(frozen=True)
class RuleLimits:
    """Size limits and minimum quality thresholds for the learned rules."""

    rules: int = 5
    conditions: int = 3
    min_precision: float = 0.7
    min_examples: int = 10
    min_share_of_frauds: float = 0.02


@dataclass(frozen=True)
class CandidateRule:
    """A rule encoded as a condition bitmask, with counts of the remaining examples it covers."""

    bits: int
    examples: int
    frauds: int

    @property
    def precision(self) -> float:
        """The Laplace-smoothed fraud rate, which tends towards 0.5 when there are few examples."""
        return (self.frauds + 1) / (self.examples + 2)

    def text(self, conditions: Sequence[Condition]) -> str:
        """Render the rule as a Spark SQL predicate."""
        return " AND ".join(
            str(condition)
            for bit, condition in enumerate(conditions)
            if self.bits >> bit & 1
        )


def discover_rules(
    txns: DataFrame,
    reviews: DataFrame,
    cutoff: datetime,
    rules: Rules = DEFAULT_RULES,
    limits: RuleLimits = RuleLimits(),
) -> DataFrame:
    """Learn rules from accepted transactions labelled before `cutoff`, and evaluate them on later ones.

    Returns one row per rule, in order. A transaction is attributed to the first rule it matches.
    `holdout_coverage` is the rule's share of the holdout fraud that the fixed rules accept, and
    `holdout_txns` is the number of holdout transactions it would flag, reviewed or not. Fraud is reviewed
    more often than legitimate activity, so precision on all traffic will be lower than on reviews.
    """
    accepted = (
        screen(txns, rules)
        .filter(col("reason") == OK)
        .select("seq", "store_id")
        .fillna("")
    )
    labelled = with_label(compute_features(txns).join(accepted, "seq"), reviews)
    # Unlabelled transactions before the cutoff are only needed as feature history, so drop them here.
    dataset = materialize(
        labelled.filter(
            (col("ingest_ts") >= cutoff) | col("is_fraud").isNotNull()
        ).drop("is_fraud")
    )
    train_df = materialize(get_labelled_as_of(dataset, reviews, cutoff))
    conditions = _build_conditions(train_df)
    learned_rules = _run_sequential_covering(
        materialize(_aggregate_by_conditions(train_df, conditions)), conditions, limits
    )
    holdout_df = with_label(dataset.filter(col("ingest_ts") >= cutoff), reviews)
    return _evaluate_rules(
        learned_rules, conditions, _aggregate_by_conditions(holdout_df, conditions)
    )


def _build_conditions(train_df: DataFrame) -> list[Condition]:
    """Build conditions from fraud quantiles, and from the items and stores where fraud most outnumbers non-fraud."""
    families = {
        f"{feature} {op}": (feature, probs)
        for feature in _NUMERIC_FEATURES
        for op, probs in _QUANTILES.items()
    }
    quantiles = (
        train_df.filter("is_fraud")
        .agg(*(percentile_approx(c, list(q)) for c, q in families.values()))
        .first()
    )
    conditions = [
        Condition(family, f"{t:.3g}")
        for family, thresholds in zip(families, quantiles)
        for t in thresholds or ()
    ]
    for column in _CATEGORICAL_FEATURES:
        fraud_margins = train_df.groupBy(column).agg(
            (2 * count_if("is_fraud") - count("*")).alias("lead")
        )
        for value, _ in (
            fraud_margins.filter("lead > 0")
            .orderBy(desc("lead"), column)
            .take(_VALUES_PER_CATEGORY)
        ):
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            )
            conditions.append(Condition(f"{column} =", f"'{escaped}'"))
    return list(dict.fromkeys(conditions))


def _aggregate_by_conditions(
    df: DataFrame, conditions: Sequence[Condition]
) -> DataFrame:
    """Pre-aggregate transactions by their bitmask of matched conditions, so the search scans far fewer rows."""
    bits = (
        expr(str(condition)).cast("long") * (1 << bit)
        for bit, condition in enumerate(conditions)
    )
    return df.groupBy(sum(bits, lit(0)).alias("met")).agg(
        count("*").alias("txns"),
        count("is_fraud").alias("examples"),
        count_if("is_fraud").alias("frauds"),
    )


def _matches_conditions(mask: int | Column) -> Column:
    return col("met").bitwiseAND(mask) == mask


def _run_sequential_covering(
    examples: DataFrame, conditions: Sequence[Condition], limits: RuleLimits
) -> list[CandidateRule]:
    learned_rules: list[CandidateRule] = []
    min_frauds = limits.min_share_of_frauds * (
        examples.agg(F.sum("frauds")).first()[0] or 0
    )
    while len(learned_rules) < limits.rules:
        rule = _grow_rule(examples, conditions, limits)
        if (
            rule is None
            or rule.precision < limits.min_precision
            or rule.frauds < min_frauds
        ):
            break
        learned_rules.append(rule)
        examples = examples.filter(~_matches_conditions(rule.bits))
    return learned_rules


def _grow_rule(
    examples: DataFrame, conditions: Sequence[Condition], limits: RuleLimits
) -> CandidateRule | None:
    rule = None
    # Precision strictly increases at every step, so no rule is visited twice.
    while True:
        mask = rule.bits if rule else 0
        candidates = _count_coverage(
            examples,
            sorted({mask, *_generate_refinements(mask, conditions, limits.conditions)}),
        )
        gains = {
            candidate: candidate.frauds
            * log(candidate.precision / candidates[mask].precision)
            for candidate in candidates.values()
            if candidate.examples >= limits.min_examples
        }
        best = max(
            gains,
            key=lambda candidate: (gains[candidate], -candidate.bits),
            default=None,
        )
        if best is None or gains[best] <= 0:
            return rule
        rule = best


def _generate_refinements(
    mask: int, conditions: Sequence[Condition], max_conditions: int
) -> Iterator[int]:
    """Yield the bitmasks formed by adding one condition, replacing any other in the same family."""
    for bit, (family, _) in enumerate(conditions):
        family_mask = sum(
            1 << i
            for i, condition in enumerate(conditions)
            if condition.family == family
        )
        refined = mask & ~family_mask | 1 << bit
        if refined.bit_count() <= max_conditions:
            yield refined


def _count_coverage(
    examples: DataFrame, rule_masks: Sequence[int]
) -> dict[int, CandidateRule]:
    counts = (
        examples.withColumn("bits", explode(lit(list(rule_masks))))
        .filter(_matches_conditions(col("bits")))
        .groupBy("bits")
        .agg(F.sum("examples"), F.sum("frauds"))
    )
    return {row.bits: CandidateRule(*row) for row in counts.collect()}


def _evaluate_rules(
    rules: Sequence[CandidateRule],
    conditions: Sequence[Condition],
    holdout_df: DataFrame,
) -> DataFrame:
    rules_df = holdout_df.sparkSession.createDataFrame(
        [
            (rank, rule.text(conditions), rule.examples, rule.frauds / rule.examples)
            for rank, rule in enumerate(rules, 1)
        ],
        "place int, rule string, train_labelled long, train_precision double",
    )
    first_match = coalesce(
        *(
            when(_matches_conditions(rule.bits), rank)
            for rank, rule in enumerate(rules, 1)
        ),
        lit(0),
    )
    match_counts = materialize(
        holdout_df.groupBy(first_match.alias("place")).agg(
            F.sum("txns").alias("holdout_txns"),
            F.sum("examples").alias("holdout_labelled"),
            F.sum("frauds").alias("holdout_frauds"),
        )
    )
    total_frauds = match_counts.agg(F.sum("holdout_frauds")).scalar()
    return (
        rules_df.join(match_counts, "place", "left")
        .fillna(0)
        .withColumn(
            "holdout_precision", try_divide("holdout_frauds", "holdout_labelled")
        )
        .withColumn("holdout_coverage", try_divide("holdout_frauds", total_frauds))
    )
