"""Recognising licence notices sentence by sentence, with built-in SQL functions alone.

The method is that of German et al., "A Sentence-Matching Method for Automatic License Identification of
Source Code Files" (2010). A text is cut into sentences, which are normalised and mapped to the identifiers
of known licence sentences. The sequence of identifiers is then matched against ordered rules. It is all
one projection: nothing is shuffled, and no Python runs on the executors.
"""

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_remove,
    array_sort,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    trim,
    when,
)

from cardsieve.functions.barrier import optimization_barrier
from cardsieve.llm.license_rules import (
    LICENSE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LICENSE_CATEGORIES,
    LicenseRule,
)

_OTHER = "other"

# Notices are often wrapped, so a line break ends a sentence only before a blank line or a typical opening.
_LINE_PREFIX = r"[ \t\r#*/;>-]*+"
_SENTENCE_STARTS = "Licen[cs]e(?:d under|:)|Released|Distributed|This |Copyright|All rights|Permission|Redistribution|SPDX"
_SENTENCE_END = rf"(?<!\b[vV])[.!?](?=\s|$)|:[ \t\r]*+\n|\n(?={_LINE_PREFIX}(?:\n|{_SENTENCE_STARTS}))"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find the licences that each row declares anywhere in its text. A null or empty text declares none.

    Returns:
        One row per input row:

        - `doc_id`.
        - `licenses`: sorted distinct identifiers, those of SPDX where the notice names a version.
        - `terms`: the most closed of their `TERMS`, or "none". "All rights reserved" counts only where no
          licence is granted, as it commonly stands above one.
        - `sentence_ids`: the known sentences in their order, whether or not they complete a rule.
    """
    has_cue = col("text").rlike(f"(?i){'|'.join(LICENSE_KEYWORDS)}")
    sentences = transform(
        split(when(has_cue, col("text")).otherwise(""), _SENTENCE_END),
        _normalize_sentence,
    )
    # What has no letter, such as the number of a clause, is not a sentence.
    identifiers = transform(
        F.filter(sentences, lambda sentence: sentence.rlike(r"\p{L}")),
        _classify_sentence,
    )
    sequence = concat(array_join("identifiers", " "), lit(" "))
    any_rule = rf"(?<!\S)(?:{'|'.join(_rule_pattern(rule) for rule in RULES)})"
    matches = transform(
        regexp_extract_all(sequence, lit(any_rule), 0), _resolve_license
    )
    ranks = col("matches").rank
    granted = array_max(array_remove(ranks, LICENSE_CATEGORIES.index("reserved")))
    terms = get(lit(list(LICENSE_CATEGORIES)), coalesce(granted, array_max(ranks)))
    return (
        docs.select("doc_id", optimization_barrier(identifiers).alias("identifiers"))
        .withColumn("matches", optimization_barrier(matches))
        .select(
            "doc_id",
            array_sort(array_distinct(col("matches").license)).alias("licenses"),
            coalesce(terms, lit("none")).alias("terms"),
            array_remove("identifiers", _OTHER).alias("sentence_ids"),
        )
    )


def _normalize_sentence(sentence: Column) -> Column:
    words = trim(regexp_replace(lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return replace(words, lit("licence"), lit("license"))


def _classify_sentence(sentence: Column) -> Column:
    cases = (
        (sentence.rlike(rf"^(?:{pattern})\b"), lit(name))
        for name, pattern in SENTENCE_PATTERNS.items()
    )
    return _build_case_when(cases).otherwise(_OTHER)


def _rule_pattern(rule: LicenseRule) -> str:
    """A rule as a regular expression over identifiers that are each followed by a space."""
    names = rule.sentences.split()
    return "".join(
        f"(?:{re.escape(name.rstrip('?'))} ){'?' * name.endswith('?')}"
        for name in names
    )


def _resolve_license(match: Column) -> Column:
    """The `license` of the first rule that fits a matched sequence, and the `rank` of its terms."""
    return _build_case_when(
        (
            match.rlike(f"^{_rule_pattern(rule)}$"),
            struct(
                lit(rule.license).alias("license"),
                lit(LICENSE_CATEGORIES.index(rule.terms)).alias("rank"),
            ),
        )
        for rule in RULES
    )


def _build_case_when(cases: Iterable[tuple[Column, Column]]) -> Column:
    first, *others = cases
    return reduce(lambda chain, case: chain.when(*case), others, when(*first))
