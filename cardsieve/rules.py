"""Configuration for the three screening rules, plus topic names and reason codes."""

from dataclasses import dataclass
from datetime import time, timedelta
from enum import Enum
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

# Topic names that existing producers and consumers use.
INCOMING_TOPIC = "cc-trans"
STAGING_TOPIC = "by-cc-trans"
FLAGGED_TOPIC = "illegal-trans"
ACCEPTED_TOPIC = "processed"

QUARANTINE_TOPIC = "quarantine"
RESTAMPED = "restamped"

# Reason codes for routing a transaction to one of the outputs above.
BANNED_COUNTRY = "banned_country"
TIME_OF_DAY = "time_of_day"
VELOCITY = "velocity"
INVALID = "invalid"
STAGED = "staged"
OK = "ok"
FLAG_REASONS = (BANNED_COUNTRY, TIME_OF_DAY, VELOCITY)


class Mode(Enum):
    """How the curfew rule is applied.

    INTENDED flags purchases inside the curfew and excludes them from velocity counts, so every transaction
    has one verdict. AS_CODED preserves the originally deployed logic for consumers that depend on it:
    purchases *outside* the curfew are flagged, and are still counted and routed a second time.
    """

    INTENDED = "intended"
    AS_CODED = "as_coded"


@dataclass(frozen=True)
class Rules:
    """Settings that determine which transactions are flagged.

    Attributes:
        banned_countries: country names, matched exactly, including case and whitespace.
        curfew_start: start of the curfew (inclusive).
        curfew_end: end of the curfew (exclusive). The curfew may span midnight.
        time_zone: IANA time zone in which the curfew is evaluated. The session time zone is ignored.
        threshold: maximum number of transactions allowed per card in one period.
        period: length of the tumbling window for velocity counts, aligned to the Unix epoch.
        mode: see `Mode`.
    """

    banned_countries: tuple[str, ...] = ("Afghanistan", "Iran (Islamic Republic of)")
    curfew_start: time = time(23, 30)
    curfew_end: time = time(0, 0)
    time_zone: str = "UTC"
    threshold: int = 15
    period: timedelta = timedelta(minutes=15)
    mode: Mode = Mode.INTENDED

    def __post_init__(self) -> None:
        if isinstance(self.banned_countries, str):
            raise ValueError(
                "banned_countries must be a sequence of names, not one string"
            )
        if not isinstance(self.mode, Mode):
            raise ValueError(f"mode must be a Mode, not {self.mode!r}")
        if self.threshold < 0:
            raise ValueError("threshold must not be negative")
        if self.period <= timedelta(0) or self.period % timedelta(milliseconds=1):
            raise ValueError("period must be a positive, whole number of milliseconds")
        if any(
            boundary.second or boundary.microsecond
            for boundary in (self.curfew_start, self.curfew_end)
        ):
            raise ValueError("the curfew must start and end on a whole minute")
        try:
            ZoneInfo(self.time_zone)
        except ZoneInfoNotFoundError:
            raise ValueError(f"unknown time zone {self.time_zone!r}") from None


DEFAULT_RULES = Rules()
AS_CODED_RULES = Rules(mode=Mode.AS_CODED)
