"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# A run of local-part characters is consumed even without a domain, which keeps the search linear.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A PII span with a `kind` from `PII_KINDS` and code point offsets `start` (inclusive) and `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and start.

    IP addresses need octets of at most 255, card numbers 13 to 19 digits that pass the Luhn check, and phone
    numbers 9 to 15 digits. Invalid matches are discarded entirely. Matches of different kinds may overlap.
    """
    spans = []
    if "@" in text:
        spans += [
            Span("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        ]
    if _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return "".join(_DIGIT.findall(text))


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(extract_digits(match))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(extract_digits(match)) <= 15
