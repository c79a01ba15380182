"""Repair known encoding and formatting errors in payloads, without inferring any values."""

import json
import re
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cardsieve.operators.codec import TRANSACTION_FIELDS

# Pickle this module by value so that the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_WHITESPACE = " \t\r\n"
_TOKEN_SEPARATOR_PATTERN = re.compile(f"[{_JSON_WHITESPACE},:]*")
_DECIMAL_COMMA_PATTERN = re.compile(r"-?[0-9]+,[0-9]{2}")
# "surrogateescape" decodes each invalid byte as a surrogate, which this maps to its ISO 8859-1 character.
_SURROGATE_TO_LATIN1 = {0xDC00 + byte: byte for byte in range(0x80, 0x100)}


def repaired_payload() -> Column:
    """Apply `repair` to the `payload` column. This is a Python UDF, so use it on quarantined records only."""
    field_names = [field.name for field in TRANSACTION_FIELDS]

    @arrow_udf("binary")
    def repair_batch(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [
                payload and repair(payload, field_names)
                for payload in payloads.to_pylist()
            ],
            pa.binary(),
        )

    return repair_batch("payload")


def repair(payload: bytes, field_names: Sequence[str]) -> bytes:
    """Apply the following fixes to a JSON payload, in order.

    1. Decode bytes that are not valid UTF-8 as ISO 8859-1.
    2. Replace single quotes with double quotes, if the payload has no double quotes.
    3. Unwrap an array whose only element is an object.
    4. Fill a missing expected field from the last key that differs from it only in ASCII case.
    5. Replace the decimal comma with a point in a string amount that has two decimal places.
    """
    text = payload.decode(errors="surrogateescape").translate(_SURROGATE_TO_LATIN1)
    if '"' not in text:
        text = text.replace("'", '"')
    # Parse numbers as strings so that very long ones cannot fail conversion.
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    try:
        parsed = decoder.decode(text)
    except (ValueError, RecursionError):
        return text.encode()
    if isinstance(parsed, list) and len(parsed) == 1 and isinstance(parsed[0], dict):
        text, parsed = text.strip(_JSON_WHITESPACE)[1:-1], parsed[0]
    if not isinstance(parsed, dict):
        return text.encode()
    raw_members = list(_members(text.strip(_JSON_WHITESPACE), decoder))
    missing = {name.lower(): name for name in field_names if name not in parsed}
    renamed = {
        missing[name.lower()]: raw
        for name, raw in raw_members
        if name.isascii() and name.lower() in missing
    }
    members = dict(raw_members) | renamed
    amount = decoder.decode(members.get("amount", "null"))
    if isinstance(amount, str) and _DECIMAL_COMMA_PATTERN.fullmatch(amount):
        members["amount"] = json.dumps(amount.replace(",", "."))
    # Emit raw values without reserializing them, as a number in a string field must keep its exact formatting.
    return (
        "{"
        + ",".join(f"{json.dumps(name)}:{raw}" for name, raw in members.items())
        + "}"
    ).encode()


def _members(text: str, decoder: json.JSONDecoder) -> Iterator[tuple[str, str]]:
    """Yield each key of a valid JSON object with the raw text of its value."""
    pos = _TOKEN_SEPARATOR_PATTERN.match(text, 1).end()
    while text[pos] != "}":
        name, pos = decoder.raw_decode(text, pos)
        start = _TOKEN_SEPARATOR_PATTERN.match(text, pos).end()
        _, end = decoder.raw_decode(text, start)
        yield name, text[start:end]
        pos = _TOKEN_SEPARATOR_PATTERN.match(text, end).end()
