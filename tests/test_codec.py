"""Tests for JSON encoding and decoding. All payloads are synthetic, and many are deliberately corrupted."""

import json
import math
import random
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import unix_millis

from cardsieve.operators import codec
from cardsieve.queries.records import export_json, summary_export_json
from cardsieve.reports.feeds import profile_payload_fields
from cardsieve.schemas import RECORD_SCHEMA
from cardsieve.sources.tables import read_table
from tests.support import (
    at,
    collect_dicts,
    epoch_millis,
    frame,
    get_physical_plan,
    make_record,
    read_table_rows,
    collect_sorted_tuples,
    make_txn,
    to_wire_fields,
    write_data_folder,
)

BASE_FIELDS = to_wire_fields(
    make_txn(1, "CC-1", "23:30", amount=12.5, zip_code="01234")
)
PURCHASE_MILLIS = BASE_FIELDS["purchaseDate"]


def payload(**overrides: str) -> str:
    """Build the base payload, adding or replacing fields with the raw JSON text in `overrides`."""
    raw_fields = {
        name: json.dumps(value) for name, value in BASE_FIELDS.items()
    } | overrides
    return "{" + ",".join(f'"{name}":{text}' for name, text in raw_fields.items()) + "}"


def decoded(spark, payloads) -> list[dict]:
    records_df = frame(
        spark,
        [make_record(offset, body) for offset, body in enumerate(payloads)],
        RECORD_SCHEMA,
    )
    decoded_df = codec.decode_transactions(records_df).withColumn(
        "purchase_ts", unix_millis("purchase_ts")
    )
    return collect_dicts(decoded_df.orderBy("msg_offset"))


def test_decodes_supported_formats(spark):
    cases = [
        (payload(), "zip_code", "01234"),
        (payload(purchaseDate=f'"{PURCHASE_MILLIS}"'), "purchase_ts", PURCHASE_MILLIS),
        (
            payload(purchaseDate='"2024-01-01T23:30:00.000+0000"'),
            "purchase_ts",
            PURCHASE_MILLIS,
        ),
        (
            payload(purchaseDate='"2024-01-02T01:30:00.000+02:00"'),
            "purchase_ts",
            PURCHASE_MILLIS,
        ),
        (
            payload(purchaseDate='"2024-01-01T20:00-03:30"'),
            "purchase_ts",
            PURCHASE_MILLIS,
        ),
        (
            payload(purchaseDate='"2024-01-01T23:30:00.123999999Z"'),
            "purchase_ts",
            PURCHASE_MILLIS + 123,
        ),
        (payload(purchaseDate='"1969-12-31T23:59:59.9995Z"'), "purchase_ts", -1),
        (payload(purchaseDate="-62135596800000"), "purchase_ts", -62135596800000),
        (payload(purchaseDate="253402300799999"), "purchase_ts", 253402300799999),
        (payload(amount='"12.5"'), "amount", 12.5),
        (payload(amount="1E2"), "amount", 100.0),
        (payload(amount="null"), "amount", 0.0),
        (payload(noOfTransactions='"-2147483648"'), "txn_count", -(2**31)),
        (payload(zipCode="1234"), "zip_code", "1234"),
        (payload(zipCode="1.50"), "zip_code", "1.50"),
        (payload(zipCode="1e999"), "zip_code", "1e999"),
        (payload(zipCode="-0"), "zip_code", "-0"),
        (payload(storeId="true"), "store_id", "true"),
        (payload(itemPurchased=r'"{\"a\": 1.50}"'), "item", '{"a": 1.50}'),
        (payload(itemPurchased='"[x]=y"', storeId='"=$1"'), "store_id", "=$1"),
        (
            payload(itemPurchased=json.dumps("[" + '\\"é' * 40_000)),
            "item",
            "[" + '\\"é' * 40_000,
        ),
        (payload(creditCardId='""'), "card_id", ""),
        (
            payload(extra='{"amount": "x", "countryOfTransaction": null}'),
            "country",
            "France",
        ),
        (payload(**{r"\u0061mount": "3"}), "amount", 3.0),
        ('{"amount":{"first":"loses"},' + payload()[1:], "amount", 12.5),
        (" \n" + json.dumps(BASE_FIELDS, indent=2) + "\t\r\n", "card_id", "CC-1"),
        ('{"countryOfTransaction":"Afghanistan"}', "card_id", None),
    ]
    rows = decoded(spark, [body for body, _, _ in cases])
    assert [
        (row["cause"], row[column]) for row, (_, column, _) in zip(rows, cases)
    ] == [(None, c[2]) for c in cases]


INVALID_PAYLOADS = {
    "malformed": [
        *(
            None,
            "",
            " ",
            "{bad",
            "[1]",
            "null",
            "7",
            '"text"',
            f"[{payload()}]",
            payload()[:-1],
            "\ufeff" + payload(),
        ),
        *(
            payload() + suffix
            for suffix in (" x", "{}", ",{}", ",", "]", "]}", '],"x":[{}', "}", "//")
        ),
        payload().replace('"', "'"),
        payload(itemPurchased='"café"').encode("latin-1"),
        *(payload(amount=text) for text in ("NaN", "Infinity", "01", "+1", "1.", ".5")),
        *(payload(extra=text) for text in ('"\t"', r'"\x"', r'"\x', "[1,]", "tru")),
        payload(itemPurchased=r'"\x'),
    ],
    "bad_field": [
        *(
            payload(amount=text)
            for text in (
                '"1,5"',
                '"NaN"',
                '"1d"',
                '""',
                '" 1"',
                "1e999",
                "true",
                "{}",
                '"0x1p3"',
            )
        ),
        *(
            payload(noOfTransactions=text)
            for text in ("2147483648", "1.0", '"many"', r'"1\n"', "[1]")
        ),
        *(
            payload(purchaseDate=text)
            for text in ("9223372036854775807", "253402300800000", "1.5", "1" * 30)
        ),
        *(
            payload(purchaseDate=f'"{text}"')
            for text in ("junk", "2024-01-01", "2024-01-01T10:00:00")
        ),
        *(
            payload(purchaseDate=f'"{text}"')
            for text in ("2023-02-29T10:00:00Z", "0000-06-01T10:00:00Z")
        ),
        *(
            payload(purchaseDate=f'"2024-01-01T{text}"')
            for text in ("25:00:00Z", "10:00:00+25:00", "10:00:00+01:75")
        ),
        *(payload(storeId=text) for text in ("{}", '["S"]')),
        payload(amount='"x"', countryOfTransaction='"Afghanistan"'),
    ],
    "missing_country": [
        "{}",
        payload(countryOfTransaction="null"),
        payload().replace("countryOf", "countryof"),
    ],
    "missing_date": [
        payload(purchaseDate="null"),
        payload(purchaseDate="null", creditCardId="null"),
    ],
    "missing_card": [
        payload(creditCardId="null"),
        payload()[:-1] + ',"creditCardId":null}',
    ],
}


@pytest.mark.parametrize("cause", INVALID_PAYLOADS)
def test_invalid_payloads_report_expected_cause(spark, cause):
    assert [
        (row["payload"], row["cause"])
        for row in decoded(spark, INVALID_PAYLOADS[cause])
        if row["cause"] != cause
    ] == []


class RawJsonNumber(str):
    """The unparsed source text of a JSON number."""


def parse_strict_json_object(body: bytes) -> dict | None:
    try:
        value = json.loads(
            body.decode(),
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=int,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def validate_number(value, pattern: str) -> str:
    if not isinstance(value, str) or not re.fullmatch(pattern, value, re.ASCII):
        raise ValueError(value)
    return value


def reference_decode(body: bytes) -> dict | str:
    """Apply the decoder's rules in pure Python, returning the typed fields or the failure cause."""
    json_fields = parse_strict_json_object(body)
    if json_fields is None:
        return "malformed"
    row = {
        field.column: json_fields.get(field.name) for field in codec.TRANSACTION_FIELDS
    }
    if any(isinstance(value, dict | list) for value in row.values()):
        return "bad_field"
    amount = row["amount"]
    count = row["txn_count"]
    date = row["purchase_ts"]
    try:
        amount = (
            0.0 if amount is None else float(validate_number(amount, r"[-+.\deE]+"))
        )
        count = None if count is None else int(validate_number(count, r"[-+]?\d+"))
        if "T" in str(date):
            iso_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[-+](0\d|1[0-7]):?[0-5]\d)"
            date = epoch_millis(
                datetime.fromisoformat(validate_number(date, iso_pattern))
            )
        elif date is not None:
            date = int(validate_number(date, r"[-+]?\d+"))
    except ValueError:
        return "bad_field"
    date_in_range = (
        epoch_millis(at("0001-01-01"))
        <= (date or 0)
        <= epoch_millis(at("9999-12-31 23:59:59.999"))
    )
    if not (
        math.isfinite(amount) and -(2**31) <= (count or 0) < 2**31 and date_in_range
    ):
        return "bad_field"
    string_fields = {
        column: json.dumps(value) if isinstance(value, bool) else value
        for column, value in row.items()
    }
    return string_fields | {"amount": amount, "txn_count": count, "purchase_ts": date}


def generate_mutated_payloads(count: int) -> list[bytes]:
    rng = random.Random(3)
    values = [
        "1.50",
        "-0",
        "2e3",
        "7",
        "true",
        "null",
        '"[a"',
        r'"x\":1"',
        '{"k":[1,"]"]}',
        '"2024-01-01T10:00:00.5Z"',
    ]
    noise = [*'{}[]",:\\ 0.e-', "é", "", "", "", '"amount":1,']
    payloads = []
    for _ in range(count):
        body = payload(
            **{
                name: rng.choice(values)
                for name in rng.sample([*BASE_FIELDS, "extra"], 2)
            }
        ).encode()
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(body) + 1)
            body = (
                body[:position]
                + rng.choice(noise).encode()
                + body[position + rng.randrange(2) :]
            )
        payloads.append(body)
    return payloads


def test_decoder_matches_python_reference_on_mutated_payloads(spark):
    cause_counts = Counter()
    for row in decoded(spark, generate_mutated_payloads(6000)):
        decode_failed = row["cause"] in ("malformed", "bad_field")
        actual = (
            row["cause"]
            if decode_failed
            else {field.column: row[field.column] for field in codec.TRANSACTION_FIELDS}
        )
        assert actual == reference_decode(row["payload"]), row["payload"]
        cause_counts[row["cause"]] += 1
    assert min(cause_counts[cause] for cause in (None, "malformed", "bad_field")) > 500


def test_field_profile_matches_python_reference_on_mutated_payloads(spark):
    json_types = {
        str: "string",
        RawJsonNumber: "number",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    payloads = [
        *generate_mutated_payloads(3000),
        b'{"end":1,"":"","broken":"true","a":1,"a":[]}',
    ]
    expected = Counter(
        (name, json_types[type(value)])
        for body in payloads
        for name, value in (parse_strict_json_object(body) or {}).items()
    )
    profile_df = profile_payload_fields(
        frame(
            spark,
            [make_record(offset, body) for offset, body in enumerate(payloads)],
            RECORD_SCHEMA,
        )
    )
    assert collect_sorted_tuples(
        profile_df, "field_name", "json_type", "records"
    ) == sorted((*key, n) for key, n in expected.items())


def test_filter_does_not_duplicate_json_parsing(spark, small_data, capsys):
    decoded_df = codec.decode_transactions(read_table(spark, small_data, "txn_records"))
    filtered_df = codec.usable(decoded_df).filter("amount > 1 AND country <> card_id")
    assert (
        get_physical_plan(filtered_df, capsys).count("from_json")
        == get_physical_plan(decoded_df, capsys).count("from_json")
        == 2
    )


def assert_exported_exactly(spark, data_dir: str) -> None:
    txns_by_seq = {row["seq"]: row for row in read_table_rows(data_dir, "card_txns")}
    exported = collect_dicts(export_json(spark, data_dir))
    assert sorted(row["seq"] for row in exported) == sorted(txns_by_seq)
    for row in exported:
        fields = to_wire_fields(txns_by_seq[row["seq"]])
        assert list(json.loads(row["payload"]).items()) == list(fields.items())
        assert "\n" not in row["payload"]
        assert row["msg_key"] == txns_by_seq[row["seq"]]["msg_key"]
        assert list(row.values())[3:] == list(fields.values())


def test_export_preserves_sample_data(spark, small_data):
    assert_exported_exactly(spark, small_data)


def test_export_preserves_extreme_values(spark, tmp_path):
    rows = [
        make_txn(1, None, None, item=None, country=None, store_id=None),
        make_txn(
            2,
            "💳",
            "1969-12-31 23:59:59.999",
            item='{"a":1}\n\0' * 9000,
            amount=1e300,
            zip_code="0",
            msg_key="ñ",
        ),
        make_txn(
            3,
            "1.50",
            "9999-12-31 23:59:59.999",
            item="null",
            amount=5e-324,
            txn_count=-(2**31),
        ),
    ]
    assert_exported_exactly(spark, write_data_folder(tmp_path, card_txns=rows))


def test_summary_payload_has_three_fields_and_exact_total(spark, tmp_path):
    rows = [
        make_txn(1, amount=0.1),
        make_txn(2, amount=0.2, time=None),
        make_txn(3, card=None),
    ]
    (summary,) = collect_dicts(
        summary_export_json(spark, write_data_folder(tmp_path, card_txns=rows))
    )
    assert (
        summary["payload"]
        == '{"creditCardId":"A","purchaseTotal":0.3,"totalNumberOfTransactions":2}'
    )
