"""Conversion between raw topic records and typed transactions or card summaries."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    struct,
    substring,
    timestamp_millis,
    to_json,
    try_validate_utf8,
    unix_millis,
    when,
)
from pyspark.sql.types import LongType, StringType

from cardsieve.functions import strict_json
from cardsieve.functions.barrier import optimization_barrier
from cardsieve.functions.predicates import first_match, missing_value_reason
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.schemas import (
    RECORD_SCHEMA,
    RECORD_ARRIVAL_ORDER,
    TRANSACTION_SCHEMA,
    schema_of,
)


@dataclass(frozen=True)
class WireField:
    """A field of a JSON record and its mapping to a DataFrame column.

    Attributes:
        name: the field name in the payload.
        column: the DataFrame column name.
        read: parses the field's text into a typed value, or null if it is invalid. None for text fields.
        default: the value to use when the field is null or absent.
        write: takes the column name and returns the value to serialize.
    """

    name: str
    column: str
    read: Callable[[Column], Column] | None = None
    default: float | None = None
    write: Callable[[str], Column] = col


WireFormat = tuple[WireField, ...]

# The two record formats that the topics' producers and consumers share, in wire order.
TRANSACTION_FIELDS = (
    WireField("creditCardId", "card_id"),
    WireField("itemPurchased", "item"),
    WireField("amount", "amount", strict_json.as_finite_number, default=0.0),
    WireField("purchaseDate", "purchase_ts", strict_json.as_instant, write=unix_millis),
    WireField("zipCode", "zip_code"),
    WireField("countryOfTransaction", "country"),
    WireField("storeId", "store_id"),
    WireField("noOfTransactions", "txn_count", strict_json.as_integer),
)
SUMMARY_FIELDS = (
    WireField("creditCardId", "card_id"),
    WireField(
        "purchaseTotal", "purchase_total", strict_json.as_finite_number, default=0.0
    ),
    WireField(
        "totalNumberOfTransactions", "total_txns", strict_json.as_integer, default=0
    ),
)


class UnusableRecord(ValueError):
    """Raised when strict screening encounters an invalid record."""


def payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("payload").cast("string"))


def decode(records: DataFrame, fields: WireFormat) -> DataFrame:
    """Add a typed column for each payload field, plus a `cause` column with the rejection reason.

    `cause` is "malformed" unless the payload is one strict JSON object in UTF-8, "bad_field" if a
    known field has an invalid value, and otherwise null. When `cause` is set, all typed columns are
    null. Invalid payloads never raise an error.
    """
    df = records
    for columns in (*_parsing_steps(fields), *_typing_steps(fields)):
        df = df.withColumns(columns)
    return df.select(
        *records.columns, optimization_barrier("_decoded").alias("_decoded")
    ).select(*records.columns, "_decoded.*")


@cache
def _parsing_steps(fields: WireFormat) -> tuple[dict[str, Column], ...]:
    """Build the projections for `_members` (raw values of known fields) and `_nested` (any non-scalar text field).

    Nearly all payloads are parsed once. Only those with an ambiguous text field are tagged and parsed again.
    """
    schema = schema_of(**{field.name: StringType() for field in fields})
    text_fields = [field.name for field in fields if field.read is None]
    untagged = col("_plain")
    tagged = col("_marked")
    is_ambiguous = reduce(
        or_, (strict_json.needs_tagging(untagged[name]) for name in text_fields)
    )
    raw_values = struct(
        *(strict_json.untag_scalar(tagged[name]).alias(name) for name in schema.names)
    )
    has_nested = reduce(
        or_, (substring(tagged[name], 1, 1).isin("{", "[") for name in text_fields)
    )
    return (
        {"_plain": strict_json.parse_with_end_marker(payload_text(), schema)},
        {"_plain": strict_json.extract_single_object(untagged, schema)},
        {
            "_marked": when(
                is_ambiguous,
                strict_json.parse_with_end_marker(
                    strict_json.tag_scalars(payload_text()), schema
                ),
            )
        },
        {"_marked": strict_json.extract_single_object(tagged, schema)},
        {
            "_members": when(tagged.isNull(), untagged).otherwise(raw_values),
            "_nested": has_nested,
        },
    )


@cache
def _typing_steps(fields: WireFormat) -> tuple[dict[str, Column], ...]:
    """Build the projections from `_members` to `_decoded`, a struct of the typed columns and `cause`."""
    members = col("_members")
    values = col("_values")
    parsed = {
        field.name: (
            field.read(members[field.name]) if field.read else members[field.name]
        )
        for field in fields
    }
    parse_failures = (
        members[field.name].isNotNull() & values[field.name].isNull()
        for field in fields
        if field.read
    )
    cause = first_match(
        {
            "malformed": members.isNull(),
            "bad_field": reduce(or_, parse_failures, col("_nested")),
        }
    )
    columns = (
        when(
            col("_cause").isNull(), coalesce(values[field.name], lit(field.default))
        ).alias(field.column)
        for field in fields
    )
    return (
        {"_values": struct(*(value.alias(name) for name, value in parsed.items()))},
        {"_cause": cause},
        {"_decoded": struct(*columns, col("_cause").alias("cause"))},
    )


def decode_transactions(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Decode transactions, also setting `cause` when a value required by the rules is missing."""
    return decode(records, TRANSACTION_FIELDS).withColumn(
        "cause", coalesce("cause", missing_value_reason(rules))
    )


def decode_with_card(records: DataFrame, fields: WireFormat) -> DataFrame:
    """Decode records whose only required field is `card_id`: staged transactions and card summaries."""
    missing_card_cause = when(col("card_id").isNull(), "missing_card")
    return decode(records, fields).withColumn(
        "cause", coalesce("cause", missing_card_cause)
    )


def encode(fields: WireFormat) -> Column:
    """Serialize the row as a UTF-8 JSON payload with every field, including nulls."""
    members = struct(*(field.write(field.column).alias(field.name) for field in fields))
    return to_json(members, {"ignoreNullFields": "false"}).cast("binary")


def decode_trusted(records: DataFrame) -> DataFrame:
    """Decode transactions written by `encode`. Like `usable(decode(...))`, but faster because it skips validation."""
    types = {field.name: field.dataType for field in TRANSACTION_SCHEMA} | {
        "purchase_ts": LongType()
    }
    schema = schema_of(
        **{field.name: types[field.column] for field in TRANSACTION_FIELDS}
    )
    typed_columns = {
        field.column: col("_members")[field.name] for field in TRANSACTION_FIELDS
    }
    typed_columns |= {
        "purchase_ts": timestamp_millis(typed_columns["purchase_ts"]),
        "cause": lit(None),
    }
    parsed = records.withColumn(
        "_members",
        from_json(col("payload").cast("string"), schema, {"mode": "FAILFAST"}),
    )
    return usable(parsed.withColumns(typed_columns)).drop("_members")


def drop_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Keep the raw payload only for records that will be quarantined, to reduce shuffle and cache size."""
    return decoded.withColumn("payload", when(col("cause").isNotNull(), col("payload")))


def usable(decoded: DataFrame) -> DataFrame:
    """Return the valid rows (null `cause`), with the message key cast to a string and the raw payload dropped."""
    key = make_valid_utf8(col("msg_key").cast("string"))
    return (
        decoded.filter(col("cause").isNull())
        .withColumn("msg_key", key)
        .drop("topic", "payload", "cause")
    )


def get_invalid_records(decoded: DataFrame) -> DataFrame:
    """Return the invalid records with their original bytes and their `cause`."""
    return decoded.filter(col("cause").isNotNull()).select(
        *RECORD_SCHEMA.names, "cause"
    )


def require_valid_records(decoded: DataFrame) -> None:
    """Raise `UnusableRecord` for the earliest invalid record, if there is one."""
    first = (
        get_invalid_records(decoded)
        .select("topic", "cause", *RECORD_ARRIVAL_ORDER)
        .orderBy(*RECORD_ARRIVAL_ORDER)
        .first()
    )
    if first is not None:
        raise UnusableRecord(
            f"{first.topic}-{first.partition_id}[{first.msg_offset}] is unusable: {first.cause}"
        )
