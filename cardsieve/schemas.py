"""Input schemas and the sort keys used for running counts."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTION_SCHEMA = schema_of(
    seq=LongType(),
    msg_key=StringType(),
    card_id=StringType(),
    item=StringType(),
    amount=DoubleType(),
    purchase_ts=TimestampType(),
    zip_code=StringType(),
    country=StringType(),
    store_id=StringType(),
    txn_count=IntegerType(),
    ingest_ts=TimestampType(),
)

RECORD_SCHEMA = schema_of(
    msg_offset=LongType(),
    partition_id=IntegerType(),
    topic=StringType(),
    ingest_ts=TimestampType(),
    msg_key=BinaryType(),
    payload=BinaryType(),
)

# A record plus consumer metadata: the delivery ID and the read time from the consumer's own clock.
CONSUMED_RECORD_SCHEMA = StructType(
    schema_of(read_id=LongType(), read_ts=TimestampType()).fields + RECORD_SCHEMA.fields
)

REVIEW_SCHEMA = schema_of(
    review_id=LongType(),
    seq=LongType(),
    is_fraud=BooleanType(),
    reviewed_ts=TimestampType(),
)

COUNTRY_ZONE_SCHEMA = schema_of(country=StringType(), zone_id=StringType())

COUNTRY_BAN_SCHEMA = schema_of(
    ban_id=LongType(),
    country=StringType(),
    banned_from=TimestampType(),
    banned_until=TimestampType(),
)

# Sort keys: a timestamp column followed by its tie-breakers.
PURCHASE_ORDER = ("purchase_ts", "seq")
ARRIVAL_ORDER = ("ingest_ts", "seq")
READ_ORDER = ("read_ts", "read_id")
RECORD_POSITION = ("partition_id", "msg_offset")
RECORD_ARRIVAL_ORDER = ("ingest_ts", *RECORD_POSITION)


class SchemaMismatch(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns, failing before any data is read if one is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))
    return df.select(*schema.names)
