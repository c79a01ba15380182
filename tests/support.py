"""Helpers for building test inputs and collecting results. All cards, stores and purchases are synthetic."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.schemas import TRANSACTION_SCHEMA
from cardsieve.sources.tables import TABLE_SCHEMAS, stream_files, table_path

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)


def at(text: str) -> datetime:
    """Parse an ISO string as a UTC timestamp. The date defaults to 2024-01-01."""
    return datetime.fromisoformat(
        text if "-" in text else f"2024-01-01 {text}"
    ).replace(tzinfo=UTC)


def epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // MILLISECOND


def make_txn(
    seq: int, card: str | None = "A", time: str | datetime | None = "10:00", **changes
) -> dict:
    """Build a transaction that passes all rules and has no ingestion delay, unless overridden by `changes`."""
    purchase_ts = at(time) if isinstance(time, str) else time
    row = dict.fromkeys(TRANSACTION_SCHEMA.names) | {
        "item": "book",
        "amount": 1.0,
        "country": "France",
        "store_id": "S",
    }
    return (
        row
        | {
            "seq": seq,
            "card_id": card,
            "purchase_ts": purchase_ts,
            "ingest_ts": purchase_ts or at("10:00"),
        }
        | changes
    )


def make_txn_burst(
    first_seq: int, card: str, start_time: str, num_txns: int, **changes
) -> list[dict]:
    """Build transactions for one card at one-second intervals."""
    return [
        make_txn(first_seq + i, card, at(start_time) + i * SECOND, **changes)
        for i in range(num_txns)
    ]


def to_wire_fields(row: dict) -> dict:
    return {
        "creditCardId": row["card_id"],
        "itemPurchased": row["item"],
        "amount": row["amount"],
        "purchaseDate": row["purchase_ts"] and epoch_millis(row["purchase_ts"]),
        "zipCode": row["zip_code"],
        "countryOfTransaction": row["country"],
        "storeId": row["store_id"],
        "noOfTransactions": row["txn_count"],
    }


def make_record(offset: int, payload: str | bytes | None, **changes) -> dict:
    body = payload.encode() if isinstance(payload, str) else payload
    envelope = {
        "partition_id": 0,
        "topic": "cc-trans",
        "ingest_ts": at("10:00"),
        "msg_key": None,
    }
    return envelope | {"msg_offset": offset, "payload": body} | changes


def as_record(row: dict, **changes) -> dict:
    """Serialize a transaction to a raw record, using its `seq` as the offset."""
    key = row["msg_key"] and row["msg_key"].encode()
    return (
        make_record(
            row["seq"],
            json.dumps(to_wire_fields(row)),
            ingest_ts=row["ingest_ts"],
            msg_key=key,
        )
        | changes
    )


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = TRANSACTION_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_rows(
    path: Path | str, rows: Iterable[dict], schema: StructType = TRANSACTION_SCHEMA
) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_data_folder(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all tables to `folder` as Parquet and return its path. Unspecified tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(table_path(str(folder), name), tables.get(name, []), schema)
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(
        row.values() for row in collect_dicts(df.select(*columns) if columns else df)
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def get_physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


class FileStreamSource:
    """A streaming source that tests append rows to, one Parquet file at a time."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: StructType = TRANSACTION_SCHEMA
    ):
        folder.mkdir(parents=True)
        self._folder = folder
        self._schema = schema
        self.stream = stream_files(spark, str(folder), schema)

    def deliver(self, rows: Iterable[dict]) -> None:
        target_path = self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        Path(write_rows(self._folder / "_unfinished", rows, self._schema)).rename(
            target_path
        )
