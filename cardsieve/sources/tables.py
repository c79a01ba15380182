"""Readers for the tables in a data directory. Each table is a file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cardsieve import schemas

_BATCH_BYTES_PER_CORE = 128 << 20

TABLE_SCHEMAS = {
    "card_txns": schemas.TRANSACTION_SCHEMA,
    "txn_records": schemas.RECORD_SCHEMA,
    "staged_records": schemas.RECORD_SCHEMA,
    "summary_records": schemas.RECORD_SCHEMA,
    "lagged_records": schemas.CONSUMED_RECORD_SCHEMA,
    "txn_reviews": schemas.REVIEW_SCHEMA,
    "country_zones": schemas.COUNTRY_ZONE_SCHEMA,
    "country_bans": schemas.COUNTRY_BAN_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed transactions."""
    return read_table(spark, data_dir, "card_txns")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def read_records(
    spark: SparkSession, data_dir: str, name: str = "txn_records"
) -> DataFrame:
    """Read raw records, repartitioning if needed to parallelize payload parsing."""
    return ensure_parallelism(read_table(spark, data_dir, name))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a table that is stored in too few files, ahead of expensive per-row processing.

    A table large enough to give every core a task is returned unchanged.
    """
    return (
        df.repartition(_get_default_parallelism(df)) if _is_underpartitioned(df) else df
    )


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _is_underpartitioned(df: DataFrame) -> bool:
    # Spark divides a small file into one split per core, but with a single row group only one split has data.
    return (
        df.rdd.getNumPartitions() <= _get_default_parallelism(df)
        and len(df.inputFiles()) < _get_default_parallelism(df) / 2
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as an unordered stream, with micro-batches sized to about one task per core."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return stream_files(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], batch_bytes
    )


def stream_records(
    spark: SparkSession, data_dir: str, name: str = "txn_records"
) -> DataFrame:
    """Read raw records as an unordered stream. This is the streaming equivalent of `read_records`."""
    stream_df = stream_table(spark, data_dir, name)
    static_df = read_table(spark, data_dir, name)
    return (
        stream_df.repartition(_get_default_parallelism(static_df))
        if _is_underpartitioned(static_df)
        else stream_df
    )


def stream_files(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a Parquet file, or all existing and new files in a directory and its subdirectories.

    Each micro-batch reads whole files, oldest first, up to `batch_bytes` but always at least one file.
    The rest are deferred to the next batch, so arrival order is preserved if the files were written in that order.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source accepts a directory or a glob but not a file, so turn the last path component into a glob.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")
