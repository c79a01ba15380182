"""Materialize intermediate tables in shared storage to truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from cardsieve.sources.storage import Folder, scratch_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row can be several megabytes, so check page sizes from the first row and keep row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. The files are retained because downstream results read them."""
    return _write_and_reload(df, scratch_path(df.sparkSession, "table"))


class Scratch:
    """Context manager for a temporary directory that holds one operator's intermediate tables. Deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, scratch_path(spark, "work"))
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def table(self, df: DataFrame) -> DataFrame:
        """Write `df` to the temporary directory and read it back, so it is computed only once."""
        return _write_and_reload(df, (self._folder / str(next(self._numbers))).path)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with _enable_shuffle_cleanup(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a job ends, so disk usage does not build up across steps."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
