"""An append-only table with exactly-once batch writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsieve.sources.storage import Folder
from cardsieve.sources.tables import empty_table, stream_files


class BatchLog:
    """A directory with one `batch=<label>` subdirectory per batch.

    Batch writes are atomic and idempotent. A retry after a failure keeps the first committed copy
    and its file names, so a stream reading the log does not see duplicate rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def append(
        self,
        df: DataFrame,
        label: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append a batch. `df` is always evaluated, because Spark does not commit streaming state otherwise."""
        with self._folder.draft() as temp_dir:
            df.write.save(
                temp_dir.path,
                format=file_format,
                partitionBy=list(partition_by) or None,
            )
            temp_dir.publish_as(self.batch(label))

    def batch(self, label: str) -> Folder:
        """Return the directory of the given batch."""
        return self._folder / f"batch={label}"

    def labels(self, pattern: str = "*", last: int | None = None) -> list[str]:
        """Return the sorted batch labels matching a glob pattern, optionally limited to the final `last` entries."""
        return [
            name.removeprefix("batch=")
            for name in self._folder.names(f"batch={pattern}", last)
        ]

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all committed batches. `schema` is required only if the log may be empty."""
        if schema is None:
            return self._spark.read.parquet(self._folder.path).drop("batch")
        if not self._folder.exists():
            return empty_table(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .parquet(self._folder.path)
            .select(*schema.names)
        )

    def read_batch(self, label: str, schema: StructType) -> DataFrame:
        """Read a single batch."""
        return self._spark.read.schema(schema).parquet(self.batch(label).path)

    def stream(self, schema: StructType, batch_bytes: int | None = None) -> DataFrame:
        """Stream existing and future batches (see `stream_files`). The stream can start while the log is empty."""
        return stream_files(
            self._spark, self._folder.create().path, schema, batch_bytes
        )
