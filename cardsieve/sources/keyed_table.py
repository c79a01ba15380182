"""Incremental upserts into a merge-on-read Parquet table."""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from cardsieve.schemas import enforce_schema
from cardsieve.sources.batch_log import BatchLog
from cardsieve.sources.tables import empty_table

_FULL, _CHANGES = "full", "changes"
_VERSION_DIGITS = 12


class KeyedTable:
    """A merge-on-read table with one current row per key. Concurrent writers are not supported.

    Each load appends only its own rows, and readers merge the versions of each key. Every
    `compact_every` loads a full snapshot is written instead, which caps the number of versions per
    key. Loads are atomic and idempotent: repeating a load ID has no effect, so a batch can be
    replayed safely.

    Args:
        spark: the session used to read the table.
        path: the table directory.
        schema: the table schema.
        keys: the primary key columns. They must not be null.
        combine: the aggregate function that merges new and stored values for each non-key column, such
            as `F.sum`. If omitted, a new row replaces the stored one.
        partition_by: the partition columns, which allow partition pruning on filtered reads.
        compact_every: the number of loads from one full snapshot to the next.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        *,
        combine: Mapping[str, Callable[[str], Column]] | None = None,
        partition_by: Sequence[str] = (),
        compact_every: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._combine = combine
        self._partition_by = partition_by
        self._compact_every = compact_every
        self._log = BatchLog(spark, path)

    def loads(self) -> list[str]:
        """Return the IDs of the committed loads, oldest first."""
        return [label.split("-", 2)[2] for label in self._log.labels()]

    def has_loaded(self, load_id: str) -> bool:
        """Return whether a load with this ID has been committed."""
        if not re.fullmatch(r"[\w.-]+", load_id):
            raise ValueError(f"{load_id!r} cannot be part of a folder's name")
        return any(
            self._log.labels(f"{'?' * _VERSION_DIGITS}-{load_type}-{load_id}")
            for load_type in (_CHANGES, _FULL)
        )

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current row for each key.

        `prefilter` filters the stored versions before they are merged, to avoid shuffling the whole
        table. It must only reference columns whose value never changes for a key.
        """
        live_labels = self._live_labels()
        if not live_labels:
            return empty_table(self._spark, self._schema)
        versions = (
            prefilter(self._versions(live_labels))
            if prefilter
            else self._versions(live_labels)
        )
        return (self._resolve(versions) if len(live_labels) > 1 else versions).select(
            *self._schema.names
        )

    def upsert(self, df: DataFrame, load_id: str) -> None:
        """Upsert `df` by key, leaving all other stored rows unchanged.

        Duplicate keys are allowed only if `combine` is set. `df` is evaluated even if the load is
        already committed, because Spark only commits streaming state once the batch is evaluated.
        """
        if self.has_loaded(load_id):
            df.write.format("noop").mode("append").save()
            return
        live_labels = self._live_labels()
        version = int(live_labels[-1][:_VERSION_DIGITS]) + 1 if live_labels else 0
        load_type = _CHANGES if 0 < len(live_labels) < self._compact_every else _FULL
        label = f"{version:0{_VERSION_DIGITS}d}-{load_type}-{load_id}"
        df = enforce_schema(df, self._schema)
        if live_labels and load_type == _FULL:
            df = self._resolve(
                df.withColumn("batch", lit(label)).unionByName(
                    self._versions(live_labels)
                )
            )
        elif self._combine:
            df = self._resolve(df)
        self._log.append(
            enforce_schema(df, self._schema), label, partition_by=self._partition_by
        )

    def superseded(self) -> list[str]:
        """Return the directories superseded by the latest snapshot. Deleting their files is left to a retention policy."""
        live_labels = self._live_labels()
        return [
            self._log.batch(label).path
            for label in self._log.labels()
            if live_labels and label < live_labels[0]
        ]

    def _live_labels(self) -> list[str]:
        """Return the labels from the latest snapshot on. Falls back to a full listing if a writer compacts less often."""
        for limit in (self._compact_every, None):
            labels = self._log.labels(last=limit)
            snapshot_indices = [
                i for i, label in enumerate(labels) if label.split("-")[1] == _FULL
            ]
            if snapshot_indices:
                return labels[snapshot_indices[-1] :]
        return []

    def _versions(self, labels: list[str]) -> DataFrame:
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*(self._log.batch(label).path for label in labels))

    def _resolve(self, versions: DataFrame) -> DataFrame:
        if self._combine:
            return versions.groupBy(*self._keys).agg(
                *(
                    agg_func(name).alias(name)
                    for name, agg_func in self._combine.items()
                )
            )
        version_rank = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("batch"))
        )
        return versions.withColumn("_age", version_rank).filter(col("_age") == 1)
