"""Cluster file system utilities for scratch storage and atomic directory publishing."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Folder:
    """A directory on any Hadoop-compatible file system.

    Publishing relies on an atomic rename, as Spark's own streaming checkpoints do.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def create(self) -> "Folder":
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)
        return self

    def names(self, pattern: str, last: int | None = None) -> list[str]:
        """Return the sorted entry names that match a glob pattern, optionally limited to the final `last` entries."""
        statuses = self._files.globStatus((self / pattern)._location) or []
        start = 0 if last is None else max(len(statuses) - last, 0)
        return [statuses[i].getPath().getName() for i in range(start, len(statuses))]

    def text(self) -> str:
        """Read the file at this path as text. Intended for small files."""
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_as(self, target: "Folder") -> None:
        """Rename this fully written directory to `target`. No-op if an earlier attempt already published it."""
        if target.exists():
            return
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def supersede(self, target: "Folder", archive: "Folder") -> None:
        """Replace `target` with this fully written directory, moving any existing `target` to `archive`."""
        if target.exists():
            target.publish_as(archive)
        self.publish_as(target)

    @contextmanager
    def draft(self) -> Iterator["Folder"]:
        """Yield a new hidden staging path in this directory. Unpublished contents are deleted on exit."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    def remove(self) -> None:
        """Delete the directory recursively. Only use on directories that the caller created in this run."""
        self._files.delete(self._location, True)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing else uses, in the shared folder named by `spark.checkpoint.dir`."""
    base_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        base_dir = _get_local_scratch_dir()
    return f"{base_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="cardsieve-")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage, which truncates lineage and survives executor loss.

    Unlike a checkpoint, the output is columnar, so later reads benefit from column pruning.
    """
    return write_table(rows, scratch_path(rows.sparkSession, "table"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
