"""Test helpers for running a streaming job one micro-batch at a time."""

from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardsieve.schemas import TRANSACTION_SCHEMA
from cardsieve.streaming.runner import Run
from tests.support import FileStreamSource


class RestartingJob:
    """A streaming job that restarts from its checkpoint for each input batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        start: Callable[[DataFrame, Run], StreamingQuery],
        schema: StructType = TRANSACTION_SCHEMA,
    ):
        self._feed = FileStreamSource(spark, folder / "feed", schema)
        self._start = start
        self.run = Run(str(folder / "checkpoint"))

    def process(self, rows: Iterable[dict], replayed: bool = False) -> StreamingQuery:
        self._feed.deliver(rows)
        query = self._catch_up()
        return self.replay_last_batch() if replayed else query

    def replay_last_batch(self) -> StreamingQuery:
        """Simulate a crash between writing the last batch and committing it to the checkpoint, then restart."""
        commits_dir = Path(self.run.checkpoint, "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        query = self._catch_up()
        assert query.recentProgress[0].batchId == last_batch_id
        return query

    def _catch_up(self) -> StreamingQuery:
        query = self._start(self._feed.stream, self.run)
        query.awaitTermination()
        return query


def count_state_rows(query: StreamingQuery) -> int:
    """Return the number of rows in the state store after the query's last batch."""
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
