"""Helpers for joining half-open spans to their source documents and merging them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from cardsieve.llm.arrays import merge_spans

SPANS_TYPE = "array<struct<start: long, end: long>>"


def with_spans(texts: DataFrame, spans: DataFrame, how: str = "left") -> DataFrame:
    """Collect `spans` (`doc_id`, `start`, `end`) into one list per document and join the lists to `texts`.

    Span starts are unique within a document, so the list size is bounded by the text length.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    return texts.join(spans_by_doc, "doc_id", how)


def iter_merged_spans(
    span_lists: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge overlapping or adjacent spans in each list from `with_spans`, and yield their starts and ends."""
    starts, ends = (
        field.to_numpy().astype(np.int64) for field in span_lists.flatten().flatten()
    )
    pos = 0
    for size in span_lists.value_lengths().fill_null(0).to_pylist():
        yield (
            merge_spans(starts[pos : pos + size], ends[pos : pos + size])
            if size
            else (starts[:0], ends[:0])
        )
        pos += size


def gaps(starts: np.ndarray, ends: np.ndarray, length: int) -> Iterator[slice]:
    """Return the slices of a sequence not covered by the given sorted, disjoint spans."""
    return map(slice, [0, *ends.tolist()], [*starts.tolist(), length])


def to_span_list(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Convert start and end arrays to a list of pairs for a `SPANS_TYPE` column."""
    return list(zip(starts.tolist(), ends.tolist()))
