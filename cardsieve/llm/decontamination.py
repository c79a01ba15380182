"""Detect and remove benchmark contamination in training documents.

Each task builds a suffix automaton from the normalised benchmark items and streams its documents' words
through it, so no shuffle is needed. Items are sent to the tasks in size-bounded chunks, and each chunk
requires one pass over the documents.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    length,
    lit,
    size,
    struct,
    when,
)

from cardsieve.llm.arrays import merge_spans
from cardsieve.llm.corpus import to_utf8
from cardsieve.llm.scratch import materialize
from cardsieve.llm.spans import SPANS_TYPE, to_span_list, gaps
from cardsieve.llm.suffix_automaton import SuffixAutomaton
from cardsieve.llm.words import plain

_MATCHES_SCHEMA = (
    f"n_words long, spans {SPANS_TYPE}, item_ids array<string>, cut binary"
)
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_ARROW_MATCHES = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", _ARROW_SPANS),
        ("item_ids", pa.list_(pa.string())),
        ("cut", pa.binary()),
    ]
)
_WORD = re.compile(rb"\S+")

# A benchmark item as (item_id, text).
BenchmarkItem = tuple[str | None, bytes]


@dataclass(frozen=True)
class Benchmark:
    """Evaluation items that must be excluded from training data.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item with no
    words matches nothing. An item with a null id still matches, but is omitted from `item_ids`.

    Attributes:
        items: DataFrame with `item_id` and `text` columns.
        window: number of consecutive item words required for a match. Shorter items must match in full.
        portion_bytes: maximum bytes of item text per automaton. The automaton uses about 100x that in memory.
    """

    items: DataFrame
    window: int = 10
    portion_bytes: int = 2 << 20

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("a window must have at least one word")

    def portions(self) -> Iterator[list[BenchmarkItem]]:
        """Yield the items in one or more chunks. Only a single-item chunk can exceed `portion_bytes`."""
        chunk, chunk_bytes = [], 0
        for item_id, text in self.items.select(
            col("item_id").cast("string"), to_utf8()
        ).toLocalIterator():
            if chunk and chunk_bytes + len(text) >= self.portion_bytes:
                yield chunk
                chunk, chunk_bytes = [], 0
            chunk.append((item_id, bytes(text)))
            chunk_bytes += len(text) + 1
        yield chunk


def find_contamination(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Find the word spans in each row that match a benchmark item. Null or empty text has no words.

    Returns:
        One row per input row: `doc_id`, `n_words`, `n_hit`, `spans` (maximal runs of matched words, as
        word offsets) and `item_ids` (ids of the matched items, as sorted distinct strings).
    """
    scanned_df = _scan_documents(docs.select("doc_id", "text"), benchmark)
    return scanned_df.select(
        "row.doc_id",
        "found.n_words",
        _count_matched_words().alias("n_hit"),
        "found.spans",
        "found.item_ids",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: Benchmark,
    max_coverage: float = 0.5,
    placeholder: str = "[removed]",
) -> DataFrame:
    """Replace matched spans with `placeholder` and drop rows whose matched word fraction exceeds `max_coverage`.

    The placeholder prevents the words around a removed span from forming a new match. All columns are
    preserved, and `n_chars`, if present, is recomputed for modified text. Rows without a match, including
    those with null text, are unchanged.
    """
    retained_df = _scan_documents(docs, benchmark, placeholder.encode()).filter(
        _count_matched_words() <= col("found.n_words") * max_coverage
    )
    has_match = size("found.spans") > 0
    cleaned_text = col("found.cut").cast("string")
    cleaned_row = col("row").withField("text", cleaned_text)
    if "n_chars" in docs.columns:
        cleaned_row = cleaned_row.withField(
            "n_chars", length(cleaned_text).cast(docs.schema["n_chars"].dataType)
        )
    return retained_df.select(
        when(has_match, cleaned_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def _count_matched_words() -> Column:
    return aggregate(
        "found.spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )


def _scan_documents(
    docs: DataFrame, benchmark: Benchmark, placeholder: bytes | None = None
) -> DataFrame:
    """Return each document as a `row` struct, with its benchmark matches in a `found` struct.

    If `placeholder` is given, `found.cut` holds the cleaned text of each matched document. Doing the
    replacement in a separate UDF would double the number of Python workers.
    """
    scanned_df = docs.select(
        struct("*").alias("row"),
        lit(None).cast(f"struct<{_MATCHES_SCHEMA}>").alias("found"),
    )
    for chunk_index, items in enumerate(benchmark.portions()):
        previous_df = materialize(scanned_df) if chunk_index else scanned_df
        scanned_df = previous_df.withColumn(
            "found", _accumulate_matches(items, benchmark.window, placeholder)
        )
    return scanned_df


def _accumulate_matches(
    items: list[BenchmarkItem], window: int, placeholder: bytes | None
) -> Column:
    """Return a column that merges the matches for `items` with those from previous chunks."""

    @arrow_udf(_MATCHES_SCHEMA)
    def match_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = SuffixAutomaton([plain(text).split() for _, text in items], window)

        def match_document(text: bytes, previous: dict | None) -> dict:
            words = plain(text).split()
            matches = list(automaton.windows_in(words))
            result = previous or {"n_words": len(words), "spans": [], "item_ids": []}
            if matches:
                matched_ids = {
                    items[i][0]
                    for key in {key for _, _, key in matches}
                    for i in automaton.items_with(key)
                }
                result["item_ids"] = sorted(
                    (matched_ids - {None}).union(result["item_ids"])
                )
                spans = [(start, end) for start, end, _ in matches] + [
                    (s["start"], s["end"]) for s in result["spans"]
                ]
                result["spans"] = [
                    {"start": start, "end": end} for start, end in _merged(spans)
                ]
                result["cut"] = (
                    None
                    if placeholder is None
                    else _replace_spans(text, result["spans"], placeholder)
                )
            return result

        for texts, previous_results in batches:
            results = [
                match_document(text.as_py(), previous)
                for text, previous in zip(texts, previous_results.to_pylist())
            ]
            yield pa.array(results, _ARROW_MATCHES)

    # Mark the UDF nondeterministic, or Spark would evaluate it once for a filter and again for the projection.
    return match_udf.asNondeterministic()(to_utf8("row.text"), col("found"))


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    return to_span_list(*merge_spans(*np.array(spans).T))


def _replace_spans(text: bytes, spans: list[dict], placeholder: bytes) -> bytes:
    """Replace each word span with `placeholder`, leaving the surrounding text unchanged."""
    word_offsets = np.array([word.span() for word in _WORD.finditer(plain(text))])
    starts = word_offsets[[span["start"] for span in spans], 0]
    ends = word_offsets[[span["end"] - 1 for span in spans], 1]
    return placeholder.join(text[gap] for gap in gaps(starts, ends, len(text)))
