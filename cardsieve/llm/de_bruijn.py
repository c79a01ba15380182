"""Deduplicate passages by compacting the corpus's word-level De Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1. A *junction* is a repeated
edge whose occurrences differ in the preceding or following word. The graph does not branch between
junctions, so any text that enters such a path follows it to the end: a repeated path is repeated in full.

1. A prefilter keeps the passages whose windows share a minimizer with another position in the corpus.
   Equal windows have equal minimizers, so no repeated edge is lost, while most unique text is dropped.
2. The passages' edges are grouped to find the junctions, which are joined back to the edges.
3. Passages are split at the junctions, which compacts each run of edges into one row per path.
4. Each path is verified against the words at its source position, and joined to its earliest occurrence.

Window hashes only determine where paths are split. Words are removed when a 128-bit digest of their text repeats.
Each block emits an edge only once, so even a passage shared by a third of the corpus causes no task skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct, when

from cardsieve.llm.arrays import is_run_start, run_offsets
from cardsieve.llm.blocks import (
    BLOCK_BYTES,
    Totals,
    aggregate_corpus_counts,
    serialize_block,
    map_blocks,
    read_totals,
    slice_batches,
    to_blocks,
)
from cardsieve.llm.corpus import Corpus
from cardsieve.llm.exchange import Batches, Columns, map_columns
from cardsieve.llm.scratch import Scratch, materialize
from cardsieve.llm.spans import (
    SPANS_TYPE,
    to_span_list,
    gaps,
    iter_merged_spans,
    with_spans,
)
from cardsieve.llm.words import Words, find_minimizers, mix64, hash_windows
from cardsieve.operators.skew import skew_aware_join

# Sentinel for a neighbouring word's hash: the edge is at a passage boundary, or its occurrences have different neighbours.
_MULTIPLE_NEIGHBOURS = 0


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a window of words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position. Words are split on ASCII whitespace
    and compared exactly. No words are removed from null texts or those shorter than `window`
    words. Null and duplicate ids are handled as described in `Corpus`.

    Returns:
        One row per document: `doc_id`, `text` (the remaining words, joined by single spaces), `n_words`,
        `n_removed`, and `spans`, the merged ranges of removed word positions.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    corpus = Corpus.of(docs)
    annotated = with_spans(corpus.texts, find_repeated_paths(corpus, window))
    deduped = map_columns(
        annotated,
        _remove_spans,
        f"doc_id long, text binary, n_words long, n_removed long, spans {SPANS_TYPE}",
    )
    return deduped.withColumn("text", col("text").cast("string"))


def find_repeated_paths(corpus: Corpus, window: int) -> DataFrame:
    """Find all but the first occurrence of each nonbranching path.

    Returns `doc_id` and the word positions `start` and `end`, with the location of the first
    occurrence: `origin_id` and `origin_start`.
    """
    with Scratch(corpus.texts.sparkSession) as scratch:
        passages = _find_candidate_passages(corpus, window, scratch)
        edges = map_blocks(
            passages,
            partial(_distinct_edges, window),
            "edge long, n long, before int, after int",
        )
        split_points = (
            edges.select("block", "edge")
            .join(scratch.table(_find_junctions(edges)), "edge")
            .groupBy("block")
            .agg(
                *(
                    collect_list(when(col(side), col("edge"))).alias(side)
                    for side in ("opens", "closes")
                )
            )
        )
        paths = scratch.table(
            map_blocks(
                passages.join(split_points, "block"),
                partial(_split_into_paths, window),
                "path binary, doc_id long, start int, end int",
            ).drop("block")
        )
        location = struct("doc_id", "start")
        origins = (
            paths.groupBy("path")
            .agg(F.min(location).alias("origin"), count("*").alias("n"))
            .filter("n > 1")
        )
        duplicates = skew_aware_join(paths, origins, ["path"], spread="doc_id").filter(
            location > col("origin")
        )
        return materialize(
            duplicates.selectExpr(
                "doc_id",
                "start",
                "end",
                "origin.doc_id AS origin_id",
                "origin.start AS origin_start",
            )
        )


@dataclass(frozen=True)
class _Seeds:
    """A block's windows and their seeds, the shorter n-grams selected as minimizers.

    Attributes:
        words: the block's words.
        starts: the start position of each window.
        chosen: for each window, the index of its seed in `hashes`.
        hashes: one hash per selected seed position.
    """

    words: Words
    starts: np.ndarray
    chosen: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, window: int) -> "_Seeds":
        # Trade-off: longer seeds match less often by chance, while shorter ones are shared by more windows.
        seed_length = max(1, window * 3 // 5)
        words = Words.of(rows["text"].to_pylist())
        starts = words.window_starts(window)
        hashes = hash_windows(words.hashes, seed_length)
        positions = find_minimizers(hashes, window - seed_length + 1)[starts]
        is_new = is_run_start(positions)
        # Minimizers are biased towards small values, so rehash them to distribute evenly across shards.
        return cls(
            words, starts, np.cumsum(is_new) - 1, mix64(hashes[positions[is_new]])
        )


def _find_candidate_passages(
    corpus: Corpus, window: int, scratch: Scratch
) -> DataFrame:
    """Return blocks of passages that may contain repeated windows: `doc_id`, word position `start`, and `text`."""

    def count_seeds(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_Seeds.of(rows, window).hashes, return_counts=True)

    with Scratch(corpus.texts.sparkSession) as local_scratch:
        blocks = local_scratch.table(to_blocks(corpus.texts))
        blocks_with_totals = blocks.join(
            aggregate_corpus_counts(blocks, count_seeds, corpus.shards, np.uint32),
            "block",
        )
        return scratch.table(
            map_blocks(
                blocks_with_totals, partial(_extract_passages, window), "payload binary"
            )
        )


def _extract_passages(window: int, rows: pa.RecordBatch, totals: Totals) -> Columns:
    seeds = _Seeds.of(rows, window)
    is_repeated = (
        read_totals(totals)[np.unique(seeds.hashes, return_inverse=True)[1]] > 1
    )
    candidate_starts = seeds.starts[is_repeated[seeds.chosen]]
    if not len(candidate_starts):
        return {"payload": []}
    text_indices = seeds.words.text_at(candidate_starts)
    offsets = run_offsets(
        candidate_starts - np.arange(len(candidate_starts)) + text_indices
    )
    text_indices = text_indices[offsets[:-1]]
    starts = candidate_starts[offsets[:-1]] - seeds.words.bounds[text_indices]
    texts = _extract_excerpts(
        rows["text"], text_indices, starts, starts + np.diff(offsets) + window - 1
    )
    passages = pa.record_batch(
        {
            "doc_id": rows["doc_id"].take(text_indices),
            "start": starts,
            "text": list(texts),
        }
    )
    return {"payload": [serialize_block(passages)]}


def _extract_excerpts(
    texts: pa.Array, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """Yield the words from `starts` to `ends` of the texts at `text_indices`, which should be ascending."""
    current_index, words = -1, []
    for index, start, end in zip(text_indices.tolist(), starts.tolist(), ends.tolist()):
        if index != current_index:
            current_index = index
            words = texts[index].as_py().split()
        yield b" ".join(words[start:end])


def _edges(
    window: int, passages: pa.RecordBatch
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the passages' words, and the position and hash of each edge."""
    words = Words.of(passages["text"].to_pylist())
    starts = words.window_starts(window)
    return words, starts, hash_windows(words.hashes, window)[starts].view(np.int64)


def _distinct_edges(window: int, passages: pa.RecordBatch) -> Columns:
    """Return a block's distinct edges with their counts, and their neighbouring word hashes where unambiguous."""
    words, starts, edges = _edges(window, passages)
    word_hashes = words.hashes.astype(np.int32) | 1
    is_first = is_run_start(words.text_at(starts))
    before = np.where(is_first, _MULTIPLE_NEIGHBOURS, word_hashes[starts - 1])
    after = np.where(
        np.roll(is_first, -1),
        _MULTIPLE_NEIGHBOURS,
        word_hashes.take(starts + window, mode="clip"),
    )
    order = np.argsort(edges)
    offsets = run_offsets(edges[order])

    def aggregate(neighbours: np.ndarray) -> np.ndarray:
        min_hash, max_hash = (
            ufunc.reduceat(neighbours[order], offsets[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        return np.where(min_hash == max_hash, min_hash, _MULTIPLE_NEIGHBOURS)

    return {
        "edge": edges[order[offsets[:-1]]],
        "n": np.diff(offsets),
        "before": aggregate(before),
        "after": aggregate(after),
    }


def _find_junctions(edges: DataFrame) -> DataFrame:
    """Find the repeated edges that start (`opens`) or end (`closes`) a path."""

    def is_branching(side: str) -> Column:
        return (F.min(side) != F.max(side)) | (F.min(side) == _MULTIPLE_NEIGHBOURS)

    return (
        edges.groupBy("edge")
        .agg(
            F.sum("n").alias("n"),
            is_branching("before").alias("opens"),
            is_branching("after").alias("closes"),
        )
        .filter("n > 1 AND (opens OR closes)")
        .drop("n")
    )


def _split_into_paths(
    window: int, passages: pa.RecordBatch, opens: list[int], closes: list[int]
) -> Columns:
    """Split passages at junctions, and key each path by a digest of its words."""
    words, positions, edges = _edges(window, passages)
    text_indices = words.text_at(positions)
    is_path_start = is_run_start(text_indices) | np.isin(
        edges, np.array(opens, np.int64)
    )
    is_path_start[1:] |= np.isin(edges[:-1], np.array(closes, np.int64))
    first_edge_indices = np.flatnonzero(is_path_start)
    text_indices = text_indices[first_edge_indices]
    starts = positions[first_edge_indices] - words.bounds[text_indices]
    ends = starts + np.diff(first_edge_indices, append=len(edges)) + window - 1
    offsets = passages["start"].to_numpy()[text_indices]
    return {
        "path": [
            blake2b(text, digest_size=16).digest()
            for text in _extract_excerpts(passages["text"], text_indices, starts, ends)
        ],
        "doc_id": passages["doc_id"].take(text_indices),
        "start": starts + offsets,
        "end": ends + offsets,
    }


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, BLOCK_BYTES):
        result = {
            "doc_id": batch["doc_id"],
            "text": [],
            "n_words": [],
            "n_removed": [],
            "spans": [],
        }
        for text, (starts, ends) in zip(
            batch["text"].to_pylist(), iter_merged_spans(batch["spans"])
        ):
            words = text.split()
            result["text"].append(
                b" ".join(
                    chain.from_iterable(
                        words[gap] for gap in gaps(starts, ends, len(words))
                    )
                )
            )
            result["n_words"].append(len(words))
            result["n_removed"].append(int((ends - starts).sum()))
            result["spans"].append(to_span_list(starts, ends))
        yield result
