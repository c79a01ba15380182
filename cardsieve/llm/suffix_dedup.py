"""Byte-level substring deduplication using multi-level suffix array indexes.

Indexing every suffix would take many times the size of the corpus. Instead, each byte window selects one
suffix inside it, its minimizer, and consecutive windows with the same minimizer form a run. Identical
windows select suffixes with the same head (fixed-length prefix), regardless of position.

1. Sparse pass: build a sparse suffix array for each batch of documents and partition it by head. Each
   shard probes its levels with the incoming batches and merges levels of similar size (see `suffix_index`).
   A run identical to an earlier one is a full duplicate, and a run with a unique head has no duplicates.
2. Dense pass: distinct runs that share a head remain unresolved. These occur at match boundaries. A second
   index, with one suffix per window, resolves them to exact byte offsets.

Each batch is deduplicated locally before the shuffle and sends at most two entries per head to the sparse
index. This prevents shard skew, even when a text or line appears in a third of the corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from cardsieve.llm.arrays import (
    sizes_to_offsets,
    merge_spans,
    is_run_start,
    concat_ranges,
    run_offsets,
)
from cardsieve.llm.blocks import BLOCK_BYTES, chunk_by_size, slice_batches
from cardsieve.llm.corpus import Corpus
from cardsieve.llm.exchange import (
    Batches,
    Columns,
    partition_entries,
    shard_row_schema,
    unpack_entries,
    map_columns,
    assign_shards,
)
from cardsieve.llm.scratch import Scratch, materialize
from cardsieve.llm.spans import (
    SPANS_TYPE,
    to_span_list,
    gaps,
    iter_merged_spans,
    with_spans,
)
from cardsieve.llm.suffix_index import (
    SuffixIndexFamily,
    entry_dtype,
    rank_by_head,
    build_suffix_array,
    build_suffix_keys,
)
from cardsieve.llm.words import find_minimizers, mix64

_SPARSE_DEPTH = 32
_DENSE_DEPTH = 8
_SEGMENT_WINDOWS = 1 << 16
_BATCH_ENTRIES = 1 << 18
_SHARD_ENTRIES = 1 << 20
_INPUT_BATCH_BYTES = 4 << 20

# Kinds of entries sent to a shard: to be indexed, known duplicates, or deferred to the dense pass.
_NEW, _REPEATED, _RAGGED = range(3)

# A slice of a document: (document id, start byte offset, bytes).
Excerpt = tuple[int, int, bytes]


def remove_repeated_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of `window` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document, including
    overlaps. Texts are treated as UTF-8, and matches never cross documents. Nothing is removed from null
    texts or texts shorter than `window`. See `Corpus` for how null and duplicate ids are handled. Two
    substrings are considered equal when their suffix heads and the 64-bit digests of their bytes match.

    Returns:
        One row per document: `doc_id`, `kept` (binary, since removal may split a character), `n_bytes`,
        and `spans`, the maximal removed ranges as byte offsets.
    """
    if window < _DENSE_DEPTH:
        raise ValueError(f"a window must have at least {_DENSE_DEPTH} bytes")
    corpus = Corpus.of(docs)
    texts_with_spans = with_spans(corpus.texts, find_repeated_spans(corpus, window))
    return map_columns(
        texts_with_spans,
        _remove_spans,
        f"doc_id long, kept binary, n_bytes long, spans {SPANS_TYPE}",
    )


def find_repeated_spans(corpus: Corpus, window: int) -> DataFrame:
    """Return spans covering all duplicate windows, as `doc_id` and the byte offsets `start` and `end`."""
    depth = max(_DENSE_DEPTH, min(_SPARSE_DEPTH, window // 3 // 8 * 8))
    # Local deduplication depends on a batch's contents, so a retried task must produce the same batches.
    full_texts = corpus.texts.sortWithinPartitions("doc_id").withColumn("start", lit(0))
    sparse_runs = materialize(
        _DedupPass(window, depth, corpus.shards, sparse=True).scan(full_texts)
    )
    with Scratch(corpus.texts.sparkSession) as scratch:
        unresolved = with_spans(
            corpus.texts, sparse_runs.filter(col("kind") == _RAGGED), "inner"
        )
        excerpts = scratch.table(
            map_columns(
                unresolved,
                partial(_extract_excerpts, window),
                "doc_id long, start long, text binary",
            )
        )
        n_suffixes = excerpts.agg(F.sum(length("text") - window + 1)).first()[0] or 0
        shards = max(corpus.shards, n_suffixes // _SHARD_ENTRIES)
        dense_runs = materialize(
            _DedupPass(window, _DENSE_DEPTH, shards, sparse=False).scan(excerpts)
        )
    duplicates = sparse_runs.unionByName(dense_runs).filter(col("kind") == _REPEATED)
    return duplicates.select("doc_id", "start", (col("end") + window - 1).alias("end"))


class _DedupPass:
    """One deduplication pass over sharded indexes, with one suffix per run (sparse) or per window (dense)."""

    def __init__(self, window: int, depth: int, shards: int, sparse: bool):
        self._window = window
        self._depth = depth
        self._shards = shards
        self._sparse = sparse
        self._dtype = entry_dtype(depth)

    def scan(self, excerpts: DataFrame) -> DataFrame:
        """Find duplicate and unresolved windows in `excerpts`, which has `doc_id`, `start` and `text` columns.

        Returns runs of windows as ranges of window start offsets: `kind`, `doc_id`, `start` and `end`.
        """
        shard_rows = map_columns(
            excerpts, self._send, f"kind int, {shard_row_schema(self._dtype)}"
        )
        shuffled = shard_rows.repartitionById(self._shards, "shard")
        return map_columns(
            shuffled, self._receive, "kind int, doc_id long, start int, end int"
        )

    def _send(self, batches: Batches) -> Iterator[Columns]:
        segments = chunk_by_size(
            _split_into_segments(batches, self._window),
            lambda segment: len(segment[2]),
            _SEGMENT_WINDOWS,
        )
        for entry_chunks in chunk_by_size(
            map(self._entries, segments), len, _BATCH_ENTRIES
        ):
            suffix_array, duplicates = build_suffix_array(np.concatenate(entry_chunks))
            yield self._settled(_REPEATED, duplicates)
            if self._sparse:
                # Two distinct runs are enough for the shard to detect that their head needs the dense pass.
                is_excess = rank_by_head(suffix_array)[0] >= 2
                yield self._settled(_RAGGED, suffix_array.compress(is_excess))
                suffix_array = suffix_array.compress(~is_excess)
            yield _with_kind(
                _NEW, partition_entries(suffix_array, self._shard(suffix_array))
            )

    def _entries(self, segments: list[Excerpt]) -> np.ndarray:
        doc_ids, offsets, texts = zip(*segments)
        text, bounds = b"".join(texts), sizes_to_offsets([len(text) for text in texts])
        starts = concat_ranges(bounds[:-1], np.diff(bounds) - self._window + 1)
        suffixes = starts
        if self._sparse:
            prefixes = np.ndarray(len(text) - self._depth + 1, "<u8", text, strides=1)
            suffixes = find_minimizers(mix64(prefixes), self._window - self._depth + 1)[
                starts
            ]
        run_bounds = run_offsets(suffixes)
        starts = starts[run_bounds[:-1]]
        suffixes = suffixes[run_bounds[:-1]]
        n_windows = np.diff(run_bounds)
        segment_indices = np.searchsorted(bounds, starts, side="right") - 1
        entries = np.empty(len(starts), self._dtype)
        entries["key"] = build_suffix_keys(
            text, suffixes, self._depth, starts, starts + n_windows + self._window - 1
        )
        entries["doc_id"] = np.array(doc_ids)[segment_indices]
        entries["start"] = starts + (np.array(offsets) - bounds[:-1])[segment_indices]
        entries["windows"] = n_windows
        return entries

    def _shard(self, entries: np.ndarray) -> np.ndarray:
        """Shard runs by head to co-locate partial matches. Single windows need only exact matches, so use the digest."""
        key_words = (
            np.ascontiguousarray(entries["key"])
            .view(np.uint64)
            .reshape(len(entries), -1)
        )
        hashes = np.zeros(len(entries), np.uint64)
        for column in key_words.T[:-1] if self._sparse else key_words.T[-1:]:
            hashes = mix64(hashes + column)
        return assign_shards(hashes, self._shards)

    def _settled(self, kind: int, entries: np.ndarray) -> Columns:
        """Merge already classified entries into keyless runs, which pass through a shard without being indexed."""
        runs = _merge_into_runs(entries)
        keyless = np.zeros(len(runs["start"]), self._dtype)
        keyless["doc_id"], keyless["start"], keyless["windows"] = (
            runs["doc_id"],
            runs["start"],
            runs["end"] - runs["start"],
        )
        return _with_kind(
            kind,
            partition_entries(
                keyless,
                assign_shards(mix64(runs["doc_id"].view(np.uint64)), self._shards),
            ),
        )

    def _receive(self, batches: Batches) -> Iterator[Columns]:
        index = SuffixIndexFamily(self._dtype)
        for batch in slice_batches(batches, _INPUT_BATCH_BYTES, "key"):
            kinds = batch["kind"].to_numpy()
            for kind in np.unique(kinds):
                entries = unpack_entries(batch.filter(kinds == kind), self._dtype)
                if kind == _NEW:
                    kind, entries = _REPEATED, index.add(entries)
                yield _with_kind(kind, _merge_into_runs(entries))
        if self._sparse:
            suffix_array = index.drain()
            yield _with_kind(
                _RAGGED,
                _merge_into_runs(
                    suffix_array.compress(rank_by_head(suffix_array)[1] > 1)
                ),
            )


def _extract_excerpts(window: int, batches: Batches) -> Iterator[Columns]:
    """Extract the bytes covered by each document's runs of windows."""
    for batch in slice_batches(batches, BLOCK_BYTES):
        documents = zip(
            batch["doc_id"].to_pylist(),
            batch["text"].to_pylist(),
            iter_merged_spans(batch["spans"]),
        )
        rows = [
            (doc_id, start, text[start : end + window - 1])
            for doc_id, text, runs in documents
            for start, end in to_span_list(*runs)
        ]
        yield dict(zip(("doc_id", "start", "text"), zip(*rows)))


def _split_into_segments(batches: Batches, window: int) -> Iterator[Excerpt]:
    """Split excerpts into overlapping segments of bounded length, with each window in exactly one segment."""
    for batch in slice_batches(batches, BLOCK_BYTES):
        for doc_id, offset, text in zip(
            *(batch[name].to_pylist() for name in ("doc_id", "start", "text"))
        ):
            for start in range(0, len(text) - window + 1, _SEGMENT_WINDOWS):
                yield doc_id, offset + start, text[
                    start : start + _SEGMENT_WINDOWS + window - 1
                ]


def _merge_into_runs(entries: np.ndarray) -> dict[str, np.ndarray]:
    """Merge adjacent entries within each document into runs of windows."""
    sorted_entries = entries.take(np.argsort(entries["doc_id"]))
    is_first = is_run_start(sorted_entries["doc_id"])
    # Pack the document index into the high 32 bits so that a single merge handles all documents.
    packed_starts = (np.cumsum(is_first) - 1 << 32) + sorted_entries["start"]
    starts, ends = merge_spans(packed_starts, packed_starts + sorted_entries["windows"])
    return {
        "doc_id": sorted_entries["doc_id"][is_first][starts >> 32],
        "start": starts & 0xFFFFFFFF,
        "end": ends & 0xFFFFFFFF,
    }


def _with_kind(kind: int, columns: Columns) -> Columns:
    return {"kind": np.full(len(columns["doc_id"]), kind), **columns}


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, BLOCK_BYTES):
        result = {"doc_id": batch["doc_id"], "kept": [], "n_bytes": [], "spans": []}
        for text, (starts, ends) in zip(
            batch["text"].to_pylist(), iter_merged_spans(batch["spans"])
        ):
            result["kept"].append(
                b"".join(text[gap] for gap in gaps(starts, ends, len(text)))
            )
            result["n_bytes"].append(len(text))
            result["spans"].append(to_span_list(starts, ends))
        yield result
