"""Sparse suffix arrays and a multi-level index built with the Bentley-Saxe logarithmic method.

Each entry represents a *run*: `windows` consecutive windows of a document, beginning at byte offset
`start`. Its `key` is the head (fixed-length prefix) of a suffix inside the run, followed by a digest of
the whole run. Arrays are sorted by key, which gives suffix order up to the head length. Suffixes that
share a head are therefore adjacent, as are identical runs within that group.
"""

import numpy as np
from xxhash import xxh3_64_digest

from cardsieve.llm.arrays import is_run_start

DIGEST_BYTES = 8


def entry_dtype(depth: int) -> np.dtype:
    """Return the structured dtype for entries with heads of `depth` bytes."""
    return np.dtype(
        [
            ("key", f"S{depth + DIGEST_BYTES}"),
            ("doc_id", "i8"),
            ("start", "i4"),
            ("windows", "i4"),
        ]
    )


def build_suffix_keys(
    text: bytes, suffixes: np.ndarray, depth: int, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Build a key for each suffix offset: its head, followed by the digest of the corresponding `text[start:end]`."""
    heads = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(text, np.uint8), depth
    )[suffixes]
    digests = b"".join(
        map(
            xxh3_64_digest,
            map(text.__getitem__, map(slice, starts.tolist(), ends.tolist())),
        )
    )
    keys = np.hstack(
        [heads, np.frombuffer(digests, np.uint8).reshape(-1, DIGEST_BYTES)]
    )
    return keys.view(f"S{depth + DIGEST_BYTES}").ravel()


def build_suffix_array(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate entries by key, keeping the earliest. Return the suffix array and the duplicates."""
    sorted_entries = entries.take(np.argsort(entries["key"], kind="stable"))
    is_first = is_run_start(sorted_entries["key"])
    tie_indices = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    ties = sorted_entries.take(tie_indices)
    sorted_entries[tie_indices] = ties.take(
        np.lexsort((ties["start"], ties["doc_id"], np.cumsum(is_first[tie_indices])))
    )
    return sorted_entries.compress(is_first), sorted_entries.compress(~is_first)


def rank_by_head(suffix_array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's zero-based rank among entries with the same head, and the size of that group."""
    is_first = is_run_start(
        suffix_array["key"].astype(
            f"S{suffix_array.dtype['key'].itemsize - DIGEST_BYTES}"
        )
    )
    group_starts = np.flatnonzero(is_first)
    group_ids = np.cumsum(is_first) - 1
    return (
        np.arange(len(suffix_array)) - group_starts[group_ids],
        np.diff(group_starts, append=len(suffix_array))[group_ids],
    )


class SuffixIndexFamily:
    """Suffix arrays in levels of geometrically decreasing size, with keys unique across all levels.

    Each entry is merged, and each batch scanned, a logarithmic number of times. Which entries are kept and
    which are reported as duplicates depends only on their `doc_id` and `start`, not on batch order.
    """

    def __init__(self, dtype: np.dtype):
        self._dtype = dtype
        self.levels: list[np.ndarray] = []

    def add(self, entries: np.ndarray) -> np.ndarray:
        """Index a batch and return newly detected duplicates, from either the batch or the existing levels."""
        batch, duplicates = build_suffix_array(entries)
        duplicate_chunks = [duplicates]
        for level in self.levels:
            batch, duplicates = _merge_scan(batch, level)
            duplicate_chunks.append(duplicates)
        if len(batch):
            while (
                self.levels
                and len(self.levels[-1]).bit_length() <= len(batch).bit_length()
            ):
                batch = _merge_sorted(self.levels.pop(), batch)
            self.levels.append(batch)
        return np.concatenate(duplicate_chunks)

    def drain(self) -> np.ndarray:
        """Merge all levels into one array and return it, leaving the index empty."""
        merged = np.empty(0, self._dtype)
        while self.levels:
            merged = _merge_sorted(self.levels.pop(), merged)
        return merged


def _merge_scan(batch: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Match on key, storing the earlier entry in `level`. Return unmatched batch entries and the duplicates."""
    indices = np.minimum(np.searchsorted(level["key"], batch["key"]), len(level) - 1)
    is_match = level["key"][indices] == batch["key"]
    indices = indices[is_match]
    new = batch.compress(is_match)
    old = level.take(indices)
    is_earlier = (new["doc_id"] < old["doc_id"]) | (new["doc_id"] == old["doc_id"]) & (
        new["start"] < old["start"]
    )
    level[indices[is_earlier]] = new[is_earlier]
    return batch.compress(~is_match), np.where(is_earlier, old, new)


def _merge_sorted(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # A stable sort of two concatenated sorted arrays is a single linear merge.
    combined = np.concatenate([left, right])
    return combined.take(np.argsort(combined["key"], kind="stable"))
