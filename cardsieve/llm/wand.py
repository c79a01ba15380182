"""Block-max WAND over one shard of an inverted index (Ding and Suel, 2011), for batches of queries.

Each query keeps a threshold: the score of its k-th best document so far, in this or earlier shards. A block
of documents is a *pivot* for a query if the upper bounds of its terms reach that threshold. A query
evaluates only its pivots, highest bounds first, and skips the other blocks.

A long query's bounds are tight only for blocks with little text, so blocks vary in size (Mallia et al., 2017):
a few short documents, or a single long one. Consecutive blocks form *groups*, which are bounded and pruned in
the same way. A common term is bounded by its maximum gain in the block, rounded up to 16 bits. A rare term has
about one posting in each block where it occurs, so its bound is the sum of its gains in that block.

Weights and impacts are quantized to multiples of 2^-18. Their products, the *gains*, therefore sum exactly in
any order, so identical documents get identical scores regardless of their shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np

from cardsieve.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from cardsieve.llm.words import plain, hash_words

MAX_DOCUMENTS = 1 << 16

_SCORE_SCALE = 2.0**18
_MEAN_LENGTHS_PER_BLOCK = 0.8
_MAX_BLOCK = 8
_GROUP_SIZE = 128
_COMMON_TERM_DIVISOR = 100
_MAX_COMMON_TERMS = 1 << 14
_MAX_QUANTIZATION_STEPS = (1 << 16) - 1
_BLOCK_MAXIMA = 1 << 25
_MAX_ACCUMULATORS = 1 << 22
_POSTINGS_PER_COPY = 1 << 15
_QUERIES_PER_MASK = 8
_LAYERS_PER_TAIL = 6
_ACTIVE_FRACTION = 0.85


@dataclass(frozen=True)
class InvertedIndex:
    """Posting lists for up to `MAX_DOCUMENTS` documents, each addressed by its position in the index, or *slot*.

    Attributes:
        doc_ids: the document id for each slot.
        lengths: the document length in words for each slot.
        terms: the sorted hashes of the distinct words.
        sizes: the length of each term's posting list.
        slots: the posting lists, concatenated in term order.
        counts: the term frequency of each posting.
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    slots: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, doc_ids: np.ndarray, texts: list[bytes]) -> "InvertedIndex":
        """Build an index, clustering the texts by dominant term and length to keep block bounds tight."""
        bags = [
            np.unique(hash_words(plain(text)).view(np.int64), return_counts=True)
            for text in texts
        ]
        terms, counts = (np.concatenate(column) for column in zip(*bags))
        doc_indices = parent_indices(
            sizes_to_offsets([len(words) for words, _ in bags])
        ).astype(np.uint16)
        del bags
        order = np.argsort(terms)
        terms = terms[order]
        counts = counts[order].astype(np.uint32)
        doc_indices = doc_indices[order]
        offsets = run_offsets(terms)
        lengths = np.bincount(doc_indices, counts, len(texts)).astype(np.int64)
        # The dominant term has both a high document frequency and a high term frequency, so one
        # foreign-language line doesn't put a text in the wrong cluster.
        doc_freqs = np.repeat(np.diff(offsets), np.diff(offsets))
        dominant_keys = np.zeros(len(texts), np.int64)
        np.maximum.at(
            dominant_keys,
            doc_indices,
            counts * doc_freqs * (MAX_DOCUMENTS + 1) + doc_freqs,
        )
        doc_order = np.lexsort((-lengths, dominant_keys % (MAX_DOCUMENTS + 1)))
        slots = np.argsort(doc_order).astype(np.uint16)[doc_indices]
        return cls(
            doc_ids[doc_order],
            lengths[doc_order],
            terms[offsets[:-1]],
            np.diff(offsets),
            slots,
            counts,
        )


@dataclass(frozen=True)
class BM25:
    """The BM25 ranking function, with corpus-wide statistics."""

    n_documents: int
    mean_length: float
    k1: float
    b: float

    def weights(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency of each term."""
        return _quantize(
            np.log1p((self.n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        )

    def impacts(self, index: InvertedIndex) -> np.ndarray:
        """Return each posting's score contribution per unit of term weight."""
        length_norm = self.k1 * (1 - self.b + self.b * index.lengths / self.mean_length)
        return _quantize(
            index.counts * (self.k1 + 1) / (index.counts + length_norm[index.slots])
        )


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.maximum(np.rint(values * _SCORE_SCALE), 1) / _SCORE_SCALE


@dataclass(frozen=True)
class _Asked:
    """A batch of queries encoded as shard-local term indices. Query i has `terms[bounds[i]:bounds[i + 1]]`."""

    terms: np.ndarray
    bounds: np.ndarray

    def only(self, term_mask: np.ndarray) -> "_Asked":
        indices = np.flatnonzero(term_mask)
        return _Asked(self.terms[indices], np.searchsorted(indices, self.bounds))

    def take(self, query_ids: np.ndarray) -> "_Asked":
        starts = self.bounds[query_ids]
        ends = self.bounds[query_ids + 1]
        return _Asked(
            _concat_terms(self.terms, starts, ends), sizes_to_offsets(ends - starts)
        )


def _concat_terms(
    terms: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Concatenate the given ranges of `terms` into one index array."""
    return np.concatenate(
        [terms[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        dtype=np.intp,
    )


class _BlockUpperBounds:
    """Upper bounds on the scores in each block, given the `gains` of the postings and the block of each slot."""

    def __init__(
        self, index: InvertedIndex, gains: np.ndarray, slot_to_block: np.ndarray
    ):
        self.width = (int(slot_to_block[-1]) // _GROUP_SIZE + 1) * _GROUP_SIZE
        self._sizes = index.sizes
        self._starts = sizes_to_offsets(index.sizes)
        self._blocks = slot_to_block.astype(np.uint16)[index.slots]
        self._gains = gains.astype(np.float32)
        common = np.flatnonzero(index.sizes * _COMMON_TERM_DIVISOR >= self.width)
        common = common[
            np.argsort(-index.sizes[common])[
                : min(_MAX_COMMON_TERMS, _BLOCK_MAXIMA // self.width)
            ]
        ]
        self._row = np.full(len(index.terms), -1, np.int16)
        self._row[common] = np.arange(len(common))
        postings = concat_ranges(self._starts[common], index.sizes[common])
        blocks = self._blocks[postings].astype(np.int32)
        gains = self._gains[postings]
        # Size each block's quantization step so that the sum of all its terms, each rounded up, fits in 16 bits.
        totals = np.maximum(np.bincount(blocks, gains, self.width), _SCORE_SCALE**-2)
        step = (totals / (_MAX_QUANTIZATION_STEPS - 1 - len(common))).astype(np.float32)
        rows = np.repeat(np.arange(len(common), dtype=np.int32), index.sizes[common])
        self._step = step.reshape(-1, _GROUP_SIZE)
        self._block_max = np.zeros(
            (len(self._step), len(common), _GROUP_SIZE), np.uint16
        )
        flat_indices = (
            blocks // _GROUP_SIZE * len(common) + rows
        ) * _GROUP_SIZE + blocks % _GROUP_SIZE
        np.maximum.at(
            self._block_max.ravel(),
            flat_indices,
            np.ceil(gains / step[blocks]).astype(np.uint16),
        )
        self._group_max = np.zeros((len(common), len(self._step)), np.float32)
        np.maximum.at(
            self._group_max.ravel(),
            rows * len(self._step) + blocks // _GROUP_SIZE,
            gains,
        )

    def of(self, queries: _Asked, thresholds: np.ndarray) -> np.ndarray:
        """Compute upper bounds by query and block. They stay incomplete in groups below a query's threshold."""
        rows = self._row[queries.terms].astype(np.intp)
        bounds = self._of_rare(queries.only(rows < 0)).reshape(
            len(thresholds), -1, _GROUP_SIZE
        )
        common = _Asked(rows, queries.bounds).only(rows >= 0)
        order = np.argsort(-np.diff(common.bounds))
        layers = _QueryTermLayers(common, order)
        group_bounds = layers.sums(self._group_max) + bounds.max(axis=2)[order]
        is_active = np.ones(len(order), bool)
        for group, meets_threshold in enumerate(
            (group_bounds >= thresholds[order, None]).T
        ):
            if not meets_threshold.any():
                continue
            # Keeping a few pruned queries active is cheaper than rebuilding the layers without them.
            if (
                meets_threshold > is_active
            ).any() or meets_threshold.sum() < _ACTIVE_FRACTION * is_active.sum():
                is_active = meets_threshold | (
                    meets_threshold.mean() >= _ACTIVE_FRACTION
                )
                layers = _QueryTermLayers(common, order[is_active])
            bounds[order[is_active], group] += (
                layers.sums(self._block_max[group]) * self._step[group]
            )
        return bounds.reshape(len(thresholds), -1)

    def _of_rare(self, queries: _Asked) -> np.ndarray:
        bounds = np.zeros((len(queries.bounds) - 1) * self.width, np.float32)
        starts = self._starts[queries.terms]
        sizes = self._sizes[queries.terms]
        offsets = parent_indices(queries.bounds) * self.width
        for chunk in _chunk_postings(sizes):
            postings = concat_ranges(starts[chunk], sizes[chunk])
            flat_indices = np.repeat(offsets[chunk], sizes[chunk]) + self._blocks.take(
                postings
            )
            np.add.at(bounds, flat_indices, self._gains.take(postings))
        return bounds


class _QueryTermLayers:
    """Query terms laid out for vectorized row sums. `query_ids` must be ordered longest query first.

    Layer i holds the i-th term of every query that has one. Beyond some depth the layers would hold
    very few terms, so the remaining terms of the longest queries are stored as per-query tails.
    """

    def __init__(self, queries: _Asked, query_ids: np.ndarray):
        starts = queries.bounds[query_ids]
        ends = queries.bounds[query_ids + 1]
        sizes = ends - starts
        self._n_queries = len(query_ids)
        n_tails = np.argmin(sizes + _LAYERS_PER_TAIL * np.arange(len(sizes)))
        depth = sizes[n_tails]
        counts = np.searchsorted(-sizes, -np.arange(depth)).tolist()
        self._layers = [
            queries.terms[position:].take(starts[:count])
            for position, count in enumerate(counts)
        ]
        self._tails = [
            queries.terms[start:end]
            for start, end in zip(starts[:n_tails] + depth, ends)
        ]

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Sum the rows of `table` indexed by each query's terms."""
        sums = np.zeros((self._n_queries, table.shape[1]), table.dtype)
        for tail, acc in zip(self._tails, sums):
            np.add.reduce(table.take(tail, axis=0), axis=0, out=acc)
        for layer in self._layers:
            acc = sums[: len(layer)]
            acc += table.take(layer, axis=0)
        return sums


def _sort_by_slot(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sort non-negative 32-bit `values` by slot. Sorting packed (slot, value) pairs is faster than an argsort."""
    pairs = slots.astype(np.int64) << 32
    pairs |= values
    pairs.sort()
    return pairs.astype(np.int32)


def _chunk_postings(sizes: np.ndarray) -> Iterator[slice]:
    """Split posting lists into consecutive chunks, each small enough to be copied within the CPU cache."""
    return starmap(
        slice,
        pairwise(
            run_offsets((np.cumsum(sizes) - sizes) // _POSTINGS_PER_COPY).tolist()
        ),
    )


class _Scorer:
    """Computes exact scores from a forward index: the postings sorted by document."""

    def __init__(self, index: InvertedIndex, gains: np.ndarray):
        order = _sort_by_slot(index.slots, np.arange(len(index.slots), dtype=np.int32))
        self._terms = np.repeat(
            np.arange(len(index.terms), dtype=np.int32), index.sizes
        )[order]
        self._gains = gains[order]
        self._sizes = np.bincount(index.slots, minlength=len(index.doc_ids))
        self._starts = sizes_to_offsets(self._sizes)
        self._askers = np.zeros(len(index.terms), np.uint8)

    def scores(
        self, queries: _Asked, query_ids: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Score (query, slot) pairs, which must be sorted by query."""
        scores = np.zeros(len(slots))
        offsets = run_offsets(query_ids)
        for batch_start in range(0, len(offsets) - 1, _QUERIES_PER_MASK):
            batch_offsets = offsets[batch_start : batch_start + _QUERIES_PER_MASK + 1]
            # Build a bitmask per term, with one bit for each query in the batch that contains the term.
            batch = queries.take(query_ids[batch_offsets[:-1]])
            bits = (1 << np.arange(len(batch_offsets) - 1)).astype(np.uint8)
            np.add.at(self._askers, batch.terms, np.repeat(bits, np.diff(batch.bounds)))
            pairs = slice(batch_offsets[0], batch_offsets[-1])
            starts = self._starts[slots[pairs]]
            sizes = self._sizes[slots[pairs]]
            bits = np.repeat(bits, np.diff(batch_offsets))
            for chunk in _chunk_postings(sizes):
                scores[pairs][chunk] = self._sums(
                    starts[chunk], sizes[chunk], bits[chunk]
                )
            self._askers[batch.terms] = 0
        return scores

    def _sums(
        self, starts: np.ndarray, sizes: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        """For each document, sum the gains of the terms whose bitmask has the paired query's bit set."""
        masks = self._askers.take(_concat_terms(self._terms, starts, starts + sizes))
        offsets = sizes_to_offsets(sizes)
        matches = np.flatnonzero(masks & np.repeat(bits, sizes) > 0)
        doc_indices = parent_indices(np.searchsorted(matches, offsets))
        return np.bincount(
            doc_indices,
            self._gains[matches + (starts - offsets[:-1])[doc_indices]],
            len(sizes),
        )


class ShardSearcher:
    """Runs top-k searches over one index shard.

    Attributes:
        evaluated: the number of (query, block) pairs scored so far.
        skipped: the number of (query, block) pairs pruned so far.
    """

    def __init__(self, index: InvertedIndex, ranking: BM25):
        self._index, self._ranking = index, ranking
        block_sizes = (
            _MEAN_LENGTHS_PER_BLOCK
            * ranking.mean_length
            // np.maximum(index.lengths, 1)
        )
        block_sizes = np.clip(block_sizes, 1, _MAX_BLOCK).astype(int)
        offsets = run_offsets(block_sizes)
        positions_in_run = (
            np.arange(len(block_sizes)) - offsets[parent_indices(offsets)]
        )
        self._edges = np.append(
            np.flatnonzero(positions_in_run % block_sizes == 0), len(block_sizes)
        )
        self.evaluated = self.skipped = 0

    def search(
        self,
        query_index: InvertedIndex,
        weights: np.ndarray,
        k: int,
        floors: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` scores and document ids for each query slot. A score of 0 means no hit.

        `weights` has one weight per term of `query_index`, and `floors` has the minimum score of a hit
        for each query slot. Ties are broken by ascending document id.
        """
        n_queries = len(query_index.doc_ids)
        floors = np.maximum(
            np.zeros(n_queries) if floors is None else floors, _SCORE_SCALE**-2
        )
        queries, weights = self._matched(query_index, weights)
        gains = self._ranking.impacts(self._index)
        gains *= np.repeat(weights, self._index.sizes)
        scorer = _Scorer(self._index, gains)
        bounds = _BlockUpperBounds(self._index, gains, parent_indices(self._edges))
        del gains
        batches = np.array_split(
            np.arange(n_queries), -(-n_queries * bounds.width // _MAX_ACCUMULATORS)
        )
        results = [
            self._search(queries.take(batch), floors[batch], bounds, scorer, k)
            for batch in batches
        ]
        return tuple(np.concatenate(column) for column in zip(*results))

    def _matched(
        self, query_index: InvertedIndex, weights: np.ndarray
    ) -> tuple[_Asked, np.ndarray]:
        """Map the queries and weights to the shard's term indices, dropping terms that are not in the shard."""
        term_ids = np.searchsorted(self._index.terms, query_index.terms)
        is_known = term_ids < len(self._index.terms)
        is_known[is_known] = (
            self._index.terms[term_ids[is_known]] == query_index.terms[is_known]
        )
        term_ids = term_ids[is_known].astype(np.int32)
        query_ids = query_index.slots[np.repeat(is_known, query_index.sizes)]
        terms = _sort_by_slot(
            query_ids, np.repeat(term_ids, query_index.sizes[is_known])
        )
        queries = _Asked(
            terms,
            sizes_to_offsets(
                np.bincount(query_ids, minlength=len(query_index.doc_ids))
            ),
        )
        return queries, np.bincount(term_ids, weights[is_known], len(self._index.terms))

    def _search(
        self,
        queries: _Asked,
        floors: np.ndarray,
        bounds: _BlockUpperBounds,
        scorer: _Scorer,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = np.zeros((len(floors), k))
        doc_ids = np.zeros((len(floors), k), np.int64)
        # Bounds are summed in single precision, so they may be too low by one rounding error per term.
        safety_factor = 1 - (np.diff(queries.bounds) + 8) * np.finfo(np.float32).eps

        def get_thresholds() -> np.ndarray:
            return np.maximum(
                np.maximum(floors, scores[:, -1]) * safety_factor, _SCORE_SCALE**-3
            ).astype(np.float32)

        def evaluate(query_ids: np.ndarray, blocks: np.ndarray) -> None:
            self.evaluated += len(blocks)
            self.skipped -= len(blocks)
            sizes = self._edges[blocks + 1] - self._edges[blocks]
            for chunk in _chunk_postings(sizes):
                pair_queries = np.repeat(query_ids[chunk], sizes[chunk])
                slots = concat_ranges(self._edges[blocks[chunk]], sizes[chunk])
                pair_scores = scorer.scores(queries, pair_queries, slots)
                is_hit = pair_scores >= np.maximum(
                    floors[pair_queries], scores[pair_queries, -1]
                )
                _update_top_k(
                    scores,
                    doc_ids,
                    pair_queries[is_hit],
                    pair_scores[is_hit],
                    self._index.doc_ids[slots[is_hit]],
                )

        self.skipped += len(floors) * (len(self._edges) - 1)
        block_bounds = bounds.of(queries, get_thresholds())
        is_pivot = block_bounds >= get_thresholds()[:, None]
        # For queries with many pivots, evaluate the highest bounds first to raise the threshold and prune the rest.
        batch_size = k
        while len(
            pending := np.flatnonzero(
                [np.count_nonzero(pivots) > batch_size for pivots in is_pivot]
            )
        ):
            query_ids = pending.repeat(batch_size)
            top_blocks = np.concatenate(
                [
                    block_bounds[query_id]
                    .argpartition(-batch_size)[-batch_size:]
                    .copy()
                    for query_id in pending
                ]
            )
            evaluate(query_ids, top_blocks)
            block_bounds[query_ids, top_blocks] = 0
            is_pivot[pending] = block_bounds[pending] >= get_thresholds()[pending, None]
            batch_size *= 2
        evaluate(*np.divmod(np.flatnonzero(is_pivot), bounds.width))
        return scores, doc_ids


def _update_top_k(
    scores: np.ndarray,
    doc_ids: np.ndarray,
    query_ids: np.ndarray,
    hit_scores: np.ndarray,
    hit_ids: np.ndarray,
) -> None:
    """Merge hits, which must be sorted by query, into the top-k `scores` and `doc_ids` in place."""
    offsets = run_offsets(query_ids)
    k = scores.shape[1]
    updated = query_ids[offsets[:-1]]
    query_ids = np.concatenate([query_ids, updated.repeat(k)])
    hit_scores = np.concatenate([hit_scores, scores[updated].ravel()])
    hit_ids = np.concatenate([hit_ids, doc_ids[updated].ravel()])
    top_k = np.lexsort((hit_ids, -hit_scores, query_ids))[
        (offsets[:-1] + k * np.arange(len(updated)))[:, None] + np.arange(k)
    ]
    scores[updated], doc_ids[updated] = hit_scores[top_k], hit_ids[top_k]
