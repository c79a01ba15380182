"""Score text with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of
each order. The mixture weights depend on a *bucket*, defined by the longest context seen in training and
its frequency rounded down to a power of two. They are fitted by expectation-maximisation on leave-one-out
counts: each training document is subtracted from the counts and predicted from all the others.

The n-gram tables are never collected. Each block of documents looks up the corpus-wide counts of its own
n-grams from the shards (see `blocks`). Context counts need no lookup, since each is the count of the
shorter n-gram that ends one token earlier.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from cardsieve.llm.arrays import parent_indices
from cardsieve.llm.blocks import (
    Totals,
    aggregate_corpus_counts,
    map_blocks,
    read_totals,
    to_blocks,
)
from cardsieve.llm.corpus import Corpus
from cardsieve.llm.exchange import Columns
from cardsieve.llm.scratch import Scratch, materialize
from cardsieve.llm.words import Words, mix64

_START, _END = mix64(np.array([1, 2], np.uint64))
_MAX_ORDER = 3
_OCTAVES = 64


@dataclass(frozen=True)
class Mixture:
    """Model parameters needed for scoring, in addition to the n-gram counts.

    Attributes:
        weights: per-bucket interpolation weights for the uniform distribution and each n-gram order.
        n_documents: number of training documents.
        n_tokens: number of training tokens.
        n_types: training vocabulary size, excluding the one extra type for out-of-vocabulary tokens.
    """

    weights: np.ndarray
    n_documents: int
    n_tokens: int
    n_types: int


def score_documents(
    docs: DataFrame, held_out: Column | None = None, order: int = 3
) -> DataFrame:
    """Train an n-gram model on the corpus and score every document with it.

    Text is split on ASCII whitespace, with A-Z lowercased and an end-of-document token appended, so null or
    empty text has one token. With no training documents, every token is out of vocabulary and scores are 0.
    See `Corpus` for how null and duplicate ids are handled. N-grams are identified by 64-bit hashes.

    Args:
        docs: input documents.
        held_out: predicate on `doc_id` selecting documents to score but exclude from training.
        order: maximum n-gram length, from 1 to 3.

    Returns:
        One row per document: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
        `train_tokens`, `base_score` (log10 probability under add-one unigrams) and `score` (under the model).
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {_MAX_ORDER}")
    corpus = Corpus.of(docs)
    texts = corpus.texts.withColumn(
        "held_out", lit(False) if held_out is None else held_out.eqNullSafe(True)
    )
    n_documents = texts.filter(~col("held_out")).count()
    with Scratch(docs.sparkSession) as scratch:
        blocks_with_counts = blocks = scratch.table(to_blocks(texts))
        # Count one order at a time, highest first, to keep peak disk usage low.
        for n in range(order, 0, -1):
            totals = scratch.table(
                aggregate_corpus_counts(
                    blocks, partial(_count_training_ngrams, n), corpus.shards
                )
            )
            blocks_with_counts = blocks_with_counts.join(
                totals.withColumnRenamed("totals", f"order_{n}"), "block"
            )
        blocks_with_counts = blocks_with_counts.select(
            "block",
            "payload",
            array(*(f"order_{n + 1}" for n in range(order))).alias("totals"),
        )
        mixture = _fit_mixture(blocks_with_counts, order, n_documents, scratch)
        schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long"
        scores = map_blocks(
            blocks_with_counts,
            partial(_scores, mixture),
            f"{schema}, base_score double, score double",
        )
        return materialize(scores.drop("block"))


class _TokenizedBlock:
    """The tokens in a block of documents, with hashes of the n-grams ending at each token."""

    def __init__(self, rows: pa.RecordBatch, order: int):
        words = Words.of(text.lower() for text in rows["text"].to_pylist())
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.document = parent_indices(self.bounds)
        self.is_training = ~rows["held_out"].to_numpy(zero_copy_only=False)[
            self.document
        ]
        self.ngrams = [np.insert(words.hashes, words.bounds[1:], _END)]
        while len(self.ngrams) < order:
            self.ngrams.append(
                mix64(self.previous(self.ngrams[-1], _START)) + self.ngrams[0]
            )

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted

    def counts(self, totals: list[Totals]) -> list[np.ndarray]:
        """Return, for each order, the training count of the n-gram ending at each token."""
        return [
            read_totals(t)[np.unique(keys, return_inverse=True)[1]]
            for keys, t in zip(self.ngrams, totals)
        ]

    def own_counts(self) -> list[np.ndarray]:
        """Return, for each order, the within-document count of the n-gram ending at each token."""
        salt = mix64(self.document.astype(np.uint64))
        groups = (
            np.unique(keys + salt, return_inverse=True, return_counts=True)
            for keys in self.ngrams
        )
        return [sizes[inverse] for _, inverse, sizes in groups]

    def estimates(
        self, counts: list[np.ndarray], n_documents: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's bucket and maximum-likelihood estimates for orders 2 and up (0 for unseen contexts)."""
        bucket = np.zeros(len(self.document), np.int64)
        estimates = []
        for n in range(1, len(counts)):
            context_counts = self.previous(counts[n - 1], n_documents)
            estimates.append(counts[n] / np.maximum(context_counts, 1))
            bucket = np.where(
                context_counts > 0, n * _OCTAVES + _log2_bucket(context_counts), bucket
            )
        return bucket, estimates

    def sum_by_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values within each document."""
        return np.add.reduceat(values, self.bounds[:-1])


def _log2_bucket(values: np.ndarray) -> np.ndarray:
    """Return `floor(log2(value)) + 1` for each positive value, and 0 for zero."""
    return np.frexp(values)[1]


def _count_training_ngrams(
    n: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    tokens = _TokenizedBlock(rows, n)
    keys, inverse = np.unique(tokens.ngrams[-1], return_inverse=True)
    return keys, np.bincount(inverse[tokens.is_training], minlength=len(keys))


def _fit_mixture(
    blocks_with_counts: DataFrame, order: int, n_documents: int, scratch: Scratch
) -> Mixture:
    sum_columns = ["tokens", "types", *(f"sum_{n}" for n in range(order))]
    schema = ", ".join(["cell long", *(f"{name} double" for name in sum_columns)])
    events = map_blocks(
        blocks_with_counts,
        partial(_aggregate_leave_one_out_events, n_documents),
        schema,
    )
    # Safe to collect: the number of histogram cells is bounded by the log2 buckets, regardless of token count.
    cell_totals = scratch.table(
        events.groupBy("cell").agg(*(F.sum(name).alias(name) for name in sum_columns))
    )
    cells = cell_totals.toArrow().sort_by("cell")
    token_counts, type_counts, unigram_sums, *higher_order_sums = (
        cells[name].to_numpy() for name in sum_columns
    )
    n_tokens = round(token_counts.sum())
    n_types = round(type_counts.sum())
    estimates = (
        np.stack(
            [
                token_counts / (n_types + 1),
                unigram_sums / max(n_tokens, 1),
                *higher_order_sums,
            ],
            axis=1,
        )
        / token_counts[:, None]
    )
    weights = fit_weights(
        cells["cell"].to_numpy() // _OCTAVES**order, estimates, token_counts
    )
    return Mixture(weights, n_documents, n_tokens, n_types)


def _aggregate_leave_one_out_events(
    n_documents: int, rows: pa.RecordBatch, totals: list[Totals]
) -> Columns:
    """Compute leave-one-document-out estimates for training tokens and sum similar ones into histogram cells."""
    tokens = _TokenizedBlock(rows, len(totals))
    counts = tokens.counts(totals)
    leave_one_out_counts = [
        np.maximum(total - in_document, 0)
        for total, in_document in zip(counts, tokens.own_counts())
    ]
    bucket, higher_order_estimates = tokens.estimates(
        leave_one_out_counts, n_documents - 1
    )
    cell = bucket * _OCTAVES + _log2_bucket(leave_one_out_counts[0])
    for estimate in higher_order_estimates:
        cell = cell * _OCTAVES + np.where(
            estimate > 0, np.clip(2 - _log2_bucket(estimate), 1, _OCTAVES - 1), 0
        )
    cells, inverse = np.unique(cell[tokens.is_training], return_inverse=True)

    def sum_by_cell(values: np.ndarray) -> np.ndarray:
        return np.bincount(inverse, values[tokens.is_training]).astype(float)

    return {
        "cell": cells,
        "tokens": np.bincount(inverse).astype(float),
        # Each occurrence is weighted by 1 / count, so these sums add up to the number of distinct tokens.
        "types": sum_by_cell(1 / np.maximum(counts[0], 1)),
        **{
            f"sum_{n}": sum_by_cell(values)
            for n, values in enumerate(
                [leave_one_out_counts[0], *higher_order_estimates]
            )
        },
    }


def fit_weights(
    buckets: np.ndarray,
    estimates: np.ndarray,
    event_counts: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Fit per-bucket mixture weights by expectation-maximisation until all change by less than `tolerance`.

    Args:
        buckets: bucket of each held-out event type.
        estimates: probability of each event type under the uniform distribution and each n-gram order.
        event_counts: number of occurrences of each event type.

    Every component available to a bucket gets a pseudocount of 1, so no token has zero probability.
    """
    order = estimates.shape[1] - 1
    n_buckets = order * _OCTAVES
    prior = (
        np.arange(order + 1) <= np.arange(n_buckets)[:, None] // _OCTAVES + 1
    ).astype(float)
    weights = prior / prior.sum(axis=1, keepdims=True)
    while True:
        responsibilities = weights[buckets] * estimates
        responsibilities *= (event_counts / responsibilities.sum(axis=1))[:, None]
        expected_counts = prior + np.stack(
            [np.bincount(buckets, resp, n_buckets) for resp in responsibilities.T],
            axis=1,
        )
        weights, previous_weights = (
            expected_counts / expected_counts.sum(axis=1, keepdims=True),
            weights,
        )
        if np.abs(weights - previous_weights).max() < tolerance:
            return weights


def _scores(mixture: Mixture, rows: pa.RecordBatch, totals: list[Totals]) -> Columns:
    tokens = _TokenizedBlock(rows, len(totals))
    counts = tokens.counts(totals)
    bucket, higher_order_estimates = tokens.estimates(counts, mixture.n_documents)
    estimates = [
        1 / (mixture.n_types + 1),
        counts[0] / mixture.n_tokens if mixture.n_tokens else 1.0,
        *higher_order_estimates,
    ]
    probability = sum(
        weights[bucket] * estimate
        for weights, estimate in zip(mixture.weights.T, estimates)
    )
    return {
        "doc_id": rows["doc_id"],
        "held_out": rows["held_out"],
        "n_tokens": np.diff(tokens.bounds),
        "n_known": tokens.sum_by_document((counts[0] > 0).astype(np.int64)),
        "train_tokens": np.full(rows.num_rows, mixture.n_tokens),
        "base_score": tokens.sum_by_document(
            np.log10((counts[0] + 1) / (mixture.n_tokens + mixture.n_types + 1))
        ),
        "score": tokens.sum_by_document(np.log10(probability)),
    }
