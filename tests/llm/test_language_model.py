import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cardsieve.llm import language_model
from cardsieve.llm.language_model import fit_weights, score_documents
from tests.llm.brute_force import tokenize_lowercase
from tests.llm.corpora import (
    generate_edge_case_corpus,
    collect_by_doc_id,
    documents,
    with_odd_ids,
)

START, END = object(), object()


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = [START, START, *tokenize_lowercase(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceLanguageModel:
    """In-memory interpolated trigram model that counts contexts separately from n-grams."""

    def __init__(self, texts: list[str | None], weights: np.ndarray):
        trigrams = [trigram for text in texts for trigram in extract_trigrams(text)]
        self.counts = Counter(
            trigram[skip:] for trigram in trigrams for skip in range(3)
        )
        self.contexts = Counter(
            trigram[skip:2] for trigram in trigrams for skip in range(3)
        )
        self.vocabulary = {trigram[2] for trigram in trigrams}
        self.weights = weights

    def probability(self, trigram: tuple) -> float:
        ngrams = [
            ngram
            for ngram in (trigram[2:], trigram[1:], trigram)
            if self.contexts[ngram[:-1]]
        ]
        bucket = (
            (len(ngrams) - 1) * 64 + self.contexts[ngrams[-1][:-1]].bit_length()
            if len(ngrams) > 1
            else 0
        )
        estimates = [
            1 / (len(self.vocabulary) + 1),
            *(self.counts[n] / self.contexts[n[:-1]] for n in ngrams),
        ]
        return sum(
            weight * estimate
            for weight, estimate in zip(self.weights[bucket], estimates)
        )


def test_scores_match_reference_model_and_probabilities_sum_to_one(spark, monkeypatch):
    fitted_weights = []
    texts = generate_edge_case_corpus()
    monkeypatch.setattr(
        language_model,
        "fit_weights",
        lambda *args: fitted_weights.append(fit_weights(*args)) or fitted_weights[0],
    )
    scored_df = score_documents(
        documents(spark, with_odd_ids(texts)), held_out=col("doc_id") % 5 == 0
    )
    actual = collect_by_doc_id(
        scored_df,
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    model = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if doc_id % 5], fitted_weights[0]
    )
    train_tokens = model.contexts[()]
    vocab_size = len(model.vocabulary)
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        counts = [model.counts[trigram[2:]] for trigram in extract_trigrams(text)]
        base_score = sum(
            math.log10((count + 1) / (train_tokens + vocab_size + 1))
            for count in counts
        )
        score = sum(
            math.log10(model.probability(trigram)) for trigram in extract_trigrams(text)
        )
        exact_fields = (
            doc_id % 5 == 0,
            len(counts),
            np.count_nonzero(counts),
            train_tokens,
        )
        assert actual[doc_id] == (
            *exact_fields,
            pytest.approx(base_score, rel=1e-9),
            pytest.approx(score, rel=1e-9),
        )
    for context in [(START, START), ("h", "h"), ("unknown", "h"), ("h", "unknown")]:
        assert sum(
            model.probability((*context, word))
            for word in [*model.vocabulary, "unknown"]
        ) == pytest.approx(1)
    held_out = [row for row in actual.values() if row[0]]
    assert sum(row[5] for row in held_out) > sum(row[4] for row in held_out)


def test_interpolation_weights_do_not_overfit_training_documents(spark, monkeypatch):
    fitted_weights, rng = [], np.random.default_rng(0)
    monkeypatch.setattr(
        language_model,
        "fit_weights",
        lambda *args: fitted_weights.append(fit_weights(*args)) or fitted_weights[0],
    )
    texts = {
        doc_id: " ".join(map(str, rng.integers(40, size=rng.geometric(0.01))))
        for doc_id in range(200)
    }
    score_documents(documents(spark, texts))
    # The words are independent, so trigrams carry no information in the bucket of contexts seen 8 to 15 times.
    assert fitted_weights[0][2 * 64 + 4, 3] < 0.05


def test_expectation_maximisation_recovers_mixture_weights():
    estimates = np.array([[1 / 3, 0.8, 0.1], [1 / 3, 0.1, 0.8], [1 / 3, 0.1, 0.1]])
    true_weights = np.array([0.2, 0.5, 0.3])
    weights = fit_weights(
        np.full(3, 70), estimates, 1e6 * estimates @ true_weights, tolerance=1e-8
    )
    assert weights[70] == pytest.approx(true_weights, abs=1e-3)
    assert weights[0].tolist() == [0.5, 0.5, 0]


def test_all_tokens_are_unknown_without_training_documents(spark):
    scored_df = score_documents(
        documents(spark, {1: "a b", 2: None}), held_out=lit(True), order=2
    )
    assert collect_by_doc_id(
        scored_df, "n_tokens", "n_known", "base_score", "score"
    ) == {1: (3, 0, 0, 0), 2: (1, 0, 0, 0)}


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, {}), order=1).count() == 0
