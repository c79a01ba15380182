"""A sentence-level SVM toxicity classifier with a subsequence string kernel and a Nystrom approximation.

The kernel of two sentences is the sum of `SubsequenceKernel` over all pairs of their words. It is
approximated with a few hundred landmarks, each a single-word sentence (Williams and Seeger, 2001).
A sentence's margin is then a sum over its words, so each distinct word is compared only once.

Labels are given per text. Every sentence of a clean text is labelled clean. Most sentences of a toxic text
are harmless too, so a sentence is labelled toxic only if it contains a *toxic word*: one of the words
selected to best cover the toxic texts. A text's score is a logistic function of its sentences' margins.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from cardsieve.llm.arrays import sizes_to_offsets, is_run_start, concat_ranges
from cardsieve.llm.sentences import Sentences
from cardsieve.llm.string_kernel import SubsequenceKernel

_SENTENCES_PER_STEP = 512
_TOXIC_ODDS_THRESHOLD = 12.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    Attributes:
        kernel: the string kernel that compares words with the landmarks.
        weights: the weight of each landmark in a sentence's margin.
        bias: the intercept, which is the margin of an empty sentence.
        calibration: the logistic regression coefficients for a text's excess margin, its length and the intercept.
    """

    kernel: SubsequenceKernel
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        toxic: Sequence[bytes],
        clean: Sequence[bytes],
        toxic_share: float,
        landmarks: int = 384,
        max_sentences: int = 20_000,
        cost: float = 3.0,
    ) -> "ToxicityModel":
        """Fit the model on labelled examples. If no word separates the classes, every text scores `toxic_share`.

        Args:
            toxic: toxic texts or sentences, as UTF-8.
            clean: clean texts or sentences, as UTF-8.
            toxic_share: the expected fraction of toxic texts at scoring time, between 0 and 1.
            landmarks: the maximum number of landmarks. Up to half are toxic words, the rest similar clean words.
            max_sentences: the maximum number of training sentences per class.
            cost: the SVM penalty for margin violations (C).
        """
        sentences = Sentences.of([*toxic, *clean])
        is_toxic = np.arange(sentences.n_texts) < len(toxic)
        toxic_word_ids, clean_counts = _select_toxic_words(
            sentences, is_toxic, landmarks // 2
        )
        if not len(toxic_word_ids):
            return cls(
                SubsequenceKernel([""]),
                np.zeros(1),
                -1.0,
                np.array([0.0, 0.0, _logit(toxic_share)]),
            )
        toxic_words = [sentences.vocabulary[word_id] for word_id in toxic_word_ids]
        similarity = SubsequenceKernel(toxic_words).weighted_sums(
            sentences.vocabulary, np.ones(len(toxic_words))
        )
        hardness = similarity**2 * np.sqrt(clean_counts)
        hardness[toxic_word_ids] = 0
        hard_negatives = np.argsort(-hardness, kind="stable")[
            : min(landmarks - len(toxic_words), np.count_nonzero(hardness))
        ]
        kernel = SubsequenceKernel(
            toxic_words + [sentences.vocabulary[word_id] for word_id in hard_negatives]
        )
        train_ids, labels = _select_training_sentences(
            sentences, is_toxic, toxic_word_ids, similarity, max_sentences
        )
        whitening = _inverse_sqrt(kernel.matrix(kernel.landmarks))
        weights, bias = fit_svm(
            _nystrom_features(sentences, train_ids, kernel, whitening), labels, cost
        )
        uncalibrated = cls(kernel, whitening @ weights, bias, np.zeros(3))
        sample_weights = np.where(
            is_toxic, toxic_share / len(toxic), (1 - toxic_share) / len(clean)
        ) * len(is_toxic)
        calibration = _fit_logistic(
            uncalibrated._evidence(sentences), is_toxic, sample_weights
        )
        return cls(kernel, uncalibrated.weights, bias, calibration)

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 text is toxic."""
        return _logistic(self._evidence(Sentences.of(texts)) @ self.calibration)

    def _evidence(self, sentences: Sentences) -> np.ndarray:
        """Return each text's calibration features: log margin above a clean baseline, log length and a constant."""
        margins = (
            sentences.sums(
                self.kernel.weighted_sums(sentences.vocabulary, self.weights)
            )
            + self.bias
        )
        excess_margin = sentences.sums_by_text(np.maximum(margins + 0.5, 0))
        length = sentences.sums_by_text(np.diff(sentences.bounds))
        return np.stack(
            [
                np.log1p(excess_margin),
                np.log1p(length / 100),
                np.ones(sentences.n_texts),
            ],
            axis=1,
        )


def _select_toxic_words(
    sentences: Sentences, is_toxic: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select words that cover the toxic texts and are rare elsewhere. Also return each word's count of clean texts.

    A selected word is significant if its association with toxic texts exceeds chance for this vocabulary size,
    or if similar words are associated with them too. Any other word is kept only if it is needed to cover
    texts that have no significant word.
    """
    vocab_size = len(sentences.vocabulary)
    text_starts = sentences.bounds[
        np.searchsorted(sentences.text, np.arange(1, sentences.n_texts))
    ]
    distinct = [
        ordered[is_run_start(ordered)]
        for ordered in map(np.sort, np.split(sentences.words, text_starts))
    ]
    text_ids, word_ids = np.repeat(
        np.arange(len(distinct), dtype=np.int32), list(map(len, distinct))
    ), np.concatenate(distinct)
    counts = np.stack(
        [
            np.bincount(word_ids[mask], minlength=vocab_size)
            for mask in (is_toxic[text_ids], ~is_toxic[text_ids])
        ]
    )
    (toxic_counts, clean_counts), n_toxic, n_clean = (
        counts,
        np.count_nonzero(is_toxic),
        np.count_nonzero(~is_toxic),
    )
    is_candidate = (toxic_counts >= 2) & (
        toxic_counts * n_clean > _TOXIC_ODDS_THRESHOLD * clean_counts * n_toxic
    )
    text_ids, word_ids = (
        column[is_toxic[text_ids] & is_candidate[word_ids]]
        for column in (text_ids, word_ids)
    )
    # The number of toxic texts a word would cover by chance if it were as frequent there as in clean texts.
    expected_coverage = np.minimum(
        (clean_counts + 1) * n_toxic / max(n_clean, 1), toxic_counts / 2
    )
    selected = _greedy_cover(text_ids, word_ids, expected_coverage / 4, max_words)
    if not len(selected):
        return selected, clean_counts
    kernel = SubsequenceKernel([sentences.vocabulary[i] for i in selected], degree=6)
    selected_counts = counts[:, selected]
    base_rate = toxic_counts.sum() / (counts.sum() + 1)
    similar_counts = np.maximum(
        kernel.pooled(sentences.vocabulary, counts) - selected_counts, 1e-9
    )
    is_significant = (
        _log_likelihood_ratio(selected_counts, base_rate) > np.log(vocab_size)
    ) | (_log_likelihood_ratio(similar_counts, base_rate) > 2)
    residual_weights = 0.3 ** np.bincount(
        text_ids, np.isin(word_ids, selected[is_significant])
    )
    return (
        selected[
            is_significant
            | (np.bincount(word_ids, residual_weights[text_ids])[selected] >= 1)
        ],
        clean_counts,
    )


def _greedy_cover(
    text_ids: np.ndarray, word_ids: np.ndarray, penalties: np.ndarray, max_words: int
) -> np.ndarray:
    """Given (text, word) pairs, greedily select the words that cover the most texts, net of their `penalties`.

    A text's weight decays with every selected word it contains. This skips words that merely co-occur with
    insults, such as those in near-duplicates of one toxic text.
    """
    candidates, inverse = np.unique(word_ids, return_inverse=True)
    text_weights = np.ones(text_ids.max(initial=0) + 1)
    penalties = penalties[candidates]
    selected = []
    while len(selected) < min(max_words, len(candidates)):
        gains = np.bincount(inverse, text_weights[text_ids]) - penalties
        best = int(gains.argmax())
        if gains[best] < 0.4:
            break
        selected.append(candidates[best])
        text_weights[text_ids[inverse == best]] *= 0.6
        penalties[best] = np.inf
    return np.array(selected, int)


def _log_likelihood_ratio(counts: np.ndarray, base_rate: float) -> np.ndarray:
    """Return the signed log-likelihood ratio of toxic and clean counts against a toxic fraction of `base_rate`."""
    expected = np.outer([base_rate, 1 - base_rate], counts.sum(axis=0))
    return np.sign(counts[0] - expected[0]) * (
        counts * np.log(np.maximum(counts, 1e-9) / expected)
    ).sum(axis=0)


def _select_training_sentences(
    sentences: Sentences,
    is_toxic: np.ndarray,
    toxic_word_ids: np.ndarray,
    similarity: np.ndarray,
    max_per_class: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the training sentences and their labels: 1 for toxic, -1 for clean.

    Half of the clean sentences are hard negatives, those most similar to toxic ones. The rest are sampled at random.
    """
    rng = np.random.default_rng(0)
    has_toxic_word = (
        sentences.sums(np.bincount(toxic_word_ids, minlength=len(similarity))) > 0
    )
    toxic = rng.permutation(np.flatnonzero(has_toxic_word & is_toxic[sentences.text]))[
        :max_per_class
    ]
    clean = np.flatnonzero(~is_toxic[sentences.text])
    clean = clean[np.argsort(-sentences.sums(similarity**2)[clean], kind="stable")]
    clean = np.concatenate(
        [
            clean[: max_per_class // 2],
            rng.permutation(clean[max_per_class // 2 :])[: max_per_class // 2],
        ]
    )
    return np.concatenate([toxic, clean]), np.repeat(
        [1.0, -1.0], [len(toxic), len(clean)]
    )


def _nystrom_features(
    sentences: Sentences,
    sentence_ids: np.ndarray,
    kernel: SubsequenceKernel,
    whitening: np.ndarray,
) -> np.ndarray:
    """Compute the Nystrom feature vectors of the given sentences."""
    features = np.empty((len(sentence_ids), whitening.shape[1]), np.float32)
    for batch in _batch_slices(len(sentence_ids)):
        starts = sentences.bounds[sentence_ids[batch]]
        sizes = sentences.bounds[sentence_ids[batch] + 1] - starts
        word_ids, inverse = np.unique(
            sentences.words[concat_ranges(starts, sizes)], return_inverse=True
        )
        values = kernel.matrix([sentences.vocabulary[word_id] for word_id in word_ids])
        features[batch] = np.add.reduceat(
            values[inverse], sizes_to_offsets(sizes)[:-1]
        ) @ whitening.astype(np.float32)
    return features


def _batch_slices(n_sentences: int) -> list[slice]:
    return [
        slice(start, start + _SENTENCES_PER_STEP)
        for start in range(0, n_sentences, _SENTENCES_PER_STEP)
    ]


def _inverse_sqrt(gram: np.ndarray) -> np.ndarray:
    """Compute the whitening matrix that maps kernel values against the landmarks to Nystrom features."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(float))
    above_tolerance = eigenvalues > 1e-4
    return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by Newton's method (Chapelle, 2007). Return its weights and bias."""

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - labels * (features @ weights[:-1].astype(features.dtype) + weights[-1]),
            0,
        )

    def loss(weights: np.ndarray) -> float:
        return weights @ weights / 2 + cost * np.square(slack(weights)).sum()

    weights = np.zeros(features.shape[1] + 1)
    while True:
        support_indices = np.flatnonzero(slack(weights))
        hessian = np.eye(len(weights)) / (2 * cost)
        rhs = np.zeros(len(weights))
        for batch in _batch_slices(len(support_indices)):
            support_vectors = np.pad(
                features[support_indices[batch]], ((0, 0), (0, 1)), constant_values=1
            )
            hessian += support_vectors.T @ support_vectors
            rhs += labels[support_indices[batch]] @ support_vectors
        target = np.linalg.solve(hessian, rhs)
        previous_loss = loss(weights)
        weights = min(
            (weights + (target - weights) * step for step in (1, 0.5, 0.25, 0.1, 0)),
            key=loss,
        )
        if loss(weights) >= previous_loss * (1 - 1e-4):
            return weights[:-1], float(weights[-1])


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling by Newton's method. A small ridge penalty keeps the weights finite on separable classes."""
    weights, ridge = np.zeros(features.shape[1]), 0.05
    for _ in range(30):
        predicted = _logistic(features @ weights)
        hessian = (
            features.T * sample_weights * predicted * (1 - predicted)
        ) @ features + ridge * np.eye(len(weights))
        gradient = (
            features.T @ (sample_weights * (predicted - labels)) + ridge * weights
        )
        weights = weights - np.linalg.solve(hessian, gradient)
    return weights


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
