"""The gap-weighted subsequence kernel of Lodhi et al. (2002), between words and a fixed set of landmarks.

Similarity is based on the ordered character pairs that two words share, with each pair's weight decaying
with the length of its gap. Word boundaries count as characters. An inserted or deleted letter therefore
only down-weights a few pairs, whereas it would break a substring match.
"""

from collections.abc import Iterator, Sequence

import numpy as np

_WORDS_PER_STEP = 512


class SubsequenceKernel:
    """Computes word-to-landmark similarities from 0 to 1, where identical words score 1.

    Args:
        landmarks: the reference words. At least one is required.
        decay: the factor applied to a pair's weight for each character in its gap.
        degree: the exponent applied to the normalised kernel to suppress chance similarity.
    """

    def __init__(self, landmarks: Sequence[str], decay: float = 0.6, degree: int = 8):
        self.landmarks = list(landmarks)
        self._decay, self._degree = decay, degree
        self._alphabet = np.unique(_to_code_points(["".join(landmarks)]))
        batches = list(_batch_by_length(landmarks))
        pairs = np.unique(
            np.concatenate([self._pairs(chars).ravel() for _, chars in batches])
        )
        # Pairs absent from all landmarks map to a final feature column, whose basis weights stay zero.
        self._column = np.full((len(self._alphabet) + 1) ** 2, len(pairs))
        self._column[pairs] = np.arange(len(pairs))
        self._basis = np.zeros((len(pairs) + 1, len(landmarks)))
        for indices, chars in batches:
            columns, features = self._features(chars)
            self._basis[np.ix_(columns, indices)] = features.T

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        result = np.zeros((len(words), len(self.landmarks)))
        for indices, similarities in self._rows(words):
            result[indices] = similarities
        return result

    def weighted_sums(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Compute `matrix(words) @ weights` without materialising the full matrix."""
        result = np.zeros(len(words))
        for indices, similarities in self._rows(words):
            result[indices] = similarities @ weights
        return result

    def pooled(self, words: Sequence[str], values: np.ndarray) -> np.ndarray:
        """Compute `values @ matrix(words)` without materialising the full matrix."""
        return sum(
            values[:, indices] @ similarities
            for indices, similarities in self._rows(words)
        )

    def _rows(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for indices, chars in _batch_by_length(words):
            columns, features = self._features(chars)
            cosines = features @ self._basis[columns]
            similarities = cosines.copy()
            for bit in bin(self._degree)[3:]:
                similarities *= similarities
                if bit == "1":
                    similarities *= cosines
            yield indices, similarities

    def _pairs(self, chars: np.ndarray) -> np.ndarray:
        """Encode each word's ordered character pairs as integers. Characters in no landmark share one id."""
        alphabet_size = len(self._alphabet)
        char_ids = np.searchsorted(self._alphabet, chars)
        char_ids[self._alphabet.take(char_ids, mode="clip") != chars] = alphabet_size
        first, second = np.triu_indices(chars.shape[1], 1)
        return char_ids[:, first] * (alphabet_size + 1) + char_ids[:, second]

    def _features(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return active feature columns and weights for equal-length words, normalised over all of a word's pairs."""
        pair_columns = self._column[self._pairs(chars)]
        is_used = np.bincount(pair_columns.ravel(), minlength=len(self._basis)) > 0
        (n_words, length), n_features = chars.shape, np.count_nonzero(is_used)
        first, second = np.triu_indices(length, 1)
        weights = np.zeros((length, length))
        weights[first, second] = self._decay ** (second - first - 1)
        char_matches = (chars[:, :, None] == chars[:, None, :]).astype(float)
        norms = np.sqrt(
            np.einsum("nij,nij->n", char_matches, weights @ char_matches @ weights.T)
        )
        flat_indices = (np.cumsum(is_used) - 1)[pair_columns] + n_features * np.arange(
            n_words
        )[:, None]
        features = np.zeros(n_words * n_features)
        np.add.at(
            features,
            flat_indices.ravel(),
            (weights[first, second] / norms[:, None]).ravel(),
        )
        return np.flatnonzero(is_used), features.reshape(n_words, n_features)


def _to_code_points(words: Sequence[str]) -> np.ndarray:
    """Convert equal-length words to rows of code points, with start and end markers."""
    return np.frombuffer(
        f"\x02{'\x03\x02'.join(words)}\x03".encode("utf-32-le"), "<u4"
    ).reshape(len(words), -1)


def _batch_by_length(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and code points of small batches of equal-length words with similar characters."""
    lengths = np.fromiter(map(len, words), int, len(words))
    for length in np.flatnonzero(np.bincount(lengths)):
        indices = np.flatnonzero(lengths == length)
        chars = _to_code_points([words[i] for i in indices.tolist()])
        # Sorting by the rarest character clusters words by language, so each batch has few distinct pairs.
        order = np.argsort(np.bincount(chars.ravel())[chars].min(axis=1))
        for start in range(0, len(order), _WORDS_PER_STEP):
            batch_rows = order[start : start + _WORDS_PER_STEP]
            yield indices[batch_rows], chars[batch_rows]
