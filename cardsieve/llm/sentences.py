"""Split texts into sentences of normalised words, reversing common word obfuscations."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsieve.llm.arrays import sizes_to_offsets, concat_ranges
from cardsieve.llm.exchange import release_memory

_MAX_WORD_LETTERS = 32
_MAX_SENTENCE_WORDS = 24

_SPACED_LETTERS = re.compile(rb" [a-z] [a-z] [a-z](?: [a-z])+(?![a-z\x80-\xff])")
# Leetspeak characters mapped to the letters they stand for.
_LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "@": "a", "$": "s"}


@dataclass(frozen=True)
class Sentences:
    """Tokenized sentences for a batch of texts. Overlong words and sentences are split, not truncated.

    Attributes:
        vocabulary: the distinct normalised words (lowercase, letters only).
        words: the vocabulary index of each word in the texts.
        bounds: the start offset of each sentence in `words`, followed by the end offset of the last.
        text: the index of each sentence's source text.
        n_texts: the number of texts, including those without sentences.
    """

    vocabulary: list[str]
    words: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: Iterable[bytes]) -> "Sentences":
        """Split UTF-8 texts into sentences. Each distinct token is normalised only once."""
        sentences = cls._of_split(
            pc.ascii_split_whitespace(
                pa.array(map(_join_spaced_letters, texts), pa.string())
            )
        )
        release_memory()
        return sentences

    @classmethod
    def _of_split(cls, token_lists: pa.ListArray) -> "Sentences":
        tokens = token_lists.values.dictionary_encode()
        vocabulary, word_ids_by_token = _normalize_spellings(tokens.dictionary)
        normalized = word_ids_by_token.take(tokens.indices)
        word_ids = normalized.values.to_numpy()
        offsets = normalized.offsets.to_numpy()
        ends_sentence = pc.match_substring_regex(tokens.dictionary, "[.!?]$").take(
            tokens.indices
        )
        text_bounds = offsets[token_lists.offsets.to_numpy()]
        bounds = np.sort(
            np.concatenate(
                [text_bounds, offsets[1:][pc.indices_nonzero(ends_sentence)]]
            ),
            kind="stable",
        )
        n_parts = -(-np.diff(bounds) // _MAX_SENTENCE_WORDS)
        starts = np.repeat(bounds[:-1], n_parts) + _MAX_SENTENCE_WORDS * concat_ranges(
            np.zeros_like(n_parts), n_parts
        )
        text_ids = np.searchsorted(text_bounds, starts, side="right") - 1
        return cls(
            vocabulary,
            word_ids,
            np.append(starts, len(word_ids)),
            text_ids,
            len(token_lists),
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum for each sentence, given one value per vocabulary word."""
        return np.add.reduceat(values[self.words], self.bounds[:-1])

    def sums_by_text(self, values: np.ndarray) -> np.ndarray:
        """Return the sum for each text, given one value per sentence."""
        return np.bincount(self.text, values, self.n_texts)


def _join_spaced_letters(text: bytes) -> str:
    """Lowercase and decode `text`, collapsing spaced-out letters such as "w o r d" into one word."""
    joined = _SPACED_LETTERS.sub(
        lambda match: b" " + match[0].replace(b" ", b""), b" " + text.lower()
    )
    return joined.decode(errors="ignore")


def _normalize_spellings(tokens: pa.Array) -> tuple[list[str], pa.ListArray]:
    """Return the normalised vocabulary and each token's word ids: usually one, or none if it has no letters."""
    normalized = pc.utf8_lower(pc.ascii_rtrim(tokens, ".,"))
    for lookalike, letter in _LOOKALIKES.items():
        normalized = pc.replace_substring(normalized, lookalike, letter)
    normalized = pc.replace_substring_regex(normalized, r"\PL+", "")
    n_words = -(-pc.utf8_length(normalized).to_numpy() // _MAX_WORD_LETTERS)
    is_chunk = np.repeat(n_words > 1, n_words)
    long_words = normalized.filter(n_words > 1).to_pylist()
    chunks = [
        word[i : i + _MAX_WORD_LETTERS]
        for word in long_words
        for i in range(0, len(word), _MAX_WORD_LETTERS)
    ]
    words = normalized.take(np.repeat(np.arange(len(normalized)), n_words))
    words = pc.replace_with_mask(
        words, pa.array(is_chunk), pa.array(chunks, pa.string())
    ).dictionary_encode()
    return words.dictionary.to_pylist(), pa.ListArray.from_arrays(
        sizes_to_offsets(n_words), words.indices
    )
