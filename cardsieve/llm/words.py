"""64-bit hashing of words and sliding word windows (n-grams)."""

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from cardsieve.llm.arrays import sizes_to_offsets, concat_ranges

_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _PUNCTUATION,
    string.ascii_lowercase.encode() + b" " * len(_PUNCTUATION),
)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def plain(text: bytes) -> bytes:
    """Lowercase A-Z and replace non-alphanumeric ASCII with spaces, preserving byte offsets."""
    return text.translate(_NORMALIZATION_TABLE)


def hash_words(text: bytes) -> np.ndarray:
    """Split the text on ASCII whitespace and hash each word."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` hashes by repeatedly doubling the window width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        current_width += step
    return hashes


def find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in every window of `width` hashes, comparing the upper 32 bits.

    Identical windows select the same offset wherever they occur, and adjacent windows usually select the same position.
    """
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _LOW_32_MASK).view(np.int64)


@dataclass(frozen=True)
class Words:
    """The hashed words of one or more texts. Text i has `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes]) -> "Words":
        """Hash the words of `texts`."""
        hashes_by_text = [hash_words(text) for text in texts]
        return cls(
            np.concatenate(hashes_by_text),
            sizes_to_offsets([len(hashes) for hashes in hashes_by_text]),
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all windows of `width` words that don't cross a text boundary."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - width + 1, 0)
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1
