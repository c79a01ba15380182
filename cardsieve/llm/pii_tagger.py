"""Character-level PII tagger: training on labelled spans and inference on full texts.

Texts are processed in overlapping windows. Each character is scored by the window whose core contains it,
so the model has context on both sides. A single Viterbi pass then decodes the full text, so a span may
cross any number of window boundaries.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np

from cardsieve.llm.arrays import sizes_to_offsets, concat_ranges
from cardsieve.llm.bilstm_crf import OUTSIDE_TAG, Network
from cardsieve.llm.pii_patterns import PII_KINDS, Span, extract_digits

# ASCII characters are encoded as their code points. All others share one id, and another id is used for padding.
_NON_ASCII, _PADDING = 128, 129
# BIO tagging: kind i uses tag 2i + 1 for the first character of a span and 2i + 2 for the rest.
_NUM_TAGS = 2 * len(PII_KINDS) + 1

_CORE, _MARGIN = 256, 24
_WINDOWS_PER_STEP = 512
_MIN_SPAN_LENGTH = 7

_SNIPPET, _SNIPPETS_PER_BATCH = 80, 48
_BEFORE_VALUE = "     \n:"
_AFTER_VALUE = (" ", " ", " ", "\n", ". ", ", ")
_UNUSUAL_WORD = re.compile(r"(?<!\S)(?=\S{0,40}[^\sA-Za-z.,\x80-\U0010ffff])\S{1,48}")

# Alternative formats used to augment labelled numbers during training. Each # stands for a digit.
_PII_FORMATS = {
    "card": (
        "#### #### #### ####",
        "####-####-####-####",
        "################",
        "#### ###### #####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+## ## #### ####",
        "+###########",
        "+# ### ### ####",
    ),
}
# Number formats for negative examples: dates, times, versions, amounts, etc.
_NON_PII_FORMATS = (
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##:##",
    "#.#",
    "#.##.#",
    "#,###.##",
    "####-####",
)

TrainingExample = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class PiiTagger:
    """A trained PII tagger. Tags nothing if `network` is None, e.g. when the training data had no spans."""

    network: Network | None

    @classmethod
    def fit(
        cls,
        examples: Sequence[TrainingExample],
        steps: int = 400,
        hidden: int = 12,
        seed: int = 0,
    ) -> "PiiTagger":
        """Train a tagger on texts in which all PII is labelled."""
        if not any(spans for _, spans in examples):
            return cls(None)
        rng = np.random.default_rng(seed)
        network = Network.initial(_PADDING + 1, _NUM_TAGS, 8, hidden, rng)
        # Initialise each character class with similar embeddings, so rare characters behave like the rest.
        for char_class in (string.digits, string.ascii_letters):
            char_ids = list(char_class.encode())
            network.embedding[:, char_ids] = 0.2 * network.embedding[
                :, char_ids
            ] + rng.normal(0, 0.5, (8, 1))
        network.train(
            _SnippetGenerator(examples, Random(seed)).batches(), steps, rate=0.04
        )
        return cls(network)

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans for each text, ordered by start."""
        predictions = [[] for _ in texts]
        bounds = sizes_to_offsets([len(text) for text in texts])
        if self.network is None or not bounds[-1]:
            return predictions
        tags = self.network.best_tags(self._scores(texts), bounds[:-1])
        positions = np.flatnonzero(tags != OUTSIDE_TAG)
        kind_ids = (tags[positions] - 1) // 2
        text_ids = np.searchsorted(bounds, positions, side="right") - 1
        is_start = tags[positions] % 2 == 1
        is_start[:1] = True
        is_start[1:] |= (
            (np.diff(positions) > 1)
            | (np.diff(kind_ids) != 0)
            | (np.diff(text_ids) != 0)
        )
        start_indices = np.flatnonzero(is_start)
        for idx, length in zip(
            start_indices.tolist(),
            np.diff(start_indices, append=len(positions)).tolist(),
        ):
            if length >= _MIN_SPAN_LENGTH:
                start = int(positions[idx] - bounds[text_ids[idx]])
                predictions[text_ids[idx]].append(
                    Span(PII_KINDS[kind_ids[idx]], start, start + length)
                )
        return predictions

    def _scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return emission scores for all characters, with shape (tag, position). Windows never span two texts."""
        lengths = np.array([len(text) for text in texts])
        n_windows = -(-lengths // _CORE)
        bounds = sizes_to_offsets(n_windows * _CORE + _MARGIN)
        padded = np.full(bounds[-1] + _MARGIN, _PADDING, np.uint8)
        padded[concat_ranges(bounds[:-1] + _MARGIN, lengths)] = _encode_characters(
            "".join(texts)
        )
        offsets = _CORE * concat_ranges(np.zeros_like(n_windows), n_windows)
        starts = np.repeat(bounds[:-1], n_windows) + offsets
        remaining = np.repeat(lengths, n_windows) - offsets
        windows = np.lib.stride_tricks.sliding_window_view(padded, _CORE + 2 * _MARGIN)
        batch_scores = []
        for batch in np.array_split(
            np.arange(len(starts)), -(-len(starts) // _WINDOWS_PER_STEP)
        ):
            core_scores = self.network.emissions(
                np.ascontiguousarray(windows[starts[batch]].T)
            )[_MARGIN:-_MARGIN]
            is_text = np.arange(_CORE) < remaining[batch, None]
            batch_scores.append(
                np.stack([core_scores[:, tag].T[is_text] for tag in range(_NUM_TAGS)])
            )
        return np.concatenate(batch_scores, axis=1)


def _encode_characters(text: str) -> np.ndarray:
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), _NON_ASCII
    ).astype(np.uint8)


class _SnippetGenerator:
    """Generate short training sequences by surrounding labelled values with unlabelled text.

    PII is too sparse to train efficiently on full texts. Some values are augmented with formats the patterns
    miss, and some are replaced with negative examples: non-PII numbers or unusual words from the texts.
    """

    def __init__(self, examples: Sequence[TrainingExample], rng: Random):
        self._random = rng
        values_by_kind, background_parts = {}, []
        for text, spans in examples:
            position = 0
            for kind, start, end in sorted(spans, key=lambda span: span[1]):
                values_by_kind.setdefault(kind, []).append(text[start:end])
                background_parts.append(text[position:start])
                position = max(position, end)
            background_parts.append(text[position:])
        self._values = sorted(values_by_kind.items())
        self._background = "\n".join(background_parts) or " "
        self._unusual = sorted(set(_UNUSUAL_WORD.findall(self._background))) or [""]

    def batches(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of character ids and tags indefinitely, both with shape (time, sequence)."""
        while True:
            char_ids = np.full((_SNIPPET, _SNIPPETS_PER_BATCH), _PADDING, np.uint8)
            tags = np.full(char_ids.shape, OUTSIDE_TAG, np.int8)
            for column in range(_SNIPPETS_PER_BATCH):
                self._fill(char_ids[:, column], tags[:, column])
            yield char_ids, tags

    def _fill(self, char_ids: np.ndarray, tags: np.ndarray) -> None:
        rng = self._random
        items = [self._item() for _ in range(rng.choice((0, 1, 1, 1, 2, 2)))]
        while len(items) > 1 and sum(len(value) + 2 for _, value in items) > _SNIPPET:
            items.pop()
        middle = " ".join(value for _, value in items)[:_SNIPPET]
        offset = rng.randint(0, _SNIPPET - len(middle))
        remaining = _SNIPPET - offset - len(middle)
        # Occasionally omit the context to simulate a value at the start or end of a text.
        left = (
            ""
            if rng.random() < 0.1
            else (self._prose(offset) + rng.choice(_BEFORE_VALUE))[1:]
        )
        right = (
            ""
            if rng.random() < 0.1
            else (rng.choice(_AFTER_VALUE) + self._prose(remaining))[:remaining]
        )
        char_ids[offset - len(left) : offset + len(middle) + len(right)] = (
            _encode_characters(left + middle + right)
        )
        for kind, value in items:
            if kind is not None:
                tags[offset : offset + len(value)] = 2 * PII_KINDS.index(kind) + 2
                tags[offset] -= 1
            offset += len(value) + 1

    def _prose(self, length: int) -> str:
        start = self._random.randint(0, max(len(self._background) - length, 0))
        return self._background[start : start + length]

    def _item(self) -> tuple[str | None, str]:
        """Sample a (kind, value) pair. The kind is None for negative examples."""
        rng = self._random
        draw = rng.random()
        if draw < 0.2:
            return None, rng.choice(self._unusual)
        if draw < 0.35:
            template = (
                rng.choice(_NON_PII_FORMATS) if draw < 0.3 else "#" * rng.randint(1, 8)
            )
            return None, _format_digits(template, f"{rng.getrandbits(64):020}"[::-1])
        kind, values = rng.choice(self._values)
        value = rng.choice(values)
        if kind in _PII_FORMATS and draw > 0.6 and extract_digits(value):
            value = _format_digits(
                rng.choice(_PII_FORMATS[kind]),
                "".join(rng.choices(extract_digits(value), k=19)),
            )
        elif kind == "email" and draw > 0.6:
            value = self._respelt_address(value)
        return kind, value

    def _respelt_address(self, address: str) -> str:
        rng = self._random
        words = re.findall("[A-Za-z]{2,10}", self._prose(60) + " " + address) or ["a"]
        local_part = rng.choice("._").join(rng.choices(words, k=rng.randint(1, 2)))
        at_sign = rng.choice(("@", "@", "[at]", "(at)"))
        return (
            f"{local_part}{at_sign}{rng.choice(words)}.{rng.choice(words)[:3].lower()}"
        )


def _format_digits(template: str, digits: str) -> str:
    return template.replace("#", "{}").format(*digits)
