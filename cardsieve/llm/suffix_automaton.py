"""A generalised suffix automaton over sequences of words (Blumer et al., 1985)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Recognises every word n-gram in the given items, using at most two states per word.

    A *window* is `window` consecutive words of an item, or the whole item if it is shorter.
    """

    def __init__(self, items: Sequence[Sequence[bytes]], window: int):
        self._window = window
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        self._index_windows(items)

    def windows_in(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield the start, end and window id (for `items_with`) of every window match in `words`.

        Makes a single pass over the words, tracking the longest match that ends at each position.
        """
        transitions = self._moves
        link = self._link
        longest = self._longest
        min_length = self._shortest_window
        state = match_length = 0
        for end, word in enumerate(words, 1):
            target = transitions[state].get(word)
            while target is None and state:
                state = link[state]
                match_length = longest[state]
                target = transitions[state].get(word)
            if target is None:
                continue
            state, match_length = target, match_length + 1
            if match_length < min_length:
                continue
            if match_length >= self._window:
                yield end - self._window, end, self._last_window[state]
            short_item_state = self._last_short_item[state]
            while short_item_state:
                if longest[short_item_state] <= match_length:
                    yield end - longest[short_item_state], end, short_item_state
                short_item_state = self._last_short_item[link[short_item_state]]

    def items_with(self, window: int) -> set[int]:
        """Return the indices of the items that contain the window with the given id."""
        return self._owners[window]

    def _add_state(self, longest: int, link: int, transitions: dict[bytes, int]) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._longest.append(longest)
        return len(self._link) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """Return the state for the longest string of `last` followed by `word`, creating it if needed."""
        if word in self._moves[last]:
            return self._exact_target(last, word)
        state = self._add_state(self._longest[last] + 1, _ROOT, {})
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = state
            last = self._link[last]
        if last >= 0:
            self._link[state] = self._exact_target(last, word)
        return state

    def _exact_target(self, source: int, word: bytes) -> int:
        """Return the state reached from `source` on `word`, cloning it if it also represents longer strings."""
        target = self._moves[source][word]
        if self._longest[target] == self._longest[source] + 1:
            return target
        clone = self._add_state(
            self._longest[source] + 1, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while source >= 0 and self._moves[source].get(word) == target:
            self._moves[source][word] = clone
            source = self._link[source]
        return clone

    def _index_windows(self, items: Sequence[Sequence[bytes]]) -> None:
        """Map each state to the windows that are suffixes of its strings, and each window to its items."""
        link = self._link
        longest = self._longest
        window = self._window
        states_by_length = sorted(range(1, len(link)), key=longest.__getitem__)
        self._last_window = [_ROOT] * len(link)
        for state in states_by_length:
            if longest[state] >= window:
                self._last_window[state] = self._last_window[link[state]] or state
        self._owners: dict[int, set[int]] = defaultdict(set)
        for item_index, words in enumerate(items):
            state = _ROOT
            for length, word in enumerate(words, 1):
                state = self._moves[state][word]
                if length >= min(window, len(words)):
                    self._owners[self._last_window[state] or state].add(item_index)
        self._last_short_item = [_ROOT] * len(link)
        for state in states_by_length:
            is_short_item = longest[state] < window and state in self._owners
            self._last_short_item[state] = (
                state if is_short_item else self._last_short_item[link[state]]
            )
        self._shortest_window = min([window, *(len(words) for words in items if words)])
