"""A generalised suffix automaton that accepts every contiguous word sequence of the test items.

Based on Blumer et al., "Complete inverted files for efficient text retrieval and analysis" (1987).
It has fewer than two states per word, and scan time is linear in the length of the text alone.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Finds *windows*: ``window`` consecutive words of an item, or all words of a shorter item."""

    def __init__(self, items: Sequence[Sequence[int]], window: int):
        self._window = window
        self._moves: list[dict[int, int]] = [{}]
        self._link = [_ROOT]
        self._longest = [0]
        for item in items:
            state = _ROOT
            for word in item:
                state = self._extend(state, word)

        # A state contains at most one window, so the state id also identifies that window.
        self.items_of: dict[int, set[int]] = defaultdict(set)
        for item_index, item in enumerate(items):
            for state in self._window_states(item):
                self.items_of[state].add(item_index)
        self._nearest_window = [_ROOT] * len(self._link)
        for state in sorted(range(len(self._link)), key=self._longest.__getitem__):
            inherited = self._nearest_window[self._link[state]]
            self._nearest_window[state] = state if state in self.items_of else inherited

    def occurrences(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, end, state, longest match length at end) for each window in ``words``."""
        transitions = self._moves
        link = self._link
        longest = self._longest
        nearest = self._nearest_window
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state != _ROOT and word not in transitions[state]:
                state = link[state]
                match_length = longest[state]
            if word in transitions[state]:
                state = transitions[state][word]
                match_length = match_length + 1
            window_state = nearest[state]
            while window_state != _ROOT:
                length = min(longest[window_state], self._window)
                if length <= match_length:
                    yield end - length, end, window_state, match_length
                window_state = nearest[link[window_state]]

    def _window_states(self, item: Sequence[int]) -> Iterator[int]:
        length = min(len(item), self._window)
        state = _ROOT
        for end, word in enumerate(item, 1):
            state = self._moves[state][word]
            while self._longest[self._link[state]] >= length:
                state = self._link[state]
            if end >= length:
                yield state

    def _extend(self, last: int, word: int) -> int:
        """Append ``word`` to the prefix at state ``last`` and return the resulting state."""
        if word in self._moves[last]:
            return self._exact_target(last, word)
        new_state = self._add_state(self._longest[last] + 1, _ROOT, {})
        state = last
        while word not in self._moves[state]:
            self._moves[state][word] = new_state
            if state == _ROOT:
                return new_state
            state = self._link[state]
        self._link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the transition's target, cloned if it is over one word longer than ``state``."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, self._link[target], self._moves[target]
        )
        self._link[target] = clone
        while self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, longest: int, link: int, transitions: dict[int, int]) -> int:
        self._longest.append(longest)
        self._link.append(link)
        self._moves.append(dict(transitions))
        return len(self._link) - 1
